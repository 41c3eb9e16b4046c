"""Analytical queries over the cluster-events table and its joins with job runs.

Events carry ``timestamp`` (epoch ms), ``type``, ``cluster_id``, ``_raw_data`` (the event JSON,
details included) and the workspace columns. One long-running cluster can hold a large share
of all events, so ordered per-cluster logic runs per (cluster, day) bucket (see
``opslake.operators.sweep``) instead of per cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opslake.functions.epoch import DAY_MS, utc_day
from opslake.functions.hosts import workspace_url
from opslake.functions.jsonv import parse_object
from opslake.operators.clusters import body_text, exists_status
from opslake.operators.sweep import day_bucket, last_at_or_before, row_numbers, running_count_at, with_previous
from opslake.plans.runs import finished, with_states
from opslake.specs import CLUSTER_EVENTS, JOB_CLUSTER_SOURCES, WS_URL

CLUSTER = [WS_URL, "cluster_id"]
EVENT_KEY = list(CLUSTER_EVENTS.keys)
DETAILS = "struct<details:struct<reason:struct<code:string,type:string>>>"


def timed(events: DataFrame) -> DataFrame:
    return events.where(F.col("timestamp").isNotNull())


def event_type_counts_daily(events: DataFrame) -> DataFrame:
    return timed(events).groupBy(*CLUSTER, utc_day("timestamp").alias("day"), "type") \
        .agg(F.count(F.lit(1)).alias("n_events"))


def cluster_sessions(events: DataFrame) -> DataFrame:
    """Up-time sessions: open at RUNNING when none is open, close at the next TERMINATED."""
    rt = timed(events).where(F.col("type").isin("RUNNING", "TERMINATED")).select(*CLUSTER, "timestamp", "type")
    p = with_previous(rt, CLUSTER, ["timestamp", "type"], ["type"], bucket=day_bucket("timestamp"))
    opens = p.where((F.col("type") == "RUNNING") & (F.col("prev_type").isNull() | (F.col("prev_type") == "TERMINATED")))
    closes = p.where((F.col("type") == "TERMINATED") & (F.col("prev_type") == "RUNNING"))
    # Opens and closes alternate, so the k-th close ends the k-th session. Both are numbered per
    # (cluster, day) plus the counts of earlier days, so a busy cluster is not one task.
    o = row_numbers(opens.select(*CLUSTER, F.col("timestamp").alias("started")), CLUSTER, ["started"],
                    day_bucket("started"), "session_no")
    c = row_numbers(closes.select(*CLUSTER, F.col("timestamp").alias("ended")), CLUSTER, ["ended"],
                    day_bucket("ended"), "__c_no")
    c = c.select(*[F.col(x).alias("__c_" + x) for x in CLUSTER], "ended", "__c_no")
    cond = F.col(WS_URL).eqNullSafe(F.col("__c_" + WS_URL)) & F.col("cluster_id").eqNullSafe(F.col("__c_cluster_id")) \
        & (F.col("session_no") == F.col("__c_no"))
    s = o.join(c, cond, "left")
    return s.select(*CLUSTER, F.col("session_no").cast("int"), "started", "ended",
                    (F.col("ended") - F.col("started")).alias("duration_ms"))


def cluster_uptime_daily(sessions: DataFrame, as_of_ms: int) -> DataFrame:
    """Up-time per cluster and UTC day; open sessions run until ``as_of_ms``."""
    s = sessions.withColumn("end", F.coalesce(F.col("ended"), F.lit(as_of_ms))).where(F.col("end") > F.col("started"))
    first = F.floor(F.col("started") / F.lit(DAY_MS))
    last = F.floor((F.col("end") - 1) / F.lit(DAY_MS))
    d = s.withColumn("d", F.explode(F.sequence(first, last)))
    lo = F.greatest(F.col("started"), F.col("d") * F.lit(DAY_MS))
    hi = F.least(F.col("end"), (F.col("d") + 1) * F.lit(DAY_MS))
    d = d.withColumn("overlap", hi - lo).where(F.col("overlap") > 0)
    return d.groupBy(*CLUSTER, F.date_from_unix_date(F.col("d").cast("int")).alias("day")).agg(
        F.sum("overlap").cast("long").alias("uptime_ms"),
        F.count(F.lit(1)).cast("int").alias("sessions"),
    )


def cluster_event_gaps(events: DataFrame, min_gap_ms: int = DAY_MS) -> DataFrame:
    e = timed(events).select(*CLUSTER, "timestamp", "type")
    p = with_previous(e, CLUSTER, ["timestamp", "type"], ["timestamp", "type"], bucket=day_bucket("timestamp"))
    g = p.where(F.col("prev_timestamp").isNotNull()).withColumn("gap_ms", F.col("timestamp") - F.col("prev_timestamp"))
    return g.where(F.col("gap_ms") > min_gap_ms).select(
        *CLUSTER, F.col("prev_timestamp").alias("prev_ts"), F.col("timestamp").alias("next_ts"),
        F.col("prev_type").alias("prev_type"), "gap_ms")


def details_int(name: str):
    v = F.variant_get(parse_object("_raw_data"), f"$.details.{name}", "variant")
    ok = F.schema_of_variant(v) == "BIGINT"
    return F.when(ok, F.try_variant_get(v, "$", "int"))


def autoscale_changes(events: DataFrame) -> DataFrame:
    e = events.where(F.col("type").isin("RESIZING", "UPSIZE_COMPLETED"))
    e = e.select(*EVENT_KEY, details_int("current_num_workers").alias("current_workers"),
                 details_int("target_num_workers").alias("target_workers"))
    return e.withColumn("delta", F.col("target_workers") - F.col("current_workers")) \
        .select("timestamp", "type", WS_URL, "cluster_id", "current_workers", "target_workers", "delta")


def termination_reasons(events: DataFrame) -> DataFrame:
    d = F.from_json("_raw_data", DETAILS)
    e = timed(events).where(F.col("type") == "TERMINATED").select(
        WS_URL, "cluster_id", utc_day("timestamp").alias("day"),
        d["details"]["reason"]["code"].alias("reason"), d["details"]["reason"]["type"].alias("reason_type"))
    return e.groupBy(WS_URL, "day", "reason", "reason_type").agg(
        F.count(F.lit(1)).alias("n_terminations"), F.countDistinct("cluster_id").alias("n_clusters"))


def top_clusters_by_events(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` clusters with most stored events (a global top-k: per-partition limit, then merge)."""
    counts = events.groupBy(*CLUSTER).agg(F.count(F.lit(1)).alias("n_events"))
    top = counts.orderBy(F.col("n_events").desc(), F.col("cluster_id").asc(), F.col(WS_URL).asc()).limit(n)
    w = Window.orderBy(F.col("n_events").desc(), F.col("cluster_id").asc(), F.col(WS_URL).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), WS_URL, "cluster_id", "n_events")


def duplicate_event_keys(admitted: DataFrame) -> DataFrame:
    """Event keys whose records hold at least two distinct JSON values (canonical VARIANT form)."""
    canon = F.to_json(parse_object("_raw_data"))
    g = admitted.groupBy(*EVENT_KEY).agg(F.count(F.lit(1)).alias("n_records"),
                                         F.countDistinct(canon).alias("n_variants"))
    return g.where(F.col("n_variants") >= 2).select("timestamp", "type", WS_URL, "cluster_id", "n_records", "n_variants")


def clusters_without_events(eligibility: DataFrame, event_records: DataFrame, event_pages: DataFrame,
                            usable_pages: DataFrame) -> DataFrame:
    """Eligible requested clusters of a load for which no event record landed."""
    el = eligibility.where("eligible").select("load_id", "cluster_id")
    got = event_records.select("load_id", F.col("requested_id").alias("cluster_id")).distinct()
    none = el.join(got, ["load_id", "cluster_id"], "left_anti")
    pages = usable_pages.groupBy("load_id", "cluster_id").agg(F.countDistinct("request_no").alias("usable_pages"))
    return none.join(pages, ["load_id", "cluster_id"], "left") \
        .select("load_id", "cluster_id", F.coalesce("usable_pages", F.lit(0)).cast("long").alias("usable_pages"))


def latest_lookup_per_workspace(lookups: DataFrame, loads: DataFrame) -> DataFrame:
    """The latest lookup (fetched_at, request_no, load_id) of each (workspace url, cluster id)."""
    ws = loads.select("load_id", workspace_url("host").alias(WS_URL))
    w = Window.partitionBy(*CLUSTER).orderBy(*[F.col(c).desc() for c in ("fetched_at", "request_no", "load_id")])
    return lookups.join(ws, "load_id").withColumn("__rn", F.row_number().over(w)).where("__rn = 1").select(
        *CLUSTER, "status_code", "body")


def recent_cluster_events(events: DataFrame, recent_pairs: DataFrame, lookups: DataFrame, loads: DataFrame,
                          sources=JOB_CLUSTER_SOURCES) -> DataFrame:
    """Stored events of eligible clusters that recent runs used, by (cluster, workspace).

    A throttled lookup is retried and decides nothing.
    """
    last = latest_lookup_per_workspace(lookups.where("status_code <> 429"), loads) \
        .withColumn("cluster_source", body_text("cluster_source"))
    ok = last.where(exists_status() & F.coalesce(F.col("cluster_source").isin(*sources), F.lit(False)))
    pairs = recent_pairs.join(ok.select(WS_URL, "cluster_id"), [WS_URL, "cluster_id"], "left_semi")
    return events.join(pairs, [WS_URL, "cluster_id"], "left_semi").select(*CLUSTER_EVENTS.columns)


# ------------------------------------------------------------------ runs against events
def cluster_state_at_run_start(use: DataFrame, events: DataFrame) -> DataFrame:
    """The last event of a run's cluster when the run started; ``use`` as of ``cluster_use``."""
    q = use.where(F.col("start_time").isNotNull()).select("job_id", "run_id", WS_URL, "cluster_id", "start_time")
    ev = timed(events).select(*CLUSTER, F.col("timestamp").alias("start_time"), "type",
                              F.col("timestamp").alias("last_ts"), F.col("type").alias("last_type"))
    out = last_at_or_before(ev, q, CLUSTER, "start_time", "type", ["last_type", "last_ts"])
    return out.select("job_id", "run_id", WS_URL, "cluster_id", "start_time", "last_type", "last_ts")


def events_during_runs(use: DataFrame, events: DataFrame,
                       failure_types=("NODES_LOST", "DRIVER_NOT_RESPONDING")) -> DataFrame:
    """Events of the run's cluster within [start_time, end_time], as two prefix counts per pair.

    A run that ends before it starts has no events.
    """
    p = use.where((F.col("end_time") > 0) & F.col("start_time").isNotNull()) \
        .select("job_id", "run_id", WS_URL, "cluster_id", "start_time", "end_time")
    q = p.select("job_id", "run_id", WS_URL, "cluster_id", F.col("start_time").alias("ts"), F.lit(0).alias("__qkind")) \
        .unionByName(p.select("job_id", "run_id", WS_URL, "cluster_id", F.col("end_time").alias("ts"),
                              F.lit(2).alias("__qkind")))
    q = q.withColumn("sign", F.when(F.col("__qkind") == 2, F.lit(1)).otherwise(F.lit(-1)))
    ev = timed(events).select(*CLUSTER, F.col("timestamp").alias("ts"), "type")
    counted = running_count_at(ev, q, CLUSTER, "ts", {
        "c_all": F.lit(1),
        "c_fail": F.col("type").isin(*failure_types).cast("int"),
    })
    return counted.groupBy("job_id", "run_id", WS_URL, "cluster_id").agg(
        F.greatest(F.sum(F.col("sign") * F.col("c_all")), F.lit(0)).cast("long").alias("n_events"),
        F.greatest(F.sum(F.col("sign") * F.col("c_fail")), F.lit(0)).cast("long").alias("n_failures"),
    )


def workspace_health_daily(runs: DataFrame, events: DataFrame,
                           node_loss: str = "NODES_LOST", driver_down: str = "DRIVER_NOT_RESPONDING") -> DataFrame:
    """Failed runs, node losses and unresponsive drivers per workspace and UTC day.

    A failed run counts on the day it ended. Both sides are aggregated to (workspace, day)
    before the outer join, so the join only sees one row per workspace and day. Only days with
    at least one incident appear; ``incidents`` is the sum of the three counts.
    """
    r = with_states(runs).where(finished() & (F.col("result_state") == "FAILED")) \
        .groupBy(WS_URL, utc_day("end_time").alias("day")).agg(F.count(F.lit(1)).alias("failed_runs"))
    e = timed(events).where(F.col("type").isin(node_loss, driver_down)) \
        .groupBy(WS_URL, utc_day("timestamp").alias("day")).agg(
            F.count(F.when(F.col("type") == node_loss, 1)).alias("node_losses"),
            F.count(F.when(F.col("type") == driver_down, 1)).alias("driver_unresponsive"),
            F.countDistinct("cluster_id").alias("clusters_affected"))
    j = r.join(e, [WS_URL, "day"], "full")
    zero = F.lit(0).cast("long")
    cols = {c: F.coalesce(F.col(c), zero) for c in ("failed_runs", "node_losses", "driver_unresponsive",
                                                    "clusters_affected")}
    return j.select(WS_URL, "day", *[v.alias(k) for k, v in cols.items()],
                    (cols["failed_runs"] + cols["node_losses"] + cols["driver_unresponsive"]).alias("incidents"))
