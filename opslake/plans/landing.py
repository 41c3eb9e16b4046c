"""Queries about the landing zone itself: fetch work, lateness, look-back checks, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.functions.epoch import DAY_MS, HOUR_MS, epoch_ms, utc_day
from opslake.functions.hosts import workspace_url
from opslake.operators.pages import event_records_v, run_records_v, usable
from opslake.specs import JOB_RUNS


def page_fetch_stats(loads: DataFrame, run_pages: DataFrame, event_pages: DataFrame) -> DataFrame:
    """Per load: requests, error responses, usable pages, records of distinct usable pages, fetch span."""
    def side(pages: DataFrame, kind: str, records) -> DataFrame:
        p = pages.join(loads.where(F.col("kind") == kind).select("load_id"), "load_id", "left_semi")
        stats = p.groupBy("load_id").agg(
            F.countDistinct("request_no").alias("requests"),
            F.countDistinct(F.when(~F.col("status_code").between(200, 299), F.col("request_no"))).alias("errors"),
            F.countDistinct(F.when(usable(), F.col("request_no"))).alias("usable"),
            F.min("fetched_at").alias("first_fetch"),
            F.max("fetched_at").alias("last_fetch"),
        )
        once = p.where(usable()).dropDuplicates(["load_id", "request_no"])
        recs = records(once, loads).groupBy("load_id").agg(F.count(F.lit(1)).alias("records"))
        return stats.join(recs, "load_id", "left")

    both = side(run_pages, "job_runs", run_records_v).unionByName(side(event_pages, "cluster_events", event_records_v))
    out = loads.select("load_id", "kind").join(both, "load_id", "left")
    return out.select(
        "load_id", "kind",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("requests", "errors", "usable", "records")],
        "first_fetch", "last_fetch",
    )


def landing_lag(run_pages: DataFrame, event_pages: DataFrame, late_ms: int = HOUR_MS) -> DataFrame:
    def side(p: DataFrame, source: str) -> DataFrame:
        return p.select(F.lit(source).alias("source"), epoch_ms("fetched_at").alias("f"), epoch_ms("landed_at").alias("l"))

    u = side(run_pages, "run_pages").unionByName(side(event_pages, "event_pages")).withColumn("lag", F.col("l") - F.col("f"))
    return u.groupBy("source", utc_day("f").alias("day")).agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count(F.when(F.col("lag") > late_ms, 1)).alias("n_late"),
        F.max("lag").alias("max_lag_ms"),
    )


def out_of_window_records(typed: DataFrame, loads: DataFrame) -> DataFrame:
    """Accepted run records outside the look-back window their load asked for."""
    l = loads.select("load_id", epoch_ms("started_at").alias("started_ms"), "last_n_days")
    t = typed.join(l, "load_id").where(F.col("last_n_days") > 0)
    lo = F.col("started_ms") - F.col("last_n_days").cast("long") * F.lit(DAY_MS)
    reason = (
        F.when(F.col("start_time").isNull(), F.lit("no_start"))
        .when(F.col("start_time") < lo, F.lit("before_window"))
        .when(F.col("start_time") > F.col("started_ms"), F.lit("after_load"))
    )
    return t.withColumn("reason", reason).where(F.col("reason").isNotNull()) \
        .select("load_id", "request_no", "pos", "job_id", "run_id", "start_time", "reason")


def undeclared_run_fields(records_v: DataFrame) -> DataFrame:
    """Per load, top-level run fields the stored table does not promote, with records carrying each."""
    promoted = [f.name for f in JOB_RUNS.promoted.fields]
    k = records_v.select("load_id", F.explode(F.json_object_keys("record")).alias("field"))
    return k.where(~F.col("field").isin(*promoted)).groupBy("load_id", "field").agg(F.count(F.lit(1)).alias("records"))


def workspace_url_variants(workspaces: DataFrame, loads: DataFrame) -> DataFrame:
    hosts = workspaces.select("host").unionByName(loads.select("host")).where(F.col("host").isNotNull()).distinct()
    h = hosts.groupBy(workspace_url("host").alias("workspace_url")).agg(F.array_sort(F.collect_list("host")).alias("hosts"))
    n = loads.groupBy(workspace_url("host").alias("workspace_url")).agg(F.count(F.lit(1)).alias("n_loads"))
    return h.join(n, "workspace_url", "left").select("workspace_url", "hosts",
                                                     F.coalesce("n_loads", F.lit(0)).cast("long").alias("n_loads"))


def repeated_key_rows(runs: DataFrame) -> DataFrame:
    keys = list(JOB_RUNS.keys)
    return runs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def usable_event_pages(event_pages: DataFrame) -> DataFrame:
    return event_pages.where(usable()).select("load_id", "cluster_id", "request_no")


__all__ = [
    "page_fetch_stats", "landing_lag", "out_of_window_records", "undeclared_run_fields",
    "workspace_url_variants", "repeated_key_rows", "usable_event_pages",
]
