"""Why runs fail or take long: the first failed task with its cluster's troubles, critical tasks,
and runs that a load should have delivered but did not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.functions.epoch import DAY_MS, epoch_ms
from opslake.functions.hosts import workspace_url
from opslake.functions.jsonv import typed_int
from opslake.operators.pages import REC
from opslake.operators.runjson import as_long, result_state, run_json
from opslake.operators.sweep import last_at_or_before, running_count_at
from opslake.plans.events import CLUSTER, timed
from opslake.plans.runs import KEY
from opslake.specs import JOB_RUNS, WS_URL

NODE_FAILURES = ("NODES_LOST", "DRIVER_NOT_RESPONDING")
STOPS = ("TERMINATED", "TERMINATING")


def one_row_per_run(runs: DataFrame) -> DataFrame:
    """The least row in column order of each run key, NULL smallest."""
    return runs.groupBy(*KEY).agg(F.min(F.struct(*JOB_RUNS.columns)).alias("r")).select("r.*")


def failed_run_triage(runs: DataFrame, events: DataFrame) -> DataFrame:
    """For every failed run, its first failed task and what happened to that task's cluster meanwhile.

    Runs without failed tasks stand for themselves. Node failures between start and failure are
    the difference of two running counts, and the first stop is looked up on a reversed time
    axis, so neither multiplies a busy cluster's events by its runs.
    """
    j = F.col("j")
    single = one_row_per_run(runs)
    failed = single.withColumn("j", run_json(single)).where(result_state(j) == "FAILED")
    tasks = F.filter(F.coalesce(j["tasks"], F.array()), lambda t: t["state"]["result_state"] == "FAILED")
    ranked = F.transform(tasks, lambda t, i: F.struct(
        as_long(t["end_time"]).isNull().alias("open"), as_long(t["end_time"]).alias("failed_at"), t["task_key"].alias("task_key"),
        i.alias("i"), t["cluster_instance"]["cluster_id"].alias("cluster_id"), as_long(t["start_time"]).alias("started")))
    whole_run = F.struct(
        F.lit(False).alias("open"), F.col("end_time").alias("failed_at"), F.lit(None).cast("string").alias("task_key"),
        F.lit(0).alias("i"), j["cluster_instance"]["cluster_id"].alias("cluster_id"), F.col("start_time").alias("started"))
    rows = failed.select(*KEY, F.size(tasks).alias("n_failed_tasks"), F.coalesce(F.array_min(ranked), whole_run).alias("t")).select(
        *KEY, "n_failed_tasks", "t.task_key", "t.cluster_id", "t.started", "t.failed_at")

    own = timed(events).where(F.col("cluster_id").isNotNull())
    ends = F.array(F.struct(F.col("started").alias("ts"), F.lit(0).alias("__qkind"), F.lit(-1).alias("sign")),
                   F.struct(F.col("failed_at").alias("ts"), F.lit(2).alias("__qkind"), F.lit(1).alias("sign")))
    troubles = own.where(F.col("type").isin(*NODE_FAILURES)).select(*CLUSTER, F.col("timestamp").alias("ts"))
    counted = running_count_at(troubles, rows.select("*", F.inline(ends)), CLUSTER, "ts", {"n": F.lit(1)})
    known = F.col("started").isNotNull() & (F.col("failed_at") >= F.col("started"))
    rows = counted.groupBy(*rows.columns).agg(F.sum(F.col("sign") * F.col("n")).alias("n")).withColumn(
        "n_node_failures", F.when(known, F.col("n")).otherwise(0).cast("long")).drop("n")

    reason = F.from_json("_raw_data", "struct<details:struct<reason:struct<code:string>>>")["details"]["reason"]["code"]
    stops = own.where(F.col("type").isin(*STOPS)).select(
        *CLUSTER, (-F.col("timestamp")).alias("back"), (F.col("type") == STOPS[0]).alias("first"),
        F.col("timestamp").alias("stopped_at"), reason.alias("code"))
    found = last_at_or_before(stops, rows.withColumn("back", -F.col("started")), CLUSTER, "back", "first", ["stopped_at", "code"])
    return found.withColumn("stop_reason", F.when(F.col("stopped_at").between(F.col("started"), F.col("failed_at")), F.col("code"))) \
        .drop("back", "stopped_at", "code")


def job_critical_tasks(runs: DataFrame) -> DataFrame:
    """How often each task of a job lies on the path that decides when a run ends.

    The path starts at the task that ends last and goes on to the last-ending task among those it
    depends on. Each run's path is followed inside its row.
    """
    kept = one_row_per_run(runs.where(F.col("job_id").isNotNull())).where("start_time IS NOT NULL AND end_time > 0")
    # Tasks in order of their end, last first; of tasks that share a key, only the first counts.
    tasks = F.transform(F.coalesce(run_json(kept)["tasks"], F.array()), lambda t: F.struct(
        (-as_long(t["end_time"])).alias("back"), t["task_key"].alias("k"), as_long(t["start_time"]).alias("start"),
        F.coalesce(F.transform(t["depends_on"], lambda d: d["task_key"]), F.array()).alias("needs")))
    usable = F.filter(tasks, lambda t: t["k"].isNotNull() & t["start"].isNotNull() & (t["back"] < 0))
    listed = kept.select(WS_URL, "job_id", F.array_sort(usable).alias("all")).where(F.size("all") > 0)
    keys = F.transform("all", lambda t: t["k"])
    listed = listed.withColumn("tasks", F.filter("all", lambda t, i: F.array_position(keys, t["k"]) == i + 1))

    def follow(path, _):
        following = F.get(F.filter("tasks", lambda t: F.array_contains(path["needs"], t["k"])), F.lit(0))
        ends = following.isNull() | F.array_contains(path["on"], following["k"])
        return F.when(ends, F.struct(path["on"].alias("on"), F.array().cast("array<string>").alias("needs"))).otherwise(
            F.struct(F.concat(path["on"], F.array(following["k"])).alias("on"), following["needs"].alias("needs")))

    last = F.get("tasks", F.lit(0))
    path = F.aggregate("tasks", F.struct(F.array(last["k"]).alias("on"), last["needs"].alias("needs")), follow)["on"]
    each = listed.withColumn("path", path).select(WS_URL, "job_id", "path", F.explode("tasks").alias("t"))
    critical = F.array_contains("path", F.col("t.k"))
    return each.groupBy(WS_URL, "job_id", F.col("t.k").alias("task_key")).agg(
        F.count("*").alias("n_runs"), F.count_if(critical).alias("n_critical"),
        F.sum(F.when(critical, -F.col("t.back") - F.col("t.start")).otherwise(0)).cast("long").alias("critical_ms"))


def runs_missed_by_loads(runs: DataFrame, loads: DataFrame, records_v: DataFrame) -> DataFrame:
    """Stored runs inside a load's look-back window that none of the load's pages delivered.

    The join of runs to the windows that cover them gives about one row per delivered record, as
    every load delivers most of what it covers.
    """
    started = epoch_ms("started_at")
    windows = loads.where("kind = 'job_runs'").select(
        "load_id", "status", workspace_url("host").alias("url"), started.alias("until"),
        F.when(F.col("last_n_days") > 0, started - F.col("last_n_days").cast("long") * DAY_MS).alias("since"))
    within = (F.col(WS_URL) == F.col("url")) & (F.col("start_time") <= F.col("until")) \
        & (F.col("since").isNull() | (F.col("start_time") >= F.col("since")))
    covered = runs.where(F.col("run_id").isNotNull()).select(*KEY, "start_time").join(windows, within)
    delivered = records_v.select("load_id", typed_int(REC, "run_id").alias("run_id")).distinct()
    return covered.join(delivered, ["load_id", "run_id"], "left_anti") \
        .groupBy("load_id", "status", *KEY).agg(F.min("start_time").alias("start_time"))
