"""Analytical queries over the job-runs table.

Every function takes the table as a DataFrame with the stored columns (``runs``), so it works
on a table read from disk, on the replayed state of landed loads, or on any snapshot. A run
is finished when ``end_time > 0`` and ``start_time`` is set; its duration is
``end_time - start_time`` in milliseconds. Job-level results use partial aggregation
(``groupBy``), so one very frequent job does not land in a single task; ordered per-job logic
runs per (job, month) bucket and is stitched together through small bucket summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opslake.functions.epoch import DAY_MS, lookback_cutoff, utc_day, week_monday
from opslake.operators.runjson import as_long, cluster_ids, life_cycle_state, result_state, run_json
from opslake.operators.sweep import with_previous
from opslake.specs import JOB_RUNS, WS_URL

KEY = list(JOB_RUNS.keys)
JOB = [WS_URL, "job_id"]
GAP_CLASS_MS = 60_000


def finished() -> Column:
    return (F.col("end_time") > 0) & F.col("start_time").isNotNull()


def duration() -> Column:
    return F.col("end_time") - F.col("start_time")


def with_states(runs: DataFrame) -> DataFrame:
    j = run_json(runs)
    return runs.withColumn("result_state", result_state(j)).withColumn("life_cycle_state", life_cycle_state(j))


# ------------------------------------------------------------------ cluster usage
def recent_job_clusters(runs: DataFrame, as_of_ms: int, days: int = 7) -> DataFrame:
    """Distinct cluster ids used by runs (or their tasks) started in the last ``days`` days.

    Keeps ``start_time > as_of - days`` (strict); ``days <= 0`` keeps every row, NULL times too.
    """
    kept = runs if days <= 0 else runs.where(F.col("start_time") > F.lit(lookback_cutoff(as_of_ms, days)))
    ids = kept.select(cluster_ids(run_json(kept, "cluster_instance")).alias("ids"))
    return ids.select(F.explode("ids").alias("distinct_cluster_id")).distinct()


def recent_cluster_pairs(runs: DataFrame, as_of_ms: int, days: int = 7) -> DataFrame:
    """(cluster_id, _workspace_url) pairs behind :func:`recent_job_clusters`, keeping the run's workspace."""
    kept = runs if days <= 0 else runs.where(F.col("start_time") > F.lit(lookback_cutoff(as_of_ms, days)))
    ids = kept.select(cluster_ids(run_json(kept, "cluster_instance")).alias("ids"), WS_URL)
    return ids.select(F.explode("ids").alias("cluster_id"), WS_URL).distinct()


def cluster_turnover(used: DataFrame, log2_entries: int = 12) -> DataFrame:
    """Per workspace and ISO week (Monday, UTC): clusters in use, those not used the week before, and those used only then.

    ``used`` is a :func:`cluster_use`; rows without a start time are left out, and
    weeks without clusters have no row. Each week is kept as a
    theta sketch of ``2 ** log2_entries`` hashes, so weeks are compared without joining their ids.
    Numbers are exact while both weeks together have fewer clusters than that; beyond, their standard
    error is ``1 / sqrt(2 ** log2_entries)`` of the clusters of both weeks, 1.6 % by default.
    """
    weeks = used.where("start_time is not null").groupBy(WS_URL, week_monday("start_time").alias("week")).agg(F.theta_sketch_agg("cluster_id", log2_entries).alias("now"))
    before = F.lag(F.struct("week", "now")).over(Window.partitionBy(WS_URL).orderBy("week"))
    follows = F.col("before").isNotNull()
    return weeks.withColumn("before", F.when(before["week"] == F.date_sub("week", 7), before)).select(
        WS_URL, "week",
        F.theta_sketch_estimate("now").alias("approx_clusters"),
        F.when(follows, F.theta_sketch_estimate(F.theta_difference("now", "before.now"))).otherwise(F.theta_sketch_estimate("now")).alias("approx_new"),
        F.when(follows, F.theta_sketch_estimate(F.theta_difference("before.now", "now"))).otherwise(F.lit(0)).cast("long").alias("approx_gone"),
    )


def run_cluster_pairs(runs: DataFrame) -> DataFrame:
    """One row per distinct (run key, cluster): tasks of the run on that cluster (0 if only run-level)."""
    j = run_json(runs, "cluster_instance")
    of_tasks = F.transform(F.coalesce(j["tasks"], F.array()), lambda t: t["cluster_instance"]["cluster_id"])
    each = runs.select(*KEY, of_tasks.alias("of_tasks"), cluster_ids(j).alias("ids")).select(*KEY, "of_tasks", F.explode("ids").alias("cluster_id"))
    n_tasks = F.size(F.filter("of_tasks", lambda c: c == F.col("cluster_id")))
    return each.groupBy(*KEY, "cluster_id").agg(F.max(n_tasks).alias("n_tasks"))


def cluster_use(runs: DataFrame) -> DataFrame:
    """(run key, cluster_id, start_time, end_time): each cluster a run used with the run's times.

    A key that is stored several times has the clusters and the distinct times of all its rows.
    """
    per_run = runs.select(*KEY, F.struct("start_time", "end_time").alias("times"), cluster_ids(run_json(runs, "cluster_instance")).alias("ids")) \
        .groupBy(*KEY).agg(F.collect_set("times").alias("times"), F.array_distinct(F.flatten(F.collect_set("ids"))).alias("ids"))
    return per_run.select(*KEY, "times", F.explode("ids").alias("cluster_id")).select(*KEY, "cluster_id", F.inline("times"))


def job_cluster_reuse(pairs: DataFrame) -> DataFrame:
    """Clusters used by at least two jobs: how many jobs and runs, and which jobs."""
    p = pairs.where(F.col("job_id").isNotNull())
    return (
        p.groupBy(WS_URL, "cluster_id")
        .agg(
            F.countDistinct("job_id").alias("n_jobs"),
            F.count_distinct(F.struct("job_id", "run_id")).alias("n_runs"),
            F.array_sort(F.collect_set("job_id")).alias("job_ids"),
        )
        .where(F.col("n_jobs") >= 2)
    )


# ------------------------------------------------------------------ daily and per-job summaries
def daily_runs_by_workspace(runs: DataFrame) -> DataFrame:
    r = with_states(runs).where(F.col("start_time").isNotNull())
    fin = finished()
    return r.groupBy(WS_URL, utc_day("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("started"),
        F.count(F.when(fin, 1)).alias("finished"),
        F.count(F.when(fin & (F.col("result_state") == "FAILED"), 1)).alias("failed"),
        F.coalesce(F.sum(F.when(fin, duration())), F.lit(0)).cast("long").alias("total_duration_ms"),
    )


def job_duration_stats(runs: DataFrame) -> DataFrame:
    r = runs.where(F.col("job_id").isNotNull())
    d = F.when(finished(), duration())
    return r.groupBy(*JOB).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count(d).alias("n_finished"),
        F.min(d).alias("min_ms"),
        F.max(d).alias("max_ms"),
        F.avg(d).alias("mean_ms"),
    )


def job_duration_percentiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p95 per job from a bounded-memory quantile sketch."""
    r = runs.where(F.col("job_id").isNotNull() & finished()).withColumn("d", duration())
    return r.groupBy(*JOB).agg(
        F.count(F.lit(1)).alias("n_finished"),
        F.percentile_approx("d", 0.5, accuracy).alias("p50_ms"),
        F.percentile_approx("d", 0.95, accuracy).alias("p95_ms"),
    )


def job_result_counts(runs: DataFrame) -> DataFrame:
    r = with_states(runs).where(F.col("job_id").isNotNull())
    return r.groupBy(*JOB, "result_state").agg(F.count(F.lit(1)).alias("n_runs"))


def job_last_run_status(runs: DataFrame) -> DataFrame:
    r = with_states(runs).where(F.col("job_id").isNotNull() & F.col("start_time").isNotNull())
    last = F.max_by(F.struct("run_id", "start_time", "life_cycle_state", "result_state"),
                    F.struct("start_time", "run_id"))
    return r.groupBy(*JOB).agg(last.alias("l")).select(*JOB, "l.*")


def longest_runs_per_workspace(runs: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` finished runs by duration per workspace (a per-partition group limit)."""
    r = runs.where(finished()).select(WS_URL, "job_id", "run_id", "run_name", duration().alias("duration_ms")).distinct()
    w = Window.partitionBy(WS_URL).orderBy(F.col("duration_ms").desc(), F.col("run_id").asc(),
                                          F.col("job_id").asc_nulls_first())
    return r.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n) \
        .select(WS_URL, F.col("rank").cast("int"), "job_id", "run_id", "run_name", "duration_ms")


def trigger_mix_weekly(runs: DataFrame) -> DataFrame:
    r = runs.where(F.col("start_time").isNotNull())
    return r.groupBy(WS_URL, week_monday("start_time").alias("week"), "trigger").agg(F.count(F.lit(1)).alias("n_runs"))


def creator_activity(runs: DataFrame) -> DataFrame:
    r = runs.where(F.col("creator_user_name").isNotNull()) \
        .select("creator_user_name", *KEY, "start_time").distinct()
    return r.groupBy("creator_user_name").agg(
        F.count_distinct(F.struct(*KEY)).alias("n_runs"),
        F.count_distinct(F.when(F.col("job_id").isNotNull(), F.struct(WS_URL, "job_id"))).alias("n_jobs"),
        F.countDistinct(WS_URL).alias("n_workspaces"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def stale_unfinished_runs(runs: DataFrame, as_of_ms: int, days: int = 7) -> DataFrame:
    cutoff = lookback_cutoff(as_of_ms, days)
    r = runs.where((F.coalesce(F.col("end_time"), F.lit(0)) == 0) & (F.col("start_time") <= F.lit(cutoff)))
    return r.select(*KEY, "start_time", "run_name",
                    F.floor((F.lit(as_of_ms) - F.col("start_time")) / F.lit(DAY_MS)).cast("long").alias("age_days")
                    ).distinct()


def run_duration_anomalies(runs: DataFrame, min_runs: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Finished runs slower than mean + 3 population standard deviations of their job."""
    r = runs.where(F.col("job_id").isNotNull() & finished()).select(*KEY, duration().alias("duration_ms")).distinct()
    stats = r.groupBy(*JOB).agg(
        F.count(F.lit(1)).alias("n"), F.avg("duration_ms").alias("job_mean_ms"),
        F.stddev_pop("duration_ms").alias("job_std_ms"),
    ).where((F.col("n") >= min_runs) & (F.col("job_std_ms") > 0))
    j = r.join(stats, JOB)
    return j.where(F.col("duration_ms") > F.col("job_mean_ms") + F.lit(sigmas) * F.col("job_std_ms")).select(
        *KEY, "duration_ms", "job_mean_ms", "job_std_ms",
        ((F.col("duration_ms") - F.col("job_mean_ms")) / F.col("job_std_ms")).alias("z"),
    )


def setup_overhead_by_job(runs: DataFrame) -> DataFrame:
    j = run_json(runs, "setup_duration")
    task_setup = F.aggregate(
        F.coalesce(j["tasks"], F.array()), F.lit(0).cast("long"),
        lambda acc, t: acc + F.coalesce(as_long(t["setup_duration"]), F.lit(0).cast("long")),
    )
    r = runs.where(F.col("job_id").isNotNull() & finished()) \
        .select(*KEY, duration().alias("d"),
                (F.coalesce(F.col("setup_duration"), F.lit(0)) + task_setup).alias("s")).distinct()
    g = r.groupBy(*JOB).agg(
        F.count(F.lit(1)).alias("n_finished"),
        F.sum("d").cast("long").alias("total_run_ms"),
        F.sum("s").cast("long").alias("total_setup_ms"),
    )
    return g.withColumn("share", F.when(F.col("total_run_ms") != 0,
                                        F.col("total_setup_ms") / F.col("total_run_ms")))


def retry_chains(runs: DataFrame) -> DataFrame:
    j = run_json(runs)
    r = runs.select(*KEY, "start_time", "end_time",
                    F.coalesce(as_long(j["original_attempt_run_id"]), F.col("run_id")).alias("origin"),
                    result_state(j).alias("result_state")).distinct()
    g = r.groupBy(WS_URL, "origin").agg(
        F.count(F.lit(1)).cast("int").alias("n_attempts"),
        F.min("start_time").alias("first_start"),
        F.max(F.when(F.col("end_time") > 0, F.col("end_time"))).alias("last_end"),
        F.max_by(F.col("result_state"), F.struct(F.col("start_time"), F.col("run_id"))).alias("final_result_state"),
    )
    return g.where(F.col("n_attempts") >= 2)


# ------------------------------------------------------------------ ordered per-job logic
def job_start_intervals(runs: DataFrame) -> DataFrame:
    """Gaps between consecutive starts per job: count, min, max and the lower median."""
    r = runs.where(F.col("job_id").isNotNull() & F.col("start_time").isNotNull()) \
        .select(*KEY, "start_time").distinct()
    p = with_previous(r, JOB, ["start_time", "run_id"], ["start_time"],
                      bucket=F.date_trunc("month", F.timestamp_millis("start_time")))
    gaps = p.where(F.col("prev_start_time").isNotNull()).withColumn("gap", F.col("start_time") - F.col("prev_start_time"))
    # The median comes from counts: first the minute-long class that holds it, then the gap in that
    # class. Neither window covers more than a job's classes or one class of it.
    counts = gaps.groupBy(*JOB, F.floor(F.col("gap") / F.lit(GAP_CLASS_MS)).alias("class"), "gap").agg(F.count("*").alias("n"))
    classes = counts.groupBy(*JOB, "class").agg(F.sum("n").alias("of_class"), F.min("gap").alias("lo"), F.max("gap").alias("hi"))
    job = Window.partitionBy(*JOB)
    classes = classes.select(
        *JOB, "class", F.sum("of_class").over(job).alias("n_gaps"), F.min("lo").over(job).alias("min_gap_ms"),
        F.max("hi").over(job).alias("max_gap_ms"), "of_class", F.sum("of_class").over(job.orderBy("class")).alias("upto"))
    middle = F.floor((F.col("n_gaps") + 1) / 2)
    holding = classes.where((F.col("upto") >= middle) & (F.col("upto") - F.col("of_class") < middle)) \
        .withColumn("nth", middle - F.col("upto") + F.col("of_class"))
    upto = F.sum("n").over(Window.partitionBy(*JOB, "class").orderBy("gap"))
    return counts.withColumn("seen", upto).join(holding, [*JOB, "class"]).where("seen >= nth").groupBy(*JOB).agg(
        F.first("n_gaps").alias("n_gaps"), F.first("min_gap_ms").alias("min_gap_ms"), F.first("max_gap_ms").alias("max_gap_ms"),
        F.min("gap").alias("median_gap_ms"))


def consecutive_failure_streaks(runs: DataFrame) -> DataFrame:
    """Longest and current streak of consecutive FAILED finished runs per job.

    Streaks are computed per (job, day) as a summary (length, all failed, leading and trailing
    failures, longest inside) and folded in day order, an associative combine that keeps a hot
    job spread over many tasks.
    """
    r = with_states(runs).where(F.col("job_id").isNotNull() & finished()) \
        .select(*KEY, "start_time", "result_state").distinct() \
        .withColumn("f", F.col("result_state").eqNullSafe("FAILED").cast("int")) \
        .withColumn("m", utc_day("start_time"))
    w = Window.partitionBy(*JOB, "m").orderBy("start_time", "run_id")
    x = r.withColumn("i", F.row_number().over(w)) \
        .withColumn("nf_before", F.sum(1 - F.col("f")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    # Failures between the same two successes share nf_before; their count is an island length.
    isl = x.groupBy(*JOB, "m", "nf_before").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("f").alias("len"),
        F.min(F.when(F.col("f") == 1, F.col("i"))).alias("first_i"), F.max(F.when(F.col("f") == 1, F.col("i"))).alias("last_i"))
    summ = isl.groupBy(*JOB, "m").agg(
        F.sum("rows").alias("n"), F.max("len").alias("longest"),
        F.max(F.when(F.col("first_i") == 1, F.col("len"))).alias("prefix"),
        F.max_by("len", "last_i").alias("tail_len"), F.max("last_i").alias("tail_i"))
    summ = summ.select(
        *JOB, "m", "n",
        F.coalesce("longest", F.lit(0)).alias("longest"),
        F.coalesce("prefix", F.lit(0)).alias("prefix"),
        F.when(F.col("tail_i") == F.col("n"), F.col("tail_len")).otherwise(F.lit(0)).alias("suffix"),
    ).withColumn("all", F.col("prefix") == F.col("n"))
    parts = summ.groupBy(*JOB).agg(
        F.sum("n").alias("n_finished"),
        F.array_sort(F.collect_list(F.struct("m", "n", "all", "prefix", "suffix", "longest"))).alias("ms"),
    )
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(True).alias("all"), F.lit(0).cast("long").alias("prefix"),
                    F.lit(0).cast("long").alias("suffix"), F.lit(0).cast("long").alias("longest"))

    def combine(a, b):
        return F.struct(
            (a["n"] + b["n"]).alias("n"),
            (a["all"] & b["all"]).alias("all"),
            F.when(a["all"], a["n"] + b["prefix"]).otherwise(a["prefix"]).alias("prefix"),
            F.when(b["all"], b["n"] + a["suffix"]).otherwise(b["suffix"]).alias("suffix"),
            F.greatest(a["longest"], b["longest"], a["suffix"] + b["prefix"]).alias("longest"),
        )

    folded = parts.withColumn("t", F.aggregate(
        F.transform("ms", lambda s: F.struct(s["n"].cast("long").alias("n"), s["all"].alias("all"),
                                             s["prefix"].cast("long").alias("prefix"),
                                             s["suffix"].cast("long").alias("suffix"),
                                             s["longest"].cast("long").alias("longest"))),
        zero, combine))
    return folded.select(*JOB, "n_finished", F.col("t.longest").cast("int").alias("longest_streak"),
                         F.col("t.suffix").cast("int").alias("current_streak"))


# ------------------------------------------------------------------ tasks
def task_runs(runs: DataFrame) -> DataFrame:
    j = run_json(runs)
    base = runs.select(*KEY, j["tasks"].alias("tasks")).distinct()
    t = base.select(*KEY, F.posexplode("tasks").alias("task_index", "t"))
    return t.select(
        *KEY, F.col("task_index").cast("int"),
        as_long(F.col("t.run_id")).alias("task_run_id"),
        F.col("t.task_key").alias("task_key"),
        F.col("t.cluster_instance.cluster_id").alias("cluster_id"),
        as_long(F.col("t.start_time")).alias("start_time"),
        as_long(F.col("t.end_time")).alias("end_time"),
        as_long(F.col("t.setup_duration")).alias("setup_duration"),
        as_long(F.col("t.execution_duration")).alias("execution_duration"),
        F.col("t.state.life_cycle_state").alias("life_cycle_state"),
        F.col("t.state.result_state").alias("result_state"),
    )


def task_dependency_depth(runs: DataFrame) -> DataFrame:
    """Longest dependency chain among a run's tasks; NULL when the dependencies form a cycle.

    Depths are resolved inside each run's task list by repeated propagation (at most one round
    per task), with higher-order array functions, so no run crosses a shuffle or Python.
    """
    j = run_json(runs)
    base = runs.select(*KEY, j["tasks"].alias("tasks")).distinct() \
        .withColumn("tasks", F.filter(F.coalesce("tasks", F.array()), lambda t: t["task_key"].isNotNull())) \
        .where(F.size("tasks") > 0)
    nodes = F.transform("tasks", lambda t: F.struct(
        t["task_key"].alias("k"),
        F.array_distinct(F.coalesce(F.transform(t["depends_on"], lambda d: d["task_key"]), F.array())).alias("deps")))
    x = base.select(*KEY, nodes.alias("raw"), F.size(nodes).alias("n_tasks"))
    keys = F.array_distinct(F.transform("raw", lambda n: n["k"]))
    # One node per distinct key; tasks sharing a key pool their dependencies, kept only when
    # they name a task of the same run.
    x = x.withColumn("nodes", F.transform(keys, lambda k: F.struct(
        k.alias("k"),
        F.filter(
            F.array_distinct(F.flatten(F.transform(F.filter("raw", lambda n: n["k"] == k), lambda n: n["deps"]))),
            lambda d: F.array_contains(keys, d)).alias("deps"))))
    # depth map: key -> depth; a node's depth is known once every dependency's depth is known.
    init = F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<int>"))

    def step(known):
        ready = F.filter("nodes", lambda n: (~F.map_contains_key(known, n["k"])) & F.forall(
            n["deps"], lambda d: F.map_contains_key(known, d)))
        newv = F.transform(ready, lambda n: F.struct(
            n["k"].alias("key"),
            (F.lit(1) + F.coalesce(F.array_max(F.transform(n["deps"], lambda d: F.element_at(known, d))), F.lit(0))
             ).alias("value")))
        return F.map_concat(known, F.map_from_entries(newv))

    n_distinct = F.size("nodes")
    # Unroll: each round resolves at least one level; loop with a bounded aggregate over the task list.
    resolved = F.aggregate(F.sequence(F.lit(1), F.greatest(n_distinct, F.lit(1))), init, lambda acc, _: step(acc))
    x = x.withColumn("depths", resolved)
    complete = F.size(F.map_keys("depths")) == n_distinct
    return x.select(*KEY, F.col("n_tasks").cast("int"),
                    F.when(complete, F.array_max(F.map_values("depths"))).cast("int").alias("depth"))
