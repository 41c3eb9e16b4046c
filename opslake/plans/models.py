"""Predict a run's duration and its chance of failing from facts known when it starts.

Both models are hierarchical group statistics learned with partial aggregations, which scale
to every job at once and need no driver-side training loop:

* duration: the median training duration of the most specific group with enough history
  among (job, trigger, run_type, task count), (job, trigger), (job), then all runs;
* failure: the failure share of (job, trigger), shrunk towards the job's share, which is
  itself shrunk towards the global share (additive smoothing), so sparse groups fall back
  gracefully.

Features are the run's workspace, job, trigger, run type and task count, all known at start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.operators.runjson import result_state, run_json
from opslake.operators.scalars import with_totals
from opslake.specs import JOB_RUNS, WS_URL

KEY = list(JOB_RUNS.keys)
FAILED_STATES = ("FAILED", "TIMEDOUT")


def finished_runs(runs: DataFrame) -> DataFrame:
    """Distinct finished runs of known jobs with start-time features and outcomes."""
    j = run_json(runs)
    r = runs.where((F.col("end_time") > 0) & F.col("start_time").isNotNull() & F.col("job_id").isNotNull())
    return r.select(
        *KEY, "start_time", "end_time", "trigger",
        F.coalesce(j["run_type"], F.lit("")).alias("run_type"),
        F.coalesce(F.size(j["tasks"]), F.lit(0)).alias("n_tasks"),
        (F.col("end_time") - F.col("start_time")).alias("duration"),
        F.coalesce(result_state(j).isin(*FAILED_STATES), F.lit(False)).cast("int").alias("failed"),
    ).distinct()


def _split(runs: DataFrame, split_ms: int) -> tuple[DataFrame, DataFrame]:
    f = finished_runs(runs)
    return f.where(F.col("start_time") < split_ms), f.where(F.col("start_time") >= split_ms)


LEVELS = [
    [WS_URL, "job_id", "trigger", "run_type", "n_tasks"],
    [WS_URL, "job_id", "trigger"],
    [WS_URL, "job_id"],
]


def predict_run_duration(runs: DataFrame, split_ms: int, min_support: int = 5) -> DataFrame:
    train, test = _split(runs, split_ms)
    pos = train.where(F.col("duration") > 0)
    glob = pos.agg(F.percentile_approx("duration", 0.5, 10_000).alias("g"))
    out = test
    for i, lvl in enumerate(LEVELS):
        m = pos.groupBy(*lvl).agg(F.percentile_approx("duration", 0.5, 10_000).alias(f"m{i}"),
                                  F.count(F.lit(1)).alias(f"n{i}"))
        m = m.where(F.col(f"n{i}") >= (min_support if i < len(LEVELS) - 1 else 1))
        out = out.join(m, [c for c in lvl], "left")
    out = with_totals(out, glob)
    pred = F.coalesce(*[F.col(f"m{i}") for i in range(len(LEVELS))], F.col("g"), F.lit(1))
    return out.select(*KEY, F.greatest(pred, F.lit(1)).cast("long").alias("predicted_ms"))


def predict_run_failure(runs: DataFrame, split_ms: int, strength: float = 10.0) -> DataFrame:
    train, test = _split(runs, split_ms)
    glob = train.agg(F.avg("failed").alias("g"))
    job = train.groupBy(WS_URL, "job_id").agg(F.sum("failed").alias("jf"), F.count(F.lit(1)).alias("jn"))
    trig = train.groupBy(WS_URL, "job_id", "trigger").agg(F.sum("failed").alias("tf"), F.count(F.lit(1)).alias("tn"))
    x = test.join(job, [WS_URL, "job_id"], "left").join(trig, [WS_URL, "job_id", "trigger"], "left")
    x = with_totals(x, glob)
    a = F.lit(strength)
    p_job = (F.coalesce("jf", F.lit(0)) + a * F.col("g")) / (F.coalesce("jn", F.lit(0)) + a)
    p_trig = (F.coalesce("tf", F.lit(0)) + a * p_job) / (F.coalesce("tn", F.lit(0)) + a)
    p = F.least(F.greatest(p_trig, F.lit(0.0)), F.lit(1.0))
    return x.select(*KEY, p.cast("double").alias("p_fail"))
