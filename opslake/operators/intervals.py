"""Interval arithmetic on epoch-millisecond ranges: peak concurrency per day.

A sweep over +1/-1 boundary points would need one ordered pass per workspace. Instead the
points are netted per instant and summed per (workspace, hour); the count at an hour's start
is the running total of earlier hours (a small per-hour table), and the peak inside an hour is
that start count plus the highest running sum within the hour. Hours with no boundary points
but runs still active come from the per-hour totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opslake.functions.epoch import DAY_MS, HOUR_MS
from opslake.specs import JOB_RUNS, WS_URL

KEY = list(JOB_RUNS.keys)


def active_intervals(runs: DataFrame, as_of_ms: int) -> DataFrame:
    """[start, end) of each distinct run; unfinished runs stay active until ``as_of_ms``."""
    r = runs.where(F.col("start_time").isNotNull()).select(*KEY, "start_time", "end_time").distinct()
    end = (
        F.when(F.col("end_time") > F.col("start_time"), F.col("end_time"))
        .when(F.col("end_time").isNull() | (F.col("end_time") == 0), F.lit(as_of_ms))
    )
    return r.select(WS_URL, F.col("start_time").alias("s"), end.alias("e")).where(F.col("e") > F.col("s"))


def concurrent_peak(runs: DataFrame, as_of_ms: int) -> DataFrame:
    """Largest number of simultaneously active runs per workspace and UTC day (peak >= 1).

    The sweep runs per (workspace, hour), so a task holds one hour of one workspace's boundary
    points; each day's peak is the greatest of its hours' peaks.
    """
    iv = active_intervals(runs, as_of_ms)
    pts = iv.select(WS_URL, F.col("s").alias("t"), F.lit(1).alias("d")).unionByName(
        iv.select(WS_URL, F.col("e").alias("t"), F.lit(-1).alias("d")))
    net = pts.groupBy(WS_URL, "t").agg(F.sum("d").alias("d")).withColumn("h", F.floor(F.col("t") / F.lit(HOUR_MS)))
    w = Window.partitionBy(WS_URL, "h").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    within = net.withColumn("run", F.sum("d").over(w)).groupBy(WS_URL, "h").agg(
        F.sum("d").alias("delta"), F.max("run").alias("max_run"), F.min("t").alias("first_t"))
    # Every hour from a workspace's first point to its last carries the count at its start.
    span = net.groupBy(WS_URL).agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
    hours = span.select(WS_URL, F.explode(F.sequence("lo", "hi")).alias("h"))
    x = hours.join(within, [WS_URL, "h"], "left")
    wh = Window.partitionBy(WS_URL).orderBy("h").rowsBetween(Window.unboundedPreceding, -1)
    x = x.withColumn("at_start", F.coalesce(F.sum("delta").over(wh), F.lit(0)))
    # The count at the hour's first instant already includes any boundary point exactly there.
    start_point = F.col("first_t") == F.col("h") * F.lit(HOUR_MS)
    at_hour_start = F.when(F.coalesce(start_point, F.lit(False)), F.lit(None)).otherwise(F.col("at_start"))
    x = x.withColumn("peak", F.greatest(at_hour_start, F.col("at_start") + F.col("max_run")))
    day = F.floor(F.col("h") * F.lit(HOUR_MS) / F.lit(DAY_MS)).cast("int")
    return x.groupBy(WS_URL, F.date_from_unix_date(day).alias("day")).agg(F.max("peak").cast("int").alias("peak")) \
        .where(F.col("peak") >= 1)
