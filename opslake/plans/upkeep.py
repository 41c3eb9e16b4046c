"""Care for a long-lived runs table: what its next export has to fetch, and repairs of old rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opslake.functions.epoch import DAY_MS, epoch_ms
from opslake.functions.hosts import workspace_url
from opslake.functions.jsonv import json_type, typed_text
from opslake.operators.keys import nullsafe_on
from opslake.specs import JOB_RUNS, JSON, WS_URL
from opslake.tables.store import KeyedTable


def backfill_plan(workspaces: DataFrame, loads: DataFrame, runs: DataFrame, complete_until_ms: int, as_of_ms: int) -> DataFrame:
    """Per workspace, the days its next export at ``as_of_ms`` has to look back.

    That reaches the first moment since ``complete_until_ms`` whose run starts no successful load
    covered, and the start of every stored run that was unfinished when last seen. ``last_n_days`` is
    NULL where neither exists. ``uncovered_ms`` is the time in all gaps together.
    """
    urls = workspaces.select(workspace_url("host").alias(WS_URL)).distinct()
    started = epoch_ms("started_at")
    covered = loads.where("kind = 'job_runs' and status = 'SUCCEEDED'").select(
        workspace_url("host").alias(WS_URL),
        F.when(F.col("last_n_days") > 0, started - F.col("last_n_days").cast("long") * DAY_MS).otherwise(complete_until_ms).alias("since"),
        started.alias("until"))

    def clipped(name: str):
        return F.least(F.greatest(name, F.lit(complete_until_ms)), F.lit(as_of_ms))

    ends = urls.select(WS_URL, F.lit(as_of_ms).alias("since"), F.lit(as_of_ms).alias("until"))
    windows = covered.where("until is not null").select(WS_URL, clipped("since").alias("since"), clipped("until").alias("until")).unionByName(ends)
    # A workspace has as many windows as it had exports, so each fits one task.
    before = Window.partitionBy(WS_URL).orderBy("since", "until").rowsBetween(Window.unboundedPreceding, -1)
    reached = windows.withColumn("reached", F.coalesce(F.max("until").over(before), F.lit(complete_until_ms)))
    gaps = reached.groupBy(WS_URL).agg(
        F.sum(F.greatest(F.col("since") - F.col("reached"), F.lit(0))).alias("uncovered_ms"),
        F.min(F.when(F.col("since") > F.col("reached"), F.col("reached"))).alias("first_gap"))

    unfinished = runs.where("start_time is not null and coalesce(end_time, 0) = 0").groupBy(*JOB_RUNS.keys).agg(F.min("start_time").alias("start")) \
        .groupBy(WS_URL).agg(F.count("*").alias("n_unfinished"), F.min("start").alias("first_unfinished"))
    earliest = F.least("first_gap", "first_unfinished")
    days = F.greatest(F.ceil((F.lit(as_of_ms) - earliest) / DAY_MS), F.lit(1))
    same = nullsafe_on([WS_URL])
    found = urls.join(gaps.withColumnRenamed(WS_URL, f"__k_{WS_URL}"), same).drop(f"__k_{WS_URL}") \
        .join(unfinished.withColumnRenamed(WS_URL, f"__k_{WS_URL}"), same, "left")
    return found.select(
        WS_URL, "uncovered_ms", "first_gap", F.coalesce("n_unfinished", F.lit(0)).alias("n_unfinished"),
        F.when(earliest.isNotNull(), days).cast("long").alias("last_n_days"))


def repair_runs(table: KeyedTable, added: Sequence[str]) -> None:
    """Fill the ``added`` text columns of old rows from their raw records, and leave one row for each run.

    Of several rows under one key the one that ended last stays; among equals, the least in column
    order, NULL smallest. Rows without a run id may be different runs, so of those only wholly
    equal ones become one. A second repair changes nothing.
    """
    visible = table.spec.columns

    def repaired(stored: DataFrame) -> DataFrame:
        parsed = table.with_json(stored)
        text = {n: F.coalesce(n, F.when(json_type(JSON, n) == "STRING", typed_text(JSON, n))) for n in added}
        rows = parsed.withColumns(text).drop(JSON)
        # NULL sorts first, and the complement turns the order of end times around.
        last = F.struct(F.col("end_time").isNull(), F.bitwise_not("end_time"), *visible, *[c for c in stored.columns if c not in visible])
        whole = F.when(F.col("run_id").isNull(), F.sha2(F.to_json(F.struct(*visible)), 256))
        best = rows.groupBy(*[F.col(k).alias(f"__{k}") for k in JOB_RUNS.keys], whole.alias("__whole")).agg(F.min(last).alias("r"))
        return best.select(*[F.col("r")[c].alias(c) for c in stored.columns])

    table.rewrite(repaired)
