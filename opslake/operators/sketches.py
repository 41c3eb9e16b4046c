"""Bounded-memory summaries that merge across partitions.

``heavy_hitters`` keeps a Misra-Gries summary of ``k`` counters per partition: each Arrow batch
is counted exactly and folded into the summary, and when more than ``k`` keys are held the
(k+1)-th largest count is subtracted from all. Summing the partitions' summaries gives, for
every key, an estimate ``est`` with ``true - n/(k+1) <= est <= true`` where ``n`` is the number
of rows, so a threshold on ``est`` separates frequent keys from rare ones with a known margin.
"""

from __future__ import annotations

import sys

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from opslake.operators.scalars import with_totals

# Functions of this module run inside tasks; ship them by value so executors need not
# have the package installed.
register_pickle_by_value(sys.modules[__name__])

SUMMARY = StructType([StructField("key", StringType()), StructField("cnt", LongType()), StructField("rows", LongType())])


def _misra_gries(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for b in batches:
            rows += len(b)
            keys = b["key"].dropna()
            if keys.empty:
                continue
            summary = summary.add(keys.value_counts(), fill_value=0).astype("int64")
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({"key": summary.index.astype(object), "cnt": summary.values.astype("int64"),
                            "rows": 0})
        yield pd.concat([out, pd.DataFrame({"key": [None], "cnt": [0], "rows": [rows]})], ignore_index=True)
    return run


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01, error: float = 0.005) -> DataFrame:
    """Keys with at least ``support * n`` rows, none below ``(support - error) * n``, counts within ``error * n``.

    Returns (key, approx_count). Summary size per partition is ``k = ceil(2 / error)``.
    """
    k = int(math.ceil(2.0 / error))
    s = df.select(F.col(column).cast("string").alias("key")).mapInPandas(_misra_gries(k), SUMMARY)
    merged = s.groupBy("key").agg(F.sum("cnt").alias("est"), F.sum("rows").alias("rows"))
    total = merged.agg(F.sum("rows").alias("n"))
    slack = 1.0 / (k + 1)
    j = with_totals(merged.where(F.col("key").isNotNull()), total)
    # Every estimate is low by at most n/(k+1); report on the lower edge, estimate at the middle.
    keep = F.col("est") >= (F.lit(support) - F.lit(slack)) * F.col("n")
    return j.where(keep & (F.col("est") > 0)).select(
        F.col("key"), (F.col("est") + F.floor(F.col("n") * F.lit(slack / 2))).cast("long").alias("approx_count"))
