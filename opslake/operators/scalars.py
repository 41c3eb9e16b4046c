"""Attach a one-row aggregate (a global total or default) to every row of a frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """``df`` with the columns of ``totals``, a global aggregate of exactly one row, on every row.

    The single row is broadcast, so the large side is neither shuffled nor multiplied: each of
    its rows meets exactly one row.
    """
    return df.join(F.broadcast(totals), how="left")
