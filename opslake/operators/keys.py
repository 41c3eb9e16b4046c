"""Key handling where NULL equals NULL, the way stored tables compare their keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ARRIVAL_ORDER = ("fetched_at", "request_no", "pos")


def key_frame(df: DataFrame, keys: Sequence[str], prefix: str = "__k_") -> DataFrame:
    """The key columns of ``df`` renamed with ``prefix`` so they can be joined back unambiguously."""
    return df.select([F.col(k).alias(prefix + k) for k in keys])


def nullsafe_on(keys: Sequence[str], prefix: str = "__k_") -> Column:
    """Join condition ``k <=> prefix k`` over all keys (hash-joinable, NULL matches NULL)."""
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(prefix + k))
        cond = c if cond is None else cond & c
    return cond


def without_keys_of(df: DataFrame, other: DataFrame, keys: Sequence[str], broadcast: bool = False) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``other`` (NULL-safe anti-join).

    ``broadcast`` may only be set by callers that have bounded the size of ``other``.
    """
    k = key_frame(other, keys).distinct()
    if broadcast:
        k = F.broadcast(k)
    return df.join(k, nullsafe_on(keys), "left_anti")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per key: the row greatest in ``order`` (the last arrival).

    A ``row_number() == 1`` filter lets Spark plan a per-partition group limit before the
    shuffle, so only candidate winners cross the network.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def replace_by_key(stored: DataFrame, latest: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Merge: every stored row whose key arrives is replaced by the arriving row; others stay.

    ``latest`` must hold one row per key. Identical repeated stored rows of an untouched key
    stay as they are.
    """
    kept = without_keys_of(stored.select(*columns), latest, keys)
    return kept.unionByName(latest.select(*columns))
