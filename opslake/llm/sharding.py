"""Deal a corpus into shards in random order, with an external shuffle in two passes.

The first pass scatters rows by seeded hashes into buckets that fit in a task's memory; the
second loads each bucket, shuffles it and gives its rows their slots in the shard.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opslake.llm.text import total_bytes

BUCKET_BYTES = 24 << 20


def _winner(key: Column, n_shards: int, seed: int) -> Column:
    """Each shard draws a hash for the key; the greatest (draw, shard) wins."""

    def draw(shard: Column) -> Column:
        return F.struct(F.xxhash64(F.lit(seed), key, shard).alias("draw"), shard.alias("shard"))

    return F.array_max(F.transform(F.sequence(F.lit(0), F.lit(n_shards - 1)), draw))


def _scattered(docs: DataFrame, n_shards: int, seed: int, buckets: int) -> DataFrame:
    """Rows with their shard, their shard among one more, and their bucket in the shard."""
    key = F.col("doc_id")
    new_draw = F.xxhash64(F.lit(seed), key, F.lit(n_shards))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return docs.select(
        row,
        F.xxhash64("doc_id", "text").alias("tie_break"),
        F.pmod(F.xxhash64(F.lit(~seed), key, "text"), F.lit(buckets)).cast("int").alias("bucket"),
        _winner(key, n_shards, seed).alias("won"),
        new_draw.alias("new_draw"),
    ).select(
        "row", "tie_break", "bucket", F.col("won.shard").alias("shard"),
        F.when(F.col("new_draw") >= F.col("won.draw"), F.lit(n_shards)).otherwise(F.col("won.shard")).alias("grown_shard"),
    )


def shuffle_into_shards(docs: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All rows and columns of ``docs`` with ``shard``, ``slot`` and ``grown_shard``.

    ``shard`` depends on the doc_id, the seed and the number of shards alone. ``grown_shard`` is
    where the row would be with one shard more; it differs only for rows that move into that new
    shard, so a growing corpus is never dealt anew. ``slot`` runs from 0 without gaps in each
    shard, in an order that the seed fixes. Columns of these names are replaced. NULL and empty
    texts are rows like others. Rows with equal or NULL doc_id share a shard. An empty table gives
    an empty result.
    """
    docs = docs.drop("shard", "slot", "grown_shard")
    buckets = max(1, math.ceil(total_bytes(docs) / n_shards / bucket_bytes))
    rows = _scattered(docs, n_shards, seed, buckets)
    sizes = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("n")
    starts = sizes.select("shard", "bucket", before.alias("first_slot"))

    def shuffled(bucket: pa.Table, start: pa.Table) -> pa.Table:
        shard, number, first = (start[c][0].as_py() for c in ("shard", "bucket", "first_slot"))
        order = np.argsort(bucket["tie_break"].to_numpy(), kind="stable")  # any order of arrival gives the same result
        np.random.default_rng([seed, shard, number]).shuffle(order)  # Fisher-Yates
        slots = pa.array(first + np.arange(len(order)))
        return bucket.select(["row", "shard", "grown_shard"]).take(order).append_column("slot", slots)

    schema = StructType([rows.schema["row"]]).add("shard", "integer").add("grown_shard", "integer").add("slot", "long")
    dealt = rows.groupBy("shard", "bucket").cogroup(starts.groupBy("shard", "bucket")).applyInArrow(shuffled, schema)
    return dealt.select("row.*", "shard", "slot", "grown_shard")


def write_shards(docs: DataFrame, path: str, n_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write the shuffled shards as Parquet to the new folder ``path``, one subfolder a shard.

    Each file holds whole buckets in slot order.
    """
    shuffle_into_shards(docs, n_shards, seed, bucket_bytes).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
