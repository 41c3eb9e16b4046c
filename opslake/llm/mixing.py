"""Mix the sources of a corpus to target weights, by repeating or thinning out documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslake.llm.text import WORD_PATTERN
from opslake.tables.fs import checkpoint_root

#: Up to so many sources, their rates are broadcast (some 100 bytes each).
BROADCAST_SOURCES = 200_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: list[float], budget: float, most: float) -> DataFrame:
    """(source, source_size, target) for a table of (source, size).

    Sources in code-point order, NULL last, take ``weights`` in turn and share ``budget`` times
    all sizes by weight. A target stops at ``most`` times its source's size and the excess goes
    to the others by weight. With sources ordered by cap over weight, those that stop are the
    first ones, so running sums show where it ends: a source stops if its cap is below its share
    of what the sources before it leave.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int"))
    capped = sources.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    upto, everything = by_cap.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = budget * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(upto), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(upto), F.lit(0.0))
    level = capped.withColumn("level", left / weight_left).withColumn("stops", F.col("cap") <= F.col("level") * F.col("weight"))
    shared = F.max(F.when(~F.col("stops"), F.col("level"))).over(everything)
    return level.withColumn("shared", shared).select(
        "source", "source_size", F.when(F.col("stops"), F.col("cap")).otherwise(F.col("shared") * F.col("weight")).alias("target")
    )


def _planned(docs: DataFrame, weights: list[float], budget: float, most: float, seed: int) -> DataFrame:
    """(row, size, source_size, target, copies) for every row, itself held in ``row``."""
    checkpoint_root(docs.sparkSession)
    targets = source_targets(docs.select("source", word_count(F.col("text")).alias("size")), weights, budget, most).checkpoint()
    targets = targets.withColumnRenamed("source", "of_source")
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), word_count(F.col("text")).alias("size"))
    joined = rows.join(targets, F.col("row.source").eqNullSafe(F.col("of_source")), "left")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = F.pmod(F.xxhash64(F.lit(seed), "row.doc_id", "row.text"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return joined.select("row", "size", "source_size", "target", copies.alias("copies"))


def mixing_plan(docs: DataFrame, weights: list[float], budget: float, most: float, seed: int = 0) -> DataFrame:
    """(doc_id, size, source_size, target, copies) for every row of ``docs``.

    ``size`` is the number of words, 0 for NULL and empty texts. A document's rate is its
    source's target over the source's size; it is taken floor(rate) times, and once more if a
    seeded hash of doc_id and text falls below the fraction. Reruns agree, and so do repeated
    rows. Rows without a source form a source of their own. Sources without words have target 0
    and are left out. An empty table gives an empty result.
    """
    return _planned(docs, weights, budget, most, seed).select("row.doc_id", "size", "source_size", "target", "copies")


def mix_sources(docs: DataFrame, weights: list[float], budget: float, most: float, seed: int = 0) -> DataFrame:
    """The mixed corpus: each row of ``docs``, with all its columns, as often as the plan takes it."""
    planned = _planned(docs, weights, budget, most, seed).where("copies > 0")
    return planned.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
