"""Prepare a corpus for training: drop toxic documents, near duplicates and benchmark leaks, mix
the sources to their target weights and deal the rest into shuffled shards.

``run(spark, folder)`` applies the stages to the folder's ``documents``. Each stage's result is
written as Parquet under the shared checkpoint folder and read again as the next one's input.

Every stage judges rows by their own texts. Rows with a NULL doc_id, or with one that other rows have
too, are documents like others; NULL and empty texts are neither toxic nor leaks and count as near
duplicates of each other. Rows equal in doc_id and text stay or go together. An empty table gives an
empty result, and further columns are carried along whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslake.llm import queries as settings
from opslake.llm.decontamination import without_benchmark
from opslake.llm.mixing import mix_sources
from opslake.llm.sharding import shuffle_into_shards
from opslake.llm.simhash import one_of_each_group
from opslake.llm.toxicity import learn_toxicity, without_toxic
from opslake.tables.fs import scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model learned from the folder's ``labels`` doesn't take for toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return without_toxic(docs, learn_toxicity(docs, labels.where(~settings.held_out())), settings.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_group(docs, settings.SHINGLE_WORDS, settings.MAX_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with the folder's ``benchmark``."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or thinned out until their sources have their target weights."""
    return mix_sources(docs, settings.SOURCE_WEIGHTS, settings.MIX_BUDGET, settings.MOST_REPEATS)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their shard and their slot in it, in random order."""
    return shuffle_into_shards(docs, settings.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
