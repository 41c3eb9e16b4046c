"""Named corpus jobs over the tables of a folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.llm.decontamination import benchmark_overlaps
from opslake.llm.licenses import license_scan
from opslake.llm.mixing import mixing_plan
from opslake.llm.quality import quality_report
from opslake.llm.resampling import resampling_scores
from opslake.llm.sharding import write_shards
from opslake.llm.simhash import near_duplicate_groups
from opslake.llm.source_audit import source_divergence
from opslake.llm.substrings import without_repeated_passages
from opslake.llm.token_counts import token_counts
from opslake.llm.token_ids import read_token_ids, write_token_ids
from opslake.llm.toxicity import learn_toxicity, toxicity_scores
from opslake.tables.fs import scratch_dir

SHINGLE_WORDS, MAX_BITS = 3, 2
SHARDS = 40
SOURCE_WEIGHTS, MIX_BUDGET, MOST_REPEATS = (3.0, 1.0, 2.0), 1.5, 2.0
TOXIC_FROM = 0.3
TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
END_ID = 2
DRAWN_PERCENT, DRAW_SEED = 25, 7
REPEATED_WORDS = 35


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of their id, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near duplicates."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands in the shuffled shards, read back from the written files."""
    path = scratch_dir(spark, "shards")
    write_shards(_table(spark, folder, "documents"), path, SHARDS)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    return spark.read.parquet(path).select(
        "doc_id", size.alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), F.col("shard").cast("int").alias("shard"), "slot", "grown_shard",
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, from a model that never saw the held-out quarter."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scores = toxicity_scores(docs, learn_toxicity(docs, labels.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    found = license_scan(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.col("phrase_labels").alias("base_labels"), "labels", "score", "spans",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, and its source's target."""
    plan = mixing_plan(_table(spark, folder, "documents"), SOURCE_WEIGHTS, MIX_BUDGET, MOST_REPEATS)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return quality_report(_table(spark, folder, "documents"), with_text=False)


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of tokens, and whether it exceeds a context window."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_counts(_table(spark, folder, "documents"), file).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages that stand in documents, also with a few words changed."""
    return benchmark_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that stand elsewhere too."""
    left = without_repeated_passages(_table(spark, folder, "documents"), REPEATED_WORDS)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in the token files, with a checksum of its ids as the files give them."""
    path = scratch_dir(spark, "token-ids")
    write_token_ids(_table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)
    ids = read_token_ids(spark, path)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of each source are from those of the other sources of its language."""
    return source_divergence(_table(spark, folder, "documents"))


def target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Which quarter of the documents to take for a corpus that resembles the benchmark."""
    return resampling_scores(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), DRAWN_PERCENT, seed=DRAW_SEED)
