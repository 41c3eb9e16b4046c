"""Draw the documents that resemble a target corpus, by importance weights of hashed word n-grams.

Each feature, a run of one or more words, falls into a bucket by its CRC-32. How much more often the
target has features of a bucket than the corpus is that bucket's gain; a document's weight is the
mean gain of its features. Adding seeded Gumbel noise to the weights and taking the highest scores
draws documents without replacement, each in proportion to its weight.

CRC-32 is linear: apart from a constant for the length, it is the XOR of what each byte contributes,
which depends only on the byte and its distance from the end. A table of these contributions hashes
all features of many texts at once with numpy.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslake.llm.text import PLAIN_BYTES, bounded_slices, text_bytes
from opslake.tables.fs import checkpoint_root

#: Bytes that the table of contributions reaches back from the end; longer spans are folded in blocks of it.
REACH = 256
#: Bytes of spans that are hashed at a time, few enough for the processor's cache.
BYTES_AT_ONCE = 1 << 19


def _moved_on(registers: np.ndarray) -> np.ndarray:
    """CRC registers after one more zero byte."""
    return registers >> np.uint32(8) ^ _BYTES[registers & np.uint32(255)]


_BYTES = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
_BYTES ^= _BYTES[0]


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contributions by distance and byte, constants by length, and what REACH bytes more make of each register byte."""
    by_distance, constants = np.empty((REACH, 256), np.uint32), np.empty(REACH + 1, np.uint32)
    by_distance[0], constants[0] = _BYTES, 0xFFFFFFFF
    for k in range(1, REACH):
        by_distance[k] = _moved_on(by_distance[k - 1])
    for k in range(REACH):
        constants[k + 1] = _moved_on(constants[k : k + 1])[0]
    folds = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(REACH):
        folds = _moved_on(folds)
    return by_distance, constants, folds


_BY_DISTANCE, _CONSTANTS, _FOLDS = _tables()


def _crc_of_blocks(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """XOR of the contributions of each block's bytes; blocks have 1 to REACH of them."""
    first = np.cumsum(sizes) - sizes
    each = np.arange(sizes.sum())
    bytes_at = data[each + np.repeat(starts - first, sizes)]
    distance = np.repeat(first + sizes - 1, sizes) - each
    return np.bitwise_xor.reduceat(_BY_DISTANCE.ravel()[distance << 8 | bytes_at], first)


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``data``, a byte array; no span is empty."""
    sizes = ends - starts
    head = (sizes - 1) % REACH + 1  # what is left before whole blocks of REACH bytes
    registers, upto = _CONSTANTS[head], np.cumsum(head)
    cuts = np.searchsorted(upto, np.arange(0, upto[-1] if len(upto) else 0, BYTES_AT_ONCE), "right")
    for a, b in zip(cuts, [*cuts[1:], len(starts)]):
        if b > a:
            registers[a:b] ^= _crc_of_blocks(data, starts[a:b], head[a:b])
    at, longer = starts + head, np.flatnonzero(sizes > head)
    while len(longer):
        moved = [_FOLDS[k][registers[longer] >> np.uint32(8 * k) & np.uint32(255)] for k in range(4)]
        blocks = _crc_of_blocks(data, at[longer], np.full(len(longer), REACH))
        registers[longer] = np.bitwise_xor.reduce([*moved, blocks])
        at[longer] += REACH
        longer = longer[at[longer] < ends[longer]]
    return ~registers


def hashed_features(texts: list[bytes | None], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text; then of each feature, its text's number and its bucket."""
    data = np.frombuffer(b" ".join([b"", *(t or b"" for t in texts)]).translate(PLAIN_BYTES), np.uint8)
    word = data != 32
    edges = np.flatnonzero(word[1:] != word[:-1]) + 1
    starts, ends = edges[::2], np.r_[edges[1::2], len(data)][: len(edges[::2])]
    text_ends = np.cumsum([len(t or b"") + 1 for t in texts], dtype=np.int64)
    upto = np.searchsorted(starts, text_ends, "right")
    n_words = np.diff(upto, prepend=0)
    # With one space before each word and no more, a run of words is one span of bytes.
    data, ends = data[word | np.r_[word[1:], False]], np.cumsum(ends - starts + 1)
    starts = np.r_[0, ends[:-1]] + 1 if len(ends) else ends
    text, last = np.repeat(np.arange(len(texts)), n_words), np.repeat(upto, n_words)
    found = []
    for more in range(longest):
        first = np.flatnonzero(np.arange(len(starts)) + more < last)
        found.append((text[first], span_crcs(data, starts[first], ends[first + more]) % np.uint32(buckets)))
    return n_words, *map(np.concatenate, zip(*found))


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in bounded_slices(batches, BYTES_AT_ONCE):
            counts += np.bincount(hashed_features(text_bytes(batch["text"]), longest, buckets)[2], minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in docs.select("text").mapInArrow(per_task, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def target_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more often the target has each bucket's features."""
    s, t = corpus.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weighted(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """(doc_id, n_words, n_features, weight) for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def per_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, BYTES_AT_ONCE):
            n_words, text, bucket = hashed_features(text_bytes(batch["text"]), longest, len(shared.value))
            n = np.bincount(text, minlength=batch.num_rows)
            total = np.bincount(text, shared.value[bucket], batch.num_rows).astype(np.int64)  # whole numbers up to 2**53 are exact
            columns = [batch["doc_id"], *map(pa.array, (n_words, n, total // np.maximum(n, 1)))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(per_slice, f"doc_id {id_type}, n_words long, n_features long, weight long")


def resampling_scores(
    docs: DataFrame, target: DataFrame, percent: int, least_words: int = 20, longest: int = 2, buckets: int = 10_000, seed: int = 0
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs`` (doc_id, text).

    Features are all runs of 1 to ``longest`` words, which are runs of letters and digits, ASCII
    ones lower-cased. ``weight`` is the mean gain of a document's features in thousandths, 0 without
    any, learned from all of ``docs`` and all of ``target`` (text). ``score`` adds noise that the
    seed and the doc_id fix. Of the documents with ``least_words`` words or more, ``percent`` in a
    hundred are drawn, those with the highest scores, then the smallest doc_ids; ``rank`` is their
    place from 1, and NULL for all others. NULL and empty texts have no words. A missing doc_id
    counts as an empty one and comes last among equal scores. Repeated rows are ranked one after the
    other. An empty table gives an empty result; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    gains = target_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.ln(-F.ln(uniform)))
    scored = _weighted(docs, gains, longest).select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"),
        (F.col("n_words") >= least_words).alias("__long"), F.monotonically_increasing_id().alias("__row"),
    ).checkpoint()
    drawn = scored.where("__long").count() * percent // 100
    order = [F.desc("__long"), F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("__row")]
    # An id in the sorted table is the number of its partition and its place there.
    placed = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("__at", 33)
    sizes = placed.groupBy(part.alias("__part")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("__part")) - F.col("n")
    rank = F.col("__before") + F.col("__at") - F.shiftleft("__part", 33) + 1
    ranked = placed.withColumn("__part", part).join(F.broadcast(sizes.select("__part", before.alias("__before"))), "__part")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))


def resampled(docs: DataFrame, target: DataFrame, percent: int, **settings: int) -> DataFrame:
    """The rows of ``docs``, with all columns, whose doc_id ``resampling_scores`` draws."""
    drawn = resampling_scores(docs, target, percent, **settings).where("rank is not null")
    return docs.join(drawn.select(F.col("doc_id").alias("__drawn")), F.col("doc_id").eqNullSafe(F.col("__drawn")), "left_semi")
