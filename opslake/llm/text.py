"""Word splitting and rolling hashes shared by the text operators; they run inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII letters in lower case, digits and all non-ASCII bytes stay; every other byte parts words.
PLAIN_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: Words of a text column, as ``spaced_words`` counts them.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes | None]:
    """UTF-8 bytes of each text; NULL stays None."""
    return column.cast(pa.binary()).to_pylist()


def bounded_slices(batches: Iterator[pa.RecordBatch], most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of one row, or of more whose texts take up to ``most_bytes``."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(ends):
            before = int(ends[first - 1]) if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
            yield batch.slice(first, last - first)
            first = last


def spaced_words(text: bytes | None) -> list[bytes]:
    """Maximal runs of bytes other than ASCII white space."""
    return text.split() if text else []


def plain_words(text: bytes | None) -> list[bytes]:
    """Maximal runs of digits, ASCII letters (lower-cased) and non-ASCII characters."""
    return text.translate(PLAIN_BYTES).split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash for each run of ``width`` consecutive word hashes."""
    n = len(hashes)
    if n < width:
        return np.empty(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * np.cumprod(np.full(n, _BASE, np.uint64)), out=sums[1:])
    back = np.cumprod(np.full(n - width + 1, _BASE_INVERSE, np.uint64))
    return mixed((sums[width:] - sums[:-width]) * back)


class WordTable:
    """What ``find`` gives for each word, found once and held while the word keeps coming.

    Words not met for long are forgotten, so that the table takes some ``most_bytes`` at most.
    """

    def __init__(self, find: Callable[[list], Iterable], most_bytes: int = 112 << 20) -> None:
        self.find, self.most_bytes = find, most_bytes
        self.held, self.older, self.size = {}, {}, 0

    def _add(self, words: list, found: list) -> None:
        self.held.update(zip(words, found))
        self.size += 100 * len(words) + sum(map(getsizeof, words)) + sum(map(getsizeof, found))

    def of(self, words: list) -> list:
        """The finding for each of ``words``, which may repeat."""
        if self.size > self.most_bytes // 2:
            self.held, self.older, self.size = {}, self.held, 0
        missing = [w for w in dict.fromkeys(words) if w not in self.held]
        known = [w for w in missing if w in self.older]
        self._add(known, [self.older[w] for w in known])
        new = [w for w in missing if w not in self.older]
        self._add(new, list(self.find(new)))
        return [self.held[w] for w in words]


@dataclass
class CodedWords:
    """Words of several texts as numbers into a list of the distinct ones."""

    distinct: pa.Array  # large strings
    codes: np.ndarray
    ends: np.ndarray  # of each text's words in ``codes``

    @classmethod
    def of(cls, texts: pa.Array, table: bytes | None = None) -> CodedWords:
        """Words between ASCII white space, after each byte was replaced by ``table``."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if table:
            bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = (texts.buffers()[2] or pa.py_buffer(b"")).slice(bounds[0], bounds[-1] - bounds[0]).to_pybytes().translate(table)
            texts = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds - bounds[0]), pa.py_buffer(data))
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        codes, sizes = coded.indices.to_numpy(), pc.list_value_length(split).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        if len(blank := np.flatnonzero(pc.binary_length(coded.dictionary).to_numpy() == 0)):  # white space at a text's start or end
            word = codes != blank[0]
            codes, ends = codes[word], np.r_[0, np.cumsum(word)][ends]
        return cls(coded.dictionary, codes, ends)

    def text_numbers(self) -> np.ndarray:
        """The number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.ends)), np.diff(self.ends, prepend=0))


def keyed(docs: DataFrame) -> DataFrame:
    """(doc_id, text) whose doc_id also holds a hash of the text, so that rows without an id, or with equal ones, differ. Those without an id come last."""
    key = F.struct(F.isnull("doc_id").alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    return docs.select(key.alias("doc_id"), "text")


def without_keys(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all columns, but for those that ``keyed`` gives a doc_id of ``gone``."""
    gone = gone.select(F.col("doc_id.id").alias("__id"), F.col("doc_id.text_hash").alias("__text_hash")).distinct()
    same = docs["doc_id"].eqNullSafe(F.col("__id")) & (F.xxhash64(docs["text"]) == F.col("__text_hash"))
    return docs.join(gone, same, "left_anti")


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text, 0 for NULL."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def total_bytes(docs: DataFrame, text: str = "text") -> int:
    """UTF-8 bytes of all texts, which decides how many groups a job deals them into."""
    return docs.agg(F.sum(text_size(F.col(text)))).first()[0] or 0
