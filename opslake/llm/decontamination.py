"""Find benchmark passages in training documents, also where some words were changed.

Spaced seeds: each mask picks five words out of nine or fewer and ignores the rest. Texts that
share a passage share the hash of some mask at some place, even with words changed; every hit is
then checked word by word along the line on which the two texts agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from opslake.llm.text import keyed, mixed, plain_words, text_bytes, without_keys, word_hashes

#: With these, any stretch with ten equal words and four fifths of its words equal gives a hit.
MASKS = ((0, 1, 4, 5, 7), (0, 2, 4, 5, 6), (0, 1, 2, 5, 8), (0, 1, 3, 5, 7), (0, 1, 2, 6, 8))
SPAN = 9
#: A benchmark beyond so many words is searched for in several passes over the documents.
WORDS_AT_ONCE = 4_000_000
#: Seed hits that are looked at together, and words that are compared together.
HITS_AT_ONCE = 200_000
COMPARED_AT_ONCE = 4_000_000

_MULTIPLIERS = mixed(np.arange(1, SPAN + 1, dtype=np.uint64)) | np.uint64(1)


def _seeds(words: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """(places, hashes) where all picked words are known, that is not 0."""
    n = max(0, len(words) - mask[-1])
    known = words > 0
    at = np.flatnonzero(reduce(np.logical_and, (known[o : o + n] for o in mask)))
    return at, mixed(sum(words[at + o] * _MULTIPLIERS[o] for o in mask))


def _runs(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Neighbours whose sizes add up to ``most``, or to one more's size."""
    ends = np.cumsum(sizes)
    cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, most), "right"))
    yield from (slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(sizes)]))


def _each(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` of them, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass
class BenchmarkIndex:
    """Benchmark words and, for each mask, the sorted hashes of its seeds."""

    ids: list
    words: np.ndarray
    starts: np.ndarray

    def __post_init__(self) -> None:
        self.seeds, places, before = [], [], 0
        for mask in MASKS:
            at, hashes = _seeds(self.words, mask)
            order = np.argsort(hashes, kind="stable")
            self.seeds.append((hashes[order], before))
            places.append(at[order])
            before += len(at)
        self.places = np.concatenate(places)

    def hits(self, words: np.ndarray) -> Iterator[np.ndarray]:
        """(benchmark place, text place) of equal seeds, a bounded number at a time, by text place."""
        found = []
        for mask, (hashes, before) in zip(MASKS, self.seeds):
            at, own = _seeds(words, mask)
            first = np.searchsorted(hashes, own)
            n = np.searchsorted(hashes, own, "right") - first
            found.append(np.stack([at, first + before, n])[:, n > 0])
        at, first, n = np.concatenate(found, axis=1)
        order = np.argsort(at, kind="stable")
        for run in _runs(n[order], HITS_AT_ONCE):
            some = order[run]
            yield np.stack([self.places[_each(first[some], n[some])], np.repeat(at[some], n[some])])


def longest_overlap(same: np.ndarray, least_equal: int, least_share: float) -> tuple[int, int, int] | None:
    """(start, end, equal words) of the longest stretch with so many equal words and such a share of them."""
    places = np.flatnonzero(same)
    if len(places) < least_equal:
        return None
    # From place i to place j the share is reached if surplus[i] is at most surplus[j] + 1 - least_share.
    surplus = np.arange(len(places)) - least_share * places
    lowest = np.minimum.accumulate(surplus)
    first = np.searchsorted(-lowest, -(surplus + 1 - least_share + 1e-6))
    equal = np.arange(1, len(places) + 1) - first
    sizes = np.where(equal >= least_equal, places + 1 - places[first], 0)
    last = int(np.argmax(sizes))
    if not sizes[last]:
        return None
    return int(places[first[last]]), int(places[last]) + 1, int(equal[last])


def _slices(benchmark: DataFrame, words_at_once: int) -> Iterator[tuple[list, list[bytes], list[int]]]:
    """Benchmark items as (ids, words, starts), each slice of bounded size; items are set apart."""
    ids, words, starts = [], [], []
    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        if words and len(words) > words_at_once:
            yield ids, words, starts
            ids, words, starts = [], [], []
        ids.append(row.item_id)
        starts.append(len(words))
        words += plain_words(row.text.encode()) + [b""] * SPAN
    yield ids, words, starts


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, least_equal: int = 10, least_share: float = 0.8, words_at_once: int = WORDS_AT_ONCE
) -> DataFrame:
    """(doc_id, item_id, doc_word, item_word, n_words, n_equal): passages of ``benchmark`` in ``docs``.

    A document and an item (item_id, text) share a passage if at least ``least_share`` of its words
    are equal and ``least_equal`` are; of an item with fewer words than that, all must be. Each
    passage of a document gives a row with one item that holds it, so the opening words that
    thousands of items share are reported once; items that share more than those have their own
    rows. For each document and item the longest passage is given. Words are runs of letters and digits,
    ASCII ones lower-cased. Items with fewer words than a seed spans are too short to tell from
    ordinary speech and give nothing, as do NULL and empty texts. Repeated documents each
    give their rows; of equal items one is named. Other columns are ignored.
    """
    parts = [_overlaps(docs, benchmark, *part, least_equal, least_share) for part in _slices(benchmark, words_at_once)]
    return reduce(DataFrame.unionAll, parts)


def _overlaps(
    docs: DataFrame, benchmark: DataFrame, ids: list, words: list[bytes], starts: list[int], least_equal: int, least_share: float
) -> DataFrame:
    hashes = word_hashes(words)
    hashes[np.fromiter((not w for w in words), bool, len(words))] = 0
    shared = docs.sparkSession.sparkContext.broadcast((ids, hashes, np.array([*starts, len(words)]), dict(zip(words, hashes.tolist()))))
    id_type, item_type = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    numbers = ("doc_word", "item_word", "n_words", "n_equal")

    def in_batch(index: BenchmarkIndex, vocabulary: dict[bytes, int], texts: list[bytes | None]) -> Iterator[tuple[int, ...]]:
        """(text number, item number, doc_word, item_word, n_words, n_equal)"""
        split = [plain_words(t) for t in texts]
        at = np.cumsum([0, *(len(w) + SPAN for w in split)])
        own = np.zeros(at[-1], np.uint64)
        for start, found in zip(at.tolist(), split):
            own[start : start + len(found)] = np.fromiter(map(vocabulary.get, found, repeat(0)), np.uint64, len(found))
        best: dict[tuple[int, int], tuple[int, ...]] = {}
        covered = np.zeros(len(own), bool)
        for theirs, places in index.hits(own):
            text, item = np.searchsorted(at, places, "right") - 1, np.searchsorted(index.starts, theirs, "right") - 1
            order = np.lexsort((places, theirs - places, item, text))
            lines = np.stack([text, item, theirs - places])[:, order]
            new = np.flatnonzero(np.r_[True, (lines[:, 1:] != lines[:, :-1]).any(axis=0)])
            first, last = places[order][new], places[order][np.r_[new[1:], len(order)] - 1]
            text, item, shift = lines[:, new]
            start, end = index.starts[item], index.starts[item + 1] - SPAN
            low, high = np.maximum(start, at[text] + shift), np.minimum(end, at[text + 1] - SPAN + shift)
            equal, sizes, need = np.empty(len(new), np.int64), high - low, np.clip(end - start, 1, least_equal)
            for run in _runs(sizes, COMPARED_AT_ONCE):
                whole = _each(low[run], sizes[run])
                same = own[whole - np.repeat(shift[run], sizes[run])] == index.words[whole]
                equal[run] = np.add.reduceat(same, np.cumsum(sizes[run]) - sizes[run], dtype=np.int64)
            kept = np.flatnonzero(equal >= need)
            # Lines with most equal words come first; one whose seeds all lie in passages already found adds nothing.
            for k in kept[np.argsort(-equal[kept], kind="stable")].tolist():
                t, i = int(text[k]), int(item[k])
                if covered[first[k] : last[k] + 1].all():
                    continue
                same = own[low[k] - shift[k] : high[k] - shift[k]] == index.words[low[k] : high[k]]
                if found := longest_overlap(same, int(need[k]), least_share):
                    a, b, n = found
                    begin = int(low[k] - shift[k])
                    covered[begin + a : begin + b] = True
                    if (b - a, n) > best.get((t, i), (0, 0))[-2:]:
                        best[t, i] = (begin + a - int(at[t]), int(low[k] - start[k]) + a, b - a, n)
        yield from ((*k, *v) for k, v in best.items())

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes, starts, vocabulary = shared.value
        index = BenchmarkIndex(ids, hashes, starts)
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                found = list(in_batch(index, vocabulary, text_bytes(batch["text"])))
                of = pa.array([x[0] for x in found], pa.int64())
                columns = [pa.array([x[k] for x in found], pa.int64()) for k in range(2, 6)]
                items = pa.array([index.ids[x[1]] for x in found], item_arrow)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(of), items, *columns], ["doc_id", "item_id", *numbers])

    item_arrow = to_arrow_type(benchmark.schema["item_id"].dataType)
    schema = f"doc_id {id_type}, item_id {item_type}, " + ", ".join(f"{c} long" for c in numbers)
    return docs.select("doc_id", "text").mapInArrow(per_batch, schema)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **limits: float) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text shares no passage with ``benchmark``.

    Each row is judged by its own text, also if it has no doc_id or one that other rows have too.
    """
    return without_keys(docs, benchmark_overlaps(keyed(docs), benchmark, **limits))
