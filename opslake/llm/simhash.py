"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are compared through a smaller space: the set bits of each 4-bit segment are counted,
which gives 16 coordinates from 0 to 4. The Manhattan distance of two such points never exceeds
the number of differing bits, so only points within the bit limit need an exact comparison. The
range join is a grid join: every fingerprint enters the cells around its point, half the limit
away at most, and two points within the limit always meet in a cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.components import component_labels
from opslake.llm.text import keyed, spaced_words, text_bytes, without_keys
from opslake.tables.fs import checkpoint_root

SEED = 42
SEGMENTS = 16
#: In a cell with more fingerprints than this, links are found by shared neighbours, not by pairs.
CROWDED = 96

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles; 0 without words."""
    words = spaced_words(text.lower() if text else text)
    if not words:
        return 0
    columns = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[w] for w in words]
    shingles = map(b" ".join, zip(*columns))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    lanes = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(lanes[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint) of every row; the 64 bits are held in a signed long."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in text_bytes(batch["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(per_batch, f"doc_id {id_type}, fingerprint long")


def _steps(radius: int) -> np.ndarray:
    """All moves on the grid whose absolute steps add up to ``radius`` at most."""
    found = {(0,) * SEGMENTS}
    for _ in range(radius):
        found |= {m[:i] + (m[i] + s,) + m[i + 1 :] for m in found for i in range(SEGMENTS) for s in (-1, 1)}
    return np.array(sorted(found), np.int64)


def _cells(prints: DataFrame, max_distance: int) -> DataFrame:
    """(cell, fingerprint) for every grid cell that a fingerprint enters."""
    steps = _steps((max_distance + 1) // 2)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 5 ** np.arange(SEGMENTS, dtype=np.int64)
        shifts = np.arange(0, 64, 4, dtype=np.uint64)
        for batch in batches:
            own = batch["fingerprint"].to_numpy(zero_copy_only=False)
            points = np.bitwise_count((own.view(np.uint64)[:, None] >> shifts) & np.uint64(15)).astype(np.int64)
            for step in steps:
                at = points + step
                inside = ((at >= 0) & (at <= 4)).all(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array((at @ weights)[inside]), pa.array(own[inside])], ["cell", "fingerprint"])

    return prints.mapInArrow(per_batch, "cell long, fingerprint long")


def _crowded_links(prints: np.ndarray, max_distance: int) -> np.ndarray:
    """Pairs that connect whatever lies within the limit in one crowded cell.

    For an even limit, two fingerprints within it share a value half the limit away from both, so
    linking neighbours of each such value connects the same groups as all pairs would, in time
    that grows with the cell and not with its square. An odd limit compares row by row.
    """
    if max_distance % 2:
        return np.concatenate([
            np.stack([np.full(k.sum(), p), prints[i + 1 :][k]], axis=1)
            for i, p in enumerate(prints) if (k := np.bitwise_count(prints[i + 1 :] ^ p) <= max_distance).any()
        ] or [np.empty((0, 2), np.uint64)])
    near = {0}
    for _ in range(max_distance // 2):
        near |= {x ^ (1 << i) for x in near for i in range(64)}
    centres = (prints[:, None] ^ np.fromiter(near, np.uint64)[None, :]).ravel()
    owners = np.repeat(prints, len(near))
    order = np.argsort(centres)
    same = centres[order][1:] == centres[order][:-1]
    return np.stack([owners[order][:-1][same], owners[order][1:][same]], axis=1)


def _forest(pairs: np.ndarray) -> list[tuple[int, int]]:
    """Of these links, as many as connect the same groups."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (y := above.get(x, x)) != x:
            above[x] = x = above.get(y, y)
        return x

    kept = []
    for a, b in np.unique(pairs, axis=0).tolist():
        if (x := top(a)) != (y := top(b)):
            above[max(x, y)] = min(x, y)
            kept.append((a, b))
    return kept


def _links_in(cells: np.ndarray, prints: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Verified links inside whole cells; ``cells`` is sorted."""
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    sizes = np.diff(np.r_[starts, len(cells)])
    crowded = [_crowded_links(prints[s : s + n], max_distance) for s, n in zip(starts[sizes > CROWDED], sizes[sizes > CROWDED])]
    at, found = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= CROWDED), sizes)), []
    for apart in range(1, CROWDED):
        at = at[at + apart < len(cells)]
        at = at[cells[at] == cells[at + apart]]
        if not len(at):
            break
        near = at[np.bitwise_count(prints[at] ^ prints[at + apart]) <= max_distance]
        found.append(np.stack([prints[near], prints[near + apart]], axis=1))
    pairs = np.concatenate([*found, *crowded, np.empty((0, 2), np.uint64)])
    return _forest(pairs.view(np.int64))


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """(a, b): fingerprints within ``max_distance`` bits, as many links as connect them all."""

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, own = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            cells = np.r_[cells, batch["cell"].to_numpy(zero_copy_only=False)]
            own = np.r_[own, batch["fingerprint"].to_numpy(zero_copy_only=False)]
            whole = np.searchsorted(cells, cells[-1]) if len(cells) else 0  # the last cell may go on
            if whole:
                yield _edge_batch(_links_in(cells[:whole], own[:whole].view(np.uint64), max_distance))
                cells, own = cells[whole:], own[whole:]
        if len(cells):
            yield _edge_batch(_links_in(cells, own.view(np.uint64), max_distance))

    cells = _cells(prints, max_distance)
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(per_partition, "a long, b long").distinct()


def _edge_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def near_duplicate_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Documents are linked when their fingerprints differ in ``max_distance`` bits or fewer;
    ``component_id`` is the least doc_id reachable over links. Links are sought between distinct
    fingerprints, so copies cost nothing there. NULL, empty and blank texts have fingerprint 0
    and are linked like others. A NULL doc_id keeps its row and never becomes a component_id
    unless all reachable ones are NULL. Repeated rows stay, other columns are ignored, and an
    empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    labels = component_labels(fingerprint_links(least.select("fingerprint"), max_distance)).withColumnRenamed("node", "fingerprint")
    grouped = least.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    components = grouped.groupBy("label").agg(F.min("least").alias("component_id"))
    found = grouped.join(components, "label").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """The rows of ``docs``, with all columns, that stand for their group of near duplicates.

    Of each group the row with the least doc_id stays. Rows with different texts are told apart
    also if they share a doc_id or have none; rows equal in both stay or go together.
    """
    groups = near_duplicate_groups(keyed(docs), shingle_words, max_distance)
    return without_keys(docs, groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))))
