"""Compare how the sources of a corpus use words, to find those that differ from their language.

The first pass over the texts finds each language's terms that enough documents hold. These are
built into a minimal acyclic transducer: an automaton that shares beginnings and endings, and whose
arcs add up to a term's place in sorted order. It is small enough to send to every task, so the
second pass counts terms by such ordinals and shuffles numbers, not words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslake.llm.text import CodedWords, bounded_slices
from opslake.tables.fs import checkpoint_root, scratch_dir

#: ASCII letters in lower case and all non-ASCII bytes stay; every other byte parts terms.
TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
#: Terms in one transducer, which takes some 50 bytes for each; more terms are counted in further passes.
TERMS_AT_ONCE = 1_000_000
SLICE_BYTES = 16 << 20
#: Shares are whole numbers of billionths.
SHARES = 1_000_000_000
TOP_TERMS = 10


class TermTransducer:
    """The minimal automaton of sorted distinct byte strings; what its arcs add up to is a string's number."""

    def __init__(self, words: Iterable[bytes]) -> None:
        known: dict[tuple, int] = {}
        self.sizes: list[int] = []  # strings that can follow from a state
        arcs, targets, outputs, ends = [], [], [], []

        def settled(node: list) -> int:
            """The state that equals ``node``: whether a string ends here, then bytes and states in turn."""
            key = tuple(node)
            if key not in known:
                state, size = len(known), int(node[0])
                known[key] = state
                for byte, target in zip(node[1::2], node[2::2]):
                    arcs.append(state << 8 | byte)
                    targets.append(target)
                    outputs.append(size)
                    size += self.sizes[target]
                self.sizes.append(size)
                ends.append(node[0])
            return known[key]

        last, path = b"", [[False]]
        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            for byte in reversed(last[shared:]):
                below = settled(path.pop())
                path[-1] += (byte, below)
            path += [[False] for _ in word[shared:]]
            path[-1][0] = True
            last = word
        for byte in reversed(last):
            below = settled(path.pop())
            path[-1] += (byte, below)
        self.start = settled(path[0])
        # An arc that no state has ends the list, so every search finds a place.
        self.arcs, self.targets = np.array([*arcs, np.iinfo(np.int64).max]), np.array([*targets, -1], np.int32)
        self.outputs, self.ends = np.array([*outputs, 0], np.int32), np.array(ends, bool)
        del self.sizes

    def walk(self, words: pa.Array, states: np.ndarray | None = None, numbers: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """State, or -1, and number after each word, from the start or from other places."""
        states = np.full(len(words), self.start) if states is None else states.copy()
        numbers = np.zeros(len(words), np.int64) if numbers is None else numbers.copy()
        bounds = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
        data, live, k = np.frombuffer(words.buffers()[2] or b"", np.uint8), np.flatnonzero(states >= 0), 0
        while len(live := live[bounds[live] + k < bounds[live + 1]]):
            wanted = states[live] << 8 | data[bounds[live] + k]
            arc = np.searchsorted(self.arcs, wanted)
            found = self.arcs[arc] == wanted
            states[live] = np.where(found, self.targets[arc], -1)
            numbers[live] += self.outputs[arc]
            live, k = live[found], k + 1
        return states, numbers


def _term_holders(docs: DataFrame) -> DataFrame:
    """(lang, term, docs): how many documents of a language hold each term."""

    def per_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, SLICE_BYTES):
            words, lang = CodedWords.of(batch["text"], TERM_BYTES), batch["lang"].dictionary_encode()
            n = max(1, len(words.distinct))
            once = np.unique(words.text_numbers() * n + words.codes)
            pairs, holders = np.unique(lang.indices.to_numpy()[once // n].astype(np.int64) * n + once % n, return_counts=True)
            columns = [lang.dictionary.take(pa.array(pairs // n)), words.distinct.take(pa.array(pairs % n)).cast(pa.string()), pa.array(holders)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "docs"])

    found = docs.select("lang", "text").mapInArrow(per_slice, "lang string, term string, docs long")
    return found.groupBy("lang", "term").agg(F.sum("docs").alias("docs"))


def _numbered_terms(kept: DataFrame) -> DataFrame:
    """(lang, term, key, term_id): ids rise in the order of the keys, so within a language in that of the terms."""
    keyed = kept.select("lang", "term", F.concat("lang", F.lit("\0"), "term").alias("key")).checkpoint()
    parts = -(-keyed.count() // (TERMS_AT_ONCE // 4)) or 1
    return keyed.repartitionByRange(parts, "key").sortWithinPartitions("key").withColumn("term_id", F.monotonically_increasing_id()).checkpoint()


def _id_ranges(terms: DataFrame) -> Iterator[tuple[int, int]]:
    """First and last ids of runs of whole partitions, of up to ``TERMS_AT_ONCE`` terms if their sizes allow."""
    parts = terms.groupBy(F.shiftright("term_id", 33)).agg(F.min("term_id"), F.max("term_id"), F.count("*")).collect()
    run: tuple[int, int, int] | None = None
    for _, first, last, n in sorted(parts):
        if run and run[2] + n > TERMS_AT_ONCE:
            yield run[:2]
            run = None
        run = (run[0], last, run[2] + n) if run else (first, last, n)
    if run:
        yield run[:2]


def _count_terms(docs: DataFrame, terms: DataFrame, groups: list[tuple[str, str]], path: str) -> None:
    """Add (group, term_id, n) to the table in ``path`` for all ``terms`` given, through one transducer."""
    part = terms.orderBy("term_id").select("key", "term_id").toArrow()
    transducer = TermTransducer(k.encode() for k in part["key"].to_pylist())
    shared = docs.sparkSession.sparkContext.broadcast((transducer, part["term_id"].to_numpy(), groups))

    def per_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer, ids, groups = shared.value
        numbers = {g: i for i, g in enumerate(groups)}
        after_lang = transducer.walk(pa.array([f"{lang}\0" for lang, _ in groups], pa.large_string()))
        for batch in bounded_slices(batches, SLICE_BYTES):
            words = CodedWords.of(batch["text"], TERM_BYTES)
            group = np.array([numbers[g] for g in zip(batch["lang"].to_pylist(), batch["source"].to_pylist())], np.int64)
            n = max(1, len(words.distinct))
            pairs, counts = np.unique(group[words.text_numbers()] * n + words.codes, return_counts=True)
            of = pairs // n
            states, places = transducer.walk(words.distinct.take(pa.array(pairs % n)), *(x[of] for x in after_lang))
            kept = np.flatnonzero((states >= 0) & transducer.ends[states])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (of[kept], ids[places[kept]], counts[kept])], ["group", "term_id", "n"])

    found = docs.mapInArrow(per_slice, "group long, term_id long, n long").groupBy("group", "term_id").agg(F.sum("n").alias("n"))
    found.write.mode("append").parquet(path)
    shared.unpersist()


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(SHARES * counts / totals), exact for totals up to 2**48."""
    whole, rest = np.divmod(counts * 32_000, totals)
    return 1 + whole * (SHARES // 32_000) + rest * (SHARES // 32_000) // totals


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


@dataclass
class Groups:
    """The sources of each language, one after the other, with their smoothed sizes."""

    lang: np.ndarray  # number of each group's language
    totals: np.ndarray  # of each group
    lang_totals: np.ndarray

    def compared(self, term_ids: np.ndarray, row: np.ndarray, group: np.ndarray, n: np.ndarray, pairs: dict[int, np.ndarray]) -> np.ndarray:
        """Add up ``pairs`` of sources by language; returns the leading (group, term_id, value) of each group.

        Term ``row[i]`` stands ``n[i]`` times in ``group[i]``.
        """
        p = shares(n + 2, self.totals[group])
        in_lang = np.bincount(row, n, len(term_ids)).astype(np.int64)  # exact up to 2**53
        q = shares(in_lang[row] + 2, self.lang_totals[self.lang[group]])
        for lang in np.unique(self.lang[group]):
            first, last = np.searchsorted(self.lang, [lang, lang + 1])
            absent = shares(np.int64(2), self.totals[first:last])
            own = self.lang[group] == lang
            rows, at = np.unique(row[own], return_inverse=True)
            found = np.tile(absent, (len(rows), 1))
            found[at, group[own] - first] = p[own]
            sums = pairs.setdefault(int(lang), np.zeros((last - first, last - first), np.int64))
            for k in range(last - first):
                sums[k] += divergence(found[:, k : k + 1], found).sum(axis=0)
        more = np.flatnonzero(p > q)
        value = divergence(p[more], q[more])
        order = np.lexsort((term_ids[row[more]], -value, group[more]))
        ordered = group[more][order]
        top = order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < TOP_TERMS]
        return np.stack([group[more][top], term_ids[row[more]][top], value[top]])


def _comparisons(counts: DataFrame, groups: Groups) -> DataFrame:
    """(group, other, term_id, value): partial sums for pairs of sources, and candidates for leading terms."""
    shared = counts.sparkSession.sparkContext.broadcast(groups)
    names = ["group", "other", "term_id", "value"]

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, pairs = shared.value, {}
        step = max(1, (1 << 22) // len(groups.lang))
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                sizes = pc.list_value_length(batch["found"]).to_numpy()
                group, n = (x.to_numpy() for x in batch["found"].flatten().flatten())
                top = groups.compared(batch["term_id"].to_numpy(), np.repeat(np.arange(len(sizes)), sizes), group, n, pairs)
                yield pa.RecordBatch.from_arrays([pa.array(top[0]), pa.nulls(top.shape[1], pa.int64()), pa.array(top[1]), pa.array(top[2])], names)
        for lang, sums in pairs.items():
            first, n = int(np.searchsorted(groups.lang, lang)), len(sums)
            one, other = np.divmod(np.arange(n * n), n)
            yield pa.RecordBatch.from_arrays([pa.array(first + one), pa.array(first + other), pa.nulls(n * n, pa.int64()), pa.array(sums.ravel())], names)

    by_term = counts.groupBy("term_id").agg(F.collect_list(F.struct("group", "n")).alias("found"))
    return by_term.mapInArrow(per_batch, ", ".join(f"{n} long" for n in names))


def source_divergence(docs: DataFrame, least_docs: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source's words are from others' of its language.

    ``docs`` has ``text``, ``lang`` and ``source``; NULL counts as ''. Terms are runs of letters and
    non-ASCII characters, ASCII ones lower-cased. A language's vocabulary are the terms that at
    least ``least_docs`` of its documents hold. A term's share p of a source is 1 + floor(10**9 *
    (count + 2) / (all counts + 2 * vocabulary)), and shares differ by floor((p - q)**2 / (p + q)).

    Rows with ``part`` 'pair' compare a source with each other one (``item``) by the sum over the
    vocabulary. Rows with 'term' are the ten terms with the largest differences among those that the
    source uses more than its language. Ranks go by falling ``value``, then by ``item``. A source
    without terms is compared too; a language's only source has no pairs. An empty table gives an
    empty result; repeated rows count each time; other columns are ignored.

    The names of sources pass through the driver, as the result has a row for each pair of them.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    names = sorted(tuple(r) for r in docs.select("lang", "source").distinct().collect())
    terms = _numbered_terms(_term_holders(docs).where(F.col("docs") >= least_docs))
    path = scratch_dir(spark, "term-counts")
    spark.createDataFrame([], "group long, term_id long, n long").write.parquet(path)
    for first, last in _id_ranges(terms):
        _count_terms(docs, terms.where(F.col("term_id").between(first, last)), names, path)
    counts = spark.read.parquet(path)

    totals = dict(counts.groupBy("group").agg(F.sum("n")).collect())
    vocabulary = dict(terms.groupBy("lang").count().collect())
    langs = sorted({lang for lang, _ in names})
    own = np.array([totals.get(i, 0) for i in range(len(names))], np.int64)
    lang = np.array([langs.index(x) for x, _ in names], np.int64)
    smooth = np.array([2 * vocabulary.get(x, 0) for x in langs], np.int64)
    in_lang = np.zeros(len(langs), np.int64)
    np.add.at(in_lang, lang, own)
    found = _comparisons(counts, Groups(lang, own + smooth[lang], in_lang + smooth)).checkpoint()

    named = spark.createDataFrame([(i, *n) for i, n in enumerate(names)], "group long, lang string, source string")
    others = named.select(F.col("group").alias("other"), "lang", F.col("source").alias("item"))
    sums = found.where("other is not null").groupBy("group", "other").agg(F.sum("value").alias("value"))
    pairs = named.join(others, "lang").where("group <> other").join(sums, ["group", "other"], "left").na.fill(0, ["value"])
    ranked = found.where("other is null").withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(F.desc("value"), "term_id")))
    top = ranked.where(F.col("rank") <= TOP_TERMS).join(named, "group").join(terms.select("term_id", F.col("term").alias("item")), "term_id")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumns({"part": F.lit("pair"), "rank": F.row_number().over(Window.partitionBy("group").orderBy(F.desc("value"), "item"))}).select(columns).union(
        top.withColumn("part", F.lit("term")).select(columns)
    )
