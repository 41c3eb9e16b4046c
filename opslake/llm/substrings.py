"""Remove long word sequences that stand more than once in a corpus.

Every text's non-overlapping blocks of half a window are the anchors. Any repeated window holds a
whole block of its own text, so its copy holds the same words at some place: rolling hashes of
every place are probed against the anchors, and only around hits are whole windows compared.
Neighbouring repeated windows make up the maximal repeats.

Texts are dealt into groups of bounded size. What a group sends to be compared are its distinct
hashes, sorted and packed, so a passage that fills half the corpus counts once for each group, and
what comes back is one bit for each. In a large corpus the hashes are compared in more ranges than a
group should send messages to. They then travel in steps: each step merges what some groups sent
for a wide range and passes it on to narrower ones, so the number of messages grows with the corpus
and not with its square. All steps read the same dealt-out texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.text import mixed, spaced_words, text_bytes, total_bytes, window_hashes, word_hashes

GROUP_BYTES = 10 << 20
#: Distinct hashes that are compared in one task, about; six bytes of text give one at most.
RANGE_BYTES = 12 << 20
#: Ranges that one group sends messages to, at most; each still holds some hundred hashes.
FAN_OUT = 2000
ANCHORS, WINDOWS = 0, 1
#: Bits of a hash that are sent. Anchors may match by chance, as whole windows are compared after;
#: windows are sent with 32 bits of a second hash.
BITS = {ANCHORS: 46, WINDOWS: 62}
MESSAGE = "range long, group long, hashes binary, checks binary"
ANSWER = "group long, kind int, range long, n long, bits binary"


def _packed(values: np.ndarray) -> bytes:
    """Sorted numbers as steps, laid out by byte, which leaves the upper bytes to compression."""
    return np.diff(values, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


@dataclass
class Hashes:
    """Distinct hashes in order, and which of them each row they were made from has.

    Two marks follow the bits of each hash: it stands at several places, and one of them is marked.
    """

    values: np.ndarray
    checks: np.ndarray  # second hashes, or none
    which: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, checks: np.ndarray) -> Hashes:
        """Merge rows of equal hashes, given with their marks."""
        hashes = values >> np.uint64(2)
        order = np.lexsort((checks, hashes)) if len(checks) else np.argsort(hashes, kind="stable")
        hashes, values, checks = hashes[order], values[order], checks[order] if len(checks) else checks
        new = np.ones(len(values), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        if len(checks):
            new[1:] |= checks[1:] != checks[:-1]
        starts = np.flatnonzero(new)
        which = np.empty(len(values), np.int64)
        which[order] = np.cumsum(new) - 1
        merged = np.bitwise_or.reduceat(values, starts) if len(starts) else values
        merged |= (np.diff(starts, append=len(values)) > 1).astype(np.uint64) << np.uint64(1)
        return cls(merged, checks[starts] if len(checks) else checks, which)

    @classmethod
    def received(cls, messages: pa.Table) -> Hashes:
        return cls.of(
            np.concatenate([_unpacked(m) for m in messages["hashes"].to_pylist()]),
            np.frombuffer(b"".join(messages["checks"].to_pylist()), np.uint32),
        )

    def repeated(self) -> np.ndarray:
        """Whether each distinct hash stands at two places or more, one of them marked."""
        return self.values & np.uint64(3) == 3

    def messages(self, sender: int, kind: int, first: int, width: int, ranges: int) -> pa.Table:
        """One row for each of ``width`` ranges from ``first`` on that has hashes; ``ranges`` share out all hashes."""
        edges = [(r << BITS[kind]) // ranges << 2 for r in range(first + 1, first + width)]
        bounds = [0, *np.searchsorted(self.values, np.array(edges, np.uint64)).tolist(), len(self.values)]
        rows = [(first + i, a, b) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]
        return pa.table({
            "range": pa.array([r for r, _, _ in rows], pa.int64()),
            "group": pa.array([sender] * len(rows), pa.int64()),
            "hashes": pa.array([_packed(self.values[a:b]) for _, a, b in rows], pa.binary()),
            "checks": pa.array([self.checks[a:b].tobytes() for _, a, b in rows], pa.binary()),
        })

    def answers(self, messages: pa.Table, kind: int, repeated: np.ndarray) -> pa.Table:
        """One bit for each hash of the messages that these hashes were received from."""
        sizes = [len(m) // 8 for m in messages["hashes"].to_pylist()]
        split = np.split(repeated[self.which], np.cumsum(sizes)[:-1])
        return pa.table({
            "group": messages["group"],
            "kind": pa.array([kind] * len(sizes), pa.int32()),
            "range": messages["range"],
            "n": pa.array(sizes, pa.int64()),
            "bits": pa.array([np.packbits(b).tobytes() for b in split], pa.binary()),
        })


def _answer(answers: pa.Table, kind: int) -> np.ndarray:
    """One bit for each distinct hash of a sender, from the answers of all ranges."""
    rows = sorted((r["range"], r["n"], r["bits"]) for r in answers.to_pylist() if r["kind"] == kind)
    return np.concatenate([np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool) for _, n, b in rows] or [np.empty(0, bool)])


def steps_to(ranges: int, fan_out: int) -> tuple[int, int]:
    """In how many steps messages reach so many ranges, and how many ranges each step parts a range into."""
    steps = 1
    while fan_out**steps < ranges:
        steps += 1
    return steps, min(fan_out, int(np.ceil(ranges ** (1 / steps))))


def compared(messages: DataFrame, kind: int, senders: int, width: int, steps: int, done: int = 1) -> DataFrame:
    """An answer for every message, which has reached one of ``width ** done`` ranges after ``done`` steps.

    Before the last step, up to ``width`` senders' messages for one range are merged, so that what
    is passed on is about as much as one of them sent in all.
    """

    def compare(received: pa.Table) -> pa.Table:
        hashes = Hashes.received(received)
        return hashes.answers(received, kind, hashes.repeated())

    if done == steps:
        return messages.groupBy("range").applyInArrow(compare, ANSWER)

    def pass_on(received: pa.Table) -> pa.Table:
        first = received["range"][0].as_py() * width
        return Hashes.received(received).messages(received["relay"][0].as_py(), kind, first, width, width ** (done + 1))

    def pass_back(received: pa.Table, answers: pa.Table) -> pa.Table:
        return Hashes.received(received).answers(received, kind, _answer(answers, kind))

    relays = -(-senders // width)  # for each range
    relay = F.col("range") * relays + F.floor(F.pmod("group", F.lit(senders)) / width)
    by_relay = messages.withColumn("relay", relay).groupBy("relay")
    answers = compared(by_relay.applyInArrow(pass_on, MESSAGE), kind, relays, width, steps, done + 1)
    return by_relay.cogroup(answers.groupBy("group")).applyInArrow(pass_back, ANSWER)


class Group:
    """The texts of one group, their words' hashes one after the other."""

    def __init__(self, texts: list[bytes | None], window: int) -> None:
        self.words = [spaced_words(t) for t in texts]
        self.window, self.block = window, (window + 1) // 2
        self.ends = np.cumsum([len(w) for w in self.words], dtype=np.int64)
        self.starts = np.r_[0, self.ends[:-1]].astype(np.int64)
        self.hashes = word_hashes([w for words in self.words for w in words])

    def _at(self, width: int) -> np.ndarray:
        """Places from which ``width`` words of one text follow."""
        spare = np.repeat(self.ends, self.ends - self.starts) - np.arange(len(self.hashes))
        return np.flatnonzero(spare >= width)

    def anchors(self) -> tuple[np.ndarray, Hashes]:
        """All places and their hashes; blocks are marked."""
        at = self._at(self.block)
        first = np.repeat(self.starts, self.ends - self.starts)[at]
        hashes = window_hashes(self.hashes, self.block)[at] >> np.uint64(64 - BITS[ANCHORS])
        return at, Hashes.of(hashes << np.uint64(2) | ((at - first) % self.block == 0).astype(np.uint64), np.empty(0, np.uint32))

    def windows(self, anchor_bits: np.ndarray) -> tuple[np.ndarray, Hashes]:
        """Places of windows that hold an anchor hit, and their hashes, all marked."""
        at, places = self.anchors()
        hits = np.zeros(len(self.hashes) + 1, np.int64)
        hits[at + 1] = anchor_bits[places.which]
        hits = np.cumsum(hits)
        whole = self._at(self.window)
        whole = whole[hits[whole + self.window - self.block + 1] > hits[whole]]
        hashes = window_hashes(self.hashes, self.window)[whole] >> np.uint64(64 - BITS[WINDOWS])
        checks = window_hashes(mixed(self.hashes), self.window)[whole] >> np.uint64(32)
        return whole, Hashes.of(hashes << np.uint64(2) | np.uint64(1), checks.astype(np.uint32))


def without_repeated_passages(
    docs: DataFrame, window: int = 35, group_bytes: int = GROUP_BYTES, range_bytes: int = RANGE_BYTES, fan_out: int = FAN_OUT
) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) for every row of ``docs`` (doc_id, text).

    Each word is removed that lies in ``window`` consecutive words of one text which also stand
    at another place of the corpus, in the same text or another; all places lose them. Words are
    split at ASCII white space and otherwise compared as they are; the kept ones are joined by one
    space. NULL and empty texts have no words and an empty ``kept_text``. Repeated rows count as
    places of their own. An empty table gives an empty result; other columns are ignored.
    """
    size = total_bytes(docs)
    groups = -(-size // group_bytes) or 1
    steps, width = steps_to(-(-size // range_bytes) or 1, fan_out)
    dealt = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).cast("long").alias("group"), "doc_id", "text")
    by_group = dealt.groupBy("group")

    def anchor_messages(texts: pa.Table) -> pa.Table:
        _, places = Group(text_bytes(texts["text"]), window).anchors()
        return places.messages(texts["group"][0].as_py(), ANCHORS, 0, width, width)

    def window_messages(texts: pa.Table, answers: pa.Table) -> pa.Table:
        _, places = Group(text_bytes(texts["text"]), window).windows(_answer(answers, ANCHORS))
        return places.messages(texts["group"][0].as_py(), WINDOWS, 0, width, width)

    def cleaned(texts: pa.Table, answers: pa.Table) -> pa.Table:
        group = Group(text_bytes(texts["text"]), window)
        at, places = group.windows(_answer(answers, ANCHORS))
        ends = np.zeros(len(group.hashes) + 1, np.int64)
        repeated = at[_answer(answers, WINDOWS)[places.which]]
        ends[repeated] += 1
        ends[repeated + window] -= 1
        keep = np.cumsum(ends)[:-1] == 0
        kept = [
            words if (k := keep[a:b]).all() else [w for w, stays in zip(words, k.tolist()) if stays]
            for words, a, b in zip(group.words, group.starts.tolist(), group.ends.tolist())
        ]
        return pa.table({
            "doc_id": texts["doc_id"],
            "n_words": pa.array([len(w) for w in group.words], pa.int64()),
            "n_removed": pa.array([len(w) - len(k) for w, k in zip(group.words, kept)], pa.int64()),
            "kept_text": pa.array([b" ".join(k) for k in kept], pa.binary()).cast(pa.string()),
        })

    anchor_answers = compared(by_group.applyInArrow(anchor_messages, MESSAGE), ANCHORS, groups, width, steps)
    windows = by_group.cogroup(anchor_answers.groupBy("group")).applyInArrow(window_messages, MESSAGE)
    window_answers = compared(windows, WINDOWS, groups, width, steps)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    answers = anchor_answers.union(window_answers)
    return by_group.cogroup(answers.groupBy("group")).applyInArrow(cleaned, f"doc_id {id_type}, n_words long, n_removed long, kept_text string")
