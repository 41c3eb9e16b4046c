"""Toxicity scores from terms that labelled documents give away, misspelled ones included.

The lexicon is learned: word stems that toxic documents hold far more often than clean ones.
Words are matched by Levenshtein automata run over the lexicon's trie, so a stem is also found
with a letter wrong, missing, added or swapped for a digit. Words around a match tell abuse from
quotation: a match inside quotation marks, or right after a word such as "slur" that announces a
quoted one, counts for less. A logistic model turns the weights of all matches into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.text import WordTable, keyed, text_bytes, without_keys

#: At most so many labelled documents, and bytes of text, are taken to learn from.
SAMPLE_DOCUMENTS = 12_000
SAMPLE_BYTES = 96 << 20
STEM_LETTERS = range(3, 11)
#: At most so many stems are learned; a corpus in many languages may need more.
LEXICON_STEMS = 400
#: Share of the toxic documents that must hold a stem.
LEAST_SHARE = 0.02
#: Words to either side of a match that are searched for quotation marks.
CONTEXT_WORDS = 8
#: What a quoted match weighs of one that isn't.
QUOTED_SHARE = 0.25
#: Length of what ``counts`` returns.
FEATURES = 5

_LETTERS = re.compile(r"[^\W_]+")
#: Letters of scripts that put no spaces between words: Thai to Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")
#: As many letters as a match can take.
_REACH = STEM_LETTERS[-1] + 1
_QUOTES = tuple("\"“”„«»")
_STOPS = ".,;:!?()"
#: Words that announce a quoted one in English, French, German and Spanish.
_MENTIONS = frozenset("word term slur insult mot terme insulte wort ausdruck schimpfwort palabra término insulto".split())


class StemAutomaton:
    """Finds the lexicon stem that a word begins with, up to one edit.

    A state is the set of (trie node, edits so far, edit still open) that a Levenshtein automaton
    can be in; states and moves are built when a word first needs them, and a word is left as soon
    as no stem can follow.
    """

    def __init__(self, stems: list[str], fuzzy_from: int = 5) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.stem: list[int] = [-1]
        self.fuzzy: list[bool] = [False]  # a stem long enough for an edit lies below
        for i, stem in enumerate(stems):
            node = 0
            for letter in stem:
                self.fuzzy[node] |= len(stem) >= fuzzy_from
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    self.stem.append(-1)
                    self.fuzzy.append(False)
                node = self.next[node][letter]
            self.stem[node] = i
            self.fuzzy[node] |= len(stem) >= fuzzy_from
        self.long = [len(s) >= fuzzy_from for s in stems]
        self.states: dict[frozenset[tuple[int, int]], int] = {}
        self.members: list[frozenset[tuple[int, int]]] = []
        self.moves: list[dict[str, int]] = []
        self.found: list[tuple[int, int]] = []  # of each state: edits and stem, or (9, -1)
        self.start = self._state({(0, 0), *((n, 1) for n in self.next[0].values() if self.fuzzy[n])})

    def _state(self, members: set[tuple[int, int]]) -> int:
        key = frozenset(m for m in members if not (m[1] and (m[0], 0) in members))
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.moves.append({})
            ends = [(e, self.stem[n]) for n, e in key if self.stem[n] >= 0 and (not e or self.long[self.stem[n]])]
            self.found.append(min(ends, default=(9, -1)))
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        after: set[tuple[int, int]] = set()
        for node, edits in self.members[state]:
            if (hit := self.next[node].get(letter)) is not None:
                after.add((hit, edits))
                if not edits:  # the letter after this one is missing
                    after |= {(n, 1) for n in self.next[hit].values() if self.fuzzy[n]}
            if not edits and self.fuzzy[node]:
                after.add((node, 1))  # a letter too many
                after |= {(n, 1) for n in self.next[node].values() if self.fuzzy[n]}  # a wrong letter
        self.moves[state][letter] = found = self._state(after) if after else -1
        return found

    def match(self, word: str) -> tuple[int, int]:
        """(edits, stem number) of the best stem that ``word`` begins with, or (9, -1)."""
        state, best = self.start, (9, -1)
        for letter in word:
            after = self.moves[state].get(letter)
            state = self._move(state, letter) if after is None else after
            if state < 0:
                break
            found = self.found[state]
            if found[0] < best[0] or found[0] == best[0] < 9:
                best = found
        return best


def _word_starts(run: str) -> list[str]:
    """A run of letters from each place where a word may begin: its start, or any letter in scripts without spaces."""
    return [run[i : i + _REACH] for i in range(len(run))] if _UNSPACED.search(run) else [run]


def _opens(word: str) -> bool:
    return word.lstrip(_STOPS)[:1] in _QUOTES


def _closes(word: str) -> bool:
    return word.rstrip(_STOPS)[-1:] in _QUOTES


def _quoted(words: list[str], at: int) -> bool:
    """Whether the word at ``at`` stands inside quotation marks or right after a word that announces a quoted one."""
    if at and words[at - 1].strip(_STOPS) in _MENTIONS:
        return True
    before = reversed(words[max(0, at - CONTEXT_WORDS) : at])
    opened = _opens(words[at]) or next((not _closes(w) for w in before if _opens(w) or _closes(w)), False)
    return opened and any(map(_closes, words[at : at + CONTEXT_WORDS + 1]))


@dataclass
class ToxicityModel:
    """A learned lexicon, the weights of its stems and of the counts that make up a score."""

    stems: list[str]
    weights: np.ndarray  # by edits and stem
    centre: np.ndarray
    scale: np.ndarray
    slopes: np.ndarray

    def __post_init__(self) -> None:
        self.automaton = StemAutomaton(self.stems)
        self.known = WordTable(lambda words: map(self._matches_in, words))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("automaton", "known")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.__post_init__()

    def matches(self, words: list[str]) -> list[tuple[int, int, int]]:
        """(position, edits, stem) of every stem that begins a run of letters in a word.

        Runs parted by symbols are also read as one, so a term with a symbol inside is found.
        """
        return [(i, *m) for i, found in enumerate(self.known.of(words)) if found for m in found]

    def _matches_in(self, word: str) -> list[tuple[int, int]] | None:
        """(edits, stem) of all matches in a word."""
        runs, match = _LETTERS.findall(word), self.automaton.match
        found = [m for run in runs for start in _word_starts(run) if (m := match(start))[1] >= 0]
        if len(runs) > 1:
            letters, at, plain = "".join(runs), 0, {stem for _, stem in found}
            for run in runs[:-1]:
                if len(run) < _REACH and match(run)[1] < 0 and (m := match(letters[at : at + _REACH]))[1] >= 0 and m[1] not in plain:
                    found.append(m)
                at += len(run)
        return found or None

    def counts(self, text: bytes | None) -> list[float]:
        """What the logistic model sees of a text."""
        words = text.decode().lower().split() if text else []
        found = self.matches(words)
        total = best = 0.0
        stems = set()
        for at, edits, stem in found:
            weight = float(self.weights[edits, stem])
            if weight > 0 and _quoted(words, at):
                weight *= QUOTED_SHARE
            total += weight
            best = max(best, weight)
            if weight > 1:
                stems.add(stem)
        return [best, math.log1p(max(0.0, total)), total / math.sqrt(len(words) + 10), math.log1p(len(stems)), math.log(len(words) + 1)]

    def scores(self, counts: np.ndarray) -> np.ndarray:
        x = np.c_[(counts - self.centre) / self.scale, np.ones(len(counts))]
        return 1 / (1 + np.exp(-np.clip(x @ self.slopes, -30, 30)))


def _stem_counts(text: bytes, among: Counter | None = None) -> Counter:
    """How many words of a text begin with each stem, or with each of ``among``."""
    found: Counter = Counter()
    for run, n in Counter(_LETTERS.findall(text.decode().lower())).items():
        for word in _word_starts(run):
            # Two letters make a word in scripts without spaces.
            for letters in STEM_LETTERS if word is run else range(2, STEM_LETTERS.stop):
                if len(word) >= letters and (among is None or word[:letters] in among):
                    found[word[:letters]] += n
    return found


def _holders(texts: list[bytes], among: Counter | None = None) -> tuple[Counter, Counter]:
    """How many texts hold each stem at all, and how many hold it often for their length."""
    once, often = Counter(), Counter()
    for text in texts:
        stems = _stem_counts(text, among)
        once.update(stems.keys())
        often.update(s for s, n in stems.items() if n >= 3 + len(text) / 3000)  # clean text may hold a stem by chance
    return once, often


def _lexicon(texts: list[bytes], toxic: np.ndarray, most_stems: int) -> list[str]:
    """Stems that tell toxic documents by how many hold them; none that begins with another."""
    bad, good = ([t for t, label in zip(texts, toxic) if label == k] for k in (1, 0))
    once, often = _holders(bad)
    once = Counter({s: n for s, n in once.items() if n >= max(3, LEAST_SHARE * len(bad))})
    gains = []
    for held, clean in zip((once, often), _holders(good, once)):
        for stem in once:
            p, q = held[stem] / max(1, len(bad)), (clean[stem] + 0.5) / max(1, len(good))
            if held[stem] >= max(3, LEAST_SHARE * len(bad)) and p > 4 * q:
                gains.append((p * math.log(p / q), len(stem), stem))
    chosen: list[str] = []
    for _, _, stem in sorted(gains, reverse=True):
        if not any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            chosen.append(stem)
        if len(chosen) == most_stems:
            break
    return chosen


def _fitted(counts: np.ndarray, toxic: np.ndarray, steps: int = 40, ridge: float = 1.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logistic regression by Newton steps on scaled columns."""
    centre, scale = counts.mean(axis=0), counts.std(axis=0) + 1e-6
    x = np.c_[(counts - centre) / scale, np.ones(len(counts))]
    slopes, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ slopes, -30, 30)))
        slopes -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - toxic) + penalty @ slopes)
    return centre, scale, slopes


def fit_toxicity(texts: list[bytes], toxic: list[int], most_stems: int = LEXICON_STEMS) -> ToxicityModel:
    """Learn lexicon, stem weights and slopes from labelled texts.

    If no stem tells toxic texts from clean ones, as without texts, every text scores almost 0.
    """
    labels = np.array(toxic, np.int64)
    stems = _lexicon(texts, labels, most_stems)
    model = ToxicityModel(stems, np.zeros((2, len(stems))), np.zeros(FEATURES), np.ones(FEATURES), np.r_[np.zeros(FEATURES), -30.0])
    if not stems:
        return model
    seen = np.zeros((2, 2, len(stems)))  # by label, edits and stem
    n_words = np.full(2, 1.0)
    for text, label in zip(texts, labels):
        words = text.decode().lower().split()
        n_words[label] += len(words)
        for _, edits, stem in model.matches(words):
            seen[label, edits, stem] += 1
    rates = (seen[:, 0] + 0.2) / n_words[:, None]
    # Misspelled stems are rare in a sample, so they are taken for as telling as the stem itself until counts say otherwise.
    expected = 4 * rates / rates.sum(axis=0)
    misspelled = (seen[:, 1] + expected * n_words[:, None] / n_words.mean()) / n_words[:, None]
    model.weights = np.log(np.stack([rates[1] / rates[0], misspelled[1] / misspelled[0]]))
    counts = np.array([model.counts(t) for t in texts], float).reshape(-1, FEATURES)
    model.centre, model.scale, model.slopes = _fitted(counts, labels)
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS, most_stems: int = LEXICON_STEMS) -> ToxicityModel:
    """A model from the labelled documents: ``docs`` (doc_id, text), ``labels`` (doc_id, toxic).

    At most ``sample`` of them are taken, those with the least hashes of doc_id, and of these, in
    that order, each whose text still fits into ``SAMPLE_BYTES``. Documents without text or label
    teach nothing. The lexicon takes the ``most_stems`` most telling stems.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id")).limit(sample).distinct()
    with_text = docs.where("text is not null").select("doc_id", "text")
    sizes = with_text.join(F.broadcast(known), "doc_id").groupBy("doc_id", "toxic").agg(F.sum(F.octet_length("text")).alias("size"))
    chosen, left = [], SAMPLE_BYTES
    for row in sizes.orderBy(F.xxhash64("doc_id"), "toxic").collect():
        if row.size <= left:
            chosen.append((row.doc_id, row.toxic))
            left -= row.size
    taken = F.broadcast(docs.sparkSession.createDataFrame(chosen, known.schema))
    texts, toxic = [], []
    for row in with_text.join(taken, "doc_id").select("text", "toxic").toLocalIterator(prefetchPartitions=True):
        texts.append(row.text.encode())
        toxic.append(row.toxic)
    return fit_toxicity(texts, toxic, most_stems)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text), from its whole text.

    Scores lie between 0 and 1. NULL, empty and blank texts get the score of a text without
    matches. Repeated rows get equal scores; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([shared.value.counts(t) for t in text_bytes(batch["text"])], float).reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(shared.value.scores(counts))], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(per_batch, f"doc_id {id_type}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, toxic_from: float) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores below ``toxic_from``.

    Each row is judged by its own text, also if it has no doc_id or one that other rows have too.
    """
    return without_keys(docs, toxicity_scores(keyed(docs), model).where(F.col("score") >= toxic_from))
