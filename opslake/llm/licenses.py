"""Find licence notices in documents by their longest common word sequences with templates.

A generalised suffix automaton holds every word sequence of all templates. A document is streamed
through it once, which gives at each word the longest template sequence that ends there. Long
matches of one template that follow each other closely are chained into a span, so a notice with
changed words is found too.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from opslake.llm.text import plain_words, text_bytes

#: Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Short notices by which works state a licence, as (label, words).
TEMPLATES = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    ("gpl-3", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)


class LicenseAutomaton:
    """Suffix automaton over the words of all templates and phrases."""

    def __init__(self, templates: tuple[tuple[str, str], ...], phrases: dict[str, str]) -> None:
        self.labels = [label for label, _ in templates]
        self.sizes = [len(words.split()) for _, words in templates]
        self.phrase_labels = list(phrases.values())
        self.shortest = min((len(p.split()) for p in phrases), default=max(self.sizes, default=1))
        self.words = {w: i for i, w in enumerate(sorted({w.encode() for _, t in (*templates, *((0, p) for p in phrases)) for w in t.split()}), 1)}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]  # of each state: last word of an occurrence, by template
        for number, (_, text) in enumerate(templates):
            self._add(text, number)
        for text in phrases:
            self._add(text, None)
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            for template, end in self.ends[state].items():
                self.ends[self.link[state]].setdefault(template, end)
        whole = {self._state_of(text): (i, len(text.split())) for i, text in enumerate(phrases)}
        self.phrases: list[list[tuple[int, int]]] = [[] for _ in self.next]  # phrases that end where a state does
        for state in sorted(range(1, len(self.next)), key=lambda s: self.length[s]):
            self.phrases[state] = self.phrases[self.link[state]] + ([whole[state]] if state in whole else [])

    def _state_of(self, text: str) -> int:
        state = 0
        for word in text.split():
            state = self.next[state][self.words[word.encode()]]
        return state

    def _new(self, length: int, follow: dict[int, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of exactly the sequence that leads over ``word`` from ``state``."""
        after = self.next[state][word]
        if self.length[after] == self.length[state] + 1:
            return after
        copy = self._new(self.length[state] + 1, dict(self.next[after]), self.link[after])
        self.link[after] = copy
        while state >= 0 and self.next[state].get(word) == after:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _add(self, text: str, template: int | None) -> None:
        last = 0
        for at, word in enumerate(self.words[w.encode()] for w in text.split()):
            if word in self.next[last]:
                last = self._split(last, word)
            else:
                state, own = last, self._new(self.length[last] + 1, {}, 0)
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = own
                    state = self.link[state]
                if state >= 0:
                    self.link[own] = self._split(state, word)
                last = own
            if template is not None:
                self.ends[last][template] = at

    def _runs(self, words: list[bytes], shortest: int) -> Iterator[tuple[int, list[int]]]:
        """(start, word numbers) of each run of known words that can hold a phrase or a match."""
        numbers = np.fromiter(map(self.words.get, words, repeat(0)), np.int32, len(words))
        edges = np.flatnonzero(np.diff(np.r_[False, numbers > 0, False]))
        for start, end in edges.reshape(-1, 2)[np.diff(edges)[::2] >= shortest].tolist():
            yield start, numbers[start:end].tolist()

    def scan(self, words: list[bytes], least: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, int, int]]]:
        """Places of phrases (start, phrase), and longest matches of ``least`` words or more.

        Such a match is (start, end, template, its end in the template), one for each template.
        """
        places, matches = [], []
        following, link, length, phrases = self.next, self.link, self.length, self.phrases
        for start, numbers in self._runs(words, min(least, self.shortest)):
            state = size = 0
            for at, word in enumerate((*numbers, 0), start):
                if word not in following[state]:
                    if size >= least:
                        matches += [(at - size, at, t, end + 1) for t, end in self.ends[state].items()]
                    while state > 0 and word not in following[state]:
                        state = link[state]
                        size = length[state]
                    if word not in following[state]:
                        continue
                state = following[state][word]
                size += 1
                if phrases[state]:
                    places += [(at + 1 - n, p) for p, n in phrases[state] if n <= size]
        return places, matches

    def spans(self, matches: list[tuple[int, int, int, int]], gap: int) -> list[tuple[int, int, int, int]]:
        """(start, end, template, covered words): matches chained where both sides go on within ``gap``.

        Matches may overlap in the text or the template, as where words were put in before one that
        the template has at that place too; such words count once.
        """
        open_: dict[int, list[list[int]]] = {}
        closed = []
        for start, end, template, at in sorted(matches):
            first = at - (end - start)
            chains = open_.setdefault(template, [])
            closed += [(c[0], c[1], template, c[2]) for c in chains if start - c[1] > gap]
            chains[:] = [c for c in chains if start - c[1] <= gap]
            fitting = [c for c in chains if end > c[1] and at > c[3] and first > c[4] and first - c[3] <= gap]
            if fitting:
                chain = max(fitting, key=lambda c: c[2])
                new = end - start - max(0, chain[1] - start, chain[3] - first)
                chain[1:] = end, chain[2] + max(0, new), at, first
            else:
                chains.append([start, end, end - start, at, first])
        return closed + [(c[0], c[1], t, c[2]) for t, chains in open_.items() for c in chains]


def license_scan(
    docs: DataFrame,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    phrases: dict[str, str] = PHRASES,
    least_words: int = 4,
    gap_words: int = 4,
    least_share: float = 0.6,
) -> DataFrame:
    """Phrases and template spans in every text of ``docs`` (doc_id, text), one row per row.

    Words are runs of letters and digits, ASCII ones lower-cased. ``n_phrases`` counts the places
    of ``phrases``; ``first_word`` and ``last_word`` are the least and greatest word at which one
    starts, else NULL. ``spans`` lists (label, start, end, share) of every template of which a
    chain of matches, each ``least_words`` or longer and ``gap_words`` apart at most, covers
    ``least_share``. Labels are distinct, sorted and joined by commas. ``score`` is the greatest
    share, 1 where a phrase stands. NULL and empty texts have no words and no labels. Repeated
    rows stay; other columns are ignored.
    """

    def found_in(automaton: LicenseAutomaton, text: bytes | None) -> dict:
        words = plain_words(text)
        places, matches = automaton.scan(words, least_words)
        spans = [
            {"label": automaton.labels[t], "start": s, "end": e, "share": min(1.0, n / automaton.sizes[t])}
            for s, e, t, n in automaton.spans(matches, gap_words) if n >= least_share * automaton.sizes[t]
        ] if matches else []
        named = {automaton.phrase_labels[p] for _, p in places}
        return {
            "n_words": len(words),
            "n_phrases": len(places),
            "first_word": min((s for s, _ in places), default=None),
            "last_word": max((s for s, _ in places), default=None),
            "phrase_labels": ",".join(sorted(named)),
            "labels": ",".join(sorted(named | {s["label"] for s in spans})),
            "score": 1.0 if places else max((s["share"] for s in spans), default=0.0),
            "spans": spans,
        }

    span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())])
    kinds = {
        "n_words": pa.int64(), "n_phrases": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
        "phrase_labels": pa.string(), "labels": pa.string(), "score": pa.float64(), "spans": pa.list_(span),
    }

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LicenseAutomaton(templates, phrases)
        for batch in batches:
            found = [found_in(automaton, t) for t in text_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *[pa.array([x[c] for x in found], k) for c, k in kinds.items()]], ["doc_id", *kinds])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        per_batch,
        f"doc_id {id_type}, n_words long, n_phrases long, first_word long, last_word long, phrase_labels string, "
        "labels string, score double, spans array<struct<label: string, start: long, end: long, share: double>>",
    )
