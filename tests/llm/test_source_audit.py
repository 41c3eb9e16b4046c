"""The comparison of sources against plain dictionaries, and the transducer against sorted lists."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from opslake.llm import source_audit
from opslake.llm.source_audit import TermTransducer, shares, source_divergence


@settings(deadline=None)
@given(st.sets(st.text("abé", max_size=6)), st.lists(st.text("abéc", max_size=7)))
def test_transducer_numbers_sorted_words(words, others):
    ordered = sorted(w.encode() for w in words)
    transducer = TermTransducer(ordered)
    states, numbers = transducer.walk(pa.array([*words, *others], pa.large_string()))
    for word, state, number in zip([*words, *others], states, numbers):
        assert (state >= 0 and bool(transducer.ends[state])) == (word in words)
        assert word not in words or ordered[number] == word.encode()


def test_transducer_is_minimal():
    """Made-up words that share beginnings and endings: a state for each different set of endings."""
    words = sorted(a + b for a in (b"tap", b"top") for b in (b"", b"s", b"ped", b"ping"))
    rests = {frozenset(w[i:] for w in words if w[:i] == p[:i]) for p in words for i in range(len(p) + 1)}
    assert len(TermTransducer(words).ends) == len(rests)


def test_shares_are_exact():
    counts, totals = [1, 2, 10**13, 7 * 10**13], [3, 2**48, 10**13, 2**47 - 1]
    counts[3] = totals[3] - 5
    assert shares(np.array(counts), np.array(totals)).tolist() == [1 + 10**9 * c // t for c, t in zip(counts, totals)]


def expected(rows, least_docs):
    """(lang, source, part, item, value, rank) with plain dictionaries."""
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        counts[lang, source].update(terms)
        holders[lang].update(set(terms))
    out = set()
    for (lang, source), own in counts.items():
        kept = [t for t, n in holders[lang].items() if n >= least_docs]
        alike = {s: c for (x, s), c in counts.items() if x == lang}

        def p(count):
            size = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // size for t in kept}

        def apart(a, b):
            return {t: (a[t] - b[t]) ** 2 // (a[t] + b[t]) for t in kept}

        pairs = [(-sum(apart(p(own), p(c)).values()), s) for s, c in alike.items() if s != source]
        here, everywhere = p(own), p(sum(alike.values(), Counter()))
        terms = [(-v, t) for t, v in apart(here, everywhere).items() if own[t] and here[t] > everywhere[t]]
        for part, found in (("pair", pairs), ("term", terms)):
            ranked = sorted(found, key=lambda x: (x[0], x[1].encode()))
            out |= {(lang, source, part, item, -v, k) for k, (v, item) in enumerate(ranked, 1) if part == "pair" or k <= 10}
    return out


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_whole_tables(spark, data_root, table, monkeypatch):
    monkeypatch.setattr(source_audit, "TERMS_AT_ONCE", 2000)  # several transducers
    docs = spark.read.parquet(f"{data_root}/{table}/documents.parquet")
    rows = [tuple(r) for r in docs.select("lang", "source", "text").collect()]
    found = [tuple(r) for r in source_divergence(docs, 3).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, 3)


def test_odd_rows(spark):
    """Made-up texts: missing and empty values, ties, names with the byte that parts keys, a source without terms."""
    rows = [("en", "a", "Same same words"), ("en", "b", "same words Words"), ("en", "c", None), ("en", "c", "1234 !?"), (None, None, "ü ü x"),
            ("", "a", "x ü"), ("en\0x", "a", "same"), ("en\0x", "b", "same x"), ("de", "a", "einmal"), ("en", "a", "y" * 70_000)] * 2
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, source string, text string, term_id int, `group` int")
    assert {tuple(r) for r in source_divergence(docs, 2).collect()} == expected(rows, 2)
    assert {tuple(r) for r in source_divergence(docs, 99).collect()} == expected(rows, 99)
    assert source_divergence(docs.where("false"), 2).collect() == []
