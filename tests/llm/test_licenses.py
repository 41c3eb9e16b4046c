"""Licence notices with words put in, made up for the test."""

from opslake.llm.licenses import TEMPLATES, license_scan


def test_notices_with_inserted_words(spark, documents):
    texts = [
        "This work is licensed under the terms of the GNU General Public License version 3",
        "Redistribution and use in source and binary forms, with or without any kind of modification, are permitted provided that the following conditions are met",
        "This Source Code Form is subject to the full text of the terms of the Mozilla Public License, v. 2.0",
        "The terms of the work are under discussion",
    ]
    found = {r.doc_id: r for r in license_scan(documents(list(enumerate(texts)))).collect()}
    assert [found[i].labels for i in range(4)] == ["gpl-3", "bsd", "mpl-2", ""]
    span = next(s for s in found[0].spans if s.end == 15)
    assert (span.start, span.share) == (0, 1.0)


def test_word_inserted_at_every_place(spark, documents):
    """A notice keeps its label wherever a copy of the word before is put in, and no word counts twice."""
    label, template = TEMPLATES[6]
    words = template.split()
    texts = [" ".join([*words[:i], "very", words[i - 1], *words[i:]]) for i in range(1, len(words))]
    rows = license_scan(documents(list(enumerate(texts)))).collect()
    assert all(label in r.labels.split(",") for r in rows) and len(rows) == len(texts)
    assert all(s.share * len(words) <= s.end - s.start for r in rows for s in r.spans if s.end - s.start > 20)


def test_phrases_of_one_word(spark, documents):
    rows = license_scan(documents([(1, "It is zlib code, says the zlib page"), (2, "no such word")]), phrases={"zlib": "zlib"}).orderBy("doc_id").collect()
    assert [(r.n_phrases, r.first_word, r.last_word, r.labels) for r in rows] == [(2, 2, 6, "zlib"), (0, None, None, "")]
