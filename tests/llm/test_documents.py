"""Licences, quality counts and token counts against plain one-document versions, on real and odd rows."""

import os
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from opslake.llm.licenses import PHRASES, license_scan
from opslake.llm.quality import quality_report
from opslake.llm.token_counts import token_counts

EXTRA = [
    (20, "Released under the MIT License. under the mit license, Under The MIT licence"),
    (21, "cc by nc by nc CC-BY-NC cc by nc"), (22, "apache license version 2 apache License, Version 2.0"),
    (23, "This work is licensed beneath the GNU General Public License, version 3."),
    (24, "<|endoftext|> it's <|startoftext|>x<|ENDOFTEXT|> I'll 123 45 ΟΔΟΣ. İi é ́x 中文。"),
    (25, "a b c d e f a b c d e a b c d e\na b\na b\n\n \n \nend | of | it | all"),
]


@pytest.fixture(params=["tables", "odd", "made up"])
def texts(request, spark, documents, odd_rows, data_root):
    if request.param == "made up":
        return documents(odd_rows + EXTRA)
    return spark.read.parquet(os.path.join(data_root, {"tables": "sf0.01"}.get(request.param, request.param), "documents.parquet"))


def compare(texts, found, expected):
    columns = found.columns[1:]
    want = Counter((r.doc_id, *expected(r.text)) for r in texts.select("doc_id", "text").collect())
    assert Counter(tuple(r) for r in found.select("doc_id", *columns).collect()) == want


def test_licences(texts):
    phrases = {tuple(p.split()): label for p, label in PHRASES.items()}

    def expected(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for i in range(len(words)) for p, label in phrases.items() if tuple(words[i : i + len(p)]) == p]
        starts = [i for i, _ in places]
        return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))

    found = license_scan(texts)
    compare(texts, found.select("doc_id", "n_words", "n_phrases", "first_word", "last_word", "phrase_labels"), expected)
    assert found.where("score < 0 or score > 1 or phrase_labels <> '' and not array_contains(split(labels, ','), split(phrase_labels, ',')[0])").count() == 0


def test_changed_notice_is_found(documents):
    row = license_scan(documents(EXTRA)).where("doc_id = 23").first()
    assert row.labels == "gpl-3" and row.n_phrases == 0 and row.score > 0.6 and row.spans[0].start <= 5


def test_quality_counts(texts):
    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed

    found = quality_report(texts)
    compare(texts, found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"), expected)
    assert found.where("kept and base_failed").count() == 0


def test_token_counts(texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    compare(texts, token_counts(texts, file), lambda t: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)))


def test_empty_table(documents):
    empty = documents([(1, "x")]).where("false")
    assert license_scan(empty).collect() == quality_report(empty).collect() == []
