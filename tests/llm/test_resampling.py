"""Importance resampling against a plain version, and the table-driven checksums against zlib."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from opslake.llm.resampling import REACH, resampled, resampling_scores, span_crcs


def test_checksums_of_spans():
    rng = np.random.default_rng(0)
    data = rng.integers(0, 256, 900_000, dtype=np.uint8)
    sizes = np.r_[1, 2, REACH - 1, REACH, REACH + 1, 3 * REACH, 700_000, rng.integers(1, 4 * REACH, 5000)]
    starts = rng.integers(0, 200_000, len(sizes))
    assert span_crcs(data, starts, starts + sizes).tolist() == [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(starts, sizes)]
    assert len(span_crcs(data, starts[:0], starts[:0])) == 0


def features(text, buckets):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(f.encode()) % buckets for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def expected(rows, target, percent, least_words, buckets, seed):
    found = [(i, *features(t, buckets)) for i, t in rows]
    s, t = (Counter(f for own in lists for f in own) for lists in ([f for _, _, f in found], [features(x, buckets)[1] for x in target]))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    out = []
    for doc_id, n, own in found:
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own) // max(1, len(own))
        out.append((doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n >= least_words))
    drawn = sorted((x for x in out if x[4]), key=lambda x: (-x[3], x[0] is None, x[0] or 0))
    ranks = [(*x[:4], k) for k, x in enumerate(drawn[: len(drawn) * percent // 100], 1)]
    rest = Counter(x[:4] for x in out)
    rest.subtract(x[:4] for x in ranks)
    return Counter(ranks) + Counter({(*x, None): n for x, n in rest.items()})


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_whole_tables(spark, data_root, table):
    docs, target = (spark.read.parquet(f"{data_root}/{table}/{t}.parquet") for t in ("documents", "benchmark"))
    rows, texts = [tuple(r) for r in docs.select("doc_id", "text").collect()], [r.text for r in target.collect()]
    found = Counter(tuple(r) for r in resampling_scores(docs, target, 25, seed=7).collect())
    assert found == expected(rows, texts, 25, 20, 10_000, 7)


def test_odd_rows(spark, documents, odd_rows):
    """Made-up texts that end or begin with words, or hold none, so that none may run into the next."""
    rows = odd_rows + [(i, t) for i, t in enumerate(["a", "b", " a", "a ", "", "-", "a-b", "-a  b-", "A B", "é" * 900 + " x", "c"] * 3, 50)]
    docs, target = documents(rows), spark.createDataFrame([("a b",), (None,), ("",)], "text string")
    assert Counter(tuple(r) for r in resampling_scores(docs, target, 50, 1, seed=3).collect()) == expected(rows, ["a b", None, ""], 50, 1, 10_000, 3)
    assert resampling_scores(docs.where("false"), target, 50).collect() == []
    assert resampling_scores(docs, target.where("false"), 50).count() == len(rows)


def test_drawn_documents_keep_their_columns_and_resemble_the_target(spark):
    """Made-up texts on two subjects, half of them on the one of the target, which is drawn more often."""
    rng = np.random.default_rng(1)
    subjects = [[f"{s}{i}" for i in range(50)] for s in ("cell", "law")]
    rows = [(i, " ".join(rng.choice(subjects[i % 2], 200)), i % 2, "x") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, subject int, `a.score` string")
    target = spark.createDataFrame([(" ".join(rng.choice(subjects[1], 2000)),)], "text string")
    drawn = resampled(docs, target, 25)
    assert drawn.columns == docs.columns and drawn.count() == 100 and drawn.where("subject = 1").count() > 70
