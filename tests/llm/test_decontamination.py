"""Benchmark passages planted in made-up documents, whole, in part and with words changed."""

import random

import numpy as np

from opslake.llm.decontamination import benchmark_overlaps, longest_overlap, without_benchmark


def planted():
    dice = random.Random(2)
    word = lambda: f"w{dice.randrange(3000)}"
    items = [(k, " ".join(word() for _ in range(dice.randrange(12, 60)))) for k in range(40)]
    docs, leaks = [], set()
    for i in range(300):
        words = [word() for _ in range(dice.randrange(0, 300))]
        if i % 3 == 0:
            k, text = dice.choice(items)
            passage = text.upper().split()
            for at in dice.sample(range(len(passage)), min(2, len(passage) // 12)):
                passage[at] = "changed"
            at = dice.randrange(len(words) + 1)
            words[at:at] = passage
            leaks.add((i, k))
        docs.append((i, ", ".join(words)))
    return items, docs, leaks


def test_finds_all_leaks_and_nothing_else(spark, documents):
    items, docs, leaks = planted()
    benchmark = spark.createDataFrame([*items, (100, None), (101, ""), (102, "too short")], "item_id long, text string")
    frame = documents(docs)
    found = benchmark_overlaps(frame, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == leaks and found.count() == len(leaks)
    several = benchmark_overlaps(frame, benchmark, words_at_once=300)
    assert sorted(map(tuple, several.collect())) == sorted(map(tuple, found.collect()))
    clean = without_benchmark(frame, benchmark)
    assert clean.columns == frame.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, _ in docs} - {i for i, _ in leaks}


def test_odd_rows(spark, documents, odd_rows):
    benchmark = spark.createDataFrame([(1, "x " * 20)], "item_id long, text string")
    assert {r.doc_id for r in benchmark_overlaps(documents(odd_rows), benchmark).collect()} == {8}
    assert without_benchmark(documents(odd_rows), benchmark.where("false")).count() == len(odd_rows)
    assert benchmark_overlaps(documents(odd_rows).where("false"), benchmark).collect() == []


def test_runs_apart_by_changed_words(spark, documents):
    """Verbatim runs (+) with changed words (-) between them; each has a stretch that is equal enough."""
    cases = ["+" * 10 + "----" + "+" * 10 + "----" + "+" * 10, ("+" * 50 + "-" * 24) * 3 + "+" * 50, "++++++---++++++", "+" * 9 + "---" + "+" * 3]
    items = [(k, " ".join(f"i{k}w{n}" for n in range(len(case)))) for k, case in enumerate(cases)]
    docs = [(k, " ".join(w if c == "+" else "changed" for w, c in zip(text.split(), cases[k]))) for k, text in items]
    found = benchmark_overlaps(documents(docs), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.n_words, r.n_equal) for r in found.collect()} == {(0, 0, 24, 20), (1, 1, 124, 100), (2, 2, 15, 12), (3, 3, 15, 12)}


def test_longest_overlap_equals_trying_every_stretch():
    dice = random.Random(5)
    for _ in range(400):
        same = np.array([dice.random() < 0.75 for _ in range(dice.randrange(50))], bool)
        sizes = [
            b - a for a in range(len(same)) for b in range(a + 1, len(same) + 1)
            if same[a] and same[b - 1] and same[a:b].sum() >= max(10, 0.8 * (b - a))
        ]
        found = longest_overlap(same, 10, 0.8)
        assert (found[1] - found[0] if found else 0) == max(sizes, default=0)
        assert not found or same[found[0] : found[1]].sum() == found[2]


def test_items_that_share_their_opening_words(spark, documents):
    """Made-up items with one common stem: documents with it are found once, and leaks of single items by name."""
    dice = random.Random(7)
    word = lambda: f"w{dice.randrange(5000)}"
    stem = " ".join(f"stem{k}" for k in range(13))
    items = [(k, f"{stem} " + " ".join(word() for _ in range(12))) for k in range(3000)]
    docs = []
    for i in range(400):
        passage = (stem, items[i][1], " ".join(items[i][1].split()[13:]), " ".join(stem.split()[:9]))[i % 4]
        docs.append((i, " ".join([*(word() for _ in range(40)), passage, *(word() for _ in range(40))])))

    def overlap(text, item):
        a, b = text.split(), item.split()
        lines = (np.array([a[i + s] == b[i] for i in range(len(b)) if 0 <= i + s < len(a)]) for s in range(-len(b), len(a)))
        return any(longest_overlap(same, 10, 0.8) for same in lines if same.sum() >= 10)

    found = benchmark_overlaps(documents(docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert len(found) < 3 * len(docs) and {i for i, _ in pairs} == {i for i in range(400) if i % 4 < 3}
    assert all((i, i) in pairs for i in range(400) if i % 4 in (1, 2))
    assert all(overlap(docs[i][1], items[k][1]) for i, k in dice.sample(sorted(pairs), 60))
