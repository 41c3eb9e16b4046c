"""Mixing targets against repeated resharing, and copies against their rates."""

import random
import re
from collections import Counter, defaultdict

import pytest

from opslake.llm.mixing import mix_sources, mixing_plan


def shared_out(sizes, weights, budget, most):
    """Targets by the rule itself: cut what is above its cap, share the excess, until none is."""
    sources = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sources)}
    left, open_, target = budget * sum(sizes.values()), set(sources), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = {s for s in open_ if share[s] > most * sizes[s]}
        if not above:
            return target | share
        for s in above:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= above
    return target


@pytest.mark.parametrize("seed", range(3))
def test_targets_and_copies(spark, seed):
    dice = random.Random(seed)
    names = ["a", "b", "B", "é", "z", "", None, "hot"]
    rows = [(i, " ".join("w" * dice.randrange(0, 30)), dice.choice(names[: 4 + seed]) if i % 3 else "hot") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes, source = defaultdict(int), {}
    for i, text, s in rows:
        sizes[s] += len(text.split())
        source[i] = s
    expected = shared_out(sizes, [3, 1, 2], 1.5, 2)
    plan = mixing_plan(docs, [3.0, 1.0, 2.0], 1.5, 2.0).collect()
    assert len(plan) == len(rows)
    taken = defaultdict(int)
    for r in plan:
        assert r.target == pytest.approx(expected[source[r.doc_id]]) and r.source_size == sizes[source[r.doc_id]]
        assert r.copies <= 2
        taken[source[r.doc_id]] += r.copies * r.size
    for s, target in expected.items():
        assert taken[s] == pytest.approx(target, rel=0.15)
    copies = Counter(r.doc_id for r in mix_sources(docs, [3.0, 1.0, 2.0], 1.5, 2.0).collect())
    assert copies == Counter({r.doc_id: r.copies for r in plan if r.copies})


def test_odd_rows(documents, odd_rows):
    docs = documents(odd_rows)
    plan = mixing_plan(docs, [1.0], 1.5, 2.0).collect()
    assert sorted(r.size for r in plan) == sorted(len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t in odd_rows)
    assert mix_sources(docs, [1.0], 1.5, 2.0).columns == docs.columns
    assert mixing_plan(docs.where("false"), [1.0], 1.5, 2.0).collect() == []
    assert {r.target for r in mixing_plan(docs.where("doc_id < 3"), [1.0], 1.5, 2.0).collect()} == {0.0}
