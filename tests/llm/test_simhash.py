"""Near-duplicate groups against fingerprints and links found one by one."""

import random
import re

import pytest
import xxhash

from opslake.llm.components import component_labels
from opslake.llm.simhash import fingerprint_links, near_duplicate_groups, one_of_each_group


def plain_fingerprint(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def least_reachable(prints, bits):
    """Least key that each key reaches over pairs within the limit."""
    least = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if least[b] < least[a] and (prints[a] ^ prints[b]).bit_count() <= bits:
                    least[a], changed = least[b], True
    return least


def test_groups_equal_brute_force(documents):
    dice = random.Random(3)
    texts = [" ".join(dice.choice("the of Big small dog Katze ça runs".split()) for _ in range(dice.randrange(0, 40))) for _ in range(60)]
    texts += [t + " " + dice.choice("abc") for t in texts if len(t) > 60] + texts[:9]
    rows = list(enumerate(texts))
    prints = {i: plain_fingerprint(t, 3) for i, t in rows}
    least = least_reachable(prints, 2)
    found = near_duplicate_groups(documents(rows), 3, 2).collect()
    assert {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found} == {(i, prints[i], least[i]) for i in prints}


@pytest.mark.parametrize("bits", [1, 2, 3, 4])
def test_links_connect_everything_within_the_limit(spark, bits):
    """A cloud around one value fills crowded cells; the rest is spread out."""
    dice = random.Random(bits)
    base = dice.getrandbits(64)
    values = {dice.getrandbits(64) for _ in range(60)} | {base}
    for _ in range(260):
        values.add(base ^ sum(1 << b for b in dice.sample(range(12), dice.randrange(1, 6))))
        values.add(dice.choice(sorted(values)) ^ (1 << dice.randrange(64)) ^ (1 << dice.randrange(64)))
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), bits)
    labels = {r.node: r.label for r in component_labels(links).collect()}
    groups = [frozenset(k for k in values if least[k] == v) for least in (least_reachable({v: v for v in values}, bits),) for v in set(least.values())]
    found = {}
    for v in values:
        key = v - 2**64 if v >= 2**63 else v
        found.setdefault(labels.get(key, key), set()).add(v)
    assert set(groups) == set(map(frozenset, found.values()))


def test_odd_rows(documents, odd_rows):
    found = near_duplicate_groups(documents(odd_rows), 3, 2).collect()
    assert len(found) == len(odd_rows)
    groups = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found}
    assert groups[0] == groups[1] == groups[2] == (0, 0)
    assert groups[5] == groups[6] == (plain_fingerprint("a b c", 3), 5)
    assert near_duplicate_groups(documents([(1, "x")]).where("false"), 3, 2).collect() == []


def test_one_document_of_each_group_stays(documents, odd_rows):
    docs = documents(odd_rows)
    kept = one_of_each_group(docs, 3, 2)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([0, 3, 4, 5, 7, 8, 9, 9, 10, None], key=str)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(0, 300)] + [(1000, i) for i in range(1001, 1400)] + [(5, 5), (2000, 2000)]
    found = {r.node: r.label for r in component_labels(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(301)}, **{i: 1000 for i in range(1000, 1400)}}
