"""Repeated passages against a brute-force search over small made-up texts."""

import random
import re

import numpy as np
import pytest

from opslake.llm.substrings import WINDOWS, Hashes, steps_to, without_repeated_passages


def brute_force(rows, window):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    places = {}
    for words in texts:
        for i in range(len(words) - window + 1):
            places[tuple(words[i : i + window])] = places.get(tuple(words[i : i + window]), 0) + 1
    found = []
    for (doc_id, _), words in zip(rows, texts):
        gone = set()
        for i in range(len(words) - window + 1):
            if places[tuple(words[i : i + window])] > 1:
                gone |= set(range(i, i + window))
        found.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(found, key=str)


def made_up(seed, n=60):
    """Random words with passages of all lengths copied between and inside texts."""
    dice = random.Random(seed)
    texts = [[f"w{dice.randrange(400)}" for _ in range(dice.randrange(0, 120))] for _ in range(n)]
    for _ in range(n):
        a, b = dice.choice(texts), dice.choice(texts)
        start, at = dice.randrange(len(a) + 1), dice.randrange(len(b) + 1)
        b[at:at] = a[start : start + dice.randrange(5, 30)]
    return [(i, dice.choice(" \n").join(t)) for i, t in enumerate(texts)]


@pytest.mark.parametrize("window, group_bytes", [(9, 1 << 30), (10, 2000), (1, 4000)])
def test_equals_brute_force(documents, window, group_bytes):
    rows = made_up(window)
    found = without_repeated_passages(documents(rows), window, group_bytes, group_bytes // 2).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(rows, window)


@pytest.mark.parametrize("fan_out, steps", [(6, 2), (4, 3)])
def test_hashes_that_travel_in_steps(documents, fan_out, steps):
    rows = made_up(5)
    size = sum(len(t) for _, t in rows)
    assert steps_to(-(-size // 700), fan_out)[0] == steps
    found = without_repeated_passages(documents(rows), 8, 1500, 700, fan_out).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(rows, 8)


def test_messages_grow_with_the_corpus():
    """Each group sends to no more ranges when there are more of them, and few steps reach them all."""
    for ranges in (1, 1999, 2001, 10**5, 10**7):
        steps, width = steps_to(ranges, 2000)
        assert width <= 2000 and width**steps >= ranges and steps <= 3


def test_equal_hashes_with_other_checks_differ():
    """Made-up hashes: two places share the first hash only, two share both."""
    values, checks = np.array([9, 9, 5, 5], np.uint64) << np.uint64(2) | np.uint64(1), np.array([1, 2, 3, 3], np.uint32)
    hashes = Hashes.of(values, checks)
    assert hashes.repeated()[hashes.which].tolist() == [False, False, True, True]
    received = Hashes.received(hashes.messages(0, WINDOWS, 0, 1, 1))
    assert received.repeated()[received.which].tolist() == [True, False, False]


def test_odd_rows(documents, odd_rows):
    found = without_repeated_passages(documents(odd_rows), 4, 20_000).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(odd_rows, 4)


def test_empty_table(documents):
    assert without_repeated_passages(documents([(1, "x")]).where("false")).collect() == []
