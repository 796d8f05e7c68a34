"""The set join against a comparison of all documents with all others."""

from __future__ import annotations

import random

import numpy as np
import pytest

from dimweave.llm.set_join import block_keys, similar_sets

SCHEMA = "doc_id long, text string, id long, key string"


def word_runs(text: str | None, words: int) -> frozenset:
    found = (text or "").encode().lower().split()
    return frozenset(tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))) if found else frozenset()


def expected(rows: list[tuple], words: int, percent: int) -> list[tuple]:
    sets = {i: word_runs(t, words) for i, t in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and sets[b] and group[a] != group[b]:
                common = len(sets[a] & sets[b])
                if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                    low, high = sorted((group[a], group[b]))
                    group = {i: low if g == high else g for i, g in group.items()}
    return sorted((i, len(s), group[i]) for i, s in sets.items())


def check(spark, rows: list[tuple], words: int = 3, percent: int = 90) -> None:
    got = similar_sets(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA), words, percent)
    assert sorted(map(tuple, got.collect())) == expected(rows, words, percent)


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + 1] = rng.choice([[], [f"w{rng.randrange(10**6)}"], [words[at], f"w{rng.randrange(10**6)}"]])
    return " ".join(words)


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_groups_of_near_copies_equal_brute_force(spark, words, percent):
    rng, rows = random.Random(words), []
    for size, copies in ((9, 30), (25, 40), (60, 60), (150, 120), (700, 40)):
        base = [f"w{rng.randrange(2000)}" for _ in range(size)]
        rows += [edited(rng, base, rng.randrange(max(2, size // 15))) for _ in range(copies)]
    passage = " ".join(f"p{i}" for i in range(60))
    rows += [f"{passage} " + " ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randrange(5, 90))) for _ in range(80)]
    rng.shuffle(rows)
    check(spark, list(enumerate(rows)), words, percent)


def test_empty_short_repeated_and_very_long_texts(spark):
    long = [f"w{i % 70_001}" for i in range(200_000)]
    check(spark, [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "ONE"), (6, "one two"), (7, "two one"),
                  (8, " ".join(long)), (9, " ".join(long[:-500] + ["end"])), (10, "é É"), (11, "É é"), (12, "one two")])


def test_rows_without_id_and_no_rows(spark):
    rows = [(None, "a b c d", 1, ""), (7, "a b c d", 1, ""), (7, "a b c d", 1, ""), (None, None, 1, "")]
    got = similar_sets(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, got)) == sorted(["Row(doc_id=None, n_shingles=1, component_id=None)", "Row(doc_id=None, n_shingles=0, component_id=None)"]
                                           + ["Row(doc_id=7, n_shingles=1, component_id=7)"] * 2)
    assert similar_sets(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sets_at_the_limit_share_a_list():
    rng = np.random.default_rng(5)
    for _ in range(3000):
        size = int(rng.integers(1, 400))
        items = rng.integers(0, 1 << 63, size * 2, np.uint64)
        apart = 2 * size * 10 // 190
        gone = int(rng.integers(0, apart + 1))
        other = np.concatenate([items[gone:size], items[size:size + apart - gone]])
        total = size + len(other)
        if len(other) and apart * 190 <= total * 10:
            assert np.intersect1d(block_keys(np.sort(items[:size]), 90), block_keys(np.sort(other), 90)).size
