"""Spelling variants against a comparison of all words with all others."""

from __future__ import annotations

import random
import re
from collections import Counter

from dimweave.llm.spelling_variants import spelling_variants

SCHEMA = "doc_id long, text string, word string, n long"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts: list[str | None]) -> set[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    out = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return out


def run(spark, texts: list[str | None]) -> None:
    got = spelling_variants(spark.createDataFrame([(i, t, "other", 7) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert len(got) == len(expected(texts))
    assert {tuple(r) for r in got} == expected(texts)


def test_random_words_equal_brute_force(spark):
    rng = random.Random(3)
    stems = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(4, 9))) for _ in range(60)]
    words = []
    for stem in stems:
        for _ in range(12):
            at, letter = rng.randrange(len(stem)), rng.choice("abcdeéß")
            word = rng.choice([stem[:at] + letter + stem[at:], stem[:at] + stem[at + 1:], stem[:at] + letter + stem[at + 1:], stem])
            words += [word] * rng.choice([1, 2, 3, 3, 6, 12, 25])
    rng.shuffle(words)
    run(spark, [" ".join(words[i::9]) for i in range(9)])


def test_chains_ties_nulls_and_very_long_words(spark):
    chain = ["aaaaab"] * 3 + ["aaaabb"] * 6 + ["aaabbb"] * 12 + ["aabbbb"] * 24 + ["abbbbb"] * 48 + ["bbbbbb"] * 96
    tie = ["queen"] * 3 + ["queens"] * 6 + ["queeny"] * 6
    long = ["x" * 20_000] * 3 + ["x" * 20_001] * 6
    run(spark, [None, "", " 1 2 3", "École École ÉCOLE École ecole", " ".join(chain), "-".join(tie), "\n".join(long)])


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
    assert spelling_variants(spark.createDataFrame([(1, None, "", 1)], SCHEMA)).count() == 0
