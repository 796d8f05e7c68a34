"""Spelling variants: words one letter apart, grouped under the spelling used most.

A word is taken as its set of numbered letters (the second "e" of a word differs from
its first), so words one edit apart differ in at most two members: two if a letter was
replaced, one if it was added or left out.  Members are dealt into a few parts.  A
difference of two leaves all parts but two alike, a difference of one all but one;
every choice of such parts gives an exact signature, and words that share none cannot
be near.  An equal join on signatures finds the candidates, and their edit distance decides.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimweave.llm.common import Scratch

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
# Parts for words of the same length, and for words whose lengths differ by one.
PARTS_REPLACED, PARTS_ADDED = 8, 5
# Distinct words that a task counts before it hands them on.
COUNTED_AT_ONCE = 500_000


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` of every run of Latin letters, A-Z in lower case; null texts have none."""
    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                          names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(LETTERS.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    found = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def signatures(word: str) -> tuple[list[int], list[int], list[int]]:
    """A word's signatures among words of its own length, among longer ones and among shorter ones."""
    seen: Counter = Counter()
    parts = [[""] * n for n in (PARTS_REPLACED, PARTS_ADDED)]
    for letter in sorted(word):
        seen[letter] += 1
        member = f"{letter}{seen[letter]}"
        at = zlib.crc32(member.encode())
        for p in parts:
            p[at % len(p)] += member

    def keys(parts: list[str], left_out: int, length: int) -> list[int]:
        return [xxhash.xxh3_64_intdigest(f"{length}|{out}|" + "|".join(p for i, p in enumerate(parts) if i not in out)) - (1 << 63)
                for out in combinations(range(len(parts)), left_out)]

    replaced, added = parts
    return keys(replaced, 2, len(word)), keys(added, 1, len(word)), keys(added, 1, len(word) - 1)


def _signed(words: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.int64())
        for batch in batches:
            keys = zip(*map(signatures, batch.column("word").to_pylist()))
            columns = [pa.array(k, kind) for k in keys] or [pa.array([], kind)] * 3
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=["word", "n", "same", "longer", "shorter"])

    return words.mapInArrow(run, "word string, n long, same array<long>, longer array<long>, shorter array<long>")


def near_words(words: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs of ``words`` (``word``, ``n``) one inserted, deleted or replaced code point apart, in both
    directions: ``word``, ``other`` and ``other_n``."""
    signed = scratch.save(_signed(words))

    def side(keys: str, name: str) -> DataFrame:
        return signed.select(F.explode(keys).alias("key"), F.struct("word", "n").alias(name))

    one_edit = F.levenshtein("x.word", "y.word", 1) == 1
    replaced = side("same", "x").join(side("same", "y"), "key").where((F.col("x.word") < F.col("y.word")) & one_edit)
    added = side("longer", "x").join(side("shorter", "y"), "key").where(one_edit)
    pairs = replaced.select("x", "y").unionByName(added.select("x", "y")).distinct()
    return pairs.selectExpr("inline(array(struct(x.word AS word, y.word AS other, y.n AS other_n), "
                            "struct(y.word AS word, x.word AS other, x.n AS other_n)))")


def _followed(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """``word`` and ``root``: where following forms ends.  Each round doubles the steps taken; counts at least
    double with each step, so rounds are few."""
    roots = scratch.save(forms.select("word", F.col("form").alias("root")))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(on, "root", "left_semi").isEmpty():
            return roots
        further = scratch.save(roots.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
        scratch.drop(roots)
        roots = further


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = 5, least_count: int = 3,
                      dominance: int = 2) -> DataFrame:
    """The common spelling of every word of ``docs``.

    Words are runs of Latin letters with at least ``least_letters`` code points and
    ``least_count`` occurrences over all texts.  ``form`` is the most frequent word one
    edit away (ties: the first in code-point order) if it occurs at least ``dominance``
    times as often, else null; ``root`` follows forms to their end.  ``n`` and ``form_n``
    are the counts, ``n_near`` the number of words one edit away.  Null and empty texts
    have no words; no words give no rows.
    """
    scratch = Scratch(docs.sparkSession, "spelling-variants")
    counts = word_counts(docs, text_col)
    words = scratch.save(counts.where((F.col("n") >= least_count) & (F.length("word") >= least_letters)))
    best = near_words(words, scratch).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    ranked = scratch.save(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.less") >= dominance * F.col("n"), F.col("best")).alias("best")
    ).select("word", F.col("best.other").alias("form"), "n", "n_near", (-F.col("best.less")).alias("form_n")))
    roots = _followed(ranked.where("form IS NOT NULL"), scratch)
    return ranked.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"),
                                                     "n", "n_near", "form_n")
