"""Corpus operators against brute force or the libraries they must agree with.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from dimweave.llm import (bpe_codec, license_notices, line_quality, near_duplicates, nearest_vectors,
                          packing, quality_classifier, repeated_passages, token_counts)
from dimweave.llm.common import Scratch, tokenizer_path
from dimweave.llm.cutting_stock import cutting_plan
from dimweave.llm.links import linked_groups

DOCS = "doc_id long, text string, n_words string, source string"  # n_words: a clashing further column


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeéghilmnorst") for _ in range(rng.randint(2, 9))) for _ in range(n)) + "."


LONG = words(1, 120)
ROWS = [
    (1, LONG), (2, LONG), (3, LONG.replace(".", " end.")), (4, words(2, 90)), (5, None), (6, ""), (7, " \t\n"),
    (8, "one two"), (9, "one two"), (10, words(3, 60) + "\n" + LONG[40:400] + "\n" + words(4, 60)),
    (11, "Wait... 12 € <|endoftext|>  x y 漢字かな 👩‍🔬 don't"), (12, "ab " * 20_000), (None, words(5, 70)), (4, words(2, 90)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "s") for i, t in ROWS], DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_tokens_equal_the_library_and_decode_back(docs, nothing):
    library, path = Tokenizer.from_file(tokenizer_path()), tokenizer_path()
    ids = {t: library.encode(t or "", add_special_tokens=False).ids for _, t in ROWS}
    expected = Counter((i, len((t or "").encode()), len(ids[t]), len(ids[t]) > 512) for i, t in ROWS)
    assert Counter(map(tuple, token_counts.count_tokens(docs, path).collect())) == expected
    decoded = bpe_codec.decode(bpe_codec.encode(docs, path), path).collect()
    assert Counter((r.doc_id, bytes(r.ids), r.text) for r in decoded) == Counter(
        (i, np.array(ids[t], "<u4").tobytes(), t or "") for i, t in ROWS)
    assert token_counts.count_tokens(nothing, path).count() == bpe_codec.encode(nothing, path).count() == 0


def test_packing_places_every_token_once(docs, nothing):
    pieces = packing.pack(docs, tokenizer_path()).toPandas()
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs.where("doc_id <> 4"), tokenizer_path()).collect()}
    for doc_id, own in pieces[pieces.doc_id.notna() & (pieces.doc_id != 4)].groupby("doc_id"):
        own = own.sort_values("start")
        assert list(own.start) == [0, *own.length.cumsum()[:-1]] and own.length.sum() == counts[doc_id] + 1
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 1024
    assert packing.pack(nothing, tokenizer_path()).count() == 0


def test_cutting_plan_meets_demand_with_little_waste():
    demand = {size: 5 + size * 7 % 40 for size in range(1, 257)}
    plan, held = cutting_plan(demand, 256), Counter()
    for times, pattern in plan:
        assert sum(s * n for s, n in pattern.items()) <= 256
        held.update({s: times * n for s, n in pattern.items()})
    assert held == demand
    assert sum(t for t, _ in plan) <= 1.01 * sum(s * n for s, n in demand.items()) / 256 + 1


def test_line_rules_count_as_brute_force(docs, nothing):
    def brute(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = list(zip(found, found[1:], found[2:]))
        counts = Counter(runs)
        return len(found), len({i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(3)})

    got = line_quality.quality_rules(docs).select("doc_id", "n_words", "n_repeat_words").collect()
    assert Counter(map(tuple, got)) == Counter((i, *brute(t)) for i, t in ROWS)
    assert line_quality.quality_rules(nothing).count() == 0


def test_near_duplicates_by_brute_force(docs, nothing):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets = {i: shingles(t) for i, t in ROWS if i is not None}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    got = near_duplicates.near_duplicates(docs, words=4).collect()
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == component
    assert len(got) == len(ROWS) and all(r.kept for r in got if r.doc_id is None)
    assert near_duplicates.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("most_runs", [2000, 1])
def test_repeated_windows_by_brute_force(docs, nothing, monkeypatch, most_runs):
    monkeypatch.setattr(repeated_passages, "MOST_RUNS", most_runs)
    data = [(i, (t or "").encode()) for i, t in ROWS]
    counts = Counter(x[k:k + 200] for _, x in data for k in range(len(x) - 199))

    def kept(x):
        gone = {b for k in range(len(x) - 199) if counts[x[k:k + 200]] > 1 for b in (range(k, k + 200))}
        return hashlib.sha256(bytes(c for b, c in enumerate(x) if b not in gone)).hexdigest()

    marked = repeated_passages.mark_repeats(docs)
    got = marked.select("doc_id", F.sha2(repeated_passages.bytes_without("text", "repeats"), 256)).collect()
    assert Counter(map(tuple, got)) == Counter((i, kept(x)) for i, x in data)
    assert repeated_passages.mark_repeats(nothing).count() == 0


def test_common_passage_is_not_taken_apart_window_by_window(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "MOST_RUNS", 1)
    passage, rows, save = words(5, 60), [], repeated_passages.Scratch.save
    texts = [f"{words(100 + i, 60)} {passage} {words(200 + i, 60)}" for i in range(60)]
    n_runs = sum(len(list(repeated_passages.window_runs(t.encode(), 200))) for t in texts)
    monkeypatch.setattr(repeated_passages.Scratch, "save", lambda self, df: rows.append((t := save(self, df)).count()) or t)
    found = repeated_passages.mark_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {len(r.repeats) for r in found} == {1} and max(rows) <= n_runs


def test_nearest_vectors_by_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=8).astype(np.float32).tolist()) for i in range(300)]
    vectors += [(i, vectors[7][1]) for i in range(300, 340)]  # copies, more than a query asks for
    odd = [(400, None), (420, [0.0] * 8), (440, [float("nan")] * 8), (460, [None] * 8), (None, vectors[0][1])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    found = nearest_vectors.nearest_vectors(table, table.where("vec_id % 20 = 0")).collect()
    data, hits, total = np.array([v for _, v in vectors], float), 0, 0
    for q in range(0, 340, 20):
        scores = data @ data[q]
        best = [i for i in np.lexsort((np.arange(len(data)), -scores)) if i != q][:20]
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, _, _ in own] == list(range(1, 21))
        assert all(abs(scores[i] - s) < 1e-9 for _, i, s in own)
        hits, total = hits + len({i for _, i, _ in own} & set(best)), total + 20
    assert hits >= 0.9 * total and {r.query_id for r in found} == set(range(0, 340, 20))


def test_notices_with_edits_and_exact_places(spark):
    texts = ["Under CC-BY, all rights reserved. CC BY!", "GNU Genral Public Licence v3", "all rights were reserved", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    places = {r.doc_id: sorted((p.label, p.word, p.edits) for p in r.places) for r in license_notices.find_notices(docs).collect()}
    assert places[0] == [("cc-by", 1, 0), ("cc-by", 6, 0), ("reserved", 3, 0)]
    assert [(label, word) for label, word, _ in places[1]] == [("gpl", 1)] and places[1][0][2] == 2
    assert places[2] == places[3] == places[4] == []


def test_quality_on_held_out_labels(spark, sf001):
    scores = quality_classifier.quality_scores_job(spark, sf001).where("held_out")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    right = scores.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.9


def test_remembered_tokens_take_little_memory():
    hashes = quality_classifier.TokenHashes()
    tracemalloc.start()
    for i in range(500_000):
        hashes[b"token%d" % i]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30e6


def test_comparisons_grow_with_the_members_of_a_bucket(spark):
    """300 records share a bucket; only 120 and 121 match, and a finer bucket tells them from the rest."""
    n, compared = 300, []
    members = spark.range(n).selectExpr("id", "0L AS key", "10L + id % 7 AS chars")

    def confirm(pairs):
        compared.append(pairs.count())
        return pairs.where("a = 120 AND b = 121")

    def further(ids):
        return ids.join(members, "id").withColumn("key", F.explode(F.expr("array(0L, 1L + id DIV 2)")))

    groups = linked_groups(members, ["chars"], lambda x, y: F.lit(True), confirm, further, Scratch(spark, "test-links"))
    assert [tuple(r) for r in groups.select("id", "component").collect()] == [(121, 120)]
    assert sum(compared) <= 4 * n


def test_pipeline_runs_over_documents(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001)
    assert 50 < pieces.select("doc_id").distinct().count() <= 200
