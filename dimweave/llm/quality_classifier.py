"""A quality classifier for whole texts: naive Bayes support vectors."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.llm.common import read_table, texts
from dimweave.operators.lookups import broadcast_if_small

# N-grams are hashed to this many features, which bounds the model.
FEATURES = 1 << 18
# Labelled rows on which the linear model is fitted; the log-count ratios use all.
SAMPLE_ROWS = 6_000
# Features of fewer labelled documents than this say nothing about a class.
LEAST_DOCS = 5
# Distinct tokens whose hash a task remembers.
REMEMBERED = 100_000

_TOKENS = re.compile(rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\s]+").findall
_AGAIN = b"\x00again"


class TokenHashes(dict):
    def __missing__(self, token: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        h = self[token] = xxhash.xxh3_64_intdigest(token)
        return h


def ngrams(text: str, hashes: TokenHashes) -> np.ndarray:
    """The distinct features of a text: its words and runs of marks, alone and in pairs.

    A token that repeats the one before it counts as "again", whatever it is.
    """
    tokens = _TOKENS(text.encode().lower())
    one = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    one[1:][one[1:] == one[:-1]] = hashes[_AGAIN]
    two = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]
    return np.unique(np.concatenate([one, two ^ (two >> np.uint64(29))]) % np.uint64(FEATURES)).astype(np.int32)


class Model(NamedTuple):
    ratios: np.ndarray  # log-count ratio of each feature
    weights: np.ndarray  # of the linear model on the scaled features
    bias: float
    slope: float  # score = logistic(slope * margin + shift)
    shift: float

    def score(self, features: np.ndarray) -> float:
        x = self.ratios[features]
        margin = self.bias + float(x @ self.weights[features]) / (float(np.sqrt(x @ x)) or 1.0)
        return 1 / (1 + float(np.exp(-np.clip(self.slope * margin + self.shift, -50, 50))))


def fit_hinge(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray,
              cost: float = 1.0, passes: int = 12, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear hinge-loss model by dual coordinate descent.

    Errors of the rarer class cost as much in total as those of the other.
    """
    weights, bias, dual = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    sign = np.where(good, 1.0, -1.0)
    most = cost * np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    scaled = [ratios[r] / (np.linalg.norm(ratios[r]) or 1.0) for r in rows]
    squares = np.array([x @ x + 1 for x in scaled])
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            slack = 1 - sign[i] * (scaled[i] @ weights[rows[i]] + bias)
            new = min(max(dual[i] + slack / squares[i], 0.0), most[i])
            if step := (new - dual[i]) * sign[i]:
                weights[rows[i]] += step * scaled[i]
                bias += step
                dual[i] = new
    return weights, bias


def fit_logistic(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities (Platt's targets, Newton's method)."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, beta = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -50, 50)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        beta += np.clip(np.linalg.solve(hessian, x.T @ (target - p)), -2, 2)
    return float(beta[0]), float(beta[1])


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit the classifier on rows of ``doc_id``, ``text`` and ``good`` (boolean).

    Class counts of every feature come from all rows, added up by Spark; at most
    ``sample_rows`` rows, chosen by a hash of their id, reach the linear fit.
    With one class only, every text gets that class's smoothed share as score.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = TokenHashes()
        for batch in batches:
            found = [ngrams(t.as_py(), hashes).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary()),
                                              batch.column("good")], names=["doc_id", "features", "good"])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows, hashes = np.zeros((2, FEATURES), np.int64), [0, 0], TokenHashes()
        for batch in batches:
            for text, good in zip(batch.column("text"), batch.column("good").to_pylist()):
                total[int(good)][ngrams(text.as_py(), hashes)] += 1
                rows[int(good)] += 1
        used = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_pydict({
            "feature": np.append(used, -1).astype(np.int32), "bad": np.append(total[0][used], rows[0]),
            "good": np.append(total[1][used], rows[1])})

    table = (labelled.mapInArrow(counts, "feature int, bad long, good long")
             .groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas())
    rows = table[table.feature == -1]
    n_bad, n_good = int(rows.bad.sum()), int(rows.good.sum())
    if not n_bad or not n_good:
        share = (n_good + 1) / (n_good + n_bad + 2)
        return Model(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, 0.0, float(np.log(share / (1 - share))))
    table, ratios = table[(table.feature >= 0) & (table.good + table.bad >= LEAST_DOCS)], np.zeros(FEATURES, np.float32)
    good, bad = (table.good + 1) / (n_good + 2), (table.bad + 1) / (n_bad + 2)
    ratios[table.feature] = np.log(good / bad)

    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample: pd.DataFrame = chosen.mapInArrow(features, "doc_id long, features binary, good boolean").toPandas()
    held = [np.frombuffer(f, np.int32) for f in sample.features]
    labels = sample.good.to_numpy(bool)
    if labels.all() or not labels.any():
        raise ValueError("the sample holds one class only; raise sample_rows")
    weights, bias = fit_hinge(held, labels, ratios)
    plain = Model(ratios, weights, bias, 1.0, 0.0)
    margins = np.array([np.log(s / (1 - s)) for s in map(plain.score, held)])
    return Model(ratios, weights, bias, *fit_logistic(margins, labels))


def score(spark: SparkSession, model: Model, text: Column) -> Column:
    """The score (0 to 1) of a text, null and empty ones too."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, hashes = shared.value, TokenHashes()
        for batch in batches:
            yield pa.array([model.score(ngrams(t.as_py() or "", hashes)) for t in batch], pa.float64())

    return run(text)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row's label is kept from training (a quarter, by a checksum of its id)."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit on the documents that ``labels`` (doc_id, quality) covers and ``held_out`` leaves."""
    known = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").where(~held_out())
             .select("doc_id", (F.col("quality") > 0).alias("good")).distinct())
    return train(texts(docs).where(~held_out()).join(broadcast_if_small(known), "doc_id"), sample_rows)


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model fitted on three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_on_labels(docs, read_table(spark, data_dir, "labels"))
    return docs.select("doc_id", held_out().alias("held_out"), score(spark, model, F.col("text")).alias("score")
                       ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
