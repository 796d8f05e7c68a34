"""Near-duplicate documents by MinHash, with odd sketches to pick the candidates worth confirming."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.llm.common import Scratch, read_table, texts
from dimweave.llm.links import components
from dimweave.llm.set_join import links
from dimweave.llm.word_runs import WordHashes, shingles

# Two documents with a similarity of 0.8 share one of 32 bands of 5 MinHash values
# in all but 3 of a million cases.
BANDS, ROWS = 32, 5
SAMPLES = BANDS * ROWS
SKETCH_LONGS = 8
SKETCH_BITS = 64 * SKETCH_LONGS
# How many times further apart than similar sets two sets may be that are still linked through what both differ in.
REACH = 2

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 32, SAMPLES, np.uint32) | np.uint32(1)
_TERMS = _random.integers(0, 1 << 32, SAMPLES, np.uint32)
_MIX = _random.integers(0, 1 << 63, 16, np.uint64) | np.uint64(1)
_LANES = np.arange(SAMPLES, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX[0]
    return x ^ (x >> np.uint64(29))


def min_hashes(items: np.ndarray) -> np.ndarray:
    """``SAMPLES`` MinHash values of a set of 64-bit hashes."""
    small, least = (items >> np.uint64(32)).astype(np.uint32), np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(small), 2048):
        least = np.minimum(least, (small[at:at + 2048, None] * _FACTORS + _TERMS).min(axis=0))
    return least


def bands(values: np.ndarray) -> np.ndarray:
    """One hash for each band of MinHash values, the band's number included."""
    table = values.astype(np.uint64).reshape(BANDS, ROWS)
    total = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        total = _mixed(total * _MIX[2] + table[:, i])
    return total.view(np.int64)


def odd_sketch(values: np.ndarray) -> np.ndarray:
    """A bitmap in which each MinHash sample flips one bit: samples that two sets share cancel out in its XOR."""
    places = _mixed((_LANES << np.uint64(32)) + values) % np.uint64(SKETCH_BITS)
    odd = (np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64)


def most_bits_apart(similarity: float, deviations: float = 4.5) -> int:
    """Bits in which the odd sketches of two sets of at least this similarity differ at most.

    The expected number plus so many standard deviations, from the samples that
    differ by chance and from those that fall on one bit.
    """
    apart = 1 - similarity
    expected = SKETCH_BITS / 2 * (1 - math.exp(-4 * SAMPLES * apart / SKETCH_BITS))
    spread = math.sqrt(4 * SAMPLES * similarity * apart + expected)
    return math.ceil(expected + deviations * spread)


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    sketch = [f"s{i}" for i in range(SKETCH_LONGS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, prints, keys, sketches = [], [], [], []
            for text in batch.column("text"):
                items = shingles(text.as_py(), words, hashes)
                values = min_hashes(items)
                sizes.append(len(items))
                prints.append(xxhash.xxh3_128_digest(items.tobytes()))
                keys.append(bands(values))
                sketches.append(odd_sketch(values))
            columns = np.array(sketches, np.int64).reshape(-1, SKETCH_LONGS).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), *map(pa.array, columns)],
                names=["doc_id", "n_shingles", "print", "bands", *sketch])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, print binary, bands array<long>, "
                                + ", ".join(f"{s} long" for s in sketch))


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of their word shingles.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links
    lead to) and ``kept`` (whether that is the document itself).  Documents with
    the same shingles count as one from the start, so copies cost nothing further.
    Candidates share a band.  Each band's documents are compared with one of them, and
    with each other only where that leaves a link open (see ``set_join``); odd sketches drop
    those clearly below the threshold first.  Every link is confirmed on full sets.

    Texts without words are linked with nothing.  Rows without id have no
    component and are kept; rows that repeat an id count as one document.
    """
    docs = texts(docs, id_col, text_col)
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    sketch = [f"s{i}" for i in range(SKETCH_LONGS)]
    signed = scratch.save(_signatures(docs, words))
    sets = scratch.save(signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("print").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), *(F.first(c).alias(c) for c in ["bands", *sketch])))
    sketches, limit = sets.select("id", *sketch), most_bits_apart(similarity)

    def promising(pairs: DataFrame) -> DataFrame:
        """Pairs whose odd sketches differ in few enough bits."""
        both = (pairs.join(sketches.alias("x"), "id")
                .join(sketches.withColumnRenamed("id", "centre").alias("y"), "centre"))
        return both.where(" + ".join(f"bit_count(x.{s} ^ y.{s})" for s in sketch) + f" <= {limit}").select("id", "centre")

    members = sets.select("id", "size", F.explode("bands").alias("key"))
    groups = components(links(members, docs, words, round(100 * similarity), scratch, REACH, promising), scratch)
    component = sets.select("print", "id").join(groups, "id", "left").select(
        "print", F.coalesce("component", "id").alias("component"))
    return scratch.finish(signed.select("doc_id", "n_shingles", "print").join(component, "print", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")
    ).selectExpr("doc_id", "n_shingles", "IF(doc_id IS NULL, NULL, component_id) AS component_id",
                 "doc_id IS NULL OR doc_id = component_id AS kept"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=4)
