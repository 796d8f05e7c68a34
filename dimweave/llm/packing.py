"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimweave.llm import bpe
from dimweave.llm.common import Scratch, read_table, texts, tokenizer_path
from dimweave.llm.cutting_stock import cutting_plan

# Lengths are planned in steps of this many tokens, which keeps the linear
# program small and costs at most STEP - 1 tokens of padding a piece.
STEP = 4

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "size int, part int, nth long")


def cut_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int,
               id_col: str, text_col: str) -> DataFrame:
    """Encode every text, add ``end_id`` and cut it every ``capacity`` tokens.

    ``nth`` numbers the pieces of one size (in steps) within the task ``part``.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, part, seen = bpe.load(shared.value), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(vocabulary.encode(text.as_py()), end_id).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    size = -(-len(piece) // STEP)
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids), size, part, seen[size]))
                    seen[size] += 1
            types = [pa.int64()] * 5 + [pa.int32()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 8, types)],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "size", "part", "nth"])

    return texts(docs, id_col, text_col).mapInArrow(run, PIECES)


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 0,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every token of every document in sequences of at most ``capacity`` tokens.

    A document's full pieces are sequences of their own.  What is left of each
    document is combined by a cutting-stock plan over the histogram of lengths;
    the driver sees that histogram alone.  Pieces of one length are ranked across
    all tasks, and a piece's rank says which use of which pattern takes it.

    Returns one row per piece: its place in its document (``start``, ``length``),
    a checksum of its ids, the document's tokens with the end id, its sequence
    and the offset there (gapless from 0), and ``padded_to``, the length to which
    the sequence is padded: the capacity, or its own length if a power of two.
    A null or empty text is one piece of one token; repeated rows and null ids
    are packed like any others.
    """
    if capacity % STEP:
        raise ValueError(f"the capacity must be a multiple of {STEP}")
    spark = docs.sparkSession
    pieces = Scratch(spark, "packing").save(cut_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col))
    counts = pieces.groupBy("size", "part").count()
    demand = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("count").alias("n")).collect()}

    slots, taken, sequence = [], defaultdict(int), 0
    for times, held in cutting_plan(demand, capacity // STEP):
        for size, each in held.items():
            slots.append((size, taken[size], taken[size] + times * each, sequence, each))
            taken[size] += times * each
        sequence += times
    slots = spark.createDataFrame(slots, "size int, first long, end long, sequence long, each int")

    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("size", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    placed = (pieces.join(ranks, ["size", "part"])
              .withColumn("rank", F.col("before") + F.col("nth"))
              .join(F.broadcast(slots), "size")  # bounded by the lengths there are, not by the documents
              .where("rank >= first AND rank < end")
              .withColumn("sequence_id", F.expr("sequence + (rank - first) DIV each")))
    inside = Window.partitionBy("sequence_id")
    ahead = (inside.orderBy(F.desc("length"), "rank", "size").rowsBetween(Window.unboundedPreceding, -1))
    filled = F.sum("length").over(inside)
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset"),
        F.when(F.bit_count(filled) == 1, filled).otherwise(capacity).alias("padded_to"))


def packing_job(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack(read_table(spark, data_dir, "documents"), tokenizer_file or tokenizer_path())
