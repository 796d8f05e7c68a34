"""From raw documents to packed training sequences.

Each stage gets the documents that the one before kept and returns them with the
same columns; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.llm import line_dedup, near_duplicates, packing, quality_classifier, repeated_passages
from dimweave.llm.common import Scratch, read_table, tokenizer_path
from dimweave.operators.lookups import broadcast_if_small

LEAST_QUALITY = 0.7


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with a new text, without documents that had words and now have none."""
    changed = docs.withColumn("text_left", text)
    had, has = (F.coalesce(F.col(c), F.lit("")).rlike(r"\S") for c in ("text", "text_left"))
    changed = changed.where(has | ~had).withColumn("text", F.col("text_left"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast("long"))
    return changed.select(docs.columns)


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labels finds good."""
    model = quality_classifier.train_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_classifier.score(spark, model, F.col("text")) >= LEAST_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier document or line has, word for word or nearly."""
    marked = line_dedup.mark_duplicate_lines(docs)
    return _with_text(marked, line_dedup.without_dropped_lines(F.col("text"), F.col("dropped_lines"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of each id."""
    found = near_duplicates.near_duplicates(docs)
    dropped = broadcast_if_small(found.where("NOT kept").select("doc_id").distinct())
    left = docs.join(dropped, "doc_id", "left_anti")
    again = broadcast_if_small(docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"))
    once = left.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(again, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 200 bytes and more that stand elsewhere too."""
    marked = repeated_passages.mark_repeats(docs)
    cut = F.when(F.size("repeats") == 0, F.col("text")).otherwise(
        repeated_passages.text_without(F.col("text"), F.col("repeats")))
    return _with_text(marked, cut).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the documents in sequences of 1024 tokens."""
    return packing.pack(docs, tokenizer_path())


STAGES = [("quality", keep_quality), ("repeated lines", drop_repeated_lines), ("near duplicates", drop_near_duplicates),
          ("repeated passages", drop_repeated_passages), ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of a data folder, each written as Parquet and read again."""
    scratch, docs = Scratch(spark, "corpus-pipeline"), read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs
