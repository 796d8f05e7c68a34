"""Token counts of whole texts, merging only words that aren't tokens themselves."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dimweave.llm import bpe
from dimweave.llm.common import read_table, texts, tokenizer_path

# Counts of merged words that a task remembers before it starts afresh.
REMEMBERED = 1_000_000


class TokenCosts(dict):
    """Tokens per pre-token: 1 for whole tokens, found by merging for the rest."""

    def __init__(self, vocabulary: bpe.ByteBpe, whole: set[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.vocabulary, self.whole = vocabulary, whole

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED + len(self.whole):
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        n = self[word] = len(self.vocabulary.encode_word(word))
        return n


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    Counts equal the tokenizers library's without begin or end tokens; strings
    of special tokens inside a text count as those tokens.  The whole-token set
    is proven once, from the vocabulary alone, and sent to every task; its size
    is bounded by the vocabulary.  Each row gives one row: null and empty texts
    have 0 tokens, repeated rows and null ids stay as they are.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    shared = spark.sparkContext.broadcast((spec, bpe.load(spec).whole_tokens()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec, whole = shared.value
        vocabulary = bpe.load(spec)
        cost = TokenCosts(vocabulary, whole)
        for batch in batches:
            n_bytes, n_tokens = [], []
            for text in batch.column("text"):
                text = text.as_py()
                n_bytes.append(len(text.encode()))
                n_tokens.append(sum(map(cost.__getitem__, vocabulary.pre_tokens(text))))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_bytes": pa.array(n_bytes, pa.int64()),
                "n_tokens": pa.array(n_tokens, pa.int64()),
                "over_limit": pa.array([n > limit for n in n_tokens], pa.bool_())})

    return texts(docs, id_col, text_col).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def token_counts_job(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count of every document, and which exceed a 512-token context."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file or tokenizer_path())
