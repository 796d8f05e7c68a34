"""BPE encoding and decoding through a table of distinct words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.llm import bpe
from dimweave.llm.common import read_table, texts, tokenizer_path

# Distinct words that a task keeps encoded before it starts a new table.
TABLE_WORDS = 1_000_000


class WordTable(dict):
    """Distinct words with their ids as little-endian 32-bit integers, each encoded on first sight."""

    def __init__(self, vocabulary: bpe.ByteBpe):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        if len(self) >= TABLE_WORDS:
            self.clear()
        ids = self[word] = np.array(self.vocabulary.encode_word(word), "<u4").tobytes()
        return ids


def _spec(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian 32-bit integers in one binary) of every text.

    The words of a partition meet in one table, which encodes each distinct word
    once and gives its ids to every position where it stands.  The table is the
    partition's own: one for the whole corpus would shuffle every pair of
    partition and distinct word twice, which is more than the corpus itself,
    to save a few microseconds a word.

    Ids equal the tokenizers library's without begin or end tokens.  Null and
    empty texts give empty ids; repeated rows and null ids stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_spec(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = bpe.load(shared.value)
        table = WordTable(vocabulary)
        for batch in batches:
            ids = [b"".join(map(table.__getitem__, vocabulary.pre_tokens(text.as_py())))
                   for text in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.binary())})

    return texts(docs, id_col, text_col).mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with ``text``: every id joined with its piece, special tokens included.

    The piece table is bounded by the vocabulary and sent to every task.  Bytes
    that aren't UTF-8 become the replacement character; null ids give an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(_spec(tokenizer_file))
    columns = encoded.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = bpe.load(shared.value).pieces
        for batch in batches:
            found = [b"".join(map(pieces.__getitem__, np.frombuffer(ids.as_py() or b"", "<u4").tolist()))
                     .decode("utf-8", "replace") for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(found, pa.string())],
                                             names=[*columns, "text"])

    schema = ", ".join(f"`{c}` {t}" for c, t in encoded.dtypes)
    return encoded.mapInArrow(run, f"{schema}, text string")


def codec_digests_job(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count of every document with digests of its ids and of the text decoded from them."""
    path = tokenizer_file or tokenizer_path()
    coded = decode(encode(read_table(spark, data_dir, "documents"), path), path)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
