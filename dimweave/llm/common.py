"""Table readers and intermediate storage shared by the corpus operators."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.session import work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` of every row, a null text being empty."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Scratch:
    """Intermediate tables of one run, in a folder of their own under the shared work folder.

    A saved table cuts the lineage: losing an executor later costs a read, not a
    recomputation.  ``drop`` and ``finish`` remove tables that this object has saved.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.base = f"{work_dir(spark)}/dimweave/{job}-{uuid.uuid4().hex[:12]}"
        self.saved: dict[int, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.base}/{len(self.saved)}"
        df.write.option("compression", "zstd").parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.saved[len(self.saved)] = path
        table._scratch_path = path
        return table

    def finish(self, result: DataFrame) -> DataFrame:
        """``result`` saved, and every table that led to it removed."""
        before = list(self.saved.values())
        result = self.save(result)
        for path in before:
            self._remove(path)
        return result

    def drop(self, table: DataFrame) -> None:
        path = getattr(table, "_scratch_path", None)
        if path in self.saved.values():
            self._remove(path)

    def _remove(self, path: str) -> None:
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
