"""Readers for the input tables.

A data folder holds one Parquet table per input, ``<folder>/<name>.parquet``.
``read_input`` applies the declared schema; ``read_in_stored_order`` adds the
file path and row position of every row, which is the only stable notion of
"first" for tables that carry repeated rows and no ordering column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimweave.sources.schemas import INPUTS

FILE_COL = "_file"
POS_COL = "_pos"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in INPUTS:
        reader = reader.schema(INPUTS[name])
    return reader.parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """A table without rows, known as such to the optimizer, which drops joins with it."""
    return spark.range(1).where("false").select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)))


def read_in_stored_order(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Input table plus ``_file`` and ``_pos``: where each row is stored.

    Ordering by (``_file``, ``_pos``) is the order in which the rows were written.
    """
    df = read_input(spark, data_dir, name)
    return df.select("*", F.col("_metadata.file_path").alias(FILE_COL),
                     F.col("_metadata.row_index").alias(POS_COL))
