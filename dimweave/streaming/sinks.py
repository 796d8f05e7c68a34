"""Streaming sinks: idempotent micro-batch writers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def without_stored(batch: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose keys, NULLs included, ``stored`` lacks."""
    return batch.join(stored, [batch[k].eqNullSafe(stored[k]) for k in keys], "left_anti")


def jdbc_append(url: str, table: str, keys: Sequence[str], user: str, password: str, driver: str
                ) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer appending each micro-batch to an existing JDBC table.

    The table holds the batch's columns and ``batch_id``.  A batch that runs again
    after a stop adds only rows whose ``keys`` it hasn't written yet, so a
    half-written batch is completed and nothing is written twice.  Needs the
    database's JDBC driver on the classpath.
    """
    props = {"user": user, "password": password, "driver": driver}

    def write(batch: DataFrame, batch_id: int) -> None:
        written = f"(SELECT {', '.join(keys)} FROM {table} WHERE batch_id = {int(batch_id)}) AS written"
        missing = without_stored(batch, batch.sparkSession.read.jdbc(url, written, properties=props), keys)
        missing.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.jdbc(url, table, mode="append", properties=props)

    return write
