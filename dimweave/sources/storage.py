"""Versioned state tables with a progress log.

Parquet files cannot be updated in place, and a table cannot be overwritten
while the plan that produces its next version still reads it.  A
``VersionedTable`` therefore writes each new version to a fresh folder and then
appends one row to a small progress log naming that folder and the step it
completes (a day, a year).  Readers always follow the log, so a job stopped
between the data write and the log append simply redoes that step, and a job
that resumes starts after the last logged step.

Within one run the table alternates between two folders that the run made
itself, so storage stays at two copies however many steps a backfill has.
Tables that grow by small loads are kept as pieces instead (``sources.pieces``).
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PROGRESS_SCHEMA = "seq long, step string, folder string"


class VersionedTable:
    """A table under ``root`` written as versions, with a progress log.

    With ``bucket_by`` (and a DDL ``schema``) every version is a table bucketed
    and sorted by those keys into ``buckets`` buckets, so a later join on the
    keys shuffles only its other side.  The bucket layout lives in the session
    catalog and is declared again over the stored files in a new session.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str | StructType | None = None,
                 bucket_by: Sequence[str] | None = None, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.bucket_by = list(bucket_by) if bucket_by else None
        self.buckets = buckets
        self.run = uuid.uuid4().hex[:12]
        self._latest: dict | None = None
        self._loaded = False
        self._next_slot = 0

    @property
    def progress_dir(self) -> str:
        return f"{self.root}/_progress"

    def latest(self) -> dict | None:
        """The last committed version: ``{"seq", "step", "folder"}`` or None."""
        if not self._loaded:
            try:
                log = self.spark.read.schema(PROGRESS_SCHEMA).json(self.progress_dir)
                rows = log.orderBy(F.col("seq").desc()).limit(1).collect()
            except AnalysisException:
                rows = []
            self._latest = rows[0].asDict() if rows else None
            self._loaded = True
        return self._latest

    def last_step(self) -> str | None:
        latest = self.latest()
        return latest["step"] if latest else None

    def exists(self) -> bool:
        return self.latest() is not None

    def read(self) -> DataFrame:
        """The latest version, or an empty table with the declared schema."""
        latest = self.latest()
        if latest is None:
            if self.schema is None:
                raise FileNotFoundError(f"no version of {self.root} has been written")
            return self.spark.createDataFrame([], self.schema)
        if self.schema is None:
            return self.spark.read.parquet(latest["folder"])
        if self.bucket_by:
            return self.spark.table(self._declare(latest["folder"]))
        stored = self.spark.read.schema(self.schema).parquet(latest["folder"])
        return stored

    def _table_name(self, folder: str) -> str:
        database = "dimweave_state"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.root}/_catalog'")
        return f"{database}.v_{hashlib.sha1(folder.encode()).hexdigest()[:20]}"

    def _declare(self, folder: str) -> str:
        """Name of the bucketed table over ``folder``, declared if this session lacks it."""
        name = self._table_name(folder)
        if not self.spark.catalog.tableExists(name):
            keys = ", ".join(self.bucket_by)
            self.spark.sql(f"CREATE TABLE {name} ({self.schema}) USING parquet CLUSTERED BY ({keys}) "
                           f"SORTED BY ({keys}) INTO {self.buckets} BUCKETS LOCATION '{folder}'")
        return name

    def _log(self, step: str, folder: str) -> None:
        latest = self.latest()
        seq = (latest["seq"] + 1) if latest else 0
        row = self.spark.range(0, 1, 1, 1).select(F.lit(seq).cast("long").alias("seq"), F.lit(str(step)).alias("step"),
                                         F.lit(folder).alias("folder"))
        row.write.mode("append").json(self.progress_dir)
        self._latest = {"seq": seq, "step": str(step), "folder": folder}

    def commit(self, df: DataFrame, step: str) -> DataFrame:
        """Write ``df`` as the complete next version and log ``step`` as done."""
        latest = self.latest()
        folder = f"{self.root}/{self.run}-{self._next_slot}"
        if latest is not None and latest["folder"] == folder:
            self._next_slot ^= 1
            folder = f"{self.root}/{self.run}-{self._next_slot}"
        writer = df.write.mode("overwrite")
        if self.bucket_by:
            # The run's own slot is replaced as a whole, as a bucketed table.
            (writer.bucketBy(self.buckets, *self.bucket_by).sortBy(*self.bucket_by)
             .option("path", folder).saveAsTable(self._table_name(folder)))
        else:
            # Static mode: the run's own slot is replaced as a whole.
            writer.option("partitionOverwriteMode", "static").parquet(folder)
        self._next_slot ^= 1
        self._log(step, folder)
        return self.read()


def write_version(spark: SparkSession, root: str, df: DataFrame, step: str = "written") -> DataFrame:
    """Write ``df`` as the next version of the table at ``root`` and return it.

    Earlier versions stay where they are; readers follow the progress log.
    """
    return VersionedTable(spark, root, df.schema).commit(df, step)


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of the table at ``root``."""
    return VersionedTable(spark, root).read()


def data_file_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """One-row frame with the total size of the Parquet data files under ``folder``.

    Metadata and marker files (``_SUCCESS``, ``.crc``) are excluded; file
    contents are never read, only their listed lengths.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", "true").load(folder))
    return files.agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"))
