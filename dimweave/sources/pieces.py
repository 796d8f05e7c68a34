"""Tables kept as pieces: one small folder of rows per loaded step, merged when read.

A load of a day (or a year) writes that day's rows and nothing else.  Then one
record in a log publishes the new pieces, of several tables at once if need be.
Readers follow the log and pieces never change once written, so a stop between
any two writes leaves the last published state readable.

The log also keeps a digest of each step's rows.  A later run compares it with
the digest of its input and loads only the steps that are new or have changed,
so rows that arrive late for a loaded day are taken in.

When a table has gathered many pieces, ``compact`` folds them into one base.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimweave.sources.tables import empty_table

_LOG = "seq long, table string, step string, folder string, digest string"
_BASE = "(base)"
# Pieces that a table gathers before they are folded into a base.
COMPACT_AFTER = 200
# Steps that one write loads: a stop costs at most their work.
STEPS_AT_ONCE = 31
_NO_ROWS = "0:0"


@dataclass(frozen=True)
class PieceTable:
    """A table of a ``PieceStore``: ``fold(base, rows)`` merges the rows of new pieces into a base."""

    name: str
    base_schema: str
    piece_schema: str
    fold: Callable[[DataFrame, DataFrame], DataFrame]
    # Columns that tell whether a step has changed; all if empty.
    compared: tuple[str, ...] = ()


@dataclass(frozen=True)
class Piece:
    table: str
    step: str
    folder: str | None
    digest: str


def latest_rows(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A fold in which new rows replace stored rows with the same keys."""
    return lambda base, rows: base.join(rows.select(*keys), list(keys), "left_anti").unionByName(rows)


def digests(rows: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Row count and order-free hash of the rows of each ``_step``."""
    found = rows.groupBy(F.col("_step").alias("step")).agg(
        F.count("*").alias("n"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("h"))
    return {r["step"]: f"{r['n']}:{r['h']}" for r in found.collect()}


class PieceStore:
    """Tables under ``root`` that share one log, so that they can be published together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._log: list | None = None

    def log(self) -> list:
        """Published records, oldest first: one per loaded step and base."""
        if self._log is None:
            try:
                self._log = self.spark.read.schema(_LOG).json(f"{self.root}/_log").orderBy("seq").collect()
            except AnalysisException:
                self._log = []
        return self._log

    def loaded(self, table: PieceTable) -> dict[str, str]:
        """Digest of every loaded step of a table."""
        return {r["step"]: r["digest"] for r in self.log() if r["table"] == table.name and r["step"] != _BASE}

    def stage(self, table: PieceTable, rows: DataFrame, step: Column, steps: Iterable[str]) -> list[Piece]:
        """Write the rows of ``steps`` (values of ``step``), each to a folder of its own, unpublished.

        A step without rows is recorded too, so that it counts as loaded.
        """
        folder = f"{self.root}/{table.name}/{uuid.uuid4().hex[:12]}"
        self._stepped(table, rows, step).write.partitionBy("_step").parquet(folder)
        written = self.spark.read.schema(f"{table.piece_schema}, _step string").parquet(folder)
        found = digests(written, self._compared(table))
        return [Piece(table.name, s, f"{folder}/_step={s}" if s in found else None, found.get(s, _NO_ROWS)) for s in steps]

    def publish(self, pieces: Sequence[Piece]) -> None:
        """Make staged pieces part of their tables, all at once: the log gets one more file."""
        if not pieces:
            return
        start = self.log()[-1]["seq"] + 1 if self.log() else 0
        records = [Row(seq=start + i, table=p.table, step=p.step, folder=p.folder, digest=p.digest) for i, p in enumerate(pieces)]
        values = F.array(*(F.struct(*(F.lit(v).alias(c) for c, v in r.asDict().items())) for r in records))
        self.spark.range(0, 1, 1, 1).select(F.inline(values)).write.mode("append").json(f"{self.root}/_log")
        self._log = self.log() + records

    def read(self, table: PieceTable, staged: Sequence[Piece] = ()) -> DataFrame:
        """The table as published, or as it would be with ``staged`` pieces added."""
        base, folders = None, {}
        for r in [*self.log(), *staged]:
            name, step, folder = (r.table, r.step, r.folder)
            if name == table.name:
                if step == _BASE:
                    base, folders = folder, {}
                else:
                    folders[step] = folder
        paths = [f for f in folders.values() if f]
        stored = self.spark.read.schema(table.base_schema).parquet(base) if base else empty_table(self.spark, table.base_schema)
        if not paths:
            return stored
        rows = self.spark.read.schema(table.piece_schema).parquet(*paths)
        return table.fold(stored, rows).select(*stored.columns)

    def compact(self, table: PieceTable, after: int = COMPACT_AFTER) -> None:
        """Fold the pieces into a new base once there are more than ``after``."""
        log = [r["step"] for r in self.log() if r["table"] == table.name]
        if len(log) - (max((i for i, s in enumerate(log) if s == _BASE), default=-1) + 1) > after:
            folder = f"{self.root}/{table.name}/{uuid.uuid4().hex[:12]}"
            self.read(table).write.parquet(folder)
            self.publish([Piece(table.name, _BASE, folder, "")])

    def changed(self, table: PieceTable, rows: Callable[[Sequence[str]], DataFrame], step: Column,
                steps: Sequence[str]) -> list[str]:
        """Those of ``steps`` that are new, or whose rows are no longer the ones that were loaded."""
        known = self.loaded(table)
        again = [s for s in steps if s in known]
        if not again:
            return list(steps)
        now = digests(self._stepped(table, rows(again), step), self._compared(table))
        return [s for s in steps if now.get(s, _NO_ROWS) != known.get(s)]

    def bring_up(self, table: PieceTable, rows: Callable[[Sequence[str]], DataFrame], step: Column,
                 steps: Sequence[str]) -> None:
        """Load ``steps`` in order, a few at a time.

        ``rows(steps)`` gives the input of some steps.  Loaded steps are skipped
        unless their input has changed; after a stop, a rerun goes on from the last published step.
        """
        todo = self.changed(table, rows, step, steps)
        for at in range(0, len(todo), STEPS_AT_ONCE):
            batch = todo[at:at + STEPS_AT_ONCE]
            self.publish(self.stage(table, rows(batch), step, batch))

    def load(self, table: PieceTable, rows: Callable[[Sequence[str]], DataFrame], step: Column, steps: Sequence[str]) -> DataFrame:
        """``bring_up`` a table and return it."""
        self.bring_up(table, rows, step, steps)
        self.compact(table)
        return self.read(table)

    def ahead_of(self, published: PieceStore, tables: Sequence[PieceTable]) -> list[Piece]:
        """The latest pieces here that ``published`` doesn't have, or has with other rows."""
        latest = {(r["table"], r["step"]): r for r in self.log()}
        known = {t.name: published.loaded(t) for t in tables}
        return [Piece(*(r[c] for c in ("table", "step", "folder", "digest"))) for r in latest.values()
                if r["table"] in known and known[r["table"]].get(r["step"]) != r["digest"]]

    def _stepped(self, table: PieceTable, rows: DataFrame, step: Column) -> DataFrame:
        return rows.select(*self._columns(table.piece_schema), step.cast("string").alias("_step"))

    def _compared(self, table: PieceTable) -> Sequence[str]:
        return table.compared or self._columns(table.piece_schema)

    def _columns(self, schema: str) -> list[str]:
        return StructType.fromDDL(schema).names
