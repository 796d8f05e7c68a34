"""Removal of passages that stand more than once, in one document or in several.

Windows of LENGTH bytes start at every byte.  They are first grouped by their
anchor, the GRAM bytes in them that hash lowest: equal windows have it at the same
place, and neighbouring windows mostly share theirs, so a run of about 85 windows
travels as one row.  Runs that stand elsewhere as a whole are repeated throughout.
Other runs of a shared anchor are compared window by window in one task or, where
there are very many, cut into ever smaller parts that Spark groups by their hashes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from dimweave.llm.common import Scratch, read_table, texts
from dimweave.operators.lookups import broadcast_if_small

LENGTH = 200
GRAM = 32  # a power of two
# Bytes of a text that are hashed at a time; very long texts come in several parts.
PART = 1 << 20
# Different runs of one anchor that a task compares at once.
MOST_RUNS = 2000
# Windows in the parts into which more runs than that are cut, pass by pass.
PART_SIZES = (64, 16, 4, 1)

_random = np.random.default_rng(8)
_BYTES = _random.integers(0, 1 << 63, 256, np.uint64)
_FACTORS = _random.integers(0, 1 << 63, 8, np.uint64) | np.uint64(1)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the GRAM bytes from each position on, by doubling their number."""
    h, size = _BYTES[data], 1
    for factor in _FACTORS[:GRAM.bit_length() - 1]:
        h = h[:-size] * factor + h[size:]
        size *= 2
    return (h ^ (h >> np.uint64(32))) * _FACTORS[-1]


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def window_runs(data: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """``start``, number of windows and anchor hash of each run of windows with the same anchor."""
    whole = np.frombuffer(data, np.uint8)
    for at in range(0, len(data) - length + 1, PART):
        hashes = gram_hashes(whole[at:at + PART + length - 1])
        ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
        anchors = (_sliding_min(ranked, length - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(anchors)) + 1])
        counts = np.diff(np.append(starts, len(anchors)))
        yield from zip((starts + at).tolist(), counts.tolist(), hashes[anchors[starts]].view(np.int64).tolist())


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans (start, end) with those that touch made one."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def run_parts(data: bytes, anchor: int, length: int, size: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Start, bytes and core of the parts of a run in which windows have their anchor at most ``size`` places apart.

    Parts begin at fixed distances from the anchor, so equal windows of two runs are in parts with equal cores:
    the core is what all windows that such a part can have share.
    """
    lead = int(np.argmax(gram_hashes(np.frombuffer(data, np.uint8)).view(np.int64) == anchor))
    last = lead - (len(data) - length)
    for low in range(lead // size * size, last - size, -size):
        high = min(low + size - 1, length - GRAM)
        start, end = lead - min(high, lead), lead - max(low, last) + length
        yield start, data[start:end], data[lead - low:lead - high + length]


def _repeated_parts(runs: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """Spans of the repeated windows in ``runs`` of any number (``doc_id``, ``print``, ``start``, ``anchor``, ``bytes``).

    Runs are cut into ever smaller parts, down to single windows.  A part that stands elsewhere as a whole is repeated
    throughout, one whose core stands nowhere else holds no repeated window; only the few parts between are cut further.
    """
    found = None
    for size in PART_SIZES:
        def cut(batches: Iterator[pa.RecordBatch], size: int = size) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc_id, text, start + at, anchor, part, xxhash.xxh3_128_digest(core), xxhash.xxh3_128_digest(part))
                        for doc_id, text, start, anchor, data in zip(*(c.to_pylist() for c in batch.columns))
                        for at, part, core in run_parts(data, anchor, length, size)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if k < 4 else pa.binary()) for k, c in enumerate(zip(*rows))],
                                                     names=["doc_id", "print", "start", "anchor", "bytes", "core", "whole"])

        parts = scratch.save(runs.mapInArrow(
            cut, "doc_id long, print long, start long, anchor long, bytes binary, core binary, whole binary"))
        distinct = scratch.save(parts.groupBy("core", "whole").agg(
            F.count("*").alias("n"), F.min(F.struct("doc_id", "print", "start", "anchor", "bytes")).alias("first")))
        again = parts.join(broadcast_if_small(distinct.where("n > 1").select("whole")), "whole").select(
            "doc_id", "print", "start", F.expr("start + octet_length(bytes)").alias("end"))
        found = again if found is None else found.union(again)
        open_cores = distinct.groupBy("core").agg(F.count("*").alias("parts"), F.min("n").alias("least")).where(
            "parts > 1 AND least = 1").select("core")
        runs = distinct.join(broadcast_if_small(open_cores), "core").select("first.*")
        if runs.isEmpty():
            break
    return found


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``print`` (a hash of the text) and ``spans`` of the bytes in repeated windows.

    ``docs`` has ``doc_id``, ``text`` and ``print``.  Texts without repeated windows have no row.
    """
    scratch = Scratch(docs.sparkSession, "repeated-passages")

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data = batch.column("text")[row].as_py().encode()
                runs = list(window_runs(data, length))
                if runs:
                    starts, counts, anchors = zip(*runs)
                    whole = [xxhash.xxh3_128_digest(data[s:s + n + length - 1]) for s, n in zip(starts, counts)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(batch.column("doc_id")[row], len(runs)), pa.repeat(batch.column("print")[row], len(runs)),
                         pa.array(starts, pa.int64()), pa.array(counts, pa.int64()), pa.array(anchors, pa.int64()),
                         pa.array(whole, pa.binary())],
                        names=["doc_id", "print", "start", "windows", "anchor", "whole"])

    runs = scratch.save(docs.mapInArrow(
        first_pass, "doc_id long, print long, start long, windows long, anchor long, whole binary"))
    # Runs whose anchor stands nowhere else hold no repeated window.
    anchors = runs.groupBy("anchor").count().where("count > 1").select("anchor")
    runs = scratch.save(runs.join(broadcast_if_small(anchors), "anchor"))
    # Runs that stand elsewhere as a whole are repeated throughout.
    distinct = scratch.save(runs.groupBy("anchor", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "print", "start", "windows")).alias("first")))
    again = runs.join(distinct.where("n > 1").select("whole"), "whole")
    # Where an anchor has other runs too, at the edges of repeated passages, one of each is compared window by window.
    open_anchors = distinct.groupBy("anchor").agg(F.count("*").alias("runs"), F.min("n").alias("least")).where(
        "runs > 1 AND least = 1").select("anchor", (F.col("runs") > MOST_RUNS).alias("many"))
    edges = scratch.save(distinct.join(open_anchors, "anchor").select("anchor", "many", "first.*"))

    def by_text(chosen: str) -> DataFrame:
        runs = edges.where(chosen).groupBy("doc_id", "print").agg(
            F.collect_set(F.struct("start", "windows", "anchor")).alias("runs"))
        return _with_text(docs, scratch.save(runs))

    def run_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data, runs = batch.column("text")[row].as_py().encode(), batch.column("runs")[row].as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(batch.column("doc_id")[row], len(runs)), pa.repeat(batch.column("print")[row], len(runs)),
                     *(pa.array([r[c] for r in runs], pa.int64()) for c in ("start", "anchor")),
                     pa.array([data[r["start"]:r["start"] + r["windows"] + length - 1] for r in runs], pa.binary())],
                    names=["doc_id", "print", "start", "anchor", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, runs in groupby(rows, itemgetter(3)):
            runs = list(runs)
            windows = [[xxhash.xxh3_128_digest(r[4][at:at + length]) for at in range(len(r[4]) - length + 1)] for r in runs]
            counts = Counter(chain.from_iterable(windows))
            found = [(doc_id, text, start + a, start + b) for (doc_id, text, start, _, _), own in zip(runs, windows)
                     for a, b in merged([(at, at + length) for at, w in enumerate(own) if counts[w] > 1])]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                                 names=["doc_id", "print", "start", "end"])

    few = (by_text("NOT many").mapInArrow(run_bytes, "doc_id long, print long, start long, anchor long, bytes binary")
           .repartition("anchor").sortWithinPartitions("anchor")
           .mapInArrow(compare, "doc_id long, print long, start long, end long"))

    # An anchor with very many runs isn't gathered in one task: Spark compares ever smaller parts of them.
    many = by_text("many").mapInArrow(run_bytes, "doc_id long, print long, start long, anchor long, bytes binary")
    found = (again.select("doc_id", "print", "start", F.expr(f"start + windows + {length - 1}").alias("end"))
             .union(few)
             .union(_repeated_parts(many, length, scratch)))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"start": a, "end": b} for a, b in merged([(s["start"], s["end"]) for s in found])]
                     for found in batch.column("spans").to_pylist()]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("print"), pa.array(spans, kind)],
                                             names=["doc_id", "print", "spans"])

    schema = "doc_id long, print long, spans array<struct<start: long, end: long>>"
    return scratch.finish(found.groupBy("doc_id", "print").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
                        .mapInArrow(merge, schema))


def _with_text(docs: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """``docs`` joined with ``found`` by id and text hash; a null id matches itself."""
    found = broadcast_if_small(found.withColumnsRenamed({"doc_id": "found_id", "print": "found_print"}))
    return docs.join(found, F.expr("doc_id <=> found_id AND print = found_print"), how).drop("found_id", "found_print")


def mark_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``repeats``: the byte spans that lie in a window of ``length`` bytes standing twice or more.

    Texts are judged as UTF-8 on the whole input, every occurrence counts, and
    windows never reach from one text into another.  Spans (start, end) are sorted
    and apart.  Null and empty texts, and those shorter than a window, have none;
    a repeated row's windows stand twice, so they count.
    """
    if length < GRAM:
        raise ValueError(f"windows need at least {GRAM} bytes")
    keyed = texts(docs, id_col, text_col).withColumn("print", F.xxhash64("text"))
    spans = broadcast_if_small(repeated_spans(keyed, length)).alias("found")
    same = (docs[id_col].cast("long").eqNullSafe(F.col("found.doc_id"))
            & (F.xxhash64(F.coalesce(docs[text_col].cast("string"), F.lit(""))) == F.col("found.print")))
    return docs.join(spans, same, "left").select(
        *(docs[c] for c in docs.columns),
        F.coalesce("found.spans", F.array().cast("array<struct<start: long, end: long>>")).alias("repeats"))


def _cut(text: str | None, spans: list[dict]) -> bytes:
    data, at, parts = (text or "").encode(), 0, []
    for span in spans:
        parts.append(data[at:span["start"]])
        at = span["end"]
    return b"".join([*parts, data[at:]])


@F.arrow_udf(BinaryType())
def bytes_without(text: pa.Array, spans: pa.Array) -> pa.Array:
    """A text's bytes outside the spans, joined."""
    return pa.array([_cut(t.as_py(), s) for t, s in zip(text, spans.to_pylist())], pa.binary())


@F.arrow_udf(StringType())
def text_without(text: pa.Array, spans: pa.Array) -> pa.Array:
    """A text without the spans and without characters that they cut in two."""
    return pa.array([_cut(t.as_py(), s).decode("utf-8", "ignore") for t, s in zip(text, spans.to_pylist())], pa.string())


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to passages of 200 bytes that stand elsewhere too."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.expr("aggregate(repeats, 0L, (n, x) -> n + x.end - x.start)").alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(bytes_without("text", "repeats"), 256).alias("kept_sha256"))
