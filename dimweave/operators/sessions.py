"""Gap-based sessionization that stays parallel on hot keys.

A session of a key is a maximal run of events, ordered by time, in which each
event comes at most ``gap`` after the previous one; it ends ``gap`` after its
last event.  Sorting every event of a key in one task breaks down when one key
(a monitoring address, a crawler) holds a large share of all events, so the
work is split in two levels:

1. Events are cut into short time buckets per key; sessions are found exactly
   inside each (key, bucket) with a window, and reduced to one row each
   (first time, last time, count).
2. Per key, those pieces are ordered by start and merged when a piece starts
   at most ``gap`` after the latest end seen before it.

Level 2 sees at most one piece per bucket and session, so its per-key input
grows with elapsed time, not with the number of events.  The result equals a
single ordered pass over all events of the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_BUCKET_SECONDS = 60


def sessionize(events: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int = 300,
               count_col: str | None = None, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Sessions of ``events`` per ``keys`` (NULL is a key value of its own).

    Returns keys, ``session_start``, ``session_end`` (last event + gap) and
    ``num_events``: the number of events with a non-null ``count_col`` (all
    events when it is None).  Events with a NULL time are ignored.
    """
    gap = gap_seconds * 1_000_000
    counted = F.col(count_col) if count_col else F.lit(1)
    rows = events.where(F.col(ts).isNotNull()).select(
        *keys, F.unix_micros(F.col(ts)).alias("_t"), counted.alias("_c"))
    rows = rows.withColumn("_bucket", F.floor(F.col("_t") / F.lit(bucket_seconds * 1_000_000)))

    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy("_t")
    level1 = (rows
              .withColumn("_new", F.coalesce(F.col("_t") - F.lag("_t").over(in_bucket) > gap, F.lit(True)))
              .withColumn("_piece", F.sum(F.col("_new").cast("int")).over(
                  in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .groupBy(*keys, "_bucket", "_piece")
              .agg(F.min("_t").alias("_start"), F.max("_t").alias("_last"), F.count("_c").alias("_n")))

    per_key = Window.partitionBy(*keys).orderBy("_start")
    level2 = (level1
              .withColumn("_prev_last", F.max("_last").over(
                  per_key.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("_new", F.coalesce(F.col("_start") - F.col("_prev_last") > gap, F.lit(True)))
              .withColumn("_session", F.sum(F.col("_new").cast("int")).over(
                  per_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .groupBy(*keys, "_session")
              .agg(F.min("_start").alias("_start"), F.max("_last").alias("_last"),
                   F.sum("_n").alias("_n")))
    return level2.select(
        *keys,
        F.timestamp_micros(F.col("_start")).alias("session_start"),
        F.timestamp_micros(F.col("_last") + F.lit(gap)).alias("session_end"),
        F.col("_n").cast("bigint").alias("num_events"),
    )
