"""Deduplication by key, keeping the first row in a given order.

``first_per_key`` is an aggregation, not a window: each map task keeps only
its own first row per key before the shuffle, so a key repeated millions of
times ships one row per task instead of all its copies, and no single task has
to sort a hot key's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  drop: Sequence[str] = ()) -> DataFrame:
    """One row per key (NULL keys form a group): the row smallest in ``order_by``.

    ``order_by`` must identify rows uniquely (e.g. file and position), so the
    survivor is deterministic.  Columns in ``drop`` are removed from the output.
    """
    payload = [c for c in df.columns if c not in keys]
    best = F.min(F.struct(*[F.col(c) for c in order_by], *[F.col(c).alias(f"_p_{c}") for c in payload]))
    kept = df.groupBy(*keys).agg(best.alias("_first"))
    out = kept.select(*keys, *[F.col(f"_first._p_{c}").alias(c) for c in payload])
    return out.select(*[c for c in df.columns if c not in drop])


def key_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: ``copies`` (rows) and ``versions`` (distinct rows, NULLs equal).

    Two partial aggregations: identical rows collapse first, then per key.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    return distinct_rows.groupBy(*keys).agg(F.sum("_n").alias("copies"), F.count("*").alias("versions"))
