"""Joins against small lookup tables.

A lookup is broadcast only after its size has been checked; a lookup that has
grown past the bound is joined by shuffling like any other table, so the job
stays correct and only loses the shortcut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``lookup`` with a broadcast hint if it holds at most ``max_rows`` rows.

    The count reads only the lookup and stops early past the bound.
    """
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup


def enrich(df: DataFrame, lookup: DataFrame, keys: Sequence[str] | str, how: str = "left",
           max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left-join a lookup, broadcasting it when its size allows."""
    return df.join(broadcast_if_small(lookup, max_rows), keys, how)
