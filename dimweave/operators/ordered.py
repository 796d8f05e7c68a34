"""Running aggregates over a table's order without a single-task window.

A window ordered over the whole table runs in one task.  Instead the rows
are cut into chunks of consecutive rows (a fixed number of positions within a
file, or a short span of arrival time): each chunk's maximum is computed in
parallel, a prefix maximum over the small chunk table gives each chunk the
maximum of everything before it, and a window per chunk finishes the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dimweave.sources.tables import FILE_COL, POS_COL

CHUNK_ROWS = 1 << 20


def running_max_before(df: DataFrame, value: str, out: str, chunk_rows: int = CHUNK_ROWS,
                       order: Sequence[str] = (FILE_COL, POS_COL),
                       chunk: Sequence[Column] | None = None) -> DataFrame:
    """Add ``out``: the largest non-null ``value`` among rows ordered before each row.

    By default the order is the stored order (``_file``, ``_pos``) and chunks
    are ``chunk_rows`` consecutive positions of a file.  ``chunk`` may give
    other chunk keys; they must be non-decreasing along ``order``.
    """
    if chunk is None:
        chunk = [F.col(FILE_COL), F.floor(F.col(POS_COL) / F.lit(chunk_rows))]
    names = [f"_chunk{i}" for i in range(len(chunk))]
    chunked = df.select("*", *[c.alias(n) for c, n in zip(chunk, names)])
    chunk_max = chunked.groupBy(*names).agg(F.max(value).alias("_chunk_max"))
    # One row per chunk, tiny next to the data, so one ordered task is cheap.
    before = Window.orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.select(*names, F.max("_chunk_max").over(before).alias("_carry"))
    inside = Window.partitionBy(*names).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = chunked.withColumn("_local", F.max(value).over(inside))
    joined = with_local.join(carry, names, "left")
    return joined.withColumn(out, F.greatest(F.col("_local"), F.col("_carry"))).drop(*names, "_local", "_carry")
