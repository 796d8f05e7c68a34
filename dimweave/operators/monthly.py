"""Monthly metric arrays: one row per (month, key) holding daily values.

Two ways to write days' values into a month row:

* ``align="day"``: element d is day d of the month; the arrays reach from
  day 1 through the last loaded day, with 0 on days without a value.  Writing a
  day again overwrites its slot, so loads are idempotent and order-free.
* ``align="append"``: each day's values are appended in day order, so silent
  days leave no element.  Days not newer than the row's last update are
  skipped, which keeps reruns from appending twice.

``updated_at`` of a changed row is the end (next midnight, UTC) of the latest
day written into it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimweave.functions.dates import end_of_day, month_start


def _slot_write(old: Column, days: Column, field: str) -> Column:
    """``old`` with each (day, value) entry of ``days`` written at slot ``day``."""
    by_day = F.map_from_entries(F.transform(days, lambda e: F.struct(e["slot"], e[field])))
    old_len = F.coalesce(F.size(old), F.lit(0))
    length = F.greatest(old_len, F.array_max(F.transform(days, lambda e: e["slot"])))
    return F.transform(F.sequence(F.lit(1), length),
                       lambda i: F.coalesce(F.element_at(by_day, i),
                                            F.when(i <= old_len, F.element_at(old, i)),
                                            F.lit(0)))


def _append(old: Column, days: Column, field: str) -> Column:
    return F.concat(F.coalesce(old, F.array().cast("array<int>")), F.transform(days, lambda e: e[field]))


def merge_days(state: DataFrame, day_values: DataFrame, keys: Sequence[str], arrays: dict[str, str],
               align: str = "day", date_col: str = "event_date", months: Sequence | None = None) -> DataFrame:
    """Write days of values into the monthly rows.

    ``day_values`` has the keys, ``date_col`` and one column per entry of
    ``arrays`` (array column name -> value column name), one row per key and
    day.  Only rows of months present in ``day_values`` are returned, complete,
    ready to replace those months.  When the caller knows those months
    (``months``, first days as dates), the stored side is pruned by partition
    filter instead of a semi join.
    """
    if align not in ("day", "append"):
        raise ValueError(f"align must be 'day' or 'append', not {align!r}")
    entry = F.struct(F.dayofmonth(F.col(date_col)).alias("slot"), end_of_day(F.col(date_col)).alias("loaded"),
                     *[F.col(v).cast("int").alias(a) for a, v in arrays.items()])
    new = (day_values.groupBy(month_start(F.col(date_col)).alias("month_start"), *keys)
           .agg(F.array_sort(F.collect_list(entry)).alias("_days"))
           .withColumn("_in_batch", F.lit(True)))
    if months is not None:
        stored = state.where(F.col("month_start").isin(list(months)))
    else:
        stored = state.join(new.select("month_start").distinct(), "month_start", "left_semi")
    j = stored.join(new, ["month_start", *keys], "full")
    if align == "day":
        days = F.col("_days")
    else:
        days = F.filter("_days", lambda e: F.col("updated_at").isNull() | (e["loaded"] > F.col("updated_at")))
    apply = F.col("_in_batch").isNotNull() & (F.size(days) > 0)
    write = _slot_write if align == "day" else _append
    return j.select(
        "month_start", *keys,
        *[F.when(apply, write(F.col(a), days, a)).otherwise(F.col(a)).alias(a) for a in arrays],
        F.when(apply, F.greatest(F.col("updated_at"), F.array_max(F.transform(days, lambda e: e["loaded"]))))
        .otherwise(F.col("updated_at")).alias("updated_at"),
    )


def monthly_totals(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Total hits, active days and peak daily visitors of each month row."""
    return table.select(
        "month_start", *keys,
        F.aggregate("hit_array", F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x, F.lit(0)))
        .alias("total_hits"),
        F.size(F.filter("hit_array", lambda x: x > 0)).cast("int").alias("active_days"),
        F.array_max("unique_visitors_array").alias("peak_daily_visitors"),
    )
