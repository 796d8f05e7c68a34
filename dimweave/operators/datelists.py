"""Cumulative activity date lists.

A date-list table holds, per key, the ascending distinct dates on which the key
was active.  ``cumulate_dates`` merges a batch of (key, date) activity into
it: the batch is reduced to one sorted set of dates per key (a partial
aggregation, so a key with millions of events ships at most one row per map
task), then full-outer-joined with the stored table on the key.  Stored keys
without new activity keep their row, ``updated_at`` included; a list grows by
at most one element per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimweave.functions.dates import datelist_int


def activity_sets(activity: DataFrame, keys: Sequence[str], date_col: str = "event_date") -> DataFrame:
    """Per key, the ascending distinct dates of ``activity`` (NULL keys and dates dropped)."""
    present = F.col(date_col).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    return (activity.where(present).groupBy(*keys)
            .agg(F.array_sort(F.collect_set(date_col)).alias("_new_dates")))


def cumulate_dates(state: DataFrame, activity: DataFrame, keys: Sequence[str], list_col: str,
                   loaded_at: Column, date_col: str = "event_date") -> DataFrame:
    """Merge ``activity`` (keys, ``date_col``) into a date-list ``state``.

    Output columns: keys, ``list_col``, ``datelist_int``, ``updated_at``.
    Merging is a set union, so reloading a batch, or splitting it, gives the
    same lists.
    """
    new = activity_sets(activity, keys, date_col).withColumn("_in_batch", F.lit(True))
    stored = state.select(*keys, list_col, "datelist_int", "updated_at")
    j = stored.join(new, list(keys), "full")
    in_batch = F.col("_in_batch").isNotNull()
    merged = F.array_sort(F.array_union(F.coalesce(F.col(list_col), F.array().cast("array<date>")),
                                        F.col("_new_dates")))
    return j.select(
        *keys,
        F.when(in_batch, merged).otherwise(F.col(list_col)).alias(list_col),
        F.when(in_batch, datelist_int(merged)).otherwise(F.col("datelist_int")).alias("datelist_int"),
        F.when(in_batch, loaded_at).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def activity_flags(table: DataFrame, keys: Sequence[str], list_col: str, as_of: str) -> DataFrame:
    """Per stored key with a date on or before ``as_of``: active that day, days
    active in the last 7 and 28 days, and the last active date."""
    day = F.lit(as_of).cast("date")

    def days_within(n: int) -> Column:
        return F.size(F.filter(F.col(list_col), lambda d: (d >= F.date_sub(day, n - 1)) & (d <= day)))

    upto = F.filter(F.col(list_col), lambda d: d <= day)
    return (table.where(F.size(upto) > 0)
            .select(*keys, F.array_contains(F.col(list_col), day).alias("active_on_day"),
                    days_within(7).cast("int").alias("days_active_7"),
                    days_within(28).cast("int").alias("days_active_28"),
                    F.array_max(upto).alias("last_active_date")))


def active_counts(table: DataFrame, keys: Sequence[str], list_col: str, start: str, end: str,
                  windows: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Per day D in [start, end): how many keys were active on D and within the
    last n days for each n of ``windows`` (``active_<n>d`` columns).

    ``table`` has one row per key.  Each stored date covers the days from itself
    to n - 1 days later or to the key's next date, so a key's spans never
    overlap.  Spans add 1 where they begin and take 1 away after they end; those
    changes are summed by day in each task, and only they are shuffled.  Days
    without an active key are left out.
    """
    first, stop = F.lit(start).cast("date"), F.lit(end).cast("date")
    dates = F.col(list_col)
    spans = table.select(F.explode(F.transform(dates, lambda d, i: F.struct(
        d.alias("d"), F.get(dates, i + 1).alias("next")))).alias("_s")).select("_s.*")
    changes = []
    for n in windows:
        begin = F.greatest(F.col("d"), first)
        after = F.least(F.date_add("d", n), F.col("next"), stop)  # least() skips a missing next date
        for day, change in ((begin, 1), (after, -1)):
            changes.append(F.struct(day.alias("day"), *(
                F.when(begin < after, F.lit(change if m == n else 0)).otherwise(0).alias(f"_c{m}") for m in windows)))
    by_day = (spans.select(F.explode(F.array(*changes)).alias("_x")).select("_x.*")
              .groupBy("day").agg(*[F.sum(f"_c{n}").alias(f"_c{n}") for n in windows]))
    calendar = table.sparkSession.range(1).select(F.explode(F.sequence(first, F.date_sub(stop, 1))).alias("day"))
    # One row per day of the range, so one ordered task is cheap.
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = calendar.join(by_day, "day", "left").select(
        "day", *[F.coalesce(F.sum(f"_c{n}").over(upto), F.lit(0)).alias(f"active_{n}d") for n in windows])
    return totals.where(F.col(f"active_{max(windows)}d") > 0)
