"""Web activity facts: daily host metrics, cumulative date lists, monthly arrays.

Raw web events carry their time as text (see ``functions.dates``); rows whose
time cannot be read have no event date and count nowhere but in the quality
report and the quarantine.  Hosts are kept exactly as stored, case included.

Stateful tables are loaded in steps (a split date, or one day at a time).  The
split loads write a new version per step; the daily loads write one piece per day
(see ``sources.pieces``), so a stopped backfill resumes after the last published
day and events added to a loaded day are taken in by the next run.  ``updated_at`` records the logical time of the load that last
changed a row: the end (next midnight, UTC) of the latest event day in that
load, unless the caller passes ``loaded_at``.  That keeps reruns
reproducible and makes "a newer load" well defined.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.functions.dates import (datelist_int, end_of_day, event_timestamp,
                                      month_start)
from dimweave.operators.datelists import active_counts, activity_flags, cumulate_dates
from dimweave.operators.monthly import merge_days, monthly_totals
from dimweave.operators.ordered import running_max_before
from dimweave.operators.tables import count_checks
from dimweave.session import default_target, use_utc
from dimweave.sources.schemas import (HOST_ACTIVITY_REDUCED, HOST_DAYS, HOST_SKETCHES, HOSTS_CUMULATED,
                                       USER_DEVICES_CUMULATED)
from dimweave.sources.pieces import PieceStore, PieceTable, latest_rows
from dimweave.sources.storage import VersionedTable, write_version
from dimweave.sources.tables import FILE_COL, POS_COL, empty_table, read_in_stored_order, read_input

RANGE_START = "2023-01-01"
RANGE_END = "2023-03-01"
SPLIT_DATE = "2023-01-16"
FLAGS_DATE = "2023-02-28"
LATE_AFTER = "1 hour"
SKETCH_LG_K = 14
MONTHLY_ARRAYS = {"hit_array": "hits", "unique_visitors_array": "unique_visitors"}

USER_DEVICE_KEYS = ["user_id", "device_id"]
HOST_KEYS = ["host"]
RAW_COLUMNS = ["user_id", "device_id", "referrer", "host", "url", "event_time"]


def _text_date() -> Column:
    return F.to_date(F.substring("event_time", 1, 10))


def typed_events(raw: DataFrame) -> DataFrame:
    """Raw web events plus ``event_ts`` (instant) and ``event_date`` (UTC date)."""
    with_ts = raw.withColumn("event_ts", event_timestamp(F.col("event_time")))
    return with_ts.withColumn("event_date", F.when(F.col("event_ts").isNotNull(), _text_date()))


def dated_between(events: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Typed events dated in [start, end) (open bounds when None).

    Every valid time starts with its date, so a given bound is first tested on
    the text itself, which lets Parquet skip row groups.  Validity is
    tested once; the date of a valid time is its first ten characters, so the
    range test reads them directly instead of repeating the parse.
    """
    text = F.col("event_time")
    cond = event_timestamp(text).isNotNull()
    if end:
        cond = (text < F.lit(end)) & cond & (_text_date() < F.lit(end).cast("date"))
    if start:
        cond = (text >= F.lit(start)) & cond & (_text_date() >= F.lit(start).cast("date"))
    return events.where(cond).withColumn("event_ts", event_timestamp(text)).withColumn("event_date", _text_date())


def host_daily_metrics(events: DataFrame, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Hits and distinct non-null visitors per stored host and day in [start, end)."""
    return host_metrics_of(dated_between(events, start, end))


def host_metrics_of(events: DataFrame) -> DataFrame:
    """Hits and distinct non-null visitors per stored host and day of dated events."""
    return (events.where(F.col("host").isNotNull()).groupBy("host", "event_date")
            .agg(F.count("*").alias("hits"), F.count_distinct("user_id").alias("unique_visitors")))


def host_daily_sketches(events: DataFrame, start: str = RANGE_START, end: str = RANGE_END,
                        lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Exact hits and a mergeable distinct-visitor sketch per host and day.

    The sketches of a month merge into the month's estimate, so a monthly
    count never needs the raw events again and is not a sum of daily counts.
    """
    rows = dated_between(events, start, end).where(F.col("host").isNotNull())
    return rows.groupBy("host", "event_date").agg(F.count("*").alias("hits"),
                                                  F.hll_sketch_agg("user_id", lg_k).alias("visitors_sketch"))


def host_daily_visitors_approx(events: DataFrame, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    daily = host_daily_sketches(events, start, end)
    return daily.select("host", "event_date", "hits",
                        F.hll_sketch_estimate("visitors_sketch").alias("approx_unique_visitors"))


def host_monthly_visitors_approx(events: DataFrame, start: str = RANGE_START,
                                 end: str = RANGE_END) -> DataFrame:
    daily = host_daily_sketches(events, start, end)
    monthly = daily.groupBy("host", month_start(F.col("event_date")).alias("month_start")).agg(
        F.sum("hits").alias("hits"), F.hll_union_agg("visitors_sketch").alias("sketch"))
    return monthly.select("host", "month_start", F.col("hits").cast("bigint"),
                          F.hll_sketch_estimate("sketch").alias("approx_unique_visitors"))


def clean_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): distinct rows with a readable time, typed; and the
    rows whose time is NULL or unreadable, as received."""
    typed = typed_events(events.select(*RAW_COLUMNS))
    clean = (typed.where(F.col("event_ts").isNotNull()).dropDuplicates(RAW_COLUMNS)
             .select("user_id", "device_id", "referrer", "host", "url", "event_ts"))
    quarantine = typed.where(F.col("event_ts").isNull()).select(*RAW_COLUMNS)
    return clean, quarantine


def quality_report(events_in_order: DataFrame) -> DataFrame:
    """Null, unreadable-time, repeat and late-arrival counts of raw web events.

    ``events_in_order`` carries the stored-order columns.  A row is late when
    its time is more than an hour before the latest time stored before it.
    """
    typed = typed_events(events_in_order)
    # Only places and times are sorted; the other counts need one pass without a shuffle of rows.
    with_max = running_max_before(typed.select(FILE_COL, POS_COL, "event_ts"), "event_ts", "_latest_before")
    late = F.col("event_ts") < F.col("_latest_before") - F.expr(f"INTERVAL {LATE_AFTER}")
    late_rows = count_checks(with_max, {"late_row": F.count_if(F.coalesce(late, F.lit(False)))})
    counts = count_checks(typed, {
        "null_user_id": F.count_if(F.col("user_id").isNull()),
        "null_device_id": F.count_if(F.col("device_id").isNull()),
        "null_host": F.count_if(F.col("host").isNull()),
        "null_url": F.count_if(F.col("url").isNull()),
        "null_event_time": F.count_if(F.col("event_time").isNull()),
        "invalid_event_time": F.count_if(F.col("event_time").isNotNull() & F.col("event_ts").isNull()),
    })
    repeated = count_checks(events_in_order.groupBy(*RAW_COLUMNS).count(),
                            {"repeated_row": F.coalesce(F.sum(F.col("count") - 1), F.lit(0))})
    return counts.unionByName(late_rows).unionByName(repeated)


def user_device_activity(events: DataFrame) -> DataFrame:
    """(user_id, device_id, event_date) of dated events, ids as decimal text."""
    return events.select(F.col("user_id").cast("string").alias("user_id"),
                         F.col("device_id").cast("string").alias("device_id"), "event_date")


def host_activity(events: DataFrame) -> DataFrame:
    return events.select("host", "event_date")


def latest_load_time(activity: DataFrame) -> Column | None:
    """End of the latest event day in ``activity``, or None when it is empty."""
    last = activity.agg(F.max("event_date")).first()[0]
    return None if last is None else end_of_day(F.lit(last))


def device_datelist_int(table: DataFrame) -> DataFrame:
    """Preview of each row's dates as ascending yyyymmdd integers."""
    return table.select("user_id", "device_id", "device_activity_datelist",
                        datelist_int(F.col("device_activity_datelist")).alias("datelist_int"))


def _ascending_distinct(list_col: str) -> Column:
    return F.col(list_col) == F.array_sort(F.array_distinct(F.col(list_col)))


def datelist_table_checks(table: DataFrame, name: str, keys: list[str], list_col: str) -> DataFrame:
    """Key and array-rule violations of a cumulative date-list table, all counted in one pass over it."""
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    by_key = table.groupBy(*keys).agg(
        F.count("*").alias("_rows"), F.count_if(has_null).alias("null_key"),
        F.count_if(F.col(list_col).isNotNull() & ~_ascending_distinct(list_col)).alias("unsorted_or_repeated_dates"),
        F.count_if(~F.col("datelist_int").eqNullSafe(datelist_int(F.col(list_col)))).alias("datelist_int_mismatch"))
    checks = {"duplicate_key": F.when(F.col("_rows") > 1, F.col("_rows"))}
    checks |= {c: F.col(c) for c in ("null_key", "unsorted_or_repeated_dates", "datelist_int_mismatch")}
    counts = count_checks(by_key, {c: F.coalesce(F.sum(n), F.lit(0)) for c, n in checks.items()})
    return counts.select(F.lit(name).alias("table_name"), "check_name", "rows")


def monthly_table_checks(table: DataFrame, name: str = "host_activity_reduced") -> DataFrame:
    """Key and array-rule violations of the monthly host arrays."""
    days_in_month = F.dayofmonth(F.last_day(F.col("month_start")))
    per_row = count_checks(table, {
        "null_key": F.count_if(F.col("month_start").isNull() | F.col("host").isNull()),
        "length_mismatch": F.count_if(~F.size("hit_array").eqNullSafe(F.size("unique_visitors_array"))),
        "too_long": F.count_if(F.greatest(F.size("hit_array"), F.size("unique_visitors_array")) > days_in_month),
        "not_month_start": F.count_if(F.col("month_start") != month_start(F.col("month_start"))),
    })
    dup = count_checks(table.groupBy("month_start", "host").count(),
                       {"duplicate_key": F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0))})
    return dup.unionByName(per_row).select(F.lit(name).alias("table_name"), "check_name", "rows")


# ---------------------------------------------------------------------------
# Loads
# ---------------------------------------------------------------------------

def _load(table: VersionedTable, activity: DataFrame, keys: list[str], list_col: str, step: str,
          loaded_at: Column | None = None) -> DataFrame:
    loaded_at = loaded_at if loaded_at is not None else latest_load_time(activity)
    if loaded_at is None:
        return table.read()
    return table.commit(cumulate_dates(table.read(), activity, keys, list_col, loaded_at), step)


def _days(start: str, end: str, after: str | None) -> list[dt.date]:
    first = dt.date.fromisoformat(start)
    if after is not None:
        first = max(first, dt.date.fromisoformat(after) + dt.timedelta(days=1))
    last = dt.date.fromisoformat(end)
    return [first + dt.timedelta(days=i) for i in range((last - first).days)]


def _staged(spark: SparkSession, table: VersionedTable, frame: DataFrame) -> DataFrame:
    """Write ``frame`` once, partitioned by event_date, for the daily steps to read."""
    path = f"{table.root}/_staged/{table.run}"
    frame.write.partitionBy("event_date").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)  # a frame without rows leaves no file to infer it from


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_input(spark, data_dir, "web_events")


def host_daily_metrics_job(spark: SparkSession, data_dir: str, start: str = RANGE_START,
                           end: str = RANGE_END) -> DataFrame:
    """Hits and distinct logged-in visitors per host and day in [start, end)."""
    return host_daily_metrics(_events(spark, data_dir), start, end)


def host_daily_visitors_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact hits and sketched distinct visitors per host and day."""
    return host_daily_visitors_approx(_events(spark, data_dir))


def host_monthly_visitors_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact hits and sketched distinct visitors per host and month."""
    return host_monthly_visitors_approx(_events(spark, data_dir))


def web_events_clean_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write typed, repeat-free events and quarantine rows without a readable time."""
    root = target or default_target(spark, "web_events_clean", data_dir)
    clean, quarantine = clean_events(_events(spark, data_dir))
    write_version(spark, f"{root}/quarantine", quarantine)
    return write_version(spark, f"{root}/clean", clean)


def web_events_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, unreadable times, repeats and late arrivals of the raw events."""
    use_utc(spark)
    return quality_report(read_in_stored_order(spark, data_dir, "web_events"))


def _split_load(spark, data_dir, job, keys, list_col, schema, project, split, target, state_buckets=None):
    events = _events(spark, data_dir)
    table = VersionedTable(spark, target or default_target(spark, job, data_dir, split, state_buckets), schema,
                           bucket_by=keys if state_buckets else None, buckets=state_buckets or 0)
    steps = [(f"before {split}", None, split), (f"from {split}", split, None)]
    # Merging is a set union: every run merges both batches again, so events that
    # arrived since the last one reach the table.
    for step, lo, hi in steps:
        _load(table, project(dated_between(events, lo, hi)), keys, list_col, step)
    return table.read()


def host_sketches() -> PieceTable:
    """Exact hits and a mergeable distinct-visitor sketch per host and day."""
    return PieceTable("host_daily_sketches", HOST_SKETCHES, HOST_SKETCHES, latest_rows(["host", "event_date"]),
                      compared=("host", "event_date", "hits"))


def visitors_between(sketches: DataFrame, start: str, end: str) -> DataFrame:
    """Hits and estimated distinct visitors per host over the days of [start, end), from daily sketches alone."""
    days = sketches.where((F.col("event_date") >= F.lit(start).cast("date")) & (F.col("event_date") < F.lit(end).cast("date")))
    return days.groupBy("host").agg(
        F.sum("hits").alias("hits"), F.hll_sketch_estimate(F.hll_union_agg("visitors_sketch")).alias("approx_unique_visitors"))


def host_daily_sketch_merge_job(spark: SparkSession, data_dir: str, start: str = RANGE_START, end: str = RANGE_END,
                                target: str | None = None) -> DataFrame:
    """Store one visitor sketch per host and day, then answer [start, end) from the stored sketches."""
    events = _events(spark, data_dir)
    store = PieceStore(spark, target or default_target(spark, "host_daily_sketches", data_dir))
    dates = dated_between(events, None, None).select(F.col("event_date").cast("string")).distinct().orderBy("event_date")
    sketches = store.load(host_sketches(), lambda days: host_daily_sketches(_dated_on(events, days), None, None),
                          F.col("event_date"), [r[0] for r in dates.collect()])
    return visitors_between(sketches, start, end)


def user_devices_cumulated_load_job(spark: SparkSession, data_dir: str, split: str = SPLIT_DATE,
                                    target: str | None = None, state_buckets: int | None = None) -> DataFrame:
    """Load events dated before ``split``, then merge the rest as a second batch
    (``state_buckets`` stores each version bucketed by the key)."""
    return _split_load(spark, data_dir, "user_devices_cumulated", USER_DEVICE_KEYS, "device_activity_datelist",
                       USER_DEVICES_CUMULATED, user_device_activity, split, target, state_buckets)


def hosts_cumulated_load_job(spark: SparkSession, data_dir: str, split: str = SPLIT_DATE,
                             target: str | None = None, state_buckets: int | None = None) -> DataFrame:
    """Load events dated before ``split``, then merge the rest as a second batch
    (``state_buckets`` stores each version bucketed by the key)."""
    return _split_load(spark, data_dir, "hosts_cumulated", HOST_KEYS, "host_activity_datelist",
                       HOSTS_CUMULATED, host_activity, split, target, state_buckets)


def device_datelist_int_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer date lists of the user-devices table built from all events."""
    return device_datelist_int(user_devices_cumulated_load_job(spark, data_dir))


def device_datelist_int_backfill_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Add ``datelist_int`` to a stored user-devices table lacking it, on every row."""
    source = user_devices_cumulated_load_job(spark, data_dir).drop("datelist_int")
    table = VersionedTable(spark, target or default_target(spark, "device_datelist_int_backfill", data_dir),
                           "user_id string, device_id string, device_activity_datelist array<date>, "
                           "updated_at timestamp, datelist_int array<int>")
    filled = source.withColumn("datelist_int", datelist_int(F.col("device_activity_datelist")))
    return table.commit(filled, "datelist_int")


def device_activity_flags_job(spark: SparkSession, data_dir: str, as_of: str = FLAGS_DATE) -> DataFrame:
    """Activity on ``as_of`` and over the 7 and 28 days before it, per user and device."""
    table = user_devices_cumulated_load_job(spark, data_dir)
    return activity_flags(table, USER_DEVICE_KEYS, "device_activity_datelist", as_of)


def device_activity_rollup_job(spark: SparkSession, data_dir: str, start: str = RANGE_START,
                               end: str = RANGE_END) -> DataFrame:
    """Daily, 7-day and 28-day active user-device counts per day in [start, end),
    read from the cumulative date lists rather than from the raw events."""
    table = user_devices_cumulated_load_job(spark, data_dir)
    counts = active_counts(table, USER_DEVICE_KEYS, "device_activity_datelist", start, end)
    return counts.select(F.col("day").alias("activity_date"), F.col("active_1d").alias("daily_active"),
                         F.col("active_7d").alias("weekly_active"), F.col("active_28d").alias("monthly_active"))


def _dated_on(events: DataFrame, days: Sequence[str]) -> DataFrame:
    """Typed events of the given days (ISO dates), pruned to their range first."""
    after = dt.date.fromisoformat(max(days)) + dt.timedelta(days=1)
    return on_days(dated_between(events, min(days), after.isoformat()), days)


def on_days(rows: DataFrame, days: Sequence[str]) -> DataFrame:
    """Rows whose ``event_date`` is one of ``days`` (ISO dates)."""
    return rows.where(F.col("event_date").isin([dt.date.fromisoformat(d) for d in days]))


def _date_lists(name: str, keys: list[str], list_col: str, schema: str) -> PieceTable:
    loaded_at = end_of_day(F.array_max("_new_dates"))
    return PieceTable(name, schema, ", ".join(f"{k} string" for k in keys) + ", event_date date",
                      lambda base, activity: cumulate_dates(base, activity, keys, list_col, loaded_at))


def user_device_lists() -> PieceTable:
    """Date lists per user and device, loaded from the pairs active on each day."""
    return _date_lists("user_devices_cumulated", USER_DEVICE_KEYS, "device_activity_datelist", USER_DEVICES_CUMULATED)


def host_lists() -> PieceTable:
    """Date lists per host, loaded from the hosts active on each day."""
    return _date_lists("hosts_cumulated", HOST_KEYS, "host_activity_datelist", HOSTS_CUMULATED)


def host_days(name: str = "host_activity_reduced") -> PieceTable:
    """Daily host metrics, of which the monthly arrays are made when read."""
    return PieceTable(name, HOST_DAYS, HOST_DAYS, latest_rows(["host", "event_date"]))


def present_activity(activity: DataFrame) -> DataFrame:
    """Distinct activity rows without a missing key."""
    return activity.dropna().distinct()


def monthly_arrays(days: DataFrame, align: str = "day") -> DataFrame:
    """Monthly host arrays of daily host metrics."""
    empty = empty_table(days.sparkSession, HOST_ACTIVITY_REDUCED)
    return merge_days(empty, days, HOST_KEYS, MONTHLY_ARRAYS, align).select(*empty.columns)


def iso_days(start: str, end: str) -> list[str]:
    """The days of [start, end) as ISO dates."""
    return [d.isoformat() for d in _days(start, end, None)]


def _daily_backfill(spark, data_dir, job, keys, list_col, schema, project, start, end, target, state_buckets):
    events = _events(spark, data_dir)
    root = target or default_target(spark, job, data_dir, start, end, state_buckets)
    if not state_buckets:
        return PieceStore(spark, root).load(_date_lists(job, keys, list_col, schema),
                                            lambda days: present_activity(project(_dated_on(events, days))),
                                            F.col("event_date"), iso_days(start, end))
    table = VersionedTable(spark, root, schema, bucket_by=keys, buckets=state_buckets)
    days = _days(start, end, table.last_step())
    if not days:
        return table.read()
    staged = _staged(spark, table, project(dated_between(events, days[0].isoformat(), end)).distinct())
    for day in days:
        batch = staged.where(F.col("event_date") == F.lit(day))
        table.commit(cumulate_dates(table.read(), batch, keys, list_col, end_of_day(F.lit(day))),
                     day.isoformat())
    return table.read()


def user_devices_daily_backfill_job(spark: SparkSession, data_dir: str, start: str = RANGE_START,
                                    end: str = RANGE_END, target: str | None = None,
                                    state_buckets: int | None = None) -> DataFrame:
    """Build the user-device date lists from one piece per event day, resumably.

    With ``state_buckets`` whole versions are stored instead, bucketed by the key, so
    a day's merge shuffles only that day's activity; loaded days are then final.
    """
    return _daily_backfill(spark, data_dir, "user_devices_daily_backfill", USER_DEVICE_KEYS,
                           "device_activity_datelist", USER_DEVICES_CUMULATED, user_device_activity,
                           start, end, target, state_buckets)


def hosts_cumulated_daily_backfill_job(spark: SparkSession, data_dir: str, start: str = RANGE_START,
                                       end: str = RANGE_END, target: str | None = None,
                                       state_buckets: int | None = None) -> DataFrame:
    """Build the host date lists one event day at a time, resumably (``state_buckets``
    as for the user-device backfill)."""
    return _daily_backfill(spark, data_dir, "hosts_cumulated_daily_backfill", HOST_KEYS,
                           "host_activity_datelist", HOSTS_CUMULATED, host_activity, start, end, target,
                           state_buckets)


def _monthly_load(spark, data_dir, job, align, start, end, target):
    events = _events(spark, data_dir)
    store = PieceStore(spark, target or default_target(spark, job, data_dir, start, end, align))
    days = store.load(host_days(), lambda days: host_metrics_of(_dated_on(events, days)), F.col("event_date"), iso_days(start, end))
    return monthly_arrays(days, align)


def host_activity_reduced_load_job(spark: SparkSession, data_dir: str, start: str = RANGE_START,
                                   end: str = RANGE_END, target: str | None = None) -> DataFrame:
    """Write each day's host metrics into day-of-month slots, one day at a time."""
    return _monthly_load(spark, data_dir, "host_activity_reduced", "day", start, end, target)


def host_activity_reduced_append_job(spark: SparkSession, data_dir: str, start: str = RANGE_START,
                                     end: str = RANGE_END, target: str | None = None) -> DataFrame:
    """Append each loaded day's host metrics to the month's arrays."""
    return _monthly_load(spark, data_dir, "host_activity_reduced_append", "append", start, end, target)


def host_activity_monthly_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total hits, active days and peak daily visitors per host and month."""
    return monthly_totals(host_activity_reduced_load_job(spark, data_dir), HOST_KEYS)


def activity_tables_validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and array-rule violations of the three activity tables."""
    return (datelist_table_checks(user_devices_cumulated_load_job(spark, data_dir), "user_devices_cumulated",
                                  USER_DEVICE_KEYS, "device_activity_datelist")
            .unionByName(datelist_table_checks(hosts_cumulated_load_job(spark, data_dir), "hosts_cumulated",
                                               HOST_KEYS, "host_activity_datelist"))
            .unionByName(monthly_table_checks(host_activity_reduced_load_job(spark, data_dir))))
