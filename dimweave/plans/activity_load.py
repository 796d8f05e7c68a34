"""The whole web activity load: every activity table from one range of events, published together.

The day's pieces are first prepared in a store of their own, which remembers what
a stopped run has finished.  They become visible in one step, after the tables as
they would then be have passed their checks; a failed check leaves the published tables alone.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.plans import activity
from dimweave.plans.activity import HOST_KEYS, RANGE_END, RANGE_START, USER_DEVICE_KEYS
from dimweave.session import default_target
from dimweave.sources.pieces import PieceStore, PieceTable
from dimweave.sources.schemas import WEB_EVENTS

METRICS, MONTHS = activity.host_days("host_daily_metrics"), activity.host_days("host_activity_reduced")
REJECTED = PieceTable("rejected_events", WEB_EVENTS, WEB_EVENTS, lambda _, rows: rows)


class ActivityCheckError(ValueError):
    """New activity tables break a key or array rule; nothing was published."""


def activity_tables() -> list[PieceTable]:
    return [METRICS, activity.user_device_lists(), activity.host_lists(), MONTHS, REJECTED]


def reject_broken_tables(devices: DataFrame, hosts: DataFrame, months: DataFrame) -> None:
    """Raise ``ActivityCheckError`` if a table breaks the rules of ``activity_tables_validate``."""
    checks = (activity.datelist_table_checks(devices, "user_devices_cumulated", USER_DEVICE_KEYS, "device_activity_datelist")
              .unionByName(activity.datelist_table_checks(hosts, "hosts_cumulated", HOST_KEYS, "host_activity_datelist"))
              .unionByName(activity.monthly_table_checks(months)))
    broken = checks.where(F.col("rows") > 0).collect()
    if broken:
        raise ActivityCheckError(", ".join(f"{r['table_name']} {r['check_name']}: {r['rows']}" for r in broken))


def load_web_activity(events: DataFrame, root: str, start: str = RANGE_START, end: str = RANGE_END) -> PieceStore:
    """Load the events of [start, end) into the activity tables under ``root`` and publish them together.

    Days whose events haven't changed since they were loaded are left alone.
    Events without a readable time go to ``rejected_events``, whatever the range.
    The times are read once; all tables are made from the days and keys kept then.
    """
    spark, days, day = events.sparkSession, activity.iso_days(start, end), F.col("event_date")
    published, prepared = PieceStore(spark, root), PieceStore(spark, f"{root}/_prepared")
    devices, hosts = activity.user_device_lists(), activity.host_lists()
    dated = activity.dated_between(events, start, end).select("user_id", "device_id", "host", "event_date").persist(StorageLevel.DISK_ONLY)
    try:
        prepared.bring_up(METRICS, lambda d: activity.host_metrics_of(activity.on_days(dated, d)), day, days)
        prepared.bring_up(devices, lambda d: activity.present_activity(activity.user_device_activity(activity.on_days(dated, d))), day, days)
    finally:
        dated.unpersist()
    # Hosts have metrics for exactly the days on which they were active.
    metrics = prepared.read(METRICS)
    prepared.bring_up(MONTHS, lambda d: activity.on_days(metrics, d), day, days)
    prepared.bring_up(hosts, lambda d: activity.present_activity(activity.host_activity(activity.on_days(metrics, d))), day, days)
    unread = activity.typed_events(events).where(F.col("event_ts").isNull())
    prepared.bring_up(REJECTED, lambda _: unread, F.lit("all"), ["all"])

    tables = activity_tables()
    new = prepared.ahead_of(published, tables)
    if new:
        reject_broken_tables(published.read(devices, new), published.read(hosts, new),
                             activity.monthly_arrays(published.read(MONTHS, new)))
        published.publish(new)
        for table in tables[:-1]:
            published.compact(table)
    return published


def activity_table(store: PieceStore, table: PieceTable) -> DataFrame:
    """A published activity table as readers see it: months as arrays, all others as stored."""
    rows = store.read(table)
    return activity.monthly_arrays(rows) if table is MONTHS else rows


def web_activity_job(spark: SparkSession, data_dir: str, start: str = RANGE_START, end: str = RANGE_END,
                     target: str | None = None) -> DataFrame:
    """Load all activity tables from the events of [start, end); one row per table with its size."""
    store = load_web_activity(activity._events(spark, data_dir), target or default_target(spark, "web_activity", data_dir), start, end)
    counts = [activity_table(store, t).agg(F.lit(t.name).alias("table_name"), F.count("*").alias("output_rows")) for t in activity_tables()]
    report = counts[0]
    for more in counts[1:]:
        report = report.unionByName(more)
    return report
