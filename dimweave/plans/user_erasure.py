"""Erasing users from the web events and every activity table built on them.

The events without the users and the tables made of them are written to a folder of
their own and become current through one record, so readers see either all
old tables or all new ones.  A stopped erasure goes on where it was when run again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.plans import activity, activity_load
from dimweave.session import default_target
from dimweave.sources.pieces import Piece, PieceStore, PieceTable
from dimweave.sources.schemas import WEB_EVENTS

EVENTS = PieceTable("web_events", WEB_EVENTS, WEB_EVENTS, lambda _, rows: rows)
_POINTER = PieceTable("current", "folder string", "folder string", lambda base, _: base)
# Keys of the activity tables; events have none.
KEYS = {"host_daily_metrics": ["host", "event_date"], "user_devices_cumulated": ["user_id", "device_id"],
        "hosts_cumulated": ["host"], "host_activity_reduced": ["month_start", "host"]}


def busiest_user(events: DataFrame) -> list[int]:
    """The user with most events (ties: the smallest id); none if nobody was logged in."""
    counts = events.where("user_id IS NOT NULL").groupBy("user_id").count()
    return [r["user_id"] for r in counts.orderBy(F.col("count").desc(), "user_id").limit(1).collect()]


def without_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Events of nobody in ``users`` (``user_id``); those without a user stay."""
    return events.join(users.select("user_id").distinct(), "user_id", "left_anti").select(events.columns)


def compared_rows(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of two tables with unique keys, and how many keys both have with different values, ``updated_at`` aside."""
    values = F.struct(*[c for c in before.columns if c not in (*keys, "updated_at")])
    old, new = before.select(*keys, values.alias("_old")), after.select(*keys, values.alias("_new"))
    # A struct of values is never null itself, so a null is a missing row.
    return old.join(new, list(keys), "full").agg(
        F.count("_old").alias("rows_before"), F.count("_new").alias("rows_after"),
        F.count_if(F.expr("_old IS NOT NULL AND _new IS NOT NULL AND NOT (_old <=> _new)")).alias("rows_changed"))


def current_root(spark: SparkSession, root: str) -> str | None:
    """Folder of the tables that readers use now, None before the first erasure."""
    log = [r["folder"] for r in PieceStore(spark, root).log() if r["table"] == _POINTER.name]
    return log[-1] if log else None


def erase_users(events: DataFrame, users: Sequence[int], root: str) -> PieceStore:
    """Write the events without ``users`` and all activity tables made of them, then make them current together."""
    spark, pointer = events.sparkSession, PieceStore(events.sparkSession, root)
    gone = hashlib.sha1(repr(sorted(set(users))).encode()).hexdigest()[:12]
    folder = f"{root}/without-{gone}"
    erased = spark.createDataFrame([(u,) for u in users], "user_id bigint")
    store = PieceStore(spark, folder)
    left = store.load(EVENTS, lambda _: without_users(events, erased), F.lit("all"), ["all"])
    store = activity_load.load_web_activity(left, folder)
    if current_root(spark, root) != folder:
        pointer.publish([Piece(_POINTER.name, "current", folder, gone)])
    return store


def user_erasure_job(spark: SparkSession, data_dir: str, users: Sequence[int] | None = None, target: str | None = None) -> DataFrame:
    """Erase ``users`` (by default the busiest one); one row per table with its rows before, after and changed."""
    events = activity._events(spark, data_dir)
    root = target or default_target(spark, "user_erasure", data_dir)
    before = activity_load.load_web_activity(events, f"{root}/before")
    after = erase_users(events, busiest_user(events) if users is None else users, root)
    pairs = {"web_events": (events, after.read(EVENTS))}
    pairs |= {t.name: tuple(activity_load.activity_table(s, t) for s in (before, after)) for t in activity_load.activity_tables()}
    counts = []
    for name, (old, new) in pairs.items():
        found = ([compared_rows(old, new, KEYS[name])] if name in KEYS
                 else [old.agg(F.count("*").alias("rows_before")), new.agg(F.count("*").alias("rows_after"))])
        counts += [c.withColumn("table_name", F.lit(name)) for c in found]
    report = counts[0]
    for more in counts[1:]:
        report = report.unionByName(more, allowMissingColumns=True)
    return report.groupBy("table_name").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows_before", "rows_after", "rows_changed")])
