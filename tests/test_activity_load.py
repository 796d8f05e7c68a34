"""The whole activity load: equal to its single tables, resumable, and published only when right."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dimweave.plans import activity, activity_load as L
from dimweave.plans.activity_sql import WEB_ACTIVITY_JOB
from dimweave.sources.pieces import PieceStore
from dimweave.sources.schemas import WEB_EVENTS
from tests.oracle import assert_same_rows


def event(user, host, time):
    return user, 7, None, host, "/", time


def rows(store, table):
    return sorted(map(str, L.activity_table(store, table).drop("updated_at").collect()))


def all_rows(store):
    return {t.name: rows(store, t) for t in L.activity_tables()}


def test_job_reports_every_table(spark, sf001):
    assert_same_rows(L.web_activity_job(spark, sf001), sf001, WEB_ACTIVITY_JOB)


def test_split_runs_reruns_and_added_events_equal_one_run(spark, scratch_dir):
    first = [event(1, "a", "2023-01-01 10:00:00"), event(2, "a", "2023-01-03 10:00:00"), event(None, "b", "2023-02-01 00:00:00"),
             event(3, "b", "never"), event(3, None, None)]
    added = [event(5, "a", "2023-01-01 11:00:00"), event(1, "c", "2023-01-02 11:00:00")]
    some, everything = spark.createDataFrame(first, WEB_EVENTS), spark.createDataFrame(first + added, WEB_EVENTS)
    once = all_rows(L.load_web_activity(everything, f"{scratch_dir}/once"))
    L.load_web_activity(some, f"{scratch_dir}/split", "2023-01-01", "2023-01-15")
    halves = L.load_web_activity(some, f"{scratch_dir}/split", "2023-01-15", "2023-03-01")
    assert all_rows(halves) == all_rows(L.load_web_activity(some, f"{scratch_dir}/whole")) != once
    later = L.load_web_activity(everything, f"{scratch_dir}/split")
    assert all_rows(later) == once
    log = len(later.log())
    assert len(L.load_web_activity(everything, f"{scratch_dir}/split").log()) == log  # nothing new to publish


def test_failed_check_publishes_nothing_and_the_next_run_goes_on(spark, scratch_dir, monkeypatch):
    root = f"{scratch_dir}/t"
    old = all_rows(L.load_web_activity(spark.createDataFrame([event(1, "a", "2023-01-01 10:00:00")], WEB_EVENTS), root))
    more = spark.createDataFrame([event(1, "a", "2023-01-01 10:00:00"), event(2, "b", "2023-01-02 10:00:00")], WEB_EVENTS)
    with monkeypatch.context() as broken:
        broken.setattr(activity, "datelist_int", lambda dates: F.array(F.lit(1)))
        with pytest.raises(L.ActivityCheckError, match="datelist_int_mismatch"):
            L.load_web_activity(more, root)
    assert all_rows(PieceStore(spark, root)) == old
    assert len(rows(L.load_web_activity(more, root), L.METRICS)) == 2


def test_event_times_are_read_once_for_all_tables(spark, scratch_dir, monkeypatch):
    read, between = [], activity.dated_between
    monkeypatch.setattr(activity, "dated_between", lambda *a: read.append(a) or between(*a))
    store = L.load_web_activity(spark.createDataFrame([event(1, "a", "2023-01-01 10:00:00"), event(2, None, "2023-02-03 10:00:00")], WEB_EVENTS), scratch_dir)
    assert len(read) == 1 and [len(r) for r in all_rows(store).values()] == [1, 2, 1, 1, 0]


def test_no_events(spark, scratch_dir):
    store = L.load_web_activity(spark.createDataFrame([], WEB_EVENTS), scratch_dir)
    assert not any(all_rows(store).values())


def test_compacted_table_takes_new_and_changed_days(spark, scratch_dir):
    table, store = activity.host_days(), PieceStore(spark, scratch_dir)
    day = F.col("event_date")

    def load(hits: dict) -> list:
        source = spark.createDataFrame([("h", d, n, 1) for d, n in hits.items()], "host string, event_date string, hits long, unique_visitors long")
        source = source.withColumn("event_date", day.cast("date"))
        store.bring_up(table, lambda days: source.where(day.cast("string").isin(list(days))), day, list(hits))
        return [r["hits"] for r in store.read(table).orderBy("event_date").collect()]

    assert load({"2023-01-01": 1, "2023-01-02": 2}) == [1, 2]
    store.compact(table, after=1)
    assert store.log()[-1]["step"] == "(base)"
    assert load({"2023-01-01": 1, "2023-01-02": 5, "2023-01-03": 3}) == [1, 5, 3]
