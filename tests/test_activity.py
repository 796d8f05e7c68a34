"""Web activity facts: oracle comparisons, load laws and edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dimweave.operators.datelists import cumulate_dates
from dimweave.operators.monthly import merge_days
from dimweave.operators.ordered import running_max_before
from dimweave.plans import activity as A
from dimweave.plans import activity_sql as Q
from dimweave.sources.schemas import HOST_ACTIVITY_REDUCED, HOSTS_CUMULATED, WEB_EVENTS
from dimweave.sources.storage import read_latest
from tests.oracle import assert_same_rows


def test_host_daily_metrics(spark, sf001):
    assert_same_rows(A.host_daily_metrics_job(spark, sf001), sf001, Q.HOST_DAILY_METRICS)


def test_clean_events_and_quarantine(spark, sf001, scratch_dir):
    df = A.web_events_clean_job(spark, sf001, target=scratch_dir)
    assert_same_rows(df, sf001, Q.WEB_EVENTS_CLEAN)
    quarantined = A.typed_events(read_latest(spark, f"{scratch_dir}/quarantine"))
    raw = A.typed_events(A._events(spark, sf001))
    assert quarantined.count() == raw.where(F.col("event_ts").isNull()).count() > 0
    assert quarantined.where(F.col("event_ts").isNotNull()).count() == 0


def test_quality_report(spark, sf001):
    assert_same_rows(A.web_events_quality_report_job(spark, sf001), sf001, Q.WEB_EVENTS_QUALITY_REPORT)


def test_running_max_matches_single_window(spark):
    rows = [("f1", i, v) for i, v in enumerate([5, None, 3, 9, 1, 2, None, 8, 10, 4])] + \
           [("f2", i, v) for i, v in enumerate([1, 20, 3])]
    df = spark.createDataFrame(rows, "_file string, _pos long, v int")
    got = running_max_before(df, "v", "m", chunk_rows=3)
    w = Window.orderBy("_file", "_pos").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("v").over(w))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_user_devices_split_load(spark, sf001, scratch_dir):
    df = A.user_devices_cumulated_load_job(spark, sf001, target=scratch_dir)
    assert_same_rows(df, sf001, Q.USER_DEVICES_CUMULATED_LOAD)
    # A rerun finds both steps logged and changes nothing.
    assert_same_rows(A.user_devices_cumulated_load_job(spark, sf001, target=scratch_dir), sf001,
                     Q.USER_DEVICES_CUMULATED_LOAD)


def test_hosts_split_load(spark, sf001, scratch_dir):
    assert_same_rows(A.hosts_cumulated_load_job(spark, sf001, target=scratch_dir), sf001, Q.HOSTS_CUMULATED_LOAD)


def test_datelist_int_views(spark, sf001):
    assert_same_rows(A.device_datelist_int_job(spark, sf001), sf001, Q.DEVICE_DATELIST_INT)
    assert_same_rows(A.device_datelist_int_backfill_job(spark, sf001), sf001, Q.DEVICE_DATELIST_INT_BACKFILL)
    assert_same_rows(A.device_activity_flags_job(spark, sf001), sf001, Q.DEVICE_ACTIVITY_FLAGS)


def test_daily_backfills_resume(spark, sf001, scratch_dir):
    A.user_devices_daily_backfill_job(spark, sf001, end="2023-01-10", target=f"{scratch_dir}/ud")
    ud = A.user_devices_daily_backfill_job(spark, sf001, target=f"{scratch_dir}/ud")
    assert_same_rows(ud, sf001, Q.USER_DEVICES_DAILY_BACKFILL)
    hosts = A.hosts_cumulated_daily_backfill_job(spark, sf001, target=f"{scratch_dir}/h")
    assert_same_rows(hosts, sf001, Q.HOSTS_CUMULATED_DAILY_BACKFILL)


def test_monthly_arrays(spark, sf001, scratch_dir):
    A.host_activity_reduced_load_job(spark, sf001, end="2023-01-20", target=f"{scratch_dir}/day")
    day = A.host_activity_reduced_load_job(spark, sf001, target=f"{scratch_dir}/day")
    assert_same_rows(day, sf001, Q.HOST_ACTIVITY_REDUCED_LOAD)
    app = A.host_activity_reduced_append_job(spark, sf001, target=f"{scratch_dir}/app")
    assert_same_rows(app, sf001, Q.HOST_ACTIVITY_REDUCED_APPEND)
    assert_same_rows(A.host_activity_monthly_totals_job(spark, sf001), sf001, Q.HOST_ACTIVITY_MONTHLY_TOTALS)


def test_activity_tables_validate(spark, sf001):
    assert_same_rows(A.activity_tables_validate_job(spark, sf001), sf001, Q.ACTIVITY_TABLES_VALIDATE)


def test_approx_visitors_within_bounds(spark, sf001):
    exact = A.host_daily_metrics_job(spark, sf001)
    approx = A.host_daily_visitors_approx_job(spark, sf001)
    j = exact.join(approx, ["host", "event_date"], "full").collect()
    assert len(j) == exact.count()
    for r in j:
        assert r["hits"] is not None
        n, est = r["unique_visitors"], r["approx_unique_visitors"]
        assert abs(est - n) <= (1 if n < 20 else 0.05 * n)
    monthly = A.host_monthly_visitors_approx_job(spark, sf001).collect()
    events = A.dated_between(A._events(spark, sf001), A.RANGE_START, A.RANGE_END).where("host is not null")
    truth = {(r["host"], r["m"]): (r["hits"], r["n"]) for r in events.groupBy(
        "host", F.trunc("event_date", "month").alias("m")).agg(
        F.count("*").alias("hits"), F.count_distinct("user_id").alias("n")).collect()}
    assert len(monthly) == len(truth)
    for r in monthly:
        hits, n = truth[(r["host"], r["month_start"])]
        assert r["hits"] == hits
        assert abs(r["approx_unique_visitors"] - n) <= (1 if n < 20 else 0.05 * n)


def _dates_state(spark, rows):
    return spark.createDataFrame(rows, HOSTS_CUMULATED)


def test_merge_adds_new_dates_and_keeps_untouched_rows(spark):
    d = dt.date
    stamp = dt.datetime(2023, 1, 4)
    state = _dates_state(spark, [("a", [d(2023, 1, 1), d(2023, 1, 3)], [20230101, 20230103], stamp),
                                 ("b", [d(2023, 1, 1)], [20230101], stamp)])
    batch = spark.createDataFrame([("a", d(2023, 1, 2)), ("a", d(2023, 1, 3)), (None, d(2023, 1, 3))],
                                  "host string, event_date date")
    out = {r["host"]: r for r in cumulate_dates(state, batch, ["host"], "host_activity_datelist",
                                                F.lit(dt.datetime(2023, 1, 5))).collect()}
    assert out["a"]["host_activity_datelist"] == [d(2023, 1, 1), d(2023, 1, 2), d(2023, 1, 3)]
    assert out["a"]["datelist_int"] == [20230101, 20230102, 20230103]
    assert out["b"]["updated_at"] == stamp and set(out) == {"a", "b"}


def test_datelist_int_of_unsorted_and_null(spark):
    from dimweave.functions.dates import datelist_int
    df = spark.createDataFrame([([dt.date(2023, 2, 3), dt.date(2023, 1, 31)],), (None,)], "l array<date>")
    got = [r[0] for r in df.select(datelist_int(F.col("l"))).collect()]
    assert got == [[20230131, 20230203], []]


def test_daily_metrics_count_all_hits_and_distinct_users(spark):
    # Made-up events for the test.
    rows = [(1, 1, None, "h", "/", "2023-01-05 10:00:00"), (1, 1, None, "h", "/", "2023-01-05 11:00:00"),
            (None, 1, None, "h", "/", "2023-01-05 12:00:00.5"), (2, 1, None, "h", "/", "2023-01-06T00:00:00Z"),
            (3, 1, None, "h", "/", "2023-01-05 99:00:00")]
    out = A.host_daily_metrics(spark.createDataFrame(rows, WEB_EVENTS)).orderBy("event_date").collect()
    assert [(r["hits"], r["unique_visitors"]) for r in out] == [(3, 1), (1, 1)]


def _day(spark, host, day, hits, uv):
    return spark.createDataFrame([(host, day, hits, uv)], "host string, event_date date, hits long, "
                                                          "unique_visitors long")


def test_day_and_append_modes(spark):
    arrays = {"hit_array": "hits", "unique_visitors_array": "unique_visitors"}
    empty = spark.createDataFrame([], HOST_ACTIVITY_REDUCED)
    d1, d3 = dt.date(2023, 1, 1), dt.date(2023, 1, 3)
    results = {}
    for align in ("day", "append"):
        s = merge_days(empty, _day(spark, "h", d1, 5, 1), ["host"], arrays, align)
        s = merge_days(s, _day(spark, "h", d3, 7, 2), ["host"], arrays, align)
        again = merge_days(s, _day(spark, "h", d3, 7, 2), ["host"], arrays, align)
        both = merge_days(empty, _day(spark, "h", d1, 5, 1).unionByName(_day(spark, "h", d3, 7, 2)), ["host"],
                          arrays, align)
        results[align] = (s.first()["hit_array"], again.first()["hit_array"], both.first()["hit_array"])
        assert s.first()["updated_at"] == dt.datetime(2023, 1, 4)
    assert results["day"] == ([5, 0, 7], [5, 0, 7], [5, 0, 7])
    assert results["append"] == ([5, 7], [5, 7], [5, 7])


def test_month_boundary_gives_two_rows(spark):
    arrays = {"hit_array": "hits", "unique_visitors_array": "unique_visitors"}
    empty = spark.createDataFrame([], HOST_ACTIVITY_REDUCED)
    s = merge_days(empty, _day(spark, "h", dt.date(2023, 1, 31), 1, 1), ["host"], arrays)
    s2 = merge_days(s, _day(spark, "h", dt.date(2023, 2, 1), 2, 1), ["host"], arrays)
    assert s2.count() == 1 and s2.first()["hit_array"] == [2]
    assert s.unionByName(s2).count() == 2


def test_device_activity_rollup(spark, sf001):
    assert_same_rows(A.device_activity_rollup_job(spark, sf001), sf001, Q.DEVICE_ACTIVITY_ROLLUP)


def test_bucketed_state_gives_same_rows_and_shuffles_only_the_batch(spark, sf001, scratch_dir):
    import contextlib
    import io
    import re

    from dimweave.sources.storage import VersionedTable

    # Buckets equal to the shuffle partitions let the batch's one shuffle meet the stored buckets.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    plain = A.user_devices_daily_backfill_job(spark, sf001, end="2023-01-08", target=f"{scratch_dir}/p")
    bucketed = A.user_devices_daily_backfill_job(spark, sf001, end="2023-01-08", target=f"{scratch_dir}/b",
                                                 state_buckets=buckets)
    assert plain.exceptAll(bucketed).count() == 0 and bucketed.exceptAll(plain).count() == 0
    table = VersionedTable(spark, f"{scratch_dir}/b", A.USER_DEVICES_CUMULATED, bucket_by=A.USER_DEVICE_KEYS,
                           buckets=buckets)
    batch = A.user_device_activity(A.dated_between(A._events(spark, sf001), "2023-01-08", "2023-01-09"))
    merged = cumulate_dates(table.read(), batch, A.USER_DEVICE_KEYS, "device_activity_datelist",
                            F.current_timestamp())
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        merged.explain("formatted")
    assert len(re.findall(r"^\(\d+\) Exchange", out.getvalue(), re.M)) == 1
    assert "Bucketed: true" in out.getvalue()


def test_bucketed_split_load_matches_oracle(spark, sf001, scratch_dir):
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = A.user_devices_cumulated_load_job(spark, sf001, target=scratch_dir, state_buckets=buckets)
    assert_same_rows(df, sf001, Q.USER_DEVICES_CUMULATED_LOAD)
