"""Topic hits: decoding, rejects, sessions and statistics."""

from __future__ import annotations

import datetime as dt

from dimweave.operators.sessions import sessionize
from dimweave.plans import hits as H
from dimweave.plans import hits_sql as Q
from tests.oracle import assert_same_rows

RAW = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"
HITS = "ip string, host string, url string, event_timestamp timestamp"


def test_parse_and_rejects(spark, sf001, scratch_dir):
    assert_same_rows(H.parse_hits_job(spark, sf001, target=scratch_dir), sf001, Q.PARSE_HITS)
    assert_same_rows(H.hit_rejects_job(spark, sf001, target=f"{scratch_dir}/r"), sf001, Q.HIT_REJECTS)
    assert_same_rows(H.hit_host_daily_metrics_job(spark, sf001), sf001, Q.HIT_HOST_DAILY_METRICS)


def test_sessions_and_stats(spark, sf001):
    assert_same_rows(H.sessionize_hits_batch_job(spark, sf001), sf001, Q.SESSIONIZE_HITS_BATCH)
    assert_same_rows(H.avg_events_per_session_job(spark, sf001), sf001, Q.AVG_EVENTS_PER_SESSION)
    assert_same_rows(H.host_session_stats_job(spark, sf001), sf001, Q.HOST_SESSION_STATS, ordered=True)


def test_reject_reasons(spark):
    now = dt.datetime(2023, 3, 6)
    # Made-up topic messages for the test.
    rows = [(0, 1, now, '{"ip":"1.2.3.4","event_time":"2023-03-06T00:00:01.250Z","host":"h","url":"/"}'),
            (0, 1, now, '{"ip":"1.2.3.4","event_time":"2023-03-06T00:00:01.250Z","host":"h","url":"/"}'),
            (0, 2, now, '{"ip":"1.2.3.4","event_time":"2023-03-06T00:00:01Z"'),
            (0, 3, now, '{"ip":"1.2.3.4","event_time":"2023-03-06T00:00:01Z"}'),
            (0, 4, now, '{"ip":"1.2.3.4","event_time":"2023-03-06 00:00:01.250Z"}'),
            (0, 5, now, '[1, 2]'),
            (0, 6, now, '{"ip":5,"event_time":"2023-03-06T00:00:02.000Z","extra":true}')]
    decoded = H.decode_messages(spark.createDataFrame(rows, RAW))
    reasons = {r["kafka_offset"]: r["reason"] for r in H.rejected_hits(decoded).collect()}
    assert reasons == {2: "bad_json", 3: "bad_time", 4: "bad_time", 5: "bad_json"}
    hits = {r["kafka_offset"]: r for r in H.accepted_hits(decoded).collect()}
    assert set(hits) == {1, 6} and hits[6]["ip"] == "5" and hits[1]["referrer"] is None


def _hits(spark, rows):
    return spark.createDataFrame(rows, HITS)


def test_gap_of_exactly_five_minutes_joins(spark):
    t0 = dt.datetime(2023, 3, 6)
    rows = [("a", "h", "/", t0), ("a", "h", "/", t0 + dt.timedelta(minutes=5)),
            ("a", "h", "/", t0 + dt.timedelta(minutes=10, milliseconds=1))]
    out = sorted(H.sessionize_hits(_hits(spark, rows)).collect(), key=lambda r: r["session_start"])
    assert len(out) == 2
    assert out[0]["session_end"] == t0 + dt.timedelta(minutes=10) and out[0]["num_events"] == 2


def test_null_url_counts_zero_and_null_keys_group(spark):
    t0 = dt.datetime(2023, 3, 6)
    out = H.sessionize_hits(_hits(spark, [(None, "h", None, t0)])).collect()
    assert len(out) == 1 and out[0]["num_events"] == 0 and out[0]["ip"] is None


def test_sessions_cross_bucket_boundaries(spark):
    t0 = dt.datetime(2023, 3, 6)
    rows = [("a", "h", "/", t0 + dt.timedelta(seconds=50 * i)) for i in range(200)]
    rows += [("a", "h", "/", t0 + dt.timedelta(hours=5))]
    df = _hits(spark, rows)
    for bucket in (1, 60, 3600):
        out = sorted(sessionize(df, ["ip", "host"], "event_timestamp", 300, "url", bucket).collect(),
                     key=lambda r: r["session_start"])
        assert [r["num_events"] for r in out] == [200, 1]


def test_domain_pattern_excludes_bare_domain(spark):
    t0 = dt.datetime(2023, 3, 6)
    sessions = spark.createDataFrame(
        [("1", "a.example.io", t0, t0, 2), ("1", "example.io", t0, t0, 9)],
        "ip string, host string, session_start timestamp, session_end timestamp, num_events long")
    assert str(H.avg_events_per_session(sessions, "%.example.io").first()[0]) == "2.00"
    assert H.avg_events_per_session(sessions, "%.nothing").first()[0] is None


def test_rounding_is_exact(spark):
    t0 = dt.datetime(2023, 3, 6)
    rows = [("1", "a.example.io", t0, t0, 2)] * 100 + [("1", "a.example.io", t0, t0, 1)] * 19901
    sessions = spark.createDataFrame(
        rows, "ip string, host string, session_start timestamp, session_end timestamp, num_events long")
    assert str(H.avg_events_per_session(sessions, "%.example.io").first()[0]) == "1.00"


def test_late_hits_match_brute_force(spark, sf001):
    decoded = H._decoded(spark, sf001)
    got = {(r["host"], r["event_hour"]): r["dropped_hits"] for r in H.dropped_hits(H.mark_late(decoded)).collect()}
    rows = sorted(decoded.where("reason is null").select("r.host", "kafka_ts", "kafka_partition", "kafka_offset",
                                                         "event_timestamp").collect(),
                  key=lambda r: (r["kafka_ts"], r["kafka_partition"], r["kafka_offset"]))
    latest, want = None, {}
    for r in rows:
        if latest is not None and r["event_timestamp"] + dt.timedelta(minutes=5) <= latest - dt.timedelta(seconds=15):
            key = (r["host"], r["event_timestamp"].replace(minute=0, second=0, microsecond=0))
            want[key] = want.get(key, 0) + 1
        latest = r["event_timestamp"] if latest is None else max(latest, r["event_timestamp"])
    assert got == want and sum(want.values()) > 0


def test_daily_session_stats_match_oracle(spark, sf001):
    assert_same_rows(H.daily_session_stats_job(spark, sf001), sf001, Q.DAILY_SESSION_STATS)


def test_page_flow(spark, sf001):
    assert_same_rows(H.session_page_flow_job(spark, sf001), sf001, Q.SESSION_PAGE_FLOW)


def test_page_flow_adds_up_for_a_busy_address(spark):
    start = dt.datetime(2023, 3, 6)
    # Made-up hits: one address that never pauses for long, one that does, pages seen twice, hits without a URL.
    rows = [(0, i, "busy", "h", None if i % 7 == 0 else f"/p{i % 5}?q={i}", start + dt.timedelta(seconds=20 * (i // 3))) for i in range(900)]
    rows += [(1, i, None, None, None if i == 1 else "/a", start + dt.timedelta(seconds=s)) for i, s in enumerate([0, 250, 500, 801, 801])]
    hits = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, ip string, host string, url string, event_timestamp timestamp")
    flow = {(r["host"], r["from_page"], r["to_page"]): r["transitions"] for r in H.session_page_flow(hits).collect()}
    busy = {k: n for k, n in flow.items() if k[0] == "h"}
    assert busy.pop(("h", None, "/p1")) == busy.pop(("h", "/p4", None)) == 1
    assert sum(busy.values()) == sum(i % 7 != 0 for i in range(900)) - 1
    assert {k: n for k, n in flow.items() if k[0] is None} == {(None, None, "/a"): 2, (None, "/a", "/a"): 2, (None, "/a", None): 2}
