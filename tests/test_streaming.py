"""Streaming jobs: restarts resume from the checkpoint and streams equal batch."""

from __future__ import annotations

import datetime as dt
import json


from pyspark.sql import functions as F

from dimweave.plans import activity as A
from dimweave.plans import hits as H
from dimweave.sources.schemas import RAW_HITS, USER_DEVICES_CUMULATED
from dimweave.sources.storage import VersionedTable
from dimweave.streaming import jobs as J
from dimweave.streaming.sources import kafka_options, table_stream


def test_date_list_stream_resumes_and_equals_one_load(spark, sf001, scratch_dir):
    events = A._events(spark, sf001)
    first, second = events.randomSplit([0.5, 0.5], seed=7)
    landing, table, checkpoint = f"{scratch_dir}/in", f"{scratch_dir}/table", f"{scratch_dir}/cp"
    first.write.parquet(landing)
    J.run_date_list_stream(spark, table_stream(spark, landing, "web_events"), table, checkpoint)
    second.write.mode("append").parquet(landing)
    J.run_date_list_stream(spark, table_stream(spark, landing, "web_events"), table, checkpoint)
    # A restart with no new files changes nothing.
    J.run_date_list_stream(spark, table_stream(spark, landing, "web_events"), table, checkpoint)
    got = VersionedTable(spark, table, USER_DEVICES_CUMULATED).read().drop("updated_at")
    want = A.user_devices_cumulated_load_job(spark, sf001, target=f"{scratch_dir}/batch").drop("updated_at")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _message(offset, ip, ts, url="/"):
    # Made-up topic messages for the test.
    record = {"ip": ip, "event_time": ts.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ts.microsecond // 1000:03d}Z",
              "referrer": None, "host": "h.example", "url": url, "geodata": "{}"}
    return (0, offset, ts, json.dumps(record))


def test_session_stream_equals_batch_on_ordered_input(spark, scratch_dir):
    t0 = dt.datetime(2023, 3, 6)
    seconds = [0, 60, 200, 500, 800, 801, 1500, 1800, 1801, 2200]
    rows = [_message(i, "10.0.0.1" if i % 2 else "10.0.0.2", t0 + dt.timedelta(seconds=s))
            for i, s in enumerate(seconds)]
    # The last slice also carries a redelivered copy of message 7.
    slices = [rows[0:4], rows[4:8], rows[8:10] + [rows[7]]]
    landing, root = f"{scratch_dir}/in", f"{scratch_dir}/pipeline"
    for part in slices:
        spark.createDataFrame(part, RAW_HITS).coalesce(1).write.mode("append").parquet(landing)
        J.run_session_pipeline(spark, table_stream(spark, landing, "raw_hits"), root)
    closing = [_message(99, "10.9.9.9", t0 + dt.timedelta(days=1))]
    spark.createDataFrame(closing, RAW_HITS).write.mode("append").parquet(landing)
    J.run_session_pipeline(spark, table_stream(spark, landing, "raw_hits"), root)
    got = spark.read.parquet(f"{root}/sessions")
    want = H.sessionize_hits(H.accepted_hits(H.decode_messages(spark.createDataFrame(rows, RAW_HITS))))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_kafka_options_without_credentials_have_no_sasl():
    opts = kafka_options("broker:9092", "hits", "sessions")
    assert opts["subscribe"] == "hits" and "kafka.sasl.jaas.config" not in opts
    secured = kafka_options("broker:9092", "hits", "sessions", username="u", password="p")
    assert secured["kafka.security.protocol"] == "SASL_SSL" and 'username="u"' in secured["kafka.sasl.jaas.config"]


def test_late_hits_behind_the_watermark_are_dropped(spark, scratch_dir):
    t0 = dt.datetime(2023, 3, 6)
    batches = [
        [_message(0, "a", t0 + dt.timedelta(minutes=20))],                 # watermark becomes 00:19:45
        [_message(1, "a", t0 + dt.timedelta(minutes=1)),                   # session ends 00:06: too late
         _message(2, "a", t0 + dt.timedelta(minutes=18))],                 # ends 00:23: kept, merges
        [_message(3, "b", t0 + dt.timedelta(days=1))],                     # closes everything before it
    ]
    landing, root = f"{scratch_dir}/in", f"{scratch_dir}/pipeline"
    for part in batches:
        spark.createDataFrame(part, RAW_HITS).coalesce(1).write.mode("append").parquet(landing)
        unique, sessions = J.run_session_pipeline(spark, table_stream(spark, landing, "raw_hits"), root)
        # The first query records late hits, so neither drops any by its own watermark.
        assert J.dropped_by_watermark(unique) == J.dropped_by_watermark(sessions) == 0
    sessions = [(r["session_start"], r["num_events"]) for r in spark.read.parquet(f"{root}/sessions").collect()]
    assert sessions == [(t0 + dt.timedelta(minutes=18), 2)]
    assert [tuple(r) for r in J.hits_dropped(spark, root).collect()] == [("h.example", t0, 1)]


def test_replay_accounts_for_every_hit_wherever_it_is_cut(spark, sf001, scratch_dir):
    hits = H.accepted_hits(H._decoded(spark, sf001)).where("url IS NOT NULL").count()
    messages, dropped = H.read_input(spark, sf001, "raw_hits"), []
    for slices in (1, 3):
        J.replay_topic(messages, f"{scratch_dir}/{slices}", slices=slices)
        sessions = spark.read.parquet(f"{scratch_dir}/{slices}/sessions")
        late = spark.read.parquet(f"{scratch_dir}/{slices}/unique_messages").where("late")
        with_url = H.accepted_hits(H.decode(late)).where("url IS NOT NULL").count()
        assert sessions.agg(F.sum("num_events")).first()[0] + with_url == hits
        dropped.append(sorted(map(str, J.hits_dropped(spark, f"{scratch_dir}/{slices}").collect())))
    assert dropped[0] == dropped[1] and dropped[0]


def test_repaired_sessions_equal_the_batch(spark, sf001, scratch_dir):
    from dimweave.sources.storage import read_latest
    found = J.sessions_late_repair_job(spark, sf001, target=scratch_dir)
    assert {r["action"] for r in found.select("action").distinct().collect()} <= {"insert", "delete", "update"} and found.count()
    right, repaired = H.sessionize_hits_batch_job(spark, sf001), read_latest(spark, f"{scratch_dir}/sessions")
    assert repaired.exceptAll(right).count() == 0 == right.exceptAll(repaired).count()
    assert H.session_corrections(repaired, right).count() == 0


def test_half_written_batch_is_completed(spark):
    from dimweave.streaming.sinks import without_stored
    batch = spark.createDataFrame([("a", None, 1), ("a", "h", 2), (None, "h", 3)], "ip string, host string, num_events int")
    written = batch.where("num_events <> 2").select("ip", "host")
    assert [r["num_events"] for r in without_stored(batch, written, ["ip", "host"]).collect()] == [2]
