"""Loads take in every row: late, far in the future, in folders, added later, or none at all."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimweave.plans import activity, actors, actors_history, hits, matches
from dimweave.sources.schemas import INPUTS
from dimweave.streaming import jobs

MESSAGE = "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string"


def event(host: str, time: str) -> tuple:
    return 1, 2, None, host, "/", time


def test_open_end_keeps_the_last_year_and_added_events(spark, scratch_dir):
    path = f"{scratch_dir}/web_events.parquet"
    spark.createDataFrame([event("a", "9999-05-01 00:00:00")], INPUTS["web_events"]).write.parquet(path)
    first = activity.hosts_cumulated_load_job(spark, scratch_dir, target=f"{scratch_dir}/t")
    assert [r.host for r in first.collect()] == ["a"]
    spark.createDataFrame([event("b", "2023-01-05 00:00:00")], INPUTS["web_events"]).write.mode("append").parquet(path)
    again = activity.hosts_cumulated_load_job(spark, scratch_dir, target=f"{scratch_dir}/t")
    assert sorted(r.host for r in again.collect()) == ["a", "b"]
    streamed = jobs.hosts_cumulated_stream_job(spark, scratch_dir, target=f"{scratch_dir}/s")
    assert sorted(r.host for r in streamed.collect()) == ["a", "b"]


def test_messages_that_arrive_late_are_kept_and_copies_are_not(spark, scratch_dir):
    at = dt.datetime(2023, 3, 6, 12)
    late = at - dt.timedelta(hours=2)
    source, sink = f"{scratch_dir}/in", f"{scratch_dir}/out"
    for rows in ([(0, 5, at, "x")], [(0, 1, late, "y"), (0, 5, at, "x"), (1, 5, late, "z")]):
        spark.createDataFrame(rows, MESSAGE).write.mode("append").parquet(source)
        stream = spark.readStream.schema(MESSAGE).parquet(source)
        jobs.run_message_dedupe(stream, sink, f"{scratch_dir}/checkpoint")
    assert sorted(r.value for r in spark.read.parquet(sink).collect()) == ["x", "y", "z"]


@pytest.mark.parametrize("value", ['{"ip": "1"} x', '{"ip": "1"}]', '{"ip": "1"}] x', '{"ip": "1"}, {"ip": "1"}', '{"ip": "1"}{"ip": "2"}', "{'ip': '1'}", '{"ip": "a\tb"}', "3", None])
def test_text_that_is_no_json_object_is_rejected(spark, value):  # values made up for the test
    row = spark.createDataFrame([(0, 1, None, value)], MESSAGE)
    assert hits.decode_messages(row).first().reason == "bad_json"


def test_years_without_credits_and_earlier_years(spark, sf0001, scratch_dir):
    target = f"{scratch_dir}/actors"
    actors.actors_cumulative_backfill_job(spark, sf0001, 2021, target)
    later = actors.actors_cumulative_backfill_job(spark, sf0001, 2023, target)
    assert later.where("is_active").count() == 0 < later.count()
    with pytest.raises(ValueError, match="already holds"):
        actors.actors_cumulative_backfill_job(spark, sf0001, 2018, target)


def test_reports_need_ingested_tables(spark, scratch_dir):
    with pytest.raises(FileNotFoundError, match="ingest the match tables first"):
        matches.run_match_reports(spark, "never_ingested", f"{scratch_dir}/reports")


def test_inverted_version_hides_no_overlap(spark):
    day = dt.date.fromisoformat
    rows = [("1", "a", day("2020-01-01"), day("2020-12-31")), ("2", "a", day("2020-06-01"), None),
            ("3", "a", day("2020-03-01"), day("2020-02-01"))]
    history = spark.createDataFrame(rows, "actor_history_id string, actor_id string, start_date date, end_date date")
    history = history.select("*", F.lit("n").alias("actor_name"), F.lit("good").alias("quality_class"),
                             F.lit(True).alias("is_active"), F.col("end_date").isNull().alias("is_current"))
    found = {r.check_name: r.violations for r in actors_history.history_checks(history).collect()}
    assert found["overlap"] == 1
