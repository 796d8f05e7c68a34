"""User growth, retention and visitor sketches: SQL comparisons and laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from dimweave.plans import activity as A, user_growth as G
from dimweave.plans.activity_sql import USER_GROWTH_ACCOUNTING, USER_RETENTION_COHORTS
from dimweave.sources.pieces import PieceStore
from dimweave.sources.schemas import WEB_EVENTS
from tests.oracle import assert_same_rows


def test_growth_and_cohorts(spark, sf001):
    assert_same_rows(G.user_growth_accounting_job(spark, sf001), sf001, USER_GROWTH_ACCOUNTING)
    assert_same_rows(G.user_retention_cohorts_job(spark, sf001), sf001, USER_RETENTION_COHORTS)


def test_every_state_of_one_user_with_history_before_the_range(spark):
    users = spark.createDataFrame([("u", ["2023-01-01", "2023-01-02", "2023-01-06", "2023-01-08"])], "user_id string, dates array<string>")
    users = users.withColumn("dates", F.col("dates").cast("array<date>"))
    got = [[s for s in G.STATES if r[s]] for r in G.growth_accounting(users, "2023-01-02", "2023-01-12").orderBy("event_date").collect()]
    assert [g[0].split("_")[0] for g in got] == ["retained", "churned", "stale", "stale", "resurrected", "churned", "resurrected",
                                                 "churned", "stale", "stale"]
    none = G.growth_accounting(users.limit(0), "2023-01-02", "2023-01-04").collect()
    assert [tuple(r)[1:] for r in none] == [(0, 0, 0, 0, 0)] * 2


def test_sketches_answer_any_range_without_the_events(spark, sf001, scratch_dir):
    got = {r["host"]: r for r in A.host_daily_sketch_merge_job(spark, sf001, target=scratch_dir).collect()}
    events = A.dated_between(A._events(spark, sf001), A.RANGE_START, A.RANGE_END).where("host IS NOT NULL")
    want = events.groupBy("host").agg(F.count("*").alias("hits"), F.count_distinct("user_id").alias("n")).collect()
    assert len(got) == len(want)
    for r in want:
        estimate = got[r["host"]]["approx_unique_visitors"]
        assert got[r["host"]]["hits"] == r["hits"] and abs(estimate - r["n"]) <= (1 if r["n"] < 20 else 0.05 * r["n"])
    stored = PieceStore(spark, scratch_dir)
    week = A.visitors_between(stored.read(A.host_sketches()), "2023-01-03", "2023-01-10")
    assert not any("web_events" in f for f in week.inputFiles())
    assert week.agg(F.sum("hits")).first()[0] == A.dated_between(events, "2023-01-03", "2023-01-10").count()
    entries = len(stored.log())
    A.host_daily_sketch_merge_job(spark, sf001, target=scratch_dir)
    assert len(PieceStore(spark, scratch_dir).log()) == entries


def test_hosts_without_logged_in_visitors(spark, scratch_dir):
    rows = [(None, 1, None, "h", "/", "2023-01-05 10:00:00")]
    daily = A.host_daily_sketches(spark.createDataFrame(rows, WEB_EVENTS))
    assert A.visitors_between(daily, "2023-01-01", "2023-02-01").first()["approx_unique_visitors"] == 0
