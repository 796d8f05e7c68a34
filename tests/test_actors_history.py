"""Type-2 actor history: oracle comparisons, laws and edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from dimweave.plans import actors_history as H
from dimweave.plans import actors_history_sql as Q
from dimweave.sources.schemas import ACTORS_HISTORY
from tests.oracle import assert_same_rows

SNAP = "actor_name string, actor_id string, quality_class string, is_active boolean"


def test_initial_matches_oracle(spark, sf001, scratch_dir):
    assert_same_rows(H.actors_history_initial_job(spark, sf001, target=scratch_dir), sf001,
                     Q.ACTORS_HISTORY_INITIAL_2019)


def test_changes_match_oracle(spark, sf001):
    assert_same_rows(H.actors_history_changes_job(spark, sf001), sf001, Q.ACTORS_HISTORY_CHANGES_2020)


def test_close_matches_oracle_and_is_idempotent(spark, sf001, scratch_dir):
    assert_same_rows(H.actors_history_close_job(spark, sf001, target=scratch_dir), sf001,
                     Q.ACTORS_HISTORY_CLOSE_2020)
    assert_same_rows(H.actors_history_close_job(spark, sf001, target=scratch_dir), sf001,
                     Q.ACTORS_HISTORY_CLOSE_2020)


def test_apply_matches_oracle_and_is_idempotent(spark, sf001, scratch_dir):
    assert_same_rows(H.actors_history_apply_job(spark, sf001, target=scratch_dir), sf001,
                     Q.ACTORS_HISTORY_APPLY_2020)
    assert_same_rows(H.actors_history_apply_job(spark, sf001, target=scratch_dir), sf001,
                     Q.ACTORS_HISTORY_APPLY_2020)


def test_audit_matches_oracle(spark, sf001):
    assert_same_rows(H.actors_history_audit_job(spark, sf001), sf001, Q.ACTORS_HISTORY_AUDIT_2020,
                     ordered=True)


def test_replay_matches_oracle_resumes_and_validates(spark, sf001, scratch_dir):
    H.actors_history_replay_job(spark, sf001, year=1990, target=scratch_dir)
    df = H.actors_history_replay_job(spark, sf001, target=scratch_dir)
    assert_same_rows(df, sf001, Q.ACTORS_HISTORY_REPLAY_2021)
    checks = {r["check_name"]: r["violations"] for r in H.history_checks(df).collect()}
    assert checks == {"duplicate_id": 0, "duplicate_version": 0, "null_required": 0,
                      "multiple_current": 0, "overlap": 0}


def test_validate_matches_oracle(spark, sf001):
    assert_same_rows(H.actors_history_validate_job(spark, sf001), sf001, Q.ACTORS_HISTORY_VALIDATE_2021)


def _hist(spark, rows):
    return spark.createDataFrame(rows, ACTORS_HISTORY)


def test_change_closes_day_before_and_opens(spark):
    h = H.open_versions(spark.createDataFrame([("A", "a1", "good", True)], SNAP), dt.date(2000, 1, 1))
    s = spark.createDataFrame([("A", "a1", "star", True)], SNAP)
    out = sorted(H.apply_snapshot(h, s, dt.date(2001, 1, 1)).collect(), key=lambda r: r["start_date"])
    assert out[0]["end_date"] == dt.date(2000, 12, 31) and out[0]["is_current"] is False
    assert out[1]["start_date"] == dt.date(2001, 1, 1) and out[1]["end_date"] is None and out[1]["is_current"]


def test_name_only_change_and_missing_actor_leave_history(spark):
    h = H.open_versions(spark.createDataFrame([("A", "a1", "good", True), ("B", "b1", "bad", False)], SNAP),
                        dt.date(2000, 1, 1))
    s = spark.createDataFrame([("A2", "a1", "good", True)], SNAP)
    out = H.apply_snapshot(h, s, dt.date(2001, 1, 1))
    assert out.exceptAll(h).count() == 0 and h.exceptAll(out).count() == 0


def test_two_changes_same_day_keep_one_version(spark):
    h = H.open_versions(spark.createDataFrame([("A", "a1", "good", True)], SNAP), dt.date(2000, 1, 1))
    day = dt.date(2001, 1, 1)
    h1 = H.apply_snapshot(h, spark.createDataFrame([("A", "a1", "star", True)], SNAP), day)
    h2 = H.apply_snapshot(h1, spark.createDataFrame([("A", "a1", "bad", False)], SNAP), day)
    cur = h2.where("is_current").collect()
    assert h2.count() == 2 and len(cur) == 1 and cur[0]["quality_class"] == "bad"


def test_null_class_counts_as_change(spark):
    h = H.open_versions(spark.createDataFrame([("A", "a1", "good", True)], SNAP), dt.date(2000, 1, 1))
    s = spark.createDataFrame([("A", "a1", None, True)], SNAP)
    assert H.history_changes(h, s).count() == 1


def test_early_effective_date_rejected(spark):
    h = H.open_versions(spark.createDataFrame([("A", "a1", "good", True)], SNAP), dt.date(2000, 1, 1))
    with pytest.raises(H.EffectiveDateError):
        H.reject_early_effective_date(h, dt.date(1999, 1, 1))


def test_checks_count_overlaps_and_duplicates(spark):
    rows = [("x", "a1", "A", "good", True, dt.date(2000, 1, 1), dt.date(2000, 12, 31), False),
            ("y", "a1", "A", "star", True, dt.date(2000, 6, 1), None, True),
            ("z", "a1", "A", "bad", True, dt.date(2001, 1, 1), None, True),
            ("z", "b1", None, "bad", True, dt.date(2001, 1, 1), None, True)]
    checks = {r["check_name"]: r["violations"] for r in H.history_checks(_hist(spark, rows)).collect()}
    assert checks == {"duplicate_id": 1, "duplicate_version": 0, "null_required": 1,
                      "multiple_current": 1, "overlap": 2}


def test_class_transitions_match_oracle(spark, sf001):
    assert_same_rows(H.actor_class_transitions_job(spark, sf001), sf001, Q.ACTOR_CLASS_TRANSITIONS_2021)
