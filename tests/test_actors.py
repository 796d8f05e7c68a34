"""Actors dimension: oracle comparisons and hand-computed edge cases."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dimweave.operators.tables import DuplicateKeyError, reject_duplicate_keys
from dimweave.plans import actors as A
from dimweave.plans import actors_sql as Q
from dimweave.sources.schemas import ACTOR_FILMS
from dimweave.sources.storage import read_latest
from tests.oracle import assert_same_rows


def _films(spark, rows):
    return spark.createDataFrame(rows, ACTOR_FILMS)


def test_snapshot_matches_oracle(spark, sf001, scratch_dir):
    df = A.actors_snapshot_job(spark, sf001, target=scratch_dir)
    assert_same_rows(df, sf001, Q.ACTORS_SNAPSHOT_2021)


def test_quality_by_year_matches_oracle(spark, sf001):
    assert_same_rows(A.actor_quality_by_year_job(spark, sf001), sf001, Q.ACTOR_QUALITY_BY_YEAR)


def test_quality_by_year_equals_snapshots(spark, sf001):
    films = A._films(spark, sf001)
    states = A.actor_quality_by_year_job(spark, sf001)
    for year in (1995, 2010, 2021):
        snap = A.actors_snapshot(films, year).select("actor_id", "quality_class", "is_active")
        one = states.where(F.col("year") == year).drop("year")
        assert one.exceptAll(snap).count() == 0 and snap.exceptAll(one).count() == 0


def test_star_films_matches_oracle(spark, sf001):
    assert_same_rows(A.star_actor_films_job(spark, sf001), sf001, Q.STAR_ACTOR_FILMS_2021)


def test_films_json_matches_oracle(spark, sf001):
    assert_same_rows(A.actors_films_json_job(spark, sf001), sf001, Q.ACTORS_FILMS_JSON_2021,
                     json_cols=("films_json",))


def test_yearly_upsert_matches_oracle(spark, sf001, scratch_dir):
    df = A.actors_yearly_upsert_job(spark, sf001, target=scratch_dir)
    assert_same_rows(df, sf001, Q.ACTORS_YEARLY_UPSERT_2021)
    again = A.actors_yearly_upsert_job(spark, sf001, target=scratch_dir)
    assert_same_rows(again, sf001, Q.ACTORS_YEARLY_UPSERT_2021)


def test_backfill_matches_oracle_and_resumes(spark, sf001, scratch_dir):
    A.actors_cumulative_backfill_job(spark, sf001, year=2000, target=scratch_dir)
    df = A.actors_cumulative_backfill_job(spark, sf001, target=scratch_dir)
    assert_same_rows(df, sf001, Q.ACTORS_CUMULATIVE_BACKFILL_2021)


def test_validate_matches_oracle(spark, sf001, scratch_dir):
    df = A.actor_films_validate_job(spark, sf001, quarantine=scratch_dir)
    assert_same_rows(df, sf001, Q.ACTOR_FILMS_VALIDATE)
    quarantined = read_latest(spark, scratch_dir)
    assert quarantined.count() > 0 and quarantined.where(F.col("actorid").isNotNull()).count() == 0


def test_exact_threshold_is_not_above(spark):
    rows = [("A", "a1", "f1", 2000, 10, Decimal("7.9"), "t1"),
            ("A", "a1", "f2", 2000, 10, Decimal("8.3"), "t2"),
            ("A", "a1", "f3", 2000, 10, Decimal("7.8"), "t3")]
    out = A.actors_snapshot(_films(spark, rows), 2000).collect()
    assert out[0]["quality_class"] == "good"


def test_class_uses_latest_year_only(spark):
    rows = [("A", "a1", "f1", 1999, 10, Decimal("9.5"), "t1"),
            ("A", "a1", "f2", 2000, 10, Decimal("6.0"), "t2")]
    films = _films(spark, rows)
    assert A.actors_snapshot(films, 2000).first()["quality_class"] == "bad"
    assert A.actors_snapshot(films, 1999).first()["quality_class"] == "star"


def test_unrated_latest_year_is_bad(spark):
    rows = [("A", "a1", "f1", 2000, None, None, "t1")]
    assert A.actors_snapshot(_films(spark, rows), 2000).first()["quality_class"] == "bad"


def test_inactive_in_gap_year(spark):
    rows = [("A", "a1", "f1", 1998, 1, Decimal("5.0"), "t1"),
            ("A", "a1", "f2", 2000, 1, Decimal("5.0"), "t2")]
    assert A.actors_snapshot(_films(spark, rows), 1999).first()["is_active"] is False


def test_films_newest_first_with_filmid_tiebreak(spark):
    rows = [("A", "a1", "f2", 2000, 1, Decimal("5.0"), "t2"),
            ("A", "a1", "f1", 2000, 1, Decimal("5.0"), "t1"),
            ("A", "a1", "f0", 1999, None, Decimal("5.0"), "t0")]
    films = A.actors_snapshot(_films(spark, rows), 2000).first()["films"]
    assert [f["film"] for f in films] == ["f1", "f2", "f0"]


def test_name_from_first_element_and_null_id_dropped(spark):
    rows = [("B Jr.", "a1", "f1", 2000, 1, Decimal("5.0"), "t1"),
            ("A", "a1", "f0", 1999, 1, Decimal("5.0"), "t0"),
            ("Nobody", None, "f9", 2000, 1, Decimal("5.0"), "t9")]
    out = A.actors_snapshot(_films(spark, rows), 2000).collect()
    assert len(out) == 1 and out[0]["actor_name"] == "B Jr."


def test_star_films_one_row_per_film(spark):
    rows = [("A", "a1", "f1", 2000, 1, Decimal("9.0"), "t1"),
            ("A", "a1", "f2", 2000, 1, Decimal("9.2"), "t2")]
    out = A.star_actor_films(A.actors_snapshot(_films(spark, rows), 2000)).collect()
    assert sorted((r["film_title"], r["film_rating"]) for r in out) == [("f1", "9.0"), ("f2", "9.2")]


def test_upsert_keeps_stored_name(spark):
    state = A.actors_snapshot(_films(spark, [("A", "a1", "f1", 1999, 1, Decimal("5.0"), "t1")]), 1999)
    delta = A.actors_snapshot(_films(spark, [("B", "a1", "f2", 2000, 1, Decimal("9.0"), "t2")]), 2000)
    row = A.upsert_actors(state, delta).first()
    assert row["actor_name"] == "A" and row["quality_class"] == "star" and row["is_active"]


def test_duplicate_delta_keys_rejected(spark):
    delta = spark.createDataFrame([("a1",), ("a1",)], "actor_id string")
    with pytest.raises(DuplicateKeyError):
        reject_duplicate_keys(delta, ["actor_id"])


def test_json_keeps_null_fields(spark):
    rows = [("A", "a1", "f1", 2000, None, None, "t1")]
    out = A.films_json(A.actors_snapshot(_films(spark, rows), 2000)).first()["films_json"]
    assert '"votes":null' in out and '"rating":null' in out


def test_incremental_load_equals_snapshot(spark, sf001):
    films = A._films(spark, sf001)
    state = spark.createDataFrame([], A.ACTORS)
    for year in range(A.first_film_year(films), 1985):
        state = A.load_year_incrementally(state, films, year)
    snap = A.actors_snapshot(films, 1984).drop("actor_name")
    got = state.drop("actor_name")
    assert got.exceptAll(snap).count() == 0 and snap.exceptAll(got).count() == 0
