"""The whole actor load and the as-of join of credits."""

from __future__ import annotations

import decimal

import pytest

from dimweave.plans import actors as A, actors_history as H, actors_load as L
from dimweave.plans.actors_history_sql import ACTOR_CREDITS_AS_OF_2021, ACTORS_WAREHOUSE_JOB_2021
from dimweave.sources.schemas import ACTOR_FILMS
from tests.oracle import assert_same_rows


def credit(actor, year, rating, name="A"):
    return name, actor, f"film {year}", year, 10, decimal.Decimal(rating), f"tt{year}{actor}"


def tables(store, year):
    return (sorted(map(str, A.actors_through(store.read(A.actor_years()), year).collect())),
            sorted(map(str, H.history_through(store.read(H.actor_changes()), year).collect())),
            sorted(map(str, store.read(L.QUARANTINE).collect())))


def test_reports_match_sql(spark, sf001):
    assert_same_rows(L.actors_warehouse_job(spark, sf001), sf001, ACTORS_WAREHOUSE_JOB_2021)
    assert_same_rows(L.actor_credits_as_of_job(spark, sf001), sf001, ACTOR_CREDITS_AS_OF_2021)


def test_earlier_run_and_late_credits_equal_one_run(spark, scratch_dir, monkeypatch):
    first = [credit("a", 2001, "9.0"), credit("a", 2004, "5.0"), credit(None, 2002, "5.0"), credit("b", 2003, "7.5")]
    late = [credit("a", 2000, "3.0", "First"), credit("b", 2002, "6.5"), credit("c", 2001, "8.1")]
    some, everything = spark.createDataFrame(first, ACTOR_FILMS), spark.createDataFrame(first + late, ACTOR_FILMS)
    once = tables(L.load_actors(everything, f"{scratch_dir}/once", 2006), 2006)
    L.load_actors(some, f"{scratch_dir}/split", 2002)
    partly = tables(L.load_actors(some, f"{scratch_dir}/split", 2006), 2006)
    assert partly == tables(L.load_actors(some, f"{scratch_dir}/whole", 2006), 2006) != once
    with monkeypatch.context() as broken:
        broken.setattr(L, "history_checks", lambda h: spark.createDataFrame([("overlap", 2)], "check_name string, violations long"))
        with pytest.raises(L.HistoryCheckError, match="overlap: 2"):
            L.load_actors(everything, f"{scratch_dir}/split", 2006)
    assert tables(L.PieceStore(spark, f"{scratch_dir}/split"), 2006) == partly
    store = L.load_actors(everything, f"{scratch_dir}/split", 2006)
    assert tables(store, 2006) == once
    entries = len(store.log())
    assert len(L.load_actors(everything, f"{scratch_dir}/split", 2006).log()) == entries


def test_no_credits_give_empty_tables(spark, scratch_dir):
    spark.createDataFrame([], ACTOR_FILMS).write.parquet(f"{scratch_dir}/actor_films.parquet")
    assert A.actors_cumulative_backfill_job(spark, scratch_dir).count() == 0
    assert H.actors_history_replay_job(spark, scratch_dir).count() == 0
    assert [r["output_rows"] for r in L.actors_warehouse_job(spark, scratch_dir).collect()] == [0, 0, 0]
    assert L.actor_credits_as_of_job(spark, scratch_dir).count() == 0
