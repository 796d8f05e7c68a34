"""Match analytics: oracle comparisons, plans and edge cases."""

from __future__ import annotations

import os

from dimweave.plans import matches as M
from dimweave.plans import matches_sql as Q
from tests.oracle import assert_same_rows

DETAILS = "match_id string, player_gamertag string, player_total_kills int"
AWARDS = "match_id string, player_gamertag string, medal_id bigint, count int"


def test_star_join(spark, sf001):
    assert_same_rows(M.match_star_join_job(spark, sf001), sf001, Q.MATCH_STAR_JOIN)


def test_rankings(spark, sf001, scratch_dir):
    assert_same_rows(M.kills_per_player_job(spark, sf001, target=f"{scratch_dir}/k"), sf001,
                     Q.KILLS_PER_PLAYER, ordered=True)
    assert_same_rows(M.kills_per_player_literal_job(spark, sf001, target=f"{scratch_dir}/kl"), sf001,
                     Q.KILLS_PER_PLAYER_LITERAL, ordered=True)
    assert_same_rows(M.playlist_counts_job(spark, sf001, target=f"{scratch_dir}/p"), sf001,
                     Q.PLAYLIST_COUNTS, ordered=True)
    assert_same_rows(M.map_counts_job(spark, sf001, target=f"{scratch_dir}/m"), sf001, Q.MAP_COUNTS, ordered=True)
    assert_same_rows(M.map_medal_counts_job(spark, sf001, target=f"{scratch_dir}/mm"), sf001,
                     Q.MAP_MEDAL_COUNTS, ordered=True)
    assert_same_rows(M.map_medal_counts_literal_job(spark, sf001, target=f"{scratch_dir}/ml"), sf001,
                     Q.MAP_MEDAL_COUNTS_LITERAL, ordered=True)
    files = [f for _, _, names in os.walk(f"{scratch_dir}/k") for f in names if f.endswith(".parquet")]
    assert len(files) == 1


def test_orphans(spark, sf001):
    assert_same_rows(M.match_orphans_report_job(spark, sf001), sf001, Q.MATCH_ORPHANS_REPORT)


def test_ingest_and_reports(spark, sf001, scratch_dir):
    assert_same_rows(M.match_tables_ingest_job(spark, sf001, database="t_ingest"), sf001, Q.MATCH_TABLES_INGEST)
    report = M.match_reports_job(spark, sf001, database="t_ingest", output=scratch_dir)
    assert_same_rows(report, sf001, Q.MATCH_REPORTS_JOB)


def test_bucketed_star_join_has_no_fact_exchange(spark, sf001):
    M.match_tables_ingest_job(spark, sf001, database="t_plan").collect()
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    t = M.warehouse_tables(spark, "t_plan")
    star = M.match_star_join(t["match_details"], t["matches"], t["medal_matches_players"], t["medals"], t["maps"])
    plan = star._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
    assert "BroadcastHashJoin" in plan


def test_layout_sizes(spark, sf001, scratch_dir):
    rows = {r["sort_key"]: r["bytes"] for r in M.sort_layout_sizes_job(spark, sf001, target=scratch_dir).collect()}
    assert set(rows) == set(M.LAYOUT_KEYS) and all(b > 0 for b in rows.values())


def test_player_grain_vs_match_grain(spark):
    details = spark.createDataFrame([("m1", "p1", 10), ("m1", "p2", 0)], DETAILS)
    matches = spark.createDataFrame([("m1", "map1")], "match_id string, mapid string")
    awards = spark.createDataFrame([("m1", "p1", 1, 1), ("m1", "p1", 2, 1), ("m1", "p2", 0, 2)], AWARDS)
    medals = spark.createDataFrame([(0, "Killing Spree"), (1, "x"), (2, "y")], "medal_id bigint, name string")
    grain = {r["player_gamertag"]: (r["total_kills"], r["games_played"])
             for r in M.kills_per_player(M.players_of_known_matches(details, matches)).collect()}
    literal = {r["player_gamertag"]: (r["total_kills"], r["games_played"])
               for r in M.kills_per_player_literal(details, matches, awards).collect()}
    assert grain["p1"] == (10, 1) and literal["p1"] == (30, 3)
    assert M.map_medal_counts(awards, matches, medals).first()["num_spree_medals"] == 2
    assert M.map_medal_counts_literal(details, matches, awards, medals).first()["num_spree_medals"] == 4


def test_missing_medal_gives_empty_typed_result(spark):
    awards = spark.createDataFrame([("m1", "p1", 1, 1)], AWARDS)
    matches = spark.createDataFrame([("m1", "map1")], "match_id string, mapid string")
    medals = spark.createDataFrame([(1, "x")], "medal_id bigint, name string")
    out = M.map_medal_counts(awards, matches, medals)
    assert out.count() == 0 and out.columns == ["mapid", "num_spree_medals"]
