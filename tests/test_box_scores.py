"""Box-score dedupe: oracle comparisons, laws and edge cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from dimweave.plans import box_scores as B
from dimweave.plans import box_scores_sql as Q
from tests.oracle import assert_same_rows

KEYS = "game_id bigint, player_id bigint, pts int, _file string, _pos long"


def test_dedupe_all(spark, sf001, scratch_dir):
    df = B.game_details_dedupe_all_job(spark, sf001, target=scratch_dir)
    assert_same_rows(df, sf001, Q.GAME_DETAILS_DEDUPE_ALL)
    assert df.groupBy("game_id", "player_id").count().where("count > 1").count() == 0


def test_dedupe_day(spark, sf001, scratch_dir):
    assert_same_rows(B.game_details_dedupe_day_job(spark, sf001, target=scratch_dir), sf001,
                     Q.GAME_DETAILS_DEDUPE_DAY)


def test_duplicate_keys_and_validate(spark, sf001):
    assert_same_rows(B.game_details_duplicate_keys_job(spark, sf001), sf001, Q.GAME_DETAILS_DUPLICATE_KEYS)
    assert_same_rows(B.game_details_validate_job(spark, sf001), sf001, Q.GAME_DETAILS_VALIDATE)


def test_scoped_dedupe_counts(spark):
    # Two copies in scope, two out of scope, one row of a game missing from games.
    rows = [(1, 7, 10, "f", 0), (1, 7, 11, "f", 1), (2, 7, 10, "f", 2), (2, 7, 10, "f", 3), (3, 7, 1, "f", 4)]
    details = spark.createDataFrame(rows, KEYS)
    games = spark.createDataFrame([(1,), (1,), (2,)], "game_id bigint")
    out = B.dedupe_scoped(details, games.where(F.col("game_id") == 1))
    assert out.count() == 4
    assert out.where("game_id = 1").first()["pts"] == 10


def test_null_players_form_one_group_per_game(spark):
    rows = [(1, None, 1, "f", 0), (1, None, 2, "f", 1), (2, None, 3, "f", 2)]
    out = B.dedupe_all(spark.createDataFrame(rows, KEYS)).collect()
    assert sorted((r["game_id"], r["pts"]) for r in out) == [(1, 1), (2, 3)]


def test_dedupe_is_idempotent(spark):
    rows = [(1, 7, 10, "f", 0), (1, 7, 11, "f", 1)]
    once = B.dedupe_all(spark.createDataFrame(rows, KEYS))
    twice = B.dedupe_all(once.withColumn("_file", F.lit("g")).withColumn("_pos", F.lit(0).cast("long")))
    assert [tuple(r) for r in once.collect()] == [tuple(r) for r in twice.collect()]


def test_totals_and_standings(spark, sf001, data_root):
    for folder in (sf001, f"{data_root}/odd"):
        assert_same_rows(B.box_score_totals_job(spark, folder), folder, Q.BOX_SCORE_TOTALS)
        assert_same_rows(B.team_season_standings_job(spark, folder), folder, Q.TEAM_SEASON_STANDINGS)


def test_team_parts_add_up_to_the_player(spark, sf001):
    by = B.box_score_totals_job(spark, sf001).groupBy("player_id").pivot("level", ["player", "player_team"]).sum("pts")
    assert by.where("player_id IS NOT NULL AND NOT player <=> player_team").count() == 0
