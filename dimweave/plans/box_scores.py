"""Box scores: deduplicating player rows of games, totals and standings.

The box-score table has no row id and may hold exact repeats, re-sent rows
with corrected values and rows of games missing from ``games``.  "First" is
the stored order: file path, then position within the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimweave.operators.dedupe import first_per_key, key_versions
from dimweave.operators.lookups import broadcast_if_small
from dimweave.operators.tables import count_checks, delete_matching
from dimweave.session import default_target, use_utc
from dimweave.sources.storage import write_version
from dimweave.sources.tables import FILE_COL, POS_COL, read_in_stored_order, read_input

KEYS = ["game_id", "player_id"]
DEDUPE_DAY = "2023-01-03"


def dedupe_all(details: DataFrame) -> DataFrame:
    """First stored row per (game_id, player_id); NULL players are one group per game."""
    return first_per_key(details, KEYS, [FILE_COL, POS_COL], drop=[FILE_COL, POS_COL])


def dedupe_scoped(details: DataFrame, scope_games: DataFrame) -> DataFrame:
    """Dedupe only the rows of games in ``scope_games``; keep all other rows.

    The scope is a semi join, so a game listed twice is still one game.  Rows
    outside the scope pass through without a shuffle; only in-scope rows move.
    """
    scope = broadcast_if_small(scope_games.select("game_id").distinct())
    in_scope = details.join(scope, "game_id", "left_semi")
    rest = delete_matching(details, scope, ["game_id"])
    columns = [c for c in details.columns if c not in (FILE_COL, POS_COL)]
    return rest.select(*columns).unionByName(dedupe_all(in_scope).select(*columns))


def games_on(games: DataFrame, day: str) -> DataFrame:
    return games.where(F.col("game_date_est") == F.lit(day).cast("date")).select("game_id")


def duplicate_keys(details: DataFrame) -> DataFrame:
    """Keys held by more than one row, with copies and distinct versions."""
    return key_versions(details, KEYS).where(F.col("copies") > 1) \
        .select(*KEYS, F.col("copies").cast("bigint"), F.col("versions").cast("bigint"))


def box_score_checks(details: DataFrame, games: DataFrame) -> DataFrame:
    """Defect counts of the games and box-score tables before loading."""
    versions = key_versions(details, KEYS)
    per_key = count_checks(versions, {
        "repeated_row": F.coalesce(F.sum(F.col("copies") - F.col("versions")), F.lit(0)),
        "conflicting_key": F.count_if(F.col("versions") > 1),
    })
    nulls = count_checks(details, {"null_player_id": F.count_if(F.col("player_id").isNull())})
    unknown = count_checks(details.join(games.select("game_id").distinct(), "game_id", "left_anti"),
                           {"unknown_game": F.count("*")})
    listed = count_checks(games.groupBy("game_id").count(), {"game_listed_twice": F.count_if(F.col("count") > 1)})
    postponed = count_checks(games.where(F.col("game_status_text") == "PPD").select("game_id").distinct(),
                             {"postponed_game": F.count("*")})
    return per_key.unionByName(nulls).unionByName(unknown).unionByName(listed).unionByName(postponed)


def box_score_totals(details: DataFrame) -> DataFrame:
    """Games, points, rebounds and assists per player, per player at each team, and per team, in one pass.

    ``details`` holds each (game, player) once.  A game counts where points were
    recorded.  Rows without a player count for their team only.
    """
    player, team = F.col("player_id"), F.col("team_id")
    totals = details.groupingSets([[player], [player, team], [team]], player, team).agg(
        F.grouping("player_id").alias("_any_player"), F.grouping("team_id").alias("_any_team"),
        F.count_distinct(F.when(F.col("pts").isNotNull(), F.col("game_id"))).alias("games_played"),
        *[F.sum(c).alias(c) for c in ("pts", "reb", "ast")])
    level = F.when(F.col("_any_player") == 1, "team").when(F.col("_any_team") == 1, "player").otherwise("player_team")
    return totals.where((F.col("_any_player") == 1) | player.isNotNull()).select(
        level.alias("level"), "player_id", "team_id", "games_played", "pts", "reb", "ast")


def team_season_standings(games: DataFrame) -> DataFrame:
    """Wins, losses, points, longest winning streak and rank of every team in every season.

    ``games`` carries the stored-order columns; a game listed again counts once, by
    its first row.  Games without a result don't count.
    """
    played = first_per_key(games, ["game_id"], [FILE_COL, POS_COL], drop=[FILE_COL, POS_COL]).where(
        "home_team_wins IS NOT NULL AND home_team_id <> visitor_team_id")
    sides = played.selectExpr("season", "game_id", "game_date_est", """inline(array(
        struct(home_team_id AS team_id, home_team_wins = 1 AS won, pts_home AS scored, pts_away AS conceded),
        struct(visitor_team_id AS team_id, home_team_wins <> 1 AS won, pts_away AS scored, pts_home AS conceded)))""")
    # A winning streak is the wins between two losses: those with the same number of losses before them.
    so_far = Window.partitionBy("season", "team_id").orderBy("game_date_est", "game_id").rowsBetween(Window.unboundedPreceding, 0)
    streaks = sides.withColumn("losses", F.sum(F.when(F.col("won"), 0).otherwise(1)).over(so_far)).groupBy("season", "team_id", "losses").agg(
        F.count("*").alias("games"), F.count_if("won").alias("wins"), F.sum("scored").alias("scored"), F.sum("conceded").alias("conceded"))
    table = streaks.groupBy("season", "team_id").agg(
        F.sum("games").alias("games_played"), F.sum("wins").alias("wins"), F.sum("scored").alias("points_for"),
        F.sum("conceded").alias("points_against"), F.max("wins").alias("longest_win_streak"))
    best_first = Window.partitionBy("season").orderBy((F.col("wins") / F.col("games_played")).desc())
    return table.select("season", "team_id", "games_played", "wins", (F.col("games_played") - F.col("wins")).alias("losses"),
                        "points_for", "points_against", "longest_win_streak", F.rank().over(best_first).alias("season_rank"))


def _write_new_table(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    return write_version(spark, target, df)


def game_details_dedupe_day_job(spark: SparkSession, data_dir: str, day: str = DEDUPE_DAY,
                                target: str | None = None) -> DataFrame:
    """Dedupe the player rows of the games of ``day``; write the new box-score table."""
    use_utc(spark)
    details = read_in_stored_order(spark, data_dir, "game_details")
    games = read_input(spark, data_dir, "games")
    out = dedupe_scoped(details, games_on(games, day))
    return _write_new_table(spark, out, target or default_target(spark, "game_details_dedupe_day", data_dir, day))


def game_details_dedupe_all_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Keep the first stored row per game and player; write the new table."""
    use_utc(spark)
    details = read_in_stored_order(spark, data_dir, "game_details")
    return _write_new_table(spark, dedupe_all(details),
                            target or default_target(spark, "game_details_dedupe_all", data_dir))


def game_details_duplicate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview of the keys a dedupe would collapse."""
    return duplicate_keys(read_input(spark, data_dir, "game_details"))


def game_details_validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts of ``games`` and ``game_details``."""
    return box_score_checks(read_input(spark, data_dir, "game_details"), read_input(spark, data_dir, "games"))



def box_score_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per player, player and team, and team, free of repeated box scores."""
    use_utc(spark)
    return box_score_totals(dedupe_all(read_in_stored_order(spark, data_dir, "game_details")))


def team_season_standings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season table of the teams."""
    use_utc(spark)
    return team_season_standings(read_in_stored_order(spark, data_dir, "games"))
