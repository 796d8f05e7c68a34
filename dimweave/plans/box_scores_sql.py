"""Expected-result SQL (DuckDB dialect) for the box-score jobs, used to test them."""

_COLUMNS = ("game_id, team_id, team_abbreviation, player_id, player_name, start_position, comment, min, fgm, "
            "fga, fg3m, ftm, fta, reb, ast, stl, blk, tov, pf, pts, plus_minus")

_RANKED = """
WITH d AS (SELECT *, row_number() OVER () AS rn FROM game_details),
r AS (SELECT *, row_number() OVER (PARTITION BY game_id, player_id ORDER BY rn) AS k FROM d)"""

GAME_DETAILS_DEDUPE_ALL = f"""{_RANKED}
SELECT {_COLUMNS} FROM r WHERE k = 1"""

GAME_DETAILS_DEDUPE_DAY = f"""{_RANKED}
SELECT {_COLUMNS} FROM r
WHERE k = 1 OR game_id NOT IN (SELECT game_id FROM games WHERE game_date_est = DATE '2023-01-03')"""

GAME_DETAILS_DUPLICATE_KEYS = """
SELECT game_id, player_id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM game_details GROUP BY ALL)
GROUP BY game_id, player_id HAVING sum(n) > 1"""

GAME_DETAILS_VALIDATE = """
SELECT 'repeated_row' AS check_name,
       (SELECT count(*) FROM game_details) - (SELECT count(*) FROM (SELECT DISTINCT * FROM game_details)) AS rows
UNION ALL SELECT 'conflicting_key', count(*) FROM (
  SELECT game_id, player_id FROM (SELECT DISTINCT * FROM game_details) GROUP BY 1, 2 HAVING count(*) > 1)
UNION ALL SELECT 'null_player_id', count(*) FILTER (WHERE player_id IS NULL) FROM game_details
UNION ALL SELECT 'unknown_game', count(*) FROM game_details WHERE game_id NOT IN (SELECT game_id FROM games)
UNION ALL SELECT 'game_listed_twice', count(*) FROM (SELECT game_id FROM games GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'postponed_game', count(DISTINCT game_id) FROM games WHERE game_status_text = 'PPD'"""

_TOTALS = """CAST(count(DISTINCT game_id) FILTER (WHERE pts IS NOT NULL) AS BIGINT) AS games_played,
       CAST(sum(pts) AS BIGINT) AS pts, CAST(sum(reb) AS BIGINT) AS reb, CAST(sum(ast) AS BIGINT) AS ast"""

BOX_SCORE_TOTALS = f"""
WITH d AS ({GAME_DETAILS_DEDUPE_ALL})
SELECT 'player' AS level, player_id, CAST(NULL AS BIGINT) AS team_id, {_TOTALS} FROM d WHERE player_id IS NOT NULL GROUP BY player_id
UNION ALL SELECT 'player_team', player_id, team_id, {_TOTALS} FROM d WHERE player_id IS NOT NULL GROUP BY player_id, team_id
UNION ALL SELECT 'team', NULL, team_id, {_TOTALS} FROM d GROUP BY team_id"""

TEAM_SEASON_STANDINGS = """
WITH listed AS (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY rn) AS k FROM (SELECT *, row_number() OVER () AS rn FROM games)),
g AS (SELECT * FROM listed WHERE k = 1 AND home_team_wins IS NOT NULL AND home_team_id <> visitor_team_id),
s AS (SELECT season, home_team_id AS team_id, game_id, game_date_est AS d, home_team_wins = 1 AS won, pts_home AS f, pts_away AS a FROM g
      UNION ALL SELECT season, visitor_team_id, game_id, game_date_est, home_team_wins <> 1, pts_away, pts_home FROM g),
n AS (SELECT *, row_number() OVER w - row_number() OVER (PARTITION BY season, team_id, won ORDER BY d, game_id) AS run
      FROM s WINDOW w AS (PARTITION BY season, team_id ORDER BY d, game_id)),
streaks AS (SELECT season, team_id, max(c) AS streak FROM (
      SELECT season, team_id, run, count(*) AS c FROM n WHERE won GROUP BY ALL) GROUP BY ALL),
t AS (SELECT season, team_id, count(*) AS games_played, count(*) FILTER (WHERE won) AS wins,
             CAST(sum(f) AS BIGINT) AS points_for, CAST(sum(a) AS BIGINT) AS points_against FROM s GROUP BY ALL)
SELECT season, team_id, games_played, wins, games_played - wins AS losses, points_for, points_against,
       coalesce(streak, 0) AS longest_win_streak,
       CAST((SELECT 1 + count(*) FROM t o WHERE o.season = t.season AND o.wins * t.games_played > t.wins * o.games_played) AS INTEGER) AS season_rank
FROM t LEFT JOIN streaks USING (season, team_id)"""
