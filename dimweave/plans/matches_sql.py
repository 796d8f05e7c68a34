"""Expected-result SQL (DuckDB dialect) for the match analytics jobs, used to test them."""

_COUNTED = """(SELECT medal_id FROM medals
               WHERE lower(regexp_replace(name, '\\s', '', 'g')) = 'killingspree')"""

MATCH_STAR_JOIN = """
SELECT d.match_id, d.player_gamertag, d.player_total_kills, m.mapid, m.playlist_id, a.medal_id,
       a.count AS medal_count, md.name AS medal_name, mp.name AS map_name
FROM match_details d
JOIN matches m ON m.match_id = d.match_id
LEFT JOIN medal_matches_players a ON a.match_id = d.match_id AND a.player_gamertag = d.player_gamertag
LEFT JOIN medals md ON md.medal_id = a.medal_id
LEFT JOIN maps mp ON mp.mapid = m.mapid"""

_RANKING = """
SELECT player_gamertag, CAST(sum(player_total_kills) AS BIGINT) AS total_kills, count(*) AS games_played,
       CAST(sum(player_total_kills) AS DOUBLE) / count(*) AS avg_kills_per_game
FROM {rows} GROUP BY player_gamertag
ORDER BY avg_kills_per_game DESC NULLS LAST, player_gamertag ASC"""

KILLS_PER_PLAYER = _RANKING.format(
    rows="(SELECT * FROM match_details WHERE match_id IN (SELECT match_id FROM matches))")

_PAIRS = """(SELECT d.player_gamertag, d.player_total_kills, m.mapid, a.medal_id, a.count
           FROM match_details d JOIN matches m ON m.match_id = d.match_id
           JOIN medal_matches_players a ON a.match_id = d.match_id)"""

KILLS_PER_PLAYER_LITERAL = _RANKING.format(rows=_PAIRS)

PLAYLIST_COUNTS = """
SELECT playlist_id, count(*) AS times_played FROM matches GROUP BY playlist_id
ORDER BY times_played DESC, playlist_id ASC NULLS LAST"""

MAP_COUNTS = """
SELECT mapid, count(*) AS times_played FROM matches GROUP BY mapid
ORDER BY times_played DESC, mapid ASC NULLS LAST"""

MAP_MEDAL_COUNTS = f"""
SELECT m.mapid, CAST(sum(a.count) AS BIGINT) AS num_spree_medals
FROM medal_matches_players a JOIN matches m ON m.match_id = a.match_id
WHERE a.medal_id IN {_COUNTED}
GROUP BY m.mapid ORDER BY num_spree_medals DESC, m.mapid ASC NULLS LAST"""

MAP_MEDAL_COUNTS_LITERAL = f"""
SELECT mapid, CAST(sum(count) AS BIGINT) AS num_spree_medals FROM {_PAIRS}
WHERE medal_id IN {_COUNTED}
GROUP BY mapid ORDER BY num_spree_medals DESC, mapid ASC NULLS LAST"""

MATCH_ORPHANS_REPORT = """
SELECT 'detail_without_match' AS check_name, count(*) AS rows FROM match_details
  WHERE match_id NOT IN (SELECT match_id FROM matches)
UNION ALL SELECT 'award_without_player', count(*) FROM medal_matches_players a WHERE NOT EXISTS (
  SELECT 1 FROM match_details d WHERE d.match_id = a.match_id AND d.player_gamertag = a.player_gamertag)
UNION ALL SELECT 'award_unknown_medal', count(*) FROM medal_matches_players
  WHERE medal_id NOT IN (SELECT medal_id FROM medals)
UNION ALL SELECT 'match_unknown_map', count(*) FROM matches
  WHERE mapid IS NOT NULL AND mapid NOT IN (SELECT mapid FROM maps)
UNION ALL SELECT 'match_null_map', count(*) FILTER (WHERE mapid IS NULL) FROM matches
UNION ALL SELECT 'repeated_award', (SELECT count(*) FROM medal_matches_players)
  - (SELECT count(*) FROM (SELECT DISTINCT * FROM medal_matches_players))"""

MATCH_TABLES_INGEST = """
SELECT 'match_details_bucketed' AS table_name, count(*) AS rows, 16 AS buckets FROM match_details
UNION ALL SELECT 'matches_bucketed', count(*), 16 FROM matches
UNION ALL SELECT 'medal_matches_players_bucketed', count(*), 16 FROM medal_matches_players
UNION ALL SELECT 'medals_small', count(*), 0 FROM medals
UNION ALL SELECT 'maps_small', count(*), 0 FROM maps"""

MATCH_REPORTS_JOB = f"""
SELECT 'avg_kills_per_player' AS report, count(*) AS output_rows FROM ({KILLS_PER_PLAYER})
UNION ALL SELECT 'playlist_counts', count(*) FROM ({PLAYLIST_COUNTS})
UNION ALL SELECT 'map_counts', count(*) FROM ({MAP_COUNTS})
UNION ALL SELECT 'map_killing_spree_counts', count(*) FROM ({MAP_MEDAL_COUNTS})
UNION ALL SELECT 'sort_experiments', 4"""
