"""Declared schemas of the input tables and of the stored state tables.

Inputs are read with these schemas rather than inferred ones, so a job fails
fast on a changed upstream table instead of silently computing on new types.
"""

from __future__ import annotations

from pyspark.sql import types as T

ACTOR_FILMS = "actor string, actorid string, film string, year int, votes int, rating decimal(3,1), filmid string"

WEB_EVENTS = ("user_id bigint, device_id bigint, referrer string, host string, url string, "
              "event_time string")

RAW_HITS = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"

GAMES = ("game_id bigint, game_date_est date, season int, home_team_id bigint, visitor_team_id bigint, "
         "game_status_text string, pts_home int, pts_away int, home_team_wins int")

GAME_DETAILS = ("game_id bigint, team_id bigint, team_abbreviation string, player_id bigint, "
                "player_name string, start_position string, comment string, min string, fgm int, "
                "fga int, fg3m int, ftm int, fta int, reb int, ast int, stl int, blk int, tov int, "
                "pf int, pts int, plus_minus int")

MATCHES = ("match_id string, mapid string, is_team_game boolean, playlist_id string, "
           "game_variant_id string, is_match_over boolean, completion_date timestamp, "
           "match_duration string, game_mode string")

MATCH_DETAILS = ("match_id string, player_gamertag string, spartan_rank int, team_id int, did_win int, "
                 "player_total_kills int, player_total_deaths int, player_total_assists int")

MEDAL_MATCHES_PLAYERS = "match_id string, player_gamertag string, medal_id bigint, count int"

MEDALS = ("medal_id bigint, sprite_uri string, sprite_left int, sprite_top int, sprite_sheet_width int, "
          "sprite_sheet_height int, sprite_width int, sprite_height int, classification string, "
          "description string, name string, difficulty int")

MAPS = "mapid string, name string, description string"

INPUTS = {
    "actor_films": ACTOR_FILMS,
    "web_events": WEB_EVENTS,
    "raw_hits": RAW_HITS,
    "games": GAMES,
    "game_details": GAME_DETAILS,
    "matches": MATCHES,
    "match_details": MATCH_DETAILS,
    "medal_matches_players": MEDAL_MATCHES_PLAYERS,
    "medals": MEDALS,
    "maps": MAPS,
}

# Nested film credit kept in the actors dimension.
FILM = T.StructType([
    T.StructField("film", T.StringType()),
    T.StructField("votes", T.IntegerType()),
    T.StructField("rating", T.DecimalType(3, 1)),
    T.StructField("filmid", T.StringType()),
])

ACTORS = ("actor_name string, actor_id string, "
          "films array<struct<film:string,votes:int,rating:decimal(3,1),filmid:string>>, "
          "quality_class string, is_active boolean")

ACTOR_YEARS = ("actor_id string, year int, actor_name string, "
               "films array<struct<film:string,votes:int,rating:decimal(3,1),filmid:string>>, "
               "quality_class string, credits bigint")

ACTOR_CHANGES = "actor_id string, year int, actor_name string, quality_class string, is_active boolean"

ACTORS_HISTORY = ("actor_history_id string, actor_id string, actor_name string, quality_class string, "
                  "is_active boolean, start_date date, end_date date, is_current boolean")

USER_DEVICES_CUMULATED = ("user_id string, device_id string, device_activity_datelist array<date>, "
                          "datelist_int array<int>, updated_at timestamp")

HOSTS_CUMULATED = "host string, host_activity_datelist array<date>, datelist_int array<int>, updated_at timestamp"

HOST_DAYS = "host string, event_date date, hits bigint, unique_visitors bigint"

HOST_SKETCHES = "host string, event_date date, hits bigint, visitors_sketch binary"

HOST_ACTIVITY_REDUCED = ("month_start date, host string, hit_array array<int>, "
                         "unique_visitors_array array<int>, updated_at timestamp")

SESSIONS = "ip string, host string, session_start timestamp, session_end timestamp, num_events bigint"
