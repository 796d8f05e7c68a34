"""Match analytics: bucketed ingest, the star join, rankings and layout sizes.

The three match facts (player rows, matches, medal awards) are stored
bucketed and sorted by ``match_id`` into the same number of buckets, so the
star join over them runs without an exchange of the facts; medals and maps are
small lookups joined by broadcast after a size check.

The star join is at player grain: each player row meets only that player's own
awards (match and gamertag).  The match-grain variant joins awards on the
match alone, pairing every player with every award of the match; that pairing
is never materialised here.  Its two reports (``*_literal``) are computed exactly
from per-match row counts instead: a player row weighs as many times as its
match has award rows, and an award as many times as its match has player rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.operators.lookups import broadcast_if_small
from dimweave.operators.tables import count_checks
from dimweave.session import default_target, use_utc, work_dir
from dimweave.sources.schemas import INPUTS
from dimweave.sources.storage import data_file_bytes, write_version
from dimweave.sources.tables import read_input, table_path

BUCKETS = 16
SPREE_MEDAL = "killingspree"
LAYOUT_KEYS = ("playlist_id", "mapid", "match_id", "player_gamertag")
FACTS = {"match_details": "match_details_bucketed", "matches": "matches_bucketed",
         "medal_matches_players": "medal_matches_players_bucketed"}
LOOKUPS = {"medals": "medals_small", "maps": "maps_small"}

STAR_COLUMNS = ["match_id", "player_gamertag", "player_total_kills", "mapid", "playlist_id", "medal_id",
                "medal_count", "medal_name", "map_name"]


def _players(details: DataFrame) -> DataFrame:
    return details.select("match_id", "player_gamertag", "player_total_kills")


def _awards(awards: DataFrame) -> DataFrame:
    return awards.select("match_id", "player_gamertag", "medal_id", F.col("count").alias("medal_count"))


def _medal_names(medals: DataFrame) -> DataFrame:
    return broadcast_if_small(medals.select("medal_id", F.col("name").alias("medal_name")))


def _map_names(maps: DataFrame) -> DataFrame:
    return broadcast_if_small(maps.select("mapid", F.col("name").alias("map_name")))


def players_of_known_matches(details: DataFrame, matches: DataFrame) -> DataFrame:
    """Player rows whose match is in ``matches``, each row once."""
    return _players(details).join(matches.select("match_id"), "match_id", "left_semi")


def match_star_join(details: DataFrame, matches: DataFrame, awards: DataFrame, medals: DataFrame,
                    maps: DataFrame) -> DataFrame:
    """Each player row of a known match with the match, the player's own awards
    (one row per award, NULLs if none) and the medal and map names."""
    rows = (_players(details)
            .join(matches.select("match_id", "mapid", "playlist_id"), "match_id", "inner")
            .join(_awards(awards), ["match_id", "player_gamertag"], "left")
            .join(_medal_names(medals), "medal_id", "left")
            .join(_map_names(maps), "mapid", "left"))
    return rows.select(*STAR_COLUMNS)


def kills_per_player(player_rows: DataFrame) -> DataFrame:
    """Total kills, rows played and mean kills per row, best mean first."""
    agg = player_rows.groupBy("player_gamertag").agg(
        F.sum("player_total_kills").cast("bigint").alias("total_kills"),
        F.count("*").alias("games_played"))
    return agg.select("player_gamertag", "total_kills", "games_played",
                      F.try_divide(F.col("total_kills").cast("double"), F.col("games_played"))
                      .alias("avg_kills_per_game"))


def kills_order() -> list[Column]:
    """Best mean first, NULL means last, ties by gamertag."""
    return [F.col("avg_kills_per_game").desc_nulls_last(), F.col("player_gamertag").asc_nulls_last()]


def kills_per_player_literal(details: DataFrame, matches: DataFrame, awards: DataFrame) -> DataFrame:
    """Kills per player as if every player row were repeated once per award row of its match."""
    award_rows = awards.groupBy("match_id").agg(F.count("*").alias("_awards"))
    weighted = players_of_known_matches(details, matches).join(award_rows, "match_id", "inner")
    agg = weighted.groupBy("player_gamertag").agg(
        F.sum(F.col("player_total_kills") * F.col("_awards")).cast("bigint").alias("total_kills"),
        F.sum("_awards").cast("bigint").alias("games_played"))
    return agg.select("player_gamertag", "total_kills", "games_played",
                      F.try_divide(F.col("total_kills").cast("double"), F.col("games_played"))
                      .alias("avg_kills_per_game"))


def times_played(matches: DataFrame, column: str) -> DataFrame:
    """Matches per value of ``column`` (NULL is one group)."""
    return matches.groupBy(column).agg(F.count("*").alias("times_played"))


def count_order(count_col: str, key: str) -> list[Column]:
    return [F.col(count_col).desc(), F.col(key).asc_nulls_last()]


def normalise_medal_name(name: Column) -> Column:
    """Medal name with white space removed and case folded."""
    return F.lower(F.regexp_replace(name, r"\s", ""))


def counted_medals(medals: DataFrame, medal: str) -> DataFrame:
    wanted = normalise_medal_name(F.lit(medal))
    return broadcast_if_small(medals.where(normalise_medal_name(F.col("name")) == wanted).select("medal_id"))


def map_medal_counts(awards: DataFrame, matches: DataFrame, medals: DataFrame,
                     medal: str = SPREE_MEDAL) -> DataFrame:
    """Total count of one medal per map of the matches it was earned in."""
    counted = awards.join(counted_medals(medals, medal), "medal_id", "left_semi")
    per_map = counted.join(matches.select("match_id", "mapid"), "match_id", "inner")
    return per_map.groupBy("mapid").agg(F.sum("count").cast("bigint").alias("num_spree_medals"))


def map_medal_counts_literal(details: DataFrame, matches: DataFrame, awards: DataFrame, medals: DataFrame,
                             medal: str = SPREE_MEDAL) -> DataFrame:
    """Medal counts per map as if every award were repeated once per player row of its match."""
    player_rows = (players_of_known_matches(details, matches)
                   .groupBy("match_id").agg(F.count("*").alias("_players")))
    counted = awards.join(counted_medals(medals, medal), "medal_id", "left_semi")
    weighted = (counted.join(player_rows, "match_id", "inner")
                .join(matches.select("match_id", "mapid"), "match_id", "inner"))
    return weighted.groupBy("mapid").agg(
        F.sum(F.col("count") * F.col("_players")).cast("bigint").alias("num_spree_medals"))


def orphan_checks(details: DataFrame, matches: DataFrame, awards: DataFrame, medals: DataFrame,
                  maps: DataFrame) -> DataFrame:
    """Rows whose references do not resolve, per kind, before any join hides them."""
    def anti(df, other, keys):
        return df.join(other.select(*keys).distinct(), keys, "left_anti")

    parts = [
        count_checks(anti(details, matches, ["match_id"]), {"detail_without_match": F.count("*")}),
        count_checks(anti(awards, details, ["match_id", "player_gamertag"]), {"award_without_player": F.count("*")}),
        count_checks(anti(awards, medals, ["medal_id"]), {"award_unknown_medal": F.count("*")}),
        count_checks(anti(matches.where(F.col("mapid").isNotNull()), maps, ["mapid"]),
                     {"match_unknown_map": F.count("*")}),
        count_checks(matches, {"match_null_map": F.count_if(F.col("mapid").isNull())}),
        count_checks(awards.groupBy(*awards.columns).agg(F.count("*").alias("_copies")),
                     {"repeated_award": F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0))}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_one_file(spark: SparkSession, df: DataFrame, order: list[Column], path: str,
                   overwrite: bool = False) -> DataFrame:
    """Write ``df`` sorted as a single Parquet file and return it sorted.

    With ``overwrite`` the folder is replaced (a report job's fixed outputs);
    otherwise the file becomes a new version of the table at ``path``.
    """
    one_file = df.orderBy(*order).coalesce(1)
    if overwrite:
        one_file.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path).orderBy(*order)
    return write_version(spark, path, one_file).orderBy(*order)


def sort_layout_sizes(spark: SparkSession, rows: DataFrame, folder: str, keys=LAYOUT_KEYS,
                      partitions: int = BUCKETS, tiebreak=("match_id", "player_gamertag")) -> DataFrame:
    """Write ``rows`` once per candidate key into ``partitions`` files ordered by
    it, each sorted by it, and report the bytes of each copy's data files.

    Partitions are key ranges with a tie-break, so a key value holding a large
    share of rows is spread over several partitions instead of one task.
    """
    missing = [k for k in keys if k not in rows.columns]
    if missing:
        raise ValueError(f"candidate sort keys {missing} are not columns of the input")
    sizes = None
    for key in keys:
        path = f"{folder}/sorted_by_{key}"
        order = [key, *[c for c in tiebreak if c != key and c in rows.columns]]
        (rows.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
         .write.mode("overwrite").parquet(path))
        one = data_file_bytes(spark, path).select(F.lit(key).alias("sort_key"), "bytes")
        sizes = one if sizes is None else sizes.unionByName(one)
    return sizes


# ---------------------------------------------------------------------------
# Warehouse tables
# ---------------------------------------------------------------------------

def _location(spark: SparkSession, database: str) -> str:
    return f"{work_dir(spark)}/dimweave/warehouse/{database}.db"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location or _location(spark, database)}'")


def ingest_match_tables(spark: SparkSession, paths: dict[str, str], database: str,
                        buckets: int = BUCKETS, csv: bool = False) -> DataFrame:
    """Write the three facts bucketed and sorted by match_id, and the two lookups
    as plain tables; report ``(table_name, rows, buckets)``.

    ``paths`` maps each input name to a Parquet or CSV path (maps may be
    missing); inputs are read with their declared schemas.  Rerunning
    overwrites the tables.
    """
    ensure_database(spark, database)
    reports = []
    for name, table in {**FACTS, **LOOKUPS}.items():
        if paths.get(name) is None and name == "maps":
            continue  # maps are optional: map names then stay NULL
        df = read_declared(spark, paths[name], name, csv)
        full = f"`{database}`.`{table}`"
        if name in FACTS:
            (df.repartition(buckets, "match_id").write.mode("overwrite")
             .bucketBy(buckets, "match_id").sortBy("match_id").saveAsTable(full))
            n_buckets = buckets
        else:
            df.write.mode("overwrite").saveAsTable(full)
            n_buckets = 0
        reports.append(spark.table(full).agg(F.count("*").alias("rows"))
                       .select(F.lit(table).alias("table_name"), "rows", F.lit(n_buckets).alias("buckets")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def read_declared(spark: SparkSession, path: str, name: str, csv: bool = False) -> DataFrame:
    """Read an input with its declared schema, from Parquet or from CSV with a header.

    A path that ends in ``.csv`` is CSV; ``csv`` says so of any other.
    """
    if csv or path.rstrip("/").endswith(".csv"):
        return spark.read.schema(INPUTS[name]).option("header", True).csv(path)
    return spark.read.schema(INPUTS[name]).parquet(path)


def _is_written(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def register_bucketed_tables(spark: SparkSession, database: str, buckets: int = BUCKETS) -> None:
    """Declare the warehouse tables in this session's catalog if it lacks them.

    Fails if a table was never written; only the maps may be missing.

    The files written by the ingest carry their bucket numbers, so a new
    session (another process) can use them as bucketed tables again.
    """
    location = _location(spark, database)
    missing = [name for name, table in {**FACTS, **LOOKUPS}.items() if name != "maps"
               and not spark.catalog.tableExists(f"{database}.{table}") and not _is_written(spark, f"{location}/{table}")]
    if missing:
        raise FileNotFoundError(f"database {database} lacks {', '.join(missing)}: ingest the match tables first, "
                                "with the same spark.checkpoint.dir")
    ensure_database(spark, database)
    for name, table in {**FACTS, **LOOKUPS}.items():
        if spark.catalog.tableExists(f"{database}.{table}"):
            continue
        clustered = f"CLUSTERED BY (match_id) SORTED BY (match_id) INTO {buckets} BUCKETS" if name in FACTS else ""
        spark.sql(f"CREATE TABLE `{database}`.`{table}` ({INPUTS[name]}) USING parquet {clustered} "
                  f"LOCATION '{location}/{table}'")


def warehouse_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    register_bucketed_tables(spark, database)
    return {name: spark.table(f"`{database}`.`{table}`") for name, table in {**FACTS, **LOOKUPS}.items()}


def run_match_reports(spark: SparkSession, database: str, output: str, medal: str = SPREE_MEDAL) -> DataFrame:
    """Join the bucketed tables, write the four rankings and the layout
    experiment under ``output`` (overwriting), and report rows per output."""
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    t = warehouse_tables(spark, database)
    details, matches, awards = t["match_details"], t["matches"], t["medal_matches_players"]
    outputs = {
        "avg_kills_per_player": write_one_file(
            spark, kills_per_player(players_of_known_matches(details, matches)), kills_order(),
            f"{output}/avg_kills_per_player", overwrite=True),
    }
    # A ranking whose grouping column the matches table lacks is skipped.
    for name, column in (("playlist_counts", "playlist_id"), ("map_counts", "mapid")):
        if column in matches.columns:
            outputs[name] = write_one_file(spark, times_played(matches, column),
                                           count_order("times_played", column), f"{output}/{name}",
                                           overwrite=True)
    if "mapid" in matches.columns:
        outputs["map_killing_spree_counts"] = write_one_file(
            spark, map_medal_counts(awards, matches, t["medals"], medal),
            count_order("num_spree_medals", "mapid"), f"{output}/map_killing_spree_counts", overwrite=True)
    star = match_star_join(details, matches, awards, t["medals"], t["maps"])
    star.write.mode("overwrite").parquet(f"{output}/_star_join")
    sizes = sort_layout_sizes(spark, spark.read.parquet(f"{output}/_star_join"), f"{output}/sort_experiments")
    sizes.write.mode("overwrite").parquet(f"{output}/sort_experiments/sizes")
    outputs["sort_experiments"] = spark.read.parquet(f"{output}/sort_experiments/sizes")
    report = None
    for name, df in outputs.items():
        one = df.agg(F.count("*").alias("output_rows")).select(F.lit(name).alias("report"), "output_rows")
        report = one if report is None else report.unionByName(one)
    return report


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------

def _inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return {n: read_input(spark, data_dir, n) for n in (*FACTS, *LOOKUPS)}


def default_database(spark: SparkSession, data_dir: str) -> str:
    return "matches_" + os.path.basename(default_target(spark, "matches", data_dir))


def match_tables_ingest_job(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Load the five match tables of ``data_dir`` into the warehouse database."""
    use_utc(spark)
    paths = {n: table_path(data_dir, n) for n in (*FACTS, *LOOKUPS)}
    return ingest_match_tables(spark, paths, database or default_database(spark, data_dir))


def match_reports_job(spark: SparkSession, data_dir: str, database: str | None = None,
                      output: str | None = None) -> DataFrame:
    """Ingest, then run the whole report job over the bucketed tables."""
    db = database or default_database(spark, data_dir)
    match_tables_ingest_job(spark, data_dir, db).collect()
    return run_match_reports(spark, db, output or default_target(spark, "match_reports", data_dir))


def match_star_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-grain star join of the match tables."""
    t = _inputs(spark, data_dir)
    return match_star_join(t["match_details"], t["matches"], t["medal_matches_players"], t["medals"], t["maps"])


def kills_per_player_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Players ranked by mean kills per game, written as one Parquet file."""
    t = _inputs(spark, data_dir)
    ranking = kills_per_player(players_of_known_matches(t["match_details"], t["matches"]))
    return write_one_file(spark, ranking, kills_order(), target or default_target(spark, "kills_per_player", data_dir))


def kills_per_player_literal_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Kills per player at match grain, written as one Parquet file."""
    t = _inputs(spark, data_dir)
    ranking = kills_per_player_literal(t["match_details"], t["matches"], t["medal_matches_players"])
    return write_one_file(spark, ranking, kills_order(),
                          target or default_target(spark, "kills_per_player_literal", data_dir))


def playlist_counts_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Matches per playlist, most played first, written as one Parquet file."""
    t = _inputs(spark, data_dir)
    return write_one_file(spark, times_played(t["matches"], "playlist_id"), count_order("times_played", "playlist_id"),
                          target or default_target(spark, "playlist_counts", data_dir))


def map_counts_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Matches per map, most played first, written as one Parquet file."""
    t = _inputs(spark, data_dir)
    return write_one_file(spark, times_played(t["matches"], "mapid"), count_order("times_played", "mapid"),
                          target or default_target(spark, "map_counts", data_dir))


def map_medal_counts_job(spark: SparkSession, data_dir: str, medal: str = SPREE_MEDAL,
                         target: str | None = None) -> DataFrame:
    """Killing Spree medals per map, most first, written as one Parquet file."""
    t = _inputs(spark, data_dir)
    counts = map_medal_counts(t["medal_matches_players"], t["matches"], t["medals"], medal)
    return write_one_file(spark, counts, count_order("num_spree_medals", "mapid"),
                          target or default_target(spark, "map_medal_counts", data_dir, medal))


def map_medal_counts_literal_job(spark: SparkSession, data_dir: str, medal: str = SPREE_MEDAL,
                                 target: str | None = None) -> DataFrame:
    """Killing Spree medals per map at match grain, as one Parquet file."""
    t = _inputs(spark, data_dir)
    counts = map_medal_counts_literal(t["match_details"], t["matches"], t["medal_matches_players"],
                                      t["medals"], medal)
    return write_one_file(spark, counts, count_order("num_spree_medals", "mapid"),
                          target or default_target(spark, "map_medal_counts_literal", data_dir, medal))


def sort_layout_sizes_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Bytes of the star-join rows stored sorted by each candidate key."""
    # Each run writes its input and copies under a folder of its own.
    root = f"{target or default_target(spark, 'sort_layout_sizes', data_dir)}/{uuid.uuid4().hex[:12]}"
    match_star_join_job(spark, data_dir).write.parquet(f"{root}/_input")
    return sort_layout_sizes(spark, spark.read.parquet(f"{root}/_input"), root)


def match_orphans_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unresolved references among the match tables."""
    t = _inputs(spark, data_dir)
    return orphan_checks(t["match_details"], t["matches"], t["medal_matches_players"], t["medals"], t["maps"])
