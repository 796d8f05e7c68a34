"""The match programs run from the command line, from Parquet or CSV inputs."""

from __future__ import annotations

import os

from dimweave import cli
from dimweave.plans import matches as M
from dimweave.sources.tables import table_path


def test_ingest_and_reports_from_the_command_line(spark, sf0001, scratch_dir):
    args = []
    for name in cli.INPUT_FLAGS:
        args += [f"--{name.replace('_', '-')}", table_path(sf0001, name)]
    assert cli.main(["ingest-matches", *args, "--database", "cli_db"]) == 0
    assert cli.main(["match-reports", "--database", "cli_db", "--output", scratch_dir]) == 0
    for report in ("avg_kills_per_player", "playlist_counts", "map_counts", "map_killing_spree_counts"):
        files = [f for f in os.listdir(f"{scratch_dir}/{report}") if f.endswith(".parquet")]
        assert len(files) == 1
    assert spark.table("cli_db.matches_bucketed").count() == spark.read.parquet(table_path(sf0001, "matches")).count()


def test_ingest_from_csv_without_maps(spark, sf0001, scratch_dir):
    paths = {}
    for name in ("match_details", "matches", "medal_matches_players", "medals"):
        path = f"{scratch_dir}/{name}.csv"
        spark.read.parquet(table_path(sf0001, name)).write.option("header", True).csv(path)
        paths[name] = path
    rows = {r["table_name"]: r["rows"] for r in M.ingest_match_tables(spark, paths, "csv_db").collect()}
    assert "maps_small" not in rows
    assert rows["match_details_bucketed"] == spark.read.parquet(table_path(sf0001, "match_details")).count()
