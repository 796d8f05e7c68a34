"""Command line for the warehouse jobs that run as separate programs.

    python -m dimweave.cli ingest-matches --match-details P --matches P \\
        --medal-matches-players P --medals P --maps P --database DB
    python -m dimweave.cli match-reports --database DB --output FOLDER

The ingest writes the bucketed match tables into DB (created if missing); the
report job reads them back, possibly in another process, and writes the
rankings and the layout experiment under FOLDER, overwriting earlier output.
"""

from __future__ import annotations

import argparse
import sys

from dimweave.plans.matches import ingest_match_tables, run_match_reports
from dimweave.session import build_session, use_utc

INPUT_FLAGS = ("match_details", "matches", "medal_matches_players", "medals", "maps")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dimweave")
    sub = parser.add_subparsers(dest="command", required=True)
    ingest = sub.add_parser("ingest-matches", help="load the match tables into bucketed warehouse tables")
    for name in INPUT_FLAGS:
        ingest.add_argument(f"--{name.replace('_', '-')}", required=name != "maps", help=f"path of the {name} input")
    ingest.add_argument("--database", required=True)
    ingest.add_argument("--csv", action="store_true", help="the inputs are CSV folders with headers")
    reports = sub.add_parser("match-reports", help="write the match rankings and layout experiment")
    reports.add_argument("--database", required=True)
    reports.add_argument("--output", required=True)
    reports.add_argument("--medal", default="killingspree")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"dimweave-{args.command}")
    use_utc(spark)
    if args.command == "ingest-matches":
        paths = {name: getattr(args, name) for name in INPUT_FLAGS}
        result = ingest_match_tables(spark, paths, args.database, csv=args.csv)
    else:
        result = run_match_reports(spark, args.database, args.output, args.medal)
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
