"""Jobs on top of the actor tables: the whole actor load, and credits with the class their actor had then.

The load prepares a piece per film year for both tables, checks the new history and
publishes everything in one step, so readers always see both tables for the same year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.operators.asof import join_as_of
from dimweave.plans.actors import (DEFAULT_YEAR, _films, actor_years, actors_through, refuse_earlier_year, yearly_credits,
                                   years_to_load)
from dimweave.plans.actors_history import (actor_changes, actors_history_replay_job, changes_in, history_checks,
                                           history_through)
from dimweave.session import default_target
from dimweave.sources.pieces import PieceStore, PieceTable
from dimweave.sources.schemas import ACTOR_FILMS

QUARANTINE = PieceTable("quarantined_credits", ACTOR_FILMS, ACTOR_FILMS, lambda _, rows: rows)


class HistoryCheckError(ValueError):
    """The new actor history breaks its rules; nothing was published."""


def load_actors(films: DataFrame, root: str, year: int = DEFAULT_YEAR) -> PieceStore:
    """Bring the actors table and its history under ``root`` up to ``year`` and publish them together.

    Credits that arrived late for loaded years are taken in; credits without an actor
    id, of any year, go to ``quarantined_credits``.  A failed check leaves the published tables alone.
    """
    published, prepared = PieceStore(films.sparkSession, root), PieceStore(films.sparkSession, f"{root}/_prepared")
    tables = [actor_years(), actor_changes(), QUARANTINE]
    for table in tables[:2]:
        refuse_earlier_year(published, table, year)
    years = years_to_load(films, year)
    prepared.bring_up(tables[0], lambda y: yearly_credits(films, y), F.col("year"), years)
    prepared.bring_up(tables[1], lambda y: changes_in(films, y), F.col("year"), years)
    prepared.bring_up(QUARANTINE, lambda _: films.where("actorid IS NULL"), F.lit("all"), ["all"])
    new = prepared.ahead_of(published, tables)
    if new:
        broken = history_checks(history_through(published.read(tables[1], new), year)).where("violations > 0").collect()
        if broken:
            raise HistoryCheckError(", ".join(f"{r['check_name']}: {r['violations']}" for r in broken))
        published.publish(new)
    return published


def actors_warehouse_job(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, target: str | None = None) -> DataFrame:
    """Load all actor tables through ``year``; one row per table with its size."""
    store = load_actors(_films(spark, data_dir), target or default_target(spark, "actors_warehouse", data_dir), year)
    tables = {"actors": actors_through(store.read(actor_years()), year),
              "actors_history": history_through(store.read(actor_changes()), year), QUARANTINE.name: store.read(QUARANTINE)}
    counts = [t.agg(F.lit(name).alias("table_name"), F.count("*").alias("output_rows")) for name, t in tables.items()]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def credits_as_of(films: DataFrame, history: DataFrame) -> DataFrame:
    """Every film credit with the class and activity its actor had on 1 January of the film's year."""
    opening = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    dated = join_as_of(films, history, "actorid", "actor_id", opening, {
        "prior_quality_class": "quality_class", "prior_is_active": "is_active", "version_start": "start_date"})
    return dated.select(F.col("actorid").alias("actor_id"), "filmid", "film", "year", "rating", "prior_quality_class",
                        "prior_is_active", "version_start")


def actor_credits_as_of_job(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """All credits next to the history version that was valid when their year began."""
    return credits_as_of(_films(spark, data_dir), actors_history_replay_job(spark, data_dir, year))
