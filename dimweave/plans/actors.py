"""The actors dimension: one row per actor with their nested film history.

``actors_snapshot`` builds the dimension as of a year in one shuffle on the
actor id: the credits are collected once per actor, sorted newest first, and
the quality class is computed from the elements of the latest year, so the
input is scanned once and never joined back to itself.

Stored state keeps each actor's first name while films, class and activity
follow later years: ``actors_yearly_upsert`` merges a snapshot into a
``VersionedTable``, the resumable backfill adds one piece per film year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dimweave.functions.metrics import quality_class, rating_tenths
from dimweave.operators.tables import count_checks, reject_duplicate_keys, upsert
from dimweave.session import default_target, use_utc
from dimweave.sources.pieces import PieceStore, PieceTable, latest_rows
from dimweave.sources.schemas import ACTOR_YEARS, ACTORS
from dimweave.sources.storage import VersionedTable, write_version
from dimweave.sources.tables import read_input

DEFAULT_YEAR = 2021
FILMS_TYPE = "array<struct<film:string,votes:int,rating:decimal(3,1),filmid:string>>"


def _credit_sort_key() -> Column:
    """Struct whose natural order is the order of the films array.

    Year descending, then filmid, film, votes, rating ascending with NULLs
    last, then the actor text, so that ties pick the smallest spelling.
    """
    return F.struct(
        (-F.col("year")).alias("neg_year"),
        F.col("filmid").isNull().alias("filmid_null"), F.col("filmid"),
        F.col("film").isNull().alias("film_null"), F.col("film"),
        F.col("votes").isNull().alias("votes_null"), F.col("votes"),
        F.col("rating").isNull().alias("rating_null"), F.col("rating"),
        F.col("actor").isNull().alias("actor_null"), F.col("actor"),
        F.col("year"),
    )


def credited(films: DataFrame, through_year: int | None = None) -> DataFrame:
    """Credits with an actor id, optionally up to a year (pushed to the scan)."""
    rows = films.where(F.col("actorid").isNotNull())
    if through_year is not None:
        rows = rows.where(F.col("year") <= F.lit(through_year))
    return rows


def _film_elements(credits: Column) -> Column:
    return F.transform(credits, lambda c: F.struct(c["film"].alias("film"), c["votes"].alias("votes"),
                                                   c["rating"].alias("rating"), c["filmid"].alias("filmid")))


def _quality_of(credits: Column) -> Column:
    rated = F.filter(credits, lambda c: c["rating"].isNotNull())
    total = F.aggregate(rated, F.lit(0).cast("bigint"), lambda acc, c: acc + rating_tenths(c["rating"]))
    return quality_class(total, F.size(rated))


def actors_snapshot(films: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Actors dimension as of ``year``.

    One row per non-null actor id with a credit up to ``year``: ``films``
    newest first; ``quality_class`` from the exact mean rating of the latest
    year's credits; ``is_active`` when that latest year is ``year`` itself;
    ``actor_name`` from the credit that gives the first element.  Every credit
    counts, repeated ones included.
    """
    per_actor = (credited(films, year)
                 .groupBy(F.col("actorid").alias("actor_id"))
                 .agg(F.array_sort(F.collect_list(_credit_sort_key())).alias("credits"),
                      F.max("year").alias("last_year")))
    latest = F.filter(F.col("credits"), lambda c: c["year"] == F.col("last_year"))
    return per_actor.select(
        F.col("credits")[0]["actor"].alias("actor_name"),
        F.col("actor_id"),
        _film_elements(F.col("credits")).cast(FILMS_TYPE).alias("films"),
        _quality_of(latest).alias("quality_class"),
        (F.col("last_year") == F.lit(year)).alias("is_active"),
    )


def yearly_actor_states(films: DataFrame, last_year: int) -> DataFrame:
    """Per actor and year, from the debut year through ``last_year``, the
    ``actor_name``, ``quality_class`` and ``is_active`` that ``actors_snapshot``
    for that year gives, computed for all years in one pass.

    Credits are first reduced to one row per (actor, year); a window over each
    actor's few year rows then fills the years without credits.
    """
    per_year = (credited(films)
                .groupBy(F.col("actorid").alias("actor_id"), "year")
                .agg(F.min(_credit_sort_key())["actor"].alias("actor_name"),
                     F.sum(rating_tenths(F.col("rating"))).alias("tenths"),
                     F.count("rating").alias("rated")))
    by_actor = Window.partitionBy("actor_id").orderBy("year")
    spans = per_year.withColumn("until", F.coalesce(F.lead("year").over(by_actor) - 1, F.lit(last_year)))
    return spans.select(
        "actor_id",
        F.explode(F.sequence(F.col("year"), F.col("until"))).alias("as_of"),
        "year", "actor_name", "tenths", "rated",
    ).select(
        "actor_id",
        F.col("as_of").alias("year"),
        "actor_name",
        quality_class(F.coalesce(F.col("tenths"), F.lit(0)), F.col("rated")).alias("quality_class"),
        (F.col("as_of") == F.col("year")).alias("is_active"),
    )


def last_film_year(films: DataFrame) -> int:
    """Largest year in the credits table (a single scalar)."""
    return films.agg(F.max("year")).first()[0]


def first_film_year(films: DataFrame) -> int:
    """Smallest year in the credits table (a single scalar)."""
    return films.agg(F.min("year")).first()[0]


def star_actor_films(actors: DataFrame, quality: str = "star") -> DataFrame:
    """One row per film element of each actor of the given class.

    A single explode per row, so an actor's film and rating stay paired; the
    rating is rendered as text with one decimal.
    """
    return (actors.where(F.col("quality_class") == F.lit(quality))
            .select("actor_name", F.explode("films").alias("f"))
            .select("actor_name", F.col("f.film").alias("film_title"),
                    F.col("f.rating").cast("string").alias("film_rating")))


def films_json(actors: DataFrame) -> DataFrame:
    """Each actor's films as a JSON array of objects, NULL fields kept."""
    return actors.select("actor_id", F.to_json("films", {"ignoreNullFields": "false"}).alias("films_json"))


def upsert_actors(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Merge a yearly snapshot into the stored actors, keeping stored names."""
    return upsert(state, delta, ["actor_id"], update=["films", "quality_class", "is_active"],
                  keep=["actor_name"])


def actor_films_checks(films: DataFrame) -> DataFrame:
    """Row counts of the raw credits that break each loading rule.

    Each count is its own aggregate; the one-row results are stacked.
    """
    base = count_checks(films, {
        "null_actorid": F.count_if(F.col("actorid").isNull()),
        "null_rating": F.count_if(F.col("rating").isNull()),
        "rating_out_of_range": F.count_if((F.col("rating") < 0) | (F.col("rating") > 10)),
    })
    repeated = count_checks(films.groupBy(*films.columns).count(),
                            {"repeated_row": F.coalesce(F.sum(F.col("count") - 1), F.lit(0))})
    names = count_checks(films.where(F.col("actorid").isNotNull())
                         .groupBy("actorid").agg(F.count_distinct("actor").alias("n")),
                         {"name_conflict": F.count_if(F.col("n") > 1)})
    versions = count_checks(films.select("filmid", "film", "year", "votes", "rating").distinct()
                            .groupBy("filmid").count(),
                            {"film_conflict": F.count_if(F.col("count") > 1)})
    return base.unionByName(repeated).unionByName(names).unionByName(versions)


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------

def _films(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_input(spark, data_dir, "actor_films")


def actors_snapshot_job(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                        target: str | None = None) -> DataFrame:
    """Build the actors table for ``year`` and write it to ``target``."""
    table = VersionedTable(spark, target or default_target(spark, "actors_snapshot", data_dir, year),
                           ACTORS)
    return table.commit(actors_snapshot(_films(spark, data_dir), year), str(year))


def actor_quality_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and activity of every actor for every year since their debut."""
    films = _films(spark, data_dir)
    return yearly_actor_states(films, last_film_year(films)).drop("actor_name")


def star_actor_films_job(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Films of the star actors of the snapshot for ``year``, ratings as text."""
    return star_actor_films(actors_snapshot(_films(spark, data_dir), year))


def actors_films_json_job(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Film histories of the snapshot for ``year`` exported as JSON."""
    return films_json(actors_snapshot(_films(spark, data_dir), year))


def actors_yearly_upsert_job(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                             target: str | None = None) -> DataFrame:
    """Store the snapshot for ``year - 1``, then upsert the snapshot for ``year``.

    The delta is written first, checked for repeated actor ids, and merged
    into the stored table, which is written as its next version.
    """
    films = _films(spark, data_dir)
    root = target or default_target(spark, "actors_yearly_upsert", data_dir, year)
    table = VersionedTable(spark, root, ACTORS)
    if table.last_step() not in (str(year - 1), str(year)):
        table.commit(actors_snapshot(films, year - 1), str(year - 1))
    state = table.read()
    delta = VersionedTable(spark, f"{root}/_delta", ACTORS).commit(
        actors_snapshot(films, year), str(year))
    reject_duplicate_keys(delta, ["actor_id"])
    return table.commit(upsert_actors(state, delta), str(year))


def load_year_incrementally(state: DataFrame, films: DataFrame, year: int) -> DataFrame:
    """The upsert of the snapshot for ``year`` into a state holding the snapshot
    for ``year - 1`` (with stored names), computed from that year's credits only.

    Films are ordered newest first, so the year's sorted credits go in front of
    the stored array; the latest year becomes ``year``, which fixes the class;
    actors without a credit that year keep everything but ``is_active``.
    """
    new = (films.where(F.col("actorid").isNotNull() & (F.col("year") == F.lit(year)))
           .groupBy(F.col("actorid").alias("actor_id"))
           .agg(F.array_sort(F.collect_list(_credit_sort_key())).alias("credits")))
    delta = new.select(
        F.col("credits")[0]["actor"].alias("actor_name"), "actor_id",
        _film_elements(F.col("credits")).cast(FILMS_TYPE).alias("new_films"),
        _quality_of(F.col("credits")).alias("new_quality"),
        F.lit(True).alias("_in_delta"),
    )
    s = state.select(F.col("actor_name").alias("stored_name"), "actor_id", "films", "quality_class",
                     F.lit(True).alias("_in_state"))
    j = s.join(delta, "actor_id", "full")
    in_delta = F.col("_in_delta").isNotNull()
    return j.select(
        F.when(F.col("_in_state").isNotNull(), F.col("stored_name")).otherwise(F.col("actor_name"))
        .alias("actor_name"),
        "actor_id",
        F.when(in_delta, F.concat(F.col("new_films"), F.coalesce(F.col("films"), F.array().cast(FILMS_TYPE))))
        .otherwise(F.col("films")).alias("films"),
        F.when(in_delta, F.col("new_quality")).otherwise(F.col("quality_class")).alias("quality_class"),
        in_delta.alias("is_active"),
    )


def actor_years() -> PieceTable:
    """Credits of each actor and year, of which the actors table through any year is made when read."""
    return PieceTable("actors", ACTOR_YEARS, ACTOR_YEARS, latest_rows(["actor_id", "year"]), compared=("year", "credits"))


def yearly_credits(films: DataFrame, years: Sequence[str]) -> DataFrame:
    """One row per actor credited in one of ``years``: name, films and class that the year gives."""
    wanted = films.where(F.col("actorid").isNotNull() & F.col("year").isin([int(y) for y in years]))
    rows = (wanted.groupBy(F.col("actorid").alias("actor_id"), "year")
            .agg(F.array_sort(F.collect_list(_credit_sort_key())).alias("c")))
    return rows.select("actor_id", "year", F.col("c")[0]["actor"].alias("actor_name"), _film_elements(F.col("c")).cast(FILMS_TYPE).alias("films"),
                       _quality_of(F.col("c")).alias("quality_class")
                       ).withColumn("credits", F.xxhash64("actor_id", "actor_name", "films"))


def actors_through(rows: DataFrame, year: int) -> DataFrame:
    """The actors table after the load of ``year``: films newest first, class of the latest credited
    year, and the name that the actor's first load stored."""
    per_actor = rows.where(F.col("year") <= year).groupBy("actor_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("year")).alias("back"), "films", "quality_class", "actor_name"))).alias("y"))
    return per_actor.select(F.element_at("y", -1)["actor_name"].alias("actor_name"), "actor_id",
                            F.flatten(F.transform("y", lambda y: y["films"])).alias("films"),
                            F.col("y")[0]["quality_class"].alias("quality_class"),
                            (F.col("y")[0]["back"] == -year).alias("is_active"))


def years_to_load(films: DataFrame, year: int) -> list[str]:
    """The first film year through ``year``; none without credits."""
    first = first_film_year(credited(films))
    return [] if first is None else [str(y) for y in range(first, year + 1)]


def refuse_earlier_year(store: PieceStore, table: PieceTable, year: int) -> None:
    """Raise if the stored table already went past ``year``."""
    done = max(map(int, store.loaded(table)), default=year)
    if done > year:
        raise ValueError(f"{store.root} already holds the table through {done}; choose another target for {year}")


def actors_cumulative_backfill_job(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                                   target: str | None = None) -> DataFrame:
    """Load the actors table through ``year``, each film year as a piece of its own.

    Years already loaded are skipped unless their credits have changed, so a stopped
    load goes on where it was and late credits are taken in.
    """
    films = _films(spark, data_dir)
    store = PieceStore(spark, target or default_target(spark, "actors_cumulative_backfill", data_dir, year))
    refuse_earlier_year(store, actor_years(), year)
    rows = store.load(actor_years(), lambda years: yearly_credits(films, years), F.col("year"), years_to_load(films, year))
    return actors_through(rows, year)


def actor_films_validate_job(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Count rule-breaking credits; write credits without an actor id aside."""
    films = _films(spark, data_dir)
    path = quarantine or default_target(spark, "actor_films_quarantine", data_dir)
    write_version(spark, path, films.where(F.col("actorid").isNull()))
    return actor_films_checks(films)
