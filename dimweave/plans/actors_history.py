"""Type-2 history of the actors dimension.

A version holds an actor's name, quality class and activity from
``start_date`` through ``end_date`` (both inclusive; NULL means open).  A new
yearly snapshot, effective on a date E, closes the current version of every
actor whose class or activity changed (NULL-safe comparison) on E - 1 day and
opens a version starting E.  Actors new to the history get a first version;
unchanged actors, name-only changes and actors missing from the snapshot keep
their rows untouched.

All steps are joins on ``actor_id`` between the *current* versions and the
snapshot; closed versions never move.  Version ids are hashes of
(actor_id, start_date), so they are unique, need no sequence and come out the
same when a step is rerun.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dimweave.functions.metrics import quality_class, rating_tenths
from dimweave.operators.tables import count_checks, surrogate_key, update_where
from dimweave.plans.actors import (DEFAULT_YEAR, _credit_sort_key, _films, actors_snapshot, credited,
                                   refuse_earlier_year, years_to_load)
from dimweave.session import default_target
from dimweave.sources.pieces import PieceStore, PieceTable
from dimweave.sources.schemas import ACTOR_CHANGES, ACTORS_HISTORY
from dimweave.sources.storage import VersionedTable

TRACKED = ("quality_class", "is_active")
HISTORY_COLUMNS = ["actor_history_id", "actor_id", "actor_name", "quality_class", "is_active",
                   "start_date", "end_date", "is_current"]


class EffectiveDateError(ValueError):
    """A snapshot is effective before the start of a current version."""


def effective_after(year: int) -> dt.date:
    """A yearly snapshot takes effect on 1 January of the next year."""
    return dt.date(year + 1, 1, 1)


def _version(actor_id: Column, name: Column, quality: Column, active: Column, start: Column,
             end: Column, current: Column) -> Column:
    return F.struct(surrogate_key(actor_id, start).alias("actor_history_id"), actor_id.alias("actor_id"),
                    name.alias("actor_name"), quality.alias("quality_class"), active.alias("is_active"),
                    start.alias("start_date"), end.cast("date").alias("end_date"), current.alias("is_current"))


def open_versions(snapshot: DataFrame, effective: dt.date) -> DataFrame:
    """First history version for every actor of a snapshot, open from ``effective``."""
    start = F.lit(effective)
    return snapshot.select(_version(F.col("actor_id"), F.col("actor_name"), F.col("quality_class"),
                                    F.col("is_active"), start, F.lit(None), F.lit(True)).alias("v")
                           ).select("v.*")


def _changed(old_prefix: str = "", new_prefix: str = "s_") -> Column:
    cond = F.lit(False)
    for c in TRACKED:
        cond = cond | ~F.col(f"{old_prefix}{c}").eqNullSafe(F.col(f"{new_prefix}{c}"))
    return cond


def _current(history: DataFrame) -> DataFrame:
    return history.where(F.col("is_current"))


def _not_current(history: DataFrame) -> DataFrame:
    return history.where(~F.coalesce(F.col("is_current"), F.lit(False)))


def _snapshot_side(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("actor_id", F.col("actor_name").alias("s_actor_name"),
                           *[F.col(c).alias(f"s_{c}") for c in TRACKED], F.lit(True).alias("_in_s"))


def history_changes(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Actors whose current version differs from the snapshot in class or activity."""
    j = _current(history).join(_snapshot_side(snapshot), "actor_id", "inner").where(_changed())
    return j.select("actor_id", F.col("quality_class").alias("old_quality_class"),
                    F.col("s_quality_class").alias("new_quality_class"),
                    F.col("is_active").alias("old_is_active"), F.col("s_is_active").alias("new_is_active"))


def close_changed(history: DataFrame, snapshot: DataFrame, effective: dt.date) -> DataFrame:
    """Close (end E - 1 day, not current) the current versions that changed."""
    cur = _current(history).join(_snapshot_side(snapshot), "actor_id", "left")
    hit = F.col("_in_s").isNotNull() & _changed()
    closed = update_where(cur, hit, {"end_date": F.lit(effective - dt.timedelta(days=1)),
                                     "is_current": F.lit(False)})
    return _not_current(history).select(*HISTORY_COLUMNS).unionByName(closed.select(*HISTORY_COLUMNS))


def reject_early_effective_date(history: DataFrame, effective: dt.date) -> None:
    """Raise if a current version starts after ``effective``."""
    late = _current(history).where(F.col("start_date") > F.lit(effective)).limit(1).collect()
    if late:
        raise EffectiveDateError(
            f"snapshot effective {effective} precedes the version of {late[0]['actor_id']} "
            f"starting {late[0]['start_date']}")


def apply_snapshot(history: DataFrame, snapshot: DataFrame, effective: dt.date) -> DataFrame:
    """Apply a snapshot effective on ``effective`` to the history.

    One full outer join of the current versions with the snapshot; each side
    row becomes one or two versions.  A change effective on the day its current
    version started replaces that version, so two changes on one day leave one
    version holding the later values.
    """
    cur = _current(history).withColumn("_in_h", F.lit(True))
    j = cur.join(_snapshot_side(snapshot), "actor_id", "full")
    in_h = F.col("_in_h").isNotNull()
    in_s = F.col("_in_s").isNotNull()
    changed = in_h & in_s & _changed()
    same_day = changed & (F.col("start_date") == F.lit(effective))
    start = F.lit(effective)
    kept = _version(F.col("actor_id"), F.col("actor_name"), F.col("quality_class"), F.col("is_active"),
                    F.col("start_date"), F.col("end_date"), F.col("is_current"))
    closed = _version(F.col("actor_id"), F.col("actor_name"), F.col("quality_class"), F.col("is_active"),
                      F.col("start_date"), F.lit(effective - dt.timedelta(days=1)), F.lit(False))
    opened = _version(F.col("actor_id"), F.col("s_actor_name"), F.col("s_quality_class"),
                      F.col("s_is_active"), start, F.lit(None), F.lit(True))
    versions = F.when(~in_s | (in_h & ~changed), F.array(kept)) \
        .when(same_day, F.array(opened)) \
        .when(changed, F.array(closed, opened)) \
        .otherwise(F.array(opened))
    touched = j.select(F.explode(versions).alias("v")).select("v.*")
    return _not_current(history).select(*HISTORY_COLUMNS).unionByName(touched)


def audit(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    """Each snapshot actor next to their current version (NULLs if none), by actor id."""
    cur = _current(history).select(
        "actor_id", F.col("quality_class").alias("scd_quality"), F.col("is_active").alias("scd_is_active"),
        "start_date", "end_date", "is_current")
    s = snapshot.select("actor_id", F.col("actor_name").alias("current_actor_name"),
                        F.col("quality_class").alias("current_quality"),
                        F.col("is_active").alias("current_is_active"))
    return (s.join(cur, "actor_id", "left")
            .select("actor_id", "current_actor_name", "current_quality", "current_is_active", "scd_quality",
                    "scd_is_active", "start_date", "end_date", "is_current")
            .orderBy("actor_id"))


def history_checks(history: DataFrame) -> DataFrame:
    """Violations of the history's key, not-null, single-current and no-overlap rules.

    Overlaps are counted without pairing versions: a sweep over each actor's
    version starts and ends, ordered by day, counts the versions still open
    when each version starts.
    """
    def repeated(cols, name):
        has_key = F.lit(True)
        for c in cols:
            has_key = has_key & F.col(c).isNotNull()
        keyed = history.where(has_key)
        return count_checks(keyed.groupBy(*cols).count(), {name: F.count_if(F.col("count") > 1)},
                            value_col="violations")

    required = ["actor_history_id", "actor_id", "actor_name", "quality_class", "is_active", "start_date"]
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    nulls = count_checks(history, {"null_required": F.count_if(any_null)}, value_col="violations")
    multi = count_checks(history.groupBy("actor_id").agg(F.count_if(F.col("is_current")).alias("n")),
                         {"multiple_current": F.count_if(F.col("n") > 1)}, value_col="violations")
    # A version that ends before it starts covers no day, so it overlaps nothing.
    spans = history.where(F.col("actor_id").isNotNull() & F.col("start_date").isNotNull()
                          & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))))
    opens = spans.select("actor_id", F.col("start_date").alias("day"), F.lit(1).alias("kind"),
                         F.lit(1).alias("delta"))
    closes = spans.where(F.col("end_date").isNotNull()).select(
        "actor_id", F.date_add("end_date", 1).alias("day"), F.lit(0).alias("kind"), F.lit(-1).alias("delta"))
    sweep = Window.partitionBy("actor_id").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, -1)
    events = opens.unionByName(closes).withColumn("open_before", F.coalesce(F.sum("delta").over(sweep), F.lit(0)))
    overlap = count_checks(events.where(F.col("kind") == 1),
                           {"overlap": F.coalesce(F.sum("open_before"), F.lit(0))}, value_col="violations")
    return (repeated(["actor_history_id"], "duplicate_id")
            .unionByName(repeated(["actor_id", "start_date"], "duplicate_version"))
            .unionByName(nulls).unionByName(multi).unionByName(overlap))


def class_transitions(history: DataFrame) -> DataFrame:
    """Per year a version opened, how many actors moved from one quality class
    to another (``from_class`` NULL for an actor's first version).

    Each actor's few versions are ordered by start in a window over that actor.
    """
    by_actor = Window.partitionBy("actor_id").orderBy("start_date")
    moves = history.select(F.year("start_date").alias("year"),
                           F.lag("quality_class").over(by_actor).alias("from_class"),
                           F.col("quality_class").alias("to_class"))
    return moves.groupBy("year", "from_class", "to_class").agg(F.count("*").alias("actors"))


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------

def _table(spark: SparkSession, job: str, data_dir: str, target: str | None, *params) -> VersionedTable:
    return VersionedTable(spark, target or default_target(spark, job, data_dir, *params), ACTORS_HISTORY)


def actors_history_initial_job(spark: SparkSession, data_dir: str, year: int = 2019,
                               target: str | None = None) -> DataFrame:
    """Open the first versions from the snapshot for ``year`` and write the history."""
    films = _films(spark, data_dir)
    table = _table(spark, "actors_history_initial", data_dir, target, year)
    return table.commit(open_versions(actors_snapshot(films, year), effective_after(year)), str(year))


def _history_before(spark: SparkSession, data_dir: str, year: int, job: str, target: str | None):
    """Stored history holding the initial versions of ``year - 1``, written if absent."""
    films = _films(spark, data_dir)
    table = _table(spark, job, data_dir, target, year)
    if table.last_step() is None:
        table.commit(open_versions(actors_snapshot(films, year - 1), effective_after(year - 1)), str(year - 1))
    return films, table


def actors_history_changes_job(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Actors whose class or activity in the snapshot for ``year`` differs from
    their current version opened by the snapshot for ``year - 1``."""
    films = _films(spark, data_dir)
    history = open_versions(actors_snapshot(films, year - 1), effective_after(year - 1))
    return history_changes(history, actors_snapshot(films, year))


def actors_history_close_job(spark: SparkSession, data_dir: str, year: int = 2020,
                             target: str | None = None) -> DataFrame:
    """Close changed versions of the stored history and write it back."""
    films, table = _history_before(spark, data_dir, year, "actors_history_close", target)
    closed = close_changed(table.read(), actors_snapshot(films, year), effective_after(year))
    return table.commit(closed, str(year))


def actors_history_apply_job(spark: SparkSession, data_dir: str, year: int = 2020,
                             target: str | None = None) -> DataFrame:
    """Apply the snapshot for ``year`` to the stored history and write it back."""
    films, table = _history_before(spark, data_dir, year, "actors_history_apply", target)
    history = table.read()
    effective = effective_after(year)
    reject_early_effective_date(history, effective)
    return table.commit(apply_snapshot(history, actors_snapshot(films, year), effective), str(year))


def actors_history_audit_job(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Snapshot for ``year`` next to the current versions after applying it."""
    history = actors_history_apply_job(spark, data_dir, year)
    return audit(actors_snapshot(_films(spark, data_dir), year), history)


def actor_changes() -> PieceTable:
    """Changes of class or activity per year, of which the version history is made when read."""
    return PieceTable("actors_history", ACTOR_CHANGES, ACTOR_CHANGES, lambda base, rows: base.unionByName(rows))


def changes_in(films: DataFrame, years: Sequence[str]) -> DataFrame:
    """Actors whose class or activity in the snapshot of one of ``years`` differs from the year before, or who are new.

    A state can only change in a year with credits or in the first year without,
    so those are the only years looked at.
    """
    per_year = (credited(films, max(map(int, years))).groupBy(F.col("actorid").alias("actor_id"), "year")
                .agg(F.min(_credit_sort_key())["actor"].alias("actor_name"),
                     quality_class(F.coalesce(F.sum(rating_tenths(F.col("rating"))), F.lit(0)), F.count("rating")).alias("quality_class")))
    by_actor = Window.partitionBy("actor_id").orderBy("year")
    ends = ~F.lead("year").over(by_actor).eqNullSafe(F.col("year") + 1)
    states = per_year.withColumn("ends", ends).select(
        "actor_id", "actor_name", "quality_class",
        F.explode(F.when(F.col("ends"), F.array(F.struct("year", F.lit(True).alias("is_active")),
                                                F.struct((F.col("year") + 1).alias("year"), F.lit(False).alias("is_active"))))
                  .otherwise(F.array(F.struct("year", F.lit(True).alias("is_active"))))).alias("s")).select("*", "s.*")
    before = F.lag(F.struct("quality_class", "is_active")).over(by_actor)
    changed = states.withColumn("changed", ~before.eqNullSafe(F.struct("quality_class", "is_active")))
    return changed.where(F.col("changed") & F.col("year").isin([int(y) for y in years])).select(
        "actor_id", "year", "actor_name", "quality_class", "is_active")


def history_through(changes: DataFrame, year: int) -> DataFrame:
    """Type-2 history after the snapshot of ``year``: each change opens a version on the next
    1 January, which ends the day before the actor's next one starts."""
    start = F.make_date(F.col("year") + 1, F.lit(1), F.lit(1))
    following = F.lead(start).over(Window.partitionBy("actor_id").orderBy("year"))
    dated = changes.where(F.col("year") <= year).select("*", start.alias("start"), following.alias("next"))
    return dated.select(_version(F.col("actor_id"), F.col("actor_name"), F.col("quality_class"), F.col("is_active"), F.col("start"),
                                 F.date_sub("next", 1), F.col("next").isNull()).alias("v")).select("v.*")


def actors_history_replay_job(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                              target: str | None = None) -> DataFrame:
    """Build the whole history through the snapshot of ``year``, one piece of changes per year.

    Years already applied are skipped unless late credits have changed them; a stopped replay resumes.
    """
    films = _films(spark, data_dir)
    store = PieceStore(spark, target or default_target(spark, "actors_history_replay", data_dir, year))
    refuse_earlier_year(store, actor_changes(), year)
    changes = store.load(actor_changes(), lambda years: changes_in(films, years), F.col("year"), years_to_load(films, year))
    return history_through(changes, year)


def actors_history_validate_job(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Constraint violations of the replayed history (all 0 when correct)."""
    return history_checks(actors_history_replay_job(spark, data_dir, year))


def actor_class_transitions_job(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Quality-class moves per year in the replayed type-2 history."""
    return class_transitions(actors_history_replay_job(spark, data_dir, year))
