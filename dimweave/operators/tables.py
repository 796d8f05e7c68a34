"""Table maintenance on immutable files: each operator returns the next state.

``upsert`` replaces INSERT ... ON CONFLICT, ``update_where`` replaces UPDATE,
``delete_matching`` replaces DELETE, and ``constraint_checks`` replaces the
primary-key, UNIQUE and NOT NULL constraints of a row store.  Callers write
the returned frame as a new table version.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_IN_STATE = "_in_state"
_IN_DELTA = "_in_delta"


class DuplicateKeyError(ValueError):
    """A delta holds the same key more than once."""


def reject_duplicate_keys(df: DataFrame, keys: Sequence[str], what: str = "delta") -> None:
    """Raise ``DuplicateKeyError`` if any key occurs twice in ``df``.

    Reads only the key columns and stops at the first repeated key.
    """
    repeated = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        key = {k: repeated[0][k] for k in keys}
        raise DuplicateKeyError(f"{what} holds key {key} {repeated[0]['count']} times")


def upsert(state: DataFrame, delta: DataFrame, keys: Sequence[str],
           update: Iterable[str] | None = None, keep: Iterable[str] = ()) -> DataFrame:
    """Insert the delta's new keys and update stored keys.

    For a key in the delta, columns in ``update`` (default: all non-key columns
    but ``keep``) take the delta's value, NULL included; columns in ``keep``
    retain the stored value when the key was stored.  Keys only in the state
    keep their row unchanged.  The delta must hold each key once.

    One full outer join on the keys; presence markers, not ``coalesce``, decide
    which side wins, so an update can set a column to NULL.
    """
    columns = state.columns
    keep = set(keep)
    update = set(update) if update is not None else {c for c in columns if c not in keys and c not in keep}
    s = state.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in columns if c not in keys],
                     F.lit(True).alias(_IN_STATE))
    d = delta.select(*keys, *[F.col(c).alias(f"_d_{c}") for c in columns if c not in keys],
                     F.lit(True).alias(_IN_DELTA))
    joined = s.join(d, list(keys), "full")
    in_state = F.col(_IN_STATE).isNotNull()
    in_delta = F.col(_IN_DELTA).isNotNull()
    out = []
    for c in columns:
        if c in keys:
            out.append(F.col(c))
        elif c in keep:
            out.append(F.when(in_state, F.col(f"_s_{c}")).otherwise(F.col(f"_d_{c}")).alias(c))
        elif c in update:
            out.append(F.when(in_delta, F.col(f"_d_{c}")).otherwise(F.col(f"_s_{c}")).alias(c))
        else:
            out.append(F.when(in_state, F.col(f"_s_{c}")).otherwise(F.col(f"_d_{c}")).alias(c))
    return joined.select(*out)


def update_where(state: DataFrame, match: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set ``assignments`` on rows where ``match`` holds; other rows unchanged."""
    return state.withColumns({c: F.when(match, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_matching(state: DataFrame, doomed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``state`` whose keys do not occur in ``doomed`` (an anti join)."""
    return state.join(doomed.select(*keys), list(keys), "left_anti")


def add_column(state: DataFrame, name: str, expr: Column) -> DataFrame:
    """``state`` with a new column ``name`` filled on every row."""
    return state.withColumn(name, expr)


def surrogate_key(*cols: str | Column) -> Column:
    """Text id derived from the given columns: stable across reruns and retries.

    Unlike a sequence, it needs no coordination between tasks, and writing the
    same row again yields the same id.
    """
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit("\u0000"))
             for c in cols]
    return F.md5(F.concat_ws("\u001f", *parts))


def constraint_checks(df: DataFrame, unique: Mapping[str, Sequence[str]] = None,
                      not_null: Mapping[str, Sequence[str]] = None) -> DataFrame:
    """Count constraint violations as rows ``(check_name, violations)``.

    ``unique`` maps a check name to key columns: the number of key values held
    by more than one row.  ``not_null`` maps a check name to columns: the number
    of rows with a NULL in any of them.
    """
    parts = []
    for name, cols in (unique or {}).items():
        dup = (df.groupBy(*cols).count().where(F.col("count") > 1)
               .agg(F.count("*").alias("violations")))
        parts.append(dup.select(F.lit(name).alias("check_name"), F.col("violations").cast("bigint")))
    if not_null:
        conds = {name: F.count_if(_any_null(cols)) for name, cols in not_null.items()}
        agg = df.agg(*[c.cast("bigint").alias(n) for n, c in conds.items()])
        parts.append(_unpivot(agg, list(conds), "check_name", "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _unpivot(one_row: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    return one_row.unpivot([], names, name_col, value_col)


def count_checks(df: DataFrame, checks: Mapping[str, Column], name_col: str = "check_name",
                 value_col: str = "rows") -> DataFrame:
    """One global aggregate, unpivoted to one row per named count."""
    agg = df.agg(*[c.cast("bigint").alias(n) for n, c in checks.items()])
    return agg.unpivot([], list(checks), name_col, value_col)
