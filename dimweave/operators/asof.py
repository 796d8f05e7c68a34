"""As-of join: for each row, the version of a dimension that was valid on a given day."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_as_of(rows: DataFrame, versions: DataFrame, key: str, version_key: str, day: Column, columns: Mapping[str, str],
               start: str = "start_date", end: str = "end_date") -> DataFrame:
    """``rows`` with the columns of the version valid on ``day`` (NULL if none), each row exactly once.

    ``columns`` maps new column names to version columns.  A version is valid from
    ``start`` through ``end``, a NULL end meaning still open.  The few versions of a
    key travel as one array, so a key's rows are never paired with all its versions.
    """
    per_key = versions.where(F.col(version_key).isNotNull()).groupBy(F.col(version_key).alias("_key")).agg(
        F.collect_list(F.struct(F.col(start).alias("_from"), F.col(end).alias("_to"),
                                *[F.col(c).alias(name) for name, c in columns.items()])).alias("_versions"))
    joined = rows.withColumn("_day", day).join(per_key, F.col(key) == F.col("_key"), "left")
    valid = F.get(F.filter("_versions", lambda v: (v["_from"] <= F.col("_day")) & (v["_to"].isNull() | (v["_to"] >= F.col("_day")))), F.lit(0))
    return joined.withColumn("_valid", valid).select(*[rows[c] for c in rows.columns], *[F.col("_valid")[n].alias(n) for n in columns])
