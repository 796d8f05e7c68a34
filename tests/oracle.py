"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import os

import duckdb
from pyspark.sql import DataFrame, Row


def canon(value):
    """Hashable, order-independent-friendly form of a result value."""
    if isinstance(value, Row):
        return tuple(canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(canon(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value).normalize()
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _key(row) -> str:
    return json.dumps(row, default=repr, sort_keys=True)


def assert_same_rows(df: DataFrame, data_dir: str, sql: str, ordered: bool = False,
                     json_cols: tuple[str, ...] = ()) -> None:
    """Assert that ``df`` and ``sql`` give the same columns and rows."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = spark_rows(df)
    idx = [cols.index(c) for c in json_cols]

    def norm(rows):
        out = []
        for r in rows:
            r = list(r)
            for i in idx:
                r[i] = json.loads(r[i]) if r[i] is not None else None
            out.append(canon(tuple(r)))
        return out

    g, e = norm(got), norm(expected)
    if not ordered:
        g, e = sorted(g, key=_key), sorted(e, key=_key)
    assert len(g) == len(e), f"{len(g)} rows != {len(e)} expected"
    for a, b in zip(g, e):
        assert a == b, f"row mismatch:\n spark  {a}\n duckdb {b}"
