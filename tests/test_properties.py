"""Property checks of the skew-safe operators against plain single-pass versions."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dimweave.operators.dedupe import first_per_key
from dimweave.operators.ordered import running_max_before
from dimweave.operators.sessions import sessionize

T0 = dt.datetime(2023, 3, 6)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _sessions_by_hand(rows, gap):
    """Sessions of (key, seconds, counted) rows, computed row by row."""
    out = []
    by_key = {}
    for key, sec, counted in rows:
        by_key.setdefault(key, []).append((sec, counted))
    for key, events in by_key.items():
        events.sort()
        start = last = events[0][0]
        n = 0
        for sec, counted in events:
            if sec - last > gap:
                out.append((key, start, last + gap, n))
                start, n = sec, 0
            last = sec
            n += counted
        out.append((key, start, last + gap, n))
    return sorted(out, key=repr)


@SLOW
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 4000), st.integers(0, 1)),
                     min_size=1, max_size=40),
       bucket=st.sampled_from([1, 7, 60, 900]))
def test_two_level_sessions_equal_one_pass(spark, rows, bucket):
    df = spark.createDataFrame([(k, T0 + dt.timedelta(seconds=s), "/" if c else None) for k, s, c in rows],
                               "ip string, ts timestamp, url string")
    got = sessionize(df, ["ip"], "ts", 300, "url", bucket).collect()
    got = sorted(((r["ip"], int((r["session_start"] - T0).total_seconds()),
                   int((r["session_end"] - T0).total_seconds()), r["num_events"]) for r in got), key=repr)
    assert got == _sessions_by_hand(rows, 300)


@SLOW
@given(values=st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=1, max_size=30),
       chunk=st.integers(1, 8))
def test_chunked_running_max_equals_window(spark, values, chunk):
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "_file string, _pos long, v int")
    got = running_max_before(df, "v", "m", chunk_rows=chunk)
    want = df.withColumn("m", F.max("v").over(
        Window.orderBy("_file", "_pos").rowsBetween(Window.unboundedPreceding, -1)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@SLOW
@given(rows=st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 2)), st.integers(0, 9)),
                     min_size=1, max_size=30))
def test_first_per_key_equals_row_number(spark, rows):
    df = spark.createDataFrame([(g, p, v, "f", i) for i, (g, p, v) in enumerate(rows)],
                               "game_id long, player_id long, pts int, _file string, _pos long")
    got = first_per_key(df, ["game_id", "player_id"], ["_file", "_pos"], drop=["_file", "_pos"])
    rank = F.row_number().over(Window.partitionBy("game_id", "player_id").orderBy("_file", "_pos"))
    want = df.withColumn("_r", rank).where("_r = 1").drop("_r", "_file", "_pos")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
