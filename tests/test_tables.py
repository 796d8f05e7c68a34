"""Table maintenance operators: upsert, update, delete, keys and checks."""

from __future__ import annotations

from pyspark.sql import functions as F

from dimweave.operators import tables as T

STATE = "k string, a string, b int"


def test_upsert_inserts_updates_and_keeps(spark):
    state = spark.createDataFrame([("1", "x", 1), ("2", "y", 2)], STATE)
    delta = spark.createDataFrame([("2", "Y", None), ("3", "z", 3)], STATE)
    out = {r["k"]: (r["a"], r["b"]) for r in T.upsert(state, delta, ["k"], update=["b"], keep=["a"]).collect()}
    # The delta sets b to NULL for key 2: NULL is stored; a keeps the stored value.
    assert out == {"1": ("x", 1), "2": ("y", None), "3": ("z", 3)}


def test_update_where_and_delete_matching(spark):
    state = spark.createDataFrame([("1", "x", 1), ("2", "y", 2)], STATE)
    updated = T.update_where(state, F.col("k") == "2", {"b": F.lit(20)})
    assert sorted(r["b"] for r in updated.collect()) == [1, 20]
    doomed = spark.createDataFrame([("1",)], "k string")
    assert [r["k"] for r in T.delete_matching(state, doomed, ["k"]).collect()] == ["2"]


def test_surrogate_key_is_stable_and_null_safe(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (None, "a")], "x string, y string")
    keys = [r[0] for r in df.select(T.surrogate_key("x", "y")).collect()]
    assert keys[0] == keys[1] and keys[0] != keys[2]


def test_constraint_checks(spark):
    df = spark.createDataFrame([("1", "x"), ("1", None), ("2", "y")], "k string, v string")
    checks = {r["check_name"]: r["violations"] for r in
              T.constraint_checks(df, unique={"duplicate_k": ["k"]}, not_null={"null_v": ["v"]}).collect()}
    assert checks == {"duplicate_k": 1, "null_v": 1}
