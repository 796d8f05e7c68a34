"""How many co-star steps link every actor to a chosen one."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.plans.actors import _films
from dimweave.session import default_target


def most_credited(films: DataFrame) -> str | None:
    """The actor with most distinct films (ties: the smallest id)."""
    counts = films.where("actorid IS NOT NULL").groupBy("actorid").agg(F.count_distinct("filmid").alias("n"))
    first = counts.orderBy(F.col("n").desc(), "actorid").first()
    return first and first["actorid"]


def costar_distances(films: DataFrame, start: str | None, root: str) -> DataFrame:
    """``actor_id`` and ``distance``: the fewest steps from ``start``, each to a co-star; NULL if none lead there.

    Every round goes from the actors found last to their films and on to those films'
    casts, so casts are never paired with themselves.  Rounds are written under ``root``; each reads only what
    the rounds before found.
    """
    spark = films.sparkSession
    credits = films.where("actorid IS NOT NULL").select(F.col("actorid").alias("actor_id"), "filmid").distinct()
    credits.write.parquet(f"{root}/credits")
    credits = spark.read.schema(credits.schema).parquet(f"{root}/credits")
    found, steps = f"{root}/found", 0
    layout = "actor_id string, distance int"
    credits.where(F.col("actor_id") == F.lit(start)).select("actor_id", F.lit(0).alias("distance")).distinct().write.parquet(f"{found}/0")
    while not (last := spark.read.schema(layout).parquet(f"{found}/{steps}")).isEmpty():
        known = spark.read.schema(layout).parquet(*[f"{found}/{i}" for i in range(steps + 1)])
        steps += 1
        reached = credits.join(last, "actor_id", "left_semi").select("filmid").distinct()
        (credits.join(reached, "filmid", "left_semi").select("actor_id").distinct().join(known, "actor_id", "left_anti")
         .select("actor_id", F.lit(steps).alias("distance")).write.parquet(f"{found}/{steps}"))
    known = spark.read.schema(layout).parquet(*[f"{found}/{i}" for i in range(steps + 1)])
    return credits.select("actor_id").distinct().join(known, "actor_id", "left")


def actor_costar_distance_job(spark: SparkSession, data_dir: str, start: str | None = None, target: str | None = None) -> DataFrame:
    """Distance of every actor from ``start``, by default the most credited one."""
    films = _films(spark, data_dir)
    root = f"{target or default_target(spark, 'actor_costar_distance', data_dir, start)}/{uuid.uuid4().hex[:12]}"
    return costar_distances(films, most_credited(films) if start is None else start, root)
