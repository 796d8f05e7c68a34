"""Groups of similar records: candidate search in buckets, and connected components.

Buckets may be of any size.  All members of a bucket are compared with two of them
only, so the work grows with the number of members, not of pairs.  Where that leaves
several groups in a bucket, its members are looked up again in finer buckets: what two
of them have in common beyond the bucket brings them together there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimweave.llm.common import Scratch


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``edges`` (``a``, ``b``).

    Ids may be of any type that Spark can order.  Rounds alternate between linking
    larger and smaller neighbours to the least one until nothing changes; their
    number grows with the logarithm of the longest path.  Components' least ids
    are left out, being their own.
    """
    current = scratch.save(edges.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").where("a <> b").distinct())
    before = None
    while True:
        state = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return current.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        both = current.select("a", "b").union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = (both.where("b > a").join(least, "a")
                  .selectExpr("b AS a", "least(a, m) AS b").distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").selectExpr("inline(array(struct(a, m AS b), struct(b AS a, m AS b)))")
        after = scratch.save(smaller.where("a <> b").distinct())
        scratch.drop(current)
        current = after


def _with_centres(members: DataFrame, payload: list[str], may_match: Callable[[str, str], Column]) -> DataFrame:
    """Distinct promising pairs (``a`` < ``b``) of a bucket's records with its two centres.

    The record that shares most with others differs least from its neighbours.  The shortest has least
    beside what the bucket has in common, so records that are alike in nothing else are alike to it.
    """
    sizes = members.groupBy("key").count().where("count > 1")
    shared = members.join(sizes, "key")
    known = shared.groupBy("id").agg(F.sum("count").alias("known"))
    record = F.struct("id", *payload)
    centres = (shared.join(known, "id").groupBy("key")
               .agg(F.max_by(record, F.struct("known", F.xxhash64("id"))).alias("c"), F.min_by(record, F.struct("chars", "id")).alias("d"))
               .select("key", F.explode(F.array_distinct(F.array("c", "d"))).alias("c")).select("key", "c.*"))
    return (shared.alias("x").join(centres.alias("y"), "key").where(F.expr("x.id <> y.id") & may_match("x", "y"))
            .selectExpr("least(x.id, y.id) AS a", "greatest(x.id, y.id) AS b").distinct())


def linked_groups(members: DataFrame, payload: list[str], may_match: Callable[[str, str], Column],
                  confirm: Callable[[DataFrame], DataFrame], further: Callable[[DataFrame], DataFrame], scratch: Scratch) -> DataFrame:
    """Components of the confirmed links between records that share a bucket.

    ``members`` has ``key`` (bucket), ``id`` and the ``payload`` columns, ``chars`` (length) among them, with one
    row a bucket and id.  ``may_match(x, y)`` is the cheap test of two aliased
    rows; ``confirm`` gets distinct pairs (``a`` < ``b``) and returns those that match.
    ``further`` gets the ``id`` of records whose buckets don't tell them apart and returns their rows in finer buckets.
    """
    tried = scratch.save(_with_centres(members, payload, may_match))
    links = scratch.save(confirm(tried))
    groups = components(links, scratch)

    def placed(rows: DataFrame) -> DataFrame:
        return rows.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))

    # With up to three records in a bucket, every pair has been compared.
    mixed = placed(members).groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("least"), F.max("component").alias("most"))
    mixed = members.join(mixed.where("n > 3 AND least <> most").select("key"), "key", "left_semi").select("id").distinct()
    finer = scratch.save(placed(further(scratch.save(mixed))))
    others = _with_centres(finer, [*payload, "component"], lambda x, y: F.expr(f"{x}.component <> {y}.component") & may_match(x, y))
    others = scratch.save(others.join(tried, ["a", "b"], "left_anti"))
    return components(links.unionByName(confirm(others)), scratch)
