"""Nearest vectors by inner product, searched in one pruned graph a shard."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimweave.llm import vector_graph
from dimweave.llm.common import Scratch, read_table

# Distinct vectors in a shard: one task builds a shard's graph and holds it in memory.
SHARD_ROWS = 8192
QUERY_BLOCK = 512
DEGREE = 32
BUILD_WIDTH = 48
SEARCH_WIDTH = 128


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest vectors found, by inner product, ties to the smaller id.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact inner
    product in double precision.  A query's own id is no candidate for it.

    Distinct vectors are dealt to shards, each with a graph of its own, and every
    query searches every shard.  Copies of a vector are one point of the graph
    and come back with their k + 1 smallest ids, which is all that can rank.
    Vectors that are null, zero or hold a null or non-finite component take no
    part, nor do rows without id; vectors of another length than the query's
    aren't compared with it.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession, "nearest-vectors")

    def valid(table: DataFrame) -> DataFrame:
        table = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("v"))
        return table.where("""id IS NOT NULL AND forall(v, x -> x IS NOT NULL AND abs(x) < float('infinity'))
                              AND exists(v, x -> x <> 0)""").distinct()

    first = Window.partitionBy("v").orderBy("id")
    points = (valid(vectors).withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
              .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    points = scratch.save(points.select(F.col("ids")[0].alias("point"), "ids", "v", F.size("v").alias("size")))
    counts = points.groupBy("size").count().withColumn(
        "shards", F.ceil(F.col("count") / SHARD_ROWS).cast("long")).select("size", "shards")
    dealt = points.join(counts, "size").withColumn("shard", F.expr("pmod(xxhash64(point), shards)"))

    def index(shard: pa.Table) -> pa.Table:
        data = _matrix(shard.column("v").combine_chunks())
        graph, start = vector_graph.build(vector_graph.lifted(data), DEGREE, BUILD_WIDTH)
        return pa.table({"size": shard.column("size")[:1], "shard": shard.column("shard")[:1], "start": [start],
                         "points": [shard.column("point").to_numpy().tobytes()],
                         "data": [data.tobytes()], "graph": [graph.astype(np.int32).tobytes()]})

    indexes = scratch.save(dealt.groupBy("size", "shard").applyInArrow(
        index, "size int, shard long, start long, points binary, data binary, graph binary"))

    asked = scratch.save(valid(queries).withColumn("size", F.size("v")))
    # Queries with the same vector are searched once, under the smallest of their ids.
    single = asked.groupBy("v", "size").agg(F.min("id").alias("query"))
    blocks = math.ceil(asked.count() / QUERY_BLOCK) or 1
    block = (single.groupBy("size", F.expr(f"pmod(xxhash64(query), {blocks})").alias("block"))
             .agg(F.collect_list(F.struct("query", "v")).alias("queries"))
             .join(counts, "size").withColumn("shard", F.explode(F.expr("sequence(0L, shards - 1)"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size, start, ids, data, graph = (batch.column(c)[row].as_py()
                                                 for c in ("size", "start", "points", "data", "graph"))
                queries = batch.column("queries")[row].values
                ids, data = np.frombuffer(ids, np.int64), np.frombuffer(data, np.float32).reshape(-1, size)
                wanted = _matrix(queries.field("v"))
                found, _ = vector_graph.beam_search(
                    vector_graph.lifted(data), np.frombuffer(graph, np.int32).reshape(len(data), -1), start,
                    np.column_stack([wanted, np.zeros(len(wanted), np.float32)]), SEARCH_WIDTH)
                found = found[:, :k + 1]
                scores = np.einsum("bkd,bd->bk", data[found].astype(float), wanted.astype(float))
                real = (found >= 0).ravel()
                yield pa.RecordBatch.from_pydict({
                    "query": np.repeat(queries.field("query").to_numpy(), found.shape[1])[real],
                    "point": ids[found].ravel()[real], "score": scores.ravel()[real]})

    found = block.join(indexes, ["size", "shard"]).select(
        "size", "start", "points", "data", "graph", "queries").mapInArrow(search, "query long, point long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "point")
    near = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    candidates = near.join(points.select("point", "ids"), "point").select(
        "query", "score", F.explode("ids").alias("vec_id"))
    # All that can rank for any query with this vector, so a common one brings k + 1 rows, not its copies.
    order = [F.desc("score"), "vec_id"]
    candidates = candidates.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(
        F.col("n") <= k + 1)
    lists = candidates.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("near"))
    own = asked.join(single.select("v", "query"), "v").select(F.col("id").alias("query_id"), "query")
    ranked = own.join(lists, "query").select(
        "query_id", F.posexplode(F.expr(f"slice(filter(near, x -> x.vec_id <> query_id), 1, {k})")).alias("at", "hit"))
    return ranked.select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.score")


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
