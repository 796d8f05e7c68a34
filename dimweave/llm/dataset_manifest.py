"""A Merkle tree over a dataset: one root hash, and for every record the proof that it belongs to it.

Records are leaves, ordered by id within their group; every three consecutive nodes
become the hash of their digests until one is left, and the groups' roots are joined
the same way.  A parent keeps copies of its hash state from before each child, so
checking a record only resumes those states with the new digest and the siblings to
the right of it.

The tree is built in blocks of neighbouring nodes, six levels at a time: a task holds
729 nodes whatever the size of a group, and each pass leaves one node a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimweave.llm.common import Scratch
from dimweave.operators.lookups import broadcast_if_small

FANOUT = 3
LEVELS = 6
BLOCK = FANOUT ** LEVELS


def digest_of(*values: Column) -> Column:
    """SHA-256 (lowercase hex) of values as text, each with its length in bytes before it; a null is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def numbered(rows: DataFrame, group: str, order: Sequence[str], scratch: Scratch) -> DataFrame:
    """``rows`` with ``pos`` (from 0 in their group, by ``order``) and ``size`` (rows of the group).

    Rows are dealt by ranges of (group, order), so that a large group is spread over
    many tasks; the counts of each range give the positions.
    """
    in_order = rows.repartitionByRange(F.col(group), *map(F.col, order)).sortWithinPartitions(group, *order)
    in_order = scratch.save(in_order.withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33).alias("part")
    ranges = in_order.groupBy(group, part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(group, "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("n").over(Window.partitionBy(group)).alias("size"))
    return (in_order.withColumn("part", part).join(broadcast_if_small(ranges), [group, "part"])
            .withColumn("pos", F.col("at") + F.col("shift")).drop("at", "part", "shift"))


class Block:
    """Neighbouring nodes of a tree with the parents above them, up to the block's one top node."""

    def __init__(self, digests: list[str], levels: int):
        self.slots, nodes = [], [d.encode() for d in digests]
        for _ in range(levels):
            slots, parents = [], []
            for at in range(0, len(nodes), FANOUT):
                children, state = nodes[at:at + FANOUT], hashlib.sha256()
                for i, child in enumerate(children):
                    slots.append((state.copy(), b"".join(children[:i]), b"".join(children[i + 1:])))
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.slots.append(slots)
            nodes = parents
        self.top = nodes[0].decode()

    def path(self, at: int) -> list[tuple]:
        """Hash state, left and right siblings of each level above node ``at``."""
        steps = []
        for slots in self.slots:
            steps.append(slots[at])
            at //= FANOUT
        return steps


def folded(digest: str, path: list[tuple]) -> str:
    """The root that a leaf gives: each level resumes its parent's state from before the leaf's slot."""
    value = digest.encode()
    for before, _, right in path:
        state = before.copy()
        state.update(value)
        state.update(right)
        value = state.hexdigest().encode()
    return value.decode()


def _levels(size: int) -> int:
    levels = 0
    while levels < LEVELS and FANOUT ** levels < size:
        levels += 1
    return levels


def _block_of(table: pa.Table) -> tuple[pa.Table, Block]:
    table = table.sort_by("pos")
    return table, Block(table["digest"].to_pylist(), _levels(table["size"][0].as_py()))


def _tops(nodes: DataFrame) -> DataFrame:
    """The top node of every block, numbered like the blocks."""
    def run(table: pa.Table) -> pa.Table:
        table, block = _block_of(table)
        first = table.slice(0, 1).to_pylist()[0]
        return pa.Table.from_pylist([{"tree": first["tree"], "pos": first["pos"] // BLOCK,
                                      "size": -(-first["size"] // BLOCK), "digest": block.top}],
                                    pa.schema({"tree": pa.string(), "pos": pa.int64(), "size": pa.int64(), "digest": pa.string()}))

    return (nodes.select("tree", "pos", "size", "digest").groupBy("tree", F.floor(F.col("pos") / BLOCK).alias("block"))
            .applyInArrow(run, "tree string, pos long, size long, digest string"))


def _grown(leaves: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """Layers of nodes from ``leaves`` to one top node a tree, each a block's height above the last."""
    layers, largest = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while len(layers) == 1 or largest > 1:
        layers.append(scratch.save(_tops(layers[-1])))
        largest = -(-largest // BLOCK)
    return layers


_STEPS = "lefts array<string>, rights array<string>"


def _states(lefts: list[str], rights: list[str]) -> list[tuple]:
    return [(hashlib.sha256(left.encode()), left.encode(), right.encode()) for left, right in zip(lefts, rights)]


def _paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The siblings on the way from each node to the root, given those of the nodes that stand above the blocks."""
    def run(table: pa.Table, upper: pa.Table) -> pa.Table:
        table, block = _block_of(table)
        top = upper.to_pylist()[0]
        rows = []
        for at, (tree, pos) in enumerate(zip(table["tree"].to_pylist(), table["pos"].to_pylist())):
            steps = block.path(at)
            rows.append({"tree": tree, "pos": pos, "lefts": [s[1].decode() for s in steps] + top["lefts"],
                         "rights": [s[2].decode() for s in steps] + top["rights"],
                         "subroot": top["subroot"], "root": top["root"]})
        text = pa.list_(pa.string())
        return pa.Table.from_pylist(rows, pa.schema({"tree": pa.string(), "pos": pa.int64(), "lefts": text, "rights": text,
                                                     "subroot": pa.string(), "root": pa.string()}))

    return _with_above(nodes.select("tree", "pos", "size", "digest"), above).applyInArrow(
        run, f"tree string, pos long, {_STEPS}, subroot string, root string")


def _with_above(nodes: DataFrame, above: DataFrame):
    return (nodes.groupBy("tree", F.floor(F.col("pos") / BLOCK).alias("block"))
            .cogroup(above.groupBy("tree", F.col("pos").alias("block"))))


def _proved(leaves: DataFrame, above: DataFrame) -> DataFrame:
    """The proof of every leaf, and the root that its claimed digest gives."""
    def run(table: pa.Table, upper: pa.Table) -> pa.Table:
        table, block = _block_of(table)
        top = upper.to_pylist()[0]
        beyond = _states(top["lefts"], top["rights"])
        beyond_proof = b"".join(left + right for _, left, right in beyond)
        proofs, roots = [], []
        for at, claim in enumerate(table["claim"].to_pylist()):
            steps = block.path(at)
            proofs.append(hashlib.sha256(b"".join(left + right for _, left, right in steps) + beyond_proof).hexdigest())
            roots.append(folded(claim, steps + beyond))
        same = [pa.array([top[c]] * len(table), pa.string()) for c in ("subroot", "root")]
        return pa.table([table["id"], table["member_of"], table["digest"], *same, pa.array(proofs, pa.string()), pa.array(roots, pa.string())],
                        names=["id", "member_of", "leaf", "subroot", "root", "proof_sha256", "folded_root"])

    return _with_above(leaves, above).applyInArrow(
        run, "id long, member_of string, leaf string, subroot string, root string, proof_sha256 string, folded_root string")


def manifest(records: DataFrame, fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
             id_col: str = "doc_id", group_col: str = "source", received: Mapping[str, str] | None = None) -> DataFrame:
    """The Merkle manifest of ``records``, and the result of checking received copies against it.

    Returns for each record its id and group, ``leaf`` (digest of ``fields``), ``subroot``
    (of its group), ``root``, ``proof_sha256`` (digest of all siblings from the leaf to the
    root), ``folded_root`` (what the received record gives with those siblings) and
    ``verified`` (whether that is the root).  ``received`` names, for fields that were
    received anew, the columns that hold them; without it each record is checked as it is.

    Null and empty values give different digests, and null groups come first.  Records
    with the same id are ordered by digest, null ids before all others.  No records give no rows.
    """
    scratch = Scratch(records.sparkSession, "dataset-manifest")
    received = dict(received or {})
    leaves = records.select(
        F.col(id_col).cast("long").alias("id"), F.col(group_col).cast("string").alias("member_of"),
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
        digest_of(*map(F.col, fields)).alias("digest"),
        (digest_of(*(F.col(received.get(f, f)) for f in fields)) if received else F.lit(None).cast("string")).alias("claim"))
    leaves = scratch.save(leaves.withColumn("claim", F.coalesce("claim", "digest")))
    layers = _grown(scratch.save(numbered(leaves, "tree", ["id", "digest"], scratch)), scratch)

    groups = layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    upper = _grown(scratch.save(numbered(groups, "tree", ["of"], scratch)), scratch)
    none = F.array().cast("array<string>")
    above = upper[-1].select("tree", "pos", none.alias("lefts"), none.alias("rights"), F.col("digest").alias("subroot"),
                             F.col("digest").alias("root"))
    for nodes in reversed(upper[:-1]):
        above = _paths(nodes, above)
    above = above.drop("tree", "subroot").join(upper[0].select("pos", "of", F.col("digest").alias("subroot")), "pos").select(
        F.col("of").alias("tree"), F.lit(0).cast("long").alias("pos"), "lefts", "rights", "subroot", "root")
    for nodes in reversed(layers[1:-1]):
        above = _paths(nodes, above)
    proved = _proved(layers[0].select("id", "member_of", "tree", "pos", "size", "digest", "claim"), above)
    return proved.select(F.col("id").alias(id_col), F.col("member_of").alias(group_col), "leaf", "subroot", "root",
                         "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
