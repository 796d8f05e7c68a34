"""Join of word-run sets by Jaccard similarity, exact: no similar pair is missed.

**Index lists by position.**  A set's items, in the order of their hashes, are cut into
blocks of positions, one more than two similar sets can differ in, so at least one block
of theirs is alike.  An index list holds the sets that agree in a whole block; all other
lists are skipped, those of a passage that thousands of otherwise different texts share included.

**Answers from a similar set.**  Each list compares its sets with one centre only and keeps
what each differs in.  Two sets near the centre that aren't both linked to it can only be
similar if they share about half of these differences, so the answers among the centre's
neighbours come from a join on a few differing items, not from comparing all of them.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.llm.common import Scratch, read_table, texts
from dimweave.llm.links import components
from dimweave.llm.word_runs import WordHashes, shingles
from dimweave.operators.lookups import broadcast_if_small

# Sets this many times further from a centre than similar sets may be are still joined by their differences.
REACH = 4
# After so many centres, what is left of a list is compared pair by pair.
CENTRES = 4
# Lower bounds of the size classes that share a number of blocks.
_BOUNDS = [1]
while _BOUNDS[-1] < 1 << 40:
    _BOUNDS.append(max(_BOUNDS[-1] + 1, _BOUNDS[-1] * 3 // 2))

_MIX = np.random.default_rng(13).integers(0, 1 << 63, 4, np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray, by: int = 0) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX[by]
    return x ^ (x >> np.uint64(29))


def _class_keys(items: np.ndarray, size_class: int, percent: int) -> list[np.ndarray]:
    most_apart = 2 * (_BOUNDS[size_class + 1] - 1) * (100 - percent) // (100 + percent)
    blocks, found = most_apart + 1 + most_apart // 64, []
    for cut in range(3):
        if cut:
            items = np.sort(_mixed(items, 1))
        ends = np.searchsorted(items >> np.uint64(32), (np.arange(blocks + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(blocks))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(items, 2), dtype=np.uint64)])
        number = np.arange(blocks, dtype=np.uint64) + np.uint64((cut * 256 + size_class) << 40)
        keys = _mixed(_mixed(sums[ends[1:]] - sums[ends[:-1]], 3) + number)
        full = ends[1:] > ends[:-1]
        # Sets that agree in empty blocks only are cut again by another hash.
        last = blocks - np.count_nonzero(full) < blocks - most_apart
        found.append(keys if cut == 2 else keys[full])
        if last:
            break
    return found


def block_keys(items: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the index lists that a set (sorted 64-bit hashes) is in; two sets with ``percent`` Jaccard similarity share one."""
    if not len(items):
        return np.empty(0, np.int64)
    own = bisect_right(_BOUNDS, len(items)) - 1
    found = _class_keys(items, own, percent)
    if 100 * len(items) >= percent * _BOUNDS[own + 1]:
        found += _class_keys(items, own + 1, percent)
    return np.concatenate(found).view(np.int64)


def _indexed(docs: DataFrame, words: int, percent: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingles(t.as_py(), words, hashes) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([block_keys(s, percent) for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "size", "print", "keys"])

    return docs.mapInArrow(run, "doc_id long, size long, print binary, keys array<long>")


def differences(own: np.ndarray, centre: np.ndarray, percent: int, reach: int = REACH) -> tuple[int, bool, bool, list[int] | None]:
    """How a set compares with a centre: items apart, whether linked, whether settled (any link of it within
    the centre's reach is found by differences), and the differing items to join on.

    Items that the centre lacks come first, being rare.  A similar set shares so many
    of the differences that the first ones suffice.
    """
    new, gone = np.setdiff1d(own, centre, assume_unique=True), np.setdiff1d(centre, own, assume_unique=True)
    apart, less, more = len(new) + len(gone), 100 - percent, 100 + percent
    linked = apart * more <= (len(own) + len(centre)) * less
    reach = reach * 2 * len(centre) * less // more
    furthest = len(own) * (100 + percent) * less // (percent * more) + 1  # items apart from any similar set, at most
    if apart > reach + furthest:
        return apart, linked, False, None
    shared = apart * (more - less) // (2 * more) + 1 if linked else max(1, apart - furthest)
    return apart, linked, apart <= reach, np.concatenate([new, gone])[:apart - shared + 1].view(np.int64).tolist()


def _compared(pairs: DataFrame, docs: DataFrame, words: int, percent: int, reach: int, scratch: Scratch) -> DataFrame:
    """Every pair of ``id`` and ``centre`` with what ``differences`` tells."""
    pairs = scratch.save(pairs)
    ids = scratch.save(pairs.selectExpr("inline(array(struct(id AS doc_id), struct(centre AS doc_id)))").distinct())
    held = scratch.save(docs.join(broadcast_if_small(ids), "doc_id").dropDuplicates(["doc_id"]))
    both = (pairs.join(held.select(F.col("doc_id").alias("id"), F.col("text").alias("x")), "id")
            .join(held.select(F.col("doc_id").alias("centre"), F.col("text").alias("y")), "centre").select("id", "centre", "x", "y"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, last, centre = WordHashes(), None, None
        for batch in batches:
            rows = []
            for c, x, y in zip(batch.column("centre").to_pylist(), batch.column("x"), batch.column("y")):
                if c != last:
                    last, centre = c, shingles(y.as_py(), words, hashes)
                own = shingles(x.as_py(), words, hashes)
                rows.append((len(own), *differences(own, centre, percent, reach)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.bool_(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("centre"), *map(pa.array, columns, kinds)],
                                             names=["id", "centre", "size", "apart", "linked", "settled", "items"])

    table = scratch.save(both.mapInArrow(run, "id long, centre long, size long, apart long, linked boolean, settled boolean, items array<long>"))
    for used in (pairs, ids, held):
        scratch.drop(used)
    return table


def _by_differences(compared: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that may be similar, from what both differ in from the same centre.

    An item at place ``at`` of one set's differences can be the first that a similar
    pair shares only if enough of them follow in both.
    """
    marks = compared.where("items IS NOT NULL").select("centre", "id", "size", "apart", "linked", F.posexplode("items").alias("at", "item"))
    enough = (f"2 * {100 + percent} * least(x.apart - x.at, y.apart - y.at) >= "
              f"{100 + percent} * (x.apart + y.apart) - {100 - percent} * (x.size + y.size)")
    similar_size = f"100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)"
    return (marks.alias("x").join(marks.alias("y"), ["centre", "item"])
            .where(F.expr(f"x.id < y.id AND NOT (x.linked AND y.linked) AND {enough} AND {similar_size}"))
            .selectExpr("x.id AS id", "y.id AS centre").distinct())


def links(members: DataFrame, docs: DataFrame, words: int, percent: int, scratch: Scratch, reach: int = REACH,
          promising: Callable[[DataFrame], DataFrame] = lambda pairs: pairs) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar sets that share a list.

    ``members`` has ``key`` (list), ``id`` and ``size`` of the set; ``docs`` has the texts.
    ``promising`` may drop pairs (``id``, ``centre``) that a cheap test rules out before they are compared.
    """
    shared = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    lists = scratch.save(members.join(broadcast_if_small(shared), "key"))
    found = []
    for _ in range(CENTRES):
        if lists.isEmpty():
            break
        # The set that is in the largest lists is a good centre: it differs least from its neighbours.
        known = lists.groupBy("id").agg(F.sum("n").alias("known"))
        centres = lists.join(known, "id").groupBy("key").agg(F.max_by("id", F.struct("known", F.xxhash64("id"))).alias("centre"))
        placed = scratch.save(lists.join(centres, "key").where("id <> centre"))
        compared = _compared(placed.select("id", "centre").distinct(), docs, words, percent, reach, scratch)
        further = _compared(promising(_by_differences(compared, percent)), docs, words, percent, reach, scratch)
        found += [compared, further]
        rest = placed.join(compared.where("NOT settled").select("id", "centre"), ["id", "centre"]).select("key", "id", "size")
        counts = rest.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
        scratch.drop(lists)
        lists = scratch.save(rest.join(counts, "key"))
    x, y = lists.alias("x"), lists.alias("y")
    pairs = (x.join(y, "key").where(f"x.id < y.id AND 100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)")
             .selectExpr("x.id AS id", "y.id AS centre").distinct())
    found.append(_compared(promising(pairs), docs, words, percent, reach, scratch))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.where("linked").select(F.col("id").alias("a"), F.col("centre").alias("b"))


def similar_sets(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents whose sets of word runs have a Jaccard similarity of at least ``percent`` %.

    A set holds the distinct runs of ``words`` words (all its words if it has fewer), with
    A-Z in lower case.  Returns ``doc_id``, ``n_shingles`` (size of the set) and
    ``component_id`` (the smallest id that links lead to, the document's own included).

    Equal sets count as one from the start.  Texts without words, nulls among them, are
    linked with nothing.  Rows without id have no component; rows that repeat an id count as one document.
    """
    docs = texts(docs, id_col, text_col)
    scratch = Scratch(docs.sparkSession, "set-join")
    indexed = scratch.save(_indexed(docs, words, percent))
    sets = scratch.save(indexed.where("size > 0 AND doc_id IS NOT NULL").groupBy("print").agg(
        F.min("doc_id").alias("id"), F.first("size").alias("size"), F.first("keys").alias("keys")))
    groups = components(links(sets.select("id", "size", F.explode("keys").alias("key")), docs, words, percent, scratch), scratch)
    component = sets.select("print", "id").join(groups, "id", "left").select("print", F.coalesce("component", "id").alias("component"))
    return scratch.finish(indexed.select("doc_id", "size", "print").join(component, "print", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when((F.col("size") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id")).alias("component_id")))


def similar_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by 90 % of their three-word runs."""
    return similar_sets(read_table(spark, data_dir, "documents"), words=3, percent=90)
