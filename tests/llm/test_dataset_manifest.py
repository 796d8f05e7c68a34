"""The Merkle manifest against a plain recomputation of the tree."""

from __future__ import annotations

import hashlib

from dimweave.llm.dataset_manifest import BLOCK, manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, received string"


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes: list[str], at: int) -> tuple[str, str]:
    """The root, and all siblings of node ``at`` on the way to it."""
    siblings = ""
    while len(nodes) > 1:
        run = at - at % 3
        siblings += "".join(n for i, n in enumerate(nodes[run:run + 3], run) if i != at)
        nodes, at = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], at // 3
    return nodes[0], siblings


def expected(rows: list[tuple]) -> dict[tuple, tuple]:
    groups: dict = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [leaf(r) for r in sorted(groups[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))] for s in order}
    tops = [climb(leaves[s], 0)[0] for s in order]
    out = {}
    for i, s in enumerate(order):
        root, upper = climb(tops, i)
        for at, digest in enumerate(leaves[s]):
            out[s, digest] = (tops[i], root, h(climb(leaves[s], at)[1] + upper))
    return out


def check(spark, rows: list[tuple]) -> None:
    frame = spark.createDataFrame([(*r, "other", None) for r in rows], SCHEMA)
    got = manifest(frame).collect()
    want = expected(rows)
    assert sorted(r["leaf"] for r in got) == sorted(map(leaf, rows))
    for r in got:
        assert (r["subroot"], r["root"], r["proof_sha256"]) == want[r["source"], r["leaf"]]
        assert r["verified"] and r["folded_root"] == r["root"]


def test_tree_of_uneven_groups_with_nulls_repeats_and_long_texts(spark):
    rows = [(i, "large", "en", i % 7, f"text {i}\n") for i in range(BLOCK * 3 + 1)]
    rows += [(i, f"g{i % 4}", None, None, None) for i in range(10)]
    rows += [(None, None, "de", 1, "ä" * 300_000), (5, None, "de", 1, ""), (5, None, "de", 1, ""), (6, "", "de", 1, "x")]
    check(spark, rows)


def test_one_record_is_its_own_root(spark):
    check(spark, [(1, "only", "en", 3, "abc")])


def test_no_records(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_altered_copies_do_not_verify(spark):
    rows = [(i, "ab"[i % 2], "en", 1, f"line\n{i}", "", "line\n0" if i == 3 else f"line\n{i}") for i in range(20)]
    got = manifest(spark.createDataFrame(rows, SCHEMA), received={"text": "received"}).collect()
    assert {r["doc_id"] for r in got if not r["verified"]} == {3}
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in got)
