"""The Merkle manifest against a plain recursive version on small tables built here."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from covermart.llm.manifest import verified_manifest

FIELDS = ["doc_id", "source", "text"]


def _h(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(values) -> str:
    return _h(["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The top digest and, per node, its siblings before and after on each level."""
    paths = [[] for _ in nodes]
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for i in members[k]:
                    paths[i].append((nodes[run[0] : k], nodes[k + 1 : run[-1] + 1]))
        members = [[i for k in run for i in members[k]] for run in runs]
        nodes = [_h(nodes[run[0] : run[-1] + 1]) for run in runs]
    return nodes[0], paths


def _expected(rows: list[tuple], now: dict) -> dict:
    """Per source and id: leaf, subroot, root, proof, folded root."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        own = sorted((r for r in rows if r[1] == s), key=lambda r: r[0])
        trees[s] = (own, *_tree([_leaf(r) for r in own]))
    root, tops = _tree([trees[s][1] for s in sources])
    found = {}
    for s, top in zip(sources, tops):
        own, subroot, paths = trees[s]
        for r, path in zip(own, paths):
            value = _leaf([*r[:2], now.get(r[0], r[2])])
            for before, after in path + top:
                value = _h([*before, value, *after])
            proof = _h([x for before, after in path + top for x in before + after])
            found[r[1], r[0]] = (_leaf(r), subroot, root, proof, value)
    return found


def _check(spark, rows: list[tuple], now: dict) -> None:
    given = [(*r, now.get(r[0], r[2]), 1, "x") for r in rows]
    docs = spark.createDataFrame(given, "doc_id long, source string, text string, now string, size int, digest string")
    got = verified_manifest(docs, FIELDS, found={"text": "now"}).collect()
    names = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]
    want = _expected(rows, now)
    assert len(got) == len(rows)
    assert {(r.source, r.doc_id): tuple(r[n] for n in names) for r in got} == want
    assert all(r.verified == (now.get(r.doc_id, 0) in (0, dict((x[0], x[2]) for x in rows)[r.doc_id])) for r in got)


@pytest.mark.parametrize("sizes", [[1], [1, 1], [16, 17], [2] * 20, [5000, 1, 300]])
def test_equals_plain_version(spark, sizes):
    dice = random.Random(len(sizes))
    ids = dice.sample(range(-(10**6), 10**6), sum(sizes)) if len(sizes) > 1 else [7]
    names = [None, "", "Zürich", "a", *(f"s{k}" for k in range(20))]
    rows = [(ids.pop(), names[k], dice.choice([None, "", "Some text é", "x" * 5000])) for k, n in enumerate(sizes) for _ in range(n)]
    _check(spark, rows, {r[0]: "changed" for r in rows[::3]})


def test_ids_far_apart(spark):
    rows = [(i, "s", "t") for i in (-(1 << 63) + 1, -(1 << 40), -1, 0, 63, 64, 1 << 22, 1 << 45, (1 << 63) - 1)]
    _check(spark, rows, {0: "T"})


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "s", "a"), (1, "s", "a"), (2, "s", "b"), (2, "s", "c"), (None, "s", "d"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {(r.source, r.doc_id): r for r in verified_manifest(docs, FIELDS).collect()}
    assert {k: r.n_rows for k, r in got.items()} == {("s", 1): 2, ("s", 2): 2, ("s", None): 1, (None, None): 1}
    assert all(r.verified for r in got.values())
    leaves = [_leaf((None, "s", "d")), _leaf((1, "s", "a")), min(_leaf((2, "s", t)) for t in "bc")]
    assert got["s", 1].subroot == _h(leaves)
    assert got["s", 1].root == _h([_leaf((None, None, None)), _h(leaves)])


def test_empty_table(spark):
    assert verified_manifest(spark.createDataFrame([], "doc_id long, source string, text string"), FIELDS).collect() == []
