"""Top-k search against brute force on small vectors: clusters, ties, copies and broken rows."""

from __future__ import annotations

import random
from math import floor, isfinite

import pytest

from covermart.llm import nearest


@pytest.mark.parametrize("group,block", [(1024, 16384), (8, 50)])
def test_equals_brute_force(spark, monkeypatch, group, block):
    monkeypatch.setattr(nearest, "GROUP_QUERIES", group)
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", block)
    rng = random.Random(5)
    centres = [[rng.uniform(-2, 2) for _ in range(4)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.1) for c in rng.choice(centres)], "x") for i in range(300)]
    rows += [(300 + i, [0.5, 0.5, 0.5, 0.5], None) for i in range(60)]
    rows += [(400, None, "x"), (405, [1.0, None, 1.0, 1.0], "x"), (410, [float("nan")] * 4, "x"), (415, [], "x")]
    rows += [(420, [float("inf"), 0.0, 0.0, 0.0], "x"), (None, [1.0] * 4, "x"), (425, [3.0, 1.0], "x"), (430, [3e6, 0.0, 0.0, 1.0], "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string").repartition(4)
    good = {i: [floor(64 * x) for x in v] for i, v, _ in rows if i is not None and v and all(x is not None and isfinite(x) for x in v)}
    expected = []
    for q in (i for i in good if i % 5 == 0):
        scored = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)[:7]
        expected += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scored)]
    assert sorted(map(tuple, nearest.top_k(df, "vec_id % 5 = 0", k=7).collect())) == sorted(expected)


def test_small_tables_have_several_cells(spark, monkeypatch):
    cells, find = [], nearest._nearest_pivot
    monkeypatch.setattr(nearest, "_nearest_pivot", lambda pivots: (cells.append(len(pivots)), find(pivots))[1])
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 1), rng.gauss(0, 1)]) for i in range(2000)]
    found = nearest.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 20 = 0", k=3)
    assert found.count() == 300
    assert min(cells) > 2


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    found = sorted(map(tuple, nearest.top_k(df, "vec_id = 0", scale=1).collect()))
    assert found == [(0, 1, 1, 4), (0, 2, 2, -1)]
    assert nearest.top_k(df, "vec_id = 9").count() == 0
    assert nearest.top_k(df.limit(0), "vec_id = 0").count() == 0
