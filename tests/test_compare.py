"""Comparing builds against a plain comparison of each key's values."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from covermart.plans.compare import compare_tables


def _expected(columns: list[str], before: list[tuple], after: list[tuple]) -> set[tuple]:
    def values(rows: list[tuple], k: int) -> dict:
        found = defaultdict(Counter)
        for row in rows:
            found[row[0]][row[k]] += 1
        return found

    out = set()
    for k, name in enumerate(columns):
        old, new = values(before, k), values(after, k)
        changed = sum(old[key] != new[key] for key in old.keys() & new.keys())
        out.add((name, len(old), len(new), len(new.keys() - old.keys()), len(old.keys() - new.keys()), changed))
    return out


def _compare(spark, before: list[tuple], after: list[tuple]) -> set[tuple]:
    frames = [spark.createDataFrame(rows, "k long, a string, b double") for rows in (before, after)]
    return {tuple(r) for r in compare_tables(*frames).collect()}


def test_equals_plain_comparison(spark):
    dice = random.Random(4)
    row = lambda: (dice.randrange(60), dice.choice(["x", "X", "", None]), dice.choice([0.0, 1.5, None]))
    before = [row() for _ in range(120)]
    after = [r for r in before if r[0] % 7] + [row() for _ in range(20)]
    dice.shuffle(after)
    assert _compare(spark, before, after) == _expected(["k", "a", "b"], before, after)
    assert _compare(spark, after, before) == _expected(["k", "a", "b"], after, before)


def test_repeats_count_and_order_does_not(spark):
    one, other = [(1, "a", 1.0), (1, "b", 2.0)], [(1, "b", 1.0), (1, "a", 2.0)]
    assert {r[-1] for r in _compare(spark, one, other)} == {0}
    assert {r[-1] for r in _compare(spark, one, one + one[:1])} == {1}
    assert _compare(spark, [(1, "a", 1.0)] * 2, [(1, "b", 1.0)] * 2) == {("k", 1, 1, 0, 0, 0), ("a", 1, 1, 0, 0, 1), ("b", 1, 1, 0, 0, 0)}
    assert {r[1:] for r in _compare(spark, [], [])} == {(0, 0, 0, 0, 0)}


def test_equal_rows_are_not_compared_column_by_column(spark):
    rows = spark.createDataFrame([(k, str(k)) for k in range(20)], "k long, a string")
    found = compare_tables(rows, rows)
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in found.collect()} == {("k", 20, 20, 0, 0, 0), ("a", 20, 20, 0, 0, 0)}
