"""Splitting rows by their checks, on rows made up for the test."""

from __future__ import annotations

from covermart.operators.checks import Check
from covermart.plans import quarantine


def test_more_rows_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(quarantine, "ROWS_PER_TASK", 10)
    parents = spark.createDataFrame([(k,) for k in range(150)], "id long")
    given = [(k, k) for k in range(200)] + [(0, 0), (7, 1), (200, None), (None, 3)]
    rows = spark.createDataFrame(given, "key long, parent long")
    rules = [Check("", "t", "not_null", "key"), Check("", "t", "unique", "key"), Check("", "t", "relationships", "parent", "p", "id")]
    split = quarantine.split_rows(rows, rules, {"p": parents})
    assert sorted(r.key for r in split.accepted.collect()) == [k for k in range(150) if k != 7]
    found = {(r.key, r.parent): r.reason for r in split.quarantined.collect()}
    assert found == {(k, k): "unknown_parent" for k in range(150, 200)} | {
        (0, 0): "repeat", (7, 7): "duplicate_key", (7, 1): "duplicate_key", (200, None): "unknown_parent", (None, 3): "missing_value"
    }
    assert split.accepted.rdd.getNumPartitions() >= len(given) / 10
