"""Streaming jobs reach the one-pass result whatever the arrival order, and
restart from their checkpoint without losing or repeating rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from covermart import jobs
from covermart.operators.rollups import policy_row_counts
from covermart.streaming.sinks import read_appended, write_batch


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _land_slices(df, order_col, landing, slices, reverse=False):
    """Write ``df`` as ``slices`` files under ``landing`` (one folder each), by ``order_col``."""
    n = df.count()
    ranked = df.withColumn("__slice", (F.col(order_col) * slices / n).cast("int"))
    folders = []
    for i in range(slices):
        j = slices - 1 - i if reverse else i
        part = ranked.where(F.col("__slice") == j).drop("__slice", "__pos")
        folder = f"{landing}/arrival-{i:03d}"
        folders.append((folder, part))
    return folders


def test_replayed_micro_batch_replaces_itself(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, s string")
    write_batch(df, 0, scratch)
    write_batch(df, 1, scratch)
    write_batch(df, 1, scratch)
    assert read_appended(spark, scratch, "id long, s string").count() == 4
