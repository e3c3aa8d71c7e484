"""Comparing two builds of the marts, key by key and column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermart.sources.publish import stored


def _marks(columns: list[str]) -> list[Column]:
    """Two whole numbers per row whose sums tell sets of values apart, whatever their order."""
    mark = F.xxhash64(*[F.col(c).isNull() for c in columns], *columns)
    return [F.shiftright(mark, 32), mark.bitwiseAND(0xFFFFFFFF)]


def _per_key(before: DataFrame, after: DataFrame, marked: list[list[str]]) -> DataFrame:
    """Per key its rows in each build (old, new) and, for each list of columns, whether their values differ."""
    sides = None
    for rows, side in ((before, 1), (after, -1)):
        marks = [(m * side).alias(f"{k}_{part}") for k, c in enumerate(marked) for part, m in enumerate(_marks(c))]
        counts = [F.lit(int(side == s)).alias(name) for s, name in ((1, "old"), (-1, "new"))]
        rows = rows.select(F.col(before.columns[0]).alias("key"), *counts, *marks)
        sides = rows if sides is None else sides.unionByName(rows)
    sums = sides.groupBy("key").agg(*[F.sum(c).alias(c) for c in sides.columns[1:]])
    differs = lambda k: (F.col("old") != F.col("new")) | (F.col(f"{k}_0") != 0) | (F.col(f"{k}_1") != 0)
    return sums.select("key", "old", "new", *[differs(k).alias(f"differs_{k}") for k in range(len(marked))])


def compare_tables(before: DataFrame, after: DataFrame) -> DataFrame:
    """What differs between two builds of a table, whose key is its first column; one row per column.

    Returns column_name, keys_before, keys_after, added_keys, removed_keys and changed_keys.
    A key's values in a column are those of all its rows, in any order, repeats counting; it
    has changed if they differ. NULL equals NULL. Rows are first compared as a whole, and only
    keys whose rows differ column by column, so little is shuffled for all the others. Rows
    are summed up per key before that, so a key with many rows is no burden to a task.
    """
    columns = before.columns
    old, new = F.col("old") > 0, F.col("new") > 0
    keys = stored(_per_key(before, after, [columns]).select("key", old.alias("old"), new.alias("new"), "differs_0"), "compared-keys")
    shared = {"keys_before": F.col("old"), "keys_after": F.col("new"), "added_keys": F.expr("new and not old"), "removed_keys": F.expr("old and not new")}
    counts = keys.agg(*[F.count_if(condition).alias(name) for name, condition in shared.items()])
    differing = stored(keys.where("old and new and differs_0").select("key"), "differing-keys")
    changed = [0] * len(columns)
    if not differing.isEmpty():
        narrowed = [rows.join(differing, rows[columns[0]].eqNullSafe(differing["key"]), "left_semi") for rows in (before, after)]
        found = _per_key(*narrowed, [[c] for c in columns])
        changed = found.agg(*[F.count_if(f"differs_{k}") for k in range(len(columns))]).first()
    rows = [F.struct(F.lit(c).alias("column_name"), *shared, F.lit(n).cast("bigint").alias("changed_keys")) for c, n in zip(columns, changed)]
    return counts.select(F.inline(F.array(*rows)))


def compare_builds(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """``compare_tables`` for each table of two builds, by name."""
    found = None
    for name, rows in before.items():
        part = compare_tables(rows, after[name]).select(F.lit(name).alias("table_name"), "*")
        found = part if found is None else found.unionByName(part)
    return found
