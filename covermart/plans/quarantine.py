"""Splitting the raw tables into rows that meet the source rules and a quarantine."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermart.operators.checks import Check
from covermart.operators.skew import lookup_join
from covermart.plans.quality import SOURCE_CHECKS
from covermart.session import durable
from covermart.sources.publish import stored

REPEAT, MISSING, DUPLICATE, INVALID, ORPHAN = "repeat", "missing_value", "duplicate_key", "invalid_value", "unknown_parent"

ROWS_PER_TASK = 1 << 18  # so the memory of a task stays the same, however long the table


@dataclass(frozen=True)
class Split:
    """The rows of one table that may be used, and the others with the reason why not."""

    accepted: DataFrame
    quarantined: DataFrame


def split_rows(rows: DataFrame, rules: list[Check], accepted: dict[str, DataFrame]) -> Split:
    """Judge the rows of one table by its checks; ``accepted`` holds the parents' accepted rows.

    Of rows equal in all columns one is judged and the others are repeats. A row's
    reason is the first that applies: a missing value, a key that a different row
    has too, a value that breaks an expression check, a parent that is not accepted.

    Whole rows are shuffled once, to find the repeats. Afterwards only keys are, and those
    found wanting, few as a rule, are stored and looked up from the rows.
    """
    columns = rows.columns
    tasks = max(1, -(-rows.count() // ROWS_PER_TASK))
    judged = durable(rows.repartition(tasks, *columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies")))
    checked = lambda kind: [c for c in rules if c.kind == kind]
    missing = F.lit(False)
    for check in checked("not_null"):
        missing = missing | F.col(check.column).isNull()
    duplicate, invalid, orphan = F.lit(False), F.lit(False), F.lit(False)
    for check in checked("expression"):
        breaks = ~F.expr(check.column) & F.expr(check.scope or "true")
        invalid = invalid | F.coalesce(breaks, F.lit(False))
    for k, check in enumerate(checked("unique")):
        shared = judged.groupBy(check.column).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        shared = stored(shared.select(check.column, F.lit(True).alias(f"__shared{k}")), "shared-keys")
        judged = lookup_join(judged, shared, check.column, hot=[])
        duplicate = duplicate | F.col(f"__shared{k}").isNotNull()
    for k, check in enumerate(checked("relationships")):
        parents = accepted[check.parent].select(F.col(check.parent_field).alias(check.column))
        keys = judged.select(check.column).where(F.col(check.column).isNotNull()).distinct()
        orphans = keys.join(parents, check.column, "left_anti").withColumn(f"__orphan{k}", F.lit(True))
        judged = lookup_join(judged, stored(orphans, "orphans"), check.column)
        orphan = orphan | F.col(check.column).isNull() | F.col(f"__orphan{k}").isNotNull()
    reason = F.when(missing, MISSING).when(duplicate, DUPLICATE).when(invalid, INVALID).when(orphan, ORPHAN)
    judged = durable(judged.select(*columns, "__copies", reason.alias("reason")))
    copies = judged.where("__copies > 1").withColumn("__copy", F.explode(F.sequence(F.lit(2), F.col("__copies").cast("int"))))
    return Split(
        judged.where("reason is null").select(*columns),
        judged.where("reason is not null").select(*columns, "reason").unionByName(copies.select(*columns, F.lit(REPEAT).alias("reason"))),
    )


def split_sources(tables: dict[str, DataFrame]) -> dict[str, Split]:
    """Split the four raw tables, parents first: what hangs on a quarantined row is quarantined too."""
    found: dict[str, Split] = {}
    for name in ("raw_customers", "raw_policies", "raw_claims", "raw_transactions"):
        rules = [c for c in SOURCE_CHECKS if c.table == name]
        found[name] = split_rows(tables[name], rules, {n: s.accepted for n, s in found.items()})
    return found
