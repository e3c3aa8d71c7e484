"""Data-quality checks.

The single-check operators return the violations (an empty result is a pass).
``run_checks`` evaluates a whole list of checks as an audit: per table, every
not-NULL, expression and accepted-values check is fused into one aggregation
(one scan), every uniqueness check of the table into one grouping-sets
aggregation (one more scan), and each relationship check is an anti join on
the key. The result has one row per check with its failure count.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from covermart.operators.skew import lookup_join


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (all columns, repeats kept)."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value occurring in more than one row: ``value``, ``n``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_relationship(
    child: DataFrame, column: str, parent: DataFrame, field_name: str, hot: list[tuple[object, float]] | None = None
) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``parent.field_name`` (all child columns).

    Keys are compared with the parent's once each, however many rows hold them; then the
    rows of those without a parent are picked. ``hot`` may list keys that hold a large
    share of the child rows (see :func:`covermart.operators.skew.hot_keys`), whose
    rows are spread over several tasks.
    """
    keyed = child.where(F.col(column).isNotNull())
    parents = parent.select(F.col(field_name).alias(column))
    orphans = keyed.select(column).distinct().join(parents, column, "left_anti")
    found = lookup_join(keyed, orphans.withColumn("__orphan", F.lit(True)), column, hot=hot)
    return found.where("__orphan").select(*child.columns)


def check_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """One row per non-NULL value outside ``values``: ``value``, ``n`` (NULL passes)."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(values))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def check_expression(df: DataFrame, predicate: Column | str, scope: Column | str | None = None) -> DataFrame:
    """Rows (within ``scope``, when given) where ``predicate`` is false; NULL passes."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    failing = F.coalesce(~pred, F.lit(False))
    if scope is not None:
        sc = F.expr(scope) if isinstance(scope, str) else scope
        failing = failing & F.coalesce(sc, F.lit(False))
    return df.where(failing)


@dataclass(frozen=True)
class Check:
    """One declared check on one table."""

    layer: str
    table: str
    kind: str  # not_null | unique | relationships | accepted_values | expression
    column: str  # the column, or the predicate text for expressions
    parent: str | None = None
    parent_field: str | None = None
    values: tuple = ()
    scope: str | None = None


@dataclass
class _TableChecks:
    row_level: list[Check] = field(default_factory=list)
    unique: list[Check] = field(default_factory=list)
    relationships: list[Check] = field(default_factory=list)


RESULT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def _row_level_failures(check: Check) -> Column:
    if check.kind == "not_null":
        return F.count_if(F.col(check.column).isNull())
    if check.kind == "expression":
        failing = F.coalesce(~F.expr(check.column), F.lit(False))
        if check.scope:
            failing = failing & F.coalesce(F.expr(check.scope), F.lit(False))
        return F.count_if(failing)
    if check.kind == "accepted_values":
        c = F.col(check.column)
        return F.count_distinct(F.when(c.isNotNull() & ~c.isin(list(check.values)), c))
    raise ValueError(check.kind)


def _label(check: Check) -> list[Column]:
    return [
        F.lit(check.layer).alias("layer"),
        F.lit(check.table).alias("table_name"),
        F.lit(check.kind).alias("check_name"),
        F.lit(check.column).alias("column_name"),
    ]


def _stack(one_row: DataFrame, checks: list[Check]) -> DataFrame:
    """Turn a one-row frame of counts ``f0..fn`` into one labelled row per check."""
    return one_row.select(
        F.inline(
            F.array(
                *[
                    F.struct(*_label(c), F.col(f"f{i}").cast("bigint").alias("failures"))
                    for i, c in enumerate(checks)
                ]
            )
        )
    )


def _row_level_pass(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Not-NULL, expression and accepted-values checks of one table in one aggregate."""
    one = df.agg(*[_row_level_failures(c).alias(f"f{i}") for i, c in enumerate(checks)])
    return _stack(one, checks)


def _unique_pass(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Values held by more than one row, for every unique-checked column in one scan.

    One grouping-sets aggregate counts the values of each column (Spark expands
    each row once per column), then a global aggregate counts the repeated
    non-NULL values per column; ``grouping_id`` tells the columns apart, so a
    real NULL value is never mistaken for a rolled-up one.
    """
    columns = [c.column for c in checks]
    if len(columns) == 1:
        col = F.col(columns[0])
        counts = df.where(col.isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
        return _stack(counts.agg(F.count_if(F.col("__n") > 1).alias("f0")), checks)
    width = len(columns)
    set_ids = [(1 << width) - 1 - (1 << (width - 1 - i)) for i in range(width)]
    grouped = df.groupingSets([[c] for c in columns], *columns).agg(
        F.count(F.lit(1)).alias("__n"), F.grouping_id().alias("__gid")
    )
    gid, n = F.col("__gid"), F.col("__n")
    one = grouped.agg(
        *[
            F.count_if((gid == g) & F.col(c.column).isNotNull() & (n > 1)).alias(f"f{i}")
            for i, (c, g) in enumerate(zip(checks, set_ids))
        ]
    )
    return _stack(one, checks)


def _relationship_failures(
    tables: dict[str, DataFrame], parent: str, parent_field: str, checks: list[Check]
) -> DataFrame:
    """All relationship checks against one parent key in a single anti join.

    The non-NULL child keys of every check are stacked and counted per key first,
    with one count per check, so a key held by a large share of the child rows
    becomes one row per task before the shuffle. One anti join against the parent's
    distinct keys leaves the orphan keys, whose row counts are summed per check.
    Both sides are grouped by the key they are joined on, so each is shuffled once.
    """
    children = _union(
        [
            tables[c.table]
            .select(F.lit(i).alias("__check"), F.col(c.column).alias("__key"))
            .where(F.col("__key").isNotNull())
            for i, c in enumerate(checks)
        ]
    ).groupBy("__key").agg(*[F.count_if(F.col("__check") == i).alias(f"__rows{i}") for i in range(len(checks))])
    parent_keys = (
        tables[parent].select(F.col(parent_field).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    )
    orphans = children.join(parent_keys, "__key", "left_anti")
    counted = orphans.agg(*[F.coalesce(F.sum(f"__rows{i}"), F.lit(0)).alias(f"f{i}") for i in range(len(checks))])
    return _stack(counted, checks)


def _union(parts: list[DataFrame]) -> DataFrame | None:
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    return out


def run_checks(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    checks: list[Check],
    layer: str | None = None,
) -> DataFrame:
    """Evaluate ``checks`` over ``tables`` (name -> DataFrame); optionally one layer only.

    One aggregate per table covers its not-NULL, expression and accepted-values
    checks, one more all its uniqueness checks, and one anti join per parent
    table covers the relationship checks that point to it.
    Output: layer, table_name, check_name, column_name, failures, passed.
    """
    selected = [c for c in checks if layer is None or c.layer == layer]
    by_table: dict[str, _TableChecks] = {}
    for c in selected:
        group = by_table.setdefault(c.table, _TableChecks())
        if c.kind == "unique":
            group.unique.append(c)
        elif c.kind == "relationships":
            group.relationships.append(c)
        else:
            group.row_level.append(c)

    parts: list[DataFrame] = []
    for table, group in by_table.items():
        if group.row_level:
            parts.append(_row_level_pass(tables[table], group.row_level))
        if group.unique:
            parts.append(_unique_pass(tables[table], group.unique))
    by_parent: dict[tuple[str, str], list[Check]] = {}
    for group in by_table.values():
        for c in group.relationships:
            by_parent.setdefault((c.parent, c.parent_field), []).append(c)
    for (parent, parent_field), rel_checks in by_parent.items():
        parts.append(_relationship_failures(tables, parent, parent_field, rel_checks))

    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return _union(parts).select(
        "layer",
        "table_name",
        "check_name",
        "column_name",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )
