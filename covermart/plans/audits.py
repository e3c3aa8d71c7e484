"""Audits of the raw inputs, the change feed and the marts' grain."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covermart.operators.dims import CALENDAR_END, CALENDAR_START
from covermart.operators.skew import lookup_join


def facts_outside_calendar(
    dated: list[tuple[str, DataFrame, list[str]]],
    start: dt.date = CALENDAR_START,
    end_exclusive: dt.date = CALENDAR_END,
) -> DataFrame:
    """Fact rows whose date is before, after or outside the calendar, per date column.

    ``dated`` lists (table name, fact, date columns). Each fact is scanned once:
    all its date columns are counted in one aggregation, then stacked to one
    row per column.
    """
    last = end_exclusive - dt.timedelta(days=1)
    parts = []
    for table, df, columns in dated:
        aggs = [F.count(F.lit(1)).alias("total_rows")]
        for c in columns:
            d = F.col(c)
            aggs += [
                F.count_if(d < F.lit(start)).alias(f"{c}__before"),
                F.count_if(d > F.lit(last)).alias(f"{c}__after"),
                F.count_if(d.isNull()).alias(f"{c}__null"),
            ]
        one = df.agg(*aggs)
        parts.append(
            one.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(table).alias("table_name"),
                                F.lit(c).alias("column_name"),
                                F.col("total_rows"),
                                F.col(f"{c}__before").alias("before_calendar"),
                                F.col(f"{c}__after").alias("after_calendar"),
                                F.col(f"{c}__null").alias("null_dates"),
                            )
                            for c in columns
                        ]
                    )
                )
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_deliveries(table: str, df: DataFrame, id_column: str) -> DataFrame:
    """Rows delivered more than once and ids carrying conflicting rows, for one table.

    Identical rows are grouped first (NULLs compare equal), then the distinct
    row versions are grouped per id; the map-side partial aggregates keep the
    shuffles proportional to distinct rows, not to repeats.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_id = versions.groupBy(id_column).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("copies").alias("rows")
    )
    return per_id.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("variants"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count_if((F.col("variants") >= 2) & F.col(id_column).isNotNull()).alias("conflicting_ids"),
    ).select(
        "table_name",
        "total_rows",
        "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "conflicting_ids",
    )


def duplicate_deliveries_report(tables: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """``duplicate_deliveries`` for each (name, table, id column), one row per table."""
    out = None
    for name, df, key in tables:
        part = duplicate_deliveries(name, df, key)
        out = part if out is None else out.unionByName(part)
    return out


def claim_updates_quality(raw_claims: DataFrame, claim_updates: DataFrame) -> DataFrame:
    """One row describing the change feed before it is merged.

    total_rows and duplicate_deliveries (copies of a change_seq); deletes,
    missing_status_upserts and late_changes over distinct changes, where a
    change is late when a change of the same claim with a smaller change_seq
    happened later; new_claims are feed claim ids unknown to raw_claims.
    """
    changes = claim_updates.groupBy("change_seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("claim_id").alias("claim_id"),
        F.first("change_op").alias("change_op"),
        F.first("claim_status", ignorenulls=True).alias("claim_status"),
        F.first("updated_at").alias("updated_at"),
    )
    earlier = Window.partitionBy("claim_id").orderBy("change_seq").rowsBetween(
        Window.unboundedPreceding, -1
    )
    flagged = changes.withColumn(
        "is_late", F.coalesce(F.col("updated_at") < F.max("updated_at").over(earlier), F.lit(False))
    )
    per_change = flagged.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_changes"),
        F.count_if(F.col("change_op") == "delete").alias("deletes"),
        F.count_if(F.col("is_late")).alias("late_changes"),
        F.count_if((F.col("change_op") == "upsert") & F.col("claim_status").isNull()).alias(
            "missing_status_upserts"
        ),
        F.lit(None).cast("bigint").alias("new_claims"),
    )
    known = raw_claims.select("claim_id").where(F.col("claim_id").isNotNull())
    new_claims = (
        claim_updates.select("claim_id")
        .distinct()
        .join(known, "claim_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("new_claims"))
    )
    both = per_change.unionByName(new_claims, allowMissingColumns=True)
    return both.agg(
        F.max("total_rows").alias("total_rows"),
        (F.max("total_rows") - F.max("distinct_changes")).alias("duplicate_deliveries"),
        F.max("deletes").alias("deletes"),
        F.max("new_claims").alias("new_claims"),
        F.max("late_changes").alias("late_changes"),
        F.max("missing_status_upserts").alias("missing_status_upserts"),
    )


def summary_grain_audit(
    fct_policy_summary: DataFrame,
    fct_policies: DataFrame,
    dim_customers: DataFrame,
    **join_options,
) -> DataFrame:
    """Policies with more than one summary row, and whether repeated policy rows,
    repeated holder rows or both cause it."""
    repeated = (
        fct_policy_summary.where(F.col("policy_id").isNotNull())
        .groupBy("policy_id")
        .agg(F.count(F.lit(1)).alias("summary_rows"))
        .where(F.col("summary_rows") > 1)
    )
    holder_rows = (
        dim_customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("holder_copies"))
    )
    policy_side = lookup_join(
        fct_policies.select("policy_id", "customer_id").where(F.col("policy_id").isNotNull()),
        holder_rows,
        "customer_id",
        **join_options,
    )
    per_policy = policy_side.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("policy_rows"),
        F.coalesce(F.max("holder_copies"), F.lit(0)).cast("bigint").alias("holder_rows"),
    )
    joined = repeated.join(per_policy, "policy_id", "left").select(
        "policy_id",
        "summary_rows",
        F.coalesce(F.col("policy_rows"), F.lit(0)).cast("bigint").alias("policy_rows"),
        F.coalesce(F.col("holder_rows"), F.lit(0)).cast("bigint").alias("holder_rows"),
    )
    p, h = F.col("policy_rows"), F.col("holder_rows")
    return joined.withColumn(
        "cause",
        F.when((p > 1) & (h > 1), "both")
        .when(p > 1, "repeated policy")
        .when(h > 1, "repeated holder"),
    )
