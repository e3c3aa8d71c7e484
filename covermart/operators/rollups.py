"""Roll-ups of the child facts to policy and customer grain, and the policy summary.

The rule the marts rest on: aggregate each child table to the parent's grain
before joining, so claims and transactions never multiply each other.

Two routes give the same per-policy figures:

* over built fact rows (``claims_by_policy``, ``transactions_by_policy``), where a
  claim of a policy id that appears on k policy rows is already present k times;
* over staged rows (``*_from_staged``), which aggregate first and then multiply
  each policy's figures by its number of policy rows. This route never joins the
  large, skewed child table row by row: the hot policy collapses to one row in
  the map-side partial aggregate before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermart.functions.columns import SUM_MONEY, flag_equals, money_sum
from covermart.operators.skew import lookup_join

CLAIM_COUNTS = ["claim_count", "settled_claim_count"]
CLAIM_SUMS = ["total_claim_amount", "total_settlement_paid"]
TRANSACTION_COUNTS = ["transaction_count"]
TRANSACTION_SUMS = ["total_premium_paid", "total_premium_adjustments", "total_net_premium_collected"]


def _settled(df: DataFrame) -> Column:
    if "is_settled_claim" in df.columns:
        return F.col("is_settled_claim")
    return flag_equals("claim_status", "Settled")


def _completed(df: DataFrame) -> Column:
    if "is_completed_transaction" in df.columns:
        return F.col("is_completed_transaction")
    return flag_equals("transaction_status", "Completed")


def claim_measures(df: DataFrame) -> list[Column]:
    settled = _settled(df)
    return [
        F.count(F.lit(1)).alias("claim_count"),
        F.count_if(settled).alias("settled_claim_count"),
        money_sum("claim_amount").alias("total_claim_amount"),
        money_sum(F.when(settled, F.col("settlement_amount")).otherwise(F.lit(0))).alias(
            "total_settlement_paid"
        ),
    ]


def transaction_measures(df: DataFrame) -> list[Column]:
    completed = _completed(df)
    amount = F.col("transaction_amount")

    def completed_sum(condition: Column, name: str) -> Column:
        return money_sum(F.when(condition, amount).otherwise(F.lit(0))).alias(name)

    return [
        completed_sum(completed & flag_equals("transaction_type", "Premium Payment"), "total_premium_paid"),
        completed_sum(completed & flag_equals("transaction_type", "Adjustment"), "total_premium_adjustments"),
        completed_sum(completed, "total_net_premium_collected"),
        F.count(F.lit(1)).alias("transaction_count"),
    ]


def claims_by_policy(fct_claims: DataFrame) -> DataFrame:
    """One row per policy_id (NULL one group): claim_count, settled_claim_count,
    total_claim_amount and total_settlement_paid (settled claims only)."""
    return fct_claims.groupBy("policy_id").agg(*claim_measures(fct_claims))


def transactions_by_policy(fct_transactions: DataFrame) -> DataFrame:
    """One row per policy_id (NULL one group): completed premium paid, completed
    adjustments, completed net collected (any type) and transaction_count (any status)."""
    return fct_transactions.groupBy("policy_id").agg(*transaction_measures(fct_transactions))


def policy_row_counts(stg_policies: DataFrame) -> DataFrame:
    """Number of policy rows per non-NULL policy_id (2 or more for re-exported policies)."""
    return (
        stg_policies.where(F.col("policy_id").isNotNull())
        .groupBy("policy_id")
        .agg(F.count(F.lit(1)).alias("policy_rows"))
    )


def times_policy_rows(rollup: DataFrame, policy_rows: DataFrame) -> DataFrame:
    """A roll-up per policy id, each figure as often as the id has policy rows (once if it has none)."""
    copies = F.coalesce(F.col("policy_rows"), F.lit(1))
    kinds = {c: SUM_MONEY if c in CLAIM_SUMS + TRANSACTION_SUMS else "bigint" for c in rollup.columns if c != "policy_id"}
    joined = rollup.join(policy_rows, "policy_id", "left")
    return joined.select("policy_id", *[(F.col(c) * copies).cast(kind).alias(c) for c, kind in kinds.items()])


def grouped_sums(
    rows: DataFrame, by: list[Column | str], sums: list[Column], policy_rows: DataFrame | None = None, lowest: list[str] = (), highest: list[str] = ()
) -> DataFrame:
    """Sums and counts over fact rows per group, without building the fact.

    With ``policy_rows`` (see :func:`policy_row_counts`), ``rows`` are staged ones, and each
    counts once per policy row of its policy id, as in the fact. They are aggregated per
    policy and group before they meet the policies, so no join sees single rows. Without
    it, ``rows`` count once. ``lowest`` and ``highest`` name columns whose minimum and
    maximum are added as ``min_<name>`` and ``max_<name>``.
    """
    ends = [f(c).alias(f"{f.__name__}_{c}") for f, columns in ((F.min, lowest), (F.max, highest)) for c in columns]
    if policy_rows is None:
        return rows.groupBy(*by).agg(*sums, *ends)
    key = "__policy_id"  # ``by`` may name the policy id itself
    parts = rows.groupBy(F.col("policy_id").alias(key), *by).agg(*sums, *ends)
    names = parts.columns[1 : 1 + len(by)]
    totals = []
    for f in parts.schema.fields[1 + len(by) :]:
        if f.name.startswith(("min_", "max_")) and f.name[4:] in (*lowest, *highest):
            totals.append((F.min if f.name.startswith("min_") else F.max)(f.name).alias(f.name))
            continue
        total = F.sum(F.col(f.name) * F.coalesce(F.col("policy_rows"), F.lit(1)))
        # A count is 0, not NULL, if there are no rows at all.
        totals.append((total if f.nullable else F.coalesce(total, F.lit(0))).alias(f.name))
    return parts.join(policy_rows.withColumnRenamed("policy_id", key), key, "left").groupBy(*names).agg(*totals)


def claims_by_policy_from_staged(
    stg_claims: DataFrame, stg_policies: DataFrame, policy_rows: DataFrame | None = None
) -> DataFrame:
    """Same result as ``claims_by_policy(fct_claims(...))`` without the row-level join.

    ``policy_rows`` may pass a shared ``policy_row_counts(stg_policies)``.
    """
    rollup = stg_claims.groupBy("policy_id").agg(*claim_measures(stg_claims))
    rows = policy_rows if policy_rows is not None else policy_row_counts(stg_policies)
    return times_policy_rows(rollup, rows)


def transactions_by_policy_from_staged(
    stg_transactions: DataFrame, stg_policies: DataFrame, policy_rows: DataFrame | None = None
) -> DataFrame:
    """Same result as ``transactions_by_policy(fct_transactions(...))`` without the row-level join.

    ``policy_rows`` may pass a shared ``policy_row_counts(stg_policies)``.
    """
    rollup = stg_transactions.groupBy("policy_id").agg(*transaction_measures(stg_transactions))
    rows = policy_rows if policy_rows is not None else policy_row_counts(stg_policies)
    return times_policy_rows(rollup, rows)


SUMMARY_COLUMNS = [
    "policy_id",
    "customer_id",
    "policy_number",
    "policy_type",
    "policy_status",
    "policy_start_date",
    "is_active_policy",
    "state_code",
    "customer_segment",
    "age_band",
    "coverage_amount",
    "annual_premium_amount",
    "total_premium_paid",
    "total_premium_adjustments",
    "total_net_premium_collected",
    "transaction_count",
    "claim_count",
    "settled_claim_count",
    "total_claim_amount",
    "total_settlement_paid",
]


def fct_policy_summary(
    fct_policies: DataFrame,
    dim_customers: DataFrame,
    claims_rollup: DataFrame,
    transactions_rollup: DataFrame,
    **join_options,
) -> DataFrame:
    """One row per policy row and matching holder row, with the policy's roll-ups.

    Holders are looked up first, on the narrow policy rows, through
    ``lookup_join``, so neither a group-plan holder with many policies nor the
    policies without a holder land on one task. Missing holders leave state,
    segment and age band NULL; the eight rolled-up measures default to 0.
    """
    holders = dim_customers.select("customer_id", "state_code", "customer_segment", "age_band").where(
        F.col("customer_id").isNotNull()
    )
    held = lookup_join(fct_policies, holders, "customer_id", **join_options)
    joined = held.join(claims_rollup, "policy_id", "left").join(transactions_rollup, "policy_id", "left")
    zero_default = {c: "bigint" for c in TRANSACTION_COUNTS + CLAIM_COUNTS}
    zero_default.update({c: SUM_MONEY for c in TRANSACTION_SUMS + CLAIM_SUMS})
    return joined.select(
        *[
            F.coalesce(F.col(c), F.lit(0)).cast(zero_default[c]).alias(c)
            if c in zero_default
            else F.col(c)
            for c in SUMMARY_COLUMNS
        ]
    )


def policies_by_customer(fct_policies: DataFrame) -> DataFrame:
    """Per holder: policy_count, active_policy_count, total_annual_premium, total_coverage."""
    return (
        fct_policies.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("policy_count"),
            F.count_if(F.col("is_active_policy")).alias("active_policy_count"),
            money_sum("annual_premium_amount").alias("total_annual_premium"),
            money_sum("coverage_amount").alias("total_coverage"),
        )
    )


def _customerclaim_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("claim_count"),
        money_sum("claim_amount").alias("total_claim_amount"),
        money_sum("settlement_amount").alias("total_settlement_paid"),
    ]


def _customertransaction_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("transaction_count"),
        money_sum("transaction_amount").alias("total_transaction_amount"),
    ]


def claims_by_customer(fct_claims: DataFrame) -> DataFrame:
    """Per holder, over claim fact rows of any status: claim_count, total_claim_amount
    and total_settlement_paid (every payout, settled or not)."""
    return (
        fct_claims.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*_customerclaim_measures())
    )


def transactions_by_customer(fct_transactions: DataFrame) -> DataFrame:
    """Per holder, over every transaction of any status and type: count and amount."""
    return (
        fct_transactions.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*_customertransaction_measures())
    )


def _to_customers(per_policy: DataFrame, stg_policies: DataFrame) -> DataFrame:
    holders = stg_policies.select("policy_id", "customer_id").where(
        F.col("policy_id").isNotNull() & F.col("customer_id").isNotNull()
    )
    return per_policy.join(holders, "policy_id")


def claims_by_customer_from_staged(stg_claims: DataFrame, stg_policies: DataFrame) -> DataFrame:
    """Same result as ``claims_by_customer(fct_claims(...))``: claims are summed per
    policy first, then each policy row hands its policy's sums to its holder."""
    per_policy = (
        stg_claims.where(F.col("policy_id").isNotNull())
        .groupBy("policy_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("claim_amount").alias("claimed"),
            F.sum("settlement_amount").alias("paid"),
        )
    )
    return (
        _to_customers(per_policy, stg_policies)
        .groupBy("customer_id")
        .agg(
            F.sum("n").cast("bigint").alias("claim_count"),
            money_sum("claimed").alias("total_claim_amount"),
            money_sum("paid").alias("total_settlement_paid"),
        )
    )


def transactions_by_customer_from_staged(
    stg_transactions: DataFrame, stg_policies: DataFrame
) -> DataFrame:
    """Same result as ``transactions_by_customer(fct_transactions(...))`` without the row-level join."""
    per_policy = (
        stg_transactions.where(F.col("policy_id").isNotNull())
        .groupBy("policy_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("transaction_amount").alias("amount"))
    )
    return (
        _to_customers(per_policy, stg_policies)
        .groupBy("customer_id")
        .agg(
            F.sum("n").cast("bigint").alias("transaction_count"),
            money_sum("amount").alias("total_transaction_amount"),
        )
    )
