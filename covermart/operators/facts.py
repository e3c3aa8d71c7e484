"""Facts: policies, claims and transactions at their own grain.

Claims and transactions carry the holder (customer_id) looked up through the
policy. A claim whose policy id appears on k policy rows yields k rows, one per
match; a claim with no match or a NULL policy keeps one row with a NULL holder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermart.functions.columns import flag_equals
from covermart.operators.skew import lookup_join

FCT_POLICY_COLUMNS = [
    "policy_id",
    "customer_id",
    "policy_number",
    "policy_type",
    "policy_status",
    "policy_start_date",
    "coverage_amount",
    "annual_premium_amount",
    "is_active_policy",
]

FCT_CLAIM_COLUMNS = [
    "claim_id",
    "policy_id",
    "customer_id",
    "claim_number",
    "claim_category",
    "claim_status",
    "claim_date",
    "settlement_date",
    "claim_amount",
    "settlement_amount",
    "days_to_settlement",
    "is_settled_claim",
]

FCT_TRANSACTION_COLUMNS = [
    "transaction_id",
    "policy_id",
    "customer_id",
    "transaction_type",
    "transaction_status",
    "transaction_date",
    "transaction_amount",
    "is_completed_transaction",
]


def fct_policies(stg_policies: DataFrame) -> DataFrame:
    """Staged policies plus ``is_active_policy`` (status exactly ``Active``; NULL is false)."""
    return stg_policies.withColumn("is_active_policy", flag_equals("policy_status", "Active")).select(
        *FCT_POLICY_COLUMNS
    )


def policy_holders(stg_policies: DataFrame) -> DataFrame:
    """Lookup side of the holder join: (policy_id, customer_id) of every policy row."""
    return stg_policies.select("policy_id", "customer_id").where(F.col("policy_id").isNotNull())


def fct_claims(stg_claims: DataFrame, stg_policies: DataFrame, **join_options) -> DataFrame:
    """Claims with the holder of each matching policy row and ``is_settled_claim``."""
    joined = lookup_join(stg_claims, policy_holders(stg_policies), "policy_id", **join_options)
    return joined.withColumn("is_settled_claim", flag_equals("claim_status", "Settled")).select(
        *FCT_CLAIM_COLUMNS
    )


def fct_transactions(
    stg_transactions: DataFrame, stg_policies: DataFrame, carry: list[str] = (), **join_options
) -> DataFrame:
    """Transactions with the holder of each matching policy row and ``is_completed_transaction``.

    ``carry`` names extra staged columns kept at the end (e.g. a batch name).
    """
    joined = lookup_join(
        stg_transactions, policy_holders(stg_policies), "policy_id", **join_options
    )
    return joined.withColumn(
        "is_completed_transaction", flag_equals("transaction_status", "Completed")
    ).select(*FCT_TRANSACTION_COLUMNS, *carry)


def flagged_claims(stg_claims: DataFrame) -> DataFrame:
    """Staged claims with ``is_settled_claim``."""
    return stg_claims.withColumn("is_settled_claim", flag_equals("claim_status", "Settled"))


def flagged_transactions(stg_transactions: DataFrame) -> DataFrame:
    """Staged transactions with ``is_completed_transaction``."""
    return stg_transactions.withColumn("is_completed_transaction", flag_equals("transaction_status", "Completed"))


def _with_repeats(staged: DataFrame, policy_rows: DataFrame) -> DataFrame:
    """``staged`` with each row as often as its policy id has policy rows (once if it has none).

    Few ids have several policy rows, so all rows are taken once as they are, and
    only those of the repeated ids are joined and added again.
    """
    more = policy_rows.where("policy_rows > 1").select("policy_id", (F.col("policy_rows") - 1).alias("__more"))
    again = staged.join(more, "policy_id").withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__more").cast("int"))))
    return staged.unionByName(again.select(*staged.columns))


def claim_rows(stg_claims: DataFrame, policy_rows: DataFrame) -> DataFrame:
    """The rows of ``fct_claims`` without their holder (``policy_rows``: policy rows per id)."""
    return flagged_claims(_with_repeats(stg_claims, policy_rows))


def transaction_rows(stg_transactions: DataFrame, policy_rows: DataFrame) -> DataFrame:
    """The rows of ``fct_transactions`` without their holder (``policy_rows``: policy rows per id)."""
    return flagged_transactions(_with_repeats(stg_transactions, policy_rows))
