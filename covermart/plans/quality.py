"""The warehouse's declared checks: 19 on sources, 24 on staging, 51 on marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covermart.functions.columns import AGE_BAND_VALUES
from covermart.operators.checks import Check, run_checks
from covermart.plans.star import StarSchema

# Documented policy statuses for the accepted-values check ('Lapsed' is not among them).
DOCUMENTED_POLICY_STATUSES = ["Active", "Cancelled", "Expired", "Pending"]


def _key(layer: str, table: str, column: str) -> list[Check]:
    return [Check(layer, table, "unique", column), Check(layer, table, "not_null", column)]


def _foreign_key(layer: str, table: str, column: str, parent: str, parent_field: str) -> list[Check]:
    return [
        Check(layer, table, "not_null", column),
        Check(layer, table, "relationships", column, parent, parent_field),
    ]


def _not_null(layer: str, table: str, *columns: str) -> list[Check]:
    return [Check(layer, table, "not_null", c) for c in columns]


def _expression(layer: str, table: str, predicate: str, scope: str | None = None) -> Check:
    return Check(layer, table, "expression", predicate, scope=scope)


SOURCE_CHECKS = [
    *_key("sources", "raw_customers", "customer_id"),
    *_not_null("sources", "raw_customers", "customer_name"),
    *_key("sources", "raw_policies", "policy_id"),
    *_key("sources", "raw_policies", "policy_number"),
    *_foreign_key("sources", "raw_policies", "customer_id", "raw_customers", "customer_id"),
    *_key("sources", "raw_claims", "claim_id"),
    *_key("sources", "raw_claims", "claim_number"),
    *_foreign_key("sources", "raw_claims", "policy_id", "raw_policies", "policy_id"),
    *_key("sources", "raw_transactions", "transaction_id"),
    *_foreign_key("sources", "raw_transactions", "policy_id", "raw_policies", "policy_id"),
]

STAGING_CHECKS = [
    *_key("staging", "stg_customers", "customer_id"),
    *_not_null("staging", "stg_customers", "customer_name"),
    *_key("staging", "stg_policies", "policy_id"),
    *_key("staging", "stg_policies", "policy_number"),
    *_foreign_key("staging", "stg_policies", "customer_id", "stg_customers", "customer_id"),
    *_not_null("staging", "stg_policies", "policy_type", "policy_status"),
    *_key("staging", "stg_claims", "claim_id"),
    *_key("staging", "stg_claims", "claim_number"),
    *_foreign_key("staging", "stg_claims", "policy_id", "stg_policies", "policy_id"),
    *_not_null("staging", "stg_claims", "claim_status"),
    *_key("staging", "stg_transactions", "transaction_id"),
    *_foreign_key("staging", "stg_transactions", "policy_id", "stg_policies", "policy_id"),
    *_not_null("staging", "stg_transactions", "transaction_type", "transaction_status"),
]

MART_CHECKS = [
    *_key("marts", "dim_customers", "customer_id"),
    *_not_null("marts", "dim_customers", "age_band"),
    Check("marts", "dim_customers", "accepted_values", "age_band", values=tuple(AGE_BAND_VALUES)),
    *_key("marts", "dim_dates", "date_day"),
    *_key("marts", "fct_policies", "policy_id"),
    *_key("marts", "fct_policies", "policy_number"),
    *_foreign_key("marts", "fct_policies", "customer_id", "dim_customers", "customer_id"),
    *_not_null("marts", "fct_policies", "policy_type", "policy_status", "is_active_policy"),
    _expression("marts", "fct_policies", "coverage_amount >= 0"),
    _expression("marts", "fct_policies", "annual_premium_amount >= 0"),
    *_key("marts", "fct_claims", "claim_id"),
    *_key("marts", "fct_claims", "claim_number"),
    *_foreign_key("marts", "fct_claims", "policy_id", "fct_policies", "policy_id"),
    *_foreign_key("marts", "fct_claims", "customer_id", "dim_customers", "customer_id"),
    *_not_null("marts", "fct_claims", "claim_status", "claim_date", "is_settled_claim"),
    _expression("marts", "fct_claims", "claim_amount >= 0"),
    _expression("marts", "fct_claims", "settlement_amount >= 0"),
    _expression(
        "marts", "fct_claims", "settlement_date >= claim_date", scope="settlement_date is not null"
    ),
    *_key("marts", "fct_policy_summary", "policy_id"),
    *_key("marts", "fct_policy_summary", "policy_number"),
    *_foreign_key("marts", "fct_policy_summary", "customer_id", "dim_customers", "customer_id"),
    *_not_null("marts", "fct_policy_summary", "policy_type", "policy_status", "is_active_policy"),
    *_key("marts", "fct_transactions", "transaction_id"),
    *_foreign_key("marts", "fct_transactions", "policy_id", "fct_policies", "policy_id"),
    *_foreign_key("marts", "fct_transactions", "customer_id", "dim_customers", "customer_id"),
    *_not_null(
        "marts",
        "fct_transactions",
        "transaction_type",
        "transaction_status",
        "transaction_date",
        "is_completed_transaction",
    ),
    _expression(
        "marts",
        "fct_transactions",
        "transaction_amount >= 0",
        scope="transaction_type = 'Premium Payment'",
    ),
]

WAREHOUSE_CHECKS = SOURCE_CHECKS + STAGING_CHECKS + MART_CHECKS


def star_tables(star: StarSchema) -> dict[str, DataFrame]:
    """Every checked table of a star schema, by name."""
    return {
        "raw_customers": star.raw.customers,
        "raw_policies": star.raw.policies,
        "raw_claims": star.raw.claims,
        "raw_transactions": star.raw.transactions,
        "stg_customers": star.stg_customers,
        "stg_policies": star.stg_policies,
        "stg_claims": star.stg_claims,
        "stg_transactions": star.stg_transactions,
        "dim_customers": star.dim_customers,
        "dim_dates": star.dim_dates,
        "fct_policies": star.fct_policies,
        "fct_claims": star.fct_claims,
        "fct_transactions": star.fct_transactions,
        "fct_policy_summary": star.fct_policy_summary,
    }


def run_warehouse_checks(
    spark: SparkSession, tables: dict[str, DataFrame], layer: str | None = None
) -> DataFrame:
    """All 94 warehouse checks (or one layer's) over the given tables."""
    return run_checks(spark, tables, WAREHOUSE_CHECKS, layer)
