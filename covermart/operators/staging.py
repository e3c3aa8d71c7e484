"""Staging: typed one-to-one projections of the raw exports.

Each keeps every raw row (repeats included), renames a few columns and converts
text to its type. Nothing is trimmed, re-cased, corrected, filtered or
de-duplicated, and a non-NULL value that cannot be converted fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermart.functions.casts import strict_date, strict_decimal, strict_int_from_text


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """customer_id, customer_name, state_code (the raw state, unchanged), age, customer_segment."""
    return raw_customers.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("customer_name").cast("string").alias("customer_name"),
        F.col("state").cast("string").alias("state_code"),
        F.col("age").cast("int").alias("age"),
        F.col("customer_segment").cast("string").alias("customer_segment"),
    )


def stg_policies(raw_policies: DataFrame) -> DataFrame:
    """Policies with money as ``decimal(18,2)`` and the start date as a date."""
    return raw_policies.select(
        F.col("policy_id").cast("bigint").alias("policy_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("policy_number"),
        F.col("policy_type"),
        F.col("policy_status"),
        strict_decimal("coverage_amount").alias("coverage_amount"),
        strict_decimal("annual_premium").alias("annual_premium_amount"),
        strict_date("policy_start_date").alias("policy_start_date"),
    )


def stg_claims(raw_claims: DataFrame, carry: list[str] = ()) -> DataFrame:
    """Claims with typed amounts and dates; the exported day count is copied, never recomputed.

    ``carry`` names extra columns passed through unchanged.
    """
    return raw_claims.select(
        F.col("claim_id").cast("bigint").alias("claim_id"),
        F.col("policy_id").cast("bigint").alias("policy_id"),
        F.col("claim_number"),
        F.col("claim_category"),
        F.col("claim_status"),
        strict_decimal("claim_amount").alias("claim_amount"),
        strict_decimal("settlement_amount").alias("settlement_amount"),
        strict_date("claim_date").alias("claim_date"),
        strict_date("settlement_date").alias("settlement_date"),
        strict_int_from_text("days_to_settlement").alias("days_to_settlement"),
        *carry,
    )


def stg_transactions(raw_transactions: DataFrame, carry: list[str] = ()) -> DataFrame:
    """Transactions with the signed amount as ``decimal(18,2)`` and the date as a date.

    ``carry`` names extra columns passed through unchanged (e.g. a batch name).
    """
    return raw_transactions.select(
        F.col("transaction_id").cast("bigint").alias("transaction_id"),
        F.col("policy_id").cast("bigint").alias("policy_id"),
        F.col("transaction_type"),
        F.col("transaction_status"),
        strict_decimal("transaction_amount").alias("transaction_amount"),
        strict_date("transaction_date").alias("transaction_date"),
        *carry,
    )


STG_CLAIM_COLUMNS = [
    "claim_id",
    "policy_id",
    "claim_number",
    "claim_category",
    "claim_status",
    "claim_amount",
    "settlement_amount",
    "claim_date",
    "settlement_date",
    "days_to_settlement",
]
