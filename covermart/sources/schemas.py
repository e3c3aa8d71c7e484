"""Declared schemas of the raw exports.

The exports arrive as a CSV export would: ids are 64-bit integers, the change
feed carries a UTC timestamp, and every other column is text exactly as
exported (amounts, dates and day counts included). Staging does all typing, so
nothing here is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
TEXT = T.StringType()

RAW_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", ID),
        T.StructField("customer_name", TEXT),
        T.StructField("state", TEXT),
        T.StructField("age", T.IntegerType()),
        T.StructField("customer_segment", TEXT),
    ]
)

RAW_POLICIES = T.StructType(
    [
        T.StructField("policy_id", ID),
        T.StructField("customer_id", ID),
        T.StructField("policy_number", TEXT),
        T.StructField("policy_type", TEXT),
        T.StructField("coverage_amount", TEXT),
        T.StructField("annual_premium", TEXT),
        T.StructField("policy_start_date", TEXT),
        T.StructField("policy_status", TEXT),
    ]
)

# The ten claim columns shared by raw_claims and the claim change feed.
_CLAIM_STATE = [
    T.StructField("policy_id", ID),
    T.StructField("claim_number", TEXT),
    T.StructField("claim_date", TEXT),
    T.StructField("claim_category", TEXT),
    T.StructField("claim_amount", TEXT),
    T.StructField("claim_status", TEXT),
    T.StructField("settlement_date", TEXT),
    T.StructField("settlement_amount", TEXT),
    T.StructField("days_to_settlement", TEXT),
]

RAW_CLAIMS = T.StructType([T.StructField("claim_id", ID), *_CLAIM_STATE])

RAW_TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", ID),
        T.StructField("policy_id", ID),
        T.StructField("transaction_date", TEXT),
        T.StructField("transaction_type", TEXT),
        T.StructField("transaction_amount", TEXT),
        T.StructField("transaction_status", TEXT),
    ]
)

CLAIM_UPDATES = T.StructType(
    [
        T.StructField("change_seq", ID),
        T.StructField("claim_id", ID),
        *_CLAIM_STATE,
        T.StructField("change_op", TEXT),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_policies": RAW_POLICIES,
    "raw_claims": RAW_CLAIMS,
    "raw_transactions": RAW_TRANSACTIONS,
    "claim_updates": CLAIM_UPDATES,
}

# The four tables the warehouse is built from (the change feed is applied later).
WAREHOUSE_SOURCES = ("raw_customers", "raw_policies", "raw_claims", "raw_transactions")
