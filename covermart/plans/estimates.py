"""Approximate statistics with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# percentile_approx keeps a rank error of at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


def settlement_days_quantiles(fct_claims: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of days to settle per claim category.

    Over settled claims with a day count; each percentile is a value present in
    the group, within a rank error of 0.01% of the group size.
    """
    days = F.col("days_to_settlement")
    q = F.percentile_approx(days, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        fct_claims.where(F.col("is_settled_claim") & days.isNotNull())
        .groupBy("claim_category")
        .agg(F.count(F.lit(1)).alias("settled_claim_count"), q.alias("q"))
        .select(
            "claim_category",
            "settled_claim_count",
            F.col("q")[0].cast("int").alias("p50_days"),
            F.col("q")[1].cast("int").alias("p90_days"),
            F.col("q")[2].cast("int").alias("p99_days"),
        )
    )


def distinct_claimants_by_month(fct_claims: DataFrame) -> DataFrame:
    """Estimated distinct customers filing claims per month of filing (about 1% error)."""
    return (
        fct_claims.where(F.col("customer_id").isNotNull())
        .groupBy(F.trunc("claim_date", "month").alias("claim_month"))
        .agg(
            F.count(F.lit(1)).alias("claim_count"),
            F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("distinct_customers"),
        )
    )
