"""Approximate statistics stay within their stated error; the denial score
learns a planted pattern; invalid metric slices are refused."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from covermart import jobs
from covermart.plans import denial_model, estimates
from covermart.plans.metrics import InvalidSlice, query_metrics
from covermart.plans.star import StarSchema
from tests.conftest import data_dir


def test_quantiles_are_group_values_within_one_percent_rank(spark):
    star = StarSchema.from_source_dir(spark, data_dir("odd"))
    got = {r.claim_category: r for r in estimates.settlement_days_quantiles(star.fct_claims).collect()}
    days = (
        star.fct_claims.where(F.col("is_settled_claim") & F.col("days_to_settlement").isNotNull())
        .select("claim_category", "days_to_settlement")
        .collect()
    )
    groups: dict = {}
    for category, d in days:
        groups.setdefault(category, []).append(d)
    assert set(groups) == set(got)
    for category, values in groups.items():
        values.sort()
        n = len(values)
        assert got[category].settled_claim_count == n
        for q, reported in [(0.5, got[category].p50_days), (0.9, got[category].p90_days), (0.99, got[category].p99_days)]:
            assert reported in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == reported]
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_distinct_claimants_within_five_percent(spark):
    star = StarSchema.from_source_dir(spark, data_dir("sf0.01"))
    approx = estimates.distinct_claimants_by_month(star.fct_claims)
    exact = (
        star.fct_claims.where(F.col("customer_id").isNotNull())
        .groupBy(F.trunc("claim_date", "month").alias("claim_month"))
        .agg(F.count_distinct("customer_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    )
    joined = approx.join(exact, approx.claim_month.eqNullSafe(exact.claim_month)).collect()
    assert len(joined) == approx.count() == exact.count()
    for r in joined:
        assert r.claim_count == r.n
        assert abs(r.distinct_customers - r.exact) <= 0.05 * r.exact


def _share_of_pairs_in_order(scored) -> float:
    """How often a denied claim scores above a settled one; ties count half."""
    denied, settled = ([r.denial_score for r in scored if r.outcome == o] for o in ("Denied", "Settled"))
    return sum((d > s) + (d == s) / 2 for d in denied for s in settled) / (len(denied) * len(settled))


def test_denial_scores_are_held_out_and_calibrated(spark):
    scored = jobs.claim_denial_model(spark, data_dir("sf0.01")).collect()
    assert len({r.claim_id for r in scored}) == len(scored)
    assert all(0.0 <= r.denial_score <= 1.0 for r in scored)
    assert _share_of_pairs_in_order(scored) >= 0.78
    decided = [r for r in scored if r.outcome]
    denied = sum(r.outcome == "Denied" for r in decided)
    assert abs(sum(r.denial_score for r in decided) - denied) <= 0.02 * len(decided)


def test_denial_score_learns_a_planted_pattern(spark):
    # Made-up claims: thefts are mostly denied, other categories rarely.
    rng = random.Random(11)
    claims = []
    for i in range(900):
        category = "Theft" if i % 3 == 0 else "Property"
        status = "Denied" if rng.random() < (0.85 if category == "Theft" else 0.1) else "Settled"
        claims.append((i, i % 20, category, "Open" if i % 10 == 0 else status, None, None))
    claims += [(1, None, None, "Open", None, None), (2, 2, "Theft", "Denied", None, None), (2, 2, "Theft", "Settled", None, None)]
    fields = "claim_id long, policy_id long, claim_category string, claim_status string, claim_amount decimal(18,2), claim_date date"
    none = {
        "policies": "policy_id long, customer_id long, policy_type string, coverage_amount double, annual_premium_amount double, policy_start_date date",
        "customers": "customer_id long, age int, customer_segment string, state_code string",
        "intake": "claim_id long, loss_date string, report_channel string, premium_days_overdue string, documents string, statement string",
    }
    others = [spark.createDataFrame([], schema) for schema in none.values()]
    features = denial_model.claim_features(spark.createDataFrame(claims, fields), *others)
    scored = denial_model.score_claims(features).collect()
    outcome = {r.claim_id: r.outcome for r in scored}
    assert len(scored) == 900 and outcome[2] is None and outcome[1] in ("Denied", "Settled") and outcome[10] is None
    assert _share_of_pairs_in_order(scored) > 0.8
    undecided = denial_model.score_claims(features.where("outcome is null")).collect()
    assert {r.denial_score for r in undecided} == {0.5}


def test_policy_metrics_refuse_claim_dimensions(spark):
    star = StarSchema.from_source_dir(spark, data_dir("sf0.001"))
    with pytest.raises(InvalidSlice):
        query_metrics(star, ["total_annual_premium"], ["claim__claim_category"])
    with pytest.raises(InvalidSlice):
        query_metrics(star, ["loss_ratio", "claim_count"], ["claim__claim_status"])
    with pytest.raises(InvalidSlice):
        query_metrics(star, ["claim_count"], ["customer__state_code"])
    assert query_metrics(star, ["claim_count"], ["claim__claim_status"]).count() > 0


def test_sliced_metrics_add_up_to_the_total(spark):
    star = StarSchema.from_source_dir(spark, data_dir("odd"))
    total = query_metrics(star, ["policy_count", "claim_count", "total_annual_premium"]).first()
    by_type = query_metrics(star, ["policy_count", "claim_count", "total_annual_premium"], ["policy__policy_type"])
    sums = by_type.agg(F.sum("policy_count"), F.sum("total_annual_premium")).first()
    assert (sums[0], sums[1]) == (total.policy_count, total.total_annual_premium)
    by_category = query_metrics(star, ["claim_count"], ["claim__claim_category"]).agg(F.sum("claim_count")).first()[0]
    assert by_category == total.claim_count
