"""Edge cases of the marts and reports on small rows built here.

Every input below is made up for the test; ids, names and amounts are invented.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from covermart.operators import dims, facts, rollups, staging
from covermart.operators.checks import Check, run_checks
from covermart.plans import reports
from covermart.plans.star import StarSchema
from covermart.sources.raw import RawTables
from covermart.sources.schemas import RAW_CLAIMS, RAW_CUSTOMERS, RAW_POLICIES, RAW_TRANSACTIONS


def raw(spark, customers=(), policies=(), claims=(), transactions=()):
    return RawTables(
        customers=spark.createDataFrame(list(customers), RAW_CUSTOMERS),
        policies=spark.createDataFrame(list(policies), RAW_POLICIES),
        claims=spark.createDataFrame(list(claims), RAW_CLAIMS),
        transactions=spark.createDataFrame(list(transactions), RAW_TRANSACTIONS),
    )


def policy(pid, cid, status="Active", premium="1000", ptype="Auto", start="2020-01-01"):
    return (pid, cid, f"P-{pid}", ptype, "50000", premium, start, status)


def claim(cid, pid, status="Settled", amount="500", paid="400", days="30.0", category="Collision"):
    settled_on = None if days is None else "2020-02-01"
    return (cid, pid, f"C-{cid}", "2020-01-01", category, amount, status, settled_on, paid, days)


def txn(tid, pid, ttype="Premium Payment", amount="100", status="Completed"):
    return (tid, pid, "2020-01-05", ttype, amount, status)


def test_age_bands(spark):
    ages = [17, 29, 30, 44, 45, 59, 60, None]
    rows = [(i, "x", "CA", a, "Standard") for i, a in enumerate(ages)]
    out = dims.dim_customers(staging.stg_customers(spark.createDataFrame(rows, RAW_CUSTOMERS)))
    bands = [r.age_band for r in out.orderBy("customer_id").collect()]
    assert bands == ["18-29", "18-29", "30-44", "30-44", "45-59", "45-59", "60+", "Unknown"]


def test_active_flag_is_exact(spark):
    rows = [policy(1, 1, "Active"), policy(2, 1, "active"), policy(3, 1, None), policy(4, 1, "Active ")]
    out = facts.fct_policies(staging.stg_policies(spark.createDataFrame(rows, RAW_POLICIES)))
    assert [r.is_active_policy for r in out.orderBy("policy_id").collect()] == [True, False, False, False]


def test_day_counts_cast_and_bad_text_fails(spark):
    good = raw(spark, claims=[claim(1, 1, days="36.0"), claim(2, 1, days=None), claim(3, 1, days="36")])
    days = [r.days_to_settlement for r in staging.stg_claims(good.claims).orderBy("claim_id").collect()]
    assert days == [36, None, 36]
    bad = raw(spark, claims=[claim(1, 1, days="abc")])
    with pytest.raises(PySparkException):
        staging.stg_claims(bad.claims).collect()


def test_bad_money_and_date_fail(spark):
    with pytest.raises(PySparkException):
        staging.stg_policies(spark.createDataFrame([policy(1, 1, premium="12,00")], RAW_POLICIES)).collect()
    with pytest.raises(PySparkException):
        staging.stg_policies(spark.createDataFrame([policy(1, 1, start="01/02/2020")], RAW_POLICIES)).collect()


def test_orphans_and_unknown_holders(spark):
    r = raw(
        spark,
        customers=[(1, "a", "CA", 40, "Standard")],
        policies=[policy(10, 1), policy(11, 99)],
        claims=[claim(100, 10), claim(101, 555), claim(102, None)],
    )
    star = StarSchema(spark, r)
    claims = {row.claim_id: row.customer_id for row in star.fct_claims.collect()}
    assert claims == {100: 1, 101: None, 102: None}
    summary = {row.policy_id: row for row in star.fct_policy_summary.collect()}
    assert summary[11].age_band is None and summary[11].state_code is None
    assert summary[10].age_band == "30-44"


def test_summary_rolls_up_before_joining(spark):
    r = raw(
        spark,
        customers=[(1, "a", "CA", 40, "Standard")],
        policies=[policy(10, 1), policy(11, 1)],
        claims=[claim(1, 10), claim(2, 10), claim(3, 10)],
        transactions=[txn(1, 10), txn(2, 10)],
    )
    rows = {row.policy_id: row for row in StarSchema(spark, r).fct_policy_summary.collect()}
    assert (rows[10].claim_count, rows[10].transaction_count) == (3, 2)
    assert rows[10].total_premium_paid == Decimal("200.00")
    empty = rows[11]
    measures = [
        empty.total_premium_paid,
        empty.total_premium_adjustments,
        empty.total_net_premium_collected,
        empty.transaction_count,
        empty.claim_count,
        empty.settled_claim_count,
        empty.total_claim_amount,
        empty.total_settlement_paid,
    ]
    assert all(m == 0 for m in measures)


def test_transaction_measures_and_customer_totals(spark):
    r = raw(
        spark,
        customers=[(1, "a", "CA", 40, "Standard")],
        policies=[policy(10, 1)],
        claims=[claim(1, 10, status="In Review", paid="100", days=None)],
        transactions=[
            txn(1, 10, "Premium Payment", "100"),
            txn(2, 10, "Adjustment", "-10"),
            txn(3, 10, "Refund", "-20"),
            txn(4, 10, "Premium Payment", "50", "Failed"),
        ],
    )
    star = StarSchema(spark, r)
    s = star.fct_policy_summary.first()
    assert (s.total_premium_paid, s.total_premium_adjustments, s.total_net_premium_collected) == (
        Decimal("100.00"),
        Decimal("-10.00"),
        Decimal("70.00"),
    )
    assert s.transaction_count == 4 and s.total_settlement_paid == 0
    c360 = reports.customer_360(
        star.dim_customers, star.policies_by_customer, star.claims_by_customer, star.transactions_by_customer
    ).first()
    assert c360.total_transaction_amount == Decimal("120.00")
    assert c360.total_settlement_paid == Decimal("100.00")
    by_type = reports.loss_ratio_by_policy_type(star.fct_policies, star.claims_by_policy).first()
    assert by_type.total_settlement_paid == 0


def test_settled_claim_without_days_counts_but_not_in_mean(spark):
    r = raw(
        spark,
        policies=[policy(10, 1)],
        claims=[claim(1, 10, days="10.0"), claim(2, 10, days=None), claim(3, 10, status="Denied", days="99")],
    )
    out = reports.settlement_time_rollup(StarSchema(spark, r).fct_claims).collect()
    collision = [x for x in out if x.claim_category == "Collision"][0]
    assert collision.settled_claim_count == 2
    assert (collision.avg_days_to_settlement, collision.min_days_to_settlement) == (10.0, 10)


def test_rounding_is_half_away_from_zero(spark):
    days = ["1", "2", "2", "2"]  # mean 1.75 -> 1.8
    r = raw(spark, policies=[policy(10, 1)], claims=[claim(i, 10, days=d) for i, d in enumerate(days)])
    out = reports.settlement_time_rollup(StarSchema(spark, r).fct_claims).collect()
    assert [x.avg_days_to_settlement for x in out] == [1.8, 1.8]


def test_zero_premium_ratio_is_null_and_last(spark):
    r = raw(
        spark,
        customers=[(1, "a", "CA", 40, "Standard"), (2, "b", "NY", 40, "Standard"), (3, "c", "TX", 40, "Emerging")],
        policies=[policy(10, 1, premium="0"), policy(11, 2, premium="100")],
        claims=[claim(1, 10), claim(2, 11)],
    )
    star = StarSchema(spark, r)
    rows = reports.customer_360(
        star.dim_customers, star.policies_by_customer, star.claims_by_customer, star.transactions_by_customer
    ).collect()
    assert rows[0].customer_id == 2 and rows[0].customer_loss_ratio == 4.0
    assert [x.customer_loss_ratio for x in rows[1:]] == [None, None]


def test_rollups_on_empty_and_null_labels(spark):
    r = raw(spark, policies=[policy(10, 1, status="Lapsed")])
    star = StarSchema(spark, r)
    assert [tuple(x) for x in reports.active_policy_rollup(star.fct_policies).collect()] == [("ALL", 0)]
    assert [tuple(x) for x in reports.settlement_time_rollup(star.fct_claims).collect()] == [
        ("ALL", 0, None, None, None)
    ]
    r = raw(spark, policies=[policy(10, 1)], claims=[claim(1, 10, category=None)])
    labels = [x.claim_category for x in reports.settlement_time_rollup(StarSchema(spark, r).fct_claims).collect()]
    assert labels == ["ALL", "ALL"]


def test_calendar_attributes(spark):
    spine = dims.date_spine(spark, dt.date(2023, 1, 1), dt.date(2023, 1, 2))
    row = dims.dim_dates(spine).first()
    assert (row.day_name, row.day_of_week, row.is_weekend, row.week_of_year) == ("Sunday", 0, True, 52)
    assert (row.year_number, row.year_month, row.year_quarter, row.month_name) == (2023, "2023-01", "2023-Q1", "January")
    assert dims.dim_dates(dims.date_spine(spark)).count() == 4018


def test_repeated_policy_ids_multiply_claims_in_roll_ups(spark):
    r = raw(
        spark,
        policies=[policy(10, 1), policy(10, 2)],
        claims=[claim(1, 10, paid="400")],
        transactions=[txn(1, 10)],
    )
    star = StarSchema(spark, r)
    staged = {x.policy_id: x for x in star.claims_by_policy.collect()}
    direct = {x.policy_id: x for x in rollups.claims_by_policy(star.fct_claims).collect()}
    assert staged == direct
    assert staged[10].claim_count == 2 and staged[10].total_settlement_paid == Decimal("800.00")
    t_staged = {tuple(x) for x in star.transactions_by_policy.collect()}
    t_direct = {tuple(x) for x in rollups.transactions_by_policy(star.fct_transactions).collect()}
    assert t_staged == t_direct


def test_premium_payment_scope(spark):
    from covermart.operators.checks import check_expression

    r = raw(
        spark,
        policies=[policy(10, 1)],
        transactions=[txn(1, 10, "Adjustment", "-5"), txn(2, 10, "Premium Payment", "-5"), txn(3, 10, "Premium payment", "-5")],
    )
    fct = StarSchema(spark, r).fct_transactions
    bad = check_expression(fct, "transaction_amount >= 0", scope="transaction_type = 'Premium Payment'")
    assert [x.transaction_id for x in bad.collect()] == [2]


def test_headline_metrics_on_empty_inputs_is_one_row(spark):
    from covermart.plans.metrics import query_metrics

    names = [
        "policy_count", "active_policies", "claim_count", "settled_claims",
        "total_annual_premium", "total_settlement_amount", "average_time_to_claim_settlement", "loss_ratio",
    ]
    rows = query_metrics(StarSchema(spark, raw(spark)), names).collect()
    assert len(rows) == 1
    assert tuple(rows[0]) == (0, None, 0, 0, None, None, None, None)


def test_relationship_checks_shuffle_each_key_once(spark):
    children = {"a": [1, 1, 2, 9, 9, None], "b": [9, 8, 3, None]}
    tables = {name: spark.createDataFrame([(k,) for k in keys], "parent long") for name, keys in children.items()}
    tables["p"] = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "id long")
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = run_checks(spark, tables, [Check("", name, "relationships", "parent", "p", "id") for name in children])
        assert {r.table_name: r.failures for r in found.collect()} == {"a": 2, "b": 2}
        plan = found._jdf.queryExecution().sparkPlan().toString()
        planned = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
        assert "SortMergeJoin" in plan and planned.count("hashpartitioning(") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
