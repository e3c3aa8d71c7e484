"""Trusted marts: only sound rows get in, and only checked marts get out.

All customers, policies, claims and payments below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from covermart import jobs
from covermart.operators.checks import Check
from covermart.plans import trusted
from covermart.plans.refresh import MARTS, current_run
from covermart.sources.raw import CLAIMS_EXPORT
from covermart.sources.schemas import RAW_SCHEMAS
from tests.conftest import data_dir

NOON = dt.datetime(2024, 1, 1, 12)


def _policy(policy_id, customer_id, premium="1000"):
    return {"policy_id": policy_id, "customer_id": customer_id, "policy_number": f"P-{policy_id}", "policy_type": "Auto",
        "policy_status": "Active", "policy_start_date": "2020-01-01", "coverage_amount": "50000", "annual_premium": premium}


def _claim(claim_id, policy_id, paid="400", settled="2020-03-01"):
    return {"claim_id": claim_id, "policy_id": policy_id, "claim_number": f"C-{claim_id}", "claim_date": "2020-02-01",
        "claim_category": "Collision", "claim_amount": "500", "claim_status": "Settled", "settlement_date": settled,
        "settlement_amount": paid, "days_to_settlement": "29.0"}


def _payment(transaction_id, policy_id, amount, kind="Premium Payment"):
    return {"transaction_id": transaction_id, "policy_id": policy_id, "transaction_date": "2020-01-05",
        "transaction_type": kind, "transaction_amount": amount, "transaction_status": "Completed"}


def _change(seq, op, claim):
    return claim | {"change_seq": seq, "change_op": op, "updated_at": NOON + dt.timedelta(hours=seq)}


def _export(*claims):
    lines = [CLAIMS_EXPORT, *([str(c.get(name, "")) for name in CLAIMS_EXPORT] for c in claims)]
    return "\n".join(",".join(line) for line in lines)


def _source(spark, folder: str, **more) -> str:
    customers = [{"customer_id": 1, "customer_name": "Ann"}, {"customer_id": 2}, {"customer_id": 3, "customer_name": "Bo"}]
    tables = {
        "raw_customers": customers,
        "raw_policies": [_policy(10, 1), _policy(11, 2), _policy(12, 1, premium="-1"), _policy(13, 3), _policy(13, 3)],
        "raw_claims": [_claim(100, 10), _claim(100, 10), _claim(101, 12), _claim(102, 13, settled="2020-01-01"), _claim(106, 13)],
        "raw_transactions": [_payment(1, 10, "100"), _payment(2, 10, "-100"), _payment(3, 13, "-20", "Adjustment"), _payment(4, 11, "70")],
        "claim_updates": [_change(1, "upsert", _claim(100, 10, paid="300")), _change(2, "delete", _claim(106, 13)), _change(3, "upsert", _claim(105, 13))],
    } | more
    for name, rows in tables.items():
        fields = RAW_SCHEMAS[name].fieldNames()
        spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    files = [(1, "a.csv", _export(_claim(103, 10), _claim(104, 11))), (2, "b.csv", _export(_claim(103, 10)))]
    spark.createDataFrame(files, "file_id long, file_name string, content string").write.parquet(f"{folder}/raw_claims_csv.parquet")
    return folder


def test_sound_rows_of_all_sources_make_the_marts(spark, scratch):
    source, root = _source(spark, f"{scratch}/in"), f"{scratch}/wh"
    marts = trusted.refresh_trusted_marts(spark, source, root)
    summary = {r.policy_id: r for r in marts["fct_policy_summary"].collect()}
    told = {k: (r.claim_count, r.total_settlement_paid, r.transaction_count, r.total_net_premium_collected) for k, r in summary.items()}
    assert told == {10: (2, Decimal(700), 1, Decimal(100)), 13: (1, Decimal(400), 1, Decimal(-20))}
    build = current_run(spark, root)["build_dir"]
    rejected = lambda name: {(r[0], r.reason) for r in spark.read.parquet(f"{build}/rejected/{name}").collect()}
    assert rejected("stg_customers") == {(2, "missing_value")}
    assert rejected("stg_policies") == {(11, "unknown_parent"), (12, "invalid_value"), (13, "repeat")}
    assert rejected("stg_claims") == {(101, "unknown_parent"), (102, "invalid_value"), (103, "repeat"), (104, "unknown_parent")}
    assert rejected("stg_transactions") == {(2, "invalid_value"), (4, "unknown_parent")}


def test_failed_check_leaves_the_previous_marts(spark, scratch, monkeypatch):
    root = f"{scratch}/wh"
    trusted.refresh_trusted_marts(spark, _source(spark, f"{scratch}/in"), root)
    before = current_run(spark, root)
    source = _source(spark, f"{scratch}/later", raw_policies=[_policy(10, 1)])
    known = Check("marts", "fct_policies", "accepted_values", "policy_type", values=("Home",))
    with monkeypatch.context() as patch:
        patch.setattr(trusted, "MART_CHECKS", [*trusted.MART_CHECKS, known])
        with pytest.raises(trusted.ChecksFailed, match="accepted_values policy_type"):
            trusted.refresh_trusted_marts(spark, source, root)
        assert current_run(spark, root) == before
    marts = trusted.refresh_trusted_marts(spark, source, root)  # the failed run is built anew
    assert current_run(spark, root) != before and marts["fct_policy_summary"].count() == 1


def test_totals_add_up_to_the_accepted_rows(spark):
    summary = jobs.trusted_marts_refresh(spark, data_dir("odd"))
    build = current_run(spark, f"{jobs.warehouse_root(spark)}/trusted")["build_dir"]
    rows = lambda name: spark.read.parquet(f"{build}/{name}").count()
    sums = summary.selectExpr("count(*)", "count(distinct policy_id)", "count(customer_id)", "sum(claim_count)", "sum(transaction_count)").first()
    policies = rows("staging/stg_policies")
    assert tuple(sums) == (policies, policies, policies, rows("staging/stg_claims"), rows("staging/stg_transactions"))
    assert policies > 0 and all(rows(f"marts/{name}") > 0 for name in MARTS)


def test_current_claims_are_worked_out_once(spark, scratch):
    claims = trusted.staged_sources(spark, _source(spark, scratch))["stg_claims"]
    assert "Exchange" not in claims._jdf.queryExecution().executedPlan().toString()
