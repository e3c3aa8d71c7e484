"""Answers worked out by hand for a tiny book of business, invented for this test.

Policy 10 was exported twice (with another status), one policy has no holder, and
one claim names a policy that does not exist.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from covermart import jobs
from covermart.sources.raw import CLAIMS_EXPORT, read_claims_exports
from covermart.sources.schemas import RAW_SCHEMAS

D = dt.date
CUSTOMERS = [(1, "Ana Ruiz", "CA", 30, "Standard"), (2, "Bo Lind", "NY", 50, "High Value")]
POLICIES = [
    (10, 1, "P-10", "Auto", "1000", "100", "2020-01-15", "Active"),
    (10, 1, "P-10", "Auto", "1000", "100", "2020-01-15", "Lapsed"),
    (20, 2, "P-20", "Home", "5000", "200", "2021-03-01", "Cancelled"),
    (30, None, "P-30", "Auto", "1000", "0", "2019-06-01", None),
]
CLAIMS = [
    (1, 10, "C-1", "2021-01-10", "Theft", "50", "Settled", "2021-02-20", "40", "41.0"),
    (2, 10, "C-2", "2021-03-05", "Theft", "100", "Open", None, None, None),
    (3, 20, "C-3", "2021-03-20", "Property", "80", "Denied", "2021-04-01", "0", "12"),
    (4, 99, "C-4", "2020-12-31", "Theft", "60", "Pending", None, None, None),
]
TRANSACTIONS = [
    (1, 10, "2021-01-05", "Premium Payment", "100", "Completed"),
    (2, 10, "2021-02-05", "Refund", "-30", "Completed"),
    (3, 20, "2021-02-06", "Premium Payment", "-5", "Failed"),
    (4, None, "2021-02-07", "Adjustment", "7", "Completed"),
]
AT = lambda day: dt.datetime(2021, 5, day, tzinfo=dt.timezone.utc)


def change(seq, claim, amount, status, op, day):
    own = (claim, 10, f"C-{claim}", "2021-03-05", "Theft", "100", status, "2021-05-01" if amount else None, amount, None)
    return (seq, *own, op, AT(day))


# Claim 2: two changes of one moment; claim 3: deleted, then an older change arrives late; claim 7 is new.
CHANGES = [
    change(1, 2, "90", "Settled", "upsert", 10),
    change(2, 2, "95", "Settled", "upsert", 10),
    change(3, 3, None, None, "delete", 5),
    change(4, 3, "1", "Settled", "upsert", 4),
    change(5, 7, None, "Open", "upsert", 1),
    change(5, 7, None, "Open", "upsert", 1),
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("book")
    tables = {
        "raw_customers": CUSTOMERS,
        "raw_policies": POLICIES,
        "raw_claims": CLAIMS,
        "raw_transactions": TRANSACTIONS,
        "claim_updates": CHANGES,
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows(df):
    plain = lambda x: float(x) if isinstance(x, Decimal) else x
    return sorted((tuple(map(plain, r)) for r in df.collect()), key=str)


EXPECTED = {
    "claims_aging_report": [("0-30", 1, 100.0), ("31-90", 1, 60.0)],
    "loss_development_by_filing_year": [(D(2021, 1, 1), 1, 1, 40.0, 40.0)],
    "outstanding_liability_by_category": [("Property", 0, 0.0, None, None), ("Theft", 2, 160.0, 0.8, 128.0)],
    "collections_by_month_and_type": [
        (D(2021, 1, 1), "Auto", 1, 100.0, 0.0, 0.0, 100.0),
        (D(2021, 2, 1), "Auto", 1, 0.0, 0.0, -30.0, -30.0),
        (D(2021, 2, 1), "Home", 1, 0.0, 0.0, 0.0, 0.0),
        (D(2021, 2, 1), None, 1, 0.0, 7.0, 0.0, 7.0),
    ],
    "policy_attrition_by_start_year": [
        (D(2019, 1, 1), 1, 0, 0, 0, 0.0),
        (D(2020, 1, 1), 1, 1, 0, 0, 1.0),
        (D(2021, 1, 1), 1, 0, 1, 0, 1.0),
    ],
    "cash_loss_ratio_by_year": [(2021, "Auto", 70.0, 40.0, 40 / 70), (2021, None, 7.0, 0.0, 0.0)],
    "open_claims_by_month_end": [
        (D(2020, 12, 31), 1, 0, 1, 60.0),
        (D(2021, 1, 31), 1, 0, 2, 110.0),
        (D(2021, 2, 28), 0, 1, 1, 60.0),
        (D(2021, 3, 31), 2, 0, 3, 240.0),
    ],
    "premium_to_claims_lag_by_type": [("Auto", 2, 1, 361, 361, 361, 361.0), ("Home", 1, 1, 19, 19, 19, 19.0)],
    # Claims and payments of policy 10 count once per policy row here, as in the facts.
    "claims_by_weekday": [("Friday", 2, 0), ("Saturday", 1, 0), ("Sunday", 2, 2), ("Thursday", 1, 0)],
    "transactions_by_calendar_month": [("2021-01", False, 2, 200.0), ("2021-02", False, 2, -60.0), ("2021-02", True, 2, 7.0)],
    "facts_outside_calendar": [
        ("fct_claims", "claim_date", 6, 0, 0, 0),
        ("fct_claims", "settlement_date", 6, 0, 0, 3),
        ("fct_policies", "policy_start_date", 4, 0, 0, 0),
        ("fct_transactions", "transaction_date", 6, 0, 0, 0),
    ],
    "loss_ratio_by_policy_type": [("Auto", 3, 200.0, 160.0, 0.8), ("Home", 1, 200.0, 0.0, 0.0)],
    "reconcile_loss_ratio_routes": None,
    "check_unique": [("P-10", 2)],
    "check_accepted_values": [("Lapsed", 1)],
    "check_expression": [],
}


@pytest.mark.parametrize("name", [n for n, e in EXPECTED.items() if e is not None])
def test_report_gives_the_hand_worked_answer(spark, source, name):
    assert rows(getattr(jobs, name)(spark, source)) == sorted(EXPECTED[name], key=str)


def test_both_loss_ratio_routes_agree(spark, source):
    assert all(r.agrees for r in jobs.reconcile_loss_ratio_routes(spark, source).collect())


def test_checks_return_the_violating_rows(spark, source):
    assert [r.policy_id for r in jobs.check_not_null(spark, source).collect()] == [30]
    assert [r.claim_id for r in jobs.check_relationship(spark, source).collect()] == [4]
    assert [r.transaction_id for r in jobs.check_expression_where(spark, source).collect()] == [3]


def test_one_layer_of_the_audit(spark, source):
    every = jobs.run_checks(spark, source)
    assert every.count() == 94
    layer = jobs.run_checks(spark, source, layer="staging")
    assert layer.count() == 24 and {r.layer for r in layer.collect()} == {"staging"}
    assert rows(layer) == rows(every.where("layer = 'staging'"))
    failures = {(r.table_name, r.check_name, r.column_name): r.failures for r in layer.collect()}
    assert failures["stg_policies", "unique", "policy_id"] == 1


def test_top_policies(spark, source):
    top = jobs.top_policies_by_transaction_count(spark, source).collect()
    assert [(r["rank"], r.policy_id, r.transaction_count, round(r.share, 4)) for r in top] == [(1, 10, 4, 0.6667), (2, 20, 1, 0.1667)]


def test_changes_are_merged_once_and_for_all(spark, source):
    expected = [(1, "Settled", 40.0), (2, "Settled", 95.0), (4, "Pending", None), (7, "Open", None)]
    for _ in range(2):
        merged = jobs.merge_claim_updates(spark, source).select("claim_id", "claim_status", "settlement_amount")
        assert rows(merged) == expected


def test_claim_versions(spark, source):
    found = jobs.claim_history(spark, source).select("change_seq", "claim_id", "settlement_amount", "is_current", "valid_to")
    ended = {r.change_seq: r.valid_to.day for r in found.collect() if r.valid_to}
    assert rows(found.drop("valid_to")) == [(2, 2, 95.0, True), (4, 3, 1.0, False), (5, 7, None, True)]
    assert ended == {4: 5}


def test_claims_exports_take_long_fields(spark):
    words = "water damage, " * 100_000
    text = ",".join(CLAIMS_EXPORT) + "\n1,2,,,,,,,,,\"" + words + "\"\n"
    files = spark.createDataFrame([(1, "long.csv", text)], "file_id long, file_name string, content string")
    assert read_claims_exports(files).first().loss_description == words


def test_claims_exports_keep_quoted_text(spark, tmp_path):
    header = "claim_id,policy_id,claim_number,claim_date,claim_category,claim_amount,claim_status,settlement_date,settlement_amount,days_to_settlement,loss_description"
    texts = [
        header + '\r\n1,10,C-1,2021-01-01,Theft,5.0,"Settled ",,"",n/a,"hit a ""wall"", then\r\nfled \\ "\r\n2,,C-2,,,,,,,,',
        ",".join(f'"{c}"' for c in header.split(",")) + "\n",
    ]
    files = [(i, f"claims_{i}.csv", t) for i, t in enumerate(texts)]
    schema = "file_id long, file_name string, content string"
    spark.createDataFrame(files, schema).write.parquet(f"{tmp_path}/raw_claims_csv.parquet")
    found = {r.claim_id: tuple(r) for r in jobs.load_claims_csv(spark, str(tmp_path)).collect()}
    assert found[1] == (1, 10, "C-1", "2021-01-01", "Theft", "5.0", "Settled ", None, None, "n/a", 'hit a "wall", then\r\nfled \\ ')
    assert found[2] == (2, None, "C-2", *[None] * 8) and len(found) == 2
    for k, bad in enumerate([header.replace("claim_id", "id") + "\n", header + "\n1,2,3\n"]):
        spark.createDataFrame([(9, "bad.csv", bad)], schema).write.parquet(f"{tmp_path}/bad{k}/raw_claims_csv.parquet")
        with pytest.raises(Exception, match="bad.csv"):
            jobs.load_claims_csv(spark, f"{tmp_path}/bad{k}").collect()


def test_quarantine_gives_the_first_reason(spark, source):
    found = rows(jobs.quarantine_source_rows(spark, source))
    assert found == sorted(
        [("raw_policies", 10, "duplicate_key")] * 2
        + [("raw_policies", 30, "missing_value"), ("raw_transactions", 4, "missing_value")]
        + [("raw_claims", i, "unknown_parent") for i in (1, 2, 4)]
        + [("raw_transactions", i, "unknown_parent") for i in (1, 2)],
        key=str,
    )


def test_accepted_rows_pass_every_source_check(spark):
    from covermart.plans.quality import run_warehouse_checks
    from covermart.plans.quarantine import split_sources
    from covermart.plans.star import StarSchema
    from tests.conftest import data_dir

    raw = StarSchema.from_source_dir(spark, data_dir("odd")).raw
    tables = {f"raw_{n}": getattr(raw, n) for n in ("customers", "policies", "claims", "transactions")}
    split = split_sources(tables)
    for name, s in split.items():
        assert s.accepted.count() + s.quarantined.count() == tables[name].count()
    accepted = {name: s.accepted for name, s in split.items()}
    assert all(r.passed for r in run_warehouse_checks(spark, accepted, layer="sources").collect())
    assert accepted["raw_transactions"].count() > 0


def test_metric_extract_equals_the_single_metrics(spark, source):
    from covermart.plans.metrics import METRICS, query_metrics
    from covermart.plans.star import StarSchema

    star = StarSchema.from_source_dir(spark, source)
    extract = {tuple(r)[:3]: r.metric_value for r in jobs.metric_extract_from_marts(spark, source).collect()}
    totals = query_metrics(star, list(METRICS)).first()
    assert {m: extract[m, "ALL", None] for m in METRICS} == {m: None if totals[m] is None else float(totals[m]) for m in METRICS}
    text = lambda v: str(v).lower() if isinstance(v, bool) else v
    for metric, slices in {
        "loss_ratio": ["policy__policy_type"],
        "active_policies": ["policy__policy_type", "policy__policy_status"],
        "claim_count": ["policy__policy_type", "claim__is_settled_claim"],
        "average_time_to_claim_settlement": ["claim__claim_category", "policy__age_band"],
    }.items():
        for name in slices:
            expected = {text(r[0]): float(r[1]) for r in query_metrics(star, [metric], [name]).collect()}
            assert {k[2]: v for k, v in extract.items() if k[:2] == (metric, name)} == expected, (metric, name)
