"""A refresh publishes whole runs, resumes after a stop and is a no-op when repeated."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from covermart.plans.refresh import current_run, load_raw_sources, published_tables, refresh_warehouse
from covermart.sources.raw import SchemaMismatch, read_raw
from tests.conftest import data_dir


class Stop(Exception):
    """Raised to stop a refresh part-way."""


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_stopped_refresh_resumes_to_the_same_result(spark, scratch):
    source = data_dir("sf0.001")
    clean = refresh_warehouse(spark, source, f"{scratch}/clean")
    expected = _rows(clean)
    assert len(expected) == 14

    root = f"{scratch}/stopped"
    for stop_at in ["raw/raw_claims", "marts/fct_claims", "audit/checks"]:

        def stop(name, stop_at=stop_at):
            if name == stop_at:
                raise Stop(name)

        with pytest.raises(Stop):
            refresh_warehouse(spark, source, root, on_table_written=stop)
        assert current_run(spark, root) is None
        assert published_tables(spark, root) == {}

    written = []
    resumed = refresh_warehouse(spark, source, root, on_table_written=written.append)
    assert _rows(resumed) == expected
    assert written == ["audit/report", "published"]

    again = []
    assert _rows(refresh_warehouse(spark, source, root, on_table_written=again.append)) == expected
    assert again == []
    tables = published_tables(spark, root)
    report = {r.table_name: r.row_count for r in resumed.collect()}
    assert tables["fct_claims"].count() == report["fct_claims"]
    assert spark.read.parquet(f"{root}/_manifests").count() == 1


def test_previous_run_stays_current_until_the_next_publishes(spark, scratch):
    root = f"{scratch}/wh"
    refresh_warehouse(spark, data_dir("sf0.001"), root, run_id="first")
    first = current_run(spark, root)

    def stop(name):
        if name == "marts/fct_transactions":
            raise Stop(name)

    with pytest.raises(Stop):
        refresh_warehouse(spark, data_dir("odd"), root, run_id="second", on_table_written=stop)
    assert current_run(spark, root)["run_id"] == first["run_id"] == "first"
    refresh_warehouse(spark, data_dir("odd"), root, run_id="second")
    assert current_run(spark, root)["run_id"] == "second"


def test_changed_input_is_rebuilt_and_views_switch_on_publishing(spark, scratch):
    import shutil

    import pyarrow.parquet as pq

    from covermart.plans.metrics import query_metrics
    from covermart.plans.refresh import published_star
    from covermart.plans.star import StarSchema

    src, root = f"{scratch}/in", f"{scratch}/wh"
    shutil.copytree(data_dir("sf0.001"), src, copy_function=shutil.copyfile)
    os.chmod(src, 0o755)  # the given folder may be read-only
    refresh_warehouse(spark, src, root)
    premiums = lambda: spark.table("stg_policies").selectExpr("sum(annual_premium_amount)").first()[0]
    before, rows = premiums(), spark.table("stg_policies").count()

    # The same name and row count, but every premium is 1.
    changed = spark.read.parquet(f"{src}/raw_policies.parquet").selectExpr("* except (annual_premium)", "'1' as annual_premium")
    columns = spark.read.parquet(f"{src}/raw_policies.parquet").columns
    pq.write_table(changed.select(*columns).toArrow(), f"{src}/raw_policies.parquet")

    def stop(name):
        if name == "marts/fct_claims":
            raise Stop(name)

    with pytest.raises(Stop):
        refresh_warehouse(spark, src, root, on_table_written=stop)
    assert premiums() == before
    refresh_warehouse(spark, src, root)
    assert premiums() == rows

    # A run that is already published still gives a new session its views.
    for name in ("stg_customers", "stg_policies", "stg_claims", "stg_transactions"):
        spark.catalog.dropTempView(name)
    refresh_warehouse(spark, src, root)
    assert premiums() == rows

    stored, fresh = published_star(spark, root), StarSchema.from_source_dir(spark, src)
    for metrics, by in ((["loss_ratio", "claim_count"], ["policy__policy_type"]), (["settled_claims"], ["metric_time__year"])):
        assert _rows(query_metrics(stored, metrics, by)) == _rows(query_metrics(fresh, metrics, by))


def test_load_raw_sources_counts_every_row(spark, scratch):
    out = {r.table_name: r.row_count for r in load_raw_sources(spark, data_dir("odd"), f"{scratch}/raw").collect()}
    assert set(out) == {"raw_customers", "raw_policies", "raw_claims", "raw_transactions", "claim_updates"}
    assert out["raw_customers"] == spark.read.parquet(f"{data_dir('odd')}/raw_customers.parquet").count()


def test_schema_mismatch_fails_the_load(spark, scratch):
    # A made-up customers file whose age column is text instead of an integer.
    path = f"{scratch}/raw_customers.parquet"
    spark.createDataFrame([(1, "a", "CA", "40", "Standard")], "customer_id long, customer_name string, state string, age string, customer_segment string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_raw(spark, path, "raw_customers")


def test_csv_with_wrong_header_fails(spark, scratch):
    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException

    from covermart.sources.raw import read_raw_csv

    # A made-up customers export whose header names a column the declaration lacks.
    path = f"{scratch}/customers.csv"
    with open(path, "w") as f:
        f.write("customer_id,full_name,state,age,customer_segment\n1,A,CA,40,Standard\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_raw_csv(spark, path, "raw_customers").collect()
    ok = f"{scratch}/ok.csv"
    with open(ok, "w") as f:
        f.write("customer_id,customer_name,state,age,customer_segment\n1, A ,ca ,,standard\n")
    row = read_raw_csv(spark, ok, "raw_customers").first()
    assert tuple(row) == (1, " A ", "ca ", None, "standard")
    quoted = f"{scratch}/quoted.csv"
    with open(quoted, "w") as f:
        f.write('customer_id,customer_name,state,age,customer_segment\n1,"Acme ""Best"" Trust, Inc",CA,40,\n')
    assert read_raw_csv(spark, quoted, "raw_customers").first()[1] == 'Acme "Best" Trust, Inc'
