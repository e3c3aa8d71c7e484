"""The published layers can be queried by name from other sessions, and their columns are described."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from covermart import jobs
from covermart.plans.refresh import STAGING
from covermart.plans.star import StarSchema
from covermart.sources.layers import publish_layers
from covermart.sources.publish import WAREHOUSE_DIR_CONF
from covermart.sources.schemas import RAW_SCHEMAS
from tests.conftest import data_dir


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(autouse=True)
def warehouse(spark, scratch):
    spark.conf.set(WAREHOUSE_DIR_CONF, scratch)
    yield
    spark.conf.unset(WAREHOUSE_DIR_CONF)
    for layer in ("staging", "marts", "raw"):
        spark.sql(f"drop database if exists {layer} cascade")


def test_new_sessions_read_the_latest_refresh(spark):
    for name in ("sf0.001", "odd"):
        jobs.publish_layer_catalog(spark, data_dir(name))
        other = spark.newSession()
        star = StarSchema.from_source_dir(spark, data_dir(name))
        for view in STAGING:
            expected = getattr(star, view)
            found = other.table(f"staging.{view}")
            assert [f.simpleString() for f in found.schema] == [f.simpleString() for f in expected.schema]
            assert _rows(found) == _rows(expected)
        assert _rows(other.table("marts.fct_policy_summary")) == _rows(star.fct_policy_summary)


def test_catalog_describes_every_column(spark):
    found = jobs.publish_layer_catalog(spark, data_dir("odd")).collect()
    assert Counter((r.layer, r.object_type) for r in {(r.table_name): r for r in found}.values()) == {
        ("raw", "table"): 4, ("staging", "view"): 4, ("marts", "table"): 6
    }
    for table in {(r.layer, r.table_name) for r in found}:
        rows = spark.table(".".join(table)).cache()
        own = {r.column_name: r for r in found if (r.layer, r.table_name) == table}
        assert {c: r.data_type for c, r in own.items()} == dict(rows.dtypes)
        nulls, distinct = (rows.agg(*[f(c).alias(c) for c in own]).first() for f in (lambda c: F.count_if(F.col(c).isNull()), F.count_distinct))
        for c, r in own.items():
            assert (r.row_count, r.null_count) == (rows.count(), nulls[c])
            assert abs(r.distinct_count - distinct[c]) <= max(1, 0.1 * distinct[c])


def test_text_that_is_no_date_fails_the_query(spark, scratch):
    paths = {}
    for name, schema in RAW_SCHEMAS.items():
        row = tuple("soon" if f.name == "claim_date" else None for f in schema)
        paths["raw", name] = f"{scratch}/{name}"
        spark.createDataFrame([row], schema).write.parquet(paths["raw", name])
    publish_layers(spark, paths, f"{scratch}/it's here")
    assert spark.table("staging.stg_policies").count() == 1
    with pytest.raises(PySparkException, match="cannot convert claim_date"):
        spark.table("staging.stg_claims").collect()
