"""Comparing a Spark result with a DuckDB result: names, types and rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

RAW_TABLES = ["raw_customers", "raw_policies", "raw_claims", "raw_transactions", "claim_updates"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{source_dir}/{t}.parquet')")
    return con


_DUCK_TO_SPARK = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "DOUBLE": "double",
    "DATE": "date",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp",
}


def duck_type(t: str) -> str:
    t = str(t)
    if t.startswith("DECIMAL"):
        return t.lower().replace(" ", "")
    return _DUCK_TO_SPARK.get(t, t)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, order_by: list[str] | None = None):
    rel = con.sql(sql)
    names = list(rel.columns)
    assert df.columns == names, f"columns {df.columns} != {names}"
    spark_types = [f.dataType.simpleString() for f in df.schema.fields]
    expected_types = [duck_type(t) for t in rel.types]
    assert spark_types == expected_types, f"types {spark_types} != {expected_types}"
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    assert len(got) == len(want), f"{len(got)} rows != {len(want)}"
    missing = Counter(want) - Counter(got)
    extra = Counter(got) - Counter(want)
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
    if order_by:
        idx = [names.index(c) for c in order_by]
        assert [tuple(r[i] for i in idx) for r in got] == [tuple(r[i] for i in idx) for r in want]
