"""The warehouse as lasting layers in Spark's catalog: ``raw``, ``staging`` and ``marts``.

Tables point at the files of a published refresh, and staging views are typed
projections of the raw ones, so nothing is copied. Any session of the same catalog
can query them by name; with a metastore they outlast the application too. Publishing
again points the tables at the new files, and the views follow. A session that has
read a table before keeps its old files until it runs ``REFRESH TABLE``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MONEY, DAY, COUNT = "decimal(18,2)", "date (yyyy-MM-dd)", "int"
_TYPED = {
    MONEY: f"try_cast({{0}} as {MONEY})",
    DAY: "try_to_date({0}, 'yyyy-MM-dd')",
    COUNT: "try_cast(try_cast({0} as decimal(12,0)) as int)",
}

# Per staging view: its columns, with the raw column if named otherwise and the type if
# text is converted. A value that cannot be converted fails the query that reads it.
STAGING_VIEWS = {
    "stg_customers": {"customer_id": (), "customer_name": (), "state_code": ("state",), "age": (), "customer_segment": ()},
    "stg_policies": {
        "policy_id": (),
        "customer_id": (),
        "policy_number": (),
        "policy_type": (),
        "policy_status": (),
        "coverage_amount": ("coverage_amount", MONEY),
        "annual_premium_amount": ("annual_premium", MONEY),
        "policy_start_date": ("policy_start_date", DAY),
    },
    "stg_claims": {
        "claim_id": (),
        "policy_id": (),
        "claim_number": (),
        "claim_category": (),
        "claim_status": (),
        "claim_amount": ("claim_amount", MONEY),
        "settlement_amount": ("settlement_amount", MONEY),
        "claim_date": ("claim_date", DAY),
        "settlement_date": ("settlement_date", DAY),
        "days_to_settlement": ("days_to_settlement", COUNT),
    },
    "stg_transactions": {
        "transaction_id": (),
        "policy_id": (),
        "transaction_type": (),
        "transaction_status": (),
        "transaction_amount": ("transaction_amount", MONEY),
        "transaction_date": ("transaction_date", DAY),
    },
}


def _column(name: str, raw: str = "", kind: str = "") -> str:
    raw = raw or name
    if not kind:
        return f"{raw} as {name}"
    typed = _TYPED[kind].format(raw)
    error = f"raise_error(concat('cannot convert {raw} to {kind}: ', {raw}))"
    return f"if({raw} is not null and {typed} is null, {error}, {typed}) as {name}"


def _text(value: str) -> str:
    """``value`` as a SQL string."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _create_layer(spark: SparkSession, layer: str, root: str) -> None:
    spark.sql(f"create database if not exists {layer} location {_text(f'{root}/{layer}')}")


def publish_table(spark: SparkSession, layer: str, name: str, path: str) -> None:
    """Make the Parquet files at ``path`` the table ``layer.name``, in place of those it had."""
    table, files = f"{layer}.{name}", spark.read.parquet(path).schema
    if spark.catalog.tableExists(table):
        if spark.table(table).schema.simpleString() == files.simpleString():
            spark.sql(f"alter table {table} set location {_text(path)}")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"drop table {table}")  # its columns have changed; the files stay
    spark.catalog.createTable(table, path=path, source="parquet", schema=files)


def publish_layers(spark: SparkSession, tables: dict[tuple[str, str], str], root: str) -> dict[tuple[str, str], str]:
    """Publish stored tables, given as (layer, name): path, and the staging views over the raw ones.

    ``root`` is a folder for the layers themselves. Returns what each published name is:
    (layer, name): ``table`` or ``view``.
    """
    for layer in ("raw", "staging", "marts"):
        _create_layer(spark, layer, root)
    for (layer, name), path in tables.items():
        publish_table(spark, layer, name, path)
    for view, columns in STAGING_VIEWS.items():
        listed = ", ".join(_column(name, *source) for name, source in columns.items())
        spark.sql(f"create or replace view staging.{view} as select {listed} from raw.{view.replace('stg_', 'raw_')}")
    return {key: "table" for key in tables} | {("staging", view): "view" for view in STAGING_VIEWS}


def describe_columns(spark: SparkSession, published: dict[tuple[str, str], str]) -> DataFrame:
    """One row per column of the published tables and views, with its type and how well it is filled.

    Each is read once. ``distinct_count`` is an estimate with a standard error of 1.6 percent.
    """
    described = None
    for (layer, name), kind in published.items():
        rows = spark.table(f"{layer}.{name}")
        sketch = lambda c: F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(c)), F.lit(12))
        counts = rows.agg(
            F.count("*").alias("row_count"),
            *[F.count(c).alias(f"filled_{c}") for c in rows.columns],
            *[F.hll_sketch_estimate(sketch(c)).alias(f"distinct_{c}") for c in rows.columns],
        )
        columns = [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("row_count"),
                (F.col("row_count") - F.col(f"filled_{f.name}")).alias("null_count"),
                F.coalesce(F.col(f"distinct_{f.name}"), F.lit(0)).cast("bigint").alias("distinct_count"),
            )
            for f in rows.schema.fields
        ]
        labels = [F.lit(v).alias(c) for c, v in (("layer", layer), ("table_name", name), ("object_type", kind))]
        part = counts.select(*labels, F.inline(F.array(*columns)))
        described = part if described is None else described.unionByName(part)
    return described
