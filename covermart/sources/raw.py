"""Loading raw exports with their declared schemas.

A file whose column names or types differ from the declaration fails the load:
nothing is inferred, coerced, trimmed, filtered or de-duplicated.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from covermart.sources.schemas import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """Raised when a raw file does not carry its declared columns and types."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def table_path(source_dir: str, table: str) -> str:
    """Location of one raw table under a source folder (``<dir>/<table>.parquet``)."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one raw Parquet table with its declared schema.

    The file footer is compared with the declaration first; any difference in
    column names, order or types raises :class:`SchemaMismatch`. The data is then
    read with the declared schema, so no type is inferred from the data.
    """
    declared = RAW_SCHEMAS[table]
    found = spark.read.parquet(path).schema
    if _shape(found) != _shape(declared):
        raise SchemaMismatch(
            f"{table} at {path}: declared {_shape(declared)}, file has {_shape(found)}"
        )
    return spark.read.schema(declared).parquet(path)


def read_raw_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one raw CSV export (header row, empty field = NULL) with its declared schema.

    ``enforceSchema=False`` makes Spark check the header against the declared
    column names, and ``FAILFAST`` fails on a row whose id or age is not a number.
    """
    return (
        spark.read.schema(RAW_SCHEMAS[table])
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("escape", '"')  # a quote inside a quoted field is doubled
        .option("multiLine", True)
        .csv(path)
    )


CLAIMS_EXPORT = [*(f.name for f in RAW_SCHEMAS["raw_claims"].fields), "loss_description"]


def read_claims_exports(files: DataFrame) -> DataFrame:
    """The records of claims exports held as whole CSV texts (column ``content``, one file per row).

    Fields are separated by commas and may be quoted, with quotes inside doubled;
    lines end in LF or CRLF. An empty field is NULL, anything else stays as
    written, and only the two ids are typed. A header other than the declared
    columns, or a record with more or fewer fields, fails the load. A field may be as
    long as its file.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            for name, content in zip(*(batch.column(c).to_pylist() for c in ("file_name", "content"))):
                rows = csv.reader(io.StringIO(content, newline=""), strict=True)
                if next(rows, None) != CLAIMS_EXPORT:
                    raise SchemaMismatch(f"{name}: the header is not {','.join(CLAIMS_EXPORT)}")
                while part := list(islice(rows, 10_000)):
                    for row in part:
                        if len(row) != len(CLAIMS_EXPORT):
                            raise SchemaMismatch(f"{name}: a record has {len(row)} fields, near line {rows.line_num}")
                    columns = [pa.array([x or None for x in column], pa.string()) for column in zip(*part)]
                    yield pa.RecordBatch.from_arrays(columns, CLAIMS_EXPORT)

    text = files.select("file_name", "content").mapInArrow(records, ", ".join(f"{c} string" for c in CLAIMS_EXPORT))
    ids = {c: F.col(c).cast("bigint") for c in ("claim_id", "policy_id")}
    return text.withColumns(ids)


@dataclass(frozen=True)
class RawTables:
    """The raw exports as lazy DataFrames."""

    customers: DataFrame
    policies: DataFrame
    claims: DataFrame
    transactions: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, source_dir: str) -> "RawTables":
        """Read the four warehouse sources from ``<source_dir>/<table>.parquet``."""
        return cls(
            customers=read_raw(spark, table_path(source_dir, "raw_customers"), "raw_customers"),
            policies=read_raw(spark, table_path(source_dir, "raw_policies"), "raw_policies"),
            claims=read_raw(spark, table_path(source_dir, "raw_claims"), "raw_claims"),
            transactions=read_raw(
                spark, table_path(source_dir, "raw_transactions"), "raw_transactions"
            ),
        )


def read_claim_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the claim change feed from ``<source_dir>/claim_updates.parquet``."""
    return read_raw(spark, table_path(source_dir, "claim_updates"), "claim_updates")
