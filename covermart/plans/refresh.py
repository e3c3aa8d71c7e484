"""Loading the raw layer and refreshing the whole warehouse.

A refresh builds every table of one run into its own folder
``<root>/builds/<run_id>/<layer>/<table>`` and only then publishes the run by
adding a one-row manifest under ``<root>/_manifests``. Readers resolve the
latest manifest (:func:`published_tables`), so they never see a half-written
table or a mix of two runs: until a run publishes, the previous complete set
stays current.

Tables of one layer are written by concurrent Spark jobs. Each table is
written whole, and a table whose folder already carries Spark's
``_SUCCESS`` marker is not written again. A refresh that stopped part-way is
therefore resumed by running it again with the same inputs: finished tables
are kept, an unfinished one is rewritten from scratch. Once a run is
published, running it again changes nothing and returns the same report.
The run id defaults to a fingerprint of the input files. The staging views are
views over a run's stored raw tables and switch to it when it is published.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from covermart.operators import rollups
from covermart.plans.quality import run_warehouse_checks
from covermart.plans.star import StarSchema, StoredStar
from covermart.sources.files import source_files
from covermart.sources.publish import is_committed, publish_view, write_table
from covermart.sources.raw import RawTables, read_raw, table_path
from covermart.sources.schemas import RAW_SCHEMAS, WAREHOUSE_SOURCES

STAGING = ["stg_customers", "stg_policies", "stg_claims", "stg_transactions"]
MARTS = ["dim_customers", "dim_dates", "fct_policies", "fct_claims", "fct_transactions", "fct_policy_summary"]
# The largest marts are packed more tightly. Tables that others look rows up in are not:
# Spark judges by the size of their files whether to send them to every task.
COMPRESSION = {f"marts/{name}": "zstd" for name in ("fct_claims", "fct_transactions", "fct_policy_summary")}


def load_raw_sources(
    spark: SparkSession, source_dir: str, raw_dir: str, tables: list[str] | None = None
) -> DataFrame:
    """Store each raw export unchanged under ``raw_dir/<table>``, replacing older copies.

    Every file is read with its declared schema (a mismatch fails the load).
    Returns one row per table: table_name, row_count (rows read, repeats included).
    """
    rows = []
    for table in tables or list(RAW_SCHEMAS):
        target = f"{raw_dir}/{table}"
        write_table(read_raw(spark, table_path(source_dir, table), table), target)
        rows.append((table, spark.read.parquet(target).count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def input_fingerprint(spark: SparkSession, source_dir: str, tables: list[str] | None = None) -> str:
    """A run id from the names, sizes and modification times of the source files.

    A file that changes gets another id even if its name and row count stay. No
    record is read, and only one number per table reaches the driver.
    """
    digest = hashlib.sha256()
    for table in tables or WAREHOUSE_SOURCES:
        mark = F.sum(F.xxhash64("path", "size", "changed").cast("decimal(38,0)"))
        digest.update(f"{table} {source_files(spark, table_path(source_dir, table)).agg(mark).first()[0]}".encode())
    return digest.hexdigest()[:16]


def _manifests(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/_manifests")
    except AnalysisException:
        return None


def current_run(spark: SparkSession, root: str) -> dict | None:
    """The latest published run (run_id, build_dir, published_at), or None."""
    manifests = _manifests(spark, root)
    if manifests is None:
        return None
    latest = manifests.orderBy(F.desc("published_at"), F.desc("run_id")).limit(1).collect()
    return latest[0].asDict() if latest else None


def publish_run(spark: SparkSession, root: str, run_id: str, build: str) -> None:
    """Make a finished run the current one."""
    manifest = spark.createDataFrame(
        [(run_id, build, int(time.time() * 1_000_000))],
        "run_id string, build_dir string, published_at bigint",
    )
    write_table(manifest, f"{root}/_manifests/run={run_id}")


def published_paths(spark: SparkSession, root: str) -> dict[tuple[str, str], str]:
    """Folders of the latest published run's raw tables and marts, by (layer, name)."""
    run = current_run(spark, root)
    if run is None:
        return {}
    names = [("raw", t) for t in WAREHOUSE_SOURCES] + [("marts", t) for t in MARTS]
    return {(layer, name): f"{run['build_dir']}/{layer}/{name}" for layer, name in names}


def published_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the latest published run, by name (raw, marts and the audit)."""
    run = current_run(spark, root)
    if run is None:
        return {}
    build = run["build_dir"]
    names = [("raw", t) for t in WAREHOUSE_SOURCES] + [("marts", t) for t in MARTS]
    names += [("audit", "checks"), ("audit", "report")]
    return {name: spark.read.parquet(f"{build}/{layer}/{name}") for layer, name in names}


def published_star(spark: SparkSession, root: str) -> StarSchema:
    """The star schema of the latest published run, read from its stored raw tables and marts."""
    return StoredStar(spark, published_tables(spark, root))


def publish_staging_views(spark: SparkSession, root: str) -> None:
    """Point this session's staging views at the latest published run."""
    star = published_star(spark, root)
    for name in STAGING:
        publish_view(getattr(star, name), name)


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    root: str,
    run_id: str | None = None,
    on_table_written: Callable[[str], None] | None = None,
) -> DataFrame:
    """Full refresh: raw layer, staging views, six marts, 94 checks, then publish.

    Returns one row per table: layer, table_name, row_count, failed_checks.
    ``on_table_written`` is called with ``<layer>/<table>`` after each table is
    committed (for progress reporting). See the module notes on resuming.
    """
    run_id = run_id or input_fingerprint(spark, source_dir)
    build = f"{root}/builds/{run_id}"
    published = current_run(spark, root)
    if published is not None and published["run_id"] == run_id:
        publish_staging_views(spark, root)
        return spark.read.parquet(f"{published['build_dir']}/audit/report")

    def step(name: str, make: Callable[[], DataFrame]) -> DataFrame:
        path = f"{build}/{name}"
        if not is_committed(spark, path):
            write_table(make(), path, compression=COMPRESSION.get(name))
            if on_table_written is not None:
                on_table_written(name)
        return spark.read.parquet(path)

    def steps(todo: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
        # Tables of one layer do not depend on each other: their jobs are
        # submitted together so small tables do not leave executors idle.
        with ThreadPoolExecutor(max_workers=max(1, len(todo))) as pool:
            futures = {name: pool.submit(step, name, make) for name, make in todo.items()}
            return {name.split("/", 1)[1]: future.result() for name, future in futures.items()}

    raw = steps(
        {
            f"raw/{t}": (lambda t=t: read_raw(spark, table_path(source_dir, t), t))
            for t in WAREHOUSE_SOURCES
        }
    )
    raw_tables = RawTables(
        customers=raw["raw_customers"],
        policies=raw["raw_policies"],
        claims=raw["raw_claims"],
        transactions=raw["raw_transactions"],
    )
    star = StarSchema(spark, raw_tables)
    staged = {name: getattr(star, name) for name in STAGING}

    star.hot_join_keys()
    marts = steps(
        {
            f"marts/{name}": (lambda name=name: getattr(star, name))
            for name in ["dim_customers", "dim_dates", "fct_policies", "fct_claims", "fct_transactions"]
        }
    )
    marts["fct_policy_summary"] = step(
        "marts/fct_policy_summary",
        lambda: rollups.fct_policy_summary(
            marts["fct_policies"],
            marts["dim_customers"],
            rollups.claims_by_policy(marts["fct_claims"]),
            rollups.transactions_by_policy(marts["fct_transactions"]),
            hot=star.holder_hot_keys,
        ),
    )

    tables = {**raw, **staged, **marts}
    checks = step("audit/checks", lambda: run_warehouse_checks(spark, tables))

    def report() -> DataFrame:
        layered = [("raw", t, raw[t]) for t in WAREHOUSE_SOURCES]
        layered += [("staging", t, staged[t]) for t in STAGING]
        layered += [("marts", t, marts[t]) for t in MARTS]
        sizes = None
        for layer, name, df in layered:
            counted = df.agg(
                F.lit(layer).alias("layer"),
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
            )
            sizes = counted if sizes is None else sizes.unionByName(counted)
        failed = checks.groupBy("table_name").agg(F.count_if(~F.col("passed")).alias("failed_checks"))
        return sizes.join(failed, "table_name", "left").select(
            "layer",
            "table_name",
            "row_count",
            F.coalesce(F.col("failed_checks"), F.lit(0)).cast("bigint").alias("failed_checks"),
        )

    result = step("audit/report", report)
    publish_run(spark, root, run_id, build)
    publish_staging_views(spark, root)
    if on_table_written is not None:
        on_table_written("published")
    return result
