"""Marts from sound rows of every claims source, published only if all their checks pass.

Claims come from the raw table, the CSV exports and the change feed. A staged row
is left out, and stored apart with the reason, if its own values or its parent
break a rule that the checks would report later. The marts of a run are built in a
folder of their own and take the place of the previous ones in one step, after
the checks of the staging and marts layers have passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covermart.operators import staging
from covermart.operators.checks import Check, run_checks
from covermart.operators.merge import merge_claim_updates
from covermart.plans.quality import MART_CHECKS, STAGING_CHECKS
from covermart.plans.quarantine import split_rows
from covermart.plans.refresh import MARTS, STAGING, current_run, input_fingerprint, publish_run
from covermart.plans.star import StagedStar, StarSchema
from covermart.sources.publish import stored, write_and_read, write_table
from covermart.sources.raw import read_claim_updates, read_claims_exports, table_path
from covermart.sources.schemas import WAREHOUSE_SOURCES

SOURCES = [*WAREHOUSE_SOURCES, "claim_updates", "raw_claims_csv"]
ROW_LEVEL_MARTS = dict(zip(STAGING, ["dim_customers", "fct_policies", "fct_claims", "fct_transactions"]))


class ChecksFailed(Exception):
    """Checks on new marts failed, so the previous marts stay published."""


def staged_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The four staged tables; claims are those of all exports, with the change feed applied."""
    star = StarSchema.from_source_dir(spark, source_dir)
    exports = read_claims_exports(spark.read.parquet(table_path(source_dir, "raw_claims_csv")))
    claims = staging.stg_claims(star.raw.claims.unionByName(exports.drop("loss_description")))
    current = merge_claim_updates(claims, read_claim_updates(spark, source_dir))
    return {name: getattr(star, name) for name in STAGING} | {"stg_claims": stored(current, "current-claims")}


def row_rules(table: str, columns: list[str]) -> list[Check]:
    """The checks that decide whether a staged row is accepted: all of its own table, and those
    of its dimension or fact that look at one row's staged columns."""
    later = [c for c in MART_CHECKS if c.table == ROW_LEVEL_MARTS[table]]
    own = [c for c in later if c.kind == "expression" or (c.kind == "not_null" and c.column in columns)]
    return [c for c in STAGING_CHECKS if c.table == table] + own


def build_trusted_marts(spark: SparkSession, staged: dict[str, DataFrame], build: str) -> dict[str, DataFrame]:
    """Store accepted rows, rejected rows, the six marts and their checks under ``build``.

    Parents are judged first, so what hangs on a rejected row is rejected too. Returns
    the stored marts by name; raises ``ChecksFailed`` if a check fails on them.
    """
    accepted: dict[str, DataFrame] = {}
    for name in STAGING:
        split = split_rows(staged[name], row_rules(name, staged[name].columns), accepted)
        write_table(split.quarantined, f"{build}/rejected/{name}")
        accepted[name] = write_and_read(spark, split.accepted, f"{build}/staging/{name}")
    star, marts = StagedStar(spark, accepted), {}
    for name in MARTS:
        marts[name] = write_and_read(spark, getattr(star, name), f"{build}/marts/{name}")
        star.keep(name, marts[name])
    checks = run_checks(spark, accepted | marts, STAGING_CHECKS + MART_CHECKS)
    failed = write_and_read(spark, checks, f"{build}/audit/checks").where("not passed").collect()
    if failed:
        told = ", ".join(f"{c.table_name}: {c.check_name} {c.column_name} ({c.failures})" for c in failed)
        raise ChecksFailed(f"the previous marts stay published; failed checks: {told}")
    return marts


def refresh_trusted_marts(spark: SparkSession, source_dir: str, root: str) -> dict[str, DataFrame]:
    """Build and publish the trusted marts unless those of the same input files are published already.

    A run that stopped or failed leaves no trace for readers and is built anew.
    """
    run_id = input_fingerprint(spark, source_dir, SOURCES)
    build, published = f"{root}/builds/{run_id}", current_run(spark, root)
    if published is None or published["run_id"] != run_id:
        build_trusted_marts(spark, staged_sources(spark, source_dir), build)
        publish_run(spark, root, run_id, build)
    return {name: spark.read.parquet(f"{build}/marts/{name}") for name in MARTS}
