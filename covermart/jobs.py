"""Runnable jobs: each takes a session and the folder holding the raw exports.

Every function reads ``<source_dir>/raw_*.parquet`` (and the change feed where
it needs it), builds what it needs of the star schema lazily and returns a
DataFrame. Jobs that store tables write them under the session's shared folder
(:func:`covermart.sources.publish.warehouse_root`) and return the stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermart.operators import checks, staging
from covermart.operators.merge import claim_versions, latest_changes, status_stays, update_claims_table
from covermart.operators.merge import merge_claim_updates as merge_changes
from covermart.plans import audits, estimates, reports
from covermart.plans.metrics import InvalidSlice, metric_extract, query_metrics
from covermart.plans.quality import DOCUMENTED_POLICY_STATUSES, run_warehouse_checks, star_tables
from covermart.plans.refresh import input_fingerprint
from covermart.plans.star import StarSchema
from covermart.session import durable
from covermart.sources.files import FileLog
from covermart.sources.layers import describe_columns, publish_layers
from covermart.sources.publish import publish_view, stored, warehouse_root, write_and_read, write_table
from covermart.sources.raw import RawTables, read_claim_updates, read_claims_exports, table_path
from covermart.sources.schemas import CLAIM_UPDATES, RAW_TRANSACTIONS
from covermart.sources.versions import VersionedTable


def _star(spark: SparkSession, source_dir: str) -> StarSchema:
    return StarSchema.from_source_dir(spark, source_dir)


def _mart(spark: SparkSession, df: DataFrame, name: str, source_dir: str) -> DataFrame:
    return write_and_read(spark, df, f"{warehouse_root(spark)}/marts/{_tag(source_dir)}/{name}")


# Staging: typed projections published as session views.


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged customers, published as the view ``stg_customers``."""
    return publish_view(_star(spark, source_dir).stg_customers, "stg_customers")


def stg_policies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged policies, published as the view ``stg_policies``."""
    return publish_view(_star(spark, source_dir).stg_policies, "stg_policies")


def stg_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged claims, published as the view ``stg_claims``."""
    return publish_view(_star(spark, source_dir).stg_claims, "stg_claims")


def stg_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged transactions, published as the view ``stg_transactions``."""
    return publish_view(_star(spark, source_dir).stg_transactions, "stg_transactions")


# Marts, each written as a table.


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with age bands, written as a mart table."""
    return _mart(spark, _star(spark, source_dir).dim_customers, "dim_customers", source_dir)


def dim_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dimension 2018-01-01 to 2028-12-31, written as a mart table."""
    return _mart(spark, _star(spark, source_dir).dim_dates, "dim_dates", source_dir)


def fct_policies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policy fact with the active flag, written as a mart table."""
    return _mart(spark, _star(spark, source_dir).fct_policies, "fct_policies", source_dir)


def fct_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim fact with the holder and the settled flag, written as a mart table."""
    return _mart(spark, _star(spark, source_dir).fct_claims, "fct_claims", source_dir)


def fct_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction fact with the holder and the completed flag, written as a mart table."""
    return _mart(spark, _star(spark, source_dir).fct_transactions, "fct_transactions", source_dir)


def claims_by_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims rolled up per policy (counted once per matching policy row)."""
    return _star(spark, source_dir).claims_by_policy


def transactions_by_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions rolled up per policy (counted once per matching policy row)."""
    return _star(spark, source_dir).transactions_by_policy


def fct_policy_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per policy and holder row with claim and transaction roll-ups, written as a mart."""
    return _mart(spark, _star(spark, source_dir).fct_policy_summary, "fct_policy_summary", source_dir)


# Reports.


def loss_ratio_by_policy_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policies, written premium, settled payout and loss ratio per policy type."""
    star = _star(spark, source_dir)
    return reports.loss_ratio_by_policy_type(star.fct_policies, star.claims_by_policy)


def active_policy_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active policies per policy type plus an ALL total."""
    return reports.active_policy_rollup(_star(spark, source_dir).fct_policies)


def settlement_time_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settled claims and days to settle per claim category plus an ALL total."""
    return reports.settlement_time_rollup(*_star(spark, source_dir).counted_claims)


def _customer_360(star: StarSchema) -> DataFrame:
    return reports.customer_360(
        star.dim_customers,
        star.policies_by_customer,
        star.claims_by_customer,
        star.transactions_by_customer,
    )


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer with policy, claim and transaction totals and a loss ratio."""
    return _customer_360(_star(spark, source_dir))


def top_customers_by_loss_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 customer rows with the highest loss ratio."""
    return reports.top_customers_by_loss_ratio(_customer_360(_star(spark, source_dir)))


def premium_collection_by_policy_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Written premium against collected premium per policy type."""
    return reports.premium_collection_by_policy_type(_star(spark, source_dir).fct_policy_summary)


def top_policies_by_transaction_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 policies with the most transactions and their share of all transactions."""
    return reports.top_policies_by_transaction_count(_star(spark, source_dir).transactions_by_policy)


# Governed metrics.


def _metrics(spark, source_dir, metrics, group_by=None, where=None) -> DataFrame:
    return query_metrics(_star(spark, source_dir), metrics, group_by, where)


def metric_policy_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policy count by policy status."""
    return _metrics(spark, source_dir, ["policy_count"], ["policy__policy_status"])


def metric_active_policies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active policies by the holder's state code."""
    return _metrics(spark, source_dir, ["active_policies"], ["policy__state_code"])


def metric_claim_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim count by claim category."""
    return _metrics(spark, source_dir, ["claim_count"], ["claim__claim_category"])


def metric_settled_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settled claims by claim category (0 where none settled)."""
    return _metrics(spark, source_dir, ["settled_claims"], ["claim__claim_category"])


def metric_total_annual_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Written annual premium by customer segment."""
    return _metrics(spark, source_dir, ["total_annual_premium"], ["policy__customer_segment"])


def metric_total_settlement_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settled payouts by the holder's age band."""
    return _metrics(spark, source_dir, ["total_settlement_amount"], ["policy__age_band"])


def metric_average_time_to_claim_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean days to settle over settled claims, by claim category."""
    return _metrics(
        spark, source_dir, ["average_time_to_claim_settlement"], ["claim__claim_category"]
    )


def metric_loss_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loss ratio by policy type."""
    return _metrics(spark, source_dir, ["loss_ratio"], ["policy__policy_type"])


def headline_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """All eight metrics, ungrouped, in one row."""
    return _metrics(
        spark,
        source_dir,
        [
            "policy_count",
            "active_policies",
            "claim_count",
            "settled_claims",
            "total_annual_premium",
            "total_settlement_amount",
            "average_time_to_claim_settlement",
            "loss_ratio",
        ],
    )


def slice_claim_metrics_by_policy_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim metrics sliced by the type of the claim's policy."""
    return _metrics(
        spark,
        source_dir,
        ["claim_count", "settled_claims", "average_time_to_claim_settlement"],
        ["policy__policy_type"],
    )


def reject_policy_metric_by_claim_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which metric slices are refused, and the row counts of the allowed ones.

    Policy metrics (premium, payouts, loss ratio, counts) grouped by claim
    attributes are refused before anything runs; claim metrics by the same
    attributes run normally.
    """
    star = _star(spark, source_dir)
    attempts = [
        (metric, dim)
        for metric in ["total_annual_premium", "loss_ratio", "policy_count", "claim_count"]
        for dim in ["claim__claim_category", "claim__claim_status"]
    ]
    rows = []
    for metric, dim in attempts:
        try:
            result = query_metrics(star, [metric], [dim])
            rows.append((metric, dim, False, None, result.count()))
        except InvalidSlice as refused:
            rows.append((metric, dim, True, str(refused), None))
    return spark.createDataFrame(
        rows, "metric string, group_by string, rejected boolean, reason string, result_rows bigint"
    )


def loss_ratio_by_start_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Premium, settled payouts and loss ratio per policy start year (a cohort view)."""
    return _metrics(
        spark,
        source_dir,
        ["total_annual_premium", "total_settlement_amount", "loss_ratio"],
        ["metric_time__year"],
    )


def claims_by_claim_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim count and settled claims per month of filing."""
    return _metrics(spark, source_dir, ["claim_count", "settled_claims"], ["metric_time__month"])


def claim_metrics_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim count and mean settlement days per filing week (Monday start)."""
    return _metrics(
        spark,
        source_dir,
        ["claim_count", "average_time_to_claim_settlement"],
        ["metric_time__week"],
    )


def settlement_days_by_settlement_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settled claims and mean days to settle per quarter of settlement."""
    return _metrics(
        spark,
        source_dir,
        ["settled_claims", "average_time_to_claim_settlement"],
        ["claim__settlement_date__quarter"],
        where="is_settled_claim",
    )


def policy_metrics_by_state_and_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five policy metrics per holder state and segment."""
    return _metrics(
        spark,
        source_dir,
        [
            "policy_count",
            "active_policies",
            "total_annual_premium",
            "total_settlement_amount",
            "loss_ratio",
        ],
        ["policy__state_code", "policy__customer_segment"],
    )


def policy_and_claim_metrics_by_policy_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policy and claim metrics side by side per policy type, each on its own grain."""
    return _metrics(
        spark,
        source_dir,
        [
            "policy_count",
            "total_annual_premium",
            "loss_ratio",
            "claim_count",
            "average_time_to_claim_settlement",
        ],
        ["policy__policy_type"],
    )


def loss_ratio_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policies, premium, settled payouts and loss ratio per holder age band."""
    return _metrics(
        spark,
        source_dir,
        ["policy_count", "total_annual_premium", "total_settlement_amount", "loss_ratio"],
        ["policy__age_band"],
    )


def policy_metrics_by_start_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policy count, active policies and written premium per start month."""
    return _metrics(
        spark,
        source_dir,
        ["policy_count", "active_policies", "total_annual_premium"],
        ["metric_time__month"],
    )


def claim_metrics_by_category_and_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim count, settled claims and mean settlement days per category and status."""
    return _metrics(
        spark,
        source_dir,
        ["claim_count", "settled_claims", "average_time_to_claim_settlement"],
        ["claim__claim_category", "claim__claim_status"],
    )


def reconcile_loss_ratio_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loss ratio per policy type from the metric and from the report, and whether they agree."""
    star = _star(spark, source_dir)
    metric = query_metrics(star, ["loss_ratio"], ["policy__policy_type"]).select(
        F.col("policy__policy_type").alias("policy_type"),
        F.col("loss_ratio").alias("metric_loss_ratio"),
    )
    report = reports.loss_ratio_by_policy_type(star.fct_policies, star.claims_by_policy).select(
        "policy_type", F.col("loss_ratio").alias("report_loss_ratio")
    )
    both = (
        metric.unionByName(report, allowMissingColumns=True)
        .groupBy("policy_type")
        .agg(
            F.first("metric_loss_ratio", ignorenulls=True).alias("metric_loss_ratio"),
            F.first("report_loss_ratio", ignorenulls=True).alias("report_loss_ratio"),
        )
    )
    m, r = F.col("metric_loss_ratio"), F.col("report_loss_ratio")
    close = F.abs(m - r) <= F.lit(1e-9) * F.greatest(F.abs(m), F.abs(r))
    return both.withColumn(
        "agrees", (m.isNull() & r.isNull()) | (m.isNotNull() & r.isNotNull() & F.coalesce(close, F.lit(False)))
    )


# Calendar slices.


def transactions_by_calendar_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction count and completed amount per calendar month and weekend flag."""
    star = _star(spark, source_dir)
    completed = F.when(F.col("is_completed_transaction"), F.col("transaction_amount")).otherwise(F.lit(0))
    rows, policy_rows = star.counted_transactions
    sliced = reports.slice_by_calendar(
        rows,
        "transaction_date",
        star.dim_dates,
        ["year_month", "is_weekend"],
        {"transaction_count": F.count(F.lit(1)), "completed_amount": F.sum(completed)},
        policy_rows,
    )
    return sliced.select(
        "year_month",
        "is_weekend",
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
        F.coalesce(F.col("completed_amount"), F.lit(0)).cast("decimal(38,2)").alias("completed_amount"),
    )


def claims_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims filed and settled per weekday name of the calendar (NULL outside it)."""
    star = _star(spark, source_dir)
    rows, policy_rows = star.counted_claims
    sliced = reports.slice_by_calendar(
        rows,
        "claim_date",
        star.dim_dates,
        ["day_name"],
        {"claim_count": F.count(F.lit(1)), "settled_claims": F.count_if(F.col("is_settled_claim"))},
        policy_rows,
    )
    return sliced.select(
        "day_name",
        F.col("claim_count").cast("bigint").alias("claim_count"),
        F.col("settled_claims").cast("bigint").alias("settled_claims"),
    )


def facts_outside_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows dated before, after or outside the calendar, per fact date column."""
    star = _star(spark, source_dir)
    return audits.facts_outside_calendar(
        [
            ("fct_policies", star.fct_policies, ["policy_start_date"]),
            ("fct_claims", star.claim_rows, ["claim_date", "settlement_date"]),
            ("fct_transactions", star.transaction_rows, ["transaction_date"]),
        ]
    )


# Data-quality checks.


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged policies with a NULL status."""
    return checks.check_not_null(_star(spark, source_dir).stg_policies, "policy_status")


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policy numbers held by more than one policy fact row."""
    return checks.check_unique(_star(spark, source_dir).fct_policies, "policy_number")


def check_relationship(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim fact rows whose policy does not exist among policies."""
    star = _star(spark, source_dir)
    return checks.check_relationship(star.fct_claims, "policy_id", star.fct_policies, "policy_id", hot=star.claim_hot_keys)


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged policy statuses outside the documented list, with their counts."""
    return checks.check_accepted_values(
        _star(spark, source_dir).stg_policies, "policy_status", DOCUMENTED_POLICY_STATUSES
    )


def check_expression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim fact rows with a negative settlement amount."""
    return checks.check_expression(_star(spark, source_dir).fct_claims, "settlement_amount >= 0")


def check_expression_where(spark: SparkSession, source_dir: str) -> DataFrame:
    """Premium payments with a negative amount."""
    return checks.check_expression(
        _star(spark, source_dir).fct_transactions,
        "transaction_amount >= 0",
        scope="transaction_type = 'Premium Payment'",
    )


def check_sources_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 19 source-layer checks on the raw tables."""
    raw = RawTables.load(spark, source_dir)
    tables = {
        "raw_customers": raw.customers,
        "raw_policies": raw.policies,
        "raw_claims": raw.claims,
        "raw_transactions": raw.transactions,
    }
    return run_warehouse_checks(spark, tables, layer="sources").drop("layer")


def run_checks(spark: SparkSession, source_dir: str, layer: str | None = None) -> DataFrame:
    """All 94 checks in one audit of the published tables, kept as an audit table.

    ``layer`` (sources, staging or marts) limits the audit to one layer. Exports that
    are not published yet are refreshed first, so the marts are built once and only read here.
    """
    from covermart.plans.refresh import published_star

    warehouse_refresh(spark, source_dir)
    tables = star_tables(published_star(spark, f"{warehouse_root(spark)}/warehouse"))
    result = run_warehouse_checks(spark, tables, layer=layer)
    return write_and_read(spark, result, f"{warehouse_root(spark)}/audit/{_tag(source_dir)}/{layer or 'all'}")


# Change feed.


def _merged_claims(spark: SparkSession, source_dir: str, star: StarSchema) -> DataFrame:
    return merge_changes(star.stg_claims, read_claim_updates(spark, source_dir))


def _claims_table(spark: SparkSession, source_dir: str) -> VersionedTable:
    """The stored claims table, begun from the staged claims if these exports are new."""
    mark = input_fingerprint(spark, source_dir, ["raw_claims"])
    table = VersionedTable(spark, f"{warehouse_root(spark)}/merge/{_tag(source_dir)}/{mark}/claims", "claim_id")
    if not table.exists():
        table.write(_star(spark, source_dir).stg_claims)
    return table


def merge_claim_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored claims table after applying the change feed: latest change per claim wins."""
    table = _claims_table(spark, source_dir)
    update_claims_table(table, latest_changes(read_claim_updates(spark, source_dir)))
    return table.read()


def current_settlement_time_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settlement-time report on the claims as they stand after the change feed."""
    star = _star(spark, source_dir)
    current = star.with_claims(_merged_claims(spark, source_dir, star))
    return reports.settlement_time_rollup(*current.counted_claims)


def claim_updates_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate deliveries, deletes, unknown claims and late arrivals in the change feed."""
    raw = RawTables.load(spark, source_dir)
    return audits.claim_updates_quality(raw.claims, read_claim_updates(spark, source_dir))


def duplicate_deliveries_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated rows and ids with conflicting rows in each raw table."""
    raw = RawTables.load(spark, source_dir)
    return audits.duplicate_deliveries_report(
        [
            ("raw_customers", raw.customers, "customer_id"),
            ("raw_policies", raw.policies, "policy_id"),
            ("raw_claims", raw.claims, "claim_id"),
            ("raw_transactions", raw.transactions, "transaction_id"),
        ]
    )


def summary_grain_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policies repeated in the summary and whether policy or holder rows repeat them."""
    star = _star(spark, source_dir)
    return audits.summary_grain_audit(
        star.fct_policy_summary, star.fct_policies, star.dim_customers, hot=star.holder_hot_keys
    )


# Estimates.


def approx_settlement_days_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days to settle per category."""
    return estimates.settlement_days_quantiles(_star(spark, source_dir).claim_rows)


def approx_distinct_claimants_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct customers filing claims per month."""
    return estimates.distinct_claimants_by_month(_star(spark, source_dir).fct_claims)



# Warehouse loads and refreshes (tables written under the shared folder).


def load_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the five raw exports unchanged in the raw layer; rows read per table."""
    from covermart.plans.refresh import load_raw_sources as load

    return load(spark, source_dir, f"{warehouse_root(spark)}/raw/{_tag(source_dir)}")


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh: raw layer, staging views, six marts and 94 checks, published together."""
    from covermart.plans.refresh import refresh_warehouse

    return refresh_warehouse(spark, source_dir, f"{warehouse_root(spark)}/warehouse")


def resume_warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restart a refresh: tables a stopped run finished are kept, the rest are rebuilt.

    A completed run with the same inputs makes this a no-op that returns its report.
    """
    from covermart.plans.refresh import refresh_warehouse

    return refresh_warehouse(spark, source_dir, f"{warehouse_root(spark)}/warehouse")


# Incremental maintenance.


def incremental_policy_summary_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the stored policy summary up to date with claim changes and new transaction files.

    The first run builds it as it was before any claim change. From then on each run
    reads only transaction files that were added since, writes the rows of the
    policies that claim changes or new transactions touch, and publishes them
    together. It starts anew if another export or a transaction file was replaced.
    """
    from covermart.plans.incremental import StoredSummary, touched_policies

    star = _star(spark, source_dir)
    mark = input_fingerprint(spark, source_dir, ["raw_customers", "raw_policies", "raw_claims"])
    base = f"{warehouse_root(spark)}/incremental/{_tag(source_dir)}/{mark}"
    log = FileLog(spark, f"{base}/files", table_path(source_dir, "raw_transactions")).update()
    stored = StoredSummary(spark, f"{base}/{log.generation}")
    loaded = stored.batches_loaded()
    if loaded < log.batch:
        new = spark.read.schema(RAW_TRANSACTIONS).parquet(*log.paths(after=loaded))
        stored.add_transactions(staging.stg_transactions(new), log.batch)
    if not stored.summary.exists():
        stored.build(star)
    updates = read_claim_updates(spark, source_dir)
    stored.refresh(star, merge_changes(star.stg_claims, updates), touched_policies(star.stg_claims, updates))
    return stored.read()


def _tag(source_dir: str) -> str:
    import hashlib

    return hashlib.sha256(source_dir.encode()).hexdigest()[:12]


# Streaming jobs over the raw files (run until everything available is processed).


def _stream_dirs(
    spark: SparkSession, job: str, source_dir: str, feed: str, beside: list[str] | None = None
) -> tuple[str, str]:
    """Folders for a stream's table and its progress through the files of ``feed``.

    They stay the same while files are added. If one that was read is replaced, or any of
    the tables ``beside`` the feed changes, the stream begins anew in other folders.
    """
    base = f"{warehouse_root(spark)}/streams/{job}/{_tag(source_dir)}"
    if beside:
        base = f"{base}/{input_fingerprint(spark, source_dir, beside)}"
    log = FileLog(spark, f"{base}/files", table_path(source_dir, feed)).update()
    return f"{base}/{log.generation}/table", f"{base}/{log.generation}/checkpoint"


def stream_transactions_to_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream raw transactions into the transaction fact (restartable from its checkpoint)."""
    from covermart.streaming import jobs as streams

    table, checkpoint = _stream_dirs(spark, "transactions_to_fact", source_dir, "raw_transactions", ["raw_policies"])
    star = _star(spark, source_dir)
    source = streams.read_stream(spark, table_path(source_dir, "raw_transactions"), RAW_TRANSACTIONS)
    streams.transactions_to_fact(spark, source, star.stg_policies, table, checkpoint)
    return streams.read_transaction_fact(spark, table)


def stream_policy_collections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream raw transactions into running per-policy collections."""
    from covermart.operators.rollups import policy_row_counts
    from covermart.streaming import jobs as streams

    table, checkpoint = _stream_dirs(spark, "policy_collections", source_dir, "raw_transactions", ["raw_policies"])
    star = _star(spark, source_dir)
    rows = write_and_read(spark, policy_row_counts(star.stg_policies), f"{table}_policy_rows")
    source = streams.read_stream(spark, table_path(source_dir, "raw_transactions"), RAW_TRANSACTIONS)
    streams.policy_collections(spark, source, rows, table, checkpoint)
    return streams.read_policy_collections(spark, table)


def stream_daily_transaction_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream raw transactions into running daily counts and completed amounts."""
    from covermart.streaming import jobs as streams

    table, checkpoint = _stream_dirs(spark, "daily_transaction_totals", source_dir, "raw_transactions")
    source = streams.read_stream(spark, table_path(source_dir, "raw_transactions"), RAW_TRANSACTIONS)
    streams.daily_transaction_totals(spark, source, table, checkpoint)
    return streams.read_daily_transaction_totals(spark, table)


def stream_claim_updates_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the claim change feed into the claims table, latest change winning."""
    from covermart.streaming import jobs as streams

    path, checkpoint = _stream_dirs(spark, "claims", source_dir, "claim_updates", ["raw_claims"])
    table = VersionedTable(spark, path, "claim_id")
    if not table.exists():
        table.write(_star(spark, source_dir).stg_claims)
    source = streams.read_stream(spark, table_path(source_dir, "claim_updates"), CLAIM_UPDATES)
    streams.claim_updates_merge(source, table, checkpoint)
    return table.read()


def claim_denial_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each claim ends denied, from what was known when it was filed."""
    from covermart.plans import denial_model

    star = _star(spark, source_dir)
    intake = spark.read.parquet(table_path(source_dir, "raw_claim_intake"))
    features = denial_model.claim_features(star.stg_claims, star.stg_policies, star.stg_customers, intake)
    return denial_model.score_claims(durable(features))


def collections_by_month_and_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Premium paid, adjustments, refunds and net collected per month and policy type."""
    star = _star(spark, source_dir)
    return reports.collections_by_month_and_type(star.stg_transactions, star.stg_policies)


def policy_attrition_by_start_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policies per start year with lapsed, cancelled and expired counts and the attrition rate."""
    return reports.policy_attrition_by_start_year(_star(spark, source_dir).fct_policies)


def claims_aging_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open claims by age since filing, as of the latest filing date in the data."""
    star = _star(spark, source_dir)
    latest = star.stg_claims.agg(F.max("claim_date")).first()[0]
    return reports.claims_aging(star.stg_claims, F.lit(latest).cast("date"))


def loss_development_by_filing_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settled payouts per filing year by months from filing to settlement, with running totals."""
    return reports.loss_development(_star(spark, source_dir).stg_claims)


def outstanding_liability_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open claims per category valued at the category's settled payout ratio."""
    return reports.outstanding_liability(_star(spark, source_dir).stg_claims)


def cash_loss_ratio_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payouts against premium collected per calendar year and policy type, by the date money moved."""
    star = _star(spark, source_dir)
    return reports.cash_loss_ratio(star.stg_transactions, star.stg_claims, star.stg_policies)


def open_claims_by_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims opened, closed and still open at each month end, to follow the backlog."""
    return reports.open_claims_by_month_end(_star(spark, source_dir).stg_claims)


def premium_to_claims_lag_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from policy start to first claim per policy type, to spot early claims after writing."""
    star = _star(spark, source_dir)
    return reports.premium_to_claims_lag(star.stg_policies, star.stg_claims)


def claim_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each changed claim with the time span in which it held, written as a table."""
    return _mart(spark, claim_versions(read_claim_updates(spark, source_dir)), "claim_history", source_dir)


def time_in_claim_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long claims stay in each status and what follows, to find where they get stuck."""
    return status_stays(claim_versions(read_claim_updates(spark, source_dir)))


def load_claims_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims exports that arrive as header CSV files, stored in the raw layer."""
    files = spark.read.parquet(table_path(source_dir, "raw_claims_csv"))
    path = f"{warehouse_root(spark)}/raw/{_tag(source_dir)}/raw_claims_csv"
    return write_and_read(spark, read_claims_exports(files), path)


def quarantine_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows that break a source rule, with the reason; accepted and quarantined rows are stored apart."""
    from covermart.plans.quarantine import split_sources

    raw = RawTables.load(spark, source_dir)
    names = {"raw_customers": raw.customers, "raw_policies": raw.policies, "raw_claims": raw.claims, "raw_transactions": raw.transactions}
    folder = f"{warehouse_root(spark)}/quarantine/{_tag(source_dir)}"
    out = None
    for name, split in split_sources(names).items():
        write_table(split.accepted, f"{folder}/accepted/{name}")
        stored = write_and_read(spark, split.quarantined, f"{folder}/quarantined/{name}")
        part = stored.select(F.lit(name).alias("table_name"), F.col(stored.columns[0]).alias("record_id"), "reason")
        out = part if out is None else out.unionByName(part)
    return out


def trusted_marts_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The policy summary of marts built from sound rows of every claims source, published once all checks pass."""
    from covermart.plans.trusted import refresh_trusted_marts

    return refresh_trusted_marts(spark, source_dir, f"{warehouse_root(spark)}/trusted")["fct_policy_summary"]


def metric_extract_from_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """All metrics by every attribute that may slice them, from the published marts, stored for dashboards."""
    from covermart.plans.refresh import published_star

    warehouse_refresh(spark, source_dir)  # does nothing if these exports are published already
    extract = metric_extract(published_star(spark, f"{warehouse_root(spark)}/warehouse"))
    return _mart(spark, extract, "metric_extract", source_dir)


def publish_layer_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the warehouse as lasting raw, staging and marts layers; one row per column, with type and fill."""
    from covermart.plans.refresh import published_paths

    warehouse_refresh(spark, source_dir)  # does nothing if these exports are published already
    root = f"{warehouse_root(spark)}/warehouse"
    published = publish_layers(spark, published_paths(spark, root), f"{root}/layers")
    return write_and_read(spark, describe_columns(spark, published), f"{root}/catalog/{_tag(source_dir)}")


def compare_mart_builds(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the claim changes would alter in the published marts, per mart and column."""
    from covermart.plans.compare import compare_builds
    from covermart.plans.refresh import MARTS, published_star

    warehouse_refresh(spark, source_dir)  # does nothing if these exports are published already
    published = published_star(spark, f"{warehouse_root(spark)}/warehouse")
    changed = published.with_claims(_merged_claims(spark, source_dir, published))
    later = {name: stored(getattr(changed, name), f"compared-{name}") for name in MARTS}
    return compare_builds({name: getattr(published, name) for name in MARTS}, later)
