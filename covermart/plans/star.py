"""The star schema as lazy DataFrames over the raw exports.

``StarSchema`` wires staging, dimensions, facts and roll-ups together once, so
every report and metric shares the same plans. Nothing runs until an action;
hot join keys are detected on first use of a row-level fact and reused.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from covermart.operators import dims, facts, rollups, staging
from covermart.operators.skew import hot_keys
from covermart.sources.raw import RawTables


class StarSchema:
    """Staging views, dimensions, facts and per-policy roll-ups of one set of raw tables."""

    def __init__(self, spark: SparkSession, raw: RawTables, stg_claims: DataFrame | None = None):
        self.spark = spark
        self.raw = raw
        self._stg_claims_override = stg_claims

    @classmethod
    def from_source_dir(cls, spark: SparkSession, source_dir: str) -> "StarSchema":
        """Build over ``<source_dir>/raw_*.parquet``."""
        return cls(spark, RawTables.load(spark, source_dir))

    def with_claims(self, stg_claims: DataFrame) -> "StarSchema":
        """The same schema with another claims table (e.g. after merging the change feed)."""
        return StarSchema(self.spark, self.raw, stg_claims=stg_claims)

    # staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw.customers)

    @cached_property
    def stg_policies(self) -> DataFrame:
        return staging.stg_policies(self.raw.policies)

    @cached_property
    def stg_claims(self) -> DataFrame:
        if self._stg_claims_override is not None:
            return self._stg_claims_override
        return staging.stg_claims(self.raw.claims)

    @cached_property
    def stg_transactions(self) -> DataFrame:
        return staging.stg_transactions(self.raw.transactions)

    # dimensions
    @cached_property
    def dim_customers(self) -> DataFrame:
        return dims.dim_customers(self.stg_customers)

    @cached_property
    def dim_dates(self) -> DataFrame:
        return dims.dim_dates(dims.date_spine(self.spark))

    # facts
    @cached_property
    def fct_policies(self) -> DataFrame:
        return facts.fct_policies(self.stg_policies)

    # hot join keys (each detection is two small jobs, done once per schema)
    @cached_property
    def claim_hot_keys(self) -> list:
        # Detected on the raw claims even when another claims table is swapped in:
        # the keys only steer work placement, and the raw scan is the cheap one.
        return hot_keys(self.raw.claims, "policy_id")

    @cached_property
    def transaction_hot_keys(self) -> list:
        return hot_keys(self.raw.transactions, "policy_id")

    @cached_property
    def holder_hot_keys(self) -> list:
        return hot_keys(self.raw.policies, "customer_id")

    def hot_join_keys(self) -> dict[str, list]:
        """Hot keys of every salted join, detected now if not yet (e.g. before
        facts are built from several threads) and cached for later use."""
        return {
            "claims.policy_id": self.claim_hot_keys,
            "transactions.policy_id": self.transaction_hot_keys,
            "policies.customer_id": self.holder_hot_keys,
        }

    @cached_property
    def fct_claims(self) -> DataFrame:
        return facts.fct_claims(self.stg_claims, self.stg_policies, hot=self.claim_hot_keys)

    @cached_property
    def fct_transactions(self) -> DataFrame:
        return facts.fct_transactions(
            self.stg_transactions, self.stg_policies, hot=self.transaction_hot_keys
        )

    # Claims and transactions for sums: (rows, policy rows per id), as grouped_sums takes
    # them. No single row is joined.
    @cached_property
    def counted_claims(self) -> tuple[DataFrame, DataFrame | None]:
        return facts.flagged_claims(self.stg_claims), self.policy_rows

    @cached_property
    def counted_transactions(self) -> tuple[DataFrame, DataFrame | None]:
        return facts.flagged_transactions(self.stg_transactions), self.policy_rows

    # fact rows without their holder, for measures that are no sums: only rows of policy ids
    # with several policy rows are joined for their copies
    @cached_property
    def claim_rows(self) -> DataFrame:
        return facts.claim_rows(self.stg_claims, self.policy_rows)

    @cached_property
    def transaction_rows(self) -> DataFrame:
        return facts.transaction_rows(self.stg_transactions, self.policy_rows)

    # roll-ups (aggregated before any join with the parent)
    @cached_property
    def policy_rows(self) -> DataFrame:
        """Policy rows per policy id, shared by both roll-ups."""
        return rollups.policy_row_counts(self.stg_policies)

    @cached_property
    def claims_by_policy(self) -> DataFrame:
        return rollups.claims_by_policy_from_staged(self.stg_claims, self.stg_policies, self.policy_rows)

    @cached_property
    def transactions_by_policy(self) -> DataFrame:
        return rollups.transactions_by_policy_from_staged(
            self.stg_transactions, self.stg_policies, self.policy_rows
        )

    @cached_property
    def fct_policy_summary(self) -> DataFrame:
        return rollups.fct_policy_summary(
            self.fct_policies,
            self.dim_customers,
            self.claims_by_policy,
            self.transactions_by_policy,
            hot=self.holder_hot_keys,
        )

    @cached_property
    def claims_by_customer(self) -> DataFrame:
        return rollups.claims_by_customer_from_staged(self.stg_claims, self.stg_policies)

    @cached_property
    def transactions_by_customer(self) -> DataFrame:
        return rollups.transactions_by_customer_from_staged(self.stg_transactions, self.stg_policies)

    @cached_property
    def policies_by_customer(self) -> DataFrame:
        return rollups.policies_by_customer(self.fct_policies)


class StoredStar(StarSchema):
    """The same schema over stored tables: marts are read as they were built, the rest
    follows from the stored raw tables. Metrics and reports give the same answers on it."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame]):
        names = ("raw_customers", "raw_policies", "raw_claims", "raw_transactions")
        super().__init__(spark, RawTables(*[tables[n] for n in names]))
        for name in ("dim_customers", "dim_dates", "fct_policies", "fct_claims", "fct_transactions", "fct_policy_summary"):
            self.__dict__[name] = tables[name]  # takes the place of the cached property
        for kind in ("claim", "transaction"):
            self.__dict__[f"{kind}_rows"] = tables[f"fct_{kind}s"]
            self.__dict__[f"counted_{kind}s"] = (tables[f"fct_{kind}s"], None)


class StagedStar(StarSchema):
    """The same schema over staged tables that are stored already."""

    def __init__(self, spark: SparkSession, staged: dict[str, DataFrame]):
        names = ("stg_customers", "stg_policies", "stg_claims", "stg_transactions")
        super().__init__(spark, RawTables(*[staged[n] for n in names]))  # hot keys are looked for in these
        for name in names:
            self.keep(name, staged[name])

    def keep(self, name: str, stored: DataFrame) -> None:
        """Read a table as it was stored instead of working it out again."""
        self.__dict__[name] = stored  # takes the place of the cached property
