"""Idempotent micro-batch sinks.

Every micro-batch is written into its own ``batch_id=<n>`` partition with
dynamic partition overwrite. If a micro-batch is run again after a failure
(Structured Streaming replays the last uncommitted batch), its partition is
replaced by the same rows, so nothing is lost or counted twice.

An *upsert log* holds, per micro-batch, the new value of every key the batch
changed (the ``update`` output of a streaming aggregation). The current table
is the row of each key from its latest batch (:func:`read_upsert_log`).
:func:`compact_upsert_log` folds the log into a snapshot written under
``upto=<last batch>``; readers then combine the newest snapshot with the batch
partitions after it only, so reads stop growing with the log's history.
Nothing is deleted: older snapshots and batches stay until their owner
removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH_ID = "batch_id"


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch into ``path/batch_id=<batch_id>``, replacing an earlier attempt."""
    (
        df.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_ID)
        .parquet(path)
    )


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function: optionally transform the batch, then ``write_batch``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch) if transform else batch, batch_id, path)

    return run


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by ``write_batch`` (without the batch column); empty before any batch."""
    try:
        return spark.read.parquet(path).drop(BATCH_ID)
    except AnalysisException:
        return spark.createDataFrame([], schema)


UPTO = "upto"


def _latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != BATCH_ID]
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(F.struct(*values, BATCH_ID), F.col(BATCH_ID)).alias("v"))
        .select(*keys, "v.*")
    )


def _newest_snapshot(spark: SparkSession, snapshot_root: str | None) -> tuple[DataFrame | None, int]:
    if snapshot_root is None:
        return None, -1
    try:
        snapshots = spark.read.parquet(snapshot_root)
    except AnalysisException:
        return None, -1
    upto = snapshots.agg(F.max(UPTO)).first()[0]
    if upto is None:
        return None, -1
    return snapshots.where(F.col(UPTO) == upto).drop(UPTO), upto


def read_upsert_log(
    spark: SparkSession, path: str, keys: list[str], schema: str, snapshot_root: str | None = None
) -> DataFrame:
    """Current value per key: the key's row from the latest micro-batch that changed it.

    With ``snapshot_root``, the newest compacted snapshot is combined with the
    log partitions written after it only (pruned on ``batch_id``).
    """
    snapshot, upto = _newest_snapshot(spark, snapshot_root)
    try:
        log = spark.read.parquet(path).where(F.col(BATCH_ID) > upto)
    except AnalysisException:
        if snapshot is None:
            return spark.createDataFrame([], schema)
        log = None
    rows = snapshot if log is None else (log if snapshot is None else snapshot.unionByName(log))
    return _latest_per_key(rows, keys).drop(BATCH_ID)


def compact_upsert_log(spark: SparkSession, path: str, keys: list[str], snapshot_root: str) -> int | None:
    """Fold the log into a new snapshot ``snapshot_root/upto=<last batch>``.

    Returns the last batch folded in (None when the log is empty). The new
    snapshot is written whole before readers can pick it up; earlier
    snapshots are left in place.
    """
    snapshot, upto = _newest_snapshot(spark, snapshot_root)
    log = spark.read.parquet(path).where(F.col(BATCH_ID) > upto)
    last = log.agg(F.max(BATCH_ID)).first()[0]
    if last is None:
        return None
    rows = log.where(F.col(BATCH_ID) <= last)
    if snapshot is not None:
        rows = snapshot.unionByName(rows)
    folded = _latest_per_key(rows, keys)
    folded.write.mode("overwrite").parquet(f"{snapshot_root}/{UPTO}={last}")
    return last
