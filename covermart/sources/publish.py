"""Writing tables and views.

Tables are Parquet folders written whole (``mode("overwrite")``); a folder is
complete once Spark's job commit leaves its ``_SUCCESS`` marker. Staging views
are session views over the typed projections, so they hold no copy of the data.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from covermart import __version__
from covermart.session import shared_dir


WAREHOUSE_DIR_CONF = "covermart.warehouse.dir"


def warehouse_root(spark: SparkSession) -> str:
    """Warehouse folder: the session setting ``covermart.warehouse.dir`` when given,
    else ``covermart-<version>`` under the session's shared folder, so stream
    checkpoints and published runs of one release are never resumed by another."""
    configured = spark.conf.get(WAREHOUSE_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_dir(spark)}/covermart-{__version__}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, compression: str | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing any earlier copy whole.

    ``compression`` names a Parquet codec in place of the session's.
    """
    writer = df.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored table, which cuts the lineage."""
    write_table(df, path)
    return spark.read.parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a new Parquet table in the shared folder.

    It takes less space than a checkpoint, and Spark knows its size: joined with large
    rows, a small table is sent to all tasks and the large rows stay where they are.
    """
    return write_and_read(df.sparkSession, df, f"{shared_dir(df.sparkSession)}/{name}-{uuid4().hex}")


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a table folder was fully written (its ``_SUCCESS`` marker exists).

    Creating the reader resolves the path on the driver; no job is started.
    """
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` as the session view ``name`` (no data is copied)."""
    df.createOrReplaceTempView(name)
    return df
