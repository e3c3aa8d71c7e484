"""Left lookup joins that stay balanced when a few keys hold many rows.

A fact such as transactions can put a tenth or more of its rows on one policy. A
plain sort-merge join sends that whole group to one task, and so it does with all
rows that have no key. ``lookup_join`` avoids both:

* rows with a NULL key match nothing, so they never enter the join: they get
  NULLs for the lookup's columns and are put back afterwards, without a shuffle;
* a key is hot if it alone holds more rows than one task's fair share (all rows
  over the number of shuffle partitions). So there are never more hot keys than
  partitions, whatever the data. The few lookup rows of hot keys are sent to all
  tasks, and the rows that hold these keys stay where they are.

Results are exactly those of ``fact.join(lookup, key, "left")``. Shares are
estimated on a sample; an estimate only places work and never changes results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLED_PER_TASK = 1000


def shuffle_tasks(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return max(2, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def hot_keys(df: DataFrame, key: str, tasks: int | None = None, seed: int = 7) -> list[tuple[object, float]]:
    """Non-NULL keys that hold more than 1 / ``tasks`` of ``df``'s rows, with their share.

    ``tasks`` defaults to the session's shuffle partitions. About
    ``SAMPLED_PER_TASK`` rows per task are looked at.
    """
    tasks = tasks or shuffle_tasks(df.sparkSession)
    total = df.count()
    if total == 0:
        return []
    fraction = min(1.0, tasks * SAMPLED_PER_TASK / total)
    keys = df.select(key).where(F.col(key).isNotNull())
    if fraction < 1.0:
        keys = keys.sample(withReplacement=False, fraction=fraction, seed=seed)
    share = F.count(F.lit(1)) / F.lit(fraction * total)
    found = keys.groupBy(key).agg(share.alias("share"), F.count(F.lit(1)).alias("n"))
    # A single row is no group, however small the table.
    rows = found.where((F.col("share") > 1 / tasks) & (F.col("n") > 1)).orderBy(F.desc("share")).collect()
    return [(r[key], r["share"]) for r in rows]


def lookup_join(
    fact: DataFrame,
    lookup: DataFrame,
    key: str,
    *,
    hot: list[tuple[object, float]] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """``fact LEFT JOIN lookup USING (key)`` without a shuffle of rows whose key is hot or NULL.

    ``hot`` lists (key, share) pairs; when omitted they are detected on ``fact``.
    ``lookup`` must not repeat fact column names other than ``key``. Output columns:
    the fact's, then the lookup's.
    """
    if hot is None:
        hot = hot_keys(fact, key, tasks)
    added = [f for f in lookup.schema.fields if f.name != key]
    columns = [*fact.columns, *[f.name for f in added]]
    unkeyed = F.col(key).isNull()
    if hot:
        is_hot = F.col(key).isin([value for value, _ in hot])
        keyed = fact.where(~is_hot)
        aside = fact.where(unkeyed | is_hot).join(F.broadcast(lookup.where(is_hot)), key, "left")
    else:
        keyed = fact.where(~unkeyed)
        aside = fact.where(unkeyed).select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in added])
    return keyed.join(lookup, key, "left").select(*columns).unionByName(aside.select(*columns))
