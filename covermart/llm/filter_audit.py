"""How quality filters interact: what each removes, in every order they could be applied.

Each text is tested once against all filters; the failed ones are a bit mask. Counting
documents per part and mask leaves a few dozen cells, and every question about an
order of filters is answered from these. A recursive query extends orders by one unused
filter at a time, carries the bits already applied, and joins the cells to say what
the new filter removes at that step.

That a text repeats an earlier one depends on the whole table. Rows are counted per
text before anything else is done with them, so a text that a third of all rows
hold is one row per task, and its first row is then moved to the cell of first copies.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covermart.session import durable

FILTERS = {  # letter: what a failing text is like; a copy is found by counting, not by a test
    "A": "under 200 words",
    "B": "distinct words under half of all words",
    "C": "upper-case A-Z over 3 percent of its characters",
    "D": "holds one of # $ % & * |",
    "E": "equals the text of a smaller id",
}
COPY = 1 << list(FILTERS).index("E")

_LETTERS = ", ".join(f"struct('{f}' as letter, {1 << k} as bit)" for k, f in enumerate(FILTERS))

# One row per part and order of one to all filters, with the metrics of its last filter.
# ``seen`` are a part's cells, of which there are at most 32.
_ORDERS = f"""
with recursive orders(part, filter_order, applied, removed, kept, redundant, unique_fails, good_lost, toxic_lost) as (
  select part, '', 0, 0L, 0L, 0L, 0L, 0L, 0L from {{cells}}
  union all
  select
    part,
    concat(filter_order, letter),
    applied | bit,
    aggregate(seen, 0L, (s, c) -> s + if(c.mask & applied = 0 and c.mask & bit > 0, c.n, 0L)),
    aggregate(seen, 0L, (s, c) -> s + if(c.mask & (applied | bit) = 0, c.n, 0L)),
    aggregate(seen, 0L, (s, c) -> s + if(c.mask & applied > 0 and c.mask & bit > 0, c.n, 0L)),
    aggregate(seen, 0L, (s, c) -> s + if(c.mask = bit, c.n, 0L)),
    aggregate(seen, 0L, (s, c) -> s + if(c.mask & applied = 0 and c.mask & bit > 0, c.good, 0L)),
    aggregate(seen, 0L, (s, c) -> s + if(c.mask & applied = 0 and c.mask & bit > 0, c.toxic, 0L))
  from (
    select o.part, o.filter_order, o.applied, c.seen, inline(filter(array({_LETTERS}), x -> x.bit & o.applied = 0)) as (letter, bit)
    from orders o join {{cells}} c on o.part = c.part
  )
)
select * from orders where filter_order != ''
"""


def failed_filters(text: Column) -> Column:
    """The bits of the filters A to D that a text fails."""
    words = F.regexp_extract_all(text, F.lit(r"[^ \t-\r]+"), F.lit(0))
    sizes = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    capitals = F.length(text) - F.length(F.translate(text, string.ascii_uppercase, ""))
    tests = lambda s: [
        s["n"] < 200,
        100 * s["distinct"] < 50 * s["n"],
        100 * capitals > 3 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    total = lambda s: sum((t.cast("int") * (1 << k) for k, t in enumerate(tests(s))), F.lit(0))
    return F.transform(F.array(sizes), total)[0]


def mask_cells(rows: DataFrame) -> DataFrame:
    """Documents per part and mask of failed filters: ``n``, ``good`` and ``toxic`` ones.

    ``rows`` has a row per document: ``part``, ``id``, ``text_key`` (equal for equal texts),
    ``mask`` (without copies), ``good`` and ``toxic`` (0 or 1).
    """
    kinds = ["part", "mask", "good", "toxic"]
    counted = durable(rows.groupBy("text_key", *kinds).agg(F.count("*").alias("n"), F.min("id").alias("id")))
    # All rows count as copies, then one with the smallest id of its text is moved (a missing id comes last).
    copies = counted.select(*kinds, "n", F.lit(COPY).alias("copy"))
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", *kinds)).alias("first")
    move = F.array(*[F.struct(F.lit(n).cast("long").alias("n"), F.lit(copy).alias("copy")) for n, copy in ((1, 0), (-1, COPY))])
    moved = counted.groupBy("text_key").agg(first).select(*[f"first.{c}" for c in kinds], F.inline(move))
    return copies.unionByName(moved).groupBy("part", F.col("mask").bitwiseOR(F.col("copy")).alias("mask")).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def every_order(cells: DataFrame) -> DataFrame:
    """The metrics of each step of each order of the filters, per part, from ``mask_cells``."""
    spark = cells.sparkSession
    lists = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("seen"))
    lists = durable(lists)
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # the result grows with the number of parts
    try:
        orders = durable(spark.sql(_ORDERS, cells=lists))
    finally:
        spark.conf.set(limit, before)

    step = F.length("filter_order")
    whole = orders.where(step == len(FILTERS)).select("part", "filter_order")
    steps = whole.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    steps = steps.withColumn("prefix", F.expr("left(filter_order, step)"))
    metrics = orders.withColumn("letter", F.right("filter_order", F.lit(1))).withColumnRenamed("filter_order", "prefix")
    # An order of k filters begins (n - k)! orders of all n.
    begins = F.element_at(F.array(*[F.lit(math.factorial(len(FILTERS) - k)) for k in range(1, len(FILTERS) + 1)]), F.length("prefix"))
    shares = metrics.groupBy("part", "letter").agg(F.sum(F.col("removed") * begins).alias("shapley"))
    return steps.join(metrics, ["part", "prefix"]).join(shares, ["part", "letter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley",
        F.col("letter").alias("filter"),
    )


def audit_filters(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang"
) -> DataFrame:
    """Audit the five ``FILTERS`` over all orders in which they could run, per value of ``part_col``.

    ``labels`` has the id, ``quality`` and ``toxic`` of some documents. Returns one row per
    part, ``filter_order`` and ``step`` with the number of documents ``kept`` after the
    step and ``removed`` by it, those that fail its filter but were removed before
    (``redundant``), those that fail no other filter (``unique_fails``), the good and
    toxic ones among the removed, and ``shapley``: what the filter removes in all orders
    together, its fair share of the work.

    A NULL part counts as the empty string and a NULL text as an empty text. Of rows that
    repeat an id and text, all but one are copies; a document labelled more than once is
    good or toxic if any label says so. An empty table has no parts and gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.col(id_col).alias("id"),
        F.unhex(F.sha2(text, 256)).alias("text_key"),
        failed_filters(text).alias("mask"),
    )
    flag = lambda column: F.coalesce(F.max((F.col(column) == 1).cast("int")), F.lit(0)).alias("good" if column == "quality" else column)
    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(flag("quality"), flag("toxic"))
    rows = rows.join(known, "id", "left").na.fill(0, ["good", "toxic"])
    return every_order(mask_cells(rows))


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each quality filter removes from the documents of each language, in every order."""
    docs, labels = (spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(docs, labels)
