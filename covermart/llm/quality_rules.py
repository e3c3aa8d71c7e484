"""Quality rules: simple counts, and how much a text reads like trusted ones.

Every text is cut into tokens (runs of letters and digits, or of other signs). Its
tokens and pairs of neighbouring tokens are hashed into a fixed number of buckets.
Two bucket distributions are counted: one over the trusted documents, one over
the whole corpus. A text's score is its mean log-likelihood ratio between the two
per token or pair, so long and short texts compare. What is rarer among trusted
documents than in the corpus, such as strings of signs or link lists, pulls the score
down. The same fixed threshold decides on every document. The trusted distribution
may rest on a bounded sample of the trusted documents; the corpus is counted whole.

All of it runs on built-in Spark functions. Texts are never shuffled to count the
corpus; only one row per bucket leaves a task, and the weights, one number per
bucket, are the only thing that reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 14
SPACE = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once per row."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def _repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur twice or more.

    Windows are sorted by hash, so equal ones are neighbours; then the starts of the
    repeated ones are put in order, and each covers the words up to the next. (Unlike
    ``array_sort``, ``sort_array`` compares without calling a function per pair.)
    """
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    window = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])
    ordered = F.sort_array(F.transform(starts, lambda i: F.struct(window(i).alias("h"), i.alias("i"))))

    def repeated(found: Column) -> Column:
        same = lambda k, other: F.coalesce(F.get(found, other)["h"] == F.get(found, k)["h"], F.lit(False))
        kept = F.filter(found, lambda w, k: same(k, k - 1) | same(k, k + 1))
        return F.sort_array(F.transform(kept, lambda w: w["i"]))

    def covered(at: Column) -> Column:
        reach = F.transform(at, lambda i, k: F.least(F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    return F.when(F.size(words) < WINDOW, 0).otherwise(_let(_let(ordered, repeated), covered))


def _grams(text: Column, buckets: int) -> Column:
    """The buckets of a text's tokens and of its pairs of neighbouring tokens."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"), F.lit(0))
    bucket = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(buckets)).cast("int")

    def hashed(found: Column) -> Column:
        pairs = F.transform(found, lambda t, i: bucket(t, F.coalesce(F.get(found, i + 1), F.lit("\n"))))
        return F.concat(F.transform(found, lambda t: bucket(t)), pairs)

    return _let(tokens, hashed)


def bucket_weights(texts: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Log-likelihood ratio of each bucket between the trusted texts and all texts.

    ``texts`` has the columns ``text`` and ``trusted``. The trusted counts start with one
    occurrence per bucket on average, spread as in the corpus, so the fewer trusted
    texts there are, the closer all weights are to 0.
    """
    # An outer explode: a plain one would first filter out empty lists, working each out twice.
    grams = texts.select("trusted", F.explode_outer(_grams(F.col("text"), buckets)).alias("bucket"))
    rows = grams.groupBy("bucket").agg(F.count("*").alias("n"), F.count_if("trusted").alias("target")).where("bucket is not null").collect()
    raw, target = (sum(r[c] for r in rows) for c in ("n", "target"))
    weights = [0.0] * buckets
    for r in rows:
        share = r.n / raw
        weights[r.bucket] = math.log((r.target + buckets * share) / (target + buckets) / share)
    return weights


def apply_rules(
    docs: DataFrame,
    trusted_ids: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_words: int = 50,
    most_repeated: int = 50,
    least_score: float = -0.3,
    most_trusted: int = 100_000,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Judge every text by simple rules and by its likeness to trusted documents.

    ``trusted_ids`` holds the ids (column ``id_col``) of documents known to be good; at most
    ``most_trusted`` of them, chosen by a hash of the id, shape the trusted distribution.
    Returns per row: the id, ``n_words`` (between white space), ``word_chars`` (code
    points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier one), ``n_repeat_words`` (words in 3-word windows that the text has twice
    or more), ``base_failed`` (fewer than ``least_words`` words, or more than
    ``most_repeated`` percent repeated), ``score`` (mean log-likelihood ratio) and ``kept``.

    A NULL or empty text has no words, the score 0 and is not kept. Repeated rows
    are judged alike. Without trusted documents all scores are 0. Other columns
    are left out, whatever their names.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ids = trusted_ids.select(F.col(id_col).alias("id")).distinct().orderBy(F.xxhash64("id"), "id").limit(most_trusted)
    marked = texts.join(F.broadcast(ids.withColumn("known", F.lit(True))), "id", "left")  # most_trusted ids at most
    weights = bucket_weights(marked.select("text", F.col("known").isNotNull().alias("trusted")), buckets)
    table = F.split(F.lit(" ".join(map(repr, weights))), " ").cast("array<double>")

    text = F.col("text")
    mean = lambda grams: F.try_divide(F.aggregate(grams, F.lit(0.0), lambda s, b: s + F.get(table, b)), F.size(grams))
    repeated = _let(_words(text), lambda words: F.struct(F.size(words).alias("n"), _repeated_words(words).alias("again")))
    counted = texts.withColumn("words", repeated).select(
        F.col("id").alias(id_col),
        F.col("words.n").cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _repeated_lines(text).cast("long").alias("n_dup_lines"),
        F.col("words.again").cast("long").alias("n_repeat_words"),
        F.coalesce(_let(_grams(text, buckets), mean), F.lit(0.0)).alias("score"),
    )
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    verdict = counted.withColumn("base_failed", failed)
    return verdict.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score))


def rule_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule counts and verdict per document; documents labelled good and not toxic are the trusted ones."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return apply_rules(docs, labels.where("quality = 1 and toxic = 0"))
