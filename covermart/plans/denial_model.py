"""A score of how likely a filed claim ends denied rather than settled.

The score rests on what is known when a claim is filed: its intake form, policy,
holder, category, date and amount. Claims are dealt into folds by a hash of their id,
and each fold is scored by a model that learned from the decided claims of the others.
So no claim's own outcome shapes its score, and decided claims show how good the scores are.

Everything runs as Spark ML stages on hashed features. These need no dictionary, so new
words, papers or categories do no harm, and nothing is fitted but the regression.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermart.operators.skew import hot_keys, lookup_join

FOLDS = 5
ATTRIBUTES = ["claim_category", "channel", "policy_type", "customer_segment", "state"]
NUMBERS = ["claimed", "of_coverage", "premium", "age", "policy_days", "days_to_report", "days_overdue", "n_papers"]
WORDS = 512  # hashed words of the statement and papers attached


def _one_each(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per non-NULL ``key``: the largest of the rows that share it."""
    found = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*columns)).alias("row"))
    return found.select(key, "row.*")


def _amount(value: Column) -> Column:
    return F.log1p(F.greatest(value.cast("double"), F.lit(0.0)))


def claim_features(stg_claims: DataFrame, stg_policies: DataFrame, stg_customers: DataFrame, intake: DataFrame) -> DataFrame:
    """One row per claim id with its features, ``outcome`` and ``fold``.

    ``outcome`` is ``Denied`` or ``Settled`` if the claim's rows hold exactly one of the
    two, else NULL. A missing number counts as 0 and is marked as missing.
    """
    has = lambda status: F.max(F.col("claim_status").eqNullSafe(status))
    decided = F.when(has("Denied") & ~has("Settled"), "Denied").when(has("Settled") & ~has("Denied"), "Settled")
    filed = ["policy_id", "claim_category", "claim_amount", "claim_date"]
    claims = stg_claims.groupBy("claim_id").agg(decided.alias("outcome"), F.max(F.struct(*filed)).alias("row"))
    claims = claims.select("claim_id", "outcome", "row.*")

    policies = _one_each(
        stg_policies, "policy_id", ["customer_id", "policy_type", "coverage_amount", "annual_premium_amount", "policy_start_date"]
    )
    holders = _one_each(stg_customers, "customer_id", ["age", "customer_segment", "state_code"])
    held = lookup_join(policies, holders, "customer_id", hot=hot_keys(stg_policies, "customer_id"))
    rows = lookup_join(claims, held, "policy_id")
    forms = _one_each(intake, "claim_id", ["loss_date", "report_channel", "premium_days_overdue", "documents", "statement"])
    rows = rows.join(forms, "claim_id", "left")

    papers = F.filter(F.split(F.coalesce("documents", F.lit("")), ";"), lambda p: p != "")
    words = F.array_remove(F.split(F.lower(F.coalesce("statement", F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    plain = lambda c: F.coalesce(F.lower(F.trim(c)), F.lit("missing"))
    numbers = {
        "claimed": _amount(F.col("claim_amount")),
        "of_coverage": F.least(F.try_divide(F.col("claim_amount").cast("double"), F.col("coverage_amount").cast("double")), F.lit(2.0)),
        "premium": _amount(F.col("annual_premium_amount")),
        "age": F.col("age").cast("double"),
        "policy_days": _amount(F.datediff("claim_date", "policy_start_date")),
        "days_to_report": _amount(F.datediff("claim_date", F.try_to_date("loss_date", "yyyy-MM-dd"))),
        "days_overdue": F.least(F.col("premium_days_overdue").try_cast("double"), F.lit(180.0)),
        "n_papers": F.size(papers).cast("double"),
    }
    return rows.select(
        "claim_id",
        "outcome",
        F.pmod(F.xxhash64("claim_id"), F.lit(FOLDS)).alias("fold"),
        *[plain(F.col(c)).alias(name) for c, name in zip(["claim_category", "report_channel", "policy_type", "customer_segment", "state_code"], ATTRIBUTES)],
        *[F.coalesce(value, F.lit(0.0)).alias(name) for name, value in numbers.items()],
        F.concat_ws(" ", *[F.when(value.isNull(), F.lit(name)) for name, value in numbers.items()]).alias("missing"),
        F.concat(words, F.transform(papers, lambda p: F.concat(F.lit("paper "), p))).alias("words"),
    )


def score_claims(features: DataFrame) -> DataFrame:
    """``claim_id``, ``outcome`` and ``denial_score`` of every claim of ``claim_features``.

    A fold whose other folds hold no decided claim, or only one kind, gets the share of denied
    ones among them (one half if there are none).
    """
    hasher = FeatureHasher(inputCols=[*ATTRIBUTES, "missing"], outputCol="attributes", numFeatures=256)
    counted = HashingTF(inputCol="words", outputCol="said", numFeatures=WORDS, binary=True)
    whole = VectorAssembler(inputCols=["attributes", "said", *NUMBERS], outputCol="features")
    rows = whole.transform(counted.transform(hasher.transform(features)))
    rows = rows.select("claim_id", "outcome", "fold", "features", F.col("outcome").eqNullSafe("Denied").cast("double").alias("label"))
    known = features.where("outcome is not null").groupBy("fold").agg(F.count("*").alias("n"), F.count_if(F.col("outcome") == "Denied").alias("denied"))
    counts = {r.fold: (r.n, r.denied) for r in known.collect()}
    scored = None
    for fold in range(FOLDS):
        n, denied = (sum(c[k] for f, c in counts.items() if f != fold) for k in (0, 1))
        own = rows.where(F.col("fold") == fold)
        if 0 < denied < n:
            learner = LogisticRegression(maxIter=40, regParam=0.02)
            model = learner.fit(rows.where((F.col("fold") != fold) & F.col("outcome").isNotNull()))
            part = model.transform(own).withColumn("denial_score", vector_to_array("probability")[1])
        else:
            part = own.withColumn("denial_score", F.lit(denied / n if n else 0.5))
        part = part.select("claim_id", "outcome", "denial_score")
        scored = part if scored is None else scored.unionByName(part)
    return scored
