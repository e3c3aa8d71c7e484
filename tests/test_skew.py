"""The lookup join gives exactly the rows of a plain left join."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from covermart.operators.skew import hot_keys, lookup_join


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_salted_join_equals_plain_join_with_hot_and_null_keys(spark):
    rng = random.Random(3)
    # A third of the fact rows share key 7, a tenth have no key, the rest spread out.
    keys = [7] * 300 + [None] * 90 + [rng.randint(1, 60) for _ in range(510)]
    fact = spark.createDataFrame([(i, k, rng.random()) for i, k in enumerate(keys)], "id long, k long, v double")
    # Lookup rows repeat some keys (two rows for key 7 and key 3) and miss others.
    lookup_rows = [(k, f"c{k}") for k in range(1, 50)] + [(7, "c7b"), (3, "c3b"), (None, "no key")]
    lookup = spark.createDataFrame(lookup_rows, "k long, c string")
    hot = hot_keys(fact, "k", tasks=8)
    assert [k for k, _ in hot] == [7]
    salted = lookup_join(fact, lookup, "k", tasks=8)
    plain = fact.join(lookup, "k", "left").select("id", "k", "v", "c")
    assert _rows(salted) == _rows(plain)
    expected = 300 * 2 + 90 + sum(2 if k in (3, 7) else 1 for k in keys[390:])
    assert salted.count() == expected


def test_hot_keys_hold_more_than_a_fair_share(spark):
    assert hot_keys(spark.range(10_000).selectExpr("id % 1000 as k"), "k", tasks=100) == []
    assert len(hot_keys(spark.range(100).selectExpr("id % 4 as k"), "k", tasks=8)) == 4
    assert hot_keys(spark.range(5).selectExpr("id as k"), "k", tasks=8) == []
    assert hot_keys(spark.range(0).selectExpr("id as k"), "k") == []
    sampled = hot_keys(spark.range(600_000).selectExpr("case when id % 50 = 0 then 1 else id end as k"), "k", tasks=100)
    assert [k for k, _ in sampled] == [1]


def test_no_task_gets_the_hot_key_or_the_rows_without_one(spark):
    kept = spark.conf.get("spark.sql.adaptive.enabled")
    thresholds = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        key = "case when id % 3 = 0 then 1 when id % 3 = 1 then null else id end as k"
        fact = spark.range(0, 90_000, 1, 6).selectExpr("id", key)
        lookup = spark.range(90_000).selectExpr("id as k", "id as v")
        rows = lookup_join(fact, lookup, "k").groupBy(F.spark_partition_id()).count().collect()
        # 8 shuffle partitions and the 6 that rows without a key were read in.
        assert len(rows) >= 12
        assert max(r["count"] for r in rows) < 90_000 / 5
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", kept)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", thresholds)


def test_rows_stay_where_they_are_if_the_lookup_is_small(spark):
    fact = spark.range(9_000).selectExpr("id", "case when id % 3 = 0 then 1 else id end as k")
    joined = lookup_join(fact, spark.range(100).selectExpr("id as k", "id as v"), "k")
    assert "hashpartitioning" not in joined._jdf.queryExecution().executedPlan().toString()


def test_fact_with_salted_hot_policy_equals_unsalted_fact(spark):
    from covermart.operators import facts
    from covermart.plans.star import StarSchema
    from tests.conftest import data_dir

    star = StarSchema.from_source_dir(spark, data_dir("odd"))
    hot = hot_keys(star.raw.transactions, "policy_id", tasks=50)
    assert hot, "the odd copy has a policy holding a tenth of the transactions"
    salted = facts.fct_transactions(star.stg_transactions, star.stg_policies, hot=hot, tasks=50)
    plain = facts.fct_transactions(star.stg_transactions, star.stg_policies, hot=[])
    assert _rows(salted) == _rows(plain)


def test_customer_roll_ups_agree_across_routes(spark):
    from covermart.operators import rollups
    from covermart.plans.star import StarSchema
    from tests.conftest import data_dir

    star = StarSchema.from_source_dir(spark, data_dir("odd"))
    assert _rows(rollups.claims_by_customer(star.fct_claims)) == _rows(star.claims_by_customer)
    assert _rows(rollups.transactions_by_customer(star.fct_transactions)) == _rows(star.transactions_by_customer)
    assert _rows(rollups.claims_by_policy(star.fct_claims)) == _rows(star.claims_by_policy)
    assert _rows(rollups.transactions_by_policy(star.fct_transactions)) == _rows(star.transactions_by_policy)
