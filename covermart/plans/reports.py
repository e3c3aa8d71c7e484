"""Ready-made reports over the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covermart.functions.columns import SUM_MONEY, exact_round1, money_sum, safe_ratio
from covermart.operators.rollups import grouped_sums

ALL = "ALL"


def loss_ratio_by_policy_type(fct_policies: DataFrame, claims_by_policy: DataFrame) -> DataFrame:
    """Policies, written premium, settled payout and loss ratio per policy type.

    Settled payouts are rolled up per policy before the join, so a policy's
    premium is counted once however many claims it has. Highest ratio first,
    NULL ratios last.
    """
    payouts = claims_by_policy.select("policy_id", F.col("total_settlement_paid").alias("payout"))
    per_type = (
        fct_policies.join(payouts, "policy_id", "left")
        .groupBy("policy_type")
        .agg(
            F.count(F.lit(1)).alias("policy_count"),
            money_sum("annual_premium_amount").alias("total_annual_premium"),
            F.coalesce(money_sum("payout"), F.lit(0).cast(SUM_MONEY)).alias("total_settlement_paid"),
        )
    )
    return per_type.withColumn(
        "loss_ratio", safe_ratio("total_settlement_paid", "total_annual_premium")
    ).orderBy(F.desc_nulls_last("loss_ratio"), F.asc_nulls_last("policy_type"))


def active_policy_rollup(fct_policies: DataFrame) -> DataFrame:
    """Active policies per type plus a total labelled ``ALL``, sorted by label.

    A NULL policy type is also labelled ``ALL`` (the ambiguity is kept). With no
    active policy the result is the single row (``ALL``, 0): the total comes from
    a global aggregate over the per-type counts, which always yields one row.
    """
    per_type = (
        fct_policies.where(F.col("is_active_policy"))
        .groupBy("policy_type")
        .agg(F.count(F.lit(1)).alias("active_policy_count"))
    )
    total = per_type.agg(
        F.lit(ALL).alias("policy_type"),
        F.coalesce(F.sum("active_policy_count"), F.lit(0)).cast("bigint").alias("active_policy_count"),
    )
    labelled = per_type.select(
        F.coalesce(F.col("policy_type"), F.lit(ALL)).alias("policy_type"), "active_policy_count"
    )
    return labelled.unionByName(total).orderBy("policy_type", "active_policy_count")


def settlement_time_rollup(claims: DataFrame, policy_rows: DataFrame | None = None) -> DataFrame:
    """Settled claims per category with mean (one decimal, halves away from zero),
    minimum and maximum days to settle, plus an ``ALL`` total; sorted by label.

    ``claims`` are the fact's rows, or staged ones together with ``policy_rows``
    (see :func:`covermart.operators.rollups.grouped_sums`).
    """
    days = F.col("days")
    per_category = grouped_sums(
        claims.where(F.col("is_settled_claim")).withColumn("days", F.col("days_to_settlement")),
        ["claim_category"],
        [F.count(F.lit(1)).alias("n"), F.sum(days.cast("bigint")).alias("total_days"), F.count(days).alias("n_days")],
        policy_rows,
        lowest=["days"],
        highest=["days"],
    )
    total = per_category.agg(
        F.lit(None).cast("string").alias("claim_category"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        F.sum("total_days").alias("total_days"),
        F.sum("n_days").alias("n_days"),
        F.min("min_days").alias("min_days"),
        F.max("max_days").alias("max_days"),
    )
    both = per_category.unionByName(total)
    return both.select(
        F.coalesce(F.col("claim_category"), F.lit(ALL)).alias("claim_category"),
        F.col("n").cast("bigint").alias("settled_claim_count"),
        exact_round1(F.col("total_days"), F.col("n_days")).alias("avg_days_to_settlement"),
        F.col("min_days").cast("int").alias("min_days_to_settlement"),
        F.col("max_days").cast("int").alias("max_days_to_settlement"),
    ).orderBy("claim_category", "settled_claim_count")


CUSTOMER_360_COLUMNS = [
    "customer_id",
    "customer_name",
    "state_code",
    "customer_segment",
    "age_band",
    "policy_count",
    "active_policy_count",
    "total_annual_premium",
    "total_coverage",
    "claim_count",
    "total_claim_amount",
    "total_settlement_paid",
    "transaction_count",
    "total_transaction_amount",
    "customer_loss_ratio",
]


def customer_360(
    dim_customers: DataFrame,
    policies_by_customer: DataFrame,
    claims_by_customer: DataFrame,
    transactions_by_customer: DataFrame,
) -> DataFrame:
    """Every customer row with policy, claim and transaction totals and a loss ratio.

    Claim payouts and transactions count whatever their status. The three inputs
    are already one row per customer_id and share its partitioning, so the joins
    shuffle only the customer dimension. Highest ratio first, NULLs last.
    """
    joined = (
        dim_customers.join(policies_by_customer, "customer_id", "left")
        .join(claims_by_customer, "customer_id", "left")
        .join(transactions_by_customer, "customer_id", "left")
    )
    counts = ["policy_count", "active_policy_count", "claim_count", "transaction_count"]
    sums = [
        "total_annual_premium",
        "total_coverage",
        "total_claim_amount",
        "total_settlement_paid",
        "total_transaction_amount",
    ]
    filled = joined.select(
        "customer_id",
        "customer_name",
        "state_code",
        "customer_segment",
        "age_band",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        *[F.coalesce(F.col(c), F.lit(0)).cast(SUM_MONEY).alias(c) for c in sums],
    )
    return (
        filled.withColumn(
            "customer_loss_ratio", safe_ratio("total_settlement_paid", "total_annual_premium")
        )
        .select(*CUSTOMER_360_COLUMNS)
        .orderBy(F.desc_nulls_last("customer_loss_ratio"), F.asc_nulls_last("customer_id"))
    )


def top_customers_by_loss_ratio(customer_360_rows: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customer rows with the highest loss ratio, ranked 1..n.

    Ties are broken by customer id, then the remaining attributes. The top-n is
    a bounded ``limit`` after a sort (each partition keeps its own top n), and the
    rank is numbered over those n rows only.
    """
    order = [
        F.desc("customer_loss_ratio"),
        F.asc("customer_id"),
        F.asc_nulls_last("customer_name"),
        F.asc_nulls_last("state_code"),
        F.asc_nulls_last("customer_segment"),
        F.asc("policy_count"),
    ]
    top = customer_360_rows.where(F.col("customer_loss_ratio").isNotNull()).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id",
        "customer_name",
        "state_code",
        "customer_segment",
        "policy_count",
        "total_annual_premium",
        "total_settlement_paid",
        "customer_loss_ratio",
    ).orderBy("rank")


def premium_collection_by_policy_type(fct_policy_summary: DataFrame) -> DataFrame:
    """Written premium against premium collected per policy type, with a collection ratio."""
    per_type = fct_policy_summary.groupBy("policy_type").agg(
        F.count(F.lit(1)).alias("policy_count"),
        money_sum("annual_premium_amount").alias("total_annual_premium"),
        money_sum("total_premium_paid").alias("total_premium_paid"),
        money_sum("total_premium_adjustments").alias("total_premium_adjustments"),
        money_sum("total_net_premium_collected").alias("total_net_premium_collected"),
    )
    return per_type.withColumn(
        "collection_ratio", safe_ratio("total_net_premium_collected", "total_annual_premium")
    ).orderBy(F.asc_nulls_last("policy_type"))


def top_policies_by_transaction_count(transactions_by_policy: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` policies with the most transactions and their share of all transactions.

    The share's denominator is every transaction fact row (NULL policies
    included). It is a subquery over the same roll-up, whose shuffle both share.
    """
    total = transactions_by_policy.agg(F.sum("transaction_count")).scalar().cast("double")
    order = [F.desc("transaction_count"), F.asc("policy_id")]
    top = (
        transactions_by_policy.where(F.col("policy_id").isNotNull()).orderBy(*order).limit(n)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "policy_id",
        "transaction_count",
        "total_premium_paid",
        "total_net_premium_collected",
        F.try_divide(F.col("transaction_count").cast("double"), total).alias("share"),
    ).orderBy("rank")


def slice_by_calendar(
    fact: DataFrame,
    date_column: str,
    calendar: DataFrame,
    attributes: list[str],
    measures: dict[str, Column],
    policy_rows: DataFrame | None = None,
) -> DataFrame:
    """Group a fact by attributes of the calendar row of its date.

    ``measures`` maps output names to additive aggregates over fact rows (counts
    or sums). The fact is first aggregated per date, which leaves at most one
    row per date and task before the shuffle; the per-date rows are matched to
    the calendar (a left join: dates outside it, or NULL, keep NULL attributes)
    and summed again. The calendar is broadcast: its size is fixed by its date
    range, not by the data. ``fact`` may be staged rows together with ``policy_rows``.
    """
    totals = [agg.alias(name) for name, agg in measures.items()]
    per_day = grouped_sums(fact, [F.col(date_column).alias("__day")], totals, policy_rows)
    days = calendar.select("date_day", *attributes)
    joined = per_day.join(F.broadcast(days), per_day["__day"] == days["date_day"], "left")
    return joined.groupBy(*attributes).agg(*[F.sum(name).alias(name) for name in measures])


def type_by_policy(stg_policies: DataFrame) -> DataFrame:
    """One policy_type per policy id: of several rows, the first non-NULL type in code-point order."""
    known = stg_policies.where(F.col("policy_id").isNotNull())
    return known.groupBy("policy_id").agg(F.min("policy_type").alias("policy_type"))


def collections_by_month_and_type(stg_transactions: DataFrame, stg_policies: DataFrame) -> DataFrame:
    """Money collected per transaction month and policy type.

    Completed premium payments, completed adjustments, completed refunds and
    the completed net of every type, plus the number of transactions of any
    status; types compare exactly. Each transaction counts once, under its
    policy's type (of several policy rows, see ``type_by_policy``); transactions
    without a matching policy fall into the NULL type. Transactions are summed per policy
    and month first, so a policy with a large share of all rows becomes at most
    one row per month before it meets the policy rows.
    """
    amount = F.col("transaction_amount")
    completed = F.col("transaction_status").eqNullSafe("Completed")

    def completed_sum(condition, name: str) -> Column:
        return F.sum(F.when(completed & condition, amount)).alias(name)

    per_policy = stg_transactions.groupBy(
        "policy_id", F.trunc("transaction_date", "month").alias("transaction_month")
    ).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        completed_sum(F.col("transaction_type").eqNullSafe("Premium Payment"), "premium_paid"),
        completed_sum(F.col("transaction_type").eqNullSafe("Adjustment"), "adjustments"),
        completed_sum(F.col("transaction_type").eqNullSafe("Refund"), "refunds"),
        completed_sum(F.lit(True), "net_collected"),
    )
    joined = per_policy.join(type_by_policy(stg_policies), "policy_id", "left")
    sums = ["premium_paid", "adjustments", "refunds", "net_collected"]
    return joined.groupBy("transaction_month", "policy_type").agg(
        F.sum("transaction_count").cast("bigint").alias("transaction_count"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(SUM_MONEY).alias(c) for c in sums],
    )


def policy_attrition_by_start_year(fct_policies: DataFrame) -> DataFrame:
    """Policies per start year and how many ended: lapsed, cancelled or expired.

    A policy id exported several times is one policy, with its latest start date
    and, of the rows that have it, an ended status if there is one.

    Statuses compare exactly (``lapsed`` is not ``Lapsed``). ``attrition_rate``
    is ended policies over all policies of the year, as a double. NULL start
    dates form their own year.
    """
    ended_first = F.when(F.col("policy_status").isin("Lapsed", "Cancelled", "Expired"), 1).otherwise(0)
    latest = F.max(F.struct("policy_start_date", ended_first.alias("ended"), "policy_status")).alias("latest")
    policies = fct_policies.groupBy("policy_id").agg(latest).select("latest.*")
    status = F.col("policy_status")
    per_year = policies.groupBy(F.trunc("policy_start_date", "year").alias("start_year")).agg(
        F.count(F.lit(1)).alias("policy_count"),
        F.count_if(status.eqNullSafe("Lapsed")).alias("lapsed"),
        F.count_if(status.eqNullSafe("Cancelled")).alias("cancelled"),
        F.count_if(status.eqNullSafe("Expired")).alias("expired"),
    )
    ended = F.col("lapsed") + F.col("cancelled") + F.col("expired")
    return per_year.withColumn("attrition_rate", safe_ratio(ended, F.col("policy_count")))


# Claims still being worked on, and the age buckets (days since filing, upper bounds inclusive).
OPEN_STATUSES = ["Open", "In Review", "Pending"]
AGE_BUCKETS = [(30, "0-30"), (90, "31-90"), (180, "91-180"), (365, "181-365")]
AGE_BUCKET_OLDEST = "over 365"


def claims_aging(stg_claims: DataFrame, as_of: Column) -> DataFrame:
    """Open claims (status exactly Open, In Review or Pending) by days since filing as of ``as_of``.

    One row per age bucket (``0-30``, ``31-90``, ``91-180``, ``181-365``,
    ``over 365``; NULL when the filing date is missing): open_claims and
    amount_claimed (sum of claim amounts, 0 when none). Claims filed after
    ``as_of`` are not yet open and are left out.
    """
    age = F.datediff(as_of, F.col("claim_date"))
    bucket = F.when(age.isNull(), F.lit(None).cast("string"))
    for upper, label in AGE_BUCKETS:
        bucket = bucket.when(age <= upper, F.lit(label))
    bucket = bucket.otherwise(F.lit(AGE_BUCKET_OLDEST))
    open_claims = stg_claims.where(
        F.col("claim_status").isin(OPEN_STATUSES) & (F.col("claim_date").isNull() | (age >= 0))
    )
    return open_claims.groupBy(bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("open_claims"),
        F.coalesce(F.sum("claim_amount"), F.lit(0)).cast(SUM_MONEY).alias("amount_claimed"),
    )


def loss_development(stg_claims: DataFrame) -> DataFrame:
    """Settled payouts per filing year by development month (a loss triangle).

    Over settled claims with both dates: development_month is the number of
    calendar months from the filing month to the settlement month (negative
    when settled before filing, as exported). Per (filing year, development
    month): settled_claims, paid (sum of payouts, 0 when none) and
    cumulative_paid (paid so far for that filing year). Claims are aggregated
    first; the running total is a window over those few rows per filing year.
    """
    settled = stg_claims.where(
        F.col("claim_status").eqNullSafe("Settled") & F.col("claim_date").isNotNull() & F.col("settlement_date").isNotNull()
    )
    months = F.months_between(
        F.trunc("settlement_date", "month"), F.trunc("claim_date", "month")
    ).cast("int")
    cells = settled.groupBy(
        F.trunc("claim_date", "year").alias("filing_year"), months.alias("development_month")
    ).agg(
        F.count(F.lit(1)).alias("settled_claims"),
        F.coalesce(F.sum("settlement_amount"), F.lit(0)).cast(SUM_MONEY).alias("paid"),
    )
    so_far = Window.partitionBy("filing_year").orderBy("development_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return cells.withColumn("cumulative_paid", F.sum("paid").over(so_far).cast(SUM_MONEY))


def outstanding_liability(stg_claims: DataFrame) -> DataFrame:
    """A simple reserve estimate per claim category, in one grouped pass.

    payout_ratio: payouts over amounts claimed, over settled claims with both
    amounts. For open claims (status exactly Open, In Review or Pending):
    open_claims, open_claimed (their claimed amounts, 0 when none) and
    estimated_outstanding = open_claimed x payout_ratio (NULL without a ratio).
    """
    settled = F.col("claim_status").eqNullSafe("Settled") & F.col("claim_amount").isNotNull() & F.col(
        "settlement_amount"
    ).isNotNull()
    still_open = F.col("claim_status").isin(OPEN_STATUSES)
    per_category = stg_claims.groupBy("claim_category").agg(
        F.sum(F.when(settled, F.col("settlement_amount"))).alias("__paid"),
        F.sum(F.when(settled, F.col("claim_amount"))).alias("__claimed"),
        F.count_if(still_open).alias("open_claims"),
        F.coalesce(F.sum(F.when(still_open, F.col("claim_amount"))), F.lit(0)).cast(SUM_MONEY).alias(
            "open_claimed"
        ),
    )
    ratio = safe_ratio("__paid", "__claimed")
    return per_category.select(
        "claim_category",
        "open_claims",
        "open_claimed",
        ratio.alias("payout_ratio"),
        (F.col("open_claimed").cast("double") * ratio).alias("estimated_outstanding"),
    )


def cash_loss_ratio(stg_transactions: DataFrame, stg_claims: DataFrame, stg_policies: DataFrame) -> DataFrame:
    """Settled payouts against premium collected, per year in which the money moved and policy type.

    Completed transactions of any type count in their transaction's year, settled
    claims' payouts in their settlement's year. Both are summed per policy and year
    before they meet the policies' types (see ``type_by_policy``).
    """
    none = F.lit(None).cast("decimal(18,2)")
    collected = stg_transactions.where(F.col("transaction_status") == "Completed").select(
        "policy_id", F.year("transaction_date").alias("calendar_year"), F.col("transaction_amount").alias("collected"), none.alias("paid")
    )
    paid = stg_claims.where(F.col("claim_status") == "Settled").select(
        "policy_id", F.year("settlement_date").alias("calendar_year"), none.alias("collected"), F.col("settlement_amount").alias("paid")
    )
    per_policy = collected.unionByName(paid).groupBy("policy_id", "calendar_year").agg(
        F.sum("collected").alias("collected"), F.sum("paid").alias("paid")
    )
    sums = per_policy.join(type_by_policy(stg_policies), "policy_id", "left").groupBy("calendar_year", "policy_type").agg(
        F.coalesce(F.sum("collected"), F.lit(0)).cast(SUM_MONEY).alias("net_premium_collected"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast(SUM_MONEY).alias("total_settlement_paid"),
    )
    return sums.withColumn("cash_loss_ratio", safe_ratio("total_settlement_paid", "net_premium_collected"))


def open_claims_by_month_end(stg_claims: DataFrame) -> DataFrame:
    """Claims opened, closed and still open per month, without gaps, with the amount still open.

    A claim closes when it is settled, at the earliest on its filing date. Claims
    are counted per month first, so the running totals go over a row per month.
    """
    amount = F.coalesce("claim_amount", F.lit(0))
    dated = stg_claims.where(F.col("claim_date").isNotNull())
    closed = F.when(F.col("settlement_date").isNotNull(), F.greatest("settlement_date", "claim_date"))
    moves = dated.select(
        F.explode(
            F.array(
                F.struct(F.last_day("claim_date").alias("month_end"), F.lit(1).alias("opened"), F.lit(0).alias("closed"), amount.alias("amount")),
                F.struct(F.last_day(closed).alias("month_end"), F.lit(0).alias("opened"), F.lit(1).alias("closed"), (-amount).alias("amount")),
            )
        ).alias("m")
    ).select("m.*")
    per_month = moves.where(F.col("month_end").isNotNull()).groupBy("month_end").agg(
        F.sum("opened").alias("opened_claims"), F.sum("closed").alias("closed_claims"), F.sum("amount").alias("amount")
    )
    first, last = (F.trunc(f("claim_date"), "month") for f in (F.min, F.max))
    months = dated.agg(F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    months = months.select(F.last_day("month").alias("month_end"))
    so_far = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = months.join(per_month, "month_end", "left").select(
        "month_end", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("opened_claims", "closed_claims", "amount")]
    )
    return rows.select(
        "month_end",
        "opened_claims",
        "closed_claims",
        F.sum(F.col("opened_claims") - F.col("closed_claims")).over(so_far).alias("open_claims"),
        F.sum("amount").over(so_far).cast(SUM_MONEY).alias("open_claim_amount"),
    )


def premium_to_claims_lag(stg_policies: DataFrame, stg_claims: DataFrame) -> DataFrame:
    """Days from a policy's start to its first claim, per policy type.

    Policy rows that share an id are one policy with the earliest start; claims are
    reduced to each policy's first before the join. The two percentiles are lags
    that occur: the smallest that at least that share of the lags don't exceed.
    """
    policies = stg_policies.where(F.col("policy_id").isNotNull()).groupBy("policy_id").agg(
        F.min("policy_type").alias("policy_type"), F.min("policy_start_date").alias("started")
    )
    first = stg_claims.where(F.col("policy_id").isNotNull()).groupBy("policy_id").agg(F.min("claim_date").alias("filed"))
    lags = policies.join(first, "policy_id", "left").select("policy_type", F.datediff("filed", "started").alias("lag"))
    # One row per type and lag: percentiles follow from running counts, whatever the number of policies.
    counts = lags.groupBy("policy_type", "lag").agg(F.count(F.lit(1)).alias("n"))
    of_type = Window.partitionBy("policy_type")
    n = F.when(F.col("lag").isNotNull(), F.col("n")).otherwise(0)
    counts = counts.withColumn("known", F.sum(n).over(of_type)).withColumn(
        "up_to", F.sum(n).over(of_type.orderBy(F.asc_nulls_first("lag")).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    reached = lambda tenths: F.min(F.when(10 * F.col("up_to") >= tenths * F.col("known"), F.col("lag")))
    return counts.groupBy("policy_type").agg(
        F.sum("n").alias("policy_count"),
        F.max("known").alias("claimed_policy_count"),
        F.min("lag").alias("min_lag_days"),
        reached(1).alias("p10_lag_days"),
        reached(5).alias("median_lag_days"),
        F.try_divide(F.sum(F.col("lag") * F.col("n")).cast("double"), F.max("known").cast("double")).alias("avg_lag_days"),
    )
