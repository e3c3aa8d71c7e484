"""Governed metrics and the dimensions they can be sliced by.

Two semantic models carry the metrics:

* ``policies`` is the policy summary (one row per policy row), default time
  ``policy_start_date``; its entity prefix is ``policy``;
* ``claims`` is the claim fact, default time ``claim_date``; entity prefix
  ``claim``. A claim reaches the policy attributes through its ``policy_id``.

Group-by names read ``<entity>__<dimension>``, ``<entity>__<date>__<grain>``,
``metric_time`` or ``metric_time__<grain>`` (grains: day, week, month, quarter,
year). Slicing a policy metric by a claim attribute is refused: one policy has
many claims, so premium would be repeated.

``query_metrics`` computes every metric of one model in a single aggregation.
A metric with a row filter yields NULL in groups where no row passes, and a
group where no requested metric of that model has a passing row is dropped, as
if each metric were computed on its own. Claim metrics sliced by policy
attributes are pre-aggregated per policy and attribute before the policy join.
Results of the two models are combined by a union and a grouping on the
dimension columns, which matches NULL group values to each other and needs no
join at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermart.functions.columns import SUM_MONEY, date_grain, safe_ratio
from covermart.operators.rollups import grouped_sums
from covermart.plans.star import StarSchema


class InvalidSlice(ValueError):
    """A metric cannot be grouped by the requested dimension."""


@dataclass(frozen=True)
class Metric:
    """A simple metric (an aggregate of one column, optionally over filtered rows) or a ratio."""

    name: str
    model: str
    agg: str = ""  # count | sum | avg | count_true | ratio
    column: str = ""
    row_filter: str | None = None  # boolean column the metric is restricted to
    numerator: str = ""
    denominator: str = ""


METRICS: dict[str, Metric] = {
    m.name: m
    for m in [
        Metric("policy_count", "policies", "count", "policy_id"),
        Metric("active_policies", "policies", "count", "policy_id", "is_active_policy"),
        Metric("total_annual_premium", "policies", "sum", "annual_premium_amount"),
        Metric("total_settlement_amount", "policies", "sum", "total_settlement_paid"),
        Metric(
            "loss_ratio",
            "policies",
            "ratio",
            numerator="total_settlement_amount",
            denominator="total_annual_premium",
        ),
        Metric("claim_count", "claims", "count", "claim_id"),
        Metric("settled_claims", "claims", "count_true", "is_settled_claim"),
        Metric(
            "average_time_to_claim_settlement",
            "claims",
            "avg",
            "days_to_settlement",
            "is_settled_claim",
        ),
    ]
}

ENTITY_OF_MODEL = {"policies": "policy", "claims": "claim"}
DIMENSIONS = {
    "policy": {
        "policy_type",
        "policy_status",
        "is_active_policy",
        "state_code",
        "customer_segment",
        "age_band",
        "policy_start_date",
    },
    "claim": {"claim_category", "claim_status", "is_settled_claim", "claim_date", "settlement_date"},
}
TIME_DIMENSIONS = {"policy_start_date", "claim_date", "settlement_date"}
DEFAULT_TIME = {"policies": "policy_start_date", "claims": "claim_date"}
GRAINS = {"day", "week", "month", "quarter", "year"}


@dataclass(frozen=True)
class _Dim:
    name: str  # output column name, as requested
    entity: str | None  # None for metric_time
    column: str | None
    grain: str | None


def _parse(name: str) -> _Dim:
    parts = name.split("__")
    if parts[0] == "metric_time":
        if len(parts) > 2 or (len(parts) == 2 and parts[1] not in GRAINS):
            raise InvalidSlice(f"unknown time dimension {name!r}")
        return _Dim(name, None, None, parts[1] if len(parts) == 2 else "day")
    if len(parts) not in (2, 3) or parts[0] not in DIMENSIONS:
        raise InvalidSlice(f"unknown dimension {name!r}; use <entity>__<dimension>")
    entity, column = parts[0], parts[1]
    if column not in DIMENSIONS[entity]:
        raise InvalidSlice(f"{entity!r} has no dimension {column!r}")
    grain = parts[2] if len(parts) == 3 else None
    if grain is not None and (column not in TIME_DIMENSIONS or grain not in GRAINS):
        raise InvalidSlice(f"{name!r}: a grain applies only to a date dimension")
    return _Dim(name, entity, column, grain)


def _dim_expr(dim: _Dim, model: str) -> Column:
    if dim.entity is None:
        return date_grain(DEFAULT_TIME[model], dim.grain or "day")
    col = F.col(dim.column)
    return date_grain(col, dim.grain) if dim.grain else col


def _base_metrics(names: list[str]) -> list[Metric]:
    """The simple metrics needed, ratio inputs included, without repeats."""
    out: list[Metric] = []
    for name in names:
        m = METRICS[name]
        for needed in ([METRICS[m.numerator], METRICS[m.denominator]] if m.agg == "ratio" else [m]):
            if needed not in out:
                out.append(needed)
    return out


def _components(m: Metric) -> list[Column]:
    """Additive partial aggregates of a simple metric (summable across pre-aggregates)."""
    f = F.col(m.row_filter) if m.row_filter else None
    value = F.col(m.column)
    if f is not None:
        value = F.when(f, value)
    cols: list[Column] = []
    if m.agg == "count":
        cols.append(F.count(value).alias(f"{m.name}__n"))
    elif m.agg == "count_true":
        cols.append(F.count_if(F.col(m.column)).alias(f"{m.name}__n"))
    elif m.agg == "sum":
        cols.append(F.sum(value).alias(f"{m.name}__s"))
    elif m.agg == "avg":
        cols.append(F.sum(value.cast("bigint")).alias(f"{m.name}__s"))
        cols.append(F.count(value).alias(f"{m.name}__n"))
    if f is not None:
        cols.append(F.count_if(f).alias(f"{m.name}__rows"))
    return cols


def _component_names(m: Metric) -> list[str]:
    names = {"count": ["__n"], "count_true": ["__n"], "sum": ["__s"], "avg": ["__s", "__n"]}[m.agg]
    if m.row_filter:
        names.append("__rows")
    return [m.name + suffix for suffix in names]


def _final(m: Metric) -> Column:
    if m.agg in ("count", "count_true"):
        value = F.col(f"{m.name}__n").cast("bigint")
    elif m.agg == "sum":
        value = F.col(f"{m.name}__s").cast(SUM_MONEY)
    elif m.agg == "avg":
        value = F.try_divide(F.col(f"{m.name}__s").cast("double"), F.col(f"{m.name}__n").cast("double"))
    else:
        value = safe_ratio(_final(METRICS[m.numerator]), _final(METRICS[m.denominator]))
    if m.row_filter:
        value = F.when(F.col(f"{m.name}__rows") > 0, value)
    return value


def _model_result(
    star: StarSchema, model: str, metrics: list[str], dims: list[_Dim], where: str | None
) -> DataFrame:
    base_metrics = [m for m in _base_metrics(metrics) if m.model == model]
    components = [c for m in base_metrics for c in _components(m)]
    own = ENTITY_OF_MODEL[model]
    foreign = [d for d in dims if d.entity not in (None, own)]
    if model == "policies" and foreign:
        raise InvalidSlice(
            f"policy metrics {metrics} cannot be grouped by claim attributes "
            f"{[d.name for d in foreign]}: a policy has many claims, so premium would repeat"
        )
    claims = star.counted_claims if where is None or "customer_id" not in where else (star.fct_claims, None)
    rows, policy_rows = (star.fct_policy_summary, None) if model == "policies" else claims
    if where is not None:
        rows = rows.where(where)
    if not foreign:
        partial = grouped_sums(rows, [_dim_expr(d, model).alias(d.name) for d in dims], components, policy_rows)
    else:
        # Claims by policy attributes: pre-aggregate per policy and claim attribute,
        # attach the policy attributes of every matching summary row, re-aggregate.
        local = [d for d in dims if d not in foreign]
        by = ["policy_id", *[_dim_expr(d, model).alias(d.name) for d in local]]
        per_policy = grouped_sums(rows, by, components, policy_rows)
        policy_side = star.fct_policy_summary.where(F.col("policy_id").isNotNull()).select(
            "policy_id", *[_dim_expr(d, "policies").alias(d.name) for d in foreign]
        )
        names = [n for m in base_metrics for n in _component_names(m)]
        partial = (
            per_policy.join(policy_side, "policy_id", "left")
            .groupBy(*[d.name for d in dims])
            .agg(*[F.sum(n).alias(n) for n in names])
        )
    wanted = [METRICS[n] for n in metrics if METRICS[n].model == model]
    result = partial.select(
        *[d.name for d in dims],
        *[_final(m).alias(m.name) for m in wanted],
        *[F.col(f"{m.name}__rows") for m in base_metrics if m.row_filter],
    )
    filtered = [m for m in wanted if m.row_filter]
    if dims and wanted and len(filtered) == len(wanted):
        result = result.where(F.greatest(*[F.col(f"{m.name}__rows") for m in filtered], F.lit(0)) > 0)
    return result.select(*[d.name for d in dims], *[m.name for m in wanted])


def query_metrics(
    star: StarSchema,
    metrics: list[str],
    group_by: list[str] | None = None,
    where: str | None = None,
) -> DataFrame:
    """Metrics side by side, grouped by dimension names (none: one total row).

    ``where`` is a SQL condition on the model's own columns, applied to its rows
    before grouping (e.g. ``"is_settled_claim"`` for claim metrics).

    Output columns: the group-by names in order, then the metrics in order.
    Raises :class:`InvalidSlice` for unknown names or a policy metric grouped by
    a claim attribute.
    """
    group_by = list(group_by or [])
    unknown = [m for m in metrics if m not in METRICS]
    if unknown:
        raise InvalidSlice(f"unknown metrics {unknown}; known: {sorted(METRICS)}")
    dims = [_parse(g) for g in group_by]
    models = [m for m in ("policies", "claims") if any(METRICS[n].model == m for n in metrics)]
    parts = [_model_result(star, model, metrics, dims, where) for model in models]
    if len(parts) == 1:
        return parts[0].select(*group_by, *metrics)
    combined = parts[0].unionByName(parts[1], allowMissingColumns=True)
    for extra in parts[2:]:
        combined = combined.unionByName(extra, allowMissingColumns=True)
    return combined.groupBy(*group_by).agg(
        *[F.first(m, ignorenulls=True).alias(m) for m in metrics]
    )


POLICY_SLICES = ["policy_type", "policy_status", "is_active_policy", "state_code", "customer_segment", "age_band"]
CLAIM_SLICES = ["claim_category", "claim_status", "is_settled_claim"]


def _sliced(rows: DataFrame, entity: str, columns: list[str], total: bool) -> DataFrame:
    """Each row once per slice, with the slice's name and value as text."""
    value = lambda name, v: F.struct(F.lit(name).alias("dimension_name"), v.cast("string").alias("dimension_value"))
    slices = [value(f"{entity}__{c}", F.col(c)) for c in columns]
    if total:
        slices.append(value("ALL", F.lit(None)))
    return rows.select("*", F.inline(F.array(*slices)))


def metric_extract(star: StarSchema) -> DataFrame:
    """Every metric by every attribute that may slice it, and in total, as one long table.

    Columns: metric_name, dimension_name ('ALL' for the total), dimension_value (as
    text) and metric_value (double). Each mart is read once for all its slices; a
    filtered metric has no row for a value where no row passes its filter.
    """
    by = ["dimension_name", "dimension_value"]
    parts = []
    for model in ("policies", "claims"):
        names = [n for n, m in METRICS.items() if m.model == model]
        base = [m for m in _base_metrics(names) if m.model == model]
        components, summed = [c for m in base for c in _components(m)], [n for m in base for n in _component_names(m)]
        if model == "policies":
            found = _sliced(star.fct_policy_summary, "policy", POLICY_SLICES, True).groupBy(*by).agg(*components)
        else:
            rows, policy_rows = star.counted_claims
            found = grouped_sums(_sliced(rows, "claim", CLAIM_SLICES, True), by, components, policy_rows)
            policies = star.fct_policy_summary.where(F.col("policy_id").isNotNull()).select("policy_id", *POLICY_SLICES)
            per_policy = grouped_sums(rows, ["policy_id"], components, policy_rows).join(policies, "policy_id", "left")
            sliced = _sliced(per_policy, "policy", POLICY_SLICES, False).groupBy(*by)
            found = found.unionByName(sliced.agg(*[F.sum(n).alias(n) for n in summed]))
        values = [
            F.struct(
                F.lit(n).alias("metric_name"),
                _final(METRICS[n]).cast("double").alias("metric_value"),
                (F.col(f"{n}__rows") > 0 if METRICS[n].row_filter else F.lit(True)).alias("has_rows"),
            )
            for n in names
        ]
        parts.append(found.select(*by, F.inline(F.array(*values))).where((F.col("dimension_name") == "ALL") | F.col("has_rows")))
    return parts[0].unionByName(parts[1]).select("metric_name", *by, "metric_value")
