"""Column-level helpers: strict casts, flags, bands, date grains and ratios."""

from covermart.functions.casts import strict_date, strict_decimal, strict_int_from_text
from covermart.functions.columns import (
    age_band,
    date_grain,
    exact_round1,
    flag_equals,
    money_sum,
    safe_ratio,
)

__all__ = [
    "age_band",
    "date_grain",
    "exact_round1",
    "flag_equals",
    "money_sum",
    "safe_ratio",
    "strict_date",
    "strict_decimal",
    "strict_int_from_text",
]
