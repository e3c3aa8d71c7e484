"""Casts from exported text that fail the job instead of producing NULL.

Each helper converts with ``try_cast`` and raises a runtime error when a
non-NULL input did not convert, so the behaviour is the same whether or not the
session runs in ANSI mode. Everything stays a JVM expression inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _strict(src: Column, typed: Column, what: str, name: str) -> Column:
    bad = src.isNotNull() & typed.isNull()
    message = F.concat(F.lit(f"cannot convert {name} to {what}: '"), src, F.lit("'"))
    return F.when(bad, F.raise_error(message)).otherwise(typed)


def strict_decimal(name: str, type_name: str = MONEY) -> Column:
    """Text such as ``1200``, ``1200.0`` or ``-159.78`` to a decimal; bad text fails."""
    src = F.col(name)
    return _strict(src, src.try_cast(type_name), type_name, name)


def strict_date(name: str) -> Column:
    """Text in ``yyyy-MM-dd`` to a date; any other non-NULL text fails."""
    src = F.col(name)
    typed = F.try_to_date(src, "yyyy-MM-dd")
    return _strict(src, typed, "date (yyyy-MM-dd)", name)


def strict_int_from_text(name: str) -> Column:
    """Day counts exported as ``36.0`` or ``36`` to an integer; bad text fails.

    The text goes through ``decimal(12,0)`` (half-up rounding of a fraction)
    before the integer, because a direct cast rejects the ``.0`` suffix.
    """
    src = F.col(name)
    typed = src.try_cast("decimal(12,0)").try_cast("int")
    return _strict(src, typed, "int", name)
