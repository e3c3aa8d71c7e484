"""Dimensions: customers with an age band, and the calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermart.functions.columns import age_band

# The calendar dimension covers 2018-01-01 up to, not including, 2029-01-01.
CALENDAR_START = dt.date(2018, 1, 1)
CALENDAR_END = dt.date(2029, 1, 1)


def dim_customers(stg_customers: DataFrame) -> DataFrame:
    """Staged customers plus ``age_band``; one row per staged row."""
    return stg_customers.select(
        "customer_id",
        "customer_name",
        "state_code",
        "age",
        age_band("age").alias("age_band"),
        "customer_segment",
    )


def date_spine(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """One row per day from ``start`` up to, not including, ``end`` (column ``date_day``).

    Generated with ``spark.range``, so the rows are produced on executors.
    """
    days = (end - start).days
    return spark.range(max(days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")
    )


def dim_dates(spine: DataFrame) -> DataFrame:
    """Calendar attributes of each ``date_day``.

    ``day_of_week`` counts from Sunday = 0, ``week_of_year`` is the ISO week,
    names are full English names, and ``year_quarter`` reads like ``2023-Q1``.
    """
    d = F.col("date_day")
    dow = (F.dayofweek(d) - 1).cast("int")
    return spine.select(
        d.cast("date").alias("date_day"),
        F.year(d).cast("int").alias("year_number"),
        F.quarter(d).cast("int").alias("quarter_number"),
        F.month(d).cast("int").alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        F.dayofyear(d).cast("int").alias("day_of_year"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        dow.isin(0, 6).alias("is_weekend"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.concat(F.date_format(d, "yyyy"), F.lit("-Q"), F.quarter(d).cast("string")).alias(
            "year_quarter"
        ),
    )
