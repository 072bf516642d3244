"""Dimension builders: distinct members with dense surrogate keys, and the calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.functions.columns import date_key
from tallyhall.operators.numbering import number_rows
from tallyhall.session import freeze


def build_dimension(df: DataFrame, attributes: Sequence[str], key: str) -> DataFrame:
    """Distinct ``attributes`` (nulls are values) numbered 1..n in attribute order, nulls first.

    Text compares by code point and case-sensitively, with no trimming. The key comes first.
    """
    # Numbering reads the members twice, so they are kept; they are far fewer than the rows.
    members = freeze(df.select(*attributes).distinct())
    numbered = number_rows(members, list(attributes), key)
    return numbered.select(F.col(key).cast("long").alias(key), *attributes)


def calendar(first_day: Column, last_day: Column, source: DataFrame) -> DataFrame:
    """One row per day from min(first_day) to max(last_day) over ``source``, both inclusive.

    Columns: sk_date (yyyyMMdd), date, year, month, month_name, day, weekday_num (1 = Sunday),
    weekday_name, quarter, week_of_year (ISO-8601), is_weekend. Empty input gives no rows.
    """
    bounds = source.agg(F.min(first_day.cast("date")).alias("lo"), F.max(last_day.cast("date")).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi")))
    days = days.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return calendar_attributes(days, "date")


def calendar_attributes(days: DataFrame, date_col: str = "date") -> DataFrame:
    d = F.col(date_col)
    return days.select(
        date_key(d).alias("sk_date"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        F.dayofweek(d).alias("weekday_num"),
        F.date_format(d, "EEEE").alias("weekday_name"),
        F.quarter(d).alias("quarter"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )
