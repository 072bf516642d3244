"""Exact distinct customers for any period, from a stored table of who ordered when.

The table holds a set of customers per order month and market. Months, quarters, years and trailing
years are unions of those sets, so the shipment fact is read once, however many periods are asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.operators.bitmaps import counted, key_sets, merged
from tallyhall.plans.shipments import Star, build_star, silver_from_source, star_view
from tallyhall.session import new_run_dir
from tallyhall.sources.warehouse import Warehouse

GROUPS = ["month", "market", "all_markets"]


def monthly_customers(star: Star) -> DataFrame:
    """The set of customers that ordered, per month and market and per month over all markets."""
    view = star_view(star).select("sk_customer", "market", F.make_date("year", "month", F.lit(1)).alias("month"))
    by_market = key_sets(view, ["month", "market"], "sk_customer").withColumn("all_markets", F.lit(False))
    over_all = merged(by_market, ["month"]).select(
        "month", F.lit(None).cast("string").alias("market"), "bucket", "keys", F.lit(True).alias("all_markets")
    )
    return by_market.unionByName(over_all)


def _ending(kind: str, month: Column) -> Column:
    return F.struct(F.lit(kind).alias("period_type"), month.cast("date").alias("month"))


def customers_per_period(sets: DataFrame) -> DataFrame:
    """Distinct customers per period and market, each period named by the first day of its last month.

    Trailing years end with every month from the first to the last one in ``sets``.
    """
    last = sets.agg(F.max("month")).first()[0]
    month = F.col("month")
    quarter, year = F.trunc("month", "quarter"), F.trunc("month", "year")
    periods = F.array(
        _ending("month", month), _ending("quarter", F.add_months(quarter, 2)), _ending("year", F.add_months(year, 11)),
        *[_ending("trailing_year", F.add_months(month, n)) for n in range(12)],
    )
    dealt = sets.withColumn("_period", F.explode(periods)).where(
        (F.col("_period.period_type") != "trailing_year") | (F.col("_period.month") <= F.lit(last))
    ).select("_period.*", "market", "all_markets", "bucket", "keys")
    return counted(dealt, ["period_type", *GROUPS], "distinct_customers")


def distinct_customers_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the customers per month and market, and count all periods from the stored table."""
    warehouse = Warehouse(spark, new_run_dir(spark, "customer_counts"))
    silver = warehouse.replace(silver_from_source(spark, source_dir), "silver", "shipments")
    sets = warehouse.replace(monthly_customers(build_star(silver, warehouse)), "gold", "customers_by_month")
    return customers_per_period(sets)
