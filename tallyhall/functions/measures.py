"""Reusable measures: each returns an aggregate Column, so any grain is one ``groupBy().agg``.

Ratios are recomputed from their parts in every group and never summed; a ratio with a zero or
null divisor is null. Shares count rows whose label matches exactly (case-sensitive).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhall.functions.columns import ratio

LATE_STATUS = "Late delivery"
CANCELED_STATUS = "Canceled"


def shipments() -> Column:
    """Fact rows: order items, not orders."""
    return F.count(F.lit(1))


def distinct_customers(member: str = "sk_customer") -> Column:
    """Exact count of distinct customer members."""
    return F.count_distinct(F.col(member))


def total_sales() -> Column:
    return F.sum("sales")


def total_profit() -> Column:
    """Sum of item profit (``order_profit_per_order``), not whole-order profit."""
    return F.sum("order_profit_per_order")


def margin() -> Column:
    return ratio(total_profit(), total_sales())


def status_count(status: str) -> Column:
    return F.count_if(F.col("delivery_status") == F.lit(status))


def late_rate() -> Column:
    """Share of all rows whose delivery status is exactly 'Late delivery'."""
    return ratio(status_count(LATE_STATUS), shipments())


def late_risk_rate() -> Column:
    """Share of all rows flagged at risk of late delivery."""
    return ratio(F.count_if(F.col("late_delivery_risk")), shipments())


def avg_actual_days() -> Column:
    return F.avg("days_for_shipping_real")


def avg_scheduled_days() -> Column:
    return F.avg("days_for_shipment_scheduled")


def avg_delay_days() -> Column:
    """Mean of the per-row delta; with nulls it can differ from the difference of the means."""
    return F.avg("delivery_delta")


def core_measures() -> list[Column]:
    """Volume, sales, profit and lateness: the measures every report card shows."""
    return [
        shipments().alias("shipments"),
        total_sales().alias("total_sales"),
        total_profit().alias("total_profit"),
        margin().alias("margin"),
        late_rate().alias("late_rate"),
        late_risk_rate().alias("late_risk_rate"),
    ]


def headline_measures() -> list[Column]:
    """All headline measures of the delivery dashboard."""
    return [
        shipments().alias("shipments"),
        distinct_customers().alias("distinct_customers"),
        total_sales().alias("total_sales"),
        total_profit().alias("total_profit"),
        margin().alias("margin"),
        late_rate().alias("late_rate"),
        late_risk_rate().alias("late_risk_rate"),
        avg_actual_days().alias("avg_actual_days"),
        avg_scheduled_days().alias("avg_scheduled_days"),
        avg_delay_days().alias("avg_delay_days"),
    ]
