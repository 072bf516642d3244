"""Delivery-performance reports over the shipment star.

Each report takes the reporting view (fact rows with the attributes of the members their keys
name, see ``shipments.star_view`` / ``shipments.member_view``) and is one aggregate at the
report's grain; ratios are recomputed per group. Job functions taking ``(spark, source_dir)``
build the view from the raw feed first.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhall.functions import measures as M
from tallyhall.functions.columns import ratio
from tallyhall.operators.combine import drill_across, union_sources
from tallyhall.operators.dedup import desc, latest_per_key
from tallyhall.operators.numbering import number_rows
from tallyhall.operators.periods import prior_year
from tallyhall.plans.shipments import CUSTOMER_ATTRS, report_view, silver_from_source
from tallyhall.session import freeze

# --- reports over the view ----------------------------------------------------------------


def shipment_kpis_report(view: DataFrame) -> DataFrame:
    """Headline measures over the whole fact: one row."""
    return view.agg(*M.headline_measures())


def kpis_by_shipping_mode_report(view: DataFrame) -> DataFrame:
    """Delivery times, lateness and profitability per shipping mode label."""
    return view.groupBy("shipping_mode").agg(*M.headline_measures())


def sales_by_order_and_ship_month_report(view: DataFrame) -> DataFrame:
    """Sales per month attributed by order date and, side by side, by ship date."""
    by_order = view.select("year", "month", "sales")
    by_ship = view.select(F.col("ship_year").alias("year"), F.col("ship_month").alias("month"), "sales")
    return drill_across(
        {
            "order": (by_order, [F.sum("sales").alias("sales_by_order_date")]),
            "ship": (by_ship, [F.sum("sales").alias("sales_by_ship_date")]),
        },
        ["year", "month"],
    )


SLICERS = ["year", "shipping_mode", "order_region", "category_name", "customer_segment"]


def slice_measures(
    view: DataFrame,
    by: Sequence[str] = SLICERS,
    where=None,
    measures=None,
) -> DataFrame:
    """Any measures at any grain under any slicer predicate: filter, then one aggregate."""
    if where is not None:
        view = view.where(where)
    return view.groupBy(*by).agg(*(measures or M.core_measures()))


#: The calendar columns of each date that a report can go by.
DATE_ROLES = {"order": {"year": "year", "month": "month"}, "ship": {"year": "ship_year", "month": "ship_month"}}


def filtered_measures(
    view: DataFrame, by: Sequence[str], slicers: Mapping[str, Collection], date_role: str = "order", measures=None
) -> DataFrame:
    """Measures at grain ``by`` over the rows that pass all ``slicers``.

    A slicer passes rows holding one of its values, exactly as written; one without values passes
    all. ``year`` and ``month``, in slicers and grain alike, are those of the order or of the ship date,
    as ``date_role`` says. Ratios divide by the rows that passed.
    """
    role = DATE_ROLES[date_role]
    for column, values in slicers.items():
        if values:
            view = view.where(F.col(role.get(column, column)).isin(*values))
    return view.groupBy(*[F.col(role.get(c, c)).alias(c) for c in by]).agg(*(measures or M.core_measures()))


def commonest_values(view: DataFrame, column: str, n: int) -> list:
    """The ``n`` values of ``column`` with the most rows; of equally common ones the smaller."""
    counts = view.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    return [r[0] for r in counts.orderBy(F.desc("_rows"), column).limit(n).collect()]


def late_share_report(view: DataFrame) -> DataFrame:
    """Late, cancelled and other shares by destination region and shipping mode."""
    counts = view.groupBy("order_region", "shipping_mode").agg(
        M.shipments().alias("shipments"),
        M.status_count(M.LATE_STATUS).alias("late"),
        M.status_count(M.CANCELED_STATUS).alias("canceled"),
    )
    counts = counts.withColumn("other", F.col("shipments") - F.col("late") - F.col("canceled"))
    return counts.select(
        "order_region", "shipping_mode", "shipments", "late", "canceled", "other",
        ratio("late", "shipments").alias("late_share"),
        ratio("canceled", "shipments").alias("canceled_share"),
        ratio("other", "shipments").alias("other_share"),
    )


def delay_risk_hotspots_report(view: DataFrame, k: int = 20, min_rows: int = 50) -> DataFrame:
    """The ``k`` (region, mode, category) groups of at least ``min_rows`` rows with the highest
    at-risk share; ties go to region, mode and category in ascending order (nulls first)."""
    keys = ["order_region", "shipping_mode", "category_name"]
    groups = view.groupBy(*keys).agg(
        M.shipments().alias("shipments"), M.late_risk_rate().alias("late_risk_rate")
    ).where(F.col("shipments") >= min_rows)
    order = [F.col("late_risk_rate").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in keys]
    # The limit is the report itself; Spark keeps a bounded top-k per task before merging.
    top = groups.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *keys, "shipments", "late_risk_rate")


def monthly_trend_report(view: DataFrame) -> DataFrame:
    """Orders, shipments, late shipments and sales per order month."""
    return view.groupBy("year", "month").agg(
        F.count_distinct("order_id").alias("orders"),
        M.shipments().alias("shipments"),
        M.status_count(M.LATE_STATUS).alias("late_shipments"),
        M.total_sales().alias("total_sales"),
    )


def market_segment_issues_report(view: DataFrame) -> DataFrame:
    """Volume, late rate and problem rate (late or cancelled) by market and customer segment,
    ranked by volume and by problem rate (ties share a rank)."""
    groups = view.groupBy("market", "customer_segment").agg(
        M.shipments().alias("shipments"),
        M.late_rate().alias("late_rate"),
        ratio(
            F.count_if(F.col("delivery_status").isin(M.LATE_STATUS, M.CANCELED_STATUS)), M.shipments()
        ).alias("problem_rate"),
    )
    # The ranking windows run over the aggregated groups, not over fact rows.
    return groups.select(
        "*",
        F.rank().over(Window.orderBy(F.col("shipments").desc())).alias("volume_rank"),
        F.rank().over(Window.orderBy(F.col("problem_rate").desc_nulls_last())).alias("problem_rank"),
    )


def _rollup(view: DataFrame, outer: str, inner: str) -> DataFrame:
    rolled = view.rollup(outer, inner).agg(
        F.grouping_id().alias("_gid"),
        M.shipments().alias("shipments"),
        M.total_sales().alias("total_sales"),
        M.total_profit().alias("total_profit"),
        M.margin().alias("margin"),
        M.late_rate().alias("late_rate"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(
        outer, inner, level.alias("level"), "shipments", "total_sales", "total_profit", "margin",
        "late_rate",
    )


def market_region_rollup_report(view: DataFrame) -> DataFrame:
    """Market -> region hierarchy with a grand total; ``level`` tells subtotals from null groups."""
    return _rollup(view, "market", "order_region")


def year_month_rollup_report(view: DataFrame) -> DataFrame:
    """Year -> month hierarchy of the core measures with year subtotals and a grand total."""
    return _rollup(view, "year", "month")


def ship_date_kpis_report(view: DataFrame) -> DataFrame:
    """Counts, sales and lateness per ship-date month: calendar filters apply to the ship date."""
    return view.groupBy(
        F.col("ship_year").alias("year"), F.col("ship_quarter").alias("quarter"),
        F.col("ship_month").alias("month"),
    ).agg(
        M.shipments().alias("shipments"),
        M.total_sales().alias("total_sales"),
        M.late_rate().alias("late_rate"),
        F.count_if(F.col("ship_is_weekend")).alias("weekend_shipments"),
    )


def sales_year_over_year_report(view: DataFrame) -> DataFrame:
    """Monthly sales per market beside the same month a year earlier, with the relative change."""
    monthly = view.groupBy("market", "year", "month").agg(M.total_sales().alias("sales"))
    with_prior = prior_year(monthly, ["market"], "sales")
    return with_prior.withColumn(
        "yoy_change", ratio(F.col("sales") - F.col("sales_prior_year"), F.col("sales_prior_year"))
    )


def year_month_changes_report(view: DataFrame) -> DataFrame:
    """Months (level 0) and whole years (level 1) with their change against a year earlier.

    Counts and sales change relative to the earlier value, shares by their difference. A period is
    compared with the same one a year before and no other; without it the changes are null.
    """
    levels = (
        view.rollup("year", "month")
        .agg(
            F.grouping_id().cast("int").alias("level"), M.shipments().alias("shipments"), M.total_sales().alias("total_sales"),
            M.late_rate().alias("late_rate"),
        )
        .where("level < 2")
    )
    for value in ("shipments", "total_sales", "late_rate"):
        levels = prior_year(levels, ["level"], value)

    def change(value: str) -> Column:
        return ratio(F.col(value) - F.col(f"{value}_prior_year"), f"{value}_prior_year")

    return levels.select(
        "level", "year", "month", "shipments", "total_sales", "late_rate", change("shipments").alias("shipments_change"),
        change("total_sales").alias("sales_change"),
        (F.col("late_rate") - F.col("late_rate_prior_year")).alias("late_rate_change"),
    )


# Risk thresholds of the report cards: a KPI at or beyond ``high`` is high risk, at or beyond
# ``medium`` is medium, else low. For margin, lower is worse.
RISK_THRESHOLDS = {
    "late_rate": {"medium": 0.45, "high": 0.55, "higher_is_worse": True},
    "late_risk_rate": {"medium": 0.45, "high": 0.55, "higher_is_worse": True},
    "avg_delay_days": {"medium": 0.5, "high": 1.0, "higher_is_worse": True},
    "margin": {"medium": 0.10, "high": 0.05, "higher_is_worse": False},
}


def risk_bands(kpis: DataFrame, keys: Sequence[str], thresholds=None) -> DataFrame:
    """One row per group and KPI with its value and risk band (``low``, ``medium``, ``high``;
    null when the value is null)."""
    thresholds = thresholds or RISK_THRESHOLDS
    names = list(thresholds)
    long = kpis.select(
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("kpi"), F.col(n).cast("double").alias("value")) for n in names])
        ).alias("_k"),
    ).select(*keys, "_k.kpi", "_k.value")
    band = None
    for n in names:
        t = thresholds[n]
        v = F.col("value")
        if t["higher_is_worse"]:
            rule = F.when(v >= t["high"], "high").when(v >= t["medium"], "medium").otherwise("low")
        else:
            rule = F.when(v <= t["high"], "high").when(v <= t["medium"], "medium").otherwise("low")
        rule = F.when(v.isNull(), F.lit(None)).otherwise(rule)
        band = F.when(F.col("kpi") == n, rule) if band is None else band.when(F.col("kpi") == n, rule)
    return long.withColumn("band", band)


def kpi_risk_bands_report(view: DataFrame) -> DataFrame:
    """Risk bands of the delivery KPIs per shipping mode, for conditional display."""
    kpis = view.groupBy("shipping_mode").agg(*M.headline_measures())
    return risk_bands(kpis, ["shipping_mode"])


# --- reports over silver ------------------------------------------------------------------


def approx_distinct_customers_report(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and an estimate (HyperLogLog++, relative error ``rsd``) of distinct customers
    per order month; the estimate merges per-partition sketches, so it never shuffles ids."""
    return silver.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
    )


def delivery_days_quantiles_report(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of actual shipping days per shipping mode.

    ``percentile_approx`` returns observed values with rank error at most n / accuracy.
    """
    days = F.col("days_for_shipping_real")
    return silver.groupBy("shipping_mode").agg(
        F.count(days).alias("n"),
        F.percentile_approx(days, 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx(days, 0.9, accuracy).cast("int").alias("p90"),
    )


def dim_customer_latest_table(silver: DataFrame) -> DataFrame:
    """One member per customer id with its most recent attributes (latest order, then latest
    load, then largest order item), numbered by customer id."""
    rows = silver.where(F.col("customer_id").isNotNull()).select(
        *CUSTOMER_ATTRS, "order_date", "_ingested_at", "order_item_id"
    )
    latest = latest_per_key(
        rows, ["customer_id"],
        [desc("order_date"), desc("_ingested_at"), desc("order_item_id")],
    ).select(*CUSTOMER_ATTRS)
    # One row per customer, far smaller than silver: stored once so that numbering reads it
    # instead of deduplicating silver again.
    numbered = number_rows(freeze(latest), ["customer_id"], "sk_customer")
    return numbered.select(F.col("sk_customer").cast("long"), *CUSTOMER_ATTRS)


# --- jobs ---------------------------------------------------------------------------------


def shipment_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline delivery and sales measures over all shipments."""
    return shipment_kpis_report(report_view(spark, source_dir))


def kpis_by_shipping_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery times, lateness and profitability per shipping mode."""
    return kpis_by_shipping_mode_report(report_view(spark, source_dir))


def sales_by_order_and_ship_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales by order date and by ship date, side by side."""
    return sales_by_order_and_ship_month_report(report_view(spark, source_dir))


def kpis_by_slicers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Core measures at the grain of the five report slicers."""
    return slice_measures(report_view(spark, source_dir))


def late_share_by_region_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late, cancelled and other delivery shares by region and shipping mode."""
    return late_share_report(report_view(spark, source_dir))


def delay_risk_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 20 region, mode and category combinations by share at risk of delay."""
    return delay_risk_hotspots_report(report_view(spark, source_dir))


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders, shipments, late shipments and sales."""
    return monthly_trend_report(report_view(spark, source_dir))


def market_segment_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume and delivery-problem rates by market and customer segment, ranked."""
    return market_segment_issues_report(report_view(spark, source_dir))


def market_region_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market to region hierarchy with subtotals and a grand total."""
    return market_region_rollup_report(report_view(spark, source_dir))


def year_month_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year to month hierarchy with subtotals and a grand total."""
    return year_month_rollup_report(report_view(spark, source_dir))


def shipments_by_ship_date_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment KPIs per ship-date month."""
    return ship_date_kpis_report(report_view(spark, source_dir))


def sales_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per market against the same month a year earlier."""
    return sales_year_over_year_report(report_view(spark, source_dir))


def kpi_risk_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery KPIs per shipping mode classified into risk bands."""
    return kpi_risk_bands_report(report_view(spark, source_dir))


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per order month, with exact row counts."""
    return approx_distinct_customers_report(silver_from_source(spark, source_dir))


def delivery_days_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of actual shipping days per mode."""
    return delivery_days_quantiles_report(silver_from_source(spark, source_dir))


def dim_customer_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """One customer member per id with its latest attributes."""
    return dim_customer_latest_table(silver_from_source(spark, source_dir))


def slice_measures_filtered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures per month and shipping mode under all five slicers: the year 2017, two shipping modes
    and segments, and the commonest regions and categories, by order date and by ship date."""
    columns = [*SLICERS, "month", "ship_year", "ship_month", "sk_customer", "sales", "order_profit_per_order",
               "delivery_status", "late_delivery_risk", "delivery_delta"]
    view = freeze(report_view(spark, source_dir).select(*columns))
    slicers = {
        "year": [2017],
        "shipping_mode": ["Standard Class", "First Class"],
        "customer_segment": ["Consumer", "Business"],
        "order_region": commonest_values(view, "order_region", 3),
        "category_name": commonest_values(view, "category_name", 10),
    }
    measures = {
        "shipments": M.shipments(), "distinct_customers": M.distinct_customers(), "total_sales": M.total_sales(),
        "total_profit": M.total_profit(), "margin": M.margin(), "late_rate": M.late_rate(),
        "late_risk_rate": M.late_risk_rate(), "avg_delay_days": M.avg_delay_days(),
    }
    grain, named = ["month", "shipping_mode"], [m.alias(name) for name, m in measures.items()]
    by_role = {role: filtered_measures(view, grain, slicers, role, named) for role in DATE_ROLES}
    return union_sources(by_role, "date_role").select("date_role", *grain, *measures)


def year_month_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments, sales and lateness per month and year, with the change against a year earlier."""
    return year_month_changes_report(report_view(spark, source_dir))
