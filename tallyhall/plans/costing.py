"""Unit costing with overhead allocation.

Two facts describe the operation: financial postings (``cost_entries``: revenue and cost by site,
activity and heading) and the operating driver (``activity_volumes``: units of work by site and
activity). Sites roll up to companies through a mapping sheet, and activities of group ``COMUN``
are shared overhead.

The facts only meet through company, activity and month: each is aggregated to that grain and the
aggregates are set side by side (drill-across), never joined row to row. Year-to-date values run
over a zero-filled month grid so they carry across empty months. The allocation weight divides an
activity's own cost by the company's revenue, both year to date; weights need not sum to 1, so
overhead need not be conserved. Company-level values are computed over all activities before any
activity filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhall.functions.columns import month_start, ratio
from tallyhall.operators.combine import drill_across
from tallyhall.operators.dedup import drop_copies
from tallyhall.operators.joins import lookup_join
from tallyhall.operators.periods import prior_year, shift_months, year_to_date, zero_fill
from tallyhall.session import freeze, new_run_dir
from tallyhall.sources.tables import read_table
from tallyhall.sources.warehouse import Warehouse, replace_partitions

REVENUE_HEADING = "REVENUE"
SHARED_GROUP = "COMUN"
GRAIN = ["company", "activity", "month"]
MONEY_SUM = "decimal(28,2)"


class CostInputs:
    """The four inputs of the cost model."""

    def __init__(self, entries: DataFrame, volumes: DataFrame, sites: DataFrame, groups: DataFrame):
        self.entries = entries
        self.volumes = volumes
        self.sites = sites
        self.groups = groups

    @classmethod
    def from_source(cls, spark: SparkSession, source_dir: str) -> "CostInputs":
        return cls(
            read_table(spark, source_dir, "cost_entries"),
            read_table(spark, source_dir, "activity_volumes"),
            read_table(spark, source_dir, "site_companies"),
            read_table(spark, source_dir, "activity_groups"),
        )


def consolidated_entries(entries: DataFrame) -> DataFrame:
    """One row per entry_id: a posting exported twice by a site system counts once."""
    return drop_copies(entries, "entry_id")


def site_company_map(sites: DataFrame) -> DataFrame:
    """site -> company, keeping only sites with exactly one company (identical repeats count
    once; a site listed under two companies is ambiguous and left out)."""
    pairs = sites.select("site", "company").distinct()
    return pairs.groupBy("site").agg(
        F.count(F.lit(1)).alias("_n"), F.first("company").alias("company")
    ).where(F.col("_n") == 1).select("site", "company")


def shared_activities(groups: DataFrame) -> DataFrame:
    """Activities whose group is the shared overhead group."""
    return groups.where(F.col("activity_group") == SHARED_GROUP).select("activity").distinct()


def _mapped(df: DataFrame, sites: DataFrame, how: str = "inner") -> DataFrame:
    return lookup_join(df, site_company_map(sites), ["site"], how)


def monthly_cube(inputs: CostInputs) -> DataFrame:
    """Cost, revenue and driver per (company, activity, month), the two facts side by side.

    A measure is null when its fact has no rows for the group.
    """
    entries = _mapped(consolidated_entries(inputs.entries), inputs.sites).withColumn(
        "month", month_start("posting_date")
    )
    volumes = _mapped(inputs.volumes, inputs.sites).withColumn("month", month_start("volume_date"))
    is_revenue = F.col("heading") == F.lit(REVENUE_HEADING)
    cube = drill_across(
        {
            "financial": (
                entries,
                [
                    F.sum(F.when(~is_revenue, F.col("amount")).otherwise(F.lit(0))).alias("cost"),
                    F.sum(F.when(is_revenue, F.col("amount")).otherwise(F.lit(0))).alias("revenue"),
                ],
            ),
            "operational": (volumes, [F.sum("driver").alias("driver")]),
        },
        GRAIN,
    )
    return cube.select(*GRAIN, "cost", "revenue", "driver")


def unit_cost_table(cube: DataFrame) -> DataFrame:
    """Cost per unit of driver, computed from the aggregates (never an average of row ratios)."""
    return cube.select(*GRAIN, "cost", "driver", ratio("cost", "driver").alias("unit_cost"))


def ytd_table(cube: DataFrame) -> DataFrame:
    """Monthly cost and running year-to-date cost, revenue and driver per (company, activity),
    over every month between the first and last month of either fact, empty months as zero."""
    filled = zero_fill(cube, ["company", "activity"], ["cost", "revenue", "driver"])
    ytd = year_to_date(filled, ["company", "activity"], ["cost", "revenue", "driver"])
    return ytd.select(
        *GRAIN,
        F.col("cost").alias("cost_month"),
        *[F.col(c).cast(MONEY_SUM).alias(c) for c in ("cost_ytd", "revenue_ytd", "driver_ytd")],
    )


def cost_change_drivers(ytd: DataFrame) -> DataFrame:
    """The change of each activity's year-to-date cost against a year earlier, split by its causes.

    ``volume_effect`` is what the change in activity would have cost at last year's unit cost, and
    ``unit_cost_effect`` what the change in unit cost makes at this year's activity. They add up to the
    change. Without a driver in both years, as for shared overhead, all of it is ``unexplained``.
    """
    dated = ytd.select(*GRAIN, "cost_ytd", "driver_ytd", F.year("month").alias("_year"), F.month("month").alias("_month"))
    for value in ("cost_ytd", "driver_ytd"):
        dated = prior_year(dated, ["company", "activity"], value, "_year", "_month", f"prior_{value}")
    driver, prior_driver = F.col("driver_ytd").cast("double"), F.col("prior_driver_ytd").cast("double")
    unit, prior_unit = ratio("cost_ytd", "driver_ytd"), ratio("prior_cost_ytd", "prior_driver_ytd")
    change = (F.col("cost_ytd") - F.col("prior_cost_ytd")).cast(MONEY_SUM)
    driven = (driver != 0) & (prior_driver != 0)
    return dated.where(F.col("prior_cost_ytd").isNotNull()).select(
        *GRAIN, "cost_ytd", "prior_cost_ytd", "driver_ytd", "prior_driver_ytd", change.alias("cost_change"),
        F.when(driven, (driver - prior_driver) * prior_unit).alias("volume_effect"),
        F.when(driven, (unit - prior_unit) * driver).alias("unit_cost_effect"),
        F.when(driven, F.lit(0)).otherwise(change).cast(MONEY_SUM).alias("unexplained"),
    )


def allocation_table(ytd: DataFrame, groups: DataFrame) -> DataFrame:
    """Weights and allocated shared overhead per (company, activity, month), year to date."""
    shared = shared_activities(groups).withColumn("_shared", F.lit(True))
    flagged = ytd.join(shared, "activity", "left").withColumn(
        "_shared", F.coalesce(F.col("_shared"), F.lit(False))
    )
    company_month = Window.partitionBy("company", "month")
    with_company = flagged.select(
        *flagged.columns,
        F.sum("revenue_ytd").over(company_month).cast(MONEY_SUM).alias("company_revenue_ytd"),
        F.sum(F.when(F.col("_shared"), F.col("cost_ytd")).otherwise(F.lit(0))).over(company_month)
        .cast(MONEY_SUM).alias("common_cost_ytd"),
    )
    weight = F.when(~F.col("_shared"), ratio("cost_ytd", "company_revenue_ytd"))
    return with_company.select(
        *GRAIN,
        F.col("cost_ytd").alias("own_cost_ytd"),
        "company_revenue_ytd",
        "common_cost_ytd",
        weight.alias("weight"),
        (F.col("common_cost_ytd").cast("double") * weight).alias("allocated_overhead_ytd"),
        "driver_ytd",
    )


def loaded_unit_cost_table(allocation: DataFrame) -> DataFrame:
    """(Own cost + allocated overhead) / driver, all year to date."""
    loaded = ratio(
        F.col("own_cost_ytd").cast("double") + F.col("allocated_overhead_ytd"), F.col("driver_ytd")
    )
    return allocation.select(
        *GRAIN, "own_cost_ytd", "allocated_overhead_ytd", "driver_ytd", loaded.alias("loaded_unit_cost")
    )


def site_rollup(entries: DataFrame, sites: DataFrame) -> DataFrame:
    """Sites rolled up to companies per month, each entry once. Entries of unmapped or ambiguous
    sites land on rows with a null company, as ``unmapped_amount``."""
    mapped = _mapped(consolidated_entries(entries), sites, "left").withColumn(
        "month", month_start("posting_date")
    )
    is_revenue = F.col("heading") == F.lit(REVENUE_HEADING)
    grouped = mapped.groupBy("company", "month").agg(
        F.count("entry_id").alias("entries"),
        F.sum(F.when(is_revenue, F.col("amount")).otherwise(F.lit(0))).alias("_revenue"),
        F.sum(F.when(~is_revenue, F.col("amount")).otherwise(F.lit(0))).alias("_cost"),
        F.sum("amount").alias("_all"),
    )
    mapped_row = F.col("company").isNotNull()
    return grouped.select(
        "company",
        "month",
        "entries",
        F.when(mapped_row, F.col("_revenue")).alias("revenue"),
        F.when(mapped_row, F.col("_cost")).alias("cost"),
        F.when(mapped_row, F.lit(0).cast("decimal(28,2)")).otherwise(F.col("_all")).alias("unmapped_amount"),
    )


def unmapped_sites_table(entries: DataFrame, sites: DataFrame) -> DataFrame:
    """Entries whose site has no single company in the mapping sheet, per site: the amounts an
    allocation would miss until the sheet is fixed. ``listed_companies`` is 0 for a site missing
    from the sheet and 2 or more for an ambiguous one."""
    listed = sites.select("site", "company").distinct().groupBy("site").agg(
        F.count(F.lit(1)).alias("listed_companies")
    )
    unmapped = consolidated_entries(entries).join(
        site_company_map(sites).select("site"), "site", "left_anti"
    )
    per_site = unmapped.groupBy("site").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("amount").alias("amount"),
        F.min("posting_date").alias("first_posting"),
        F.max("posting_date").alias("last_posting"),
    )
    out = per_site.join(listed, "site", "left").withColumn(
        "listed_companies", F.coalesce(F.col("listed_companies"), F.lit(0).cast("long"))
    )
    return out.select("site", "listed_companies", "entries", "amount", "first_posting", "last_posting")


def shifted_costs(cube: DataFrame, offsets=(2, 11)) -> DataFrame:
    """Monthly cost restated at fixed month offsets (the retired view used +2 and +11)."""
    costs = cube.where(F.col("cost").isNotNull()).select(*GRAIN, "cost")
    shifted = shift_months(costs, "month", offsets)
    return shifted.select("company", "activity", "offset", "target_month", "cost")


def monthly_cost_totals(entries: DataFrame) -> DataFrame:
    """Amount per (site, activity, heading, month), each entry once."""
    return (
        consolidated_entries(entries)
        .withColumn("month", month_start("posting_date"))
        .groupBy("site", "activity", "heading", "month")
        .agg(F.sum("amount").alias("amount"))
    )


def store_monthly_totals(totals: DataFrame, path: str) -> DataFrame:
    """Store monthly totals at ``path`` partitioned by month (replacing what was there)."""
    totals.write.mode("overwrite").partitionBy("month").parquet(path)
    return totals.sparkSession.read.parquet(path)


def refresh_recent_months(
    spark: SparkSession, entries: DataFrame, path: str, as_of: dt.date, months: int
) -> DataFrame:
    """Replace only the ``months`` latest months up to ``as_of`` in the month-partitioned table at
    ``path`` with the totals of ``entries`` for those months; earlier months keep their stored
    values and months after ``as_of`` are not loaded. A window month that has become empty is
    cleared instead of keeping stale rows. Returns the stored table.
    """
    first = dt.date(as_of.year, as_of.month, 1)
    window = [_add_months(first, -i) for i in range(months - 1, -1, -1)]
    # Copies of an entry are equal, so only the window's postings need to be read and deduplicated.
    recent = entries.where(
        (F.col("posting_date") >= F.lit(window[0])) & (F.col("posting_date") < F.lit(_add_months(first, 1)))
    )
    replace_partitions(monthly_cost_totals(recent), path, "month", window)
    return spark.read.parquet(path)


def _add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.month - 1 + n, 12)
    return dt.date(d.year + y, m + 1, 1)


def stale_months(entries: DataFrame, stored: DataFrame, since: dt.datetime, until: dt.datetime, before: dt.date) -> DataFrame:
    """Sites and months of the ``stored`` monthly totals that late postings have left out of date.

    The months before ``before`` are archived: they hold the entries loaded before ``since``, and
    refreshes of recent months pass them by. Late entries are those posted to them and loaded from
    ``since`` to before ``until``. A site and month is listed even if its late amounts cancel out.
    """
    late = consolidated_entries(
        entries.where((F.col("loaded_at") >= F.lit(since)) & (F.col("loaded_at") < F.lit(until))
                      & (F.col("posting_date") < F.lit(before)))
    ).groupBy("site", month_start("posting_date").alias("month")).agg(
        F.count(F.lit(1)).alias("late_entries"), F.sum("amount").alias("_late")
    )
    held = stored.where(F.col("month") < F.lit(before)).groupBy("site", "month").agg(F.sum("amount").alias("_stored"))
    before_reload = F.coalesce(F.col("_stored"), F.lit(0)).cast(MONEY_SUM)
    return late.join(held, ["site", "month"], "left").select(
        "site", "month", "late_entries", before_reload.alias("stored_amount"),
        (before_reload + F.col("_late")).cast(MONEY_SUM).alias("current_amount"),
    )


def reload_stale_months(
    spark: SparkSession, entries: DataFrame, path: str, since: dt.datetime, until: dt.datetime, before: dt.date
) -> DataFrame:
    """Reload the months that ``stale_months`` finds in the table at ``path``, and no others.

    Returns what was found, as it was before the reload. Only postings of those months are read and
    deduplicated; running it again finds the amounts already equal.
    """
    found = freeze(stale_months(entries, spark.read.parquet(path), since, until, before))
    months = sorted(r[0] for r in found.select("month").distinct().collect())
    current = entries.where(
        month_start("posting_date").isin([F.lit(m) for m in months]) & (F.col("loaded_at") < F.lit(until))
    )
    replace_partitions(monthly_cost_totals(current), path, "month", months)
    return found


# --- jobs ---------------------------------------------------------------------------------


def _cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_cube(CostInputs.from_source(spark, source_dir))


def monthly_cost_driver_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost, revenue and driver per company, activity and month."""
    return _cube(spark, source_dir)


def unit_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost per unit of driver per company, activity and month."""
    return unit_cost_table(_cube(spark, source_dir))


def cost_driver_ytd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-to-date cost, revenue and driver over a zero-filled month grid."""
    return ytd_table(freeze(_cube(spark, source_dir)))


def unit_cost_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-to-date cost changes split into activity volume and unit cost."""
    return cost_change_drivers(ytd_table(freeze(_cube(spark, source_dir))))


def overhead_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shared overhead allocated to activities by weight, year to date."""
    inputs = CostInputs.from_source(spark, source_dir)
    ytd = ytd_table(freeze(monthly_cube(inputs)))
    return allocation_table(ytd, inputs.groups).drop("driver_ytd")


def loaded_unit_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-to-date unit cost including allocated overhead."""
    inputs = CostInputs.from_source(spark, source_dir)
    ytd = ytd_table(freeze(monthly_cube(inputs)))
    return loaded_unit_cost_table(allocation_table(ytd, inputs.groups))


def site_company_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sites rolled up to companies per month without double counting."""
    inputs = CostInputs.from_source(spark, source_dir)
    return site_rollup(inputs.entries, inputs.sites)


def unmapped_site_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost entries of sites the mapping sheet leaves out or lists under two companies."""
    inputs = CostInputs.from_source(spark, source_dir)
    return unmapped_sites_table(inputs.entries, inputs.sites)


def shifted_period_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cost restated at +2 and +11 months."""
    return shifted_costs(_cube(spark, source_dir))


def refresh_cost_model(spark: SparkSession, inputs: CostInputs, root: str) -> DataFrame:
    """Rebuild the cost model under ``root``: consolidated entries, unmapped-site entries, the
    monthly cube and the YTD table, each replaced; returns the loaded unit costs."""
    wh = Warehouse(spark, root)
    entries = wh.replace(consolidated_entries(inputs.entries), "cost", "entries")
    mapping = site_company_map(inputs.sites)
    wh.replace(entries.join(mapping, "site", "left_anti"), "cost", "unmapped_entries")
    stored = CostInputs(entries, inputs.volumes, inputs.sites, inputs.groups)
    cube = wh.replace(monthly_cube(stored), "cost", "monthly_cube")
    ytd = wh.replace(ytd_table(cube), "cost", "ytd")
    return loaded_unit_cost_table(allocation_table(ytd, inputs.groups))


def cost_model_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """End-to-end rebuild of the cost model from the raw exports."""
    return refresh_cost_model(
        spark, CostInputs.from_source(spark, source_dir), new_run_dir(spark, "cost_model")
    )
