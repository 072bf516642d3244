"""The card provider's fuel statement against the fleet's own purchases, line by line.

Most lines name the purchase they bill. A line without a name is matched by litres and time, if
exactly one purchase fits it and it is the only line that fits that purchase; a guess among several
would hide a dispute. What can't be matched, is billed twice or differs is reported by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.operators.proximity import only_neighbours
from tallyhall.operators.quality import reconcile_metrics
from tallyhall.plans.fleet import missing_keys, rounded_co2e, totals_by_region, totals_by_vehicle, transactions
from tallyhall.session import freeze, new_run_dir
from tallyhall.sources.tables import read_table
from tallyhall.sources.warehouse import Warehouse

#: Seconds that a line's time may differ from its purchase's.
TOLERANCE = 300


def billed_purchases(purchases: DataFrame, statement: DataFrame) -> DataFrame:
    """``statement`` with ``billed_tx``, the ``tx_id`` of the purchase each line belongs to, or null.

    ``purchases`` has one row per ``tx_id``. A line that names an unknown purchase belongs to none.
    """
    named = statement.where(F.col("tx_id").isNotNull())
    known = named.join(purchases.select(F.col("tx_id").alias("billed_tx")), F.col("tx_id") == F.col("billed_tx"), "left")
    nameless = statement.where(F.col("tx_id").isNull())
    unclaimed = purchases.join(named.select("tx_id"), "tx_id", "left_anti").select("tx_id", "litres", "tx_ts")
    matched = only_neighbours(
        nameless.select("statement_line", "litres", "tx_ts"), unclaimed, ["litres"], "tx_ts", "tx_id", TOLERANCE
    ).select("statement_line", F.col("only_tx_id").alias("billed_tx"))
    return known.unionByName(nameless.join(matched, "statement_line", "left"))


def statement_findings(purchases: DataFrame, statement: DataFrame) -> DataFrame:
    """One row per statement line, and one per purchase that no line bills, with its ``finding``:
    the first that applies of NOT BILLED, NO PURCHASE, BILLED TWICE, REGION DIFFERS, LITRES DIFFER,
    COST DIFFERS and OK."""
    lines = freeze(billed_purchases(purchases, statement))
    times_billed = lines.where(F.col("billed_tx").isNotNull()).groupBy("billed_tx").agg(F.count(F.lit(1)).alias("_lines"))
    bought = purchases.select(
        F.col("tx_id").alias("_tx"), F.col("region").alias("_region"), F.col("litres").alias("_litres"),
        F.col("cost").alias("purchase_cost"),
    ).join(times_billed.withColumnRenamed("billed_tx", "_tx"), "_tx", "left")
    finding = (
        F.when(F.col("_tx").isNull(), "NO PURCHASE")
        .when(F.col("_lines") > 1, "BILLED TWICE")
        .when(~F.col("region").eqNullSafe(F.col("_region")), "REGION DIFFERS")
        .when(~F.col("litres").eqNullSafe(F.col("_litres")), "LITRES DIFFER")
        .when(~F.col("cost").eqNullSafe(F.col("purchase_cost")), "COST DIFFERS")
        .otherwise("OK")
    )
    by_line = lines.join(bought, F.col("billed_tx") == F.col("_tx"), "left").select(
        "statement_line", F.col("_tx").alias("tx_id"), finding.alias("finding"), "purchase_cost",
        F.col("cost").alias("statement_cost"),
    )
    unbilled = bought.where(F.col("_lines").isNull()).select(
        F.lit(None).cast("string").alias("statement_line"), F.col("_tx").alias("tx_id"),
        F.lit("NOT BILLED").alias("finding"), "purchase_cost",
        F.lit(None).cast(statement.schema["cost"].dataType).alias("statement_cost"),
    )
    return by_line.unionByName(unbilled)


#: What the fleet panel reconciles per region. Counts must agree exactly.
PANEL_COUNTS = ["vehicles", "transactions"]
PANEL_METRICS = [*PANEL_COUNTS, "cost", "litres", "co2e_tonnes"]
PANEL_VALUE = "decimal(30,4)"


def _panel_lines(totals: DataFrame) -> DataFrame:
    """Totals per region in long form (region, metric, value), without the null region."""
    values = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast(PANEL_VALUE).alias("value")) for m in PANEL_METRICS
    ]))
    return totals.where(F.col("region").isNotNull()).select("region", values.alias("_v")).select("region", "_v.*")


def panel_reconciliation(totals: DataFrame, purchases: DataFrame, statement: DataFrame) -> DataFrame:
    """All five regional totals of the fleet against the card statement's.

    The statement knows neither vehicles nor fuel types. Its lines take them from the purchases that
    they belong to; a line without one counts with no vehicle and the default emission factor.
    """
    lines = billed_purchases(purchases, statement).select("region", "litres", "cost", "billed_tx").join(
        purchases.select(F.col("tx_id").alias("billed_tx"), "vehicle_id", "fuel_type"), "billed_tx", "left"
    )
    billed = lines.groupBy("region").agg(
        F.count_distinct("vehicle_id").alias("vehicles"), F.count(F.lit(1)).alias("transactions"),
        F.sum("cost").alias("cost"), F.sum("litres").alias("litres"), rounded_co2e().alias("co2e_tonnes"),
    )
    return reconcile_metrics(_panel_lines(totals), _panel_lines(billed), "region", PANEL_COUNTS)


def refresh_panel(purchases: DataFrame, statement: DataFrame, root: str) -> DataFrame:
    """Write the panel's tables under ``root`` (totals per region and per vehicle, purchases that lack
    either), then reconcile the stored regional totals with the statement."""
    panel = Warehouse(purchases.sparkSession, root)
    by_region = panel.replace(totals_by_region(purchases), "fleet", "totals_by_region")
    panel.replace(totals_by_vehicle(purchases), "fleet", "totals_by_vehicle")
    panel.replace(missing_keys(purchases), "fleet", "missing_keys")
    return panel.replace(panel_reconciliation(by_region, purchases, statement), "fleet", "reconciliation")


def fleet_panel_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the fleet panel's tables and return its reconciliation."""
    purchases = freeze(transactions(read_table(spark, source_dir, "fuel_purchases")))
    return refresh_panel(purchases, read_table(spark, source_dir, "fuel_card_export"), new_run_dir(spark, "fleet_panel"))


def fuel_statement_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """What to dispute on the card provider's statement."""
    purchases = transactions(read_table(spark, source_dir, "fuel_purchases"))
    return statement_findings(purchases, read_table(spark, source_dir, "fuel_card_export"))
