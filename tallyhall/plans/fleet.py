"""Fleet fuel, emissions and reconciliation.

Each transaction counts once (repeated rows of a ``tx_id`` are copies). Scope 1 CO2e tonnes of a
purchase = litres x emission factor / 1000, with the factor chosen from the upper-cased fuel
label, summed in exact decimal arithmetic and rounded after summing. Groups keep the raw label,
so ``DIESEL`` and ``diesel`` are separate rows with the same factor, while an accented or unknown
label takes the default factor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.functions.columns import dec, month_start, ratio
from tallyhall.operators.dedup import drop_copies
from tallyhall.operators.quality import missing_key_share, reconcile_totals
from tallyhall.session import new_run_dir
from tallyhall.sources.tables import read_table
from tallyhall.sources.warehouse import Warehouse

# Emission factors in kg CO2e per litre, by upper-cased fuel label; other labels use the default.
EMISSION_FACTORS = {
    "DIESEL": "2.6981",
    "GASOLINA CORRIENTE": "2.3274",
    "GASOLINA EXTRA": "2.3274",
}
DEFAULT_FACTOR = "1.9635"


def emission_factor(fuel: Column | str = "fuel_type") -> Column:
    label = F.upper(F.col(fuel) if isinstance(fuel, str) else fuel)
    expr = None
    for name, factor in EMISSION_FACTORS.items():
        cond = label == F.lit(name)
        expr = F.when(cond, dec(factor)) if expr is None else expr.when(cond, dec(factor))
    return expr.otherwise(dec(DEFAULT_FACTOR))


def co2e_tonnes(litres: str = "litres", fuel: str = "fuel_type") -> Column:
    """Exact decimal tonnes of CO2e of one purchase."""
    return F.col(litres) * emission_factor(fuel) * dec("0.001")


def rounded_co2e() -> Column:
    return F.round(F.sum(co2e_tonnes()), 4).cast("decimal(30,4)")


def transactions(fuel: DataFrame) -> DataFrame:
    """One row per transaction."""
    return drop_copies(fuel, "tx_id")


def co2e_by_fuel_table(tx: DataFrame) -> DataFrame:
    """Volume and CO2e per raw fuel label."""
    return tx.groupBy("fuel_type").agg(
        F.round(F.sum("litres"), 2).cast("decimal(22,2)").alias("volume_litres"),
        rounded_co2e().alias("co2e_tonnes"),
    )


def _totals(by: str) -> list[Column]:
    return [
        F.count("tx_id").alias("transactions"),
        F.sum("litres").alias("litres"),
        F.sum("cost").alias("cost"),
        F.sum("km").alias("km"),
    ]


def totals_by_region(tx: DataFrame) -> DataFrame:
    """Vehicles, transactions, cost, volume, distance and CO2e per region."""
    out = tx.groupBy("region").agg(
        F.count_distinct("vehicle_id").alias("vehicles"), *_totals("region"), rounded_co2e().alias("co2e_tonnes")
    )
    return out.select("region", "vehicles", "transactions", "litres", "cost", "km", "co2e_tonnes")


def _efficiency_parts() -> tuple[Column, Column]:
    usable = F.col("km").isNotNull() & F.col("litres").isNotNull() & (F.col("litres") > 0)
    return F.sum(F.when(usable, F.col("km"))), F.sum(F.when(usable, F.col("litres")))


def totals_by_vehicle(tx: DataFrame) -> DataFrame:
    """Transactions, cost, volume, distance, km per litre and CO2e per vehicle.

    km_per_litre uses only purchases with a distance and positive litres.
    """
    km, litres = _efficiency_parts()
    out = tx.groupBy("vehicle_id").agg(
        *_totals("vehicle_id"), ratio(km, litres).alias("km_per_litre"), rounded_co2e().alias("co2e_tonnes")
    )
    return out.select("vehicle_id", "transactions", "litres", "cost", "km", "km_per_litre", "co2e_tonnes")


def efficiency_anomalies(tx: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Vehicles whose km per litre lies more than ``threshold`` sample standard deviations from
    the fleet mean (one value per vehicle, unweighted)."""
    km, litres = _efficiency_parts()
    per_vehicle = (
        tx.where(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(ratio(km, litres).alias("km_per_litre"))
        .where(F.col("km_per_litre").isNotNull())
    )
    # The fleet statistics are a single row; joining it on a constant key broadcasts that row.
    stats = per_vehicle.agg(
        F.avg("km_per_litre").alias("fleet_mean"), F.stddev_samp("km_per_litre").alias("fleet_stddev")
    ).withColumn("_one", F.lit(1))
    scored = per_vehicle.withColumn("_one", F.lit(1)).join(F.broadcast(stats), "_one")
    z = F.try_divide(F.col("km_per_litre") - F.col("fleet_mean"), F.col("fleet_stddev"))
    return (
        scored.withColumn("z_score", z)
        .where(F.abs(F.col("z_score")) > threshold)
        .select("vehicle_id", "km_per_litre", "fleet_mean", "fleet_stddev", "z_score")
    )


def reconciliation(tx: DataFrame, statement: DataFrame) -> DataFrame:
    """Per-region counts and cost of the fleet records against the card statement."""
    source = tx.where(F.col("region").isNotNull()).groupBy("region").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("cost").alias("cost")
    )
    billed = statement.where(F.col("region").isNotNull()).groupBy("region").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("cost").alias("cost")
    )
    return reconcile_totals(source, billed, "region", "transactions", "cost")


def monthly_reconciliation(tx: DataFrame, statement: DataFrame) -> DataFrame:
    """The card-statement reconciliation per region and month of the transaction time, as a
    monthly close checks it."""
    month = month_start("tx_ts").alias("month")
    source = tx.where(F.col("region").isNotNull()).groupBy("region", month).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("cost").alias("cost")
    )
    billed = statement.where(F.col("region").isNotNull()).groupBy("region", month).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("cost").alias("cost")
    )
    return reconcile_totals(source, billed, ["region", "month"], "transactions", "cost")


def monthly_emissions(tx: DataFrame) -> DataFrame:
    """Monthly volume, cost, cost per litre and CO2e per region."""
    out = tx.groupBy("region", month_start("tx_ts").alias("month")).agg(
        F.sum("litres").alias("litres"), F.sum("cost").alias("cost"), rounded_co2e().alias("co2e_tonnes")
    )
    return out.select(
        "region", "month", "litres", "cost", ratio("cost", "litres").alias("cost_per_litre"), "co2e_tonnes"
    )


def missing_keys(tx: DataFrame) -> DataFrame:
    """Transactions missing the region, the vehicle, or either, and the share missing either."""
    return missing_key_share(tx, "tx_id", {"missing_region": "region", "missing_vehicle": "vehicle_id"})


def quarantine_reason() -> Column:
    region, vehicle = F.col("region").isNull(), F.col("vehicle_id").isNull()
    return (
        F.when(region & vehicle, F.lit("missing both"))
        .when(region, F.lit("missing region"))
        .when(vehicle, F.lit("missing vehicle"))
    )


def load_transactions(fuel: DataFrame, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the clean fleet table and the quarantine (with reasons) under ``root``.

    Returns (clean, quarantine, quarantined counts per reason).
    """
    wh = Warehouse(fuel.sparkSession, root)
    tx = transactions(fuel).withColumn("reason", quarantine_reason())
    clean = wh.replace(tx.where(F.col("reason").isNull()).drop("reason"), "fleet", "fuel_transactions")
    quarantine = wh.replace(tx.where(F.col("reason").isNotNull()), "fleet", "fuel_quarantine")
    counts = quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("transactions"))
    return clean, quarantine, counts


# --- jobs ---------------------------------------------------------------------------------


def _tx(spark: SparkSession, source_dir: str) -> DataFrame:
    return transactions(read_table(spark, source_dir, "fuel_purchases"))


def co2e_by_fuel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fuel volume and CO2e per fuel label."""
    return co2e_by_fuel_table(_tx(spark, source_dir))


def fleet_totals_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fleet totals per region."""
    return totals_by_region(_tx(spark, source_dir))


def fleet_totals_by_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fleet totals and efficiency per vehicle."""
    return totals_by_vehicle(_tx(spark, source_dir))


def fuel_efficiency_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles with abnormal fuel efficiency against the fleet."""
    return efficiency_anomalies(_tx(spark, source_dir))


def fleet_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fleet records reconciled with the card provider's statement per region."""
    return reconciliation(_tx(spark, source_dir), read_table(spark, source_dir, "fuel_card_export"))


def fleet_reconciliation_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fleet records reconciled with the card statement per region and month."""
    return monthly_reconciliation(_tx(spark, source_dir), read_table(spark, source_dir, "fuel_card_export"))


def monthly_emissions_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly fuel volume, cost and CO2e per region."""
    return monthly_emissions(_tx(spark, source_dir))


def check_missing_fleet_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of transactions missing the region or the vehicle."""
    return missing_keys(_tx(spark, source_dir))


def fuel_purchases_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean fleet table (one row per transaction with region and vehicle); the rest is
    quarantined with a reason."""
    clean, _, _ = load_transactions(
        read_table(spark, source_dir, "fuel_purchases"), new_run_dir(spark, "fleet")
    )
    return clean
