"""Service tickets from the asset-management system's three exports (authorizations, notes,
activities), stacked in one record table.

Each record counts once. A ticket's first record is its earliest, ties broken by the smallest
record id, and gives the ticket its case type and asset. Handling time runs from the first to the
last record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.functions.columns import hours_between, month_start
from tallyhall.operators.dedup import drop_copies
from tallyhall.operators.numbering import number_rows
from tallyhall.session import new_run_dir
from tallyhall.sources.tables import read_table
from tallyhall.sources.warehouse import Warehouse

EXPORTS = {"authorizations": "authorization", "notes": "note", "activities": "activity"}
LONG_HANDLING_HOURS = 720


def unique_records(records: DataFrame) -> DataFrame:
    return drop_copies(records, "record_id")


def ticket_summary(records: DataFrame) -> DataFrame:
    """One row per ticket: type and asset of the first record, first and last record times,
    record counts per export. A single aggregate, combined map-side, so a ticket with very many
    records is never gathered in one task."""
    first = F.min_by(F.struct("case_type", "asset_id"), F.struct("recorded_at", "record_id"))
    return records.groupBy("ticket_id").agg(
        first.alias("_first"),
        F.min("recorded_at").alias("opened_at"),
        F.max("recorded_at").alias("last_record_at"),
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col("export") == F.lit(v)).alias(k) for k, v in EXPORTS.items()],
    ).select(
        "ticket_id",
        F.col("_first.case_type").alias("case_type"),
        F.col("_first.asset_id").alias("asset_id"),
        "opened_at",
        "last_record_at",
        "records",
        *EXPORTS,
    )


def volume_table(tickets: DataFrame) -> DataFrame:
    """Tickets opened and their records per month and case type."""
    return tickets.groupBy(month_start("opened_at").alias("month"), "case_type").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("records").alias("records")
    )


def handling_table(tickets: DataFrame) -> DataFrame:
    """Handling hours (first to last record) per case type."""
    hours = hours_between("opened_at", "last_record_at")
    return tickets.withColumn("_hours", hours).groupBy("case_type").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.avg("_hours").alias("avg_handling_hours"),
        F.max("_hours").alias("max_handling_hours"),
        F.count_if(F.col("_hours") > LONG_HANDLING_HOURS).alias("open_over_30_days"),
    )


def consolidated_records(records: DataFrame) -> DataFrame:
    """Every record once, numbered within its ticket by time then record id, and tagged with the
    ticket's case type."""
    recs = unique_records(records)
    numbered = number_rows(recs, ["recorded_at", "record_id"], "record_seq", partition_by=["ticket_id"])
    types = ticket_summary(recs).select("ticket_id", F.col("case_type").alias("ticket_case_type"))
    out = numbered.join(types, "ticket_id")
    return out.select(
        "record_id", "ticket_id", "export", "recorded_at", "case_type", "asset_id", "technician", "text",
        F.col("record_seq").cast("int"), "ticket_case_type",
    )


# --- jobs ---------------------------------------------------------------------------------


def _tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    return ticket_summary(unique_records(read_table(spark, source_dir, "ticket_records")))


def ticket_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per service ticket."""
    return _tickets(spark, source_dir)


def ticket_volume_by_type_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Case volume by case type and month."""
    return volume_table(_tickets(spark, source_dir))


def ticket_handling_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Handling time per case type."""
    return handling_table(_tickets(spark, source_dir))


def service_records_consolidate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, ordered record table written to the service layer."""
    wh = Warehouse(spark, new_run_dir(spark, "service"))
    records = read_table(spark, source_dir, "ticket_records")
    return wh.replace(consolidated_records(records), "service", "records")
