"""Erasing personal data of customers who no longer order.

Silver never holds personal data, but bronze keeps every export as it landed. Here the personal columns
of inactive customers are emptied in the stored bronze table. Only landing files that still hold such
values are rewritten, and their old files go, so no copy of an erased value stays behind.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.functions.columns import parse_us_datetime
from tallyhall.plans import shipments as S
from tallyhall.plans.shipment_withdrawal import FILE_PARTITION
from tallyhall.session import new_run_dir
from tallyhall.sources.tables import read_table
from tallyhall.sources.warehouse import Warehouse, finish_partitions, replace_partitions, swap_partitions

PERSONAL = ["customer_email", "customer_fname", "customer_lname", "customer_password", "customer_street"]
ACTIVE_SINCE = dt.datetime(2017, 1, 1)


def without_inactive(bronze: DataFrame, since: dt.datetime) -> DataFrame:
    """``bronze`` with the PERSONAL columns emptied for all but active customers, and ``_erased``,
    whether that took a value away.

    Active is who has an order dated ``since`` or later in any row, even one that silver leaves out.
    Rows without a customer or a readable date show nobody to be active.
    """
    active = bronze.where(parse_us_datetime("order_date") >= F.lit(since).cast("timestamp_ntz")).select(
        F.col("customer_id").alias("_active")
    ).distinct()
    # Stored first: a join right on top of the distinct step shares its shuffle, and then Spark can't
    # split up a customer with very many rows.
    active = Warehouse(bronze.sparkSession, new_run_dir(bronze.sparkSession, "erasure")).replace(active, "scratch", "active")
    tagged = bronze.join(active, F.col("customer_id") == F.col("_active"), "left")
    held = reduce(or_, [F.col(c).isNotNull() for c in PERSONAL])
    return tagged.withColumn("_erased", F.col("_active").isNull() & held).withColumns(
        {c: F.when(F.col("_active").isNotNull(), F.col(c)) for c in PERSONAL}
    ).drop("_active")


def erase_inactive_customers(spark: SparkSession, path: str, since: dt.datetime) -> DataFrame:
    """Erase in the bronze table at ``path``, which is partitioned by landing file, and return it. A
    second run finds nothing to erase and changes no file."""
    finish_partitions(spark, path, FILE_PARTITION)
    rows = without_inactive(spark.read.parquet(path), since)
    files = [r[0] for r in rows.where("_erased").select(FILE_PARTITION).distinct().collect()]
    swap_partitions(rows.where(F.col(FILE_PARTITION).isin(files)).drop("_erased"), path, FILE_PARTITION, files)
    return spark.read.parquet(path)


def customer_data_erasure(spark: SparkSession, source_dir: str, active_since: dt.datetime = ACTIVE_SINCE) -> DataFrame:
    """Store the feed as bronze, erase inactive customers' personal data in it, and return it."""
    path = f"{new_run_dir(spark, 'erasure')}/bronze"
    feed = read_table(spark, source_dir, "shipment_feed").withColumn(FILE_PARTITION, F.col("_source_file"))
    replace_partitions(feed, path, FILE_PARTITION, [r[0] for r in feed.select(FILE_PARTITION).distinct().collect()])
    columns = S.bronze_column_names([h for h, _ in S.EXPORT_COLUMNS])
    return erase_inactive_customers(spark, path, active_since).select(*columns, *S.LINEAGE_COLUMNS)
