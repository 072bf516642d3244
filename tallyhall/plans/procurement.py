"""Procurement: purchase requests, their approval, and purchase orders.

A request exported twice counts once; if one request id still has several rows, the row with the
latest approval (a pending, null approval first) and then the latest request time is used. A
request may have several orders, and an order may name no known request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.functions.columns import hours_between, month_start, ratio
from tallyhall.operators.combine import union_sources
from tallyhall.operators.dedup import Order, drop_copies, latest_per_key
from tallyhall.session import new_run_dir
from tallyhall.sources.tables import read_table
from tallyhall.sources.warehouse import Warehouse

APPROVED = "APPROVED"
REJECTED = "REJECTED"


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id."""
    return latest_per_key(
        requests,
        ["request_id"],
        [Order("approved_at", descending=True, nulls_last=False), Order("requested_at", descending=True, nulls_last=True)],
    )


def orders_per_request(orders: DataFrame) -> DataFrame:
    """Order count, amount and first order time per named request (map-side combined)."""
    return orders.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").alias("ordered_amount"),
        F.min("ordered_at").alias("first_ordered_at"),
    )


def status_table(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """The stage each request has reached: ordered, approved, rejected or requested."""
    req = unique_requests(requests)
    joined = req.join(orders_per_request(orders), "request_id", "left").withColumn(
        "orders", F.coalesce(F.col("orders"), F.lit(0).cast("long"))
    )
    stage = (
        F.when(F.col("orders") > 0, F.lit("ordered"))
        .when(F.col("approval_status") == F.lit(APPROVED), F.lit("approved"))
        .when(F.col("approval_status") == F.lit(REJECTED), F.lit("rejected"))
        .otherwise(F.lit("requested"))
    )
    return joined.select(
        "request_id", "site", "category", "requested_at", "approval_status", stage.alias("stage"),
        "orders", "ordered_amount", "first_ordered_at",
    )


def spend_table(orders: DataFrame) -> DataFrame:
    """Spend by supplier, category and status, with each group's share of all spend."""
    groups = orders.groupBy("supplier", "category", "status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").alias("amount"),
        F.count_distinct("request_id").alias("requests"),
    )
    # The grand total is one row; joining it on a constant key broadcasts it.
    total = orders.agg(F.sum("amount").alias("_total")).withColumn("_one", F.lit(1))
    out = groups.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return out.select(
        "supplier", "category", "status", "orders", "amount", "requests",
        ratio("amount", "_total").alias("share_of_spend"),
    )


def cycle_times_table(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Hours from request to approval and from approval to first order, by site, category and
    request month. Only approved requests with non-negative intervals enter the means."""
    req = unique_requests(requests).join(orders_per_request(orders), "request_id", "left")
    approved = F.col("approval_status") == F.lit(APPROVED)
    to_approval = F.when(
        approved & (F.col("approved_at") >= F.col("requested_at")),
        hours_between("requested_at", "approved_at"),
    )
    to_order = F.when(
        approved & (F.col("first_ordered_at") >= F.col("approved_at")),
        hours_between("approved_at", "first_ordered_at"),
    )
    return req.groupBy("site", "category", month_start("requested_at").alias("month")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(approved).alias("approved"),
        F.avg(to_approval).alias("avg_hours_to_approval"),
        F.avg(to_order).alias("avg_hours_to_order"),
    )


CYCLE_COLUMNS = [
    "request_id", "po_id", "site", "request_category", "po_category", "supplier", "approval_status",
    "po_status", "requested_amount", "po_amount", "requested_at", "approved_at", "ordered_at",
]


def cycle_lines_table(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Requests and orders in one table: a row per (request, order) pair, per request without
    orders, and per order naming no known request.

    Built as orders LEFT JOIN requests plus requests without orders, rather than one full outer
    join, so a request with very many orders can be split by adaptive skew handling.
    """
    req = unique_requests(requests).select(
        "request_id", "site", F.col("category").alias("request_category"), "approval_status",
        "requested_amount", "requested_at", "approved_at",
    )
    po = orders.select(
        F.col("request_id").alias("po_request_id"), "po_id", F.col("category").alias("po_category"),
        "supplier", F.col("status").alias("po_status"), F.col("amount").alias("po_amount"), "ordered_at",
    )
    with_orders = po.join(req, po["po_request_id"] == req["request_id"], "left")
    named = orders.where(F.col("request_id").isNotNull()).select("request_id").distinct()
    without = req.join(named, "request_id", "left_anti")
    return with_orders.select(*CYCLE_COLUMNS).unionByName(without, allowMissingColumns=True).select(
        *CYCLE_COLUMNS
    )


def consolidated_spend(orders: DataFrame, fuel: DataFrame) -> DataFrame:
    """Purchase orders and fuel purchases as one table of spending, each row with its ``origin``.

    Nothing is left out: cancelled orders and reversals stay, to be told apart by status and sign. The
    two systems number their records independently, so ``source_id`` is unique only per origin.
    """
    spent = union_sources({
        "purchase_orders": orders.select(
            F.col("po_id").alias("source_id"), F.col("ordered_at").alias("spent_at"), "supplier", "category", "status", "amount"
        ),
        "fuel_purchases": drop_copies(fuel, "tx_id").select(
            F.col("tx_id").alias("source_id"), F.col("tx_ts").alias("spent_at"), F.col("station").alias("supplier"),
            F.lit("Fuel").alias("category"), F.col("cost").alias("amount"),
        ),
    })
    return spent.select("origin", "source_id", "spent_at", "supplier", "category", "status", "amount")


# --- jobs ---------------------------------------------------------------------------------


def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, source_dir, "purchase_requests"),
        read_table(spark, source_dir, "purchase_orders"),
    )


def procurement_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage reached by every purchase request."""
    return status_table(*_inputs(spark, source_dir))


def procurement_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase-order spend by supplier, category and status."""
    return spend_table(read_table(spark, source_dir, "purchase_orders"))


def request_cycle_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approval and ordering lead times by site, category and month."""
    return cycle_times_table(*_inputs(spark, source_dir))


def procurement_cycle_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full buying cycle in one table, written to the procurement layer."""
    wh = Warehouse(spark, new_run_dir(spark, "procurement"))
    return wh.replace(cycle_lines_table(*_inputs(spark, source_dir)), "procurement", "cycle_lines")


def spend_sources_consolidate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the consolidated spend table and return it as stored."""
    warehouse = Warehouse(spark, new_run_dir(spark, "spend"))
    spent = consolidated_spend(
        read_table(spark, source_dir, "purchase_orders"), read_table(spark, source_dir, "fuel_purchases")
    )
    return warehouse.replace(spent, "procurement", "spend")
