"""Shipment warehouse: landing export -> bronze -> silver -> star schema (calendar, four dimensions,
order-item fact).

Bronze holds the export as received plus lineage. Silver keeps one typed, de-identified row per
order item: rows without keys are dropped, the newest version of each item wins, and a winner
with unusable or impossible dates removes the item. Gold numbers the dimension members and
replaces natural keys in the fact with surrogate keys.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhall.functions.columns import date_key, parse_us_datetime
from tallyhall.operators.cleaning import (
    cast_columns,
    column_names,
    delivery_delta,
    keep_columns,
    require_keys,
)
from tallyhall.operators.dedup import Order, asc, desc, latest_per_key
from tallyhall.operators.dimensions import build_dimension, calendar
from tallyhall.operators.joins import lookup_join
from tallyhall.session import freeze, new_run_dir
from tallyhall.sources.landing import read_csv
from tallyhall.sources.tables import read_table
from tallyhall.sources.warehouse import Warehouse

# The export's 53 column headers with their bronze types, in file order.
EXPORT_COLUMNS: list[tuple[str, str]] = [
    ("Type", "string"),
    ("Days for shipping (real)", "int"),
    ("Days for shipment (scheduled)", "int"),
    ("Benefit per order", "double"),
    ("Sales per customer", "double"),
    ("Delivery Status", "string"),
    ("Late_delivery_risk", "int"),
    ("Category Id", "int"),
    ("Category Name", "string"),
    ("Customer City", "string"),
    ("Customer Country", "string"),
    ("Customer Email", "string"),
    ("Customer Fname", "string"),
    ("Customer Id", "bigint"),
    ("Customer Lname", "string"),
    ("Customer Password", "string"),
    ("Customer Segment", "string"),
    ("Customer State", "string"),
    ("Customer Street", "string"),
    ("Customer Zipcode", "double"),
    ("Department Id", "int"),
    ("Department Name", "string"),
    ("Latitude", "double"),
    ("Longitude", "double"),
    ("Market", "string"),
    ("Order City", "string"),
    ("Order Country", "string"),
    ("Order Customer Id", "bigint"),
    ("order date (DateOrders)", "string"),
    ("Order Id", "bigint"),
    ("Order Item Cardprod Id", "bigint"),
    ("Order Item Discount", "double"),
    ("Order Item Discount Rate", "double"),
    ("Order Item Id", "bigint"),
    ("Order Item Product Price", "double"),
    ("Order Item Profit Ratio", "double"),
    ("Order Item Quantity", "int"),
    ("Sales", "double"),
    ("Order Item Total", "double"),
    ("Order Profit Per Order", "double"),
    ("Order Region", "string"),
    ("Order State", "string"),
    ("Order Status", "string"),
    ("Order Zipcode", "double"),
    ("Product Card Id", "bigint"),
    ("Product Category Id", "int"),
    ("Product Description", "string"),
    ("Product Image", "string"),
    ("Product Name", "string"),
    ("Product Price", "double"),
    ("Product Status", "int"),
    ("shipping date (DateOrders)", "string"),
    ("Shipping Mode", "string"),
]

# Headers whose snake-case form is not the column name.
HEADER_OVERRIDES = {
    "order date (DateOrders)": "order_date",
    "shipping date (DateOrders)": "shipping_date",
}

LINEAGE_COLUMNS = ["_source_file", "_ingested_at"]

# Personal data and bulky text that never reach silver.
DROPPED_COLUMNS = [
    "customer_email",
    "customer_fname",
    "customer_lname",
    "customer_password",
    "customer_street",
    "order_zipcode",
    "product_description",
    "product_image",
]

MONEY_COLUMNS = [
    "benefit_per_order",
    "sales_per_customer",
    "order_item_discount",
    "order_item_product_price",
    "sales",
    "order_item_total",
    "order_profit_per_order",
    "product_price",
]
RATE_COLUMNS = ["order_item_discount_rate", "order_item_profit_ratio"]
MONEY_TYPE = "decimal(12,2)"
RATE_TYPE = "decimal(6,4)"

SILVER_COLUMNS = [
    "order_item_id", "order_id", "type", "days_for_shipping_real", "days_for_shipment_scheduled",
    "benefit_per_order", "sales_per_customer", "delivery_status", "late_delivery_risk",
    "category_id", "category_name", "customer_city", "customer_country", "customer_id",
    "customer_segment", "customer_state", "customer_zipcode", "department_id", "department_name",
    "latitude", "longitude", "market", "order_city", "order_country", "order_customer_id",
    "order_date", "order_item_cardprod_id", "order_item_discount", "order_item_discount_rate",
    "order_item_product_price", "order_item_profit_ratio", "order_item_quantity", "sales",
    "order_item_total", "order_profit_per_order", "order_region", "order_state", "order_status",
    "product_card_id", "product_category_id", "product_name", "product_price", "product_status",
    "shipping_date", "shipping_mode", "_source_file", "_ingested_at",
]

ITEM_KEY = "order_item_id"

# Which version of an order item wins: newest load, then latest parsed ship time, then status,
# product and sales as tie-breaks.
SILVER_ORDER: list[Order] = [
    desc("_ingested_at"),
    desc("_ship_ts", nulls_last=True),
    asc("order_status", nulls_last=True),
    asc("product_card_id", nulls_last=True),
    asc("sales", nulls_last=True),
]

CUSTOMER_ATTRS = ["customer_id", "customer_segment", "customer_city", "customer_state", "customer_country"]
PRODUCT_ATTRS = ["product_card_id", "product_name", "category_name", "department_name"]
GEOGRAPHY_ATTRS = ["order_country", "order_region", "order_state", "order_city", "market"]
MODE_ATTRS = ["shipping_mode", "type"]

CUSTOMER_JOIN = ["customer_id"]
PRODUCT_JOIN = ["product_card_id"]
GEOGRAPHY_JOIN = ["order_country", "order_region", "order_state", "order_city"]
MODE_JOIN = ["shipping_mode", "type"]

FACT_MEASURES = [
    "order_item_quantity", "order_item_product_price", "order_item_discount",
    "order_item_discount_rate", "sales", "order_item_total", "benefit_per_order",
    "order_profit_per_order", "order_item_profit_ratio", "days_for_shipping_real",
    "days_for_shipment_scheduled", "delivery_delta", "late_delivery_risk", "delivery_status",
    "order_status",
]
FACT_COLUMNS = [
    "order_item_id", "order_id", "sk_order_date", "sk_ship_date", "sk_customer", "sk_product",
    "sk_geography", "sk_shipping_mode", *FACT_MEASURES,
]


# --- bronze -------------------------------------------------------------------------------


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
}


def export_schema() -> T.StructType:
    """Declared schema of a landing file, under its original headers."""
    return T.StructType([T.StructField(h, _TYPES[t], True) for h, t in EXPORT_COLUMNS])


def bronze_column_names(headers: list[str]) -> list[str]:
    """Snake-case column names for export headers; fails when two headers collide."""
    return column_names(headers, HEADER_OVERRIDES)


def read_landing_csv(
    spark: SparkSession,
    path: str,
    load_times: DataFrame | None = None,
    encoding: str = "ISO-8859-1",
    multi_line: bool = True,
) -> DataFrame:
    """Load headed landing CSV files under ``path`` into bronze, untouched, with lineage.

    The schema is declared (never inferred) and the header row is checked against it. Headers
    become snake case, ``_source_file`` is the file name, and ``_ingested_at`` is the load time:
    taken from ``load_times`` (``_source_file``, ``_ingested_at``, one row per file) when given,
    else the time of this load. Product descriptions may hold line breaks, so each file is read by one
    task; exports known to have none can be split by turning ``multi_line`` off.
    """
    names = bronze_column_names([h for h, _ in EXPORT_COLUMNS])
    bronze = read_csv(spark, path, export_schema(), encoding, HEADER_OVERRIDES, multi_line=multi_line)
    if load_times is None:
        return bronze
    # One load time per landing file: bounded by the file count, so broadcast.
    timed = lookup_join(
        bronze.drop("_ingested_at"), load_times.select("_source_file", "_ingested_at"), ["_source_file"], "left",
        known_small=True,
    )
    return timed.select(*names, *LINEAGE_COLUMNS)


# --- silver -------------------------------------------------------------------------------


def _candidates(bronze: DataFrame) -> DataFrame:
    """Keyed rows with silver's columns still raw, plus parsed dates (drops bulky text early)."""
    keyed = require_keys(bronze, [ITEM_KEY, "order_id"])
    return keyed.select(
        *SILVER_COLUMNS,
        parse_us_datetime("order_date").alias("_order_ts"),
        parse_us_datetime("shipping_date").alias("_ship_ts"),
    )


def _date_verdict() -> Column:
    """Why a winning row cannot enter silver, or null when it can."""
    return (
        F.when(F.col("_order_ts").isNull() | F.col("_ship_ts").isNull(), F.lit("bad_date"))
        .when(F.col("_ship_ts") < F.col("_order_ts"), F.lit("ship_before_order"))
    )


def winning_versions(bronze: DataFrame) -> DataFrame:
    """One winning version per order item (before the date rules), with its ``_verdict``."""
    winners = latest_per_key(_candidates(bronze), [ITEM_KEY], SILVER_ORDER)
    return winners.withColumn("_verdict", _date_verdict())


SILVER_TYPES = {**{c: MONEY_TYPE for c in MONEY_COLUMNS}, **{c: RATE_TYPE for c in RATE_COLUMNS}}


def _typed_silver(winners: DataFrame) -> DataFrame:
    typed = cast_columns(winners, SILVER_TYPES).withColumns(
        {
            "late_delivery_risk": F.when(F.col("late_delivery_risk") == 1, True).when(
                F.col("late_delivery_risk") == 0, False
            ),
            "order_date": F.col("_order_ts"),
            "shipping_date": F.col("_ship_ts"),
        }
    )
    return keep_columns(typed, SILVER_COLUMNS)


def build_silver(bronze: DataFrame) -> DataFrame:
    """Silver shipments: key filter, newest version per item, date rules, casts, no personal data.

    The date rules run after the newest version is chosen, so an item whose newest version has
    unusable dates leaves silver even if an older version was valid.
    """
    winners = winning_versions(bronze)
    return _typed_silver(winners.where(F.col("_verdict").isNull()))


def rejected_rows(bronze: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Every bronze row that does not become a silver row, with the reason.

    ``null_key``: no order_item_id or order_id. ``superseded``: another version of the item won
    (for identical rows, all but one). ``bad_date`` / ``ship_before_order``: the winning version
    fails the date rules. Input rows = silver rows + rejected rows. ``winners`` may pass the
    result of ``winning_versions(bronze)`` when it is already computed.
    """
    out_cols = ["order_item_id", "_source_file", "_ingested_at", "reason"]
    no_key = bronze.where(F.col("order_item_id").isNull() | F.col("order_id").isNull()).select(
        "order_item_id", "_source_file", "_ingested_at", F.lit("null_key").alias("reason")
    )
    cand = _candidates(bronze)
    row = F.struct(*[F.col(c) for c in cand.columns])
    if winners is None:
        winners = winning_versions(bronze)
    winners = winners.select(
        ITEM_KEY, F.struct(*[F.col(c) for c in cand.columns]).alias("_winner"), "_verdict"
    )
    tagged = cand.join(winners, ITEM_KEY).withColumn("_is_winner", row == F.col("_winner"))
    superseded = tagged.where(~F.col("_is_winner")).select(
        "order_item_id", "_source_file", "_ingested_at", F.lit("superseded").alias("reason")
    )
    # Copies of the winning row: one of them is the survivor, the rest are superseded.
    copies = (
        tagged.where(F.col("_is_winner"))
        .groupBy(ITEM_KEY, "_source_file", "_ingested_at", "_verdict")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(
            "order_item_id",
            "_source_file",
            "_ingested_at",
            F.when(F.col("_n") > 1, F.lit("superseded")).otherwise(F.col("_verdict")).alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )
    return no_key.select(*out_cols).unionByName(superseded).unionByName(copies)


# --- gold ---------------------------------------------------------------------------------


def dim_date(silver: DataFrame) -> DataFrame:
    """Calendar from the first order day to the last ship day of silver."""
    return calendar(F.col("order_date"), F.col("shipping_date"), silver)


def dim_customer(silver: DataFrame) -> DataFrame:
    return build_dimension(silver, CUSTOMER_ATTRS, "sk_customer")


def dim_product(silver: DataFrame) -> DataFrame:
    return build_dimension(silver, PRODUCT_ATTRS, "sk_product")


def dim_geography(silver: DataFrame) -> DataFrame:
    return build_dimension(silver, GEOGRAPHY_ATTRS, "sk_geography")


def dim_shipping_mode(silver: DataFrame) -> DataFrame:
    return build_dimension(silver, MODE_ATTRS, "sk_shipping_mode")


def build_fact(
    silver: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    geographies: DataFrame,
    modes: DataFrame,
) -> DataFrame:
    """The order-item fact: silver rows with natural keys replaced by surrogate keys.

    Joins are inner equi-joins, so a null join value matches nothing and a key naming two
    members yields two fact rows. Date keys are yyyyMMdd of the order and ship days; the calendar
    spans every silver day, so deriving them directly equals joining the calendar.
    """
    base = silver.select(
        "order_item_id", "order_id", "order_date", "shipping_date", *CUSTOMER_JOIN, *PRODUCT_JOIN,
        *GEOGRAPHY_JOIN, *MODE_JOIN, *[m for m in FACT_MEASURES if m != "delivery_delta"],
    )
    fact = lookup_join(base, customers.select("sk_customer", *CUSTOMER_JOIN), CUSTOMER_JOIN)
    fact = lookup_join(fact, products.select("sk_product", *PRODUCT_JOIN), PRODUCT_JOIN)
    fact = lookup_join(fact, geographies.select("sk_geography", *GEOGRAPHY_JOIN), GEOGRAPHY_JOIN)
    fact = lookup_join(fact, modes.select("sk_shipping_mode", *MODE_JOIN), MODE_JOIN)
    fact = fact.withColumns(
        {
            "sk_order_date": date_key("order_date"),
            "sk_ship_date": date_key("shipping_date"),
            "delivery_delta": delivery_delta(),
        }
    )
    return fact.select(*FACT_COLUMNS)


class Star:
    """A built star: calendar, four dimensions and the fact."""

    def __init__(self, calendar: DataFrame, customers: DataFrame, products: DataFrame,
                 geographies: DataFrame, modes: DataFrame, fact: DataFrame):
        self.calendar = calendar
        self.customers = customers
        self.products = products
        self.geographies = geographies
        self.modes = modes
        self.fact = fact


def build_star(silver: DataFrame, warehouse: Warehouse | None = None) -> Star:
    """Calendar, dimensions and fact from silver; stored in ``warehouse.gold`` when given.

    The five dimensions are independent, so they are built and stored by concurrent Spark jobs
    (submitted from a small thread pool); the fact follows once all are stored.
    """

    def keep(df: DataFrame, name: str) -> DataFrame:
        return warehouse.replace(df, "gold", name) if warehouse else freeze(df)

    builders = {
        "dim_date": dim_date,
        "dim_customer": dim_customer,
        "dim_product": dim_product,
        "dim_geography": dim_geography,
        "dim_shipping_mode": dim_shipping_mode,
    }
    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        futures = {name: pool.submit(keep, build(silver), name) for name, build in builders.items()}
        dims = {name: f.result() for name, f in futures.items()}
    fact = build_fact(
        silver, dims["dim_customer"], dims["dim_product"], dims["dim_geography"], dims["dim_shipping_mode"]
    )
    if warehouse:
        fact = warehouse.replace(fact, "gold", "fact_shipments")
    return Star(
        dims["dim_date"], dims["dim_customer"], dims["dim_product"], dims["dim_geography"],
        dims["dim_shipping_mode"], fact,
    )


def star_view(star: Star) -> DataFrame:
    """Fact rows with the attributes of the members their keys name, for reporting.

    Year and month come from the order date; ship-date attributes carry a ``ship_`` prefix.
    """
    cal = star.calendar
    order_cal = cal.select(
        F.col("sk_date").alias("sk_order_date"), F.col("year"), F.col("month"), F.col("quarter")
    )
    ship_cal = cal.select(
        F.col("sk_date").alias("sk_ship_date"),
        F.col("year").alias("ship_year"),
        F.col("month").alias("ship_month"),
        F.col("quarter").alias("ship_quarter"),
        F.col("is_weekend").alias("ship_is_weekend"),
    )
    view = star.fact
    # One calendar row per day of the silver span: bounded, so broadcast.
    view = lookup_join(view, order_cal, ["sk_order_date"], known_small=True)
    view = lookup_join(view, ship_cal, ["sk_ship_date"], known_small=True)
    view = lookup_join(view, star.customers, ["sk_customer"])
    view = lookup_join(view, star.products, ["sk_product"])
    view = lookup_join(view, star.geographies, ["sk_geography"])
    view = lookup_join(view, star.modes, ["sk_shipping_mode"])
    return view


def member_view(silver: DataFrame) -> DataFrame:
    """The same rows and attributes as ``star_view`` computed straight from silver.

    Surrogate keys are only join handles, so a report can match silver rows to the distinct
    member sets directly and skip numbering. Rows multiply exactly as in the fact when a join key
    names several members. ``sk_customer`` is replaced by the member itself (a struct), which
    counts distinct customers the same way.
    """
    facts = silver.select(
        "order_item_id", "order_id", "order_date", "shipping_date", *CUSTOMER_JOIN, *PRODUCT_JOIN,
        *GEOGRAPHY_JOIN, *MODE_JOIN, *[m for m in FACT_MEASURES if m != "delivery_delta"],
    )
    customers = silver.select(*CUSTOMER_ATTRS).distinct()
    products = silver.select(*PRODUCT_ATTRS).distinct()
    geographies = silver.select(*GEOGRAPHY_ATTRS).distinct()
    view = (
        facts.join(customers, CUSTOMER_JOIN)
        .join(products, PRODUCT_JOIN)
        .join(geographies, GEOGRAPHY_JOIN)
    )
    # Every (shipping_mode, type) pair of silver is a member, so matching on both is a filter.
    view = view.where(F.col("shipping_mode").isNotNull() & F.col("type").isNotNull())
    return view.withColumns(
        {
            "delivery_delta": delivery_delta(),
            "sk_customer": F.struct(*[F.col(c) for c in CUSTOMER_ATTRS]),
            "year": F.year("order_date"),
            "month": F.month("order_date"),
            "quarter": F.quarter("order_date"),
            "ship_year": F.year("shipping_date"),
            "ship_month": F.month("shipping_date"),
            "ship_quarter": F.quarter("shipping_date"),
            "ship_is_weekend": F.dayofweek("shipping_date").isin(1, 7),
        }
    )


# --- jobs ---------------------------------------------------------------------------------


def silver_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver computed from the raw shipment feed (bronze = the feed as landed)."""
    return build_silver(read_table(spark, source_dir, "shipment_feed"))


def shipments_silver_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the silver table from the feed and return it as stored."""
    wh = Warehouse(spark, new_run_dir(spark, "shipments"))
    return wh.replace(silver_from_source(spark, source_dir), "silver", "shipments")


def shipments_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of feed rows that do not become silver rows, written beside silver."""
    wh = Warehouse(spark, new_run_dir(spark, "shipments"))
    bronze = read_table(spark, source_dir, "shipment_feed")
    # The winning versions feed both tables, so the feed is deduplicated once.
    winners = freeze(winning_versions(bronze))
    wh.replace(_typed_silver(winners.where(F.col("_verdict").isNull())), "silver", "shipments")
    return wh.replace(rejected_rows(bronze, winners), "silver", "shipments_rejected")


def _gold_dimension(spark: SparkSession, source_dir: str, build, name: str) -> DataFrame:
    wh = Warehouse(spark, new_run_dir(spark, "shipments"))
    silver = wh.replace(silver_from_source(spark, source_dir), "silver", "shipments")
    return wh.replace(build(silver), "gold", name)


def dim_date_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dimension over every silver order and ship day."""
    return _gold_dimension(spark, source_dir, dim_date, "dim_date")


def dim_customer_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: distinct customer attribute sets numbered by customer id."""
    return _gold_dimension(spark, source_dir, dim_customer, "dim_customer")


def dim_product_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: distinct product attribute sets numbered by product id."""
    return _gold_dimension(spark, source_dir, dim_product, "dim_product")


def dim_geography_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Destination geography dimension numbered by place."""
    return _gold_dimension(spark, source_dir, dim_geography, "dim_geography")


def dim_shipping_mode_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipping mode and payment type pairs."""
    return _gold_dimension(spark, source_dir, dim_shipping_mode, "dim_shipping_mode")


def shipments_gold_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar, dimensions and fact written to gold; returns the stored fact."""
    wh = Warehouse(spark, new_run_dir(spark, "shipments"))
    silver = wh.replace(silver_from_source(spark, source_dir), "silver", "shipments")
    return build_star(silver, wh).fact


#: What the reporting view is made of.
VIEW_COLUMNS = [
    "order_item_id", "order_id", "order_date", "shipping_date", *CUSTOMER_ATTRS, *PRODUCT_ATTRS, *GEOGRAPHY_ATTRS,
    *MODE_ATTRS, *[m for m in FACT_MEASURES if m != "delivery_delta"],
]


def report_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reporting view of the star, built from the raw feed for one report run.

    The view reads silver four times (facts and three member sets), so the feed is deduplicated once
    and the columns that reports use are stored.
    """
    warehouse = Warehouse(spark, new_run_dir(spark, "report"))
    silver = silver_from_source(spark, source_dir).select(*VIEW_COLUMNS)
    return member_view(warehouse.replace(silver, "silver", "report_rows"))
