"""Quality checks of the shipment warehouse and the full refresh that runs them after the build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.functions.columns import parse_us_datetime
from tallyhall.operators.quality import (
    key_text,
    null_counts,
    repeated_keys,
    rule_counts,
    side_by_side,
)
from tallyhall.plans import shipments as S
from tallyhall.session import freeze, new_run_dir
from tallyhall.sources.tables import read_table
from tallyhall.sources.warehouse import Warehouse

CRITICAL_COLUMNS = ["customer_id", "product_card_id", "sales", "order_date", "shipping_date"]
SURROGATE_KEYS = ["sk_order_date", "sk_ship_date", "sk_customer", "sk_product", "sk_geography", "sk_shipping_mode"]


def unique_order_items(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Order item keys held by more than one row, per layer."""
    def layer(df: DataFrame, name: str) -> DataFrame:
        rep = repeated_keys(df.select(S.ITEM_KEY), [S.ITEM_KEY])
        return rep.select(F.lit(name).alias("layer"), S.ITEM_KEY, "repetitions")

    return layer(bronze, "bronze").unionByName(layer(silver, "silver"))


def critical_nulls(silver: DataFrame) -> DataFrame:
    """Null counts of the business-critical silver columns, one pass."""
    return null_counts(silver, CRITICAL_COLUMNS)


def value_ranges(silver: DataFrame) -> DataFrame:
    """Negative sales, non-positive quantity, discount rate outside [0, 1]; nulls pass."""
    rate = F.col("order_item_discount_rate")
    return rule_counts(
        silver,
        {
            "negative_sales": F.col("sales") < 0,
            "bad_quantity": F.col("order_item_quantity") <= 0,
            "bad_discount_rate": (rate < 0) | (rate > 1),
        },
    )


def ship_before_order(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Rows whose dates both parse and whose ship time is earlier than the order time."""
    b = bronze.select(
        parse_us_datetime("order_date").alias("o"), parse_us_datetime("shipping_date").alias("s")
    )
    s = silver.select(F.col("order_date").alias("o"), F.col("shipping_date").alias("s"))

    def layer(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count_if(F.col("s") < F.col("o")).alias("rows")).select(
            F.lit(name).alias("layer"), "rows"
        )

    return layer(b, "bronze").unionByName(layer(s, "silver"))


def fact_foreign_keys(fact: DataFrame, silver: DataFrame) -> DataFrame:
    """Fact rows missing a surrogate key, silver rows the fact lost, and fact rows added by keys
    that match several members."""
    any_null = None
    for k in SURROGATE_KEYS:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else any_null | cond
    keys = fact.select(S.ITEM_KEY).distinct()
    silver_keys = silver.select(S.ITEM_KEY)
    return side_by_side(
        {
            "null_key_rows": fact.agg(F.count_if(any_null)),
            "orphan_silver_rows": silver_keys.join(keys, S.ITEM_KEY, "left_anti").agg(F.count(F.lit(1))),
            "fact_rows": fact.agg(F.count(F.lit(1))),
            "matched_silver_rows": silver_keys.join(keys, S.ITEM_KEY, "left_semi").agg(F.count(F.lit(1))),
        }
    ).select(
        "null_key_rows",
        "orphan_silver_rows",
        (F.col("fact_rows") - F.col("matched_silver_rows")).alias("extra_fact_rows"),
    )


def layer_counts(bronze: DataFrame, silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Bronze, silver and gold row counts side by side."""
    return side_by_side(
        {
            "bronze_rows": bronze.agg(F.count(F.lit(1))),
            "silver_rows": silver.agg(F.count(F.lit(1))),
            "gold_rows": fact.agg(F.count(F.lit(1))),
        }
    )


DIMENSION_JOIN_KEYS = {
    "customer": S.CUSTOMER_JOIN,
    "product": S.PRODUCT_JOIN,
    "geography": S.GEOGRAPHY_JOIN,
    "shipping_mode": S.MODE_JOIN,
}


def dimension_key_repeats(dims: dict[str, DataFrame]) -> DataFrame:
    """Join key values naming more than one member of a dimension (they multiply fact rows)."""
    out = None
    for name, keys in DIMENSION_JOIN_KEYS.items():
        members = dims[name].groupBy(*keys).agg(F.count(F.lit(1)).alias("members"))
        rows = members.where(F.col("members") > 1).select(
            F.lit(name).alias("dimension"), key_text(keys).alias("key_text"), "members"
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def warehouse_verdicts(bronze: DataFrame, silver: DataFrame, fact: DataFrame) -> DataFrame:
    """The six warehouse checks as (check, failures, passed)."""
    def one(name: str, failures: DataFrame) -> DataFrame:
        return failures.select(
            F.lit(name).alias("check"), F.col(failures.columns[0]).cast("long").alias("failures")
        )

    nulls = critical_nulls(silver)
    ranges = value_ranges(silver)
    any_null = None
    for k in SURROGATE_KEYS:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else any_null | cond
    counts = layer_counts(bronze, silver, fact)
    checks = [
        one("unique_order_item", repeated_keys(silver.select(S.ITEM_KEY), [S.ITEM_KEY]).agg(F.count(F.lit(1)))),
        one("critical_nulls", nulls.select(sum((F.col(c) for c in nulls.columns), F.lit(0)))),
        one("ship_before_order", silver.agg(F.count_if(F.col("shipping_date") < F.col("order_date")))),
        one("out_of_range", ranges.select(sum((F.col(c) for c in ranges.columns), F.lit(0)))),
        one("null_foreign_keys", fact.agg(F.count_if(any_null))),
        one(
            "layer_counts",
            counts.select(
                (F.col("silver_rows") != F.col("bronze_rows")).cast("int")
                + (F.col("gold_rows") != F.col("bronze_rows")).cast("int")
            ),
        ),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.withColumn("passed", F.col("failures") == 0)


# --- jobs ---------------------------------------------------------------------------------


def _layers(spark: SparkSession, source_dir: str):
    bronze = read_table(spark, source_dir, "shipment_feed")
    silver = freeze(S.build_silver(bronze))
    return bronze, silver


def check_unique_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated order item keys in bronze and silver."""
    bronze, silver = _layers(spark, source_dir)
    return unique_order_items(bronze, silver)


def check_critical_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts of the critical silver columns."""
    return critical_nulls(S.silver_from_source(spark, source_dir))


def check_ship_before_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows shipped before they were ordered, in bronze and silver."""
    bronze, silver = _layers(spark, source_dir)
    return ship_before_order(bronze, silver)


def check_value_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Out-of-range sales, quantity and discount rate in silver."""
    return value_ranges(S.silver_from_source(spark, source_dir))


def check_fact_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing surrogate keys, lost silver rows and multiplied fact rows."""
    _, silver = _layers(spark, source_dir)
    # Four counts read the fact, so its keys are kept.
    fact = freeze(S.build_star(silver).fact.select(S.ITEM_KEY, *SURROGATE_KEYS))
    return fact_foreign_keys(fact, silver)


def check_layer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze, silver and gold row counts."""
    bronze, silver = _layers(spark, source_dir)
    star = S.build_star(silver)
    return layer_counts(bronze, silver, star.fact)


def check_dimension_key_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension join keys naming several members."""
    _, silver = _layers(spark, source_dir)
    dims = {
        "customer": S.dim_customer(silver),
        "product": S.dim_product(silver),
        "geography": S.dim_geography(silver),
        "shipping_mode": S.dim_shipping_mode(silver),
    }
    return dimension_key_repeats(dims)


def refresh_warehouse(spark: SparkSession, bronze: DataFrame, root: str) -> DataFrame:
    """Write bronze, silver, the calendar, the dimensions and the fact under ``root``, then run
    the six checks on the stored tables. A failing check is reported, never raised."""
    wh = Warehouse(spark, root)
    bronze = wh.replace(bronze, "bronze", "shipments")
    silver = wh.replace(S.build_silver(bronze), "silver", "shipments")
    star = S.build_star(silver, wh)
    return warehouse_verdicts(bronze, silver, star.fact)


def shipments_warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full shipment warehouse run from the landed feed, with each check's verdict."""
    bronze = read_table(spark, source_dir, "shipment_feed")
    return refresh_warehouse(spark, bronze, new_run_dir(spark, "warehouse"))
