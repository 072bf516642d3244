"""Tables that follow their sources: versions of customers, statement lines, withdrawn loads, late
postings and monthly figures. All rows are made up for the tests or come from the sample tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhall.plans import (
    costing,
    customer_erasure,
    fuel_statement,
    ledger,
    logistics,
)
from tallyhall.plans import shipments as S
from tallyhall.session import new_run_dir
from tallyhall.sources.tables import read_table

SILVER = (
    "customer_id long, order_item_id long, order_date timestamp_ntz, customer_segment string, customer_city string, "
    "customer_state string, customer_country string, sales decimal(12,2)"
)


def test_nameless_lines_match_only_where_both_sides_are_alone(spark):
    hour = dt.datetime(2018, 1, 1, 12)  # a border between two slots of time

    def at(seconds):
        return hour + dt.timedelta(seconds=seconds)

    bought = [(1, at(-100), "N", "10"), (2, at(5000), "N", "20"), (3, at(5010), "N", "20"), (4, at(9000), None, "30"),
              (5, at(0), "N", "40"), (6, at(0), "S", "50"), (7, at(0), "S", "60"), (8, at(0), "S", "70")]
    billed = [("across", None, at(200), "N", "10", "1"), ("tie", None, at(5005), "N", "20", "1"),
              ("late", None, at(9301), "N", "30", "1"), ("twice a", 5, at(0), "N", "40", "1"),
              ("twice b", 5, at(0), "N", "40", "1"), ("region", 6, at(0), "N", "50", "1"),
              ("litres", 7, at(0), "S", "61", "1"), ("cost", 8, at(0), "S", "70", "2"), ("unknown", 99, at(0), "S", "1", "1")]
    purchases = spark.createDataFrame(
        [(i, t, r, Decimal(x), Decimal(1)) for i, t, r, x in bought],
        "tx_id long, tx_ts timestamp_ntz, region string, litres decimal(12,2), cost decimal(18,2)")
    statement = spark.createDataFrame(
        [(n, i, t, r, Decimal(x), Decimal(c)) for n, i, t, r, x, c in billed],
        "statement_line string, tx_id long, tx_ts timestamp_ntz, region string, litres decimal(12,2), cost decimal(18,2)")
    found = {(r.statement_line, r.tx_id): r.finding for r in fuel_statement.statement_findings(purchases, statement).collect()}
    assert found == {
        ("across", 1): "OK", ("tie", None): "NO PURCHASE", ("late", None): "NO PURCHASE", ("twice a", 5): "BILLED TWICE",
        ("twice b", 5): "BILLED TWICE", ("region", 6): "REGION DIFFERS", ("litres", 7): "LITRES DIFFER",
        ("cost", 8): "COST DIFFERS", ("unknown", None): "NO PURCHASE", (None, 2): "NOT BILLED", (None, 3): "NOT BILLED",
        (None, 4): "NOT BILLED",
    }


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_only_stale_months_are_reloaded(spark):
    utc = dt.timezone.utc
    first, since, until = (dt.datetime(2018, m, 1, tzinfo=utc) for m in (3, 7, 10))
    rows = [(1, dt.date(2018, 1, 5), "10", first), (2, dt.date(2018, 2, 5), "20", first), (3, dt.date(2018, 2, 6), "5", since),
            (3, dt.date(2018, 2, 6), "5", since), (4, dt.date(2018, 2, 7), "-5", since), (5, dt.date(2018, 1, 7), "9", until),
            (6, dt.date(2018, 7, 7), "9", since), (7, dt.date(2018, 3, 7), "8", since)]
    entries = spark.createDataFrame(
        [(i, day, "S", None, "ENERGY", Decimal(v), at) for i, day, v, at in rows],
        "entry_id long, posting_date date, site string, activity string, heading string, amount decimal(18,2), loaded_at timestamp")
    path = f"{new_run_dir(spark, 'test-stale')}/monthly"
    costing.store_monthly_totals(costing.monthly_cost_totals(entries.where(F.col("loaded_at") < F.lit(since))), path)
    files = sorted(os.listdir(f"{path}/month=2018-01-01"))
    found = costing.reload_stale_months(spark, entries, path, since, until, dt.date(2018, 7, 1))
    assert {(r.month.month, r.late_entries, r.stored_amount, r.current_amount) for r in found.collect()} == {
        (2, 2, Decimal(20), Decimal(20)), (3, 1, Decimal(0), Decimal(8))}
    stored = spark.read.parquet(path).groupBy("month").agg(F.sum("amount").alias("v"))
    assert {r.month.month: r.v for r in stored.collect()} == {1: 10, 2: 20, 3: 8}
    assert sorted(os.listdir(f"{path}/month=2018-01-01")) == files


def test_net_income_is_minus_the_ledger_in_every_month(spark, small_dir):
    gl = read_table(spark, small_dir, "gl_entries")
    actual = ledger.actual_pnl(gl).groupBy("company", F.trunc("entry_date", "month").alias("month")).agg(F.sum("amount").alias("v"))
    income = ledger.monthly_statement(gl).where("line = 'net_income'").join(actual, ["company", "month"], "left")
    assert income.where("actual != -coalesce(v, 0)").count() == 0 and income.count() > 0


def test_empty_slicers_pass_the_whole_fact(spark, small_dir):
    view = logistics.report_view(spark, small_dir).cache()
    nothing = dict.fromkeys(logistics.SLICERS, [])
    for role in logistics.DATE_ROLES:
        found = logistics.filtered_measures(view, ["month"], nothing, role)
        assert found.agg(F.sum("shipments")).first()[0] == view.count()
    some = logistics.filtered_measures(view, ["shipping_mode"], {"year": [2016], "shipping_mode": ["First Class"]}, "ship")
    assert some.first().shipments == view.where("ship_year = 2016 AND shipping_mode = 'First Class'").count()
    view.unpersist()


def test_a_customer_with_most_rows_is_split_over_tasks(spark):
    """Made-up rows, most of them of customer 1, joined by shuffling as large tables are."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000",
    }
    before = {k: spark.conf.get(k) for k in settings}
    bronze = spark.range(0, 40_000, numPartitions=8).select(
        F.when(F.col("id") % 10 > 0, 1).otherwise(F.col("id")).alias("customer_id"),
        F.lit("5/1/2018 10:00").alias("order_date"),
        *[F.sha2(F.concat(F.lit(c), F.col("id")), 256).alias(c) for c in customer_erasure.PERSONAL],
    )
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = customer_erasure.without_inactive(bronze, dt.datetime(2017, 1, 1))
        tasks = rows.where("customer_id = 1 AND NOT _erased").groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(tasks) > 1 and sum(r["count"] for r in tasks) == 36_000


def test_no_file_keeps_an_erased_value(spark, tmp_path):
    """Made-up customers: one who still orders, one who stopped, and a row without a customer."""
    rows = [("a.csv", 1, "5/1/2017 1:00", "ann@x.test"), ("b.csv", 1, "5/1/2015 1:00", "ann@x.test"),
            ("b.csv", 2, "5/1/2015 1:00", "bob@x.test"), ("c.csv", None, "5/1/2018 1:00", "who@x.test"),
            ("d.csv", 2, "not a date", None)]
    others = customer_erasure.PERSONAL[1:]
    bronze = spark.createDataFrame(rows, "_file string, customer_id long, order_date string, customer_email string")
    bronze = bronze.withColumns({c: F.lit(None).cast("string") for c in others})
    path = str(tmp_path / "bronze")
    bronze.write.partitionBy("_file").parquet(path)

    def files():
        return {p: p.stat().st_mtime_ns for p in (tmp_path / "bronze").rglob("*.parquet")}

    before = files()
    since = dt.datetime(2017, 1, 1)
    kept = customer_erasure.erase_inactive_customers(spark, path, since)
    assert Counter(r.customer_email for r in kept.collect()) == {"ann@x.test": 2, None: 3}
    after = files()
    assert {p.parent.name for p in before.keys() & after.keys()} == {"_file=a.csv", "_file=d.csv"}
    assert not any(name in p.read_bytes() for p in tmp_path.rglob("*") if p.is_file() for name in (b"bob@", b"who@"))
    customer_erasure.erase_inactive_customers(spark, path, since)
    assert files() == after
