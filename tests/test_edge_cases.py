"""Hand-sized cases for the rules that are easy to get wrong. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhall.functions.columns import parse_us_datetime, row_hash
from tallyhall.operators.dimensions import calendar_attributes
from tallyhall.operators.quality import reconcile_totals
from tallyhall.plans import costing, fleet, ledger, shipment_checks, shipments
from tallyhall.plans.costing import CostInputs


def feed_rows(spark, rows):
    """A shipment feed holding only the given columns; the rest are null."""
    names = shipments.bronze_column_names([h for h, _ in shipments.EXPORT_COLUMNS])
    empty = {n: None for n in names}
    full = []
    for r in rows:
        row = dict(empty)
        row.update(r)
        full.append(row)
    schema = ", ".join(
        f"{n} {t}" for n, (_, t) in zip(names, shipments.EXPORT_COLUMNS)
    ) + ", _source_file string, _ingested_at timestamp"
    return spark.createDataFrame(
        [tuple(r.get(c) for c in names + ["_source_file", "_ingested_at"]) for r in full], schema
    )


LOAD1 = dt.datetime(2018, 1, 1, 3, 0)
LOAD2 = dt.datetime(2018, 2, 1, 3, 0)


def item(i, order="1/5/2018 10:00", ship="1/7/2018 10:00", load=LOAD1, **kw):
    row = dict(order_item_id=i, order_id=i, order_date=order, shipping_date=ship, _ingested_at=load,
               _source_file=f"f{load.month}.csv", sales=10.0, shipping_mode="Standard Class", type="CASH",
               customer_id=1, product_card_id=1, order_country="A", order_region="R", order_state="S",
               order_city="C", market="M", late_delivery_risk=0, delivery_status="On schedule")
    row.update(kw)
    return row


def test_parse_dates(spark):
    df = spark.createDataFrame([("2/3/2018 1:05",), ("2/30/2018 1:00",), ("x",), ("1/1/2018 24:00",)], "s string")
    got = [r[0] for r in df.select(parse_us_datetime("s")).collect()]
    assert got == [dt.datetime(2018, 2, 3, 1, 5), None, None, None]


def test_newer_invalid_version_removes_item(spark):
    feed = feed_rows(spark, [item(1), item(1, ship="1/1/2018 10:00", load=LOAD2)])
    assert shipments.build_silver(feed).count() == 0
    reasons = sorted(r["reason"] for r in shipments.rejected_rows(feed).collect())
    assert reasons == ["ship_before_order", "superseded"]


def test_newer_row_without_order_id_does_not_win(spark):
    feed = feed_rows(spark, [item(1, sales=5.0), item(1, load=LOAD2, order_id=None)])
    silver = shipments.build_silver(feed).collect()
    assert len(silver) == 1 and silver[0]["sales"] == Decimal("5.00")


def test_equal_ship_and_order_time_is_kept(spark):
    feed = feed_rows(spark, [item(1, ship="1/5/2018 10:00")])
    assert shipments.build_silver(feed).count() == 1


def test_identical_copies_leave_one_silver_row(spark):
    feed = feed_rows(spark, [item(1), item(1), item(1)])
    assert shipments.build_silver(feed).count() == 1
    assert shipments.rejected_rows(feed).count() == 2


def test_customer_with_two_cities_multiplies_fact_rows(spark):
    feed = feed_rows(spark, [item(1, customer_city="X"), item(2, customer_city="Y")])
    silver = shipments.build_silver(feed)
    star = shipments.build_star(silver)
    assert star.customers.count() == 2
    assert star.fact.count() == 4
    checks = shipment_checks.fact_foreign_keys(star.fact, silver).first()
    assert checks["extra_fact_rows"] == 2 and checks["orphan_silver_rows"] == 0


def test_null_join_value_drops_fact_row(spark):
    feed = feed_rows(spark, [item(1), item(2, order_city=None)])
    silver = shipments.build_silver(feed)
    star = shipments.build_star(silver)
    assert star.fact.count() == 1
    assert shipment_checks.fact_foreign_keys(star.fact, silver).first()["orphan_silver_rows"] == 1


def test_calendar_attributes_of_new_year_2017(spark):
    day = spark.createDataFrame([(dt.date(2017, 1, 1),)], "date date")
    r = calendar_attributes(day).first()
    assert (r["sk_date"], r["weekday_num"], r["weekday_name"], r["week_of_year"], r["year"], r["is_weekend"]) == (
        20170101, 1, "Sunday", 52, 2017, True)


def test_calendar_of_empty_silver_is_empty(spark):
    feed = feed_rows(spark, [item(1, order="bad")])
    assert shipments.dim_date(shipments.build_silver(feed)).count() == 0


def test_sale_counts_in_order_month_and_ship_month(spark):
    from tallyhall.plans import logistics
    feed = feed_rows(spark, [item(1, order="1/31/2018 10:00", ship="2/3/2018 10:00", sales=100.0)])
    view = shipments.member_view(shipments.build_silver(feed))
    rows = {(r["year"], r["month"]): (r["sales_by_order_date"], r["sales_by_ship_date"])
            for r in logistics.sales_by_order_and_ship_month_report(view).collect()}
    assert rows == {(2018, 1): (Decimal("100.00"), None), (2018, 2): (None, Decimal("100.00"))}


def test_zero_sales_group_has_null_margin_and_zero_late_rate(spark):
    from tallyhall.plans import logistics
    feed = feed_rows(spark, [item(1, sales=0.0, order_profit_per_order=0.0)])
    r = logistics.shipment_kpis_report(shipments.member_view(shipments.build_silver(feed))).first()
    assert r["margin"] is None and r["late_rate"] == 0.0


def test_overhead_weights_divide_by_revenue(spark):
    day = dt.date(2018, 3, 10)
    entries = spark.createDataFrame(
        [(1, day, "S1", "SALES", "REVENUE", Decimal("1000")), (2, day, "S1", "ADMIN", "RENT", Decimal("100")),
         (3, day, "S1", "A", "ENERGY", Decimal("300")), (4, day, "S1", "B", "ENERGY", Decimal("200"))],
        "entry_id long, posting_date date, site string, activity string, heading string, amount decimal(18,2)")
    volumes = spark.createDataFrame(
        [(1, day, "S1", "A", Decimal("10")), (2, day, "S1", "B", Decimal("0"))],
        "volume_id long, volume_date date, site string, activity string, driver decimal(18,2)")
    sites = spark.createDataFrame([("S1", "n", "CO")], "site string, site_name string, company string")
    groups = spark.createDataFrame([("ADMIN", "COMUN"), ("A", "OPS"), ("B", "OPS")], "activity string, activity_group string")
    inputs = CostInputs(entries, volumes, sites, groups)
    ytd = costing.ytd_table(costing.monthly_cube(inputs))
    alloc = costing.allocation_table(ytd, groups)
    rows = {r["activity"]: r for r in costing.loaded_unit_cost_table(alloc).collect()}
    weights = {r["activity"]: r["weight"] for r in alloc.collect()}
    assert weights["A"] == pytest.approx(0.3) and weights["B"] == pytest.approx(0.2)
    assert weights["ADMIN"] is None
    assert rows["A"]["allocated_overhead_ytd"] == pytest.approx(30.0)
    assert rows["B"]["allocated_overhead_ytd"] == pytest.approx(20.0)
    assert rows["A"]["loaded_unit_cost"] == pytest.approx(33.0)
    assert rows["B"]["loaded_unit_cost"] is None


def gl_rows(spark, rows):
    return spark.createDataFrame(
        [(i, dt.date(2018, 5, 1), "CO", a, f"acct {a}", "REAL", "PYG", c, Decimal(v)) for i, (a, c, v) in enumerate(rows)],
        "entry_id long, entry_date date, company string, account int, account_name string, book string, "
        "scope string, concept string, amount decimal(18,2)")


def test_mapping_audit_and_offsetting_unmapped_accounts(spark):
    gl = gl_rows(spark, [(1, "REVENUE", "-1000"), (2, "COST_OF_SALES", "600"), (3, None, "25.40")])
    assert ledger.mapping_audit_table(gl).first()["audit"] == -25
    gl2 = gl_rows(spark, [(1, "REVENUE", "-1000"), (2, "COST_OF_SALES", "600"), (3, None, "25.40"), (4, None, "-25.40")])
    assert ledger.mapping_audit_table(gl2).first()["audit"] == 0
    assert sorted(r["account"] for r in ledger.unmapped_accounts_table(gl2).collect()) == [3, 4]


def test_emission_factor_uses_upper_case_label(spark):
    labels = ["DIESEL", "diesel", "Gasolina Extra", "GASOLINA CORRIENTE", "Diésel", None]
    tx = spark.createDataFrame([(i, lab, Decimal("1000.00")) for i, lab in enumerate(labels)],
                               "tx_id long, fuel_type string, litres decimal(12,2)")
    got = {r["fuel_type"]: r["co2e_tonnes"] for r in fleet.co2e_by_fuel_table(tx).collect()}
    assert got == {"DIESEL": Decimal("2.6981"), "diesel": Decimal("2.6981"), "Gasolina Extra": Decimal("2.3274"),
                   "GASOLINA CORRIENTE": Decimal("2.3274"), "Diésel": Decimal("1.9635"), None: Decimal("1.9635")}


def test_reconciliation_status(spark):
    model = spark.createDataFrame([("a", 10, Decimal("1000")), ("b", 10, Decimal("1000")), ("c", 10, Decimal("1000")),
                                   ("z", 5, Decimal("0")), ("m", 1, Decimal("1"))], "region string, n long, cost decimal(18,2)")
    source = spark.createDataFrame([("a", 11, Decimal("1100")), ("b", 10, Decimal("1002")), ("c", 10, Decimal("1001")),
                                    ("z", 5, Decimal("3")), ("s", 1, Decimal("1"))], "region string, n long, cost decimal(18,2)")
    got = {r["region"]: r for r in reconcile_totals(source, model, "region", "n", "cost").collect()}
    assert (got["a"]["status"], got["a"]["diff_cost_pct"]) == ("DIFF TRANSACCIONES", Decimal("10.00"))
    assert (got["b"]["status"], got["b"]["diff_cost_pct"]) == ("DIFF COSTO > 0.1%", Decimal("0.20"))
    assert (got["c"]["status"], got["c"]["diff_cost_pct"]) == ("OK", Decimal("0.10"))
    assert (got["z"]["status"], got["z"]["strict_status"]) == ("OK", "ZERO BASELINE")
    assert (got["m"]["status"], got["m"]["strict_status"], got["m"]["diff_cost_pct"]) == ("OK", "MISSING SIDE", None)
    assert got["s"]["strict_status"] == "MISSING SIDE"


def test_range_checks_let_nulls_pass(spark):
    silver = spark.createDataFrame(
        [(Decimal("0"), 0, Decimal("0")), (Decimal("1"), 1, Decimal("1")), (Decimal("1"), 1, Decimal("1.0001")),
         (Decimal("1"), 1, None)], "sales decimal(12,2), order_item_quantity int, order_item_discount_rate decimal(6,4)")
    r = shipment_checks.value_ranges(silver).first()
    assert (r["negative_sales"], r["bad_quantity"], r["bad_discount_rate"]) == (0, 1, 1)
    empty = silver.where(F.lit(False))
    assert tuple(shipment_checks.value_ranges(empty).first()) == (0, 0, 0)


def test_row_hash_tells_null_from_empty_and_position(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("", None), (None, "")], "x string, y string")
    hashes = [r[0] for r in df.select(row_hash(["x", "y"])).collect()]
    assert len(set(hashes)) == 4


def test_replacing_partitions_clears_emptied_ones_and_keeps_the_rest(spark, tmp_path):
    from tallyhall.sources.warehouse import replace_partitions
    path = str(tmp_path / "monthly")
    jan, feb, mar = dt.date(2018, 1, 1), dt.date(2018, 2, 1), dt.date(2018, 3, 1)
    spark.createDataFrame([("a", jan, 1), ("b", feb, 2), ("c", mar, 3)], "k string, month date, v int") \
        .write.partitionBy("month").parquet(path)
    new = spark.createDataFrame([("c", mar, 30)], "k string, month date, v int")
    replace_partitions(new, path, "month", [feb, mar])
    got = sorted((r["k"], r["month"], r["v"]) for r in spark.read.parquet(path).collect())
    assert got == [("a", jan, 1), ("c", mar, 30)]
    replace_partitions(new, path, "month", [feb, mar])
    assert sorted((r["k"], r["v"]) for r in spark.read.parquet(path).collect()) == [("a", 1), ("c", 30)]


def test_replacing_partitions_computes_each_row_once(spark, tmp_path):
    from tallyhall.sources.warehouse import replace_partitions
    computed = spark.sparkContext.accumulator(0)

    def part(i):
        computed.add(1)
        return i % 2

    rows = spark.range(4).select("id", F.udf(part, "int")("id").alias("part"))
    replace_partitions(rows, str(tmp_path / "parts"), "part", [0, 1])
    assert computed.value == 4
    assert spark.read.parquet(str(tmp_path / "parts")).count() == 4


def test_normalize_columns_snake_cases_and_refuses_collisions(spark):
    from tallyhall.operators.cleaning import normalize_columns
    df = spark.createDataFrame([(1, 2)], "`Days for shipping (real)` int, `Late_delivery_risk` int")
    assert normalize_columns(df).columns == ["days_for_shipping_real", "late_delivery_risk"]
    clash = spark.createDataFrame([(1, 2)], "`Order Id` int, `order-id` int")
    with pytest.raises(ValueError):
        normalize_columns(clash)


def test_latin1_landing_file_reads_back_unchanged(spark, tmp_path):
    from tallyhall.operators.cleaning import add_lineage
    path = tmp_path / "landing.csv"
    # A made-up landing file with accented place names in ISO-8859-1.
    path.write_bytes("City,Amount\nSão Paulo,1\nÑandú,2\n".encode("iso-8859-1"))
    df = spark.read.option("header", True).option("encoding", "ISO-8859-1").schema(
        "City string, Amount int").csv(str(path))
    rows = add_lineage(df).collect()
    assert [r["City"] for r in rows] == ["São Paulo", "Ñandú"]
    assert {r["_source_file"] for r in rows} == {"landing.csv"}


def test_parse_timestamps_and_date_order_filter(spark):
    from tallyhall.operators.cleaning import parse_timestamps, valid_date_order
    df = spark.createDataFrame(
        [("1/5/2018 10:00", "1/5/2018 10:00"), ("1/5/2018 10:00", "1/4/2018 10:00"), ("2/30/2018 1:00", "3/1/2018 1:00")],
        "o string, s string")
    kept = valid_date_order(parse_timestamps(df, ["o", "s"]), "o", "s").collect()
    assert [(r["o"], r["s"]) for r in kept] == [(dt.datetime(2018, 1, 5, 10), dt.datetime(2018, 1, 5, 10))]
