"""Invariants and brute-force comparisons on generated and sample tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhall.functions.columns import parse_us_datetime
from tallyhall.operators.numbering import number_rows
from tallyhall.plans import ledger, logistics, scoring, shipments
from tallyhall.sources.landing import read_csv
from tallyhall.streaming.shipments import SilverStream


def test_dense_numbering_matches_a_global_row_number(spark):
    rnd = random.Random(7)
    # Made-up keys with nulls, repeats across buckets and one value holding a third of the rows.
    rows = [(rnd.choice([None, "a", "b", "c"]), i) for i in range(3000)] + [("hot", i) for i in range(1500)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(5)
    want = df.withColumn("n", F.row_number().over(Window.orderBy(F.col("k").asc_nulls_first(), "v")))
    got = number_rows(df, ["k", "v"], "n", buckets=7)
    assert got.select("k", "v", "n").exceptAll(want.select("k", "v", F.col("n").cast("long"))).count() == 0
    assert got.count() == df.count()


def test_numbering_within_groups_splits_a_hot_group(spark):
    rnd = random.Random(11)
    rows = [("hot", rnd.randint(0, 50), i) for i in range(4000)] + [(None, 1, i) for i in range(50)] + [
        (f"g{i % 9}", rnd.randint(0, 5), i) for i in range(900)]
    df = spark.createDataFrame(rows, "g string, t int, id long")
    got = number_rows(df, ["t", "id"], "seq", partition_by=["g"], buckets=6)
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy("t", "id")).cast("long"))
    assert got.select("g", "t", "id", "seq").exceptAll(want).count() == 0


def test_silver_rows_plus_rejected_rows_equal_input(spark, small_dir):
    feed = spark.read.parquet(f"{small_dir}/shipment_feed.parquet")
    silver = shipments.build_silver(feed)
    rejected = shipments.rejected_rows(feed)
    assert silver.count() + rejected.count() == feed.count()
    absent = rejected.where(F.col("reason").isin("bad_date", "ship_before_order")).select("order_item_id")
    assert absent.join(silver, "order_item_id", "left_semi").count() == 0


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    feed = spark.read.parquet(f"{small_dir}/shipment_feed.parquet")
    a = shipments.build_silver(feed)
    b = shipments.build_silver(feed.repartition(13, "customer_id"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rollup_levels_add_up(spark, small_dir):
    view = logistics.report_view(spark, small_dir)
    rolled = logistics.year_month_rollup_report(view)
    total = rolled.where("level = 2").first()["shipments"]
    assert rolled.where("level = 1").agg(F.sum("shipments")).first()[0] == total
    assert rolled.where("level = 0").agg(F.sum("shipments")).first()[0] == total


def test_approximate_distinct_customers_within_five_percent(spark, small_dir):
    silver = shipments.silver_from_source(spark, small_dir)
    approx = logistics.approx_distinct_customers_report(silver)
    exact = silver.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count_distinct("customer_id").alias("exact"))
    for r in approx.join(exact, ["year", "month"]).collect():
        assert abs(r["approx_customers"] - r["exact"]) <= 0.05 * r["exact"]


def test_quantiles_are_observed_values_near_the_exact_rank(spark, small_dir):
    silver = shipments.silver_from_source(spark, small_dir)
    got = {r["shipping_mode"]: r for r in logistics.delivery_days_quantiles_report(silver).collect()}
    pdf = silver.select("shipping_mode", "days_for_shipping_real").toPandas()
    for mode, grp in pdf.groupby("shipping_mode", dropna=False):
        values = sorted(grp["days_for_shipping_real"].dropna().astype(int))
        key = None if pd.isna(mode) else mode
        n = len(values)
        assert got[key]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[key][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n) + 1


def test_late_risk_model_is_at_least_the_mode_baseline(spark, small_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    silver = shipments.silver_from_source(spark, small_dir)
    scores = scoring.late_risk_scoring(spark, small_dir)
    labels = silver.select("order_item_id", F.col("late_delivery_risk").cast("double").alias("label"),
                           "shipping_mode", "order_date")
    train = labels.where(F.col("order_date") < F.lit(dt.datetime(2018, 1, 1)))
    overall = train.agg(F.avg("label")).first()[0]
    rates = train.groupBy("shipping_mode").agg(F.avg("label").alias("base"))
    test = labels.where(F.year("order_date") == 2018).join(
        rates, labels["shipping_mode"].eqNullSafe(rates["shipping_mode"]), "left"
    ).select("order_item_id", "label", F.coalesce("base", F.lit(overall)).alias("base"))
    joined = test.join(scores, "order_item_id")
    assert joined.count() == test.count() == scores.count()
    ev = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    model_auc = ev.setRawPredictionCol("risk").evaluate(joined)
    base_auc = ev.setRawPredictionCol("base").evaluate(joined)
    assert model_auc >= base_auc - 0.01


def test_reports_from_the_gold_star_equal_reports_from_silver(spark, small_dir):
    silver = shipments.silver_from_source(spark, small_dir)
    from_gold = shipments.star_view(shipments.build_star(silver))
    from_silver = shipments.member_view(silver)
    for report in (logistics.late_share_report, logistics.market_region_rollup_report,
                   logistics.ship_date_kpis_report, logistics.monthly_trend_report):
        a, b = report(from_gold), report(from_silver)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    kpis_gold = logistics.shipment_kpis_report(from_gold).first()
    kpis_silver = logistics.shipment_kpis_report(from_silver).first()
    assert kpis_gold["distinct_customers"] == kpis_silver["distinct_customers"]
    assert kpis_gold["shipments"] == kpis_silver["shipments"]


def test_slice_measures_filters_before_grouping(spark, small_dir):
    view = logistics.report_view(spark, small_dir)
    sliced = logistics.slice_measures(view, ["shipping_mode"], where=F.col("year") == 2017)
    direct = view.where(F.col("year") == 2017).groupBy("shipping_mode").count()
    got = {r["shipping_mode"]: r["shipments"] for r in sliced.collect()}
    assert got == {r["shipping_mode"]: r["count"] for r in direct.collect()}


def test_drill_across_never_joins_rows_and_keeps_one_sided_groups(spark):
    from tallyhall.operators.combine import drill_across, union_sources
    a = spark.createDataFrame([("x", 1), ("x", 2), (None, 5)], "k string, v int")
    b = spark.createDataFrame([("x", 10), ("y", 20), ("y", 1)], "k string, w int")
    out = {r["k"]: (r["v"], r["w"]) for r in drill_across(
        {"a": (a, [F.sum("v").alias("v")]), "b": (b, [F.sum("w").alias("w")])}, ["k"]).collect()}
    assert out == {"x": (3, 10), "y": (None, 21), None: (5, None)}
    stacked = union_sources({"north": a, "south": b})
    assert stacked.count() == 6 and set(stacked.columns) == {"k", "v", "w", "origin"}


def test_stream_keeps_split_and_late_loads(spark, small_dir, tmp_path):
    """A load in several batches, loads in reverse order, and a month lost halfway all end in the
    same silver as a full build."""
    feed = spark.read.parquet(f"{small_dir}/shipment_feed.parquet")
    feed = feed.where("_ingested_at < '2015-08-01'").cache()
    sink = SilverStream(spark, str(tmp_path / "state"))
    halves = F.pmod(F.xxhash64("order_item_id", "sales"), F.lit(2))
    times = [r[0] for r in feed.select("_ingested_at").distinct().orderBy(F.desc("_ingested_at")).collect()]
    batches = [feed.where((F.col("_ingested_at") == t) & (halves == h)) for t in times[:2] for h in (0, 1)]
    batches.append(feed.where(F.col("_ingested_at") < times[1]))
    for i, batch in enumerate(batches):
        sink.process(batch, i)
    expected = Counter(tuple(r) for r in shipments.build_silver(feed).collect())
    assert Counter(tuple(r) for r in sink.silver().collect()) == expected

    month = sorted((tmp_path / "state" / "silver").glob("*=*"))[0]
    sink._record([dt.date.fromisoformat(month.name.split("=")[1])], 99, False)
    empty = spark.read.parquet(str(month)).limit(0)
    empty.write.mode("overwrite").parquet(str(month))
    sink.finish_interrupted()
    assert Counter(tuple(r) for r in sink.silver().collect()) == expected
    assert sink.bronze().count() == feed.count()


def test_landing_text_with_line_breaks_stays_one_row(spark, tmp_path):
    names = [name for name, _ in shipments.EXPORT_COLUMNS]
    values = {"Order Item Id": "1", "Product Name": '"Rack\n19"" black"', "Order Id": "2"}
    (tmp_path / "a.csv").write_text(",".join(names) + "\n" + ",".join(values.get(n, "") for n in names) + "\n")
    rows = shipments.read_landing_csv(spark, str(tmp_path))
    assert [(r.order_item_id, r.product_name) for r in rows.collect()] == [(1, 'Rack\n19" black')]
    assert rows.select("order_id").collect() == [(2,)]


def test_csv_keeps_quotes_commas_backslashes_and_line_breaks(spark, tmp_path):
    said = ['say "hi"', '19" rack, black', "a\\b", "two\nlines", '"']
    (tmp_path / "x.csv").write_text(
        "Id,Note\n" + "".join(f'{i},"{s.replace(chr(34), chr(34) * 2)}"\n' for i, s in enumerate(said))
    )
    rows = read_csv(
        spark, str(tmp_path), T.StructType.fromDDL("Id int, Note string"), lineage=False, multi_line=True
    )
    assert [r["note"] for r in rows.orderBy("id").collect()] == said


def test_dates_with_a_trailing_line_break_are_rejected(spark):
    df = spark.createDataFrame([("2/3/2018 1:05",), ("2/3/2018 1:05\n",)], "d string")
    assert df.where(parse_us_datetime("d").isNotNull()).count() == 1


def test_net_income_is_minus_all_actual_profit_and_loss_entries(spark, small_dir):
    gl = spark.read.parquet(f"{small_dir}/gl_entries.parquet")
    sheets = spark.read.parquet(f"{small_dir}/ytd_sheets.parquet")
    reported = ledger.pnl_statement_table(gl, sheets).agg(F.sum("net_income")).first()[0]
    assert reported == -ledger.actual_pnl(gl).agg(F.sum("amount")).first()[0]
