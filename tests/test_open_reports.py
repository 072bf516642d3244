"""Hand-sized checks of the reports whose output has no fixed reference: sign audit, P&L
statement, audit catalogue and KPI risk bands. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhall.plans import ledger, logistics

GL_SCHEMA = (
    "entry_id long, entry_date date, company string, account int, account_name string, book string, "
    "scope string, concept string, amount decimal(18,2)"
)
SHEET_SCHEMA = "company string, concept string, ytd_2017 decimal(18,2), ytd_2018 decimal(18,2)"


def gl(spark, rows):
    day = dt.date(2018, 3, 1)
    return spark.createDataFrame(
        [(i, day, "CO", acct, f"acct {acct}", book, scope, concept, Decimal(v))
         for i, (acct, book, scope, concept, v) in enumerate(rows)], GL_SCHEMA)


def test_sign_audit_flags_entries_against_the_account_sign(spark):
    rows = [(1, "REAL", "PYG", "REVENUE", "-100"), (1, "REAL", "PYG", "REVENUE", "-50"),
            (1, "REAL", "PYG", "REVENUE", "20"), (2, "REAL", "PYG", "OPERATING_EXPENSE", "30"),
            (2, "BUDGET", "PYG", "OPERATING_EXPENSE", "-999")]
    flagged = ledger.sign_anomalies(gl(spark, rows)).collect()
    assert [(r["account"], r["amount"], r["reported_amount"]) for r in flagged] == [
        (1, Decimal("20.00"), Decimal("-20.00"))]
    assert flagged[0]["account_reported_total"] == Decimal("130.00")


def test_pnl_statement_lines_and_free_cash_flow(spark):
    rows = [(1, "REAL", "PYG", "REVENUE", "-1000"), (2, "REAL", "PYG", "COST_OF_SALES", "400"),
            (3, "REAL", "PYG", "OPERATING_EXPENSE", "100"), (4, "REAL", "PYG", "DEPRECIATION", "50"),
            (5, "REAL", "PYG", "FINANCIAL_RESULT", "10"), (6, "REAL", "PYG", "INCOME_TAX", "90"),
            (7, "REAL", "BALANCE", "CAPEX", "70"), (8, "BUDGET", "PYG", "REVENUE", "-5000"),
            (9, "REAL", "PYG", None, "3")]
    sheets = spark.createDataFrame([("CO", "CAPEX", None, Decimal("60")), ("CO", "WORKING_CAPITAL", None, None)],
                                   SHEET_SCHEMA)
    r = ledger.pnl_statement_table(gl(spark, rows), sheets).first()
    assert (r["revenue"], r["cost_of_sales"], r["gross_margin"]) == (Decimal("1000.00"), Decimal("-400.00"),
                                                                   Decimal("600.00"))
    assert (r["ebitda"], r["ebit"], r["net_income"]) == (Decimal("500.00"), Decimal("450.00"), Decimal("347.00"))
    assert r["unmapped"] == Decimal("-3.00")
    # CAPEX comes from the sheet (60), working capital from the ledger, which has none (0).
    assert (r["capex"], r["working_capital"], r["free_cash_flow"]) == (
        Decimal("60.00"), Decimal("0.00"), Decimal("350.00"))


def test_audit_catalogue_orders_findings_by_severity(spark):
    rows = [(1, "REAL", "PYG", "REVENUE", "-1000"), (2, "REAL", "PYG", None, "25.40"),
            (3, "REAL", "BALANCE", "CAPEX", "10")]
    sheets = spark.createDataFrame(
        [("CO", "CAPEX", Decimal("1"), None), ("CO", "CAPEX", Decimal("1"), None),
         ("CO", "WORKING_CAPITAL", Decimal("2"), Decimal("3")), ("CO", "WORKING_CAPITAL", Decimal("9"), Decimal("3"))],
        SHEET_SCHEMA)
    found = ledger.audit_catalogue(gl(spark, rows), sheets)
    rules = {(r["severity"], r["rule"]) for r in found.collect()}
    assert {("critical", "mapping_gap"), ("high", "unmapped_account"), ("high", "scope_leakage"),
            ("high", "sheet_conflict"), ("medium", "sheet_duplicate"), ("medium", "sheet_missing_year")} <= rules
    priorities = {r["severity"]: r["priority"] for r in found.collect()}
    assert priorities["critical"] < priorities["high"] < priorities["medium"]


def test_risk_bands_follow_the_thresholds(spark):
    kpis = spark.createDataFrame(
        [("A", 0.60, 0.40, 1.2, 0.12), ("B", 0.50, 0.55, 0.2, 0.04), ("C", None, 0.10, 0.7, 0.08)],
        "shipping_mode string, late_rate double, late_risk_rate double, avg_delay_days double, margin double")
    bands = {(r["shipping_mode"], r["kpi"]): r["band"] for r in logistics.risk_bands(kpis, ["shipping_mode"]).collect()}
    assert bands[("A", "late_rate")] == "high" and bands[("B", "late_rate")] == "medium"
    assert bands[("C", "late_rate")] is None
    assert bands[("A", "avg_delay_days")] == "high" and bands[("C", "avg_delay_days")] == "medium"
    assert bands[("A", "margin")] == "low" and bands[("B", "margin")] == "high" and bands[("C", "margin")] == "medium"


def test_kpi_risk_bands_cover_every_mode_and_kpi(spark, small_dir):
    out = logistics.kpi_risk_bands(spark, small_dir)
    modes = logistics.report_view(spark, small_dir).select("shipping_mode").distinct().count()
    assert out.count() == modes * len(logistics.RISK_THRESHOLDS)
    assert out.where(F.col("value").isNotNull() & F.col("band").isNull()).count() == 0
