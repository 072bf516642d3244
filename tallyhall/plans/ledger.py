"""General-ledger audits and the profit-and-loss statement.

Ledger amounts are credit-negative. Actual profit and loss means book ``REAL`` and scope ``PYG``;
an unfiltered total lets budget, balance-sheet and intercompany money in. Reporting sign (income
positive, expense negative) is applied exactly once, as ``reported = -amount``. Year-to-date
sheets are annual snapshots, one column per year; they are turned into long form and never summed
over months.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.functions.columns import month_start
from tallyhall.operators.joins import lookup_join
from tallyhall.operators.periods import year_to_date, zero_fill
from tallyhall.session import freeze, new_run_dir
from tallyhall.sources.tables import read_table
from tallyhall.sources.warehouse import Warehouse

ACTUAL_BOOK = "REAL"
BUDGET_BOOK = "BUDGET"
PNL_SCOPE = "PYG"
BALANCE_SCOPE = "BALANCE"
INTERCO_SCOPE = "INTERCO"
SNAPSHOT_CONCEPTS = ["CAPEX", "WORKING_CAPITAL"]
MONEY_SUM = "decimal(28,2)"


def _zero() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def is_actual_pnl() -> Column:
    return (F.col("book") == F.lit(ACTUAL_BOOK)) & (F.col("scope") == F.lit(PNL_SCOPE))


def _sum_if(cond: Column, value: str = "amount") -> Column:
    """Sum of ``value`` over rows where ``cond`` holds; 0 when there are none."""
    return F.coalesce(F.sum(F.when(cond, F.col(value))), _zero())


def actual_pnl(gl: DataFrame) -> DataFrame:
    return gl.where(is_actual_pnl()).withColumns(
        {"year": F.year("entry_date"), "month": F.month("entry_date")}
    )


def concept_total_table(gl: DataFrame, concept: str = "EBIT") -> DataFrame:
    """Actual P&L amount of one reporting concept (exact match) per company and month."""
    rows = actual_pnl(gl).where(F.col("concept") == F.lit(concept))
    return rows.groupBy("company", "year", "month").agg(F.sum("amount").alias("amount"))


def mapping_audit_table(gl: DataFrame) -> DataFrame:
    """Mapped total minus grand total per company and year, rounded to a whole number; non-zero
    means some accounts map to no concept (offsetting amounts can still net to 0)."""
    rows = actual_pnl(gl)
    totals = rows.groupBy("company", "year").agg(
        _sum_if(F.col("concept").isNotNull()).alias("mapped_total"),
        F.sum("amount").alias("grand_total"),
    )
    return totals.withColumn(
        "audit", F.round(F.col("mapped_total") - F.col("grand_total"), 0).cast("long")
    )


def unmapped_accounts_table(gl: DataFrame) -> DataFrame:
    """Accounts with actual P&L rows that no concept covers, with entries and amounts."""
    rows = actual_pnl(gl).where(F.col("concept").isNull())
    return rows.groupBy("company", "account").agg(
        F.min("account_name").alias("account_name"),
        F.count(F.lit(1)).alias("entries"),
        F.sum("amount").alias("amount"),
    )


def sign_normalized_table(gl: DataFrame) -> DataFrame:
    """Ledger and reporting-sign amounts per company, month and concept (null concept kept)."""
    rows = actual_pnl(gl)
    grouped = rows.groupBy("company", "year", "month", "concept").agg(
        F.sum("amount").alias("ledger_amount")
    )
    return grouped.withColumn("reported_amount", -F.col("ledger_amount"))


def sign_anomalies(gl: DataFrame) -> DataFrame:
    """Actual P&L entries whose reporting sign contradicts their account's normalised total.

    An account's usual sign is the sign of its reported total over all actual P&L rows of the
    company; an entry of the opposite sign is flagged. Account totals are one row per account,
    joined back with a size-checked broadcast.
    """
    rows = actual_pnl(gl).withColumn("reported_amount", -F.col("amount"))
    accounts = rows.groupBy("company", "account").agg(
        F.sum("reported_amount").alias("account_reported_total")
    )
    joined = lookup_join(rows, accounts, ["company", "account"])
    flagged = joined.where(
        (F.signum("reported_amount") != F.signum("account_reported_total"))
        & (F.col("reported_amount") != 0)
        & (F.col("account_reported_total") != 0)
    )
    return flagged.select(
        "entry_id", "company", "account", "account_name", "concept", "entry_date", "year", "month",
        "amount", "reported_amount", "account_reported_total",
    )


def scope_leakage_table(gl: DataFrame) -> DataFrame:
    """How much non-actual and non-P&L money an unfiltered ledger total lets in, per company and
    year. The five parts add up to the unfiltered total."""
    book, scope = F.col("book"), F.col("scope")
    actual = book == F.lit(ACTUAL_BOOK)
    rows = gl.withColumn("year", F.year("entry_date"))
    out = rows.groupBy("company", "year").agg(
        F.sum("amount").alias("total_all"),
        _sum_if(actual & (scope == F.lit(PNL_SCOPE))).alias("actual_pnl"),
        _sum_if(book.isNull() | ~actual).alias("budget"),
        _sum_if(actual & (scope == F.lit(BALANCE_SCOPE))).alias("actual_balance"),
        _sum_if(actual & (scope == F.lit(INTERCO_SCOPE))).alias("actual_interco"),
        _sum_if(actual & (scope.isNull() | ~scope.isin(PNL_SCOPE, BALANCE_SCOPE, INTERCO_SCOPE)))
        .alias("actual_other_scope"),
    )
    return out.withColumn("leakage", (F.col("total_all") - F.col("actual_pnl")).cast("decimal(28,2)"))


def snapshot_year_columns(sheets: DataFrame) -> dict[str, int]:
    """The sheet's year columns (``ytd_YYYY``) and their years."""
    out = {}
    for c in sheets.columns:
        m = re.fullmatch(r"ytd_(\d{4})", c)
        if m:
            out[c] = int(m.group(1))
    return out


def sheets_long(sheets: DataFrame) -> DataFrame:
    """Column-per-year sheets in long form: (company, concept, year, ytd_amount); identical
    pasted rows count once and empty cells stay as null values."""
    years = snapshot_year_columns(sheets)
    distinct = sheets.distinct()
    long = distinct.unpivot(
        ["company", "concept"], list(years), "_col", "ytd_amount"
    )
    year = F.regexp_extract("_col", r"(\d{4})", 1).cast("int")
    return long.select("company", "concept", year.alias("year"), "ytd_amount")


def ledger_vs_snapshot_table(gl: DataFrame, sheets: DataFrame) -> DataFrame:
    """Monthly ledger movements of the snapshot concepts beside the annual sheet values.

    One row per company (from either input), concept, sheet year and month. ``sheet_ytd`` is the
    sheet's value for the year, repeated on every month and never summed over months.
    """
    years = sorted(snapshot_year_columns(sheets).values())
    companies = gl.select("company").unionByName(sheets.select("company")).distinct()
    grid = (
        companies.withColumn("concept", F.explode(F.array(*[F.lit(c) for c in SNAPSHOT_CONCEPTS])))
        .withColumn("year", F.explode(F.array(*[F.lit(y) for y in years])))
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    )
    moves = (
        gl.where((F.col("book") == F.lit(ACTUAL_BOOK)) & F.col("concept").isin(*SNAPSHOT_CONCEPTS))
        .groupBy("company", "concept", F.year("entry_date").alias("year"), F.month("entry_date").alias("month"))
        .agg(F.sum("amount").alias("ledger_month"))
    )
    keys = ["company", "concept", "year", "month"]
    filled = grid.join(moves, keys, "left").withColumn(
        "ledger_month", F.coalesce("ledger_month", _zero())
    )
    running = year_to_date(
        filled, ["company", "concept"], ["ledger_month"], month_col="month", year_col="year"
    )
    running = running.withColumn("ledger_ytd", F.col("ledger_month_ytd").cast("decimal(28,2)"))
    sheet = sheets_long(sheets).groupBy("company", "concept", "year").agg(
        F.max("ytd_amount").alias("sheet_ytd")
    )
    out = running.join(sheet, ["company", "concept", "year"], "left")
    return out.select(
        *keys, F.col("ledger_month").cast("decimal(28,2)"), "ledger_ytd", "sheet_ytd", F.lit(True).alias("sheet_is_annual")
    )


# Reporting concepts of each statement line, in statement order.
PNL_LINES = {
    "revenue": ["REVENUE"],
    "cost_of_sales": ["COST_OF_SALES"],
    "operating_expense": ["OPERATING_EXPENSE"],
    "depreciation": ["DEPRECIATION"],
    "other_ebit": ["EBIT"],
    "financial_result": ["FINANCIAL_RESULT"],
    "income_tax": ["INCOME_TAX"],
}


def pnl_statement_table(gl: DataFrame, sheets: DataFrame) -> DataFrame:
    """Profit and loss per company and year in reporting sign, with EBITDA, EBIT, net income and
    free cash flow.

    gross_margin = revenue + cost_of_sales; ebitda = gross_margin + operating_expense;
    ebit = ebitda + depreciation + other_ebit (accounts mapped straight to EBIT);
    net_income = ebit + financial_result + income_tax + unmapped, where ``unmapped`` holds all
    profit and loss entries whose account has no line above, so that net income is minus the sum
    of the ledger's actual entries. Free cash flow = ebitda + income_tax -
    capex - working_capital, where capex and working capital are the year's sheet values, or the
    ledger's actual movements of those concepts when the sheet has no value.
    """
    rows = actual_pnl(gl).withColumn("reported", -F.col("amount"))
    lines = rows.groupBy("company", "year").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("concept").isin(*concepts), F.col("reported"))), _zero()).alias(name)
            for name, concepts in PNL_LINES.items()
        ],
        F.sum("reported").alias("_all"),
    )
    lines = lines.withColumn("unmapped", F.col("_all") - sum(F.col(name) for name in PNL_LINES))
    ledger_snap = (
        gl.where((F.col("book") == F.lit(ACTUAL_BOOK)) & F.col("concept").isin(*SNAPSHOT_CONCEPTS))
        .groupBy("company", F.year("entry_date").alias("year"))
        .agg(*[_sum_if(F.col("concept") == F.lit(c)).alias(f"_ledger_{c.lower()}") for c in SNAPSHOT_CONCEPTS])
    )
    sheet = sheets_long(sheets).groupBy("company", "year").agg(
        *[F.max(F.when(F.col("concept") == F.lit(c), F.col("ytd_amount"))).alias(f"_sheet_{c.lower()}")
          for c in SNAPSHOT_CONCEPTS]
    )
    out = lines.join(ledger_snap, ["company", "year"], "left").join(sheet, ["company", "year"], "left")
    out = out.withColumns(
        {
            "capex": F.coalesce("_sheet_capex", "_ledger_capex", _zero()),
            "working_capital": F.coalesce("_sheet_working_capital", "_ledger_working_capital", _zero()),
            "gross_margin": F.col("revenue") + F.col("cost_of_sales"),
        }
    )
    out = out.withColumn("ebitda", F.col("gross_margin") + F.col("operating_expense"))
    out = out.withColumn("ebit", F.col("ebitda") + F.col("depreciation") + F.col("other_ebit"))
    out = out.withColumn("net_income", F.col("ebit") + F.col("financial_result") + F.col("income_tax") + F.col("unmapped"))
    out = out.withColumn(
        "free_cash_flow",
        F.col("ebitda") + F.col("income_tax") - F.col("capex") - F.col("working_capital"),
    )
    return out.select(
        "company", "year", "revenue", "cost_of_sales", "gross_margin", "operating_expense", "ebitda",
        "depreciation", "other_ebit", "ebit", "financial_result", "income_tax", "unmapped", "net_income", "capex",
        "working_capital", "free_cash_flow",
    )


# The monthly statement: each line and the parts it adds up. A part is a reporting concept, entries booked
# straight to EBIT, or UNMAPPED for accounts of no or any other concept.
UNMAPPED = "UNMAPPED"
_EBITDA = ["REVENUE", "COST_OF_SALES", "OPERATING_EXPENSE"]
_EBIT = [*_EBITDA, "DEPRECIATION", "EBIT"]
MONTHLY_LINES = {
    "revenue": ["REVENUE"],
    "cost_of_sales": ["COST_OF_SALES"],
    "operating_expense": ["OPERATING_EXPENSE"],
    "ebitda": _EBITDA,
    "depreciation": ["DEPRECIATION"],
    "other_operating": ["EBIT"],
    "ebit": _EBIT,
    "financial_result": ["FINANCIAL_RESULT"],
    "income_tax": ["INCOME_TAX"],
    "unmapped": [UNMAPPED],
    "net_income": [*_EBIT, "FINANCIAL_RESULT", "INCOME_TAX", UNMAPPED],
}


def monthly_statement(gl: DataFrame, lines: Mapping[str, Sequence[str]] = MONTHLY_LINES) -> DataFrame:
    """Profit and loss per company, month and statement line, actual beside budget and year to date.

    Values are in reporting sign. ``lines`` is the statement itself: adding a line or a subtotal is an
    entry there. Every company has every line in every month between the first and the last booked
    one, with 0 where nothing is booked, so year-to-date values carry over quiet months. The ledger is
    reduced to one row per company, month and part before lines are added up.
    """
    books = {"actual": ACTUAL_BOOK, "budget": BUDGET_BOOK}
    parts = sorted({part for of in lines.values() for part in of} - {UNMAPPED})
    booked = (
        gl.where((F.col("scope") == F.lit(PNL_SCOPE)) & F.col("book").isin(*books.values()))
        .groupBy(
            "company", month_start("entry_date").alias("month"),
            F.when(F.col("concept").isin(*parts), F.col("concept")).otherwise(UNMAPPED).alias("part"),
        )
        .agg(*[_sum_if(F.col("book") == F.lit(book)).alias(name) for name, book in books.items()])
    )
    each_line = F.explode(F.array(*[
        F.struct(F.lit(line).alias("line"), F.col("part").isin(*of).alias("counts")) for line, of in lines.items()
    ]))
    by_line = (
        booked.withColumn("_of", each_line)
        .groupBy("company", "month", F.col("_of.line").alias("line"))
        .agg(*[(-_sum_if(F.col("_of.counts"), name)).cast(MONEY_SUM).alias(name) for name in books])
    )
    filled = zero_fill(freeze(by_line), ["company", "line"], list(books))
    return year_to_date(filled, ["company", "line"], list(books)).select(
        "company", "month", "line",
        *[F.col(c).cast(MONEY_SUM).alias(c) for name in books for c in (name, f"{name}_ytd")],
    )


SEVERITY_ORDER = {"critical": 1, "high": 2, "medium": 3}


def audit_catalogue(gl: DataFrame, sheets: DataFrame) -> DataFrame:
    """Prioritised findings of the financial model audit: (priority, severity, rule, company,
    subject, detail, amount), most severe first.

    critical  mapping_gap: a company-year whose mapped concepts do not add up to the ledger total.
    high      unmapped_account: an account with actual P&L rows and no concept.
    high      scope_leakage: a company-year where an unfiltered total differs from actual P&L.
    high      sheet_conflict: a sheet row pasted twice with different values.
    medium    sign_anomaly: an account with entries whose sign contradicts its usual sign.
    medium    sheet_duplicate: an identical sheet row pasted more than once.
    medium    sheet_missing_year: an empty year cell in a sheet.
    """

    def finding(df: DataFrame, severity: str, rule: str, subject: Column, detail: Column, amount: Column):
        return df.select(
            F.lit(severity).alias("severity"),
            F.lit(rule).alias("rule"),
            F.col("company"),
            subject.cast("string").alias("subject"),
            detail.alias("detail"),
            amount.cast("decimal(28,2)").alias("amount"),
        )

    audit = mapping_audit_table(gl).where(F.col("audit") != 0)
    unmapped = unmapped_accounts_table(gl)
    leak = scope_leakage_table(gl).where(F.col("leakage") != 0)
    signs = sign_anomalies(gl).groupBy("company", "account").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )
    long = sheets_long(sheets)
    variants = sheets.distinct().groupBy("company", "concept").agg(F.count(F.lit(1)).alias("variants"))
    conflicts = variants.where(F.col("variants") > 1)
    duplicates = (
        sheets.groupBy(*sheets.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    )
    missing = long.where(F.col("ytd_amount").isNull())
    parts = [
        finding(audit, "critical", "mapping_gap", F.col("year"),
                F.concat(F.lit("mapped minus grand total = "), F.col("audit").cast("string")), F.col("audit")),
        finding(unmapped, "high", "unmapped_account", F.col("account"),
                F.concat(F.col("account_name"), F.lit(": "), F.col("entries").cast("string"), F.lit(" entries")),
                F.col("amount")),
        finding(leak, "high", "scope_leakage", F.col("year"),
                F.lit("unfiltered total includes budget, balance or intercompany amounts"), F.col("leakage")),
        finding(conflicts, "high", "sheet_conflict", F.col("concept"),
                F.concat(F.col("variants").cast("string"), F.lit(" differing copies")), F.lit(None)),
        finding(signs, "medium", "sign_anomaly", F.col("account"),
                F.concat(F.col("n").cast("string"), F.lit(" entries against the usual sign")), F.col("amount")),
        finding(duplicates, "medium", "sheet_duplicate", F.col("concept"),
                F.concat(F.col("copies").cast("string"), F.lit(" identical copies")), F.lit(None)),
        finding(missing, "medium", "sheet_missing_year", F.col("concept"),
                F.concat(F.lit("no value for "), F.col("year").cast("string")), F.lit(None)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    priority = F.create_map(*[x for k, v in SEVERITY_ORDER.items() for x in (F.lit(k), F.lit(v))])
    return out.select(priority[F.col("severity")].alias("priority"), *out.columns)


# --- jobs ---------------------------------------------------------------------------------


def _gl(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "gl_entries")


def concept_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual P&L EBIT per company and month."""
    return concept_total_table(_gl(spark, source_dir))


def concept_mapping_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mapped concepts against the ledger total per company and year."""
    return mapping_audit_table(_gl(spark, source_dir))


def unmapped_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts that no reporting concept covers."""
    return unmapped_accounts_table(_gl(spark, source_dir))


def ledger_sign_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger amounts in reporting sign per company, month and concept."""
    return sign_normalized_table(_gl(spark, source_dir))


def sign_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger entries whose sign contradicts their account's normalised total."""
    return sign_anomalies(_gl(spark, source_dir))


def scope_leakage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Budget, balance-sheet and intercompany money in an unfiltered total."""
    return scope_leakage_table(_gl(spark, source_dir))


def ytd_sheets_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-to-date sheets in long form."""
    return sheets_long(read_table(spark, source_dir, "ytd_sheets"))


def ledger_vs_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly CAPEX and working-capital movements beside the annual sheet values."""
    return ledger_vs_snapshot_table(_gl(spark, source_dir), read_table(spark, source_dir, "ytd_sheets"))


def pnl_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit and loss statement with EBITDA, EBIT and free cash flow per company and year."""
    return pnl_statement_table(_gl(spark, source_dir), read_table(spark, source_dir, "ytd_sheets"))


def ledger_audit_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prioritised catalogue of findings of the financial model audit."""
    return audit_catalogue(_gl(spark, source_dir), read_table(spark, source_dir, "ytd_sheets"))


def pnl_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the monthly profit and loss table and return it as stored."""
    warehouse = Warehouse(spark, new_run_dir(spark, "ledger"))
    return warehouse.replace(monthly_statement(read_table(spark, source_dir, "gl_entries")), "ledger", "pnl_by_month")
