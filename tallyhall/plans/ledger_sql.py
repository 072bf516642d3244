"""Reference SQL (DuckDB dialect) for the ledger audits, over ``gl_entries`` and ``ytd_sheets``."""

_PNL = """pnl AS (
    SELECT *, CAST(year(entry_date) AS INTEGER) AS year, CAST(month(entry_date) AS INTEGER) AS month
    FROM gl_entries WHERE book = 'REAL' AND scope = 'PYG'
)"""

CONCEPT_TOTAL = f"""WITH {_PNL}
SELECT company, year, month, sum(amount) AS amount FROM pnl WHERE concept = 'EBIT' GROUP BY 1, 2, 3"""

CONCEPT_MAPPING_AUDIT = f"""WITH {_PNL}
SELECT company, year, coalesce(sum(amount) FILTER (WHERE concept IS NOT NULL), 0) AS mapped_total,
       sum(amount) AS grand_total,
       CAST(round(coalesce(sum(amount) FILTER (WHERE concept IS NOT NULL), 0) - sum(amount), 0) AS BIGINT) AS audit
FROM pnl GROUP BY 1, 2"""

UNMAPPED_ACCOUNTS = f"""WITH {_PNL}
SELECT company, account, min(account_name) AS account_name, count(*) AS entries, sum(amount) AS amount
FROM pnl WHERE concept IS NULL GROUP BY 1, 2"""

LEDGER_SIGN_NORMALIZATION = f"""WITH {_PNL}
SELECT company, year, month, concept, sum(amount) AS ledger_amount, -sum(amount) AS reported_amount
FROM pnl GROUP BY 1, 2, 3, 4"""

SCOPE_LEAKAGE = """
SELECT company, CAST(year(entry_date) AS INTEGER) AS year, sum(amount) AS total_all,
       coalesce(sum(amount) FILTER (WHERE book = 'REAL' AND scope = 'PYG'), 0) AS actual_pnl,
       coalesce(sum(amount) FILTER (WHERE book IS NULL OR book <> 'REAL'), 0) AS budget,
       coalesce(sum(amount) FILTER (WHERE book = 'REAL' AND scope = 'BALANCE'), 0) AS actual_balance,
       coalesce(sum(amount) FILTER (WHERE book = 'REAL' AND scope = 'INTERCO'), 0) AS actual_interco,
       coalesce(sum(amount) FILTER (WHERE book = 'REAL' AND (scope IS NULL OR scope NOT IN ('PYG', 'BALANCE', 'INTERCO'))), 0)
           AS actual_other_scope,
       sum(amount) - coalesce(sum(amount) FILTER (WHERE book = 'REAL' AND scope = 'PYG'), 0) AS leakage
FROM gl_entries GROUP BY 1, 2"""

_LONG = """sheet AS (
    SELECT company, concept, CAST(substr(y, 5) AS INTEGER) AS year, v AS ytd_amount
    FROM (SELECT DISTINCT * FROM ytd_sheets)
    UNPIVOT INCLUDE NULLS (v FOR y IN (COLUMNS('^ytd_[0-9]{4}$')))
)"""

YTD_SHEETS_LONG = f"WITH {_LONG} SELECT company, concept, year, ytd_amount FROM sheet"

LEDGER_VS_SNAPSHOT = f"""WITH {_LONG},
companies AS (SELECT company FROM gl_entries UNION SELECT company FROM ytd_sheets),
years AS (SELECT DISTINCT year FROM sheet),
grid AS (
    SELECT c.company, k.concept, y.year, CAST(m.month AS INTEGER) AS month
    FROM companies c, (VALUES ('CAPEX'), ('WORKING_CAPITAL')) AS k(concept), years y,
         range(1, 13) AS m(month)
),
moves AS (
    SELECT company, concept, CAST(year(entry_date) AS INTEGER) AS year, CAST(month(entry_date) AS INTEGER) AS month,
           sum(amount) AS amount
    FROM gl_entries WHERE book = 'REAL' AND concept IN ('CAPEX', 'WORKING_CAPITAL') GROUP BY 1, 2, 3, 4
),
s AS (SELECT company, concept, year, max(ytd_amount) AS sheet_ytd FROM sheet GROUP BY 1, 2, 3)
SELECT g.company, g.concept, g.year, g.month, coalesce(mv.amount, 0) AS ledger_month,
       sum(coalesce(mv.amount, 0)) OVER (PARTITION BY g.company, g.concept, g.year ORDER BY g.month) AS ledger_ytd,
       s.sheet_ytd, true AS sheet_is_annual
FROM grid g
LEFT JOIN moves mv ON mv.company = g.company AND mv.concept = g.concept AND mv.year = g.year AND mv.month = g.month
LEFT JOIN s ON s.company = g.company AND s.concept = g.concept AND s.year = g.year"""

PNL_BY_MONTH = """WITH booked AS (
    SELECT company, date_trunc('month', entry_date)::DATE AS month, book, -amount AS v,
           CASE WHEN concept IN ('REVENUE', 'COST_OF_SALES', 'OPERATING_EXPENSE', 'DEPRECIATION', 'EBIT',
                                 'FINANCIAL_RESULT', 'INCOME_TAX') THEN concept ELSE 'NONE' END AS concept
    FROM gl_entries WHERE scope = 'PYG' AND book IN ('REAL', 'BUDGET')
),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM booked),
lines(line, parts) AS (VALUES
    ('revenue', ['REVENUE']), ('cost_of_sales', ['COST_OF_SALES']), ('operating_expense', ['OPERATING_EXPENSE']),
    ('depreciation', ['DEPRECIATION']), ('financial_result', ['FINANCIAL_RESULT']), ('income_tax', ['INCOME_TAX']),
    ('other_operating', ['EBIT']), ('unmapped', ['NONE']),
    ('ebitda', ['REVENUE', 'COST_OF_SALES', 'OPERATING_EXPENSE']),
    ('ebit', ['REVENUE', 'COST_OF_SALES', 'OPERATING_EXPENSE', 'DEPRECIATION', 'EBIT']),
    ('net_income', ['REVENUE', 'COST_OF_SALES', 'OPERATING_EXPENSE', 'DEPRECIATION', 'EBIT', 'FINANCIAL_RESULT',
                    'INCOME_TAX', 'NONE'])),
cells AS (
    SELECT c.company, m.month, l.line,
           coalesce(sum(b.v) FILTER (WHERE b.book = 'REAL'), 0) AS actual, coalesce(sum(b.v) FILTER (WHERE b.book = 'BUDGET'), 0) AS budget
    FROM (SELECT DISTINCT company FROM booked) c CROSS JOIN months m CROSS JOIN lines l
    LEFT JOIN booked b ON b.company = c.company AND b.month = m.month AND list_contains(l.parts, b.concept)
    GROUP BY ALL
)
SELECT company, month, line, actual, sum(actual) OVER w AS actual_ytd, budget, sum(budget) OVER w AS budget_ytd
FROM cells WINDOW w AS (PARTITION BY company, line, year(month) ORDER BY month)"""
