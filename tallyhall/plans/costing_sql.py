"""Reference SQL (DuckDB dialect) for the cost model, over the raw cost tables."""

_BASE = """
entries AS (SELECT DISTINCT ON (entry_id) * FROM cost_entries ORDER BY entry_id),
sites AS (
    SELECT site, min(company) AS company FROM (SELECT DISTINCT site, company FROM site_companies)
    GROUP BY site HAVING count(*) = 1
),
fin AS (
    SELECT s.company, e.activity, CAST(date_trunc('month', e.posting_date) AS DATE) AS month,
           sum(CASE WHEN e.heading <> 'REVENUE' THEN e.amount ELSE 0 END) AS cost,
           sum(CASE WHEN e.heading = 'REVENUE' THEN e.amount ELSE 0 END) AS revenue
    FROM entries e JOIN sites s ON e.site = s.site GROUP BY 1, 2, 3
),
ops AS (
    SELECT s.company, v.activity, CAST(date_trunc('month', v.volume_date) AS DATE) AS month,
           sum(v.driver) AS driver
    FROM activity_volumes v JOIN sites s ON v.site = s.site GROUP BY 1, 2, 3
),
cube AS (
    SELECT coalesce(f.company, o.company) AS company, coalesce(f.activity, o.activity) AS activity,
           coalesce(f.month, o.month) AS month, f.cost, f.revenue, o.driver
    FROM fin f FULL OUTER JOIN ops o
      ON f.company = o.company AND f.activity IS NOT DISTINCT FROM o.activity AND f.month = o.month
),
months AS (
    SELECT CAST(m AS DATE) AS month FROM (SELECT min(month) AS lo, max(month) AS hi FROM cube),
    generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH) AS t(m)
),
grid AS (
    SELECT k.company, k.activity, m.month,
           coalesce(c.cost, 0) AS cost, coalesce(c.revenue, 0) AS revenue, coalesce(c.driver, 0) AS driver
    FROM (SELECT DISTINCT company, activity FROM cube) k CROSS JOIN months m
    LEFT JOIN cube c ON c.company = k.company AND c.activity IS NOT DISTINCT FROM k.activity AND c.month = m.month
),
ytd AS (
    SELECT company, activity, month, cost AS cost_month,
           sum(cost) OVER w AS cost_ytd, sum(revenue) OVER w AS revenue_ytd, sum(driver) OVER w AS driver_ytd
    FROM grid
    WINDOW w AS (PARTITION BY company, activity, year(month) ORDER BY month
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
alloc AS (
    SELECT y.*, y.cost_ytd AS own_cost_ytd,
           sum(y.revenue_ytd) OVER (PARTITION BY y.company, y.month) AS company_revenue_ytd,
           sum(CASE WHEN g.activity_group = 'COMUN' THEN y.cost_ytd ELSE 0 END)
               OVER (PARTITION BY y.company, y.month) AS common_cost_ytd,
           coalesce(g.activity_group = 'COMUN', false) AS shared
    FROM ytd y LEFT JOIN activity_groups g ON y.activity = g.activity
),
weights AS (
    SELECT *, CASE WHEN NOT shared THEN CAST(own_cost_ytd AS DOUBLE) / nullif(CAST(company_revenue_ytd AS DOUBLE), 0)
              END AS weight
    FROM alloc
)
"""

MONTHLY_COST_DRIVER_CUBE = f"WITH {_BASE} SELECT company, activity, month, cost, revenue, driver FROM cube"

UNIT_COST = f"""WITH {_BASE}
SELECT company, activity, month, cost, driver, CAST(cost AS DOUBLE) / nullif(CAST(driver AS DOUBLE), 0) AS unit_cost
FROM cube"""

COST_DRIVER_YTD = f"WITH {_BASE} SELECT company, activity, month, cost_month, cost_ytd, revenue_ytd, driver_ytd FROM ytd"

OVERHEAD_ALLOCATION = f"""WITH {_BASE}
SELECT company, activity, month, own_cost_ytd, company_revenue_ytd, common_cost_ytd, weight,
       CAST(common_cost_ytd AS DOUBLE) * weight AS allocated_overhead_ytd
FROM weights"""

LOADED_UNIT_COST = f"""WITH {_BASE}
SELECT company, activity, month, own_cost_ytd, CAST(common_cost_ytd AS DOUBLE) * weight AS allocated_overhead_ytd,
       driver_ytd,
       (CAST(own_cost_ytd AS DOUBLE) + CAST(common_cost_ytd AS DOUBLE) * weight) / nullif(CAST(driver_ytd AS DOUBLE), 0)
           AS loaded_unit_cost
FROM weights"""

SITE_COMPANY_ROLLUP = f"""WITH {_BASE}
SELECT s.company, CAST(date_trunc('month', e.posting_date) AS DATE) AS month, count(DISTINCT e.entry_id) AS entries,
       CASE WHEN s.company IS NOT NULL THEN sum(CASE WHEN e.heading = 'REVENUE' THEN e.amount ELSE 0 END) END AS revenue,
       CASE WHEN s.company IS NOT NULL THEN sum(CASE WHEN e.heading <> 'REVENUE' THEN e.amount ELSE 0 END) END AS cost,
       CASE WHEN s.company IS NOT NULL THEN 0 ELSE sum(e.amount) END AS unmapped_amount
FROM entries e LEFT JOIN sites s ON e.site = s.site
GROUP BY 1, 2"""

SHIFTED_PERIOD_COSTS = f"""WITH {_BASE}
SELECT company, activity, CAST(o.k AS INTEGER) AS "offset", CAST(month + to_months(o.k) AS DATE) AS target_month, cost
FROM cube, (VALUES (2), (11)) AS o(k)
WHERE cost IS NOT NULL"""

UNMAPPED_SITE_ENTRIES = f"""WITH {_BASE},
listed AS (SELECT site, count(*) AS n FROM (SELECT DISTINCT site, company FROM site_companies) GROUP BY site)
SELECT e.site, coalesce(l.n, 0) AS listed_companies, count(*) AS entries, sum(e.amount) AS amount,
       min(e.posting_date) AS first_posting, max(e.posting_date) AS last_posting
FROM entries e LEFT JOIN listed l ON e.site = l.site
WHERE e.site NOT IN (SELECT site FROM sites)
GROUP BY e.site, l.n"""

STALE_COST_MONTHS = """WITH e AS (
    SELECT DISTINCT ON (entry_id) site, date_trunc('month', posting_date)::DATE AS month, amount, loaded_at
    FROM cost_entries WHERE posting_date < DATE '2018-07-01' AND loaded_at < TIMESTAMPTZ '2018-10-01 00:00:00+00'
    ORDER BY entry_id
)
SELECT site, month, count(*) FILTER (WHERE late) AS late_entries, coalesce(sum(amount) FILTER (WHERE NOT late), 0) AS stored_amount,
       sum(amount) AS current_amount
FROM (SELECT *, loaded_at >= TIMESTAMPTZ '2018-07-01 00:00:00+00' AS late FROM e)
GROUP BY site, month HAVING count(*) FILTER (WHERE late) > 0"""

UNIT_COST_CHANGE_DRIVERS = f"""WITH {_BASE},
pairs AS (
    SELECT a.company, a.activity, a.month, a.cost_ytd, b.cost_ytd AS prior_cost_ytd, a.driver_ytd, b.driver_ytd AS prior_driver_ytd,
           a.cost_ytd::DOUBLE AS c, b.cost_ytd::DOUBLE AS pc, a.driver_ytd::DOUBLE AS d, b.driver_ytd::DOUBLE AS pd
    FROM ytd a JOIN ytd b ON a.company IS NOT DISTINCT FROM b.company AND a.activity IS NOT DISTINCT FROM b.activity
     AND b.month = a.month - INTERVAL 1 YEAR
)
SELECT company, activity, month, cost_ytd, prior_cost_ytd, driver_ytd, prior_driver_ytd, cost_ytd - prior_cost_ytd AS cost_change,
       CASE WHEN d <> 0 AND pd <> 0 THEN (d - pd) * (pc / pd) END AS volume_effect,
       CASE WHEN d <> 0 AND pd <> 0 THEN (c / d - pc / pd) * d END AS unit_cost_effect,
       CASE WHEN d <> 0 AND pd <> 0 THEN 0 ELSE cost_ytd - prior_cost_ytd END AS unexplained
FROM pairs"""
