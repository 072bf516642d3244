"""Reference SQL (DuckDB dialect) for the delivery reports, over the raw ``shipment_feed`` table."""

from tallyhall.plans.shipments_sql import SILVER_SHIPMENTS, STAR_VIEW

_CORE = """
    count(*) AS shipments,
    sum(sales) AS total_sales,
    sum(order_profit_per_order) AS total_profit,
    CAST(sum(order_profit_per_order) AS DOUBLE) / nullif(CAST(sum(sales) AS DOUBLE), 0) AS margin,
    CAST(count(*) FILTER (WHERE delivery_status = 'Late delivery') AS DOUBLE) / count(*) AS late_rate
"""
_RISK = "CAST(count(*) FILTER (WHERE late_delivery_risk) AS DOUBLE) / count(*) AS late_risk_rate"
_HEADLINE = f"""
    count(*) AS shipments,
    count(DISTINCT (customer_id, customer_segment, customer_city, customer_state, customer_country)) AS distinct_customers,
    sum(sales) AS total_sales,
    sum(order_profit_per_order) AS total_profit,
    CAST(sum(order_profit_per_order) AS DOUBLE) / nullif(CAST(sum(sales) AS DOUBLE), 0) AS margin,
    CAST(count(*) FILTER (WHERE delivery_status = 'Late delivery') AS DOUBLE) / count(*) AS late_rate,
    {_RISK},
    avg(days_for_shipping_real) AS avg_actual_days,
    avg(days_for_shipment_scheduled) AS avg_scheduled_days,
    avg(delivery_delta) AS avg_delay_days
"""

SHIPMENT_KPIS = f"WITH star AS ({STAR_VIEW}) SELECT {_HEADLINE} FROM star"

KPIS_BY_SHIPPING_MODE = f"""
WITH star AS ({STAR_VIEW}) SELECT shipping_mode, {_HEADLINE} FROM star GROUP BY shipping_mode
"""

SALES_BY_ORDER_AND_SHIP_MONTH = f"""
WITH star AS ({STAR_VIEW}),
o AS (SELECT year, month, sum(sales) AS s FROM star GROUP BY 1, 2),
s AS (SELECT CAST(year(shipping_date) AS INTEGER) AS year, CAST(month(shipping_date) AS INTEGER) AS month,
             sum(sales) AS s FROM star GROUP BY 1, 2)
SELECT coalesce(o.year, s.year) AS year, coalesce(o.month, s.month) AS month,
       o.s AS sales_by_order_date, s.s AS sales_by_ship_date
FROM o FULL OUTER JOIN s ON o.year = s.year AND o.month = s.month
"""

KPIS_BY_SLICERS = f"""
WITH star AS ({STAR_VIEW})
SELECT year, shipping_mode, order_region, category_name, customer_segment, {_CORE}, {_RISK}
FROM star GROUP BY year, shipping_mode, order_region, category_name, customer_segment
"""

LATE_SHARE_BY_REGION_MODE = f"""
WITH star AS ({STAR_VIEW}),
g AS (
    SELECT order_region, shipping_mode, count(*) AS shipments,
           count(*) FILTER (WHERE delivery_status = 'Late delivery') AS late,
           count(*) FILTER (WHERE delivery_status = 'Canceled') AS canceled
    FROM star GROUP BY order_region, shipping_mode
)
SELECT order_region, shipping_mode, shipments, late, canceled, shipments - late - canceled AS other,
       CAST(late AS DOUBLE) / shipments AS late_share, CAST(canceled AS DOUBLE) / shipments AS canceled_share,
       CAST(shipments - late - canceled AS DOUBLE) / shipments AS other_share
FROM g
"""

DELAY_RISK_HOTSPOTS = f"""
WITH star AS ({STAR_VIEW}),
g AS (
    SELECT order_region, shipping_mode, category_name, count(*) AS shipments, {_RISK}
    FROM star GROUP BY order_region, shipping_mode, category_name HAVING count(*) >= 50
)
SELECT CAST(row_number() OVER (ORDER BY late_risk_rate DESC, order_region ASC NULLS FIRST,
                               shipping_mode ASC NULLS FIRST, category_name ASC NULLS FIRST) AS INTEGER) AS rank,
       order_region, shipping_mode, category_name, shipments, late_risk_rate
FROM g
QUALIFY rank <= 20
"""

MONTHLY_TREND = f"""
WITH star AS ({STAR_VIEW})
SELECT year, month, count(DISTINCT order_id) AS orders, count(*) AS shipments,
       count(*) FILTER (WHERE delivery_status = 'Late delivery') AS late_shipments, sum(sales) AS total_sales
FROM star GROUP BY year, month
"""

MARKET_SEGMENT_ISSUES = f"""
WITH star AS ({STAR_VIEW}),
g AS (
    SELECT market, customer_segment, count(*) AS shipments,
           CAST(count(*) FILTER (WHERE delivery_status = 'Late delivery') AS DOUBLE) / count(*) AS late_rate,
           CAST(count(*) FILTER (WHERE delivery_status IN ('Late delivery', 'Canceled')) AS DOUBLE) / count(*)
               AS problem_rate
    FROM star GROUP BY market, customer_segment
)
SELECT *, CAST(rank() OVER (ORDER BY shipments DESC) AS INTEGER) AS volume_rank,
       CAST(rank() OVER (ORDER BY problem_rate DESC) AS INTEGER) AS problem_rank
FROM g
"""


def _rollup(outer: str, inner: str) -> str:
    return f"""
WITH star AS ({STAR_VIEW})
SELECT {outer}, {inner}, CAST(grouping({outer}) + grouping({inner}) AS INTEGER) AS level, {_CORE}
FROM star GROUP BY ROLLUP ({outer}, {inner})
"""


MARKET_REGION_ROLLUP = _rollup("market", "order_region")
YEAR_MONTH_ROLLUP = _rollup("year", "month")

SHIPMENTS_BY_SHIP_DATE_KPIS = f"""
WITH star AS ({STAR_VIEW})
SELECT CAST(year(shipping_date) AS INTEGER) AS year, CAST(quarter(shipping_date) AS INTEGER) AS quarter,
       CAST(month(shipping_date) AS INTEGER) AS month, count(*) AS shipments, sum(sales) AS total_sales,
       CAST(count(*) FILTER (WHERE delivery_status = 'Late delivery') AS DOUBLE) / count(*) AS late_rate,
       count(*) FILTER (WHERE dayofweek(shipping_date) IN (0, 6)) AS weekend_shipments
FROM star GROUP BY 1, 2, 3
"""

SALES_YEAR_OVER_YEAR = f"""
WITH star AS ({STAR_VIEW}),
m AS (SELECT market, year, month, sum(sales) AS sales FROM star GROUP BY market, year, month)
SELECT a.market, a.year, a.month, a.sales, b.sales AS sales_prior_year,
       CAST(a.sales - b.sales AS DOUBLE) / nullif(CAST(b.sales AS DOUBLE), 0) AS yoy_change
FROM m a LEFT JOIN m b
  ON a.market IS NOT DISTINCT FROM b.market AND b.year = a.year - 1 AND b.month = a.month
"""

APPROX_DISTINCT_CUSTOMERS_EXACT = f"""
WITH silver AS ({SILVER_SHIPMENTS})
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(*) AS exact_rows, count(DISTINCT customer_id) AS approx_customers
FROM silver GROUP BY 1, 2
"""


def _filtered(role: str, date: str) -> str:
    return f"""
SELECT '{role}' AS date_role, CAST(month({date}) AS INTEGER) AS month, shipping_mode, count(*) AS shipments,
       count(DISTINCT (customer_id, customer_segment, customer_city, customer_state, customer_country)) AS distinct_customers,
       sum(sales) AS total_sales, sum(order_profit_per_order) AS total_profit,
       CAST(sum(order_profit_per_order) AS DOUBLE) / nullif(CAST(sum(sales) AS DOUBLE), 0) AS margin,
       CAST(count(*) FILTER (WHERE delivery_status = 'Late delivery') AS DOUBLE) / count(*) AS late_rate, {_RISK},
       avg(delivery_delta) AS avg_delay_days
FROM star WHERE year({date}) = 2017 AND shipping_mode IN ('Standard Class', 'First Class')
  AND customer_segment IN ('Consumer', 'Business') AND order_region IN (FROM regions) AND category_name IN (FROM categories)
GROUP BY ALL"""


SLICE_MEASURES_FILTERED = f"""
WITH star AS ({STAR_VIEW}),
regions AS (SELECT order_region FROM star WHERE order_region IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 3),
categories AS (SELECT category_name FROM star WHERE category_name IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10)
{_filtered('order', 'order_date')} UNION ALL {_filtered('ship', 'shipping_date')}
"""

YEAR_MONTH_CHANGES = f"""
WITH star AS ({STAR_VIEW}),
levels AS (
    SELECT CAST(grouping(month) AS INTEGER) AS level, year, month, count(*) AS shipments, sum(sales) AS total_sales,
           CAST(count(*) FILTER (WHERE delivery_status = 'Late delivery') AS DOUBLE) / count(*) AS late_rate
    FROM star GROUP BY GROUPING SETS ((year, month), (year))
)
SELECT a.*, CAST(a.shipments - b.shipments AS DOUBLE) / b.shipments AS shipments_change,
       CAST(a.total_sales - b.total_sales AS DOUBLE) / nullif(CAST(b.total_sales AS DOUBLE), 0) AS sales_change,
       a.late_rate - b.late_rate AS late_rate_change
FROM levels a LEFT JOIN levels b ON a.level = b.level AND b.year = a.year - 1 AND b.month IS NOT DISTINCT FROM a.month
"""

_CUSTOMER = "(customer_id, customer_segment, customer_city, customer_state, customer_country)"
DISTINCT_CUSTOMERS_PER_PERIOD = f"""
WITH star AS ({STAR_VIEW}),
orders AS (SELECT {_CUSTOMER} AS customer, market, date_trunc('month', order_date)::DATE AS m FROM star),
ends AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS month FROM orders),
dealt AS (
    SELECT 'month' AS period_type, m AS month, market, customer FROM orders
    UNION ALL SELECT 'quarter', (date_trunc('quarter', m) + INTERVAL 2 MONTH)::DATE, market, customer FROM orders
    UNION ALL SELECT 'year', (date_trunc('year', m) + INTERVAL 11 MONTH)::DATE, market, customer FROM orders
    UNION ALL SELECT 'trailing_year', month, market, customer FROM orders JOIN ends
              ON m <= month AND m > month - INTERVAL 12 MONTH
)
SELECT period_type, month, market, false AS all_markets, count(DISTINCT customer) AS distinct_customers FROM dealt GROUP BY ALL
UNION ALL
SELECT period_type, month, NULL, true, count(DISTINCT customer) FROM dealt GROUP BY ALL
"""
