"""Reference SQL (DuckDB dialect) for the shipment warehouse, over the raw ``shipment_feed`` table.

Written independently of the DataFrame jobs, as a second statement of what they compute; the test
suite runs both and compares the results.
"""

_DATE_TEXT = r"'\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}'"


def _parsed(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, {_DATE_TEXT}) "
        f"THEN try_strptime({col}, '%m/%d/%Y %H:%M') END"
    )


# Silver's columns as stored in the feed, in silver order: after the business ordering, the whole
# row (column by column, nulls first) decides between versions that tie, such as copies that
# differ only in other columns.
_RAW_SILVER_COLUMNS = [
    "order_item_id", "order_id", "type", "days_for_shipping_real", "days_for_shipment_scheduled",
    "benefit_per_order", "sales_per_customer", "delivery_status", "late_delivery_risk",
    "category_id", "category_name", "customer_city", "customer_country", "customer_id",
    "customer_segment", "customer_state", "customer_zipcode", "department_id", "department_name",
    "latitude", "longitude", "market", "order_city", "order_country", "order_customer_id",
    "order_date", "order_item_cardprod_id", "order_item_discount", "order_item_discount_rate",
    "order_item_product_price", "order_item_profit_ratio", "order_item_quantity", "sales",
    "order_item_total", "order_profit_per_order", "order_region", "order_state", "order_status",
    "product_card_id", "product_category_id", "product_name", "product_price", "product_status",
    "shipping_date", "shipping_mode", "_source_file", "_ingested_at", "o_ts", "s_ts",
]
_TIE_BREAK = ", ".join(f"{c} ASC NULLS FIRST" for c in _RAW_SILVER_COLUMNS)

SILVER_COLUMNS_SQL = """
    order_item_id, order_id, type, days_for_shipping_real, days_for_shipment_scheduled,
    CAST(benefit_per_order AS DECIMAL(12,2)) AS benefit_per_order,
    CAST(sales_per_customer AS DECIMAL(12,2)) AS sales_per_customer,
    delivery_status,
    CASE late_delivery_risk WHEN 1 THEN true WHEN 0 THEN false END AS late_delivery_risk,
    category_id, category_name, customer_city, customer_country, customer_id, customer_segment,
    customer_state, customer_zipcode, department_id, department_name, latitude, longitude, market,
    order_city, order_country, order_customer_id, o_ts AS order_date, order_item_cardprod_id,
    CAST(order_item_discount AS DECIMAL(12,2)) AS order_item_discount,
    CAST(order_item_discount_rate AS DECIMAL(6,4)) AS order_item_discount_rate,
    CAST(order_item_product_price AS DECIMAL(12,2)) AS order_item_product_price,
    CAST(order_item_profit_ratio AS DECIMAL(6,4)) AS order_item_profit_ratio,
    order_item_quantity,
    CAST(sales AS DECIMAL(12,2)) AS sales,
    CAST(order_item_total AS DECIMAL(12,2)) AS order_item_total,
    CAST(order_profit_per_order AS DECIMAL(12,2)) AS order_profit_per_order,
    order_region, order_state, order_status, product_card_id, product_category_id, product_name,
    CAST(product_price AS DECIMAL(12,2)) AS product_price,
    product_status, s_ts AS shipping_date, shipping_mode, _source_file, _ingested_at
"""

# Newest version of each order item among keyed rows, with parsed dates (o_ts, s_ts).
LATEST_ITEM_VERSIONS = f"""
SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_item_id
        ORDER BY _ingested_at DESC, s_ts DESC NULLS LAST, order_status ASC NULLS LAST,
                 product_card_id ASC NULLS LAST, sales ASC NULLS LAST, {_TIE_BREAK}
    ) AS version_rank
    FROM (
        SELECT *, {_parsed('order_date')} AS o_ts, {_parsed('shipping_date')} AS s_ts
        FROM shipment_feed
        WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL
    )
) WHERE version_rank = 1
"""

SILVER_SHIPMENTS = f"""
SELECT {SILVER_COLUMNS_SQL}
FROM ({LATEST_ITEM_VERSIONS})
WHERE o_ts IS NOT NULL AND s_ts IS NOT NULL AND s_ts >= o_ts
"""

CALENDAR_DAYS = f"""
WITH silver AS ({SILVER_SHIPMENTS}),
bounds AS (SELECT min(CAST(order_date AS DATE)) AS lo, max(CAST(shipping_date AS DATE)) AS hi FROM silver),
days AS (
    SELECT CAST(d AS DATE) AS date
    FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
    WHERE lo IS NOT NULL
)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS sk_date, date,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       strftime(date, '%B') AS month_name, CAST(day(date) AS INTEGER) AS day,
       CAST(dayofweek(date) + 1 AS INTEGER) AS weekday_num, strftime(date, '%A') AS weekday_name,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(week(date) AS INTEGER) AS week_of_year,
       dayofweek(date) IN (0, 6) AS is_weekend
FROM days
"""


def _members(attrs: list[str], key: str) -> str:
    cols = ", ".join(attrs)
    order = ", ".join(f"{a} ASC NULLS FIRST" for a in attrs)
    return f"""
WITH silver AS ({SILVER_SHIPMENTS})
SELECT CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS {key}, {cols}
FROM (SELECT DISTINCT {cols} FROM silver)
"""


CUSTOMER_MEMBERS = _members(
    ["customer_id", "customer_segment", "customer_city", "customer_state", "customer_country"], "sk_customer"
)
PRODUCT_MEMBERS = _members(["product_card_id", "product_name", "category_name", "department_name"], "sk_product")
GEOGRAPHY_MEMBERS = _members(
    ["order_country", "order_region", "order_state", "order_city", "market"], "sk_geography"
)
SHIPPING_MODE_MEMBERS = _members(["shipping_mode", "type"], "sk_shipping_mode")

SHIPMENT_FACT = f"""
WITH silver AS ({SILVER_SHIPMENTS}),
c AS ({CUSTOMER_MEMBERS}), p AS ({PRODUCT_MEMBERS}), g AS ({GEOGRAPHY_MEMBERS}), m AS ({SHIPPING_MODE_MEMBERS})
SELECT s.order_item_id, s.order_id,
       CAST(strftime(s.order_date, '%Y%m%d') AS INTEGER) AS sk_order_date,
       CAST(strftime(s.shipping_date, '%Y%m%d') AS INTEGER) AS sk_ship_date,
       c.sk_customer, p.sk_product, g.sk_geography, m.sk_shipping_mode,
       s.order_item_quantity, s.order_item_product_price, s.order_item_discount, s.order_item_discount_rate,
       s.sales, s.order_item_total, s.benefit_per_order, s.order_profit_per_order, s.order_item_profit_ratio,
       s.days_for_shipping_real, s.days_for_shipment_scheduled,
       CAST(s.days_for_shipping_real - s.days_for_shipment_scheduled AS INTEGER) AS delivery_delta,
       s.late_delivery_risk, s.delivery_status, s.order_status
FROM silver s
JOIN c ON s.customer_id = c.customer_id
JOIN p ON s.product_card_id = p.product_card_id
JOIN g ON s.order_country = g.order_country AND s.order_region = g.order_region
      AND s.order_state = g.order_state AND s.order_city = g.order_city
JOIN m ON s.shipping_mode = m.shipping_mode AND s.type = m.type
"""

# Fact rows with the attributes of the members they point to; years and months of the order date.
STAR_VIEW = f"""
WITH silver AS ({SILVER_SHIPMENTS}),
c AS (SELECT DISTINCT customer_id, customer_segment, customer_city, customer_state, customer_country FROM silver),
p AS (SELECT DISTINCT product_card_id, product_name, category_name, department_name FROM silver),
g AS (SELECT DISTINCT order_country, order_region, order_state, order_city, market FROM silver)
SELECT s.order_item_id, s.order_id, s.order_date, s.shipping_date, s.sales, s.order_profit_per_order,
       s.days_for_shipping_real, s.days_for_shipment_scheduled,
       s.days_for_shipping_real - s.days_for_shipment_scheduled AS delivery_delta,
       s.late_delivery_risk, s.delivery_status, s.shipping_mode, s.type,
       c.customer_id, c.customer_segment, c.customer_city, c.customer_state, c.customer_country,
       p.category_name, g.order_region, g.market,
       CAST(year(s.order_date) AS INTEGER) AS year, CAST(month(s.order_date) AS INTEGER) AS month
FROM silver s
JOIN c ON s.customer_id = c.customer_id
JOIN p ON s.product_card_id = p.product_card_id
JOIN g ON s.order_country = g.order_country AND s.order_region = g.order_region
      AND s.order_state = g.order_state AND s.order_city = g.order_city
WHERE s.shipping_mode IS NOT NULL AND s.type IS NOT NULL
"""

CRITICAL_NULL_COUNTS = f"""
WITH silver AS ({SILVER_SHIPMENTS})
SELECT count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
       count(*) FILTER (WHERE product_card_id IS NULL) AS null_product_card_id,
       count(*) FILTER (WHERE sales IS NULL) AS null_sales,
       count(*) FILTER (WHERE order_date IS NULL) AS null_order_date,
       count(*) FILTER (WHERE shipping_date IS NULL) AS null_shipping_date
FROM silver
"""

VALUE_RANGE_COUNTS = f"""
WITH silver AS ({SILVER_SHIPMENTS})
SELECT count(*) FILTER (WHERE sales < 0) AS negative_sales,
       count(*) FILTER (WHERE order_item_quantity <= 0) AS bad_quantity,
       count(*) FILTER (WHERE order_item_discount_rate < 0 OR order_item_discount_rate > 1) AS bad_discount_rate
FROM silver
"""

SHIP_BEFORE_ORDER_COUNTS = f"""
WITH silver AS ({SILVER_SHIPMENTS}),
bronze AS (SELECT {_parsed('order_date')} AS o, {_parsed('shipping_date')} AS s FROM shipment_feed)
SELECT 'bronze' AS layer, count(*) FILTER (WHERE s < o) AS rows FROM bronze
UNION ALL
SELECT 'silver', count(*) FILTER (WHERE shipping_date < order_date) FROM silver
"""

REPEATED_ORDER_ITEMS = f"""
WITH silver AS ({SILVER_SHIPMENTS})
SELECT 'bronze' AS layer, order_item_id, count(*) AS repetitions
FROM shipment_feed WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1
UNION ALL
SELECT 'silver', order_item_id, count(*) FROM silver
WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1
"""

LAYER_ROW_COUNTS = f"""
SELECT (SELECT count(*) FROM shipment_feed) AS bronze_rows,
       (SELECT count(*) FROM ({SILVER_SHIPMENTS})) AS silver_rows,
       (SELECT count(*) FROM ({SHIPMENT_FACT})) AS gold_rows
"""

FACT_KEY_CHECKS = f"""
WITH silver AS ({SILVER_SHIPMENTS}), fact AS ({SHIPMENT_FACT})
SELECT (SELECT count(*) FROM fact WHERE sk_order_date IS NULL OR sk_ship_date IS NULL OR sk_customer IS NULL
           OR sk_product IS NULL OR sk_geography IS NULL OR sk_shipping_mode IS NULL) AS null_key_rows,
       (SELECT count(*) FROM silver WHERE order_item_id NOT IN (SELECT order_item_id FROM fact)) AS orphan_silver_rows,
       (SELECT count(*) FROM fact)
         - (SELECT count(*) FROM silver WHERE order_item_id IN (SELECT order_item_id FROM fact)) AS extra_fact_rows
"""

DIMENSION_KEY_REPEATS = f"""
WITH c AS ({CUSTOMER_MEMBERS}), p AS ({PRODUCT_MEMBERS}), g AS ({GEOGRAPHY_MEMBERS}), m AS ({SHIPPING_MODE_MEMBERS})
SELECT 'customer' AS dimension, coalesce(CAST(customer_id AS VARCHAR), '') AS key_text, count(*) AS members
FROM c GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'product', coalesce(CAST(product_card_id AS VARCHAR), ''), count(*) FROM p GROUP BY product_card_id HAVING count(*) > 1
UNION ALL
SELECT 'geography', concat_ws('|', coalesce(order_country, ''), coalesce(order_region, ''), coalesce(order_state, ''),
       coalesce(order_city, '')), count(*)
FROM g GROUP BY order_country, order_region, order_state, order_city HAVING count(*) > 1
UNION ALL
SELECT 'shipping_mode', concat_ws('|', coalesce(shipping_mode, ''), coalesce(type, '')), count(*)
FROM m GROUP BY shipping_mode, type HAVING count(*) > 1
"""

REJECTED_ROW_REASONS = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_item_id
        ORDER BY _ingested_at DESC, s_ts DESC NULLS LAST, order_status ASC NULLS LAST,
                 product_card_id ASC NULLS LAST, sales ASC NULLS LAST, {_TIE_BREAK}
    ) AS version_rank
    FROM (
        SELECT *, {_parsed('order_date')} AS o_ts, {_parsed('shipping_date')} AS s_ts
        FROM shipment_feed WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL
    )
)
SELECT order_item_id, _source_file, _ingested_at, 'null_key' AS reason
FROM shipment_feed WHERE order_item_id IS NULL OR order_id IS NULL
UNION ALL
SELECT order_item_id, _source_file, _ingested_at,
       CASE WHEN version_rank > 1 THEN 'superseded'
            WHEN o_ts IS NULL OR s_ts IS NULL THEN 'bad_date'
            ELSE 'ship_before_order' END
FROM ranked
WHERE version_rank > 1 OR o_ts IS NULL OR s_ts IS NULL OR s_ts < o_ts
"""

CUSTOMER_LATEST_MEMBERS = f"""
WITH silver AS ({SILVER_SHIPMENTS})
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS sk_customer,
       customer_id, customer_segment, customer_city, customer_state, customer_country
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
                                 ORDER BY order_date DESC, _ingested_at DESC, order_item_id DESC) AS r
    FROM silver WHERE customer_id IS NOT NULL
) WHERE r = 1
"""

CUSTOMER_HISTORY = f"""WITH silver AS ({SILVER_SHIPMENTS}),
moments AS (
    SELECT customer_id, order_date, arg_max(struct_pack(a := customer_segment, b := customer_city, c := customer_state,
           d := customer_country), order_item_id) AS home, count(*) AS n, sum(sales) AS amount
    FROM silver WHERE customer_id IS NOT NULL GROUP BY ALL
),
marked AS (
    SELECT *, CASE WHEN row_number() OVER w = 1 OR home IS DISTINCT FROM lag(home) OVER w THEN 1 ELSE 0 END AS starts
    FROM moments WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY order_date) AS version FROM marked),
versions AS (
    SELECT customer_id, version, any_value(home) AS home, min(order_date) AS valid_from, sum(n) AS shipments,
           sum(amount) AS total_sales
    FROM runs GROUP BY ALL
)
SELECT customer_id, CAST(version AS INT) AS version, home.a AS customer_segment, home.b AS customer_city,
       home.c AS customer_state, home.d AS customer_country, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) IS NULL AS is_current,
       CAST(shipments AS BIGINT) AS shipments, total_sales
FROM versions"""

SILVER_WITHOUT_FAULTY_FILE = (
    "WITH others AS (SELECT * FROM shipment_feed WHERE _source_file <> 'shipments_201704_b00.csv') "
    + SILVER_SHIPMENTS.replace("FROM shipment_feed", "FROM others")
)

ORDER_GAPS = f"""WITH totals AS (
    SELECT order_id, max(CAST(sales_per_customer AS DECIMAL(12,2))) AS order_total,
           count(*) FILTER (WHERE ok) AS silver_items, coalesce(sum(v) FILTER (WHERE ok), 0) AS silver_amount,
           count(*) FILTER (WHERE NOT ok) AS rejected_items, coalesce(sum(v) FILTER (WHERE NOT ok), 0) AS rejected_amount
    FROM (SELECT *, coalesce(s_ts >= o_ts, false) AS ok, CAST(order_item_total AS DECIMAL(12,2)) AS v FROM ({LATEST_ITEM_VERSIONS}))
    GROUP BY order_id
)
SELECT *, order_total - silver_amount - rejected_amount AS missing_amount FROM totals WHERE order_total <> silver_amount"""

OPEN_SHIPMENTS_BY_DAY = f"""WITH silver AS (
    SELECT shipping_mode, order_date::DATE AS o, shipping_date::DATE AS s, days_for_shipment_scheduled AS n, sales
    FROM ({SILVER_SHIPMENTS})
),
days AS (SELECT unnest(generate_series(min(o), max(s), INTERVAL 1 DAY))::DATE AS day FROM silver)
SELECT day, m.shipping_mode, count(*) FILTER (WHERE o = day) AS ordered, count(*) FILTER (WHERE s = day) AS shipped,
       count(*) FILTER (WHERE s > day) AS open_shipments, count(*) FILTER (WHERE s > day AND o + n <= day) AS overdue_shipments,
       coalesce(sum(sales) FILTER (WHERE s > day), 0) AS open_sales
FROM days CROSS JOIN (SELECT DISTINCT shipping_mode FROM silver) m
LEFT JOIN silver r ON r.shipping_mode IS NOT DISTINCT FROM m.shipping_mode AND o <= day AND s >= day
GROUP BY ALL"""

_PERSONAL = ["customer_email", "customer_fname", "customer_lname", "customer_password", "customer_street"]
BRONZE_WITHOUT_INACTIVE_CUSTOMERS = f"""WITH active AS (
    SELECT DISTINCT customer_id FROM shipment_feed
    WHERE customer_id IS NOT NULL AND {_parsed('order_date')} >= TIMESTAMP '2017-01-01'
)
SELECT f.* REPLACE ({', '.join(f'CASE WHEN a.customer_id IS NOT NULL THEN f.{c} END AS {c}' for c in _PERSONAL)})
FROM shipment_feed f LEFT JOIN active a ON a.customer_id = f.customer_id"""
