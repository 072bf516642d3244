"""Reference SQL (DuckDB dialect) for the fleet jobs, over ``fuel_purchases`` and ``fuel_card_export``."""

_TX = """
tx AS (
    SELECT DISTINCT ON (tx_id) *,
           litres * CASE WHEN upper(fuel_type) = 'DIESEL' THEN 2.6981
                         WHEN upper(fuel_type) IN ('GASOLINA CORRIENTE', 'GASOLINA EXTRA') THEN 2.3274
                         ELSE 1.9635 END / 1000 AS tonnes
    FROM fuel_purchases ORDER BY tx_id
)
"""

CO2E_BY_FUEL = f"""WITH {_TX}
SELECT fuel_type, round(sum(litres), 2) AS volume_litres, round(sum(tonnes), 4) AS co2e_tonnes
FROM tx GROUP BY fuel_type"""

FLEET_TOTALS_BY_REGION = f"""WITH {_TX}
SELECT region, count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT tx_id) AS transactions, sum(litres) AS litres,
       sum(cost) AS cost, sum(km) AS km, round(sum(tonnes), 4) AS co2e_tonnes
FROM tx GROUP BY region"""

FLEET_TOTALS_BY_VEHICLE = f"""WITH {_TX}
SELECT vehicle_id, count(DISTINCT tx_id) AS transactions, sum(litres) AS litres, sum(cost) AS cost, sum(km) AS km,
       CAST(sum(km) FILTER (WHERE km IS NOT NULL AND litres > 0) AS DOUBLE)
         / nullif(CAST(sum(litres) FILTER (WHERE km IS NOT NULL AND litres > 0) AS DOUBLE), 0) AS km_per_litre,
       round(sum(tonnes), 4) AS co2e_tonnes
FROM tx GROUP BY vehicle_id"""

FUEL_EFFICIENCY_ANOMALIES = f"""WITH {_TX},
v AS (
    SELECT vehicle_id, CAST(sum(km) AS DOUBLE) / CAST(sum(litres) AS DOUBLE) AS km_per_litre
    FROM tx WHERE vehicle_id IS NOT NULL AND km IS NOT NULL AND litres > 0 GROUP BY vehicle_id
),
s AS (SELECT avg(km_per_litre) AS fleet_mean, stddev_samp(km_per_litre) AS fleet_stddev FROM v)
SELECT vehicle_id, km_per_litre, fleet_mean, fleet_stddev, (km_per_litre - fleet_mean) / fleet_stddev AS z_score
FROM v, s WHERE fleet_stddev > 0 AND abs((km_per_litre - fleet_mean) / fleet_stddev) > 2"""

FLEET_RECONCILIATION = f"""WITH {_TX},
a AS (SELECT region, count(*) AS n, sum(cost) AS c FROM tx WHERE region IS NOT NULL GROUP BY region),
b AS (SELECT region, count(*) AS n, sum(cost) AS c FROM fuel_card_export WHERE region IS NOT NULL GROUP BY region)
SELECT coalesce(a.region, b.region) AS region, a.n AS source_transactions, b.n AS statement_transactions,
       a.c AS source_cost, b.c AS statement_cost,
       round((a.c - b.c) * 100 / nullif(b.c, 0), 2) AS diff_cost_pct,
       CASE WHEN a.n <> b.n THEN 'DIFF TRANSACCIONES'
            WHEN abs(a.c - b.c) / nullif(b.c, 0) > 0.001 THEN 'DIFF COSTO > 0.1%'
            ELSE 'OK' END AS status,
       CASE WHEN a.region IS NULL OR b.region IS NULL THEN 'MISSING SIDE'
            WHEN b.c = 0 THEN 'ZERO BASELINE'
            WHEN a.n <> b.n THEN 'DIFF TRANSACCIONES'
            WHEN abs(a.c - b.c) / nullif(b.c, 0) > 0.001 THEN 'DIFF COSTO > 0.1%'
            ELSE 'OK' END AS strict_status
FROM a FULL OUTER JOIN b ON a.region = b.region"""

MONTHLY_EMISSIONS_BY_REGION = f"""WITH {_TX}
SELECT region, CAST(date_trunc('month', tx_ts) AS DATE) AS month, sum(litres) AS litres, sum(cost) AS cost,
       CAST(sum(cost) AS DOUBLE) / nullif(CAST(sum(litres) AS DOUBLE), 0) AS cost_per_litre,
       round(sum(tonnes), 4) AS co2e_tonnes
FROM tx GROUP BY 1, 2"""

MISSING_FLEET_KEYS = f"""WITH {_TX}
SELECT count(DISTINCT tx_id) AS transactions, count(*) FILTER (WHERE region IS NULL) AS missing_region,
       count(*) FILTER (WHERE vehicle_id IS NULL) AS missing_vehicle,
       count(*) FILTER (WHERE region IS NULL OR vehicle_id IS NULL) AS missing_either,
       CAST(count(*) FILTER (WHERE region IS NULL OR vehicle_id IS NULL) AS DOUBLE) / nullif(count(DISTINCT tx_id), 0)
           AS share_missing
FROM tx"""

CLEAN_FUEL_TRANSACTIONS = f"""WITH {_TX}
SELECT tx_id, tx_ts, region, vehicle_id, fuel_type, litres, cost, km, station
FROM tx WHERE region IS NOT NULL AND vehicle_id IS NOT NULL"""

FLEET_RECONCILIATION_BY_MONTH = f"""WITH {_TX},
a AS (SELECT region, CAST(date_trunc('month', tx_ts) AS DATE) AS month, count(*) AS n, sum(cost) AS c
      FROM tx WHERE region IS NOT NULL GROUP BY 1, 2),
b AS (SELECT region, CAST(date_trunc('month', tx_ts) AS DATE) AS month, count(*) AS n, sum(cost) AS c
      FROM fuel_card_export WHERE region IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(a.region, b.region) AS region, coalesce(a.month, b.month) AS month,
       a.n AS source_transactions, b.n AS statement_transactions, a.c AS source_cost, b.c AS statement_cost,
       round((a.c - b.c) * 100 / nullif(b.c, 0), 2) AS diff_cost_pct,
       CASE WHEN a.n <> b.n THEN 'DIFF TRANSACCIONES'
            WHEN abs(a.c - b.c) / nullif(b.c, 0) > 0.001 THEN 'DIFF COSTO > 0.1%'
            ELSE 'OK' END AS status,
       CASE WHEN a.region IS NULL OR b.region IS NULL THEN 'MISSING SIDE'
            WHEN b.c = 0 THEN 'ZERO BASELINE'
            WHEN a.n <> b.n THEN 'DIFF TRANSACCIONES'
            WHEN abs(a.c - b.c) / nullif(b.c, 0) > 0.001 THEN 'DIFF COSTO > 0.1%'
            ELSE 'OK' END AS strict_status
FROM a FULL OUTER JOIN b ON a.region = b.region AND a.month = b.month"""

# A line without a purchase number belongs to the one purchase that fits it, if it alone fits that one.
_BILLED = """
named AS (SELECT DISTINCT tx_id FROM fuel_card_export WHERE tx_id IS NOT NULL),
near AS (
    SELECT l.statement_line, t.tx_id, count(*) OVER (PARTITION BY l.statement_line) AS of_line,
           count(*) OVER (PARTITION BY t.tx_id) AS of_purchase
    FROM fuel_card_export l JOIN tx t ON l.litres = t.litres
     AND abs(epoch_us(l.tx_ts) - epoch_us(t.tx_ts)) <= 300000000
    WHERE l.tx_id IS NULL AND t.tx_id NOT IN (SELECT tx_id FROM named)
),
lines AS (
    SELECT l.*, coalesce(l.tx_id, n.tx_id) AS billed
    FROM fuel_card_export l
    LEFT JOIN near n ON n.statement_line = l.statement_line AND n.of_line = 1 AND n.of_purchase = 1
)
"""

FUEL_STATEMENT_FINDINGS = f"""WITH {_TX}, {_BILLED}
SELECT l.statement_line, t.tx_id,
       CASE WHEN l.statement_line IS NULL THEN 'NOT BILLED' WHEN t.tx_id IS NULL THEN 'NO PURCHASE'
            WHEN count(*) OVER (PARTITION BY t.tx_id) > 1 THEN 'BILLED TWICE'
            WHEN l.region IS DISTINCT FROM t.region THEN 'REGION DIFFERS'
            WHEN l.litres <> t.litres THEN 'LITRES DIFFER' WHEN l.cost <> t.cost THEN 'COST DIFFERS' ELSE 'OK' END AS finding,
       t.cost AS purchase_cost, l.cost AS statement_cost
FROM lines l FULL JOIN tx t ON l.billed = t.tx_id"""


def _panel(rows: str) -> str:
    return f"""(UNPIVOT (
        SELECT region, CAST(count(DISTINCT vehicle_id) AS DECIMAL(30,4)) AS vehicles, CAST(count(*) AS DECIMAL(30,4)) AS transactions,
               CAST(sum(cost) AS DECIMAL(30,4)) AS cost, CAST(sum(litres) AS DECIMAL(30,4)) AS litres,
               CAST(round(sum(tonnes), 4) AS DECIMAL(30,4)) AS co2e_tonnes
        FROM {rows} WHERE region IS NOT NULL GROUP BY region
    ) ON vehicles, transactions, cost, litres, co2e_tonnes INTO NAME metric VALUE v)"""


FLEET_PANEL_RECONCILIATION = f"""WITH {_TX}, {_BILLED},
charged AS (
    SELECT l.region, l.cost, l.litres, t.vehicle_id,
           l.litres * CASE WHEN upper(t.fuel_type) = 'DIESEL' THEN 2.6981
                           WHEN upper(t.fuel_type) IN ('GASOLINA CORRIENTE', 'GASOLINA EXTRA') THEN 2.3274
                           ELSE 1.9635 END / 1000 AS tonnes
    FROM lines l LEFT JOIN tx t ON l.billed = t.tx_id
),
sides AS (
    SELECT coalesce(a.region, b.region) AS region, coalesce(a.metric, b.metric) AS metric, a.v AS ours, b.v AS theirs,
           (a.v::DOUBLE - b.v::DOUBLE) / nullif(b.v::DOUBLE, 0) * 100 AS pct
    FROM {_panel('tx')} a FULL JOIN {_panel('charged')} b ON a.region = b.region AND a.metric = b.metric
),
judged AS (
    SELECT *, CASE WHEN metric IN ('vehicles', 'transactions') THEN CASE WHEN ours <> theirs THEN 'DIFF' ELSE 'OK' END
                   WHEN abs(pct) > 0.1 THEN 'DIFF > 0.1%' ELSE 'OK' END AS status FROM sides
)
SELECT region, metric, ours AS source_value, theirs AS statement_value, round(pct, 2) AS diff_pct, status,
       CASE WHEN ours IS NULL OR theirs IS NULL THEN 'MISSING SIDE' WHEN theirs = 0 THEN 'ZERO BASELINE' ELSE status END AS strict_status
FROM judged"""
