"""Reference SQL (DuckDB dialect) for the procurement jobs."""

_REQ = """
req AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id
                                     ORDER BY approved_at DESC NULLS FIRST, requested_at DESC NULLS LAST) AS r
        FROM (SELECT DISTINCT * FROM purchase_requests)
    ) WHERE r = 1
),
po AS (
    SELECT request_id, count(*) AS orders, sum(amount) AS ordered_amount, min(ordered_at) AS first_ordered_at
    FROM purchase_orders WHERE request_id IS NOT NULL GROUP BY request_id
)
"""

PROCUREMENT_STATUS = f"""WITH {_REQ}
SELECT q.request_id, q.site, q.category, q.requested_at, q.approval_status,
       CASE WHEN coalesce(po.orders, 0) > 0 THEN 'ordered' WHEN q.approval_status = 'APPROVED' THEN 'approved'
            WHEN q.approval_status = 'REJECTED' THEN 'rejected' ELSE 'requested' END AS stage,
       coalesce(po.orders, 0) AS orders, po.ordered_amount, po.first_ordered_at
FROM req q LEFT JOIN po ON q.request_id = po.request_id"""

PROCUREMENT_SPEND = """
SELECT supplier, category, status, count(*) AS orders, sum(amount) AS amount, count(DISTINCT request_id) AS requests,
       CAST(sum(amount) AS DOUBLE) / nullif(CAST((SELECT sum(amount) FROM purchase_orders) AS DOUBLE), 0) AS share_of_spend
FROM purchase_orders GROUP BY 1, 2, 3"""

REQUEST_CYCLE_TIMES = f"""WITH {_REQ}
SELECT q.site, q.category, CAST(date_trunc('month', q.requested_at) AS DATE) AS month, count(*) AS requests,
       count(*) FILTER (WHERE q.approval_status = 'APPROVED') AS approved,
       avg(epoch_us(q.approved_at - q.requested_at) / 3600e6)
           FILTER (WHERE q.approval_status = 'APPROVED' AND q.approved_at >= q.requested_at) AS avg_hours_to_approval,
       avg(epoch_us(po.first_ordered_at - q.approved_at) / 3600e6)
           FILTER (WHERE q.approval_status = 'APPROVED' AND po.first_ordered_at >= q.approved_at) AS avg_hours_to_order
FROM req q LEFT JOIN po ON q.request_id = po.request_id
GROUP BY 1, 2, 3"""

PROCUREMENT_CYCLE_LINES = f"""WITH {_REQ}
SELECT q.request_id, o.po_id, q.site, q.category AS request_category, o.category AS po_category, o.supplier,
       q.approval_status, o.status AS po_status, q.requested_amount, o.amount AS po_amount, q.requested_at,
       q.approved_at, o.ordered_at
FROM req q FULL OUTER JOIN purchase_orders o ON q.request_id = o.request_id"""

CONSOLIDATED_SPEND = """
SELECT 'purchase_orders' AS origin, po_id AS source_id, ordered_at AS spent_at, supplier, category, status, amount
FROM purchase_orders
UNION ALL
SELECT DISTINCT 'fuel_purchases', tx_id, tx_ts, station, 'Fuel', NULL, cost FROM fuel_purchases"""
