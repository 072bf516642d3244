"""Reference SQL (DuckDB dialect) for the service-ticket jobs."""

_TICKETS = """
rec AS (SELECT DISTINCT ON (record_id) * FROM ticket_records ORDER BY record_id),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY recorded_at, record_id) AS record_seq FROM rec
),
tickets AS (
    SELECT r.ticket_id, f.case_type, f.asset_id, min(r.recorded_at) AS opened_at, max(r.recorded_at) AS last_record_at,
           count(*) AS records,
           count(*) FILTER (WHERE r.export = 'authorization') AS authorizations,
           count(*) FILTER (WHERE r.export = 'note') AS notes,
           count(*) FILTER (WHERE r.export = 'activity') AS activities
    FROM rec r JOIN (SELECT * FROM ranked WHERE record_seq = 1) f ON r.ticket_id = f.ticket_id
    GROUP BY r.ticket_id, f.case_type, f.asset_id
)
"""

TICKET_HISTORY = f"WITH {_TICKETS} SELECT * FROM tickets"

TICKET_VOLUME_BY_TYPE_MONTH = f"""WITH {_TICKETS}
SELECT CAST(date_trunc('month', opened_at) AS DATE) AS month, case_type, count(*) AS tickets, sum(records) AS records
FROM tickets GROUP BY 1, 2"""

TICKET_HANDLING_TIME = f"""WITH {_TICKETS}
SELECT case_type, count(*) AS tickets, avg(epoch_us(last_record_at - opened_at) / 3600e6) AS avg_handling_hours,
       max(epoch_us(last_record_at - opened_at) / 3600e6) AS max_handling_hours,
       count(*) FILTER (WHERE epoch_us(last_record_at - opened_at) / 3600e6 > 720) AS open_over_30_days
FROM tickets GROUP BY case_type"""

SERVICE_RECORDS = f"""WITH {_TICKETS}
SELECT r.record_id, r.ticket_id, r.export, r.recorded_at, r.case_type, r.asset_id, r.technician, r.text,
       CAST(r.record_seq AS INTEGER) AS record_seq, t.case_type AS ticket_case_type
FROM ranked r JOIN tickets t ON r.ticket_id = t.ticket_id"""
