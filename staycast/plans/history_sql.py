"""DuckDB reference queries for :mod:`staycast.plans.history`, excluding approximate results."""

from staycast.plans.features_sql import TICKET_MEASURES

LOOKBACK_COUNTS_SQL = """
SELECT row_id, customerid,
       count(*) FILTER (date_created >= DATE '2025-08-25' - 7) AS tickets_last_7_days,
       count(*) FILTER (date_created >= DATE '2025-08-25' - 30) AS tickets_last_30_days,
       count(*) FILTER (date_created >= DATE '2025-08-25' - 90) AS tickets_last_90_days,
       count(*) FILTER (date_created >= DATE '2025-08-25' - 180) AS tickets_last_180_days,
       count(*) FILTER (date_created >= DATE '2025-08-25' - 365) AS tickets_last_365_days,
       max(date_created) AS last_created
FROM crm LEFT JOIN tickets USING (customerid) GROUP BY row_id, customerid
"""

ROLLING_90_DAY_COUNTS_SQL = """
WITH dated AS (SELECT customerid, date_created::DATE AS ticket_day, was_reopened FROM tickets)
SELECT d.customerid, d.ticket_day, count(*) FILTER (t.ticket_day = d.ticket_day) AS day_tickets,
       count(*) AS window_tickets, count(*) FILTER (t.was_reopened) AS window_reopened
FROM (SELECT DISTINCT customerid, ticket_day FROM dated) d
JOIN dated t ON t.customerid = d.customerid
            AND t.ticket_day BETWEEN d.ticket_day - 90 AND d.ticket_day
GROUP BY d.customerid, d.ticket_day
"""

FEATURE_BACKFILL_SQL = """
SELECT as_of::DATE AS as_of, customerid, count(ticketid) AS total_tickets,
       avg(resolution_time_hours) FILTER (isfinite(resolution_time_hours)) AS avg_res_time,
       count(*) FILTER (was_reopened) AS reopened_tkt_count,
       count(*) FILTER (date_created >= as_of - INTERVAL 90 DAY) AS tickets_last_90_days
FROM generate_series(TIMESTAMP '2024-09-25', TIMESTAMP '2025-08-25', INTERVAL 1 MONTH) d(as_of)
JOIN tickets ON loaded_at < as_of AND coalesce(date_created < as_of, true)
WHERE customerid IS NOT NULL GROUP BY d.as_of, customerid
"""

TICKET_SUMMARY_MERGE_SQL = f"""
SELECT customerid, {TICKET_MEASURES}, min(load_no) AS first_load, max(load_no) AS last_load
FROM (SELECT *, CASE WHEN loaded_at < DATE '2025-07-01' THEN 1
                     WHEN loaded_at < DATE '2025-08-01' THEN 2
                     WHEN loaded_at < DATE '2025-09-01' THEN 3 ELSE 4 END AS load_no
      FROM tickets)
WHERE customerid IS NOT NULL GROUP BY customerid
"""
