"""DuckDB reference queries for the fixed-schema results of :mod:`staycast.plans.steps`."""

from staycast.plans.features_sql import TICKET_SUMMARY_SQL

RECENT_FILTER_SQL = """
SELECT ticketid, customerid, date_created, ticket_category, resolution_time_hours, was_reopened
FROM tickets WHERE date_created >= TIMESTAMP '2025-08-25' - INTERVAL 90 DAY
"""

JOIN_CUSTOMERS_SQL = (
    f"SELECT * FROM crm LEFT JOIN ({TICKET_SUMMARY_SQL}) USING (customerid)"
)
