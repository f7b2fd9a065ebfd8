"""DuckDB reference queries for :mod:`staycast.plans.quality`."""

from staycast.functions.parsing import NULL_TEXTS
from staycast.plans.features_sql import TICKET_MEASURES, TICKET_SUMMARY_SQL
from staycast.sources.csv_exports import CRM_EXPORT, TICKETS_EXPORT, Layout

DATE_PATTERN = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"


def _checks_sql(table: str, count_exprs: str) -> str:
    return f"""
SELECT '{table}' AS table_name, check_name, failed_rows, total_rows
FROM (UNPIVOT (SELECT count(*) AS total_rows, count(*) - count(customerid) AS null_customerid,
                      {count_exprs} FROM {table} x)
      ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME check_name VALUE failed_rows)
"""


def _customer_checks_sql(tickets: str, measures: str) -> str:
    return f"""
count(customerid) - count(DISTINCT customerid) AS repeated_customerid,
count(*) - count(has_bundled_services) AS null_bundle_flag,
count(*) FILTER (len([m FOR m IN [{measures}] IF isfinite(m) IS NOT TRUE]) > 0) AS bad_measure,
count(*) FILTER (NOT EXISTS (FROM {tickets} t WHERE t.customerid = x.customerid)) AS no_tickets
"""


def _ticket_checks_sql(customers: str) -> str:
    return f"""
count(*) - count(ticketid) AS null_ticketid,
count(ticketid) - count(DISTINCT ticketid) AS repeated_ticketid,
count(customerid) FILTER (NOT EXISTS (FROM {customers} c WHERE c.customerid = x.customerid))
    AS unknown_customer,
count(*) - count(date_created) AS null_date,
count(*) FILTER (date_created > TIMESTAMP '2025-08-25') AS future_date,
count(*) - count(ticket_category) AS null_category,
count(*) FILTER (isfinite(resolution_time_hours) IS NOT TRUE) AS missing_hours,
count(*) FILTER (isfinite(resolution_time_hours) AND resolution_time_hours < 0) AS negative_hours
"""


_NEW_MEASURES = "tenure_months, monthly_charge, account_balance"
_LABELLED_CHECKS = _customer_checks_sql("tickets", f"{_NEW_MEASURES}, data_usage_gb")

INPUT_QUALITY_REPORT_SQL = " UNION ALL ".join(
    [
        _checks_sql(
            "crm", f"{_LABELLED_CHECKS}, count(*) - count(churned) AS null_label"
        ),
        _checks_sql("tickets", _ticket_checks_sql("crm")),
        _checks_sql("crm_new", _customer_checks_sql("tickets_new", _NEW_MEASURES)),
        _checks_sql("tickets_new", _ticket_checks_sql("crm_new")),
    ]
)

ORPHAN_TICKETS_SQL = """
SELECT customerid, count(*) AS ticket_rows,
       count(*) FILTER (date_created >= TIMESTAMP '2025-05-27') AS recent_rows,
       min(date_created) AS first_created, max(date_created) AS last_created
FROM tickets ANTI JOIN crm USING (customerid) GROUP BY customerid
"""

REPEATED_CUSTOMERS_SQL = """
WITH variety AS (
    SELECT customerid, count(*) AS customer_rows,
           count(DISTINCT [COLUMNS(* EXCLUDE (row_id, customerid))])
    FROM crm WHERE customerid IS NOT NULL GROUP BY customerid HAVING count(*) > 1),
places AS (SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE crm))
SELECT customerid, customer_rows,
       coalesce(list(column_name ORDER BY place) FILTER (n > 1), []) AS differing_columns
FROM (UNPIVOT variety ON COLUMNS(* EXCLUDE (customerid, customer_rows))
      INTO NAME column_name VALUE n) JOIN places USING (column_name)
GROUP BY customerid, customer_rows
"""

RESENT_TICKET_IMPACT_SQL = f"""
WITH latest AS (
    FROM tickets QUALIFY ticketid IS NULL OR 1 = row_number() OVER (
        PARTITION BY ticketid
        ORDER BY loaded_at DESC, customerid DESC, date_created DESC, ticket_category DESC,
                 resolution_time_hours DESC, was_reopened DESC))
SELECT s.*, coalesce(c.total_tickets, 0) AS corrected_total_tickets,
       c.avg_res_time AS corrected_avg_res_time,
       coalesce(c.reopened_tkt_count, 0) AS corrected_reopened_tkt_count,
       coalesce(c.tickets_last_90_days, 0) AS corrected_tickets_last_90_days
FROM ({TICKET_SUMMARY_SQL}) s
LEFT JOIN (SELECT customerid, {TICKET_MEASURES} FROM latest GROUP BY ALL) c USING (customerid)
WHERE s.total_tickets <> corrected_total_tickets
"""


def _level_counts_sql(customers: str, tickets: str) -> str:
    return f"""
SELECT column_name, level_value, count(*) AS affected_rows
FROM (SELECT 'contract_type', contract_type FROM {customers}
      UNION ALL SELECT 'recent_plan_change', recent_plan_change FROM {customers}
      UNION ALL SELECT 'ticket_category', ticket_category FROM {tickets}
     ) cells(column_name, level_value)
WHERE level_value IS NOT NULL GROUP BY ALL
"""


SCHEMA_ALIGNMENT_REPORT_SQL = f"""
WITH trained AS ({_level_counts_sql("crm", "tickets")}),
given AS ({_level_counts_sql("crm_new", "tickets_new")}),
trained_columns AS (SELECT column_name FROM (DESCRIBE crm)),
given_columns AS (SELECT column_name FROM (DESCRIBE crm_new))
SELECT 'unseen_level' AS finding, * FROM given ANTI JOIN trained USING (column_name, level_value)
UNION ALL
SELECT 'absent_level', * FROM trained ANTI JOIN given USING (column_name, level_value)
UNION ALL
SELECT 'missing_column', column_name, NULL, (SELECT count(*) FROM crm_new)
FROM trained_columns ANTI JOIN given_columns USING (column_name) WHERE column_name <> 'churned'
UNION ALL
SELECT 'extra_column', column_name, NULL, (SELECT count(*) FROM crm_new)
FROM given_columns ANTI JOIN trained_columns USING (column_name)
"""


def export_cells_sql(layout: Layout) -> str:
    """Build a query with one row per data line and field of an export.

    ``cell`` holds the field's text and ``fits`` lists the types it can be parsed as.
    """
    fields = ", ".join(
        f"({position}, '{field.header}', '{field.data_type}', {field.required})"
        for position, field in enumerate(layout.fields, start=1)
    )
    return rf"""
WITH split AS (
    SELECT *, regexp_extract_all(',' || raw_line, ',("([^"]|"")*"?|[^,]*)', 1) AS parts
    FROM {layout.name}_csv WHERE raw_line <> '{layout.header}' AND trim(raw_line, ' ') <> ''),
unquoted AS (
    SELECT *, len(parts) > {len(layout.fields)} AS surplus,
           CASE WHEN parts[place] LIKE '"%'
                THEN replace(regexp_extract(parts[place], '^"(([^"]|"")*)', 1), '""', '"')
                ELSE parts[place] END AS content
    FROM split, (VALUES {fields}) fields(place, field_name, data_type, required))
SELECT '{layout.name}' AS source, line_id, file_name, surplus, place, field_name, data_type,
       required, CASE WHEN content NOT IN {NULL_TEXTS} THEN content END AS cell,
       trim(cell, ' ') AS bare, regexp_full_match(bare, '[+-]?\d+') AS digits,
       ['string',
        if(digits AND try_cast(bare AS INT) IS NOT NULL, 'int', ''),
        if(digits AND try_cast(bare AS BIGINT) IS NOT NULL, 'bigint', ''),
        if(regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
           AND isfinite(try_cast(bare AS DOUBLE)), 'double', ''),
        if(lower(bare) IN ('true', 'false'), 'truth_word', ''),
        if(lower(bare) IN ('true', 'false', '1', '0'), 'boolean', ''),
        if(regexp_full_match(bare, '{DATE_PATTERN}')
           AND try_cast(bare AS TIMESTAMP) IS NOT NULL, 'timestamp_ntz', '')] AS fits
FROM unquoted
"""


_ALL_CELLS = f"FROM ({export_cells_sql(CRM_EXPORT)}) UNION ALL FROM ({export_cells_sql(TICKETS_EXPORT)})"

CSV_REJECTS_SQL = f"""
WITH faults AS (
    SELECT source, line_id, file_name, surplus,
           arg_min(field_name, place)
               FILTER (cell IS NOT NULL AND NOT list_contains(fits, data_type)) AS unreadable,
           arg_min(field_name, place) FILTER (required AND cell IS NULL) AS lacking
    FROM ({_ALL_CELLS}) GROUP BY ALL)
SELECT source, line_id, file_name,
       CASE WHEN surplus THEN 'surplus_fields' WHEN unreadable IS NOT NULL THEN 'bad_value'
            ELSE 'null_flag' END AS reason,
       CASE WHEN NOT surplus THEN coalesce(unreadable, lacking) END AS field_name
FROM faults WHERE surplus OR coalesce(unreadable, lacking) IS NOT NULL
"""

CSV_SCHEMA_INFERENCE_SQL = f"""
WITH listed AS (
    SELECT DISTINCT 'crm' AS source, file_name,
           unnest(string_split('{CRM_EXPORT.header}', ',')) AS field_name FROM crm_csv
    UNION ALL
    SELECT DISTINCT 'tickets', file_name, unnest(string_split('{TICKETS_EXPORT.header}', ','))
    FROM tickets_csv)
SELECT source, file_name, field_name,
       CASE WHEN count(cell) = 0 THEN 'double'
            WHEN bool_and(cell IS NULL OR list_contains(fits, 'bigint')) THEN 'bigint'
            WHEN bool_and(cell IS NULL OR list_contains(fits, 'double')) THEN 'double'
            WHEN bool_and(cell IS NULL OR list_contains(fits, 'truth_word')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(line_id) - count(cell) AS null_values, count(cell) AS filled_values
FROM listed LEFT JOIN (FROM ({_ALL_CELLS}) WHERE NOT surplus) USING (source, file_name, field_name)
GROUP BY source, file_name, field_name
"""
