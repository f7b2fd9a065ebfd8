"""DuckDB reference queries for the exact results of :mod:`staycast.plans.requests`.

DuckDB accepts some non-standard JSON and keeps the first value of a duplicate key, so the
tests cover such payloads with hand-written cases instead.
"""

from staycast.plans.features_sql import FEATURE_VECTOR, encoded_customers_sql
from staycast.plans.quality_sql import DATE_PATTERN

_VALIDATED = f"""
WITH bodies AS (
    SELECT DISTINCT request_id,
           CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT'
                THEN try_cast(payload AS JSON) END AS body
    FROM api_requests),
members AS (
    SELECT request_id, body IS NULL AS bad_json, part, json_extract(body, '$.' || part) AS content
    FROM bodies, (VALUES ('crm'), ('tickets')) parts(part)),
sized AS (
    SELECT *, list_distinct(json_array_length(content, '$.*')) AS lengths,
           CASE WHEN json_type(content) = 'ARRAY'
                     AND list_has_all(['OBJECT'], json_type(content, '$[*]'))
                THEN json_array_length(content)
                WHEN json_type(content) = 'OBJECT' AND len(lengths) <= 1
                     AND list_has_all(['ARRAY'], json_type(content, '$.*'))
                THEN coalesce(lengths[1], 0) END::BIGINT AS n
    FROM members),
expected(part, name, kind, required) AS (VALUES
    ('crm', 'CustomerID', 'id', true), ('crm', 'Contract_Type', 'text', true),
    ('crm', 'Recent_Plan_Change', 'text', true), ('crm', 'Has_Bundled_Services', 'flag', true),
    ('crm', 'Tenure_Months', 'number', false), ('crm', 'Monthly_Charge', 'number', false),
    ('crm', 'Data_Usage_GB', 'number', false), ('crm', 'Account_Balance', 'number', false),
    ('tickets', 'TicketID', 'id', true), ('tickets', 'CustomerID', 'id', true),
    ('tickets', 'Date_Created', 'date', true), ('tickets', 'Ticket_Category', 'text', true),
    ('tickets', 'Resolution_Time_Hours', 'number', true),
    ('tickets', 'Was_Reopened', 'flag', true)),
lists AS (
    SELECT request_id, part, name, kind, required, n,
           CASE WHEN json_type(content) = 'ARRAY'
                THEN [json_extract(r, '$.' || name) FOR r IN json_extract(content, '$[*]')]
                ELSE json_extract(json_extract(content, '$.' || name), '$[*]') END AS entries
    FROM sized JOIN expected USING (part) WHERE n > 0),
cells AS (
    SELECT *, json_type(entry) AS found, json_extract_string(entry, '$') AS cell
    FROM (SELECT * EXCLUDE (entries), unnest(range(n))::INT AS pos, unnest(entries) AS entry
          FROM lists)),
judged AS (
    SELECT request_id, bool_and(required AND found IS NULL) AS lacking,
           bool_and(CASE
               WHEN coalesce(found, 'NULL') = 'NULL' THEN name <> 'Has_Bundled_Services'
               WHEN kind = 'id' THEN found LIKE '%BIGINT' AND try_cast(cell AS BIGINT) IS NOT NULL
               WHEN kind = 'number' THEN found LIKE '%BIGINT' OR found = 'DOUBLE'
               WHEN kind = 'flag' THEN entry::VARCHAR IN ('true', 'false', '1', '0')
               WHEN kind = 'text' THEN found = 'VARCHAR'
               ELSE regexp_full_match(cell, ' *{DATE_PATTERN} *')
                    AND try_cast(cell AS TIMESTAMP) IS NOT NULL END) AS readable
    FROM cells GROUP BY request_id, part, name),
errors AS (
    SELECT request_id, arg_min(error, precedence) AS error
    FROM (SELECT request_id, 1, 'bad_json' FROM sized WHERE bad_json
          UNION ALL
          SELECT request_id, 2, 'bad_table' FROM sized WHERE n IS NULL OR (part = 'crm' AND n = 0)
          UNION ALL SELECT request_id, 3, 'missing_column' FROM judged WHERE lacking
          UNION ALL SELECT request_id, 4, 'bad_value' FROM judged WHERE NOT readable
         ) faults(request_id, precedence, error)
    GROUP BY request_id)
"""


def _cell_sql(field_name: str) -> str:
    return f"any_value(cell) FILTER (name = '{field_name}')"


REQUEST_ERRORS_SQL = f"{_VALIDATED} SELECT request_id, error FROM errors"

REQUEST_DECODE_CUSTOMERS_SQL = f"""{_VALIDATED}
SELECT request_id, pos, {_cell_sql("CustomerID")}::BIGINT AS customerid,
       {_cell_sql("Contract_Type")} AS contract_type,
       {_cell_sql("Recent_Plan_Change")} AS recent_plan_change,
       {_cell_sql("Has_Bundled_Services")}::BOOLEAN::INT AS has_bundled_services,
       {_cell_sql("Tenure_Months")}::DOUBLE AS tenure_months,
       {_cell_sql("Monthly_Charge")}::DOUBLE AS monthly_charge,
       {_cell_sql("Data_Usage_GB")}::DOUBLE AS data_usage_gb,
       {_cell_sql("Account_Balance")}::DOUBLE AS account_balance
FROM cells ANTI JOIN errors USING (request_id) WHERE part = 'crm' GROUP BY request_id, pos
"""

REQUEST_DECODE_TICKETS_SQL = f"""{_VALIDATED}
SELECT request_id, pos, {_cell_sql("TicketID")}::BIGINT AS ticketid,
       {_cell_sql("CustomerID")}::BIGINT AS customerid,
       {_cell_sql("Date_Created")}::TIMESTAMP AS date_created,
       {_cell_sql("Ticket_Category")} AS ticket_category,
       {_cell_sql("Resolution_Time_Hours")}::DOUBLE AS resolution_time_hours,
       {_cell_sql("Was_Reopened")}::BOOLEAN::INT AS was_reopened
FROM cells ANTI JOIN errors USING (request_id) WHERE part = 'tickets' GROUP BY request_id, pos
"""

REQUEST_FEATURES_SQL = f"""
WITH sent_customers AS ({REQUEST_DECODE_CUSTOMERS_SQL}),
sent_tickets AS ({REQUEST_DECODE_TICKETS_SQL})
SELECT request_id, pos, customerid, {FEATURE_VECTOR} AS features
FROM ({encoded_customers_sql("sent_customers", "sent_tickets", "request_id, customerid")})
"""
