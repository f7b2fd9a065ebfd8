"""DuckDB reference queries for :mod:`staycast.plans.features`."""

TICKET_MEASURES = """
    count(ticketid) AS total_tickets,
    avg(resolution_time_hours) FILTER (isfinite(resolution_time_hours)) AS avg_res_time,
    count(*) FILTER (was_reopened::BOOLEAN) AS reopened_tkt_count,
    count(*) FILTER (date_created >= TIMESTAMP '2025-05-27') AS tickets_last_90_days
"""

IS_USABLE = """
    has_bundled_services IS NOT NULL AND churned IS NOT NULL AND tenure_months IS NOT NULL
    AND isfinite(monthly_charge) AND isfinite(data_usage_gb) AND isfinite(account_balance)
"""


def _levels_sql(table: str, column: str) -> str:
    return (
        f"(SELECT coalesce(list_sort(list_distinct(list({column}))), []) FROM {table})"
    )


_LEVELS = f"""
SELECT {_levels_sql("tickets", "ticket_category")} AS categories,
       {_levels_sql("crm", "contract_type")}[2:] AS contracts,
       {_levels_sql("crm", "recent_plan_change")}[2:] AS plans
"""

FEATURE_VECTOR = """
    list_transform(
        [has_bundled_services, tenure_months, monthly_charge, data_usage_gb, account_balance,
         total_tickets, avg_res_time, reopened_tkt_count, tickets_last_90_days]::DOUBLE[],
        lambda x: CASE WHEN isfinite(x) THEN x ELSE 0 END)
    || category_counts::DOUBLE[] || contract_flags::DOUBLE[] || plan_flags::DOUBLE[]
"""


def encoded_customers_sql(
    customers: str, tickets: str, join_keys: str = "customerid"
) -> str:
    """Build SQL that encodes the given relations using the levels in ``crm`` and ``tickets``."""
    return f"""
SELECT c.* REPLACE (
           c.has_bundled_services::INT AS has_bundled_services,
           if(isnan(c.monthly_charge), NULL, c.monthly_charge) AS monthly_charge,
           if(isnan(c.data_usage_gb), NULL, c.data_usage_gb) AS data_usage_gb,
           if(isnan(c.account_balance), NULL, c.account_balance) AS account_balance),
       coalesce(t.total_tickets, 0) AS total_tickets,
       coalesce(t.avg_res_time, 0) AS avg_res_time,
       coalesce(t.reopened_tkt_count, 0) AS reopened_tkt_count,
       coalesce(t.tickets_last_90_days, 0) AS tickets_last_90_days,
       [coalesce(len([r FOR r IN t.raised IF r = v]), 0) FOR v IN categories] AS category_counts,
       [(v IS NOT DISTINCT FROM c.contract_type)::INT FOR v IN contracts] AS contract_flags,
       [(v IS NOT DISTINCT FROM c.recent_plan_change)::INT FOR v IN plans] AS plan_flags
FROM {customers} c
LEFT JOIN (SELECT {join_keys}, {TICKET_MEASURES}, list(ticket_category) AS raised
           FROM {tickets} GROUP BY {join_keys}) t USING ({join_keys}),
     ({_LEVELS})
"""


FEATURE_COLUMNS = """
    customerid, has_bundled_services, tenure_months, monthly_charge, data_usage_gb,
    account_balance, total_tickets, avg_res_time, reopened_tkt_count, tickets_last_90_days,
    category_counts, contract_flags, plan_flags, churned::INT AS churned
"""

TICKET_SUMMARY_SQL = f"""
SELECT customerid, {TICKET_MEASURES}
FROM tickets WHERE customerid IS NOT NULL GROUP BY customerid
"""

CATEGORY_COUNTS_SQL = f"""
WITH cells AS (
    SELECT customerid, unnest({_levels_sql("tickets", "ticket_category")}) AS ticket_category
    FROM tickets WHERE customerid IS NOT NULL GROUP BY customerid)
SELECT customerid, 'count_' || ticket_category AS feature, count(loaded_at) AS ticket_rows
FROM cells LEFT JOIN tickets USING (customerid, ticket_category)
GROUP BY ALL
"""

FEATURE_SCHEMA_SQL = f"""
WITH lists AS (
    SELECT ['has_bundled_services', 'tenure_months', 'monthly_charge', 'data_usage_gb',
            'account_balance', 'total_tickets', 'avg_res_time', 'reopened_tkt_count',
            'tickets_last_90_days']
           || ['count_' || v FOR v IN categories]
           || ['contract_type_' || v FOR v IN contracts]
           || ['recent_plan_change_' || v FOR v IN plans] AS features,
           [NULL::VARCHAR FOR n IN range(9)] || categories || contracts || plans AS levels
    FROM ({_LEVELS}))
SELECT unnest(range(len(features)))::INT AS feature_no, unnest(features) AS feature,
       unnest(levels) AS level_value
FROM lists
"""

CUSTOMER_FEATURES_SQL = f"""
SELECT row_id, {FEATURE_COLUMNS}
FROM ({encoded_customers_sql("crm", "tickets")})
WHERE has_bundled_services IS NOT NULL AND churned IS NOT NULL
"""

TRAINING_MATRIX_SQL = f"""
SELECT row_id, {FEATURE_VECTOR} AS features, churned
FROM ({CUSTOMER_FEATURES_SQL}) WHERE {IS_USABLE}
"""

_NEW_CUSTOMERS = "(SELECT *, 0::DOUBLE AS data_usage_gb FROM crm_new)"

SCORING_FEATURES_SQL = f"""
SELECT row_id, customerid, {FEATURE_VECTOR} AS features
FROM ({encoded_customers_sql(_NEW_CUSTOMERS, "tickets_new")})
WHERE has_bundled_services IS NOT NULL
"""
