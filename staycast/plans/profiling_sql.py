"""DuckDB reference queries for the exact results of :mod:`staycast.plans.profiling`."""

from staycast.plans.features_sql import (
    CUSTOMER_FEATURES_SQL,
    FEATURE_SCHEMA_SQL,
    SCORING_FEATURES_SQL,
    TRAINING_MATRIX_SQL,
)

FEATURE_VALUES = f"""
SELECT row_id, churned, feature_no, feature, features[feature_no + 1] AS x
FROM ({TRAINING_MATRIX_SQL}), ({FEATURE_SCHEMA_SQL})
"""

FEATURE_PROFILE_SQL = f"""
SELECT feature_no, churned, feature, count(*) AS customers, count(*) FILTER (x <> 0) AS nonzero,
       avg(x) AS mean_value, stddev_samp(x) AS stddev_value, min(x) AS min_value,
       median(x) AS median_value, max(x) AS max_value
FROM ({FEATURE_VALUES}) GROUP BY ALL
"""

FEATURE_CORRELATION_SQL = f"""
WITH cells AS (
    SELECT row_id, feature_no, feature, x FROM ({FEATURE_VALUES})
    UNION ALL
    SELECT row_id, len(features), 'churned', churned FROM ({TRAINING_MATRIX_SQL}))
SELECT a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.feature_no < b.feature_no
GROUP BY a.feature, b.feature
"""

FEATURE_AUC_SQL = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature_no ORDER BY x)
              + (count(*) OVER (PARTITION BY feature_no, x) - 1) / 2 AS mid_rank
    FROM ({FEATURE_VALUES}))
SELECT feature_no, feature, count(DISTINCT x) AS distinct_values,
       (sum(mid_rank * churned) - sum(churned) * (sum(churned) + 1) / 2)
           / nullif(sum(churned) * sum(1 - churned), 0) AS roc_auc
FROM ranked GROUP BY feature_no, feature
"""

FEATURE_DRIFT_SQL = f"""
WITH training AS ({FEATURE_VALUES}),
scoring AS (
    SELECT feature_no, features[feature_no + 1] AS x
    FROM ({SCORING_FEATURES_SQL}), ({FEATURE_SCHEMA_SQL})),
sides AS (
    SELECT *, list_distinct([trained[(len(trained) * j + 9) // 10] FOR j IN range(1, 10)]) AS edges
    FROM (SELECT feature_no, feature, list(x ORDER BY x) AS trained FROM training GROUP BY ALL)
    JOIN (SELECT feature_no, list(x) AS scored FROM scoring GROUP BY ALL) USING (feature_no)),
binned AS (
    SELECT feature_no, feature, len(edges) + 1 AS bins,
           list_avg(trained) AS train_mean, list_avg(scored) AS score_mean,
           [len([e FOR e IN edges IF e < x]) FOR x IN trained] AS train_bins,
           [len([e FOR e IN edges IF e < x]) FOR x IN scored] AS score_bins
    FROM sides),
shares AS (
    SELECT *,
           (len([b FOR b IN train_bins IF b = bin]) + 0.5) / (len(train_bins) + 0.5 * bins) AS p,
           (len([b FOR b IN score_bins IF b = bin]) + 0.5) / (len(score_bins) + 0.5 * bins) AS q
    FROM (SELECT *, unnest(range(bins)) AS bin FROM binned))
SELECT feature_no, feature, bins::INT AS bins, train_mean, score_mean,
       sum((q - p) * ln(q / p)) AS psi
FROM shares GROUP BY ALL
"""

CHURN_BY_SEGMENT_SQL = f"""
WITH labelled AS (
    SELECT c.contract_type, c.recent_plan_change, c.has_bundled_services,
           f.tickets_last_90_days > 0 AS has_recent_ticket, f.churned, f.total_tickets
    FROM ({CUSTOMER_FEATURES_SQL}) f JOIN crm c USING (row_id))
SELECT grouping(contract_type, recent_plan_change, has_bundled_services, has_recent_ticket)::INT
           AS rolled_up,
       contract_type, recent_plan_change, has_bundled_services, has_recent_ticket,
       count(*) AS customers, sum(churned)::BIGINT AS churners, avg(churned) AS churn_rate,
       avg(total_tickets) AS mean_tickets
FROM labelled
GROUP BY CUBE (contract_type, recent_plan_change, has_bundled_services, has_recent_ticket)
"""

CHURN_BY_TICKET_CATEGORY_SQL = """
WITH flagged AS (
    SELECT k.ticket_category, c.churned,
           EXISTS (SELECT 1 FROM tickets t WHERE t.customerid = c.customerid
                   AND t.ticket_category = k.ticket_category) AS raised
    FROM (SELECT DISTINCT ticket_category FROM tickets WHERE ticket_category IS NOT NULL) k, crm c)
SELECT ticket_category, count(churned) FILTER (raised) AS customers,
       count(*) FILTER (raised AND churned) AS churners,
       avg(churned::INT) FILTER (raised) AS churn_rate,
       avg(churned::INT) FILTER (NOT raised) AS other_churn_rate,
       churn_rate / nullif(other_churn_rate, 0) AS relative_risk
FROM flagged GROUP BY ticket_category
"""

TENURE_SURVIVAL_SQL = """
WITH months AS (
    SELECT contract_type, tenure_months, count(*) AS customers,
           count(*) FILTER (churned) AS churners,
           (sum(count(*)) OVER (PARTITION BY contract_type ORDER BY tenure_months DESC))::BIGINT
               AS at_risk
    FROM crm WHERE churned IS NOT NULL AND tenure_months >= 0 GROUP BY 1, 2)
SELECT *, churners / at_risk AS hazard,
       product(1 - churners / at_risk) OVER (PARTITION BY contract_type ORDER BY tenure_months)
           AS survival
FROM months
"""
