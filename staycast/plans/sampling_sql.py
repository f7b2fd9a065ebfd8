"""DuckDB reference queries for the non-random results of :mod:`staycast.plans.sampling`."""

from staycast.plans.features_sql import IS_USABLE, TRAINING_MATRIX_SQL

CLASS_BALANCE_SQL = f"""
WITH classes AS (
    SELECT churned::INT AS churned, count(*) AS c, (sum(count(*)) OVER ())::BIGINT AS n
    FROM crm WHERE {IS_USABLE} GROUP BY crm.churned),
shares AS (SELECT *, (n + 3) // 4 AS t, c * t // n AS whole, c * t % n AS rest FROM classes),
quotas AS (
    SELECT *, whole + (row_number() OVER (ORDER BY rest DESC, churned)
                       <= t - sum(whole) OVER ())::INT AS test_rows
    FROM shares)
SELECT churned, c AS total_rows, c / n AS share, test_rows, c - test_rows AS train_rows,
       max(c - test_rows) OVER () - (c - test_rows) AS synthetic_rows,
       greatest(1, least(5, min(c - test_rows) OVER () - 1))::INT AS k_neighbours
FROM quotas
"""

MINORITY_KNN_SQL = f"""
WITH matrix AS ({TRAINING_MATRIX_SQL}),
minority AS (
    SELECT * FROM matrix
    WHERE churned = (SELECT (2 * sum(churned) <= count(*))::INT FROM matrix))
SELECT row_id,
       (row_number() OVER (PARTITION BY row_id ORDER BY distance, neighbour_row_id))::INT
           AS neighbour_rank,
       neighbour_row_id, distance
FROM (SELECT a.row_id, b.row_id AS neighbour_row_id,
             list_distance(a.features, b.features) AS distance
      FROM minority a JOIN minority b ON a.row_id <> b.row_id)
QUALIFY neighbour_rank <= 5
"""
