"""Reference SQL (DuckDB dialect) for the reports about customers over time."""

from vitrine.plans.warehouse_sql import WAREHOUSE_CTES

CUSTOMER_ADDRESS_HISTORY_SQL = WAREHOUSE_CTES + """,
placed AS (
    SELECT DISTINCT customer_unique_id, purchase_ts, order_id, customer_id, customer_city, customer_state
    FROM ctx WHERE purchase_ts IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN lag(order_id) OVER p IS NULL
                     OR lag(customer_city) OVER p IS DISTINCT FROM customer_city
                     OR lag(customer_state) OVER p IS DISTINCT FROM customer_state THEN 1 ELSE 0 END AS starts
    FROM placed
    WINDOW p AS (PARTITION BY customer_unique_id ORDER BY purchase_ts, order_id, customer_id,
                 customer_city NULLS FIRST, customer_state NULLS FIRST)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY customer_unique_id ORDER BY purchase_ts, order_id, customer_id,
                 customer_city NULLS FIRST, customer_state NULLS FIRST ROWS UNBOUNDED PRECEDING) AS version
    FROM marked
),
versions AS (
    SELECT customer_unique_id, CAST(version AS INT) AS version, any_value(customer_city) AS customer_city,
           any_value(customer_state) AS customer_state, min(purchase_ts) AS valid_from,
           CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders
    FROM numbered GROUP BY ALL
)
SELECT customer_unique_id, version, customer_city, customer_state, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY version) AS valid_to, n_orders
FROM versions
"""

CUSTOMER_COHORT_RETENTION_SQL = WAREHOUSE_CTES + """,
active AS (
    SELECT f.customer_key, date_trunc('month', d.date) AS month, sum(f.price) AS sales
    FROM fact_sales f JOIN dim_date d USING (date_key) GROUP BY ALL
),
joined AS (SELECT *, min(month) OVER (PARTITION BY customer_key) AS cohort FROM active),
sizes AS (SELECT cohort, count(DISTINCT customer_key) AS cohort_size FROM joined GROUP BY cohort),
grid AS (
    SELECT s.cohort, s.cohort_size, m.month, datediff('month', s.cohort, m.month) AS months_since
    FROM sizes s JOIN (SELECT DISTINCT date_trunc('month', date) AS month FROM dim_date) m ON m.month >= s.cohort
)
SELECT CAST(g.cohort AS DATE) AS cohort_month, CAST(g.months_since AS INT) AS months_since, g.cohort_size,
       count(DISTINCT j.customer_key) AS n_active,
       count(DISTINCT j.customer_key) / g.cohort_size::DOUBLE AS retention,
       CAST(coalesce(sum(j.sales), 0) AS DECIMAL(20,2)) AS total_sales
FROM grid g LEFT JOIN joined j ON j.cohort = g.cohort AND j.month = g.month
GROUP BY g.cohort, g.months_since, g.cohort_size
"""
