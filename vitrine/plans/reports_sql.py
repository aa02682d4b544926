"""Reference SQL (DuckDB dialect) for the reports, on top of the warehouse expressions."""

from vitrine.plans.warehouse_sql import WAREHOUSE_CTES

# Fact rows with every dimension attribute the reports slice by.
_SALES = WAREHOUSE_CTES + r""",
s AS (
    SELECT f.*, p.product_id, p.category_en, c.customer_unique_id, c.customer_city, c.customer_state,
           sl.seller_id, sl.seller_state, d.year, d.month,
           (f.order_status = 'delivered') IS TRUE AS is_confirmed
    FROM fact_sales f
    JOIN dim_product p USING (product_key)
    JOIN dim_customer c USING (customer_key)
    JOIN dim_seller sl USING (seller_key)
    JOIN dim_date d USING (date_key)
),
all_sales AS (SELECT sum(price) AS v FROM fact_sales),
months AS (SELECT DISTINCT year, month FROM dim_date)
"""

TOTAL_SALES_SQL = _SALES + """
SELECT CAST(sum(price) AS DECIMAL(20,2)) AS total_sales, CAST(count(*) AS BIGINT) AS n_items FROM s
"""

CONFIRMED_SALES_SQL = _SALES + """
SELECT CAST(coalesce(sum(price) FILTER (WHERE is_confirmed), 0) AS DECIMAL(20,2)) AS confirmed_sales FROM s
"""

SALES_AT_RISK_SQL = _SALES + """
SELECT total_sales, confirmed_sales, CAST(total_sales - confirmed_sales AS DECIMAL(20,2)) AS at_risk,
       CAST(total_sales - confirmed_sales AS DOUBLE) / NULLIF(CAST(total_sales AS DOUBLE), 0) AS at_risk_share
FROM (SELECT CAST(sum(price) AS DECIMAL(20,2)) AS total_sales,
             CAST(coalesce(sum(price) FILTER (WHERE is_confirmed), 0) AS DECIMAL(20,2)) AS confirmed_sales FROM s)
"""

ORDER_STATUS_RATES_SQL = _SALES + """
SELECT n_orders, n_canceled, n_not_delivered,
       n_canceled / NULLIF(n_orders, 0)::DOUBLE AS cancel_rate,
       n_not_delivered / NULLIF(n_orders, 0)::DOUBLE AS not_delivered_rate
FROM (SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders,
             CAST(count(DISTINCT order_id) FILTER (WHERE order_status = 'canceled') AS BIGINT) AS n_canceled,
             CAST(count(DISTINCT order_id) FILTER (WHERE NOT is_confirmed) AS BIGINT) AS n_not_delivered FROM s)
"""

AVERAGE_TICKET_SQL = _SALES + """
SELECT total_sales, n_orders, CAST(total_sales AS DOUBLE) / NULLIF(n_orders, 0) AS average_ticket
FROM (SELECT CAST(sum(price) AS DECIMAL(20,2)) AS total_sales, CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders FROM s)
"""

EXECUTIVE_SUMMARY_SQL = _SALES + """
SELECT total_sales, confirmed_sales, CAST(total_sales - confirmed_sales AS DECIMAL(20,2)) AS at_risk,
       CAST(total_sales - confirmed_sales AS DOUBLE) / NULLIF(CAST(total_sales AS DOUBLE), 0) AS at_risk_share,
       n_orders, CAST(total_sales AS DOUBLE) / NULLIF(n_orders, 0) AS average_ticket,
       n_not_delivered / NULLIF(n_orders, 0)::DOUBLE AS not_delivered_rate,
       total_freight, CAST(total_freight AS DOUBLE) / NULLIF(CAST(total_sales AS DOUBLE), 0) AS freight_ratio
FROM (SELECT CAST(sum(price) AS DECIMAL(20,2)) AS total_sales,
             CAST(coalesce(sum(price) FILTER (WHERE is_confirmed), 0) AS DECIMAL(20,2)) AS confirmed_sales,
             CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders,
             CAST(count(DISTINCT order_id) FILTER (WHERE NOT is_confirmed) AS BIGINT) AS n_not_delivered,
             CAST(sum(freight_value) AS DECIMAL(20,2)) AS total_freight FROM s)
"""

SALES_BY_CATEGORY_SQL = _SALES + """
SELECT category_en, total_sales, CAST(total_sales AS DOUBLE) / (SELECT CAST(v AS DOUBLE) FROM all_sales) AS share,
       n_items, CAST(rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS INT) AS sales_rank
FROM (SELECT category_en, CAST(sum(price) AS DECIMAL(20,2)) AS total_sales, CAST(count(*) AS BIGINT) AS n_items
      FROM s GROUP BY category_en)
"""

TOP_CATEGORY_SHARE_SQL = _SALES + """
SELECT CAST(position AS INT) AS position, category_en, total_sales,
       CAST(cumulative_sales AS DECIMAL(20,2)) AS cumulative_sales,
       CAST(cumulative_sales AS DOUBLE) / (SELECT CAST(v AS DOUBLE) FROM all_sales) AS cumulative_share
FROM (SELECT row_number() OVER (ORDER BY total_sales DESC NULLS LAST, category_en) AS position, category_en, total_sales,
             sum(total_sales) OVER (ORDER BY total_sales DESC NULLS LAST, category_en
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_sales
      FROM (SELECT category_en, CAST(sum(price) AS DECIMAL(20,2)) AS total_sales FROM s GROUP BY category_en))
WHERE position <= 5
"""

TOP_PRODUCTS_SQL = _SALES + """
SELECT CAST(position AS INT) AS position, product_id, category_en, units, total_sales FROM (
    SELECT row_number() OVER (ORDER BY total_sales DESC NULLS LAST, product_id) AS position, *
    FROM (SELECT product_id, min(category_en) AS category_en, CAST(count(*) AS BIGINT) AS units,
                 CAST(sum(price) AS DECIMAL(20,2)) AS total_sales FROM s GROUP BY product_id))
WHERE position <= 10
"""

TOP_CUSTOMERS_SQL = _SALES + """
SELECT CAST(position AS INT) AS position, customer_unique_id, lifetime_sales, n_orders,
       CAST(lifetime_sales AS DOUBLE) / (SELECT CAST(v AS DOUBLE) FROM all_sales) AS share FROM (
    SELECT row_number() OVER (ORDER BY lifetime_sales DESC NULLS LAST, customer_unique_id) AS position, *
    FROM (SELECT customer_unique_id, CAST(sum(price) AS DECIMAL(20,2)) AS lifetime_sales,
                 CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders FROM s GROUP BY customer_key, customer_unique_id))
WHERE position <= 10
"""

SALES_BY_GEOGRAPHY_SQL = _SALES + """
SELECT customer_state, total_sales, CAST(total_sales AS DOUBLE) / (SELECT CAST(v AS DOUBLE) FROM all_sales) AS share,
       CAST(rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS INT) AS sales_rank
FROM (SELECT customer_state, CAST(sum(price) AS DECIMAL(20,2)) AS total_sales FROM s GROUP BY customer_state)
"""

SALES_BY_CITY_SQL = _SALES + """
SELECT customer_state, customer_city, total_sales,
       CAST(total_sales AS DOUBLE) / (SELECT CAST(v AS DOUBLE) FROM all_sales) AS share,
       CAST(rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS INT) AS sales_rank
FROM (SELECT customer_state, customer_city, CAST(sum(price) AS DECIMAL(20,2)) AS total_sales
      FROM s GROUP BY customer_state, customer_city)
"""

FREIGHT_RATIO_SQL = _SALES + """
SELECT 'overall' AS level, CAST(NULL AS VARCHAR) AS category_en, CAST(sum(freight_value) AS DECIMAL(20,2)) AS total_freight,
       CAST(sum(price) AS DECIMAL(20,2)) AS total_sales,
       CAST(sum(freight_value) AS DOUBLE) / NULLIF(CAST(sum(price) AS DOUBLE), 0) AS freight_ratio FROM s
UNION ALL
SELECT 'category', category_en, CAST(sum(freight_value) AS DECIMAL(20,2)), CAST(sum(price) AS DECIMAL(20,2)),
       CAST(sum(freight_value) AS DOUBLE) / NULLIF(CAST(sum(price) AS DOUBLE), 0) FROM s GROUP BY category_en
"""

FREIGHT_RATIO_BY_STATE_SQL = _SALES + """
SELECT customer_state, CAST(sum(freight_value) AS DECIMAL(20,2)) AS total_freight,
       CAST(sum(price) AS DECIMAL(20,2)) AS total_sales,
       CAST(sum(freight_value) AS DOUBLE) / NULLIF(CAST(sum(price) AS DOUBLE), 0) AS freight_ratio,
       CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders
FROM s GROUP BY customer_state
"""

SALES_BY_SELLER_SQL = _SALES + """
SELECT seller_key, seller_id, seller_state, CAST(sum(price) AS DECIMAL(20,2)) AS total_sales,
       CAST(sum(freight_value) AS DECIMAL(20,2)) AS total_freight, CAST(count(*) AS BIGINT) AS n_items,
       CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders,
       CAST(count(DISTINCT order_id) FILTER (WHERE order_status = 'canceled') AS BIGINT) AS n_canceled_orders
FROM s GROUP BY seller_key, seller_id, seller_state
"""

_RISK = """
SELECT {g}, at_risk, total_sales, CAST(at_risk AS DOUBLE) / NULLIF(CAST(total_sales AS DOUBLE), 0) AS risk_rate,
       CAST(at_risk AS DOUBLE) / NULLIF((SELECT CAST(sum(price) FILTER (WHERE NOT is_confirmed) AS DOUBLE) FROM s), 0)
           AS share_of_risk,
       CAST(rank() OVER (ORDER BY at_risk DESC NULLS LAST) AS INT) AS risk_rank
FROM (SELECT {g}, CAST(sum(price) - coalesce(sum(price) FILTER (WHERE is_confirmed), 0) AS DECIMAL(20,2)) AS at_risk,
             CAST(sum(price) AS DECIMAL(20,2)) AS total_sales FROM s GROUP BY {g})
"""
RISK_CONCENTRATION_BY_CATEGORY_SQL = _SALES + _RISK.format(g="category_en")
RISK_CONCENTRATION_BY_SELLER_SQL = _SALES + _RISK.format(g="seller_id")

SALES_TREND_SQL = _SALES + """
SELECT m.year, m.month, CAST(coalesce(t.total_sales, 0) AS DECIMAL(20,2)) AS total_sales,
       CAST(coalesce(t.n_orders, 0) AS BIGINT) AS n_orders
FROM months m LEFT JOIN (SELECT year, month, sum(price) AS total_sales, count(DISTINCT order_id) AS n_orders
                         FROM s GROUP BY year, month) t USING (year, month)
"""

TIME_INTELLIGENCE_SQL = _SALES + """,
trend AS (
    SELECT m.year, m.month, CAST(coalesce(t.total_sales, 0) AS DECIMAL(20,2)) AS total_sales
    FROM months m LEFT JOIN (SELECT year, month, sum(price) AS total_sales FROM s GROUP BY year, month) t USING (year, month)
),
w AS (
    SELECT year, month, total_sales,
           lag(total_sales, 1) OVER (ORDER BY year, month) AS prev_month_sales,
           lag(total_sales, 12) OVER (ORDER BY year, month) AS prev_year_sales,
           CAST(sum(total_sales) OVER (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                AS DECIMAL(20,2)) AS ytd_sales
    FROM trend
)
SELECT year, month, total_sales, prev_month_sales,
       CAST(total_sales - prev_month_sales AS DOUBLE) / NULLIF(CAST(prev_month_sales AS DOUBLE), 0) AS mom_change,
       prev_year_sales,
       CAST(total_sales - prev_year_sales AS DOUBLE) / NULLIF(CAST(prev_year_sales AS DOUBLE), 0) AS yoy_change,
       ytd_sales
FROM w
"""

SEASONALITY_SQL = _SALES + """,
kept AS (SELECT year, month, CAST(sum(price) AS DECIMAL(20,2)) AS total_sales FROM s GROUP BY year, month)
SELECT month, CAST(count(*) AS BIGINT) AS n_years, avg(CAST(coalesce(total_sales, 0) AS DOUBLE)) AS mean_sales,
       (SELECT avg(CAST(coalesce(total_sales, 0) AS DOUBLE)) FROM kept) AS overall_mean,
       avg(CAST(coalesce(total_sales, 0) AS DOUBLE)) / (SELECT avg(CAST(coalesce(total_sales, 0) AS DOUBLE)) FROM kept) AS index
FROM kept GROUP BY month
"""

MONTHLY_SALES_BY_STATE_SQL = _SALES + """,
states AS (SELECT DISTINCT customer_state FROM s),
grid AS (SELECT st.customer_state, m.year, m.month FROM states st, months m)
SELECT g.customer_state, g.year, g.month, CAST(coalesce(t.total_sales, 0) AS DECIMAL(20,2)) AS total_sales,
       CAST(coalesce(t.n_orders, 0) AS BIGINT) AS n_orders
FROM grid g LEFT JOIN (SELECT customer_state, year, month, sum(price) AS total_sales,
                              count(DISTINCT order_id) AS n_orders FROM s GROUP BY ALL) t
  ON g.customer_state IS NOT DISTINCT FROM t.customer_state AND g.year = t.year AND g.month = t.month
"""

CATEGORY_MONTH_SALES_SQL = _SALES + """
SELECT category_en, year, month, CAST(sum(price) AS DECIMAL(20,2)) AS total_sales,
       CAST(coalesce(sum(price) FILTER (WHERE is_confirmed), 0) AS DECIMAL(20,2)) AS confirmed_sales,
       CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders
FROM s GROUP BY category_en, year, month
"""

_PAYMENTS = WAREHOUSE_CTES + """,
pm AS (SELECT f.*, d.year, d.month FROM fact_payments f JOIN dim_date d USING (date_key))
"""

PAYMENTS_BY_TYPE_SQL = _PAYMENTS + """
SELECT payment_type, CAST(count(*) AS BIGINT) AS n_payments, CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders,
       CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_value,
       CAST(sum(payment_value) AS DOUBLE) / NULLIF((SELECT CAST(sum(payment_value) AS DOUBLE) FROM pm), 0) AS value_share
FROM pm GROUP BY payment_type
"""

PAYMENTS_BY_INSTALLMENTS_SQL = _PAYMENTS + """
SELECT payment_installments, CAST(count(*) AS BIGINT) AS n_payments, CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_value,
       CAST(sum(payment_value) AS DOUBLE) / NULLIF(count(payment_value), 0) AS mean_value
FROM pm GROUP BY payment_installments
"""

PAYMENT_MIX_BY_MONTH_SQL = _PAYMENTS + """
SELECT year, month, payment_type, CAST(count(*) AS BIGINT) AS n_payments,
       CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_value,
       CAST(sum(payment_value) AS DOUBLE) / NULLIF(CAST(sum(sum(payment_value)) OVER (PARTITION BY year, month) AS DOUBLE), 0)
           AS month_share
FROM pm GROUP BY year, month, payment_type
"""

SALES_VS_PAYMENTS_SQL = WAREHOUSE_CTES + """,
b AS (SELECT order_id, CAST(sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS DECIMAL(20,2)) AS billed
      FROM fact_sales GROUP BY order_id),
p AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(20,2)) AS paid FROM fact_payments GROUP BY order_id)
SELECT coalesce(b.order_id, p.order_id) AS order_id, b.billed, p.paid,
       CAST(p.paid - b.billed AS DECIMAL(21,2)) AS difference
FROM b FULL OUTER JOIN p ON b.order_id = p.order_id
"""

SLICE_MEASURES_BY_STATE_AND_YEAR_SQL = _SALES + """,
ss AS (SELECT customer_state, year, CAST(sum(price) AS DECIMAL(20,2)) AS total_sales,
              CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders FROM s GROUP BY customer_state, year),
pp AS (SELECT c.customer_state, d.year, CAST(count(*) AS BIGINT) AS n_payments,
              CAST(sum(f.payment_value) AS DECIMAL(20,2)) AS total_value
       FROM fact_payments f JOIN dim_customer c USING (customer_key) JOIN dim_date d USING (date_key)
       GROUP BY c.customer_state, d.year)
SELECT coalesce(ss.customer_state, pp.customer_state) AS customer_state, coalesce(ss.year, pp.year) AS year,
       ss.total_sales, ss.n_orders, pp.n_payments, pp.total_value
FROM ss FULL OUTER JOIN pp ON ss.customer_state IS NOT DISTINCT FROM pp.customer_state AND ss.year = pp.year
"""

SALES_BY_WEEKDAY_SQL = _SALES + """
SELECT d.weekday, d.weekday_name, CAST(sum(s.price) AS DECIMAL(20,2)) AS total_sales,
       CAST(count(DISTINCT s.order_id) AS BIGINT) AS n_orders,
       CAST(sum(s.price) AS DOUBLE) / (SELECT CAST(v AS DOUBLE) FROM all_sales) AS share
FROM s JOIN dim_date d USING (date_key) GROUP BY d.weekday, d.weekday_name
"""

SALES_BY_ROUTE_SQL = _SALES + """
SELECT seller_state, customer_state, CAST(sum(price) AS DECIMAL(20,2)) AS total_sales,
       CAST(sum(freight_value) AS DECIMAL(20,2)) AS total_freight,
       CAST(sum(freight_value) AS DOUBLE) / NULLIF(CAST(sum(price) AS DOUBLE), 0) AS freight_ratio,
       CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders
FROM s GROUP BY seller_state, customer_state
"""

SALES_BY_PERIOD_SQL = _SALES + """,
periods AS (
    SELECT date_key, date, unnest(['day', 'quarter', 'year']) AS grain,
           unnest([date, CAST(date_trunc('quarter', date) AS DATE), CAST(date_trunc('year', date) AS DATE)]) AS period_start
    FROM dim_date
)
SELECT grain, period_start, CAST(coalesce(sum(f.price), 0) AS DECIMAL(20,2)) AS total_sales,
       count(DISTINCT f.order_id) AS n_orders
FROM periods LEFT JOIN fact_sales f USING (date_key) GROUP BY grain, period_start
"""

RATIOS_BY_DIMENSION_SQL = _SALES + """,
rows AS (
    SELECT 'category' AS dimension, category_en AS value, * FROM s
    UNION ALL SELECT 'customer_state', customer_state, * FROM s
    UNION ALL SELECT 'seller', seller_id, * FROM s
    UNION ALL SELECT 'month', format('{:04d}-{:02d}', year, month), * FROM s
),
sums AS (
    SELECT dimension, value, CAST(sum(price) AS DECIMAL(20,2)) AS total_sales, count(DISTINCT order_id) AS n_orders,
           coalesce(sum(price) FILTER (WHERE is_confirmed), 0) AS confirmed,
           count(DISTINCT order_id) FILTER (WHERE order_status = 'canceled') AS canceled, sum(freight_value) AS freight
    FROM rows GROUP BY dimension, value
)
SELECT dimension, value, total_sales, n_orders, total_sales::DOUBLE / n_orders AS average_ticket,
       (total_sales - confirmed)::DOUBLE / NULLIF(total_sales::DOUBLE, 0) AS at_risk_share,
       canceled / n_orders::DOUBLE AS cancel_rate, freight::DOUBLE / NULLIF(total_sales::DOUBLE, 0) AS freight_ratio
FROM sums
"""

BILLED_VS_PAID_BY_STATE_MONTH_SQL = _SALES + """,
amounts AS (
    SELECT customer_state, year, month, coalesce(price, 0) + coalesce(freight_value, 0) AS billed, 0 AS paid FROM s
    UNION ALL
    SELECT c.customer_state, d.year, d.month, 0, coalesce(p.payment_value, 0)
    FROM fact_payments p JOIN dim_customer c USING (customer_key) JOIN dim_date d USING (date_key)
)
SELECT customer_state, year, month, CAST(sum(billed) AS DECIMAL(20,2)) AS billed, CAST(sum(paid) AS DECIMAL(20,2)) AS paid,
       CAST(sum(paid) - sum(billed) AS DECIMAL(21,2)) AS difference
FROM amounts GROUP BY customer_state, year, month
"""
