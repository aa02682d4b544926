"""Reference SQL (DuckDB dialect) for the warehouse tables, over the staging tables as views
``stg_customers``, ``stg_orders`` and so on. Tests compare the Spark builders with these.
"""

# Shared common table expressions: typed orders, the order-buyer pairs and the four dimensions
# and two facts with the default calendar 2016-01-01 to 2018-12-31.
WAREHOUSE_CTES = r"""
WITH orders_t AS (
    SELECT order_id, customer_id, order_status,
           CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS purchase_ts
    FROM stg_orders
),
ctx AS (
    SELECT o.order_id, o.customer_id, o.order_status, o.purchase_ts, CAST(o.purchase_ts AS DATE) AS purchase_date,
           c.customer_unique_id, c.customer_city, c.customer_state
    FROM orders_t o JOIN stg_customers c ON o.customer_id = c.customer_id
),
dim_date AS (
    SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS date_key, CAST(d AS DATE) AS date,
           CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, monthname(d) AS month_name,
           CAST(quarter(d) AS INT) AS quarter, CAST(dayofweek(d) + 1 AS INT) AS weekday, dayname(d) AS weekday_name
    FROM (SELECT unnest(generate_series(DATE '2016-01-01', DATE '2018-12-31', INTERVAL 1 DAY)) AS d)
),
dim_customer AS (
    SELECT CAST(row_number() OVER (ORDER BY customer_unique_id) AS BIGINT) AS customer_key,
           customer_unique_id, customer_city, customer_state
    FROM (
        SELECT customer_unique_id, customer_city, customer_state,
               row_number() OVER (PARTITION BY customer_unique_id
                                  ORDER BY purchase_ts DESC NULLS LAST, order_id DESC,
                                           customer_city DESC NULLS LAST, customer_state DESC NULLS LAST) AS rn
        FROM ctx
    ) WHERE rn = 1
),
dim_product AS (
    SELECT CAST(row_number() OVER (ORDER BY product_id, category_pt, category_en) AS BIGINT) AS product_key,
           product_id, category_pt, category_en
    FROM (
        SELECT p.product_id,
               coalesce(p.product_category_name, 'sem_categoria') AS category_pt,
               coalesce(t.product_category_name_english, p.product_category_name, 'sem_categoria') AS category_en
        FROM stg_products p LEFT JOIN stg_category_translation t
          ON p.product_category_name = t.product_category_name
    )
),
dim_seller AS (
    SELECT CAST(row_number() OVER (ORDER BY seller_id NULLS FIRST, seller_city NULLS FIRST,
                                            seller_state NULLS FIRST) AS BIGINT) AS seller_key,
           seller_id, seller_city, seller_state
    FROM stg_sellers
),
dated AS (
    SELECT x.order_id, x.order_status, x.purchase_date, dc.customer_key, dd.date_key
    FROM ctx x
    JOIN dim_customer dc ON x.customer_unique_id = dc.customer_unique_id
    JOIN dim_date dd ON x.purchase_date = dd.date
),
sales_rows AS (
    SELECT i.order_id, CAST(i.order_item_id AS INT) AS order_item_id, d.customer_key, p.product_key, s.seller_key,
           d.date_key, d.order_status, CAST(i.price AS DECIMAL(10,2)) AS price,
           CAST(i.freight_value AS DECIMAL(10,2)) AS freight_value
    FROM stg_order_items i
    JOIN dated d ON i.order_id = d.order_id
    JOIN dim_product p ON i.product_id = p.product_id
    JOIN dim_seller s ON i.seller_id = s.seller_id
),
fact_sales AS (
    SELECT CAST(row_number() OVER (ORDER BY order_id, order_item_id NULLS FIRST, customer_key, product_key,
                                            seller_key, date_key, order_status NULLS FIRST, price NULLS FIRST,
                                            freight_value NULLS FIRST) AS BIGINT) AS sale_key, *
    FROM sales_rows
),
payment_rows AS (
    SELECT pm.order_id, CAST(pm.payment_sequential AS INT) AS payment_sequential, d.customer_key, d.date_key,
           pm.payment_type, CAST(pm.payment_installments AS INT) AS payment_installments,
           CAST(pm.payment_value AS DECIMAL(10,2)) AS payment_value
    FROM stg_order_payments pm JOIN dated d ON pm.order_id = d.order_id
),
fact_payments AS (
    SELECT CAST(row_number() OVER (ORDER BY order_id, payment_sequential NULLS FIRST, customer_key, date_key,
                                            payment_type NULLS FIRST, payment_installments NULLS FIRST,
                                            payment_value NULLS FIRST) AS BIGINT) AS payment_key, *
    FROM payment_rows
)
"""

DIM_DATE_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_date"
DIM_CUSTOMER_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_customer"
DIM_PRODUCT_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_product"
DIM_SELLER_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_seller"
FACT_SALES_SQL = WAREHOUSE_CTES + "SELECT * FROM fact_sales"
FACT_PAYMENTS_SQL = WAREHOUSE_CTES + "SELECT * FROM fact_payments"

TYPED_ORDERS_SQL = r"""
SELECT order_id, customer_id, order_status,
       CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
            THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS purchase_ts,
       CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
            THEN TRY_CAST(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) END AS approved_ts,
       CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
            THEN TRY_CAST(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) END AS carrier_ts,
       CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
            THEN TRY_CAST(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS delivered_ts,
       CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
            THEN TRY_CAST(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END AS estimated_ts,
       CAST(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
            THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS DATE) AS purchase_date
FROM stg_orders
"""

TYPED_ORDER_ITEMS_SQL = r"""
SELECT order_id, CAST(order_item_id AS INT) AS order_item_id, product_id, seller_id,
       CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
            THEN TRY_CAST(replace(shipping_limit_date, 'T', ' ') AS TIMESTAMP) END AS shipping_limit_ts,
       CAST(price AS DECIMAL(10,2)) AS price, CAST(freight_value AS DECIMAL(10,2)) AS freight_value
FROM stg_order_items
"""

LATEST_ORDER_PER_PERSON_SQL = WAREHOUSE_CTES + r"""
SELECT customer_unique_id, order_id, purchase_ts, n_orders FROM (
    SELECT customer_unique_id, order_id, purchase_ts,
           row_number() OVER (PARTITION BY customer_unique_id ORDER BY purchase_ts DESC NULLS LAST, order_id DESC) AS rn,
           CAST(count(DISTINCT order_id) OVER (PARTITION BY customer_unique_id) AS BIGINT) AS n_orders
    FROM ctx
) WHERE rn = 1
"""
