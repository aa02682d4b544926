"""Reference SQL (DuckDB dialect) for the data-quality checks."""

from vitrine.plans.warehouse_sql import WAREHOUSE_CTES

CHECK_UNIQUE_SQL = """
SELECT 'stg_customers' AS table_name, 'customer_id' AS key_column, customer_id AS key_value, CAST(count(*) AS BIGINT) AS n_rows
FROM stg_customers GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL SELECT 'stg_orders', 'order_id', order_id, count(*) FROM stg_orders GROUP BY order_id
HAVING order_id IS NULL OR count(*) > 1
UNION ALL SELECT 'stg_products', 'product_id', product_id, count(*) FROM stg_products GROUP BY product_id
HAVING product_id IS NULL OR count(*) > 1
UNION ALL SELECT 'stg_sellers', 'seller_id', seller_id, count(*) FROM stg_sellers GROUP BY seller_id
HAVING seller_id IS NULL OR count(*) > 1
UNION ALL SELECT 'stg_category_translation', 'product_category_name', product_category_name, count(*)
FROM stg_category_translation GROUP BY product_category_name HAVING product_category_name IS NULL OR count(*) > 1
"""

_FK = """SELECT '{child}.{ccol}->{parent}.{pcol}' AS relation, c.{ccol} AS key_value, CAST(count(*) AS BIGINT) AS n_rows
FROM {child} c WHERE c.{ccol} IS NULL OR c.{ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)
GROUP BY c.{ccol}"""

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    _FK.format(child=c, ccol=cc, parent=p, pcol=pc)
    for c, cc, p, pc in [
        ("stg_order_items", "order_id", "stg_orders", "order_id"),
        ("stg_order_items", "product_id", "stg_products", "product_id"),
        ("stg_order_items", "seller_id", "stg_sellers", "seller_id"),
        ("stg_order_payments", "order_id", "stg_orders", "order_id"),
        ("stg_order_reviews", "order_id", "stg_orders", "order_id"),
        ("stg_orders", "customer_id", "stg_customers", "customer_id"),
    ]
)

CATEGORY_COVERAGE_SQL = """
WITH codes AS (SELECT DISTINCT product_category_name AS c FROM stg_products WHERE product_category_name IS NOT NULL),
known AS (SELECT DISTINCT product_category_name AS c FROM stg_category_translation)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM stg_products WHERE product_category_name IS NULL) AS products_without_category,
       (SELECT CAST(count(*) AS BIGINT) FROM codes) AS n_categories,
       (SELECT CAST(count(*) AS BIGINT) FROM codes WHERE c NOT IN (SELECT c FROM known)) AS categories_without_translation,
       (SELECT CAST(count(*) AS BIGINT) FROM known WHERE c NOT IN (SELECT c FROM codes)) AS unused_translations
"""

GRAIN_PROFILE_SQL = """
WITH i AS (SELECT order_id, count(*) AS n FROM stg_order_items GROUP BY order_id),
p AS (SELECT order_id, count(*) AS n FROM stg_order_payments GROUP BY order_id)
SELECT CAST(coalesce(i.n, 0) AS BIGINT) AS n_items, CAST(coalesce(p.n, 0) AS BIGINT) AS n_payments,
       CAST(count(*) AS BIGINT) AS n_orders
FROM i FULL OUTER JOIN p ON i.order_id = p.order_id GROUP BY ALL
"""

CUSTOMER_IDENTITY_PROFILE_SQL = """
SELECT customer_unique_id, CAST(count(DISTINCT customer_id) AS BIGINT) AS n_customer_ids,
       CAST(count(DISTINCT (coalesce(customer_zip_code_prefix, chr(0)) || chr(1) || coalesce(customer_city, chr(0)) || chr(1) ||
                            coalesce(customer_state, chr(0)) || chr(1) ||
                            CAST(customer_zip_code_prefix IS NULL AS VARCHAR) || CAST(customer_city IS NULL AS VARCHAR) ||
                            CAST(customer_state IS NULL AS VARCHAR))) AS BIGINT) AS n_addresses
FROM stg_customers WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
HAVING count(DISTINCT customer_id) > 1 OR n_addresses > 1
"""

CHECK_ROW_COUNTS_SQL = WAREHOUSE_CTES + """
SELECT table_name, source_count, warehouse_count, source_count = warehouse_count AS matches FROM (
    SELECT 'dim_date' AS table_name, CAST(1096 AS BIGINT) AS source_count, (SELECT count(*) FROM dim_date) AS warehouse_count
    UNION ALL SELECT 'dim_customer', (SELECT count(DISTINCT customer_unique_id) FROM stg_customers), (SELECT count(*) FROM dim_customer)
    UNION ALL SELECT 'dim_product', (SELECT count(*) FROM stg_products), (SELECT count(*) FROM dim_product)
    UNION ALL SELECT 'dim_seller', (SELECT count(*) FROM stg_sellers), (SELECT count(*) FROM dim_seller)
    UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM stg_order_items), (SELECT count(*) FROM fact_sales)
    UNION ALL SELECT 'fact_payments', (SELECT count(*) FROM stg_order_payments), (SELECT count(*) FROM fact_payments)
)
"""

AUDIT_FACT_LOAD_SQL = WAREHOUSE_CTES + r""",
ord_stage AS (
    SELECT o.order_id, max(CASE WHEN c.customer_id IS NULL THEN 1 WHEN o.purchase_ts IS NULL THEN 2
                                WHEN CAST(o.purchase_ts AS DATE) NOT BETWEEN DATE '2016-01-01' AND DATE '2018-12-31' THEN 3
                                ELSE 4 END) AS stage
    FROM orders_t o LEFT JOIN (SELECT DISTINCT customer_id FROM stg_customers) c ON o.customer_id = c.customer_id
    GROUP BY o.order_id
),
item_reason AS (
    SELECT CASE WHEN s.stage IS NULL THEN 'order' WHEN s.stage = 1 THEN 'customer' WHEN s.stage = 2 THEN 'timestamp'
                WHEN s.stage = 3 THEN 'calendar'
                WHEN i.product_id NOT IN (SELECT product_id FROM stg_products) THEN 'product'
                WHEN i.seller_id NOT IN (SELECT seller_id FROM stg_sellers) THEN 'seller'
                ELSE 'loaded' END AS reason
    FROM stg_order_items i LEFT JOIN ord_stage s ON i.order_id = s.order_id
),
pay_reason AS (
    SELECT CASE WHEN s.stage IS NULL THEN 'order' WHEN s.stage = 1 THEN 'customer' WHEN s.stage = 2 THEN 'timestamp'
                WHEN s.stage = 3 THEN 'calendar' ELSE 'loaded' END AS reason
    FROM stg_order_payments p LEFT JOIN ord_stage s ON p.order_id = s.order_id
)
SELECT 'fact_sales' AS fact_name, reason, CAST(count(*) AS BIGINT) AS n_rows FROM item_reason GROUP BY reason
UNION ALL
SELECT 'fact_sales', 'extra', (SELECT count(*) FROM fact_sales) - (SELECT count(*) FROM item_reason WHERE reason = 'loaded')
WHERE (SELECT count(*) FROM fact_sales) > (SELECT count(*) FROM item_reason WHERE reason = 'loaded')
UNION ALL
SELECT 'fact_payments', reason, CAST(count(*) AS BIGINT) FROM pay_reason GROUP BY reason
UNION ALL
SELECT 'fact_payments', 'extra', (SELECT count(*) FROM fact_payments) - (SELECT count(*) FROM pay_reason WHERE reason = 'loaded')
WHERE (SELECT count(*) FROM fact_payments) > (SELECT count(*) FROM pay_reason WHERE reason = 'loaded')
"""
