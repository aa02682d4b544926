"""Reference SQL (DuckDB dialect) for the service and logistics reports."""


def _time(column: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({column}, '\d{{4}}-\d{{2}}-\d{{2}}[ T]\d{{2}}:\d{{2}}:\d{{2}}') "
        rf"THEN TRY_CAST(replace({column}, 'T', ' ') AS TIMESTAMP) END"
    )


DELIVERY_LATENESS_BY_STATE_SQL = f"""
WITH kept AS (
    SELECT c.customer_state, o.order_id,
           CAST({_time('o.order_delivered_customer_date')} AS DATE) AS delivered,
           CAST({_time('o.order_estimated_delivery_date')} AS DATE) AS estimated
    FROM stg_orders o JOIN stg_customers c USING (customer_id)
    WHERE o.order_status = 'delivered'
)
SELECT customer_state, count(DISTINCT order_id) AS n_delivered,
       count(DISTINCT order_id) FILTER (WHERE delivered > estimated) AS n_late,
       count(DISTINCT order_id) FILTER (WHERE delivered > estimated) / count(DISTINCT order_id)::DOUBLE AS late_share
FROM kept WHERE delivered IS NOT NULL AND estimated IS NOT NULL GROUP BY customer_state
"""

SELLER_SERVICE_QUALITY_SQL = f"""
WITH sold AS (
    SELECT DISTINCT i.seller_id, i.order_id FROM stg_order_items i WHERE i.order_id IN (SELECT order_id FROM stg_orders)
),
pairs AS (
    SELECT i.seller_id, i.order_id, {_time('o.order_delivered_carrier_date')} AS carrier,
           {_time('i.shipping_limit_date')} AS ship_by
    FROM stg_order_items i JOIN stg_orders o USING (order_id)
),
dispatch AS (
    SELECT seller_id, order_id, bool_or(carrier > ship_by) AS late
    FROM pairs WHERE carrier IS NOT NULL AND ship_by IS NOT NULL GROUP BY ALL
),
scored AS (
    SELECT DISTINCT s.seller_id, r.review_id, r.order_id, r.review_score
    FROM sold s JOIN stg_order_reviews r USING (order_id) WHERE r.review_score IN ('1', '2', '3', '4', '5')
)
SELECT s.seller_id, count(*) AS n_orders,
       count(*) FILTER (WHERE s.order_id IN (SELECT order_id FROM stg_orders WHERE order_status = 'canceled'))
           / count(*)::DOUBLE AS cancel_rate,
       any_value(d.rate) AS late_dispatch_rate,
       coalesce(any_value(v.n), 0) AS n_reviews, any_value(v.mean) AS mean_score
FROM sold s
LEFT JOIN (SELECT seller_id, avg(CAST(late AS INT)) AS rate FROM dispatch GROUP BY seller_id) d USING (seller_id)
LEFT JOIN (SELECT seller_id, count(*) AS n, avg(CAST(review_score AS INT)) AS mean FROM scored GROUP BY seller_id) v
    USING (seller_id)
GROUP BY s.seller_id
"""

FREIGHT_BY_DISTANCE_SQL = f"""
WITH points AS (
    SELECT geolocation_zip_code_prefix AS prefix, TRY_CAST(geolocation_lat AS DOUBLE) AS lat,
           TRY_CAST(geolocation_lng AS DOUBLE) AS lng
    FROM stg_geolocation
),
places AS (SELECT prefix, median(lat) AS lat, median(lng) AS lng FROM points WHERE lat + lng IS NOT NULL GROUP BY prefix),
sales AS (
    SELECT CAST(i.price AS DECIMAL(10,2)) AS price, CAST(i.freight_value AS DECIMAL(10,2)) AS freight,
           epoch({_time('o.order_delivered_customer_date')} - {_time('o.order_purchase_timestamp')}) / 86400 AS days,
           radians(a.lat) AS lat1, radians(b.lat) AS lat2, radians(b.lng - a.lng) AS dlng
    FROM stg_order_items i JOIN stg_orders o USING (order_id) JOIN stg_customers c USING (customer_id)
    JOIN stg_sellers s USING (seller_id)
    LEFT JOIN places a ON a.prefix = s.seller_zip_code_prefix
    LEFT JOIN places b ON b.prefix = c.customer_zip_code_prefix
),
placed AS (
    SELECT *, pow(sin((lat2 - lat1) / 2), 2) + cos(lat1) * cos(lat2) * pow(sin(dlng / 2), 2) AS h FROM sales
)
SELECT CAST(floor(2 * 6371 * asin(sqrt(CASE WHEN h > 1 THEN 1 ELSE h END)) / 100) * 100 AS INT) AS band_km,
       count(*) AS n_items, CAST(sum(price) AS DECIMAL(20,2)) AS total_sales, CAST(sum(freight) AS DECIMAL(20,2)) AS total_freight,
       CAST(sum(freight) AS DOUBLE) / NULLIF(CAST(sum(price) AS DOUBLE), 0) AS freight_ratio, avg(days) AS mean_days
FROM placed GROUP BY band_km
"""
