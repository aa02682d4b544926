"""A small invented staging set with one row per edge case (names, ids and values are made up)."""

from __future__ import annotations

from pyspark.sql import SparkSession

from vitrine.plans.warehouse import Staging
from vitrine.schemas import STAGING_TABLES

ROWS = {
    "customers": (
        ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"],
        [
            ("c1", "u1", "01001", "são paulo", "SP"),
            ("c2", "u1", "20010", "rio de janeiro", "RJ"),
            ("c3", "u2", "30110", "belo horizonte", "MG"),
            ("c4", "u2", "58010", "joão pessoa", "PB"),
            ("c5", "u3", "65010", "são luís", "MA"),
            ("c6", "u4", "79002", "campo grande", "MS"),
            ("c7", "u5", "01002", "são paulo", "SP"),
            ("c8", "u1", "80010", "curitiba", "PR"),
        ],
    ),
    "orders": (
        ["order_id", "customer_id", "order_status", "order_purchase_timestamp"],
        [
            ("o1", "c1", "delivered", "2017-01-10 10:00:00"),
            ("o2", "c2", "delivered", "2017-03-05 09:30:00"),
            ("o3", "c3", "canceled", "2018-01-15 12:00:00"),
            ("o4", "c4", "delivered", "2018-01-15 12:00:00"),
            ("o5", "c5", "unavailable", "2018-12-31 23:59:59"),
            ("o6", "c6", "delivered", "2019-01-01 00:00:00"),
            ("o8", "c8", "shipped", "not-a-date"),
        ],
    ),
    "order_items": (
        ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"],
        [
            ("o1", "1", "p1", "s1", "100.00", "10.00"),
            ("o1", "2", "p2", "s2", "50.00", "25.00"),
            ("o2", "1", "p1", "s1", "19.995", "5.00"),
            ("o3", "1", "p3", "s2", "30.00", "0.00"),
            ("o4", "1", "p2", "s1", "200.00", "20.00"),
            ("o4", "2", "p9", "s1", "7.00", "1.00"),
            ("o4", "3", "p1", "s9", "7.00", "1.00"),
            ("o6", "1", "p1", "s1", "11.00", "1.00"),
            ("o8", "1", "p1", "s1", "13.00", "1.00"),
            ("o9", "1", "p1", "s1", "17.00", "1.00"),
        ],
    ),
    "order_payments": (
        ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"],
        [
            ("o1", "1", "credit_card", "3", "160.00"),
            ("o1", "2", "voucher", "1", "25.00"),
            ("o2", "1", "boleto", "1", "25.00"),
            ("o3", "1", "credit_card", "1", "30.00"),
            ("o5", "1", "boleto", "1", "40.00"),
            ("o6", "1", "credit_card", "2", "12.00"),
        ],
    ),
    "products": (
        ["product_id", "product_category_name"],
        [("p1", "beleza_saude"), ("p2", "sem_traducao"), ("p3", None)],
    ),
    "product_category_name_translation": (
        ["product_category_name", "product_category_name_english"],
        [("beleza_saude", "health_beauty"), ("flores", "flowers")],
    ),
    "sellers": (
        ["seller_id", "seller_city", "seller_state"],
        [("s1", "campinas", "SP"), ("s2", "niterói", "RJ"), ("s3", "recife", "PE")],
    ),
    "order_reviews": (["review_id", "order_id"], []),
    "geolocation": (["geolocation_zip_code_prefix"], []),
}


def staging_from_rows(spark: SparkSession, rows: dict = ROWS) -> Staging:
    tables = {}
    for table, layout in STAGING_TABLES.items():
        given_cols, data = rows[table]
        full = [tuple(dict(zip(given_cols, r)).get(c) for c in layout.column_names) for r in data]
        tables[table] = spark.createDataFrame(full, layout.schema())
    return Staging(**tables)
