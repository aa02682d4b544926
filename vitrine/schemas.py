"""Table descriptions shared by the readers, the DDL, the builders and the checks.

Every staging table mirrors one raw CSV export: nullable text columns with a maximum length
(``None`` means unlimited). The warehouse tables are typed; their text columns carry the
length limits enforced before publishing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TextTable:
    """A staging table: its name and its (column, max length) pairs in declared order."""

    name: str
    columns: tuple[tuple[str, int | None], ...]
    # Free text whose quoted values may hold line breaks. Each file is looked at when it is read,
    # so this only describes the table.
    multi_line: bool = False

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.column_names])

    def ddl(self) -> str:
        parts = []
        for column, length in self.columns:
            parts.append(f"`{column}` {'STRING' if length is None else f'VARCHAR({length})'}")
        return ", ".join(parts)


def _all(length: int, *names: str, **overrides: int | None) -> tuple[tuple[str, int | None], ...]:
    return tuple((n, overrides.get(n, length)) for n in names)


# The nine staging tables with the column lengths of the raw exports. Spellings such as
# "product_name_lenght" are part of the export format and are kept.
STAGING_TABLES: dict[str, TextTable] = {
    t.name: t
    for t in [
        TextTable(
            "customers",
            (
                ("customer_id", 50),
                ("customer_unique_id", 50),
                ("customer_zip_code_prefix", 10),
                ("customer_city", 100),
                ("customer_state", 10),
            ),
        ),
        TextTable(
            "order_items",
            (
                ("order_id", 50),
                ("order_item_id", 10),
                ("product_id", 50),
                ("seller_id", 50),
                ("shipping_limit_date", 50),
                ("price", 50),
                ("freight_value", 50),
            ),
        ),
        TextTable(
            "geolocation",
            _all(
                100,
                "geolocation_zip_code_prefix",
                "geolocation_lat",
                "geolocation_lng",
                "geolocation_city",
                "geolocation_state",
            ),
        ),
        TextTable(
            "orders",
            _all(
                100,
                "order_id",
                "customer_id",
                "order_status",
                "order_purchase_timestamp",
                "order_approved_at",
                "order_delivered_carrier_date",
                "order_delivered_customer_date",
                "order_estimated_delivery_date",
                order_status=50,
            ),
        ),
        TextTable(
            "order_payments",
            _all(
                100,
                "order_id",
                "payment_sequential",
                "payment_type",
                "payment_installments",
                "payment_value",
            ),
        ),
        TextTable(
            "order_reviews",
            _all(
                100,
                "review_id",
                "order_id",
                "review_score",
                "review_comment_title",
                "review_comment_message",
                "review_creation_date",
                "review_answer_timestamp",
                review_comment_message=None,
            ),
            multi_line=True,
        ),
        TextTable(
            "products",
            _all(
                100,
                "product_id",
                "product_category_name",
                "product_name_lenght",
                "product_description_lenght",
                "product_photos_qty",
                "product_weight_g",
                "product_length_cm",
                "product_height_cm",
                "product_width_cm",
            ),
        ),
        TextTable("sellers", _all(100, "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")),
        TextTable(
            "product_category_name_translation",
            _all(100, "product_category_name", "product_category_name_english"),
        ),
    ]
}

STAGING_NAMESPACE = "staging"
WAREHOUSE_NAMESPACE = "warehouse"

# Staging table name -> name of its Parquet export in a staging folder (``<folder>/<name>.parquet``).
STAGING_EXPORT_NAMES: dict[str, str] = {
    "customers": "stg_customers",
    "orders": "stg_orders",
    "order_items": "stg_order_items",
    "order_payments": "stg_order_payments",
    "order_reviews": "stg_order_reviews",
    "products": "stg_products",
    "sellers": "stg_sellers",
    "geolocation": "stg_geolocation",
    "product_category_name_translation": "stg_category_translation",
}

# Default file-to-table map of a raw export folder.
DEFAULT_MANIFEST: dict[str, str] = {f"{name}.csv": name for name in STAGING_TABLES}

# Text lengths of the warehouse columns, checked before the warehouse is published.
WAREHOUSE_TEXT_LENGTHS: dict[str, dict[str, int]] = {
    "dim_customer": {"customer_unique_id": 50, "customer_city": 100, "customer_state": 10},
    "dim_product": {"product_id": 50, "category_pt": 100, "category_en": 100},
    "dim_seller": {"seller_id": 100, "seller_city": 50, "seller_state": 50},
    "fact_sales": {"order_id": 50, "order_status": 50},
    "fact_payments": {"order_id": 50, "payment_type": 50},
}

# Primary key of every warehouse table and the foreign keys of the facts.
WAREHOUSE_KEYS: dict[str, str] = {
    "dim_date": "date_key",
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_seller": "seller_key",
    "fact_sales": "sale_key",
    "fact_payments": "payment_key",
}
FACT_REFERENCES: dict[str, dict[str, str]] = {
    "fact_sales": {
        "customer_key": "dim_customer",
        "product_key": "dim_product",
        "seller_key": "dim_seller",
        "date_key": "dim_date",
    },
    "fact_payments": {"customer_key": "dim_customer", "date_key": "dim_date"},
}

# Column order of the facts as built.
FACT_COLUMNS: dict[str, list[str]] = {
    "fact_sales": [
        "sale_key", "order_id", "order_item_id", "customer_key", "product_key", "seller_key", "date_key",
        "order_status", "price", "freight_value",
    ],
    "fact_payments": [
        "payment_key", "order_id", "payment_sequential", "customer_key", "date_key", "payment_type",
        "payment_installments", "payment_value",
    ],
}

WAREHOUSE_TABLES = ["dim_date", "dim_customer", "dim_product", "dim_seller", "fact_sales", "fact_payments"]

# Default calendar bounds of the date dimension, both included.
DEFAULT_CALENDAR = ("2016-01-01", "2018-12-31")

# Typed warehouse columns that come from text: column -> target type name.
TYPED_COLUMNS: dict[str, str] = {
    "order_item_id": "int",
    "payment_sequential": "int",
    "payment_installments": "int",
    "price": "decimal(10,2)",
    "freight_value": "decimal(10,2)",
    "payment_value": "decimal(10,2)",
    "order_purchase_timestamp": "timestamp",
}
