"""Staging to warehouse: the date, customer, product and seller dimensions and two facts.

Sales are at order-item grain and payments at payment grain; both share the customer and date
dimensions and are never joined to each other row to row. Business keys are replaced by dense
surrogate keys numbered in business-key order, so a rebuild from the same staging gives the same
tables. Joins are exact text equi-joins; like the inner joins of a warehouse load, rows whose
order, customer, timestamp, date, product or seller finds no partner drop silently (see
:mod:`vitrine.plans.quality` for the accounting of every staged row).
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import fallback, iso_timestamp, month_name, strict_decimal, strict_int, weekday_name
from vitrine.operators import add_surrogate_key, broadcast_if_small, date_series, latest_per_key
from vitrine.operators.calendar import as_date
from vitrine.schemas import DEFAULT_CALENDAR, FACT_COLUMNS, STAGING_EXPORT_NAMES, WAREHOUSE_TABLES
from vitrine.session import scratch_path
from vitrine.sources.versions import current_version


@dataclass
class Staging:
    """The nine staging tables, all columns text."""

    customers: DataFrame
    orders: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame
    products: DataFrame
    sellers: DataFrame
    geolocation: DataFrame
    product_category_name_translation: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def read_staging(spark: SparkSession, folder: str) -> Staging:
    """Staging tables exported as Parquet, ``<folder>/stg_<name>.parquet``."""
    folder = folder.rstrip("/")
    return Staging(**{t: spark.read.parquet(f"{folder}/{f}.parquet") for t, f in STAGING_EXPORT_NAMES.items()})


def read_staging_catalog(spark: SparkSession, namespace: str = "staging") -> Staging:
    """Staging tables registered in the catalog under ``namespace``."""
    return Staging(**{t: spark.table(f"{namespace}.{t}") for t in STAGING_EXPORT_NAMES})


@dataclass(frozen=True)
class Calendar:
    start: dt.date
    end: dt.date

    @classmethod
    def of(cls, start: str | dt.date = DEFAULT_CALENDAR[0], end: str | dt.date = DEFAULT_CALENDAR[1]) -> "Calendar":
        first, last = as_date(start), as_date(end)
        if first > last:
            raise ValueError(f"calendar start {first} is after its end {last}")
        return cls(first, last)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1


# ---------------------------------------------------------------------------------------------
# Typed staging views
# ---------------------------------------------------------------------------------------------


def typed_orders(orders: DataFrame) -> DataFrame:
    """Orders with their five timestamps parsed leniently (non-ISO text is NULL) and the purchase date."""
    purchase = iso_timestamp("order_purchase_timestamp")
    return orders.select(
        "order_id",
        "customer_id",
        "order_status",
        purchase.alias("purchase_ts"),
        iso_timestamp("order_approved_at").alias("approved_ts"),
        iso_timestamp("order_delivered_carrier_date").alias("carrier_ts"),
        iso_timestamp("order_delivered_customer_date").alias("delivered_ts"),
        iso_timestamp("order_estimated_delivery_date").alias("estimated_ts"),
        F.to_date(purchase).alias("purchase_date"),
    )


def typed_order_items(items: DataFrame) -> DataFrame:
    """Order items with strict integer and money types: bad numeric text stops the job."""
    return items.select(
        "order_id",
        strict_int("order_item_id", "order_item_id").alias("order_item_id"),
        "product_id",
        "seller_id",
        iso_timestamp("shipping_limit_date").alias("shipping_limit_ts"),
        strict_decimal("price", "price").alias("price"),
        strict_decimal("freight_value", "freight_value").alias("freight_value"),
    )


def order_context(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order paired with its buyer record on exact ``customer_id``: one row per pair."""
    typed = orders.select(
        "order_id",
        "customer_id",
        "order_status",
        iso_timestamp("order_purchase_timestamp").alias("purchase_ts"),
    ).withColumn("purchase_date", F.to_date("purchase_ts"))
    buyers = customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    return typed.join(buyers, "customer_id", "inner")


def latest_order_per_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each person's most recent order across all their customer records.

    Latest purchase time first, unparsable times last, ties to the greater ``order_id``.
    ``n_orders`` counts the distinct orders paired with the person.
    """
    ctx = order_context(orders, customers)
    per_order = ctx.groupBy("customer_unique_id", "order_id").agg(F.max("purchase_ts").alias("purchase_ts"))
    latest = F.max(F.struct(F.col("purchase_ts").isNotNull(), "purchase_ts", "order_id")).alias("latest")
    people = per_order.groupBy("customer_unique_id").agg(latest, F.count("order_id").alias("n_orders"))
    return people.select("customer_unique_id", "latest.order_id", "latest.purchase_ts", "n_orders")


# ---------------------------------------------------------------------------------------------
# Dimensions
# ---------------------------------------------------------------------------------------------


def dim_date(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Gap-free calendar: one row per day of the bounds, English names, Sunday as weekday 1."""
    days = date_series(spark, calendar.start, calendar.end)
    d = F.col("date")
    return days.select(
        (F.col("day_index") + 1).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.dayofweek(d).alias("weekday"),
        weekday_name(d).alias("weekday_name"),
    )


def dim_customer(customers: DataFrame, orders: DataFrame, context: DataFrame | None = None) -> DataFrame:
    """One row per person with an order, located at the city and state of their latest order.

    Persons are numbered in ``customer_unique_id`` order. Text is kept exactly as staged.
    ``context`` may pass an already computed :func:`order_context` of the same tables.
    """
    ctx = context if context is not None else order_context(orders, customers)
    order = [
        F.col("purchase_ts").isNotNull(),
        F.col("purchase_ts"),
        F.col("order_id"),
        F.col("customer_city"),
        F.col("customer_state"),
    ]
    latest = latest_per_key(ctx, ["customer_unique_id"], order, ["customer_city", "customer_state"])
    return add_surrogate_key(latest, "customer_key", ["customer_unique_id"])


def dim_product(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with a Portuguese category and an English one that falls back to the original,
    then to ``sem_categoria``. No deduplication: a product id staged twice gives two rows.
    """
    codes = translation.select("product_category_name", "product_category_name_english")
    joined = products.select("product_id", "product_category_name").join(
        broadcast_if_small(codes), "product_category_name", "left"
    )
    rows = joined.select(
        "product_id",
        fallback("product_category_name", default="sem_categoria").alias("category_pt"),
        fallback("product_category_name_english", "product_category_name", default="sem_categoria").alias(
            "category_en"
        ),
    )
    return add_surrogate_key(rows, "product_key", ["product_id", "category_pt", "category_en"])


def dim_seller(sellers: DataFrame) -> DataFrame:
    """Every staged seller row (zip dropped). A city over 50 characters stops the job."""
    city = F.col("seller_city")
    rows = sellers.select(
        "seller_id",
        F.when(F.length(city) > 50, F.raise_error(F.concat(F.lit("seller_city longer than 50: "), city)))
        .otherwise(city)
        .cast("string")
        .alias("seller_city"),
        "seller_state",
    )
    return add_surrogate_key(rows, "seller_key", ["seller_id", "seller_city", "seller_state"])


# ---------------------------------------------------------------------------------------------
# Facts
# ---------------------------------------------------------------------------------------------


def _calendar_keys(date_dim: DataFrame) -> DataFrame:
    # The calendar has one row per day of its bounds: a size fixed by the parameters.
    return F.broadcast(date_dim.select(F.col("date").alias("purchase_date"), "date_key"))


def _dated_orders(
    orders: DataFrame,
    customers: DataFrame,
    customer_dim: DataFrame,
    date_dim: DataFrame,
    context: DataFrame | None = None,
) -> DataFrame:
    ctx = context if context is not None else order_context(orders, customers)
    ctx = ctx.select("order_id", "order_status", "purchase_date", "customer_unique_id")
    people = customer_dim.select("customer_unique_id", "customer_key")
    return ctx.join(people, "customer_unique_id").join(_calendar_keys(date_dim), "purchase_date")


def fact_sales(
    stg: Staging,
    customer_dim: DataFrame,
    product_dim: DataFrame,
    seller_dim: DataFrame,
    date_dim: DataFrame,
    context: DataFrame | None = None,
) -> DataFrame:
    """Sales at order-item grain, all statuses, keyed to the four dimensions.

    Repeats on any side multiply rows, as the equi-joins of a warehouse load do.
    """
    dated = _dated_orders(stg.orders, stg.customers, customer_dim, date_dim, context)
    rows = (
        stg.order_items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
        # Short keys replace the long product and seller ids before the rows move to their orders.
        .join(product_dim.select("product_id", "product_key"), "product_id")
        .join(seller_dim.select("seller_id", "seller_key"), "seller_id")
        .join(dated, "order_id")
        .select(
            "order_id",
            strict_int("order_item_id", "order_item_id").alias("order_item_id"),
            "customer_key",
            "product_key",
            "seller_key",
            "date_key",
            "order_status",
            strict_decimal("price", "price").alias("price"),
            strict_decimal("freight_value", "freight_value").alias("freight_value"),
        )
    )
    return add_surrogate_key(rows, "sale_key", rows.columns)


def fact_payments(
    stg: Staging, customer_dim: DataFrame, date_dim: DataFrame, context: DataFrame | None = None
) -> DataFrame:
    """Payments at payment grain keyed to customer and date; items play no part."""
    dated = _dated_orders(stg.orders, stg.customers, customer_dim, date_dim, context)
    rows = (
        stg.order_payments.select(
            "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"
        )
        .join(dated, "order_id")
        .select(
            "order_id",
            strict_int("payment_sequential", "payment_sequential").alias("payment_sequential"),
            "customer_key",
            "date_key",
            "payment_type",
            strict_int("payment_installments", "payment_installments").alias("payment_installments"),
            strict_decimal("payment_value", "payment_value").alias("payment_value"),
        )
    )
    return add_surrogate_key(rows, "payment_key", rows.columns)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, cutting its lineage."""
    path = scratch_path(df.sparkSession, label)
    # Ids of random letters and digits, most of these tables, take half the room under zstd.
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class Warehouse:
    """The constellation: four dimensions and two facts of different grain."""

    dim_date: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_seller: DataFrame
    fact_sales: DataFrame
    fact_payments: DataFrame
    calendar: Calendar
    #: The stored :func:`order_context` that the tables were built from, if they were built here.
    orders_with_buyers: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in WAREHOUSE_TABLES}


def _built_once(build: Callable[[WarehouseBuild], DataFrame]) -> property:
    """A table that is built when it is first read, and only once."""

    def table(self: WarehouseBuild) -> DataFrame:
        with self._lock:
            if build.__name__ not in self._built:
                self._built[build.__name__] = build(self)
            return self._built[build.__name__]

    def replace(self: WarehouseBuild, df: DataFrame) -> None:
        self._built[build.__name__] = df

    return property(table, replace, doc=build.__doc__)


class WarehouseBuild(Warehouse):
    """The warehouse of some staging tables. Each table is built when it is first read, together with
    the tables that its keys come from: a report on payments builds no sales.

    The order-buyer pairs feed the customer dimension and both facts, so they are written once.
    Each keyed table is written once by its key numbering, so the facts and every later report
    reuse the dimensions without recomputing them.
    """

    def __init__(self, spark: SparkSession, stg: Staging, calendar: Calendar):
        self._spark, self._stg, self.calendar = spark, stg, calendar
        self._built: dict[str, DataFrame] = {}
        self._lock = threading.RLock()

    @_built_once
    def orders_with_buyers(self) -> DataFrame:
        # Once an order is paired with its buyer, the buyer record's id has no further use.
        return written(order_context(self._stg.orders, self._stg.customers).drop("customer_id"), "order-context")

    @_built_once
    def dim_date(self) -> DataFrame:
        return dim_date(self._spark, self.calendar)

    @_built_once
    def dim_customer(self) -> DataFrame:
        return dim_customer(self._stg.customers, self._stg.orders, self.orders_with_buyers)

    @_built_once
    def dim_product(self) -> DataFrame:
        return dim_product(self._stg.products, self._stg.product_category_name_translation)

    @_built_once
    def dim_seller(self) -> DataFrame:
        return dim_seller(self._stg.sellers)

    @_built_once
    def fact_sales(self) -> DataFrame:
        return fact_sales(self._stg, self.dim_customer, self.dim_product, self.dim_seller, self.dim_date, self.orders_with_buyers)

    @_built_once
    def fact_payments(self) -> DataFrame:
        return fact_payments(self._stg, self.dim_customer, self.dim_date, self.orders_with_buyers)


def build_warehouse(spark: SparkSession, stg: Staging, calendar: Calendar | None = None) -> Warehouse:
    """The warehouse of ``stg``; its tables are built as they are read."""
    return WarehouseBuild(spark, stg, calendar or Calendar.of())


def read_warehouse(spark: SparkSession, root: str, calendar: Calendar | None = None) -> Warehouse:
    """The warehouse last published under ``root`` by
    :func:`vitrine.sources.warehouse_store.publish_warehouse`; an error when there is none.

    Its calendar is the stored one unless another is given.
    """
    version = current_version(spark, root)
    tables = {name: spark.read.parquet(f"{version}/{name}") for name in WAREHOUSE_TABLES}
    # A fact stored by date lists date_key last; put every column back in its declared place.
    for name, columns in FACT_COLUMNS.items():
        tables[name] = tables[name].select(*columns)
    if calendar is None:
        first, last = tables["dim_date"].agg(F.min("date"), F.max("date")).first()
        calendar = Calendar.of(first, last)
    return Warehouse(**tables, calendar=calendar)
