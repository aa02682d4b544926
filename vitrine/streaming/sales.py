"""Running sales figures from streamed exports, joined to static warehouse dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions import strict_decimal
from vitrine.plans.warehouse import Staging, Warehouse, order_context, written
from vitrine.sources.files import exists, list_dirs

VERSION = "version"


Sides = tuple[DataFrame, DataFrame, DataFrame]


def static_sides(stg: Staging, w: Warehouse, context: DataFrame | None = None) -> Sides:
    """The dated orders (order, purchase date; person in the customer dimension, date in the
    calendar) and the product and seller ids of the dimensions, each written once.

    ``context`` may pass an already computed :func:`order_context` of the same tables.
    """
    ctx = context if context is not None else order_context(stg.orders, stg.customers)
    dated = (
        ctx.select("order_id", "purchase_date", "customer_unique_id")
        .join(w.dim_customer.select("customer_unique_id"), "customer_unique_id")
        # The calendar is bounded by its parameters, so it is broadcast.
        .join(F.broadcast(w.dim_date.select(F.col("date").alias("purchase_date"))), "purchase_date")
        .select("order_id", "purchase_date")
    )
    return (
        written(dated, "stream-dated-orders"),
        written(w.dim_product.select("product_id"), "stream-products"),
        written(w.dim_seller.select("seller_id"), "stream-sellers"),
    )


def daily_sales_rows(items: DataFrame, stg: Staging, w: Warehouse, sides: Sides | None = None) -> DataFrame:
    """Streamed item rows resolved like fact_sales rows: order, buyer, person, calendar day,
    product and seller must all exist; repeats multiply as in the fact."""
    dated, products, sellers = sides or static_sides(stg, w)
    return (
        items.select("order_id", "product_id", "seller_id", "price")
        .join(dated, "order_id")
        .join(products, "product_id")
        .join(sellers, "seller_id")
        .select(F.col("purchase_date").alias("date"), strict_decimal("price", "price").alias("price"))
    )


def start_daily_sales(
    items: DataFrame,
    stg: Staging,
    w: Warehouse,
    checkpoint: str,
    output: str,
    available_now: bool = True,
    sides: Sides | None = None,
) -> StreamingQuery:
    """Keep per-day sales and item counts for streamed items in a written table at ``output``.

    No watermark: an item arriving weeks late still adds to its day. The aggregation state has
    one row per calendar day, a size fixed by the calendar. Each batch writes the complete daily
    table as a new version folder ``<output>/version=<batch id>``; readers take the newest
    finished version, so they never see a half-written table, and a batch replayed after a
    failure rewrites only its own version.

    A restart on the same exports and warehouse may pass the :func:`static_sides` of an earlier start as
    ``sides``, which are otherwise written anew.
    """
    daily = daily_sales_rows(items, stg, w, sides).groupBy("date").agg(
        F.sum("price").cast("decimal(20,2)").alias("total_sales"), F.count(F.lit(1)).alias("n_items")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output.rstrip('/')}/{VERSION}={batch_id:012d}")

    writer = daily.writeStream.outputMode("complete").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.queryName("daily_sales").start()


def read_daily_sales(spark: SparkSession, output: str) -> DataFrame:
    """The newest finished version of the running daily sales table of :func:`start_daily_sales`."""
    finished = [
        name
        for name in list_dirs(spark, output)
        if name.startswith(f"{VERSION}=") and exists(spark, f"{output.rstrip('/')}/{name}/_SUCCESS")
    ]
    if not finished:
        raise FileNotFoundError(f"no finished daily sales table in {output}")
    return spark.read.parquet(f"{output.rstrip('/')}/{max(finished)}").select("date", "total_sales", "n_items")


def start_status_counts(orders: DataFrame, checkpoint: str, output: str, available_now: bool = True) -> StreamingQuery:
    """Count streamed order exports by status and order: each batch's partial counts replace the
    folder ``<output>/batch=<id>``, so the running totals are exact after any restart."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("order_status", "order_id").agg(F.count(F.lit(1)).alias("n_rows"))
        partial.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch={batch_id}")

    writer = orders.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.queryName("order_status_counts").start()


def read_status_counts(spark: SparkSession, output: str) -> DataFrame:
    """Running counts per status: export rows and distinct orders (an order re-exported with
    another status counts under both)."""
    partial = spark.read.parquet(output)
    per_order = partial.groupBy("order_status", "order_id").agg(F.sum("n_rows").alias("n_rows"))
    return per_order.groupBy("order_status").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_orders")
    )
