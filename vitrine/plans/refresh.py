"""Incremental refresh: bring a built warehouse up to date with newly staged exports.

Staging only grows (loads append), so the refreshed warehouse must equal a rebuild from the old
and new staging rows together. Dimensions are rebuilt: they are small next to the facts, and
their dense keys shift when a new business key sorts before old ones. For the facts only rows
whose order, product or seller is touched by the new exports are recomputed from staging; every
other fact row is reused as stored, its dimension keys remapped through old-to-new key maps (an
integer join instead of the text joins of a load). The facts are then renumbered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators import add_surrogate_key
from vitrine.plans import warehouse as wh
from vitrine.plans.warehouse import Calendar, Staging, Warehouse


def union_staging(old: Staging, new: Staging) -> Staging:
    """Staging after an append: every table with the new rows added to the old ones."""
    return Staging(**{name: df.unionByName(new.tables()[name]) for name, df in old.tables().items()})


@dataclass
class Touched:
    """Business keys whose fact rows must be recomputed."""

    orders: DataFrame
    products: DataFrame
    sellers: DataFrame


def touched_keys(full: Staging, new: Staging) -> Touched:
    """Orders with new items, payments, exports or buyer records; products with new rows or a new
    translation of their category; sellers with new rows."""
    by_customer = full.orders.join(new.customers.select("customer_id").distinct(), "customer_id", "left_semi")
    orders = (
        new.order_items.select("order_id")
        .unionByName(new.order_payments.select("order_id"))
        .unionByName(new.orders.select("order_id"))
        .unionByName(by_customer.select("order_id"))
        .distinct()
    )
    codes = new.product_category_name_translation.select("product_category_name").distinct()
    products = (
        new.products.select("product_id")
        .unionByName(full.products.join(codes, "product_category_name", "left_semi").select("product_id"))
        .distinct()
    )
    sellers = new.sellers.select("seller_id").distinct()
    return Touched(orders, products, sellers)


def _key_map(old_dim: DataFrame, new_dim: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """old key -> new key for dimension rows equal in ``columns``; identical rows pair up in key order."""
    occurrence = lambda df: df.withColumn(
        "__n", F.row_number().over(Window.partitionBy(*columns).orderBy(key))
    )
    old = occurrence(old_dim.select(key, *columns)).withColumnRenamed(key, f"old_{key}")
    new = occurrence(new_dim.select(key, *columns))
    cond = [old[c].eqNullSafe(new[c]) for c in columns] + [old["__n"] == new["__n"]]
    return old.join(new, cond).select(f"old_{key}", F.col(key).alias(f"new_{key}"))


def _remap(fact: DataFrame, maps: dict[str, DataFrame]) -> DataFrame:
    for key, mapping in maps.items():
        fact = fact.join(mapping, fact[key] == mapping[f"old_{key}"]).drop(key, f"old_{key}").withColumnRenamed(
            f"new_{key}", key
        )
    return fact


def refresh_warehouse(
    old: Warehouse,
    old_staging: Staging,
    new_staging: Staging,
    calendar: Calendar | None = None,
) -> Warehouse:
    """The warehouse a rebuild from ``old_staging`` plus ``new_staging`` would give, reusing the
    fact rows of ``old`` that the new exports do not touch.

    Another calendar than the old one lets other days into the facts, so everything is then rebuilt.
    """
    spark = old.fact_sales.sparkSession
    calendar = calendar or old.calendar
    full = union_staging(old_staging, new_staging)
    if calendar != old.calendar:
        return wh.build_warehouse(spark, full, calendar)
    touched = touched_keys(full, new_staging)

    context = wh.written(wh.order_context(full.orders, full.customers), "order-context")
    dates = wh.dim_date(spark, calendar)
    customers = wh.dim_customer(full.customers, full.orders, context)
    products = wh.dim_product(full.products, full.product_category_name_translation)
    sellers = wh.dim_seller(full.sellers)

    customer_map = old.dim_customer.select(F.col("customer_key").alias("old_customer_key"), "customer_unique_id").join(
        customers.select("customer_unique_id", F.col("customer_key").alias("new_customer_key")), "customer_unique_id"
    ).drop("customer_unique_id")
    product_map = _key_map(old.dim_product, products, "product_key", ["product_id", "category_pt", "category_en"])
    seller_map = _key_map(old.dim_seller, sellers, "seller_key", ["seller_id", "seller_city", "seller_state"])

    # Sales: reuse untouched rows, recompute touched ones from staging.
    old_sales = (
        old.fact_sales.drop("sale_key")
        .join(old.dim_product.select("product_key", "product_id"), "product_key")
        .join(old.dim_seller.select("seller_key", "seller_id"), "seller_key")
    )
    kept_sales = (
        old_sales.join(touched.orders, "order_id", "left_anti")
        .join(touched.products, "product_id", "left_anti")
        .join(touched.sellers, "seller_id", "left_anti")
        .drop("product_id", "seller_id")
    )
    kept_sales = _remap(kept_sales, {"customer_key": customer_map, "product_key": product_map, "seller_key": seller_map})
    touched_items = _touched_items(full.order_items, touched)
    recomputed_sales = wh.fact_sales(
        Staging(**{**full.tables(), "order_items": touched_items}), customers, products, sellers, dates, context
    ).drop("sale_key")
    sales_rows = kept_sales.select(*recomputed_sales.columns).unionByName(recomputed_sales)
    sales = add_surrogate_key(sales_rows, "sale_key", sales_rows.columns)

    # Payments depend on orders only.
    kept_payments = _remap(
        old.fact_payments.drop("payment_key").join(touched.orders, "order_id", "left_anti"),
        {"customer_key": customer_map},
    )
    touched_payments = full.order_payments.join(touched.orders, "order_id", "left_semi")
    recomputed_payments = wh.fact_payments(
        Staging(**{**full.tables(), "order_payments": touched_payments}), customers, dates, context
    ).drop("payment_key")
    payment_rows = kept_payments.select(*recomputed_payments.columns).unionByName(recomputed_payments)
    payments = add_surrogate_key(payment_rows, "payment_key", payment_rows.columns)

    return Warehouse(dates, customers, products, sellers, sales, payments, calendar)


def _touched_items(items: DataFrame, touched: Touched) -> DataFrame:
    """Every staged item, repeats included, whose order, product or seller is touched."""
    columns, marks = items.columns, []
    for keys in (touched.orders, touched.products, touched.sellers):
        (key,) = keys.columns
        marks.append(F.col(f"touched_{key}").isNotNull())
        keys = keys.withColumnRenamed(key, f"touched_{key}")
        items = items.join(keys, items[key] == keys[f"touched_{key}"], "left")
    return items.where(marks[0] | marks[1] | marks[2]).select(*columns)
