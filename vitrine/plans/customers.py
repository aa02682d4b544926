"""Customers over time: where they lived when they bought, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators import number_runs
from vitrine.plans.measures import MONEY, money, ratio
from vitrine.plans.warehouse import Warehouse, order_context


def customer_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each person's successive addresses with the time from which and until which each held.

    An address is known from the orders placed with it, in purchase order (ties by order, then by
    customer record). It lasts until the first order with another city or state, in exact text, so a
    return to an old address is a new version. Orders without a readable purchase time tell nothing.
    """
    address = ["customer_city", "customer_state"]
    placed = order_context(orders, customers).where(F.col("purchase_ts").isNotNull())
    placed = placed.select("customer_unique_id", "purchase_ts", "order_id", "customer_id", *address).distinct()
    runs = number_runs(placed, ["customer_unique_id"], ["purchase_ts", "order_id", "customer_id", *address], address)
    versions = runs.groupBy("run", "customer_unique_id", *address).agg(
        F.min("purchase_ts").alias("valid_from"), F.count_distinct("order_id").alias("n_orders")
    )
    # Runs are numbered through, so the next version of a person is the next number.
    first = versions.groupBy("customer_unique_id").agg(F.min("run").alias("first"), F.max("run").alias("last"))
    following = versions.select((F.col("run") - 1).alias("run"), F.col("valid_from").alias("next_from"))
    return (
        versions.join(first, "customer_unique_id")
        .join(following, "run", "left")
        .select(
            "customer_unique_id",
            (F.col("run") - F.col("first") + 1).cast("int").alias("version"),
            *address,
            "valid_from",
            F.when(F.col("run") < F.col("last"), F.col("next_from")).alias("valid_to"),
            "n_orders",
        )
    )


def customer_cohort_retention(w: Warehouse) -> DataFrame:
    """Of the persons who first bought in a month, how many buy in each later month of the calendar,
    and for how much. Months without purchases are included."""
    months = w.dim_date.select("date_key", (F.col("year") * 12 + F.col("month") - 1).alias("month"))
    active = w.fact_sales.join(F.broadcast(months), "date_key").groupBy("customer_key", "month").agg(F.sum("price").alias("sales"))
    # One row per person and calendar month: the window of a person is never longer than the calendar.
    joined = F.min("month").over(Window.partitionBy("customer_key"))
    counted = active.withColumn("cohort", joined).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("n_active"), money(F.sum("sales")).alias("total_sales")
    )
    last = w.calendar.end.year * 12 + w.calendar.end.month - 1
    series = F.collect_list(F.struct("month", "n_active", "total_sales"))
    cohorts = counted.groupBy("cohort").agg(F.map_from_entries(F.transform(series, lambda m: F.struct(m["month"], m))).alias("by_month"))
    grid = cohorts.select("*", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("cohort"))).alias("months_since"))
    cell = F.try_element_at("by_month", F.col("cohort") + F.col("months_since"))
    size = F.try_element_at("by_month", F.col("cohort"))["n_active"]
    n_active = F.coalesce(cell["n_active"], F.lit(0)).cast("bigint")
    return grid.select(
        F.make_date(F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        "months_since",
        size.alias("cohort_size"),
        n_active.alias("n_active"),
        ratio(n_active, size).alias("retention"),
        F.coalesce(cell["total_sales"], F.lit(0).cast(MONEY)).alias("total_sales"),
    )
