"""Dashboard measures, defined once and evaluated for any slice of the warehouse.

Sales is the sum of ``price`` (freight is not sales), NULL prices ignored. A row is confirmed when
its status is exactly ``delivered``; a NULL status is not. Ratios are ratios of sums, and a zero or
NULL denominator gives NULL. Order counts are distinct orders, computed by first aggregating to
(slice, order) grain and then counting, which keeps partial aggregation on both levels instead of
expanding rows for several distinct aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.plans.warehouse import Warehouse

MONEY = "decimal(20,2)"
DELIVERED = "delivered"
CANCELED = "canceled"

# Dimension attribute -> (dimension table, key shared with the facts).
ATTRIBUTE_HOME: dict[str, tuple[str, str]] = {
    **{a: ("dim_product", "product_key") for a in ("product_id", "category_pt", "category_en")},
    **{a: ("dim_customer", "customer_key") for a in ("customer_unique_id", "customer_city", "customer_state")},
    **{a: ("dim_seller", "seller_key") for a in ("seller_id", "seller_city", "seller_state")},
    **{
        a: ("dim_date", "date_key")
        for a in ("date", "year", "month", "month_name", "quarter", "weekday", "weekday_name")
    },
}

PAYMENT_DIMENSIONS = {"dim_customer", "dim_date"}


def confirmed() -> Column:
    """Rows whose status is exactly delivered (a NULL status is not)."""
    return F.col("order_status") == DELIVERED


def not_confirmed() -> Column:
    """Rows that are not confirmed, NULL status included."""
    return F.col("order_status").isNull() | (F.col("order_status") != DELIVERED)


def money(c: Column) -> Column:
    """Cast to the money type of sums, decimal(20,2)."""
    return c.cast(MONEY)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as doubles; NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def with_attributes(w: Warehouse, fact: str, attributes: list[str]) -> DataFrame:
    """Fact rows with the named dimension attributes, joining only the dimensions they live in."""
    rows = getattr(w, fact)
    needed: dict[str, list[str]] = {}
    for a in attributes:
        if a in rows.columns:
            continue
        if a not in ATTRIBUTE_HOME:
            raise ValueError(f"unknown attribute {a!r}")
        dim, _ = ATTRIBUTE_HOME[a]
        if fact == "fact_payments" and dim not in PAYMENT_DIMENSIONS:
            raise ValueError(f"payments have no {dim}: {a!r} cannot slice a payment measure")
        needed.setdefault(dim, []).append(a)
    for dim, cols in needed.items():
        key = ATTRIBUTE_HOME[cols[0]][1]
        table = getattr(w, dim).select(key, *cols)
        if dim == "dim_date":
            table = F.broadcast(table)  # one row per calendar day: bounded by the calendar
        rows = rows.join(table, key)
    return rows


def sales_summary(rows: DataFrame, by: list[str], orders: bool = True) -> DataFrame:
    """Sales measures per ``by`` over fact_sales rows.

    Columns: total_sales, confirmed_sales (0.00 when none), at_risk, total_freight, n_items and,
    when ``orders`` is set, n_orders, n_canceled and n_not_delivered.
    """
    price = F.col("price")
    if not orders:
        agg = rows.groupBy(*by).agg(
            F.sum(price).alias("total_sales"),
            F.sum(F.when(confirmed(), price)).alias("confirmed_raw"),
            F.sum("freight_value").alias("total_freight"),
            F.count(F.lit(1)).alias("n_items"),
        )
    else:
        per_order = rows.groupBy(*by, "order_id").agg(
            F.sum(price).alias("sales"),
            F.sum(F.when(confirmed(), price)).alias("confirmed"),
            F.sum("freight_value").alias("freight"),
            F.count(F.lit(1)).alias("items"),
            F.max((F.col("order_status") == CANCELED).cast("int")).alias("canceled"),
            F.max(not_confirmed().cast("int")).alias("not_delivered"),
        )
        agg = per_order.groupBy(*by).agg(
            money(F.sum("sales")).alias("total_sales"),
            money(F.sum("confirmed")).alias("confirmed_raw"),
            money(F.sum("freight")).alias("total_freight"),
            F.sum("items").cast("bigint").alias("n_items"),
            F.count(F.lit(1)).alias("n_orders"),
            F.coalesce(F.sum("canceled"), F.lit(0)).cast("bigint").alias("n_canceled"),
            F.coalesce(F.sum("not_delivered"), F.lit(0)).cast("bigint").alias("n_not_delivered"),
        )
    confirmed_sales = F.coalesce(F.col("confirmed_raw"), F.lit(0).cast(MONEY))
    return agg.withColumn("confirmed_sales", money(confirmed_sales)).withColumn(
        "at_risk", money(F.col("total_sales") - F.col("confirmed_sales"))
    ).drop("confirmed_raw")


def sliced_sales(w: Warehouse, by: list[str]) -> DataFrame:
    """Sales measures without order counts (total_sales, confirmed_sales, at_risk, total_freight,
    n_items) per ``by``, for any dimension attributes.

    These measures are sums and counts, so the fact is first aggregated per surrogate key of the
    dimensions involved and only then joined to them: the joins see one row per key instead of
    one row per fact row, which for a calendar slice is a few thousand rows at any data size.
    """
    fact = w.fact_sales
    keys = sorted({ATTRIBUTE_HOME[a][1] for a in by if a not in fact.columns})
    own = [a for a in by if a in fact.columns]
    price = F.col("price")
    partial = fact.groupBy(*keys, *own).agg(
        F.sum(price).alias("p_sales"),
        F.sum(F.when(confirmed(), price)).alias("p_confirmed"),
        F.sum("freight_value").alias("p_freight"),
        F.count(F.lit(1)).alias("p_items"),
    )
    for key in keys:
        dim = next(d for d, k in ATTRIBUTE_HOME.values() if k == key)
        attrs = [a for a in by if ATTRIBUTE_HOME.get(a, (None, None))[1] == key and a not in fact.columns]
        table = getattr(w, dim).select(key, *attrs)
        if dim == "dim_date":
            table = F.broadcast(table)  # one row per calendar day: bounded by the calendar
        partial = partial.join(table, key)
    agg = partial.groupBy(*by).agg(
        money(F.sum("p_sales")).alias("total_sales"),
        money(F.sum("p_confirmed")).alias("confirmed_raw"),
        money(F.sum("p_freight")).alias("total_freight"),
        F.sum("p_items").cast("bigint").alias("n_items"),
    )
    confirmed_sales = money(F.coalesce(F.col("confirmed_raw"), F.lit(0).cast(MONEY)))
    return (
        agg.withColumn("confirmed_sales", confirmed_sales)
        .withColumn("at_risk", money(F.col("total_sales") - F.col("confirmed_sales")))
        .drop("confirmed_raw")
    )


def grand_total(rows: DataFrame, value: Column) -> Column:
    """A scalar subquery over all rows: Spark evaluates it once and ships only the value."""
    return rows.select(value).scalar()


# Ratio measure -> the two sums of sales_summary it divides.
RATIO_MEASURES: dict[str, tuple[str, str]] = {
    "average_ticket": ("total_sales", "n_orders"),
    "at_risk_share": ("at_risk", "total_sales"),
    "cancel_rate": ("n_canceled", "n_orders"),
    "not_delivered_rate": ("n_not_delivered", "n_orders"),
    "freight_ratio": ("total_freight", "total_sales"),
}


def with_ratios(sums: DataFrame, names: list[str]) -> DataFrame:
    """Rows of :func:`sales_summary` with the named ratio measures: ratios of sums, never means of ratios."""
    return sums.withColumns({n: ratio(F.col(RATIO_MEASURES[n][0]), F.col(RATIO_MEASURES[n][1])) for n in names})


def breakdowns(rows: DataFrame, by: dict[str, Column], name: str, value: str) -> DataFrame:
    """Sales measures for several breakdowns of the same fact rows, in one aggregation.

    ``by`` maps the label of each breakdown to its grouping value, all of one type. Each fact row
    counts once per breakdown, and orders are counted anew within each value. Rows are combined per
    (breakdown, value, order) before the shuffle.
    """
    values = F.array(*[F.struct(F.lit(label).alias(name), c.alias(value)) for label, c in by.items()])
    sums = ["order_id", "order_status", "price", "freight_value"]
    return sales_summary(rows.select(*sums, F.inline(values)), [name, value])
