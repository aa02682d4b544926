"""Sales and payment reports of the dashboard, each a plan over the warehouse.

Every report is a thin call to the measures of :mod:`vitrine.plans.measures`. Grand totals are
scalar subqueries; rankings use :func:`vitrine.operators.competition_rank`, which never sorts
all groups in one task; top-k lists use ``orderBy().limit()``, which Spark runs as a partial
top-k per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators import competition_rank
from vitrine.plans.measures import (
    MONEY,
    RATIO_MEASURES,
    breakdowns,
    grand_total,
    money,
    not_confirmed,
    ratio,
    sales_summary,
    sliced_sales,
    with_attributes,
    with_ratios,
)
from vitrine.plans.warehouse import Calendar, Warehouse
from vitrine.session import stored

# ---------------------------------------------------------------------------------------------
# Headline measures
# ---------------------------------------------------------------------------------------------


def total_sales(w: Warehouse) -> DataFrame:
    """Sales over all statuses and the fact rows counted."""
    return sales_summary(w.fact_sales, [], orders=False).select("total_sales", "n_items")


def confirmed_sales(w: Warehouse) -> DataFrame:
    """Sales of delivered rows only."""
    return sales_summary(w.fact_sales, [], orders=False).select("confirmed_sales")


def sales_at_risk(w: Warehouse) -> DataFrame:
    """Sales not (yet) delivered and their share of all sales."""
    s = sales_summary(w.fact_sales, [], orders=False)
    return s.select(
        "total_sales", "confirmed_sales", "at_risk", ratio(F.col("at_risk"), F.col("total_sales")).alias("at_risk_share")
    )


def order_status_rates(w: Warehouse) -> DataFrame:
    """Share of orders cancelled and share not delivered, among the orders of the sales fact."""
    s = sales_summary(w.fact_sales, [])
    return s.select(
        "n_orders",
        "n_canceled",
        "n_not_delivered",
        ratio(F.col("n_canceled"), F.col("n_orders")).alias("cancel_rate"),
        ratio(F.col("n_not_delivered"), F.col("n_orders")).alias("not_delivered_rate"),
    )


def average_ticket(w: Warehouse) -> DataFrame:
    """Sales per order, not per item."""
    s = sales_summary(w.fact_sales, [])
    return s.select("total_sales", "n_orders", ratio(F.col("total_sales"), F.col("n_orders")).alias("average_ticket"))


def executive_summary(w: Warehouse) -> DataFrame:
    """The headline measures in one row."""
    s = sales_summary(w.fact_sales, [])
    return s.select(
        "total_sales",
        "confirmed_sales",
        "at_risk",
        ratio(F.col("at_risk"), F.col("total_sales")).alias("at_risk_share"),
        "n_orders",
        ratio(F.col("total_sales"), F.col("n_orders")).alias("average_ticket"),
        ratio(F.col("n_not_delivered"), F.col("n_orders")).alias("not_delivered_rate"),
        "total_freight",
        ratio(F.col("total_freight"), F.col("total_sales")).alias("freight_ratio"),
    )


# ---------------------------------------------------------------------------------------------
# Breakdowns and rankings
# ---------------------------------------------------------------------------------------------


def _all_sales(w: Warehouse) -> Column:
    return grand_total(w.fact_sales, F.sum("price"))


def sales_by_category(w: Warehouse) -> DataFrame:
    """Sales, share and rank per English category; fallback labels are ordinary groups."""
    s = sliced_sales(w, ["category_en"]).select(
        "category_en", "total_sales", ratio(F.col("total_sales"), _all_sales(w)).alias("share"), "n_items"
    )
    return competition_rank(s, "total_sales", "sales_rank")


def top_category_share(w: Warehouse, n: int = 5) -> DataFrame:
    """The n best-selling categories with their running combined share of all sales."""
    s = sliced_sales(w, ["category_en"])
    top = s.orderBy(F.col("total_sales").desc_nulls_last(), F.col("category_en").asc()).limit(n)
    # At most n rows: a window over them is a single small partition by construction.
    order = Window.orderBy(F.col("total_sales").desc_nulls_last(), F.col("category_en").asc())
    running = money(F.sum("total_sales").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return top.select(
        F.row_number().over(order).alias("position"),
        "category_en",
        "total_sales",
        running.alias("cumulative_sales"),
    ).withColumn("cumulative_share", ratio(F.col("cumulative_sales"), _all_sales(w)))


def top_products(w: Warehouse, n: int = 10) -> DataFrame:
    """Best-selling products by id, with category (the smallest when several) and units."""
    # Units and sales per product key first, so the product join sees one row per key.
    s = (
        sliced_sales(w, ["product_id", "category_en"])
        .groupBy("product_id")
        .agg(
            F.min("category_en").alias("category_en"),
            F.sum("n_items").cast("bigint").alias("units"),
            money(F.sum("total_sales")).alias("total_sales"),
        )
    )
    top = s.orderBy(F.col("total_sales").desc_nulls_last(), F.col("product_id").asc()).limit(n)
    order = Window.orderBy(F.col("total_sales").desc_nulls_last(), F.col("product_id").asc())
    return top.select(F.row_number().over(order).alias("position"), "product_id", "category_en", "units", "total_sales")


def top_customers(w: Warehouse, n: int = 10) -> DataFrame:
    """Persons with the highest lifetime spend over all statuses, and their share of all sales.

    Spend is summed per customer key; only the n best keys are looked up in the customer
    dimension (ties broken by person id, so the lookup joins the tied candidates only).
    """
    s = sales_summary(w.fact_sales, ["customer_key"], orders=False).select("customer_key", money(F.col("total_sales")).alias("total_sales"))
    people = w.dim_customer.select("customer_key", "customer_unique_id")
    # Keys whose spend reaches the n-th best spend: at most n plus the ties at the boundary.
    order = [F.col("total_sales").desc_nulls_last(), F.col("customer_unique_id").asc()]
    threshold = s.orderBy(F.col("total_sales").desc_nulls_last()).limit(n).select(F.min("total_sales")).scalar()
    candidates = s.where(F.col("total_sales").isNull() | (F.col("total_sales") >= threshold) | threshold.isNull())
    top = stored(candidates.join(people, "customer_key").orderBy(*order).limit(n), "top-customers")
    # Orders are counted for these n persons alone.
    orders = w.fact_sales.join(F.broadcast(top.select("customer_key")), "customer_key", "left_semi")
    orders = orders.groupBy("customer_key").agg(F.count_distinct("order_id").alias("n_orders"))
    return top.join(orders, "customer_key").select(
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        "customer_unique_id",
        F.col("total_sales").alias("lifetime_sales"),
        "n_orders",
        ratio(F.col("total_sales"), _all_sales(w)).alias("share"),
    )


def sales_by_geography(w: Warehouse) -> DataFrame:
    """Sales, share and rank per customer state; a person's sales follow their latest address."""
    s = sliced_sales(w, ["customer_state"]).select(
        "customer_state", "total_sales", ratio(F.col("total_sales"), _all_sales(w)).alias("share")
    )
    return competition_rank(s, "total_sales", "sales_rank")


def sales_by_city(w: Warehouse) -> DataFrame:
    """Sales, share and rank per (state, city) of the latest address, spellings kept apart."""
    s = sliced_sales(w, ["customer_state", "customer_city"]).select(
        "customer_state", "customer_city", "total_sales", ratio(F.col("total_sales"), _all_sales(w)).alias("share")
    )
    return competition_rank(s, "total_sales", "sales_rank")


def freight_ratio(w: Warehouse) -> DataFrame:
    """Freight as a share of sales: one overall row and one row per English category."""
    sums = [money(F.sum(c)).alias(c) for c in ("total_freight", "total_sales")]
    per_category = sliced_sales(w, ["category_en"]).groupBy("category_en").agg(*sums)
    # A global aggregate has its row even when there are no sales.
    overall = per_category.agg(*sums).select(F.lit("overall").alias("level"), F.lit(None).cast("string").alias("category_en"), "*")
    s = overall.unionByName(per_category.select(F.lit("category").alias("level"), "*"))
    return s.select(
        "level",
        "category_en",
        "total_freight",
        "total_sales",
        ratio(F.col("total_freight"), F.col("total_sales")).alias("freight_ratio"),
    )


def freight_ratio_by_state(w: Warehouse) -> DataFrame:
    """Freight as a share of sales per customer state (latest address)."""
    rows = with_attributes(w, "fact_sales", ["customer_state"])
    s = sales_summary(rows, ["customer_state"])
    return s.select(
        "customer_state",
        "total_freight",
        "total_sales",
        ratio(F.col("total_freight"), F.col("total_sales")).alias("freight_ratio"),
        "n_orders",
    )


def sales_by_seller(w: Warehouse) -> DataFrame:
    """Sales, freight, items, orders and cancelled orders per seller row of the dimension."""
    # Measures per seller key first; the dimension then adds id and state to one row per key.
    s = sales_summary(w.fact_sales, ["seller_key"]).join(
        w.dim_seller.select("seller_key", "seller_id", "seller_state"), "seller_key"
    )
    return s.select(
        "seller_key",
        "seller_id",
        "seller_state",
        "total_sales",
        "total_freight",
        "n_items",
        "n_orders",
        F.col("n_canceled").alias("n_canceled_orders"),
    )


def _risk_by(w: Warehouse, attribute: str) -> DataFrame:
    s = sliced_sales(w, [attribute])
    all_risk = grand_total(
        w.fact_sales,
        F.coalesce(F.sum(F.when(not_confirmed(), F.col("price"))), F.lit(0).cast(MONEY)),
    )
    out = s.select(
        attribute,
        "at_risk",
        "total_sales",
        ratio(F.col("at_risk"), F.col("total_sales")).alias("risk_rate"),
        ratio(F.col("at_risk"), all_risk).alias("share_of_risk"),
    )
    return competition_rank(out, "at_risk", "risk_rank")


def risk_concentration_by_category(w: Warehouse) -> DataFrame:
    """Which English categories hold the undelivered sales."""
    return _risk_by(w, "category_en")


def risk_concentration_by_seller(w: Warehouse) -> DataFrame:
    """Which sellers (by id; repeated seller rows are one group) hold the undelivered sales."""
    return _risk_by(w, "seller_id")


# ---------------------------------------------------------------------------------------------
# Periods
# ---------------------------------------------------------------------------------------------


def calendar_months(spark, calendar: Calendar) -> DataFrame:
    """One row per (year, month) of the calendar: at most 12 per calendar year, from its bounds."""
    return spark.range(1).select(F.explode(_month_literals(calendar)).alias("m")).select("m.year", "m.month")


def _month_literals(calendar: Calendar) -> Column:
    months = []
    y, m = calendar.start.year, calendar.start.month
    while (y, m) <= (calendar.end.year, calendar.end.month):
        months.append(F.struct(F.lit(y).alias("year"), F.lit(m).alias("month")))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return F.array(*months)


def sales_trend(w: Warehouse) -> DataFrame:
    """Monthly sales over the whole calendar, months without sales as zero."""
    rows = with_attributes(w, "fact_sales", ["year", "month"])
    s = sales_summary(rows, ["year", "month"]).select("year", "month", "total_sales", "n_orders", "n_items")
    months = calendar_months(w.fact_sales.sparkSession, w.calendar)
    # Sales come only from calendar days, so ``s`` has at most one row per calendar month.
    joined = months.join(F.broadcast(s), ["year", "month"], "left")
    return joined.select(
        "year",
        "month",
        F.coalesce(F.col("total_sales"), F.lit(0).cast(MONEY)).alias("total_sales"),
        F.coalesce(F.col("n_orders"), F.lit(0)).cast("bigint").alias("n_orders"),
    )


def sales_by_period(w: Warehouse) -> DataFrame:
    """Sales and orders per day, quarter and year of the calendar, periods without sales included.

    An order exported with purchase dates in two periods counts in both.
    """
    day = F.col("date")
    grains = {"day": day, "quarter": F.trunc(day, "quarter"), "year": F.trunc(day, "year")}
    first_day = F.lit(w.calendar.start)
    starts = {grain: F.greatest(start, first_day) for grain, start in grains.items()}
    s = breakdowns(with_attributes(w, "fact_sales", ["date"]), starts, "grain", "period_start")
    periods = F.array(*[F.struct(F.lit(grain).alias("grain"), start.alias("period_start")) for grain, start in starts.items()])
    periods = w.dim_date.select(F.inline(periods)).distinct()
    # Neither side has more rows than the calendar has periods.
    return periods.join(F.broadcast(s), ["grain", "period_start"], "left").select(
        "grain",
        "period_start",
        F.coalesce("total_sales", F.lit(0).cast(MONEY)).alias("total_sales"),
        F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
    )


def _trend_with_items(w: Warehouse) -> DataFrame:
    s = sliced_sales(w, ["year", "month"]).select("year", "month", "total_sales", "n_items")
    months = calendar_months(w.fact_sales.sparkSession, w.calendar)
    return months.join(F.broadcast(s), ["year", "month"], "left").select(
        "year",
        "month",
        F.coalesce(F.col("total_sales"), F.lit(0).cast(MONEY)).alias("total_sales"),
        F.coalesce(F.col("n_items"), F.lit(0)).cast("bigint").alias("n_items"),
    )


def time_intelligence(w: Warehouse) -> DataFrame:
    """Monthly sales with month-over-month, year-over-year and year-to-date figures.

    The input is one row per calendar month (bounded by the calendar), so the windows below
    run over a small, fixed-size table.
    """
    t = sales_trend(w).select("year", "month", "total_sales")
    order = Window.orderBy("year", "month")
    prev_month = F.lag("total_sales", 1).over(order)
    prev_year = F.lag("total_sales", 12).over(order)
    ytd = F.sum("total_sales").over(
        Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = t.select(
        "year",
        "month",
        "total_sales",
        prev_month.alias("prev_month_sales"),
        prev_year.alias("prev_year_sales"),
        money(ytd).alias("ytd_sales"),
    )
    change = lambda now, before: F.when(before != 0, (now - before).cast("double") / before.cast("double"))
    return out.select(
        "year",
        "month",
        "total_sales",
        "prev_month_sales",
        change(F.col("total_sales"), F.col("prev_month_sales")).alias("mom_change"),
        "prev_year_sales",
        change(F.col("total_sales"), F.col("prev_year_sales")).alias("yoy_change"),
        "ytd_sales",
    )


def seasonality(w: Warehouse) -> DataFrame:
    """Mean sales per calendar month over the months that have sales rows, against the overall mean."""
    kept = _trend_with_items(w).where(F.col("n_items") > 0)
    overall = kept.select(F.avg(F.col("total_sales").cast("double"))).scalar()
    per_month = kept.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_years"), F.avg(F.col("total_sales").cast("double")).alias("mean_sales")
    )
    return per_month.select(
        "month",
        "n_years",
        "mean_sales",
        overall.alias("overall_mean"),
        ratio(F.col("mean_sales"), overall).alias("index"),
    )


def monthly_sales_by_state(w: Warehouse) -> DataFrame:
    """Sales per customer state and every calendar month; months without sales are zero.

    Each state with sales is expanded to the calendar's months from a literal list, whose size
    the calendar bounds fix, instead of a join of all states with all months.
    """
    rows = with_attributes(w, "fact_sales", ["customer_state", "year", "month"])
    s = sales_summary(rows, ["customer_state", "year", "month"]).select(
        "customer_state", "year", "month", "total_sales", "n_orders"
    )
    s = stored(s, "state-months")
    states = s.select("customer_state").distinct()
    grid = states.select("customer_state", F.explode(_month_literals(w.calendar)).alias("m")).select(
        "customer_state", "m.year", "m.month"
    )
    nothing = [F.lit(0).cast(MONEY).alias("total_sales"), F.lit(0).cast("bigint").alias("n_orders")]
    return s.unionByName(grid.select("*", *nothing)).groupBy("customer_state", "year", "month").agg(
        money(F.sum("total_sales")).alias("total_sales"), F.sum("n_orders").alias("n_orders")
    )


def category_month_sales(w: Warehouse) -> DataFrame:
    """Sales, confirmed sales and orders per English category and purchase month with rows."""
    rows = with_attributes(w, "fact_sales", ["category_en", "year", "month"])
    s = sales_summary(rows, ["category_en", "year", "month"])
    return s.select("category_en", "year", "month", "total_sales", "confirmed_sales", "n_orders")


def approx_distinct(c: str, lg_k: int = 14) -> Column:
    """Distinct count estimated by a HyperLogLog sketch with 2^lg_k buckets (about 0.8% relative
    error at 14). Sketches merge across partitions in any order, so neither row order nor
    partitioning changes the result, and no value is shuffled."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k)).cast("bigint")


def approx_buyers_by_month(w: Warehouse, lg_k: int = 14) -> DataFrame:
    """Estimated distinct buyers and orders per month of the purchase date, all statuses."""
    rows = with_attributes(w, "fact_sales", ["year", "month"])
    return rows.groupBy("year", "month").agg(
        approx_distinct("customer_key", lg_k).alias("buyers_estimate"),
        approx_distinct("order_id", lg_k).alias("orders_estimate"),
    )


# ---------------------------------------------------------------------------------------------
# Payments
# ---------------------------------------------------------------------------------------------


def _all_paid(w: Warehouse) -> Column:
    return grand_total(w.fact_payments, F.sum("payment_value"))


def payments_by_type(w: Warehouse) -> DataFrame:
    """Count, orders, value and value share per payment type."""
    per_order = w.fact_payments.groupBy("payment_type", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("payment_value").alias("v")
    )
    s = per_order.groupBy("payment_type").agg(
        F.sum("n").cast("bigint").alias("n_payments"),
        F.count(F.lit(1)).alias("n_orders"),
        money(F.sum("v")).alias("total_value"),
    )
    return s.withColumn("value_share", ratio(F.col("total_value"), _all_paid(w)))


def payments_by_installments(w: Warehouse) -> DataFrame:
    """Count, value and mean payment per number of instalments."""
    s = w.fact_payments.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.sum("payment_value").alias("total_value"),
        F.count("payment_value").alias("n_valued"),
    )
    return s.select(
        "payment_installments",
        "n_payments",
        "total_value",
        ratio(F.col("total_value"), F.col("n_valued")).alias("mean_value"),
    )


def payment_mix_by_month(w: Warehouse) -> DataFrame:
    """Payment count and value per month and type, with the type's share of the month."""
    rows = with_attributes(w, "fact_payments", ["year", "month"])
    s = rows.groupBy("year", "month", "payment_type").agg(
        F.count(F.lit(1)).alias("n_payments"), F.sum("payment_value").alias("total_value")
    )
    # Partitioned by month: each window holds the handful of payment types of one month.
    month_total = F.sum("total_value").over(Window.partitionBy("year", "month"))
    return s.withColumn("month_share", ratio(F.col("total_value"), month_total))


def sales_vs_payments(w: Warehouse) -> DataFrame:
    """Per order, billed (price plus freight) against paid; each fact is summed per order first."""
    billed = w.fact_sales.groupBy("order_id").agg(
        money(F.sum(F.coalesce(F.col("price"), F.lit(0)) + F.coalesce(F.col("freight_value"), F.lit(0)))).alias(
            "billed"
        )
    )
    paid = w.fact_payments.groupBy("order_id").agg(money(F.sum("payment_value")).alias("paid"))
    joined = billed.join(paid, "order_id", "full_outer")
    return joined.select("order_id", "billed", "paid", (F.col("paid") - F.col("billed")).alias("difference"))


def billed_vs_paid_by_state_month(w: Warehouse) -> DataFrame:
    """Billed (price plus freight) against paid per customer state and purchase month.

    Both facts are summed on their own and meet as rows of one aggregation, never item by payment.
    """
    by = ["customer_state", "year", "month"]
    zero = F.lit(0).cast(MONEY)
    billed = F.coalesce("total_sales", zero) + F.coalesce("total_freight", zero)
    sales = sliced_sales(w, by).select(*by, billed.alias("billed"), zero.alias("paid"))
    paid = w.fact_payments.groupBy("customer_key", "date_key").agg(F.sum("payment_value").alias("paid"))
    paid = paid.join(w.dim_customer.select("customer_key", "customer_state"), "customer_key")
    paid = paid.join(F.broadcast(w.dim_date.select("date_key", "year", "month")), "date_key")
    both = sales.unionByName(paid.select(*by, zero.alias("billed"), F.coalesce("paid", zero).alias("paid")))
    sums = both.groupBy(*by).agg(money(F.sum("billed")).alias("billed"), money(F.sum("paid")).alias("paid"))
    return sums.withColumn("difference", (F.col("paid") - F.col("billed")).cast("decimal(21,2)"))


# ---------------------------------------------------------------------------------------------
# Free slicing
# ---------------------------------------------------------------------------------------------

SALES_MEASURES = (
    "total_sales",
    "confirmed_sales",
    "at_risk",
    "total_freight",
    "n_items",
    "n_orders",
    "n_canceled",
    "n_not_delivered",
)
PAYMENT_MEASURES = ("n_payments", "total_value")


def slice_measures(
    w: Warehouse,
    measures: list[str],
    by: list[str],
    where: Column | None = None,
    where_attributes: list[str] | None = None,
) -> DataFrame:
    """Any sales, ratio or payment measure by any related dimension attribute, under an optional filter.

    Only the dimensions that hold ``by`` or ``where_attributes`` (the attributes the filter reads)
    are joined. Payment measures can be sliced by customer and date attributes only: payments have
    no product or seller. Sales and payment measures asked together are aggregated separately and
    then joined on ``by``, never row to row.
    """
    unknown = [m for m in measures if m not in (*SALES_MEASURES, *RATIO_MEASURES, *PAYMENT_MEASURES)]
    if unknown or not measures:
        raise ValueError(f"unknown or no measures: {unknown or measures}")
    attributes = list(dict.fromkeys(by + (where_attributes or [])))
    sales_wanted = [m for m in measures if m in SALES_MEASURES or m in RATIO_MEASURES]
    payments_wanted = [m for m in measures if m in PAYMENT_MEASURES]
    parts = []
    if sales_wanted:
        rows = with_attributes(w, "fact_sales", attributes)
        if where is not None:
            rows = rows.where(where)
        ratios = [m for m in sales_wanted if m in RATIO_MEASURES]
        sums = {*sales_wanted, *(part for m in ratios for part in RATIO_MEASURES[m])}
        needs_orders = bool(sums & {"n_orders", "n_canceled", "n_not_delivered"})
        parts.append(with_ratios(sales_summary(rows, by, orders=needs_orders), ratios).select(*by, *sales_wanted))
    if payments_wanted:
        rows = with_attributes(w, "fact_payments", attributes)
        if where is not None:
            rows = rows.where(where)
        p = rows.groupBy(*by).agg(
            F.count(F.lit(1)).alias("n_payments"), money(F.sum("payment_value")).alias("total_value")
        )
        parts.append(p.select(*by, *payments_wanted))
    if len(parts) == 1:
        return parts[0]
    sales, payments = parts
    keys = by or ["__all"]
    if not by:
        sales, payments = sales.withColumn("__all", F.lit(1)), payments.withColumn("__all", F.lit(1))
    payments = payments.select(*[F.col(k).alias(f"__p_{k}") for k in keys], *payments_wanted)
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__p_{k}"))
        cond = c if cond is None else cond & c
    return sales.join(payments, cond, "full_outer").select(
        *[F.coalesce(F.col(b), F.col(f"__p_{b}")).alias(b) for b in by],
        *sales_wanted,
        *payments_wanted,
    )


def ratios_by_dimension(w: Warehouse) -> DataFrame:
    """Average ticket, at-risk share, cancellation rate and freight ratio for every category,
    customer state, seller and purchase month."""
    rows = with_attributes(w, "fact_sales", ["category_en", "customer_state", "seller_id", "date"])
    by = {
        "category": F.col("category_en"),
        "customer_state": F.col("customer_state"),
        "seller": F.col("seller_id"),
        "month": F.date_format("date", "yyyy-MM"),
    }
    ratios = ["average_ticket", "at_risk_share", "cancel_rate", "freight_ratio"]
    s = with_ratios(breakdowns(rows, by, "dimension", "value"), ratios)
    return s.select("dimension", "value", "total_sales", "n_orders", *ratios)


def sales_by_weekday(w: Warehouse) -> DataFrame:
    """Sales, orders and share per weekday of the purchase date (Sunday is 1)."""
    rows = with_attributes(w, "fact_sales", ["weekday", "weekday_name"])
    s = sales_summary(rows, ["weekday", "weekday_name"])
    return s.select(
        "weekday", "weekday_name", "total_sales", "n_orders", ratio(F.col("total_sales"), _all_sales(w)).alias("share")
    )


def sales_by_route(w: Warehouse) -> DataFrame:
    """Sales, freight and orders per (seller state, customer state): which routes carry the
    volume and what freight costs on them. Customer states follow the latest address."""
    rows = with_attributes(w, "fact_sales", ["seller_state", "customer_state"])
    s = sales_summary(rows, ["seller_state", "customer_state"])
    return s.select(
        "seller_state",
        "customer_state",
        "total_sales",
        "total_freight",
        ratio(F.col("total_freight"), F.col("total_sales")).alias("freight_ratio"),
        "n_orders",
    )
