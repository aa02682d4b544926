"""Service and logistics over the staged exports: lateness, sellers at fault, freight by distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import iso_timestamp, number, strict_decimal
from vitrine.operators import median_per_key
from vitrine.plans.measures import CANCELED, DELIVERED, money, ratio
from vitrine.plans.warehouse import Staging

EARTH_RADIUS_KM = 6371
BAND_KM = 100
SCORES = ("1", "2", "3", "4", "5")


def delivery_lateness_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of delivered orders that arrived after their estimated day, per state they were sent to.

    An order exported several times counts once, and is late if any of its exports says so.
    """
    delivered, estimated = iso_timestamp("order_delivered_customer_date"), iso_timestamp("order_estimated_delivery_date")
    late = (F.to_date(delivered) > F.to_date(estimated)).alias("late")
    arrived = orders.where(F.col("order_status") == DELIVERED).select("order_id", "customer_id", late).where(F.col("late").isNotNull())
    states = customers.select("customer_id", "customer_state")
    per_order = arrived.join(states, "customer_id").groupBy("customer_state", "order_id").agg(F.max("late").alias("late"))
    counts = per_order.groupBy("customer_state").agg(F.count(F.lit(1)).alias("n_delivered"), F.count_if("late").alias("n_late"))
    return counts.withColumn("late_share", ratio(F.col("n_late"), F.col("n_delivered")))


def seller_service_quality(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Cancellations, late dispatch and review scores per seller.

    An order is dispatched late when any of its hand-overs to the carrier is later than any shipping
    limit of the seller: when the latest hand-over is later than the earliest limit. An order of
    several sellers, with its reviews, counts for each of them.
    """
    sold = items.groupBy("seller_id", "order_id").agg(F.min(iso_timestamp("shipping_limit_date")).alias("limit"))
    exported = orders.groupBy("order_id").agg(
        F.max(F.coalesce(F.col("order_status") == CANCELED, F.lit(False))).alias("canceled"),
        F.max(iso_timestamp("order_delivered_carrier_date")).alias("carrier"),
    )
    scored = reviews.where(F.col("review_score").isin(*SCORES)).select("review_id", "order_id", "review_score").distinct()
    scored = scored.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum(F.col("review_score").cast("int")).alias("score")
    )
    late = F.col("carrier") > F.col("limit")
    sums = sold.join(exported, "order_id").join(scored, "order_id", "left").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if("canceled").alias("canceled"),
        F.count_if(late).alias("late"),
        F.count(late).alias("dated"),
        F.coalesce(F.sum("reviews"), F.lit(0)).alias("n_reviews"),
        F.sum("score").alias("score"),
    )
    return sums.select(
        "seller_id",
        "n_orders",
        ratio(F.col("canceled"), F.col("n_orders")).alias("cancel_rate"),
        ratio(F.col("late"), F.col("dated")).alias("late_dispatch_rate"),
        "n_reviews",
        ratio(F.col("score"), F.col("n_reviews")).alias("mean_score"),
    )


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance over a sphere of the Earth's mean radius between two points in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lng1, lng2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def prefix_locations(geolocation: DataFrame) -> DataFrame:
    """Where each zip prefix lies: the median ``lat`` and ``lng`` of its observed points."""
    points = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("prefix"),
        number("geolocation_lat").alias("lat"),
        number("geolocation_lng").alias("lng"),
    )
    return median_per_key(points.where("lat is not null and lng is not null"), ["prefix"], ["lat", "lng"])


def freight_by_distance(stg: Staging) -> DataFrame:
    """Freight, sales and days to delivery per 100 km between seller and customer.

    Sales are first summed per pair of zip prefixes, so distances are computed once per route.
    Routes from or to a prefix without a location form the group NULL.
    """
    orders = stg.orders.select(
        "order_id",
        "customer_id",
        iso_timestamp("order_purchase_timestamp").alias("purchase"),
        iso_timestamp("order_delivered_customer_date").alias("delivered"),
    )
    seconds = (F.col("delivered") - F.col("purchase")).cast("interval second").cast("bigint")
    orders = orders.select("order_id", "customer_id", seconds.alias("seconds"))
    routes = (
        stg.order_items.select("order_id", "seller_id", "price", "freight_value")
        .join(orders, "order_id")
        .join(stg.customers.select("customer_id", F.col("customer_zip_code_prefix").alias("to")), "customer_id")
        .join(stg.sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("from")), "seller_id")
        .groupBy("from", "to")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.sum(strict_decimal("price", "price")).alias("total_sales"),
            F.sum(strict_decimal("freight_value", "freight_value")).alias("total_freight"),
            F.sum("seconds").alias("seconds"),
            F.count("seconds").alias("timed"),
        )
    )
    places = prefix_locations(stg.geolocation)
    for end in ("from", "to"):
        place = places.select(F.col("prefix").alias(end), F.col("lat").alias(f"{end}_lat"), F.col("lng").alias(f"{end}_lng"))
        routes = routes.join(place, end, "left")
    km = great_circle_km(*[F.col(c) for c in ("from_lat", "from_lng", "to_lat", "to_lng")])
    sums = routes.groupBy((F.floor(km / BAND_KM) * BAND_KM).cast("int").alias("band_km")).agg(
        F.sum("n_items").alias("n_items"),
        money(F.sum("total_sales")).alias("total_sales"),
        money(F.sum("total_freight")).alias("total_freight"),
        (F.sum("seconds") / F.sum("timed") / 86400).alias("mean_days"),
    )
    freight = ratio(F.col("total_freight"), F.col("total_sales")).alias("freight_ratio")
    return sums.select("band_km", "n_items", "total_sales", "total_freight", freight, "mean_days")
