"""Small invented exports with results worked out by hand (names, ids and values are made up)."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.golden import ROWS, staging_from_rows
from vitrine.operators import median_per_key, number_runs
from vitrine.plans import customers, reports, service
from vitrine.plans.warehouse import Calendar, build_warehouse


def staging(spark, **tables):
    return staging_from_rows(spark, {**ROWS, **tables})


@pytest.fixture(scope="module")
def wh(spark):
    return build_warehouse(spark, staging_from_rows(spark), Calendar.of())


def day(text):
    return dt.date.fromisoformat(text)


def test_a_return_to_an_old_address_is_a_new_version(spark):
    buyers = ["customer_id", "customer_unique_id", "customer_city", "customer_state"]
    orders = ["order_id", "customer_id", "order_purchase_timestamp"]
    stg = staging(
        spark,
        customers=(buyers, [
            ("c1", "u1", "recife", "PE"), ("c2", "u1", "recife", "PE"), ("c3", "u1", None, "PE"), ("c4", "u1", "recife", "PE"),
            ("c5", "u2", "belém", "PA"), ("c6", "u3", "natal", "RN"), ("c7", "u4", "recife", "PE"),
        ]),
        orders=(orders, [
            ("o1", "c1", "2017-01-01 00:00:00"), ("o1", "c1", "2017-01-01 00:00:00"), ("o2", "c2", "2017-02-01 00:00:00"),
            ("o3", "c3", "2017-03-01 00:00:00"), ("o4", "c4", "2021-04-01 00:00:00"), ("o5", "c5", "2017-01-01 00:00:00"),
            ("o6", "c6", "yesterday"), ("o7", "c7", "2022-01-01 00:00:00"),
        ]),
    )
    got = customers.customer_address_history(stg.orders, stg.customers).orderBy("customer_unique_id", "version").collect()
    at = lambda *when: dt.datetime(*when)
    assert [tuple(r) for r in got] == [
        ("u1", 1, "recife", "PE", at(2017, 1, 1), at(2017, 3, 1), 2),
        ("u1", 2, None, "PE", at(2017, 3, 1), at(2021, 4, 1), 1),
        ("u1", 3, "recife", "PE", at(2021, 4, 1), None, 1),
        ("u2", 1, "belém", "PA", at(2017, 1, 1), None, 1),
        ("u4", 1, "recife", "PE", at(2022, 1, 1), None, 1),
    ]


def test_runs_are_numbered_across_blocks(spark):
    rows = spark.range(500).selectExpr("id % 2 as k", "id as t", "case when id < 400 then null else id div 50 end as v")
    runs = number_runs(rows, ["k"], ["t"], ["v"]).collect()
    expected = {(k, v): n + 1 for n, (k, v) in enumerate((k, v) for k in (0, 1) for v in (None, 8, 9))}
    assert len(runs) == 500 and all(r.run == expected[(r.k, r.v)] for r in runs)
    assert number_runs(rows.where("false"), ["k"], ["t"], ["v"]).count() == 0


def test_medians(spark):
    rows = spark.createDataFrame(
        [("a", 1.0, 5.0), ("a", 9.0, None), ("a", 2.0, 7.0), ("b", 4.0, None), (None, 3.0, 1.0), ("c", None, None)],
        "k string, x double, y double",
    )
    got = {r.k: (r.x, r.y) for r in median_per_key(rows, ["k"], ["x", "y"]).collect()}
    assert {k: v for k, v in got.items() if k} == {"a": (2.0, 6.0), "b": (4.0, None)}


def test_cohorts(wh):
    """u1 buys in 2017-01 (150.00) and 2017-03 (20.00), u2 in 2018-01 (230.00)."""
    rows = customers.customer_cohort_retention(wh).collect()
    assert len(rows) == 24 + 12
    sold = {(r.cohort_month, r.months_since): (r.cohort_size, r.n_active, r.retention, r.total_sales) for r in rows if r.n_active}
    assert sold == {
        (day("2017-01-01"), 0): (1, 1, 1.0, Decimal("150.00")),
        (day("2017-01-01"), 2): (1, 1, 1.0, Decimal("20.00")),
        (day("2018-01-01"), 0): (1, 1, 1.0, Decimal("230.00")),
    }
    assert sum(r.total_sales for r in rows) == Decimal("400.00")


def test_periods(wh):
    rows = reports.sales_by_period(wh).collect()
    assert {g: sum(r.grain == g for r in rows) for g in ("day", "quarter", "year")} == {"day": 1096, "quarter": 12, "year": 3}
    sold = {(r.grain, str(r.period_start)): (r.total_sales, r.n_orders) for r in rows if r.n_orders}
    assert sold[("day", "2018-01-15")] == (Decimal("230.00"), 2)
    assert sold[("quarter", "2017-01-01")] == (Decimal("170.00"), 2)
    assert sold[("year", "2017-01-01")] == (Decimal("170.00"), 2)
    part = build_warehouse(wh.fact_sales.sparkSession, staging_from_rows(wh.fact_sales.sparkSession), Calendar.of("2017-02-10", "2018-03-01"))
    starts = {str(r.period_start) for r in reports.sales_by_period(part).where("grain = 'quarter'").collect()}
    assert starts == {"2017-02-10", "2017-04-01", "2017-07-01", "2017-10-01", "2018-01-01"}


def test_ratios_are_ratios_of_sums(wh):
    got = {(r.dimension, r.value): r for r in reports.ratios_by_dimension(wh).collect()}
    # Seller s2 sold 50.00 (freight 25.00) in a delivered order and 30.00 (no freight) in a cancelled one.
    s2 = got[("seller", "s2")]
    assert (s2.total_sales, s2.n_orders) == (Decimal("80.00"), 2)
    assert (s2.average_ticket, s2.at_risk_share, s2.cancel_rate, s2.freight_ratio) == pytest.approx((40.0, 0.375, 0.5, 0.3125))
    assert got[("month", "2018-01")].n_orders == 2 and got[("category", "sem_categoria")].cancel_rate == 1.0
    for dimension in ("category", "customer_state", "seller", "month"):
        assert sum(r.total_sales for (d, _), r in got.items() if d == dimension) == Decimal("400.00")
    free = {r.seller_id: r.cancel_rate for r in reports.slice_measures(wh, ["cancel_rate"], ["seller_id"]).collect()}
    assert free == {"s1": 0.0, "s2": 0.5}


def test_billed_and_paid_are_summed_apart(wh):
    """o1 has two items and two payments; o4 is unpaid; o5 has no items."""
    got = {(r.customer_state, r.year, r.month): (r.billed, r.paid, r.difference) for r in reports.billed_vs_paid_by_state_month(wh).collect()}
    d = Decimal
    assert got == {
        ("RJ", 2017, 1): (d("185.00"), d("185.00"), d("0.00")),
        ("RJ", 2017, 3): (d("25.00"), d("25.00"), d("0.00")),
        ("PB", 2018, 1): (d("250.00"), d("30.00"), d("-220.00")),
        ("MA", 2018, 12): (d("0.00"), d("40.00"), d("40.00")),
    }


def test_an_order_exported_twice_is_late_once(spark):
    columns = ["order_id", "customer_id", "order_status", "order_delivered_customer_date", "order_estimated_delivery_date"]
    stg = staging(spark, orders=(columns, [
        ("o1", "c1", "delivered", "2017-01-05 23:59:59", "2017-01-05 00:00:00"),
        ("o1", "c1", "delivered", "2017-01-06 00:00:00", "2017-01-05 00:00:00"),
        ("o2", "c7", "delivered", "2017-01-05 23:59:59", "2017-01-05 00:00:00"),
        ("o3", "c7", "shipped", "2017-01-09 00:00:00", "2017-01-05 00:00:00"),
        ("o4", "c7", "delivered", "soon", "2017-01-05 00:00:00"),
        ("o5", "nobody", "delivered", "2017-01-09 00:00:00", "2017-01-05 00:00:00"),
    ]))
    rows = service.delivery_lateness_by_state(stg.orders, stg.customers).collect()
    assert [tuple(r) for r in rows] == [("SP", 2, 1, 0.5)]


def test_orders_of_several_sellers_count_for_each(spark):
    stg = staging(
        spark,
        order_items=(["order_id", "seller_id", "shipping_limit_date"], [
            ("o1", "s1", "2017-01-05 00:00:00"), ("o1", "s1", "2017-01-09 00:00:00"), ("o1", "s2", "2017-01-09 00:00:00"),
            ("o2", "s1", None), ("o3", "s1", "2017-01-05 00:00:00"), ("lost", "s3", "2017-01-05 00:00:00"),
        ]),
        orders=(["order_id", "order_status", "order_delivered_carrier_date"], [
            ("o1", "shipped", "2017-01-04 00:00:00"), ("o1", "delivered", "2017-01-06 00:00:00"),
            ("o2", "canceled", "2017-01-06 00:00:00"), ("o2", "delivered", None), ("o3", None, "2017-01-05 00:00:00"),
        ]),
        order_reviews=(["review_id", "order_id", "review_score"], [
            ("r1", "o1", "5"), ("r1", "o1", "5"), ("r1", "o1", "2"), ("r2", "o1", "9"), ("r1", "o3", "2"),
        ]),
    )
    got = service.seller_service_quality(stg.order_items, stg.orders, stg.order_reviews).orderBy("seller_id").collect()
    assert [tuple(r) for r in got] == [("s1", 3, pytest.approx(1 / 3), 0.5, 3, 3.0), ("s2", 1, 0.0, 0.0, 2, 3.5)]


def test_freight_by_distance(spark):
    """A degree along the equator is 111.19 km; the median point of a prefix ignores one far away."""
    stg = staging(
        spark,
        geolocation=(["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"], [
            ("01", "0.0", "10.0"), ("01", "0.0", "10.0"), ("01", "80.0", "-170.0"), ("01", "NaN", "0.0"),
            ("02", "0.0", "11.5"), ("02", "0.0", "12.5"),
        ]),
        sellers=(["seller_id", "seller_zip_code_prefix"], [("s1", "01"), ("s2", None)]),
        customers=(["customer_id", "customer_zip_code_prefix"], [("c1", "02"), ("c2", "01")]),
        orders=(["order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date"], [
            ("o1", "c1", "2017-01-01 00:00:00", "2017-01-02 12:00:00"), ("o2", "c2", "2017-01-01 00:00:00", None),
        ]),
        order_items=(["order_id", "seller_id", "price", "freight_value"], [
            ("o1", "s1", "10.00", "5.00"), ("o1", "s1", None, "1.00"), ("o2", "s1", "0.00", "2.00"), ("o2", "s2", "8.00", "2.00"),
        ]),
    )
    d = Decimal
    assert {tuple(r) for r in service.freight_by_distance(stg).collect()} == {
        (200, 2, d("10.00"), d("6.00"), 0.6, 1.5),
        (0, 1, d("0.00"), d("2.00"), None, None),
        (None, 1, d("8.00"), d("2.00"), 0.25, None),
    }
