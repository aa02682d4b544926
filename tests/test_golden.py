"""Edge cases of the builders, measures and checks on the invented staging set."""

import dataclasses
from decimal import Decimal

import pytest

from tests.golden import staging_from_rows
from vitrine.plans import quality, reports
from vitrine.plans.warehouse import Calendar, build_warehouse


@pytest.fixture(scope="module")
def wh(spark):
    stg = staging_from_rows(spark)
    return stg, build_warehouse(spark, stg, Calendar.of("2016-01-01", "2018-12-31"))


def test_calendar(wh):
    _, w = wh
    rows = w.dim_date.orderBy("date_key").collect()
    assert len(rows) == 1096
    first = rows[0]
    assert (first.date_key, str(first.date), first.month_name, first.quarter, first.weekday, first.weekday_name) == (
        1, "2016-01-01", "January", 1, 6, "Friday"
    )
    assert any(str(r.date) == "2016-02-29" for r in rows)


def test_customers_follow_latest_order(wh):
    _, w = wh
    got = [tuple(r) for r in w.dim_customer.orderBy("customer_key").collect()]
    assert [(k, u, s) for k, u, _, s in got] == [(1, "u1", "RJ"), (2, "u2", "PB"), (3, "u3", "MA"), (4, "u4", "MS")]


def test_product_fallbacks(wh):
    _, w = wh
    got = {r.product_id: r.category_en for r in w.dim_product.collect()}
    assert got == {"p1": "health_beauty", "p2": "sem_traducao", "p3": "sem_categoria"}


def test_sellers_kept_without_sales(wh):
    _, w = wh
    assert w.dim_seller.count() == 3


def test_sales_fact_rows_and_rounding(wh):
    _, w = wh
    rows = w.fact_sales.orderBy("sale_key").collect()
    assert [(r.order_id, r.order_item_id) for r in rows] == [("o1", 1), ("o1", 2), ("o2", 1), ("o3", 1), ("o4", 1)]
    assert rows[2].price == Decimal("20.00")
    assert [r.sale_key for r in rows] == [1, 2, 3, 4, 5]


def test_load_audit(wh):
    stg, w = wh
    audit = {(r.fact_name, r.reason): r.n_rows for r in quality.audit_fact_load(stg, w).collect()}
    assert audit[("fact_sales", "loaded")] == 5
    for reason in ("product", "seller", "calendar", "timestamp", "order"):
        assert audit[("fact_sales", reason)] == 1
    assert ("fact_sales", "extra") not in audit


def test_payments_fact(wh):
    _, w = wh
    rows = w.fact_payments.collect()
    assert len(rows) == 5
    assert sum(r.payment_value for r in rows) == Decimal("280.00")
    assert "o6" not in {r.order_id for r in rows}


def test_headline_measures(wh):
    _, w = wh
    risk = reports.sales_at_risk(w).first()
    assert (risk.total_sales, risk.confirmed_sales, risk.at_risk) == (Decimal("400.00"), Decimal("370.00"), Decimal("30.00"))
    assert risk.at_risk_share == pytest.approx(0.075)
    rates = reports.order_status_rates(w).first()
    assert (rates.n_not_delivered, rates.n_orders) == (1, 4)
    assert reports.average_ticket(w).first().average_ticket == pytest.approx(100.0)
    overall = [r for r in reports.freight_ratio(w).collect() if r.level == "overall"][0]
    assert overall.freight_ratio == pytest.approx(0.15)


def test_breakdowns(wh):
    _, w = wh
    cats = {r.category_en: r.total_sales for r in reports.sales_by_category(w).collect()}
    assert cats == {"sem_traducao": Decimal("250.00"), "health_beauty": Decimal("120.00"), "sem_categoria": Decimal("30.00")}
    states = {r.customer_state: r.total_sales for r in reports.sales_by_geography(w).collect()}
    assert states == {"PB": Decimal("230.00"), "RJ": Decimal("170.00")}
    trend = {(r.year, r.month): r.total_sales for r in reports.sales_trend(w).collect()}
    assert len(trend) == 36
    assert trend[(2017, 1)] == Decimal("150.00") and trend[(2017, 3)] == Decimal("20.00")
    assert trend[(2018, 1)] == Decimal("230.00")
    assert sum(trend.values()) == Decimal("400.00")


def test_billed_against_paid(wh):
    _, w = wh
    got = {r.order_id: (r.billed, r.paid) for r in reports.sales_vs_payments(w).collect()}
    d = lambda x: None if x is None else Decimal(x)
    assert got == {
        "o1": (d("185.00"), d("185.00")),
        "o2": (d("25.00"), d("25.00")),
        "o3": (d("30.00"), d("30.00")),
        "o4": (d("220.00"), None),
        "o5": (None, d("40.00")),
    }


def test_slice_refuses_payments_by_product(wh):
    _, w = wh
    with pytest.raises(ValueError):
        reports.slice_measures(w, ["total_value"], ["category_en"])


def test_calendar_bounds_rejected():
    with pytest.raises(ValueError):
        Calendar.of("2018-01-02", "2018-01-01")


def test_slice_with_filter_and_both_facts(wh):
    from pyspark.sql import functions as F

    _, w = wh
    out = reports.slice_measures(
        w,
        ["total_sales", "n_orders", "n_payments", "total_value"],
        ["customer_state"],
        where=F.col("year") == 2018,
        where_attributes=["year"],
    )
    got = {r.customer_state: (r.total_sales, r.n_orders, r.n_payments, r.total_value) for r in out.collect()}
    # 2018 purchases: o3 (MG buyer, now PB person, cancelled) and o4 (PB) in sales; o3 and o5 paid.
    assert got == {
        "PB": (Decimal("230.00"), 2, 1, Decimal("30.00")),
        "MA": (None, None, 1, Decimal("40.00")),
    }
    seller_slice = reports.slice_measures(w, ["total_sales", "n_items"], ["seller_state"])
    assert {r.seller_state: r.n_items for r in seller_slice.collect()} == {"SP": 3, "RJ": 2}
