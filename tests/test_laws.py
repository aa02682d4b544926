"""Invariants between jobs: breakdowns sum to totals, and every staged row is accounted for."""

from collections import defaultdict
from decimal import Decimal

import pytest

from vitrine import jobs


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def total(rows, field):
    return sum((getattr(r, field) or Decimal(0)) for r in rows)


def test_sales_breakdowns_sum_to_totals(spark, folder):
    head = jobs.sales_at_risk(spark, folder).first()
    assert head.confirmed_sales + head.at_risk == head.total_sales
    for job in (jobs.sales_by_category, jobs.sales_by_geography, jobs.sales_by_city, jobs.sales_trend):
        assert total(job(spark, folder).collect(), "total_sales") == head.total_sales, job.__name__
    assert total(jobs.risk_concentration_by_category(spark, folder).collect(), "at_risk") == head.at_risk
    assert total(jobs.risk_concentration_by_seller(spark, folder).collect(), "at_risk") == head.at_risk


def test_slices_sum_to_their_groups(spark, folder):
    by_category = {r.category_en: r.total_sales for r in jobs.sales_by_category(spark, folder).collect()}
    per_month = defaultdict(Decimal)
    for r in jobs.category_month_sales(spark, folder).collect():
        per_month[r.category_en] += r.total_sales or Decimal(0)
    assert dict(per_month) == {k: v or Decimal(0) for k, v in by_category.items()}
    by_state = {r.customer_state: r.total_sales for r in jobs.sales_by_geography(spark, folder).collect()}
    monthly = defaultdict(Decimal)
    for r in jobs.monthly_sales_by_state(spark, folder).collect():
        monthly[r.customer_state] += r.total_sales
    assert dict(monthly) == {k: v or Decimal(0) for k, v in by_state.items()}


def test_every_staged_row_is_accounted_for(spark, folder):
    stg = jobs.staging(spark, folder)
    audit = jobs.audit_fact_load(spark, folder).collect()
    w = jobs.warehouse(spark, folder)
    for fact, staged, built in (
        ("fact_sales", stg.order_items, w.fact_sales),
        ("fact_payments", stg.order_payments, w.fact_payments),
    ):
        reasons = {r.reason: r.n_rows for r in audit if r.fact_name == fact}
        assert sum(n for k, n in reasons.items() if k != "extra") == staged.count()
        assert reasons.get("loaded", 0) + reasons.get("extra", 0) == built.count()


def test_grain_profile_covers_every_order(spark, folder):
    stg = jobs.staging(spark, folder)
    orders = stg.order_items.select("order_id").union(stg.order_payments.select("order_id")).distinct().count()
    assert sum(r.n_orders for r in jobs.grain_profile(spark, folder).collect()) == orders


def test_keys_are_dense(spark, folder):
    w = jobs.warehouse(spark, folder)
    for name, df in w.tables().items():
        key = df.columns[0]
        stats = df.agg({key: "min"}).first()[0], df.agg({key: "max"}).first()[0], df.count()
        assert stats == (1, stats[2], stats[2]) or stats[2] == 0, name


def test_building_twice_gives_the_same_tables(spark, folder):
    from vitrine.plans.warehouse import build_warehouse, read_staging

    first = build_warehouse(spark, read_staging(spark, folder))
    second = build_warehouse(spark, read_staging(spark, folder))
    for name, df in first.tables().items():
        other = second.tables()[name]
        assert df.exceptAll(other).count() == 0 and other.exceptAll(df).count() == 0, name
