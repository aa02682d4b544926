import pytest

from tests.oracle import assert_same, duck
from vitrine import jobs
from vitrine.plans import warehouse_sql as sql

CASES = {
    "dim_date": (jobs.dim_date, sql.DIM_DATE_SQL),
    "dim_customer": (jobs.dim_customer, sql.DIM_CUSTOMER_SQL),
    "dim_product": (jobs.dim_product, sql.DIM_PRODUCT_SQL),
    "dim_seller": (jobs.dim_seller, sql.DIM_SELLER_SQL),
    "fact_sales": (jobs.fact_sales, sql.FACT_SALES_SQL),
    "fact_payments": (jobs.fact_payments, sql.FACT_PAYMENTS_SQL),
    "typed_orders": (jobs.typed_orders, sql.TYPED_ORDERS_SQL),
    "typed_order_items": (jobs.typed_order_items, sql.TYPED_ORDER_ITEMS_SQL),
    "latest_order_per_person": (jobs.latest_order_per_person, sql.LATEST_ORDER_PER_PERSON_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, name, which, request):
    folder = request.getfixturevalue(which)
    job, query = CASES[name]
    n = assert_same(job(spark, folder), duck(folder), query)
    assert n > 0


def test_a_report_on_payments_builds_no_sales(spark, monkeypatch):
    from tests.golden import staging_from_rows
    from vitrine.plans import reports, warehouse

    def unwanted(*args):
        raise AssertionError("sales were built")

    monkeypatch.setattr(warehouse, "fact_sales", unwanted)
    w = warehouse.build_warehouse(spark, staging_from_rows(spark))
    assert reports.payments_by_installments(w).count() > 0


def test_paired_orders_keep_only_what_the_tables_need(spark, sf0001):
    from vitrine.plans import warehouse as wh

    stg = wh.read_staging(spark, sf0001)
    pairs = wh.build_warehouse(spark, stg).orders_with_buyers
    assert "customer_id" not in pairs.columns
    assert pairs.count() == wh.order_context(stg.orders, stg.customers).count()
