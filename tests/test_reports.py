import pytest

from tests.oracle import assert_same, duck
from vitrine import jobs
from vitrine.plans import customers_sql, service_sql
from vitrine.plans import reports_sql as sql

CASES = {
    "total_sales": sql.TOTAL_SALES_SQL,
    "confirmed_sales": sql.CONFIRMED_SALES_SQL,
    "sales_at_risk": sql.SALES_AT_RISK_SQL,
    "order_status_rates": sql.ORDER_STATUS_RATES_SQL,
    "average_ticket": sql.AVERAGE_TICKET_SQL,
    "executive_summary": sql.EXECUTIVE_SUMMARY_SQL,
    "sales_by_category": sql.SALES_BY_CATEGORY_SQL,
    "top_category_share": sql.TOP_CATEGORY_SHARE_SQL,
    "top_products": sql.TOP_PRODUCTS_SQL,
    "top_customers": sql.TOP_CUSTOMERS_SQL,
    "sales_by_geography": sql.SALES_BY_GEOGRAPHY_SQL,
    "sales_by_city": sql.SALES_BY_CITY_SQL,
    "freight_ratio": sql.FREIGHT_RATIO_SQL,
    "freight_ratio_by_state": sql.FREIGHT_RATIO_BY_STATE_SQL,
    "sales_by_seller": sql.SALES_BY_SELLER_SQL,
    "risk_concentration_by_category": sql.RISK_CONCENTRATION_BY_CATEGORY_SQL,
    "risk_concentration_by_seller": sql.RISK_CONCENTRATION_BY_SELLER_SQL,
    "sales_trend": sql.SALES_TREND_SQL,
    "time_intelligence": sql.TIME_INTELLIGENCE_SQL,
    "seasonality": sql.SEASONALITY_SQL,
    "monthly_sales_by_state": sql.MONTHLY_SALES_BY_STATE_SQL,
    "category_month_sales": sql.CATEGORY_MONTH_SALES_SQL,
    "payments_by_type": sql.PAYMENTS_BY_TYPE_SQL,
    "payments_by_installments": sql.PAYMENTS_BY_INSTALLMENTS_SQL,
    "payment_mix_by_month": sql.PAYMENT_MIX_BY_MONTH_SQL,
    "sales_vs_payments": sql.SALES_VS_PAYMENTS_SQL,
    "slice_measures": sql.SLICE_MEASURES_BY_STATE_AND_YEAR_SQL,
    "sales_by_weekday": sql.SALES_BY_WEEKDAY_SQL,
    "sales_by_route": sql.SALES_BY_ROUTE_SQL,
    "sales_by_period": sql.SALES_BY_PERIOD_SQL,
    "ratios_by_dimension": sql.RATIOS_BY_DIMENSION_SQL,
    "billed_vs_paid_by_state_month": sql.BILLED_VS_PAID_BY_STATE_MONTH_SQL,
    "customer_address_history": customers_sql.CUSTOMER_ADDRESS_HISTORY_SQL,
    "customer_cohort_retention": customers_sql.CUSTOMER_COHORT_RETENTION_SQL,
    "delivery_lateness_by_state": service_sql.DELIVERY_LATENESS_BY_STATE_SQL,
    "seller_service_quality": service_sql.SELLER_SERVICE_QUALITY_SQL,
    "freight_by_distance": service_sql.FREIGHT_BY_DISTANCE_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, name, which, request):
    folder = request.getfixturevalue(which)
    n = assert_same(getattr(jobs, name)(spark, folder), duck(folder), CASES[name])
    assert n > 0
