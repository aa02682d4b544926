"""Plan properties: no Python in any job, and no single-partition step over rows that grow."""

import contextlib
import io

import pytest

from vitrine import jobs

# Windows over at most one row per calendar month or over a top-k list: bounded by parameters.
BOUNDED_SINGLE_PARTITION = {"time_intelligence", "top_category_share", "top_products", "top_customers"}

JOBS = [
    "fact_sales",
    "fact_payments",
    "dim_customer",
    "latest_order_per_person",
    "total_sales",
    "executive_summary",
    "sales_by_category",
    "top_category_share",
    "top_products",
    "top_customers",
    "sales_by_geography",
    "sales_by_city",
    "freight_ratio",
    "sales_by_seller",
    "risk_concentration_by_seller",
    "sales_trend",
    "time_intelligence",
    "seasonality",
    "monthly_sales_by_state",
    "category_month_sales",
    "approx_buyers_by_month",
    "payments_by_type",
    "payment_mix_by_month",
    "sales_vs_payments",
    "slice_measures",
    "check_unique",
    "check_foreign_keys",
    "check_contract",
    "audit_fact_load",
    "grain_profile",
    "customer_identity_profile",
    "profile_types",
    "profile_distinct",
    "profile_distinct_approx",
    "flag_duplicates",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for python in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python not in text, f"{name} runs Python per row"
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line and name not in BOUNDED_SINGLE_PARTITION:
            # Only a global aggregate may gather into one partition, and only its partial results.
            assert "Aggregate(keys=[], functions=[partial_" in lines[i + 1], f"{name}: unbounded single-partition step"


def test_reports_read_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.total_sales(spark, sf0001))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert scans and all("[price" in s and "customer_key" not in s and "order_status" not in s for s in scans)
