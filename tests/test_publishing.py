"""Publishing once and reading everywhere."""

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.golden import staging_from_rows
from vitrine import jobs
from vitrine.plans import reports
from vitrine.plans.warehouse import Calendar, build_warehouse, read_warehouse
from vitrine.sources import dashboard
from vitrine.sources.versions import current_version
from vitrine.sources.warehouse_store import PublishError, publish_warehouse


@pytest.fixture(scope="module")
def stored_exports(spark):
    """The invented staging set, stored as a job expects it."""
    from vitrine.schemas import STAGING_EXPORT_NAMES

    folder = tempfile.mkdtemp(prefix="vitrine-exports-")
    for table, df in staging_from_rows(spark).tables().items():
        df.write.parquet(f"{folder}/{STAGING_EXPORT_NAMES[table]}.parquet")
    return folder


def test_reports_come_from_the_published_tables(spark, stored_exports):
    with pytest.raises(FileNotFoundError):
        jobs.publish_dashboard(spark, stored_exports)
    jobs.build_warehouse(spark, stored_exports)
    first = {r.table_name: (r.row_count, r.sales_sum) for r in jobs.publish_dashboard(spark, stored_exports).collect()}
    d = Decimal
    assert first == {
        "executive_summary": (1, d("400.00")), "sales_trend": (36, d("400.00")), "time_intelligence": (36, d("400.00")),
        "sales_by_category": (3, d("400.00")), "top_products": (3, d("400.00")), "freight_ratio": (4, d("800.00")),
        "sales_by_geography": (2, d("400.00")), "top_customers": (2, d("400.00")),
    }
    # Exports staged later change nothing, also for a session that never built a warehouse.
    items = f"{stored_exports}/stg_order_items.parquet"
    late = [("o1", "3", "p1", "s1", None, "1000.00", "0.00")]
    spark.createDataFrame(late, spark.read.parquet(items).schema).write.mode("append").parquet(items)
    jobs._BUILT.clear()
    other = spark.newSession()
    assert {r.table_name: (r.row_count, r.sales_sum) for r in jobs.publish_dashboard(other, stored_exports).collect()} == first
    assert jobs._BUILT == {}
    root = jobs.published_root(spark, stored_exports)
    assert dashboard.read_dashboard(other, root)["executive_summary"].first().total_sales == d("400.00")
    jobs.open_published(spark, stored_exports)
    assert jobs.total_sales(spark, stored_exports).first().total_sales == d("400.00")
    jobs.build_warehouse(spark, stored_exports)
    assert jobs.total_sales(spark, stored_exports).first().total_sales == d("1400.00")


def test_wrong_totals_leave_the_earlier_reports(spark, monkeypatch):
    w = build_warehouse(spark, staging_from_rows(spark), Calendar.of())
    root = tempfile.mkdtemp(prefix="vitrine-dashboard-")
    publish_warehouse(w, root, "wh_dashboard_test")
    dashboard.publish_dashboard(spark, root)
    before = current_version(spark, f"{root}/dashboard")

    def sales_trend(w):
        return reports.sales_trend(w).where("year = 2018")

    listed = {(sales_trend if r is reports.sales_trend else r): c for r, c in dashboard.REPORTS.items()}
    monkeypatch.setattr(dashboard, "REPORTS", listed)
    with pytest.raises(PublishError, match="sales_trend"):
        dashboard.publish_dashboard(spark, root)
    assert current_version(spark, f"{root}/dashboard") == before


def test_a_job_that_dies_midway_changes_nothing(spark, monkeypatch):
    w = build_warehouse(spark, staging_from_rows(spark), Calendar.of())
    root = tempfile.mkdtemp(prefix="vitrine-midway-")
    publish_warehouse(w, root, "wh_midway_test")
    before = current_version(spark, root)
    w.fact_payments = w.fact_payments.withColumn("payment_type", F.raise_error(F.lit("lost")).cast("string"))
    with pytest.raises(Exception):
        publish_warehouse(w, root, "wh_midway_test", check=False)
    assert current_version(spark, root) == before
    assert read_warehouse(spark, root).fact_payments.count() == 5
    assert os.path.basename(before) in spark.table("wh_midway_test.fact_sales").inputFiles()[0]
