"""Runnable jobs: each takes a Spark session and a folder of staged exports and returns a DataFrame.

The folder holds the staging tables as Parquet (``stg_customers.parquet`` and so on). Jobs that
report on the warehouse build it once per session, folder and calendar and reuse it.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession

from vitrine.plans import customers, profiling, quality, reports, service
from vitrine.plans import warehouse as wh
from vitrine.plans.warehouse import Calendar, Staging, Warehouse
from vitrine.schemas import STAGING_EXPORT_NAMES
from vitrine.session import scratch_path, shared_dir

_LOCK = threading.Lock()
_BUILT: dict[tuple, Warehouse] = {}


def staging(spark: SparkSession, folder: str) -> Staging:
    """The staged exports of ``folder`` as DataFrames."""
    return wh.read_staging(spark, folder)


def _application(spark: SparkSession) -> str:
    try:
        return spark.sparkContext.applicationId
    except Exception:
        return spark.conf.get("spark.app.id", "")


def warehouse(
    spark: SparkSession, folder: str, calendar: Calendar | None = None, rebuild: bool = False
) -> Warehouse:
    """The warehouse built from ``folder``, built once per session and calendar.

    Pass ``rebuild`` after the staged exports in ``folder`` have changed.
    """
    calendar = calendar or Calendar.of()
    key = (id(spark), _application(spark), folder.rstrip("/"), calendar)
    with _LOCK:
        if rebuild or key not in _BUILT:
            _BUILT[key] = wh.build_warehouse(spark, staging(spark, folder), calendar)
        return _BUILT[key]


def published_root(spark: SparkSession, folder: str) -> str:
    """Where the warehouse built from the exports in ``folder`` is published, below the shared folder."""
    return f"{shared_dir(spark)}/published/{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"


def open_published(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse last published from ``folder``. All reports of this session read it from now on,
    instead of building their own; an error when none has been published."""
    w = wh.read_warehouse(spark, published_root(spark, folder))
    with _LOCK:
        _BUILT[(id(spark), _application(spark), folder.rstrip("/"), w.calendar)] = w
    return w


# --- warehouse tables -------------------------------------------------------------------------


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension for the default bounds (it does not depend on the staged rows)."""
    return wh.dim_date(spark, Calendar.of())


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """One row per person with an order, at the address of their latest order; keys in person-id order."""
    return warehouse(spark, folder).dim_customer


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Products with Portuguese and English categories (falling back to the code, then sem_categoria)."""
    return warehouse(spark, folder).dim_product


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged seller row with its city and state; a city over 50 characters stops the job."""
    return warehouse(spark, folder).dim_seller


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales at order-item grain over all statuses, keyed to the four dimensions, typed money."""
    return warehouse(spark, folder).fact_sales


def fact_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments at payment grain keyed to customer and date; orders without items keep their payments."""
    return warehouse(spark, folder).fact_payments


def typed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with their timestamps parsed leniently: text that is not ISO date-time becomes NULL."""
    return wh.typed_orders(staging(spark, folder).orders)


def typed_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order items with strict integer and money types: bad numeric text stops the job."""
    return wh.typed_order_items(staging(spark, folder).order_items)


def latest_order_per_person(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's most recent order across all their customer records, and their order count."""
    stg = staging(spark, folder)
    return wh.latest_order_per_person(stg.orders, stg.customers)


# --- reports ----------------------------------------------------------------------------------


def _report(fn):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(warehouse(spark, folder))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


total_sales = _report(reports.total_sales)
confirmed_sales = _report(reports.confirmed_sales)
sales_at_risk = _report(reports.sales_at_risk)
order_status_rates = _report(reports.order_status_rates)
average_ticket = _report(reports.average_ticket)
executive_summary = _report(reports.executive_summary)
sales_by_category = _report(reports.sales_by_category)
top_category_share = _report(reports.top_category_share)
top_products = _report(reports.top_products)
top_customers = _report(reports.top_customers)
sales_by_geography = _report(reports.sales_by_geography)
sales_by_city = _report(reports.sales_by_city)
freight_ratio = _report(reports.freight_ratio)
freight_ratio_by_state = _report(reports.freight_ratio_by_state)
sales_by_seller = _report(reports.sales_by_seller)
risk_concentration_by_category = _report(reports.risk_concentration_by_category)
risk_concentration_by_seller = _report(reports.risk_concentration_by_seller)
sales_trend = _report(reports.sales_trend)
time_intelligence = _report(reports.time_intelligence)
seasonality = _report(reports.seasonality)
monthly_sales_by_state = _report(reports.monthly_sales_by_state)
category_month_sales = _report(reports.category_month_sales)
approx_buyers_by_month = _report(reports.approx_buyers_by_month)
payments_by_type = _report(reports.payments_by_type)
payments_by_installments = _report(reports.payments_by_installments)
payment_mix_by_month = _report(reports.payment_mix_by_month)
sales_vs_payments = _report(reports.sales_vs_payments)
sales_by_weekday = _report(reports.sales_by_weekday)
sales_by_route = _report(reports.sales_by_route)
sales_by_period = _report(reports.sales_by_period)
ratios_by_dimension = _report(reports.ratios_by_dimension)
billed_vs_paid_by_state_month = _report(reports.billed_vs_paid_by_state_month)
customer_cohort_retention = _report(customers.customer_cohort_retention)


def slice_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and payment measures side by side per customer state and year, over all rows."""
    return reports.slice_measures(
        warehouse(spark, folder),
        ["total_sales", "n_orders", "n_payments", "total_value"],
        ["customer_state", "year"],
    )


def customer_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's successive addresses with validity times, oldest first."""
    stg = staging(spark, folder)
    return customers.customer_address_history(stg.orders, stg.customers)


def delivery_lateness_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Share of delivered orders that arrived after their estimated day, per state they were sent to."""
    stg = staging(spark, folder)
    return service.delivery_lateness_by_state(stg.orders, stg.customers)


def seller_service_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellations, late dispatch and review scores per seller."""
    stg = staging(spark, folder)
    return service.seller_service_quality(stg.order_items, stg.orders, stg.order_reviews)


def freight_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Freight, sales and days to delivery per 100 km between seller and customer."""
    return service.freight_by_distance(staging(spark, folder))


# --- quality checks ---------------------------------------------------------------------------


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Staged business-key values that are NULL or held by more than one row."""
    return quality.check_unique(staging(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Staged references to orders, customers, products and sellers that match no parent row."""
    return quality.check_foreign_keys(staging(spark, folder))


def check_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged column: values over the declared length and values not castable to the warehouse type."""
    return quality.check_contract(staging(spark, folder))


def check_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each warehouse table's rows against the count its source suggests."""
    return quality.check_row_counts(staging(spark, folder), warehouse(spark, folder))


def audit_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged item and payment: loaded, or lost at its first failing join, plus multiplied rows."""
    return quality.audit_fact_load(staging(spark, folder), warehouse(spark, folder))


def category_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Products without a category and category codes without an English translation."""
    return quality.category_coverage(staging(spark, folder))


def grain_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Orders counted by their number of item rows and payment rows: the two grains differ."""
    return quality.grain_profile(staging(spark, folder))


def customer_identity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Persons holding several customer records or several addresses."""
    return quality.customer_identity_profile(staging(spark, folder))


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run every check, store the findings table in the shared folder and return it."""
    findings = quality.data_quality_report(staging(spark, folder), warehouse(spark, folder))
    return quality.write_findings(findings, scratch_path(spark, "quality-findings"))


# --- profiles ---------------------------------------------------------------------------------


def _staged_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {STAGING_EXPORT_NAMES[t]: df for t, df in staging(spark, folder).tables().items()}


def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of each staging table."""
    return profiling.profile_shape(_staged_tables(spark, folder))


def profile_types(spark: SparkSession, folder: str) -> DataFrame:
    """The narrowest type each staged text column could be cast to."""
    return profiling.profile_types(_staged_tables(spark, folder))


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count of every staged column."""
    return profiling.profile_nulls(_staged_tables(spark, folder))


def profile_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct non-NULL values of every staged column."""
    return profiling.profile_distinct(_staged_tables(spark, folder))


def profile_distinct_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-NULL values of every staged column, for very large tables."""
    return profiling.profile_distinct_approx(_staged_tables(spark, folder))


def flag_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Geolocation export rows, each flagged when it repeats an identical row."""
    return profiling.flag_duplicate_rows(staging(spark, folder).geolocation)


# --- storage ----------------------------------------------------------------------------------


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse anew from ``folder``, check it and publish it below the shared folder as the
    version that readers find from now on; report rows stored per table."""
    from vitrine.sources.warehouse_store import publish_warehouse

    return publish_warehouse(warehouse(spark, folder, rebuild=True), published_root(spark, folder))


def publish_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Store the dashboard's reports from the warehouse last published from ``folder``. Exports staged
    since then change nothing until the warehouse is built again."""
    from vitrine.sources.dashboard import publish_dashboard as publish

    return publish(spark, published_root(spark, folder))


def export_warehouse_jdbc(spark: SparkSession, folder: str) -> DataFrame:
    """Append the six warehouse tables to an in-process Derby database in 1,000-row batches.

    The database lives in memory inside this Spark process: no server and no port.
    """
    from vitrine.sources.database import export_tables_jdbc

    url = f"jdbc:derby:memory:{scratch_path(spark, 'db').rsplit('/', 1)[-1]};create=true"
    return export_tables_jdbc(spark, warehouse(spark, folder).tables(), url, "warehouse")


def create_staging_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Declare both namespaces and the nine staging tables (stored below the shared folder)."""
    from vitrine.sources.staging import create_staging_tables as create

    return create(spark, shared_dir(spark) + "/vitrine-tables")
