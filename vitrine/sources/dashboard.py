"""The tables behind the dashboard pages, stored from the published warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrine.plans import reports
from vitrine.plans.measures import MONEY
from vitrine.plans.warehouse import read_warehouse
from vitrine.sources.versions import current_version, new_version, switch_to
from vitrine.sources.warehouse_store import PublishError

# Each stored report and its column of sales.
REPORTS = {
    reports.executive_summary: "total_sales",
    reports.sales_trend: "total_sales",
    reports.time_intelligence: "total_sales",
    reports.sales_by_category: "total_sales",
    reports.top_products: "total_sales",
    reports.freight_ratio: "total_sales",
    reports.sales_by_geography: "total_sales",
    reports.top_customers: "lifetime_sales",
}
BREAKDOWNS = ("sales_trend", "sales_by_category", "sales_by_geography")


def _below(root: str) -> str:
    return f"{root.rstrip('/')}/dashboard"


def publish_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Store the dashboard's reports from the warehouse published under ``root``, without rebuilding it.

    Readers are switched to the new reports once all are written and the breakdowns by month,
    category and state each add up to total sales; otherwise the earlier reports stay. Returns
    (table_name, row_count, sales_sum).
    """
    w = read_warehouse(spark, root)
    version = new_version(_below(root))
    stored = {}
    for report, sales in REPORTS.items():
        name = report.__name__
        seen = Observation(name)
        counts = [F.count(F.lit(1)).alias("rows"), F.sum(sales).cast(MONEY).alias("sales")]
        report(w).observe(seen, *counts).write.parquet(f"{version}/{name}")
        stored[name] = (name, int(seen.get["rows"]), seen.get["sales"])
    total = stored["executive_summary"][2] or 0
    wrong = [name for name in BREAKDOWNS if (stored[name][2] or 0) != total]
    if wrong:
        raise PublishError(f"total sales are {total}, but these reports add up to another sum: {', '.join(wrong)}")
    switch_to(spark, _below(root), version)
    return spark.createDataFrame(list(stored.values()), f"table_name string, row_count bigint, sales_sum {MONEY}")


def read_dashboard(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The reports last published under ``root``, by name."""
    version = current_version(spark, _below(root))
    return {report.__name__: spark.read.parquet(f"{version}/{report.__name__}") for report in REPORTS}
