import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from vitrine import jobs
from vitrine.plans import profiling_sql, quality_sql

CASES = {
    "check_unique": quality_sql.CHECK_UNIQUE_SQL,
    "check_foreign_keys": quality_sql.CHECK_FOREIGN_KEYS_SQL,
    "check_contract": profiling_sql.CHECK_CONTRACT_SQL,
    "check_row_counts": quality_sql.CHECK_ROW_COUNTS_SQL,
    "audit_fact_load": quality_sql.AUDIT_FACT_LOAD_SQL,
    "category_coverage": quality_sql.CATEGORY_COVERAGE_SQL,
    "grain_profile": quality_sql.GRAIN_PROFILE_SQL,
    "customer_identity_profile": quality_sql.CUSTOMER_IDENTITY_PROFILE_SQL,
    "profile_shape": profiling_sql.PROFILE_SHAPE_SQL,
    "profile_nulls": profiling_sql.PROFILE_NULLS_SQL,
    "profile_types": profiling_sql.PROFILE_TYPES_SQL,
    "profile_distinct": profiling_sql.PROFILE_DISTINCT_SQL,
    "flag_duplicates": profiling_sql.FLAG_DUPLICATES_SQL,
}

MAY_BE_EMPTY = {"check_unique", "check_foreign_keys", "customer_identity_profile"}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, name, which, request):
    folder = request.getfixturevalue(which)
    n = assert_same(getattr(jobs, name)(spark, folder), duck(folder), CASES[name])
    assert n > 0 or name in MAY_BE_EMPTY


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approximate_distinct_within_bound(spark, which, request):
    folder = request.getfixturevalue(which)
    exact = {(r[0], r[1]): r[2] for r in jobs.profile_distinct(spark, folder).collect()}
    approx = {(r[0], r[1]): r[2] for r in jobs.profile_distinct_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        allowed = 2 if n <= 40 else 0.05 * n
        assert abs(approx[key] - n) <= allowed, (key, n, approx[key])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approximate_buyers_within_bound(spark, which, request):
    folder = request.getfixturevalue(which)
    w = jobs.warehouse(spark, folder)
    rows = w.fact_sales.join(w.dim_date, "date_key")
    exact = {
        (r.year, r.month): (r.b, r.o)
        for r in rows.groupBy("year", "month")
        .agg(F.count_distinct("customer_key").alias("b"), F.count_distinct("order_id").alias("o"))
        .collect()
    }
    approx = {(r.year, r.month): (r.buyers_estimate, r.orders_estimate) for r in jobs.approx_buyers_by_month(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for key, pair in exact.items():
        for n, est in zip(pair, approx[key]):
            assert abs(est - n) <= (2 if n <= 40 else 0.05 * n), (key, n, est)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quality_report_sums_findings(spark, which, request):
    folder = request.getfixturevalue(which)
    report = {(r.check_name, r.table_name): r.violations for r in jobs.data_quality_report(spark, folder).collect()}
    assert all(v > 0 for v in report.values())
    unique = jobs.check_unique(spark, folder).groupBy("table_name").agg(F.sum("n_rows")).collect()
    for table, total in unique:
        assert report[("unique", table)] == total
    audit = jobs.audit_fact_load(spark, folder).collect()
    for fact in ("fact_sales", "fact_payments"):
        lost = sum(r.n_rows for r in audit if r.fact_name == fact and r.reason not in ("loaded", "extra"))
        assert report.get(("lost", fact), 0) == lost
