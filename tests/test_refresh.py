"""A refreshed warehouse equals one built anew from all exports."""

import pytest
from pyspark.sql import functions as F

from vitrine.plans.refresh import refresh_warehouse, union_staging
from vitrine.plans.warehouse import Calendar, Staging, build_warehouse, read_staging


def _by_hash(staging: Staging, keys: dict[str, str], new: bool) -> Staging:
    """The tables in ``keys`` cut in two by a hash of the named column; the others count as old."""
    part = {}
    for name, df in staging.tables().items():
        later = F.crc32(F.coalesce(keys[name], F.lit(""))) % 8 == 0 if name in keys else F.lit(False)
        part[name] = df.where(later if new else ~later)
    return Staging(**part)


@pytest.fixture(scope="module")
def exports(spark, sf0001):
    keys = {"customers": "customer_id", "orders": "order_id", "order_items": "order_id", "order_payments": "order_id"}
    keys |= {"products": "product_id", "sellers": "seller_id", "product_category_name_translation": "product_category_name"}
    staging = read_staging(spark, sf0001)
    return _by_hash(staging, keys, new=False), _by_hash(staging, keys, new=True)


@pytest.mark.parametrize("calendar", [None, Calendar.of("2017-03-01", "2019-12-31")])
def test_refresh_equals_rebuild(spark, exports, calendar):
    old, new = exports
    base = build_warehouse(spark, old)
    refreshed = refresh_warehouse(base, old, new, calendar).tables()
    rebuilt = build_warehouse(spark, union_staging(old, new), calendar).tables()
    assert refreshed["fact_sales"].count() > base.fact_sales.count() / 2 > 0
    for name, rows in rebuilt.items():
        assert refreshed[name].exceptAll(rows).count() == rows.exceptAll(refreshed[name]).count() == 0, name
