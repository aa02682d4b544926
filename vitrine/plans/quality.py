"""Data-quality checks over staging and the warehouse, each returning a table of findings.

Keys unique and filled, references resolved, text within declared lengths and castable to its
warehouse type, row counts as the sources suggest, and an account of every staged fact row:
loaded, or lost at the first join it fails, plus rows multiplied by repeated keys.
A ``strict`` mode turns any finding into a failed job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import is_int_text, is_iso_timestamp_text, iso_timestamp
from vitrine.plans.warehouse import Calendar, Staging, Warehouse
from vitrine.schemas import STAGING_EXPORT_NAMES, STAGING_TABLES, TYPED_COLUMNS
from vitrine.session import stored


class QualityError(RuntimeError):
    """Raised by strict checks when they find a violation."""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _fail_if_any(findings: DataFrame, what: str) -> DataFrame:
    if findings.limit(1).count() > 0:
        raise QualityError(f"{what} found violations: {findings.limit(20).collect()}")
    return findings


def export_name(table: str) -> str:
    """Name of a staging table as exported (``stg_customers``)."""
    return STAGING_EXPORT_NAMES[table]


UNIQUE_KEYS = [
    ("customers", "customer_id"),
    ("orders", "order_id"),
    ("products", "product_id"),
    ("sellers", "seller_id"),
    ("product_category_name_translation", "product_category_name"),
]


def check_unique(stg: Staging, strict: bool = False) -> DataFrame:
    """Business-key values that are NULL or held by more than one row of their staging table."""
    frames = []
    for table, key in UNIQUE_KEYS:
        counts = getattr(stg, table).groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows"))
        frames.append(
            counts.where(F.col("key_value").isNull() | (F.col("n_rows") > 1)).select(
                F.lit(export_name(table)).alias("table_name"), F.lit(key).alias("key_column"), "key_value", "n_rows"
            )
        )
    found = _union(frames)
    return _fail_if_any(found, "check_unique") if strict else found


REFERENCES = [
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "orders", "order_id"),
    ("order_reviews", "order_id", "orders", "order_id"),
    ("orders", "customer_id", "customers", "customer_id"),
]


def check_foreign_keys(stg: Staging, strict: bool = False) -> DataFrame:
    """Distinct child values that are NULL or match no parent value exactly, with their row counts."""
    frames = []
    for child, ccol, parent, pcol in REFERENCES:
        values = getattr(stg, child).groupBy(F.col(ccol).alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows"))
        parents = getattr(stg, parent).select(F.col(pcol).alias("key_value")).distinct()
        orphans = values.join(parents, "key_value", "left_anti")
        relation = f"{export_name(child)}.{ccol}->{export_name(parent)}.{pcol}"
        frames.append(orphans.select(F.lit(relation).alias("relation"), "key_value", "n_rows"))
    found = _union(frames)
    return _fail_if_any(found, "check_foreign_keys") if strict else found


def _bad_type(c: Column, target: str) -> Column:
    if target == "int":
        return ~is_int_text(c)
    if target == "timestamp":
        return ~is_iso_timestamp_text(c)
    return c.try_cast(target).isNull()


def check_contract(stg: Staging, strict: bool = False) -> DataFrame:
    """Per staged column: values longer than the declared length and values not castable to the
    column's warehouse type. One aggregation pass per table, then one row per column.
    """
    frames = []
    for table, spec in STAGING_TABLES.items():
        df = getattr(stg, table)
        aggs, rows = [], []
        for i, (column, length) in enumerate(spec.columns):
            c = F.col(column)
            target = TYPED_COLUMNS.get(column)
            long_count = F.count_if(F.length(c) > length) if length is not None else F.lit(0)
            bad_count = F.count_if(c.isNotNull() & _bad_type(c, target)) if target else F.lit(0)
            aggs += [long_count.cast("bigint").alias(f"l{i}"), bad_count.cast("bigint").alias(f"b{i}")]
            rows.append(
                F.struct(
                    F.lit(column).alias("column_name"),
                    F.lit(length).cast("int").alias("max_length"),
                    F.col(f"l{i}").alias("n_too_long"),
                    F.lit(target).cast("string").alias("target_type"),
                    F.col(f"b{i}").alias("n_bad_type"),
                )
            )
        one = df.agg(*aggs)
        frames.append(
            one.select(F.inline(F.array(*rows))).select(F.lit(export_name(table)).alias("table_name"), "*")
        )
    found = _union(frames)
    if strict:
        _fail_if_any(found.where((F.col("n_too_long") > 0) | (F.col("n_bad_type") > 0)), "check_contract")
    return found


def check_row_counts(stg: Staging, w: Warehouse, calendar: Calendar | None = None) -> DataFrame:
    """Each warehouse table's row count against the count its source suggests."""
    spark = w.fact_sales.sparkSession
    calendar = calendar or w.calendar

    def pair(name: str, source: Column, source_df: DataFrame, table: DataFrame) -> DataFrame:
        src = source_df.agg(source.cast("bigint").alias("source_count"))
        built = table.agg(F.count(F.lit(1)).alias("warehouse_count"))
        # Both sides are single-row aggregates; the scalar subquery ships one number.
        return src.select(
            F.lit(name).alias("table_name"), "source_count", built.select("warehouse_count").scalar().alias("warehouse_count")
        )

    frames = [
        pair("dim_date", F.lit(calendar.days), spark.range(1), w.dim_date),
        pair("dim_customer", F.count_distinct("customer_unique_id"), stg.customers, w.dim_customer),
        pair("dim_product", F.count(F.lit(1)), stg.products, w.dim_product),
        pair("dim_seller", F.count(F.lit(1)), stg.sellers, w.dim_seller),
        pair("fact_sales", F.count(F.lit(1)), stg.order_items, w.fact_sales),
        pair("fact_payments", F.count(F.lit(1)), stg.order_payments, w.fact_payments),
    ]
    return _union(frames).withColumn("matches", F.col("source_count") == F.col("warehouse_count"))


def _order_stage(stg: Staging, calendar: Calendar) -> DataFrame:
    """Per order_id, how far its best staged export gets: 1 customer missing, 2 no timestamp,
    3 outside the calendar, 4 loadable."""
    orders = stg.orders.select("order_id", "customer_id", iso_timestamp("order_purchase_timestamp").alias("ts"))
    buyers = stg.customers.select("customer_id", F.lit(True).alias("has_customer")).distinct()
    date = F.to_date("ts")
    stage = (
        F.when(F.col("has_customer").isNull(), 1)
        .when(F.col("ts").isNull(), 2)
        .when((date < F.lit(calendar.start)) | (date > F.lit(calendar.end)), 3)
        .otherwise(4)
    )
    return orders.join(buyers, "customer_id", "left").groupBy("order_id").agg(F.max(stage).alias("stage"))


def _stage_reason() -> Column:
    stage = F.col("stage")
    return (
        F.when(stage.isNull(), "order")
        .when(stage == 1, "customer")
        .when(stage == 2, "timestamp")
        .when(stage == 3, "calendar")
    )


def audit_fact_load(stg: Staging, w: Warehouse, calendar: Calendar | None = None) -> DataFrame:
    """Every staged item and payment row: loaded into its fact, or lost at its first failing
    join, plus 'extra' fact rows that repeated keys on a joined side created."""
    calendar = calendar or w.calendar
    stages = _order_stage(stg, calendar)
    products = stg.products.select("product_id", F.lit(True).alias("has_product")).distinct()
    sellers = stg.sellers.select("seller_id", F.lit(True).alias("has_seller")).distinct()
    items = (
        stg.order_items.select("order_id", "product_id", "seller_id")
        .join(stages, "order_id", "left")
        .join(products, "product_id", "left")
        .join(sellers, "seller_id", "left")
    )
    item_reason = (
        _stage_reason().when(F.col("has_product").isNull(), "product")
        .when(F.col("has_seller").isNull(), "seller")
        .otherwise("loaded")
    )
    payments = stg.order_payments.select("order_id").join(stages, "order_id", "left")
    pay_reason = _stage_reason().otherwise("loaded")

    def account(name: str, rows: DataFrame, reason: Column, fact: DataFrame) -> DataFrame:
        counted = rows.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("n_rows"))
        # Loaded rows also count against the stored ones; what remains are the extra rows.
        spent = F.when(F.col("reason") == "loaded", F.struct(F.lit("extra").alias("reason"), (-F.col("n_rows")).alias("n_rows")))
        entries = F.array_compact(F.array(F.struct("reason", "n_rows"), spent))
        stored_rows = fact.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("extra").alias("reason"), "n_rows")
        both = counted.select(F.inline(entries)).unionByName(stored_rows).groupBy("reason").agg(F.sum("n_rows").alias("n_rows"))
        return both.where("n_rows > 0").select(F.lit(name).alias("fact_name"), "reason", "n_rows")

    return account("fact_sales", items, item_reason, w.fact_sales).unionByName(
        account("fact_payments", payments, pay_reason, w.fact_payments)
    )


def category_coverage(stg: Staging) -> DataFrame:
    """Products without a category and categories without an English translation (exact text)."""
    products, translation = stg.products, stg.product_category_name_translation
    codes = products.where(F.col("product_category_name").isNotNull()).select("product_category_name").distinct()
    known = translation.select("product_category_name").distinct()
    spark = products.sparkSession
    return spark.range(1).select(
        products.select(F.count_if(F.col("product_category_name").isNull())).scalar().alias(
            "products_without_category"
        ),
        codes.select(F.count(F.lit(1))).scalar().alias("n_categories"),
        codes.join(known, "product_category_name", "left_anti").select(F.count(F.lit(1))).scalar().alias(
            "categories_without_translation"
        ),
        known.join(codes, "product_category_name", "left_anti").select(F.count(F.lit(1))).scalar().alias(
            "unused_translations"
        ),
    )


def grain_profile(stg: Staging) -> DataFrame:
    """Orders counted by (item rows, payment rows): items and payments have different grains."""
    items = stg.order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_items"))
    pays = stg.order_payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_payments"))
    both = items.join(pays, "order_id", "full_outer").select(
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce("n_payments", F.lit(0)).cast("bigint").alias("n_payments"),
    )
    return both.groupBy("n_items", "n_payments").agg(F.count(F.lit(1)).alias("n_orders"))


def customer_identity_profile(stg: Staging) -> DataFrame:
    """Persons with several customer records or several addresses (NULL counts as a value)."""
    address = F.struct("customer_zip_code_prefix", "customer_city", "customer_state")
    per_person = (
        stg.customers.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            F.count_distinct("customer_id").alias("n_customer_ids"),
            F.count_distinct(address).alias("n_addresses"),
        )
    )
    return per_person.where((F.col("n_customer_ids") > 1) | (F.col("n_addresses") > 1))


def data_quality_report(stg: Staging, w: Warehouse, strict: bool = False) -> DataFrame:
    """One table of findings: check, checked table and number of violations, violations only."""
    unique = check_unique(stg).groupBy("table_name").agg(F.sum("n_rows").alias("violations")).select(
        F.lit("unique").alias("check_name"), "table_name", "violations"
    )
    reference = (
        check_foreign_keys(stg)
        .select(F.split("relation", r"\.").getItem(0).alias("table_name"), "n_rows")
        .groupBy("table_name")
        .agg(F.sum("n_rows").alias("violations"))
        .select(F.lit("reference").alias("check_name"), "table_name", "violations")
    )
    contract = stored(check_contract(stg), "contract-findings")
    too_long = contract.groupBy("table_name").agg(F.sum("n_too_long").alias("violations")).select(
        F.lit("too_long").alias("check_name"), "table_name", "violations"
    )
    bad_type = contract.groupBy("table_name").agg(F.sum("n_bad_type").alias("violations")).select(
        F.lit("bad_type").alias("check_name"), "table_name", "violations"
    )
    counts = check_row_counts(stg, w).where(~F.col("matches")).select(
        F.lit("row_count").alias("check_name"),
        "table_name",
        F.abs(F.col("source_count") - F.col("warehouse_count")).alias("violations"),
    )
    audit = stored(audit_fact_load(stg, w), "load-audit")
    lost = audit.where(~F.col("reason").isin("loaded", "extra")).groupBy(
        F.col("fact_name").alias("table_name")
    ).agg(F.sum("n_rows").alias("violations")).select(F.lit("lost").alias("check_name"), "table_name", "violations")
    multiplied = audit.where(F.col("reason") == "extra").select(
        F.lit("multiplied").alias("check_name"), F.col("fact_name").alias("table_name"), F.col("n_rows").alias("violations")
    )
    found = _union([unique, reference, too_long, bad_type, counts, lost, multiplied]).select(
        "check_name", "table_name", F.col("violations").cast("bigint").alias("violations")
    ).where(F.col("violations") > 0)
    return _fail_if_any(found, "data_quality_report") if strict else found


def write_findings(findings: DataFrame, path: str) -> DataFrame:
    """Store findings as Parquet at ``path`` (replacing earlier findings) and read them back."""
    findings.write.mode("overwrite").parquet(path)
    return findings.sparkSession.read.parquet(path)
