"""Publishing the warehouse: check, write all six tables as a new version, then switch to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrine.plans.warehouse import Warehouse
from vitrine.schemas import FACT_REFERENCES, WAREHOUSE_KEYS, WAREHOUSE_NAMESPACE, WAREHOUSE_TABLES, WAREHOUSE_TEXT_LENGTHS
from vitrine.sources.versions import new_version, switch_to


class PublishError(RuntimeError):
    """A pre-publication check failed; nothing was written."""


def publication_problems(w: Warehouse) -> list[str]:
    """Surrogate keys unique and non-null, every fact key found in its dimension, text within the
    declared lengths. All checks form one union of small aggregates, evaluated by a single action.
    Returns one message per failed check (empty when all pass)."""
    tables = w.tables()
    findings = []
    for name, key in WAREHOUSE_KEYS.items():
        per_key = tables[name].groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        bad = per_key.where(F.col(key).isNull() | (F.col("n") > 1)).agg(F.count(F.lit(1)).alias("violations"))
        findings.append(bad.select(F.lit(f"{name}.{key} is not unique and filled").alias("problem"), "violations"))
    for fact, refs in FACT_REFERENCES.items():
        for key, dim in refs.items():
            orphans = tables[fact].select(key).distinct().join(tables[dim].select(key), key, "left_anti")
            findings.append(
                orphans.agg(F.count(F.lit(1)).alias("violations")).select(
                    F.lit(f"{fact}.{key} has values missing from {dim}").alias("problem"), "violations"
                )
            )
    for name, limits in WAREHOUSE_TEXT_LENGTHS.items():
        counts = tables[name].agg(*[F.count_if(F.length(c) > n).alias(c) for c, n in limits.items()])
        found = [F.struct(F.lit(f"{name}.{c} longer than {n}").alias("problem"), F.col(c).alias("violations")) for c, n in limits.items()]
        findings.append(counts.select(F.inline(F.array(*found))))
    union = findings[0]
    for f in findings[1:]:
        union = union.unionByName(f)
    return [f"{r.problem}: {r.violations}" for r in union.where(F.col("violations") > 0).collect()]


def register(spark: SparkSession, table: str, path: str) -> None:
    """Point catalog ``table`` at the Parquet data in ``path``: create it, or move an existing
    entry there (metadata only: no data is deleted), then refresh cached file listings."""
    if spark.catalog.tableExists(table.replace("`", "")):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {table}")


FACTS = ("fact_sales", "fact_payments")


def publish_warehouse(
    w: Warehouse,
    root: str,
    namespace: str = WAREHOUSE_NAMESPACE,
    check: bool = True,
    partition_facts_by_date: bool = False,
) -> DataFrame:
    """Check the warehouse, store its tables as a new version under ``root``, switch readers to it and
    register the tables in ``namespace``. A failed check, or a job that dies on the way, leaves the
    earlier version current; :func:`vitrine.plans.warehouse.read_warehouse` always reads a whole one.

    With ``partition_facts_by_date`` the facts are stored in one folder per ``date_key``; a query
    that filters the calendar (a year, a month) then reads only the matching folders, through
    dynamic partition pruning of the fact-calendar join.

    Returns (table_name, row_count), counted while writing.
    """
    spark: SparkSession = w.fact_sales.sparkSession
    if check:
        problems = publication_problems(w)
        if problems:
            raise PublishError("; ".join(problems))
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    version = new_version(root)
    counts = []
    for name in WAREHOUSE_TABLES:
        seen = Observation(f"publish-{name}")
        writer = w.tables()[name].observe(seen, F.count(F.lit(1)).alias("rows")).write
        if partition_facts_by_date and name in FACTS:
            writer = writer.partitionBy("date_key")
        writer.parquet(f"{version}/{name}")
        counts.append((name, int(seen.get["rows"])))
    switch_to(spark, root, version)
    for name in WAREHOUSE_TABLES:
        register(spark, f"`{namespace}`.`{name}`", f"{version}/{name}")
        if partition_facts_by_date and name in FACTS:
            spark.catalog.recoverPartitions(f"{namespace}.{name}")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
