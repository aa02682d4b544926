"""Staging namespace: declare the nine text tables, append exports to them by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrine.schemas import DEFAULT_MANIFEST, STAGING_NAMESPACE, STAGING_TABLES, WAREHOUSE_NAMESPACE
from vitrine.sources.files import read_csv_raw


def create_staging_tables(
    spark: SparkSession,
    root: str,
    namespace: str = STAGING_NAMESPACE,
    warehouse_namespace: str = WAREHOUSE_NAMESPACE,
) -> DataFrame:
    """Create both namespaces and the nine staging tables if missing, stored under ``root``.

    Existing tables and their rows stay as they are, so running it twice changes nothing. Returns
    the declared columns as read back from the catalog: table, position, column, max length.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{warehouse_namespace}`")
    root = root.rstrip("/")
    for name, layout in STAGING_TABLES.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{name}` ({layout.ddl()}) "
            f"USING parquet LOCATION '{root}/{namespace}/{name}'"
        )
    return declared_columns(spark, namespace)


def _declared_length(field) -> int | None:
    text = field.metadata.get("__CHAR_VARCHAR_TYPE_STRING")
    if text and text.lower().startswith(("varchar(", "char(")):
        return int(text[text.index("(") + 1 : -1])
    return None


def declared_columns(spark: SparkSession, namespace: str = STAGING_NAMESPACE) -> DataFrame:
    """(table_name, column_position, column_name, max_length) of the staging tables in the catalog."""
    rows = []
    for name in STAGING_TABLES:
        schema = spark.table(f"`{namespace}`.`{name}`").schema
        for i, field in enumerate(schema.fields, start=1):
            rows.append((name, i, field.name, _declared_length(field)))
    return spark.createDataFrame(rows, "table_name string, column_position int, column_name string, max_length int")


def append_staging(df: DataFrame, table: str) -> Observation:
    """Append ``df`` to the existing ``table`` by column name, adding no index column.

    A frame column the table lacks is an error; a table column the frame lacks is NULL. The
    table's declared lengths are enforced by the write. Returns an observation whose ``rows``
    metric is the number of rows written, counted during the write itself.
    """
    spark = df.sparkSession
    target = spark.table(table).columns
    unknown = [c for c in df.columns if c not in target]
    if unknown:
        raise ValueError(f"columns {unknown} are not in {table}")
    aligned = df.select(*[(F.col(f"`{c}`") if c in df.columns else F.lit(None)).cast("string").alias(c) for c in target])
    seen = Observation(f"append-{table}")
    aligned.observe(seen, F.count(F.lit(1)).alias("rows")).write.insertInto(table)
    return seen


def stage_raw_exports(
    spark: SparkSession,
    folder: str,
    root: str,
    manifest: dict[str, str] | None = None,
    namespace: str = STAGING_NAMESPACE,
    strict: bool = True,
) -> DataFrame:
    """Load each CSV of the file-to-table ``manifest`` from ``folder`` into its staging table.

    Every value stays text; missing-value tokens become NULL; loads append. Each file is one
    scan-and-append job; rows never pass through the driver. Returns rows loaded per table.
    """
    manifest = manifest or DEFAULT_MANIFEST
    create_staging_tables(spark, root, namespace)
    loaded = []
    for file_name, table in manifest.items():
        df = read_csv_raw(spark, f"{folder.rstrip('/')}/{file_name}", STAGING_TABLES[table], strict=strict)
        seen = append_staging(df, f"`{namespace}`.`{table}`")
        loaded.append((table, int(seen.get["rows"])))
    return spark.createDataFrame(loaded, "table_name string, rows_loaded bigint")
