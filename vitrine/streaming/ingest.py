"""Ingest raw CSV exports as they land, one landing folder per staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.schemas import STAGING_TABLES
from vitrine.sources.files import exists, read_csv_raw

BATCH_COLUMN = "ingest_batch"


def start_ingest(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    output: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream new ``.csv`` files of ``landing`` into the staging table stored at ``output``.

    The file source remembers every file name it has taken (the same name is read once). Each
    micro-batch reads its files by header, as text, exactly like a batch load, and replaces the
    folder ``<output>/ingest_batch=<id>``, so a batch replayed after a failure is not doubled.
    """
    layout = STAGING_TABLES[table]
    files = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("pathGlobFilter", "*.csv")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        # Files this much older than the newest one are skipped, by default a week. A late export
        # may keep any modification time, back to 1970 if its archive stored none.
        .option("maxFileAge", "365000d")
        .load(landing)
        .select("path")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # One row per new file: the list is bounded by max_files_per_trigger.
        paths = [r.path for r in batch.collect()]
        if not paths:
            return
        rows = read_csv_raw(spark, paths, layout)
        rows.write.mode("overwrite").parquet(f"{output.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    writer = files.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.queryName(f"ingest_{table}").start()


def read_ingested(spark: SparkSession, output: str, table: str) -> DataFrame:
    """The rows ingested so far, in the table's declared columns; none before the first batch."""
    layout = STAGING_TABLES[table]
    if not exists(spark, output):
        return spark.createDataFrame([], layout.schema())
    return spark.read.parquet(output).select(*layout.column_names)


def ingested_counts(spark: SparkSession, outputs: dict[str, str]) -> DataFrame:
    """(table_name, rows_ingested) for each table's ingestion output folder."""
    frames = [
        read_ingested(spark, path, table).agg(F.count(F.lit(1)).alias("rows_ingested")).select(
            F.lit(table).alias("table_name"), "rows_ingested"
        )
        for table, path in outputs.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
