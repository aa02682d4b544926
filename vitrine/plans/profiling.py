"""Profiles of staged tables, computed as distributed aggregations that return tables.

Shape, NULL counts and type inference take one aggregation pass per table. Exact distinct counts
unpivot the table into (column, value) pairs and count distinct pairs per column, so there is one
shuffle for all columns instead of one expansion per ``count(DISTINCT)``; the approximate mode
uses mergeable HyperLogLog++ sketches in a single pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import is_iso_timestamp_text
from vitrine.operators import flag_duplicates

# A 64-bit integer: optional minus sign and digits (leading zeros allowed).
BIGINT_PATTERN = r"^-?\d+\z"
# A floating number: optional sign, digits with at most one decimal point, optional exponent.
DOUBLE_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _per_column(df: DataFrame, table: str, fields: dict[str, list[tuple[str, Column]]]) -> DataFrame:
    """Aggregate once, then turn the single row into one row per column."""
    aggs, rows = [], []
    for i, (column, exprs) in enumerate(fields.items()):
        parts = [F.lit(column).alias("column_name")]
        for j, (name, agg) in enumerate(exprs):
            aggs.append(agg.alias(f"c{i}_{j}"))
            parts.append(F.col(f"c{i}_{j}").alias(name))
        rows.append(F.struct(*parts))
    one = df.agg(*aggs)
    return one.select(F.inline(F.array(*rows))).select(F.lit(table).alias("table_name"), "*")


def profile_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows (repeats and all-NULL rows included) and columns of each table."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
            )
            for name, df in tables.items()
        ]
    )


def profile_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every column (empty text is a value) and the table's row count."""
    frames = []
    for name, df in tables.items():
        fields = {
            c: [("null_count", F.count_if(F.col(c).isNull()).cast("bigint")), ("n_rows", F.count(F.lit(1)))]
            for c in df.columns
        }
        frames.append(_per_column(df, name, fields))
    return _union(frames)


def _text_type(c: Column) -> Column:
    present = c.isNotNull()
    all_of = lambda pred: F.coalesce(F.bool_and(F.when(present, pred)), F.lit(False))
    is_bigint = c.rlike(BIGINT_PATTERN) & c.try_cast("bigint").isNotNull()
    is_double = c.rlike(DOUBLE_PATTERN)
    is_ts = is_iso_timestamp_text(c) & (F.substring(c, 11, 1) == " ")
    return (
        F.when(all_of(is_bigint), "bigint")
        .when(all_of(is_double), "double")
        .when(all_of(is_ts), "timestamp")
        .otherwise("string")
    )


def profile_types(tables: dict[str, DataFrame]) -> DataFrame:
    """The narrowest of bigint, double, timestamp that every non-NULL text value fits, else string."""
    frames = []
    for name, df in tables.items():
        fields = {c: [("inferred_type", _text_type(F.col(c)))] for c in df.columns}
        frames.append(_per_column(df, name, fields))
    return _union(frames)


def profile_distinct(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact distinct non-NULL values per column, compared exactly."""
    frames = []
    for name, df in tables.items():
        cols = df.columns
        text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
        pairs = text.unpivot([], cols, "column_name", "value").where(F.col("value").isNotNull())
        counts = pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
        # Every column gets a row, 0 when it holds no value; the column list is the table's schema.
        names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, pos int")
        frames.append(
            F.broadcast(names)
            .join(counts, "column_name", "left")
            .select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
            )
        )
    return _union(frames)


def profile_distinct_approx(tables: dict[str, DataFrame], lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL values per column from HyperLogLog sketches with 2^lg_k
    buckets (about 0.8% relative error at 14).

    The table is unpivoted to (column, value) pairs and one sketch is kept per column; sketches
    merge across partitions, so no value is shuffled and the result does not depend on order.
    """
    frames = []
    for name, df in tables.items():
        cols = df.columns
        text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
        pairs = text.unpivot([], cols, "column_name", "value")
        sketches = pairs.where(F.col("value").isNotNull()).groupBy("column_name").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("value", lg_k)).cast("bigint").alias("distinct_estimate")
        )
        names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, pos int")
        frames.append(
            F.broadcast(names)
            .join(sketches, "column_name", "left")
            .select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.coalesce("distinct_estimate", F.lit(0)).cast("bigint").alias("distinct_estimate"),
            )
        )
    return _union(frames)


def flag_duplicate_rows(df: DataFrame) -> DataFrame:
    """Every row plus ``is_duplicate``: k - 1 of each k identical rows are flagged."""
    return flag_duplicates(df, "is_duplicate")


def count_duplicate_rows(df: DataFrame) -> Column:
    """Rows that repeat an earlier identical row (NULL equal to NULL), as a scalar subquery."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__k"))
    return groups.select(F.coalesce(F.sum(F.col("__k") - 1), F.lit(0)).cast("bigint")).scalar()


def profile_file(df: DataFrame, file_name: str) -> DataFrame:
    """Profile of one file read with inferred types: one row per column.

    Shape, NULL counts and the duplicate-row count come from aggregations; distinct counts from
    the unpivoted (column, value) pairs, values compared in their text form.
    """
    cols = df.columns
    spark = df.sparkSession
    n_rows = df.select(F.count(F.lit(1))).scalar()
    duplicates = count_duplicate_rows(df)
    nulls = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    null_rows = nulls.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("null_count")) for i, c in enumerate(cols)])
        )
    )
    text = df.select(*[F.col(f"`{c}`").cast("string").alias(f"v{i}") for i, c in enumerate(cols)])
    pairs = text.unpivot([], [f"v{i}" for i in range(len(cols))], "pos", "value").where(F.col("value").isNotNull())
    distinct = pairs.distinct().groupBy("pos").agg(F.count(F.lit(1)).alias("distinct_count"))
    layout = spark.createDataFrame(
        [(c, f"v{i}", f.dataType.simpleString()) for i, (c, f) in enumerate(zip(cols, df.schema.fields))],
        "column_name string, pos string, inferred_type string",
    )
    return (
        F.broadcast(layout)
        .join(null_rows, "column_name", "left")
        .join(distinct, "pos", "left")
        .select(
            F.lit(file_name).alias("file_name"),
            n_rows.alias("n_rows"),
            F.lit(len(cols)).alias("n_columns"),
            "column_name",
            "inferred_type",
            F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
            F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
            duplicates.alias("duplicate_rows"),
        )
    )


def profile_folder(spark, folder: str) -> DataFrame:
    """Profile every ``.csv`` file directly in ``folder``, labelled by file name.

    Each file is parsed once. An empty file has no columns, so it adds no rows.
    """
    from vitrine.sources.files import discover_csv, read_csv_inferred

    files = [(r.path, r.file_name) for r in discover_csv(spark, folder).select("path", "file_name").collect()]
    if not files:
        raise ValueError(f"no .csv files in {folder}")
    tables = {name: read_csv_inferred(spark, path) for path, name in files}
    frames = [profile_file(df, name) for name, df in tables.items() if df.columns]
    if not frames:
        raise ValueError(f"all .csv files in {folder} are empty")
    return _union(frames)
