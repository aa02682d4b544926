"""Gap-free day series, generated in parallel with ``range`` rather than by recursion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    """An ISO date text or a date, as a date."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def date_series(spark: SparkSession, start: str | dt.date, end: str | dt.date, name: str = "date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, with ``day_index`` from 0.

    ``start`` after ``end`` is an error rather than an empty or backwards series.
    """
    first, last = as_date(start), as_date(end)
    if first > last:
        raise ValueError(f"calendar start {first} is after its end {last}")
    days = (last - first).days + 1
    return spark.range(days).select(
        F.col("id").alias("day_index"),
        F.date_add(F.lit(first), F.col("id").cast("int")).alias(name),
    )
