"""Exact medians per key on tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.keys import add_surrogate_key


def median_per_key(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per ``keys`` with the median of each of ``values``, as double; the mean of the middle
    two for an even count. NULLs are ignored, and a key without values has no row.

    Spark's own exact median keeps all distinct values of a key in one task's memory. Here all rows
    are numbered in the order of key and value, and each key's middle rows are looked up by number.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("of"), F.col(c).cast("double").alias("v")) for c in values]))
    rows = df.select(*keys, pairs.alias("__p")).select(*keys, F.col("__p.of").alias("__of"), F.col("__p.v").alias("__v"))
    numbered = add_surrogate_key(rows.where(F.col("__v").isNotNull()), "__pos", [*keys, "__of", "__v"])
    spans = numbered.groupBy(*keys, "__of").agg(F.min("__pos").alias("first"), F.count(F.lit(1)).alias("n"))
    halves = F.array(F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2))
    middles = spans.select(F.explode(F.transform(halves, lambda h: F.col("first") + h)).alias("__pos"))
    found = numbered.join(middles, "__pos")
    return found.groupBy(*keys).agg(*[F.avg(F.when(F.col("__of") == c, F.col("__v"))).alias(c) for c in values])
