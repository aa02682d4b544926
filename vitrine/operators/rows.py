"""Row-level operators that stay safe when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows per generated chunk when a group of identical rows is expanded back into rows.
EXPAND_CHUNK = 10_000


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[Column], keep: list[str]) -> DataFrame:
    """One row per ``keys``: the values of ``keep`` from the row that is greatest by ``order_by``.

    Implemented as ``max`` of a struct, so Spark combines partial maxima before the shuffle and a
    key with many rows never lands whole in one task. Put ``isNotNull`` flags first in
    ``order_by`` to sort NULLs last.
    """
    ranked = F.struct(*[c.alias(f"__o{i}") for i, c in enumerate(order_by)], *[F.col(k) for k in keep])
    best = df.groupBy(*keys).agg(F.max(ranked).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{k}").alias(k) for k in keep])


def flag_duplicates(df: DataFrame, flag: str = "is_duplicate") -> DataFrame:
    """Every row of ``df`` plus ``flag``: true for each repeat of an identical row (NULL equals NULL).

    Identical rows are interchangeable, so rows are counted per distinct value with map-side
    combining, then expanded back: one unflagged row and k - 1 flagged ones per group. Large groups
    are expanded in chunks spread over tasks, so a hot group is never generated by one task.
    """
    cols = df.columns
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__k"))
    chunks = counts.select(
        *cols,
        "__k",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("__k") - 1) / EXPAND_CHUNK))).alias("__chunk"),
    ).repartition("__chunk", *cols)
    start = F.col("__chunk") * EXPAND_CHUNK
    size = F.least(F.lit(EXPAND_CHUNK), F.col("__k") - start)
    rows = chunks.select(*cols, F.explode(F.sequence(start, start + size - 1)).alias("__i"))
    return rows.select(*cols, (F.col("__i") > 0).alias(flag))
