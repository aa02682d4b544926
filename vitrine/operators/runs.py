"""Runs of equal values in ordered rows, found without putting all rows of a key into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.keys import add_surrogate_key
from vitrine.session import stored


def number_runs(df: DataFrame, keys: list[str], order_by: list[str], values: list[str], name: str = "run") -> DataFrame:
    """``df`` plus ``name``, which numbers all runs from 1 in the order of ``keys`` and ``order_by``.

    A run is an unbroken series of rows with equal ``keys`` and ``values`` (NULL equals NULL). Rows
    are numbered first and then cut into as many blocks as there are shuffle partitions, so the rows
    of a hot key are spread over many tasks. Each block also sees the last row before it, and
    starts counting where the block before it ended.
    """
    rows = add_surrogate_key(df, "__pos", [*keys, *order_by])
    blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = max(1, -(-rows.count() // blocks))
    home = F.floor((F.col("__pos") - 1) / width)
    places = F.when(F.col("__pos") % width == 0, F.array(home, home + 1)).otherwise(F.array(home))
    order = Window.partitionBy("__block").orderBy("__pos")
    state = F.struct(*keys, *values)
    starts = (home == F.col("__block")) & ~state.eqNullSafe(F.lag(state).over(order))
    counted = rows.withColumn("__block", F.explode(places)).withColumn("__start", starts.cast("bigint"))
    counted = counted.withColumn(name, F.sum("__start").over(order)).where(home == F.col("__block"))
    counted = stored(counted.select(*df.columns, "__block", name), "runs")
    # At most one row per block.
    ends = dict(tuple(r) for r in counted.groupBy("__block").agg(F.max(name)).collect())
    before = [sum(ends.get(b, 0) for b in range(block)) for block in range(max(ends, default=0) + 1)]
    offset = F.element_at(F.array(*[F.lit(n).cast("bigint") for n in before]), (F.col("__block") + 1).cast("int"))
    return counted.select(*df.columns, (F.col(name) + offset).alias(name))
