"""Dense, repeatable row numbers without moving every row into one partition.

``row_number()`` over a global window sorts the whole table in a single task. Instead the rows
are range-partitioned and sorted within partitions, tagged with ``monotonically_increasing_id``
(partition id in the upper bits, position in the lower 33 bits) and written once to the shared
folder, which fixes the tags: range bounds are sampled and could differ if the plan ran again.
The row count of each partition gives its starting offset. There is one offset per partition, a
number bounded by the partition count, so they travel inside the plan as a literal array and the
key is a narrow projection: no join and no second shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import scratch_path

_ROW = "__row_id"
_TIE = "__input_row"
_LOCAL_BITS = 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def add_surrogate_key(
    df: DataFrame,
    name: str,
    order_by: list[Column | str],
    partitions: int | None = None,
) -> DataFrame:
    """Prepend ``name``: 1 to n in ``order_by`` order, as an identity column would number rows.

    Rows equal in every ordering column get consecutive numbers in an unspecified order, so
    include enough columns to make the order total where that matters.
    """
    spark = df.sparkSession
    # The input's own row ids come last in the order: rows equal in every ordering column (many
    # exact copies, say) can then be split over several ranges instead of landing in one task.
    order = [F.col(c) if isinstance(c, str) else c for c in order_by] + [F.col(_TIE)]
    n = _partitions(df, partitions)
    tied = df.withColumn(_TIE, F.monotonically_increasing_id())
    # Without an explicit count, adaptive execution merges small neighbouring ranges; merged
    # partitions keep their order, and there are never more than ``n`` of them.
    ranged = tied.repartitionByRange(partitions, *order) if partitions else tied.repartitionByRange(*order)
    tagged = ranged.sortWithinPartitions(*order).withColumn(_ROW, F.monotonically_increasing_id()).drop(_TIE)
    path = scratch_path(spark, f"keys-{name}")
    tagged.write.option("compression", "zstd").parquet(path)
    frozen = spark.read.parquet(path)
    part = F.shiftright(F.col(_ROW), _LOCAL_BITS)
    # At most one row per range partition.
    sizes = frozen.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()
    counted = sorted((int(r.p), int(r.n)) for r in sizes)
    starts = [0] * max(n, counted[-1][0] + 1 if counted else 0)
    running = 0
    for p, count in counted:
        starts[p] = running
        running += count
    offset = F.element_at(F.array(*[F.lit(s).cast("bigint") for s in starts]), (part + 1).cast("int"))
    local = F.col(_ROW).bitwiseAND((1 << _LOCAL_BITS) - 1)
    return frozen.select((offset + local + F.lit(1)).alias(name), *df.columns)


def competition_rank(df: DataFrame, value: str, name: str, descending: bool = True) -> DataFrame:
    """Add ``name`` = 1 + the number of rows with a strictly better ``value`` (SQL ``RANK``).

    Works on any number of rows: rows get dense positions by :func:`add_surrogate_key`, which also
    stores them, and each value's rank is the smallest position among its rows. A hash of the whole
    row breaks ties in the numbering, so a value shared by very many rows (zero, say) is spread over
    several range partitions instead of one.
    """
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    spread = df.withColumn("__spread", F.xxhash64(*[F.col(c) for c in df.columns]))
    positioned = add_surrogate_key(spread, "__pos", [order, F.col("__spread")])
    first = positioned.groupBy(F.col(value).alias("__value")).agg(F.min("__pos").cast("int").alias(name))
    joined = positioned.join(first, F.col(value).eqNullSafe(F.col("__value")), "left")
    return joined.select(*df.columns, name)
