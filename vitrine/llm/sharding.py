"""Shuffle a corpus of any size and write it as shards of equal row counts.

Two passes, as an external shuffle on one machine would do: a seeded hash scatters rows uniformly
into buckets that fit in memory, then each bucket is put in random order by a Fisher-Yates shuffle.
The buckets one after another are a random order of all rows, and the shards are equal pieces of it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.session import scratch_path, stored

BUCKET_BYTES = 32 << 20


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text (none for NULL) plus one for its separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def _fisher_yates(seed: int) -> Callable[[pa.Table], pa.Table]:
    def shuffle(bucket: pa.Table) -> pa.Table:
        # Rows arrive in any order; sorting first makes a repeated task give the same result.
        bucket = bucket.sort_by([("tie", "ascending")])
        order = np.random.default_rng([seed, bucket["bucket"][0].as_py()]).permutation(len(bucket))
        place = pa.array(np.arange(len(bucket), dtype=np.int64))
        return bucket.select(["bucket", "row"]).take(pa.array(order)).append_column("place", place)

    return shuffle


def shuffle_into_shards(
    docs: DataFrame,
    path: str,
    shards: int = 8,
    seed: int = 17,
    bucket_bytes: int = BUCKET_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write ``docs`` in random order to ``path`` in folders ``shard=0`` and up, and read them back.

    Rows come back as ``row`` (the input's columns), ``slot`` (from 0 without gaps in each shard)
    and ``shard``. Shards differ by at most one row. The order depends on the rows and the seed
    only. NULL ids and texts are rows like any other; an empty table gives no rows.
    """
    tie = F.xxhash64(F.lit(seed), docs[doc_id], docs[text])
    total = docs.agg(F.sum(text_bytes(docs[text]))).first()[0] or 0
    buckets = max(1, math.ceil(total / bucket_bytes))
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    scattered = docs.select(F.pmod(tie, F.lit(buckets)).alias("bucket"), tie.alias("tie"), row)
    counts = scattered.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket; stored, so that Spark knows its size when it plans the join below.
    starts = counts.select("bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"), F.sum("n").over(Window.partitionBy()).alias("all"))
    starts = stored(starts, "bucket-starts")
    schema = T.StructType([scattered.schema["bucket"], scattered.schema["row"], T.StructField("place", T.LongType())])
    shuffled = scattered.groupBy("bucket").applyInArrow(_fisher_yates(seed), schema).join(starts, "bucket")
    placed = shuffled.withColumn("at", F.col("start") + F.col("place"))
    shard = F.expr(f"(at * {shards}) div all")
    first = F.expr(f"(shard * all + {shards - 1}) div {shards}")
    placed = placed.withColumn("shard", shard).withColumn("slot", F.col("at") - first)
    placed.select("row", "slot", F.col("shard").cast("int")).write.partitionBy("shard").parquet(path)
    written = T.StructType([scattered.schema["row"], T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])
    return docs.sparkSession.read.schema(written).parquet(path)


def scratch_shards(docs: DataFrame, **options) -> DataFrame:
    """:func:`shuffle_into_shards` into a new folder below the shared one."""
    return shuffle_into_shards(docs, scratch_path(docs.sparkSession, "shards"), **options)
