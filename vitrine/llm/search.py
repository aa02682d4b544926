"""Exact top-k search by inner product, with the k-th score located by histograms.

Every query is scored against every vector, block against block. The first pass only counts each
query's scores in a coarse histogram; the bin that holds the k-th highest score is then counted
again in finer bins, until a bin is a single score. The last pass returns the vectors at or above
that score, and ties go to the smaller id. No pass moves more than a few numbers per query and
block, and no task holds more than two blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import stored

BLOCK = 4096
QUERY_BLOCK = 1024
BINS = 1024
SCALE = 256
OWN = -(1 << 62)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return np.floor(flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).reshape(len(flat), -1)


def _scores(queries: pa.Table, vectors: pa.Table) -> np.ndarray:
    """Integer inner products; a vector's score with itself is :data:`OWN`."""
    q, v = _matrix(queries["vector"]), _matrix(vectors["vector"])
    exact_as_float = np.abs(q).max() * np.abs(v).max() * q.shape[1] < 2**53
    scores = (q @ v.T).astype(np.int64) if exact_as_float else q.astype(np.int64) @ v.astype(np.int64).T
    own = queries["id"].to_numpy()[:, None] == vectors["id"].to_numpy()[None, :]
    scores[own] = OWN
    return scores


def _histograms(k: int):
    """Per query: how many scores lie in each of its bins, down to the block's own k-th score.

    The overall k-th score is never below that of one block, so lower bins cannot hold it.
    """

    def count(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        ids, bins, counts = [], [], []
        if len(queries) and len(vectors):
            limits = zip(*(queries[c].to_pylist() for c in ("id", "low", "high", "width")), strict=True)
            for (query, low, high, width), row in zip(limits, _scores(queries, vectors), strict=True):
                found, n = np.unique((row[(row >= low) & (row < high)] - low) // width, return_counts=True)
                higher = np.cumsum(n[::-1])[::-1] - n
                found, n = found[higher < k], n[higher < k]
                ids += [query] * len(found)
                bins += found.tolist()
                counts += n.tolist()
        return pa.table({"id": pa.array(ids, pa.int64()), "bin": pa.array(bins, pa.int64()), "n": pa.array(counts, pa.int64())})

    return count


def _survivors(k: int):
    """Per query: vectors above its k-th score, and of those equal to it the ``k`` smallest ids."""

    def select(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = [[], [], []]
        if len(queries) and len(vectors):
            scores, ids = _scores(queries, vectors), vectors["id"].to_numpy()
            for query, least, row in zip(queries["id"].to_pylist(), queries["low"].to_pylist(), scores, strict=True):
                tied = np.flatnonzero(row == least)
                keep = np.concatenate([np.flatnonzero(row > least), tied[np.argsort(ids[tied])[:k]]])
                keep = keep[row[keep] != OWN]
                out[0] += [query] * len(keep)
                out[1] += ids[keep].tolist()
                out[2] += row[keep].tolist()
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), out)})

    return select


def usable_vectors(table: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that take part.

    Rows with a NULL id, a NULL vector or a NULL or non-finite component do not; rows that share an
    id count once, with the smallest of their vectors.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = table.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & (F.size(vector) > 0)).where(finite)
    return rows.groupBy(F.col(vec_id).cast("bigint").alias("id")).agg(F.min(vector).alias("vector"))


def top_k(table: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` best partners of every query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` is a condition on the column ``id``. Components are scaled by 256 and floored, so
    scores are exact integers, which must fit in 64 bits. Vectors meet those of their own length
    only; a query with fewer partners than ``k`` returns them all.
    """
    vectors = usable_vectors(table, vec_id, vector)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + F.pow(F.floor(x.cast("double") * SCALE), F.lit(2.0))))
    vectors = stored(vectors.select("id", "vector", F.size("vector").alias("dim"), norm.alias("norm")), "vectors")
    queries = vectors.where(is_query)
    n, longest = vectors.agg(F.count(F.lit(1)), F.max("norm")).first()
    blocks, query_blocks = max(1, math.ceil(n / BLOCK)), max(1, math.ceil(queries.count() / QUERY_BLOCK))
    part = lambda count: F.pmod(F.xxhash64("id"), F.lit(count))
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    pairs = ["dim", "block", "query_block"]
    vectors = vectors.select("id", "vector", "dim", part(blocks).cast("int").alias("block"), each(query_blocks).alias("query_block"))

    def against_all(bounds: DataFrame, work, schema: str) -> DataFrame:
        spread = bounds.select("*", part(query_blocks).cast("int").alias("query_block"), each(blocks).alias("block"))
        return spread.groupBy(*pairs).cogroup(vectors.groupBy(*pairs)).applyInArrow(work, schema)

    # No score is larger than the product of the two lengths.
    reach = F.ceil(F.col("norm") * F.lit(float(longest or 0.0))) + 1
    width = F.greatest(F.ceil(2 * reach / BINS), F.lit(1))
    bounds = queries.select(
        "id", "vector", "dim", (-reach).alias("low"), reach.alias("high"), width.alias("width"), F.lit(k).cast("bigint").alias("left")
    )
    widest, passes = math.ceil(2 * (math.ceil((longest or 0.0) ** 2) + 2) / BINS), 1
    while widest > 1:
        widest, passes = math.ceil(widest / BINS), passes + 1
    for _ in range(passes):
        counts = against_all(bounds, _histograms(k), "id bigint, bin bigint, n bigint")
        summed = counts.groupBy("id", "bin").agg(F.sum("n").alias("n"))
        above = F.coalesce(F.sum("n").over(Window.partitionBy("id").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        placed = summed.select("id", "bin", "n", above.alias("above"))
        joined = placed.join(bounds.select("id", "left"), "id")
        # The bin of the k-th score: those above hold fewer than are left to find.
        kth = joined.where("above < left and above + n >= left").select("id", "bin", "above")
        low = F.col("low") + F.col("bin") * F.col("width")
        found = F.col("bin").isNotNull()
        bounds = bounds.join(kth, "id", "left").select(
            "id",
            "vector",
            "dim",
            F.when(found, low).otherwise(F.col("low")).alias("low"),
            F.when(found, F.least(low + F.col("width"), F.col("high"))).otherwise(F.col("high")).alias("high"),
            F.when(found, F.ceil(F.col("width") / BINS)).otherwise(F.col("width")).alias("width"),
            (F.col("left") - F.coalesce("above", F.lit(0))).alias("left"),
        )
        bounds = stored(bounds, "score-bounds")
    found = against_all(bounds, _survivors(k), "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
