"""Group documents whose sets of word shingles have a high Jaccard similarity, exactly.

Two sets that similar differ in few shingles. Whatever order all shingles are put in, the first few
of one set (its prefix) must therefore hold a shingle of the other set's prefix. One order alone
lets many unrelated documents through; here a pair has to pass under several:

1. Hash order. Of a set's shingles in the lowest quarter of all hashes, all but the few that may
   differ must stand in other sets too. Most documents of a corpus end here.
2. Rarest first, with ties broken by one hash, then again by another. Sets that share a prefix
   shingle are clustered under the first order, and each cluster is split under the next.

What is left of each cluster is compared exactly, block against block. Blocks return a spanning
forest of the links they find, so a group of thousands of copies never becomes a list of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import components
from vitrine.llm.shingles import mix, shingle_set
from vitrine.operators import broadcast_if_small
from vitrine.session import stored

LAST_ID = (1 << 63) - 1
BLOCK_SETS = 1024
BLOCK_SHINGLES = 1_000_000
RARE_ORDERS = 2
SAMPLE_BITS = 2
BITMAP_BITS = 25


def _fingerprint(shingles: np.ndarray) -> int | None:
    return int(mix(np.sum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), keepdims=True)).view(np.int64)[0]) if len(shingles) else None


def described_sets(text: Column, size: int) -> Column:
    """``n`` shingles, a fingerprint ``set_id`` (NULL if there are none) and, as ``shingles``, those in
    the lowest quarter of the hash order, by the first 32 bits in which they differ."""

    @F.arrow_udf("n bigint, set_id bigint, shingles array<int>")
    def described(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sets = [shingle_set(t.as_py(), size) for t in texts]
            ids = [_fingerprint(s) for s in sets]
            kept = [s[: np.searchsorted(s, np.uint64(1 << (64 - SAMPLE_BITS)))] for s in sets]
            ends = np.cumsum([0, *map(len, kept)]).astype(np.int32)
            short = np.concatenate([np.empty(0, np.uint64), *kept]) >> np.uint64(32 - SAMPLE_BITS)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(short.astype(np.uint32).view(np.int32)))
            counts = pa.array([len(s) for s in sets], pa.int64())
            yield pa.StructArray.from_arrays([counts, pa.array(ids, pa.int64()), lists], ["n", "set_id", "shingles"])

    return described(text)


def whole_sets(text: Column, set_id: Column, size: int) -> Column:
    """All shingles of each text whose fingerprint is ``set_id``, NULL for others. As the function needs
    both values, Spark cannot run it before the join that brings them together."""

    @F.arrow_udf("array<bigint>")
    def described(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, wanted in batches:
            sets = [shingle_set(t.as_py(), size) for t in texts]
            yield pa.array([s.view(np.int64) if _fingerprint(s) == w else None for s, w in zip(sets, wanted.to_pylist())], pa.list_(pa.int64()))

    return described(text, set_id)


def _probably_in(ids: DataFrame, name: str) -> Callable[[Column], Column]:
    """A test that is true for every value of a column of ``ids`` and false for nearly all others, from
    a bitmap whose size is fixed. It spares other rows a shuffle before an exact join."""
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << BITMAP_BITS))
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    words = ids.select(slot(F.col(name)).alias("slot")).groupBy(F.expr("slot div 64").alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = ids.sparkSession.sparkContext.broadcast(bitmap)

    @F.arrow_udf("boolean")
    def held(slots: pa.Array) -> pa.Array:
        at = slots.to_numpy(zero_copy_only=False)
        return pa.array(shared.value[at >> 6] >> (at & 63) & 1 == 1)

    return lambda c: held(slot(c))


def _may_differ(percent: int) -> Column:
    """How many of a set's ``n`` shingles a similar set can lack."""
    return F.floor(F.col("n") * (100 - percent) / 100)


def _suspects(sets: DataFrame, percent: int) -> DataFrame:
    """Sets whose lowest shingles nearly all stand in other sets.

    Shingles that share 32 bits, and sets that share an owner, count as one here. Either can only add
    suspects, and the shuffled rows stay half as wide as with whole hashes.
    """
    placed = sets.select("owner", F.explode("shingles").alias("h"))
    common = placed.groupBy("h").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1").select("h")
    hits = placed.join(common, "h").groupBy("owner").agg(F.count(F.lit(1)).alias("hits"))
    needed = sets.select("set_id", "owner", (F.size("shingles") - _may_differ(percent)).alias("needed"))
    return needed.join(hits, "owner", "left").where(F.coalesce("hits", F.lit(0)) >= F.col("needed")).select("set_id", "owner")


def _with_rarity(sets: DataFrame, percent: int) -> DataFrame:
    """Sets with the shingles they share and in how many sets each stands; ``prefix`` is how many
    of the shared ones belong to the prefix, after the shingles that no other set has."""
    placed = sets.select("set_id", "n", F.explode("shingles").alias("h"))
    common = placed.groupBy("h").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    shared = placed.join(common, "h").groupBy("set_id", "n").agg(F.collect_list(F.struct("sets", "h")).alias("shared"))
    prefix = _may_differ(percent) + 1 - (F.col("n") - F.size("shared"))
    return shared.withColumn("prefix", prefix.cast("int")).where("prefix > 0")


def _split_clusters(sets: DataFrame, clusters: DataFrame, order: int) -> DataFrame:
    """Split each cluster into the sets that prefixes under one more order connect."""
    ranked = F.sort_array(F.transform("shared", lambda x: F.struct(x["sets"], F.xxhash64(F.lit(order), x["h"]), x["h"].alias("h"))))
    prefixes = sets.select("set_id", F.slice(ranked, F.lit(1), F.col("prefix")).alias("first")).join(clusters, "set_id")
    placed = prefixes.select("set_id", "cluster", F.explode("first.h").alias("h"))
    hubs = placed.groupBy("cluster", "h").agg(F.min("set_id").alias("hub"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    links = placed.join(hubs, ["cluster", "h"]).select(F.col("set_id").alias("a"), F.col("hub").alias("b"))
    return components(links).select(F.col("node").alias("set_id"), F.col("root").alias("cluster"))


def _overlaps(rows: list[np.ndarray], columns: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two lists of sets."""
    both = [*rows, *columns]
    owner = np.repeat(np.arange(len(both)), [len(s) for s in both])
    _, code, count = np.unique(np.concatenate(both), return_inverse=True, return_counts=True)
    owner, code = owner[count[code] > 1], code[count[code] > 1]
    _, code = np.unique(code, return_inverse=True)
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    total = np.zeros((len(rows), len(columns)), np.float32)
    width = 4096  # shingles at a time, which bounds the dense matrix
    for low in range(0, int(code[-1]) + 1 if len(code) else 0, width):
        part = slice(*np.searchsorted(code, [low, low + width]))
        held = np.zeros((len(both), width), np.float32)
        held[owner[part], code[part] - low] = 1
        total += held[: len(rows)] @ held[len(rows) :].T
    return total.astype(np.int64)


def _links(percent: int) -> Callable[[pa.Table], pa.Table]:
    def compare(block: pa.Table) -> pa.Table:
        ids, part, n = (block[c].to_numpy() for c in ("set_id", "part", "n"))
        sets = [np.asarray(s.values) for s in block["shingles"]]
        left = np.flatnonzero(part == block["left"][0].as_py())
        right = np.flatnonzero(part == block["right"][0].as_py())
        root = np.arange(len(ids))
        if len(left) and len(right):
            shared = _overlaps([sets[i] for i in left], [sets[i] for i in right])
            union = n[left][:, None] + n[right][None, :] - shared
            a, b = np.nonzero(100 * shared >= percent * union)
            a, b = left[a], right[b]
            while True:  # the smallest linked neighbour, until nothing changes
                new = root.copy()
                np.minimum.at(new, a, root[b])
                np.minimum.at(new, b, root[a])
                new = new[new]
                if (new == root).all():
                    break
                root = new
        linked = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"a": pa.array(ids[linked], pa.int64()), "b": pa.array(ids[root[linked]], pa.int64())})

    return compare


def _verified_links(sets: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Links between similar sets of a cluster, as many as connect them."""
    inside = sets.select("set_id", "n", F.col("shared.h").alias("shingles")).join(clusters, "set_id")
    sizes = inside.groupBy("cluster").agg(F.count(F.lit(1)).alias("sets"), F.sum(F.size("shingles")).alias("load"))
    blocks = F.greatest(F.ceil(F.col("sets") / BLOCK_SETS), F.ceil(F.col("load") / BLOCK_SHINGLES)).cast("int")
    dealt = inside.join(sizes.select("cluster", blocks.alias("blocks")), "cluster")
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = dealt.select(
        "cluster", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"), "part", "set_id", "n", "shingles"
    )
    return pairs.groupBy("cluster", "left", "right").applyInArrow(_links(percent), "a bigint, b bigint")


def group_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """Groups of documents connected by a Jaccard similarity of at least ``percent`` / 100.

    Returns the documents (``owner``, ``n``, ``set_id``) and, per set, its ``component``: the
    smallest id in the group, and whether it is the ``first`` set of its group. Documents without an id count as one document after all others.
    Texts without words belong to no set, and equal sets are in one group whatever their size.
    """
    owner = F.coalesce(docs[doc_id].cast("bigint"), F.lit(LAST_ID)).alias("owner")
    found = docs.select(owner, described_sets(docs[text], size).alias("set")).select("owner", "set.*")
    found = stored(found, "shingle-sets")
    documents = found.select("owner", "n", "set_id")
    first = stored(documents.where("n > 0").groupBy("set_id").agg(F.min("owner").alias("owner")), "first-documents")
    # Copies are stored by themselves: being few as a rule, they are broadcast, and no set is shuffled.
    copies = documents.join(first.withColumnRenamed("owner", "least"), "set_id").where("owner > least")
    copies = stored(copies.select("set_id", "owner").distinct(), "copies")
    # The most similar set that differs has one shingle more.
    sets = found.where(100 * F.col("n") >= percent * (F.col("n") + 1)).join(
        broadcast_if_small(copies), ["set_id", "owner"], "left_anti"
    )
    suspects = stored(_suspects(sets, percent), "suspects")
    texts = docs.select(owner, docs[text].alias("text")).where(_probably_in(suspects, "owner")(F.col("owner")))
    whole = texts.join(suspects, "owner").select("set_id", whole_sets(F.col("text"), F.col("set_id"), size).alias("shingles"))
    whole = stored(whole, "whole-sets").where("shingles is not null")
    if not whole.groupBy("set_id").count().where("count > 1").isEmpty():  # several rows share an id and a text
        whole = whole.dropDuplicates(["set_id"])
    sets = stored(_with_rarity(whole.withColumn("n", F.size("shingles")), percent), "shared-shingles")
    clusters = sets.select("set_id", F.lit(0).cast("bigint").alias("cluster"))
    for order in range(RARE_ORDERS):
        clusters = _split_clusters(sets, clusters, order)
    roots = components(_verified_links(sets, clusters, percent)).withColumnRenamed("node", "set_id")
    grouped = first.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = grouped.groupBy("root").agg(F.min(F.struct("owner", "set_id")).alias("least"))
    first_set = (F.col("set_id") == F.col("least.set_id")).alias("first")
    grouped = grouped.join(smallest, "root").select("set_id", F.col("least.owner").alias("component"), first_set)
    return documents, stored(grouped, "components")


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest id of each group; texts without words all stay.

    One row of each group stays, also where its rows have no id or share one.
    """
    _, groups = group_documents(docs, doc_id, text, size, percent)
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    owner = F.coalesce(docs[doc_id].cast("bigint"), F.lit(LAST_ID)).alias("owner")
    rows = docs.select(row, owner, described_sets(docs[text], size)["set_id"].alias("set_id"))
    kept = rows.join(groups.where("first"), "set_id").where("owner = component").dropDuplicates(["set_id"])
    return kept.select("row.*").unionByName(rows.where("set_id is null").select("row.*"))
