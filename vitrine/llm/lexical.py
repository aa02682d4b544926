"""Rank all documents for each of a set of search texts by the words they share, exactly.

Documents stay where they are: every task ranks its own documents for all search texts and returns
the best few of each, which are then ranked together. Within a task a search text is worked off term
by term, rarest first, adding each term's score to an accumulator per document. Once all terms still
to come could not lift a new document to the k-th best score, no accumulators are made any more, and
only documents that have one are updated further. Their scores are exact.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z in lower case.
A document's score for a term grows with its occurrences, shrinks with the document's length and is
weighed by the term's rarity, all in whole numbers, so that reruns and partitions cannot change a rank.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import stored

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
LAST_ID = (1 << 63) - 1
QUERIES_AT_ONCE = 10_000
BLOCK_DOCUMENTS = 1 << 16
BLOCK_POSTINGS = 1 << 22


def terms(text: str | None) -> list[bytes]:
    """All terms of a text in order, repeats included."""
    return TERM.findall((text or "").encode().lower())


def _postings(docs: DataFrame, doc_id: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """``id``, the number ``n`` of a document's terms and, of the searched terms in it, numbers and counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("n bigint, terms array<int>, counts array<int>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        number = shared.value
        for texts in batches:
            n, ids, counts = [], [], []
            for t in texts.cast(pa.large_binary()):
                found = TERM.findall((t.as_py() or b"").lower())
                n.append(len(found))
                known = np.fromiter((number.get(w, -1) for w in found), np.int32, len(found))
                ids_here, counts_here = np.unique(known[known >= 0], return_counts=True)
                ids.append(ids_here)
                counts.append(counts_here.astype(np.int32))
            ends = pa.array(np.cumsum([0, *map(len, ids)]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int32), *x]))) for x in (ids, counts)]
            yield pa.StructArray.from_arrays([pa.array(n, pa.int64()), *lists], ["n", "terms", "counts"])

    owner = F.coalesce(docs[doc_id].cast("bigint"), F.lit(LAST_ID)).alias("id")
    return docs.select(owner, counted(docs[text]).alias("found")).select("id", "found.*")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined to tables of bounded size."""
    held, documents, postings = [], 0, 0
    for batch in batches:
        held.append(batch)
        documents += batch.num_rows
        postings += len(batch["terms"].flatten())
        if documents >= BLOCK_DOCUMENTS or postings >= BLOCK_POSTINGS:
            yield pa.Table.from_batches(held).combine_chunks()
            held, documents, postings = [], 0, 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def accumulate(query: np.ndarray, starts: np.ndarray, owners: np.ndarray, gains: np.ndarray, size: int, k: int, reached: int) -> np.ndarray:
    """Scores of the documents that may be among the ``k`` best; others may have a partial score.

    ``query`` lists terms, rarest first. The postings of term t, from ``starts[t]`` to ``starts[t + 1]``,
    name their documents and gains. ``reached`` is the k-th best score of documents seen before.
    """
    total = np.zeros(size, np.int64)
    most = np.array([gains[starts[t] : starts[t + 1]].max(initial=0) for t in query])
    left = np.cumsum(most[::-1])[::-1]
    open_to_new = True
    for t, bound in zip(query, left):
        part = slice(starts[t], starts[t + 1])
        documents, gain = owners[part], gains[part]
        if open_to_new:
            kth = reached
            if size >= k and bound < total.max():
                kth = max(kth, np.partition(total, size - k)[size - k])
            open_to_new = bound >= kth
        if not open_to_new:
            known = total[documents] > 0
            documents, gain = documents[known], gain[known]
        total[documents] += gain  # a document stands once among the postings of a term
    return total


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each search text, all if there are fewer.

    Returns ``query_id`` (as it is named), ``rank`` from 1, ``doc_id`` and ``score``; equal scores by
    ascending ``doc_id``. Other columns of both tables play no part, whatever their names. NULL and empty
    texts have no terms: such documents are never found and such search texts find nothing. Documents
    without an id rank after others of the same score. Each repeated document counts and ranks as one of
    its own; repeated search texts with the same id count once. Long texts are read whole. An empty table
    on either side gives no rows. Search texts are handled in blocks of about 10,000, one pass over the
    documents each.
    """
    spark = docs.sparkSession
    asked = stored(queries.select(F.col(query_id).alias("query"), F.col(query_text).alias("words")).distinct(), "search-texts")
    blocks = max(1, -(-asked.count() // QUERIES_AT_ONCE))
    found = [_rank_block(docs, asked.where(F.pmod(F.xxhash64("query", "words"), F.lit(blocks)) == b), k, doc_id, text) for b in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    named = [F.col("query").alias(query_id), "rank", F.when(F.col("id") != LAST_ID, F.col("id")).alias(doc_id), "score"]
    return out.select(*named)


def _rank_block(docs: DataFrame, asked: DataFrame, k: int, doc_id: str, text: str) -> DataFrame:
    spark = docs.sparkSession
    rows = asked.collect()  # a block of search texts
    vocabulary: dict[bytes, int] = {}
    searched = [[vocabulary.setdefault(t, len(vocabulary)) for t in dict.fromkeys(terms(r["words"]))] for r in rows]
    postings = stored(_postings(docs, doc_id, text, vocabulary), "postings")
    n_documents, n_terms = postings.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    for term, df in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = df
    weight = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
    searched = [np.array(sorted((t for t in q if frequency[t]), key=lambda t: (frequency[t], t)), np.int64) for q in searched]
    plan = spark.sparkContext.broadcast((searched, weight))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched, weight = plan.value
        top = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in searched]
        for block in _blocks(batches):
            ids, n, lists = block["id"].to_numpy(), block["n"].to_numpy(), block["terms"].combine_chunks()
            term = lists.flatten().to_numpy()
            count = block["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
            length = 10 + (90 * n * n_documents) // max(n_terms, 1)
            gain = weight[term] * ((1_000_000_000 * count) // (1000 * count + 8 * length[owner]))
            order = np.argsort(term, kind="stable")
            starts = np.searchsorted(term[order], np.arange(len(weight) + 1))
            owner, gain = owner[order], gain[order]
            for q, query in enumerate(searched):
                known_ids, known = top[q]
                reached = int(known[-1]) if len(known) == k else 0
                total = accumulate(query, starts, owner, gain, len(ids), k, reached)
                new = np.flatnonzero(total > 0)
                if len(new) > k:  # with all ties of the k-th
                    new = new[total[new] >= np.partition(total[new], len(new) - k)[len(new) - k]]
                both, scores = np.concatenate([known_ids, ids[new]]), np.concatenate([known, total[new]])
                first = np.lexsort((both, -scores))[:k]
                top[q] = both[first], scores[first]
        which = np.repeat(np.arange(len(top)), [len(i) for i, _ in top])
        flat = [np.concatenate([np.empty(0, np.int64), *part]) for part in zip(*top)] or [np.empty(0, np.int64)] * 2
        yield pa.record_batch([pa.array(which, pa.int64()), *map(pa.array, flat)], ["number", "id", "score"])

    # Every task returns at most k documents a search text.
    order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    ranked = postings.mapInArrow(best, "number bigint, id bigint, score bigint").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    schema = f"number bigint, query {asked.schema['query'].dataType.simpleString()}"
    names = spark.createDataFrame([(i, r["query"]) for i, r in enumerate(rows)], schema)
    return ranked.join(F.broadcast(names), "number").select("query", "rank", "id", "score")
