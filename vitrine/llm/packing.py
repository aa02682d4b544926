"""Pack tokenised documents into rows of fixed length for training.

Documents longer than a row are cut into pieces; nothing is dropped. The pieces of one shard, longest
first, each go into the fullest row that still has room for them (best-fit decreasing). A segment tree
over the free space of open rows finds that row in a few steps.
"""

from __future__ import annotations

import base64
import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.bpe import read_whole

ROW_TOKENS = 2048
SHARD_BYTES = 24 << 20


class FreeSpace:
    """Open rows by free space, with a search for the least space of at least some size."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.leaves)  # 1 where a row stands below this node
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, row: int, space: int) -> None:
        self.rows[space].append(row)
        node = self.leaves + space
        while node and not self.filled[node]:
            self.filled[node] = 1
            node //= 2

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (row, space) of the tightest row with ``needed`` space, if there is one."""
        node = self.leaves + needed
        if not self.filled[node]:
            while node > 1 and (node % 2 or not self.filled[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        space = node - self.leaves
        row = self.rows[space].pop()
        if not self.rows[space]:
            self.filled[node] = 0
            while node > 1 and not (self.filled[node] or self.filled[node ^ 1]):
                node //= 2
                self.filled[node] = 0
        return row, space


def best_fit(lengths: list[int], capacity: int) -> list[int]:
    """The row of each piece; ``lengths`` fall and none exceeds ``capacity``."""
    free, rows, placed = FreeSpace(capacity), 0, []
    for length in lengths:
        row, space = free.take(length) or (rows, capacity)
        rows += row == rows
        placed.append(row)
        if space > length:
            free.add(row, space - length)
    return placed


@lru_cache(maxsize=1)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})


PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Only white space that runs on before a word needs the look-ahead. Texts are cut there instead, which
# leaves a pattern that is matched faster.
LOOK_AHEAD = r"|\s+(?!\S)"
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_SPACE = f"[{SPACE}][{SPACE}]"
BEFORE_LAST_SPACE = re.compile(f"[{SPACE}]+(?=[{SPACE}][^{SPACE}])")


def encode_texts(encoding: tiktoken.Encoding, texts: pa.Array) -> Iterator[np.ndarray]:
    """The ids that ``PATTERN`` gives for each text (none for NULL), from an encoding whose pattern is
    ``PATTERN`` without its ``LOOK_AHEAD``."""
    for text, runs_on in zip(texts, pc.match_substring_regex(texts, LONG_SPACE).to_pylist()):
        text = text.as_py() or ""
        if not runs_on:
            yield encoding.encode_to_numpy(text, disallowed_special=())
            continue
        cuts = [0, *(m.end() for m in BEFORE_LAST_SPACE.finditer(text)), len(text)]
        yield np.concatenate([encoding.encode_to_numpy(text[i:j], disallowed_special=()) for i, j in zip(cuts, cuts[1:])])


PACKED = (
    "shard int, row int, ids binary, cu_seqlens array<int>, position_ids binary, "
    "doc_ids array<bigint>, doc_offsets array<int>"
)


def _pack(capacity: int, pad: int) -> Callable[[pa.Table], pa.Table]:
    def pack(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("n", "descending"), ("tie", "ascending"), ("offset", "ascending")])
        lengths = shard["n"].to_pylist()
        placed = np.array(best_fit(lengths, capacity))
        order = np.argsort(placed, kind="stable")
        count = int(placed.max()) + 1
        docs, offsets, ids = shard["doc_id"].to_pylist(), shard["offset"].to_pylist(), shard["ids"]
        matrix = np.full((count, capacity), pad, np.uint16)
        positions = np.zeros((count, capacity), np.uint16)
        ends: list[list[int]] = [[0] for _ in range(count)]
        names: list[list[int | None]] = [[] for _ in range(count)]
        starts: list[list[int]] = [[] for _ in range(count)]
        for piece in order.tolist():
            row, n = int(placed[piece]), lengths[piece]
            at = ends[row][-1]
            matrix[row, at : at + n] = np.frombuffer(ids[piece].as_py(), "<u2")
            positions[row, at : at + n] = np.arange(n)
            ends[row].append(at + n)
            names[row].append(docs[piece])
            starts[row].append(offsets[piece])
        columns = [
            pa.array([shard["shard"][0].as_py()] * count, pa.int32()),
            pa.array(range(count), pa.int32()),
            pa.array([r.tobytes() for r in matrix], pa.binary()),
            pa.array(ends, pa.list_(pa.int32())),
            pa.array([r.tobytes() for r in positions], pa.binary()),
            pa.array(names, pa.list_(pa.int64())),
            pa.array(starts, pa.list_(pa.int32())),
        ]
        return pa.table(columns, ["shard", "row", "ids", "cu_seqlens", "position_ids", "doc_ids", "doc_offsets"])

    return pack


def pack_documents(
    docs: DataFrame, ranks_path: str, row_tokens: int = ROW_TOKENS, pattern: str = PATTERN, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Rows of ``row_tokens`` token ids that together hold every document exactly once.

    ``ids`` and ``position_ids`` are little-endian 16-bit numbers; ids end in padding, the first
    number that the vocabulary leaves free. ``cu_seqlens`` has the segments' bounds, 0 first, and
    positions restart at each. ``doc_ids`` and ``doc_offsets`` say which document a segment is from
    and at which of its tokens it starts. NULL and empty texts have no tokens and no segment.
    """
    spark = docs.sparkSession
    ranks = read_whole(spark, ranks_path)
    pad = len(ranks.splitlines())
    if pad >= 1 << 16:
        raise ValueError("ids of this vocabulary do not fit in 16 bits")
    shared = spark.sparkContext.broadcast(ranks)  # the vocabulary, about a megabyte

    @F.arrow_udf("array<binary>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        width = 2 * row_tokens
        if pattern == PATTERN:
            encode = partial(encode_texts, _encoding(shared.value, PATTERN.replace(LOOK_AHEAD, "")))
        else:
            encoding = _encoding(shared.value, pattern)
            encode = lambda texts: (encoding.encode_to_numpy(t.as_py() or "", disallowed_special=()) for t in texts)
        for texts in batches:
            ids = (i.astype("<u2").tobytes() for i in encode(texts))
            yield pa.array([[i[k : k + width] for k in range(0, len(i), width)] for i in ids], pa.list_(pa.binary()))

    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = max(1, math.ceil(total / SHARD_BYTES))
    # Pieces, not documents, are dealt out, so one very long text spreads over many shards.
    cut = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.xxhash64(doc_id, text).alias("tie"), pieces(F.col(text)).alias("pieces"))
    cut = cut.select("doc_id", "tie", F.posexplode("pieces").alias("piece", "ids"))
    dealt = cut.select(
        F.pmod(F.xxhash64("tie", "piece"), F.lit(shards)).cast("int").alias("shard"),
        "doc_id",
        "tie",
        (F.col("piece") * row_tokens).alias("offset"),
        (F.octet_length("ids") / 2).cast("int").alias("n"),
        "ids",
    )
    return dealt.groupBy("shard").applyInArrow(_pack(row_tokens, pad), PACKED)
