"""Align the tokens that two tokenizers cut the same texts into, and count which tokens go together.

All documents of a batch are worked on at once, as Arrow columns. Token lists are flattened, and a
running sum over the tokens' bytes gives every token's end. Both tokenizers cover the same bytes, so
this one number names document and place alike. A hash join on it finds the places where both end a
token; those cut a document into groups. Of all ends in order, each closes exactly one overlap of a
token on either side: a link. Links are counted per batch and the counts are summed by Spark.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.bpe import byte_alphabet, read_whole
from vitrine.llm.packing import LOOK_AHEAD, PATTERN, encode_texts
from vitrine.session import stored

BYTES_AT_ONCE = 1 << 20
HELD_PAIRS = 1 << 20
PAIRS_AT_ONCE = 4_000_000
MAX_REMEMBERED = 64 << 20
ENTRY_BYTES = 250
LINKS = {16: np.dtype("<u4"), 32: np.dtype("<i8")}  # by the bits of one id
SPACE = "▁"
NEXT_WORD = re.compile(r"(?<=\S) ")


def byte_encoding(byte_json: str) -> tiktoken.Encoding:
    """A byte-level tokenizer file for the faster library. That one joins the pair with the smallest id
    first, which is the file's own order if later joins have greater ids."""
    model, alphabet = json.loads(byte_json)["model"], byte_alphabet()
    joined = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    ids = [model["vocab"][t] for t in joined]
    if ids != sorted(ids):
        raise ValueError("the ids of this vocabulary do not follow its order of joins")
    single = {c: model["vocab"][c] for c in alphabet}
    ranks = {bytes(alphabet[c] for c in t): i for t, i in {**single, **dict(zip(joined, ids))}.items()}
    return tiktoken.Encoding("bytes", pat_str=PATTERN.replace(LOOK_AHEAD, ""), mergeable_ranks=ranks, special_tokens={})


class TokenizerPair:
    """Both tokenizers. The second one does not join a space to the word before it, so its words, with the
    space before them, are encoded apart, and their ids are remembered up to a bound in bytes."""

    def __init__(self, byte_json: str, piece_model: bytes):
        self.first = byte_encoding(byte_json)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        first_bytes = [self.first.decode_single_token_bytes(i) for i in range(self.first.max_token_value + 1)]
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("the second tokenizer has pieces that run on into the next word")
        self.second_bytes = [
            bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)
        ]
        self.sizes = [np.array([len(b) for b in table], np.int64) for table in (first_bytes, self.second_bytes)]
        width = max(map(len, self.sizes))
        self.width = width
        self.written = pa.array([f"{i}{end}" for end in ",|;" for i in range(width)])
        self.words: dict[str, bytes | None] = {}
        self.held = 0

    def _learn(self, words: list[str]) -> None:
        if self.held > MAX_REMEMBERED:
            self.words.clear()
            self.held = 0
        for low in range(0, len(words), 5_000):
            part = words[low : low + 5_000]
            for word, ids in zip(part, self.second.encode(part, num_threads=1), strict=True):
                ids = ids or [self.second.piece_to_id(SPACE)]  # the library drops a space without a word
                same = b"".join([self.second_bytes[i] for i in ids]) == f" {word}".encode()
                self.words[word] = array("i", ids).tobytes() if same else None
                self.held += ENTRY_BYTES

    def encode(self, texts: list[str | None]) -> tuple[pa.ListArray, pa.ListArray]:
        """Both tokenizers' ids per text; none where the second does not give back the text's bytes, as
        the first always does."""
        split = [NEXT_WORD.split(t) if t else [] for t in texts]
        missing = [w for w in dict.fromkeys(w for words in split for w in words) if w not in self.words]
        if missing:
            self._learn(missing)
            if any(w not in self.words for words in split for w in words):  # the memory was cleared
                self._learn(list(dict.fromkeys(w for words in split for w in words)))
        known = self.words
        found = [[known[w] for w in words] for words in split]
        found = [[] if None in words else words for words in found]
        second = [np.frombuffer(b"".join(words), np.int32) for words in found]
        nothing = np.empty(0, np.int32)
        spaced = pa.array([f" {t}" if words else None for t, words in zip(texts, found)], pa.string())
        first = [ids.astype(np.int32) for ids in encode_texts(self.first, spaced)]
        ends = [pa.array(np.cumsum([0, *map(len, side)]).astype(np.int32)) for side in (first, second)]
        lists = [pa.ListArray.from_arrays(e, pa.array(np.concatenate([nothing, *side]))) for e, side in zip(ends, (first, second))]
        return lists[0], lists[1]

    def links(self, first: pa.ListArray, second: pa.ListArray) -> pa.Table:
        """One row per link in text order: document ``doc``, ids ``a`` and ``b``, and whether each ends here."""
        sides = []
        for name, tokens, sizes in (("a", first, self.sizes[0]), ("b", second, self.sizes[1])):
            ids = pc.list_flatten(tokens)
            end = pc.cumulative_sum(pa.array(sizes[ids.to_numpy()]))
            sides.append(pa.table({"end": end, name: ids, f"{name}_doc": pc.list_parent_indices(tokens)}))
        both = sides[0].join(sides[1], "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
        filled = {c: pc.fill_null_backward(both[c]) for c in ("a", "b")}
        doc = pc.coalesce(both["a_doc"], both["b_doc"])
        return pa.table({"doc": doc, **filled, "a_ends": pc.is_valid(both["a"]), "b_ends": pc.is_valid(both["b"])})

    def digests(self, links: pa.Table, documents: int) -> list[str]:
        """Per document, a digest of its groups written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        a_ends, b_ends, a, b, doc = (links[c].to_numpy() for c in ("a_ends", "b_ends", "a", "b", "doc"))
        closes = a_ends & b_ends
        group = np.cumsum(closes) - closes
        groups = int(closes.sum())
        a_group, b_group = group[a_ends], group[b_ends]
        a_until = np.cumsum(np.bincount(a_group, minlength=groups))
        b_before = np.cumsum(np.bincount(b_group, minlength=groups)) - np.bincount(b_group, minlength=groups)
        code = np.empty(len(a_group) + len(b_group), np.int64)
        code[np.arange(len(a_group)) + b_before[a_group]] = a[a_ends] + self.width * closes[a_ends]
        code[np.arange(len(b_group)) + a_until[b_group]] = b[b_ends] + 2 * self.width * closes[b_ends]
        tokens = np.bincount(doc[a_ends], minlength=documents) + np.bincount(doc[b_ends], minlength=documents)
        text = pc.take(self.written, pa.array(code)).cast(pa.large_string())
        if not len(text):
            return [""] * documents
        edges = np.frombuffer(text.buffers()[1], np.int64)[np.concatenate([[0], np.cumsum(tokens)])].tolist()
        data = memoryview(text.buffers()[2])
        return [hashlib.sha256(data[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(edges, edges[1:])]


@lru_cache(maxsize=1)
def _pair(byte_json: str, piece_model: bytes) -> TokenizerPair:
    return TokenizerPair(byte_json, piece_model)


def _portions(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts of a batch in portions of bounded size; a longer text is a portion of its own."""
    held, size = [], 0
    for t in texts:
        held.append(t.as_py())
        size += len(held[-1] or "")
        if size > BYTES_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def _codes(links: pa.Array, link: np.dtype) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The links of a batch in portions of bounded size, each with the bounds of its documents."""
    ends = np.cumsum([0, *pc.binary_length(links).to_pylist()])
    low = 0
    while low < len(links):
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + BYTES_AT_ONCE, "right")) - 1)
        codes = np.frombuffer(b"".join(links[low:high].to_pylist()), link).astype(np.int64)
        yield codes, (ends[low : high + 1] - ends[low]) // link.itemsize
        low = high


def _counted(tables: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(tables).group_by("pair", use_threads=False).aggregate([("n", "sum")])
    return sums.select(["pair", "n_sum"]).rename_columns(["pair", "n"])


class TokenAligner:
    """A byte-level tokenizer (``tokenizers`` JSON) and a ``sentencepiece`` model, by their files."""

    def __init__(self, spark: SparkSession, byte_json: str, piece_model: str):
        # A few megabytes at most, whatever the size of the corpus.
        files = read_whole(spark, byte_json).decode(), read_whole(spark, piece_model)
        self.shared = spark.sparkContext.broadcast(files)
        ids = max(*json.loads(files[0])["model"]["vocab"].values(), sentencepiece.SentencePieceProcessor(model_proto=files[1]).get_piece_size())
        self.id_bits = 16 if ids < 1 << 16 else 32

    def align(self, text: Column) -> Column:
        """``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` (a digest) and ``links``: the ids of every
        link as little-endian numbers, that of the first tokenizer in the upper half."""
        shared, bits, link = self.shared, self.id_bits, LINKS[self.id_bits]
        names = ["n_a", "n_b", "n_groups", "n_links"]

        @F.arrow_udf(", ".join(f"{n} bigint" for n in names) + ", groups string, links binary")
        def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            pair = _pair(*shared.value)
            for batch in batches:
                parts = []
                for texts in _portions(batch):
                    first, second = pair.encode(texts)
                    links = pair.links(first, second)
                    edges = np.searchsorted(links["doc"].to_numpy(), np.arange(len(texts) + 1))
                    common = np.concatenate([[0], np.cumsum(links["a_ends"].to_numpy() & links["b_ends"].to_numpy())])
                    sums = [np.diff(first.offsets), np.diff(second.offsets), np.diff(common[edges]), np.diff(edges)]
                    codes = links["a"].to_numpy().astype(link) << bits | links["b"].to_numpy().astype(link)
                    held = pa.array([codes[i:j].tobytes() for i, j in zip(edges, edges[1:])], pa.binary())
                    arrays = [*(pa.array(s.astype(np.int64)) for s in sums), pa.array(pair.digests(links, len(texts)), pa.string()), held]
                    parts.append(pa.StructArray.from_arrays(arrays, [*names, "groups", "links"]))
                types = [*[(c, pa.int64()) for c in names], ("groups", pa.string()), ("links", pa.binary())]
                yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct(types))

        return aligned(text)

    def count_pairs(self, links: DataFrame) -> DataFrame:
        """How many of the ``links`` of the whole corpus hold each ``pair`` of ids, as ``n``, and whether that is
        the highest count of its second id."""

        link = LINKS[self.id_bits]

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, rows = [], 0
            for batch in batches:
                for codes, _ in _codes(batch["links"], link):
                    held.append(pa.table(dict(zip(("pair", "n"), np.unique(codes, return_counts=True)))))
                    rows += held[-1].num_rows
                    if rows > HELD_PAIRS:
                        held = [_counted(held)]
                        rows = held[0].num_rows
                        if rows > HELD_PAIRS // 2:
                            yield from held[0].to_batches()
                            held, rows = [], 0
            if held:
                yield from _counted(held).to_batches()

        parts = links.select("links").mapInArrow(partial, "pair bigint, n bigint")
        pairs = stored(parts.groupBy("pair").agg(F.sum("n").alias("n")), "token-pairs")
        second = F.col("pair").bitwiseAND((1 << self.id_bits) - 1)
        # At most one row per id of the second tokenizer.
        highest = pairs.groupBy(second.alias("b")).agg(F.max("n").alias("highest"))
        return pairs.join(highest, second == F.col("b")).select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))

    def sum_counts(self, links: Column, pairs: DataFrame) -> Column:
        """``n_best`` and ``count_sum`` over the links whose ids are among ``pairs``, which is sent to every task."""
        table = pairs.toArrow().sort_by("pair")
        counts = pairs.sparkSession.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "n", "best")))

        link = LINKS[self.id_bits]

        @F.arrow_udf("n_best bigint, count_sum bigint")
        def summed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            keys, n, best = counts.value
            for batch in batches:
                sums = [np.zeros((2, 0), np.int64)]
                for codes, edges in _codes(batch, link):
                    found, which = np.unique(codes, return_inverse=True)
                    at = np.minimum(np.searchsorted(keys, found), max(len(keys) - 1, 0))
                    hit = keys[at] == found if len(keys) else np.zeros(len(found), bool)
                    values = [np.where(hit, c[at], 0) if len(keys) else np.zeros(len(found), np.int64) for c in (best, n)]
                    sums.append(np.array([np.diff(np.concatenate([[0], np.cumsum(v[which], dtype=np.int64)])[edges]) for v in values]))
                yield pa.StructArray.from_arrays([pa.array(s) for s in np.concatenate(sums, axis=1)], ["n_best", "count_sum"])

        return summed(links)


def align_documents(docs: DataFrame, aligner: TokenAligner, text: str = "text") -> DataFrame:
    """``row`` (the input's columns, whatever their names) and how its tokens align.

    ``n_a`` and ``n_b`` tokens form ``n_groups`` between places where both tokenizers end one, and
    ``n_links`` pairs of them overlap. ``n_best`` links hold the ids that go together most often for
    their second id in the whole corpus (ties included); ``count_sum`` adds up how often the ids of
    each link are linked in the corpus. ``groups`` is a digest of all groups in order.

    NULL and empty texts, and texts whose bytes either tokenizer changes, have no tokens: zeros and an
    empty digest. Repeated documents count each. Long texts are aligned whole. An empty table gives no
    rows. Texts are encoded once and their links stored. Pairs of ids go to the tasks in blocks of about
    four million, with one pass over the links each.
    """
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    out = stored(docs.select(row, aligner.align(docs[text]).alias("aligned")).select("row", "aligned.*"), "aligned-texts")
    pairs = stored(aligner.count_pairs(out), "token-pair-counts")
    blocks = max(1, -(-pairs.count() // PAIRS_AT_ONCE))
    parts = [f"part{block}" for block in range(blocks)]
    for block, part in enumerate(parts):
        out = out.withColumn(part, aligner.sum_counts(F.col("links"), pairs.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block)))
    total = lambda name: sum((F.col(p)[name] for p in parts[1:]), F.col(parts[0])[name]).alias(name)
    return out.select("row", "n_a", "n_b", "n_groups", "n_links", total("n_best"), total("count_sum"), "groups")
