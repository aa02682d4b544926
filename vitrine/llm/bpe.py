"""Encode and decode texts with a BPE tokenizer, reusing the work on passages they share.

A rolling hash cuts every text into chunks at places that its content alone decides, so a passage
that stands in many documents gives the same chunks in all of them and is encoded once per worker.
A cut may fall inside a word. The join is then repaired by encoding the text around it anew, up to
white space on both sides, where encoding apart and encoding together agree; a chunk without white
space moves that place further.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MEAN_CHUNK = 512
HASH_BYTES = 16
MAX_WORD_BYTES = 64 << 20
MAX_CHUNK_BYTES = 32 << 20
ENTRY_BYTES = 180  # what Python adds to the texts and ids of one remembered entry
ROWS_AT_ONCE = 500
# Words of Latin-1 letters, digits and ASCII signs but the apostrophe, and the runs they are cut into.
PLAIN_WORD = re.compile(r"[!-&(-~À-ÖØ-öø-ÿ]+")
PLAIN_RUN = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


def chunk_ends(data: bytes) -> list[int]:
    """Where chunks end: after each byte whose preceding 16 bytes hash to 0 modulo the mean size."""
    h = np.frombuffer(data, np.uint8).astype(np.uint32) * np.uint32(2654435761)
    span, power = 1, np.uint32(16777619)
    while span < HASH_BYTES:  # the hash of twice the span, from two neighbouring halves
        if len(h) > span:
            doubled = h * power
            doubled[span:] += h[:-span]
            h = doubled
        power = np.uint32(int(power) ** 2 & 0xFFFFFFFF)
        span *= 2
    ends = (np.flatnonzero((h >> np.uint32(16)) % MEAN_CHUNK == 0) + 1).tolist()
    if not ends or ends[-1] != len(data):
        ends.append(len(data))
    return ends


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable Latin-1 characters
    for themselves, all others by the characters from 256 on, in order."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


SIGNS = {b: c for c, b in byte_alphabet().items()}
LATIN_SIGNS = {c: "".join(SIGNS[b] for b in chr(c).encode()) for c in range(0xDF, 0x100)}


class ChunkEncoder:
    """One tokenizer with bounded memories of words and chunks; clearing them changes no result."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.words: dict[bytes, bytes] = {}
        self.runs: dict[str, bytes] = {}
        self.word_bytes = 0
        self.chunks: dict[bytes, tuple[bytes, bytes, bytes] | None] = {}
        self.chunk_bytes = 0
        probe = ["Don't", "stop", "2nd", "<x>", "é,"]
        if self._library(" \n".join(probe)) != b"".join(self._library(p) for p in probe):
            raise ValueError("this tokenizer does not split texts at white space")

        # Special tokens are found in the text as it stands, before anything else.
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        # Plain words can skip the library's general preparation of texts if that comes to the same.
        letters = [chr(c) for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7)]
        plain = ["Stop,", "2ND.x9", "a(b)[C]{d}<e>", '"~`#$%&*+-/:;=?@^_|!!', "".join(letters), *letters, "Éa1ü.", "z" * 40]
        self.direct = all(self._plain(w) == self._library(w) for w in plain)

    def _is_plain(self, word: str) -> bool:
        return self.direct and PLAIN_WORD.fullmatch(word) is not None and not self.special.search(word)

    def _plain(self, word: str) -> bytes:
        """The ids of a plain word, straight from the tokenizer's model and once per run of letters."""
        ids = []
        for run in PLAIN_RUN.findall(word.lower()):
            known = self.runs.get(run)
            if known is None:
                signs = run if run.isascii() else run.translate(LATIN_SIGNS)
                self.runs[run] = known = array("i", [t.id for t in self.model.tokenize(signs)]).tobytes()
                self.word_bytes += ENTRY_BYTES
            ids.append(known)
        return ids[0] if len(ids) == 1 else b"".join(ids)

    def _library(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32).tobytes()

    def encode_words(self, words: list[bytes]) -> bytes:
        """The 32-bit ids of words that stood between white space."""
        new = [w for w in dict.fromkeys(words) if w not in self.words]
        if new:
            if self.word_bytes > MAX_WORD_BYTES:
                self.words.clear()
                self.runs.clear()
                self.word_bytes = 0
                new = list(dict.fromkeys(words))
            for word in new:
                text = word.decode()
                self.words[word] = ids = self._plain(text) if self._is_plain(text) else self._library(text)
                self.word_bytes += ENTRY_BYTES + len(word) + len(ids)
        return b"".join([self.words[w] for w in words])

    def _encode_chunk(self, chunk: bytes) -> tuple[bytes, bytes, bytes] | None:
        """(start of a word, ids of the whole words, end of a word), or None without white space."""
        if chunk in self.chunks:
            return self.chunks[chunk]
        words = chunk.split()
        found = None
        if words != [chunk]:
            head = b"" if not words or chunk[:1].isspace() else words.pop(0)
            tail = b"" if not words or chunk[-1:].isspace() else words.pop()
            found = head, self.encode_words(words), tail
        held = ENTRY_BYTES + len(chunk) + sum(map(len, found or ()))
        self.chunk_bytes += held
        if self.chunk_bytes > MAX_CHUNK_BYTES:
            self.chunks.clear()
            self.chunk_bytes = held
        self.chunks[chunk] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """The ids that the tokenizer gives for the whole text."""
        data = (text or "").encode()
        ids, start, open_word = [], 0, []
        for end in chunk_ends(data) if data else []:
            chunk = data[start:end]
            start = end
            parts = self._encode_chunk(chunk)
            if parts is None:
                open_word.append(chunk)
                continue
            head, inner, tail = parts
            open_word.append(head)
            if joined := b"".join(open_word):
                ids.append(self.encode_words([joined]))
            ids.append(inner)
            open_word = [tail]
        if joined := b"".join(open_word):
            ids.append(self.encode_words([joined]))
        return np.frombuffer(b"".join(ids), np.int32)

    @property
    def tokens(self) -> list[str]:
        if not hasattr(self, "_tokens"):
            size = max(self.tokenizer.get_vocab(with_added_tokens=True).values()) + 1
            self._tokens = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        return self._tokens

    def decode(self, ids: np.ndarray) -> str:
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        tokens = self.tokens  # without a decoder the library joins tokens by spaces
        return " ".join([tokens[i] for i in ids.tolist()])


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> ChunkEncoder:
    """The one encoder of a Python worker, which keeps its memories from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkEncoder(tokenizer_json)


def read_whole(spark: SparkSession, path: str) -> bytes:
    """A small file's content, from any file system that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


class BpeTokenizer:
    """A tokenizer file (``tokenizers`` JSON) as a column function."""

    def __init__(self, spark: SparkSession, path: str):
        # A few megabytes at most, whatever the size of the corpus.
        self.shared = spark.sparkContext.broadcast(read_whole(spark, path).decode())

    def encode_and_decode(self, text: Column) -> Column:
        """``ids`` of the whole text (none for NULL and for texts of white space) and the text ``decoded``
        from them, special tokens included. One function does both, so each task has one tokenizer."""
        shared = self.shared

        @F.arrow_udf("ids array<int>, decoded string")
        def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = shared_encoder(shared.value)
            # Small portions: ids take more memory than texts.
            for texts in (batch[low : low + ROWS_AT_ONCE] for batch in batches for low in range(0, len(batch), ROWS_AT_ONCE)):
                ids = [encoder.encode(t.as_py()) for t in texts]
                ends = pa.array(np.cumsum([0, *map(len, ids)]).astype(np.int32))
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
                yield pa.StructArray.from_arrays([lists, pa.array([encoder.decode(i) for i in ids], pa.string())], ["ids", "decoded"])

        return coded(text)


def encode_documents(docs: DataFrame, tokenizer: BpeTokenizer, text: str = "text") -> DataFrame:
    """``row`` (the input's columns), ``ids`` and the text ``decoded`` from them, per document."""
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    return docs.select(row, tokenizer.encode_and_decode(docs[text]).alias("coded")).select("row", "coded.*")
