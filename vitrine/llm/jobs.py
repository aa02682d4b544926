"""Each operator applied to its whole table in a folder of Parquet tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import bin_slack, lexical, lines, mixing, near_duplicates, packing, pseudonyms, quality, search, sharding, toxicity
from vitrine.llm.alignment import TokenAligner, align_documents
from vitrine.llm.bpe import BpeTokenizer, encode_documents
from vitrine.session import stored


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    stats = quality.text_statistics(_documents(spark, folder))
    stats = stored(stats.withColumn("row", F.struct("row.doc_id")), "text-statistics")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"]
    return quality.judge(stats).select("row.doc_id", *columns)


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document holds: counts and a digest."""
    cleaned = lines.drop_repeated_lines(_documents(spark, folder))
    return cleaned.select("row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    sizes = mixing.document_sizes(docs).select("row.doc_id", "source", "size", "key")
    mixed = mixing.mix_counts(stored(sizes, "mix-sizes"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the external shuffle puts every document: its shard and its place there."""
    written = sharding.scratch_shards(_documents(spark, folder), shards=8)
    text = F.col("row.text")
    return written.select(
        "row.doc_id",
        sharding.text_bytes(text).alias("size"),
        F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def encode_corpus(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them.

    ``tokenizers`` is the folder of tokenizer files, by default the one TOKENIZER_DIR names.
    """
    tokenizer = BpeTokenizer(spark, f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    encoded = encode_documents(_documents(spark, folder), tokenizer)
    return encoded.select(
        "row.doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_corpus(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as packed rows of token ids."""
    ranks = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    return packing.pack_documents(_documents(spark, folder), ranks)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").where(~held_out)
    model = toxicity.fit_on_sample(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(docs, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners, among all vectors, of every fiftieth vector."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    return search.top_k(table, F.col("id") % 50 == 0, k=5)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of three-word shingles and the smallest id it is linked with, by
    chains of documents that share nine tenths of their shingles."""
    documents, groups = near_duplicates.group_documents(_documents(spark, folder), size=3, percent=90)
    component = F.coalesce("component", "owner")
    no_id = lambda c: F.when(c != near_duplicates.LAST_ID, c)
    return documents.join(groups, "set_id", "left").select(
        no_id(F.col("owner")).alias("doc_id"), F.col("n").alias("n_shingles"), no_id(component).alias("component_id")
    )


def pseudonymise_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every text with pseudonyms for personal values. Without a ``key``, a new one links the values
    of this run only and is then forgotten."""
    replaced = pseudonyms.pseudonymise(_documents(spark, folder), key or secrets.token_hex(32))
    return replaced.select("row.doc_id", "text", "found")


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text")
    found = lexical.rank_documents(_documents(spark, folder), items, k=10)
    return found.select("item_id", "rank", "doc_id", "score")


def pack_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document stands in as few sequences of 4096 tokens as possible."""
    tokenizer = BpeTokenizer(spark, f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    packed = bin_slack.pack_into_sequences(_documents(spark, folder), tokenizer)
    return packed.select("row.doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def align_tokenizers(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a word-piece tokenizer align in every document."""
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    aligner = TokenAligner(spark, f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model")
    aligned = align_documents(_documents(spark, folder), aligner)
    counts = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return aligned.select("row.doc_id", *counts, F.col("groups").alias("groups_sha256"))
