"""Prepare a corpus for training: judge, remove repeated lines and near copies, mix and encode.

Each stage is written to the shared folder and read back before the next, so a lost executor costs
only its own tasks and a stage can be inspected on its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.bpe import BpeTokenizer, encode_documents
from vitrine.llm.lines import drop_repeated_lines
from vitrine.llm.mixing import mix_sources
from vitrine.llm.near_duplicates import keep_one_of_each_group
from vitrine.llm.quality import keep_good_documents
from vitrine.session import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules judge good."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one holds; ``n_chars`` follows the new text.

    A document that loses every line stays as an empty text, since removing it is not this stage's
    decision.
    """
    cleaned = drop_repeated_lines(docs)
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType)}
    return cleaned.select(*[changed.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each_group(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix by source weights takes them."""
    return mix_sources(docs)


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them; TOKENIZER_DIR names the folder of tokenizer files."""
    tokenizer = BpeTokenizer(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return encode_documents(docs, tokenizer).select("row.doc_id", "row.source", F.size("ids").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("BPE encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
