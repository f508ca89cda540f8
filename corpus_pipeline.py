"""Prepare a corpus of documents for training, from raw texts to token ids.

Each stage takes ``(spark, docs, tables_dir)``. Its result is written as Parquet
and read again as the next stage's documents. All stages but the last return
the columns that they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import byte_bpe, exact_dedup, language_id, ngram_join, source_mixing
from wardline.session import scratch_path
from wardline.sources.tables import table_path


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Fill missing languages, and drop documents whose language can't be told as their text holds no letter.

    Without labelled documents no language is learned: every text with a letter
    then stays, and its language stays missing.
    """
    identify = language_id.trained_identifier(spark, docs)
    told = F.nullif(F.col("told.lang"), F.lit(language_id.UNKNOWN))
    found = docs.select(F.struct(*docs.columns).alias("doc"), identify(F.col("text")).alias("told"))
    kept = found.filter(told.isNotNull() | F.col("doc.text").rlike(r"\p{L}"))
    return kept.select(*(F.coalesce("doc.lang", told).alias(c) if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns))


def distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.without_copies(spark, docs)


def dissimilar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.without_near_duplicates(spark, docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's share of words; documents of small sources may repeat."""
    return source_mixing.mixed_rows(docs)


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return byte_bpe.with_token_ids(spark, docs, byte_bpe.default_ranks())


STAGES = [
    ("language ID", identified),
    ("exact dedup", distinct),
    ("n-gram Jaccard join", dissimilar),
    ("mixing sources to target weights", mixed),
    ("byte-level BPE", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = scratch_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
