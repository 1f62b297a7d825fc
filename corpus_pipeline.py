"""A text corpus made ready for training, in five stages.

Documents that read unlike trusted text are dropped, then exact copies, then near
copies; the sources are mixed, and the texts are encoded as tokens. Every stage is
written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinefold.llm import bpe, exact_dedup, kneser_ney, mixing, simhash
from cinefold.llm.staging import read_table, staged


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose perplexity is usual for their language."""
    return kneser_ney.drop_low_quality(docs, kneser_ney.trusted_documents(spark, tables_dir))


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each group with close fingerprints: 4-word shingles, 4 bits or fewer."""
    return simhash.drop_near_copies(docs, shingle_words=4, radius=4)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice."""
    return mixing.mix(docs).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in place of the texts, with a check that they decode to the text."""
    return bpe.tokenised(docs)


STAGES = [
    ("quality classifier", quality),
    ("exact dedup", exact_copies),
    ("near dedup", near_copies),
    ("source mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
