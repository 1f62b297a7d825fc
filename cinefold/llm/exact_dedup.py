"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A batch of documents
is reduced to one row per digest, sort-merge joined to the index without moving
the index, and only digests new to it are appended. Everything is DataFrame
functions; texts never leave their scan, only 32-byte digests are shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.llm.staging import one_row_each, read_table, staged
from cinefold.workspace import fresh_dir, path_exists, read_text, write_text

BUCKETS_FILE = "_buckets"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column | str) -> Column:
    """SHA-256 (lowercase hex) of the text with each run of ASCII white space made one space; null is empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ").cast("binary"), 256)


class DigestIndex:
    """A table of every text digest seen so far and the document that holds it.

    ``path`` is a folder in shared storage; an index found there is continued,
    also by a later session. ``buckets`` counts for a new index only, which stores it:
    give about one per 100 MB of digests expected.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        self.spark, self.path = spark, path
        self.table = f"digest_index_{uuid.uuid4().hex}"
        stored = read_text(spark, f"{path}/{BUCKETS_FILE}")
        if stored is None:
            if path_exists(spark, path):
                raise ValueError(f"{path} is not a digest index")
            write_text(spark, f"{path}/{BUCKETS_FILE}", str(buckets))
        self.buckets = int(stored or buckets)
        spark.sql(
            f"CREATE TABLE {self.table} (digest STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.path}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, fresh: DataFrame) -> None:
        (
            fresh.select("digest", "keep_id")
            .repartition(self.buckets, "digest")
            .write.mode("append")
            .format("parquet")
            .option("path", self.path)
            .bucketBy(self.buckets, "digest")
            .sortBy("digest")
            .saveAsTable(self.table)
        )


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Decide for every document of a batch whether it is the first with its text, and append the new digests.

    Returns one row per input row: doc_id, keep_id (the document that holds this
    text: the smallest doc_id of the batch, or the one already in the index),
    group_size (rows of this batch with the text), kept and text_sha256.

    Null or empty texts are equal to each other. Rows without a doc_id count in
    group_size and stay only when no row of their group has an id. Running the
    same batch again gives the same decisions, so a failed job can be repeated.
    Only doc_id and text are read; other columns are ignored.
    """
    digests = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest("text").alias("digest")), "digests")
    groups = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("group_size"))
    known = index.rows().withColumnRenamed("keep_id", "known_id").withColumn("known", F.lit(True))
    groups = groups.join(known.hint("merge"), "digest", "left")
    groups = staged(
        groups.select("digest", F.when(F.col("known"), F.col("known_id")).otherwise(F.col("first_id")).alias("keep_id"), "group_size"),
        "digest-groups",
    )
    index.append(groups.join(index.rows().select("digest").hint("merge"), "digest", "left_anti"))
    return digests.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stays for its text, from a new index."""
    return deduplicate(read_table(spark, tables_dir, "documents"), DigestIndex(spark, fresh_dir(spark, "digest-index")))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, that with the smallest doc_id; doc_ids may repeat or be null."""
    index = DigestIndex(docs.sparkSession, fresh_dir(docs.sparkSession, "digest-index"))
    return one_row_each(docs, lambda rows: deduplicate(rows, index).withColumnRenamed("keep_id", "group"), "texts")


EXACT_COPIES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents
), grouped AS (
    SELECT text_sha256, min(doc_id) AS keep_id, count(*) AS group_size FROM hashed GROUP BY text_sha256
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM hashed JOIN grouped USING (text_sha256)
"""
