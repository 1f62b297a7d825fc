"""The project's tables, read from a folder with one Parquet dataset each, or from a versioned dataset.

Reading goes through Spark's Parquet reader so that column pruning and filter
pushdown reach the scan; nothing is cached or collected here.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.sources.datasets import SCHEMAS, Dataset, read_entry, user_bucket
from cinefold.workspace import fingerprint


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a plain folder, keeping only the columns the jobs use."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if name in SCHEMAS:
        wanted = [part.strip().split(" ")[0] for part in SCHEMAS[name].split(", ")]
        missing = [c for c in wanted if c not in df.columns]
        if missing:
            raise ValueError(f"table {name} lacks columns {missing}")
        df = df.select(*wanted)
    return df


def table_state(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A short token that changes when the table does."""
    entry = Dataset(spark, tables_dir).current().get(name)
    if entry:
        return hashlib.md5("|".join(map(str, entry["paths"])).encode()).hexdigest()[:12]
    return fingerprint(spark, table_path(tables_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).ratings``.

    Of a versioned dataset, all tables are those of the version current when this was made.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.entries = Dataset(spark, tables_dir).current()

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name == "entries":
            raise AttributeError(name)
        if self.entries:
            return read_entry(self.spark, name, self.entries[name])
        return read_table(self.spark, self.tables_dir, name)

    def ratings_of(self, user_id: int) -> DataFrame:
        """One user's ratings; a history in buckets is read from that user's bucket only."""
        entry, rows = self.entries.get("ratings", {}), self.spark.range(1).select(F.lit(user_id).cast("long").alias("user_id"))
        bucket = rows.select(user_bucket(entry["buckets"])).first()[0] if "buckets" in entry else None
        ratings = self.ratings if bucket is None else read_entry(self.spark, "ratings", entry, [bucket])
        return ratings.where(F.col("user_id") == user_id)
