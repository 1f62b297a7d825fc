"""Datasets that change as a whole: named tables behind one list of versions.

A version is a small file that says where each table lies. Tables are written first and
become visible together when the next version file appears, so readers see all of a
change or none of it, and a job that dies leaves the old version in place. Going back
publishes an earlier version again. ``Tables`` opens a dataset like any folder of tables.

The rating history can be kept in buckets of users, each a folder of its own sorted by
user: merging a feed then rewrites the buckets of its users only, and one user's history
is read from one bucket.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.workspace import fresh_dir, list_names, publish_text, read_text, stored_bytes

VERSIONS = "_versions"
# Tables and their columns, as the jobs expect them.
SCHEMAS = {
    "ratings": "user_id BIGINT, movie_id BIGINT, rating FLOAT, rated_at TIMESTAMP",
    "rating_feed": "line_id BIGINT, batch_id BIGINT, received_at TIMESTAMP, user_id STRING, "
                   "movie_id STRING, rating STRING, rated_at STRING",
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "users": "user_id BIGINT, name STRING",
    "user_factors": "user_id BIGINT, features ARRAY<FLOAT>",
    "movie_factors": "movie_id BIGINT, features ARRAY<FLOAT>",
    "requests": "request_id BIGINT, requested_at TIMESTAMP, name STRING, mode STRING",
    "signups": "signup_id BIGINT, signed_up_at TIMESTAMP, name STRING",
}


def user_bucket(buckets: int) -> Column:
    """The bucket of a user: where Spark's own hash partitioning by user_id puts the row."""
    return F.pmod(F.hash("user_id"), F.lit(buckets))


class Dataset:
    """The tables below ``root``: read, written and published together. One job at a time may publish."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def versions(self) -> list[str]:
        return [name for name in list_names(self.spark, f"{self.root}/{VERSIONS}") or [] if name.endswith(".json")]

    def current(self, back: int = 0) -> dict[str, dict]:
        """Table names of the newest version, or one ``back`` versions earlier, with their places."""
        names = self.versions()
        return json.loads(read_text(self.spark, f"{self.root}/{VERSIONS}/{names[-1 - back]}") or "{}") if len(names) > back else {}

    def read(self, name: str) -> DataFrame:
        return read_entry(self.spark, name, self.current()[name])

    def write(self, name: str, rows: DataFrame) -> dict:
        """Write a table to a new folder; it is used once its entry is published."""
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return {"paths": [path]}

    def write_buckets(self, name: str, rows: DataFrame, buckets: int, before: dict | None = None) -> dict:
        """Write a table in buckets of users; those without new rows keep the folder they have in ``before``.

        ``rows`` should be partitioned by user_id into ``buckets``, or each bucket becomes many files.
        """
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        rows = rows.withColumn("bucket", user_bucket(buckets))
        rows.sortWithinPartitions("bucket", "user_id").write.partitionBy("bucket").parquet(path)
        paths = list(before["paths"]) if before else [None] * buckets
        for folder in list_names(self.spark, path) or []:
            if folder.startswith("bucket="):
                paths[int(folder.removeprefix("bucket="))] = f"{path}/{folder}"
        return {"paths": paths, "buckets": buckets}

    def publish(self, changes: dict[str, dict]) -> None:
        """Make ``changes`` visible, all at once; other tables stay as they are."""
        number = int(names[-1].removesuffix(".json")) + 1 if (names := self.versions()) else 1
        publish_text(self.spark, f"{self.root}/{VERSIONS}/{number:08d}.json", json.dumps(self.current() | changes))

    def restore(self) -> None:
        """Go back to the version before the newest, by publishing it again."""
        number = int(self.versions()[-1].removesuffix(".json")) + 1
        publish_text(self.spark, f"{self.root}/{VERSIONS}/{number:08d}.json", json.dumps(self.current(back=1)))


def read_entry(spark: SparkSession, name: str, entry: dict, buckets: list[int] | None = None) -> DataFrame:
    """The table of a version's ``entry``, or some of its buckets."""
    paths = [path for path in (entry["paths"] if buckets is None else map(entry["paths"].__getitem__, buckets)) if path]
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(*paths) if paths else spark.createDataFrame([], SCHEMAS[name])


def bucket_count(spark: SparkSession, entry: dict, bucket_bytes: int = 32 * 1024 * 1024) -> int:
    """Buckets for a table: those it has, or one for each ``bucket_bytes`` stored, eight at least."""
    return entry.get("buckets") or max(8, -(-sum(stored_bytes(spark, path) for path in entry["paths"]) // bucket_bytes))


def editable(spark: SparkSession, tables_dir: str) -> Dataset:
    """The dataset at ``tables_dir``; for a plain folder of tables, a new dataset over them that leaves the folder as it is."""
    dataset = Dataset(spark, tables_dir)
    if dataset.versions():
        return dataset
    folder = tables_dir.rstrip("/")
    tables = [name.removesuffix(".parquet") for name in list_names(spark, folder) or [] if name.endswith(".parquet")]
    dataset = Dataset(spark, fresh_dir(spark, "datasets"))
    dataset.publish({name: {"paths": [f"{folder}/{name}.parquet"]} for name in tables if name in SCHEMAS})
    return dataset
