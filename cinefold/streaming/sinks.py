"""Micro-batch sinks that are exactly-once across restarts.

A micro-batch replayed after a failure has the same epoch id and the same
rows, so writing each epoch to its own ``epoch=`` partition with dynamic
partition overwrite makes the replay replace, never duplicate, its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinefold.workspace import list_names


def write_epoch(rows: DataFrame, path: str, epoch_id: int) -> None:
    (rows.withColumn("epoch", F.lit(int(epoch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").parquet(path))


def read_epochs(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows written by ``write_epoch`` (with their ``epoch``); None before the first write."""
    names = list_names(spark, path)
    if not names or not any(name.startswith("epoch=") for name in names):
        return None
    return spark.read.parquet(path)


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """A keyed upsert log resolved: each key's row from its latest epoch."""
    latest = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
    return rows.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).drop("_r", "epoch")
