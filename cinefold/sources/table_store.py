"""Parquet tables that grow: rows whose key is already stored are not appended again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinefold.workspace import path_exists


def has_table(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def append_new(rows: DataFrame, path: str, key: str = "line_id") -> None:
    """Append the rows whose ``key`` the table at ``path`` does not hold yet."""
    spark = rows.sparkSession
    if has_table(spark, path):
        rows = rows.join(spark.read.parquet(path).select(key), key, "left_anti")
    rows.write.mode("append").parquet(path)
