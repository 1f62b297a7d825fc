"""Merging new rating lines into the rating history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.functions.columns import valid_rating_row


def latest_per_pair(history: DataFrame, feed_rows: DataFrame, user_partitions: int | None = None) -> DataFrame:
    """One row per (user, movie) among valid history rows and valid feed lines: the latest.

    Latest means the greatest rated_at (NULL is oldest); ties prefer feed
    lines, then the larger line_id, then the larger rating. Both aggregations
    keep fixed-width buffers, so they hash instead of sorting the history. With
    ``user_partitions`` the rows are first partitioned by user_id into that many, and
    both aggregations are made there: a task then holds one partition, however long the history.
    """
    old = history.where(valid_rating_row()).select(
        "user_id", "movie_id", "rating", "rated_at", F.lit(None).cast("float").alias("sent"), F.lit(None).cast("bigint").alias("line_id")
    )
    new = feed_rows.select("user_id", "movie_id", F.lit(None).cast("float").alias("rating"), "rated_at", F.col("rating").alias("sent"), "line_id")
    oldest = F.lit(-(2 ** 63)).cast("bigint")
    line_order = F.when(F.col("sent").isNotNull(), F.coalesce("line_id", oldest))
    rows = old.unionByName(new)
    if user_partitions:
        rows = rows.repartition(user_partitions, "user_id")
    per_time = rows.groupBy("user_id", "movie_id", "rated_at").agg(
        F.coalesce(F.max_by("sent", line_order), F.max("rating")).alias("rating")
    )
    return per_time.groupBy("user_id", "movie_id").agg(
        F.max_by("rating", F.coalesce(F.unix_micros("rated_at"), oldest)).alias("rating"), F.max("rated_at").alias("rated_at")
    )
