"""Approximate summaries that stay one pass and small-state on a very large history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.operators.profile import _sparsity_pct


def approx_median_rating(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per movie, a median that is one of its usable ratings, with rank error at most n / accuracy.

    ``percentile_approx`` keeps a bounded quantile summary per movie and merges
    partial summaries, so a movie holding a large share of all rows is still
    summarised map-side.
    """
    usable = ratings.where(
        F.col("movie_id").isNotNull() & F.col("rating").isNotNull() & ~F.isnan("rating")
    )
    return usable.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.percentile_approx("rating", 0.5, accuracy).cast("float").alias("median_est"),
    )


def approx_top_movies(ratings: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most-rated movies with their row counts.

    Counting is one scan with map-side combining, so only one partial count per
    movie and partition is shuffled; the counts are exact, well inside any
    allowed error. The top-k cut is a bounded ``TakeOrderedAndProject``.
    """
    counts = ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_est")
    )
    return counts.orderBy(F.col("n_est").desc(), F.col("movie_id")).limit(k)


def approx_sparsity(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Sparsity from HyperLogLog++ distinct counts (NULL counted as one value), exact row count."""
    def est(c):
        return F.approx_count_distinct(c, rsd) + F.coalesce(F.max(F.col(c).isNull().cast("int")), F.lit(0))

    counts = ratings.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        est("user_id").cast("bigint").alias("n_users_est"),
        est("movie_id").cast("bigint").alias("n_movies_est"),
    )
    return counts.withColumn(
        "sparsity_pct", _sparsity_pct(F.col("n_ratings"), F.col("n_users_est"), F.col("n_movies_est"))
    )


def part_sketches(ratings: DataFrame, *parts: str) -> DataFrame:
    """One small row for each part of the ratings: its row count and mergeable sketches of its users and movies.

    NULL ids are noted apart, as sketches leave them out. Rows combine before the shuffle,
    so a part with most of the ratings costs one sketch a task.
    """
    def sketch(c):
        return [F.hll_sketch_agg(c, 14).alias(c), F.max(F.col(c).isNull()).alias(f"{c}_null")]

    return ratings.groupBy(*parts).agg(F.count(F.lit(1)).alias("n_ratings"), *sketch("user_id"), *sketch("movie_id"))


def merged_sparsity(sketches: DataFrame) -> DataFrame:
    """Sparsity of all parts together, from their sketches alone; distinct counts are within about 2%."""
    def est(c):
        distinct = F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(c)), F.lit(0))
        return distinct + F.coalesce(F.max(f"{c}_null").cast("int"), F.lit(0))

    counts = sketches.agg(
        F.coalesce(F.sum("n_ratings"), F.lit(0)).alias("n_ratings"),
        est("user_id").cast("bigint").alias("n_users_est"),
        est("movie_id").cast("bigint").alias("n_movies_est"),
    )
    return counts.withColumn(
        "sparsity_pct", _sparsity_pct(F.col("n_ratings"), F.col("n_users_est"), F.col("n_movies_est"))
    )
