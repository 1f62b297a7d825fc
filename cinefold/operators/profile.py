"""Profiles of the rating history: sizes, sparsity, per-movie and per-user summaries, data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.functions.columns import (
    FIT_INPUT_REASONS,
    fit_input_reason,
    null_as_value_count,
    on_scale,
    valid_rating_row,
)
from cinefold.operators.catalogue import catalogue_dedup, movie_genres
from cinefold.operators.frames import side_by_side


def _sparsity_pct(n_ratings, n_users, n_movies) -> F.Column:
    cells = n_users.cast("double") * n_movies.cast("double")
    return F.when(cells > 0, 100.0 * (1.0 - n_ratings.cast("double") / cells))


def sparsity(ratings: DataFrame) -> DataFrame:
    """Rows, distinct users and movies (NULL counts as a value) and sparsity, in one pass."""
    counts = ratings.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        null_as_value_count("user_id").alias("n_users"),
        null_as_value_count("movie_id").alias("n_movies"),
    )
    return counts.withColumn(
        "sparsity_pct", _sparsity_pct(F.col("n_ratings"), F.col("n_users"), F.col("n_movies"))
    )


def enrich_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings left-joined to the catalogue on movie_id (key first, unknown movies kept)."""
    return ratings.join(movies.select("movie_id", "title", "genres"), on="movie_id", how="left")


def enriched_row_count(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Row count of ``enrich_ratings`` without building it: per-movie counts are joined instead."""
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    catalogue = movies.groupBy("movie_id").agg(F.count(F.lit(1)).alias("k"))
    return per_movie.join(catalogue, "movie_id", "left").agg(
        F.coalesce(F.sum(F.col("n") * F.coalesce("k", F.lit(1))), F.lit(0)).cast("bigint").alias("n_enriched")
    )


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` actual rows, for a person to look at."""
    return df.limit(n)


def profile_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Sparsity figures plus the size of the catalogue-enriched ratings, one row."""
    return side_by_side(sparsity(ratings), enriched_row_count(ratings, movies)).select(
        "n_ratings", "n_users", "n_movies", "sparsity_pct", "n_enriched"
    )


def _usable_rating() -> F.Column:
    r = F.col("rating")
    return F.when(r.isNotNull() & ~F.isnan(r), r)


def movie_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per rated movie: rows, distinct users, mean usable rating and title."""
    stats = (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg(_usable_rating()).alias("avg_rating"),
        )
    )
    titles = catalogue_dedup(movies).select("movie_id", "title")
    return stats.join(titles, "movie_id", "left").select("movie_id", "n_ratings", "n_users", "avg_rating", "title")


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per rating user: rows, distinct movies, mean usable rating and the span of rating times."""
    return (
        ratings.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("movie_id").alias("n_movies"),
            F.avg(_usable_rating()).alias("avg_rating"),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Rows per rating value (NULL and NaN are groups of their own), share and scale membership."""
    from pyspark.sql import Window

    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n_rows"))
    # One row per distinct value: the window over the whole (tiny) result is cheap.
    total = F.sum("n_rows").over(Window.partitionBy(F.lit(0)))
    return counts.select(
        "rating",
        "n_rows",
        (100.0 * F.col("n_rows") / total).alias("share_pct"),
        on_scale("rating").alias("on_scale"),
    )


def genre_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: valid ratings, distinct users and rated movies, mean rating and sparsity."""
    rows = ratings.where(valid_rating_row()).select("user_id", "movie_id", "rating")
    by_genre = rows.join(movie_genres(movies), "movie_id").groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("avg_rating"),
    )
    return by_genre.withColumn(
        "sparsity_pct", _sparsity_pct(F.col("n_ratings"), F.col("n_users"), F.col("n_movies"))
    )


def duplicate_pair_report(ratings: DataFrame) -> DataFrame:
    """(user, movie) pairs held more than once, telling exact repeats from re-ratings."""
    keyed = ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    whole_rows = keyed.groupBy("user_id", "movie_id", "rating", "rated_at").agg(F.count(F.lit(1)).alias("c"))
    return (
        whole_rows.groupBy("user_id", "movie_id")
        .agg(
            F.sum("c").alias("n_rows"),
            null_as_value_count("rating").alias("n_values"),
            (F.sum("c") - F.count(F.lit(1))).alias("n_exact"),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
        )
        .where(F.col("n_rows") >= 2)
    )


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movie ids the catalogue lacks, with their rows and distinct users."""
    per_movie = (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users"))
    )
    return per_movie.join(movies.select("movie_id"), "movie_id", "left_anti")


def check_fit_inputs(ratings: DataFrame) -> DataFrame:
    """Rows per first fit-breaking reason; all reasons present, zero when absent."""
    reason = fit_input_reason()
    counts = ratings.agg(*[
        F.count(F.when(reason == name, 1)).alias(name) for name in FIT_INPUT_REASONS
    ])
    pairs = ", ".join(f"'{name}', `{name}`" for name in FIT_INPUT_REASONS)
    return counts.selectExpr(f"stack({len(FIT_INPUT_REASONS)}, {pairs}) AS (reason, n_rows)")


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """Each valid (user, movie) pair's latest rating; NULL times are oldest, ties to the larger rating.

    Both aggregations keep fixed-width buffers, so they run as hash
    aggregations combined map-side before each shuffle: exact copies of a row,
    however many, collapse before they move.
    """
    valid = ratings.where(valid_rating_row()).select("user_id", "movie_id", "rating", "rated_at")
    per_time = valid.groupBy("user_id", "movie_id", "rated_at").agg(F.max("rating").alias("rating"))
    oldest = F.lit(-(2 ** 63)).cast("bigint")
    order = F.coalesce(F.unix_micros("rated_at"), oldest)
    return per_time.groupBy("user_id", "movie_id").agg(
        F.max_by("rating", order).alias("rating"), F.max("rated_at").alias("rated_at")
    )


def monthly_rating_summary(ratings: DataFrame) -> DataFrame:
    """Per calendar month (UTC) of rated_at: rows, usable ratings, their mean and the share on the half-star scale.

    Rows without a time fall in a NULL month.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("rated_at") / F.lit(86_400_000_000)).cast("int"))  # UTC in any session time zone
    month = F.timestamp_seconds(F.unix_date(F.trunc(day, "month")).cast("long") * 86_400)
    usable = _usable_rating()
    return ratings.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(usable).alias("n_usable"),
        F.avg(usable).alias("avg_rating"),
        (100.0 * F.avg(on_scale("rating").cast("double"))).alias("on_scale_pct"),
    )
