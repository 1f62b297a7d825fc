"""Catalogue and user directory: one row per key, repeats, name lookups, genres."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.functions.columns import null_as_value_count

NO_GENRES = "(no genres listed)"
NO_GENRE_LABEL = "(none)"


def catalogue_dedup(movies: DataFrame) -> DataFrame:
    """One row per movie_id: smallest non-null title and genres (by code point), and n_rows.

    Strings compare by UTF-8 bytes, which is code point order.
    """
    return movies.groupBy("movie_id").agg(
        F.min("title").alias("title"),
        F.min("genres").alias("genres"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def catalogue_conflicts(movies: DataFrame) -> DataFrame:
    """Movie ids carried by more than one catalogue row, with their distinct titles."""
    return (
        movies.groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            null_as_value_count("title").alias("n_titles"),
            F.array_sort(F.collect_set("title")).alias("titles"),
        )
        .where(F.col("n_rows") > 1)
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """(movie_id, genre): each catalogued movie's distinct genres from its deduplicated row.

    NULL genres or the 'no genres' marker give the single genre '(none)'.
    """
    dedup = catalogue_dedup(movies)
    genres = F.when(F.col("genres").isNull() | (F.col("genres") == NO_GENRES), F.array(F.lit(NO_GENRE_LABEL))) \
        .otherwise(F.array_distinct(F.split(F.col("genres"), r"\|")))
    return dedup.select("movie_id", F.explode(genres).alias("genre"))


def name_index(users: DataFrame) -> DataFrame:
    """One row per exact non-null name: the lowest user_id (what lookups resolve to) and n_matches."""
    return (
        users.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.min("user_id").alias("user_id"), F.count(F.lit(1)).alias("n_matches"))
    )


def resolve_names(requests: DataFrame, users: DataFrame, key: str = "request_id") -> DataFrame:
    """Map each request's typed name to the lowest user_id holding exactly that name.

    Names compare exactly (case and spaces matter); NULL or unknown names give
    NULL with n_matches 0.
    """
    index = name_index(users)
    return (
        requests.join(index, on="name", how="left")
        .select(key, "user_id", F.coalesce("n_matches", F.lit(0)).cast("bigint").alias("n_matches"))
    )


def name_collisions(users: DataFrame) -> DataFrame:
    """Names held by two or more users, the ids holding them and the id lookups pick.

    n_variants counts the other distinct names equal to it after trimming
    spaces and lower-casing.
    """
    named = users.where(F.col("name").isNotNull())
    variants = (
        named.select("name").distinct()
        .withColumn("norm", F.lower(F.trim("name")))
        .withColumn("n_variants", F.count(F.lit(1)).over(_by_norm()) - 1)
        .select("name", "n_variants")
    )
    shared = (
        named.groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("n_users"),
            F.array_sort(F.collect_list("user_id")).alias("user_ids"),
            F.min("user_id").alias("chosen_id"),
        )
        .where(F.col("n_users") >= 2)
    )
    return shared.join(variants, "name").select("name", "n_users", "user_ids", "chosen_id", "n_variants")


def _by_norm():
    from pyspark.sql import Window

    return Window.partitionBy("norm")
