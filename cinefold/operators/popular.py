"""Lists of popular movies for users that a model cannot serve."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinefold.operators.frames import consecutive_ids, distinct_pairs


def popularity_ranks(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """rank (from 1) and movie_id of every movie that is rated and in the catalogue, by distinct users, then lower id."""
    pairs = distinct_pairs(ratings.where("movie_id is not null").select("user_id", "movie_id"), ratings.count())
    rated = pairs.groupBy("movie_id").agg(F.count("user_id").alias("n_users"))
    listed = rated.join(movies.select("movie_id").distinct(), "movie_id", "left_semi")
    before_first = ratings.sparkSession.range(1).select(F.lit(0).cast("long").alias("start"))
    return consecutive_ids(listed, [F.col("n_users").desc(), "movie_id"], before_first, "rank").select("rank", "movie_id")


def popular_unseen(users: DataFrame, ratings: DataFrame, movies: DataFrame, n: int = 30) -> DataFrame:
    """user_id, position and movie_id of the ``n`` most popular movies that each of ``users`` has no ratings row for.

    A user who has rated r of the ranked movies finds the list among the first n + r, so
    no more than that are looked at.
    """
    ranks = popularity_ranks(ratings, movies).checkpoint()
    users = users.select("user_id").where("user_id is not null").distinct()
    rated = distinct_pairs(ratings.select("user_id", "movie_id").join(users, "user_id", "left_semi"), ratings.count())
    rated = rated.join(ranks, "movie_id").groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rated"))
    wanted = users.join(rated, "user_id", "left").select(
        "user_id", F.explode(F.sequence(F.lit(1), F.coalesce("n_rated", F.lit(0)).cast("long") + n)).alias("rank"))
    unseen = wanted.join(ranks, "rank").join(ratings.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
    position = F.row_number().over(Window.partitionBy("user_id").orderBy("rank"))
    return unseen.withColumn("position", position).where(F.col("position") <= n).select("user_id", "position", "movie_id")
