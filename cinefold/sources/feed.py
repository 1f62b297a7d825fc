"""The text rating feed: typing, validity and quarantine reasons.

Each feed line carries its fields as text. ``typed_feed`` parses them (see
``cinefold.functions.parsing``); a line is fit for training when both ids
parse to 0..2^31-1 and the rating parses to a number that is not NaN. An
unparsable event time becomes NULL without making the line unfit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.functions.columns import INT_MAX
from cinefold.functions.parsing import parse_epoch_seconds, parse_id, parse_rating

TYPED_COLUMNS = ["line_id", "user_id", "movie_id", "rating", "rated_at"]

# Reasons a feed line is unfit for training, in the order they are checked.
QUARANTINE_REASONS = ["bad_user_id", "bad_movie_id", "bad_rating"]


def typed_feed(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse every line; unparsable fields become NULL, no line fails."""
    return feed.select(
        "line_id",
        *keep,
        parse_id("user_id").alias("user_id"),
        parse_id("movie_id").alias("movie_id"),
        parse_rating("rating").alias("rating"),
        parse_epoch_seconds("rated_at").alias("rated_at"),
    )


def _reason(user: str, movie: str, rating: str) -> F.Column:
    def bad_id(c):
        return F.coalesce(~F.col(c).between(0, INT_MAX), F.lit(True))

    return (
        F.when(bad_id(user), "bad_user_id")
        .when(bad_id(movie), "bad_movie_id")
        .when(F.col(rating).isNull() | F.isnan(rating), "bad_rating")
    )


def classified_feed(feed: DataFrame) -> DataFrame:
    """Typed lines plus the raw text and the first reason the line is unfit (NULL when fit)."""
    typed = feed.select(
        "line_id",
        "batch_id",
        F.col("user_id").alias("raw_user_id"),
        F.col("movie_id").alias("raw_movie_id"),
        F.col("rating").alias("raw_rating"),
        parse_id("user_id").alias("user_id"),
        parse_id("movie_id").alias("movie_id"),
        parse_rating("rating").alias("rating"),
        parse_epoch_seconds("rated_at").alias("rated_at"),
    )
    return typed.withColumn("reason", _reason("user_id", "movie_id", "rating"))


def valid_feed_rows(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines fit for training: line_id, user_id, movie_id, rating, rated_at (+ ``keep``)."""
    return classified_feed(feed).where(F.col("reason").isNull()).select(*TYPED_COLUMNS[:1], *keep, *TYPED_COLUMNS[1:])


def quarantined_feed_rows(feed: DataFrame) -> DataFrame:
    """Lines unfit for training with their first failing reason and raw text."""
    return classified_feed(feed).where(F.col("reason").isNotNull()).select(
        "line_id", "batch_id", "reason", "raw_user_id", "raw_movie_id", "raw_rating"
    )


def strictly_typed_feed(feed: DataFrame) -> DataFrame:
    """Typed lines, failing the job on the first non-NULL field that does not parse.

    The check is a filter that every line has to pass, so it also runs for a
    count or for a few columns, and no writer commits output past a bad line.
    """
    parsed = {
        "user_id": parse_id("user_id"),
        "movie_id": parse_id("movie_id"),
        "rating": parse_rating("rating"),
        "rated_at": parse_epoch_seconds("rated_at"),
    }
    passes = F.lit(True)
    for name, value in parsed.items():
        bad = F.col(name).isNotNull() & value.isNull()
        message = F.concat(
            F.lit("rating feed line "), F.col("line_id").cast("string"),
            F.lit(f": column {name} does not parse: '"), F.col(name), F.lit("'"),
        )
        passes = F.when(bad, F.raise_error(message).cast("boolean")).otherwise(passes)
    return feed.where(passes).select("line_id", *(value.alias(name) for name, value in parsed.items()))
