"""Validity rules and scalar helpers, all as JVM-side Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Factor models index users and movies with 32-bit integers.
INT_MAX = 2147483647

# Reasons a ratings row would break a factor-model fit, in the order they are checked.
FIT_INPUT_REASONS = [
    "null_user",
    "null_movie",
    "user_out_of_range",
    "movie_out_of_range",
    "null_rating",
    "nan_rating",
    "ok",
]

# The rating scale: half stars from 0.5 to 5.0.
RATING_SCALE = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_id(c: str | Column) -> Column:
    """True when the id is non-null and fits a non-negative 32-bit integer (never NULL).

    Written as plain comparisons so that the range reaches the Parquet scan as
    pushed filters.
    """
    c = _col(c)
    return c.isNotNull() & (c >= 0) & (c <= INT_MAX)


def valid_rating_row(user: str | Column = "user_id", movie: str | Column = "movie_id",
                     rating: str | Column = "rating") -> Column:
    """A row a factor model can learn from: both ids valid, rating present and not NaN."""
    r = _col(rating)
    return valid_id(user) & valid_id(movie) & r.isNotNull() & ~F.isnan(r)


def fit_input_reason(user: str | Column = "user_id", movie: str | Column = "movie_id",
                     rating: str | Column = "rating") -> Column:
    """The first reason (see FIT_INPUT_REASONS) a row would break a fit, else 'ok'."""
    u, m, r = _col(user), _col(movie), _col(rating)
    return (
        F.when(u.isNull(), "null_user")
        .when(m.isNull(), "null_movie")
        .when((u < 0) | (u > INT_MAX), "user_out_of_range")
        .when((m < 0) | (m > INT_MAX), "movie_out_of_range")
        .when(r.isNull(), "null_rating")
        .when(F.isnan(r), "nan_rating")
        .otherwise("ok")
    )


def on_scale(rating: str | Column = "rating") -> Column:
    """True when the rating is one of the half-star values 0.5 .. 5.0."""
    r = _col(rating)
    return F.coalesce(~F.isnan(r) & r.isin(*RATING_SCALE), F.lit(False))


def null_as_value_count(c: str | Column) -> Column:
    """Exact distinct count of a column in which NULL counts as one more value."""
    c = _col(c)
    return F.count_distinct(c) + F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))


def pair_hash(salt: str | int, *cols: str | Column) -> Column:
    """A portable hash in [0, 2^32) of a salt and some columns.

    Built from md5 so that any engine can reproduce it; it depends only on the
    values, never on partitioning or row order.
    """
    text = F.concat_ws(":", F.lit(str(salt)), *[_col(c).cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two float arrays, summed as DOUBLE and rounded to FLOAT."""
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y),
        F.lit(0.0),
        lambda acc, v: acc + v,
    ).cast("float")
