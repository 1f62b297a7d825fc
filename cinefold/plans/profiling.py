"""Profiling and data-quality jobs over ratings, catalogue and user directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cinefold.operators import approx, catalogue, profile
from cinefold.sources.tables import Tables

VALID_RATINGS_SQL = """
SELECT * FROM ratings
WHERE user_id BETWEEN 0 AND 2147483647 AND movie_id BETWEEN 0 AND 2147483647
  AND rating IS NOT NULL AND NOT isnan(rating)
"""


def sparsity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating count, distinct users and movies (NULL counts as a value) and matrix sparsity."""
    return profile.sparsity(Tables(spark, tables_dir).ratings)


SPARSITY_SQL = """
SELECT n_ratings, n_users, n_movies,
       CASE WHEN n_users * n_movies > 0
            THEN 100.0 * (1 - n_ratings::DOUBLE / (n_users::DOUBLE * n_movies::DOUBLE)) END AS sparsity_pct
FROM (SELECT count(*) AS n_ratings,
             count(DISTINCT user_id) + coalesce(max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END), 0) AS n_users,
             count(DISTINCT movie_id) + coalesce(max(CASE WHEN movie_id IS NULL THEN 1 ELSE 0 END), 0) AS n_movies
      FROM ratings) AS t
"""


def profile_ratings(spark: SparkSession, tables_dir: str, previews: dict | None = None) -> DataFrame:
    """Sparsity figures plus the size of the enriched ratings; logs 20-row previews of the inputs.

    The previews of ratings, movies and enriched ratings (at most 20 rows
    each) are fetched and written to the ``cinefold`` logger; pass a dict as
    ``previews`` to get them back as DataFrames too.
    """
    t = Tables(spark, tables_dir)
    ratings, movies = t.ratings, t.movies
    samples = {
        "ratings": profile.preview(ratings),
        "movies": profile.preview(movies),
        "enriched": profile.preview(profile.enrich_ratings(ratings, movies)),
    }
    log = logging.getLogger("cinefold")
    for name, sample in samples.items():
        rows = sample.collect()
        log.info("preview of %s (%d rows): %s", name, len(rows), [tuple(r) for r in rows])
    if previews is not None:
        previews.update(samples)
    return profile.profile_ratings(ratings, movies)


PROFILE_RATINGS_SQL = f"""
SELECT s.*, (SELECT count(*) FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id) AS n_enriched
FROM ({SPARSITY_SQL}) AS s
"""


def enrich_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating row with the catalogue's title and genres; unknown movies keep NULLs."""
    t = Tables(spark, tables_dir)
    return profile.enrich_ratings(t.ratings, t.movies)


ENRICH_RATINGS_SQL = """
SELECT r.movie_id, r.user_id, r.rating, r.rated_at, m.title, m.genres
FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
"""


def preview_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 20 rating rows for a person to inspect."""
    return profile.preview(Tables(spark, tables_dir).ratings, 20)


def movie_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rated movie: rows, distinct users, mean usable rating and title."""
    t = Tables(spark, tables_dir)
    return profile.movie_popularity(t.ratings, t.movies)


MOVIE_POPULARITY_SQL = """
SELECT r.movie_id, count(*) AS n_ratings, count(DISTINCT r.user_id) AS n_users,
       avg(CASE WHEN r.rating IS NOT NULL AND NOT isnan(r.rating) THEN r.rating END) AS avg_rating,
       any_value(c.title) AS title
FROM ratings r LEFT JOIN (SELECT movie_id, min(title) AS title FROM movies GROUP BY movie_id) c
  ON r.movie_id = c.movie_id
WHERE r.movie_id IS NOT NULL
GROUP BY r.movie_id
"""


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rating user: rows, distinct movies, mean usable rating and the span of rating times."""
    return profile.user_activity(Tables(spark, tables_dir).ratings)


USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       avg(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS avg_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id
"""


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per rating value (NULL and NaN their own groups), share and scale membership."""
    return profile.rating_distribution(Tables(spark, tables_dir).ratings)


RATING_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS n_rows,
       100.0::DOUBLE * count(*) / (SELECT count(*) FROM ratings) AS share_pct,
       coalesce(NOT isnan(rating) AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0), false) AS on_scale
FROM ratings GROUP BY rating
"""


def genre_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre: valid ratings, users, rated movies, mean rating and sparsity of its slice."""
    t = Tables(spark, tables_dir)
    return profile.genre_profile(t.ratings, t.movies)


MOVIE_GENRES_SQL = """
SELECT DISTINCT movie_id, genre FROM (
  SELECT movie_id, unnest(CASE WHEN genres IS NULL OR genres = '(no genres listed)' THEN ['(none)']
                               ELSE string_split(genres, '|') END) AS genre
  FROM (SELECT movie_id, min(genres) AS genres FROM movies GROUP BY movie_id))
"""

GENRE_PROFILE_SQL = f"""
SELECT genre, n_ratings, n_users, n_movies, avg_rating,
       100.0 * (1 - n_ratings::DOUBLE / (n_users::DOUBLE * n_movies::DOUBLE)) AS sparsity_pct
FROM (SELECT g.genre, count(*) AS n_ratings, count(DISTINCT v.user_id) AS n_users,
             count(DISTINCT v.movie_id) AS n_movies, avg(v.rating) AS avg_rating
      FROM ({VALID_RATINGS_SQL}) v JOIN ({MOVIE_GENRES_SQL}) g ON v.movie_id = g.movie_id
      GROUP BY g.genre)
"""


def duplicate_pair_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user, movie) pairs held more than once, telling exact repeats from re-ratings."""
    return profile.duplicate_pair_report(Tables(spark, tables_dir).ratings)


DUPLICATE_PAIR_REPORT_SQL = """
SELECT user_id, movie_id, sum(c)::BIGINT AS n_rows,
       (count(DISTINCT rating) + max(CASE WHEN rating IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_values,
       (sum(c) - count(*))::BIGINT AS n_exact, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM (SELECT user_id, movie_id, rating, rated_at, count(*) AS c FROM ratings
      WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY ALL)
GROUP BY user_id, movie_id HAVING sum(c) >= 2
"""


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated movie ids the catalogue lacks, with their rows and distinct users."""
    t = Tables(spark, tables_dir)
    return profile.orphan_ratings(t.ratings, t.movies)


ORPHAN_RATINGS_SQL = """
SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM ratings r WHERE movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
GROUP BY movie_id
"""


def check_fit_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows per first reason they would break a fit; all reasons listed."""
    return profile.check_fit_inputs(Tables(spark, tables_dir).ratings)


CHECK_FIT_INPUTS_SQL = """
SELECT k.reason, count(r.reason) AS n_rows
FROM (VALUES ('null_user'), ('null_movie'), ('user_out_of_range'), ('movie_out_of_range'),
             ('null_rating'), ('nan_rating'), ('ok')) AS k(reason)
LEFT JOIN (SELECT CASE WHEN user_id IS NULL THEN 'null_user' WHEN movie_id IS NULL THEN 'null_movie'
                       WHEN user_id NOT BETWEEN 0 AND 2147483647 THEN 'user_out_of_range'
                       WHEN movie_id NOT BETWEEN 0 AND 2147483647 THEN 'movie_out_of_range'
                       WHEN rating IS NULL THEN 'null_rating' WHEN isnan(rating) THEN 'nan_rating'
                       ELSE 'ok' END AS reason FROM ratings) r ON r.reason = k.reason
GROUP BY k.reason
"""


def latest_rating_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history reduced to each valid pair's latest rating."""
    return profile.latest_rating_per_pair(Tables(spark, tables_dir).ratings)


LATEST_RATING_PER_PAIR_SQL = f"""
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn
  FROM ({VALID_RATINGS_SQL})) WHERE rn = 1
"""


def catalogue_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalogue row per movie id with the smallest non-null title and genres."""
    return catalogue.catalogue_dedup(Tables(spark, tables_dir).movies)


CATALOGUE_DEDUP_SQL = """
SELECT movie_id, min(title) AS title, min(genres) AS genres, count(*) AS n_rows FROM movies GROUP BY movie_id
"""


def catalogue_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie ids the catalogue carries more than once, with their distinct titles."""
    return catalogue.catalogue_conflicts(Tables(spark, tables_dir).movies)


CATALOGUE_CONFLICTS_SQL = """
SELECT movie_id, count(*) AS n_rows,
       (count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_titles,
       coalesce(list_sort(list(DISTINCT title) FILTER (WHERE title IS NOT NULL)), []::VARCHAR[]) AS titles
FROM movies GROUP BY movie_id HAVING count(*) > 1
"""


def name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names held by several users, the ids holding them and the id lookups pick."""
    return catalogue.name_collisions(Tables(spark, tables_dir).users)


NAME_COLLISIONS_SQL = """
WITH named AS (SELECT * FROM users WHERE name IS NOT NULL),
     variants AS (SELECT name, count(*) OVER (PARTITION BY lower(trim(name))) - 1 AS n_variants
                  FROM (SELECT DISTINCT name FROM named))
SELECT n.name, count(*) AS n_users, list_sort(list(n.user_id)) AS user_ids, min(n.user_id) AS chosen_id,
       any_value(v.n_variants)::BIGINT AS n_variants
FROM named n JOIN variants v ON n.name = v.name
GROUP BY n.name HAVING count(*) >= 2
"""


def monthly_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of rating time: rows, usable ratings, mean and share on the half-star scale."""
    return profile.monthly_rating_summary(Tables(spark, tables_dir).ratings)


MONTHLY_RATING_SUMMARY_SQL = """
SELECT date_trunc('month', rated_at) AS month, count(*) AS n_rows,
       count(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN 1 END) AS n_usable,
       avg(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS avg_rating,
       100.0 * avg(CASE WHEN coalesce(NOT isnan(rating) AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0),
                                      false) THEN 1.0 ELSE 0.0 END) AS on_scale_pct
FROM ratings GROUP BY 1
"""


def approx_median_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie, a median rating with bounded rank error, from a mergeable quantile summary."""
    return approx.approx_median_rating(Tables(spark, tables_dir).ratings)


def approx_top_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most-rated movies with their counts, in one scan."""
    return approx.approx_top_movies(Tables(spark, tables_dir).ratings, 100)


def approx_sparsity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparsity from HyperLogLog++ distinct counts, cheap enough for every load."""
    return approx.approx_sparsity(Tables(spark, tables_dir).ratings)
