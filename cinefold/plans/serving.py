"""Serving jobs with the pretrained factor model: scoring, pools, top lists and requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.operators import catalogue, recommend, scoring
from cinefold.operators.directory import register_users as register_users_op
from cinefold.sources.datasets import editable
from cinefold.sources.tables import Tables


def recommender(spark: SparkSession, tables_dir: str) -> recommend.Recommender:
    t = Tables(spark, tables_dir)
    return recommend.Recommender(t.ratings, t.user_factors, t.movie_factors, t.movies)


# -- scoring rating rows ------------------------------------------------------------------------

VALID_RATINGS_SQL = """
SELECT * FROM ratings
WHERE user_id BETWEEN 0 AND 2147483647 AND movie_id BETWEEN 0 AND 2147483647
  AND rating IS NOT NULL AND NOT isnan(rating)
"""


def predict_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction for every valid rating row whose user and movie both have factors."""
    t = Tables(spark, tables_dir)
    return scoring.predict_pairs(t.ratings, t.user_factors, t.movie_factors)


PREDICT_PAIRS_SQL = f"""
SELECT v.user_id, v.movie_id, v.rating, list_dot_product(u.features, m.features)::FLOAT AS prediction
FROM ({VALID_RATINGS_SQL}) v JOIN user_factors u ON u.user_id = v.user_id
JOIN movie_factors m ON m.movie_id = v.movie_id
"""


def cold_start_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows the pretrained model can score, and those dropped for a cold user, movie or both."""
    t = Tables(spark, tables_dir)
    return scoring.cold_start_report(t.ratings, t.user_factors, t.movie_factors)


COLD_START_REPORT_SQL = f"""
SELECT k.outcome, count(o.outcome) AS n_rows
FROM (VALUES ('scored'), ('cold_user'), ('cold_movie'), ('cold_both')) AS k(outcome)
LEFT JOIN (
  SELECT CASE WHEN u.user_id IS NOT NULL AND m.movie_id IS NOT NULL THEN 'scored'
              WHEN m.movie_id IS NOT NULL THEN 'cold_user'
              WHEN u.user_id IS NOT NULL THEN 'cold_movie' ELSE 'cold_both' END AS outcome
  FROM ({VALID_RATINGS_SQL}) v LEFT JOIN user_factors u ON u.user_id = v.user_id
  LEFT JOIN movie_factors m ON m.movie_id = v.movie_id) o ON o.outcome = k.outcome
GROUP BY k.outcome
"""


def rmse_given_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of the pretrained model over the valid rows it can score, with the counts behind it."""
    t = Tables(spark, tables_dir)
    return scoring.rmse_report(t.ratings, t.user_factors, t.movie_factors)


RMSE_GIVEN_MODEL_SQL = f"""
SELECT count(*) AS n_test, count(p) AS n_scored, sqrt(avg(power(rating::DOUBLE - p::DOUBLE, 2))) AS rmse
FROM (SELECT v.rating, list_dot_product(u.features, m.features)::FLOAT AS p
      FROM ({VALID_RATINGS_SQL}) v LEFT JOIN user_factors u ON u.user_id = v.user_id
      LEFT JOIN movie_factors m ON m.movie_id = v.movie_id)
"""


def rmse_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the pretrained model per genre of the scored movies."""
    t = Tables(spark, tables_dir)
    return scoring.rmse_by_genre(t.ratings, t.movies, t.user_factors, t.movie_factors)


MOVIE_GENRES_SQL = """
SELECT DISTINCT movie_id, genre FROM (
  SELECT movie_id, unnest(CASE WHEN genres IS NULL OR genres = '(no genres listed)' THEN ['(none)']
                               ELSE string_split(genres, '|') END) AS genre
  FROM (SELECT movie_id, min(genres) AS genres FROM movies GROUP BY movie_id))
"""

RMSE_BY_GENRE_SQL = f"""
SELECT g.genre, count(*) AS n_scored, sqrt(avg(power(p.rating::DOUBLE - p.prediction::DOUBLE, 2))) AS rmse
FROM ({PREDICT_PAIRS_SQL}) p JOIN ({MOVIE_GENRES_SQL}) g ON g.movie_id = p.movie_id
GROUP BY g.genre
"""

def rmse_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user error of the pretrained model, to find the users it serves badly."""
    t = Tables(spark, tables_dir)
    return scoring.rmse_by_user(t.ratings, t.user_factors, t.movie_factors)


RMSE_BY_USER_SQL = f"""
SELECT user_id, count(*) AS n_scored, sqrt(avg(power(rating::DOUBLE - prediction::DOUBLE, 2))) AS rmse,
       avg(rating::DOUBLE - prediction::DOUBLE) AS mean_error
FROM ({PREDICT_PAIRS_SQL}) GROUP BY user_id
"""

# -- pools and lists -------------------------------------------------------------------------------

SCORES_SQL = """
SELECT e.user_id, m.movie_id, list_dot_product(e.features, m.features)::FLOAT AS score
FROM (SELECT * FROM user_factors WHERE user_id IN (SELECT user_id FROM ratings WHERE user_id IS NOT NULL)) e,
     movie_factors m
"""

TITLES_SQL = "SELECT movie_id, min(title) AS title FROM movies GROUP BY movie_id"


def _pool_sql(pool: int, scores_sql: str = SCORES_SQL) -> str:
    return f"""
SELECT user_id, movie_id, score,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS pool_rank
FROM ({scores_sql}) QUALIFY pool_rank <= {pool}
"""


def _top_sql(n: int, pool: int, scores_sql: str = SCORES_SQL) -> str:
    return f"""
SELECT user_id, position::INT AS position, movie_id, title, score AS predicted_rating FROM (
  SELECT p.user_id, p.movie_id, t.title, p.score,
         row_number() OVER (PARTITION BY p.user_id ORDER BY p.score DESC, p.movie_id) AS position
  FROM ({_pool_sql(pool, scores_sql)}) p JOIN ({TITLES_SQL}) t ON t.movie_id = p.movie_id)
WHERE position <= {n}
"""


def candidate_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each eligible user's 1,000 best-scoring movies, one row per candidate."""
    return recommender(spark, tables_dir).candidate_pool(1000)


CANDIDATE_POOL_SQL = f"SELECT user_id, pool_rank::INT AS pool_rank, movie_id, score FROM ({_pool_sql(1000)})"


def titled_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate pools with titles, dropping movies the catalogue lacks (after the pool cut)."""
    return recommender(spark, tables_dir).titled_candidates(1000)


TITLED_CANDIDATES_SQL = f"""
SELECT p.user_id, p.pool_rank::INT AS pool_rank, p.movie_id, t.title, p.score AS predicted_rating
FROM ({_pool_sql(1000)}) p JOIN ({TITLES_SQL}) t ON t.movie_id = p.movie_id
"""


def top_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 best titled movies of every eligible user."""
    return recommender(spark, tables_dir).top_n(30, 1000)


TOP_N_SQL = _top_sql(30, 1000)


def top_n_custom(spark: SparkSession, tables_dir: str, n: int = 10, pool: int = 50) -> DataFrame:
    """Top list of configurable length ``n`` from a pool of ``pool`` movies."""
    return recommender(spark, tables_dir).top_n(n, pool)


TOP_N_CUSTOM_SQL = _top_sql(10, 50)


def top_n_unseen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 best titled movies per user among those the user has not rated."""
    return recommender(spark, tables_dir).top_n(30, 1000, exclude_seen=True)


TOP_N_UNSEEN_SQL = _top_sql(30, 1000, f"""
SELECT s.* FROM ({SCORES_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = s.user_id AND r.movie_id = s.movie_id)
""")


def recommend_everyone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30 unseen movies for every user of the directory: by the model where it can, else the most popular ones."""
    t = Tables(spark, tables_dir)
    return recommend.lists_for_everyone(recommender(spark, tables_dir), t.users)


RECOMMEND_EVERYONE_SQL = f"""
WITH personal AS (SELECT * FROM ({TOP_N_UNSEEN_SQL}) WHERE user_id IN (SELECT user_id FROM users)),
     others AS (SELECT DISTINCT user_id FROM users WHERE user_id NOT IN (SELECT user_id FROM personal)),
     rated AS (SELECT movie_id, count(DISTINCT user_id) AS n FROM ratings
               WHERE movie_id IN (SELECT movie_id FROM movies) GROUP BY movie_id),
     unseen AS (SELECT u.user_id, m.movie_id,
                       row_number() OVER (PARTITION BY u.user_id ORDER BY m.n DESC, m.movie_id) AS position
                FROM others u CROSS JOIN rated m
                WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = u.user_id AND r.movie_id = m.movie_id))
SELECT user_id, position::INT AS position, 'personal' AS basis, movie_id, title, predicted_rating FROM personal
UNION ALL
SELECT user_id, position::INT, 'popular', movie_id, (SELECT min(title) FROM movies t WHERE t.movie_id = unseen.movie_id), NULL
FROM unseen WHERE position <= 30
"""


def diverse_top_n(spark: SparkSession, tables_dir: str, n: int = 30, pool: int = 1000, weight: float = 1.0) -> DataFrame:
    """For every eligible user ``n`` movies that score well without resembling those listed before them."""
    return recommender(spark, tables_dir).diverse_n(n, pool, weight)


def shuffled_n(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """30 movies per eligible user drawn at random (seeded) from the whole titled pool."""
    return recommender(spark, tables_dir).shuffled_n(30, 1000, seed)


def seen_in_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, how many top-30 movies they have already rated."""
    rec = recommender(spark, tables_dir)
    return recommend.seen_in_lists(rec.top_n(30, 1000), rec.ratings)


SEEN_IN_RECOMMENDATIONS_SQL = f"""
SELECT l.user_id, count(*)::INT AS n_listed,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = l.user_id
                                      AND r.movie_id = l.movie_id))::INT AS n_seen,
       (SELECT count(DISTINCT movie_id) FROM ratings r WHERE r.user_id = l.user_id) AS n_rated_movies
FROM ({TOP_N_SQL}) l GROUP BY l.user_id
"""


def recommendation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the catalogue the top-30 lists reach."""
    rec = recommender(spark, tables_dir)
    return recommend.list_coverage(rec.top_n(30, 1000), rec.movies)


RECOMMENDATION_COVERAGE_SQL = f"""
WITH l AS ({TOP_N_SQL}), c AS (SELECT movie_id, count(*) AS n FROM l GROUP BY movie_id)
SELECT (SELECT count(DISTINCT user_id) FROM l) AS n_users,
       (SELECT count(*) FROM c) AS n_recommended,
       (SELECT count(DISTINCT movie_id) FROM movies) AS n_catalogue,
       CASE WHEN (SELECT count(DISTINCT movie_id) FROM movies) > 0
            THEN 100.0 * (SELECT count(*) FROM c) / (SELECT count(DISTINCT movie_id) FROM movies) END AS coverage_pct,
       CASE WHEN (SELECT count(*) FROM l) > 0
            THEN 100.0 * (SELECT max(n) FROM c) / (SELECT count(*) FROM l) END AS top_share_pct
"""

def similar_movies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """"More like this": each movie's 10 most similar catalogued movies by factor cosine."""
    t = Tables(spark, tables_dir)
    return recommend.similar_movies(t.movie_factors, t.movies, k)


# -- names and requests --------------------------------------------------------------------------

NAME_INDEX_SQL = "SELECT name, min(user_id) AS user_id, count(*) AS n_matches FROM users WHERE name IS NOT NULL GROUP BY name"


def resolve_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's typed name mapped to the lowest user_id holding exactly that name."""
    t = Tables(spark, tables_dir)
    return catalogue.resolve_names(t.requests, t.users)


RESOLVE_NAMES_SQL = f"""
SELECT q.request_id, n.user_id, coalesce(n.n_matches, 0) AS n_matches
FROM requests q LEFT JOIN ({NAME_INDEX_SQL}) n ON n.name = q.name
"""


def user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ratings rows of the users named in the request table."""
    t = Tables(spark, tables_dir)
    requested = catalogue.resolve_names(t.requests, t.users).select("user_id").where(F.col("user_id").isNotNull())
    return t.ratings.join(requested.distinct(), "user_id", "left_semi")


USER_HISTORY_SQL = f"""
SELECT r.* FROM ratings r
WHERE r.user_id IN (SELECT n.user_id FROM requests q JOIN ({NAME_INDEX_SQL}) n ON n.name = q.name)
"""


def _first_request_name(requests: DataFrame) -> DataFrame:
    return requests.orderBy("requested_at", "request_id").limit(1).select("name")


def recommend_for_name(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """The 30 best titled movies for one typed name (by default the earliest request's name)."""
    t = Tables(spark, tables_dir)
    typed = spark.createDataFrame([(name,)], "name STRING") if name is not None else _first_request_name(t.requests)
    resolved = catalogue.resolve_names(typed.withColumn("request_id", F.lit(0)), t.users)
    rec = recommend.Recommender(t.ratings, t.user_factors, t.movie_factors, t.movies)
    return rec.top_n(30, 1000, users=resolved.select("user_id"))


RECOMMEND_FOR_NAME_SQL = f"""
SELECT l.* FROM ({TOP_N_SQL}) l
WHERE l.user_id = (SELECT n.user_id FROM ({NAME_INDEX_SQL}) n
                   WHERE n.name = (SELECT name FROM requests ORDER BY requested_at, request_id LIMIT 1))
"""


def recommend_requests(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Answer every request: up to 30 titled movies, best first (mode 0) or drawn (mode 1), with a status."""
    t = Tables(spark, tables_dir)
    return recommender(spark, tables_dir).answer_requests(t.requests, t.users, 30, 1000, seed)


def request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per (mode as typed, status) with distinct resolved users."""
    t = Tables(spark, tables_dir)
    statuses = recommender(spark, tables_dir).request_status(t.requests, t.users, 1000)
    return recommend.request_outcomes(statuses)


REQUEST_OUTCOMES_SQL = f"""
WITH r AS (SELECT q.request_id, q.mode, n.user_id FROM requests q LEFT JOIN ({NAME_INDEX_SQL}) n ON n.name = q.name),
     listed AS (SELECT DISTINCT user_id FROM ({TOP_N_SQL}))
SELECT mode, status, count(*) AS n_requests, count(DISTINCT user_id) AS n_users FROM (
  SELECT r.mode, r.user_id,
         CASE WHEN r.user_id IS NULL THEN 'unknown_user'
              WHEN r.mode IS NULL OR r.mode NOT IN ('0', '1') THEN 'invalid_mode'
              WHEN r.user_id NOT IN (SELECT user_id FROM listed) THEN 'no_recommendations'
              ELSE 'ok' END AS status
  FROM r)
GROUP BY mode, status
"""


def register_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user directory plus one row per new sign-up name, under the next free ids.

    The updated directory becomes the dataset's at once; a plain folder of tables is left as it is.
    """
    dataset = editable(spark, tables_dir)
    t = Tables(spark, dataset.root)
    dataset.publish({"users": dataset.write("users", register_users_op(t.users, t.signups, t.ratings))})
    return dataset.read("users")


REGISTER_USERS_SQL = """
WITH m AS (SELECT coalesce(max(id), 0) AS m FROM (
             SELECT user_id AS id FROM users WHERE user_id BETWEEN 0 AND 2147483647
             UNION ALL SELECT user_id FROM ratings WHERE user_id BETWEEN 0 AND 2147483647)),
     new AS (SELECT name, signed_up_at, signup_id FROM (
               SELECT s.*, row_number() OVER (PARTITION BY name ORDER BY signed_up_at, signup_id) AS rn
               FROM signups s
               WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM users WHERE name IS NOT NULL))
             WHERE rn = 1)
SELECT user_id, name FROM users
UNION ALL
SELECT (SELECT m FROM m) + row_number() OVER (ORDER BY signed_up_at, signup_id) AS user_id, name FROM new
"""
