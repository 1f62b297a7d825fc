"""Laws the jobs promise over the test tables: splits, folds, approximations, lists."""

import math

import pytest
from pyspark.sql import functions as F

from cinefold.plans import profiling, serving, training
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


def test_split_keeps_pairs_together_and_near_fraction(spark, tables):
    sided = training.train_test_split(spark, tables)
    per_pair = sided.groupBy("user_id", "movie_id").agg(F.count_distinct("side").alias("sides"),
                                                        F.first("side").alias("side"))
    assert per_pair.where("sides > 1").count() == 0
    share = per_pair.agg(F.avg((F.col("side") == "train").cast("double"))).first()[0]
    assert abs(share - 0.7) <= 0.01 or per_pair.count() < 10000
    again = training.train_test_split(spark, tables).repartition(3)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, sided.collect()), key=repr)


def test_folds_balanced(spark, tables):
    folded = training.fold_assignment(spark, tables)
    pairs = folded.select("user_id", "movie_id", "fold").distinct()
    assert pairs.groupBy("user_id", "movie_id").count().where("count > 1").count() == 0
    total = pairs.count()
    for row in pairs.groupBy("fold").count().collect():
        assert 0.09 * total <= row["count"] <= 0.11 * total or total < 10000


def test_approx_median_rank_bound(spark, tables):
    usable = spark.read.parquet(f"{tables}/ratings.parquet").where(
        F.col("movie_id").isNotNull() & F.col("rating").isNotNull() & ~F.isnan("rating"))
    values = {}
    for r in usable.select("movie_id", "rating").collect():
        values.setdefault(r.movie_id, []).append(r.rating)
    for r in profiling.approx_median_rating(spark, tables).collect():
        v = sorted(values[r.movie_id])
        assert r.n_ratings == len(v)
        n = len(v)
        lo, hi = math.ceil(n / 2) - max(1, 0.01 * n), math.ceil(n / 2) + max(1, 0.01 * n)
        ranks = [i + 1 for i, x in enumerate(v) if x == r.median_est]
        assert any(lo <= k <= hi for k in ranks)


def test_approx_top_movies_and_sparsity(spark, tables):
    ratings = spark.read.parquet(f"{tables}/ratings.parquet").where(F.col("movie_id").isNotNull())
    counts = {r.movie_id: r["count"] for r in ratings.groupBy("movie_id").count().collect()}
    n = sum(counts.values())
    top = profiling.approx_top_movies(spark, tables).collect()
    assert len(top) == min(100, len(counts)) and len({r.movie_id for r in top}) == len(top)
    assert all(abs(r.n_est - counts[r.movie_id]) <= 0.001 * n for r in top)
    exact = profiling.sparsity(spark, tables).first()
    est = profiling.approx_sparsity(spark, tables).first()
    assert est.n_ratings == exact.n_ratings
    assert abs(est.n_users_est - exact.n_users) <= 0.05 * exact.n_users
    assert abs(est.n_movies_est - exact.n_movies) <= 0.05 * exact.n_movies


def test_top_lists_are_dense_and_non_increasing(spark, tables):
    rows = serving.top_n(spark, tables).collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append((r.position, r.predicted_rating))
    for items in by_user.values():
        items.sort()
        assert [p for p, _ in items] == list(range(1, len(items) + 1))
        assert all(a[1] >= b[1] for a, b in zip(items, items[1:]))


def test_custom_list_with_full_pool_equals_top_n(spark, tables):
    a = serving.top_n_custom(spark, tables, n=30, pool=1000).collect()
    b = serving.top_n(spark, tables).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_shuffled_lists_draw_from_titled_pool(spark, tables):
    drawn = serving.shuffled_n(spark, tables, seed=5)
    other = serving.shuffled_n(spark, tables, seed=6)
    pool = serving.titled_candidates(spark, tables).select("user_id", "movie_id", "predicted_rating")
    assert drawn.select("user_id", "movie_id", "predicted_rating").subtract(pool).count() == 0
    assert drawn.groupBy("user_id", "movie_id").count().where("count > 1").count() == 0
    assert sorted(map(tuple, drawn.collect())) != sorted(map(tuple, other.collect()))
    sizes = {r.user_id: r["count"] for r in pool.groupBy("user_id").count().collect()}
    for r in drawn.groupBy("user_id").count().collect():
        assert r["count"] == min(30, sizes[r.user_id])


def test_unseen_lists_hold_no_rated_pair(spark, tables):
    lists = serving.top_n_unseen(spark, tables).select("user_id", "movie_id")
    rated = spark.read.parquet(f"{tables}/ratings.parquet").select("user_id", "movie_id")
    assert lists.join(rated, ["user_id", "movie_id"], "left_semi").count() == 0
    assert lists.count() > 0


def test_request_outcomes_sum_to_the_requests(spark, tables):
    total = spark.read.parquet(f"{tables}/requests.parquet").count()
    assert serving.request_outcomes(spark, tables).agg(F.sum("n_requests")).first()[0] == total


def test_best_first_requests_list_the_users_top_n(spark, tables):
    answers = serving.recommend_requests(spark, tables).where("status = 'ok'")
    modes = spark.read.parquet(f"{tables}/requests.parquet").select("request_id", "mode")
    best = answers.join(modes, "request_id").where("mode = '0'").select(
        "user_id", "position", "movie_id", "title", "predicted_rating").distinct()
    top = serving.top_n(spark, tables)
    assert best.subtract(top).count() == 0
    assert best.count() > 0
    per_request = answers.groupBy("request_id").agg(F.count("movie_id").alias("n"), F.max("position").alias("p"))
    assert per_request.where("n != p OR n > 30").count() == 0


def test_fit_als_meets_the_user_optimality_bound(spark, tables):
    import numpy as np

    vectors = training.fit_als(spark, tables).collect()
    users = {r.id: np.asarray(r.features, np.float64) for r in vectors if r.side == "user"}
    movies = {r.id: np.asarray(r.features, np.float64) for r in vectors if r.side == "movie"}
    assert all((v >= 0).all() and len(v) == 10 for v in list(users.values()) + list(movies.values()))
    rows = training.train_test_split(spark, tables).select("user_id", "movie_id", "rating").collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append((r.movie_id, r.rating))
    assert set(by_user) == set(users)
    worst = 0.0
    for uid, items in by_user.items():
        y = np.stack([movies[m] for m, _ in items])
        r = np.array([v for _, v in items])
        x = users[uid]
        g = y.T @ (y @ x - r) / len(items) + 0.1 * x
        worst = max(worst, float(np.abs(np.minimum(x, g)).max()))
    assert worst < 1e-4
