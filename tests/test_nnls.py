"""Non-negative least squares half-steps against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinefold.operators.nnls import nnls_quadratic, solve_side


def _projected_gradient(a, b, iters=200000):
    x = np.zeros(len(b))
    step = 1.0 / np.linalg.eigvalsh(a).max()
    for _ in range(iters):
        x = np.maximum(0.0, x - step * (a @ x - b))
    return x


@pytest.mark.parametrize("seed", range(6))
def test_nnls_matches_projected_gradient(seed):
    rng = np.random.default_rng(seed)
    y = rng.normal(size=(12, 5))
    a = y.T @ y + 0.3 * np.eye(5)
    b = rng.normal(size=5) * 3
    x = nnls_quadratic(a, b)
    assert (x >= 0).all()
    assert np.allclose(x, _projected_gradient(a, b), atol=1e-6)
    g = a @ x - b
    assert np.all(np.abs(np.minimum(x, g)) < 1e-8)


def test_solve_side_minimises_each_users_objective(spark):
    rng = np.random.default_rng(3)
    movies = {m: (rng.integers(0, 16, 4) / 16).astype(np.float32) for m in range(30)}
    rows = []
    for u in range(12):
        for m in rng.choice(30, size=8, replace=True):
            rows.append((u, int(m), float(rng.integers(1, 11) / 2)))
    ratings = spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rating FLOAT")
    factors = spark.createDataFrame([(m, v.tolist()) for m, v in movies.items()], "movie_id BIGINT, features ARRAY<FLOAT>")
    got = {r.user_id: np.asarray(r.features) for r in solve_side(ratings, "user_id", factors, "movie_id", 4, 0.1).collect()}
    for u in range(12):
        mine = [(m, r) for uu, m, r in rows if uu == u]
        y = np.stack([movies[m].astype(np.float64) for m, _ in mine])
        r = np.array([v for _, v in mine])
        a = y.T @ y + 0.1 * len(mine) * np.eye(4)
        want = _projected_gradient(a, y.T @ r)
        assert np.allclose(got[u], want, rtol=1e-3, atol=1e-5)


def test_alternating_sweeps_match_numpy(spark):
    from cinefold.operators.nnls import alternating_sweeps

    rng = np.random.default_rng(4)
    users = {u: (rng.integers(0, 16, 3) / 16).astype(np.float32) for u in range(10)}
    movies = {m: (rng.integers(0, 16, 3) / 16).astype(np.float32) for m in range(8)}
    rows = [(int(u), int(m), float(rng.integers(1, 11) / 2)) for u in range(12) for m in range(9) if rng.random() < 0.6]
    rows += rows[:5]
    ratings = spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rating FLOAT")
    uf = spark.createDataFrame([(k, v.tolist()) for k, v in users.items()], "user_id BIGINT, features ARRAY<FLOAT>")
    mf = spark.createDataFrame([(k, v.tolist()) for k, v in movies.items()], "movie_id BIGINT, features ARRAY<FLOAT>")
    got_u, got_m = alternating_sweeps(ratings, uf, mf, sweeps=2, reg_param=0.1)
    got_u = {r.user_id: np.asarray(r.features) for r in got_u.collect()}
    got_m = {r.movie_id: np.asarray(r.features) for r in got_m.collect()}

    used = [(u, m, r) for u, m, r in rows if u in users and m in movies]
    x = {u: v.astype(np.float64) for u, v in users.items()}
    y = {m: v.astype(np.float64) for m, v in movies.items()}

    def solve(side, other):
        out = {}
        for key in sorted({row[side] for row in used}):
            mine = [row for row in used if row[side] == key]
            vecs = np.stack([other[row[1 - side]].astype(np.float32).astype(np.float64) for row in mine])
            r = np.array([row[2] for row in mine])
            a = vecs.T @ vecs + 0.1 * len(mine) * np.eye(3)
            out[key] = _projected_gradient(a, vecs.T @ r).astype(np.float32)
        return out

    for _ in range(2):
        x = solve(0, y)
        y = solve(1, x)
    assert set(got_u) == set(x) and set(got_m) == set(y)
    for k in x:
        assert np.allclose(got_u[k], x[k], rtol=1e-3, atol=1e-4)
    for k in y:
        assert np.allclose(got_m[k], y[k], rtol=1e-3, atol=1e-4)


def test_ratings_laid_out_by_id_leave_one_row_of_sums_each(spark):
    from cinefold.operators.nnls import laid_out, normal_equations

    rows = spark.range(0, 200_000, 1, 16).selectExpr("id % 5000 user_id", "id % 97 movie_id", "cast(id % 5 as float) rating")
    held = laid_out(rows, "user_id", "movie_id").groupBy(F.spark_partition_id(), "user_id").count()
    assert held.count() < 5000 + 16
    movies = spark.range(97).selectExpr("id movie_id", "array(float(1), float(2)) features").checkpoint()
    plan = normal_equations(rows, "user_id", movies, "movie_id", 2)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
