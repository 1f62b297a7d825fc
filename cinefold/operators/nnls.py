"""Half-steps of alternating least squares with non-negative factors, on Spark aggregations.

For one side (users or movies), each id's vector x minimises
``sum over its rows (rating - x . y)^2 + reg_param * n * |x|^2`` with x >= 0,
where y is the other side's vector for the row and n the id's row count.
That is a strictly convex quadratic program whose data are the normal
equations ``A = sum y y^T``, ``b = sum rating * y`` and ``n``. Spark builds
them with one grouped aggregation (plain column sums, combined map-side, so a
movie holding a large share of the rows is summed in parallel); a vectorised
Python step then solves every id's small problem. An id's sums are many times
wider than a rating, so rows are best laid out by id first (``laid_out``): then
each id leaves one row of sums, or one a partition where it fills several.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The solver runs inside Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


BROADCAST_BYTES = 128 * 1024 * 1024


def _pairs(rank: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(rank) for j in range(i, rank)]


def laid_out(rows: DataFrame, key: str, other_key: str) -> DataFrame:
    """``rows`` with those of one ``key`` side by side; a key with many rows spans several partitions."""
    return rows.repartitionByRange(key, other_key)


def normal_equations(rows: DataFrame, key: str, other: DataFrame, other_key: str, rank: int) -> DataFrame:
    """Per ``key``: n, the upper triangle of sum y y^T and sum rating * y (all DOUBLE)."""
    vectors = other.select(other_key, F.col("features").alias("y"))
    if other.count() * (4 * rank + 24) <= BROADCAST_BYTES:
        vectors = F.broadcast(vectors)  # the ratings then stay where they are
    joined = rows.select(key, other_key, "rating").join(vectors, other_key)
    y = [F.col("y")[i].cast("double") for i in range(rank)]
    r = F.col("rating").cast("double")
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(y[i] * y[j]).alias(f"a_{i}_{j}") for i, j in _pairs(rank)]
    aggs += [F.sum(r * y[i]).alias(f"b_{i}") for i in range(rank)]
    return joined.groupBy(key).agg(*aggs)


def nnls_quadratic(a: np.ndarray, b: np.ndarray, tol: float = 1e-12) -> np.ndarray:
    """Minimise 0.5 x^T a x - b^T x subject to x >= 0 (a symmetric positive definite).

    Lawson-Hanson active-set method on the normal equations; exact up to
    floating point once the active set is right.
    """
    n = len(b)
    free = np.zeros(n, dtype=bool)
    x = np.zeros(n)
    scale = max(1.0, float(np.abs(b).max(initial=0.0)))
    for _ in range(10 * n + 10):
        w = b - a @ x
        candidates = ~free & (w > tol * scale)
        if not candidates.any():
            break
        free[np.argmax(np.where(candidates, w, -np.inf))] = True
        for _ in range(10 * n + 10):
            z = np.zeros(n)
            idx = np.flatnonzero(free)
            z[idx] = np.linalg.solve(a[np.ix_(idx, idx)], b[idx])
            if (z[idx] > 0).all():
                x = z
                break
            neg = free & (z <= 0)
            alpha = np.min(x[neg] / (x[neg] - z[neg]))
            x = x + alpha * (z - x)
            free &= x > tol * scale
            x[~free] = 0.0
    return x


def solve_batch(pdf: pd.DataFrame, key: str, rank: int, reg_param: float) -> pd.DataFrame:
    m = len(pdf)
    a = np.zeros((m, rank, rank))
    for i, j in _pairs(rank):
        col = pdf[f"a_{i}_{j}"].to_numpy(dtype=np.float64)
        a[:, i, j] = col
        a[:, j, i] = col
    n = pdf["n"].to_numpy(dtype=np.float64)
    a += (reg_param * n)[:, None, None] * np.eye(rank)[None, :, :]
    b = np.stack([pdf[f"b_{i}"].to_numpy(dtype=np.float64) for i in range(rank)], axis=1)
    x = np.linalg.solve(a, b[:, :, None])[:, :, 0]
    for row in np.flatnonzero((x < 0).any(axis=1)):
        x[row] = nnls_quadratic(a[row], b[row])
    features = [v.astype(np.float32) for v in x]
    return pd.DataFrame({key: pdf[key].to_numpy(dtype=np.int64), "features": features})


def solve_side(rows: DataFrame, key: str, other: DataFrame, other_key: str, rank: int,
               reg_param: float = 0.1) -> DataFrame:
    """Every ``key`` id's non-negative least-squares vector against the other side's vectors."""
    equations = normal_equations(rows, key, other, other_key, rank)

    def run(batches):
        for pdf in batches:
            yield solve_batch(pdf, key, rank, reg_param)

    return equations.mapInPandas(run, f"{key} BIGINT, features ARRAY<FLOAT>")


def factor_rank(factors: DataFrame) -> int:
    """Length of the factor vectors (one small aggregation)."""
    return int(factors.agg(F.max(F.size("features"))).first()[0])


def alternating_sweeps(ratings: DataFrame, users: DataFrame, movies: DataFrame, sweeps: int = 5,
                       reg_param: float = 0.1) -> tuple[DataFrame, DataFrame]:
    """Warm-started alternating non-negative least squares.

    Uses the rows whose user and movie both have a starting vector. Each sweep
    solves every user against the current movie vectors, then every movie
    against the new user vectors. Each half-step is checkpointed, which cuts
    the lineage and keeps recovery after a lost executor to one half-step. The
    ratings are written twice, by user and by movie, and not shuffled again.
    Returns (user vectors, movie vectors).
    """
    rank = factor_rank(movies)
    rows = (
        ratings.select("user_id", "movie_id", "rating")
        .join(users.select("user_id"), "user_id", "left_semi")
        .join(movies.select("movie_id"), "movie_id", "left_semi")
    )
    by_user = laid_out(rows, "user_id", "movie_id").checkpoint(eager=True)
    by_movie = laid_out(by_user, "movie_id", "user_id").checkpoint(eager=True)
    movie_vectors = movies.join(by_movie.select("movie_id").distinct(), "movie_id", "left_semi")
    user_vectors = users
    for _ in range(sweeps):
        user_vectors = solve_side(by_user, "user_id", movie_vectors, "movie_id", rank, reg_param).checkpoint(eager=True)
        movie_vectors = solve_side(by_movie, "movie_id", user_vectors, "user_id", rank, reg_param).checkpoint(eager=True)
    return user_vectors, movie_vectors
