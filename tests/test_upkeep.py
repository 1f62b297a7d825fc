"""Backtests, hit rates, promotions and refreshed users."""

import math
import threading

import numpy as np
from cinefold.operators.bootstrap import error_gain, gain_interval
from cinefold.operators.recommend import list_hits


def test_hits_by_hand(spark):
    lists = spark.createDataFrame([(1, 1, 10), (1, 2, 11), (2, 1, 10), (3, 1, 12)], "user_id long, position int, movie_id long")
    new = spark.createDataFrame([(1, 11, 4.0), (1, 99, 2.0), (2, 50, 3.0), (9, 10, 5.0)], "user_id long, movie_id long, rating float")
    row = list_hits(lists, new).first()
    gain = (1 / math.log2(3)) / (1 + 1 / math.log2(3)) / 2
    assert (row.n_users, row.n_new, row.n_hits, row.avg_hit_rating, row.avg_new_rating) == (2, 3, 1, 4.0, 3.0)
    assert np.allclose([row.precision_at_30, row.recall_at_30, row.ndcg_at_30], [1 / 60, 0.25, gain])
    assert tuple(list_hits(lists, new.limit(0)).first()) == (0, 0, 0, None, None, None, None, None)


def test_interval_of_the_gain(spark):
    rng = np.random.default_rng(3)  # made-up squared errors; users differ in rows and in how well they are predicted
    rows = [(user, float(a), float(b)) for user in range(150) for a, b in rng.gamma(2, 1 + user % 3, (1 + user % 9, 2)) * [1, 1.2]]
    low, high = gain_interval(spark.createDataFrame(rows, "user_id long, first double, second double"))
    sums = np.array([[len(e), *np.sum(e, 0)] for e in ([r[1:] for r in rows if r[0] == user] for user in range(150))])
    drawn = np.array([sums[rng.integers(0, 150, 150)].sum(0) for _ in range(20_000)])
    wanted = np.quantile(error_gain(*drawn.T), [0.025, 0.975])
    assert np.abs(np.array([low, high]) - wanted).max() < 0.1 * (wanted[1] - wanted[0])
