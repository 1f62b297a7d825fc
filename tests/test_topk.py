"""The blocked top-k scorer against a brute-force ranking, with ties and seen movies."""

from types import SimpleNamespace

import numpy as np
import pytest

from cinefold.operators import topk
from cinefold.operators.topk import best_columns, plan_blocks, top_k_movies


def _brute(users, movies, titled, k, seen=None):
    out = {}
    for uid, uf in users:
        rows = []
        for mid, mf in movies:
            if seen and mid in seen.get(uid, ()):
                continue
            score = np.float32(np.dot(np.asarray(uf, np.float64), np.asarray(mf, np.float64)))
            rows.append((-score, mid))
        rows.sort()
        pool = [(mid, float(-s)) for s, mid in rows[:k]]
        out[uid] = pool
    return out


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(5)
    # Multiples of 1/4 make many exact ties.
    users = [(int(u), (rng.integers(0, 4, 3) / 4).astype(np.float32).tolist()) for u in range(40)]
    movies = [(int(m) * 7 + 3, (rng.integers(0, 4, 3) / 4).astype(np.float32).tolist()) for m in range(60)]
    titled = {m for m, _ in movies if m % 3 != 0}
    seen = {u: {m for m, _ in movies[u % 5::9]} for u, _ in users}
    return users, movies, titled, seen


def _frames(spark, users, movies, titled, seen=None):
    u = spark.createDataFrame(users, "user_id BIGINT, features ARRAY<FLOAT>")
    if seen is not None:
        s = spark.createDataFrame([(k, sorted(v)) for k, v in seen.items()], "user_id BIGINT, seen ARRAY<BIGINT>")
        u = u.join(s, "user_id", "left")
    m = spark.createDataFrame([(mid, f, mid in titled) for mid, f in movies],
                              "movie_id BIGINT, features ARRAY<FLOAT>, titled BOOLEAN")
    return u, m


@pytest.mark.parametrize("user_rows,movie_rows,broadcast", [(4096, 8192, True), (7, 11, True), (7, 11, False)])
@pytest.mark.parametrize("k", [5, 100])
def test_pool_matches_brute_force(spark, data, user_rows, movie_rows, broadcast, k):
    users, movies, titled, _ = data
    u, m = _frames(spark, users, movies, titled)
    plan = plan_blocks(spark, len(users), len(movies), 3, user_block_rows=user_rows, movie_block_rows=movie_rows,
                       broadcast_bytes=(1 << 30) if broadcast else 0)
    got = {}
    for r in top_k_movies(u, m, k, plan).collect():
        got.setdefault(r.user_id, []).append((r.pool_rank, r.movie_id, r.score, r.titled, r.titled_rank))
    want = _brute(users, movies, titled, k)
    for uid, pool in want.items():
        rows = sorted(got[uid])
        assert [(rank, mid) for rank, mid, *_ in rows] == [(i + 1, mid) for i, (mid, _) in enumerate(pool)]
        assert [s for _, _, s, _, _ in rows] == pytest.approx([s for _, s in pool])
        titled_ranks = [tr for _, mid, _, t, tr in rows if t]
        assert titled_ranks == list(range(1, len(titled_ranks) + 1))


@pytest.mark.parametrize("movie_rows", [8192, 11])
def test_titled_top_and_seen(spark, data, movie_rows):
    users, movies, titled, seen = data
    u, m = _frames(spark, users, movies, titled, seen)
    plan = plan_blocks(spark, len(users), len(movies), 3, user_block_rows=9, movie_block_rows=movie_rows)
    got = {}
    for r in top_k_movies(u, m, 20, plan, titled_top=4).collect():
        got.setdefault(r.user_id, []).append((r.titled_rank, r.movie_id))
    want = _brute(users, movies, titled, 20, seen)
    for uid, pool in want.items():
        expected = [mid for mid, _ in pool if mid in titled][:4]
        assert [mid for _, mid in sorted(got.get(uid, []))] == expected


def test_similar_movies_match_brute_force(spark):
    from cinefold.operators.recommend import similar_movies

    rng = np.random.default_rng(9)
    vectors = {m: (rng.integers(0, 5, 4) / 4).astype(np.float32) for m in range(1, 41)}
    vectors[41] = np.zeros(4, np.float32)
    factors = spark.createDataFrame([(m, v.tolist()) for m, v in vectors.items()], "movie_id BIGINT, features ARRAY<FLOAT>")
    catalogue = spark.createDataFrame([(m, f"t{m}", None) for m in vectors if m % 4 != 0],
                                      "movie_id BIGINT, title STRING, genres STRING")
    got = {}
    for r in similar_movies(factors, catalogue, 3).collect():
        got.setdefault(r.movie_id, []).append((r.rank, r.similar_movie_id))
    unit = {m: (v.astype(np.float64) / np.sqrt((v.astype(np.float64) ** 2).sum())).astype(np.float32)
            for m, v in vectors.items() if np.abs(v).sum() > 0}
    for m, u in unit.items():
        scored = sorted((-np.float32(np.dot(u.astype(np.float64), w.astype(np.float64))), o)
                        for o, w in unit.items() if o != m and o % 4 != 0)
        assert [o for _, o in sorted(got[m])] == [o for _, o in scored[:3]]
    assert 41 not in got


def test_short_vectors_are_skipped_without_losing_a_movie():
    rng = np.random.default_rng(3)
    users = rng.random((50, 8))
    movies = rng.random((3000, 8)) * (0.998 ** np.arange(3000))[:, None]
    movies = movies[rng.permutation(3000)]
    columns, scores, skipped = best_columns(users, movies, 20, np.full(50, -np.inf), tile_movies=100)
    every = (users @ movies.T).astype(np.float32)
    want = np.stack([np.lexsort((np.arange(3000), -row))[:20] for row in every])
    assert (columns == want).all() and (scores == np.take_along_axis(every, want, 1)).all()
    assert skipped >= 15  # of 30 tiles


def test_users_without_a_direction_get_the_lowest_ids():
    movies = np.random.default_rng(1).random((500, 4))
    columns, scores, skipped = best_columns(np.zeros((2, 4)), movies, 7, np.full(2, -np.inf), tile_movies=50)
    assert (columns == np.arange(7)).all() and not scores.any() and skipped == 0


def test_draws_are_uniform_and_the_same_in_any_blocks(spark):
    movies = [(m, [1.0 + m / 1000], m % 4 > 0) for m in range(80)]
    users = spark.range(2000).selectExpr("id as user_id", "array(cast(1 as float)) as features")
    catalogue = spark.createDataFrame(movies, "movie_id BIGINT, features ARRAY<FLOAT>, titled BOOLEAN")
    draws = []
    for rows, seed in ((8192, 1), (13, 1), (8192, 2)):
        plan = plan_blocks(spark, 2000, 80, 1, movie_block_rows=rows)
        drawn = top_k_movies(users, catalogue, 40, plan, drawn=10, seed=seed)
        draws.append({(r.user_id, r.titled_rank, r.movie_id) for r in drawn.collect()})
    assert draws[0] == draws[1] != draws[2] and len(draws[0]) == 20_000
    pool = [m for m in range(40, 80) if m % 4]
    for wanted in (None, 1):  # among all ten places, and in the first one alone
        times = np.array([sum(m == movie and wanted in (None, place) for _, place, m in draws[0]) for movie in pool])
        expected = times.sum() / len(pool)
        assert times.sum() == (20_000 if wanted is None else 2000)
        assert ((times - expected) ** 2 / expected).sum() < 65  # chi-square with 29 degrees of freedom, p < 0.0002


def test_winners_leave_a_block_some_users_at_a_time():
    users, movies = 3000, 2000
    row = SimpleNamespace(mids=np.arange(movies), uids=np.arange(users), mfeats=np.linspace(1, 2, movies),
                          ufeats=np.ones(users), mtitled=np.ones(movies, bool))
    parts = list(topk._score_pair(row, topk.Cut(1000), np.full(users, -np.inf)))
    assert len(parts) > 1 and sum(map(len, parts)) == users * 1000


def test_user_blocks_are_not_gathered_in_few_tasks(spark):
    users = spark.range(500).selectExpr("id AS user_id", "array(1f) AS features")
    assert topk._user_blocks(users, 40, False).rdd.getNumPartitions() == 40


def test_seen_movies_are_found_at_every_place_of_their_id():
    users, places = topk.seen_places(np.array([3, 5, 5, 9]), [[5, 4], None, [], [9, 3, 11]])
    assert list(zip(users.tolist(), places.tolist())) == [(0, 1), (0, 2), (3, 3), (3, 0)]
    assert [len(found) for found in topk.seen_places(np.array([3]), [None])] == [0, 0]
