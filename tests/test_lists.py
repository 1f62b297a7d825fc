"""Diverse lists and halving against brute force and their own laws."""

import numpy as np

from cinefold.operators import recommend
from cinefold.plans import serving
from cinefold.sources.tables import Tables
from tests.conftest import data_dir


def greedy(pool, vectors, weight):
    """The list of one user, (movie_id, likeness), chosen by comparing every pair anew."""
    top, listed = max(pool.values()), []
    lengths = {m: np.linalg.norm(vectors[m]) for m in pool}

    def likeness(movie):
        return max((float(vectors[movie] @ vectors[m] / (lengths[movie] * lengths[m])) if lengths[movie] * lengths[m] else 0.0 for m, _ in listed), default=0.0)

    while len(listed) < 30 and len(listed) < len(pool):
        free = sorted(set(pool) - {m for m, _ in listed})
        alike = {m: likeness(m) for m in free}
        best = max(free, key=lambda m: (round((pool[m] / top if top else 0) - weight * alike[m], 9), -m))
        listed.append((best, alike[best]))
    return listed


def test_diverse_lists(spark):
    tables = data_dir("sf0.001")
    found = {}
    for row in serving.diverse_top_n(spark, tables).orderBy("position").collect():
        found.setdefault(row.user_id, []).append((row.movie_id, row.likeness))
    pools = {}
    for row in serving.titled_candidates(spark, tables).collect():
        pools.setdefault(row.user_id, {})[row.movie_id] = row.predicted_rating
    vectors = {r.movie_id: np.array(r.features) for r in Tables(spark, tables).movie_factors.collect()}
    assert found.keys() == pools.keys()
    for user in sorted(found)[:40]:
        wanted = greedy(pools[user], vectors, 1.0)
        assert [m for m, _ in found[user]] == [m for m, _ in wanted]
        assert np.allclose([x for _, x in found[user]], [x for _, x in wanted])
    columns = ["user_id", "position", "movie_id", "title", "predicted_rating"]
    plain = serving.diverse_top_n(spark, tables, weight=0.0).select(columns)
    assert sorted(plain.collect(), key=str) == sorted(serving.top_n(spark, tables).select(columns).collect(), key=str)


def test_diverse_lists_are_made_by_the_scorer(spark, monkeypatch):
    t = Tables(spark, data_dir("sf0.001"))
    blocks = [recommend.Recommender(t.ratings, t.user_factors, t.movie_factors, t.movies, movie_block_rows=n) for n in (None, 7)]
    merged = blocks[1].diverse_n(12, 40).collect()
    monkeypatch.setattr(recommend, "diverse_lists", None)
    assert sorted(blocks[0].diverse_n(12, 40).collect(), key=str) == sorted(merged, key=str)


def test_seen_movies_take_one_shuffle(spark):
    ratings = spark.sql("select * from values (1L, 5L), (1L, 5L), (1L, 6L), (2L, 5L), (null, 5L), (2L, 9L) r(user_id, movie_id)")
    factors = spark.sql("select movie_id, array(float(1)) features from values (5L), (6L) r(movie_id)")
    seen = recommend.Recommender(ratings, factors.withColumnRenamed("movie_id", "user_id"), factors, factors).seen_movies()
    assert seen._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {r.user_id: sorted(r.seen) for r in seen.collect()} == {1: [5, 6], 2: [5]}
