"""Hand-written tables with NULLs, repeats, unknown ids and awkward text."""

import math
import os
import re

import pytest
from pyspark.sql import functions as F

from cinefold import workspace
from cinefold.operators import catalogue, directory, profile, recommend
from cinefold.sources import csv_files

RATINGS = [(1, 10, 4.0, None), (1, 20, 3.5, None), (2, 10, 5.0, None), (2, 10, 3.0, None), (3, 99, 2.0, None),
           (3, 20, None, None), (None, 30, 1.0, None)]
ITEMS = [(10, "Plain", "Drama"), (20, "Comma, The", "Comedy"), (30, 'Say "Hi", Bob', None), (40, "Never rated", None)]
USERS = [(1, "Ann"), (2, "Bo"), (3, "Bo"), (4, "Cy")]
USER_FACTORS = [(1, [1.0, 0.5]), (2, [0.0, 2.0])]
ITEM_FACTORS = [(10, [4.0, 0.0]), (20, [2.0, 2.0]), (30, [1.0, 4.0]), (99, [5.0, 1.0])]


@pytest.fixture()
def tables(spark):
    return {
        "ratings": spark.createDataFrame(RATINGS, "user_id BIGINT, movie_id BIGINT, rating FLOAT, rated_at TIMESTAMP"),
        "movies": spark.createDataFrame(ITEMS, "movie_id BIGINT, title STRING, genres STRING"),
        "users": spark.createDataFrame(USERS, "user_id BIGINT, name STRING"),
        "user_factors": spark.createDataFrame(USER_FACTORS, "user_id BIGINT, features ARRAY<FLOAT>"),
        "movie_factors": spark.createDataFrame(ITEM_FACTORS, "movie_id BIGINT, features ARRAY<FLOAT>"),
    }


def _rec(t, **kw):
    return recommend.Recommender(t["ratings"], t["user_factors"], t["movie_factors"], t["movies"], **kw)


def test_sparsity_counts_null_as_a_value(tables):
    row = profile.sparsity(tables["ratings"]).first()
    assert (row.n_ratings, row.n_users, row.n_movies) == (7, 4, 4)
    assert row.sparsity_pct == pytest.approx(56.25)


def test_sparsity_of_empty_table_is_null(spark, tables):
    row = profile.sparsity(tables["ratings"].limit(0)).first()
    assert row.n_ratings == 0 and row.sparsity_pct is None


def test_enrich_keeps_unknown_movies(tables):
    rows = profile.enrich_ratings(tables["ratings"], tables["movies"]).collect()
    assert len(rows) == 7
    assert [r.title for r in rows if r.movie_id == 99] == [None]
    assert profile.enriched_row_count(tables["ratings"], tables["movies"]).first().n_enriched == 7


@pytest.mark.parametrize("broadcast", [True, False])
@pytest.mark.parametrize("block_rows", [8192, 1])
def test_top_n_ranks_by_score_then_id(spark, tables, broadcast, block_rows):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB" if broadcast else "-1")
    try:
        rec = _rec(tables, user_block_rows=block_rows, movie_block_rows=block_rows,
                   broadcast_bytes=(1 << 30) if broadcast else 0)
        rows = rec.top_n(2, 1000).orderBy("user_id", "position").collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    got = [(r.user_id, r.position, r.movie_id, r.predicted_rating) for r in rows]
    # Item 99 scores 5.5 for user 1 but has no catalogue row; 20 beats 30 on id at 3.0.
    assert got == [(1, 1, 10, 4.0), (1, 2, 20, 3.0), (2, 1, 30, 8.0), (2, 2, 20, 4.0)]


def test_top_n_can_leave_out_seen_movies(tables):
    rows = _rec(tables).top_n(2, 1000, exclude_seen=True).where("user_id = 1").collect()
    assert [r.movie_id for r in rows] == [30]


def test_pool_is_cut_before_titles(tables):
    rows = _rec(tables).titled_candidates(1).orderBy("user_id").collect()
    # User 1's single best movie (99) has no title, so nothing survives for user 1.
    assert [(r.user_id, r.movie_id, r.pool_rank) for r in rows] == [(2, 30, 1)]


def test_shuffled_draws_come_from_the_titled_pool(tables):
    rec = _rec(tables)
    a = rec.shuffled_n(2, 1000, seed=1).collect()
    b = rec.shuffled_n(2, 1000, seed=1).collect()
    assert sorted(a) == sorted(b)
    titled = {(r.user_id, r.movie_id, r.predicted_rating) for r in rec.titled_candidates(1000).collect()}
    assert all((r.user_id, r.movie_id, r.predicted_rating) in titled for r in a)
    assert len({(r.user_id, r.movie_id) for r in a}) == len(a)


def test_request_statuses(spark, tables):
    # Made-up requests for the test.
    requests = spark.createDataFrame(
        [(1, "Bo", "0"), (2, "Cy", "0"), (3, "ann", "0"), (4, "Ann", "x"), (5, "Ann", "1"), (6, None, "0")],
        "request_id BIGINT, name STRING, mode STRING",
    )
    answers = _rec(tables).answer_requests(requests, tables["users"], 2, 1000, seed=3).collect()
    status = {r.request_id: (r.status, r.user_id) for r in answers}
    assert status[1] == ("ok", 2)
    assert status[2] == ("no_recommendations", 4)
    assert status[3] == ("unknown_user", None)
    assert status[4] == ("invalid_mode", 1)
    assert status[6] == ("unknown_user", None)
    shuffled = sorted((r.position, r.movie_id) for r in answers if r.request_id == 5)
    assert [p for p, _ in shuffled] == [1, 2] and {m for _, m in shuffled} <= {10, 20}


def test_resolve_names_lowest_id_exact_match(spark, tables):
    requests = spark.createDataFrame([(1, "Bo"), (2, " Bo"), (3, None)], "request_id BIGINT, name STRING")
    got = {r.request_id: (r.user_id, r.n_matches) for r in catalogue.resolve_names(requests, tables["users"]).collect()}
    assert got == {1: (2, 2), 2: (None, 0), 3: (None, 0)}


def test_register_users_takes_next_free_ids(spark, tables):
    signups = spark.createDataFrame(
        [(1, "2024-12-02 00:00:00", "Di"), (2, "2024-12-01 00:00:00", "Ann"), (3, "2024-12-03 00:00:00", "Di"),
         (4, "2024-12-01 00:00:00", "Ed"), (5, "2024-12-01 00:00:00", None)],
        "signup_id BIGINT, signed_up_at STRING, name STRING",
    ).withColumn("signed_up_at", F.to_timestamp("signed_up_at"))
    rows = directory.register_users(tables["users"], signups, tables["ratings"]).collect()
    got = sorted((r.user_id, r.name) for r in rows)
    assert got == [(1, "Ann"), (2, "Bo"), (3, "Bo"), (4, "Cy"), (5, "Ed"), (6, "Di")]


def test_csv_quotes_and_typing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "movies.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write('movieId,title,genres\n30,"Say ""Hi"", Bob",Comedy\n40,Plain,Drama\n')
    rows = csv_files.read_movies_csv(spark, path).orderBy("movie_id").collect()
    assert rows[0].title == 'Say "Hi", Bob' and rows[0].movie_id == 30


def test_csv_text_survives(spark, scratch_dir):
    path = os.path.join(scratch_dir, "movies.csv")
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write('movieId,title,genres\n1," two\r\nlines, \\ ",""\n2,,é\n')
    rows = {r.movie_id: (r.title, r.genres) for r in csv_files.read_movies_csv(spark, path).collect()}
    assert rows == {1: (" two\r\nlines, \\ ", ""), 2: (None, "é")}


def test_ratings_csv(spark, scratch_dir):
    path = os.path.join(scratch_dir, "ratings.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("userId,movieId,rating,timestamp\n1,2,4.5,1733009686\n1,3,NaN,\nx,3,1,5\n")
    rows = csv_files.read_ratings_csv(spark, path, "null").withColumn("rated_at", F.unix_seconds("rated_at")).collect()
    assert [tuple(r) for r in rows[::2]] == [(1, 2, 4.5, 1733009686), (None, 3, 1.0, 5)]
    assert rows[1].rating != rows[1].rating and rows[1].rated_at is None
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="column user_id does not parse: x"):
            csv_files.read_ratings_csv(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_csv_bad_ids_fail_or_become_null(spark, scratch_dir):
    path = os.path.join(scratch_dir, "users.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("id,name\nabc,A\n3.5,B\n3000000000,C\n7,D\n")
    with pytest.raises(Exception):
        csv_files.read_users_csv(spark, path).collect()
    rows = csv_files.read_users_csv(spark, path, on_error="null").collect()
    assert sorted((r.user_id is None, r.name) for r in rows) == [(False, "D"), (True, "A"), (True, "B"), (True, "C")]


def test_name_collisions_counts_variants(spark):
    users = spark.createDataFrame(
        [(1, "Ann"), (2, "Ann"), (3, "ann "), (4, " ANN"), (5, "Bo"), (6, None), (7, None)],
        "user_id BIGINT, name STRING",
    )
    rows = catalogue.name_collisions(users).collect()
    assert [(r.name, r.n_users, r.user_ids, r.chosen_id, r.n_variants) for r in rows] == [("Ann", 2, [1, 2], 1, 2)]


def test_check_fit_inputs_lists_every_reason(tables):
    got = {r.reason: r.n_rows for r in profile.check_fit_inputs(tables["ratings"]).collect()}
    assert got == {"null_user": 1, "null_movie": 0, "user_out_of_range": 0, "movie_out_of_range": 0,
                   "null_rating": 1, "nan_rating": 0, "ok": 5}


def test_rating_distribution_nan_and_null_groups(spark):
    ratings = spark.createDataFrame([(1.0,), (float("nan"),), (float("nan"),), (None,), (4.25,)], "rating FLOAT")
    rows = profile.rating_distribution(ratings).collect()
    by = {("nan" if r.rating is not None and math.isnan(r.rating) else r.rating): (r.n_rows, r.on_scale) for r in rows}
    assert by == {1.0: (1, True), "nan": (2, False), None: (1, False), 4.25: (1, False)}


def test_consecutive_ids_are_dense_across_partitions(spark):
    from cinefold.operators.frames import consecutive_ids

    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(7)
    start = spark.createDataFrame([(41,)], "start BIGINT")
    got = consecutive_ids(rows, ["k"], start, "seq").select("k", "seq").collect()
    assert sorted((r.k, r.seq) for r in got) == [(k, 42 + k) for k in range(1000)]


def test_profile_job_previews_its_inputs(spark, caplog):
    import logging

    from cinefold.plans import profiling
    from tests.conftest import data_dir

    previews = {}
    with caplog.at_level(logging.INFO, logger="cinefold"):
        row = profiling.profile_ratings(spark, data_dir("sf0.001"), previews).first()
    assert row.n_enriched >= row.n_ratings
    assert set(previews) == {"ratings", "movies", "enriched"}
    assert all(len(df.collect()) == 20 for df in previews.values())
    assert sum("preview of" in m for m in caplog.messages) == 3


def test_many_sign_ups_over_many_partitions_keep_every_name(spark, tables):
    n, before = 1_000_000, spark.conf.get("spark.sql.shuffle.partitions")
    signups = spark.range(n).select(
        F.col("id").alias("signup_id"), F.timestamp_seconds("id").alias("signed_up_at"),
        F.concat(F.lit("a made-up name long enough to fill several partitions "), F.col("id").cast("string")).alias("name"),
    )
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        users = directory.register_users(tables["users"].limit(0), signups, tables["ratings"].limit(0))
        number = F.regexp_extract("name", "([0-9]+)$", 1).cast("long")
        in_order = F.count(F.when(F.col("user_id") == number + 1, 1))
        assert tuple(users.agg(F.count("*"), F.countDistinct("user_id"), in_order).first()) == (n, n, n)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_job_state_keeps_its_folder_in_a_later_session(spark):
    first, later = workspace.job_dir(spark, "models"), workspace.job_dir(spark.newSession(), "models")
    assert first == later == spark.conf.get("spark.checkpoint.dir") + "/cinefold/models"


def test_months_are_utc_in_any_time_zone(spark):
    from cinefold.operators.profile import monthly_rating_summary

    rows = spark.sql("SELECT timestamp_seconds(1704070800) AS rated_at, CAST(4 AS FLOAT) AS rating")  # 1 January 2024, 01:00 UTC
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert monthly_rating_summary(rows).select(F.unix_seconds("month")).first()[0] == 1704067200
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_pools_are_not_broadcast_to_requests(spark, tables):
    requests = spark.createDataFrame([(1, "Bo", "1")], "request_id BIGINT, name STRING, mode STRING")  # made up for the test
    answers = _rec(tables).answer_requests(requests, tables["users"], 2, 1000)
    assert len(answers.collect()) == 2
    plan = answers._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]  # as it ran
    assert re.search(r"SortMergeJoin \[user_id#\d+L\], \[user_id#\d+L\], LeftOuter", plan)
