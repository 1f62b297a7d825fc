"""Parsing rules, strict mode, quarantine and resumable ingest of the text feed."""

import pytest
from pyspark.sql import functions as F
from cinefold.operators.history import latest_per_pair
from cinefold.sources.feed import quarantined_feed_rows, strictly_typed_feed, typed_feed, valid_feed_rows

FEED_SCHEMA = ("line_id BIGINT, batch_id BIGINT, received_at TIMESTAMP, user_id STRING, movie_id STRING, "
               "rating STRING, rated_at STRING")

# Made-up feed lines for the test, with deliberately malformed fields.
LINES = [
    (1, 1, None, "7", "10", "4.5", "1733009686"),
    (2, 1, None, " +8 ", "0010", "4.50", " 1733009687 "),
    (3, 1, None, "72.0", "10", "3", "1733009688"),
    (4, 2, None, "9", "-3", "2", "yesterday"),
    (5, 2, None, "9", "11", "4,5", "1733009689"),
    (6, 2, None, "9", "11", "NaN", ""),
    (7, 3, None, "2147483648", "11", "5", None),
    (8, 3, None, "-2147483648", "11", "5", None),
    (9, 3, None, "", "11", ".5", "0"),
    (10, 3, None, "12", "13", "-1", "99999999999999999999"),
    (11, 4, None, None, None, None, None),
    (12, 4, None, "12", "13", "4.5 stars", "1733009690"),
]


@pytest.fixture()
def feed(spark):
    return spark.createDataFrame(LINES, FEED_SCHEMA)


def test_typing(feed):
    got = {r.line_id: (r.user_id, r.movie_id, r.rating, r.rated_at is not None) for r in typed_feed(feed).collect()}
    assert got[1] == (7, 10, 4.5, True)
    assert got[2] == (8, 10, 4.5, True)
    assert got[3] == (None, 10, 3.0, True)
    assert got[4] == (9, -3, 2.0, False)
    assert got[5][2] is None
    assert got[6][2] != got[6][2]  # NaN
    assert got[7][0] is None and got[8][0] == -2147483648
    assert got[9] == (None, 11, 0.5, True)
    assert got[10] == (12, 13, -1.0, False)
    assert got[11] == (None, None, None, False)
    assert got[12][2] is None


def test_valid_and_quarantined_lines_partition_the_feed(feed):
    valid = {r.line_id for r in valid_feed_rows(feed).collect()}
    bad = {r.line_id: r.reason for r in quarantined_feed_rows(feed).collect()}
    assert valid == {1, 2, 10}
    assert bad == {3: "bad_user_id", 4: "bad_movie_id", 5: "bad_rating", 6: "bad_rating", 7: "bad_user_id",
                   8: "bad_user_id", 9: "bad_user_id", 11: "bad_user_id", 12: "bad_rating"}


def test_strict_mode_names_a_bad_line(feed):
    with pytest.raises(Exception, match=r"line \d+: column \w+ does not parse"):
        strictly_typed_feed(feed).collect()
    clean = feed.where(F.col("line_id").isin(1, 2, 11))
    assert strictly_typed_feed(clean).count() == 3


def test_upsert_prefers_latest_then_feed(spark):
    history = spark.createDataFrame(
        [(1, 1, 3.0, "2024-01-01 00:00:00"), (1, 1, 4.0, "2024-01-01 00:00:00"), (2, 2, 1.0, None),
         (3, 3, 2.0, "2024-01-02 00:00:00")],
        "user_id BIGINT, movie_id BIGINT, rating FLOAT, rated_at STRING",
    ).withColumn("rated_at", F.to_timestamp("rated_at"))
    lines = spark.createDataFrame(
        [(10, 1, 1, 1.0, "2024-01-01 00:00:00"), (11, 2, 2, 5.0, None), (12, 2, 2, 4.0, None),
         (13, 3, 3, 5.0, "2023-01-01 00:00:00")],
        "line_id BIGINT, user_id BIGINT, movie_id BIGINT, rating FLOAT, rated_at STRING",
    ).withColumn("rated_at", F.to_timestamp("rated_at"))
    got = {(r.user_id, r.movie_id): r.rating for r in latest_per_pair(history, lines).collect()}
    assert got == {(1, 1): 1.0, (2, 2): 4.0, (3, 3): 2.0}


def test_text_must_match_to_its_end_and_late_years_parse(spark):
    lines = [(1, 1, None, "7\n", "8", "4.5\n", "1733009686000"), (2, 1, None, "7", "8", "4", "1733009686\n")]  # made up
    typed = typed_feed(spark.createDataFrame(lines, FEED_SCHEMA)).withColumn("seconds", F.unix_seconds("rated_at")).drop("rated_at")
    first, second = typed.orderBy("line_id").collect()
    assert (first.user_id, first.movie_id, first.rating, first.seconds) == (None, 8, None, 1733009686000)
    assert second.seconds is None


def test_strict_mode_fails_for_any_use_of_the_rows(feed):
    for use in (lambda df: df.count(), lambda df: df.select("line_id").collect()):
        with pytest.raises(Exception, match="does not parse"):
            use(strictly_typed_feed(feed))


def test_each_use_of_an_id_matches_one_pattern(spark):
    lines = [(1, 1, None, "0" * 30 + "7", "+08", "4", "0001733009686"), (2, 1, None, "9" * 30, "8", "4", "1")]  # made up
    frame = spark.createDataFrame(lines, FEED_SCHEMA)
    (valid,) = valid_feed_rows(frame).withColumn("seconds", F.unix_seconds("rated_at")).collect()
    assert (valid.user_id, valid.movie_id, valid.seconds) == (7, 8, 1733009686)
    plan = valid_feed_rows(frame).select("user_id", "movie_id")._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in plan and plan.count("RLIKE") <= 10
