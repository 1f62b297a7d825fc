"""Steps over the whole history: what one task holds does not grow with the history."""

from cinefold.operators.frames import distinct_pairs
from cinefold.operators.history import latest_per_pair
from cinefold.operators.recommend import list_hits, seen_in_lists
from cinefold.sources import csv_files


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def below_first_shuffle(df) -> str:
    return plan(df).rsplit("Exchange hashpartitioning", 1)[1]


def test_distinct_pairs_take_more_tasks_as_they_grow(spark):
    pairs = spark.range(60).selectExpr("id % 5 as user_id", "id % 3 as movie_id")
    found = distinct_pairs(pairs, 60, rows_per_task=4)
    assert found.rdd.getNumPartitions() == 15 and "HashAggregate" not in below_first_shuffle(found)
    assert sorted(map(tuple, found.collect())) == [(u, m) for u in range(5) for m in range(3)]


def test_seen_movies_of_lists_are_not_gathered_before_the_shuffle(spark):
    ratings = spark.sql("select * from values (1L, 5L), (1L, 5L), (1L, 6L), (2L, 7L), (3L, null), (null, 5L) r(user_id, movie_id)")
    lists = spark.sql("select * from values (1L, 5L), (1L, 9L), (2L, 5L), (3L, 5L) r(user_id, movie_id)")
    counts = seen_in_lists(lists, ratings)
    assert sorted(map(tuple, counts.collect())) == [(1, 2, 1, 2), (2, 1, 0, 1), (3, 1, 0, 0)]
    assert "REPARTITION_BY_NUM" in plan(counts)


def test_history_is_merged_in_its_buckets(spark):
    history = spark.sql("select user_id, movie_id, float(rating) rating, timestamp_seconds(at) rated_at from values "
                        "(1L, 5L, 1, 10), (1L, 5L, 2, 20), (2L, 5L, 3, null) r(user_id, movie_id, rating, at)")
    lines = spark.sql("select user_id, movie_id, float(rating) rating, timestamp_seconds(at) rated_at, line_id from values "
                      "(1L, 5L, 4, 20, 1L), (2L, 6L, 5, 1, 2L) r(user_id, movie_id, rating, at, line_id)")
    merged = latest_per_pair(history, lines, user_partitions=3)
    assert plan(merged).count("Exchange hashpartitioning") == 1 and "HashAggregate" not in below_first_shuffle(merged)
    assert sorted((r.user_id, r.movie_id, r.rating) for r in merged.collect()) == [(1, 5, 4.0), (2, 5, 3.0), (2, 6, 5.0)]


def test_report_counts_distinct_values_one_column_at_a_time(spark):
    text = spark.sql("select * from values ('1', 'a'), ('x', 'a'), (null, '') r(user_id, name)")
    report = csv_files.column_report(text, "users", csv_files.typed(text, "null"))
    assert "Expand" not in plan(report)
    assert sorted(tuple(r)[1:] for r in report.collect()) == [("name", 3, 3, 0, 2), ("user_id", 3, 1, 1, 1)]


def test_lists_are_made_once_to_be_judged(spark):
    made = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(len(batch))
            yield batch

    lists = spark.sql("select * from values (1L, 5L, 1), (1L, 6L, 2), (2L, 5L, 1) r(user_id, movie_id, position)")
    new = spark.sql("select * from values (1L, 6L, 4.0), (1L, 7L, 2.0), (3L, 5L, 1.0) r(user_id, movie_id, rating)")
    found = list_hits(lists.mapInPandas(count, lists.schema), new).first()
    assert (found.n_users, found.n_new, found.n_hits, found.avg_hit_rating, made.value) == (1, 2, 1, 4.0, 3)
