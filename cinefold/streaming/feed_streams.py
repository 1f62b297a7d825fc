"""Streaming jobs over the rating feed, read as files that land in a folder.

``read_feed_stream`` takes one file per trigger in arrival order; in
production the feed producer writes one file per hourly batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinefold.sources.feed import TYPED_COLUMNS, quarantined_feed_rows, valid_feed_rows
from cinefold.sources.tables import SCHEMAS
from cinefold.streaming.sinks import latest_per_key, read_epochs, write_epoch

WATERMARK_DELAY = "24 hours"
WINDOW = "1 hour"


def read_feed_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(SCHEMAS["rating_feed"])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# -- ingest ---------------------------------------------------------------------------------------


def start_ingest(feed: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append valid lines to ``out_dir/ratings`` and the rest to ``out_dir/quarantine``, exactly once."""

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        write_epoch(valid_feed_rows(batch), f"{out_dir}/ratings", epoch_id)
        write_epoch(quarantined_feed_rows(batch), f"{out_dir}/quarantine", epoch_id)
        batch.unpersist()

    return _run(feed.writeStream.foreachBatch(each_batch), checkpoint, available_now)


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_epochs(spark, f"{out_dir}/ratings")
    if rows is None:
        return spark.createDataFrame([], "line_id BIGINT, user_id BIGINT, movie_id BIGINT, rating FLOAT, "
                                         "rated_at TIMESTAMP")
    return rows.select(*TYPED_COLUMNS)


# -- hourly movie counts by event time --------------------------------------------------------------


def start_windowed_counts(feed: DataFrame, out_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Hourly counts and rating sums per movie by event time, with Spark's event-time watermark.

    The live form for one feed batch per trigger: the watermark before a
    trigger is the greatest event time of the valid lines of earlier triggers
    minus 24 hours, later lines are dropped, and each window is appended once
    the watermark passes its end. With several feed batches per trigger the
    watermark advances only between triggers; use ``start_event_time_counts``
    for catch-up runs.
    """
    counts = (
        valid_feed_rows(feed)
        .withWatermark("rated_at", WATERMARK_DELAY)
        .groupBy(F.window("rated_at", WINDOW).alias("window"), "movie_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum(F.col("rating").cast("double")).alias("rating_sum"))
    )
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", f"{out_dir}/closed")
    return _run(writer, checkpoint, available_now)


def windowed_counts(spark: SparkSession, out_dir: str, checkpoint: str) -> DataFrame:
    """Closed windows from the sink plus the windows still open in the checkpointed state."""
    closed = spark.read.parquet(f"{out_dir}/closed").select(
        "movie_id", F.col("window.start").alias("window_start"), "n_ratings", "rating_sum"
    )
    state = spark.read.format("statestore").load(checkpoint)
    still_open = state.select(
        F.col("key.movie_id").alias("movie_id"),
        F.col("key.window.start").alias("window_start"),
        F.col("value.count").alias("n_ratings"),
        F.col("value.sum").alias("rating_sum"),
    )
    return closed.unionByName(still_open).select(
        "movie_id", "window_start", "n_ratings", (F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating")
    )


# -- event time: lateness per feed batch, for any number of batches per trigger ----------------------


def _batch_watermarks(lines: DataFrame, previous_max) -> DataFrame:
    """batch_id -> watermark before that batch, for the feed batches of one trigger.

    The watermark before batch b is the greatest event time of the valid lines
    of all earlier batches minus 24 hours: earlier triggers contribute
    ``previous_max``, earlier batches of this trigger their own maxima.
    """
    from pyspark.sql import Window

    per_batch = lines.groupBy("batch_id").agg(F.max("rated_at").alias("batch_max"))
    # One row per feed batch of this trigger: a single-task window is cheap.
    before = F.max("batch_max").over(Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1))
    seen = F.greatest(before, F.lit(previous_max).cast("timestamp")) if previous_max is not None else before
    return per_batch.select("batch_id", (seen - F.expr(f"INTERVAL {WATERMARK_DELAY}")).alias("watermark"))


def start_event_time_counts(feed: DataFrame, out_dir: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Hourly counts per movie by event time, dropping (and recording) lines later than the watermark.

    Exact per feed batch however many batches a trigger carries, so it suits
    catch-up runs and backfills as well as live hourly triggers. Its state is
    the running maximum event time, one value per epoch under
    ``out_dir/max_event``; every output is written per epoch, so replays and
    restarts give the same result. Outputs: ``late`` (late lines with the
    watermark that dropped them), ``partials`` (per-trigger counts and rating
    sums per movie and window, summed by ``event_time_counts``) and ``closed``
    (each window appended once, when the watermark passes its end).
    """
    spark = feed.sparkSession

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        history = read_epochs(spark, f"{out_dir}/max_event")
        previous = None
        if history is not None:
            previous = history.where(F.col("epoch") < epoch_id).agg(F.max("max_event")).first()[0]
        lines = valid_feed_rows(batch, keep=("batch_id",)).persist()
        marks = _batch_watermarks(lines, previous)
        classified = lines.join(F.broadcast(marks), "batch_id").withColumn(
            "late", F.col("rated_at").isNull() | F.coalesce(F.col("rated_at") <= F.col("watermark"), F.lit(False))
        )
        late = classified.where("late").select("line_id", "batch_id", "movie_id", "rated_at", "watermark")
        write_epoch(late, f"{out_dir}/late", epoch_id)
        partials = (
            classified.where(~F.col("late"))
            .groupBy(F.window("rated_at", WINDOW).start.alias("window_start"), "movie_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum(F.col("rating").cast("double")).alias("rating_sum"))
        )
        write_epoch(partials, f"{out_dir}/partials", epoch_id)
        newest = lines.agg(F.max("rated_at")).first()[0]
        candidates = [v for v in (previous, newest) if v is not None]
        current = max(candidates) if candidates else None
        if current is not None and (previous is None or current > previous):
            _emit_closed_windows(spark, out_dir, epoch_id, previous, current)
        write_epoch(spark.createDataFrame([(current,)], "max_event TIMESTAMP"), f"{out_dir}/max_event", epoch_id)
        lines.unpersist()

    return _run(feed.writeStream.foreachBatch(each_batch), checkpoint, available_now)


def _emit_closed_windows(spark: SparkSession, out_dir: str, epoch_id: int, previous, current) -> None:
    """Append, once, the windows the watermark has just passed: no later line can reach them."""
    delay = F.expr(f"INTERVAL {WATERMARK_DELAY}")
    window_end = F.col("window_start") + F.expr(f"INTERVAL {WINDOW}")
    now_closed = window_end <= F.lit(current).cast("timestamp") - delay
    if previous is not None:
        now_closed = now_closed & (window_end > F.lit(previous).cast("timestamp") - delay)
    partials = read_epochs(spark, f"{out_dir}/partials")
    if partials is None:
        return
    closed = (
        partials.where((F.col("epoch") <= epoch_id) & now_closed)
        .groupBy("movie_id", "window_start")
        .agg(F.sum("n_ratings").cast("bigint").alias("n_ratings"), F.sum("rating_sum").alias("rating_sum"))
        .select("movie_id", "window_start", "n_ratings", (F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating"))
    )
    write_epoch(closed, f"{out_dir}/closed", epoch_id)


def closed_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Windows emitted as final so far, each once, with the epoch that closed it."""
    rows = read_epochs(spark, f"{out_dir}/closed")
    if rows is None:
        return spark.createDataFrame([], "movie_id BIGINT, window_start TIMESTAMP, n_ratings BIGINT, "
                                         "avg_rating DOUBLE, epoch INT")
    return rows


def event_time_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """movie_id, window_start, n_ratings, avg_rating over all kept lines so far."""
    partials = read_epochs(spark, f"{out_dir}/partials")
    if partials is None:
        return spark.createDataFrame([], "movie_id BIGINT, window_start TIMESTAMP, n_ratings BIGINT, "
                                         "avg_rating DOUBLE")
    return partials.groupBy("movie_id", "window_start").agg(
        F.sum("n_ratings").cast("bigint").alias("n_ratings"), F.sum("rating_sum").alias("rating_sum")
    ).select("movie_id", "window_start", "n_ratings", (F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating"))


def late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_epochs(spark, f"{out_dir}/late")
    if rows is None:
        return spark.createDataFrame([], "line_id BIGINT, batch_id BIGINT, movie_id BIGINT, rated_at TIMESTAMP, "
                                         "watermark TIMESTAMP")
    return rows.select("line_id", "batch_id", "movie_id", "rated_at", "watermark")


# -- latest rating per pair --------------------------------------------------------------------------


def start_latest_ratings(feed: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep each (user, movie) pair's latest valid line as streaming state; upsert changes per trigger.

    Latest: greatest rated_at (NULL oldest), ties to the larger line_id. No
    watermark, so late lines still compete.
    """
    latest = (
        valid_feed_rows(feed)
        .groupBy("user_id", "movie_id")
        .agg(F.max(F.struct(F.col("rated_at").isNotNull().alias("timed"), "rated_at", "line_id", "rating"))
             .alias("k"))
        .select("user_id", "movie_id", "k.line_id", "k.rating", "k.rated_at")
    )

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, f"{out_dir}/changes", epoch_id)

    writer = latest.writeStream.outputMode("update").foreachBatch(each_batch)
    return _run(writer, checkpoint, available_now)


def latest_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_epochs(spark, f"{out_dir}/changes")
    if rows is None:
        return spark.createDataFrame([], "user_id BIGINT, movie_id BIGINT, line_id BIGINT, rating FLOAT, "
                                         "rated_at TIMESTAMP")
    return latest_per_key(rows, ["user_id", "movie_id"]).select("user_id", "movie_id", "line_id", "rating",
                                                                  "rated_at")


# -- running sparsity -----------------------------------------------------------------------------------


def start_running_sparsity(feed: DataFrame, out_dir: str, checkpoint: str,
                           available_now: bool = True) -> list[StreamingQuery]:
    """Two queries: valid-line counts per feed batch, and the first batch in which each id appears.

    The id query keeps one state entry per distinct user and movie (the
    smallest batch_id seen), which is what exact running distinct counts need.
    """
    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        valid = valid_feed_rows(batch, keep=("batch_id",))
        per_batch = batch.select("batch_id").distinct().join(
            valid.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_valid")), "batch_id", "left"
        ).select("batch_id", F.coalesce("n_valid", F.lit(0)).alias("n_valid"))
        write_epoch(per_batch, f"{out_dir}/batch_counts", epoch_id)

    q_counts = _run(feed.writeStream.foreachBatch(each_batch), f"{checkpoint}/counts", available_now)

    valid = valid_feed_rows(feed, keep=("batch_id",))
    ids = valid.select(
        "batch_id",
        F.explode(F.array(
            F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("id")),
            F.struct(F.lit("movie").alias("kind"), F.col("movie_id").alias("id")),
        )).alias("k"),
    ).select("k.kind", "k.id", "batch_id")
    first_seen = ids.groupBy("kind", "id").agg(F.min("batch_id").alias("first_batch"))

    def each_id_batch(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, f"{out_dir}/first_seen", epoch_id)

    q_ids = _run(first_seen.writeStream.outputMode("update").foreachBatch(each_id_batch), f"{checkpoint}/ids",
                 available_now)
    return [q_counts, q_ids]


def running_sparsity(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per feed batch: cumulative valid lines, distinct users and movies, and sparsity so far."""
    from pyspark.sql import Window

    batches = read_epochs(spark, f"{out_dir}/batch_counts").groupBy("batch_id").agg(F.sum("n_valid").alias("n"))
    seen = read_epochs(spark, f"{out_dir}/first_seen")
    if seen is None:
        seen = spark.createDataFrame([], "kind STRING, id BIGINT, first_batch BIGINT, epoch INT")
    firsts = seen.groupBy("kind", "id").agg(F.min("first_batch").alias("batch_id")).groupBy("batch_id").agg(
        F.count(F.when(F.col("kind") == "user", 1)).alias("new_users"),
        F.count(F.when(F.col("kind") == "movie", 1)).alias("new_movies"),
    )
    per_batch = batches.join(firsts, "batch_id", "left").fillna(0, ["new_users", "new_movies"])
    # One row per feed batch: the running totals run over this small table.
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_batch.select(
        "batch_id",
        F.sum("n").over(upto).cast("bigint").alias("n_ratings"),
        F.sum("new_users").over(upto).cast("bigint").alias("n_users"),
        F.sum("new_movies").over(upto).cast("bigint").alias("n_movies"),
    )
    cells = F.col("n_users").cast("double") * F.col("n_movies").cast("double")
    return totals.withColumn("sparsity_pct", F.when(cells > 0, 100.0 * (1.0 - F.col("n_ratings") / cells)))


__all__ = [
    "read_feed_stream", "start_ingest", "ingested_rows", "start_windowed_counts", "windowed_counts",
    "start_event_time_counts", "event_time_counts", "late_rows", "start_latest_ratings", "latest_ratings", "start_running_sparsity",
    "running_sparsity",
]
