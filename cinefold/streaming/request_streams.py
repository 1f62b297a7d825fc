"""Answering recommendation requests as they arrive on a stream.

The model, catalogue, directory and rating history are static DataFrames
defined once; each trigger answers only its own requests, scoring just the
users they name, exactly as the batch job does. Answers are written per
epoch, so a replayed trigger replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cinefold.operators.recommend import REQUEST_COLUMNS, Recommender
from cinefold.sources.tables import SCHEMAS
from cinefold.streaming.sinks import read_epochs, write_epoch


def read_request_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(SCHEMAS["requests"])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )


def start_answering(requests: DataFrame, recommender: Recommender, users: DataFrame, out_dir: str,
                    checkpoint: str, n: int = 30, pool: int = 1000, seed: int = 0,
                    available_now: bool = True) -> StreamingQuery:
    recommender.plan()  # size checks once, before the first trigger

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        answers = recommender.answer_requests(batch, users, n, pool, seed)
        write_epoch(answers, f"{out_dir}/answers", epoch_id)

    writer = requests.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def answers(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_epochs(spark, f"{out_dir}/answers")
    if rows is None:
        return spark.createDataFrame([], "request_id BIGINT, status STRING, user_id BIGINT, position INT, "
                                         "movie_id BIGINT, title STRING, predicted_rating FLOAT")
    return rows.select(*REQUEST_COLUMNS)
