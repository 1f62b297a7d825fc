"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.workspace import fresh_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


class Stage:
    """``df`` written to a new folder in the shared job area and read back as ``rows``.

    This cuts the lineage, so a lost executor costs only its own tasks, and it
    forgets how the rows were partitioned: a later join shuffles both sides
    itself, which lets adaptive execution split the partition of a hot key.
    """

    def __init__(self, df: DataFrame, name: str):
        self.path = fresh_dir(df.sparkSession, "staged", name)
        df.write.parquet(self.path)
        self.rows = df.sparkSession.read.schema(df.schema).parquet(self.path)

    def discard(self) -> None:
        """Remove the folder, once nothing reads ``rows`` any more."""
        spark = self.rows.sparkSession
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a folder and read back; see :class:`Stage`. The folder stays, as results may read it later."""
    return Stage(df, name).rows


def new_name(columns: list[str], name: str) -> str:
    """``name``, with underscores after it if ``columns`` already has it in any case."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def without_rows(docs: DataFrame, gone: Callable[[DataFrame, str], DataFrame], name: str) -> DataFrame:
    """``docs`` less some rows, each with a key of its own, as doc_ids may repeat or be null.

    ``gone`` is given ``docs`` with the keys, and their column's name; it returns the keys of
    the rows to drop. These are the smaller side of the last join, so Spark broadcasts them
    when their measured size allows and shuffles the texts only otherwise.
    """
    key = new_name(docs.columns, "row")
    numbered = staged(docs.withColumn(key, F.monotonically_increasing_id()), name)
    return numbered.join(gone(numbered, key).toDF(key), key, "left_anti").select(*docs.columns)


def one_row_each(docs: DataFrame, grouped: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    """``docs`` with exactly one row of each group: that with the smallest doc_id, rows without one last.

    ``grouped`` is given doc_id, here a key of each row, and text; it returns doc_id and group.
    """

    def gone(numbered: DataFrame, key: str) -> DataFrame:
        groups = grouped(numbered.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "group")
        ranks = numbered.select(F.col(key).alias("row"), F.struct(F.col("doc_id").isNull(), "doc_id", key).alias("rank"))
        members = staged(groups.join(ranks, "row"), f"{name}-groups")
        first = members.groupBy("group").agg(F.min("rank").alias("first"))
        return members.join(first, "group").where(F.col("row") != F.col("first")[key]).select("row")

    return without_rows(docs, gone, name)


def small_batches(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` a few at a time, so that a task never holds what it makes of a whole Arrow batch of texts."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows]
