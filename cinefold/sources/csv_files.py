"""Headered CSV exports of ratings, catalogue and user directory (MovieLens layout).

Columns are bound by header name and renamed to the project's names; other
columns pass through untouched. Text is kept character for character: quotes
inside quoted fields are doubled, an empty field is NULL and ``""`` is empty
text. Typing either fails on a value that does not parse (``on_error='fail'``)
or turns it into NULL (``on_error='null'``).

Titles and names may hold line breaks, so those files are read one task per
file; ratings have none, and Spark splits their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.operators.frames import side_by_side

COLUMNS = {
    "ratings": {"userId": "user_id", "movieId": "movie_id", "rating": "rating", "timestamp": "rated_at"},
    "movies": {"movieId": "movie_id", "title": "title", "genres": "genres"},
    "users": {"id": "user_id", "name": "name"},
}
#: Stands for an empty field while Spark parses a file, as it would take the default, empty text, for NULL too.
EMPTY_FIELD = "\0empty field\0"
#: Ids are 32-bit in these exports; event times are epoch seconds, possibly with a fraction.
TYPES = {"user_id": "int", "movie_id": "int", "rating": "float", "rated_at": "decimal(20,6)"}


def read_text_columns(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The export of ``table`` under the project's column names, every value still text."""
    df = spark.read.csv(path, header=True, escape='"', nullValue=EMPTY_FIELD, multiLine=table != "ratings")
    return df.withColumnsRenamed(COLUMNS[table])


def typed(text: DataFrame, on_error: str = "fail") -> DataFrame:
    """``text`` with ids, ratings and times typed."""
    if on_error not in ("fail", "null"):
        raise ValueError("on_error must be 'fail' or 'null'")
    out = {}
    for name in (c for c in text.columns if c in TYPES):
        value = F.trim(F.col(name)).try_cast(TYPES[name])
        if on_error == "fail":
            message = F.concat(F.lit(f"column {name} does not parse: "), F.col(name))
            value = F.when(F.col(name).isNotNull() & value.isNull(), F.raise_error(message)).otherwise(value)
        if name == "rated_at":
            value = F.timestamp_seconds(value)
        out[name] = value.cast("bigint") if TYPES[name] == "int" else value
    return text.withColumns(out)


def read_ratings_csv(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    return typed(read_text_columns(spark, path, "ratings"), on_error)


def read_movies_csv(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    return typed(read_text_columns(spark, path, "movies"), on_error)


def read_users_csv(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    return typed(read_text_columns(spark, path, "users"), on_error)


def column_report(text: DataFrame, table: str, written: DataFrame) -> DataFrame:
    """Per column of one export: rows, values after typing, values lost by it, and distinct values.

    ``written`` is the typed table as stored. Distinct values are counted there, one column at a
    time, so that no task holds other columns or counts beside them.
    """
    names = list(COLUMNS[table].values())
    before = {name: F.col(name).alias(f"text_{name}") for name in names}
    rows = typed(text.select(*names, *before.values()), "null")
    counts = [F.count(F.lit(1)).alias("n_rows")]
    for name in names:
        counts += [F.count(name).alias(f"values_{name}"), F.count(f"text_{name}").alias(f"before_{name}")]
    distinct = [written.agg(F.count_distinct(name).alias(f"distinct_{name}")) for name in names]
    entries = ", ".join(f"'{n}', values_{n}, before_{n} - values_{n}, distinct_{n}" for n in names)
    return side_by_side(rows.agg(*counts), *distinct).selectExpr(
        "n_rows", f"stack({len(names)}, {entries}) AS (column_name, n_values, n_lost, n_distinct)"
    ).select(F.lit(table).alias("table_name"), "column_name", "n_rows", "n_values", "n_lost", "n_distinct")
