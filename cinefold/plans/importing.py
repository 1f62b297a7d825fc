"""Replacing the project's dataset by CSV exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cinefold.sources import csv_files
from cinefold.sources.datasets import Dataset, read_entry


def import_csv_exports(spark: SparkSession, exports: dict[str, str], root: str) -> DataFrame:
    """Type the exports (paths of 'ratings', 'movies' and 'users') and make them the tables of the dataset at ``root``.

    All become visible together; jobs open ``root`` like any folder of tables. Values that
    do not parse become NULL and their rows stay. Returns a report with one row per column:
    what it kept and lost.
    """
    dataset, entries, reports = Dataset(spark, root), {}, []
    for table, path in exports.items():
        text = csv_files.read_text_columns(spark, path, table)
        entries[table] = dataset.write(table, csv_files.typed(text, "null"))
        reports.append(csv_files.column_report(text, table, read_entry(spark, table, entries[table])))
    dataset.publish(entries)
    return reduce(DataFrame.unionByName, reports)
