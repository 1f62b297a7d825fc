"""Small DataFrame helpers used by several operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.workspace import checkpoint_root


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Put one-row results (global aggregates) next to each other in a single row.

    Each input must hold exactly one row, so the constant-key join stays one
    row; it never pairs up rows of large inputs.
    """
    keyed = [f.withColumn("_one", F.lit(1)) for f in frames]
    return reduce(lambda a, b: a.join(b, "_one"), keyed).drop("_one")


def distinct_pairs(pairs: DataFrame, most: int, rows_per_task: int = 2_000_000) -> DataFrame:
    """The distinct rows of ``pairs``, of which there are at most ``most``, found in tasks of about ``rows_per_task`` rows.

    Few pairs repeat, so combining them before the shuffle would only hold a whole input split
    in memory; and a fixed number of tasks after it would each hold more as the pairs grow.
    """
    tasks = max(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-most // rows_per_task))
    return pairs.repartition(tasks, *pairs.columns).distinct()


def consecutive_ids(df: DataFrame, order: list, start: DataFrame, name: str = "seq") -> DataFrame:
    """Number the rows start+1, start+2, ... in ``order`` without moving them into one task.

    The rows are range-sorted across partitions; each row's rank inside its
    partition comes from ``monotonically_increasing_id`` (partition index in
    the upper bits, position in the lower 33), and each partition's offset
    from a per-partition count table, which has one row per partition.
    ``order`` must be a total order for the numbering to be repeatable;
    ``start`` is a one-row DataFrame with a column ``start``.
    """
    from pyspark.sql import Window

    # The sorted rows are read twice below; both readings must see the same partitions.
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    ordered = ordered.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single-task window over it is cheap.
    offsets = sizes.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    numbered = side_by_side_each(ordered.join(F.broadcast(offsets), "_part"), start)
    return numbered.withColumn(name, F.col("start") + F.col("_offset") + F.col("_pos") + 1).drop(
        "_mid", "_part", "_pos", "_offset", "start"
    )


def side_by_side_each(rows: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row DataFrame to every row of ``rows`` (broadcast, one row)."""
    return rows.withColumn("_one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one"
    ).drop("_one")
