"""Changes to the user directory: registering sign-ups under the next free ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.functions.columns import valid_id
from cinefold.operators.frames import consecutive_ids


def next_free_id_base(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row ``start``: the largest valid user id in the directory or the ratings, 0 if none."""
    ids = users.select("user_id").unionByName(ratings.select("user_id")).where(valid_id("user_id"))
    return ids.agg(F.coalesce(F.max("user_id"), F.lit(0)).cast("bigint").alias("start"))


def register_users(users: DataFrame, signups: DataFrame, ratings: DataFrame) -> DataFrame:
    """The directory plus one row per new sign-up name.

    A name is new when it is non-null and no directory name equals it exactly.
    Each new name is added once, at its earliest sign-up (time, then id), and
    the new names take the next free ids in order of those sign-ups.
    """
    first = (
        signups.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.min(F.struct("signed_up_at", "signup_id")).alias("first"))
        .join(users.select("name").where(F.col("name").isNotNull()), "name", "left_anti")
        .select("name", "first.signed_up_at", "first.signup_id")
    )
    numbered = consecutive_ids(first, ["signed_up_at", "signup_id"], next_free_id_base(users, ratings), "user_id")
    return users.select("user_id", "name").unionByName(numbered.select("user_id", "name"))
