"""Lists of movies that score well without resembling each other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LISTED = "user_id long, position int, movie_id long, score float, likeness double"


def diverse_list(scores: np.ndarray, vectors: np.ndarray, n: int, weight: float) -> tuple[list[int], list[float]]:
    """Choose up to ``n`` rows one by one by relevance less ``weight`` times likeness, the first among equals.

    Relevance is the score as a share of the highest; likeness is the greatest cosine to a
    row chosen before. Returns the rows and their likeness when chosen.
    """
    highest = float(scores.max())
    relevance = scores / highest if highest else np.zeros(len(scores))
    lengths = np.sqrt((vectors * vectors).sum(1))
    units = vectors / np.where(lengths, lengths, 1)[:, None]
    likeness, free = np.zeros(len(scores)), np.ones(len(scores), bool)
    chosen, found = [], []
    while len(chosen) < min(n, len(scores)):
        gain = np.where(free, np.round(relevance - weight * likeness, 9), -np.inf)
        best = int(gain.argmax())
        cosines = units @ units[best]
        found.append(float(likeness[best]))
        likeness = cosines if not chosen else np.maximum(likeness, cosines)
        chosen.append(best)
        free[best] = False
    return chosen, found


def diverse_lists(pools: DataFrame, movie_factors: DataFrame, n: int = 30, weight: float = 1.0) -> DataFrame:
    """Re-rank each user's pool (user_id, movie_id, score) into a diverse list of up to ``n``.

    A pool has a bounded size, so one row holds a user's whole pool with its vectors.
    """
    movie = F.struct("movie_id", "score", "features")
    rows = pools.join(movie_factors.select("movie_id", "features"), "movie_id").groupBy("user_id").agg(F.array_sort(F.collect_list(movie)).alias("pool"))
    rows = rows.select("user_id", F.col("pool.movie_id").alias("ids"), F.col("pool.score").alias("scores"), F.flatten("pool.features").alias("vectors"))

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                found = []
                for row in batch.iloc[at : at + 500].itertuples(index=False):
                    scores, vectors = np.asarray(row.scores), np.asarray(row.vectors, np.float64).reshape(len(row.ids), -1)
                    chosen, likeness = diverse_list(scores.astype(np.float64), vectors, n, weight)
                    found += zip([row.user_id] * n, range(1, n + 1), row.ids[chosen], scores[chosen], likeness)
                yield pd.DataFrame(found, columns=["user_id", "position", "movie_id", "score", "likeness"])

    return rows.mapInPandas(each, LISTED)
