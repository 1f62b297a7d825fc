"""How sure a comparison of two predictions is: a bootstrap over users in one pass."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 2000
SUMS = ["n", "first", "second"]


def error_gain(n: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """RMSE of the second prediction less that of the first, from row counts and sums of squared errors."""
    return np.sqrt(second / n) - np.sqrt(first / n)


def gain_interval(scored: DataFrame, draws: int = DRAWS, seed: int = 5, share: float = 0.95) -> tuple[float, float] | None:
    """The middle ``share`` of gains when users are drawn at random with replacement, each with all their rows.

    ``scored`` has user_id and the squared errors ``first`` and ``second``. How often a user
    is drawn is a Poisson number with mean 1 that depends on the user alone, so tasks sum
    their users' errors for all draws at once, and only these sums are brought together.
    """
    users = scored.groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum("first").alias("first"), F.sum("second").alias("second"))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((draws, len(SUMS)))
        for batch in batches:
            for user, errors in zip(batch["user_id"], batch[SUMS].to_numpy()):
                sums += np.random.default_rng([seed, user]).poisson(1.0, draws)[:, None] * errors
        yield pd.DataFrame(sums, columns=SUMS).assign(draw=np.arange(draws))

    total = users.mapInPandas(draw, "n double, first double, second double, draw int").groupBy("draw").agg(*(F.sum(name).alias(name) for name in SUMS))
    drawn = total.where("n > 0").toPandas()  # one row a draw
    if drawn.empty:
        return None
    low, high = np.quantile(error_gain(*(drawn[name].to_numpy() for name in SUMS)), [(1 - share) / 2, (1 + share) / 2])
    return float(low), float(high)
