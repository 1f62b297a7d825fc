"""Model invariants: optimality, repeatability, quality on planted data, resumable search."""

from dataclasses import replace

import numpy as np
import pytest
from cinefold.workspace import write_text


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    u = rng.integers(0, 9, (80, 3)) / 8
    m = rng.integers(0, 9, (50, 3)) / 8
    rows = [(int(i), int(j), float(u[i] @ m[j])) for i in range(80) for j in range(50) if rng.random() < 0.5]
    rows += rows[:40]  # repeated pairs count as separate observations
    return spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rating FLOAT")


def test_non_model_folder_is_refused(spark, scratch_dir):
    from cinefold.plans.training import train_or_load_model

    path = f"{scratch_dir}/not_a_model"
    write_text(spark, f"{path}/notes.txt", "keep me")
    with pytest.raises(ValueError, match="not a saved model"):
        train_or_load_model(spark, "/nonexistent", path)
