"""Versioned datasets: all or nothing, a way back, and histories in buckets of users."""

import pytest
from cinefold.sources.datasets import Dataset, bucket_count
from cinefold.sources.tables import Tables


def test_changes_appear_together_and_can_be_taken_back(spark, scratch_dir, monkeypatch):
    dataset = Dataset(spark, f"{scratch_dir}/dataset")
    users = [spark.createDataFrame([(i, name)], "user_id long, name string") for i, name in enumerate("ab")]
    dataset.publish({"users": dataset.write("users", users[0])})
    opened = Tables(spark, dataset.root)
    entry = dataset.write("users", users[1])
    monkeypatch.setattr("cinefold.sources.datasets.publish_text", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):  # the job dies before its version is published
        dataset.publish({"users": entry})
    assert [r.name for r in Tables(spark, dataset.root).users.collect()] == ["a"]
    monkeypatch.undo()
    dataset.publish({"users": entry})
    assert [r.name for t in (opened, Tables(spark, dataset.root)) for r in t.users.collect()] == ["a", "b"]
    dataset.restore()
    assert [r.name for r in dataset.read("users").collect()] == ["a"]


def test_buckets_stay_small_as_a_history_grows(spark, monkeypatch):
    stored = 6_000_000_000
    monkeypatch.setattr("cinefold.sources.datasets.stored_bytes", lambda *_: stored)
    assert stored / bucket_count(spark, {"paths": ["ratings"]}) < 40_000_000
    assert bucket_count(spark, {"paths": ["ratings"], "buckets": 8}) == 8  # a history in buckets keeps them
