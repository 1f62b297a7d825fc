"""Perplexity, quality rules, language model scores and source mixing."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinefold.llm import decision_lists, maxent, mixing


@pytest.fixture()
def corpus(spark):
    """Made-up prose, every fifth text spoilt with symbols; the first 100 are labelled."""
    rng = np.random.default_rng(2)
    words = ["the", "river", "runs", "past", "old", "houses", "and", "people", "watch", "it", "every", "morning"]
    rows = []
    for i in range(300):
        text = " ".join(rng.choice(words, 80))
        rows.append((i, text.replace(" ", "*** ") if i % 5 == 0 else text, "en", f"s{min(i % 7, 3)}"))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_learned_rules_find_spoilt_texts(corpus, documents):
    labels = corpus.where("doc_id < 100").select("doc_id", (F.col("doc_id") % 5 > 0).cast("int").alias("quality"))
    rows = decision_lists.judge(corpus, labels).collect()
    assert {r.doc_id for r in rows if r.rule} == set(range(0, 300, 5))
    odd = {r.doc_id: r for r in decision_lists.judge(documents, labels).collect()}
    assert odd[4].base_failed and odd[4].n_words == 0 and odd[7].n_repeat_words == 50_000


def test_repeated_words():
    words = b"a b c d a b c e e e e f".split()
    assert decision_lists.repeated_words(words) == 3 + 3 + 4
    assert decision_lists.repeated_words(words[:4]) == 0


def test_words_with_their_own_followers_have_their_own_classes():
    pairs = np.zeros((maxent.KINDS, maxent.KINDS))
    ring = np.arange(1, 25)
    pairs[ring, np.roll(ring, -1)] = 100
    assert len(set(maxent.cluster(pairs)[ring])) == len(ring)


def test_scores_by_definition_and_better_than_counts_on_held_out_text(spark):
    rng = np.random.default_rng(4)
    words = ["the", "river", "runs", "past", "old", "houses", "and", "people", "watch", "it", "every", "morning"]
    starts = [np.cumsum(rng.choice([1, 1, 1, 5], 80)) % len(words) for _ in range(200)]  # made-up texts with a word order to learn
    rows = [(i, " ".join(words[k] for k in places), i % 4 == 1) for i, places in enumerate(starts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    rows = maxent.score(docs).collect()
    tokens = {r.doc_id: r.text.split() + [""] for r in docs.collect()}
    counts = Counter(w for i, ws in tokens.items() if i % 4 != 1 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for r in rows:
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens[r.doc_id])
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.train_tokens == n and r.n_tokens == len(tokens[r.doc_id])
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_scores_of_odd_rows(documents):
    rows = maxent.score(documents.withColumn("held_out", F.lit(False))).collect()
    assert len(rows) == documents.count() and {r.n_tokens for r in rows if r.doc_id in (4, 5, 6)} == {1}
    assert maxent.score(documents.limit(0).withColumn("held_out", F.lit(False))).count() == 0


def test_mix_meets_its_limits(corpus, documents):
    rows = mixing.mix(corpus, max_repeats=2.0).collect()
    assert {r.doc_id for r in rows} == set(range(300))
    read = Counter(r.doc_id for r in rows)
    assert set(read.values()) <= {1, 2}
    assert len({(r.doc_id, r["pass"]) for r in rows}) == len(rows)
    by_source = Counter(r.source for r in rows)
    have = Counter(r.source for r in corpus.collect())
    assert by_source["s3"] == have["s3"] and all(by_source[s] > 1.3 * have[s] for s in ("s0", "s1", "s2"))
    assert mixing.mix(documents).select("doc_id").distinct().count() == documents.select("doc_id").distinct().count()
    assert mixing.mix(documents.limit(0)).count() == 0
    clashing = documents.selectExpr("*", "1 as weight", "2 as pass", "3 as passes", "4 as block", "5 as mix_place")
    mixed = mixing.mix(clashing)
    assert mixed.columns == [*clashing.columns, "pass_", "block_", "position", "weight_"]
    assert {(r.weight, r["pass"], r.block) for r in mixed.collect()} == {(1, 2, 4)}


def test_mix_meets_a_target_entropy_on_either_side_of_the_corpus(spark):
    tokens = {"a": 6000, "b": 3000, "c": 1000}
    docs = spark.createDataFrame([(s, b, n // 50) for s, n in tokens.items() for b in range(50)], "source string, block int, tokens long")
    for target in (1.05, 0.5):  # that of the corpus is 0.898
        rows = mixing.plan_passes(docs, target_entropy=target, budget=10_000).collect()
        weights = {r.source: r.weight for r in rows}
        assert math.isclose(-sum(w * math.log(w) for w in weights.values()), target, abs_tol=1e-3)
        read = Counter()
        for r in rows:
            read[r.source] += r.passes * tokens[r.source] // 50
        assert all(abs(read[s] - weights[s] * 10_000) <= tokens[s] / 50 for s in tokens)
    with pytest.raises(ValueError, match="exponent"):
        mixing.plan_passes(docs, target_entropy=0.5)
