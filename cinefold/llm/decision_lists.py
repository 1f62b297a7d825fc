"""Quality rules learned as a decision list from labelled documents.

Statistics of each text are measured once. Sequential covering then learns short
conjunctions of thresholds that single out low-quality documents: a rule is grown
condition by condition on two thirds of the labelled rows, pruned on the rest, and
the rows it covers are set aside for the next one. The list is emitted as a Spark
conditional expression, so a person can read it and Catalyst can run it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.llm.staging import read_table, staged

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_exclaims", "n_lines"]
#: Statistics that rules may test, as expressions over the counts.
STATISTICS = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "exclaims_per_word": "n_exclaims / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice, its first place included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = np.zeros(len(words), bool)
    repeated = np.fromiter((times[w] > 1 for w in windows), bool, len(windows))
    for shift in range(3):
        covered[shift : shift + len(windows)] |= repeated
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; a null text has no words."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    of = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    points = len(raw) - of[0x80:0xC0].sum()
    return (
        len(words),
        int(points - of[32] - of[9:14].sum()),
        int(of[list(b"#*$%&|<>")].sum()),
        len(lines) - len(set(lines)),
        repeated_words(words),
        int(of[65:91].sum()),
        int(of[33]),
        len(lines),
    )


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the counts of every document."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = np.array([text_counts(text) for text in batch["text"]], np.int64).reshape(-1, len(COUNTS))
            yield pd.DataFrame(counts, columns=COUNTS).assign(doc_id=batch["doc_id"].to_numpy())[["doc_id", *COUNTS]]

    return docs.select("doc_id", "text").mapInPandas(each, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, values: pd.DataFrame) -> np.ndarray:
        column = values[self.statistic].to_numpy()
        return column > self.threshold if self.above else column <= self.threshold

    def sql(self) -> str:
        return f"{STATISTICS[self.statistic]} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def covers(rule: Rule, values: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(values), bool), *(c.holds(values) for c in rule)])


def halfway(points: np.ndarray) -> np.ndarray:
    """Thresholds between neighbouring values, so that a rule leaves room on both sides."""
    return (points[:-1] + points[1:]) / 2


def grow(values: pd.DataFrame, bad: np.ndarray, most_conditions: int = 3, thresholds: int = 64) -> Rule:
    """Add the condition with the highest information gain until only bad rows are covered."""
    rule: Rule = ()
    inside = np.ones(len(values), bool)
    candidates = [
        (c := Condition(name, above, float(t)), c.holds(values))
        for name in STATISTICS
        for t in halfway(np.unique(np.quantile(values[name], np.linspace(0, 1, thresholds), method="lower")))
        for above in (True, False)
    ]
    while len(rule) < most_conditions and (inside & ~bad).any():
        before = np.log2((inside & bad).sum() / inside.sum())
        best, gain = None, 1e-9
        for condition, holds in candidates:
            p, n = (inside & holds & bad).sum(), (inside & holds & ~bad).sum()
            if p and (g := p * (np.log2(p / (p + n)) - before)) > gain:
                best, gain = (condition, holds), g
        if best is None:
            break
        rule, inside = (*rule, best[0]), inside & best[1]
    return rule


def prune(rule: Rule, values: pd.DataFrame, bad: np.ndarray) -> tuple[Rule, float]:
    """The prefix of ``rule`` that is worth most on unseen rows, and its precision there."""

    def worth(part: Rule) -> tuple[float, float]:
        inside = covers(part, values)
        p, n = (inside & bad).sum(), (inside & ~bad).sum()
        return (p - n) / (p + n + 1), p / (p + n) if p else 0.0

    best = max((rule[:k] for k in range(len(rule), 0, -1)), key=lambda part: worth(part)[0])
    return best, worth(best)[1]


def learn(values: pd.DataFrame, bad: np.ndarray, least_precision: float = 0.95, most_rules: int = 20, seed: int = 3) -> list[Rule]:
    """Ordered rules that cover low-quality rows; each must be right on ``least_precision`` of the unseen rows it covers."""
    rules: list[Rule] = []
    grows = np.random.default_rng(seed).random(len(values)) < 2 / 3
    while len(rules) < most_rules and (grows & bad).any() and (~grows & bad).any():
        rule = grow(values[grows], bad[grows])
        if not rule:
            break
        rule, precision = prune(rule, values[~grows], bad[~grows])
        if precision < least_precision:
            break
        rules.append(rule)
        rest = ~covers(rule, values)
        values, bad, grows = values[rest], bad[rest], grows[rest]
    return rules


def matching_rule(rules: list[Rule]) -> Column:
    """The first rule that holds, as text, or null."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        condition = " AND ".join(c.sql() for c in rule)
        found = F.when(F.expr(condition), F.lit(condition)).otherwise(found)
    return found


def judge(docs: DataFrame, labels: DataFrame, max_labelled: int = 50_000) -> DataFrame:
    """Measure every document and judge it by fixed limits and by rules learned from ``labels`` (doc_id, quality).

    At most ``max_labelled`` labelled rows, picked by a hash of doc_id, are used to
    learn; quality 0 is bad, 1 is good, others are ignored. Documents of under 50
    words, or with over half of their words in repeated three-word windows, fail
    whatever the rules say. Null and empty texts have no words and fail. Without
    usable labels only the fixed limits apply.

    Returns doc_id, the counts, base_failed, kept and rule (the learned rule that matched).
    """
    counts = staged(measure(docs), "text-counts")
    sample = labels.where("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    values = counts.join(F.broadcast(sample), "doc_id").orderBy("doc_id")
    values = values.select("quality", *(F.expr(e).cast("double").alias(name) for name, e in STATISTICS.items())).toPandas()
    rules = learn(values, values["quality"].to_numpy() == 0) if len(values) else []
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = counts.withColumn("base_failed", failed).withColumn("rule", matching_rule(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the fixed limits and the learned rules."""
    judged = judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "rule", *COUNTS[5:])
