"""Language model scoring with a hashed maximum-entropy model.

Words fall into classes, and a word's probability is that of its class given the
words before it, times its share of the class. The first factor is a softmax over
hashed n-gram and skip features; it is trained by gradient steps in every task,
averaged over the tasks after each round. The second is the maximum-entropy
solution for a feature per word: its smoothed relative frequency.

Texts are read once and kept as blocks: the distinct words of some documents and
the documents as indexes into them. Word counts come from joining the blocks'
words with the corpus counts, so the vocabulary is never held in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.llm.staging import read_table, staged

END = b""
KINDS = 1024
CLASSES = 32
ROWS = 1 << 14
BLOCK_CHARS = 8_000_000
STEP = 8192


def kind_of(word: bytes) -> int:
    """A short word stands for itself, a longer one for its ending; hashed to ``KINDS`` values, 0 is the end of a text."""
    return 0 if word == END else 1 + xxhash.xxh64_intdigest(word if len(word) <= 4 else b"-" + word[-3:]) % (KINDS - 1)


def to_blocks(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text, held_out) as rows of about ``BLOCK_CHARS`` characters of text."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = 0
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            part = np.cumsum([len(t) for t in texts]) // BLOCK_CHARS
            for value in np.unique(part):
                rows = np.flatnonzero(part == value)
                index: dict[bytes, int] = {END: 0}
                codes = [[index.setdefault(w, len(index)) for w in texts[i].encode("utf-8", "replace").lower().split()] + [0] for i in rows]
                flat = np.fromiter((c for doc in codes for c in doc), np.int32)
                lengths = np.array(list(map(len, codes)), np.int32)
                held = batch["held_out"].to_numpy(bool)[rows]
                yield pd.DataFrame({
                    "block": [(TaskContext.get().partitionId() << 32) + number],
                    "doc_ids": [batch["doc_id"].to_numpy()[rows]],
                    "held_out": [held],
                    "lengths": [lengths],
                    "codes": [packed(flat)],
                    "words": [list(index)],
                    "kinds": [np.fromiter(map(kind_of, index), np.int32)],
                    "times": [np.bincount(flat[np.repeat(~held, lengths)], minlength=len(index))],
                })
                number += 1

    schema = "block long, doc_ids array<long>, held_out array<boolean>, lengths array<int>, codes binary, words array<binary>, kinds array<int>, times array<long>"
    return docs.select("doc_id", "text", "held_out").mapInPandas(each, schema)


@dataclass
class Model:
    """Class of each kind of word, weights of the hashed features, and words and tokens of each class."""

    classes: np.ndarray
    weights: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray


def features(kinds: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hashed features of each token: the word before, the two before, the second and the third before. Row 0 is for all tokens."""
    place = np.arange(len(kinds)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    before = [np.where(place >= k, np.concatenate([np.zeros(k, np.int64), kinds])[: len(kinds)], 0) for k in (1, 2, 3)]
    one, two, three = before
    hashed = [one + 1, (one * KINDS + two + 1) * 2654435761 >> 7, two * 40503 + 77_777, three * 30011 + 555_555]
    return np.stack([(h % (ROWS - 1) + 1).astype(np.int32) for h in hashed])


def class_log_probabilities(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    logits = weights[rows[0]]
    for feature in rows[1:]:
        logits += weights[feature]
    logits += weights[0]
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def gradient_steps(weights: np.ndarray, kinds: np.ndarray, lengths: np.ndarray, classes: np.ndarray, squares: np.ndarray, rate: float = 0.3) -> None:
    """One pass of adaptive gradient steps over the given tokens; changes ``weights`` and ``squares``."""
    rows, target = features(kinds, lengths), classes[kinds]
    for at in range(0, len(target), STEP):
        part, wanted = rows[:, at : at + STEP], target[at : at + STEP]
        error = np.exp(class_log_probabilities(weights, part))
        error[np.arange(len(wanted)), wanted] -= 1
        gradient = np.empty((CLASSES, ROWS))
        for k, wrong in enumerate(error.T.astype(np.float64)):
            gradient[k] = np.bincount(part.ravel(), np.tile(wrong, len(part)), minlength=ROWS)
            gradient[k, 0] = wrong.sum()
        used = np.flatnonzero(gradient.any(axis=0))
        step = gradient[:, used].T.astype(np.float32)
        squares[used] += (step**2).mean(axis=1)
        weights[used] -= rate * step / np.sqrt(squares[used] + np.float32(1e-3))[:, None]


def packed(codes: np.ndarray) -> bytes:
    """32-bit integers with their bytes sorted by weight; most high bytes are zero, so this compresses well."""
    return codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(codes: bytes) -> np.ndarray:
    return np.frombuffer(codes, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def kind_pairs(blocks: DataFrame) -> np.ndarray:
    """How often each kind of word follows each other one in training texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = np.zeros(KINDS * KINDS, np.int64)
        for batch in batches:
            for kinds, _ in training_tokens(batch):
                pairs += np.bincount(np.r_[0, kinds[:-1]] * KINDS + kinds, minlength=len(pairs))
        found = np.flatnonzero(pairs)
        yield pd.DataFrame({"pair": found, "times": pairs[found]})

    sums = blocks.select("codes", "kinds", "lengths", "held_out").mapInPandas(count, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times"))
    sums = sums.toPandas()  # at most KINDS squared
    pairs = np.zeros(KINDS * KINDS)
    pairs[sums["pair"].to_numpy(np.int64)] = sums["times"]
    return pairs.reshape(KINDS, KINDS)


def training_tokens(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Kinds of all tokens, and lengths, of the training documents of each block."""
    for codes, kinds, lengths, held in zip(batch["codes"], batch["kinds"], batch["lengths"], batch["held_out"]):
        learns, lengths = ~np.asarray(held, bool), np.asarray(lengths, np.int64)
        tokens = np.asarray(kinds, np.int64)[unpacked(codes)]
        yield tokens[np.repeat(learns, lengths)], lengths[learns]


def cluster(pairs: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Group kinds of words with like neighbours into ``CLASSES`` classes; the end of a text is class 0 by itself."""
    near = np.sqrt(np.concatenate([pairs / np.maximum(pairs.sum(1, keepdims=True), 1), (pairs / np.maximum(pairs.sum(0), 1)).T], axis=1))
    weight = pairs.sum(axis=1)
    busiest = np.argsort(-weight[1:], kind="stable")[: CLASSES - 1] + 1
    centres = near[busiest]
    for _ in range(rounds):
        classes = (near @ centres.T).argmax(axis=1)
        for k in range(CLASSES - 1):
            inside = classes == k
            if weight[inside].sum():
                centre = weight[inside] @ near[inside]
                centres[k] = centre / np.linalg.norm(centre)
    return np.r_[0, classes[1:] + 1]


def train(blocks: DataFrame, rounds: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Classes of kinds and feature weights; each round visits its share of the blocks and averages the tasks' weights."""
    context = blocks.sparkSession.sparkContext
    classes = cluster(kind_pairs(blocks))
    state = np.zeros((ROWS, CLASSES + 1), np.float32)  # the last column sums squared gradients, so that steps of a later round are not large again

    for turn in range(rounds):
        sent = context.broadcast((classes, state))

        def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            classes, start = sent.value
            own, squares, seen = start[:, :-1].copy(), start[:, -1].copy(), 0
            for batch in batches:
                for kinds, lengths in training_tokens(batch):
                    gradient_steps(own, kinds, lengths, classes, squares)
                    seen += len(kinds)
            if seen:
                yield pd.DataFrame({"state": [(np.column_stack([own, squares]) * np.float32(seen)).tobytes()], "seen": [seen]})

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, seen = np.zeros(ROWS * (CLASSES + 1), np.float32), 0
            for batch in batches:
                for part in batch["state"]:
                    total += np.frombuffer(part, np.float32)
                seen += int(batch["seen"].sum())
            yield pd.DataFrame({"state": [total.tobytes()], "seen": [seen]})

        schema = "state binary, seen long"
        share = blocks.where(F.pmod(F.xxhash64("block"), F.lit(rounds)) == turn).select("codes", "kinds", "lengths", "held_out")
        sums = share.mapInPandas(learn, schema).repartition(8).mapInPandas(add, schema).collect()  # eight rows
        if seen := sum(row["seen"] for row in sums):
            state = (sum(np.frombuffer(row["state"], np.float32) for row in sums) / seen).reshape(ROWS, CLASSES + 1).astype(np.float32)
    return classes, state[:, :-1].copy()


def score(docs: DataFrame) -> DataFrame:
    """Learn from the documents that are not held out, and score every whole text.

    ``docs`` has doc_id, text and held_out. Returns doc_id, held_out, n_tokens (words
    and one end), n_known (tokens that occur in training texts), train_tokens,
    base_score (log10 probability from smoothed word counts alone) and score (the
    model's log10 probability). A-Z count as lower case. Null and empty texts are
    one end; with no training text both scores rest on the smoothing alone.
    """
    blocks = staged(to_blocks(docs), "text-blocks")
    words = blocks.select("block", F.posexplode(F.arrays_zip("words", "kinds", "times")).alias("place", "w"))
    words = words.select("block", "place", "w.words", "w.kinds", "w.times")
    counts = staged(words.groupBy("words").agg(F.sum("times").alias("times"), F.first("kinds").alias("kind")).where("times > 0"), "word-counts")
    by_kind = counts.groupBy("kind").agg(F.sum("times").alias("tokens"), F.count(F.lit(1)).alias("words")).toPandas()  # at most KINDS rows
    classes, weights = train(blocks)
    kind_class = classes[by_kind["kind"].to_numpy(np.int64)]
    model = Model(
        classes,
        weights,
        np.bincount(kind_class, by_kind["tokens"], minlength=CLASSES),
        np.bincount(kind_class, by_kind["words"], minlength=CLASSES),
    )
    sent = blocks.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = sent.value
        tokens, distinct = model.class_tokens.sum(), model.class_words.sum()
        for batch in batches:
            for row in batch.itertuples(index=False):
                codes, lengths = unpacked(row.codes), np.asarray(row.lengths, np.int64)
                kinds = np.asarray(row.kinds, np.int64)
                times = np.zeros(len(kinds))
                times[np.asarray(row.places, np.int64)] = row.known_times
                own = model.classes[kinds]
                share = np.log(times + 0.5) - np.log(model.class_tokens + 0.5 * (model.class_words + 1))[own]
                base = np.log10((times + 0.5) / (tokens + 0.5 * (distinct + 1)))
                rows, target = features(kinds[codes], lengths), own[codes]
                log_class = np.empty(len(codes))
                for at in range(0, len(codes), STEP):
                    wanted = target[at : at + STEP]
                    log_class[at : at + STEP] = class_log_probabilities(model.weights, rows[:, at : at + STEP])[np.arange(len(wanted)), wanted]
                starts = np.cumsum(lengths) - lengths
                yield pd.DataFrame({
                    "doc_id": row.doc_ids,
                    "held_out": row.held_out,
                    "n_tokens": lengths,
                    "n_known": np.add.reduceat((times > 0)[codes].astype(np.int64), starts),
                    "train_tokens": int(tokens),
                    "base_score": np.add.reduceat(base[codes], starts),
                    "score": np.add.reduceat((log_class + share[codes]) / np.log(10), starts),
                })

    known = words.select("block", "place", "words").join(counts.select("words", F.col("times").alias("known_times")), "words")
    known = known.groupBy("block").agg(F.collect_list(F.struct("place", "known_times")).alias("known"))  # one entry per word of the block
    parts = blocks.select("block", "doc_ids", "held_out", "lengths", "codes", "kinds").join(known, "block", "left")
    parts = parts.select("*", *(F.coalesce(f"known.{c}", F.array()).alias(a) for c, a in (("place", "places"), ("known_times", "known_times")))).drop("known")
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return parts.mapInPandas(each, schema)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document scored by a model of four fifths of them, the rest being held out by a checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score(read_table(spark, tables_dir, "documents").select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")))
