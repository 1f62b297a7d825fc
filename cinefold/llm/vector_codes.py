"""Vectors compressed to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are trained on all vectors. After the first round most parts keep their
entry, and distance bounds tell which. For every part the closest entries are stored
with lower bounds on their distances, in order, and one outer bound on all others.
When entries move, the bounds shrink by as much; a part whose own distance is still
below them all is settled. The others are compared with their stored entries, and only
if the outer bound is reached too, with the whole codebook. Distances are computed on
integers, so equal distances are seen as equal and results do not depend on rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.llm.staging import Stage, read_table, staged

PARTS = 4
ENTRIES = 256
SCALE = 1024
LARGEST = 10_000  # sums of squares of scaled components stay exact up to here
FIRST_STORED, FEWEST_STORED, MOST_STORED = 8, 2, 16
LOWER = 1 - 1e-6  # keeps bounds lower bounds when they are rounded


def kept_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """id, label and ``x``, the integers floor(1024 * component) as 32-bit values; rows without a whole, finite vector go."""
    unusable = F.exists(vector, lambda v: F.coalesce(F.isnan(v) | (F.abs(v) == float("inf")), F.lit(True)))
    rows = vectors.select("vec_id", "label", F.col(vector).cast("array<double>").alias("x")).where(F.col(vector).isNotNull() & ~unusable)

    def scaled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for x in batch["x"]:
                if len(x) % PARTS or (len(x) and np.abs(x).max() > LARGEST):
                    raise ValueError(f"vectors need components up to {LARGEST} and a length that {PARTS} divides")
            yield batch.assign(x=[np.floor(x * SCALE).astype("<i4").tobytes() for x in batch["x"]])

    return rows.mapInPandas(scaled, rows.select("vec_id", "label", F.lit(b"").alias("x")).schema)


def matrix(column: pd.Series, kind: str) -> np.ndarray:
    """Binary values of equal length as the rows of an array."""
    return np.frombuffer(b"".join(column), kind).reshape(len(column), -1)


def nearest(x: np.ndarray, book: np.ndarray, stored: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Compare with the whole book: squared distance of the nearest entry, the ``stored`` closest, their distances, the next distance."""
    squares = np.maximum((x * x).sum(1)[:, None] - 2 * (x @ book.T) + (book * book).sum(1), 0)
    best = squares.argmin(1)  # the lower index of equal ones
    error = squares[np.arange(len(x)), best]
    squares[np.arange(len(x)), best] = -1
    if len(book) <= stored:
        close, outer = np.tile(np.arange(len(book)), (len(x), 1)), np.full(len(x), np.inf)
    else:
        close = np.argpartition(squares, stored, axis=1)[:, : stored + 1]
        outer = np.sqrt(np.take_along_axis(squares, close[:, stored:], 1)[:, 0])
        close = close[:, :stored]
    order = np.take_along_axis(squares, close, 1)
    by_distance = order.argsort(1, kind="stable")
    close, order = np.take_along_axis(close, by_distance, 1), np.take_along_axis(order, by_distance, 1)
    order[:, 0] = error
    return error, close, np.sqrt(order), outer


def resize(close: np.ndarray, low: np.ndarray, outer: np.ndarray, stored: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Store more or fewer entries: those dropped fall under the outer bound, new places repeat the first entry."""
    if stored < close.shape[1]:
        return close[:, :stored], low[:, :stored], np.minimum(outer, low[:, stored:].min(1))
    more = stored - close.shape[1]
    return np.c_[close, np.repeat(close[:, :1], more, 1)], np.c_[low, np.full((len(low), more), np.inf)], outer


def reassign(
    x: np.ndarray, book: np.ndarray, moved: np.ndarray, close: np.ndarray, low: np.ndarray, outer: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entries of ``x`` after the entries ``moved`` by these distances.

    ``close`` holds each row's entry first. Returns the squared distance, new bounds, and
    how many stored entries were needed (one more than all for a full comparison).
    """
    close, depth = close.copy(), np.ones(len(x), np.int64)
    low, outer = np.maximum(low - moved[close], 0) * LOWER, np.maximum(outer - moved.max(), 0) * LOWER
    error = ((x - book[close[:, 0]]) ** 2).sum(1)
    others = np.minimum(low[:, 1:].min(1, initial=np.inf), outer)
    unsure = np.flatnonzero(np.sqrt(error) >= others)
    if len(unsure):
        rows = np.arange(len(unsure))
        squares = np.stack([((x[unsure] - book[entry]) ** 2).sum(1) for entry in close[unsure].T], 1)
        order = np.lexsort((close[unsure], squares), axis=1)
        depth[unsure] = order[:, 0] + 1
        close[unsure] = np.take_along_axis(close[unsure], order, 1)
        squares = np.take_along_axis(squares, order, 1)
        error[unsure], low[unsure] = squares[:, 0], np.sqrt(squares)
        far = unsure[np.sqrt(squares[rows, 0]) >= outer[unsure]]
        if len(far):
            stored = close.shape[1]
            error[far], found, distances, outer[far] = nearest(x[far], book, stored)
            close[far], low[far], _ = resize(found, distances, outer[far], stored)
            depth[far] = stored + 1
    return error, close, low, outer, depth


def assign(state: DataFrame, books: np.ndarray, moved: np.ndarray | None, before: int, stored: int) -> DataFrame:
    """Give each part of ``state`` its nearest entry; ``before`` entries are stored in it, ``stored`` in the result.

    Returns vec_id, label, x, code (one byte a part), error, depth (stored entries needed,
    one byte a part), close, low and outer.
    """
    shared = state.sparkSession.sparkContext.broadcast((books, moved))
    schema = "x binary, code binary, error long, depth binary, close binary, low binary, outer binary"

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        books, moved = shared.value
        for batch in batches:
            if not len(batch):
                continue
            n = len(batch)
            x = matrix(batch["x"], "<i4").reshape(n, PARTS, -1).astype(np.float64)
            if moved is not None:
                close_before = matrix(batch["close"], np.uint8).reshape(n, PARTS, before)
                low_before = matrix(batch["low"], "<f4").reshape(n, PARTS, before).astype(np.float64)
                outer_before = matrix(batch["outer"], "<f4").astype(np.float64)
            errors, close = np.zeros(n, np.int64), np.zeros((n, PARTS, stored), np.uint8)
            low, outer, depth = np.zeros((n, PARTS, stored), "<f4"), np.zeros((n, PARTS), "<f4"), np.zeros((n, PARTS), np.uint8)
            for part in range(PARTS):
                if moved is None:
                    error, *found = nearest(x[:, part], books[part], stored)
                else:
                    bounds = close_before[:, part].astype(np.int64), low_before[:, part], outer_before[:, part]
                    error, *found, depth[:, part] = reassign(x[:, part], books[part], moved[part], *bounds)
                errors += error.astype(np.int64)
                close[:, part], distances, beyond = resize(*found, stored)
                low[:, part], outer[:, part] = distances * LOWER, beyond * LOWER
            yield pd.DataFrame({
                "vec_id": batch["vec_id"].to_numpy(), "label": batch["label"].to_numpy(), "x": batch["x"].to_numpy(),
                "code": [row.tobytes() for row in close[:, :, 0]], "error": errors, "depth": [row.tobytes() for row in depth],
                "close": [row.tobytes() for row in close], "low": [row.tobytes() for row in low], "outer": [row.tobytes() for row in outer],
            })

    kept = state.select("vec_id", "label").schema.simpleString()[7:-1]
    return state.mapInPandas(each, f"{kept}, {schema}")


def part_sums(state: DataFrame, width: int) -> DataFrame:
    """Per part position and entry the number of its vector parts and their componentwise sums (s0, s1, ...)."""
    names = [f"s{i}" for i in range(width)]

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros((PARTS * ENTRIES, width), np.int64), np.zeros(PARTS * ENTRIES, np.int64)
        for batch in batches:
            if not len(batch):
                continue
            entry = (matrix(batch["code"], np.uint8).astype(np.int64) + np.arange(PARTS) * ENTRIES).ravel()
            x, order = matrix(batch["x"], "<i4").reshape(-1, width), entry.argsort(kind="stable")
            starts = np.flatnonzero(np.diff(entry[order], prepend=-1))
            sums[entry[order][starts]] += np.add.reduceat(x[order], starts, dtype=np.int64)
            counts += np.bincount(entry, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pd.DataFrame(sums[used], columns=names).assign(part=used // ENTRIES, entry=used % ENTRIES, n=counts[used])

    partial = state.select("code", "x").mapInPandas(each, ", ".join(f"{name} long" for name in [*names, "part", "entry", "n"]))
    return partial.groupBy("part", "entry").agg(*(F.sum(name).alias(name) for name in ["n", *names]))


def next_stored(state: DataFrame, stored: int) -> int:
    """How many entries to store: what 99 of 100 parts needed, or twice as many where many needed a full comparison."""
    depths = F.explode(F.transform(F.sequence(F.lit(1), F.lit(PARTS)), lambda i: F.ascii(F.substring("depth", i, F.lit(1)).cast("string"))))
    counts = {row["depth"]: row["count"] for row in state.select(depths.alias("depth")).groupBy("depth").count().collect()}
    total = sum(counts.values())
    if counts.get(stored + 1, 0) > total / 10:
        return min(2 * stored, MOST_STORED)
    needed = next(d for d in range(1, stored + 2) if sum(n for depth, n in counts.items() if depth <= d) >= 0.99 * total)
    return min(max(needed, FEWEST_STORED), stored)


def compress(vectors: DataFrame, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks (part, entry, component) they refer to.

    ``vectors`` has vec_id, label and embedding; other columns are ignored. The codebooks
    start as the parts of the vectors with the 256 smallest ids (all, if fewer; null ids
    last, equal ids in order of their vectors). Each round assigns every part to its
    nearest entry, the lower index among equals, and moves each used entry to the floor of
    its parts' mean. Rows whose vector is null or holds a null or non-finite component
    are left out. Returns vec_id, label, code (one byte a part) and error, the squared
    distance of the vector to its code.
    """
    stage = Stage(kept_vectors(vectors), "vectors")
    first = stage.rows.orderBy(F.col("vec_id").asc_nulls_last(), "x").limit(ENTRIES).select("x").toPandas()["x"]
    if not len(first):
        return stage.rows.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((PARTS, 0, 0))
    books = matrix(first, "<i4").reshape(len(first), PARTS, -1).transpose(1, 0, 2).astype(np.float64)
    moved, before, stored = None, 0, FIRST_STORED
    for _ in range(rounds):
        state = Stage(assign(stage.rows, books, moved, before, stored), "vector-bounds")
        stage.discard()
        stage, old = state, books.copy()
        for row in part_sums(stage.rows, books.shape[2]).collect():  # at most one row an entry
            books[row["part"], row["entry"]] = [total // row["n"] for total in row[3:]]
        before, stored = stored, stored if moved is None else next_stored(stage.rows, before)
        moved = np.sqrt(((books - old) ** 2).sum(2)) * (1 + 1e-9)
    codes = staged(assign(stage.rows, books, moved, before, stored).select("vec_id", "label", "code", "error"), "vector-codes")
    stage.discard()
    return codes, books


def books_digest(books: np.ndarray) -> str:
    """SHA-256 (lowercase hex) of all components by part, entry and place, as decimals between commas."""
    return sha256(",".join(map(str, books.astype(np.int64).ravel().tolist())).encode()).hexdigest()


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every vector, its error and that of all vectors with its label."""
    codes, books = compress(read_table(spark, tables_dir, "embeddings"))
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256")
    )
