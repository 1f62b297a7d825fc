"""Near-duplicate documents by SimHash fingerprints compared exactly, tile against tile.

Distinct fingerprints are laid out in tiles by population count. Two fingerprints
within a radius of r bits have population counts at most r apart, so tile pairs
further apart are never formed. Within a pair of tiles the same holds for each
16-bit quarter: rows are sorted by the population counts of their quarters and
runs whose counts differ by more than the radius in total are skipped. What is
left is compared with numpy exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.llm.components import connected_components, join_roots
from cinefold.llm.staging import one_row_each, read_table, staged

TILE_ROWS = 1 << 17
CELLS = 1 << 22
_LOW_BITS = np.uint64(0x0101010101010101)


def simhash(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """The 64-bit fingerprint of one text; see :func:`fingerprints`."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), np.uint64)
    ones = np.zeros((8, 8), np.int64)  # bit within a byte, byte
    starts = np.arange(0, len(hashes), 255)  # sums of 255 single bits fit in a byte
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LOW_BITS, starts)
        ones[bit] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits((2 * ones > len(hashes)).T, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint) of every document, the fingerprint as a signed 64-bit integer.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A bit
    is 1 if it is set in over half of the hashes of all word shingles, repeats
    included. Shorter texts are one shingle; null and empty texts have fingerprint 0.
    """

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.fromiter((simhash(t, shingle_words, seed) for t in batch["text"]), np.uint64, len(batch))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": prints.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(each, "doc_id long, fingerprint long")


def close_rows(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of ``a`` and ``b`` (uint64) at most ``radius`` bits apart, in pieces of bounded size."""
    quarters_a, quarters_b = (np.bitwise_count(x.view(np.uint16).reshape(-1, 4)).astype(np.int16) for x in (a, b))
    runs_a, run_of_a = np.unique(quarters_a, axis=0, return_inverse=True)
    runs_b, run_of_b = np.unique(quarters_b, axis=0, return_inverse=True)
    run_of_a, run_of_b = run_of_a.ravel(), run_of_b.ravel()
    order = np.argsort(run_of_a, kind="stable")
    ends = np.cumsum(np.bincount(run_of_a, minlength=len(runs_a)))
    for run, counts in enumerate(runs_a):
        near = np.abs(runs_b - counts).sum(axis=1) <= radius
        columns = np.flatnonzero(near[run_of_b])
        if not len(columns):
            continue
        rows = order[ends[run - 1] if run else 0 : ends[run]]
        step = max(1, CELLS // len(columns))
        for at in range(0, len(rows), step):
            part = rows[at : at + step]
            i, j = np.nonzero(np.bitwise_count(a[part][:, None] ^ b[columns][None, :]) <= radius)
            yield part[i], columns[j]


def links(prints: DataFrame, radius: int = 4, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (u, v) that join all fingerprints within ``radius`` bits of each other.

    ``prints`` has one row per distinct fingerprint (fingerprint, node). Every pair
    of tiles is compared in full; each comparison returns a spanning forest of the
    links it found, so a dense group gives a row per member, not one per pair.
    """
    prints = prints.withColumn("p", F.bit_count("fingerprint"))
    sizes = {row["p"]: row["count"] for row in prints.groupBy("p").count().collect()}  # 65 rows at most
    tiles = F.array(*(F.lit(-(-sizes.get(p, 0) // tile_rows)) for p in range(65)))
    own, other = F.struct("p", "i"), F.struct(F.col("q").alias("p"), F.col("j").alias("i"))
    placed = (
        prints.withColumn("i", F.pmod(F.xxhash64("fingerprint"), tiles[F.col("p")]).cast("int"))
        .withColumn("q", F.explode(F.sequence(F.greatest(F.col("p") - radius, F.lit(0)), F.least(F.col("p") + radius, F.lit(64)))))
        .where(tiles[F.col("q")] > 0)
        .withColumn("j", F.explode(F.sequence(F.lit(0), tiles[F.col("q")] - 1)))
        .select("fingerprint", "node", (own <= other).alias("first"), F.least(own, other).alias("a"), F.greatest(own, other).alias("b"))
    )

    def compare(_key: tuple, tile_pair: pd.DataFrame) -> pd.DataFrame:
        tile_pair = tile_pair.sort_values("first", ascending=False)
        values = tile_pair["fingerprint"].to_numpy(np.int64).view(np.uint64)
        nodes = tile_pair["node"].to_numpy(np.int64)
        n = int(tile_pair["first"].sum())
        start = 0 if n == len(values) else n  # a tile is also compared with itself
        root = np.arange(len(values))
        for i, j in close_rows(values[:n], values[start:], radius):
            root = join_roots(root, i, j + start)
        linked = np.flatnonzero(root != np.arange(len(values)))
        return pd.DataFrame({"u": nodes[linked], "v": nodes[root[linked]]})

    return placed.groupBy("a", "b").applyInPandas(compare, "u long, v long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4, seed: int = 42) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns one row per input row: doc_id, fingerprint (16 lowercase hex digits) and
    component_id, the smallest doc_id reachable, itself included. A row without a
    doc_id gets its fingerprint but links nothing unless another row shares that
    fingerprint; its component_id is then that row's, else null.
    """
    prints = staged(fingerprints(docs, shingle_words, seed), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = connected_components(links(distinct.where("node is not null"), radius))
    classes = distinct.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(staged(classes, "fingerprint-classes"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint over 4-word shingles and its group at 4 bits or fewer."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def drop_near_copies(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one row, that with the smallest doc_id, of each near-duplicate group; doc_ids may repeat or be null."""

    def grouped(rows: DataFrame) -> DataFrame:
        return near_duplicates(rows, shingle_words, radius).withColumnRenamed("component_id", "group")

    return one_row_each(docs, grouped, "near-texts")
