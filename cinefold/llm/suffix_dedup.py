"""Passages that repeat across documents, found with a sparse suffix array.

Of every 50 words in a row, the 16 with the smallest hash are the seed, and the
suffix that begins there is kept; copies of a passage keep the same suffixes. Where
a seed occurs in more than one document, its suffixes are sorted together with the
words before them, and each is compared with its neighbours: the match is extended
word by word to the right and to the left.

Two suffixes with a common seed are settled by that. Of three or more, one further
away may match more words to the left than a neighbour does. The runs of 50 words
for which that is possible are compared by hash with those of all other suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinefold.llm.staging import read_table, small_batches, staged

SEED_WORDS = 16
CHARS_AT_ONCE = 2_000_000
ROWS_AT_ONCE = 50_000


def hashed_texts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Rows with a text, a few at a time: the rows, how many words each has, and the hashes of all their words."""
    for batch in small_batches(batches):
        part = np.cumsum(batch["text"].str.len().fillna(0)) // CHARS_AT_ONCE
        for _, rows in batch.groupby(part.to_numpy()):
            words = [(text or "").encode("utf-8", "replace").split() for text in rows["text"]]
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            yield rows, lengths, np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words)), np.uint64, lengths.sum())


def mixed(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)


def kept_suffixes(hashes: np.ndarray, lengths: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where the kept suffixes begin, their seeds, and the first and the last run of ``least_words`` words that each was kept for.

    ``hashes`` are the words of several texts of the given lengths; no run reaches from one text into the next.
    """
    if len(hashes) < least_words:
        return (np.empty(0, np.int64),) * 4
    covered = 1
    while covered < SEED_WORDS:
        step = min(covered, SEED_WORDS - covered)
        hashes = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + (hashes[step:] ^ (hashes[step:] >> np.uint64(29)))
        covered += step
    seeds = mixed(hashes)
    least, place, covered, width = seeds, np.arange(len(seeds)), 1, least_words - SEED_WORDS + 1
    while covered < width:
        step = min(covered, width - covered)
        place = np.where(least[step:] < least[:-step], place[step:], place[:-step])
        least = np.minimum(least[step:], least[:-step])
        covered += step
    text = np.repeat(np.arange(len(lengths)), lengths)
    runs = np.flatnonzero(text[: len(place)] == text[least_words - 1 :])
    place = place[runs]
    opens = np.flatnonzero(np.diff(place, prepend=-1))
    first, last = runs[opens], runs[np.r_[opens[1:], len(runs)] - 1] if len(runs) else runs
    return place[opens], seeds[place[opens]], first, last


def surroundings(hashes: np.ndarray, at: np.ndarray, first: np.ndarray, last: np.ndarray, least_words: int) -> np.ndarray:
    """A row per suffix: the words after its seed, then those before it backwards, as far as its runs reach and 0 beyond."""
    reach = least_words - SEED_WORDS
    words = np.r_[np.zeros(reach, np.uint32), (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1), np.zeros(reach, np.uint32)]
    steps = np.arange(reach)
    after = words[at[:, None] + least_words + steps] * (steps < (last + reach - at)[:, None])
    before = words[at[:, None] + reach - 1 - steps] * (steps < (at - first)[:, None])
    return np.concatenate([after, before], axis=1).astype("<u4")


def with_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted rows in parts, each with the two rows before and after it; the task's first and last row stand for those in other tasks."""
    carried = None
    for batch in batches:
        if len(batch):
            carried = pd.concat([batch[:1]] * 2 if carried is None else [carried]).iloc[-4:]
            rows = pd.concat([carried, batch])
            yield rows
            carried = rows[-4:]
    if carried is not None:
        yield pd.concat([carried, carried[-1:], carried[-1:]])


def common_words(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words two rows of words have in common at their start."""
    differs = np.column_stack([(a != b) | (a == 0), np.ones(len(a), bool)])
    return differs.argmax(axis=1)


def extend_matches(rows: pd.DataFrame, reach: int) -> pd.DataFrame:
    """Compare sorted suffixes with their neighbours; all but the two rows at either end are judged.

    A run is known by how many words it begins before the seed. Returns suffix, low and
    high (a range of runs), first_id and last_id (the documents known to hold them) and,
    for single runs that other suffixes may hold too, a hash of their words.
    """
    words = np.frombuffer(b"".join(rows["words"]), "<u4").reshape(len(rows), 2 * reach)
    seed, suffix, first_id, last_id = (rows[c].to_numpy() for c in ("seed", "suffix", "first_id", "last_id"))
    after, before = words[:, :reach], words[:, reach:]
    low, high = reach - (after != 0).sum(axis=1), (before != 0).sum(axis=1)
    same = seed[1:] == seed[:-1]
    right = np.where(same, common_words(after[1:], after[:-1]), -1)
    left = common_words(before[1:], before[:-1])

    i = np.arange(2, len(rows) - 2)
    with_last, with_next = same[i - 1], same[i]
    pair_next = with_next & ~with_last & ~same[i + 1]
    pair = pair_next | (with_last & ~with_next & ~same[i - 2])
    link = np.where(pair_next, i, i - 1)  # between a suffix and the only other one with its seed
    other = np.where(pair_next, i + 1, i - 1)
    low, high = low[i], high[i]
    own_first, own_last = first_id[i], last_id[i]

    # Runs from shared_low to shared_high are also in a neighbour, or may be in suffixes beyond it.
    shared_low = np.maximum(low, reach - np.where(pair, right[link], np.maximum(right[i - 1], right[i])))
    shared_high = np.where(pair, np.minimum(high, left[link]), high)
    none = shared_low > shared_high
    shared_low, shared_high = np.where(none, high + 1, shared_low), np.where(none, high, shared_high)
    both = pair & ~none
    ranges = [
        (both, shared_low, shared_high, np.minimum(own_first, first_id[other]), np.maximum(own_last, last_id[other])),
        (low < shared_low, low, shared_low - 1, own_first, own_last),
        (high > shared_high, shared_high + 1, high, own_first, own_last),
    ]
    parts = [pd.DataFrame({"suffix": suffix[i][m], "low": a[m], "high": b[m], "first_id": c[m], "last_id": d[m]}) for m, a, b, c, d in ranges]
    settled = pd.concat(parts)
    settled = settled[settled["first_id"] < settled["last_id"]].assign(run=None)

    unsure = np.flatnonzero(~pair & ~none)
    times = (shared_high - shared_low + 1)[unsure]
    row = np.repeat(unsure, times)
    begins = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times) + shared_low[row]
    factors = np.random.default_rng(1).integers(1, 2**63, 2 * reach, np.uint64) | np.uint64(1)
    sums = [np.cumsum(np.column_stack([np.zeros(len(unsure), np.uint64), side[i[unsure]] * f]), axis=1) for side, f in ((after, factors[:reach]), (before, factors[reach:]))]
    at = np.repeat(np.arange(len(unsure)), times)
    run = sums[0][at, reach - begins] + sums[1][at, begins] + seed[i[row]].view(np.uint64) + begins.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    open_runs = pd.DataFrame({"suffix": suffix[i[row]], "low": begins, "high": begins, "first_id": own_first[row], "last_id": own_last[row], "run": mixed(run)})
    return pd.concat([settled.astype({"run": "Int64"}), open_runs.astype({"run": "Int64"})])


def repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Passages of at least ``least_words`` words that a document shares with another one.

    Returns one row per passage: doc_id, start_word, n_words and first_doc_id, the
    smallest doc_id that holds each ``least_words`` words of it; passages with
    another first document than their own are copies. Matches of a document with
    the same first document are joined where they follow each other word by word;
    others are rows of their own and may overlap. Words are runs of anything but
    ASCII white space. Texts shorter than a passage, null texts and rows without a
    doc_id have none. Rows with the same doc_id count as one document. Words are
    compared by hash.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    reach = least_words - SEED_WORDS

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, lengths, hashes in hashed_texts(batches):
            at, seed, _, _ = kept_suffixes(hashes, lengths, least_words)
            by_text = np.split(seed, np.searchsorted(at, np.cumsum(lengths)[:-1]))
            yield pd.DataFrame({"doc_id": rows["doc_id"], "seed": list(map(np.unique, by_text))})

    seeds = staged(docs.mapInPandas(sample, "doc_id long, seed array<long>"), "seeds").select("doc_id", F.explode("seed").alias("seed"))
    repeated = seeds.groupBy("seed").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    repeated = staged(repeated.where("first_id < last_id").select("seed"), "repeated-seeds")
    shared = staged(seeds.join(repeated, "seed").groupBy("doc_id").agg(F.collect_set("seed").alias("seeds")), "document-seeds")

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, lengths, hashes in hashed_texts(batches):
            kept = kept_suffixes(hashes, lengths, least_words)
            chosen = np.flatnonzero(np.isin(kept[1], np.concatenate(rows["seeds"].to_list())))
            ends = np.cumsum(lengths)
            for part in range(0, len(chosen), ROWS_AT_ONCE):
                at, seed, first, last = (k[chosen[part : part + ROWS_AT_ONCE]] for k in kept)
                words = surroundings(hashes, at, first, last, least_words)
                text = np.searchsorted(ends, at, "right")
                again = (np.diff(at) == 1) & (np.diff(seed) == 0) & (np.diff(text) == 0)
                again[again] = (words[1:][again] == words[:-1][again]).all(axis=1)
                opens = np.flatnonzero(np.r_[True, ~again])  # one word over and over is one row
                contexts = [row.tobytes() for row in words[opens]]
                yield pd.DataFrame({
                    "suffix": np.fromiter(map(xxhash.xxh64_intdigest, contexts, seed[opens].view(np.uint64).tolist()), np.uint64, len(opens)).view(np.int64),
                    "doc_id": rows["doc_id"].to_numpy()[text[opens]],
                    "at": (at - (ends - lengths)[text])[opens],
                    "more": np.diff(np.r_[opens, len(words)]) - 1,
                    "seed": seed[opens],
                    "words": contexts,
                })

    kept = staged(docs.join(shared, "doc_id").mapInPandas(suffixes, "suffix long, doc_id long, at int, more int, seed long, words binary"), "suffixes")
    distinct = kept.groupBy("suffix", "seed", "words").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in with_neighbours(batches):
            yield extend_matches(rows, reach)

    array = staged(distinct, "distinct-suffixes").repartitionByRange("seed", "words").sortWithinPartitions("seed", "words")
    matches = staged(array.mapInPandas(compare, "suffix long, low int, high int, first_id long, last_id long, run long"), "matches")
    unsure = matches.where("run is not null")
    firsts = unsure.groupBy("run").agg(F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id")).where("first_id < last_id")
    found = unsure.select("suffix", "low", "run").join(staged(firsts.select("run", "first_id"), "repeated-runs"), "run")
    place = F.row_number().over(Window.partitionBy("suffix", "first_id").orderBy("low"))
    found = found.withColumn("island", F.col("low") - place).groupBy("suffix", "first_id", "island").agg(F.min("low").alias("low"), F.max("low").alias("high"))
    spans = matches.where("run is null").select("suffix", "low", "high", "first_id").union(found.select("suffix", "low", "high", "first_id"))

    spans = kept.select("suffix", "doc_id", "at", "more").join(staged(spans, "extended-matches"), "suffix")
    spans = spans.select("doc_id", "first_id", (F.col("at") - F.col("high")).alias("start"), (F.col("at") + F.col("more") - F.col("low")).alias("last"))
    earlier = Window.partitionBy("doc_id", "first_id").orderBy("start", "last")
    opens = F.coalesce(F.col("start") > F.max("last").over(earlier.rowsBetween(Window.unboundedPreceding, -1)) + 1, F.lit(True))
    return (
        spans.withColumn("opens", opens.cast("int"))
        .withColumn("passage", F.sum("opens").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "first_id", "passage")
        .agg(F.min("start").alias("start_word"), (F.max("last") + least_words - F.min("start")).alias("n_words"))
        .select("doc_id", "start_word", "n_words", F.col("first_id").alias("first_doc_id"))
    )


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of 50 words or more that a document shares with another."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
