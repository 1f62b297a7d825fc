"""Exact top-k movies per user by factor dot product, computed block against block.

Scoring every user against every movie is inherent to an exact top-k, but
emitting one row per (user, movie) pair is not. Users and movies are grouped
into bounded blocks (a few thousand vectors each); every (user block, movie
block) pair meets in one task, where a single matrix product scores it and
only each user's best ``k`` leave the task, or the few of them that a list
needs. Movies with vectors too short to reach a user's k-th score are not scored.
With one movie block the task output is final; with several, a per-user window
merges the block winners (Spark limits each window group map-side before the shuffle).

The movie blocks are broadcast only when the whole movie factor table is
below a byte bound that is checked first; beyond it the join is a shuffle on
(movie block, salt), so a cluster of any size gets enough tasks.

Ranking is by score descending, then movie_id ascending. Scores are dot
products rounded to FLOAT, as stored.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinefold.operators import diversity
from cinefold.operators.diversity import diverse_list

# The scoring kernels run inside Python workers; shipping them by value means
# executors need only numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(diversity)

OUTPUT_SCHEMA = (
    "user_id BIGINT, movie_id BIGINT, score FLOAT, pool_rank INT, titled BOOLEAN, titled_rank INT"
)


@dataclass(frozen=True)
class BlockPlan:
    """How the scoring is blocked; derived from row counts that are checked first."""

    user_blocks: int
    movie_blocks: int
    broadcast_movies: bool
    salts: int


def plan_blocks(spark, n_users: int, n_movies: int, rank: int, *, user_block_rows: int = 65536,
                movie_block_rows: int | None = None, movie_block_bytes: int = 64 * 1024 * 1024,
                broadcast_bytes: int = 256 * 1024 * 1024, min_user_blocks: int | None = None) -> BlockPlan:
    """Block counts from checked row counts.

    Every (user block, movie block) pair ships both blocks to one Python task,
    so the bytes moved are about users x movies x rank x 4 x (1/user block +
    1/movie block): blocks must be large. Movie blocks hold up to
    ``movie_block_bytes`` of vectors (one block for most catalogues); user
    blocks up to ``user_block_rows`` users, but at least as many blocks as the
    session has shuffle partitions, so small inputs still use every core.
    """
    row_bytes = 4 * rank + 24
    if movie_block_rows is None:
        movie_block_rows = max(1, movie_block_bytes // row_bytes)
    movie_blocks = max(1, math.ceil(n_movies / movie_block_rows))
    broadcast_movies = n_movies * row_bytes <= broadcast_bytes
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    floor_blocks = partitions if min_user_blocks is None else min_user_blocks
    user_blocks = max(1, math.ceil(n_users / user_block_rows), min(floor_blocks, max(n_users, 1)))
    salts = 1 if broadcast_movies else max(1, min(user_blocks, partitions // movie_blocks))
    return BlockPlan(user_blocks, movie_blocks, broadcast_movies, salts)


def _user_blocks(users: DataFrame, n_blocks: int, with_seen: bool) -> DataFrame:
    fields = [F.col("user_id"), F.col("features")] + ([F.col("seen")] if with_seen else [])
    # An explicit number of partitions is kept: joined, each of these small blocks carries all movies of a movie block.
    blocks = (
        users.withColumn("ub", F.pmod(F.xxhash64("user_id"), F.lit(n_blocks)).cast("int"))
        .repartition(n_blocks, "ub")
        .groupBy("ub")
        .agg(F.collect_list(F.struct(*fields)).alias("items"))
    )
    cols = [
        "ub",
        F.col("items.user_id").alias("uids"),
        F.flatten(F.col("items.features")).alias("ufeats"),
    ]
    if with_seen:
        cols.append(F.col("items.seen").alias("seen"))
    return blocks.select(*cols)


def _movie_blocks(movies: DataFrame, n_blocks: int) -> DataFrame:
    blocks = (
        movies.withColumn("mb", F.pmod(F.xxhash64("movie_id"), F.lit(n_blocks)).cast("int"))
        .groupBy("mb")
        .agg(F.array_sort(F.collect_list(F.struct("movie_id", "features", "titled"))).alias("items"))
    )
    return blocks.select(
        "mb",
        F.col("items.movie_id").alias("mids"),
        F.flatten(F.col("items.features")).alias("mfeats"),
        F.col("items.titled").alias("mtitled"),
    )


def best_columns(users: np.ndarray, movies: np.ndarray, k: int, floor: np.ndarray, mask=None,
                 tile_movies: int | None = None) -> tuple[np.ndarray, np.ndarray, int]:
    """Each user's best ``k`` rows of ``movies``, with their scores, and how many tiles were skipped.

    Movies are scored in tiles from the longest vector to the shortest. A score is at most
    the product of the two lengths, so a user is done with a tile once that product is below
    their k-th score so far; a tile no user needs is skipped. ``floor`` holds scores that a
    movie must reach to matter, per user, and is raised in place. ``mask(users, tile, scores)``
    may set scores to -inf. Places left empty have a score of -inf.
    """
    tile_movies = tile_movies or max(4096, 4 * k)
    lengths = np.sqrt((movies**2).sum(axis=1))
    user_lengths = np.sqrt((users**2).sum(axis=1)) * (1 + 1e-6)  # scores are rounded to 32 bits
    longest_first = np.argsort(-lengths, kind="stable")
    scores = np.full((len(users), k), -np.inf, np.float32)
    columns = np.full((len(users), k), len(movies), np.int64)
    skipped = 0
    for at in range(0, len(movies), tile_movies):
        tile = np.sort(longest_first[at:at + tile_movies])
        live = np.flatnonzero(~(user_lengths * lengths[tile].max() < floor))
        if not len(live):
            skipped += 1
            continue
        new = (users[live] @ movies[tile].T).astype(np.float32)
        if mask:
            mask(live, tile, new)
        reached = new >= np.maximum(floor[live], np.finfo(np.float32).min)[:, None]
        for i in np.flatnonzero(reached.any(axis=1)):
            user, found = live[i], np.flatnonzero(reached[i])
            if len(found) > k:
                kth = -np.partition(-new[i, found], k - 1)[k - 1]
                found = found[new[i, found] >= kth]
            values, places = new[i, found], tile[found]
            if columns[user, 0] < len(movies):
                values, places = np.concatenate([scores[user], values]), np.concatenate([columns[user], places])
                order = np.lexsort((places, -values))[:k]
            else:  # places are in ascending order
                order = np.argsort(-values, kind="stable")[:k]
            scores[user, :len(order)], columns[user, :len(order)] = values[order], places[order]
            floor[user] = max(floor[user], scores[user, -1])
    return columns, scores, skipped


def draw_keys(seed: int, user_ids: np.ndarray, movie_ids: np.ndarray) -> np.ndarray:
    """A pseudo-random number for each movie of each user (a row); those with the smallest are a uniform draw.

    Every step can be undone, so no two movies of a user have the same number.
    """
    odd = np.uint64(0xD6E8FEB86659FD93)
    keys = movie_ids.astype(np.uint64)
    for salt in (np.array([seed]).astype(np.uint64), user_ids.astype(np.uint64)[:, None]):
        keys = keys ^ (salt * odd + np.uint64(0x632BE59BD9B4E019))
        for _ in range(2):
            keys = (keys ^ (keys >> np.uint64(32))) * odd
    return (keys ^ (keys >> np.uint64(32))).view(np.int64)


@dataclass(frozen=True)
class Cut:
    """What leaves the scorer: the pool of ``k``, its first ``titled_top`` titled movies, or ``drawn`` of them by ``seed``.

    With ``unlike``, the weight of likeness, ``titled_top`` titled movies are a diverse list.
    """

    k: int
    titled_top: int | None = None
    drawn: int | None = None
    seed: int | None = None
    unlike: float | None = None

    @property
    def schema(self) -> str:
        if self.unlike is not None:
            return "user_id BIGINT, movie_id BIGINT, score FLOAT, titled_rank INT, likeness DOUBLE"
        return OUTPUT_SCHEMA if self.seed is None else OUTPUT_SCHEMA + ", draw BIGINT"


def _diverse_rows(uids: np.ndarray, mids: np.ndarray, movies: np.ndarray, columns: np.ndarray, scores: np.ndarray,
                  titled: np.ndarray, cut: Cut) -> Iterator[pd.DataFrame]:
    """A diverse list of each user's titled pool movies, for some users at a time."""
    for start in range(0, len(uids), 5000):
        parts = []
        for user in range(start, min(start + 5000, len(uids))):
            places = np.flatnonzero(titled[user])
            if not len(places):
                continue
            places = places[np.argsort(columns[user, places])]  # by movie_id, which decides ties
            chosen, likeness = diverse_list(scores[user, places].astype(np.float64), movies[columns[user, places]], cut.titled_top, cut.unlike)
            places = places[chosen]
            parts.append(pd.DataFrame({
                "user_id": uids[user], "movie_id": mids[columns[user, places]], "score": scores[user, places],
                "titled_rank": np.arange(1, len(places) + 1, dtype=np.int32), "likeness": likeness,
            }))
        if parts:
            yield pd.concat(parts)


def seen_places(movie_ids: np.ndarray, seen: list) -> tuple[np.ndarray, np.ndarray]:
    """Row in ``seen`` and place in ``movie_ids`` of each seen movie, so that no tile has to look for them again.

    ``seen`` has a list of movie ids, or None, per user. ``movie_ids`` ascend; an id that repeats is found at every place.
    """
    lists = [np.asarray([] if ids is None else ids, dtype=np.int64) for ids in seen]
    ids = np.concatenate([np.empty(0, np.int64), *lists])
    first = np.searchsorted(movie_ids, ids)
    found = np.searchsorted(movie_ids, ids, side="right") - first
    users = np.repeat(np.arange(len(lists)), [len(ids) for ids in lists])
    step = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
    return np.repeat(users, found), np.repeat(first, found) + step


def _score_pair(row, cut: Cut, floor: np.ndarray) -> Iterator[pd.DataFrame]:
    """Winners of one user block in one movie block, some users at a time; ``floor`` is raised for the next movie block."""
    mids = np.asarray(row.mids, dtype=np.int64)
    uids = np.asarray(row.uids, dtype=np.int64)
    if len(mids) == 0 or len(uids) == 0:
        return
    rank = len(row.mfeats) // len(mids)
    movies = np.asarray(row.mfeats, dtype=np.float64).reshape(len(mids), rank)
    users = np.asarray(row.ufeats, dtype=np.float64).reshape(len(uids), rank)
    titled = np.asarray(row.mtitled, dtype=bool)
    seen_lists = getattr(row, "seen", None)
    k = min(cut.k, len(mids))
    chunk = max(1, 4_000_000 // (k + min(len(mids), max(4096, 4 * k))))
    for start in range(0, len(uids), chunk):

        if seen_lists is not None:
            seen_users, seen_columns = seen_places(mids, seen_lists[start:start + chunk])

        def leave_out_seen(live, tile, scores):
            rows, columns = np.full(chunk, -1), np.full(len(mids), -1)
            rows[live], columns[tile] = np.arange(len(live)), np.arange(len(tile))
            at, place = rows[seen_users], columns[seen_columns]
            scored = (at >= 0) & (place >= 0)
            scores[at[scored], place[scored]] = -np.inf

        part = floor[start:start + chunk]
        own = part.copy() if k == cut.k else np.full(len(part), -np.inf)  # fewer movies than k set no k-th score
        columns, scores, _ = best_columns(users[start:start + chunk], movies, k, own,
                                          leave_out_seen if seen_lists is not None else None)
        if k == cut.k:
            part[:] = own
        kept = np.isfinite(scores) & (scores >= part[:, None])
        columns[~kept] = 0
        flags = kept & titled[columns]
        if cut.unlike is not None:
            yield from _diverse_rows(uids[start:start + chunk], mids, movies, columns, scores, flags, cut)
            continue
        titled_rank = np.where(flags, np.cumsum(flags, axis=1), 0)
        draw = None if cut.seed is None else draw_keys(cut.seed, uids[start:start + chunk], mids[columns])
        if cut.titled_top is not None:
            kept = flags & (titled_rank <= cut.titled_top)
        elif cut.drawn is not None:
            order = np.argsort(np.where(flags, draw, np.iinfo(np.int64).max), axis=1)[:, :cut.drawn]
            np.put_along_axis(titled_rank, order, np.arange(1, order.shape[1] + 1)[None], axis=1)
            drawn = np.zeros_like(flags)
            np.put_along_axis(drawn, order, True, axis=1)
            kept = flags & drawn
        users_at, places = np.nonzero(kept)
        rows = {
            "user_id": uids[start + users_at],
            "movie_id": mids[columns[kept]],
            "score": scores[kept],
            "pool_rank": (places + 1).astype(np.int32),
            "titled": flags[kept],
            "titled_rank": titled_rank[kept].astype(np.int32),
        }
        yield pd.DataFrame(rows if draw is None else rows | {"draw": draw[kept]})


def _scorer(cut: Cut):
    def run(batches):
        block, floor = None, None
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                if row.ub != block:  # movie blocks of one user block follow each other where movies are broadcast
                    block, floor = row.ub, np.full(len(row.uids), -np.inf)
                yield from _score_pair(row, cut, floor)

    return run


def top_k_movies(users: DataFrame, movies: DataFrame, k: int, plan: BlockPlan, *,
                 titled_top: int | None = None, drawn: int | None = None, seed: int = 0, unlike: float | None = None) -> DataFrame:
    """Each user's best ``k`` movies (the pool), with pool_rank and titled_rank.

    ``users``: user_id, features[, seen (movie ids to leave out)].
    ``movies``: movie_id, features, titled (whether the catalogue carries it).
    With ``titled_top = n`` only the first ``n`` titled pool movies are returned. With
    ``drawn = n`` these are ``n`` titled pool movies drawn at random, and titled_rank is
    their order in the draw; a ``seed`` gives the same draw however the scoring is blocked.
    With ``unlike`` as well as ``titled_top``, for one movie block only, these are diverse
    lists with the likeness of each movie; see :func:`cinefold.operators.diversity.diverse_list`.
    """
    with_seen = "seen" in users.columns
    ublocks = _user_blocks(users, plan.user_blocks, with_seen)
    mblocks = _movie_blocks(movies, plan.movie_blocks)
    ublocks = ublocks.withColumn("mb", F.explode(F.sequence(F.lit(0), F.lit(plan.movie_blocks - 1))))
    if plan.broadcast_movies:
        pairs = ublocks.join(F.broadcast(mblocks), "mb")
    else:
        ublocks = ublocks.withColumn("salt", F.pmod(F.col("ub"), F.lit(plan.salts)))
        mblocks = mblocks.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(plan.salts - 1))))
        pairs = ublocks.join(mblocks, ["mb", "salt"])
    single = plan.movie_blocks == 1
    cut = Cut(k, titled_top if single else None, drawn if single else None, None if drawn is None else seed, unlike)
    scored = pairs.mapInPandas(_scorer(cut), cut.schema)
    if single:
        return scored
    by_score = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("movie_id"))
    pool = scored.withColumn("pool_rank", F.row_number().over(by_score)).where(F.col("pool_rank") <= k)
    order = by_score if drawn is None else Window.partitionBy("user_id").orderBy("draw", "movie_id")
    titled = pool.where("titled").withColumn("titled_rank", F.row_number().over(order))
    if (most := titled_top if drawn is None else drawn) is not None:
        return titled.where(F.col("titled_rank") <= most)
    untitled = pool.where(~F.col("titled")).withColumn("titled_rank", F.lit(0))
    return titled.unionByName(untitled)
