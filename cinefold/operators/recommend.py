"""Recommendation lists from a factor model: pools, titled lists, shuffled draws, requests.

Vocabulary used throughout:

* eligible user: has a factor vector and at least one ratings row;
* pool: a user's ``pool`` best-scoring movies of the movie factor table
  (score descending, then lower movie_id), already rated movies included;
* titled pool: pool movies the catalogue carries, cut *after* the pool;
* title: the smallest non-null title of the movie's catalogue rows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinefold.operators.catalogue import catalogue_dedup, resolve_names
from cinefold.operators.diversity import diverse_lists
from cinefold.operators.frames import distinct_pairs, side_by_side
from cinefold.operators.popular import popular_unseen
from cinefold.operators.topk import BlockPlan, plan_blocks, top_k_movies
from cinefold.workspace import checkpoint_root

LIST_COLUMNS = ["user_id", "position", "movie_id", "title", "predicted_rating"]
REQUEST_COLUMNS = ["request_id", "status", "user_id", "position", "movie_id", "title", "predicted_rating"]
STATUSES = ["unknown_user", "invalid_mode", "no_recommendations", "ok"]
MODES = ["0", "1"]


@dataclass
class Recommender:
    """A factor model plus the catalogue, ready to score any set of users."""

    ratings: DataFrame
    user_factors: DataFrame
    movie_factors: DataFrame
    movies: DataFrame
    user_block_rows: int = 65536
    movie_block_rows: int | None = None
    broadcast_bytes: int = 256 * 1024 * 1024
    seen_per_block: int = 4_000_000

    def __post_init__(self):
        self.user_factors = self.user_factors.select("user_id", "features")
        self.movie_factors = self.movie_factors.select("movie_id", "features")
        self._plan: BlockPlan | None = None

    # -- inputs -----------------------------------------------------------------------------
    def titles(self) -> DataFrame:
        return catalogue_dedup(self.movies).select("movie_id", "title")

    def eligible_users(self, users: DataFrame | None = None) -> DataFrame:
        """Factor vectors of users with at least one ratings row (optionally only ``users``)."""
        raters, vectors = self.ratings.select("user_id").where(F.col("user_id").isNotNull()), self.user_factors
        if users is not None:
            # Named users first: the history is then filtered in its scan instead of aggregated whole.
            named = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
            raters, vectors = raters.join(named, "user_id", "left_semi"), vectors.join(named, "user_id", "left_semi")
        # Distinct: each partition sends its distinct raters, not every rating row.
        return vectors.join(raters.distinct(), "user_id", "left_semi")

    def scored_movies(self) -> DataFrame:
        catalogued = self.movies.select("movie_id").distinct().withColumn("titled", F.lit(True))
        return (
            self.movie_factors.join(catalogued, "movie_id", "left")
            .select("movie_id", "features", F.coalesce("titled", F.lit(False)).alias("titled"))
        )

    def plan(self) -> BlockPlan:
        """Block sizes from the factor tables' row counts (the size check behind any broadcast)."""
        if self._plan is None:
            spark = self.movie_factors.sparkSession
            counts = self.movie_factors.agg(F.count(F.lit(1)), F.max(F.size("features"))).first()
            n_movies, rank = int(counts[0]), int(counts[1] or 0)
            n_users = self.user_factors.count()
            self._plan = plan_blocks(spark, n_users, n_movies, rank, user_block_rows=self.user_block_rows,
                                     movie_block_rows=self.movie_block_rows,
                                     broadcast_bytes=self.broadcast_bytes)
        return self._plan

    # -- pools and lists --------------------------------------------------------------------
    def pool(self, pool: int = 1000, users: DataFrame | None = None) -> DataFrame:
        """Every eligible user's pool: user_id, movie_id, score, pool_rank, titled, titled_rank."""
        return top_k_movies(self.eligible_users(users), self.scored_movies(), pool, self.plan())

    def candidate_pool(self, pool: int = 1000) -> DataFrame:
        return self.pool(pool).select("user_id", "pool_rank", "movie_id", "score")

    def titled_candidates(self, pool: int = 1000) -> DataFrame:
        titled = self.pool(pool).where("titled")
        return titled.join(self.titles(), "movie_id").select(
            "user_id", "pool_rank", "movie_id", "title", F.col("score").alias("predicted_rating")
        )

    def top_n(self, n: int = 30, pool: int = 1000, users: DataFrame | None = None,
              exclude_seen: bool = False) -> DataFrame:
        """The first ``n`` titled pool movies per eligible user, best first."""
        vectors, plan = self.eligible_users(users), self.plan()
        if exclude_seen:
            vectors = vectors.join(self.seen_movies(), "user_id", "left")
            # A block also carries its users' seen movies, of which there are no more than rating rows.
            plan = replace(plan, user_blocks=max(plan.user_blocks, -(-self.ratings.count() // self.seen_per_block)))
        best = top_k_movies(vectors, self.scored_movies(), pool, plan, titled_top=n)
        return self._titled_list(best, "titled_rank")

    def diverse_n(self, n: int = 30, pool: int = 1000, weight: float = 1.0) -> DataFrame:
        """``n`` titled pool movies per eligible user that score well without resembling those listed before them.

        The lists are made where the pools are scored, so ``n`` rows a user leave that
        task; only a catalogue of several movie blocks has its pools merged first.
        """
        if self.plan().movie_blocks > 1:
            titled = self.pool(pool).where("titled").select("user_id", "movie_id", "score")
            lists = diverse_lists(titled, self.movie_factors, n, weight)
        else:
            lists = top_k_movies(self.eligible_users(), self.scored_movies(), pool, self.plan(), titled_top=n, unlike=weight)
            lists = lists.withColumnRenamed("titled_rank", "position")
        return self._titled_list(lists, "position", "likeness")

    def shuffled_n(self, n: int = 30, pool: int = 1000, seed: int = 0,
                   users: DataFrame | None = None) -> DataFrame:
        """``min(n, size)`` movies drawn uniformly without replacement from each titled pool.

        The draw is made where the pool is scored, so ``n`` rows a user leave that
        task; it is repeatable per seed and different across seeds.
        """
        drawn = top_k_movies(self.eligible_users(users), self.scored_movies(), pool, self.plan(), drawn=n, seed=seed)
        return self._titled_list(drawn, "titled_rank")

    def seen_movies(self) -> DataFrame:
        """Per user, the movies of the factor table they have rated (any rating)."""
        pairs = (
            self.ratings.select("user_id", "movie_id")
            .where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
            .join(self.movie_factors.select("movie_id"), "movie_id", "left_semi")
        )
        # Repeats go once a user's movies are together, which spares the history a second shuffle.
        return pairs.groupBy("user_id").agg(F.array_distinct(F.collect_list("movie_id")).alias("seen"))

    def _titled_list(self, rows: DataFrame, position: str, *more: str) -> DataFrame:
        return rows.join(self.titles(), "movie_id").select(
            "user_id",
            F.col(position).cast("int").alias("position"),
            "movie_id",
            "title",
            F.col("score").alias("predicted_rating"),
            *more,
        )

    # -- requests -----------------------------------------------------------------------------
    def answer_requests(self, requests: DataFrame, users: DataFrame, n: int = 30, pool: int = 1000,
                        seed: int = 0) -> DataFrame:
        """Answer (name, mode) requests: up to ``n`` titled movies each, with a status.

        Status, first that applies: unknown_user, invalid_mode (mode not exactly
        '0' or '1'), no_recommendations (empty titled pool), ok. Mode '0' lists
        the titled pool best first; mode '1' draws from it per request. The
        requested users are scored once, and that single pool is joined to the
        requests once: a request whose user has no titled pool keeps one row
        with a NULL movie, which becomes its no_recommendations answer.
        """
        resolved, titled = self._resolved_with_pool(requests, users, pool)
        candidates = resolved.where(F.col("user_id").isNotNull() & F.col("mode").isin(*MODES)).alias("q")
        # Merged, as a pool has up to 1,000 rows a user: Spark underestimates the scorer's output and would broadcast it.
        pooled = titled.hint("merge").alias("p")
        # Best-first requests need only the first n titled movies; drawn ones the whole titled pool.
        on = (F.col("q.user_id") == F.col("p.user_id")) & (
            (F.col("q.mode") == "1") | (F.col("p.titled_rank") <= n))
        joined = candidates.join(pooled, on, "left").select(
            "q.request_id", "q.mode", "q.user_id", "p.movie_id", "p.score", "p.titled_rank")
        # One ordering serves both modes, so a plain row_number() <= n cut lets
        # Spark limit each request's rows before the shuffle.
        order = F.when(F.col("mode") == "0", F.col("titled_rank").cast("bigint")).otherwise(
            F.xxhash64(F.lit(seed), "request_id", "movie_id"))
        draw = Window.partitionBy("request_id").orderBy(order, F.col("movie_id"))
        ranked = joined.withColumn("position", F.row_number().over(draw)).where(F.col("position") <= n)
        listed = ranked.join(self.titles(), "movie_id", "left").select(
            "request_id",
            F.when(F.col("movie_id").isNull(), "no_recommendations").otherwise("ok").alias("status"),
            "user_id",
            F.when(F.col("movie_id").isNotNull(), F.col("position")).alias("position"),
            "movie_id",
            "title",
            F.col("score").alias("predicted_rating"),
        )
        others = resolved.where(~(F.col("user_id").isNotNull() & F.coalesce(F.col("mode").isin(*MODES), F.lit(False))))
        others = others.select(
            "request_id",
            F.when(F.col("user_id").isNull(), "unknown_user").otherwise("invalid_mode").alias("status"),
            "user_id",
            F.lit(None).cast("int").alias("position"), F.lit(None).cast("bigint").alias("movie_id"),
            F.lit(None).cast("string").alias("title"), F.lit(None).cast("float").alias("predicted_rating"),
        )
        return listed.unionByName(others)

    def request_status(self, requests: DataFrame, users: DataFrame, pool: int = 1000) -> DataFrame:
        """request_id, mode, user_id (resolved or NULL) and status of every request."""
        resolved, titled = self._resolved_with_pool(requests, users, pool)
        return self._statuses(resolved, titled)

    def _resolved_with_pool(self, requests: DataFrame, users: DataFrame, pool: int):
        resolved = resolve_names(requests, users).join(requests.select("request_id", "mode"), "request_id")
        candidates = resolved.where(F.col("user_id").isNotNull() & F.col("mode").isin(*MODES))
        titled = self.pool(pool, candidates.select("user_id")).where("titled").select(
            "user_id", "movie_id", "score", "titled_rank"
        )
        return resolved, titled

    @staticmethod
    def _statuses(resolved: DataFrame, titled: DataFrame) -> DataFrame:
        has_list = titled.where(F.col("titled_rank") == 1).select("user_id").withColumn("listed", F.lit(True))
        status = (
            F.when(F.col("user_id").isNull(), "unknown_user")
            .when(~F.coalesce(F.col("mode").isin(*MODES), F.lit(False)), "invalid_mode")
            .when(F.col("listed").isNull(), "no_recommendations")
            .otherwise("ok")
        )
        return resolved.join(has_list, "user_id", "left").select("request_id", "mode", "user_id",
                                                                  status.alias("status"))


def request_outcomes(statuses: DataFrame) -> DataFrame:
    """Requests per (mode as typed, status), with distinct resolved users."""
    return statuses.groupBy("mode", "status").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_distinct("user_id").alias("n_users"),
    )


def seen_in_lists(lists: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per user with a list: list length, listed movies already rated, distinct movies rated."""
    pairs = ratings.select("user_id", "movie_id").where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    rated = distinct_pairs(pairs, ratings.count())
    per_user_rated = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rated_movies"))
    flagged = lists.select("user_id", "movie_id").join(
        rated.withColumn("seen", F.lit(1)), ["user_id", "movie_id"], "left"
    )
    per_user = flagged.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_listed"),
        F.count("seen").cast("int").alias("n_seen"),
    )
    return per_user.join(per_user_rated, "user_id", "left").select(
        "user_id", "n_listed", "n_seen", F.coalesce("n_rated_movies", F.lit(0)).alias("n_rated_movies")
    )


def list_hits(lists: DataFrame, new: DataFrame, n: int = 30) -> DataFrame:
    """How well ``lists`` (user_id, position up to ``n``, movie_id) foresaw the ``new`` pairs (user_id, movie_id, rating).

    Precision, recall and discounted gain are means over the users with a list
    and a new pair; all means are NULL when there is none.
    """
    checkpoint_root(lists.sparkSession)
    listed = lists.select("user_id", "movie_id", "position").checkpoint()  # read twice below, and slow to make
    judged = new.join(listed.select("user_id").distinct(), "user_id", "left_semi").join(listed, ["user_id", "movie_id"], "left")
    rating, hit = F.col("rating").cast("double"), F.col("position").isNotNull()
    per_user = judged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("position").alias("hits"),
        F.coalesce(F.sum(1 / F.log2(F.col("position") + 1)), F.lit(0.0)).alias("gain"),
        F.sum(rating).alias("ratings"),
        F.sum(F.when(hit, rating)).alias("hit_ratings"),
    )
    best_gain = F.aggregate(F.sequence(F.lit(1), F.least(F.col("n"), F.lit(n)).cast("int")), F.lit(0.0),
                            lambda total, position: total + 1 / F.log2(position + 1))
    n_new, n_hits = F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("hits"), F.lit(0))
    return per_user.agg(
        F.count(F.lit(1)).alias("n_users"),
        n_new.alias("n_new"),
        n_hits.alias("n_hits"),
        F.avg(F.col("hits") / n).alias(f"precision_at_{n}"),
        F.avg(F.col("hits") / F.col("n")).alias(f"recall_at_{n}"),
        F.avg(F.col("gain") / best_gain).alias(f"ndcg_at_{n}"),
        F.try_divide(F.sum("hit_ratings"), n_hits).alias("avg_hit_rating"),
        F.try_divide(F.sum("ratings"), n_new).alias("avg_new_rating"),
    )


def lists_for_everyone(recommender: Recommender, users: DataFrame, n: int = 30, pool: int = 1000) -> DataFrame:
    """``n`` unseen titled movies for each of ``users``: by the model ('personal') where it gives any, else the most rated ('popular')."""
    personal = recommender.top_n(n, pool, users=users, exclude_seen=True).checkpoint()
    others = users.join(personal.select("user_id").distinct(), "user_id", "left_anti")
    popular = popular_unseen(others, recommender.ratings, recommender.movies, n).join(recommender.titles(), "movie_id")
    columns = ["user_id", "position", "basis", "movie_id", "title", "predicted_rating"]
    return personal.withColumn("basis", F.lit("personal")).select(columns).union(
        popular.withColumns({"basis": F.lit("popular"), "predicted_rating": F.lit(None).cast("float")}).select(columns))


def list_coverage(lists: DataFrame, movies: DataFrame) -> DataFrame:
    """How much of the catalogue the lists reach, and the share of the most listed movie.

    One rollup over the lists gives per-movie counts and the grand total
    (with distinct users) in a single pass, so the lists are built once.
    """
    rolled = lists.rollup("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("users"), F.grouping_id().alias("g")
    )
    per_movie = F.col("g") == 0
    summary = rolled.agg(
        F.coalesce(F.max(F.when(~per_movie, F.col("users"))), F.lit(0)).cast("bigint").alias("n_users"),
        F.count(F.when(per_movie, 1)).alias("n_recommended"),
        F.sum(F.when(per_movie, F.col("n"))).alias("n_rows"),
        F.max(F.when(per_movie, F.col("n"))).alias("n_top"),
    )
    n_catalogue = movies.agg(F.count_distinct("movie_id").alias("n_catalogue"))
    return side_by_side(summary, n_catalogue).select(
        "n_users",
        "n_recommended",
        "n_catalogue",
        F.when(F.col("n_catalogue") > 0, 100.0 * F.col("n_recommended") / F.col("n_catalogue")).alias("coverage_pct"),
        F.when(F.col("n_rows") > 0, 100.0 * F.col("n_top") / F.col("n_rows")).alias("top_share_pct"),
    )


def similar_movies(movie_factors: DataFrame, movies: DataFrame, k: int = 10, *, user_block_rows: int = 65536,
                   broadcast_bytes: int = 256 * 1024 * 1024) -> DataFrame:
    """For every movie with a non-zero factor vector, the ``k`` most similar catalogued movies.

    Similarity is the cosine of the two factor vectors (rounded to FLOAT);
    ties go to the lower movie_id and a movie is never its own neighbour. The
    blocked top-k scorer runs on unit vectors, with each movie masked out of
    its own list.
    """
    norm = F.sqrt(F.aggregate(F.col("features"), F.lit(0.0).cast("double"),
                              lambda acc, v: acc + v.cast("double") * v.cast("double")))
    unit = (
        movie_factors.select("movie_id", "features", norm.alias("norm"))
        .where(F.col("norm") > 0)
        .select("movie_id", F.transform("features", lambda v: (v / F.col("norm")).cast("float")).alias("features"))
    )
    catalogued = movies.select("movie_id").distinct()
    candidates = unit.join(catalogued, "movie_id", "left_semi").withColumn("titled", F.lit(True))
    queries = unit.select(F.col("movie_id").alias("user_id"), "features",
                          F.array(F.col("movie_id")).alias("seen"))
    spark = movie_factors.sparkSession
    counts = movie_factors.agg(F.count(F.lit(1)), F.max(F.size("features"))).first()
    n, rank = int(counts[0]), int(counts[1] or 0)
    plan = plan_blocks(spark, n, n, rank, user_block_rows=user_block_rows, broadcast_bytes=broadcast_bytes)
    best = top_k_movies(queries, candidates, k, plan)
    titles = catalogue_dedup(movies).select(F.col("movie_id").alias("similar_movie_id"), "title")
    return best.select(
        F.col("user_id").alias("movie_id"), F.col("pool_rank").alias("rank"),
        F.col("movie_id").alias("similar_movie_id"), F.col("score").alias("similarity"),
    ).join(titles, "similar_movie_id").select("movie_id", "rank", "similar_movie_id", "title", "similarity")
