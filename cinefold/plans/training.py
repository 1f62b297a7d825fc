"""Training jobs: split, folds, fits, grid search, selection, publication and refreshes."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.functions.columns import pair_hash
from cinefold.operators import als, nnls
from cinefold.operators.recommend import Recommender
from cinefold.operators.split import HASH_RANGE, valid_ratings, with_fold, with_side
from cinefold.sources.model_store import FactorModel, is_model_folder, load_model, save_model
from cinefold.sources.tables import Tables, table_state
from cinefold.workspace import job_dir, list_names

SPLIT_FRACTION = 0.7
SPLIT_SEED = 9119
FOLDS = 10
FOLD_SEED = 7
SETTINGS = als.FitSettings(max_iter=10, seed=9119)
PARALLELISM = 4

TUNING_SCHEMA = "rank INT, reg_param DOUBLE, mean_rmse DOUBLE, std_rmse DOUBLE, n_folds INT"


def _pair_hash_sql(salt: str) -> str:
    return f"('0x' || substr(md5(concat_ws(':', '{salt}', user_id, movie_id)), 1, 8))::BIGINT"


VALID_RATINGS_SQL = """
SELECT * FROM ratings
WHERE user_id BETWEEN 0 AND 2147483647 AND movie_id BETWEEN 0 AND 2147483647
  AND rating IS NOT NULL AND NOT isnan(rating)
"""


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ratings with side 'train' (about 70% of pairs) or 'test', by a hash of seed and pair."""
    return with_side(valid_ratings(Tables(spark, tables_dir).ratings), SPLIT_FRACTION, SPLIT_SEED)


TRAIN_TEST_SPLIT_SQL = f"""
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN {_pair_hash_sql(str(SPLIT_SEED))} < {int(SPLIT_FRACTION * 4294967296)} THEN 'train' ELSE 'test' END AS side
FROM ({VALID_RATINGS_SQL})
"""


def _train_side(ratings: DataFrame) -> DataFrame:
    sided = with_side(valid_ratings(ratings), SPLIT_FRACTION, SPLIT_SEED)
    return sided.where(F.col("side") == "train").drop("side")


def fold_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with a fold in 0..9 from a hash of the fold seed and the pair."""
    return with_fold(_train_side(Tables(spark, tables_dir).ratings), FOLDS, FOLD_SEED)


FOLD_ASSIGNMENT_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, ({_pair_hash_sql(f'fold-{FOLD_SEED}')} % {FOLDS})::INT AS fold
FROM ({TRAIN_TEST_SPLIT_SQL}) WHERE side = 'train'
"""


def fit_als(spark: SparkSession, tables_dir: str, rank: int = 10, reg_param: float = 0.1) -> DataFrame:
    """One non-negative factor model on all valid ratings (invalid rows dropped explicitly)."""
    model = als.fit(Tables(spark, tables_dir).ratings, rank, reg_param, SETTINGS, drop_invalid=True)
    return model.vectors()


# -- grid search -------------------------------------------------------------------------------


class GridSearch:
    """The split, folds and cross-validated grid of one folder of ratings.

    Fold results are recorded below the session's checkpoint directory under
    a key made of the data's fingerprint and every setting, so a stopped
    search resumes and a repeated one reuses finished fits.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, grid=None, folds: int = FOLDS,
                 settings: als.FitSettings = SETTINGS, parallelism: int = PARALLELISM):
        self.spark = spark
        self.tables_dir = tables_dir
        self.grid = grid or als.param_grid()
        self.folds = folds
        self.settings = settings
        self.parallelism = parallelism
        ratings = Tables(spark, tables_dir).ratings
        self.valid = valid_ratings(ratings).select("user_id", "movie_id", "rating")
        sided = with_side(self.valid, SPLIT_FRACTION, SPLIT_SEED)
        self.train = sided.where(F.col("side") == "train").drop("side")
        self.test = sided.where(F.col("side") == "test").drop("side")
        key = (f"{table_state(spark, tables_dir, 'ratings')}-split{SPLIT_SEED}-{SPLIT_FRACTION}"
               f"-folds{folds}-{FOLD_SEED}-{settings.key()}")
        self.record_root = job_dir(spark, "grid_search", key)
        self._results = None

    def folded(self) -> DataFrame:
        # Written once to the checkpoint directory: every fit reads it, and
        # losing an executor does not recompute the split.
        return with_fold(self.train, self.folds, FOLD_SEED).checkpoint(eager=True)

    def n_train(self) -> int:
        if not hasattr(self, "_n_train"):
            self._n_train = self.train.count()
        return self._n_train

    def results(self) -> list[dict]:
        if self._results is None:
            self._results = als.cross_validate(self.folded(), self.grid, self.folds, self.settings,
                                               self.parallelism, self.record_root)
        return self._results

    def table(self) -> list[dict]:
        return als.tuning_table(self.results(), self.grid)

    def table_frame(self) -> DataFrame:
        return self.spark.createDataFrame(
            [(t["rank"], float(t["reg_param"]), t["mean_rmse"], t["std_rmse"], t["n_folds"]) for t in self.table()],
            TUNING_SCHEMA,
        )

    def best(self) -> dict:
        return als.best_point(self.table())

    def refit(self, on: DataFrame | None = None) -> FactorModel:
        choice = self.best()
        data = self.train if on is None else on
        return als.fit(data, choice["rank"], choice["reg_param"], self.settings,
                       drop_invalid=True)


def cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and spread of the 10 fold RMSEs for each of the 15 grid points."""
    return GridSearch(spark, tables_dir).table_frame()


def resume_cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grid search with a durable record per finished fit; saves the chosen model at the end."""
    search = GridSearch(spark, tables_dir)
    table = search.table_frame()
    model = search.refit()
    save_model(model, job_dir(spark, "models", "resumed_search", search.record_root.rsplit("/", 1)[-1]))
    return table


HALVING_SCHEMA = ("round INT, rank INT, reg_param DOUBLE, n_users BIGINT, n_fit BIGINT, n_scored BIGINT, rmse DOUBLE, kept BOOLEAN")


def halving(folded: DataFrame, grid: list[tuple[int, float]], settings: als.FitSettings = SETTINGS, parallelism: int = PARALLELISM,
            shares: tuple[float, ...] = (1 / 8, 1 / 4, 1 / 2, 1)) -> list[tuple]:
    """Rounds on growing shares of the users, each of which keeps the better half of the settings.

    ``folded`` has training rows with a fold; fold 0 is for validation throughout. A user
    who is in one round is in all later ones. Returns a tuple for each round and setting:
    round, rank, reg_param, n_users, n_fit, n_scored, rmse and whether it is kept.
    """
    place, report = pair_hash("halving", "user_id") / F.lit(HASH_RANGE), []
    for number, share in enumerate(shares, 1):
        rows = folded.where(place < share).checkpoint()
        fitted_rows, held_out = rows.where("fold <> 0"), rows.where("fold = 0")
        n_users, n_fit = rows.agg(F.count_distinct("user_id"), F.count(F.when(F.col("fold") != 0, 1))).first()

        def tried(setting: tuple[int, float]) -> tuple:
            if not n_fit:
                return 0, None
            found = als.evaluate(als.fit(fitted_rows, *setting, settings), held_out).first()
            return found["n_scored"], found["rmse"]

        with ThreadPoolExecutor(parallelism) as pool:
            results = dict(zip(grid, pool.map(tried, grid)))
        ranked = sorted(grid, key=lambda s: (results[s][1] is None, results[s][1] or 0, *s))
        kept = set(ranked[: -(-len(grid) // 2)])
        report += [(number, rank, float(reg), n_users, n_fit, *results[rank, reg], (rank, reg) in kept) for rank, reg in grid]
        grid = [setting for setting in grid if setting in kept]
    return report


def tune_by_halving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose rank and regularisation by dropping the worse half on ever more users; refit and save the setting kept last."""
    rows = fold_assignment(spark, tables_dir).select("user_id", "movie_id", "rating", "fold").checkpoint()
    report = halving(rows, als.param_grid())
    if not rows.isEmpty():
        rank, reg_param = next(row[1:3] for row in report if row[0] == report[-1][0] and row[-1])
        save_model(als.fit(rows, rank, reg_param, SETTINGS), job_dir(spark, "models", table_state(spark, tables_dir, "ratings"), "halving"))
    return spark.createDataFrame(report, HALVING_SCHEMA)


def select_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lowest-mean-RMSE grid point refitted on the whole training side, with its tuning table kept."""
    search = GridSearch(spark, tables_dir)
    choice = search.best()
    model = search.refit()
    folder = job_dir(spark, "models", "selected", search.record_root.rsplit("/", 1)[-1])
    save_model(model, folder)
    search.table_frame().write.mode("overwrite").parquet(f"{folder}/_tuning")
    return model.vectors().withColumn("rank", F.lit(choice["rank"]).cast("int")).withColumn(
        "reg_param", F.lit(float(choice["reg_param"])).cast("double"))


def publish(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """Split, grid-search, refit the best point on the training side, save it and report test error."""
    search = GridSearch(spark, tables_dir)
    choice = search.best()
    model = search.refit()
    save_model(model, model_path)
    search.table_frame().write.mode("overwrite").parquet(f"{model_path}/_tuning")
    saved = load_model(spark, model_path)
    report = als.evaluate(saved, search.test).first()
    n_train = search.n_train()
    row = (choice["rank"], float(choice["reg_param"]), choice["mean_rmse"], n_train, report["n_test"],
           report["n_scored"], report["rmse"] if report["n_scored"] else None)
    return spark.createDataFrame(
        [row], "rank INT, reg_param DOUBLE, cv_rmse DOUBLE, n_train BIGINT, n_test BIGINT, n_scored BIGINT, "
               "test_rmse DOUBLE")


def serving_model_path(spark: SparkSession, tables_dir: str) -> str:
    from cinefold.plans.feed import dataset_key

    return job_dir(spark, "models", dataset_key(tables_dir), "serving")


def train_and_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train with a 70/30 split and 10-fold grid search, save the chosen model, report held-out error."""
    return publish(spark, tables_dir, serving_model_path(spark, tables_dir))


def train_or_load_model(spark: SparkSession, tables_dir: str, model_path: str) -> FactorModel:
    """Load the model saved at ``model_path``; train and save one only when the folder is missing or empty.

    A folder that holds anything but a model raises instead of being trained over.
    """
    if list_names(spark, model_path):
        if not is_model_folder(spark, model_path):
            raise ValueError(f"{model_path} holds files that are not a saved model; refusing to overwrite it")
        return load_model(spark, model_path)
    publish(spark, tables_dir, model_path).collect()
    return load_model(spark, model_path)


def retrain_full_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit the published settings (else rank 10, reg 0.1) on all valid ratings, then replace the serving model."""
    path = serving_model_path(spark, tables_dir)
    rank, reg = 10, 0.1
    if is_model_folder(spark, path):
        published = load_model(spark, path)
        rank, reg = published.rank or rank, published.reg_param if published.reg_param is not None else reg
    model = als.fit(Tables(spark, tables_dir).ratings, rank, reg, SETTINGS, drop_invalid=True)
    # Materialise the fit in the checkpoint directory before the serving folder is touched.
    vectors = model.vectors().checkpoint(eager=True)
    fitted = FactorModel(
        vectors.where(F.col("side") == "user").select(F.col("id").alias("user_id"), "features"),
        vectors.where(F.col("side") == "movie").select(F.col("id").alias("movie_id"), "features"),
        rank, reg, model.settings,
    )
    save_model(fitted, path)
    return load_model(spark, path).vectors()


def model_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the pretrained factors as a model folder (overwriting) and read them back."""
    t = Tables(spark, tables_dir)
    from cinefold.plans.feed import dataset_key

    path = job_dir(spark, "models", dataset_key(tables_dir), "round_trip")
    save_model(FactorModel(t.user_factors, t.movie_factors), path)
    return load_model(spark, path).vectors()


MODEL_ROUND_TRIP_SQL = """
SELECT 'user' AS side, user_id AS id, features FROM user_factors
UNION ALL SELECT 'movie', movie_id, features FROM movie_factors
"""


def train_then_recommend_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, tune and select a model, then the top-30 titled list of every user, in one run."""
    search = GridSearch(spark, tables_dir)
    model = search.refit()
    t = Tables(spark, tables_dir)
    return Recommender(t.ratings, model.user_factors, model.movie_factors, t.movies).top_n(30, 1000)


# -- warm-started refresh with the pretrained model ---------------------------------------------------


def solve_user_factors(spark: SparkSession, tables_dir: str, reg_param: float = 0.1) -> DataFrame:
    """Every user's non-negative vector against the pretrained movie vectors (one half-step)."""
    t = Tables(spark, tables_dir)
    movies = t.movie_factors
    rows = nnls.laid_out(valid_ratings(t.ratings), "user_id", "movie_id")
    return nnls.solve_side(rows, "user_id", movies, "movie_id", nnls.factor_rank(movies), reg_param)


def solve_movie_factors(spark: SparkSession, tables_dir: str, reg_param: float = 0.1) -> DataFrame:
    """Every movie's non-negative vector against the pretrained user vectors (the other half-step)."""
    t = Tables(spark, tables_dir)
    users = t.user_factors
    rows = nnls.laid_out(valid_ratings(t.ratings), "movie_id", "user_id")
    return nnls.solve_side(rows, "movie_id", users, "user_id", nnls.factor_rank(users), reg_param)


def als_sweeps_from_given(spark: SparkSession, tables_dir: str, sweeps: int = 5,
                          reg_param: float = 0.1) -> DataFrame:
    """Alternating sweeps (users, then movies) starting from the pretrained vectors."""
    t = Tables(spark, tables_dir)
    user_vectors, movie_vectors = nnls.alternating_sweeps(valid_ratings(t.ratings), t.user_factors, t.movie_factors,
                                                          sweeps, reg_param)
    return FactorModel(user_vectors, movie_vectors).vectors()
