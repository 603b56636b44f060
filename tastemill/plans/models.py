"""Jobs that train, extend, select and publish factor models.

A store holds one model: `user_factors`, `item_factors` and their hyperparameters. All three are
committed atomically, so readers never see user and item factors from different models.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import is_complete
from tastemill.operators.als import AlsParams, fit_model
from tastemill.operators.cold_start import factors_from_genres, fold_in_users
from tastemill.operators.evaluation import compare_models
from tastemill.operators.least_squares import Solver, filter_ratings_by_items
from tastemill.operators.model import REG, FactorModel
from tastemill.operators.selection import best_trial, run_trials
from tastemill.operators.splits import (
    TEST,
    TRAIN,
    VALIDATION,
    is_usable,
    split_by_modulo,
    filter_by_split,
)
from tastemill.schemas import ITEM_FACTORS, PROMOTIONS, USER_FACTORS
from tastemill.session import cached, checkpoint
from tastemill.sources.store import Commit, Store

PARAMS = "model_params"
COMPLETED_ITERATIONS_KEY = "warm_start.sweeps_done"


def load_model(store: Store) -> FactorModel:
    return FactorModel(store.read("user_factors"), store.read("item_factors"))


def save_model(
    commit: Commit, model: FactorModel, params: AlsParams | None
) -> FactorModel:
    commit.mark(PARAMS, params and asdict(params))
    return FactorModel(
        commit.replace("user_factors", model.users, USER_FACTORS),
        commit.replace("item_factors", model.items, ITEM_FACTORS),
    )


def write_splits(ratings: DataFrame, store: Store) -> DataFrame:
    """Write `splits` in one pass, partitioned by `split_name`, and quarantine rows missing a required field."""
    rating = F.col("rating").cast("double")
    split_ratings = split_by_modulo(ratings).select(
        "doc_id", "split_name", "userid", "itemid", rating
    )
    with store.commit() as commit:
        commit.replace("unusable_ratings", ratings.filter(~is_usable()))
        return commit.replace(
            "splits", split_ratings, partition_by="split_name"
        ).select(split_ratings.columns)


def fit(ratings: DataFrame, store: Store, params: AlsParams = AlsParams()) -> DataFrame:
    """Fit a model on the training split and save it. Returns all factors with their rating counts."""
    model = fit_model(filter_by_split(ratings, TRAIN), params)
    with store.commit() as commit:
        save_model(commit, model, params)
    return _union_factors(model.users, model.items)


def select(ratings: DataFrame, store: Store, grid: Sequence[AlsParams]) -> DataFrame:
    """Run a grid search and save the model with the best validation RMSE. Returns one row per candidate."""
    trials = run_trials(
        filter_by_split(ratings, TRAIN), filter_by_split(ratings, VALIDATION), grid
    )
    best = best_trial(trials)
    report = store.spark.createDataFrame(
        [
            (
                number,
                t.params.rank,
                t.params.reg,
                t.params.iterations,
                t.scored_rows,
                t.validation_rmse,
                t is best,
            )
            for number, t in enumerate(trials, 1)
        ],
        "candidate int, model_rank int, reg double, iterations int, scored_rows bigint, "
        "validation_rmse double, is_best boolean",
    )
    with store.commit() as commit:
        if best:
            save_model(commit, best.model, best.params)
        return commit.replace("model_candidates", report)


def refit_and_predict(
    ratings: DataFrame, store: Store, params: AlsParams = AlsParams()
) -> DataFrame:
    """Fit on the training and validation splits, save the model, then reload it and score the test split."""
    with store.commit() as commit:
        save_model(
            commit,
            fit_model(filter_by_split(ratings, TRAIN, VALIDATION), params),
            params,
        )
    reloaded = load_model(Store(store.spark, store.root))
    return reloaded.score(
        filter_by_split(ratings, TEST).select("doc_id", "userid", "itemid", "rating")
    )


def train_and_promote_if_better(
    ratings: DataFrame,
    events: DataFrame,
    saved: FactorModel,
    commit: Commit,
    params: AlsParams = AlsParams(),
) -> DataFrame:
    """Train a model on `ratings` and save it if it outperforms `saved` on `events`. Logs and returns the decision."""
    train_ratings = ratings.filter(is_complete())
    new_model = fit_model(train_ratings, params)
    comparison = compare_models(events, new_model, saved, train_ratings).withColumn(
        "n_train", F.lit(train_ratings.count())
    )
    decision = commit.append("promotions", comparison, PROMOTIONS)
    if decision.first().promoted:
        save_model(commit, new_model, params)
    return decision


def retrain_and_promote(
    ratings: DataFrame,
    feed: DataFrame,
    saved: FactorModel,
    serving: Store,
    params: AlsParams = AlsParams(),
) -> DataFrame:
    """Evaluate a retrained model and `saved` on the later feed events, and publish the better one to `serving`."""
    with serving.commit() as commit:
        decision = train_and_promote_if_better(
            ratings, feed.dropDuplicates(["event_id"]), saved, commit, params
        )
        if not decision.first().promoted:
            save_model(commit, saved, None)
    return decision


def warm_start(
    ratings: DataFrame,
    items: DataFrame,
    store: Store,
    sweeps: int = 5,
    reg: float = REG,
) -> DataFrame:
    """Retrain on the training split in double precision, warm-starting from the factors in `items`.

    Runs `sweeps` ALS iterations, each solving for user factors and then item factors. Intermediate item
    factors are committed to `warm_start_items` so an interrupted run can resume. Only the final iteration
    updates the stored model. Returns all factors with their rating counts.
    """
    solver = Solver.of(
        filter_ratings_by_items(items, filter_by_split(ratings, TRAIN)), items, reg
    )
    completed_iterations = store.mark(COMPLETED_ITERATIONS_KEY, 0)
    if completed_iterations:
        items = store.read("warm_start_items")
    with cached(solver.rows):
        for iteration in range(completed_iterations + 1, sweeps):
            with store.commit() as commit:
                items = commit.replace("warm_start_items", solver.sweep(items))
                commit.mark(COMPLETED_ITERATIONS_KEY, iteration)
        users, items = checkpoint(solver.users(items)), checkpoint(solver.sweep(items))
    with store.commit() as commit:
        save_model(commit, FactorModel(users, items), None)
        commit.mark(COMPLETED_ITERATIONS_KEY, 0)
    return _union_factors(users, items)


def add_new_users(ratings: DataFrame, store: Store, reg: float = REG) -> DataFrame:
    """Fold new users into the stored model, keeping item factors fixed. Returns the new user factors."""
    new_factors = checkpoint(fold_in_users(ratings, load_model(store), reg))
    with store.commit() as commit:
        commit.append("user_factors", new_factors)
    return new_factors


def add_new_items(movies: DataFrame, store: Store, reg: float = REG) -> DataFrame:
    """Add cold-start catalog items to the stored model, estimating factors from genres. Returns the new factors."""
    new_factors = checkpoint(
        factors_from_genres(movies, store.read("item_factors"), reg)
    )
    with store.commit() as commit:
        commit.append("item_factors", new_factors)
    return new_factors


def _union_factors(users: DataFrame, items: DataFrame) -> DataFrame:
    return users.selectExpr(
        "'user' AS side", "userid AS id", "n_ratings", "features"
    ).union(items.selectExpr("'item' AS side", "itemid AS id", "n_ratings", "features"))
