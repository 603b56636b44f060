"""End-to-end jobs that train and evaluate a model, then publish recommendations for every user."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.errors import improvement_pct, format_percent
from tastemill.operators.als import AlsParams
from tastemill.operators.baselines import baseline_rmse
from tastemill.operators.evaluation import model_error
from tastemill.operators.lists import replace_documents, to_user_documents
from tastemill.operators.model import FactorModel
from tastemill.operators.recommend import LIST_LENGTH, recommend_items
from tastemill.operators.selection import best_trial, run_trials
from tastemill.operators.splits import (
    SPLITS,
    TEST,
    TRAIN,
    VALIDATION,
    in_split,
    split_by_modulo,
    filter_by_split,
)
from tastemill.plans.loading import import_ratings
from tastemill.plans.models import load_model, save_model
from tastemill.schemas import USER_LISTS
from tastemill.session import cached
from tastemill.sources.store import Store
from tastemill.sources.text import TextFiles

DEFAULT_GRID = (AlsParams(),)


def train(
    ratings: DataFrame, store: Store, grid: Sequence[AlsParams] = DEFAULT_GRID
) -> DataFrame:
    """Split the ratings, save the candidate with the best validation RMSE, and report its test error.

    Falls back to the first candidate if none has a validation score. Returns the one-row `model_report`.
    """
    with cached(
        split_by_modulo(ratings).select("split_name", "userid", "itemid", "rating")
    ) as split_ratings:
        *split_sizes, baseline = split_ratings.agg(
            *(F.count_if(in_split(name)) for name in SPLITS), baseline_rmse()
        ).first()
        print(
            "Ratings:",
            ", ".join(f"{size} {name}" for size, name in zip(split_sizes, SPLITS)),
        )

        trials = run_trials(
            split_ratings.filter(in_split(TRAIN)),
            split_ratings.filter(in_split(VALIDATION)),
            grid,
        )
        for trial in trials:
            print(
                f"Validation RMSE {trial.validation_rmse} with {_format_params(trial.params)}"
            )
        selected_trial = best_trial(trials) or trials[0]

        baseline = F.lit(baseline).cast("double")
        report = model_error(
            split_ratings.filter(in_split(TEST)), selected_trial.model
        ).select(
            F.lit(selected_trial.params.rank).alias("model_rank"),
            F.lit(selected_trial.params.iterations).alias("iterations"),
            F.lit(selected_trial.params.reg).alias("reg"),
            F.lit(selected_trial.validation_rmse)
            .cast("double")
            .alias("validation_rmse"),
            F.col("rmse").alias("test_rmse"),
            "scored_rows",
            baseline.alias("baseline_rmse"),
            improvement_pct(baseline, F.col("rmse")).alias("improvement_pct"),
        )
        with store.commit() as commit:
            save_model(commit, selected_trial.model, selected_trial.params)
            report = commit.replace("model_report", report)
    test_rmse, improvement = report.select(
        "test_rmse", format_percent(F.col("improvement_pct"))
    ).first()
    print(f"Test RMSE {test_rmse} with {_format_params(selected_trial.params)}")
    print(f"Improvement over the mean baseline: {improvement or 'undefined'}")
    return report


def append_user_lists(store: Store, k: int = LIST_LENGTH) -> DataFrame:
    """Append a document to `user_lists` for every user in the stored model. Returns the documents with scores."""
    with store.commit() as commit:
        documents = commit.replace(
            "recommendations", to_user_documents(recommend_items(load_model(store), k))
        )
        commit.append("user_lists", documents, USER_LISTS)
    return documents


def train_and_recommend(
    ratings: DataFrame,
    store: Store,
    grid: Sequence[AlsParams] = DEFAULT_GRID,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Train and evaluate a model, then write each training user's top `k` items. Returns them with scores."""
    train(ratings, store, grid)
    return append_user_lists(store, k)


def recommend_from_files(
    files: TextFiles,
    store: Store,
    grid: Sequence[AlsParams] = DEFAULT_GRID,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Import, train and recommend in three commits. Returns each user's recommendations and training rating count.

    A rerun with the same files and parameters skips the stages that are already committed.
    If either changes, the store is recreated and all stages run again.
    """
    n_files, checksum = (
        files.listing().agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).collect()[0]
    )
    fingerprint = repr((n_files, checksum, list(grid), k))
    if store.mark("inputs") != fingerprint:
        import_ratings(files, store, marks={"inputs": fingerprint})
    if "model_report" not in store:
        train(store.read("ratings"), store, grid)
    if "recommendations" not in store:
        append_user_lists(store, k)

    train_counts = (
        filter_by_split(store.read("ratings"), TRAIN)
        .groupBy("userid")
        .agg(F.count("*").alias("n_train"))
    )
    return train_counts.join(store.read("recommendations"), "userid").select(
        "userid",
        "n_train",
        F.split("itemids", ",").cast("array<bigint>").alias("itemids"),
    )


def publish_lists(model: FactorModel, store: Store, k: int = LIST_LENGTH) -> DataFrame:
    """Overwrite `user_lists` with one document per user, refreshing those of the model's users. Returns outcomes."""
    documents = replace_documents(
        store.read("user_lists", USER_LISTS),
        to_user_documents(recommend_items(model, k)),
    )
    with store.commit() as commit:
        outcomes = commit.replace("list_outcomes", documents)
        commit.replace("user_lists", outcomes, USER_LISTS)
    return outcomes


def _format_params(params: AlsParams) -> str:
    return f"rank {params.rank}, regularization {params.reg} and {params.iterations} iterations"
