"""Hyperparameter tuning and cross-validation.

Unlike Spark ML's tuners, which split randomly, these use the splits defined by the ratings index.
Candidates and folds are fitted concurrently.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.errors import rmse
from tastemill.operators.als import AlsParams, fit_model
from tastemill.operators.evaluation import model_error, residual
from tastemill.operators.model import FactorModel
from tastemill.operators.splits import is_usable
from tastemill.session import MAX_CONCURRENCY, map_concurrently


@dataclass(frozen=True)
class Trial:
    params: AlsParams
    model: FactorModel
    scored_rows: int
    validation_rmse: float | None


def run_trials(
    train: DataFrame, validation: DataFrame, param_grid: Sequence[AlsParams]
) -> list[Trial]:
    def run_trial(params: AlsParams) -> Trial:
        model = fit_model(
            train, params, side_by_side=min(len(param_grid), MAX_CONCURRENCY)
        )
        return Trial(params, model, *model_error(validation, model).collect()[0])

    return map_concurrently(train.sparkSession, run_trial, param_grid)


def best_trial(trials: Sequence[Trial]) -> Trial | None:
    """Return the first trial with the lowest validation RMSE, or None if no trial could be scored."""
    scored = [trial for trial in trials if trial.validation_rmse is not None]
    return min(scored, key=lambda trial: trial.validation_rmse, default=None)


def cross_validate(
    ratings: DataFrame, params: AlsParams = AlsParams(), folds: int = 5
) -> DataFrame:
    """Cross-validate on folds of `idx`, returning each fold's RMSE for the model and a training-mean baseline."""
    rows = ratings.filter(is_usable()).withColumn("fold", F.pmod("idx", F.lit(folds)))

    def evaluate_fold(fold: int) -> DataFrame:
        is_train = F.col("fold") != fold
        n_train, train_mean = (
            rows.filter(is_train).agg(F.count("*"), F.avg("rating")).collect()[0]
        )
        model = fit_model(
            rows.filter(is_train), params, side_by_side=min(folds, MAX_CONCURRENCY)
        )
        return model.score(rows.filter(~is_train)).agg(
            F.lit(fold).alias("fold"),
            F.lit(n_train).cast("bigint").alias("n_train"),
            F.count("*").alias("scored_rows"),
            rmse(residual()).alias("rmse"),
            rmse(F.lit(train_mean).cast("double") - F.col("rating")).alias(
                "baseline_rmse"
            ),
        )

    return reduce(
        DataFrame.union,
        map_concurrently(ratings.sparkSession, evaluate_fold, range(folds)),
    )
