"""Factor model training with alternating least squares (ALS).

One solver handles all data sizes, and initialization depends only on the seed and the item ids. The same
ratings therefore give the same model, up to rounding, on any cluster and with any `least_squares` join plan.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.least_squares import Solver
from tastemill.operators.model import ITERATIONS, RANK, REG, FactorModel
from tastemill.session import cached, stage_as_parquet


@dataclass(frozen=True)
class AlsParams:
    """ALS hyperparameters. `reg` is scaled by each id's rating count. Setting `alpha` enables implicit feedback."""

    rank: int = RANK
    reg: float = REG
    iterations: int = ITERATIONS
    seed: int = 42
    alpha: float | None = None

    def __post_init__(self):
        if self.rank < 1 or self.iterations < 1:
            raise ValueError(
                "a fit needs a rank and a number of iterations of at least 1"
            )


def parameter_grid(
    ranks: Sequence[int] = (RANK,),
    regs: Sequence[float] = (REG,),
    iterations: Sequence[int] = (ITERATIONS,),
) -> list[AlsParams]:
    return [
        AlsParams(rank, float(reg), n_iterations)
        for rank, reg, n_iterations in product(ranks, regs, iterations)
    ]


def fit_model(
    ratings: DataFrame, params: AlsParams = AlsParams(), side_by_side: int = 1
) -> FactorModel:
    """Fit a model on rows with non-null `userid`, `itemid` and `rating`. Both factor tables include `n_ratings`.

    User factors are solved last, so they are exact given the item factors. `side_by_side` is the number of
    concurrent fits on the cluster, including this one. Concurrent fits on the same ratings share one cache.
    """

    def stage_factors(factors: DataFrame) -> DataFrame:
        return stage_as_parquet(
            factors.withColumn("features", F.col("features").cast("array<float>"))
        )

    random_features = F.expr(
        f"transform(sequence(1, {params.rank}), i -> xxhash64(itemid, i, {params.seed}) / pow(2, 63))"
    )
    initial_factors = stage_factors(
        ratings.selectExpr("bigint(itemid) AS itemid")
        .distinct()
        .withColumn("features", random_features)
    )
    solver = Solver.of(ratings, initial_factors, params.reg, params.alpha, side_by_side)
    with cached(solver.rows):
        item_factors = stage_factors(solver.sweep(initial_factors, params.iterations))
        return FactorModel(stage_factors(solver.users(item_factors)), item_factors)
