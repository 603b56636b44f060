"""Compute factors for users and items missing from a model, without retraining it."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import is_complete
from tastemill.operators.joins import lookup_join
from tastemill.operators.least_squares import (
    Solver,
    gram_matrix,
    filter_ratings_by_items,
)
from tastemill.operators.model import REG, FactorModel, get_factor_rank
from tastemill.schemas import GENRE_FLAGS


def fold_in_users(
    ratings: DataFrame, model: FactorModel, reg: float = REG
) -> DataFrame:
    """Compute factors for users missing from the model, using their ratings of known items."""
    valid_ratings = ratings.filter(is_complete()).select("userid", "itemid", "rating")
    new_user_ratings = lookup_join(
        valid_ratings, model.users.select("userid"), ["userid"], "left_anti"
    )
    return Solver.of(
        filter_ratings_by_items(model.items, new_user_ratings), model.items, reg
    ).users(model.items)


def factors_from_genres(
    movies: DataFrame, items: DataFrame, reg: float = REG
) -> DataFrame:
    """Estimate factors for movies that have none, by ridge regression of known factors on genre flags."""
    rank = get_factor_rank(items)
    n_traits = 1 + len(GENRE_FLAGS)
    traits = F.expr(
        f"array(1D, {', '.join(f'if({flag}, 1D, 0D)' for flag in GENRE_FLAGS)})"
    )
    item_traits = movies.select("itemid", traits.alias("traits"))
    known_items = item_traits.join(items, "itemid").select(
        F.concat("traits", "features").alias("features")
    )
    gram = np.broadcast_to(gram_matrix(known_items), (n_traits + rank, n_traits + rank))
    weights = np.linalg.solve(
        gram[:n_traits, :n_traits] + reg * np.eye(n_traits), gram[:n_traits, n_traits:]
    )

    terms = (
        " + ".join(f"traits[{i}] * {w!r}D" for i, w in enumerate(column))
        for column in weights.T.tolist()
    )
    cold_items = item_traits.join(items, "itemid", "left_anti")
    return cold_items.select(
        "itemid", F.expr(f"array({', '.join(terms)})").alias("features")
    )
