"""Matrix factorization model that predicts a rating as the dot product of user and item factors."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.vectors import dot
from tastemill.operators.joins import lookup_join

# Default hyperparameters: number of latent factors, regularization per rating, and iterations.
RANK = 12
REG = 0.16
ITERATIONS = 30


def get_factor_rank(factors: DataFrame) -> int:
    """Return the length of the vectors in a factor table, or `RANK` if it is empty."""
    first_row = factors.select(F.size("features")).first()
    return first_row[0] if first_row else RANK


@dataclass(frozen=True)
class FactorModel:
    """Factor tables for `users` (`userid`, `features`) and `items` (`itemid`, `features`)."""

    users: DataFrame
    items: DataFrame

    @cached_property
    def rank(self) -> int:
        return get_factor_rank(self.items)

    def score(
        self,
        pairs: DataFrame,
        output_col: str = "prediction",
        keep_unknown: bool = False,
    ) -> DataFrame:
        """Add the predicted rating to rows with `userid` and `itemid`.

        Rows with an unknown user or item are dropped, or get a null prediction if `keep_unknown` is set.
        """
        user_factors = self.users.select("userid", F.col("features").alias("_user"))
        item_factors = self.items.select("itemid", F.col("features").alias("_item"))
        join_type = "left" if keep_unknown else "inner"
        # The user join may shuffle, so run it first, while the rows are still narrow.
        joined = lookup_join(pairs, user_factors, ["userid"], join_type)
        joined = lookup_join(joined, item_factors, ["itemid"], join_type, like=pairs)
        return joined.select(
            *pairs.columns, dot("_user", "_item", self.rank).alias(output_col)
        )
