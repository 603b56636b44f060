"""Train/validation/test splits based on the rating index, so assignments stay stable as rows are added."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import all_not_null

TRAIN, VALIDATION, TEST = SPLITS = ["train", "validation", "test"]

# Values of `idx % 10` for each held-out split; all other rows go to the training split.
HELD_OUT_REMAINDERS = {VALIDATION: [1], TEST: [2]}


def is_usable() -> Column:
    """Return a predicate that is true when all columns required for splitting and training are non-null."""
    return all_not_null("idx", "userid", "itemid", "rating")


def in_split(*split_names: str) -> Column:
    return F.col("split_name").isin(*split_names)


def split_by_modulo(
    ratings: DataFrame,
    modulus: int = 10,
    held_out: Mapping[str, Sequence[int]] = HELD_OUT_REMAINDERS,
) -> DataFrame:
    """Return the usable ratings with `split_name`. Negative indexes have no positive remainder, so go to train."""
    remainder = F.col("idx") % modulus
    split_exprs = [
        F.when(remainder.isin(list(remainders)), name)
        for name, remainders in held_out.items()
    ]
    return ratings.filter(is_usable()).withColumn(
        "split_name", F.coalesce(*split_exprs, F.lit(TRAIN))
    )


def filter_by_split(ratings: DataFrame, *split_names: str) -> DataFrame:
    """Return all rows in the given splits, including duplicates."""
    return split_by_modulo(ratings).filter(in_split(*split_names))


def select_training_columns(ratings: DataFrame) -> DataFrame:
    return ratings.select("userid", "itemid", F.col("rating").cast("double"))


def split_counts(split_ratings: DataFrame) -> DataFrame:
    """Compute the row count, distinct users, distinct items and mean rating for each split and their unions.

    Uses one scan and one shuffle: per-split totals are pre-aggregated by user and by item, then
    all five groups are summarized together.
    """
    split_groups = {
        **{name: [name] for name in SPLITS},
        "train_validation": [TRAIN, VALIDATION],
        "all": SPLITS,
    }
    unpivoted = split_ratings.unpivot(
        ["split_name", "rating"], ["userid", "itemid"], "side", "id"
    )
    totals = unpivoted.groupBy("side", "id").agg(
        *(F.count_if(in_split(name)).alias(f"n_{name}") for name in SPLITS),
        *(
            F.sum(F.when(in_split(name), F.col("rating")).otherwise(0)).alias(
                f"sum_{name}"
            )
            for name in SPLITS
        ),
    )
    is_user = F.col("side") == "userid"

    def summarize_group(name: str, splits: list[str]) -> Column:
        n, rating_sum = (
            sum(F.col(f"{metric}_{split}") for split in splits)
            for metric in ("n", "sum")
        )
        n_rows = F.coalesce(F.sum(F.when(is_user, n)), F.lit(0))
        return F.struct(
            F.lit(name).alias("split_name"),
            n_rows.alias("n_rows"),
            F.count_if(is_user & (n > 0)).alias("n_users"),
            F.count_if(~is_user & (n > 0)).alias("n_items"),
            F.try_divide(F.sum(F.when(is_user, rating_sum)), n_rows).alias(
                "mean_rating"
            ),
        )

    summaries = F.array(
        [summarize_group(name, splits) for name, splits in split_groups.items()]
    )
    return totals.agg(summaries.alias("sets")).select(F.inline("sets"))
