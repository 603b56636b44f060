"""Baseline predictors for evaluating factor models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.errors import constant_rmse
from tastemill.operators.joins import lookup_join
from tastemill.operators.model import REG
from tastemill.operators.pairs import RatedPairs
from tastemill.operators.splits import TEST, TRAIN, in_split
from tastemill.session import cached, checkpoint


def fitted_mean() -> Column:
    """Return an aggregate expression for the mean rating across the train and validation splits."""
    return F.avg(F.when(~in_split(TEST), F.col("rating")))


def baseline_rmse() -> Column:
    """Return an aggregate expression for the test RMSE of always predicting `fitted_mean`."""
    return constant_rmse(fitted_mean(), F.when(in_split(TEST), F.col("rating")))


def mean_baseline(split_ratings: DataFrame) -> DataFrame:
    return split_ratings.agg(
        F.count_if(~in_split(TEST)).alias("n_fit"),
        fitted_mean().alias("mean_rating"),
        F.count_if(in_split(TEST)).alias("n_test"),
        baseline_rmse().alias("baseline_rmse"),
    )


def bias_predictions(
    split_ratings: DataFrame, reg: float = REG, iterations: int = 10
) -> DataFrame:
    """Return the test rows with a `prediction`: the training mean plus a user bias and an item bias.

    Each iteration sets all item biases, then all user biases, to their mean training residual
    divided by `1 + reg`. Users and items not seen in training have bias 0.
    """
    pairs = RatedPairs(split_ratings.filter(in_split(TRAIN)))
    with cached(pairs.rows):
        global_mean = F.lit(
            pairs.rows.agg(F.try_divide(F.sum("total"), F.sum("n_ratings"))).collect()[
                0
            ][0]
        ).cast("double")
        residual_sum = F.sum(
            F.col("total") - F.col("n_ratings") * (global_mean + F.col("offset"))
        )
        bias = (residual_sum / ((1 + reg) * F.sum("n_ratings"))).alias("offset")

        pairs_with_bias = pairs.rows.withColumn("offset", F.lit(0.0))
        for _ in range(iterations):
            item_biases = checkpoint(pairs_with_bias.groupBy("itemid").agg(bias))
            user_biases = pairs.with_items(item_biases).groupBy("userid").agg(bias)
            pairs_with_bias = pairs.with_users(user_biases)
        user_biases = checkpoint(user_biases)

    test = split_ratings.filter(in_split(TEST))
    predictions = test.withColumn("prediction", global_mean)
    for key, biases in {"userid": user_biases, "itemid": item_biases}.items():
        predictions = lookup_join(predictions, biases, [key], "left", like=test)
        predictions = predictions.withColumn(
            "prediction", F.col("prediction") + F.zeroifnull("offset")
        ).drop("offset")
    return predictions
