"""Queries for splitting ratings and for training, selecting and updating factor models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators import splits
from tastemill.operators.als import parameter_grid
from tastemill.operators.selection import cross_validate
from tastemill.operators.splits import TRAIN, VALIDATION, filter_by_split
from tastemill.plans import models, recommender
from tastemill.queries.common import (
    SPLIT_CTE,
    create_empty_store,
    load_saved_model,
    split_ratings,
    create_store_with_tables,
    read_table,
)


def residue_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid ratings to the train, validation and test splits and return the written rows."""
    return models.write_splits(
        read_table(spark, data_dir, "ratings"), create_empty_store(spark)
    )


RESIDUE_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT doc_id, split_name, userid, itemid, rating::DOUBLE AS rating FROM split"


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, user and item counts and mean rating per split, for train plus validation, and overall."""
    return splits.split_counts(split_ratings(spark, data_dir))


SPLIT_COUNTS_SQL = f"""
WITH {SPLIT_CTE}
SELECT name AS split_name, count(rating) AS n_rows, count(DISTINCT userid) AS n_users,
       count(DISTINCT itemid) AS n_items, avg(rating) AS mean_rating
FROM (VALUES ('train'), ('validation'), ('test'), ('train_validation'), ('all')) names (name)
LEFT JOIN split ON name = 'all' OR contains(name, split.split_name) GROUP BY name"""


def to_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train split as (userid, itemid, rating) rows in the types required for training."""
    return splits.select_training_columns(
        filter_by_split(read_table(spark, data_dir, "ratings"), TRAIN)
    )


TO_TRAINING_ROWS_SQL = f"SELECT userid, itemid, rating FROM ({RESIDUE_SPLIT_SQL}) WHERE split_name = 'train'"


def union_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the train and validation splits for the final fit, keeping duplicates."""
    return splits.select_training_columns(
        filter_by_split(read_table(spark, data_dir, "ratings"), TRAIN, VALIDATION)
    )


UNION_SPLITS_SQL = f"SELECT userid, itemid, rating FROM ({RESIDUE_SPLIT_SQL}) WHERE split_name <> 'test'"


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users in the train split, who receive recommendations from a trained model."""
    return (
        filter_by_split(read_table(spark, data_dir, "ratings"), TRAIN)
        .select("userid")
        .distinct()
    )


DISTINCT_USERS_SQL = f"SELECT DISTINCT userid FROM ({TO_TRAINING_ROWS_SQL})"


def als_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: split, train, evaluate, and write the top 10 items for each training user."""
    documents = recommender.train_and_recommend(
        read_table(spark, data_dir, "ratings"), create_empty_store(spark)
    )
    return documents.select(
        "userid", "itemids", "scores", F.size("scores").alias("n_items")
    )


def als_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and report its validation error, test error and improvement over the mean baseline."""
    return recommender.train(
        read_table(spark, data_dir, "ratings"), create_empty_store(spark)
    )


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ALS on the train split and return the user and item factors."""
    return models.fit(read_table(spark, data_dir, "ratings"), create_empty_store(spark))


def model_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation errors for a 2x2 grid search over rank and regularization, flagging the best model."""
    grid = parameter_grid(ranks=[8, 12], regs=[0.16, 1.0])
    return models.select(
        read_table(spark, data_dir, "ratings"), create_empty_store(spark), grid
    ).drop("iterations")


def als_refit_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on train and validation, save and reload the model, and predict on the test split."""
    return models.refit_and_predict(
        read_table(spark, data_dir, "ratings"), create_empty_store(spark)
    )


def als_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 5-fold cross-validation and return the error for each fold."""
    return cross_validate(read_table(spark, data_dir, "ratings"))


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on all stored ratings and report whether the model outperforms the saved one on later feed data."""
    ratings = read_table(spark, data_dir, "ratings")
    feed = read_table(spark, data_dir, "rating_feed")
    return models.retrain_and_promote(
        ratings, feed, load_saved_model(spark, data_dir), create_empty_store(spark)
    )


def als_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start ALS from the saved item factors and return the factors after five more iterations."""
    ratings = read_table(spark, data_dir, "ratings")
    item_factors = read_table(spark, data_dir, "item_factors")
    return models.warm_start(ratings, item_factors, create_empty_store(spark))


def fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factors for users missing from the saved model."""
    store = create_store_with_tables(spark, data_dir, "user_factors", "item_factors")
    return models.add_new_users(read_table(spark, data_dir, "ratings"), store)


def cold_item_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate factors from genres for catalog titles missing from the saved model."""
    return models.add_new_items(
        read_table(spark, data_dir, "movies"),
        create_store_with_tables(spark, data_dir, "item_factors"),
    )
