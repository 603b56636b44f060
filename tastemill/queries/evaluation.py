"""Evaluation queries for the saved model and the baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.errors import format_percent
from tastemill.operators import baselines, evaluation, lists
from tastemill.operators.splits import TEST, VALIDATION, filter_by_split
from tastemill.queries.common import (
    GENRES_CTE,
    LISTED_ITEMS,
    SCORED_CTE,
    SPLIT_CTE,
    TOP_TEN_CTE,
    load_saved_model,
    split_ratings,
    read_table,
)

_FITTED_MEAN = "(SELECT avg(rating) FROM split WHERE split_name <> 'test')"


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of a global mean baseline fitted on the train and validation splits."""
    return baselines.mean_baseline(split_ratings(spark, data_dir))


MEAN_BASELINE_SQL = f"""
WITH {SPLIT_CTE}
SELECT (SELECT count(*) FROM split WHERE split_name <> 'test') AS n_fit, {_FITTED_MEAN} AS mean_rating,
       count(*) AS n_test, sqrt(avg((rating - {_FITTED_MEAN}) ** 2)) AS baseline_rmse
FROM split WHERE split_name = 'test'"""


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test rating with its prediction from the global mean plus user and item biases."""
    return baselines.bias_predictions(split_ratings(spark, data_dir)).select(
        "doc_id", "rating", "prediction"
    )


def join_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join test ratings with the saved model's predictions, dropping rows it cannot score."""
    test = filter_by_split(read_table(spark, data_dir, "ratings"), TEST).select(
        "doc_id", "userid", "itemid", "rating"
    )
    return evaluation.with_predictions(test, load_saved_model(spark, data_dir))


JOIN_PREDICTIONS_SQL = f"""
WITH {SCORED_CTE}
SELECT doc_id, userid, itemid, rating, score AS prediction, score - rating AS residual
FROM scored WHERE split_name = 'test'"""


def validation_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's validation RMSE, the metric used for model selection."""
    validation = filter_by_split(read_table(spark, data_dir, "ratings"), VALIDATION)
    return evaluation.model_error(validation, load_saved_model(spark, data_dir))


VALIDATION_RMSE_SQL = f"""
WITH {SCORED_CTE}
SELECT count(*) AS scored_rows, sqrt(avg((score - rating) ** 2)) AS rmse FROM scored WHERE split_name = 'validation'"""


def rmse_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's RMSE per split, with two weightings for duplicate user-item pairs."""
    return evaluation.error_by_split(
        split_ratings(spark, data_dir), load_saved_model(spark, data_dir)
    )


RMSE_BY_SPLIT_SQL = f"""
WITH {SCORED_CTE},
once AS (SELECT split_name, count(*) AS n, sqrt(avg((score - rating) ** 2)) AS rmse FROM scored GROUP BY ALL),
paired AS (
    SELECT split_name, count(*) AS n, sqrt(avg((p.score - a.rating) ** 2)) AS rmse
    FROM scored p JOIN scored a USING (split_name, userid, itemid) GROUP BY ALL)
SELECT split_name, coalesce(once.n, 0) AS scored_rows, once.rmse,
       coalesce(paired.n, 0) AS cross_rows, paired.rmse AS cross_rmse
FROM (VALUES ('train'), ('validation'), ('test')) names (split_name)
LEFT JOIN once USING (split_name) LEFT JOIN paired USING (split_name)"""


def evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the saved model's validation and test RMSE alongside the mean baseline."""
    return evaluation.error_report(
        split_ratings(spark, data_dir), load_saved_model(spark, data_dir)
    )


EVALUATE_SQL = f"""
WITH {SCORED_CTE}
SELECT *, 100 * (baseline_rmse - test_rmse) / nullif(baseline_rmse, 0) AS improvement_pct
FROM (SELECT sqrt(avg((score - rating) ** 2) FILTER (split_name = 'validation')) AS validation_rmse,
             sqrt(avg((score - rating) ** 2) FILTER (split_name = 'test')) AS test_rmse,
             count(*) FILTER (split_name = 'test') AS scored_rows,
             (SELECT baseline_rmse FROM ({MEAN_BASELINE_SQL})) AS baseline_rmse
      FROM scored)"""


def improvement_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's percentage improvement in test RMSE over the mean baseline."""
    improvement_text = format_percent(F.col("improvement_pct")).alias(
        "improvement_text"
    )
    return evaluate(spark, data_dir).select(
        "test_rmse", "baseline_rmse", "improvement_pct", improvement_text
    )


IMPROVEMENT_PCT_SQL = f"""
SELECT test_rmse, baseline_rmse, improvement_pct, printf('%.2f%%', round(improvement_pct, 2)) AS improvement_text
FROM ({EVALUATE_SQL})"""


def rmse_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's test RMSE by genre and by user activity level."""
    ratings = split_ratings(spark, data_dir)
    model = load_saved_model(spark, data_dir)
    return evaluation.error_by_segment(
        ratings, model, read_table(spark, data_dir, "movies")
    )


RMSE_BY_SEGMENT_SQL = f"""
WITH {SCORED_CTE}, {GENRES_CTE},
test AS (SELECT * FROM scored WHERE split_name = 'test'),
activity AS (SELECT userid, count(*) FILTER (split_name = 'train') AS n FROM split GROUP BY userid),
segments AS (
    SELECT 'genre' AS dimension, coalesce(genre, 'none') AS segment, score, rating
    FROM test LEFT JOIN genres USING (itemid)
    UNION ALL
    SELECT 'activity', CASE WHEN n < 10 THEN '0-9' WHEN n < 100 THEN '10-99' ELSE '100+' END, score, rating
    FROM test JOIN activity USING (userid))
SELECT dimension, segment, count(*) AS n_rows, sqrt(avg((score - rating) ** 2)) AS rmse,
       sqrt(avg(({_FITTED_MEAN} - rating) ** 2)) AS baseline_rmse
FROM segments GROUP BY dimension, segment"""


def error_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the saved model's absolute error per split."""
    return evaluation.error_quantiles(
        split_ratings(spark, data_dir), load_saved_model(spark, data_dir)
    )


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count held-out ratings by cold-start category and user-item overlap with the train split."""
    return evaluation.cold_start_report(split_ratings(spark, data_dir))


COLD_START_REPORT_SQL = f"""
WITH {SPLIT_CTE},
train AS (SELECT * FROM split WHERE split_name = 'train'),
held_out AS (
    SELECT split_name, userid IN (SELECT userid FROM train) AS knows_user,
           itemid IN (SELECT itemid FROM train) AS knows_item,
           EXISTS (FROM train WHERE train.userid = split.userid AND train.itemid = split.itemid) AS knows_pair
    FROM split WHERE split_name <> 'train')
SELECT split_name,
       CASE WHEN NOT knows_user AND NOT knows_item THEN 'cold_both' WHEN NOT knows_user THEN 'cold_user'
            WHEN NOT knows_item THEN 'cold_item' WHEN knows_pair THEN 'pair_in_train' ELSE 'new_pair' END AS category,
       count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY split_name) AS share
FROM held_out GROUP BY split_name, category"""


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's precision, recall and NDCG at 10 against each user's relevant test items."""
    return evaluation.ranking_metrics(
        filter_by_split(read_table(spark, data_dir, "ratings"), TEST),
        load_saved_model(spark, data_dir),
    )


RANKING_METRICS_SQL = f"""
WITH {SPLIT_CTE}, {TOP_TEN_CTE},
liked AS (
    SELECT DISTINCT userid, itemid FROM split SEMI JOIN user_factors USING (userid)
    WHERE split_name = 'test' AND rating >= 4)
SELECT userid, n_relevant, n_hits, n_hits / 10 AS precision_at_10, n_hits / n_relevant AS recall_at_10,
       gain / list_sum([1 / log2(n + 2) FOR n IN range(least(10, n_relevant))]) AS ndcg_at_10
FROM (SELECT userid, count(*) AS n_relevant, count(place)::INT AS n_hits, coalesce(sum(1 / log2(place + 1)), 0) AS gain
      FROM liked LEFT JOIN top_ten USING (userid, itemid) GROUP BY userid)"""


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's frequency and mean rank in the saved model's recommendations."""
    return evaluation.item_exposure(
        load_saved_model(spark, data_dir), read_table(spark, data_dir, "ratings")
    )


RECOMMENDATION_EXPOSURE_SQL = f"""
WITH {TOP_TEN_CTE}
SELECT i.itemid, count(place) AS n_lists, count(*) FILTER (place = 1) AS n_first,
       count(place) / nullif((SELECT count(*) FROM user_factors), 0) AS user_share, avg(place) AS mean_place,
       (SELECT count(*) FROM ratings r WHERE r.itemid = i.itemid) AS n_ratings
FROM item_factors i LEFT JOIN top_ten USING (itemid) GROUP BY i.itemid"""


def served_list_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate of served recommendations, matching each rating to the user's list as of its arrival."""
    return lists.served_list_hits(
        read_table(spark, data_dir, "user_lists"),
        read_table(spark, data_dir, "rating_feed"),
    )


SERVED_LIST_HITS_SQL = f"""
WITH served AS (
    SELECT written_at, rating, coalesce(list_contains({LISTED_ITEMS}, itemid), false) AS hit
    FROM rating_feed JOIN user_lists USING (userid)
    WHERE itemid IS NOT NULL AND rating IS NOT NULL AND written_at <= received_at
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY written_at DESC, doc_id DESC) = 1)
SELECT written_at, count(*) AS n_events, count(*) FILTER (hit) AS n_hits, n_hits / n_events AS hit_rate,
       avg(rating) FILTER (hit) AS mean_hit_rating
FROM served GROUP BY written_at"""
