"""Queries that run each streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators.documents import filter_requested_documents
from tastemill.queries.common import (
    SCORE,
    create_empty_store,
    load_saved_model,
    create_store_with_tables,
    read_stream,
    read_table,
)
from tastemill.queries.documents import UPSERTED_DOCS_SQL
from tastemill.schemas import PROMOTIONS
from tastemill.streaming import ingest, learning, monitors

_EVENTS_CTE = """events AS (
    SELECT DISTINCT *, ts - ((ts % 86400) + 86400) % 86400 AS day_start FROM rating_feed),
complete AS (SELECT * FROM events WHERE userid IS NOT NULL AND itemid IS NOT NULL AND rating IS NOT NULL)"""


def stream_store_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the rating feed, dropping incomplete and duplicate events."""
    store = create_empty_store(spark)
    ingest.store_feed(
        read_stream(spark, data_dir, "rating_feed"), store
    ).awaitTermination()
    return store.read("feed_ratings")


STREAM_STORE_FEED_SQL = f"""
WITH {_EVENTS_CTE}
SELECT * EXCLUDE (day_start), coalesce(floor(epoch(received_at))::BIGINT - 3600 > ts, false) AS is_late
FROM complete"""


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest streamed rating for each user-item pair."""
    store = create_empty_store(spark)
    ingest.current_ratings(
        read_stream(spark, data_dir, "rating_feed"), store
    ).awaitTermination()
    return store.read("live_ratings")


STREAM_CURRENT_RATINGS_SQL = f"""
WITH {_EVENTS_CTE}
SELECT userid, itemid, event_id, rating, ts FROM complete
QUALIFY row_number() OVER (PARTITION BY userid, itemid ORDER BY ts DESC NULLS LAST, event_id DESC) = 1"""


def stream_upsert_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply streamed `upsert` requests and return the updated or inserted documents."""
    store = create_store_with_tables(spark, data_dir, "ratings")
    ingest.upsert_documents(
        read_stream(spark, data_dir, "doc_requests"), store
    ).awaitTermination()
    return filter_requested_documents(
        store.read("ratings"),
        read_table(spark, data_dir, "doc_requests").filter(F.col("verb") == "upsert"),
    )


STREAM_UPSERT_DOCS_SQL = UPSERTED_DOCS_SQL


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts of ratings, distinct users, distinct items and new users in the feed."""
    store = create_empty_store(spark)
    monitors.daily_summary(
        read_stream(spark, data_dir, "rating_feed"), store
    ).awaitTermination()
    return store.read("daily_summary")


STREAM_DAILY_SUMMARY_SQL = f"""
WITH {_EVENTS_CTE}
SELECT day_start, count(*) AS n_ratings, count(DISTINCT userid) AS n_users, count(DISTINCT itemid) AS n_items,
       count(DISTINCT userid) FILTER (day_start = first_day) AS n_new_users
FROM (SELECT *, min(day_start) OVER (PARTITION BY userid) AS first_day FROM complete WHERE ts IS NOT NULL)
GROUP BY day_start"""


def stream_trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's top 50 items by rating count in each 7-day sliding window."""
    store = create_empty_store(spark)
    monitors.trending_items(
        read_stream(spark, data_dir, "rating_feed"), store
    ).awaitTermination()
    return store.read("trending_items")


STREAM_TRENDING_ITEMS_SQL = f"""
WITH {_EVENTS_CTE}
SELECT period_start, row_number() OVER (PARTITION BY period_start ORDER BY count(*) DESC, itemid)::INT AS place,
       itemid, count(*) AS n_ratings
FROM (SELECT day_start - 86400 * unnest(range(7)) AS period_start, itemid
      FROM events WHERE itemid IS NOT NULL AND ts IS NOT NULL)
GROUP BY period_start, itemid QUALIFY place <= 50"""


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's daily coverage, RMSE and MAE on the feed."""
    store = create_empty_store(spark)
    monitors.model_error(
        read_stream(spark, data_dir, "rating_feed"),
        load_saved_model(spark, data_dir),
        store,
    ).awaitTermination()
    return store.read("daily_error").select(
        "day_start", "n_events", "n_scored", "rmse", "mae"
    )


STREAM_MODEL_ERROR_SQL = f"""
WITH {_EVENTS_CTE},
errors AS (
    SELECT event_id, {SCORE} - rating AS error
    FROM complete JOIN user_factors u USING (userid) JOIN item_factors i USING (itemid))
SELECT day_start, count(*) AS n_events, count(error) AS n_scored, sqrt(avg(error ** 2)) AS rmse, avg(abs(error)) AS mae
FROM complete LEFT JOIN errors USING (event_id) WHERE ts IS NOT NULL GROUP BY day_start"""


def stream_refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user factors to streamed ratings and return the top 10 recommendations for each user in the feed."""
    store = create_empty_store(spark)
    item_factors = read_table(spark, data_dir, "item_factors")
    learning.refresh_recommendations(
        read_stream(spark, data_dir, "rating_feed"), item_factors, store
    ).awaitTermination()
    return store.read("live_lists")


def stream_retrain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model promotion decision for each retraining run triggered by the feed."""
    serving_store = create_store_with_tables(
        spark, data_dir, "user_factors", "item_factors"
    )
    ratings = read_table(spark, data_dir, "ratings")
    learning.retrain(
        read_stream(spark, data_dir, "rating_feed"), ratings, serving_store
    ).awaitTermination()
    return serving_store.read("promotions", PROMOTIONS)
