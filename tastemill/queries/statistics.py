"""Rating statistics: counts, rankings, data quality checks, approximate aggregates and connected components."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import sketches, statistics
from tastemill.operators.components import user_components
from tastemill.operators.splits import TRAIN, filter_by_split
from tastemill.plans.reports import add_to_audiences, summarize
from tastemill.queries.common import (
    GENRES_CTE,
    SPLIT_CTE,
    create_empty_store,
    read_table,
)


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users and items."""
    return statistics.rating_summary(read_table(spark, data_dir, "ratings"))


RATING_SUMMARY_SQL = "SELECT count(DISTINCT userid) AS n_users, count(DISTINCT itemid) AS n_items FROM ratings"


def summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct user and item counts, with the summary message that the job prints."""
    return summarize(read_table(spark, data_dir, "ratings"))


SUMMARY_JOB_SQL = f"SELECT *, n_users || ' users rated ' || n_items AS sentence FROM ({RATING_SUMMARY_SQL})"


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 items by rating count."""
    return statistics.most_rated(read_table(spark, data_dir, "ratings"))


ITEM_POPULARITY_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, itemid)::INT AS place, itemid, count(*) AS n_ratings
FROM ratings WHERE itemid IS NOT NULL GROUP BY itemid QUALIFY place <= 50"""


def popularity_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 titles in each genre by rating count."""
    return statistics.most_rated_by_genre(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


POPULARITY_BY_GENRE_SQL = f"""
WITH {GENRES_CTE}
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC, itemid)::INT AS place, itemid, title,
       count(*) AS n_ratings, count(*) / sum(count(*)) OVER (PARTITION BY genre) AS genre_share
FROM ratings JOIN genres USING (itemid) GROUP BY genre, itemid, title QUALIFY place <= 50"""


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics per item, counting only each user's latest rating as a vote."""
    return statistics.item_votes(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


ITEM_RATING_STATS_SQL = f"""
WITH votes AS (
    SELECT itemid, rating, CASE WHEN row_number() OVER (
               PARTITION BY userid, itemid ORDER BY ts DESC NULLS LAST, doc_id DESC) = 1 THEN rating END AS vote
    FROM ratings WHERE userid IS NOT NULL AND itemid IS NOT NULL AND rating IS NOT NULL)
SELECT itemid, title, count(rating) AS n_ratings, count(vote) AS n_votes, avg(vote) AS mean_vote,
       [{", ".join(f"count(*) FILTER (vote = {stars})" for stars in range(1, 6))}] AS star_counts
FROM movies FULL JOIN votes USING (itemid) GROUP BY ALL"""


def training_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and standard deviation of each user's ratings in the train split."""
    return statistics.user_profiles(
        filter_by_split(read_table(spark, data_dir, "ratings"), TRAIN)
    )


TRAINING_USER_PROFILES_SQL = f"""
WITH {SPLIT_CTE}
SELECT userid, count(*) AS n_ratings, count(DISTINCT itemid) AS n_items, avg(rating) AS mean_rating,
       stddev_pop(rating) AS sd_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM split WHERE split_name = 'train' GROUP BY userid"""


def rating_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored ratings that fail each of eight data quality checks."""
    return statistics.audit_rating_quality(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


RATING_STORE_AUDIT_SQL = """
UNPIVOT (
    SELECT count(*) FILTER (idx IS NULL OR userid IS NULL OR itemid IS NULL OR rating IS NULL) AS missing_field,
           count(*) FILTER (ts IS NULL) AS missing_ts,
           count(*) FILTER (rating < 1 OR rating > 5) AS rating_range,
           count(*) FILTER (greatest(userid, itemid) > 2147483647 OR least(userid, itemid) < -2147483648) AS wide_id,
           count(itemid) FILTER (itemid NOT IN (SELECT itemid FROM movies)) AS unknown_item,
           count(idx) - count(DISTINCT idx) AS repeated_idx,
           count(pair) - count(DISTINCT pair) AS repeated_pair,
           count(*) - count(DISTINCT [idx, userid, itemid, rating, ts]) AS repeated_row
    FROM (SELECT *, userid || ' ' || itemid AS pair FROM ratings)
) ON COLUMNS(*) INTO NAME check_name VALUE n_rows"""


def rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's connected component in the user-item rating graph."""
    return user_components(read_table(spark, data_dir, "ratings"))


def summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user, item and pair counts, and the density of the rating matrix."""
    return sketches.approximate_summary(read_table(spark, data_dir, "ratings"))


def heavy_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users and items that account for roughly 0.4% or more of the ratings."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "ratings"))


def genre_audience_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct raters per genre in the store, the feed and both, using persisted sketches."""
    store = create_empty_store(spark)
    movies = read_table(spark, data_dir, "movies")
    add_to_audiences(read_table(spark, data_dir, "ratings"), movies, "stored", store)
    audience_sketches = add_to_audiences(
        read_table(spark, data_dir, "rating_feed"), movies, "feed", store
    )
    return sketches.audience_sizes(audience_sketches, ["stored", "feed"])
