"""Scoring, recommendation and similarity queries based on the saved model and item co-occurrence."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import approximate, cooccurrence, recommend
from tastemill.operators.lists import explode_user_lists
from tastemill.operators.splits import TRAIN, filter_by_split
from tastemill.operators.topk import explode_matches
from tastemill.plans.recommender import publish_lists
from tastemill.queries.common import (
    ALL_SCORES_CTE,
    GENRES_CTE,
    LISTED_ITEMS,
    LATEST_LISTS_CTE,
    SCORE,
    SPLIT_CTE,
    TOP_TEN_CTE,
    USER_RANK,
    load_saved_model,
    create_store_with_tables,
    read_table,
)


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each requested pair whose user and item are both in the saved model."""
    return load_saved_model(spark, data_dir).score(
        read_table(spark, data_dir, "score_requests"), "score"
    )


SCORE_PAIRS_SQL = f"""
SELECT request_id, userid, itemid, {SCORE} AS score
FROM score_requests JOIN user_factors u USING (userid) JOIN item_factors i USING (itemid)"""


def rerank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate items for each request and user by predicted rating."""
    return recommend.reranked(
        load_saved_model(spark, data_dir), read_table(spark, data_dir, "score_requests")
    )


RERANK_CANDIDATES_SQL = f"""
SELECT request_id, userid, list(itemid ORDER BY score DESC NULLS LAST, itemid) AS itemids,
       count(score)::INT AS n_scored, max(score) AS best_score
FROM (SELECT DISTINCT * FROM score_requests WHERE userid IS NOT NULL AND itemid IS NOT NULL)
LEFT JOIN (SELECT DISTINCT * FROM ({SCORE_PAIRS_SQL})) USING (request_id, userid, itemid)
GROUP BY request_id, userid"""


def recommend_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 items for each training user, including items they have already rated."""
    train_df = filter_by_split(read_table(spark, data_dir, "ratings"), TRAIN)
    return explode_matches(
        recommend.recommend_items(load_saved_model(spark, data_dir), users=train_df)
    )


RECOMMEND_TOP_K_SQL = f"""
WITH {SPLIT_CTE}, {TOP_TEN_CTE}
SELECT * FROM top_ten WHERE userid IN (SELECT userid FROM split WHERE split_name = 'train')"""


def recommend_top_k_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 10 items for each user by scoring a reduced candidate set."""
    return explode_matches(
        approximate.recommend_items_approx(load_saved_model(spark, data_dir))
    )


def recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 catalog titles that each user has not rated."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    return recommend.recommend_unseen_titles(
        load_saved_model(spark, data_dir), ratings, movies
    )


RECOMMEND_UNSEEN_SQL = f"""
WITH {ALL_SCORES_CTE}
SELECT userid, {USER_RANK}, itemid, title, score
FROM all_scores JOIN movies USING (itemid) ANTI JOIN ratings USING (userid, itemid) QUALIFY place <= 10"""


def recommend_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 titles in each user's most frequently rated genre."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    return recommend.recommend_in_favourite_genre(
        load_saved_model(spark, data_dir), ratings, movies
    )


RECOMMEND_BY_GENRE_SQL = f"""
WITH {ALL_SCORES_CTE}, {GENRES_CTE},
favourites AS (
    SELECT userid, genre FROM ratings JOIN genres USING (itemid) GROUP BY userid, genre
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY count(DISTINCT itemid) DESC, genre) = 1)
SELECT userid, {USER_RANK}, genre, itemid, score
FROM all_scores JOIN favourites USING (userid) JOIN genres USING (itemid, genre) QUALIFY place <= 10"""


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend items to all known users, falling back to popular unrated titles for cold-start users."""
    ratings = read_table(spark, data_dir, "ratings")
    feed = read_table(spark, data_dir, "rating_feed")
    return recommend.lists_with_fallback(
        load_saved_model(spark, data_dir), ratings, feed
    )


RECOMMEND_WITH_FALLBACK_SQL = f"""
WITH {TOP_TEN_CTE},
seen AS (SELECT userid, itemid FROM ratings UNION SELECT userid, itemid FROM rating_feed),
users AS (
    SELECT DISTINCT userid, if(userid IN (SELECT userid FROM user_factors), 'model', 'popular') AS origin
    FROM seen WHERE userid IS NOT NULL),
counts AS (SELECT itemid, count(*) AS score FROM ratings WHERE itemid IS NOT NULL GROUP BY itemid),
entries AS (
    SELECT userid, place, itemid FROM top_ten
    UNION ALL
    SELECT userid, {USER_RANK}, itemid
    FROM (FROM users, counts WHERE origin = 'popular') ANTI JOIN seen USING (userid, itemid) QUALIFY place <= 10)
SELECT userid, origin, coalesce(list(itemid ORDER BY place) FILTER (itemid IS NOT NULL), []) AS itemids
FROM users LEFT JOIN entries USING (userid) GROUP BY userid, origin"""


def recommend_users_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users for each item by predicted rating."""
    return recommend.recommend_users(load_saved_model(spark, data_dir))


RECOMMEND_USERS_FOR_ITEMS_SQL = f"""
WITH {ALL_SCORES_CTE}
SELECT itemid, row_number() OVER (PARTITION BY itemid ORDER BY score DESC, userid)::INT AS place, userid, score
FROM all_scores QUALIFY place <= 10"""


def recommend_implicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 unrated items that each training user is most likely to rate next."""
    return recommend.recommend_next_items(
        filter_by_split(read_table(spark, data_dir, "ratings"), TRAIN)
    )


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 items, each paired with the most similar other item the user rated highly."""
    return recommend.recommend_with_explanations(
        load_saved_model(spark, data_dir), read_table(spark, data_dir, "ratings")
    )


EXPLAIN_RECOMMENDATIONS_SQL = f"""
WITH {TOP_TEN_CTE}, items AS (
    SELECT itemid, features::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS length FROM item_factors WHERE length > 0),
cosines AS (
    SELECT t.userid, place, b.itemid AS because_itemid, list_dot_product(a.v, b.v) / (a.length * b.length) AS similarity
    FROM top_ten t JOIN items a USING (itemid) JOIN ratings r ON r.userid = t.userid JOIN items b ON b.itemid = r.itemid
    WHERE rating >= 4 AND a.itemid <> b.itemid
    QUALIFY row_number() OVER (PARTITION BY t.userid, place ORDER BY round(similarity, 9) DESC, because_itemid) = 1)
SELECT userid, place, itemid, because_itemid, similarity FROM top_ten LEFT JOIN cosines USING (userid, place)"""


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's 10 nearest neighbours by cosine similarity of the saved item factors."""
    return recommend.similar_items(read_table(spark, data_dir, "item_factors"))


SIMILAR_ITEMS_SQL = """
WITH items AS (
    SELECT itemid, features::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS length FROM item_factors WHERE length > 0),
cosines AS (
    SELECT a.itemid, b.itemid AS other_itemid, list_dot_product(a.v, b.v) / (a.length * b.length) AS similarity
    FROM items a JOIN items b ON a.itemid <> b.itemid)
SELECT itemid, place::INT AS place, other_itemid, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY itemid ORDER BY round(similarity, 9) DESC, other_itemid) AS place
      FROM cosines QUALIFY place <= 10)"""


def similar_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 10 approximate nearest neighbours without an all-pairs comparison."""
    return approximate.similar_users(read_table(spark, data_dir, "user_factors"))


def co_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top 10 co-rated items by Jaccard similarity of their raters."""
    return cooccurrence.co_rated_items(read_table(spark, data_dir, "ratings"))


CO_RATED_ITEMS_SQL = """
WITH pairs AS (
    SELECT *, count(*) OVER (PARTITION BY itemid) AS n
    FROM (SELECT DISTINCT userid, itemid FROM ratings WHERE userid IS NOT NULL AND itemid IS NOT NULL)),
shared AS (
    SELECT a.itemid, b.itemid AS other_itemid, count(*) AS n_both, count(*) / (a.n + b.n - count(*)) AS overlap
    FROM pairs a JOIN pairs b ON a.userid = b.userid AND a.itemid <> b.itemid GROUP BY a.itemid, b.itemid, a.n, b.n)
SELECT itemid, row_number() OVER (PARTITION BY itemid ORDER BY overlap DESC, other_itemid)::INT AS place,
       other_itemid, n_both, overlap
FROM shared QUALIFY place <= 10"""


def write_user_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the saved model's recommendation lists and return one document per user."""
    outcomes = publish_lists(
        load_saved_model(spark, data_dir),
        create_store_with_tables(spark, data_dir, "user_lists"),
    )
    return outcomes.select("userid", "itemids", "outcome", "old_doc_id")


WRITE_USER_DOCS_SQL = f"""
WITH {TOP_TEN_CTE}, {LATEST_LISTS_CTE},
fresh AS (
    SELECT userid, coalesce(string_agg(itemid, ',' ORDER BY place), '') AS listed
    FROM user_factors LEFT JOIN top_ten USING (userid) GROUP BY userid)
SELECT userid, coalesce(listed, itemids) AS itemids,
       CASE WHEN listed IS NULL THEN 'kept' WHEN doc_id IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome,
       doc_id AS old_doc_id
FROM fresh FULL JOIN newest_lists USING (userid)"""


def expand_user_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each user's latest stored list into ranked rows with titles."""
    return explode_user_lists(
        read_table(spark, data_dir, "user_lists"), read_table(spark, data_dir, "movies")
    )


EXPAND_USER_DOCS_SQL = f"""
WITH {LATEST_LISTS_CTE},
entries AS (
    SELECT userid, generate_subscripts(listed, 1)::INT AS place, unnest(listed) AS itemid
    FROM (SELECT userid, {LISTED_ITEMS} AS listed FROM newest_lists))
SELECT userid, place, e.itemid, m.itemid IS NOT NULL AS in_catalog, title
FROM entries e LEFT JOIN movies m ON m.itemid = e.itemid WHERE e.itemid IS NOT NULL"""
