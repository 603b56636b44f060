"""Queries that parse raw input lines and merge incoming data into the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.functions.ratings import genre_names
from tastemill.operators.parsing import filter_valid_lines, parse_items, parse_ratings
from tastemill.plans import loading, tables
from tastemill.queries.common import (
    VALID_ITEM_LINES_CTE,
    RATING_LINES_CTE,
    create_empty_store,
    create_store_with_tables,
    read_table,
)
from tastemill.schemas import GENRE_FLAGS, GENRES, MOVIES
from tastemill.sources.text import LineTable


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid rating lines into user ID, item ID, rating and timestamp columns."""
    lines = parse_ratings(read_table(spark, data_dir, "rating_lines"))
    return filter_valid_lines(lines).select("userid", "itemid", "rating", "ts")


READ_RATINGS_SQL = f"WITH {RATING_LINES_CTE} SELECT userid, itemid, rating, ts FROM lines WHERE reason IS NULL"


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid item lines into catalog rows."""
    return filter_valid_lines(
        parse_items(read_table(spark, data_dir, "item_lines"))
    ).select(MOVIES.names)


READ_ITEMS_SQL = f"WITH {VALID_ITEM_LINES_CTE} SELECT * EXCLUDE (file_name, line_no) FROM good_item_lines"


def line_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating line with its line number and its global index across all input files."""
    lines = (
        LineTable(read_table(spark, data_dir, "rating_lines"))
        .scan(lambda df: df, across_files=True)
        .lines
    )
    return lines.select("idx", "file_name", "line_no", "line_text")


LINE_INDEX_SQL = (
    f"WITH {RATING_LINES_CTE} SELECT idx, file_name, line_no, line_text FROM lines"
)


def rejected_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid rating lines with their file name, line number and rejection reason."""
    return loading.check_ratings(
        LineTable(read_table(spark, data_dir, "rating_lines")),
        create_empty_store(spark),
    )


REJECTED_RATING_LINES_SQL = f"""
WITH {RATING_LINES_CTE} SELECT file_name, line_no, reason, line_text FROM lines WHERE reason IS NOT NULL"""


def merge_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the item files into the catalog and return every item with its merge outcome."""
    item_lines = LineTable(read_table(spark, data_dir, "item_lines"))
    merged = loading.merge_catalog(
        item_lines, create_store_with_tables(spark, data_dir, "movies")
    )
    return merged.select(
        "itemid", "title", "ts", genre_names().alias("genres"), "outcome"
    )


_ITEM_ROW = f"{{'title': title, 'ts': ts, 'flags': [{', '.join(GENRE_FLAGS)}]}}"

MERGE_CATALOG_SQL = f"""
WITH {VALID_ITEM_LINES_CTE},
delivered AS (
    SELECT itemid, {_ITEM_ROW} AS fresh FROM good_item_lines
    QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY file_name DESC, line_no DESC) = 1),
merged AS (
    SELECT *, coalesce(fresh, stored) AS item
    FROM (SELECT itemid, {_ITEM_ROW} AS stored FROM movies) FULL JOIN delivered USING (itemid))
SELECT itemid, item.title AS title, item.ts AS ts,
       list_filter({GENRES}, lambda genre, n: item.flags[n]) AS genres,
       CASE WHEN stored IS NULL THEN 'inserted'
            WHEN item IS DISTINCT FROM stored THEN 'updated' ELSE 'unchanged' END AS outcome
FROM merged"""


def merge_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the rating feed with the stored ratings and return the latest rating for each user-item pair."""
    ratings = read_table(spark, data_dir, "ratings")
    feed = read_table(spark, data_dir, "rating_feed")
    return loading.merge_feed(ratings, feed, create_empty_store(spark))


MERGE_RATING_FEED_SQL = """
SELECT userid, itemid, rating, ts,
       CASE WHEN count(doc_id) OVER (PARTITION BY userid, itemid) = 0 THEN 'inserted'
            WHEN event_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS outcome
FROM (FROM ratings UNION ALL BY NAME FROM rating_feed)
WHERE userid IS NOT NULL AND itemid IS NOT NULL AND rating IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY userid, itemid ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST, doc_id DESC) = 1"""


def recreate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and recreate the store with the declared schemas and return the reloaded ratings."""
    store = create_store_with_tables(spark, data_dir, "ratings", "user_lists")
    return tables.recreate(store, store.read("ratings"))


RECREATE_TABLE_SQL = (
    "SELECT doc_id, doc_version, idx, userid, itemid, rating, ts FROM ratings"
)


def renumber_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored rating a unique index and return the old-to-new index mapping."""
    return loading.renumber(create_store_with_tables(spark, data_dir, "ratings"))


RENUMBER_RATINGS_SQL = """
SELECT doc_id, idx AS old_idx, row_number() OVER (ORDER BY idx NULLS LAST, doc_id) AS new_idx,
       count(*) OVER (PARTITION BY idx) AS n_sharing
FROM ratings"""
