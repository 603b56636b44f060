"""Upserts for the ratings and catalog tables, and repair of the ratings index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import is_complete, latest_record
from tastemill.operators.joins import salted_join
from tastemill.operators.ordering import number_rows
from tastemill.schemas import GENRE_FLAGS, RATINGS, conform_to_schema


def current_ratings(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge `feed` into `ratings`, returning the latest rating per user and item with its merge `outcome`.

    Ties on `ts` prefer feed rows over stored rows, then the highest event id or document id.
    The result can be passed as `ratings` to the next merge.
    """
    rows = (
        conform_to_schema(ratings, RATINGS.toNullable())
        .unionByName(feed, allowMissingColumns=True)
        .filter(is_complete())
    )
    latest = rows.groupBy("userid", "itemid").agg(
        latest_record(["ts", "event_id", "doc_id"], "rating").alias("winner"),
        F.bool_or(F.col("event_id").isNull()).alias("was_stored"),
    )
    outcome = (
        F.when(~F.col("was_stored"), "inserted")
        .when(F.col("winner.event_id").isNotNull(), "updated")
        .otherwise("kept")
    )
    return latest.select(
        "userid", "itemid", "winner.rating", "winner.ts", outcome.alias("outcome")
    )


def upsert_catalog(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each item's last update, by file name and line number, into the catalog. Adds `outcome`."""
    fields = ["title", "ts", *GENRE_FLAGS]
    latest = F.max_by(F.struct(fields), F.struct("file_name", "line_no"))
    joined = movies.select("itemid", F.struct(fields).alias("old"))
    joined = joined.join(
        updates.groupBy("itemid").agg(latest.alias("new")), "itemid", "full"
    )
    outcome = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new") != F.col("old"), "updated")
        .otherwise("unchanged")
    )
    merged = joined.select(
        "itemid", F.coalesce("new", "old").alias("row"), outcome.alias("outcome")
    )
    return merged.select("itemid", "row.*", "outcome")


def reindex_ratings(ratings: DataFrame) -> DataFrame:
    """Add a consecutive `new_idx`, ordered by `idx` (nulls last) and then `doc_id`."""
    return number_rows(ratings, [F.asc_nulls_last("idx"), "doc_id"], "new_idx")


def with_index_counts(ratings: DataFrame) -> DataFrame:
    """Add `n_sharing`, the number of rows with the same `idx`. Nulls count as one value."""
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("idx").alias("_key")
    index_counts = (
        ratings.groupBy("idx")
        .agg(F.count("*").alias("n_sharing"))
        .select(join_key, "n_sharing")
    )
    return salted_join(ratings.select("*", join_key), index_counts, ["_key"]).drop(
        "_key"
    )
