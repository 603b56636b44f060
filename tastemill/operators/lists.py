"""Recommendation list documents: comma-separated item ids per user, appended on each run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import all_not_null, is_complete, latest_record
from tastemill.functions.text import to_comma_list, generate_doc_id, parse_item_ids
from tastemill.operators.joins import lookup_join
from tastemill.operators.ordering import Timeline


def to_user_documents(recommendations: DataFrame) -> DataFrame:
    """Convert each user's `matches` to a user document with a generated id and the match `scores`."""
    return recommendations.select(
        generate_doc_id(F.col("userid")).alias("doc_id"),
        "userid",
        to_comma_list(F.col("matches.id")).alias("itemids"),
        F.current_timestamp().alias("written_at"),
        F.col("matches.score").alias("scores"),
    )


def get_latest_documents(user_lists: DataFrame) -> DataFrame:
    """Return the latest document for each user, breaking ties by highest `doc_id`."""
    by_user = user_lists.filter(all_not_null("userid")).groupBy("userid")
    return by_user.agg(
        latest_record(["written_at", "doc_id"], "itemids").alias("newest")
    ).select("userid", "newest.*")


def replace_documents(user_lists: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into the latest documents by user. Adds `outcome` and `old_doc_id`."""
    document = F.struct("doc_id", "itemids", "written_at")
    existing = get_latest_documents(user_lists).select("userid", document.alias("old"))
    joined = existing.join(
        updates.select("userid", document.alias("new")), "userid", "full"
    )
    outcome = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("old").isNull(), "inserted")
        .otherwise("replaced")
    )
    merged = joined.withColumn("chosen", F.coalesce("new", "old"))
    return merged.select(
        "userid",
        "chosen.*",
        outcome.alias("outcome"),
        F.col("old.doc_id").alias("old_doc_id"),
    )


def explode_user_lists(user_lists: DataFrame, movies: DataFrame) -> DataFrame:
    """Explode each user's latest list into rows with titles. Invalid entries leave gaps in `place`."""
    entries = get_latest_documents(user_lists).select(
        "userid", F.posexplode(parse_item_ids(F.col("itemids")))
    )
    ranked = entries.select(
        "userid", (F.col("pos") + 1).alias("place"), F.col("col").alias("itemid")
    ).dropna()
    catalog = movies.select("itemid", F.lit(True).alias("in_catalog"), "title")
    with_titles = lookup_join(ranked, catalog, ["itemid"], "left").fillna(
        {"in_catalog": False}
    )
    return with_titles.select("userid", "place", "itemid", "in_catalog", "title")


def join_lists_as_of(events: DataFrame, user_lists: DataFrame) -> DataFrame:
    """As-of join each distinct event to its user's latest document, adding `written_at` and `listed`.

    Documents are forward-filled along a per-user timeline, so each event matches at most one document.
    Events that precede their user's first document are dropped.
    """
    document = F.struct(
        "written_at", F.array_compact(parse_item_ids(F.col("itemids"))).alias("listed")
    )
    list_rows = user_lists.filter(all_not_null("userid")).select(
        "userid",
        F.unix_micros("written_at").alias("_at"),
        document.alias("_list"),
        F.col("doc_id").alias("_doc"),
    )
    event_rows = events.withColumn("_at", F.unix_micros("received_at"))
    timeline = Timeline.of(
        event_rows.unionByName(list_rows, allowMissingColumns=True), "userid", "_at"
    )
    segmented = timeline.segmented(
        event_rows.distinct().unionByName(list_rows, allowMissingColumns=True)
    )
    filled = timeline.fill_forward(
        segmented, ["_list"], ties=[F.col("_doc").isNull(), "_doc"]
    )
    return filled.filter(F.col("_doc").isNull() & F.col("_list").isNotNull()).select(
        *events.columns, "_list.*"
    )


def served_list_hits(user_lists: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute hit metrics per publishing run. A hit is a live rating of an item on the user's list at the time."""
    events = feed.filter(is_complete()).select(
        "event_id", "userid", "itemid", "rating", "received_at"
    )
    is_hit = F.array_contains("listed", F.col("itemid"))
    return (
        join_lists_as_of(events, user_lists)
        .groupBy("written_at")
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(is_hit).alias("n_hits"),
            (F.count_if(is_hit) / F.count("*")).alias("hit_rate"),
            F.avg(F.when(is_hit, F.col("rating"))).alias("mean_hit_rating"),
        )
    )
