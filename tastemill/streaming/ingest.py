"""Streaming ingestion of ratings files, live ratings and document upserts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tastemill.functions.ratings import is_complete, latest_record
from tastemill.operators.documents import apply_patches, aggregate_patches
from tastemill.operators.parsing import filter_valid_lines, parse_ratings
from tastemill.plans.loading import (
    LOADED_FILES,
    quarantine_malformed_lines,
    report_skipped_files,
)
from tastemill.schemas import LINES, RATING_FIELDS, RATINGS
from tastemill.sources.store import Commit, Store
from tastemill.sources.tables import BATCH_BYTES
from tastemill.sources.text import TextFiles
from tastemill.streaming.runner import deduplicate_events, start

# An event that is received more than this many seconds after its event time is flagged as late.
LATENESS_THRESHOLD_SECONDS = 3600

FILE_RATINGS = StructType(
    [LINES["file_name"], *(RATINGS[name] for name in RATING_FIELDS)]
)


def import_lines(
    files: TextFiles,
    store: Store,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Append valid lines from new files to `file_ratings`, with per-file line numbers.

    Each micro-batch reads about `batch_bytes` of files. A multipart file is read in full when its first part
    is seen, and is recorded in `streamed_files` so that its other parts do not trigger another read.
    """

    def write_batch(new_files: DataFrame, commit: Commit) -> None:
        for file_group in files.unseen(
            store.read("streamed_files", LOADED_FILES), among=new_files
        ):
            scan = file_group.scan(parse_ratings)
            commit.append(
                "file_ratings",
                filter_valid_lines(scan.lines).withColumnRenamed("line_no", "idx"),
                FILE_RATINGS,
            )
            commit.append("streamed_files", quarantine_malformed_lines(commit, scan))

    report_skipped_files(files)
    return start("import_lines", files.arrivals(batch_bytes), store, write_batch, every)


def store_feed(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Deduplicate events, then append complete ones to `feed_ratings` and incomplete ones to `rejected_events`."""
    is_late = F.coalesce(
        F.unix_seconds("received_at") - LATENESS_THRESHOLD_SECONDS > F.col("ts"),
        F.lit(False),
    )

    def write_batch(events: DataFrame, commit: Commit) -> None:
        commit.append(
            "feed_ratings", events.filter(is_complete()).withColumn("is_late", is_late)
        )
        commit.append("rejected_events", events.filter(~is_complete()))

    return start("store_feed", deduplicate_events(feed), store, write_batch, every)


def current_ratings(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest rating per user and item into `live_ratings`, ordering by `ts` and then event id."""
    by_user_item = feed.filter(is_complete()).groupBy("userid", "itemid")
    latest_ratings = by_user_item.agg(
        latest_record(["ts", "event_id"], "rating").alias("winner")
    )

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        updates = batch_df.select(
            "userid", "itemid", "winner.event_id", "winner.rating", "winner.ts"
        )
        commit.upsert("live_ratings", updates, ["userid", "itemid"])

    return start("current_ratings", latest_ratings, store, write_batch, every)


def upsert_documents(
    requests: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Apply `upsert` requests to the store's `ratings` table, handling out-of-order arrival.

    The state holds one patch per document, aggregated from all its requests so far. Each updated patch is
    applied to a snapshot taken when the stream first started, so late requests take effect in the correct order.
    """
    if "ratings_before_upserts" not in store:
        with store.commit() as commit:
            commit.copy("ratings", "ratings_before_upserts")
    snapshot = store.read("ratings_before_upserts")
    patches = aggregate_patches(
        requests.filter(F.col("verb") == "upsert"), RATING_FIELDS
    )

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        commit.upsert("ratings", apply_patches(snapshot, batch_df), ["doc_id"])

    return start("upsert_documents", patches, store, write_batch, every)
