"""Jobs that ingest ratings files, item files and the live feed into the store.

Tables written: `ratings`, `user_lists`, `items` and `movies`; `loaded_files` and `import_status`
track the ratings' source files; `rejected_*` tables hold quarantined records.
"""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tastemill.functions.ratings import is_complete
from tastemill.functions.text import generate_doc_id
from tastemill.operators.joins import lookup_join
from tastemill.operators.merge import (
    current_ratings,
    upsert_catalog,
    reindex_ratings,
    with_index_counts,
)
from tastemill.operators.parsing import (
    filter_valid_lines,
    filter_malformed_lines,
    parse_items,
    parse_ratings,
)
from tastemill.schemas import MOVIES, RATINGS, USER_LISTS
from tastemill.session import checkpoint
from tastemill.sources.store import Commit, Store
from tastemill.sources.text import LineSource, Scan

_FILE_NAME = StructField("file_name", StringType())

# Imported rows also record their source file.
IMPORTED_RATINGS = StructType([*RATINGS, _FILE_NAME])
IMPORTED_ITEMS = StructType([_FILE_NAME, StructField("line_no", LongType()), *MOVIES])
LOADED_FILES = StructType(
    [
        _FILE_NAME,
        StructField("n_lines", LongType()),
        StructField("n_rejected", LongType()),
    ]
)

# Watermark for the last line loaded. Malformed lines also consume indexes, so it may exceed the highest stored idx.
LAST_IDX = "last_idx"


def import_ratings(
    source: LineSource, store: Store, fail_fast: bool = False, marks: dict | None = None
) -> DataFrame:
    """Recreate the store from ratings files, numbering their lines as `idx`. Returns the ratings.

    Malformed lines are quarantined. With `fail_fast` they fail the job, leaving the existing store unchanged.
    `marks` are recorded in the same commit.
    """
    start_time = time.monotonic()
    report_skipped_files(source)
    scan = source.scan(parse_ratings, across_files=True)
    with store.commit(recreate=True) as commit:
        commit.create("user_lists", USER_LISTS)
        n_lines, n_rejected = _append_new_lines(
            commit, scan, last_idx=0, fail_fast=fail_fast
        )
        for name, value in (marks or {}).items():
            commit.mark(name, value)
    elapsed_seconds = int(time.monotonic() - start_time)
    print(
        f"Imported {n_lines - n_rejected} ratings and rejected {n_rejected} lines in {elapsed_seconds} s"
    )
    return store.read("ratings")


def append_ratings(source: LineSource, store: Store) -> DataFrame:
    """Incrementally load new ratings files, continuing the store's `idx` sequence.

    Each batch commits its ratings, rejected lines and `loaded_files` entries atomically, so files load exactly once.
    """
    report_skipped_files(source)
    max_idx = F.greatest(F.max("idx"), F.lit(store.mark(LAST_IDX)).cast("bigint"))
    last_idx = store.read("ratings", RATINGS).agg(max_idx).collect()[0][0] or 0
    for file_batch in source.unseen(store.read("loaded_files", LOADED_FILES)):
        with store.commit() as commit:
            n_lines, _ = _append_new_lines(
                commit, file_batch.scan(parse_ratings, across_files=True), last_idx
            )
        last_idx += n_lines
    return store.read("ratings")


def import_whole_files(source: LineSource, store: Store) -> DataFrame:
    """Recreate the store from the files that have no malformed lines. Returns each file's status."""
    report_skipped_files(source)
    lines = source.scan(parse_ratings, across_files=True).lines
    first_bad_line = F.min(F.when(F.col("reason").isNotNull(), F.col("line_no")))
    by_file = lines.groupBy("file_name")
    file_stats = checkpoint(
        by_file.agg(
            F.count("*").alias("n_lines"), first_bad_line.alias("first_bad_line")
        )
    )
    valid_files = file_stats.filter(F.col("first_bad_line").isNull())

    with store.commit(recreate=True) as commit:
        commit.create("user_lists", USER_LISTS)
        accepted_lines = lookup_join(
            filter_valid_lines(lines),
            valid_files.select("file_name"),
            ["file_name"],
            "left_semi",
        )
        stored_by_file = commit.replace(
            "ratings", _with_document_metadata(accepted_lines), IMPORTED_RATINGS
        ).groupBy("file_name")
        commit.replace("rejected_rating_lines", filter_malformed_lines(lines))
        commit.replace(
            "loaded_files",
            valid_files.selectExpr("file_name", "n_lines", "0L AS n_rejected"),
        )

        totals = stored_by_file.agg(
            F.count("*").alias("rows_stored"), F.sum("rating").alias("rating_sum")
        )
        status = (
            F.when(F.col("first_bad_line").isNull(), "loaded")
            .otherwise("failed")
            .alias("status")
        )
        report = file_stats.select(
            "file_name", "n_lines", status, "first_bad_line"
        ).join(totals, "file_name", "left")
        return commit.replace(
            "import_status", report.fillna(0, ["rows_stored", "rating_sum"])
        )


def check_ratings(source: LineSource, store: Store) -> DataFrame:
    """Validate ratings files and quarantine malformed lines, without importing any ratings."""
    report_skipped_files(source)
    with store.commit() as commit:
        return commit.replace(
            "rejected_rating_lines",
            filter_malformed_lines(source.scan(parse_ratings).lines),
        )


def import_items(source: LineSource, store: Store) -> DataFrame:
    """Overwrite `items` with the valid lines from the item files."""
    report_skipped_files(source)
    lines = source.scan(parse_items).lines
    with store.commit() as commit:
        commit.replace("rejected_item_lines", filter_malformed_lines(lines))
        return commit.replace("items", filter_valid_lines(lines), IMPORTED_ITEMS)


def merge_catalog(source: LineSource, store: Store) -> DataFrame:
    """Upsert the item files into `movies`. Returns the catalog with each item's outcome."""
    report_skipped_files(source)
    lines = source.scan(parse_items).lines
    merged = checkpoint(
        upsert_catalog(store.read("movies", MOVIES), filter_valid_lines(lines))
    )
    with store.commit() as commit:
        commit.replace("movies", merged, MOVIES)
        commit.replace("rejected_item_lines", filter_malformed_lines(lines))
    return merged


def merge_feed(ratings: DataFrame, feed: DataFrame, store: Store) -> DataFrame:
    """Merge stored ratings and the live feed into `current_ratings`, keeping the latest per user and item."""
    incomplete = ratings.filter(~is_complete()).unionByName(
        feed.filter(~is_complete()).distinct(), allowMissingColumns=True
    )
    with store.commit() as commit:
        commit.replace("rejected_ratings", incomplete)
        return commit.replace("current_ratings", current_ratings(ratings, feed))


def renumber(store: Store) -> DataFrame:
    """Reindex `ratings` with a unique, contiguous `idx`. Returns each document's old and new index."""
    reindexed = reindex_ratings(store.read("ratings"))
    with store.commit() as commit:
        commit.replace(
            "ratings",
            reindexed.withColumn("idx", F.col("new_idx")),
            store.schema("ratings"),
        )
        commit.mark(LAST_IDX, None)
    return with_index_counts(reindexed).select(
        "doc_id", F.col("idx").alias("old_idx"), "new_idx", "n_sharing"
    )


def report_skipped_files(source: LineSource) -> None:
    """Print the count and total size of skipped files if any of them contain data."""
    n_files, n_bytes = source.skipped()
    if n_bytes > 0:
        print(
            f"Skipped {n_files} hidden, unfinished or empty files with {n_bytes} bytes"
        )


def quarantine_malformed_lines(commit: Commit, scan: Scan) -> DataFrame:
    """Append the malformed lines to `rejected_rating_lines`. Returns the scanned files with their `n_rejected`."""
    rejected = commit.append(
        "rejected_rating_lines", filter_malformed_lines(scan.lines)
    )
    counts = rejected.groupBy("file_name").agg(F.count("*").alias("n_rejected"))
    return scan.files.join(counts, "file_name", "left").fillna(0, ["n_rejected"])


def _append_new_lines(
    commit: Commit, scan: Scan, last_idx: int, fail_fast: bool = False
) -> tuple[int, int]:
    """Append the valid lines with `idx` offset by `last_idx`. Returns the total and rejected line counts."""
    valid_lines = filter_valid_lines(scan.lines, fail_fast).withColumn(
        "idx", F.col("idx") + last_idx
    )
    commit.append("ratings", _with_document_metadata(valid_lines), IMPORTED_RATINGS)
    file_stats = commit.append("loaded_files", quarantine_malformed_lines(commit, scan))
    n_lines, n_rejected = (
        file_stats.agg(F.sum("n_lines"), F.sum("n_rejected")).fillna(0).collect()[0]
    )
    commit.mark(LAST_IDX, last_idx + n_lines)
    return n_lines, n_rejected


def _with_document_metadata(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {"doc_id": generate_doc_id(F.col("idx")), "doc_version": F.lit(1)}
    )
