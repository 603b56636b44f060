"""Reporting jobs for stored ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.sketches import audience_sketches
from tastemill.operators.statistics import rating_summary
from tastemill.session import checkpoint
from tastemill.sources.store import Store


def summarize(ratings: DataFrame) -> DataFrame:
    """Print and return the distinct user and item counts for a ratings table."""
    counts = rating_summary(ratings)
    summary = checkpoint(
        counts.withColumn(
            "sentence", F.format_string("%d users rated %d", "n_users", "n_items")
        )
    )
    print(summary.first().sentence)
    return summary


def add_to_audiences(
    ratings: DataFrame, movies: DataFrame, origin: str, store: Store
) -> DataFrame:
    """Merge the users in `ratings` into the stored HLL sketches for `origin` and return all sketches.

    The merge is idempotent and does not rescan previously added ratings.
    """
    sketches = audience_sketches(ratings, movies).withColumn("origin", F.lit(origin))
    grouped = sketches.unionByName(
        store.read("genre_audiences", sketches.schema)
    ).groupBy("genre", "origin")
    with store.commit() as commit:
        return commit.replace(
            "genre_audiences", grouped.agg(F.hll_union_agg("sketch").alias("sketch"))
        )
