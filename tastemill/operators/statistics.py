"""Exact summary statistics for the stored ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.errors import variance
from tastemill.functions.ratings import (
    all_not_null,
    genre_names,
    is_complete,
    latest_record,
)
from tastemill.operators.joins import lookup_join
from tastemill.operators.ordering import top_n
from tastemill.operators.splits import is_usable
from tastemill.schemas import GENRE_FLAGS, GENRES, RATING_FIELDS
from tastemill.session import checkpoint

STARS = range(1, 6)


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct non-null user-item pairs."""
    return ratings.select("userid", "itemid").dropna().distinct()


def item_counts(ratings: DataFrame) -> DataFrame:
    return (
        ratings.filter(all_not_null("itemid"))
        .groupBy("itemid")
        .agg(F.count("*").alias("n_ratings"))
    )


def item_genres(movies: DataFrame, *columns: str) -> DataFrame:
    """Explode the catalog into one row per item and genre."""
    return movies.select("itemid", *columns, F.explode(genre_names()).alias("genre"))


def rating_summary(ratings: DataFrame) -> DataFrame:
    return ratings.agg(
        F.count_distinct("userid").alias("n_users"),
        F.count_distinct("itemid").alias("n_items"),
    )


def most_rated(ratings: DataFrame, n: int = 50) -> DataFrame:
    """Return the top `n` items by rating count, breaking ties by lowest id."""
    top_items = item_counts(ratings).orderBy(F.desc("n_ratings"), "itemid").limit(n)
    ranking = F.sort_array(
        F.collect_list(F.struct(-F.col("n_ratings"), "itemid", "n_ratings"))
    )
    ranked_items = top_items.agg(ranking.alias("ranking")).select(
        F.posexplode("ranking")
    )
    return ranked_items.select(
        (F.col("pos") + 1).alias("place"), "col.itemid", "col.n_ratings"
    )


def most_rated_by_genre(
    ratings: DataFrame, movies: DataFrame, n: int = 50
) -> DataFrame:
    """Return the `n` most rated titles per genre, with each title's share of the genre's ratings."""
    counts = checkpoint(
        item_counts(ratings).join(item_genres(movies, "title"), "itemid")
    )
    genre_totals = counts.groupBy("genre").agg(F.sum("n_ratings").alias("total"))
    top_items = top_n(counts, ["genre"], [F.desc("n_ratings"), "itemid"], n).join(
        genre_totals, "genre"
    )
    share = F.col("n_ratings") / F.col("total")
    return top_items.select(
        "genre", "place", "itemid", "title", "n_ratings", share.alias("genre_share")
    )


def user_profiles(ratings: DataFrame) -> DataFrame:
    """Compute each user's rating and item counts, rating mean and standard deviation, and timestamp range."""
    return ratings.groupBy("userid").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("itemid").alias("n_items"),
        F.avg("rating").alias("mean_rating"),
        F.sqrt(variance(F.col("rating"))).alias("sd_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def item_votes(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate votes for every rated or catalog item. A vote is a user's latest rating of the item."""
    by_pair = ratings.filter(is_complete()).groupBy("userid", "itemid")
    votes = by_pair.agg(
        F.count("*").alias("n"),
        latest_record(["ts", "doc_id"], "rating")["rating"].alias("vote"),
    )
    totals = votes.groupBy("itemid").agg(
        F.sum("n").alias("n_ratings"),
        F.count("*").alias("n_votes"),
        F.avg("vote").alias("mean_vote"),
        F.array([F.count_if(F.col("vote") == stars) for stars in STARS]).alias(
            "star_counts"
        ),
    )
    items = (
        movies.select("itemid", "title")
        .join(totals, "itemid", "full")
        .fillna(0, ["n_ratings", "n_votes"])
    )
    return items.withColumn(
        "star_counts", F.coalesce("star_counts", F.lit([0] * len(STARS)))
    )


def audit_rating_quality(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the ratings that would break or bias training, per data quality check, in a single scan."""

    def overflows_int32(column: str) -> Column:
        return ~F.col(column).between(-(2**31), 2**31 - 1)

    row_checks = {
        "missing_field": ~is_usable(),
        "missing_ts": F.col("ts").isNull(),
        "rating_range": ~F.col("rating").between(min(STARS), max(STARS)),
        "wide_id": overflows_int32("userid") | overflows_int32("itemid"),
        "unknown_item": all_not_null("itemid") & F.col("catalogued").isNull(),
    }
    unique_keys = {
        "repeated_idx": ["idx", "idx"],
        "repeated_pair": ["userid", "itemid"],
    }
    n_rows = F.col("count")
    catalog = movies.selectExpr("itemid", "true AS catalogued")
    distinct_ratings = lookup_join(
        ratings.groupBy(RATING_FIELDS).count(),
        catalog,
        ["itemid"],
        "left",
        like=ratings,
    )

    # Each distinct row emits one counter per row-level check and one per key checked for duplicates.
    def build_counter(
        name: str,
        count: Column,
        key_a: Column | str = F.lit(0),
        key_b: Column | str = F.lit(0),
    ) -> Column:
        return F.struct(F.lit(name), key_a, key_b, count).cast(
            "struct<name: string, a: bigint, b: bigint, n: bigint>"
        )

    counters = [
        build_counter(name, F.when(failed, n_rows))
        for name, failed in row_checks.items()
    ] + [build_counter("repeated_row", n_rows - 1)]
    counters += [
        build_counter(name, F.when(all_not_null(*keys), n_rows), *keys)
        for name, keys in unique_keys.items()
    ]
    grouped = (
        distinct_ratings.select(F.inline(F.array(counters)))
        .filter("n > 0")
        .groupBy("name", "a", "b")
    )
    violations = grouped.agg(
        (F.sum("n") - F.col("name").isin(*unique_keys).cast("int")).alias("n")
    )
    check_names = [*row_checks, *unique_keys, "repeated_row"]
    totals = violations.agg(
        *(
            F.sum(F.when(F.col("name") == name, F.col("n"))).alias(name)
            for name in check_names
        )
    )
    return totals.fillna(0).unpivot([], check_names, "check_name", "n_rows")


def favourite_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each user's top genre by distinct items rated, breaking ties alphabetically."""
    genres = sorted(GENRES)
    rated_items = lookup_join(
        rated_pairs(ratings),
        movies.select("itemid", *GENRE_FLAGS),
        ["itemid"],
        like=ratings,
    )
    genre_counts = F.expr(
        f"array({', '.join(f'count_if(is_{genre})' for genre in genres)})"
    )
    users = (
        rated_items.groupBy("userid")
        .agg(genre_counts.alias("counts"))
        .filter(F.array_max("counts") > 0)
    )
    top_genre_pos = F.array_position("counts", F.array_max("counts")).cast("int")
    return users.select(
        "userid", F.element_at(F.lit(genres), top_genre_pos).alias("genre")
    )
