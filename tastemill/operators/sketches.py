"""Single-pass approximate aggregations using fixed-size sketches. Only the sketches are shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.operators.joins import lookup_join
from tastemill.operators.statistics import item_genres

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, and a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14

# Number of counters in a frequent-items sketch. The count error is at most 3.5 * total rows / counters.
_MAX_COUNTERS = 10_000


def approximate_summary(ratings: DataFrame) -> DataFrame:
    """Estimate the number of distinct users, items and rated pairs, and the density of the rating matrix."""

    def approx_distinct(column: Column | str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, _HLL_LOG_REGISTERS))

    pairs = ratings.select("userid", "itemid").dropna()
    counts = pairs.agg(
        F.count("*").alias("n_rows"),
        approx_distinct("userid").alias("n_users"),
        approx_distinct("itemid").alias("n_items"),
        approx_distinct(F.xxhash64("userid", "itemid")).alias("n_pairs"),
    )
    n_cells = F.col("n_users").cast("double") * F.col("n_items")
    return counts.withColumn("density", F.try_divide("n_pairs", n_cells))


def audience_sketches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog `sketch` of the distinct users who rated each genre."""
    with_genres = lookup_join(
        ratings.select("userid", "itemid").dropna(), item_genres(movies), ["itemid"]
    )
    return with_genres.groupBy("genre").agg(
        F.hll_sketch_agg("userid", _HLL_LOG_REGISTERS).alias("sketch")
    )


def audience_sizes(sketches: DataFrame, origins: list[str]) -> DataFrame:
    """Estimate the distinct users per genre, for each sketch `origin` and overall."""

    def estimate_users(sketch: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch, True))

    by_origin = [
        estimate_users(F.when(F.col("origin") == name, F.col("sketch"))).alias(
            f"{name}_users"
        )
        for name in origins
    ]
    return sketches.groupBy("genre").agg(
        *by_origin, estimate_users(F.col("sketch")).alias("all_users")
    )


def find_heavy_hitters(ratings: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Return the users and items whose estimated share of the ratings is at least `min_share`."""
    # Request twice as many ids as can reach `min_share`, to allow for estimation error.
    k = 2 * int(1 / min_share)
    n_counters = max(_MAX_COUNTERS, 20 * k)
    ids = ratings.select(F.col("userid").alias("user"), F.col("itemid").alias("item"))
    by_side = ids.unpivot([], ids.columns, "side", "id").dropna().groupBy("side")
    top_ids = by_side.agg(
        F.count("*").alias("n_total"),
        F.expr(f"approx_top_k(id, {k}, {n_counters})").alias("top"),
    )
    entries = top_ids.select(
        "side", F.inline("top").alias("id", "n_estimated"), "n_total"
    )
    return entries.filter(F.col("n_estimated") >= min_share * F.col("n_total"))
