"""Top-k recommendations from a factor model, ordered by descending score with ties broken by lowest id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.vectors import dot
from tastemill.operators.als import AlsParams, fit_model
from tastemill.operators.joins import lookup_join
from tastemill.operators.model import FactorModel, get_factor_rank
from tastemill.operators.ordering import number_rows
from tastemill.operators.statistics import (
    favourite_genres,
    item_counts,
    item_genres,
    rated_pairs,
)
from tastemill.operators.topk import explode_matches, top_k, drop_self_matches
from tastemill.session import checkpoint

LIST_LENGTH = 10

# The lowest rating that counts as liking an item.
MIN_LIKED_RATING = 4

# Implicit-feedback hyperparameters, tuned on hits in the validation split.
IMPLICIT_PARAMS = AlsParams(reg=0.1, iterations=10, alpha=3.0)


def recommend_items(
    model: FactorModel, k: int = LIST_LENGTH, users: DataFrame | None = None
) -> DataFrame:
    """Return each user's top-k `matches`, including rated items. `users` restricts the result to its `userid`s."""
    queries = model.users.select("userid", "features")
    if users is not None:
        queries = queries.join(users.select("userid").distinct(), "userid", "left_semi")
    return top_k(queries, model.items, k)


def recommend_unseen_titles(
    model: FactorModel, ratings: DataFrame, movies: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top-k catalog titles each user has not rated, one row per user and `place`."""
    catalog_items = model.items.join(movies, "itemid", "left_semi")
    recs = top_k(
        model.users.select("userid", "features"), catalog_items, k, barred=ratings
    )
    with_titles = lookup_join(
        explode_matches(recs), movies.select("itemid", "title"), ["itemid"]
    )
    return with_titles.select("userid", "place", "itemid", "title", "score")


def recommend_in_favourite_genre(
    model: FactorModel, ratings: DataFrame, movies: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top-k items in each user's most-rated genre, one row per user and `place`."""
    users = model.users.select("userid", "features").join(
        favourite_genres(ratings, movies), "userid"
    )
    recs = top_k(
        users, model.items.join(item_genres(movies), "itemid"), k, within="genre"
    )
    return explode_matches(recs).select("userid", "place", "genre", "itemid", "score")


def recommend_users(model: FactorModel, k: int = LIST_LENGTH) -> DataFrame:
    """Return each item's top-k users by predicted rating, one row per item and `place`."""
    recs = top_k(
        model.items.select("itemid", "features"), model.users, k, "itemid", "userid"
    )
    return explode_matches(recs, "userid")


def recommend_popular_unseen(
    ratings: DataFrame, activity: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """For each user in `activity`, return `matches` of the most-rated items they have not interacted with.

    Runs a top-k search over one-dimensional vectors that encode popularity rank. A user needs at most their
    history size plus `k` candidates, so users are bucketed into tiers that search only a prefix of the ranking.
    """
    seen = checkpoint(activity.select("userid", "itemid").distinct())
    users = seen.groupBy("userid").agg(F.ceil(F.log2(F.count("*") + k)).alias("tier"))
    max_tier = F.lit(users.agg(F.max("tier")).collect()[0][0] or 0)

    ranking = number_rows(
        item_counts(ratings), [F.desc("n_ratings"), "itemid"], "place"
    )
    min_tier = F.ceil(F.log2("place"))
    items = ranking.filter(min_tier <= max_tier).select(
        "itemid",
        F.array(-F.col("place")).alias("features"),
        F.explode(F.sequence(min_tier, max_tier)).alias("tier"),
    )
    return top_k(
        users.withColumn("features", F.lit([1.0])), items, k, barred=seen, within="tier"
    ).drop("tier")


def lists_with_fallback(
    model: FactorModel, ratings: DataFrame, feed: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend items for every user in `ratings` or `feed`, falling back to popular items for cold-start users."""
    activity = (
        ratings.select("userid", "itemid")
        .union(feed.select("userid", "itemid"))
        .dropna(subset="userid")
    )
    cold_start_activity = lookup_join(
        activity, model.users.select("userid"), ["userid"], "left_anti"
    )
    personalized = recommend_items(model, k, activity).withColumn(
        "origin", F.lit("model")
    )
    popular = recommend_popular_unseen(ratings, cold_start_activity, k).withColumn(
        "origin", F.lit("popular")
    )
    return personalized.unionByName(popular).select(
        "userid", "origin", F.col("matches.id").alias("itemids")
    )


def recommend_next_items(
    train: DataFrame, k: int = LIST_LENGTH, params: AlsParams = IMPLICIT_PARAMS
) -> DataFrame:
    """Return the unrated items each user is most likely to rate, using implicit feedback instead of rating values."""
    pairs = checkpoint(rated_pairs(train))
    model = fit_model(pairs.withColumn("rating", F.lit(1)), params)
    recs = top_k(model.users, model.items, k, barred=pairs)
    return recs.select(
        "userid",
        F.col("matches.id").alias("itemids"),
        F.size("matches").alias("n_items"),
    )


def reranked(model: FactorModel, requests: DataFrame) -> DataFrame:
    """Rank the distinct candidates per request and user by descending score. Unscored items come last, by id."""
    candidates = requests.select("request_id", "userid", "itemid").dropna(
        subset=["userid", "itemid"]
    )
    scored = model.score(candidates, "score", keep_unknown=True)
    entry = F.struct(
        F.col("score").isNull().alias("unscored"),
        (-F.col("score")).alias("cost"),
        "itemid",
    )
    ranked = scored.groupBy("request_id", "userid").agg(
        F.sort_array(F.collect_set(entry)).alias("entries")
    )
    return ranked.select(
        "request_id",
        "userid",
        F.col("entries.itemid").alias("itemids"),
        F.size(F.array_compact("entries.cost")).alias("n_scored"),
        (-F.col("entries")[0]["cost"]).alias("best_score"),
    )


def normalize_factors(factors: DataFrame, key_col: str) -> DataFrame:
    """L2-normalize the vectors so that dot products equal cosine similarities. Zero vectors are dropped."""
    rank = get_factor_rank(factors)
    with_norm = factors.withColumn("_length", F.sqrt(dot("features", "features", rank)))
    unit_vector = F.expr(
        f"array({', '.join(f'features[{i}] / _length' for i in range(rank))})"
    )
    return with_norm.filter(F.col("_length") > 0).select(
        key_col, unit_vector.alias("features")
    )


def similar_items(item_factors: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return one row for each of an item's `k` nearest neighbors by cosine similarity, compared at nine decimals."""
    normalized = normalize_factors(item_factors, "itemid")
    neighbors = top_k(normalized, normalized, k + 1, "itemid", "itemid", decimals=9)
    return explode_matches(
        drop_self_matches(neighbors, "itemid", k), "other_itemid", "similarity"
    )


def recommend_with_explanations(
    model: FactorModel, ratings: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each recommendation with the most similar other item the user liked, or null if there is none.

    Cosine similarities are compared at nine decimals, with ties broken by lowest id.
    Each liked item is joined only to its user's `k` recommendations.
    """
    normalized = normalize_factors(model.items, "itemid")
    recs = checkpoint(explode_matches(recommend_items(model, k)).drop("score"))
    likes = checkpoint(
        rated_pairs(ratings.filter(F.col("rating") >= MIN_LIKED_RATING)).toDF(
            "userid", "because_itemid"
        )
    )
    liked_factors = lookup_join(
        likes, normalized.toDF("because_itemid", "liked"), ["because_itemid"]
    )
    pairs = lookup_join(
        liked_factors, lookup_join(recs, normalized, ["itemid"]), ["userid"], like=likes
    )
    scored = pairs.filter("itemid != because_itemid").withColumn(
        "similarity", dot("features", "liked", model.rank)
    )
    nearest = F.min(
        F.struct(-F.rint(F.col("similarity") * 1e9), "because_itemid", "similarity")
    )
    explanations = scored.groupBy("userid", "place").agg(nearest.alias("reason"))
    explained = recs.join(explanations, ["userid", "place"], "left")
    return explained.select(
        "userid", "place", "itemid", "reason.because_itemid", "reason.similarity"
    )
