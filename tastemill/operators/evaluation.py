"""Factor model evaluation. `split_df` always holds ratings with the `split_name` column from `split_by_modulo`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.errors import improvement_pct, rmse
from tastemill.functions.ratings import genre_names, is_complete
from tastemill.operators.baselines import baseline_rmse, fitted_mean
from tastemill.operators.joins import lookup_join
from tastemill.operators.model import FactorModel
from tastemill.operators.recommend import MIN_LIKED_RATING, LIST_LENGTH, recommend_items
from tastemill.operators.splits import SPLITS, TEST, TRAIN, VALIDATION, in_split
from tastemill.operators.statistics import item_counts, rated_pairs
from tastemill.operators.topk import explode_matches
from tastemill.session import checkpoint


def residual() -> Column:
    return F.col("prediction") - F.col("rating")


def with_predictions(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Return one row per rating that the model can score, with `prediction` and `residual` added."""
    return model.score(ratings).withColumn("residual", residual())


def model_error(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Return a single row with the number of scored ratings and the model's RMSE on them."""
    return model.score(ratings).agg(
        F.count("*").alias("scored_rows"), rmse(residual()).alias("rmse")
    )


def error_by_split(split_df: DataFrame, model: FactorModel) -> DataFrame:
    """Compute `rmse`, which counts each rating once, and `cross_rmse` for each split.

    `cross_rmse` is equivalent to joining predictions to ratings on (user, item), where a pair rated k times
    fans out to k * k rows. It is computed from per-pair moments without materializing those rows.
    """
    pairs = model.score(split_df.select("split_name", "userid", "itemid", "rating"))
    pairs = pairs.groupBy("split_name", "userid", "itemid")
    pairs = pairs.agg(
        F.count("*").alias("k"), F.sum(residual() * residual()).alias("squares")
    )

    def build_split_metrics(name: str) -> Column:
        k, squared_error = (
            F.when(in_split(name), F.col(column)) for column in ("k", "squares")
        )
        return F.struct(
            F.lit(name).alias("split_name"),
            F.coalesce(F.sum(k), F.lit(0)).alias("scored_rows"),
            F.sqrt(F.sum(squared_error) / F.sum(k)).alias("rmse"),
            F.coalesce(F.sum(k * k), F.lit(0)).alias("cross_rows"),
            F.sqrt(F.sum(k * squared_error) / F.sum(k * k)).alias("cross_rmse"),
        )

    return pairs.agg(
        F.array([build_split_metrics(name) for name in SPLITS]).alias("splits")
    ).select(F.inline("splits"))


def error_report(split_df: DataFrame, model: FactorModel) -> DataFrame:
    """Return a single row with validation and test RMSE, the mean baseline's test RMSE, and the improvement."""
    held_out = split_df.filter(~in_split(TRAIN)).select(
        "split_name", "userid", "itemid", "rating"
    )
    errors = model.score(held_out).select("split_name", residual().alias("error"))
    # Union the residuals with the ratings to compute model and baseline metrics in one aggregation, without a join.
    combined = errors.unionByName(
        split_df.select("split_name", "rating"), allowMissingColumns=True
    )
    validation_error, test_error = (
        F.when(in_split(name), F.col("error")) for name in (VALIDATION, TEST)
    )
    report = combined.agg(
        rmse(validation_error).alias("validation_rmse"),
        rmse(test_error).alias("test_rmse"),
        F.count(test_error).alias("scored_rows"),
        baseline_rmse().alias("baseline_rmse"),
    )
    return report.withColumn(
        "improvement_pct", improvement_pct(F.col("baseline_rmse"), F.col("test_rmse"))
    )


def error_by_segment(
    split_df: DataFrame, model: FactorModel, movies: DataFrame
) -> DataFrame:
    """Compute test RMSE for the model and the mean baseline, by genre and by the user's training row count."""
    test = split_df.filter(in_split(TEST)).select("userid", "itemid", "rating")
    activity = checkpoint(
        split_df.filter(in_split(TRAIN))
        .groupBy("userid")
        .agg(F.count("*").alias("n_train"))
    )
    genres = movies.select("itemid", genre_names().alias("genres"))
    scored = model.score(test).withColumn("mean", split_df.agg(fitted_mean()).scalar())
    for key, lookup_df in {"userid": activity, "itemid": genres}.items():
        scored = lookup_join(scored, lookup_df, [key], "left", like=test)

    activity_bin = (
        F.when(F.col("n_train") >= 100, "100+")
        .when(F.col("n_train") >= 10, "10-99")
        .otherwise("0-9")
    )
    genre_segments = F.when(F.size("genres") > 0, F.col("genres")).otherwise(
        F.lit(["none"])
    )
    dimensions = F.create_map(
        F.lit("genre"), genre_segments, F.lit("activity"), F.array(activity_bin)
    )
    exploded = scored.select("*", F.explode(dimensions).alias("dimension", "segments"))
    return (
        exploded.withColumn("segment", F.explode("segments"))
        .groupBy("dimension", "segment")
        .agg(
            F.count("*").alias("n_rows"),
            rmse(residual()).alias("rmse"),
            rmse(F.col("mean") - F.col("rating")).alias("baseline_rmse"),
        )
    )


def error_quantiles(
    split_df: DataFrame, model: FactorModel, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate quantiles of the absolute error per split, with a relative rank error of at most 1e-4."""
    quantiles = F.percentile_approx(
        F.abs(residual()), [pct / 100 for pct in percentiles], accuracy=10_000
    )
    by_split = model.score(split_df).groupBy("split_name")
    summary = by_split.agg(F.count("*").alias("n_scored"), quantiles.alias("quantiles"))
    entries = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "quantiles")).alias(
        "pct", "abs_error"
    )
    return summary.select("*", entries).select(
        "split_name", "pct", "n_scored", "abs_error"
    )


def cold_start_report(split_df: DataFrame) -> DataFrame:
    """Count held-out ratings by whether their user, item and user-item pair appear in the training set."""
    by_pair = split_df.groupBy("userid", "itemid")
    pairs = checkpoint(
        by_pair.agg(*(F.count_if(in_split(name)).alias(name) for name in SPLITS))
    )
    held_out = flagged = pairs.filter(F.col(VALIDATION) + F.col(TEST) > 0)
    for key in ("userid", "itemid"):
        train_ids = (
            pairs.filter(F.col(TRAIN) > 0)
            .select(key)
            .distinct()
            .withColumn(f"knows_{key}", F.lit(True))
        )
        flagged = lookup_join(flagged, train_ids, [key], "left", like=held_out)

    cold_user = F.col("knows_userid").isNull()
    cold_item = F.col("knows_itemid").isNull()
    category = (
        F.when(cold_user & cold_item, "cold_both")
        .when(cold_user, "cold_user")
        .when(cold_item, "cold_item")
        .when(F.col(TRAIN) > 0, "pair_in_train")
        .otherwise("new_pair")
    )
    unpivoted = flagged.withColumn("category", category).unpivot(
        "category", [VALIDATION, TEST], "split_name", "n"
    )
    counts = (
        unpivoted.filter("n > 0")
        .groupBy("split_name", "category")
        .agg(F.sum("n").alias("n_rows"))
    )
    return counts.withColumn(
        "share",
        F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("split_name")),
    )


def ranking_metrics(
    test: DataFrame, model: FactorModel, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute precision, recall and NDCG at `k` for each user in the model with a relevant test item."""
    relevant = checkpoint(rated_pairs(test.filter(F.col("rating") >= MIN_LIKED_RATING)))
    users = (
        relevant.groupBy("userid")
        .agg(F.count("*").alias("n_relevant"))
        .join(model.users, "userid", "left_semi")
    )
    hits = (
        explode_matches(recommend_items(model, k, relevant))
        .join(relevant, ["userid", "itemid"])
        .groupBy("userid")
    )
    hits = hits.agg(
        F.count("*").cast("int").alias("n_hits"),
        F.sum(_discount(F.col("place"))).alias("gain"),
    )
    ideal_ranks = F.sequence(F.lit(1), F.least("n_relevant", F.lit(k)))
    ideal_dcg = F.aggregate(
        ideal_ranks, F.lit(0.0), lambda acc, rank: acc + _discount(rank)
    )
    return (
        users.join(hits, "userid", "left")
        .fillna(0, ["n_hits", "gain"])
        .select(
            "userid",
            "n_relevant",
            "n_hits",
            (F.col("n_hits") / k).alias(f"precision_at_{k}"),
            (F.col("n_hits") / F.col("n_relevant")).alias(f"recall_at_{k}"),
            (F.col("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
        )
    )


def item_exposure(
    model: FactorModel, ratings: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the recommendation frequency, mean rank and rating count of each item in the model."""
    exposure = (
        explode_matches(recommend_items(model, k))
        .groupBy("itemid")
        .agg(
            F.count("*").alias("n_lists"),
            F.count_if(F.col("place") == 1).alias("n_first"),
            F.avg("place").alias("mean_place"),
        )
    )
    items = (
        model.items.select("itemid")
        .join(exposure, "itemid", "left")
        .join(item_counts(ratings), "itemid", "left")
    )
    user_share = F.try_divide("n_lists", model.users.agg(F.count("*")).scalar())
    return items.fillna(0, ["n_lists", "n_first", "n_ratings"]).select(
        "itemid",
        "n_lists",
        "n_first",
        user_share.alias("user_share"),
        "mean_place",
        "n_ratings",
    )


def compare_models(
    events: DataFrame,
    new_model: FactorModel,
    saved_model: FactorModel,
    train: DataFrame,
) -> DataFrame:
    """Return a single row with each model's RMSE on the events both can score, and whether to promote the new one.

    The baseline predicts the mean of the `train` ratings.
    """
    valid_events = events.filter(is_complete()).select("userid", "itemid", "rating")
    scored = new_model.score(
        checkpoint(saved_model.score(valid_events, "saved")), "new"
    )
    scored = scored.withColumn("baseline", train.agg(F.avg("rating")).scalar())
    errors = [
        rmse(F.col(name) - F.col("rating")).alias(f"{name}_rmse")
        for name in ("new", "saved", "baseline")
    ]
    promoted = F.coalesce(F.col("new_rmse") < F.col("saved_rmse"), F.lit(False))
    return scored.agg(F.count("*").alias("n_compared"), *errors).withColumn(
        "promoted", promoted
    )


def _discount(rank: Column) -> Column:
    return 1 / F.log2(rank + 1)
