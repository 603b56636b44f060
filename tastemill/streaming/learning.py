"""Streaming jobs that use live ratings to refresh per-user recommendations and retrain the full model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastemill.functions.equations import packed_equation_size
from tastemill.functions.ratings import is_complete
from tastemill.operators.als import AlsParams
from tastemill.operators.least_squares import partial_equations, solve
from tastemill.operators.model import REG, get_factor_rank
from tastemill.operators.recommend import LIST_LENGTH
from tastemill.operators.sizes import fits_broadcast
from tastemill.operators.topk import top_k
from tastemill.plans.models import train_and_promote_if_better, load_model
from tastemill.sources.store import Commit, Store
from tastemill.streaming.runner import deduplicate_events, start

# A stream cannot be sampled for hot keys in advance, so a shuffle join salts every item into this many buckets.
_ITEM_SALT_BUCKETS = 32

_PENDING_EVENTS_KEY = "retrain.events_since_fit"
_FIT_CUTOFF_KEY = "retrain.fitted_before_micros"


def refresh_recommendations(
    feed: DataFrame,
    items: DataFrame,
    store: Store,
    k: int = LIST_LENGTH,
    reg: float = REG,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `live_lists`: each user's top `k` items, scored with factors fitted to all their live ratings.

    The state holds each user's normal equations, whose size is independent of the number of ratings.
    Factors and rankings are recomputed only for users with new events.
    """
    enriched = _with_features(
        deduplicate_events(feed.filter(is_complete())),
        items.select("itemid", "features"),
    )
    partials = partial_equations(
        enriched.withColumns({"n_ratings": F.lit(1), "total": F.col("rating")}),
        "userid",
    )
    sums = F.expr(
        f"array({', '.join(f'sum(sums[{i}])' for i in range(packed_equation_size(get_factor_rank(items))))})"
    )
    equations = partials.groupBy("id").agg(
        F.sum("n_ratings").alias("n_ratings"), sums.alias("sums")
    )

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        recommendations = top_k(
            solve(batch_df, "userid", reg), items, k, decimals=6
        ).select(
            "userid",
            F.col("n_ratings").alias("n_events"),
            F.col("matches.id").alias("itemids"),
            F.array_max("matches.score").alias("best_score"),
        )
        commit.upsert("live_lists", recommendations, ["userid"])

    return start("refresh_recommendations", equations, store, write_batch, every)


def retrain(
    feed: DataFrame,
    ratings: DataFrame,
    serving: Store,
    growth: float = 0.05,
    held_out: float = 0.2,
    params: AlsParams = AlsParams(),
    every: str | None = None,
) -> StreamingQuery:
    """Append live ratings to `training_events` and retrain the model in `serving` as they accumulate.

    Retraining starts when the event count since the last fit reaches the fraction `growth` of the stored
    ratings. The candidate is trained on those ratings and the older events, and is promoted only if it
    outperforms the current model on the newest `held_out` fraction of events, which neither model has seen.
    Promotion decisions are recorded in `promotions`.
    """
    retrain_threshold = max(1, growth * ratings.count())
    received_at = F.unix_micros("received_at")

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        new_events = commit.append("training_events", batch_df)
        n_pending = serving.mark(_PENDING_EVENTS_KEY, 0) + new_events.count()
        commit.mark(
            _PENDING_EVENTS_KEY, n_pending if n_pending < retrain_threshold else 0
        )
        if n_pending < retrain_threshold:
            return
        events = new_events.union(serving.read("training_events", new_events.schema))
        cutoff = events.agg(F.percentile_approx(received_at, 1 - held_out)).collect()[
            0
        ][0]
        # Late arrivals must not move the cutoff back, which would leak earlier training events into the holdout set.
        cutoff = max(cutoff, serving.mark(_FIT_CUTOFF_KEY, cutoff))
        commit.mark(_FIT_CUTOFF_KEY, cutoff)
        train_df = ratings.unionByName(
            events.filter(received_at < cutoff), allowMissingColumns=True
        )
        train_and_promote_if_better(
            train_df,
            events.filter(received_at >= cutoff),
            load_model(serving),
            commit,
            params,
        )

    return start(
        "retrain",
        deduplicate_events(feed.filter(is_complete())),
        serving,
        write_batch,
        every,
    )


def _with_features(events: DataFrame, items: DataFrame) -> DataFrame:
    if fits_broadcast(items):
        return events.join(F.broadcast(items), "itemid")
    salted_events = events.withColumn(
        "_salt", F.pmod(F.hash("event_id"), F.lit(_ITEM_SALT_BUCKETS))
    )
    salted_items = items.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_ITEM_SALT_BUCKETS - 1)))
    )
    return salted_events.join(salted_items, ["itemid", "_salt"])
