"""Streaming jobs that maintain small summary tables of the live feed. Events are bucketed into days by `ts`."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastemill.functions.ratings import (
    SECONDS_PER_DAY,
    all_not_null,
    day_start,
    is_complete,
)
from tastemill.operators.evaluation import residual
from tastemill.operators.model import FactorModel
from tastemill.operators.ordering import top_n
from tastemill.sources.store import Commit, Store
from tastemill.streaming.runner import (
    accumulate_totals,
    deduplicate_events,
    deduplicate_stream,
    start,
)


def daily_summary(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain `daily_summary`: exact counts of ratings, distinct users, distinct items and new users.

    Deduplicating (day, event), (day, user) and (day, item) in the stream turns the distinct counts
    into plain counts. A late event can move a user's first-seen day earlier, so `first_days` tracks
    that day and lets the job decrement its new-user count.
    """
    id_cols = {"n_ratings": "event_id", "n_users": "userid", "n_items": "itemid"}
    events = _with_day_start(feed.filter(is_complete())).withColumns(
        {name: F.col(key) for name, key in id_cols.items()}
    )
    distinct_ids = deduplicate_stream(
        events.unpivot("day_start", list(id_cols), "measure", "id")
    )

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        first_seen = batch_df.filter(F.col("measure") == "n_users").groupBy(
            F.col("id").alias("userid")
        )
        first_seen = first_seen.agg(F.min("day_start").alias("day_start"))
        existing = store.read("first_days", first_seen.schema).select(
            "userid", F.col("day_start").alias("moved_from")
        )
        updates = first_seen.join(existing, "userid", "left").filter(
            "moved_from IS NULL OR day_start < moved_from"
        )
        updates = commit.upsert("first_days", updates, ["userid"])

        deltas = [
            batch_df.selectExpr("day_start", "measure", "1 AS step"),
            updates.selectExpr("day_start", "'n_new_users'", "1"),
            updates.filter(all_not_null("moved_from")).selectExpr(
                "moved_from", "'n_new_users'", "-1"
            ),
        ]
        pivot_exprs = [
            f"bigint(if(measure = '{name}', step, 0)) AS {name}"
            for name in [*id_cols, "n_new_users"]
        ]
        increments = reduce(DataFrame.union, deltas).selectExpr(
            "day_start", *pivot_exprs
        )
        commit.replace(
            "daily_summary",
            accumulate_totals(store, "daily_summary", increments, "day_start"),
        )

    return start("daily_summary", distinct_ids, store, write_batch, every)


def trending_items(
    feed: DataFrame, store: Store, n: int = 50, days: int = 7, every: str | None = None
) -> StreamingQuery:
    """Maintain `trending_items`: the `n` most rated items in each window of `days` days, sliding daily.

    Counts only increase, so a window's new top `n` can be computed from its previous top `n` and the updated counts.
    """
    events = deduplicate_events(_with_day_start(feed.filter(all_not_null("itemid"))))
    window_starts = F.array(
        [
            F.try_subtract("day_start", F.lit(SECONDS_PER_DAY * offset))
            for offset in range(days)
        ]
    )
    windowed = events.select(
        F.explode(window_starts).alias("period_start"), "itemid"
    ).dropna()
    counts = windowed.groupBy("period_start", "itemid").agg(
        F.count("*").alias("n_ratings")
    )

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        candidates = batch_df.union(
            store.read("trending_items", batch_df.schema).select(batch_df.columns)
        )
        latest_counts = candidates.groupBy("period_start", "itemid").agg(
            F.max("n_ratings").alias("n_ratings")
        )
        ranking = top_n(
            latest_counts, ["period_start"], [F.desc("n_ratings"), "itemid"], n
        )
        commit.replace(
            "trending_items",
            ranking.select("period_start", "place", "itemid", "n_ratings"),
        )

    return start("trending_items", counts, store, write_batch, every)


def model_error(
    feed: DataFrame, model: FactorModel, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain `daily_error`: the number of ratings the model can score each day, and its RMSE and MAE."""

    def write_batch(events: DataFrame, commit: Commit) -> None:
        increments = model.score(events, keep_unknown=True).select(
            "day_start",
            F.lit(1).cast("bigint").alias("n_events"),
            F.col("prediction").isNotNull().cast("bigint").alias("n_scored"),
            (residual() * residual()).alias("squared_error"),
            F.abs(residual()).alias("absolute_error"),
        )
        metrics = {
            "rmse": F.sqrt(F.try_divide("squared_error", "n_scored")),
            "mae": F.try_divide("absolute_error", "n_scored"),
        }
        commit.replace(
            "daily_error",
            accumulate_totals(
                store, "daily_error", increments, "day_start"
            ).withColumns(metrics),
        )

    return start(
        "model_error",
        deduplicate_events(_with_day_start(feed.filter(is_complete()))),
        store,
        write_batch,
        every,
    )


def _with_day_start(events: DataFrame) -> DataFrame:
    return events.withColumn("day_start", day_start(F.col("ts"))).filter(
        all_not_null("day_start")
    )
