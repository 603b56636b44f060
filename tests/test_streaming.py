"""Streaming tests with out-of-order input in several batches and failures injected before and after a commit."""

from collections import Counter
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tastemill.operators.als import AlsParams
from tastemill.operators.model import FactorModel
from tastemill.plans import models, tables
from tastemill.queries import live
from tastemill.queries.common import load_saved_model, read_table
from tastemill.queries.documents import UPSERT_DOCS_SQL
from tastemill.schemas import TABLES
from tastemill.sources.store import Store
from tastemill.sources.tables import stream_table
from tastemill.sources.text import TextFiles
from tastemill.streaming import ingest, learning, monitors
from tests import brute_force
from tests.support import assert_matches_sql, rows, stopping_at_commit, write_table


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def run_with_interruptions(write_batch, start_query, store):
    """Process three batches, failing and restarting the second before its commit and the third just after."""

    def run_query():
        start_query(Store(store.spark, store.root)).awaitTermination()

    write_batch(0)
    run_query()
    for batch_index, published in [(1, False), (2, True)]:
        write_batch(batch_index)
        with pytest.raises(
            StreamingQueryException, match="Stopped"
        ), stopping_at_commit(published=published):
            run_query()
        run_query()
    return Store(store.spark, store.root)


@pytest.fixture
def streamed(spark, odd, inbox, store):
    def run(job, *args, source="rating_feed", **kwargs):
        shuffled_records = Random(5).sample(odd[source], len(odd[source]))
        return run_with_interruptions(
            lambda batch_index: write_table(
                inbox / f"{batch_index}.parquet",
                source,
                shuffled_records[batch_index::3],
            ),
            lambda reopened_store: job(
                stream_table(spark, str(inbox), TABLES[source]),
                *args,
                reopened_store,
                **kwargs,
            ),
            store,
        )

    return run


@pytest.mark.parametrize(
    "job, name, sql",
    [
        (ingest.current_ratings, "live_ratings", live.STREAM_CURRENT_RATINGS_SQL),
        (monitors.daily_summary, "daily_summary", live.STREAM_DAILY_SUMMARY_SQL),
        (monitors.trending_items, "trending_items", live.STREAM_TRENDING_ITEMS_SQL),
    ],
    ids=["current_ratings", "daily_summary", "trending_items"],
)
def test_streaming_tables_match_reference_sql(streamed, odd_dir, job, name, sql):
    assert_matches_sql(streamed(job).read(name), odd_dir, sql)


def test_every_event_is_stored_or_quarantined_once(streamed, odd, odd_dir):
    store = streamed(ingest.store_feed)
    assert_matches_sql(store.read("feed_ratings"), odd_dir, live.STREAM_STORE_FEED_SQL)
    events = brute_force.deduplicate_events(odd["rating_feed"])
    assert store.read("rejected_events").count() == len(events) - len(
        brute_force.filter_complete_rows(events)
    )


def test_model_error_matches_reference_sql(spark, streamed, odd_dir):
    errors_df = streamed(monitors.model_error, load_saved_model(spark, odd_dir)).read(
        "daily_error"
    )
    assert_matches_sql(
        errors_df.drop("squared_error", "absolute_error"),
        odd_dir,
        live.STREAM_MODEL_ERROR_SQL,
    )


def test_upsert_handles_out_of_order_requests(streamed, odd_dir, store):
    tables.adopt(f"{odd_dir}/ratings.parquet", store, "ratings")
    ratings_df = streamed(ingest.upsert_documents, source="doc_requests").read(
        "ratings"
    )
    assert_matches_sql(ratings_df, odd_dir, UPSERT_DOCS_SQL)


def test_recommendations_reflect_full_user_history(
    spark, streamed, odd, odd_dir, both_plans
):
    _, item_vectors = brute_force.saved_model(odd)
    events = [
        event
        for event in brute_force.deduplicate_events(
            brute_force.filter_complete_rows(odd["rating_feed"])
        )
        if event["itemid"] in item_vectors
    ]
    event_counts = Counter(event["userid"] for event in events)
    expected = []
    for userid, vector in sorted(
        brute_force.fit_explicit(events, "userid", item_vectors).items()
    ):
        top_items = brute_force.best(vector, item_vectors, decimals=6)
        expected.append(
            (
                userid,
                event_counts[userid],
                top_items,
                pytest.approx(vector @ item_vectors[top_items[0]]),
            )
        )
    store = streamed(
        learning.refresh_recommendations, read_table(spark, odd_dir, "item_factors")
    )
    assert rows(store.read("live_lists")) == expected


def test_new_files_are_imported_exactly_once(spark, inbox, store):
    # Synthetic files, each with a malformed second line.
    file_contents = {
        "c.txt": "1 1 1 1\nbad\n1 1 1 1\n",
        "a.txt": "2 2 2 2\n\n",
        "b.txt": "3 3 3 3\n3 3\n",
    }
    file_names = list(file_contents)
    store = run_with_interruptions(
        lambda batch_index: (inbox / file_names[batch_index]).write_text(
            file_contents[file_names[batch_index]]
        ),
        lambda reopened_store: ingest.import_lines(
            TextFiles(spark, str(inbox)), reopened_store
        ),
        store,
    )
    imported = rows(store.read("file_ratings"), "file_name", "idx", "userid")
    assert imported == [
        ("a.txt", 1, 2),
        ("b.txt", 1, 3),
        ("c.txt", 1, 1),
        ("c.txt", 3, 1),
    ]
    assert rows(store.read("rejected_rating_lines"), "line_no") == [(2,)] * 3


def test_backlog_is_batched_without_splitting_files(spark, inbox, store):
    (inbox / "file_name=big").mkdir()
    for relative_path, ts in {
        "file_name=big/2": 2,
        "small": 1,
        "file_name=big/1": 1,
    }.items():
        (inbox / relative_path).write_text(f"1 1 1 {ts}\n")
    ingest.import_lines(
        TextFiles(spark, str(inbox)), store, batch_bytes=10
    ).awaitTermination()
    assert store.version == 3
    assert rows(store.read("file_ratings"), "file_name", "idx", "ts") == [
        ("big", 1, 1),
        ("big", 2, 2),
        ("small", 1, 1),
    ]


def test_retraining_repeats_and_rejects_models_without_improvement(
    spark, streamed, odd, odd_dir, store
):
    saved_model = load_saved_model(spark, odd_dir)
    constant_model = FactorModel(
        *(
            df.withColumn("features", F.lit([0.5] * 12))
            for df in (saved_model.users, saved_model.items)
        )
    )
    with store.commit() as commit:
        models.save_model(commit, constant_model, None)
    underfit_params = AlsParams(iterations=1, reg=1e6)
    serving_store = streamed(
        learning.retrain,
        read_table(spark, odd_dir, "ratings"),
        growth=0.01,
        params=underfit_params,
    )

    decisions = rows(serving_store.read("promotions"), "promoted")
    assert decisions == [(False,)] * 3
    assert serving_store.mark(models.PARAMS) is None and rows(
        serving_store.read("user_factors")
    ) == rows(constant_model.users)


def test_retraining_triggers_on_data_growth_and_promotes_better_model(
    spark, streamed, odd, odd_dir, store
):
    saved_model = load_saved_model(spark, odd_dir)
    with store.commit() as commit:
        models.save_model(
            commit,
            FactorModel(
                saved_model.users.withColumn("features", F.lit([9.0] * 12)),
                saved_model.items,
            ),
            None,
        )
    params = AlsParams(iterations=2)
    serving_store = streamed(
        learning.retrain,
        read_table(spark, odd_dir, "ratings"),
        growth=0.25,
        params=params,
    )

    [decision] = serving_store.read("promotions").collect()
    assert decision.promoted and decision.new_rmse < decision.saved_rmse
    assert (
        decision.n_train > len(brute_force.filter_complete_rows(odd["ratings"]))
        and decision.n_compared > 0
    )
    assert serving_store.mark(models.PARAMS)["iterations"] == 2
    assert serving_store.read("training_events").count() == len(
        brute_force.deduplicate_events(
            brute_force.filter_complete_rows(odd["rating_feed"])
        )
    )
