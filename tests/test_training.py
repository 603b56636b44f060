"""Tests for randomly initialised training, checking seed-independent invariants and held-out accuracy."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemill.operators.als import AlsParams, fit_model, parameter_grid
from tastemill.operators.evaluation import error_report
from tastemill.operators.model import FactorModel
from tastemill.operators.selection import Trial, best_trial, cross_validate
from tastemill.operators.splits import TRAIN, split_by_modulo, filter_by_split
from tastemill.plans import models, recommender
from tastemill.queries import recommendations, training
from tastemill.queries.catalog import QUERIES
from tastemill.queries.common import load_saved_model, read_table
from tastemill.schemas import RATINGS
from tastemill.session import map_concurrently
from tastemill.sources.store import Store
from tastemill.sources.text import TextFiles
from tests import brute_force
from tests.support import (
    SCALE_OUT_CONF,
    Stopped,
    assert_vectors_close,
    configured,
    data_dir,
    read_records,
    rows,
    stopping_at_commit,
)

FAST_PARAMS = AlsParams(iterations=3)


@pytest.fixture
def ratings(spark, odd_dir):
    return read_table(spark, odd_dir, "ratings")


@pytest.fixture(scope="module")
def planted(spark):
    """Generate ratings from two latent factors, skewed so that one user has a third of the rows."""
    rng = np.random.default_rng(7)
    rating_matrix = np.clip(
        np.rint(3 + 0.8 * rng.normal(size=(60, 2)) @ rng.normal(size=(2, 40))), 1, 5
    )
    user_ids = rng.integers(0, 60, 3000) * (rng.random(3000) > 1 / 3)
    item_ids = rng.integers(0, 40, 3000)
    records = [
        (str(n), 1, n, int(u) + 2**40, int(i), int(rating_matrix[u, i]), 0)
        for n, (u, i) in enumerate(zip(user_ids, item_ids))
    ]
    return spark.createDataFrame(records, RATINGS).checkpoint()


def load_model_vectors(store):
    model = models.load_model(store)
    return brute_force.vectors_by_id(
        model.users.collect(), "userid"
    ), brute_force.vectors_by_id(model.items.collect(), "itemid")


def test_user_factors_match_exact_solution_given_item_factors(
    spark, odd, odd_dir, both_plans
):
    factors_df = training.als_fit(spark, odd_dir)
    train = brute_force.split(odd["ratings"], "train")
    item_vectors = brute_force.vectors_by_id(
        factors_df.filter("side = 'item'").collect(), "id"
    )
    assert_vectors_close(
        factors_df.filter("side = 'user'"),
        "id",
        brute_force.fit_explicit(train, "userid", item_vectors),
        tolerance=1e-4,
    )
    counts = Counter(
        (side, row[f"{side}id"]) for row in train for side in ("user", "item")
    )
    assert rows(factors_df, "side", "id", "n_ratings") == sorted(
        (*key, n) for key, n in counts.items()
    )


def test_fit_is_independent_of_partitioning_and_held_out_ratings(spark, ratings, store):
    models.fit(ratings, store, FAST_PARAMS)
    user_vectors, _ = load_model_vectors(store)
    perturbed_rating = F.expr("if(idx > 0 AND idx % 10 IN (1, 2), 99, rating)")
    with configured(spark, {"spark.sql.shuffle.partitions": "7"}):
        models.fit(
            ratings.withColumn("rating", perturbed_rating).repartition(5, "ts"),
            store,
            FAST_PARAMS,
        )
    assert_vectors_close(
        store.read("user_factors"), "userid", user_vectors, tolerance=1e-5
    )
    assert store.mark(models.PARAMS)["iterations"] == 3


def test_default_and_scale_out_plans_learn_same_latent_factors(spark, planted):
    train_df = filter_by_split(planted, TRAIN)
    model = fit_model(train_df, AlsParams(iterations=5))
    assert error_report(split_by_modulo(planted), model).first().improvement_pct > 20
    item_vectors = brute_force.vectors_by_id(model.items.collect(), "itemid")
    user_vectors = brute_force.fit_explicit(train_df.collect(), "userid", item_vectors)
    assert_vectors_close(model.users, "userid", user_vectors, tolerance=1e-6)

    with configured(spark, SCALE_OUT_CONF):
        scale_out_model = fit_model(train_df, AlsParams(iterations=5))
    assert_vectors_close(scale_out_model.items, "itemid", item_vectors, tolerance=1e-6)
    assert_vectors_close(scale_out_model.users, "userid", user_vectors, tolerance=1e-6)


def test_train_and_recommend_outputs_match_saved_model(odd, ratings, store, capsys):
    documents_df = recommender.train_and_recommend(ratings, store, [FAST_PARAMS])
    user_vectors, item_vectors = load_model_vectors(store)
    assert user_vectors.keys() == {
        row["userid"] for row in brute_force.split(odd["ratings"], "train")
    }
    expected_lists = {
        userid: ",".join(map(str, brute_force.best(vector, item_vectors)))
        for userid, vector in user_vectors.items()
    }
    assert dict(rows(documents_df, "userid", "itemids")) == expected_lists

    validation, test = (
        brute_force.split(odd["ratings"], name) for name in ("validation", "test")
    )
    mean = np.mean(
        [
            row["rating"]
            for row in brute_force.split(odd["ratings"], "train", "validation")
        ]
    )
    baseline_rmse = brute_force.rms(row["rating"] - mean for row in test)
    errors = brute_force.prediction_errors(test, user_vectors, item_vectors)
    improvement_pct = 100 * (1 - brute_force.rms(errors) / baseline_rmse)
    validation_rmse = brute_force.rms(
        brute_force.prediction_errors(validation, user_vectors, item_vectors)
    )
    expected_report = (
        12,
        3,
        0.16,
        validation_rmse,
        brute_force.rms(errors),
        len(errors),
        baseline_rmse,
        improvement_pct,
    )
    assert rows(store.read("model_report")) == [pytest.approx(expected_report)]
    assert f"{improvement_pct:.2f}%" in capsys.readouterr().out

    recommender.append_user_lists(store)
    assert len(set(rows(store.read("user_lists"), "doc_id"))) == 2 * len(user_vectors)


def test_selection_saves_candidate_with_lowest_validation_rmse(odd, ratings, store):
    report = (
        models.select(ratings, store, parameter_grid([2, 4], [0.16, 50], [3]))
        .orderBy("candidate")
        .collect()
    )
    assert [(row.model_rank, row.reg) for row in report] == [
        (2, 0.16),
        (2, 50),
        (4, 0.16),
        (4, 50),
    ]
    [best] = [row for row in report if row.is_best]
    assert best.validation_rmse == min(row.validation_rmse for row in report)

    errors = brute_force.prediction_errors(
        brute_force.split(odd["ratings"], "validation"), *load_model_vectors(store)
    )
    assert (best.scored_rows, best.validation_rmse) == (
        len(errors),
        pytest.approx(brute_force.rms(errors)),
    )
    assert store.mark(models.PARAMS)["rank"] == best.model_rank


def test_best_trial_picks_earliest_on_ties_and_skips_unscored_trials():
    trials = [
        Trial(FAST_PARAMS, None, index, rmse)
        for index, rmse in enumerate([None, 0.9, 0.5, 0.5])
    ]
    assert best_trial(trials) is trials[2]
    assert best_trial(trials[:1]) is None


def test_predictions_use_reloaded_model_refit_on_train_and_validation(
    odd, ratings, store
):
    predictions = dict(
        rows(
            models.refit_and_predict(ratings, store, FAST_PARAMS),
            "doc_id",
            "prediction",
        )
    )
    _, item_vectors = load_model_vectors(store)
    user_vectors = brute_force.fit_explicit(
        brute_force.split(odd["ratings"], "train", "validation"), "userid", item_vectors
    )
    test = brute_force.split(odd["ratings"], "test")
    scorable_rows = [
        row
        for row in test
        if row["userid"] in user_vectors and row["itemid"] in item_vectors
    ]
    expected = {
        row["doc_id"]: user_vectors[row["userid"]] @ item_vectors[row["itemid"]]
        for row in scorable_rows
    }
    assert predictions == pytest.approx(expected, abs=1e-4)


def test_cross_validation_drops_cold_start_rows(odd, ratings):
    complete_rows = brute_force.filter_complete_rows(odd["ratings"], "idx")
    expected = []
    for fold in range(5):
        train = [row for row in complete_rows if row["idx"] % 5 != fold]
        user_ids, item_ids = (
            {row[key] for row in train} for key in ("userid", "itemid")
        )
        scored_rows = [
            row
            for row in complete_rows
            if row["idx"] % 5 == fold
            and row["userid"] in user_ids
            and row["itemid"] in item_ids
        ]
        mean = np.mean([row["rating"] for row in train])
        baseline_rmse = brute_force.rms(row["rating"] - mean for row in scored_rows)
        expected.append(
            (fold, len(train), len(scored_rows), pytest.approx(baseline_rmse))
        )
    assert rows(cross_validate(ratings, FAST_PARAMS).drop("rmse")) == expected


@pytest.mark.parametrize(
    "params, promoted", [(FAST_PARAMS, True), (AlsParams(iterations=1, reg=1e6), False)]
)
def test_model_is_promoted_only_when_rmse_improves(
    spark, odd, odd_dir, ratings, store, params, promoted
):
    saved_model = load_saved_model(spark, odd_dir)
    saved_model = FactorModel(
        *(
            df.withColumn("features", F.lit([0.25] * 12))
            for df in (saved_model.users, saved_model.items)
        )
    )
    decision = models.retrain_and_promote(
        ratings, read_table(spark, odd_dir, "rating_feed"), saved_model, store, params
    ).first()
    assert decision.promoted is promoted

    train, events = brute_force.filter_complete_rows(
        odd["ratings"]
    ), brute_force.deduplicate_events(
        brute_force.filter_complete_rows(odd["rating_feed"])
    )
    for key, saved_vectors in zip(("userid", "itemid"), brute_force.saved_model(odd)):
        events = [
            event
            for event in events
            if event[key] in saved_vectors.keys() & {row[key] for row in train}
        ]
    assert (decision.n_train, decision.n_compared) == (len(train), len(events))
    serving_rmse = brute_force.rms(
        brute_force.prediction_errors(events, *load_model_vectors(store))
    )
    assert serving_rmse == pytest.approx(min(decision.new_rmse, decision.saved_rmse))


def test_recommend_from_files_resumes_and_restarts_only_on_new_input(
    spark, tmp_path, store
):
    path = tmp_path / "ratings.txt"
    path.write_text(
        "header\n" + "".join(f"{n % 7} {n % 13} {1 + n % 5} 0\n" for n in range(200))
    )
    files = TextFiles(spark, str(path))
    with pytest.raises(Stopped), stopping_at_commit(3):
        recommender.recommend_from_files(files, store, [FAST_PARAMS])
    resumed_store = Store(spark, store.root)
    for _ in range(2):
        recommender.recommend_from_files(files, resumed_store, [FAST_PARAMS])
        assert (
            resumed_store.version,
            resumed_store.read("ratings").count(),
            resumed_store.read("user_lists").count(),
        ) == (3, 200, 7)

    path.write_text("1 1 1 1\n" * 5)
    assert rows(
        recommender.recommend_from_files(files, resumed_store, [FAST_PARAMS])
    ) == [(1, 3, [1])]


def test_implicit_recommendations_contain_only_unrated_training_items(
    spark, odd, odd_dir, both_plans
):
    train = brute_force.split(odd["ratings"], "train")
    item_ids = {row["itemid"] for row in train}
    ratings_by_user = brute_force.group_by(train, "userid")
    user_lists = rows(recommendations.recommend_implicit(spark, odd_dir))
    assert [userid for userid, _, _ in user_lists] == sorted(ratings_by_user)
    for userid, recommended, n_items in user_lists:
        unrated = item_ids - {row["itemid"] for row in ratings_by_user[userid]}
        assert set(recommended) <= unrated and len(set(recommended)) == n_items == min(
            10, len(unrated)
        )


@pytest.fixture(scope="module")
def sample_ratings():
    return read_records(data_dir("sf0.01"), "ratings")


@pytest.fixture(scope="module")
def on_sample(spark):
    """Run the standard training queries on the sample tables and return their rows, keyed by query name."""
    query_names = [
        "als_job",
        "als_report_job",
        "model_select",
        "als_refit_predict",
        "als_cross_validate",
    ]
    query_names += ["retrain_and_promote", "recommend_implicit"]
    return dict(
        zip(
            query_names,
            map_concurrently(
                spark,
                lambda name: QUERIES[name](spark, data_dir("sf0.01")).collect(),
                query_names,
            ),
        )
    )


def test_default_model_beats_mean_baseline(on_sample):
    [report], [decision] = on_sample["als_report_job"], on_sample["retrain_and_promote"]
    assert 10 < report.improvement_pct < 50
    assert 0.5 < decision.new_rmse / decision.baseline_rmse < 0.85
    assert all(
        0.5 < fold.rmse / fold.baseline_rmse < 0.9
        for fold in on_sample["als_cross_validate"]
    )


def test_selected_and_refit_models_beat_mean_baseline(on_sample, sample_ratings):
    [best] = [candidate for candidate in on_sample["model_select"] if candidate.is_best]
    validation = brute_force.split(sample_ratings, "validation")
    assert best.validation_rmse < 0.9 * np.std([row["rating"] for row in validation])

    actual_ratings, predictions = np.array(
        [(row.rating, row.prediction) for row in on_sample["als_refit_predict"]]
    ).T
    assert (
        0.5 < brute_force.rms(predictions - actual_ratings) / actual_ratings.std() < 0.9
    )


def test_recommendations_favour_highly_rated_items_and_differ_between_users(
    on_sample, sample_ratings
):
    train = brute_force.split(sample_ratings, "train")
    ratings_by_item = brute_force.group_by(train, "itemid")
    item_means = {
        item: np.mean([row["rating"] for row in item_rows])
        for item, item_rows in ratings_by_item.items()
    }
    user_lists = [row.itemids for row in on_sample["als_job"]]
    recommended_mean = np.mean(
        [item_means[int(item)] for itemids in user_lists for item in itemids.split(",")]
    )
    assert recommended_mean >= np.mean([row["rating"] for row in train]) + 0.5
    assert max(Counter(user_lists).values()) <= len(user_lists) / 2


def test_implicit_recommendations_beat_popularity_baseline(on_sample, sample_ratings):
    splits = (brute_force.split(sample_ratings, name) for name in ("train", "test"))
    train_pairs, test_pairs = (
        {(row["userid"], row["itemid"]) for row in split} for split in splits
    )
    rater_counts = Counter(item for _, item in train_pairs)
    popularity_ranking = sorted(
        rater_counts, key=lambda item: (-rater_counts[item], item)
    )
    model_hits = baseline_hits = 0
    for userid, recommended, _ in on_sample["recommend_implicit"]:
        popular_items = [
            item for item in popularity_ranking if (userid, item) not in train_pairs
        ][:10]
        model_hits += sum((userid, item) in test_pairs for item in recommended)
        baseline_hits += sum((userid, item) in test_pairs for item in popular_items)
    assert model_hits >= 1.1 * baseline_hits
