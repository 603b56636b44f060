"""Tests comparing deterministic least-squares fits with NumPy reference implementations."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tastemill.operators.least_squares import Solver
from tastemill.operators.pairs import RatedPairs
from tastemill.plans import models, tables
from tastemill.queries import evaluation, training
from tastemill.queries.common import read_table
from tastemill.schemas import GENRE_FLAGS
from tastemill.session import cached
from tastemill.sources.store import Store
from tests import brute_force
from tests.support import (
    Stopped,
    assert_vectors_close,
    physical_plan,
    rows,
    stopping_at_commit,
)


def run_reference_als(dataset, iterations):
    _, items = brute_force.saved_model(dataset)
    train = [
        row
        for row in brute_force.split(dataset["ratings"], "train")
        if row["itemid"] in items
    ]
    for _ in range(iterations):
        users = brute_force.fit_explicit(train, "userid", items)
        items = brute_force.fit_explicit(train, "itemid", users)
    return train, {"user": users, "item": items}


def test_warm_start_matches_reference(spark, odd, odd_dir, both_plans):
    result = training.als_warm_start(spark, odd_dir)
    train, factors_by_side = run_reference_als(odd, 5)
    for side, expected in factors_by_side.items():
        fitted = result.filter(result.side == side)
        assert_vectors_close(fitted, "id", expected)
        assert dict(rows(fitted, "id", "n_ratings")) == Counter(
            row[f"{side}id"] for row in train
        )


def test_interrupted_warm_start_resumes_from_last_committed_iteration(
    spark, odd, odd_dir, store
):
    ratings = read_table(spark, odd_dir, "ratings")
    items = read_table(spark, odd_dir, "item_factors")
    with pytest.raises(Stopped), stopping_at_commit(3):
        models.warm_start(ratings, items, store, sweeps=3)
    resumed = Store(spark, store.root)
    assert "user_factors" not in resumed

    models.warm_start(ratings, items, resumed, sweeps=3)
    assert resumed.version == 3
    assert_vectors_close(
        resumed.read("item_factors"),
        "itemid",
        run_reference_als(odd, 3)[1]["item"],
        tolerance=1e-6,
    )


def test_fold_in_users_matches_reference(spark, odd, odd_dir, both_plans):
    users, items = brute_force.saved_model(odd)
    new_user_ratings = [
        row
        for row in brute_force.filter_complete_rows(odd["ratings"])
        if row["userid"] not in users
    ]
    result = training.fold_in_users(spark, odd_dir)
    assert_vectors_close(
        result, "userid", brute_force.fit_explicit(new_user_ratings, "userid", items)
    )
    counts = Counter(
        row["userid"] for row in new_user_ratings if row["itemid"] in items
    )
    assert dict(rows(result, "userid", "n_ratings")) == counts


def test_cold_item_factors_match_ridge_regression_on_genres(spark, odd, odd_dir):
    _, items = brute_force.saved_model(odd)
    features = {
        row["itemid"]: np.array([1.0, *(bool(row[flag]) for flag in GENRE_FLAGS)])
        for row in odd["movies"]
    }
    known_items = sorted(features.keys() & items.keys())
    design = np.vstack(
        [
            [features[item] for item in known_items],
            np.sqrt(brute_force.REG) * np.eye(20),
        ]
    )
    weights = np.linalg.lstsq(
        design, np.vstack([[items[item] for item in known_items], np.zeros((20, 12))])
    )[0]
    expected = {
        item: features[item] @ weights for item in features.keys() - items.keys()
    }
    assert_vectors_close(training.cold_item_factors(spark, odd_dir), "itemid", expected)


def test_adding_new_items_and_users_is_idempotent(spark, odd, odd_dir, store):
    for name in ("user_factors", "item_factors"):
        tables.adopt(f"{odd_dir}/{name}.parquet", store, name)
    jobs = {
        "item_factors": (models.add_new_items, "movies"),
        "user_factors": (models.add_new_users, "ratings"),
    }
    for name, (job, source) in jobs.items():
        first_count, rerun_count = (
            job(read_table(spark, odd_dir, source), store).count() for _ in range(2)
        )
        assert first_count > 0 and rerun_count == 0
        assert store.read(name).count() == len(odd[name]) + first_count


def test_implicit_feedback_fits_all_user_item_pairs(spark, odd, odd_dir, both_plans):
    _, items = brute_force.saved_model(odd)
    rated_pairs = {
        (row["userid"], row["itemid"])
        for row in brute_force.filter_complete_rows(odd["ratings"])
        if row["itemid"] in items
    }
    users = brute_force.fit_implicit(rated_pairs, items, reg=0.1, alpha=3.0)

    factors = read_table(spark, odd_dir, "item_factors")
    solver = Solver.of(
        spark.createDataFrame(rated_pairs, "userid long, itemid long"),
        factors,
        reg=0.1,
        alpha=3.0,
    )
    assert_vectors_close(solver.users(factors), "userid", users)
    expected = brute_force.fit_implicit(
        {(item, user) for user, item in rated_pairs}, users, reg=0.1, alpha=3.0
    )
    assert_vectors_close(solver.sweep(factors), "itemid", expected)


def test_iteration_over_cached_pairs_shuffles_only_item_aggregates(spark, odd_dir):
    pairs = RatedPairs(read_table(spark, odd_dir, "ratings"))
    with cached(pairs.rows):
        users = (
            pairs.with_items(read_table(spark, odd_dir, "movies"))
            .groupBy("userid")
            .count()
        )
        plan = physical_plan(pairs.with_users(users).groupBy("itemid").sum("count"))
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)", plan[: plan.index("InMemoryTableScan")]
    ) == ["itemid"]


def test_bias_baseline_matches_reference(spark, odd, odd_dir, both_plans):
    train = brute_force.split(odd["ratings"], "train")
    mean = np.mean([row["rating"] for row in train])
    biases = {"userid": defaultdict(float), "itemid": defaultdict(float)}
    for key, other in [("itemid", "userid"), ("userid", "itemid")] * 10:
        for entity_id, group in brute_force.group_by(train, key).items():
            biases[key][entity_id] = (
                np.mean(
                    [row["rating"] - mean - biases[other][row[other]] for row in group]
                )
                / 1.16
            )

    test = brute_force.split(odd["ratings"], "test")
    expected = {
        row["doc_id"]: mean + sum(biases[key][row[key]] for key in biases)
        for row in test
    }
    assert dict(
        rows(evaluation.bias_baseline(spark, odd_dir), "doc_id", "prediction")
    ) == pytest.approx(expected)
