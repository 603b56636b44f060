import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastemill.functions.scoring import CandidateBlock
from tastemill.functions.vectors import from_matrix
from tastemill.operators import approximate
from tastemill.operators.approximate import recommend_items_approx, similar_users
from tastemill.operators.model import FactorModel
from tastemill.operators.topk import explode_matches, top_k
from tastemill.queries import recommendations
from tastemill.queries.common import read_table
from tests import brute_force
from tests.support import data_dir, rows


@settings(max_examples=60, deadline=None, database=None)
@given(st.integers(0, 900), st.integers(1, 20), st.floats(0, 1), st.integers(0, 1000))
def test_block_search_matches_brute_force(n_candidates, k, excluded_fraction, seed):
    rng = np.random.default_rng(seed)
    queries, vectors = (
        rng.integers(-1, 2 + seed % 5, (n, 3)) / 2 for n in (20, n_candidates)
    )
    ids = rng.permutation(1000)[:n_candidates]
    is_excluded = rng.random((20, 1000)) < excluded_fraction

    query_indices, match_ids, _ = CandidateBlock(ids, vectors).best(
        queries, k, barred=np.nonzero(is_excluded)
    )
    for row, query in enumerate(queries):
        allowed = {
            candidate_id: vector
            for candidate_id, vector in zip(ids, vectors)
            if not is_excluded[row, candidate_id]
        }
        assert match_ids[query_indices == row].tolist() == brute_force.best(
            query, allowed, k
        )


def test_groups_and_exclusions_apply_before_top_k_limit(spark, both_plans):
    users = [
        (1, "a", [1.0]),
        (2, "b", [-1.0]),
        (3, "none", [1.0]),
        (4, "a", [0.0]),
        (5, "b", [1.0]),
    ]
    items = [(n, "ab"[n % 2], [float(n // 4)]) for n in range(120)]
    excluded_pairs = [
        (1, 116),
        (1, 116),
        (1, 119),
        (1, 999),
        (1, None),
        (4, 0),
        *((5, n) for n in range(3, 120)),
    ]
    top_k_df = top_k(
        spark.createDataFrame(
            users, "userid long, shelf string, features array<float>"
        ),
        spark.createDataFrame(
            items, "itemid long, shelf string, features array<float>"
        ),
        k=3,
        barred=spark.createDataFrame(excluded_pairs, "userid long, itemid long"),
        within="shelf",
    )
    expected = [(1, [118, 112, 114]), (2, [1, 3, 5]), (3, []), (4, [2, 4, 6]), (5, [1])]
    assert rows(top_k_df, "userid", "matches.id") == expected


def make_clustered_factors(spark, id_col, n_vectors, seed):
    """Generate factor vectors around six cluster centres. A third duplicate one vector, and the first is zero."""
    rng = np.random.default_rng(seed)
    vectors = np.random.default_rng(0).normal(size=(6, 12))[
        rng.integers(0, 6, n_vectors)
    ]
    vectors = (vectors + 0.5 * rng.normal(size=(n_vectors, 12))).astype(np.float32)
    vectors[::3], vectors[0] = vectors[1], 0
    return spark.createDataFrame(
        enumerate(vectors.tolist()), f"{id_col} long, features array<float>"
    )


def to_factor_matrix(factors_df, unit=False):
    ids, vectors = (np.array(column) for column in zip(*rows(factors_df)))
    norms = np.linalg.norm(vectors, axis=1)
    return (
        (ids[norms > 0], vectors[norms > 0] / norms[norms > 0, None])
        if unit
        else (ids, vectors)
    )


def recall(ranked_df, query_ids, candidate_ids, exact_scores):
    """Assert each query has ten correctly scored matches in order, and return recall@10, counting ties as hits."""
    queries, ranks, match_ids, match_scores = (
        np.reshape(column, (-1, 10)) for column in zip(*rows(ranked_df))
    )
    assert (queries == query_ids[:, None]).all() and (ranks == np.arange(1, 11)).all()
    assert (np.diff(np.sort(match_ids)) > 0).all() and (
        np.diff(match_scores) <= 0
    ).all()
    assert match_scores == pytest.approx(
        np.take_along_axis(
            exact_scores, np.searchsorted(candidate_ids, match_ids), axis=1
        )
    )
    return np.mean(match_scores >= np.partition(exact_scores, -10)[:, [-10]] - 1e-9)


def item_recall(ranked_df, users_df, items_df):
    (user_ids, user_vectors), (item_ids, item_vectors) = to_factor_matrix(
        users_df
    ), to_factor_matrix(items_df)
    return recall(ranked_df, user_ids, item_ids, user_vectors @ item_vectors.T)


def neighbour_recall(ranked_df, users_df):
    ids, unit_vectors = to_factor_matrix(users_df, unit=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -np.inf)
    return recall(ranked_df, ids, ids, similarities)


def test_approximate_recommendations_meet_recall_threshold(spark):
    model = FactorModel(
        make_clustered_factors(spark, "userid", 1500, seed=1),
        make_clustered_factors(spark, "itemid", 3000, seed=2),
    )
    assert (
        item_recall(
            explode_matches(recommend_items_approx(model)), model.users, model.items
        )
        >= 0.9
    )


def test_similar_users_meet_recall_threshold(spark, both_plans):
    users_df = make_clustered_factors(spark, "userid", 900, seed=3)
    assert neighbour_recall(similar_users(users_df), users_df) >= 0.8


@pytest.fixture
def n_scored(monkeypatch):
    """Count the pairs an approximate search passes to each exact `top_k` call, including fitting and tuning."""
    pair_counts = []

    def top_k_spy(queries, candidates, *args, within=None, **kwargs):
        group_counts = (
            df.groupBy(within or F.lit("all")).count().collect()
            for df in (queries, candidates)
        )
        query_counts, candidate_counts = map(dict, group_counts)
        pair_counts.append(
            sum(n * candidate_counts.get(group, 0) for group, n in query_counts.items())
        )
        return top_k(queries, candidates, *args, within=within, **kwargs)

    monkeypatch.setattr(approximate, "top_k", top_k_spy)
    return pair_counts


@pytest.mark.parametrize("among", ["items", "users"])
def test_approximate_search_prunes_most_pairs_on_large_unclustered_input(
    spark, n_scored, among
):
    ids = np.arange(30_000)
    vectors = np.random.default_rng(6).normal(size=(2, 30_000, 12))
    users_df, items_df = (
        spark.createDataFrame(
            pa.table({id_col: ids, "features": from_matrix(matrix)})
        ).checkpoint()
        for id_col, matrix in zip(("userid", "itemid"), vectors)
    )
    if among == "items":
        ranked_df = explode_matches(
            recommend_items_approx(FactorModel(users_df, items_df))
        )
        scores = vectors[0, :500] @ vectors[1].T
    else:
        unit_vectors = vectors[0] / np.linalg.norm(vectors[0], axis=1, keepdims=True)
        ranked_df = similar_users(users_df)
        scores = unit_vectors[:500] @ unit_vectors.T - 2 * np.eye(500, len(ids))
    assert recall(ranked_df.filter("userid < 500"), ids[:500], ids, scores) >= (
        0.9 if among == "items" else 0.8
    )
    assert sum(n_scored) < 0.25 * len(ids) ** 2


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_approximate_search_recall_on_sample_tables(spark, size):
    sample_dir = data_dir(size)
    users_df = read_table(spark, sample_dir, "user_factors")
    items_df = read_table(spark, sample_dir, "item_factors")
    assert (
        item_recall(
            recommendations.recommend_top_k_approx(spark, sample_dir),
            users_df,
            items_df,
        )
        >= 0.9
    )
    assert (
        neighbour_recall(
            recommendations.similar_users_approx(spark, sample_dir), users_df
        )
        >= 0.8
    )


def test_approximate_search_is_independent_of_partitioning(spark):
    users_df = make_clustered_factors(spark, "userid", 900, seed=4)
    items_df = make_clustered_factors(spark, "itemid", 900, seed=5)
    for search in (
        similar_users,
        lambda queries_df: explode_matches(
            recommend_items_approx(FactorModel(queries_df, items_df))
        ),
    ):
        assert rows(search(users_df)) == rows(
            search(users_df.repartition(7, "features"))
        )
