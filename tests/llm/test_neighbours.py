import math
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tastemill.llm import neighbours, queries
from tastemill.llm.neighbours import VantageIndex, recall
from tests.support import data_dir, read_records, rows


def make_vectors_df(spark, vectors: list[tuple]):
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>")
    return df.selectExpr(
        "*", "'x' AS shard", "'x' AS position", "'x' AS distance", "'x' AS place"
    )


def brute_force_neighbours(vectors: dict, query_ids, k: int = 10) -> list[tuple]:
    expected = []
    for query_id in sorted(query_ids):
        candidate_ids = [
            n
            for n in vectors
            if n != query_id and len(vectors[n]) == len(vectors[query_id])
        ]
        nearest = sorted(
            (math.dist(vectors[query_id], vectors[n]), n) for n in candidate_ids
        )[:k]
        expected += [
            (query_id, rank, n, pytest.approx(distance, rel=1e-14))
            for rank, (distance, n) in enumerate(nearest, 1)
        ]
    return expected


def test_factor_one_is_exact_with_ties_duplicates_and_multiple_blocks(spark):
    grid = np.random.default_rng(0).integers(1, 12, (3000, 3)) + 2.0**20
    vectors = {n: grid[n if n % 3 else 0].tolist() for n in range(3000)}
    vectors_df = make_vectors_df(spark, list(vectors.items()))
    index = VantageIndex.build(vectors_df, shard_values=900, leaf_size=4)
    shard_sizes = [
        count for *_, count in rows(index.rows.groupBy("region", "shard").count())
    ]
    assert (
        len(shard_sizes) == index.n_shards.sum()
        and sum(shard_sizes) == 3000
        and max(shard_sizes) < 400
    )
    result_df = index.search(
        vectors_df.filter("vec_id % 20 = 0"), 10, factor=1, block_values=200
    )
    assert rows(result_df) == brute_force_neighbours(vectors, range(0, 3000, 20))


def test_exact_search_of_clustered_vectors_prunes_most_shards(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(100, 32)).repeat(30, axis=0) + 0.01 * rng.normal(
        size=(3000, 32)
    )
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    vectors_df = make_vectors_df(spark, list(vectors.items()))
    index = VantageIndex.build(vectors_df, shard_values=3000)
    with mock.patch.object(
        VantageIndex, "_walked", autospec=True, side_effect=VantageIndex._walked
    ) as traversal_spy:
        result_df = index.search(vectors_df.filter("vec_id % 50 = 0"), 10, factor=1)
    assert rows(result_df) == brute_force_neighbours(vectors, range(0, 3000, 50))
    n_visits = sum(call.args[1].count() for call in traversal_spy.call_args_list)
    assert index.regions.count == 32 and n_visits < 0.15 * 60 * 32


def test_search_is_exact_for_mixed_dimensions_and_unindexed_queries(spark):
    rng = np.random.default_rng(3)
    vectors = {
        n: rng.integers(1, 50, (2, 4, 4, 7)[n % 4]).astype(float).tolist()
        for n in range(400)
    }
    index = VantageIndex.build(make_vectors_df(spark, list(vectors.items())))
    query_vectors = {-1: [-900.0, 3.0], -2: [25.0] * 4, -3: [1.0] * 7, -4: [1.0] * 5}
    expected = [
        row
        for n in sorted(query_vectors)
        for row in brute_force_neighbours(vectors | {n: query_vectors[n]}, [n], k=40)
    ]
    assert (
        rows(index.search(make_vectors_df(spark, list(query_vectors.items())), 40))
        == expected
    )


def test_invalid_vectors_are_ignored(spark):
    valid = {
        0: [1.0, 0.0],
        1: [2.0**127, 1.0],
        -2: [0.0, 2.0],
        3: [1.0, 0.0],
        4: [1.0, 1.0, 1.0],
    }
    invalid = enumerate(
        [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]], 10
    )
    vectors_df = make_vectors_df(
        spark,
        [
            *valid.items(),
            *invalid,
            (None, [1.0, 1.0]),
            (3, [1.0, 0.0]),
            (3, [5.0, 5.0]),
        ],
    )
    assert rows(
        VantageIndex.build(vectors_df).search(vectors_df, 10, factor=4)
    ) == brute_force_neighbours(valid, valid)


def test_larger_factor_scans_fewer_vectors():
    points = np.random.default_rng(1).normal(size=(5000, 4))
    order, vantage, radius = neighbours._build_vp_tree(points, 16)
    tree = pa.table(
        {
            "vec_id": order,
            "embedding": points[order].tolist(),
            "vantage": vantage,
            "radius": radius,
        }
    )
    query_table = tree.sort_by("vec_id")[:50].append_column(
        "bound", pa.array([math.inf] * 50)
    )

    def measure_scan_fraction(factor: float) -> float:
        search = neighbours._VpTreeSearch(tree, 16, query_table, 10, factor)
        with mock.patch.object(search, "_scan", wraps=search._scan) as scan_spy:
            assert len(search.result()) == 500
        return sum(
            (high - low) * len(active_queries)
            for (low, high, active_queries), _ in scan_spy.call_args_list
        ) / (50 * 5000)

    assert 2 * measure_scan_fraction(4) < measure_scan_fraction(1) < 0.25


def test_empty_index_returns_no_neighbours(spark):
    result_df = VantageIndex.build(make_vectors_df(spark, [])).search(
        make_vectors_df(spark, [(1, [1.0])]), 10
    )
    assert rows(result_df) == [] and recall(result_df, result_df) is None


def test_recall_on_sample_embeddings(spark):
    folder = data_dir("sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_records(folder, "embeddings")
    }
    ground_truth = [
        (query_id, n)
        for query_id, _, n, _ in brute_force_neighbours(
            vectors, [n for n in vectors if n % 100 == 0]
        )
    ]
    result_df = queries.nearest_neighbours(spark, folder)
    assert (
        recall(
            result_df,
            spark.createDataFrame(ground_truth, "query_id bigint, vec_id bigint"),
        )
        >= 0.9
    )
    distance_pairs = [
        (distance, math.dist(vectors[query_id], vectors[n]))
        for query_id, _, n, distance in rows(result_df)
    ]
    assert len(distance_pairs) == len(ground_truth) and all(
        math.isclose(*pair, rel_tol=1e-14) for pair in distance_pairs
    )
