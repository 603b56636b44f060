"""Tests for item co-occurrence and connected components."""

import tracemalloc
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastemill.operators import components, cooccurrence
from tastemill.operators.components import user_components
from tastemill.operators.cooccurrence import co_rated_items
from tastemill.queries.statistics import rating_components
from tastemill.settings import BLOCK_RATINGS
from tests import brute_force
from tests.support import largest_share, rows

PAIRS_SCHEMA = "userid long, itemid long"


@pytest.mark.parametrize("n_very_active", [0, 2, 8])
def test_tiled_cooccurrence_matches_brute_force(
    spark, scaled_out, monkeypatch, n_very_active
):
    monkeypatch.setattr(cooccurrence, "_BLOCKS_PER_PIECE", 2)
    rng = Random(n_very_active)
    pairs = [
        (user, rng.randrange(1 + user % 40)) for user in range(80) for _ in range(4)
    ]
    pairs += [
        (100 + user, item)
        for user in range(n_very_active)
        for item in rng.sample(range(60), 40)
    ]
    raters = {
        item: {user for user, rated_item in pairs if rated_item == item}
        for _, item in pairs
    }

    expected = []
    for item, item_users in raters.items():
        similarities = [
            (
                other,
                len(item_users & users),
                len(item_users & users) / len(item_users | users),
            )
            for other, users in raters.items()
        ]
        ranked = sorted(
            (row for row in similarities if row[0] != item and row[1]),
            key=lambda row: (-row[2], row[0]),
        )
        expected += [(item, rank, *row) for rank, row in enumerate(ranked[:3], 1)]
    ratings = spark.createDataFrame([*pairs, (None, 1), (1, None)], PAIRS_SCHEMA)
    assert rows(co_rated_items(ratings, k=3, block_items=16)) == sorted(expected)


def test_each_heavy_user_is_split_across_partitions(spark, scaled_out):
    baskets = spark.range(8 * 400).selectExpr(
        "id % 8 AS userid", "id div 8 AS block", "1 AS n_shards", "0 AS slots"
    )
    tiled_df = cooccurrence._assign_baskets_to_tiles(baskets, tasks=64)
    assert tiled_df.count() == 8 * 400 * 401 // 2
    assert largest_share(tiled_df, F.spark_partition_id()) < 1 / 8 / 2


def test_connected_components_on_edge_case_ratings(spark, odd, odd_dir, both_plans):
    pairs = [
        (row["userid"], row["itemid"])
        for row in odd["ratings"]
        if None not in (row["userid"], row["itemid"])
    ]
    assert rows(rating_components(spark, odd_dir)) == brute_force.connected_components(
        pairs
    )


def test_long_disjoint_chains_form_one_component_each(spark, scaled_out):
    pairs = [
        (n, n + step) for n in range(3000) for step in (0, 1) if (n, step) != (1999, 1)
    ]
    Random(1).shuffle(pairs)
    assert rows(
        user_components(spark.createDataFrame(pairs, PAIRS_SCHEMA))
    ) == brute_force.connected_components(pairs)


def test_contraction_peak_memory_does_not_grow_with_edge_count():
    def measure_peak_bytes(n_batches):
        rng = np.random.default_rng(2)
        edges = (
            pa.record_batch(list(rng.integers(0, 5000, (2, 10_000))), ["a", "b"])
            for _ in range(n_batches)
        )
        tracemalloc.start()
        try:
            [star_edges] = components._contract_partition(edges, BLOCK_RATINGS.default)
            peak = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
        assert star_edges.to_pydict() == {"a": list(range(5000)), "b": [0] * 5000}
        return peak

    assert measure_peak_bytes(240) < 1.2 * measure_peak_bytes(60)
