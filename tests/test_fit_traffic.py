"""Tests that shuffle volume per ALS iteration stays low regardless of the number of shuffle partitions."""

import numpy as np
import pyarrow as pa
import pytest

from tastemill import settings
from tastemill.functions import equations
from tastemill.functions.vectors import to_matrix
from tastemill.operators.als import AlsParams
from tastemill.operators.sizes import block_count
from tastemill.queries.common import load_saved_model, read_table
from tests.support import configured, measure_shuffle_bytes, write_tables

N_USERS, N_ITEMS, N_RATINGS = 64, 150, 6000
FAST_PARAMS = AlsParams(iterations=3)

# Bytes that one block shuffles over a full fit if it has partial sums for every item.
BLOCK_BYTES = (
    FAST_PARAMS.iterations
    * N_ITEMS
    * 8
    * equations.packed_equation_size(FAST_PARAMS.rank)
)


@pytest.fixture(scope="module")
def dense():
    """Generate ratings dense enough that any small group of users covers nearly every item."""
    samples = (
        np.random.default_rng(5)
        .integers([0, 0, 1], [N_USERS, N_ITEMS, 6], (N_RATINGS, 3))
        .tolist()
    )
    return [
        dict(userid=user, itemid=item, rating=rating, ts=0)
        for user, item, rating in samples
    ]


@pytest.fixture(scope="module")
def ratings(spark, dense, tmp_path_factory):
    records = [
        dict(row, doc_id=str(n), doc_version=1, idx=n) for n, row in enumerate(dense)
    ]
    return read_table(
        spark,
        write_tables(tmp_path_factory.mktemp("dense"), ratings=records),
        "ratings",
    )


@pytest.fixture
def blocks_sent(spark):
    """Yield a function measuring a job's shuffle volume in `BLOCK_BYTES` units (4 cores, 32 shuffle partitions)."""
    with configured(
        spark,
        {settings.SHUFFLE_PARTITIONS.key: "32", settings.SINGLE_TASK_BYTES.key: "0"},
    ):
        yield lambda job: measure_shuffle_bytes(spark, job) / BLOCK_BYTES


@pytest.mark.parametrize("rank", [1, 3, 12])
@pytest.mark.parametrize("held_bytes", [0, 2**26])
def test_partials_in_either_format_sum_to_full_normal_equations(
    monkeypatch, rank, held_bytes
):
    monkeypatch.setattr(equations, "_HELD_BYTES", held_bytes)
    rng = np.random.default_rng(rank)
    ids = rng.zipf(1.3, 900)
    counts = rng.integers(1, 4, 900)
    indices = rng.integers(0, 50, 900)
    totals = rng.normal(size=900)
    y = rng.normal(size=(50, rank))
    chunks = [
        (ids[part], counts[part], totals[part], y, indices[part])
        for part in np.split(np.arange(900), [1, 9, 400])
    ]

    merged = equations.added_shares(
        pa.concat_batches(list(equations.build_equation_partials(chunks)))
    )
    expected = equations.build_normal_equations(ids, counts, totals, y, indices)
    assert merged.select(["id", "n_ratings"]) == expected.select(["id", "n_ratings"])
    assert to_matrix(merged["sums"]) == pytest.approx(
        to_matrix(expected["sums"]), abs=1e-9
    )


def test_partials_emit_vectors_for_rare_items_and_preaggregate_frequent_items():
    chunks = [
        (
            np.array([0, n]),
            np.ones(2, int),
            np.ones(2),
            np.ones((1, 12)),
            np.zeros(2, int),
        )
        for n in range(1, 21)
    ]
    partial_sizes = [
        (row["id"], len(row["sums"]))
        for batch in equations.build_equation_partials(chunks)
        for row in batch.to_pylist()
    ]
    assert sorted(partial_sizes) == [(0, 90), *((n, 12) for n in range(1, 21))]


@pytest.mark.parametrize(
    "n_ratings, side_by_side, expected",
    [(0, 1, 4), (400, 1, 4), (401, 1, 8), (900, 5, 9)],
)
def test_block_count_uses_all_cores_and_respects_size_limit(
    spark, n_ratings, side_by_side, expected
):
    with configured(spark, {settings.BLOCK_RATINGS.key: "100"}):
        assert block_count(spark.range(n_ratings), side_by_side) == expected
