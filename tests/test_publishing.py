"""Tests for the tables written by the dataset split and recommendation list jobs."""

import pytest

from tastemill.plans import models, recommender, tables
from tastemill.queries.common import load_saved_model, read_table
from tastemill.sources.store import Store
from tests import brute_force
from tests.support import Stopped, rows, stopping_at_commit


def test_write_splits_partitions_by_split_and_quarantines_invalid_rows(
    spark, odd, odd_dir, store
):
    models.write_splits(read_table(spark, odd_dir, "ratings"), store)
    [(folder, _)] = store.folders("splits")
    for name in ("train", "validation", "test"):
        expected = sorted(
            (row["doc_id"],) for row in brute_force.split(odd["ratings"], name)
        )
        assert (
            rows(spark.read.parquet(f"{folder}/split_name={name}"), "doc_id")
            == expected
        )
    n_valid = len(brute_force.filter_complete_rows(odd["ratings"], "idx"))
    assert store.read("unusable_ratings").count() == len(odd["ratings"]) - n_valid


def test_publish_lists_is_atomic_and_idempotent(spark, odd, odd_dir, store):
    tables.adopt(f"{odd_dir}/user_lists.parquet", store, "user_lists")
    model = load_saved_model(spark, odd_dir)
    with pytest.raises(Stopped), stopping_at_commit():
        recommender.publish_lists(model, store)
    assert Store(spark, store.root).read("user_lists").count() == len(odd["user_lists"])

    recommender.publish_lists(model, store)
    user_lists = rows(store.read("user_lists"), "userid", "itemids")
    users = {row["userid"] for row in odd["user_lists"] + odd["user_factors"]} - {None}
    assert [userid for userid, _ in user_lists] == sorted(users)

    recommender.publish_lists(model, store)
    assert rows(store.read("user_lists"), "userid", "itemids") == user_lists
