"""Test report queries on a small dataset against hand-calculated results."""

import math
from datetime import UTC, datetime

import pytest

from tastemill.queries.catalog import QUERIES
from tastemill.schemas import RATING_FIELDS
from tests.support import executed_plans, rows, write_tables

MARCH_DATES = [datetime(2024, 3, day, tzinfo=UTC) for day in range(1, 8)]


def pad_vector(*values: float) -> list[float]:
    return [*values, *[0.0] * (12 - len(values))]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    # Rows are (idx, userid, itemid, rating, ts). The mean rating over train and validation is 3.
    # Three of the four test rows can be scored.
    train = [(3, 1, 10, 4, 7), (3, 1, 10, 4, 7), (4, 2**40, 99, 0, None)]
    validation = [(1, 2, 10, 4, 8)]
    test = [(2, 1, 10, 5, 9), (12, 1, 20, 1, 9), (22, 2, 30, 4, 9), (32, 3, 10, 3, 9)]
    ratings = [*train, *validation, *test, (None, 1, None, 2, 9)]
    user_lists = [
        ("a", 1, "10, 20", 0),
        ("b", 1, "10", 3),
        ("c", 1, "x,030", 3),
        ("d", 2, None, 3),
    ]
    events = [
        (1, 1, 20, 5, 1),
        (1, 1, 20, 5, 1),
        (2, 1, 30, 1, 2),
        (3, 1, 30, 2, 3),
        (4, 1, 10, 4, 4),
    ]
    events += [(5, 2, 10, 4, 2), (6, 2, 10, 4, 5), (7, 1, 30, None, 5)]
    item_vectors = {10: pad_vector(4, 3), 20: pad_vector(2), 30: pad_vector(0, 1)}
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        ratings=[
            {"doc_id": str(n), "doc_version": 1, **dict(zip(RATING_FIELDS, r))}
            for n, r in enumerate(ratings)
        ],
        movies=[
            {"itemid": 10, "is_war": True, "is_drama": True},
            {"itemid": 20, "is_war": True},
            {"itemid": 30},
        ],
        user_factors=[
            {"userid": 1, "features": pad_vector(1)},
            {"userid": 2, "features": pad_vector(0, 1)},
        ],
        item_factors=[
            {"itemid": itemid, "features": features}
            for itemid, features in item_vectors.items()
        ],
        user_lists=[
            dict(doc_id=doc_id, userid=u, itemids=ids, written_at=MARCH_DATES[d])
            for doc_id, u, ids, d in user_lists
        ],
        rating_feed=[
            dict(event_id=n, userid=u, itemid=i, rating=r, received_at=MARCH_DATES[d])
            for n, u, i, r, d in events
        ],
    )


def test_audit_counts_violations_in_single_scan(spark, folder):
    with executed_plans() as plans:
        violation_counts = dict(rows(QUERIES["rating_store_audit"](spark, folder)))
    single_violation_checks = [
        "missing_field",
        "missing_ts",
        "rating_range",
        "wide_id",
        "unknown_item",
        "repeated_idx",
        "repeated_row",
    ]
    assert violation_counts == dict.fromkeys(single_violation_checks, 1) | {
        "repeated_pair": 2
    }
    assert "".join(plans).count("/ratings.parquet") == 1


def test_model_and_baseline_rmse(spark, folder):
    # The model's absolute errors are 1 on validation and 1, 1 and 3 on test.
    # The mean baseline's absolute errors on test are 2, 2, 1 and 0.
    improvement_pct = 100 * (1 - math.sqrt(11 / 3) / 1.5)
    assert rows(QUERIES["evaluate"](spark, folder)) == [
        pytest.approx((1, math.sqrt(11 / 3), 3, 1.5, improvement_pct))
    ]
    assert rows(QUERIES["mean_baseline"](spark, folder)) == [
        pytest.approx((4, 3, 4, 1.5))
    ]


def test_rmse_by_segment(spark, folder):
    assert rows(QUERIES["rmse_by_segment"](spark, folder)) == [
        pytest.approx(("activity", "0-9", 3, math.sqrt(11 / 3), math.sqrt(3))),
        ("genre", "drama", 1, 1, 2),
        ("genre", "none", 1, 3, 1),
        ("genre", "war", 2, 1, 2),
    ]


def test_served_list_hit_rate(spark, folder):
    # Event 5 precedes its user's first list, and event 7 has a null rating.
    # User 1's two later lists share a timestamp, and "c" wins the tie-break.
    hits = [
        (written_at.astimezone(UTC), *metrics)
        for written_at, *metrics in rows(QUERIES["served_list_hits"](spark, folder))
    ]
    assert hits == [(MARCH_DATES[0], 2, 1, 1 / 2, 5), (MARCH_DATES[3], 3, 1, 1 / 3, 2)]


def test_recommendation_explanations(spark, folder):
    # User 1 likes item 10, and user 2 likes 10 and 30.
    expected = [(1, 1, 10, None, None), (1, 2, 20, 10, 0.8), (1, 3, 30, 10, 0.6)]
    expected += [(2, 1, 10, 30, 0.6), (2, 2, 30, 10, 0.6), (2, 3, 20, 10, 0.8)]
    assert rows(QUERIES["explain_recommendations"](spark, folder)) == list(
        map(pytest.approx, expected)
    )
