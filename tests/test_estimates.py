"""Tests comparing sketches and approximate quantiles with exact results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemill.operators.sketches import (
    approximate_summary,
    audience_sizes,
    find_heavy_hitters,
)
from tastemill.plans.reports import add_to_audiences
from tastemill.queries import evaluation, statistics
from tastemill.queries.common import read_table
from tastemill.schemas import GENRES
from tests import brute_force
from tests.support import rows


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def user_item_pairs(ratings):
    return [
        (row["userid"], row["itemid"])
        for row in ratings
        if None not in (row["userid"], row["itemid"])
    ]


def test_approximate_summary_on_edge_case_ratings(spark, odd, odd_dir):
    pairs = user_item_pairs(odd["ratings"])
    [(n_rows, n_users, n_items, n_pairs, density)] = rows(
        statistics.summary_approx(spark, odd_dir)
    )
    assert n_rows == len(pairs)
    assert [n_users, n_items, n_pairs] == [
        approx_count(len(set(values))) for values in (*zip(*pairs), pairs)
    ]
    assert density == n_pairs / (n_users * n_items)


def test_approximate_summary_with_more_ids_than_sketch_registers(spark):
    ratings = spark.range(600_000).selectExpr(
        "id % 200000 AS userid", "id % 50000 AS itemid"
    )
    assert rows(approximate_summary(ratings))[0][:4] == (
        600_000,
        approx_count(200_000),
        approx_count(50_000),
        approx_count(200_000),
    )


def test_heavy_hitters_on_edge_case_ratings(spark, odd, odd_dir):
    reported = {
        (side, key): (n, total)
        for side, key, n, total in rows(statistics.heavy_keys_approx(spark, odd_dir))
    }
    for side in ("user", "item"):
        counts = Counter(
            row[f"{side}id"] for row in odd["ratings"] if row[f"{side}id"] is not None
        )
        for key, n in counts.items():
            if n >= 0.005 * counts.total():
                assert reported[side, key] == (n, counts.total())
            elif n < 0.003 * counts.total():
                assert (side, key) not in reported


def test_heavy_hitters_with_more_ids_than_counters(spark):
    userid = F.expr(
        "CASE WHEN id < 2000 THEN -1 WHEN id < 3190 THEN -2 WHEN id % 3 = 0 THEN -3 ELSE id END"
    )
    ratings = spark.range(400_000).withColumns(
        {"userid": userid, "itemid": F.col("id")}
    )
    estimates = dict(rows(find_heavy_hitters(ratings), "id", "n_estimated"))
    assert estimates == {
        -1: pytest.approx(2000, abs=400),
        -3: pytest.approx(132_270, abs=400),
    }


def test_genre_audiences_on_edge_case_ratings(spark, odd, odd_dir, both_plans):
    expected = []
    for genre in sorted(GENRES):
        items = {movie["itemid"] for movie in odd["movies"] if movie[f"is_{genre}"]}
        stored_users, feed_users = (
            {u for u, i in user_item_pairs(odd[name]) if i in items}
            for name in ("ratings", "rating_feed")
        )
        if stored_users | feed_users:
            expected.append(
                (
                    genre,
                    approx_count(len(stored_users)),
                    approx_count(len(feed_users)),
                    approx_count(len(stored_users | feed_users)),
                )
            )
    assert rows(statistics.genre_audience_approx(spark, odd_dir)) == expected


def test_audience_sketches_have_bounded_size_and_ignore_duplicates(
    spark, odd_dir, store
):
    movies = read_table(spark, odd_dir, "movies")
    ratings = spark.range(1_000_000).selectExpr("id AS userid", "10 + id % 3 AS itemid")
    first_run, rerun = (
        add_to_audiences(ratings, movies, "stored", store) for _ in range(2)
    )
    assert max(len(sketch) for (sketch,) in rows(rerun, "sketch")) < 17_000
    for before, after in zip(
        *(
            rows(audience_sizes(sketches, ["stored", "feed"]))
            for sketches in (first_run, rerun)
        )
    ):
        assert after == (before[0], approx_count(before[1]), 0, approx_count(before[1]))


def test_error_quantiles_are_within_rank_tolerance(spark, odd, odd_dir):
    users, items = brute_force.saved_model(odd)
    quantiles = rows(evaluation.error_quantiles_approx(spark, odd_dir))
    assert len(quantiles) == 9
    for split_name, pct, n_scored, abs_error in quantiles:
        errors = np.sort(
            np.abs(
                brute_force.prediction_errors(
                    brute_force.split(odd["ratings"], split_name), users, items
                )
            )
        )
        assert n_scored == len(errors)
        assert (
            np.abs(np.flatnonzero(errors == abs_error) + 1 - pct / 100 * n_scored).min()
            <= 0.002 * n_scored + 1
        )
