"""Tests for joins, row numbering and timelines on skewed data, where one key has a third of the rows."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from tastemill import settings
from tastemill.operators.joins import lookup_join
from tastemill.operators.ordering import Timeline, number_rows, with_prefix_sum
from tastemill.operators.sizes import fits_broadcast
from tastemill.operators.skew import find_hot_keys
from tests.support import configured, largest_share, physical_plan, rows


@pytest.fixture
def facts(spark):
    key = F.expr("CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 > 0 THEN id % 1000 END")
    return spark.range(0, 6000, numPartitions=12).withColumn("key", key)


@pytest.fixture
def sixteen_tasks(spark):
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"},
    ):
        yield


def test_find_hot_keys_matches_only_skewed_key(facts, scaled_out):
    assert set(rows(facts.filter(find_hot_keys(facts, ["key"]).match), "key")) == {(7,)}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, facts, scaled_out, how):
    lookup = spark.createDataFrame(
        [(7, "a"), (7, "b"), (8, "c"), (None, "d")], "key long, name string"
    )
    assert rows(lookup_join(facts, lookup, ["key"], how)) == rows(
        facts.join(lookup, "key", how)
    )


@pytest.mark.parametrize("layout", ["equal_rows", "one_partition"])
def test_salted_join_spreads_hot_key_across_partitions(
    spark, facts, scaled_out, sixteen_tasks, layout
):
    facts = (
        facts.select("key")
        if layout == "equal_rows"
        else facts.repartition(12, "key").checkpoint()
    )
    joined = lookup_join(facts, spark.range(1000).toDF("key"), ["key"])
    assert "Broadcast" not in physical_plan(joined)
    assert largest_share(joined, F.spark_partition_id()) < 0.2


def test_broadcast_threshold_accounts_for_value_length(spark):
    with configured(spark, {settings.BROADCAST_BYTES.key: "1000"}):
        assert fits_broadcast(spark.range(10))
        assert not fits_broadcast(
            spark.range(1).select(
                F.array(F.struct(F.repeat(F.lit("x"), 1000))).alias("texts")
            )
        )


def test_row_numbers_and_prefix_sums_follow_order_across_range_partitions(
    facts, sixteen_tasks
):
    ordered = rows(facts, "key", "id")
    numbered = with_prefix_sum(
        number_rows(facts, ["key", "id"], "number"), ["key", "id"], "id", "before"
    )
    prefix_sums = accumulate((row_id for _, row_id in ordered), initial=0)
    expected = [
        (*row, row_number, total)
        for row_number, (row, total) in enumerate(zip(ordered, prefix_sums), 1)
    ]
    assert rows(numbered, "key", "id", "number", "before") == expected


def test_values_are_forward_filled_across_segments(spark, scaled_out):
    rng = Random(3)
    last_values = {}
    events = []
    expected = []
    for time in range(900):
        key = rng.choice("aaaaabbbbcde")
        value = time if rng.random() < 0.02 else None
        last_values[key] = last_values.get(key) if value is None else value
        events.append((key, time, value))
        expected.append((time, last_values[key]))

    df = spark.createDataFrame(events, "key string, time long, value long")
    timeline = Timeline.of(df, "key", "time")
    assert largest_share(timeline.segmented(df), "key", "segment") < 0.12
    assert (
        rows(timeline.fill_forward(timeline.segmented(df), ["value"]), "time", "value")
        == expected
    )
