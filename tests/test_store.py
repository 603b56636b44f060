import pytest
from pyspark.sql import functions as F

from tastemill.plans import tables
from tastemill.schemas import RATINGS, USER_LISTS
from tastemill.sources import store as store_module
from tastemill.sources.store import Store
from tastemill.sources.tables import scan_table
from tests.support import Stopped, data_dir, physical_plan, rows, stopping_at_commit


def reopen_store(store):
    return Store(store.spark, store.root)


def test_multi_table_commit_is_atomic(spark, store):
    with store.commit() as commit:
        commit.replace("left", spark.range(1))
        commit.mark("step", 1)
    with pytest.raises(Stopped), stopping_at_commit(), store.commit() as commit:
        commit.replace("left", spark.range(5))
        commit.replace("right", spark.range(5))
        commit.mark("step", 2)

    for reader in (store, reopen_store(store)):
        assert (rows(reader.read("left")), "right" in reader, reader.mark("step")) == (
            [(0,)],
            False,
            1,
        )


def test_snapshot_stays_readable_after_table_is_replaced(spark, store):
    with store.commit() as commit:
        snapshot_df = commit.replace("numbers", spark.range(2))
    with store.commit() as commit:
        commit.replace(
            "numbers", store.read("numbers").select((F.col("id") + 10).alias("id"))
        )
    assert rows(snapshot_df) == [(0,), (1,)]
    assert rows(store.read("numbers")) == [(10,), (11,)]
    assert len(store.folders("numbers")) == 1


def test_conflicting_commit_from_second_writer_fails(store):
    second_writer = reopen_store(store)
    with store.commit() as commit:
        commit.mark("writer", "first")
    with pytest.raises(FileExistsError), second_writer.commit() as commit:
        commit.mark("writer", "second")
    assert reopen_store(store).mark("writer") == "first"


def test_reopened_store_reads_latest_commit(store):
    for commit_number in range(1, 12):
        with store.commit() as commit:
            commit.mark("number", commit_number)
        assert reopen_store(store).mark("number") == commit_number


def test_upserts_survive_merging_and_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_CHANGE_PARTS", 2)
    expected = {}
    for step in range(6):
        updates = {key: step for key in (step, step + 1, step % 2)}
        expected |= updates
        with store.commit() as commit:
            commit.upsert(
                "pairs",
                spark.createDataFrame(updates.items(), "key int, value int"),
                ["key"],
            )
    assert rows(store.read("pairs")) == sorted(expected.items())

    tables.compact(store, "pairs")
    assert rows(reopen_store(store).read("pairs")) == sorted(expected.items())
    assert len(store.folders("pairs")) == 1


def test_recreate_drops_old_tables_and_declares_schemas(spark, store):
    tables.recreate(store)
    with store.commit() as commit:
        commit.replace("leftover", spark.range(1))
    tables.recreate(store)
    assert "leftover" not in store
    assert (store.schema("ratings"), store.schema("user_lists")) == (
        RATINGS,
        USER_LISTS,
    )
    assert store.read("user_lists").count() == 0


def test_recreate_rejects_null_doc_id_and_leaves_store_unchanged(spark, store):
    tables.recreate(
        store, spark.createDataFrame([("a", 1)], "doc_id string, doc_version int")
    )
    with pytest.raises(Exception, match="doc_id must not be null"):
        tables.recreate(
            store, spark.createDataFrame([(None, 1)], "doc_id string, doc_version int")
        )
    assert rows(reopen_store(store).read("ratings"), "doc_id") == [("a",)]


def test_bulk_write_assigns_unique_ids_to_duplicate_records(spark, store):
    records_df = spark.createDataFrame(
        [(1, 2, 3)] * 5, "userid int, itemid int, rating int"
    )
    tables.bulk_write(records_df, store)
    tables.bulk_write(records_df, store)
    assert len(set(rows(store.read("ratings"), "doc_id"))) == 10
    assert set(rows(store.read("ratings").drop("doc_id"))) == {(1, None, 1, 2, 3, None)}


def test_scan_applies_predicate_pushdown_and_column_pruning(spark, store):
    tables.adopt(f"{data_dir('sf0.001')}/ratings.parquet", store, "ratings")
    plan = physical_plan(
        scan_table(spark, f"{store.root}/ratings", RATINGS, "rating >= 4", ["userid"])
    )
    assert "GreaterThanOrEqual(rating,4)" in plan
    assert "ReadSchema: struct<userid:bigint,rating:int>" in plan
