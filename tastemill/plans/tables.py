"""Table management jobs: create, load, register, compact and publish the tables in a store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.text import generate_doc_id
from tastemill.schemas import RATINGS, TABLES, USER_LISTS, conform_to_schema
from tastemill.sources.files import Folder
from tastemill.sources.store import Store


def recreate(store: Store, ratings: DataFrame | None = None) -> DataFrame:
    """Drop any existing tables in the store, then create `ratings` and an empty `user_lists`.

    If provided, `ratings` is cast to the table schema and written. If any row does not conform,
    the existing store is left unchanged.
    """
    with store.commit(recreate=True) as commit:
        commit.create("ratings", RATINGS)
        commit.create("user_lists", USER_LISTS)
        if ratings is not None:
            commit.append("ratings", ratings)
    return store.read("ratings")


def bulk_write(records: DataFrame, store: Store, table: str = "ratings") -> DataFrame:
    """Append records to a document table with generated IDs and version 1, and return the new documents."""
    documents = records.withColumns(
        {
            "doc_id": generate_doc_id(F.monotonically_increasing_id()),
            "doc_version": F.lit(1),
        }
    )
    with store.commit() as commit:
        return commit.append(table, documents, TABLES[table])


def adopt(location: str, store: Store, table: str) -> None:
    """Register existing Parquet files as a table in the store. The files are read in place and never modified."""
    with store.commit() as commit:
        commit.create(table, TABLES[table], adopt=location)


def compact(store: Store, table: str) -> None:
    """Rewrite a table to compact the small files left by repeated appends or upserts."""
    with store.commit() as commit:
        commit.replace(table, store.read(table).hint("rebalance"), store.schema(table))


def list_folders(store: Store, tables: Sequence[str] = ()) -> DataFrame:
    """Print and return the active data folders of the given tables (default: all).

    A retention policy can safely expire any part that is not listed.
    """
    rows = [
        (name, role, folder)
        for name in tables or store.names()
        for folder, role in store.folders(name)
    ]
    for row in rows:
        print(*row, sep="\t")
    return store.spark.createDataFrame(rows, "table string, role string, folder string")


def publish(store: Store, target: str, tables: Sequence[str] = ()) -> None:
    """Export the given tables (default: all) to `<target>/<table>`, overwriting previous exports.

    The output is plain Parquet, so downstream consumers can read it independently of the store.
    """
    for name in tables or store.names():
        with Folder(store.spark, target).replacing(name) as folder:
            conform_to_schema(store.read(name), store.schema(name)).write.parquet(
                folder
            )
