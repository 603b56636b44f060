"""A Parquet table store with atomic multi-table commits.

Overwriting a Parquet directory deletes the old data before the new data is complete, and cannot update
two tables atomically. Instead, Spark writes each output to a new subdirectory, and a small manifest,
written last, lists the subdirectories that make up each table:

    <root>/<table>/<part>/      immutable data written by Spark, never deleted
    <root>/_commits/<n>.json    manifest of table schemas, parts and job progress markers

If a job fails before committing, the previous commit remains current. A store supports one writer at a time.
"""

import copy
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.schemas import conform_to_schema
from tastemill.sources.files import Folder

# Number of upsert parts a table can accumulate before they are compacted into one.
MAX_CHANGE_PARTS = 16


class MissingTableError(LookupError):
    pass


class Store:
    """A snapshot of the tables at the latest commit when opened, plus commits made through this instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log = Folder(spark, f"{self.root}/_commits")
        self.version = self._newest_version()
        self._state = (
            json.loads(self._log.read_text(f"{self.version}.json"))
            if self.version
            else _empty_manifest()
        )

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"]

    def read(self, name: str, fallback_schema: StructType | None = None) -> DataFrame:
        """Read a table, merging in any upserts.

        If the table is missing, return an empty DataFrame with `fallback_schema`, or raise
        `MissingTableError` if none is given.
        """
        table = (
            _new_table_metadata(fallback_schema)
            if fallback_schema and name not in self
            else self._table(name)
        )
        base_df = self._scan(table, table["parts"], table["adopted"])
        if not table["changes"]:
            return base_df
        changes_df = self._newest_changes(table)
        return (
            base_df.join(changes_df, table["key"], "left_anti")
            .select(base_df.columns)
            .unionByName(changes_df)
        )

    def schema(self, name: str) -> StructType:
        """Return the table's declared schema, including the non-null constraints that are lost on read."""
        return StructType.fromJson(self._table(name)["schema"])

    def folders(self, name: str) -> list[tuple[str, str]]:
        """Return the table's data locations as (path, section) pairs, oldest first.

        The section is `parts` for base data, or `changes` for upserts that replace rows by key.
        """
        table = self._table(name)
        external = [(table["adopted"], "parts")] if table["adopted"] else []
        return external + [
            (f"{self.root}/{part}", section)
            for section in ("parts", "changes")
            for part in table[section]
        ]

    def names(self) -> list[str]:
        return list(self._state["tables"])

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a metadata value that a job committed with its output, such as a progress marker."""
        return self._state["marks"].get(name, default)

    @contextmanager
    def commit(self, recreate: bool = False) -> Iterator["Commit"]:
        """Atomically commit all writes in the block if it succeeds.

        With `recreate`, existing tables and markers are dropped in the same commit.
        """
        manifest = _empty_manifest() if recreate else copy.deepcopy(self._state)
        yield Commit(self, manifest)
        self._log.publish_text(f"{self.version + 1}.json", json.dumps(manifest))
        self.version, self._state = self.version + 1, manifest

    def _table(self, name: str) -> dict:
        if name not in self:
            raise MissingTableError(f"{self.root} has no table {name!r}")
        return self._state["tables"][name]

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        upper_bound = 1
        while self._log.has(f"{upper_bound}.json"):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._log.has(f"{version}.json"),
        )

    def _scan(
        self, table: dict, parts: list[str], adopted: str | None = None
    ) -> DataFrame:
        paths = [f"{self.root}/{part}" for part in parts] + (
            [adopted] if adopted else []
        )
        return self.spark.read.load(
            paths, "parquet", StructType.fromJson(table["schema"])
        )

    def _newest_changes(self, table: dict) -> DataFrame:
        change_dfs = [self._scan(table, [part]) for part in table["changes"]]
        if len(change_dfs) == 1:
            return change_dfs[0]
        combined_df = reduce(
            DataFrame.union,
            (df.withColumn("_age", F.lit(-i)) for i, df in enumerate(change_dfs)),
        )
        row_number = F.row_number().over(
            Window.partitionBy(table["key"]).orderBy("_age")
        )
        return (
            combined_df.withColumn("_place", row_number)
            .filter("_place = 1")
            .drop("_age", "_place")
        )


class Commit:
    """Pending changes to a store that are not yet visible to readers.

    Each write returns a DataFrame over the written files, so later steps avoid recomputing the rows.
    """

    def __init__(self, store: Store, manifest: dict):
        self._store = store
        self._tables = manifest["tables"]
        self._marks = manifest["marks"]

    def create(self, name: str, schema: StructType, adopt: str | None = None) -> None:
        """Create or replace a table, either empty or backed by the external files at `adopt`, read in place."""
        self._tables[name] = _new_table_metadata(schema, adopt)

    def copy(self, name: str, new_name: str) -> None:
        """Create a shallow clone of the table as `new_name`. No data is written."""
        self._tables[new_name] = copy.deepcopy(self._tables[name])

    def replace(
        self,
        name: str,
        df: DataFrame,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        self.create(name, schema or df.schema.toNullable())
        return self._write(
            name, conform_to_schema(df, schema) if schema else df, "parts", partition_by
        )

    def append(
        self, name: str, df: DataFrame, schema: StructType | None = None
    ) -> DataFrame:
        """Append rows, casting to the table's declared types and filling missing nullable columns with nulls.

        `schema` defines a new table, or adds columns to an existing one. Added columns are null in existing rows.
        """
        if name not in self._tables:
            return self.replace(name, df, schema)
        fields = self._tables[name]["schema"]["fields"]
        existing_columns = {field["name"] for field in fields}
        fields += [
            field.jsonValue()
            for field in schema or []
            if field.name not in existing_columns
        ]
        return self._write(name, self._conformed(name, df), "parts")

    def upsert(self, name: str, df: DataFrame, key: list[str]) -> DataFrame:
        """Insert or replace rows by `key`, which must be unique and non-null in `df`.

        Changes are merged on read, so a small upsert does not rewrite a large table.
        """
        if name not in self._tables:
            return self.replace(name, df)
        table = self._tables[name]
        table["key"] = key
        if len(table["changes"]) >= MAX_CHANGE_PARTS:
            compacted_df = self._store._newest_changes(table)
            table["changes"] = []
            self._write(name, compacted_df, "changes")
        return self._write(name, self._conformed(name, df), "changes")

    def mark(self, name: str, value: Any) -> None:
        self._marks[name] = value

    def _conformed(self, name: str, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, StructType.fromJson(self._tables[name]["schema"]))

    def _write(
        self, name: str, df: DataFrame, section: str, partition_by: str | None = None
    ) -> DataFrame:
        table = self._tables[name]
        part = f"{name}/{self._store.version + 1:06d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(f"{self._store.root}/{part}", partitionBy=partition_by)
        table[section].append(part)
        return self._store._scan(table, [part])


def _new_table_metadata(schema: StructType, adopt: str | None = None) -> dict:
    return {
        "schema": schema.jsonValue(),
        "adopted": adopt,
        "parts": [],
        "key": [],
        "changes": [],
    }


def _empty_manifest() -> dict:
    return {"tables": {}, "marks": {}}
