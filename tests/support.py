"""Shared test helpers."""

import itertools
import math
import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import ExitStack, contextmanager, suppress
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tastemill import settings
from tastemill.schemas import TABLES
from tastemill.sources.files import Folder

# Low thresholds force every scale-out plan on small tables: non-broadcast joins, salting, segmenting and blocking.
SCALE_OUT_CONF = {
    settings.BROADCAST_BYTES.key: "0",
    settings.SINGLE_TASK_BYTES.key: "0",
    settings.HOT_KEY_ROWS.key: "5",
    settings.SEARCHES_PER_KEY.key: "2",
    settings.BLOCK_VECTORS.key: "25",
    settings.BLOCK_RATINGS.key: "400",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}


def data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def read_records(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def write_table(path: Path, table_name: str, records: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(TABLES[table_name])), path
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table as multiple Parquet files and return the folder path. Omitted tables are written empty."""
    for name in TABLES:
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            write_table(
                folder / f"{name}.parquet" / f"{part}.parquet",
                name,
                tables.get(name, [])[part::3],
            )
    return str(folder)


class Stopped(Exception):
    pass


@contextmanager
def stopping_at_commit(number: int = 1, published: bool = False) -> Iterator[None]:
    """Raise `Stopped` once commit `number` has written its data: just before publishing, or after if `published`."""
    original_publish = Folder.publish_text
    call_counter = itertools.count(1)

    def publish_or_stop(*args):
        should_stop = next(call_counter) == number
        if published or not should_stop:
            original_publish(*args)
        if should_stop:
            raise Stopped

    with mock.patch.object(Folder, "publish_text", publish_or_stop):
        yield


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans() -> Iterator[list[str]]:
    """Capture physical plans of writes, checkpoints, collects and counts. Fail on any cross or nested loop join."""
    plans = []

    def wrap_action(action):
        def wrapper(target, *args, **kwargs):
            plans.append(
                plan := physical_plan(
                    target if isinstance(target, DataFrame) else target._df
                )
            )
            assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, plan
            return action(target, *args, **kwargs)

        return wrapper

    actions = {
        ClassicDataFrame: ["checkpoint", "collect", "count", "toArrow"],
        DataFrameWriter: ["parquet", "text"],
    }
    with ExitStack() as patches:
        for cls, method_names in actions.items():
            for name in method_names:
                patches.enter_context(
                    mock.patch.object(cls, name, wrap_action(getattr(cls, name)))
                )
        yield plans


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by `action`. Files are polled because Spark deletes them during execution."""

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in Path(spark.conf.get("spark.local.dir")).glob(
            "blockmgr-*/*/shuffle_*.data"
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    initial_sizes, observed_sizes = get_shuffle_file_sizes(), {}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while wait([future], timeout=0.03).not_done:
            observed_sizes |= get_shuffle_file_sizes()
        future.result()
    bytes_written = sum(
        size
        for path, size in (observed_sizes | get_shuffle_file_sizes()).items()
        if path not in initial_sizes
    )
    assert bytes_written, "no shuffle files were found"
    return bytes_written


def largest_share(df: DataFrame, *group_columns) -> float:
    counts = [row["count"] for row in df.groupBy(*group_columns).count().collect()]
    return max(counts) / sum(counts)


@contextmanager
def configured(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted for deterministic comparison."""
    return sort_rows(tuple(row) for row in df.select(*columns or ["*"]).collect())


def sort_rows(records) -> list[tuple]:
    def sort_key(value):
        if isinstance(value, (list, tuple)):
            return 1, [sort_key(element) for element in value]
        return (
            (0, 0)
            if value is None
            else (1, round(value, 6) if isinstance(value, float) else value)
        )

    return sorted(records, key=sort_key)


def assert_vectors_close(
    factors_df: DataFrame, id_column: str, expected: dict, tolerance: float = 1e-9
) -> None:
    expected_rows = [
        (entity_id, pytest.approx(expected[entity_id].tolist(), abs=tolerance))
        for entity_id in sorted(expected)
    ]
    assert rows(factors_df, id_column, "features") == expected_rows


def run_sql(folder: str, sql: str):
    """Run DuckDB SQL against the Parquet tables in `folder` and return an Arrow table."""
    with duckdb.connect() as db:
        for path in Path(folder).glob("*.parquet"):
            db.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return db.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    actual = df.toArrow()
    expected = run_sql(folder, sql)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        *(sort_rows(_iter_tuples(table)) for table in (actual, expected))
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _iter_tuples(table) -> Iterator[tuple]:
    for row in table.to_pylist():
        yield tuple(
            value.timestamp() if isinstance(value, datetime) else value
            for value in row.values()
        )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
