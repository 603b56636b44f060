"""Batch and streaming readers for Parquet tables with declared schemas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastemill.schemas import conform_to_schema
from tastemill.sources.files import Folder
from tastemill.sources.store import Store

# Maximum input size per micro-batch, so that a backlog is processed and committed incrementally.
BATCH_BYTES = 64 * 1024**3


def scan_table(
    spark: SparkSession,
    location: str,
    schema: StructType | None = None,
    where: Column | str | None = None,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table, optionally filtering by `where` and selecting `fields`.

    `location` is a Parquet file or directory, or `<store>/<table>`. The filter and projection are pushed
    down to the scan. If `schema` is omitted, the table's own schema is used.
    """
    root, _, name = location.rstrip("/").rpartition("/")
    store = Store(spark, root or ".")
    if name in store:
        df = conform_to_schema(
            store.read(name), (schema or store.schema(name)).toNullable()
        )
    else:
        df = spark.read.load(location, "parquet", schema)
    if where is not None:
        df = df.filter(where)
    return df.select(*fields) if fields else df


def stream_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream a single Parquet file, or the existing and newly arriving files in a directory."""
    if Folder(spark, location).is_file():
        # The file stream source requires a directory or a glob, so use a glob that matches only this file.
        parent_dir, separator, file_name = location.rpartition("/")
        location = f"{parent_dir}{separator}{{{file_name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(location)
    )
