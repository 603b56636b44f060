"""Table sizing from Spark's plan estimates, which are free, or from measurements, which require a scan.

Estimates are only used to avoid work. Every table this library explicitly broadcasts is measured first.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from tastemill.settings import (
    BLOCK_RATINGS,
    BROADCAST_BYTES,
    SINGLE_TASK_BYTES,
    SHUFFLE_PARTITIONS,
)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the table's size, measured rather than estimated, is within the broadcast limit."""
    row_bytes = sum(
        (_value_size_bytes(F.col(field.name), field.dataType) for field in df.schema),
        F.lit(8),
    )
    return (df.agg(F.sum(row_bytes)).collect()[0][0] or 0) <= BROADCAST_BYTES.of(
        df.sparkSession
    )


def is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether Spark will automatically broadcast this side of a join."""
    return _estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the table is small enough that no amount of skew can overload a task."""
    return _estimated_bytes(df) < SINGLE_TASK_BYTES.of(df.sparkSession)


def task_count(df: DataFrame) -> int:
    """Return the partition count for expensive per-row work, which AQE would over-coalesce based on byte size.

    Uses the session's shuffle partitions, or one partition per core if the table is too small to saturate the cores.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _estimated_bytes(df) < cores * SINGLE_TASK_BYTES.of(spark)
        else SHUFFLE_PARTITIONS.of(spark)
    )


def block_count(ratings: DataFrame, concurrent_jobs: int = 1) -> int:
    """Return the smallest partition count that bounds partition size and uses the cores evenly.

    Intended for jobs whose output grows with the task count. `concurrent_jobs` such jobs share the cores.
    """
    spark = ratings.sparkSession
    cores = spark.sparkContext.defaultParallelism
    min_blocks = math.ceil(ratings.count() / BLOCK_RATINGS.of(spark))
    waves = math.ceil(max(2, min_blocks) * concurrent_jobs / cores)
    return waves * cores // concurrent_jobs


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a table with fewer file splits than cores, to parallelize expensive per-row work."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    split_bytes = SINGLE_TASK_BYTES.of(spark)
    return (
        df.repartition(cores)
        if split_bytes <= _estimated_bytes(df) < cores * split_bytes
        else df
    )


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _value_size_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, (StringType, BinaryType)):
        return 8 + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (
                _value_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            16,
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return 16 + 8 * F.coalesce(F.array_size(value), F.lit(0))
    if isinstance(data_type, ArrayType):
        element_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, x: acc + _value_size_bytes(x, data_type.elementType),
        )
        return 16 + F.coalesce(element_bytes, F.lit(0))
    return 8
