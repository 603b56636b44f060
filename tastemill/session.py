"""Spark session setup and helpers for checkpointing, caching and running jobs concurrently."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Default maximum number of concurrent calls in `map_concurrently`.
MAX_CONCURRENCY = 5

_cache_users = Counter()
_cache_lock = threading.Lock()


def session_builder(app_name: str = "tastemill") -> SparkSession.Builder:
    """Return a builder with the library's defaults. Master and resource settings are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be accessible to all executors and survive executor loss.

    It may be unset only in local mode, where a temporary directory is created instead.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tastemill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet to truncate its lineage and give Spark accurate size statistics.

    By contrast, `checkpoint` inherits the plan's size estimate, which is far too high after a join and
    grows without bound in iterative self-joins.
    """
    staging_path = new_scratch_path(df.sparkSession, "staged")
    df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(staging_path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the `with` block. Lost partitions are recomputed.

    Spark shares one cache entry between equivalent plans, so entries are reference-counted and
    unpersisted when the last block exits.
    """
    plan_hash = df.semanticHash()
    with _cache_lock:
        _cache_users[plan_hash] += 1
        df.persist()
    try:
        # Spark only uses the partitioning of cached data once the cache is materialized.
        df.count()
        yield df
    finally:
        with _cache_lock:
            _cache_users[plan_hash] -= 1
            if not _cache_users[plan_hash]:
                del _cache_users[plan_hash]
                df.unpersist()


def map_concurrently(
    spark: SparkSession,
    func: Callable,
    inputs: Iterable,
    max_workers: int = MAX_CONCURRENCY,
) -> list:
    """Return `[func(x) for x in inputs]`, using a thread pool to run the Spark jobs concurrently."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), value)
            for value in inputs
        ]
        return [future.result() for future in futures]
