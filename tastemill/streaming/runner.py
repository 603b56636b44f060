"""Write a stream to a store with exactly-once semantics.

Spark replays the last micro-batch on restart. Each batch is written in a single commit together with
its batch id, so a replayed batch is detected and skipped. The stream's checkpoint is located inside the
store, which keeps offsets, state and tables together.

No job sets a watermark, so events and redeliveries are handled however late they arrive. State therefore
grows with the feed, and is kept in RocksDB rather than on the heap.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastemill.functions.batches import Batches, rebatch
from tastemill.session import checkpoint
from tastemill.sources.store import Commit, Store

# Number of rows that a task deduplicates at a time.
_DEDUP_CHUNK_ROWS = 2**18

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    name: str,
    stream: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame, Commit], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `write_batch` with the new or updated rows of each micro-batch.

    `interval` is a trigger interval such as "1 minute". Without it, the query processes all available
    data and then stops.
    """
    last_batch_key = f"{name}.last_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State is only saved when a batch is computed, so materialize it once even if the write is skipped.
        materialized_df = checkpoint(batch_df)
        if batch_id > store.mark(last_batch_key, -1):
            with store.commit() as commit:
                write_batch(materialized_df, commit)
                commit.mark(last_batch_key, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _apply_state_defaults(stream.sparkSession):
        return writer.start(checkpointLocation=f"{store.root}/_streams/{name}")


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by `keys` (default: all columns), emitting each row in the batch where it first appears.

    Streaming deduplication has no map-side combine. Each task therefore deduplicates locally before the
    shuffle, so that a heavily repeated row does not cause partition skew.
    """
    return stream.mapInArrow(_deduplicate_chunks, stream.schema).dropDuplicates(
        list(keys or stream.columns)
    )


def deduplicate_events(feed: DataFrame) -> DataFrame:
    return deduplicate_stream(feed, "event_id")


def accumulate_totals(
    store: Store, table: str, increments: DataFrame, key: str
) -> DataFrame:
    """Return the stored totals per `key` with this batch's increments added."""
    combined = increments.union(
        store.read(table, increments.schema).select(increments.columns)
    )
    return combined.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in increments.columns if name != key)
    )


def _deduplicate_chunks(batches: Batches) -> Batches:
    for chunk in rebatch(batches, _DEDUP_CHUNK_ROWS):
        groups = pa.Table.from_batches([chunk]).group_by(
            chunk.column_names, use_threads=False
        )
        yield from groups.aggregate([]).to_batches()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, so that a query copies them at startup."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
