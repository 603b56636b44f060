"""Helpers to rebatch and reduce a task's stream of Arrow batches in bounded memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def rebatch(batches: Batches, batch_size: int) -> Batches:
    """Regroup the input into non-empty batches of about `batch_size` rows."""
    buffer, n_buffered = [], 0
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            buffer.append(batch.slice(start, batch_size))
            n_buffered += len(buffer[-1])
            if n_buffered >= batch_size:
                yield pa.concat_batches(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def reduce_sorted_by_key(
    batches: Batches, combine: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> Batches:
    """Reduce rows sorted by key to one row per key, even when a key spans multiple batches.

    `combine` reduces a single batch and must accept its own output, because the last result row of
    each batch is carried over and combined with the next batch.
    """
    carryover = None
    for batch in filter(len, batches):
        reduced = combine(
            batch
            if carryover is None
            else pa.concat_batches([carryover.cast(batch.schema), batch])
        )
        if len(reduced) > 1:
            yield reduced[:-1]
        carryover = reduced[-1:]
    if carryover is not None:
        yield carryover


def find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in the non-empty array `keys`."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))


def first_k_per_run_mask(keys: np.ndarray, k: int) -> np.ndarray:
    """Return a boolean mask selecting the first `k` entries of each run in the sorted array `keys`."""
    mask = np.ones(len(keys), dtype=bool)
    mask[k:] = keys[k:] != keys[:-k]
    return mask
