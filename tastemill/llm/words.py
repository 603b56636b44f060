"""Vectorized word splitting and hashing over batches of texts, for use on executors."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.functions.batches import find_run_starts

# Bytes of text per slice, small enough that per-word arrays fit in the CPU cache.
SLICE_BYTES = 256 * 1024


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `SLICE_BYTES` of `column`, exceeding that by at most one value."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        starts = find_run_starts((sizes.cumsum() - sizes) // SLICE_BYTES)
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch[start:stop]


@dataclass(frozen=True)
class Words:
    """Word offsets into a byte buffer. Word `w` is `data[starts[w]:ends[w]]`; text `t` has words `bounds[t]:bounds[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "Words":
        # Trailing padding lets `hashes` read eight bytes from any offset in a word.
        data = np.frombuffer(b" ".join([b"", *texts, b" " * 7]), np.uint8)
        is_whitespace = (data == 32) | ((data >= 9) & (data <= 13))
        starts, ends = (
            (np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1)
            .reshape(-1, 2)
            .T.copy()
        )
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, np.cumsum([1, *(len(text) + 1 for text in texts)])),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed by summing the hashes of its 8-byte blocks."""
        n_blocks = (self.ends - self.starts + 7) >> 3
        word_idx, block_idx = ragged_range(n_blocks)
        offsets = self.starts[word_idx] + 8 * block_idx
        bytes_remaining = (self.ends[word_idx] - offsets).astype(np.uint64)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        blocks = uint64_view[offsets] << (64 - 8 * np.minimum(bytes_remaining, 8))
        return np.add.reduceat(
            splitmix64(chained(blocks, bytes_remaining)), n_blocks.cumsum() - n_blocks
        )


def ragged_range(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs `(n, i)` with `i < counts[n]`, in order, as two arrays."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - (counts.cumsum() - counts)[group_idx]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def chained(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return splitmix64(first) * np.uint64(3) + second * np.uint64(0x9E3779B97F4A7C15)


def reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling. The two ranges passed to `combine` may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values
