"""Build and solve the normal equations of many small ridge regressions within a task.

A vector x minimizes `sum((x . y - rating)^2) + reg * n * |x|^2` over its n ratings. Solving for x needs only
the sums of `y y'` and `rating * y`, which can be partially aggregated in any grouping. Equations are encoded as
rows of `id`, `n_ratings` and `sums`: the matrix's upper triangle in row-major order, then the right-hand side.

The sums are several times larger than a vector, so a task with only a few pairs for an id shuffles the raw
pairs as its partial result. These rows hold the rating sum in `total` and the vector `y` in `sums`.
"""

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from tastemill.functions.batches import Batches, find_run_starts
from tastemill.functions.vectors import from_matrix, to_matrix

EQUATIONS = "id bigint, n_ratings bigint, sums array<double>"
SHARES = f"{EQUATIONS}, total double"
SOLUTIONS = "id bigint, n_ratings bigint, features array<double>"

# Rated pairs, in the argument order of `build_normal_equations`.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]

# Flush threshold for the equations that a task buffers for map-side aggregation.
_HELD_BYTES = 64 * 1024 * 1024


def packed_equation_size(rank: int) -> int:
    return rank * (rank + 3) // 2


def build_normal_equations(
    ids: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
    y: np.ndarray,
    y_rows: np.ndarray,
) -> pa.RecordBatch:
    """Build normal equations, sorted by id, from each pair's rating count, rating total and row index in `y`."""
    order = np.argsort(ids)
    starts = find_run_starts(ids[order])
    run_lengths = np.diff(starts, append=len(ids))
    triu_idx = np.triu_indices(y.shape[1])
    sums = np.empty((len(starts), packed_equation_size(y.shape[1])))
    # Stack ids with the same number of pairs to use one batched matrix multiplication.
    for run_length in np.unique(run_lengths):
        runs = np.flatnonzero(run_lengths == run_length)
        pair_idx = order[starts[runs, None] + np.arange(run_length)]
        stacked = y.take(y_rows[pair_idx], axis=0)
        gram_matrices = (stacked * counts[pair_idx, None]).mT @ stacked
        sums[runs] = np.hstack(
            [gram_matrices[:, *triu_idx], (totals[pair_idx][:, None] @ stacked)[:, 0]]
        )
    return _to_equations_batch(
        ids[order[starts]], np.add.reduceat(counts[order], starts), sums
    )


def added(equations: pa.RecordBatch) -> pa.RecordBatch:
    """Sum equations into one row per id. The input must be sorted by id."""
    ids = equations["id"].to_numpy()
    starts = find_run_starts(ids)
    counts = np.add.reduceat(equations["n_ratings"].to_numpy(), starts)
    return _to_equations_batch(
        ids[starts], counts, np.add.reduceat(to_matrix(equations["sums"]), starts)
    )


def combine_equations(parts: Batches) -> Batches:
    """Pre-aggregate a task's equations by id in bounded memory to reduce shuffle size."""
    buffer = []
    for batch in parts:
        buffer = [
            (
                added(pa.concat_batches([*buffer, batch]).sort_by("id"))
                if buffer
                else batch
            )
        ]
        if buffer[0].nbytes > _HELD_BYTES:
            yield buffer.pop()
    yield from buffer


def build_equation_partials(chunks: Iterable[Pairs]) -> Batches:
    """Yield a task's partial equations for each id, as sums or raw pairs, whichever is smaller."""
    buffer = []
    for ids, counts, totals, y, y_rows in chunks:
        keep_raw = _has_few_pairs(ids, y.shape[1])
        buffer.append(
            _to_partials_batch(
                _to_equations_batch(
                    ids[keep_raw], counts[keep_raw], y[y_rows[keep_raw]]
                ),
                totals[keep_raw],
            )
        )
        if not keep_raw.all():
            buffer.append(
                _to_partials_batch(
                    build_normal_equations(
                        ids[~keep_raw],
                        counts[~keep_raw],
                        totals[~keep_raw],
                        y,
                        y_rows[~keep_raw],
                    )
                )
            )
        buffer = [_compact_partials(pa.concat_batches(buffer), y.shape[1])]
        if buffer[0].nbytes > _HELD_BYTES:
            yield buffer.pop()
    yield from buffer


def added_shares(parts: pa.RecordBatch) -> pa.RecordBatch:
    """Merge partial equations (sums or raw pairs) into one row of sums per id, sorted by id."""
    pairs = parts.filter(parts["total"].is_valid())
    equations = [parts.filter(parts["total"].is_null()).drop_columns("total")]
    if len(pairs):
        ids, counts, totals = (
            pairs[name].to_numpy() for name in ("id", "n_ratings", "total")
        )
        pair_equations = build_normal_equations(
            ids, counts, totals, to_matrix(pairs["sums"]), np.arange(len(pairs))
        )
        equations.append(pair_equations.cast(equations[0].schema))
    return _to_partials_batch(added(pa.concat_batches(equations).sort_by("id")))


def solve_equation_batch(
    equations: pa.RecordBatch, reg: float, shared: np.ndarray | float = 0.0
) -> pa.RecordBatch:
    """Solve each system and replace `sums` with the solution, `features`. `shared` is added to every matrix."""
    sums = to_matrix(equations["sums"])
    rank = (math.isqrt(9 + 8 * sums.shape[1]) - 3) // 2
    rows, columns = np.triu_indices(rank)
    packed_idx = np.empty((rank, rank), dtype=int)
    packed_idx[rows, columns] = packed_idx[columns, rows] = np.arange(len(rows))

    ridge = reg * equations["n_ratings"].to_numpy()[:, None, None] * np.eye(rank)
    features = np.linalg.solve(
        sums.take(packed_idx, axis=1) + shared + ridge, sums[:, len(rows) :, None]
    )
    return equations.drop_columns("sums").append_column(
        "features", from_matrix(features[:, :, 0])
    )


def _compact_partials(parts: pa.RecordBatch, rank: int) -> pa.RecordBatch:
    """Aggregate the partials of ids that already have sums or have accumulated enough raw pairs."""
    ids = parts["id"].to_numpy()
    is_sum = parts["total"].is_null().to_numpy(zero_copy_only=False)
    keep_raw = _has_few_pairs(ids, rank) & ~np.isin(ids, ids[is_sum])
    return (
        parts
        if keep_raw.all()
        else pa.concat_batches(
            [parts.filter(keep_raw), added_shares(parts.filter(~keep_raw))]
        )
    )


def _has_few_pairs(ids: np.ndarray, rank: int) -> np.ndarray:
    """Return, for each pair, whether its id's raw pairs (a vector and three scalars each) are smaller than the sums."""
    codes = pa.array(ids).dictionary_encode().indices.to_numpy()
    return (np.bincount(codes) * (rank + 3) <= packed_equation_size(rank))[codes]


def _to_partials_batch(
    batch: pa.RecordBatch, totals: np.ndarray | None = None
) -> pa.RecordBatch:
    return batch.append_column(
        "total",
        pa.nulls(len(batch), pa.float64()) if totals is None else pa.array(totals),
    )


def _to_equations_batch(
    ids: np.ndarray, counts: np.ndarray, sums: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({"id": ids, "n_ratings": counts, "sums": from_matrix(sums)})
