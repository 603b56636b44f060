"""Top-k maximum inner product search between two blocks of vectors within a task.

A dot product is bounded by the product of the two norms. Candidates are therefore scanned by descending norm, and a
query is pruned once no remaining candidate can reach its k-th best score. The result is exact (Teflioudi,
Gemulla and Mykytiuk, "LEMP: fast retrieval of large entries in a matrix product", 2015).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.functions.batches import first_k_per_run_mask

# Queries and candidates per matrix multiplication, sized so that the scores fit in the CPU cache.
_CHUNK_SIZE = 512
_BAND_SIZE = 256

_MIN_SCORE = np.finfo(float).min
_EMPTY_MATCHES = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))


def round_scores(scores: np.ndarray, decimals: int | None) -> np.ndarray:
    """Return ranking keys: the scores scaled by `10**decimals` and rounded, or unchanged if `decimals` is None."""
    return scores if decimals is None else np.rint(scores * 10.0**decimals)


class CandidateBlock:
    """A block of candidate vectors and their ids, indexed for repeated top-k searches."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        norms = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((ids, -norms))
        self._ids = ids[order].astype(np.int64)
        self._lengths = norms[order]
        self._vectors = vectors[order]
        self._id_ranks = np.argsort(np.argsort(self._ids))

        positions = np.arange(len(ids))
        is_duplicate = (self._vectors == np.roll(self._vectors, 1, axis=0)).all(axis=1)
        self._copies_before = positions - np.maximum.accumulate(
            np.where(is_duplicate, 0, positions)
        )

    def best(
        self,
        queries: np.ndarray,
        k: int,
        barred: tuple[np.ndarray, np.ndarray] | None = None,
        decimals: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query rows, candidate ids and scores for each query's top `k`, breaking ties by lowest id.

        `barred` holds the pairs to exclude as parallel arrays of query rows (ascending) and candidate ids.
        """
        if not len(self._ids):
            return _EMPTY_MATCHES
        matches = [_EMPTY_MATCHES]
        excluded_rows, excluded_cols = (
            self._located(*barred) if barred else _EMPTY_MATCHES[:2]
        )
        for start in range(0, len(queries), _CHUNK_SIZE):
            chunk = queries[start : start + _CHUNK_SIZE]
            in_chunk = slice(
                *np.searchsorted(excluded_rows, [start, start + _CHUNK_SIZE])
            )
            rows, cols = self._contenders(
                chunk,
                k,
                excluded_rows[in_chunk] - start,
                excluded_cols[in_chunk],
                decimals,
            )

            # Matrix multiplication may round the scores of equal vectors differently. Summing sequentially
            # makes ties exact and the scores identical to those of `vectors.dot`.
            scores = np.cumsum(chunk[rows] * self._vectors[cols], axis=1)[:, -1]
            top_idx = np.lexsort(
                (self._ids[cols], -round_scores(scores, decimals), rows)
            )
            top_idx = top_idx[first_k_per_run_mask(rows[top_idx], k)]
            matches.append(
                (rows[top_idx] + start, self._ids[cols[top_idx]], scores[top_idx])
            )
        return tuple(np.concatenate(arrays) for arrays in zip(*matches))

    def _located(
        self, rows: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map (row, candidate id) pairs to (row, column) pairs, dropping ids that are not in this block."""
        cols = pc.index_in(ids, pa.array(self._ids)).fill_null(-1).to_numpy()
        return rows[cols >= 0], cols[cols >= 0]

    def _contenders(
        self,
        queries: np.ndarray,
        k: int,
        excluded_rows: np.ndarray,
        excluded_cols: np.ndarray,
        decimals: int | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of all scores that could be in their row's top `k` after rounding."""
        norms = np.linalg.norm(queries, axis=1)
        tolerance = 1e-12 * norms * self._lengths[0] + (
            0.0 if decimals is None else 10.0**-decimals
        )
        max_copies = k + np.bincount(excluded_rows, minlength=len(queries))
        top_scores = np.full((len(queries), k), -np.inf)
        thresholds = np.full(len(queries), _MIN_SCORE)

        matches = [_EMPTY_MATCHES]
        band_size = max(_BAND_SIZE, 4 * k)
        for start in range(0, len(self._ids), band_size):
            band = slice(start, start + band_size)
            is_active = norms * self._lengths[start] >= thresholds
            rows = np.flatnonzero(is_active)
            if not len(rows):
                break
            approx_scores = queries[rows] @ self._vectors[band].T
            # All candidates tie for a zero query vector, so rank them by ascending id.
            approx_scores[norms[rows] == 0] = -self._id_ranks[band]
            excluded_idx = np.flatnonzero(
                (excluded_cols >= start) & (excluded_cols < start + band_size)
            )
            excluded_idx = excluded_idx[is_active[excluded_rows[excluded_idx]]]
            approx_scores[
                np.searchsorted(rows, excluded_rows[excluded_idx]),
                excluded_cols[excluded_idx] - start,
            ] = -np.inf

            meets_threshold = approx_scores.max(axis=1) >= thresholds[rows]
            rows = rows[meets_threshold]
            approx_scores = approx_scores[meets_threshold]
            top_scores[rows] = np.partition(
                np.hstack([top_scores[rows], approx_scores]), -k
            )[:, -k:]
            thresholds[rows] = np.maximum(
                top_scores[rows, 0] - tolerance[rows], _MIN_SCORE
            )
            eligible = (approx_scores >= thresholds[rows, None]) & (
                self._copies_before[band] < max_copies[rows, None]
            )
            local_rows, cols = np.divmod(
                np.flatnonzero(eligible), approx_scores.shape[1]
            )
            matches.append(
                (rows[local_rows], cols + start, approx_scores[local_rows, cols])
            )

        rows, cols, scores = (np.concatenate(arrays) for arrays in zip(*matches))
        meets_final_threshold = scores >= thresholds[rows]
        return rows[meets_final_threshold], cols[meets_final_threshold]
