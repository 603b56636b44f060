"""Exact substring deduplication by compacting the de Bruijn graph of the corpus.

Each window of k words is an edge, and each document is a walk through the graph. A passage is duplicated
where an edge is traversed twice. There is an edge for nearly every word, so edges are grouped for shuffling:

1. Consecutive edges with the same minimizer form a run, and equal edges always have equal minimizers
   (Chikhi, Limasset and Medvedev, "Compacting de Bruijn graphs from sequencing data", 2016). A minimizer
   with a single run has no duplicates. If all its runs are identical, they already form a nonbranching
   segment (a `piece`). Only the runs of the remaining minimizers are split into single edges.
2. A self-join merges two repeated pieces if the walks leaving one are exactly those entering the other.
   The unmatched ends are the heads and tails of the maximal nonbranching paths. Joined to their source
   positions, they delimit each path's spans in the documents without iteration, whatever the path length.
3. The words at those positions are compared. If a path's spans differ, there was a hash collision and its
   windows are compared individually. A word is thus removed only if its window is a verified duplicate.

Every step pre-aggregates before shuffling or salts its join, so very frequent passages do not cause skew.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.batches import Batches, find_run_starts
from tastemill.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    document_key,
    text_bytes,
    join_document_results,
    materialize_and_clean_shuffle,
)
from tastemill.llm.words import (
    Words,
    chained,
    reduce_sliding_windows,
    ragged_range,
    splitmix64,
    slice_batches_by_bytes,
)
from tastemill.operators.joins import salted_join
from tastemill.operators.sizes import repartition_to_cores

_PIECES_SCHEMA = f"doc {DOCUMENT_KEY_TYPE}, start int, stop int, piece bigint"
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def remove_repeated_spans(
    docs: DataFrame, window: int = 35, hash_bits: int = 64
) -> DataFrame:
    """Remove duplicated passages, returning each row's `doc_id`, `n_words`, `n_removed` and remaining `text`.

    A word is removed if it is part of `window` consecutive words that also occur at another position, in any
    document. All occurrences are removed, including the first. Whitespace within retained spans is preserved.
    Texts shorter than the window are unchanged, and null texts become empty. Every row is a document, even
    with a null or duplicate id, so duplicate rows lose all their windows. Other columns are ignored.

    Lowering `hash_bits` causes more hash collisions, which costs time but never changes the result.
    """
    graph = _Graph(window, hash_bits)
    texts = repartition_to_cores(docs).select(document_key(), text_bytes())
    spans = materialize_and_clean_shuffle(
        _collect_path_spans(_find_candidate_pieces(texts, graph))
    )
    verified = spans.join(
        _find_false_positives(join_document_results(texts, spans, "inner"), graph),
        "doc",
        "left",
    )
    deduplicated = join_document_results(texts, verified).mapInArrow(
        graph.cut, "doc_id bigint, n_words bigint, n_removed bigint, text binary"
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))


def _find_candidate_pieces(texts: DataFrame, graph: "_Graph") -> DataFrame:
    """Return the document and edge range `[start, stop)` of each `piece` whose minimizer occurs more than once."""
    runs = materialize_and_clean_shuffle(
        texts.mapInArrow(graph.runs, f"{_PIECES_SCHEMA}, minimizer bigint")
    )
    is_branching = (F.min("piece") != F.max("piece")).alias("branches")
    repeated_minimizers = (
        runs.groupBy("minimizer")
        .agg(F.count("*").alias("n"), is_branching)
        .filter("n > 1")
    )
    candidate_runs = materialize_and_clean_shuffle(
        salted_join(runs, repeated_minimizers, ["minimizer"]).drop("minimizer", "n")
    )
    branching_runs = (
        candidate_runs.filter("branches")
        .groupBy("doc")
        .agg(F.collect_set(F.struct("start", "stop")).alias("runs"))
    )
    edges = materialize_and_clean_shuffle(
        join_document_results(texts, branching_runs, "inner").mapInArrow(
            graph.single_edges, _PIECES_SCHEMA
        )
    )
    return candidate_runs.filter("NOT branches").drop("branches").unionByName(edges)


def _collect_path_spans(pieces: DataFrame) -> DataFrame:
    """Return each document's repeated `paths` with their edge ranges as `starts` and `stops`, ordered by position."""
    signatures = _position_signature("start").alias("entry"), _position_signature(
        "stop"
    ).alias("exit")
    repeated = materialize_and_clean_shuffle(
        pieces.groupBy("piece").agg(*signatures).filter("entry.n > 1")
    )
    outgoing = repeated.selectExpr("exit AS walks", "piece AS before")
    incoming = repeated.selectExpr("entry AS walks", "piece AS after")
    unmatched = outgoing.join(incoming, "walks", "full").filter(
        "before IS NULL OR after IS NULL"
    )
    endpoints = unmatched.selectExpr(
        "coalesce(before, after) AS piece", "before IS NULL AS is_head"
    )

    # Spans within a document never share an edge, so the n-th head pairs with the n-th tail.
    heads = F.sort_array(
        F.collect_set(F.when(F.col("is_head"), F.struct("start", "piece")))
    )
    tails = F.sort_array(F.collect_set(F.when(~F.col("is_head"), F.col("stop"))))
    boundaries = (
        salted_join(pieces, endpoints, ["piece"])
        .groupBy("doc")
        .agg(heads.alias("heads"), tails.alias("stops"))
    )
    return boundaries.selectExpr(
        "doc", "heads.piece AS paths", "heads.start AS starts", "stops"
    )


def _position_signature(position_col: str) -> Column:
    """Aggregate a group's multiset of (document, position) pairs into an order-independent signature."""
    hash64 = F.xxhash64("doc", position_col)
    hash32 = F.hash("doc", position_col)
    aggregates = {
        "n": F.count("*"),
        "least": F.min(hash64),
        "parity": F.bit_xor(hash64),
        "total": F.sum(hash32),
    }
    return F.struct(*(aggregates[name].alias(name) for name in aggregates))


def _find_false_positives(texts_with_spans: DataFrame, graph: "_Graph") -> DataFrame:
    """Return each document's `lone` windows: unique windows that a hash collision put on a repeated path."""
    span_texts = texts_with_spans.mapInArrow(
        graph.quotes,
        f"doc {DOCUMENT_KEY_TYPE}, start bigint, path bigint, words binary, n bigint",
    )
    # The position only matters for text that occurs once. Primitive numeric columns keep this a hash aggregate.
    position_aggs = [
        F.max(name).alias(name.removeprefix("doc."))
        for name in ("doc.id", "doc.digest", "start")
    ]
    span_counts = span_texts.groupBy("path", "words").agg(
        F.sum("n").alias("n"), *position_aggs
    )
    collisions = span_counts.withColumn(
        "rivals", F.count("*").over(Window.partitionBy("path"))
    ).filter("rivals > 1")
    tokenized = collisions.withColumn(
        "words", F.split(F.decode("words", "ISO-8859-1"), " ")
    )
    windows = tokenized.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.size("words") - graph.window))
    ).select(
        F.slice("words", F.col("shift") + 1, graph.window).alias("words"),
        F.struct(
            F.struct("id", "digest").alias("doc"), F.expr("start + shift AS start")
        ).alias("place"),
        "n",
    )
    unique_windows = (
        windows.groupBy("words")
        .agg(F.sum("n").alias("n"), F.max("place").alias("place"))
        .filter("n = 1")
    )
    return (
        unique_windows.select("place.*")
        .groupBy("doc")
        .agg(F.collect_list("start").alias("lone"))
    )


@dataclass(frozen=True)
class _Graph:
    """Executor-side graph operations for `mapInArrow`. Edge `n` of a document is the window starting at word `n`."""

    window: int
    hash_bits: int

    def runs(self, batches: Batches) -> Batches:
        # A minimizer of about 0.3 * window words rarely repeats by chance, and gives runs of about 0.4 * window edges.
        minimizer_words = max(1, 3 * self.window // 10)
        for batch in slice_batches_by_bytes(batches):
            words = Words.of(batch["text"].to_pylist())
            doc_idx, start = ragged_range(np.maximum(words.counts - self.window + 1, 0))
            if not len(doc_idx):
                continue
            word_hashes = words.hashes()
            word_idx = words.bounds[doc_idx] + start
            ngram_hashes = self._hashed(word_hashes, minimizer_words)
            # Pack the position into the low 32 bits so that a window's minimum is its leftmost minimizer.
            packed = ngram_hashes << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
            minimizer_idx = (
                reduce_sliding_windows(
                    packed, self.window - minimizer_words + 1, np.minimum
                )[word_idx]
                & _LOW_32_BITS_MASK
            )
            run_starts = find_run_starts(minimizer_idx)
            run_hashes = np.add.reduceat(
                self._hashed(word_hashes, self.window)[word_idx], run_starts
            )
            pieces = _to_pieces_batch(
                batch["doc"].take(doc_idx[run_starts]),
                start[run_starts],
                np.diff(run_starts, append=len(word_idx)),
                run_hashes,
            )
            yield pieces.append_column(
                "minimizer",
                pa.array(ngram_hashes[minimizer_idx[run_starts]].view(np.int64)),
            )

    def single_edges(self, batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches):
            words = Words.of(batch["text"].to_pylist())
            starts, stops = (
                field.to_numpy() for field in batch["runs"].flatten().flatten()
            )
            run_idx, offset = ragged_range(stops - starts)
            doc_idx = pc.list_parent_indices(batch["runs"]).to_numpy()[run_idx]
            start = starts[run_idx] + offset
            edge_hashes = self._hashed(words.hashes(), self.window)[
                words.bounds[doc_idx] + start
            ]
            yield _to_pieces_batch(batch["doc"].take(doc_idx), start, 1, edge_hashes)

    def quotes(self, batches: Batches) -> Batches:
        """Yield the text of each span, with occurrence counts pre-aggregated per batch slice."""
        for batch in slice_batches_by_bytes(batches):
            counts, positions = Counter(), {}
            for row_idx, row in enumerate(batch.drop_columns("doc").to_pylist()):
                words = row["text"].split()
                for path, start, stop in zip(
                    row["paths"], row["starts"], row["stops"], strict=True
                ):
                    span_key = path, b" ".join(words[start : stop + self.window - 1])
                    counts[span_key] += 1
                    positions[span_key] = row_idx, start
            (path, words), (row_idx, start) = zip(*positions), zip(*positions.values())
            doc = batch["doc"].take(list(row_idx))
            n = list(counts.values())
            yield pa.record_batch(
                dict(doc=doc, start=start, path=path, words=words, n=n)
            )

    def cut(self, batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches):
            texts = batch["text"].to_pylist()
            words, n_removed = Words.of(texts), np.zeros(len(batch), np.int64)
            for row_idx, row in enumerate(
                batch.select(["starts", "stops", "lone"]).to_pylist()
            ):
                if row["starts"]:
                    word_start, word_stop = words.bounds[row_idx : row_idx + 2]
                    keep_mask = ~self._covered(word_stop - word_start, **row)
                    keep_ranges = word_start + np.flatnonzero(
                        np.diff(keep_mask, prepend=False, append=False)
                    ).reshape(-1, 2)
                    texts[row_idx] = b" ".join(
                        words.data[words.starts[a] : words.ends[b - 1]]
                        for a, b in keep_ranges
                    )
                    n_removed[row_idx] = len(keep_mask) - keep_mask.sum()
            doc_id = batch["doc"].field("id")
            yield pa.record_batch(
                dict(
                    doc_id=doc_id, n_words=words.counts, n_removed=n_removed, text=texts
                )
            )

    def _covered(
        self, n_words: int, starts: list[int], stops: list[int], lone: list[int] | None
    ) -> np.ndarray:
        is_duplicate = np.zeros(n_words, bool)
        for start, stop in zip(starts, stops):
            is_duplicate[start:stop] = True
        is_duplicate[lone or []] = False
        return reduce_sliding_windows(
            np.pad(is_duplicate, (self.window - 1, 0)), self.window, np.logical_or
        )

    def _hashed(self, word_hashes: np.ndarray, width: int) -> np.ndarray:
        return splitmix64(reduce_sliding_windows(word_hashes, width, chained)) >> (
            64 - self.hash_bits
        )


def _to_pieces_batch(
    doc: pa.Array,
    start: np.ndarray,
    n_edges: np.ndarray | int,
    piece_hashes: np.ndarray,
) -> pa.RecordBatch:
    start, stop = start.astype(np.int32), (start + n_edges).astype(np.int32)
    return pa.record_batch(
        dict(doc=doc, start=start, stop=stop, piece=piece_hashes.view(np.int64))
    )
