"""Exact top-k search by dot product between two factor tables.

The cross join is never materialized: each task multiplies a batch of queries by a candidate matrix and
keeps only the top k. Candidates are broadcast if they fit within the broadcast limit. Otherwise both
sides are partitioned into blocks of bounded size, each pair of query and candidate blocks is scored,
and the partial results are merged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.batches import (
    Batches,
    first_k_per_run_mask,
    reduce_sorted_by_key,
    find_run_starts,
)
from tastemill.functions.scoring import CandidateBlock, round_scores
from tastemill.functions.vectors import to_lists, to_matrix
from tastemill.operators.joins import lookup_join
from tastemill.operators.sizes import fits_broadcast, task_count
from tastemill.session import checkpoint
from tastemill.settings import BLOCK_VECTORS

_MATCHES_SCHEMA = "matches array<struct<id: bigint, score: double>>"


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_id: str = "userid",
    candidate_id: str = "itemid",
    barred: DataFrame | None = None,
    within: str | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Replace each query's `features` with `matches`: its top `k` candidates as `(id, score)`.

    Matches are sorted by descending score, then ascending id. All query rows and other columns are preserved.

    barred: (`query_id`, `candidate_id`) pairs to exclude before selecting the top `k`.
    within: a non-null column on both sides; queries only match candidates with the same value.
    decimals: round scores to this precision for ranking. Returned scores are not rounded.
    """
    group_cols = [within] if within else []
    candidates = candidates.select(
        *group_cols, F.col(candidate_id).alias("id"), "features"
    )
    if barred is not None:
        barred = barred.select(query_id, F.col(candidate_id).alias("id"))
    search = _SearchContext(
        query_id, queries.drop("features").columns, group_cols, k, decimals
    )
    strategy = _top_k_broadcast if fits_broadcast(candidates) else _top_k_blocked
    return strategy(search, queries, candidates, barred)


def merge_matches(
    match_lists: DataFrame, query_id: str, k: int, decimals: int | None = None
) -> DataFrame:
    """Merge each query's partial match lists into its top `k`. The lists must cover disjoint candidates."""

    def merge_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        run_starts = find_run_starts(batch[query_id].to_numpy())
        n_matches = np.add.reduceat(
            pc.list_value_length(batch["matches"]).to_numpy(), run_starts
        )
        query_indices = np.repeat(np.arange(len(run_starts)), n_matches)
        ids, scores = (
            field.to_numpy() for field in batch["matches"].flatten().flatten()
        )
        top_indices = np.lexsort((ids, -round_scores(scores, decimals), query_indices))[
            first_k_per_run_mask(query_indices, k)
        ]
        matches = _build_match_lists(
            len(run_starts),
            query_indices[top_indices],
            ids[top_indices],
            scores[top_indices],
        )
        return (
            batch.drop_columns("matches")
            .take(run_starts)
            .append_column("matches", matches)
        )

    sorted_lists = match_lists.repartition(query_id).sortWithinPartitions(query_id)
    return sorted_lists.mapInArrow(
        lambda batches: reduce_sorted_by_key(batches, merge_batch), match_lists.schema
    )


def explode_matches(
    match_lists: DataFrame, id_col: str = "itemid", score_col: str = "score"
) -> DataFrame:
    """Explode `matches` into one row per match, with its 1-based rank in `place`."""
    passthrough_cols = match_lists.drop("matches").columns
    exploded = match_lists.select(*passthrough_cols, F.posexplode("matches"))
    match_cols = [F.col("col.id").alias(id_col), F.col("col.score").alias(score_col)]
    return exploded.select(
        *passthrough_cols, (F.col("pos") + 1).alias("place"), *match_cols
    )


def drop_self_matches(match_lists: DataFrame, query_id: str, k: int) -> DataFrame:
    """Remove self-matches from a top `k + 1` search of a table against itself, keeping the top `k`."""
    other_matches = F.filter("matches", lambda match: match["id"] != F.col(query_id))
    return match_lists.withColumn("matches", F.slice(other_matches, 1, k))


@dataclass(frozen=True)
class _SearchContext:
    """Search parameters passed to each task."""

    query_id: str
    kept: list[str]
    group: list[str]
    k: int
    decimals: int | None

    def by_group(self, table: pa.Table) -> Iterator[tuple[object, pa.Table]]:
        if not self.group:
            yield None, table
            return
        table = table.sort_by(self.group[0]).combine_chunks()
        offset = 0
        for run in pc.value_counts(table[self.group[0]]).to_pylist():
            yield run["values"], table.slice(offset, run["counts"])
            offset += run["counts"]

    def rank(self, queries: pa.Table, candidates: CandidateBlock) -> pa.Table:
        excluded_pairs = None
        if "_barred" in queries.column_names:
            excluded_ids = queries["_barred"].combine_chunks()
            lengths = pc.list_value_length(excluded_ids).fill_null(0).to_numpy()
            excluded_pairs = (
                np.repeat(np.arange(len(excluded_ids)), lengths),
                excluded_ids.flatten().to_numpy(),
            )
        query_indices, ids, scores = candidates.best(
            to_matrix(queries["features"]), self.k, excluded_pairs, self.decimals
        )
        matches = _build_match_lists(len(queries), query_indices, ids, scores)
        return pa.table(
            {**{name: queries[name] for name in self.kept}, "matches": matches}
        )


def _top_k_broadcast(
    search: _SearchContext,
    queries: DataFrame,
    candidates: DataFrame,
    barred: DataFrame | None,
) -> DataFrame:
    broadcast_candidates = queries.sparkSession.sparkContext.broadcast(
        candidates.toArrow()
    )
    if barred is not None:
        barred = barred.join(F.broadcast(candidates.select("id")), "id", "left_semi")
    # The raw id co-partitions queries with the exclusion lists, but Spark may skip that shuffle after a join on it.
    partition_key = F.xxhash64(search.query_id) if barred is None else search.query_id
    partitioned = queries.repartition(task_count(queries), partition_key)
    partitioned = _with_excluded_ids(partitioned, barred, [search.query_id])
    if search.group:
        partitioned = partitioned.sortWithinPartitions(search.group)

    def rank_batches(batches: Batches) -> Batches:
        candidate_blocks = {
            key: _to_candidates(rows)
            for key, rows in search.by_group(broadcast_candidates.value)
        }
        empty_block = _to_candidates(broadcast_candidates.value[:0])
        for batch in batches:
            query_groups = search.by_group(pa.Table.from_batches([batch]))
            match_lists = pa.concat_tables(
                search.rank(rows, candidate_blocks.get(key, empty_block))
                for key, rows in query_groups
            )
            yield from match_lists.combine_chunks().to_batches()

    return partitioned.mapInArrow(rank_batches, _result_schema(search, queries))


def _top_k_blocked(
    search: _SearchContext,
    queries: DataFrame,
    candidates: DataFrame,
    barred: DataFrame | None,
) -> DataFrame:
    queries, candidates = _with_block_counts(
        checkpoint(queries), checkpoint(candidates), search.group
    )
    queries = queries.withColumn("_row", F.pmod(F.xxhash64(search.query_id), "_n_rows"))
    candidates = candidates.withColumn(
        "_column", F.pmod(F.xxhash64("id"), "_n_columns")
    )
    if barred is not None:
        barred = lookup_join(
            barred, candidates.select("id", *search.group, "_column"), ["id"]
        )
    left = queries.withColumn("_column", _explode_range("_n_columns"))
    left = _with_excluded_ids(left, barred, [search.query_id, *search.group, "_column"])
    right = candidates.withColumn("_row", _explode_range("_n_rows"))

    def rank_blocks(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return search.rank(query_block, _to_candidates(candidate_block))

    block_keys = [*search.group, "_row", "_column"]
    n_tasks = max(task_count(queries), task_count(candidates))
    # `toDF` assigns new column ids to avoid ambiguous references when both sides derive from the same table.
    left, right = (
        df.toDF(*df.columns).repartition(n_tasks, *block_keys).groupBy(block_keys)
        for df in (left, right)
    )
    partial_matches = left.cogroup(right).applyInArrow(
        rank_blocks, _result_schema(search, queries)
    )
    return merge_matches(partial_matches, search.query_id, search.k, search.decimals)


def _with_block_counts(
    queries: DataFrame, candidates: DataFrame, group_cols: list[str]
) -> list[DataFrame]:
    """Add each group's query block count (`_n_rows`) and candidate block count (`_n_columns`) to both inputs."""
    spark = queries.sparkSession
    inputs = {"_n_rows": queries, "_n_columns": candidates}
    block_size = BLOCK_VECTORS.of(spark)
    if not group_cols:
        n_query_blocks, n_candidate_blocks = (
            max(1, math.ceil(df.count() / block_size)) for df in inputs.values()
        )
        # Split small query sets into more blocks than memory requires, to use the available parallelism.
        n_query_blocks = max(
            n_query_blocks,
            math.ceil(2 * spark.sparkContext.defaultParallelism / n_candidate_blocks),
        )
        return [
            df.withColumns(
                {
                    "_n_rows": F.lit(n_query_blocks),
                    "_n_columns": F.lit(n_candidate_blocks),
                }
            )
            for df in inputs.values()
        ]
    n_blocks = F.ceil(F.count("*") / block_size)
    query_counts, candidate_counts = (
        df.groupBy(group_cols).agg(n_blocks.alias(name)) for name, df in inputs.items()
    )
    block_counts = checkpoint(
        query_counts.join(candidate_counts, group_cols, "left").fillna(
            {"_n_columns": 1}
        )
    )
    return [lookup_join(df, block_counts, group_cols) for df in inputs.values()]


def _result_schema(search: _SearchContext, queries: DataFrame) -> str:
    return (
        f"{queries.select(search.kept).schema.toNullable().toDDL()}, {_MATCHES_SCHEMA}"
    )


def _build_match_lists(
    n_queries: int, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> pa.ListArray:
    matches = pa.StructArray.from_arrays(
        [pa.array(ids), pa.array(scores)], ["id", "score"]
    )
    return to_lists(np.bincount(query_indices, minlength=n_queries), matches)


def _to_candidates(candidates: pa.Table) -> CandidateBlock:
    return CandidateBlock(
        candidates["id"].to_numpy(), to_matrix(candidates["features"])
    )


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col).cast("bigint") - 1))


def _with_excluded_ids(
    queries: DataFrame, barred: DataFrame | None, join_keys: list[str]
) -> DataFrame:
    """Add each query's excluded ids as `_barred`. They are a subset of one task's candidates, so the array is bounded."""
    if barred is None:
        return queries
    excluded_ids = barred.groupBy(join_keys).agg(F.collect_set("id").alias("_barred"))
    return queries.join(excluded_ids, join_keys, "left")
