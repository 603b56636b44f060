"""Size-balanced sharding that co-locates linked documents, using balanced label propagation.

Linked documents are initially distributed evenly by hash. In each sweep, a join looks up the shards of every
document's neighbours, and the document proposes a move to the most common one. Proposals are aggregated into
a table whose size depends only on the number of shards, and are approved in descending order of gain while
both shards stay within their quotas
(Ugander and Backstrom, "Balanced label propagation for partitioning massive graphs", 2013).

Unlinked documents are excluded from the sweeps. They are assigned last, to balance the shards.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.corpus import (
    materialize_with_row_id,
    alias_passthrough_columns,
    text_or_empty,
    materialize_and_clean_shuffle,
)
from tastemill.llm.groups import join_members_to_groups
from tastemill.operators.ordering import number_rows, with_prefix_sum

# Only degree-1 nodes move in the first sweeps, so that a hub does not leave the shard its neighbours are moving to.
_LEAF_SWEEPS = 2

# Moves are approved in buckets (`lot`): by gain (1, 2-3, 4-7 or 8+), and by hash into this many buckets per shard.
_GAIN_CLASSES, _LOTS_PER_SHARD = 4, 1024


@dataclass(frozen=True)
class ShardConfig:
    """Sharding settings. No shard exceeds the mean size by more than the fraction `slack`, plus one document.

    The slack is used only when almost all documents are linked. Each sweep collects up to
    4 * max(1024 * n_shards, n_shards ** 2) sums to the driver, which scales to about a thousand shards.
    """

    n_shards: int
    slack: float = 0.02
    max_sweeps: int = 12


def stored_size() -> Column:
    """Return the text's byte length plus one for a terminator, so that empty documents have a non-zero size."""
    return F.octet_length(text_or_empty()).cast("bigint") + 1


def link_identical_texts(docs: DataFrame) -> DataFrame:
    """Return links `(a, b)` from each document to the smallest id with the same text, treating null text as empty."""
    digests = materialize_with_row_id(
        docs.select(
            F.col("doc_id").alias("a"),
            F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"),
        )
    )
    groups = (
        digests.groupBy("digest")
        .agg(F.min("a").alias("b"), F.count("a").alias("n"))
        .filter("n > 1")
    )
    return (
        join_members_to_groups(digests, groups, "digest", "row")
        .filter("a != b")
        .select("a", "b")
    )


def assign_shards(items: DataFrame, links: DataFrame, config: ShardConfig) -> DataFrame:
    """Assign a `shard` and a 0-based `slot` within it to every row of `items`, which needs `doc_id` and `size`.

    `links` holds id pairs `(a, b)`, treated as undirected and deduplicated. Self-links and links to null or
    unknown ids are ignored. If several rows share an id, one is placed by its links and the rest are treated
    as unlinked. A null size counts as 0. Input columns named `shard` or `slot` are replaced.
    """
    rows, original_columns = alias_passthrough_columns(
        items.drop("shard", "slot"), "doc_id", "size"
    )
    rows = materialize_with_row_id(rows)
    symmetric_edges_expr = "inline(array(struct(a AS doc_id, b AS neighbour), struct(b AS doc_id, a AS neighbour)))"
    edges = materialize_and_clean_shuffle(
        links.filter("a != b").selectExpr(symmetric_edges_expr).distinct()
    )
    ordered = _order_for_assignment(rows, edges)
    sizes = dict(ordered.groupBy("free").sum("size").collect())
    linked_size = sizes.get(False, 0)
    unlinked_size = sizes.get(True, 0)

    initial_sizes = np.full(config.n_shards, linked_size / config.n_shards)
    mean_size = (linked_size + unlinked_size) / config.n_shards
    load_limits = (1 - config.slack) * mean_size - unlinked_size, max(
        mean_size, (1 + config.slack) * initial_sizes[0]
    )
    linked, loads = _propagate_labels(
        ordered.filter("NOT free").withColumn(
            "shard", _shard_by_offset(initial_sizes, 0)
        ),
        edges,
        config,
        load_limits,
    )
    unlinked = ordered.filter("free").withColumn(
        "shard",
        _shard_by_offset(_compute_balanced_quotas(loads, unlinked_size), linked_size),
    )

    assignments = linked.select("row", "ticket", "shard").union(
        unlinked.select("row", "ticket", "shard")
    )
    counts = dict(assignments.groupBy("shard").count().collect())
    shard_starts = F.lit(
        np.cumsum([1, *(counts.get(shard, 0) for shard in range(config.n_shards))])
    )
    slots = number_rows(assignments, ["shard", "ticket", "row"], "place")
    return rows.join(slots, "row").select(
        *original_columns,
        "shard",
        (F.col("place") - shard_starts[F.col("shard")]).alias("slot"),
    )


def write_shards(
    docs: DataFrame, links: DataFrame, config: ShardConfig, output_dir: str
) -> None:
    """Write the documents with `size` and `slot` to a new `output_dir`, partitioned by shard and sorted by slot."""
    assigned = assign_shards(docs.withColumn("size", stored_size()), links, config)
    sorted_docs = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def _order_for_assignment(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Order linked rows before unlinked (`free`) ones, then by hash (`ticket`), with a size prefix sum (`before`)."""
    row_sizes = rows.select(
        "row",
        "doc_id",
        F.coalesce(F.col("size").cast("bigint"), F.lit(0)).alias("size"),
    )
    nodes = row_sizes.groupBy("doc_id").agg(F.min("row").alias("row"))
    nodes = nodes.join(
        edges.select("doc_id").distinct(), "doc_id", "left_semi"
    ).selectExpr("row", "false AS free")
    flagged = (
        row_sizes.join(nodes, "row", "left")
        .fillna({"free": True})
        .withColumn("ticket", F.xxhash64("doc_id", "size"))
    )
    return materialize_and_clean_shuffle(
        with_prefix_sum(
            materialize_and_clean_shuffle(flagged),
            ["free", "ticket", "row"],
            "size",
            "before",
        )
    )


def _shard_by_offset(quotas: np.ndarray, start_offset: int) -> Column:
    """Map a row's midpoint offset to a shard, using consecutive ranges sized by `quotas` from `start_offset`."""
    midpoint = F.col("before") - start_offset + F.col("size") / 2
    return F.size(
        F.filter(F.lit(quotas.cumsum()[:-1]), lambda boundary: boundary <= midpoint)
    )


def _compute_balanced_quotas(loads: np.ndarray, unassigned_size: int) -> np.ndarray:
    """Split `unassigned_size` across shards by water-filling, so that the least loaded ones end up equal."""
    target_load = np.min(
        (np.sort(loads).cumsum() + unassigned_size) / np.arange(1, len(loads) + 1)
    )
    return np.maximum(target_load - loads, 0)


def _propagate_labels(
    nodes: DataFrame,
    edges: DataFrame,
    config: ShardConfig,
    load_limits: tuple[float, float],
) -> tuple[DataFrame, np.ndarray]:
    """Move nodes until no improving move is allowed, up to `max_sweeps`. Return the nodes and final shard loads."""
    sizes = dict(nodes.groupBy("shard").sum("size").collect())
    loads = np.array([sizes.get(shard, 0) for shard in range(config.n_shards)])
    last_move_sweep = _LEAF_SWEEPS - 1
    for sweep in range(config.max_sweeps):
        neighbour_shards = join_members_to_groups(
            edges,
            nodes.selectExpr("doc_id AS neighbour", "shard"),
            "neighbour",
            "doc_id",
        )
        nodes = materialize_and_clean_shuffle(
            _propose_moves(nodes, neighbour_shards, sweep, config.n_shards)
        )
        buckets = (
            nodes.filter("restless")
            .groupBy("lot")
            .agg(F.sum("size").alias("size"))
            .toArrow()
        )
        approved = _approve_moves(buckets.drop_null(), loads, *load_limits)
        if len(approved):
            moves = F.broadcast(
                nodes.sparkSession.createDataFrame(approved).withColumn(
                    "goal", F.col("lot.goal")
                )
            )
            nodes = nodes.join(moves, "lot", "left").withColumn(
                "shard", F.coalesce("goal", "shard")
            )
            last_move_sweep = max(last_move_sweep, sweep)
        elif not len(buckets) or sweep >= last_move_sweep + 2:
            break
    return nodes, loads


def _propose_moves(
    nodes: DataFrame, neighbour_shards: DataFrame, sweep: int, n_shards: int
) -> DataFrame:
    """Flag nodes with more neighbours in another shard (`restless`), and give eligible ones a move bucket (`lot`).

    Each sweep allows moves in only one direction between any two shards, so that neighbours never swap shards.
    """
    votes = (
        neighbour_shards.groupBy("doc_id", "shard")
        .agg(F.count("*").alias("n"))
        .groupBy("doc_id")
    )
    neighbour_counts = votes.agg(
        F.collect_list(F.struct("n", "shard")).alias("poll"), F.sum("n").alias("degree")
    )
    current_shard = F.col("shard")
    local_count = F.coalesce(
        F.get(F.filter("poll", lambda vote: vote.shard == current_shard), 0).n, F.lit(0)
    )
    best = F.array_max(
        F.filter(
            "poll",
            lambda vote: ((vote.shard + current_shard + sweep) % 2 == 0)
            == (current_shard < vote.shard),
        )
    )
    bucket = F.struct(
        F.least(F.length(F.bin(best.n - local_count)), F.lit(_GAIN_CLASSES)).alias(
            "gain"
        ),
        F.pmod(
            F.hash("doc_id", F.lit(sweep)), F.lit(max(1, _LOTS_PER_SHARD // n_shards))
        ).alias("draw"),
        current_shard.alias("origin"),
        best.shard.alias("goal"),
    )
    is_eligible = (best.n > local_count) & (
        (F.col("degree") == 1) | F.lit(sweep >= _LEAF_SWEEPS)
    )
    return nodes.join(neighbour_counts, "doc_id", "left").select(
        *("row", "doc_id", "size", "ticket", "shard"),
        (F.array_max("poll.n") > local_count).alias("restless"),
        F.when(is_eligible, bucket).alias("lot"),
    )


def _approve_moves(
    buckets: pa.Table, loads: np.ndarray, min_load: float, max_load: float
) -> pa.Table:
    """Return the approved buckets, updating `loads` in place. A second pass uses capacity freed by the first."""
    gain, hash_bucket, source, target, size = (
        column.to_numpy() for column in buckets.flatten().columns
    )
    approved = np.zeros(len(buckets), bool)
    for i in np.tile(np.lexsort((target, source, hash_bucket, -gain)), 2):
        if (
            not approved[i]
            and loads[target[i]] + size[i] <= max_load
            and loads[source[i]] - size[i] >= min_load
        ):
            loads[target[i]] += size[i]
            loads[source[i]] -= size[i]
            approved[i] = True
    return buckets.select(["lot"]).filter(approved)
