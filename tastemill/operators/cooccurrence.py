"""Item co-occurrence, scored by the exact Jaccard similarity of the items' rater sets.

A self-join of ratings on the user would emit every pair of a user's items. Instead:

* Items are ranked by popularity and grouped into blocks, which partitions the co-occurrence matrix into
  tiles. Each task counts one tile for one shard of users in a fixed-size array.
* A tile's shards are summed per stripe, and each task emits only the top neighbors of each item.
* The few most active users, who link nearly all items, are excluded from the tiles. A bitmask per item
  records which of them rated it, and their contribution to a pair's count comes from the two masks.
* Any other user with items in many blocks is split across tasks, so no task pairs all of their blocks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.batches import first_k_per_run_mask
from tastemill.functions.vectors import to_lists
from tastemill.operators.joins import lookup_join
from tastemill.operators.ordering import number_rows, top_n
from tastemill.operators.recommend import LIST_LENGTH
from tastemill.operators.sizes import task_count
from tastemill.operators.statistics import rated_pairs
from tastemill.session import checkpoint
from tastemill.settings import BLOCK_RATINGS

# Maximum number of users tracked by bitmask. Each one doubles the number of possible masks.
MASKED_USERS = 4

# Approximate number of row blocks per salted join key, regardless of how many blocks the user has.
_BLOCKS_PER_PIECE = 16

_INCREMENTS_AT_ONCE = 2**22
_PARTNERS = "itemid bigint, other_itemid bigint, n_both bigint, overlap double"


def co_rated_items(
    ratings: DataFrame, k: int = LIST_LENGTH, block_items: int = 1024
) -> DataFrame:
    """Return each item's top `k` neighbors ranked by Jaccard `overlap`, breaking ties by lower id."""
    pairs = checkpoint(rated_pairs(ratings))
    activity = pairs.groupBy("userid").count().filter(F.col("count") > block_items)
    most_active = activity.orderBy(F.desc("count"), "userid").take(MASKED_USERS)
    bit_exprs = [
        F.when(F.col("userid") == user.userid, 1 << i)
        for i, user in enumerate(most_active)
    ]
    user_bit = F.coalesce(*bit_exprs, F.lit(0))

    items = pairs.groupBy("itemid").agg(
        F.count("*").alias("n_users"), F.bit_or(user_bit).alias("mask")
    )
    items = number_rows(items, [F.desc("n_users"), "itemid"], "number")
    candidates = _find_partners_by_count(
        pairs.filter(user_bit == 0), items, k, block_items
    )
    if most_active:
        # Deduplicate pairs found by both methods. The tile result already includes the masks, so take the max.
        by_pair = candidates.unionByName(_find_partners_by_mask(items, k)).groupBy(
            "itemid", "other_itemid"
        )
        candidates = by_pair.agg(
            F.max("n_both").alias("n_both"), F.max("overlap").alias("overlap")
        )
    top_k = top_n(candidates, ["itemid"], [F.desc("overlap"), "other_itemid"], k)
    return top_k.select("itemid", "place", "other_itemid", "n_both", "overlap")


def _find_partners_by_mask(items: DataFrame, k: int) -> DataFrame:
    """Find each item's top-k candidates among the items it shares only masked users with.

    Candidates with the same mask have the same intersection size, so those with the fewest raters score highest.
    This leaves at most `(k + 1) * 4 ** MASKED_USERS` rows to broadcast.
    """
    top_per_mask = top_n(items, ["mask"], ["n_users", "itemid"], k + 1).select(
        F.col("itemid").alias("other_itemid"),
        F.col("n_users").alias("other_users"),
        F.col("mask").alias("other_mask"),
        F.explode(F.sequence(F.lit(1), F.lit(2**MASKED_USERS - 1))).alias("mask"),
    )
    candidates = top_per_mask.withColumn(
        "n_both", F.expr("bigint(bit_count(mask & other_mask))")
    ).filter("n_both > 0")
    item_pairs = items.join(F.broadcast(candidates), "mask").filter(
        "itemid != other_itemid"
    )
    overlap = F.col("n_both") / (
        F.col("n_users") + F.col("other_users") - F.col("n_both")
    )
    return item_pairs.select(
        "itemid", "other_itemid", "n_both", overlap.alias("overlap")
    )


def _find_partners_by_count(
    pairs: DataFrame, items: DataFrame, k: int, size: int
) -> DataFrame:
    spark = pairs.sparkSession
    items = items.withColumn("block", F.expr(f"(number - 1) div {size}"))
    members = F.sort_array(
        F.collect_list(F.struct("number", "itemid", "n_users", "mask"))
    )
    blocks = checkpoint(items.groupBy("block").agg(members.alias("members")))

    # A tile's user count is bounded by the rating count of its less popular block.
    n_shards = F.ceil(
        F.sum("n_users").over(Window.partitionBy("block"))
        * 10
        / BLOCK_RATINGS.of(spark)
    )
    slot = ((F.col("number") - 1) % size).cast("int")
    slots = checkpoint(
        items.select("itemid", "block", slot.alias("slot"), n_shards.alias("n_shards"))
    )
    baskets = lookup_join(pairs, slots, ["itemid"]).groupBy(
        "userid", "block", "n_shards"
    )
    tile_keys = ["row_block", "column_block"]
    tasks = task_count(pairs)
    tiles = _assign_baskets_to_tiles(
        checkpoint(baskets.agg(F.collect_list("slot").alias("slots"))), tasks
    )

    def count_shard(shard: pa.Table) -> pa.Table:
        return _count_tile(shard, size)

    def select_top_k(stripe: pa.Table) -> pa.Table:
        return _top_k_in_stripe(stripe, size, k)

    shard_counts = (
        tiles.repartition(tasks, *tile_keys, "shard")
        .groupBy(*tile_keys, "shard")
        .applyInArrow(
            count_shard,
            "row_block bigint, column_block bigint, stripe bigint, cells array<int>, counts array<int>",
        )
    )
    shard_counts = checkpoint(shard_counts)
    metadata = shard_counts.select(*tile_keys, "stripe").distinct()
    for axis in ("row", "column"):
        metadata = lookup_join(
            metadata, blocks.toDF(f"{axis}_block", f"{axis}_members"), [f"{axis}_block"]
        )
    stripes = shard_counts.unionByName(metadata, allowMissingColumns=True).repartition(
        tasks, *tile_keys, "stripe"
    )
    return stripes.groupBy(*tile_keys, "stripe").applyInArrow(select_top_k, _PARTNERS)


def _assign_baskets_to_tiles(baskets: DataFrame, tasks: int) -> DataFrame:
    """Pair each user's row and column baskets per tile, salting the join key for users with many blocks."""
    n_pieces = F.ceil(F.count("*") / _BLOCKS_PER_PIECE).alias("n_pieces")
    hot_users = baskets.groupBy("userid").agg(n_pieces).filter("n_pieces > 1")
    baskets = lookup_join(baskets, hot_users, ["userid"], "left").fillna(
        {"n_pieces": 1}
    )
    left = baskets.selectExpr(
        "userid",
        "pmod(hash(block), n_pieces) AS piece",
        "block AS row_block",
        "slots AS rows",
    )
    right = baskets.selectExpr(
        "userid",
        "explode(sequence(0, n_pieces - 1)) AS piece",
        "block AS column_block",
        "slots AS columns",
        "n_shards",
    )
    left, right = (side.repartition(tasks, "userid", "piece") for side in (left, right))
    basket_pairs = (
        left.join(right, ["userid", "piece"])
        .filter("row_block <= column_block")
        .drop("piece")
    )
    return basket_pairs.withColumn("shard", F.pmod(F.xxhash64("userid"), "n_shards"))


def _count_tile(shard: pa.Table, size: int) -> pa.Table:
    """Return one shard's non-zero co-occurrence counts, partitioned into `n_shards` stripes."""
    counts = np.zeros(size * size, np.int32)
    for cells in _iter_cell_indices(
        shard["rows"].combine_chunks(), shard["columns"].combine_chunks(), size
    ):
        np.add.at(counts, cells, np.int32(1))
    cells = np.flatnonzero(counts)
    row_block, column_block, n_shards = (
        shard[name][0].as_py() for name in ("row_block", "column_block", "n_shards")
    )
    if row_block == column_block:
        cells = cells[cells // size < cells % size]
    stripes, lengths = np.unique(cells * n_shards // (size * size), return_counts=True)
    return pa.table(
        {
            "row_block": np.full(len(stripes), row_block),
            "column_block": np.full(len(stripes), column_block),
            "stripe": stripes,
            "cells": to_lists(lengths, cells.astype(np.int32)),
            "counts": to_lists(lengths, counts[cells]),
        }
    )


def _iter_cell_indices(
    rows: pa.ListArray, columns: pa.ListArray, size: int
) -> Iterator[np.ndarray]:
    """Yield the flat cell indices to increment for each user's basket pair, in bounded chunks."""
    user_indices = pc.list_parent_indices(rows).to_numpy()
    widths = pc.list_value_length(columns).to_numpy().astype(np.int64)
    starts = np.cumsum(widths) - widths
    row_slots = rows.flatten().to_numpy()
    column_slots = columns.flatten().to_numpy()
    chunk_size = max(1, _INCREMENTS_AT_ONCE // size)
    for offset in range(0, len(user_indices), chunk_size):
        users = user_indices[offset : offset + chunk_size]
        width = widths[users]
        positions = np.arange(width.sum()) + np.repeat(
            starts[users] - (np.cumsum(width) - width), width
        )
        yield np.repeat(
            row_slots[offset : offset + chunk_size] * size, width
        ) + column_slots[positions]


def _top_k_in_stripe(stripe: pa.Table, size: int, k: int) -> pa.Table:
    """Sum a stripe's counts across shards and keep the top `k` neighbors of each row and column item."""
    totals = np.bincount(
        pc.list_flatten(stripe["cells"]), pc.list_flatten(stripe["counts"])
    )
    cells = np.flatnonzero(totals)
    row, column = (
        {
            field: pc.struct_field(members, field).to_numpy()[slots]
            for field in ("itemid", "n_users", "mask")
        }
        for members, slots in (
            (pc.list_flatten(stripe["row_members"]), cells // size),
            (pc.list_flatten(stripe["column_members"]), cells % size),
        )
    )
    n_both = totals[cells].astype(np.int64) + np.bitwise_count(
        row["mask"] & column["mask"]
    )
    overlap = n_both / (row["n_users"] + column["n_users"] - n_both)

    results = []
    for src, dst in (
        (row["itemid"], column["itemid"]),
        (column["itemid"], row["itemid"]),
    ):
        order = np.lexsort((dst, -overlap, src))
        top_k = order[first_k_per_run_mask(src[order], k)]
        results.append(
            pa.table(
                {
                    "itemid": src,
                    "other_itemid": dst,
                    "n_both": n_both,
                    "overlap": overlap,
                }
            ).take(top_k)
        )
    return pa.concat_tables(results)
