"""Connected components of the user-item rating graph, computed by randomized contraction.

Each iteration hashes the node ids, finds the local components in each partition, and assigns each node
the smallest label it is connected to in any partition. This merges a constant fraction of the nodes
regardless of topology, so the number of iterations is logarithmic even for a path graph (Bögeholz, Brand
and Todor, "In-database connected component analysis", 2020). Rating graphs are dense enough to converge in
about two. XXH64 is bijective on 64-bit integers, so hashing never merges unconnected nodes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.batches import Batches, rebatch
from tastemill.operators.joins import lookup_join
from tastemill.session import stage_as_parquet
from tastemill.settings import BLOCK_RATINGS

# Number of edges a task contracts at a time. Contraction needs about ten times their size in memory.
_EDGES_PER_CHUNK = 2**18


def user_components(ratings: DataFrame) -> DataFrame:
    """Return each user's `component` (identified by its smallest user id) with its `n_users` and `n_items`."""
    pairs = ratings.select("userid", "itemid").dropna()
    # Contract each user into one of their items up front, leaving a much smaller item-only graph.
    user_nodes = stage_as_parquet(
        pairs.groupBy("userid").agg(F.min("itemid").alias("node"))
    )
    edges = lookup_join(pairs, user_nodes, ["userid"]).selectExpr(
        "node AS a", "itemid AS b"
    )
    item_labels = label_connected_components(
        pairs.selectExpr("itemid AS node").distinct(), edges
    )

    node_stats = user_nodes.groupBy("node").agg(
        F.min("userid").alias("first_user"), F.count("*").alias("n_users")
    )
    totals = (
        item_labels.join(node_stats, "node", "left")
        .groupBy("label")
        .agg(
            F.min("first_user").alias("component"),
            F.sum("n_users").alias("n_users"),
            F.count("*").alias("n_items"),
        )
    )
    users = lookup_join(user_nodes, item_labels, ["node"])
    return lookup_join(users, stage_as_parquet(totals), ["label"]).select(
        "userid", "component", "n_users", "n_items"
    )


def label_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `label` identifying the connected component of each `node`, given undirected edges `(a, b)`."""
    contract = partial(
        _contract_partition, n_edges=BLOCK_RATINGS.of(nodes.sparkSession)
    )
    labelled = nodes.withColumn("label", F.col("node"))
    while True:
        hashed_edges = edges.selectExpr("xxhash64(a) AS a", "xxhash64(b) AS b")
        star_edges = stage_as_parquet(
            hashed_edges.mapInArrow(contract, "a bigint, b bigint")
        )
        label_mapping = star_edges.groupBy(F.col("a").alias("label")).agg(
            F.min("b").alias("new")
        )
        # Rehash converged components too, so their labels cannot collide with those of active ones.
        joined = lookup_join(
            labelled.withColumn("label", F.xxhash64("label")),
            label_mapping,
            ["label"],
            "left",
        )
        labelled = stage_as_parquet(
            joined.select("node", F.coalesce("new", "label").alias("label"))
        )
        edges = stage_as_parquet(_relabel_edges(star_edges, label_mapping))
        if edges.isEmpty():
            return labelled


def _contract_partition(batches: Batches, n_edges: int) -> Batches:
    """Contract a partition into star graphs that link each node to its smallest reachable node.

    To bound memory, each chunk of edges is merged into a buffer that is flushed when it reaches the chunk size.
    """
    chunk_size = min(n_edges, _EDGES_PER_CHUNK)
    buffer = []
    for edges in rebatch(batches, chunk_size):
        buffer = [_contract_edges(pa.concat_batches([*buffer, edges]))]
        if len(buffer[0]) >= chunk_size:
            yield buffer.pop()
    yield from buffer


def _contract_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, (a, b) = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return pa.record_batch([nodes, nodes[root]], schema=edges.schema)


def _relabel_edges(edges: DataFrame, label_mapping: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint in ("a", "b"):
        relabelled = lookup_join(
            relabelled,
            label_mapping.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            like=edges,
        )
    endpoints = F.least("new_a", "new_b").alias("a"), F.greatest(
        "new_a", "new_b"
    ).alias("b")
    return relabelled.filter("new_a != new_b").select(*endpoints).distinct()
