"""Nearest neighbours by Euclidean distance, from one vantage-point tree per shard.

A node of a tree halves its vectors at the median distance from a vantage point (Yianilos, "Data structures
and algorithms for nearest neighbor search in general metric spaces", 1993). By the triangle inequality,
nothing in the far half is nearer to a query than the query is to that sphere. The half is skipped if this
bound, times a factor, exceeds the distance of the k-th neighbour so far. A factor of 1 is exact, and a
larger one skips more at some loss of recall.

Shards are skipped by the same rule, as each lies within one of the `Regions`. A query first searches the region
that it lies in. It then takes the distance of its k-th neighbour along to the regions that may hold a nearer one.

Every vector is indexed. Blocks of queries walk each shard's tree together, and only winners become rows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.vectors import to_matrix
from tastemill.llm.corpus import integers, materialize_and_clean_shuffle
from tastemill.llm.regions import (
    ROUNDING_TOLERANCE,
    Regions,
    crosses_boundary,
    euclidean_distances,
)
from tastemill.operators.ordering import top_n

# The numbers in one shard or one block of queries: 65,536 vectors of 64.
SHARD_VALUES = 2**22

_MIN_REGIONS = 8
_PAIRS_AT_ONCE = 4096

# A region this many times the mean size is cut into several shards, even if one could hold it.
_IMBALANCE_FACTOR = 1.5

# Beyond this many pairs of a block and a shard, a task takes several, one after the other.
_MAX_TASKS = 100_000

_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "distance": pa.float64()}
)


@dataclass(frozen=True)
class VantageIndex:
    """The vectors in tree order by `region`, `shard` and `position`. Vectors of each length have their own trees.

    Region `r` is dealt by id to `n_shards[r]` shards, so even copies of one vector never overfill a shard.
    The positions `low` up to `high` are a leaf, or a node whose halves meet at `(low + high) // 2`. The row
    there holds the node's `radius` and the position of its `vantage` point.
    """

    rows: DataFrame
    regions: Regions
    n_shards: np.ndarray
    leaf_size: int

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_values: int = SHARD_VALUES, leaf_size: int = 64
    ) -> "VantageIndex":
        """Index the `usable_vectors` among the rows of `vec_id` and `embedding`."""

        def plant(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("vec_id")
            order, vantage, radius = _build_vp_tree(
                to_matrix(rows["embedding"]), leaf_size
            )
            nodes = {
                "position": np.arange(len(rows)),
                "vantage": vantage,
                "radius": radius,
            }
            return pa.table(
                {name: rows[name].take(order) for name in rows.column_names} | nodes
            )

        sound = _filter_valid_vectors(vectors)
        n_values, width = (
            value or 1
            for value in sound.agg(F.sum("width"), F.mode("width", True)).first()
        )
        regions = Regions.fitted(
            sound, max(_MIN_REGIONS, math.ceil(n_values / shard_values)), width
        )
        capacity = min(
            shard_values, max(width, _IMBALANCE_FACTOR * n_values / regions.count)
        )
        n_shards = _count_region_partitions(
            sound.withColumn("region", regions.home()), regions, capacity
        )

        dealt = (
            clean_vectors(vectors)
            .withColumn("region", regions.home())
            .withColumn("shard", _hash_partition_id(n_shards))
        )
        dealt = _repartition_by_region(dealt, n_shards, F.col("shard"))
        schema = f"{dealt.schema.toNullable().toDDL()}, position bigint, vantage bigint, radius double"
        trees = dealt.groupBy("task", "region", "shard", "width").applyInArrow(
            plant, schema
        )
        return cls(
            materialize_and_clean_shuffle(trees.drop("task")),
            regions,
            n_shards,
            leaf_size,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        factor: float = 1.0,
        block_values: int = SHARD_VALUES,
    ) -> DataFrame:
        """`query_id`, `rank` from 1, `vec_id` and `distance` of the `k` nearest found, or of all if there are fewer.

        Ties go to the smaller id. A query never finds its own id, nor a vector of another length.
        Only the `usable_vectors` among the queries get an answer.
        """
        if factor < 1:
            raise ValueError("the pruning factor must be at least 1")

        def nearest(found: DataFrame) -> DataFrame:
            return top_n(found, ["query_id"], ["distance", "vec_id"], k)

        asked = materialize_and_clean_shuffle(
            clean_vectors(queries).withColumn("region", self.regions.home())
        )
        at_home = materialize_and_clean_shuffle(
            nearest(
                self._walked(
                    asked.withColumn("bound", F.lit(math.inf)), k, factor, block_values
                )
            )
        )

        bounds = at_home.filter(F.col("place") == k).selectExpr(
            "query_id AS vec_id", "distance AS bound"
        )
        bounded = asked.join(bounds, "vec_id", "left").fillna({"bound": math.inf})
        others = F.array_remove(
            self.regions.within(F.col("bound") / factor), F.col("region")
        )
        visits = materialize_and_clean_shuffle(
            bounded.withColumn("region", others)
        ).withColumn("region", F.explode("region"))
        found = at_home.drop("place").unionByName(
            self._walked(visits, k, factor, block_values)
        )
        return nearest(found).select(
            "query_id", F.col("place").alias("rank"), "vec_id", "distance"
        )

    def _walked(
        self, visits: DataFrame, k: int, factor: float, block_values: int
    ) -> DataFrame:
        """What each query finds within its `bound` in the shards of a `region`. Shards without visitors stay put."""
        leaf_size = self.leaf_size
        n_blocks = _count_region_partitions(visits, self.regions, block_values)

        def walk(asked: pa.Table, tree: pa.Table) -> pa.Table:
            if not (len(asked) and len(tree)):
                return _NEIGHBOURS_SCHEMA.empty_table()
            return _VpTreeSearch(
                tree.sort_by("position"), leaf_size, asked, k, factor
            ).result()

        blocks = visits.withColumn("block", _hash_partition_id(n_blocks)).withColumn(
            "shard", _explode_partition_ids(self.n_shards)
        )
        pair = F.col("block").cast("bigint") * _lookup_by_region(self.n_shards) + F.col(
            "shard"
        )
        asked, trees = (
            _repartition_by_region(side, n_blocks * self.n_shards, pair).groupBy(
                "task", "region", "block", "shard", "width"
            )
            for side in (
                blocks,
                self.rows.withColumn("block", _explode_partition_ids(n_blocks)),
            )
        )
        return asked.cogroup(trees).applyInArrow(
            walk, "query_id bigint, vec_id bigint, distance double"
        )


def clean_vectors(vectors: DataFrame) -> DataFrame:
    """Leave out null ids, and vectors that are null, empty or zero or hold a null or non-finite number.

    Of several rows with one id, that with the smallest vector counts. Other columns are ignored.
    """
    return top_n(_filter_valid_vectors(vectors), ["vec_id"], ["embedding"], 1).drop(
        "place"
    )


def recall(found: DataFrame, exact: DataFrame) -> float | None:
    """The share of the `exact` neighbours that were `found`, for choosing a factor."""
    hits = exact.join(found.withColumn("hit", F.lit(1)), ["query_id", "vec_id"], "left")
    return hits.agg(F.avg(F.coalesce("hit", F.lit(0)))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    rows = vectors.select(
        F.col("vec_id").cast("bigint"),
        "embedding",
        F.array_size("embedding").alias("width"),
    )
    return rows.filter(
        F.isnotnull("vec_id") & finite & F.exists("embedding", lambda x: x != 0)
    )


def _count_region_partitions(
    vectors: DataFrame, regions: Regions, capacity: float
) -> np.ndarray:
    """How many parts of `capacity` numbers the vectors of each region fill. One sum per region is collected."""
    n_values = dict(vectors.groupBy("region").sum("width").collect())
    return np.array(
        [
            math.ceil(n_values.get(region, 0) / capacity)
            for region in range(regions.count)
        ]
    )


def _lookup_by_region(values: np.ndarray) -> Column:
    return integers(values.tolist())[F.col("region")]


def _hash_partition_id(n_parts: np.ndarray) -> Column:
    return F.pmod(F.xxhash64("vec_id"), _lookup_by_region(n_parts)).cast("int")


def _explode_partition_ids(n_parts: np.ndarray) -> Column:
    return F.explode(
        F.when(
            _lookup_by_region(n_parts) > 0,
            F.sequence(F.lit(0), _lookup_by_region(n_parts) - 1),
        )
    )


def _repartition_by_region(
    rows: DataFrame, n_parts: np.ndarray, part: Column
) -> DataFrame:
    """Shuffle the rows so that each `part` of each region has a `task` of its own."""
    n_tasks = int(np.clip(n_parts.sum(), 1, _MAX_TASKS))
    task = (_lookup_by_region((n_parts.cumsum() - n_parts) % n_tasks) + part) % n_tasks
    return rows.withColumn("task", task.cast("int")).repartitionById(n_tasks, "task")


def _build_vp_tree(
    points: np.ndarray, leaf_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The points' order in the tree, and by position each node's vantage point and radius."""
    order = np.arange(len(points))
    vantage = np.zeros(len(points), np.int64)
    radius = np.zeros(len(points))
    waiting = [(0, len(points))]
    while waiting:
        low, high = waiting.pop()
        if high - low > leaf_size:
            # The last point is the farthest from the parent's vantage point. Such corners separate best.
            middle = (low + high) // 2
            vantage[middle] = order[high - 1]
            apart = euclidean_distances(
                points[order[low:high]], points[vantage[middle]]
            )
            outwards = np.argsort(apart, kind="stable")
            order[low:high], radius[middle] = (
                order[low:high][outwards],
                apart[outwards[middle - low]],
            )
            waiting += [(low, middle), (middle, high)]
    return order, np.argsort(order)[vantage], radius


class _VpTreeSearch:
    """A block of queries in one tree. Each first goes to its own leaf, which tightens the `bound` it prunes by."""

    def __init__(
        self, tree: pa.Table, leaf_size: int, queries: pa.Table, k: int, factor: float
    ):
        self.points = to_matrix(tree["embedding"])
        self.queries = to_matrix(queries["embedding"])
        self.ids, self.vantage, self.radius = (
            tree[name].to_numpy() for name in ("vec_id", "vantage", "radius")
        )
        self.query_ids = queries["vec_id"].to_numpy()
        self.leaf_size = leaf_size
        self.k = k
        self.factor = factor
        self.bound = queries["bound"].to_numpy().copy()
        self.best = np.full((len(queries), k), np.inf)
        self.best_ids = np.zeros((len(queries), k), np.int64)
        self.home = np.full(len(queries), -1)

    def result(self) -> pa.Table:
        for homeward in (True, False):
            self._visit(0, len(self.points), np.arange(len(self.queries)), homeward)
        query, place = np.nonzero(self.best < np.inf)
        return pa.table(
            [
                self.query_ids[query],
                self.best_ids[query, place],
                self.best[query, place],
            ],
            schema=_NEIGHBOURS_SCHEMA,
        )

    def _visit(self, low: int, high: int, asking: np.ndarray, homeward: bool) -> None:
        if not len(asking):
            return
        if high - low <= self.leaf_size:
            self._scan(low, high, asking[self.home[asking] != low])
            if homeward:
                self.home[asking] = low
            return
        middle = (low + high) // 2
        beyond = (
            euclidean_distances(self.queries[asking], self.points[self.vantage[middle]])
            - self.radius[middle]
        )
        for half, own in (((low, middle), beyond < 0), ((middle, high), beyond >= 0)):
            near = crosses_boundary(
                beyond, self.radius[middle], self.bound[asking] / self.factor
            )
            self._visit(*half, asking[own if homeward else own | near], homeward)

    def _scan(self, low: int, high: int, asking: np.ndarray) -> None:
        """Screen a leaf with one matrix product, and measure only the contenders exactly."""
        queries, points, ids = (
            self.queries[asking],
            self.points[low:high],
            self.ids[low:high],
        )
        squares = np.square(queries).sum(axis=1)[:, None] + np.square(points).sum(
            axis=1
        )
        contends = squares * (
            1 - ROUNDING_TOLERANCE
        ) - 2 * queries @ points.T <= np.square(self.bound[asking, None])
        contends &= self.query_ids[asking, None] != ids
        query, point = np.nonzero(contends)
        measured = np.full(contends.shape, np.inf)
        for start in range(0, len(query), _PAIRS_AT_ONCE):
            some_query = query[start : start + _PAIRS_AT_ONCE]
            some_point = point[start : start + _PAIRS_AT_ONCE]
            measured[some_query, some_point] = euclidean_distances(
                queries[some_query], points[some_point]
            )

        changed = contends.any(axis=1)
        asking = asking[changed]
        measured = np.hstack([self.best[asking], measured[changed]])
        ids = np.hstack([self.best_ids[asking], np.tile(ids, (len(asking), 1))])
        winners = np.lexsort((ids, measured))[:, : self.k]
        self.best[asking], self.best_ids[asking] = (
            np.take_along_axis(x, winners, 1) for x in (measured, ids)
        )
        self.bound[asking] = np.minimum(self.bound[asking], self.best[asking, -1])
