"""Exact, double-precision least squares for one side of a factor model, with the other side held fixed.

Unlike Spark ML's ALS, this supports 64-bit ids, warm starts from given item factors, and heavily skewed
ids. Duplicate user-item pairs are aggregated first, and each task reduces its pairs to fixed-size normal
equations, which bounds the shuffle size. Nearly every task emits a partial result for every popular item,
so ratings are partitioned into a few large blocks, regardless of the session's shuffle partitions.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.functions.batches import Batches, rebatch, reduce_sorted_by_key
from tastemill.functions.equations import (
    EQUATIONS,
    SHARES,
    SOLUTIONS,
    Pairs,
    added,
    added_shares,
    combine_equations,
    build_equation_partials,
    solve_equation_batch,
    build_normal_equations,
)
from tastemill.functions.ratings import is_complete
from tastemill.functions.vectors import to_matrix
from tastemill.operators.joins import lookup_join
from tastemill.operators.model import REG
from tastemill.operators.pairs import pair_totals, find_hot_users
from tastemill.operators.sizes import block_count, fits_broadcast
from tastemill.session import checkpoint, stage_as_parquet

# Number of joined pairs a task aggregates at a time.
_PAIRS_PER_CHUNK = 2**18

# Number of users in a block that a task solves at a time.
_USERS_PER_CHUNK = 10_000

# Function that solves the factors for a batch of users, preserving row order.
_UserStep = Callable[[pa.RecordBatch], pa.RecordBatch]


class Solver(ABC):
    """Fits factors to a set of ratings, stored as `rows`. Cache `rows` when reusing the solver.

    Setting `alpha` enables implicit feedback, which requires unique user-item pairs. Every user-item
    combination then has a target: 1 with weight `1 + alpha` if rated, otherwise 0 with weight 1. Divided by
    `alpha`, these equations equal the explicit-feedback equations plus a term shared by all ids.
    """

    rows: DataFrame

    def __init__(self, reg: float, alpha: float | None):
        self._reg, self._alpha = reg / (alpha or 1), alpha

    @staticmethod
    def of(
        ratings: DataFrame,
        items: DataFrame,
        reg: float = REG,
        alpha: float | None = None,
        concurrent_fits: int = 1,
    ) -> "Solver":
        """Create a broadcast or join solver based on the size of `items`, which must contain every rated item."""
        if alpha:
            ratings = ratings.withColumn("rating", F.lit(1 + 1 / alpha))
        solver_cls = _BroadcastSolver if fits_broadcast(items) else _JoinSolver
        return solver_cls(ratings, block_count(ratings, concurrent_fits), reg, alpha)

    @abstractmethod
    def users(self, items: DataFrame) -> DataFrame:
        """Solve for user factors with item factors fixed, returning `userid`, `n_ratings` and `features`."""

    @abstractmethod
    def sweep(self, items: DataFrame, n_iterations: int = 1) -> DataFrame:
        """Run `n_iterations` of ALS starting from `items`, returning `itemid`, `n_ratings` and `features`."""

    def _shared_term(self, fixed_factors: DataFrame) -> np.ndarray | float:
        return gram_matrix(fixed_factors) / self._alpha if self._alpha else 0.0


class _BroadcastSolver(Solver):
    """Broadcasts the item factors. Each task solves its users and computes partial equations for the items.

    Each user's pairs form one row, whose size is bounded by the broadcast limit on the items.
    Iterations do not shuffle the ratings.
    """

    def __init__(
        self, ratings: DataFrame, n_blocks: int, reg: float, alpha: float | None
    ):
        super().__init__(reg, alpha)
        self.rows = _collect_baskets(
            pair_totals(ratings).repartition(n_blocks, "userid"), "userid"
        )

    def users(self, items: DataFrame) -> DataFrame:
        with self._user_step(
            items.select("itemid", "features").toArrow()
        ) as solve_users:
            return checkpoint(self._solved_users(solve_users))

    def sweep(self, items: DataFrame, n_iterations: int = 1) -> DataFrame:
        item_factors = items.select("itemid", "features").toArrow()
        for _ in range(n_iterations):
            with self._user_step(item_factors) as solve_users:
                shared = (
                    self._shared_term(self._solved_users(solve_users))
                    if self._alpha
                    else 0.0
                )
                equations = self.rows.mapInArrow(
                    partial(_compute_item_partials, solve_users=solve_users), SHARES
                )
                item_factors = solve(equations, "itemid", self._reg, shared).toArrow()
        return items.sparkSession.createDataFrame(item_factors)

    def _solved_users(self, solve_users: _UserStep) -> DataFrame:
        return self.rows.mapInArrow(
            partial(map, solve_users), SOLUTIONS
        ).withColumnRenamed("id", "userid")

    @contextmanager
    def _user_step(self, items: pa.Table) -> Iterator[_UserStep]:
        """Broadcast the item factors and yield a user solver function. The broadcast is destroyed on exit."""
        items = items.sort_by("itemid")
        matrix = to_matrix(items["features"])
        reg = self._reg
        shared = matrix.T @ matrix / self._alpha if self._alpha else 0.0
        broadcast_items = self.rows.sparkSession.sparkContext.broadcast(
            (items["itemid"].to_numpy(), matrix)
        )

        def solve_users(baskets: pa.RecordBatch) -> pa.RecordBatch:
            return solve_equation_batch(
                _build_user_equations(baskets, *broadcast_items.value), reg, shared
            )

        try:
            yield solve_users
        finally:
            broadcast_items.destroy()


def _compute_item_partials(batches: Batches, solve_users: _UserStep) -> Batches:
    def build_pairs(baskets: pa.RecordBatch) -> Pairs:
        user_indices, itemids, counts, totals = _flatten_baskets(baskets)
        return (
            itemids,
            counts,
            totals,
            to_matrix(solve_users(baskets)["features"]),
            user_indices,
        )

    return build_equation_partials(map(build_pairs, batches))


class _JoinSolver(Solver):
    """Scales to any number of items by sending each user block one copy of the item factors it needs.

    Each block is then solved as in the broadcast solver, so iterations shuffle neither ratings nor user factors.
    Hot users with too many distinct items for one task are sharded across all blocks and solved in a separate pass.
    """

    def __init__(
        self, ratings: DataFrame, n_blocks: int, reg: float, alpha: float | None
    ):
        super().__init__(reg, alpha)
        self._n_blocks = n_blocks
        self._hot = find_hot_users(ratings.where(is_complete()))
        pairs = pair_totals(ratings).withColumn("is_piece", self._hot.match)
        block = F.expr(f"pmod(hash(if(is_piece, itemid, userid)), {n_blocks})")
        partitioned = pairs.withColumn("block", block).repartitionById(
            n_blocks, "block"
        )
        self.rows = _collect_baskets(
            partitioned, "block", "userid", "is_piece"
        ).sortWithinPartitions("block")

    def users(self, items: DataFrame) -> DataFrame:
        reg, shared = self._reg, self._shared_term(items)

        def solve_block(batches: Batches, *item_data: np.ndarray) -> Batches:
            return (
                solve_equation_batch(
                    _build_user_equations(batch, *item_data), reg, shared
                )
                for batch in batches
            )

        unsplit = self._per_block(
            ~F.col("is_piece"), items, solve_block, SOLUTIONS
        ).withColumnRenamed("id", "userid")
        return unsplit.union(self._split_users(items, shared)) if self._hot else unsplit

    def sweep(self, items: DataFrame, n_iterations: int = 1) -> DataFrame:
        for _ in range(n_iterations):
            shared = self._shared_term(self.users(items)) if self._alpha else 0.0
            items = stage_as_parquet(
                solve(self._shares(items), "itemid", self._reg, shared)
            )
        return items

    def _shares(self, items: DataFrame) -> DataFrame:
        reg, shared = self._reg, self._shared_term(items)
        # Safe to collect: there is at most one hot user per shuffle partition.
        hot_users = self._split_users(items, shared).toArrow() if self._hot else None

        def compute_block_partials(batches: Batches, *item_data: np.ndarray) -> Batches:
            def solve_users(baskets: pa.RecordBatch) -> pa.RecordBatch:
                if not baskets["is_piece"].true_count:
                    return solve_equation_batch(
                        _build_user_equations(baskets, *item_data), reg, shared
                    )
                return (
                    hot_users.take(pc.index_in(baskets["userid"], hot_users["userid"]))
                    .combine_chunks()
                    .to_batches()[0]
                )

            groups = (
                batch.filter(pc.equal(batch["is_piece"], flag))
                for batch in batches
                for flag in (False, True)
            )
            return _compute_item_partials(filter(len, groups), solve_users)

        return self._per_block(F.lit(True), items, compute_block_partials, SHARES)

    def _split_users(self, items: DataFrame, shared: np.ndarray | float) -> DataFrame:
        def build_equations(batches: Batches, *item_data: np.ndarray) -> Batches:
            return (_build_user_equations(baskets, *item_data) for baskets in batches)

        return solve(
            self._per_block(F.col("is_piece"), items, build_equations, EQUATIONS),
            "userid",
            self._reg,
            shared,
        )

    @cached_property
    def _routes(self) -> DataFrame:
        """Routing table mapping each item to the `blocks` that need its factors."""
        block_items = self.rows.select(
            "block", F.explode("itemid").alias("itemid")
        ).distinct()
        return stage_as_parquet(
            block_items.groupBy("itemid").agg(F.collect_list("block").alias("blocks"))
        )

    def _per_block(
        self,
        condition: Column,
        items: DataFrame,
        func: Callable[..., Batches],
        schema: str,
    ) -> DataFrame:
        """Apply `func(batches, itemids, vectors)` to each block's baskets matching `condition` and its sorted items."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_block(baskets: pa.Table, block_items: pa.Table) -> pa.Table:
            block_items = block_items.sort_by("itemid")
            batches = filter(len, baskets.to_batches(_USERS_PER_CHUNK))
            results = func(
                batches,
                block_items["itemid"].to_numpy(),
                to_matrix(block_items["features"]),
            )
            return pa.Table.from_batches(
                (batch.cast(arrow_schema) for batch in results), arrow_schema
            )

        routed = self._routes.join(items.select("itemid", "features"), "itemid")
        items_by_block = routed.select(
            F.explode("blocks").alias("block"), "itemid", "features"
        )
        items_by_block = items_by_block.repartitionById(
            self._n_blocks, "block"
        ).groupBy("block")
        return (
            self.rows.where(condition)
            .groupBy("block")
            .cogroup(items_by_block)
            .applyInArrow(process_block, schema)
        )


def filter_ratings_by_items(items: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the ratings whose item is in `items`."""
    return lookup_join(ratings, items.select("itemid"), ["itemid"], "left_semi")


def partial_equations(df: DataFrame, key: str) -> DataFrame:
    """Build per-partition normal equations for each `key` from `n_ratings`, `total` and the fixed `features`."""

    def build_equations(chunk: pa.RecordBatch) -> pa.RecordBatch:
        ids, counts, totals = (column.to_numpy() for column in chunk.columns[:3])
        return build_normal_equations(
            ids, counts, totals, to_matrix(chunk["features"]), np.arange(len(chunk))
        )

    def aggregate(batches: Batches) -> Batches:
        return combine_equations(
            map(build_equations, rebatch(batches, _PAIRS_PER_CHUNK))
        )

    return df.selectExpr(
        f"bigint({key})", "bigint(n_ratings)", "total", "features"
    ).mapInArrow(aggregate, EQUATIONS)


def solve(
    equations: DataFrame, key: str, reg: float = REG, shared: np.ndarray | float = 0.0
) -> DataFrame:
    """Sum and solve each id's partial `EQUATIONS` or `SHARES`, returning `key`, `n_ratings` and `features`."""
    reducer = added_shares if "total" in equations.columns else added

    def solve_partition(batches: Batches) -> Batches:
        return (
            solve_equation_batch(batch.select(["id", "n_ratings", "sums"]), reg, shared)
            for batch in reduce_sorted_by_key(batches, reducer)
        )

    sorted_equations = equations.repartition("id").sortWithinPartitions("id")
    return sorted_equations.mapInArrow(solve_partition, SOLUTIONS).withColumnRenamed(
        "id", key
    )


def gram_matrix(factors: DataFrame) -> np.ndarray | float:
    """Return the sum of `v v'` over the `features` vectors, or 0 if empty. Only the matrix entries are collected."""

    def compute_partial_grams(batches: Batches) -> Batches:
        for batch in batches:
            vectors = to_matrix(batch["features"])
            products = (vectors.T @ vectors).ravel()
            yield pa.record_batch({"cell": np.arange(len(products)), "value": products})

    partials = factors.select("features").mapInArrow(
        compute_partial_grams, "cell bigint, value double"
    )
    cells = [
        value for _, value in sorted(partials.groupBy("cell").sum("value").collect())
    ]
    return np.reshape(cells, (-1, math.isqrt(len(cells)))) if cells else 0.0


def _collect_baskets(pairs: DataFrame, *keys: str) -> DataFrame:
    """Group pairs into one row per key, collecting `itemid`, `n_ratings` and `total` into arrays."""
    baskets = pairs.groupBy(*keys).agg(
        F.collect_list(F.struct("itemid", "n_ratings", "total")).alias("pairs")
    )
    return baskets.select(*keys, "pairs.itemid", "pairs.n_ratings", "pairs.total")


def _build_user_equations(
    baskets: pa.RecordBatch, sorted_itemids: np.ndarray, vectors: np.ndarray
) -> pa.RecordBatch:
    """Build each basket's normal equations. `vectors` must be aligned with the ascending `sorted_itemids`."""
    user_indices, itemids, counts, totals = _flatten_baskets(baskets)
    equations = build_normal_equations(
        user_indices, counts, totals, vectors, np.searchsorted(sorted_itemids, itemids)
    )
    return equations.set_column(0, "id", baskets["userid"])


def _flatten_baskets(baskets: pa.RecordBatch) -> list[np.ndarray]:
    """Flatten baskets into per-pair arrays of user row index, item id, rating count and rating total."""
    values = (baskets[name].flatten() for name in ("itemid", "n_ratings", "total"))
    return [
        array.to_numpy()
        for array in (pc.list_parent_indices(baskets["itemid"]), *values)
    ]
