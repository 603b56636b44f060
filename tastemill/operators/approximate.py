"""Approximate top-k search. The fraction of pairs scored shrinks as the number of users grows.

Distributed spherical k-means clusters all n users into n^(1/3) regions of n^(1/3) cells each. Each cell gets
a shortlist of the top candidates for its centroid. Shortlist length is tuned automatically per region: an
exact search runs on a sample of its users, and its shortlists grow until the sample reaches the target recall.
Only counts are collected to the driver, and the plan is the same at every data size.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.vectors import dot
from tastemill.operators.joins import lookup_join
from tastemill.operators.model import FactorModel, get_factor_rank
from tastemill.operators.ordering import top_n
from tastemill.operators.recommend import LIST_LENGTH, normalize_factors
from tastemill.operators.topk import (
    explode_matches,
    merge_matches,
    top_k,
    drop_self_matches,
)
from tastemill.session import stage_as_parquet

# Recall is measured on a sample of every second user in each region, capped at this size.
PILOTS_PER_REGION = 32


def recommend_items_approx(
    model: FactorModel, k: int = LIST_LENGTH, recall: float = 0.98
) -> DataFrame:
    """Approximate `recommend_items` by scoring each user only against the shortlist of their cell."""
    cells = _Cells.fit(model.users.select("userid", "features"))
    items = model.items.selectExpr("itemid AS id", "features")
    sample_users = cells.pilots()
    ground_truth = explode_matches(
        top_k(sample_users, items, k, candidate_id="id"), "id"
    )
    shortlists = cells.shortlists(items, ground_truth, k, recall)
    return top_k(
        cells.users.drop("region"), shortlists, k, candidate_id="id", within="cell"
    ).drop("cell")


def similar_users(
    users: DataFrame, k: int = LIST_LENGTH, recall: float = 0.92
) -> DataFrame:
    """Return approximate nearest neighbours by cosine similarity, one row per user and rank.

    Here the shortlists contain cells, and each user probes the nearest of them.
    """
    cells = _Cells.fit(normalize_factors(users, "userid"))
    # Ties go to the lower id, so only the first `k + 1` duplicates of a vector can be neighbours.
    eligible = stage_as_parquet(
        top_n(cells.users, [F.xxhash64("features"), "features"], ["userid"], k + 1)
    )
    sample_users = cells.pilots()
    exact_matches = explode_matches(
        drop_self_matches(
            top_k(sample_users, eligible, k + 1, "userid", "userid"), "userid", k
        ),
        "other",
    )
    ground_truth = stage_as_parquet(
        exact_matches.join(
            eligible.selectExpr("userid AS other", "cell AS id"), "other"
        )
    )

    # Each step gets half of the allowed recall loss. No cell is empty, so `k + 1` cells hold enough users.
    shortlists = cells.shortlists(
        cells.centres.selectExpr("cell AS id", "features"),
        ground_truth,
        k + 1,
        (1 + recall) / 2,
    )
    probes = _build_shortlists(
        cells.users, "userid", shortlists, ground_truth, k + 1, recall, within="cell"
    )
    probes = probes.selectExpr("userid", "id AS cell").join(
        cells.users.select("userid", "features"), "userid"
    )
    cell_matches = top_k(probes, eligible, k + 1, "userid", "userid", within="cell")
    merged_matches = merge_matches(cell_matches.drop("cell"), "userid", k + 1)
    return explode_matches(
        drop_self_matches(merged_matches, "userid", k), "other_userid", "similarity"
    )


@dataclass(frozen=True)
class _Cells:
    """Two-level clustering: `users` with their `region` and `cell`, and `centres` with each cell's `region` and unit centroid."""

    users: DataFrame
    centres: DataFrame

    @classmethod
    def fit(cls, users: DataFrame) -> "_Cells":
        fanout = max(1, math.ceil(users.count() ** (1 / 3)))
        rank = get_factor_rank(users)
        users = users.withColumn("cell", F.lit(0).cast("bigint"))
        for level in range(2):
            users = users.selectExpr("userid", "features", "cell AS region")
            user_hash = F.xxhash64("userid", F.lit(level))
            hash_buckets = users.groupBy(
                "region",
                (F.col("region") * fanout + F.pmod(user_hash, F.lit(fanout))).alias(
                    "cell"
                ),
            )
            initial_centroids = _compute_centroids(
                hash_buckets.agg(F.min_by("features", user_hash).alias("features")),
                rank,
            )
            users = stage_as_parquet(
                _assign_users_to_cells(
                    users,
                    _compute_centroids(
                        _assign_users_to_cells(users, initial_centroids), rank
                    ),
                )
            )
        return cls(users, _compute_centroids(users, rank))

    def pilots(self) -> DataFrame:
        sample = top_n(
            self.users, ["region"], [F.xxhash64("userid")], 2 * PILOTS_PER_REGION
        )
        return sample.filter("place % 2 = 1").drop("place")

    def shortlists(
        self, candidates: DataFrame, ground_truth: DataFrame, least: int, recall: float
    ) -> DataFrame:
        """Return the `id` and `features` of the top candidates for the centroid of each `cell`."""
        shortlist_ids = _build_shortlists(
            self.centres, "cell", candidates, ground_truth, least, recall
        )
        return stage_as_parquet(shortlist_ids.join(candidates, "id"))


def _compute_centroids(members: DataFrame, rank: int) -> DataFrame:
    vector_sum = F.array([F.sum(F.col("features")[n]) for n in range(rank)])
    sums = members.groupBy("region", "cell").agg(vector_sum.alias("total"))
    with_norm = sums.withColumn("length", F.sqrt(dot("total", "total", rank)))
    unit_vector = F.transform(
        "total", lambda x: F.zeroifnull(F.try_divide(x, "length"))
    )
    return stage_as_parquet(
        with_norm.select("region", "cell", unit_vector.alias("features"))
    )


def _assign_users_to_cells(users: DataFrame, centroids: DataFrame) -> DataFrame:
    nearest = top_k(
        users.withColumn("own", F.col("features")),
        centroids,
        1,
        candidate_id="cell",
        within="region",
    )
    return nearest.selectExpr(
        "userid", "own AS features", "region", "matches[0].id AS cell"
    )


def _build_shortlists(
    queries: DataFrame,
    key: str,
    candidates: DataFrame,
    ground_truth: DataFrame,
    least: int,
    recall: float,
    within: str | None = None,
) -> DataFrame:
    """Return `key` and `id` for each query's top candidates, with a per-region search depth no lower than `least`.

    Each region uses the depth that reaches the target `recall` on its `ground_truth` pairs of `key` and `id`.
    """

    def rank_candidates(query_subset: DataFrame, depth: int) -> DataFrame:
        return top_k(
            query_subset, candidates, depth, key, "id", within=within
        ).selectExpr(key, "region", "matches.id AS ids")

    def estimate_required_depth(searched_depth: int) -> Column:
        position = F.coalesce(
            F.nullifzero(F.array_position("ids", F.col("id"))),
            F.lit(2 * searched_depth),
        )
        return F.greatest(F.percentile_approx(position, recall), F.lit(least)).alias(
            "need"
        )

    ground_truth, depth, shortlists = (
        stage_as_parquet(ground_truth.select(key, "region", "id")),
        16 * least,
        [],
    )
    while True:
        sample_results = ground_truth.join(
            rank_candidates(queries.join(ground_truth, key, "left_semi"), depth),
            [key, "region"],
        )
        region_depths = stage_as_parquet(
            sample_results.groupBy("region").agg(estimate_required_depth(depth))
        )
        meets_recall = F.col("need") <= depth
        max_depth, n_pending = region_depths.agg(
            F.max(F.when(meets_recall, F.col("need"))), F.count_if(~meets_recall)
        ).first()
        resolved = lookup_join(
            queries, region_depths.filter(meets_recall), ["region"], "left_semi"
        )
        resolved = lookup_join(
            rank_candidates(resolved, max_depth or least), region_depths, ["region"]
        )
        shortlists.append(
            resolved.select(
                key, F.explode(F.slice("ids", 1, F.col("need").cast("int"))).alias("id")
            )
        )
        if not n_pending:
            return reduce(DataFrame.union, shortlists)
        queries, depth = (
            lookup_join(
                queries, region_depths.filter(~meets_recall), ["region"], "left_semi"
            ),
            8 * depth,
        )
