"""The top levels of a vantage-point tree, which partition the space into regions so queries can prune whole shards.

They are fitted on a bounded sample, which affects only how balanced the regions are: every vector belongs
to one region, and the triangle inequality determines exactly which regions a query ball can intersect.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.vectors import to_lists, to_matrix

# Relative tolerance on bounds, so that floating-point rounding never prunes a neighbour or a tie.
ROUNDING_TOLERANCE = 1e-10

# Vectors sampled per region, and the maximum total number of vector elements in the sample.
SAMPLE_PER_REGION, SAMPLE_VALUES = 32, 2**22

_MAX_REGIONS, _MAX_WIDTH = 2**11, 2**12


@dataclass(frozen=True)
class Regions:
    """A tree of `spheres` with regions as leaves. Node `n` (1-based) has children `2n` inside and `2n + 1` outside.

    Vectors are truncated or zero-padded to `width` dimensions before assignment. This never increases a
    distance, so the bounds hold for vectors of any dimensionality.
    """

    count: int
    width: int
    spheres: Broadcast

    @classmethod
    def fitted(cls, vectors: DataFrame, target_count: int, width: int) -> "Regions":
        """Fit `target_count` regions, rounded up to a power of two and capped by the sample size limit."""
        width = min(width, _MAX_WIDTH)
        max_count = min(_MAX_REGIONS, SAMPLE_VALUES // (SAMPLE_PER_REGION * width))
        count = 2 ** min(
            math.ceil(math.log2(target_count)), math.floor(math.log2(max_count))
        )
        sampled_vectors = vectors.orderBy(F.xxhash64("vec_id", "embedding")).limit(
            SAMPLE_PER_REGION * count
        )
        sample = to_matrix(
            sampled_vectors.select(_leading_dimensions(width)).toArrow().column(0)
        )

        centres = np.zeros((count, width))
        radii = np.zeros(count)
        assignments = np.ones(len(sample), np.int64)
        distances = np.zeros(len(sample))
        for node in range(1, count):
            if len(members := np.flatnonzero(assignments == node)):
                centres[node] = sample[members[distances[members].argmax()]]
                distances[members] = euclidean_distances(sample[members], centres[node])
                radii[node] = np.median(distances[members])
                assignments[members] = 2 * node + (distances[members] >= radii[node])
        return cls(
            count, width, vectors.sparkSession.sparkContext.broadcast((centres, radii))
        )

    def home(self) -> Column:
        """Return the home region: the one that contains `embedding`."""
        return self.within(F.lit(-math.inf))[0]

    def within(self, search_radius: Column) -> Column:
        """Return the home region of `embedding` and every other region that may hold a vector within `search_radius`."""
        count, spheres = self.count, self.spheres

        @F.arrow_udf("array<int>")
        def find_candidate_regions(
            embeddings: pa.Array, search_radii: pa.Array
        ) -> pa.Array:
            points, search_radii, (centres, radii) = (
                to_matrix(embeddings),
                search_radii.to_numpy(),
                spheres.value,
            )
            visit_mask = np.zeros((2 * count, len(points)), bool)
            visit_mask[1] = True
            for node in range(1, count):
                if len(active_idx := np.flatnonzero(visit_mask[node])):
                    signed_distances = (
                        euclidean_distances(points[active_idx], centres[node])
                        - radii[node]
                    )
                    near_boundary = crosses_boundary(
                        signed_distances, radii[node], search_radii[active_idx]
                    )
                    (
                        visit_mask[2 * node, active_idx],
                        visit_mask[2 * node + 1, active_idx],
                    ) = near_boundary | (signed_distances < 0), near_boundary | (
                        signed_distances >= 0
                    )
            return to_lists(
                visit_mask[count:].sum(axis=0),
                np.nonzero(visit_mask[count:].T)[1].astype(np.int32),
            )

        return find_candidate_regions(_leading_dimensions(self.width), search_radius)


def euclidean_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(a - b).sum(axis=-1))


def crosses_boundary(
    signed_distances: np.ndarray, radius: float, search_radii: np.ndarray
) -> np.ndarray:
    """Check whether each point's search radius crosses a sphere's surface, given its signed distance to it."""
    return np.abs(signed_distances) <= search_radii + ROUNDING_TOLERANCE * (
        search_radii + radius
    )


def _leading_dimensions(width: int) -> Column:
    return F.slice(F.concat("embedding", F.array_repeat(F.lit(0.0), width)), 1, width)
