"""Detect skewed keys and salt them to spread their rows across tasks."""

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.operators.sizes import fits_one_task
from tastemill.settings import HOT_KEY_ROWS, SHUFFLE_PARTITIONS

# Expected number of sampled rows for the smallest hot key. Determines the sampling fraction.
_SAMPLES_PER_PARTITION = 200

# Salt buckets are hash partitioned, so keep them well below the partition size to even out collisions.
_SALTS_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the skewed values of `keys`, with the number of salt buckets each needs.

    These only affect partitioning. A missed or misidentified hot key slows the job but never changes its result.
    """

    keys: list[str]
    pieces: dict[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    @property
    def match(self) -> Column:
        return F.xxhash64(*self.keys).isin(list(self.pieces))

    def salted(self, fact_df: DataFrame, by: Column) -> DataFrame:
        """Add a `_salt` column: the integer `by` modulo the salt count for hot keys, otherwise 0."""
        return fact_df.withColumn("_salt", F.pmod(by, self._n_salts))

    def replicated(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row for every `_salt` value that `salted` can assign to its key."""
        return lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self._n_salts - 1))
        )

    @property
    def _n_salts(self) -> Column:
        return F.when(self.match, max(self.pieces.values())).otherwise(1)


def find_hot_keys(df: DataFrame, keys: list[str]) -> HotKeys:
    """Sample `df` for keys larger than an average shuffle partition. The partition count bounds their number."""
    if fits_one_task(df):
        return HotKeys(keys)
    spark = df.sparkSession
    n_partitions = SHUFFLE_PARTITIONS.of(spark)
    min_rows = HOT_KEY_ROWS.of(spark)
    fraction = min(1.0, _SAMPLES_PER_PARTITION / min_rows)
    sample = df.select(F.xxhash64(*keys).alias("key")).sample(fraction, seed=0)
    top_counts = dict(
        sample.rollup("key").count().orderBy(F.desc("count")).take(n_partitions + 1)
    )
    threshold = max(min_rows * fraction, top_counts.pop(None, 0) / n_partitions)
    return HotKeys(
        keys,
        {
            key: math.ceil(_SALTS_PER_PARTITION * n / threshold)
            for key, n in top_counts.items()
            if n > threshold
        },
    )


def counted_hot_keys(counts: DataFrame, keys: list[str], count_col: str) -> HotKeys:
    """Like `find_hot_keys`, but use the precomputed per-key row counts in `count_col` instead of sampling."""
    spark = counts.sparkSession
    threshold = max(
        HOT_KEY_ROWS.of(spark),
        (counts.agg(F.sum(count_col)).first()[0] or 0) / SHUFFLE_PARTITIONS.of(spark),
    )
    hot_counts = (
        counts.filter(F.col(count_col) > threshold)
        .select(F.xxhash64(*keys), count_col)
        .collect()
    )
    return HotKeys(
        keys,
        {key: math.ceil(_SALTS_PER_PARTITION * n / threshold) for key, n in hot_counts},
    )
