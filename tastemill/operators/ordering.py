"""Row numbering and ranking that avoid sorting an entire table or hot key in a single task."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.operators.skew import HotKeys, find_hot_keys
from tastemill.session import checkpoint

Order = Sequence[Column | str]

# `monotonically_increasing_id` holds the position within the partition in its low 33 bits.
_POSITION_MASK = 2**33 - 1


def top_n(
    df: DataFrame, keys: Sequence[Column | str], order_by: Order, n: int
) -> DataFrame:
    """Return the first `n` rows per key, with their 1-based rank in `place`.

    Spark applies the limit in every task, so large groups are pruned before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def number_rows(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a 1-based global row number using one range shuffle. `order_by` must have no ties."""
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK) + 1
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = checkpoint(
        ordered.withColumns({"_range": F.spark_partition_id(), output_col: position})
    )
    return partitioned.withColumn(
        output_col, F.col(output_col) + _partition_offset(partitioned, F.lit(1))
    ).drop("_range")


def with_prefix_sum(
    df: DataFrame, order_by: Order, weight_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of the integer column `weight_col`, ordered by `order_by`."""
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sum = F.sum(weight_col).over(window) - F.col(weight_col)
    return partitioned.withColumn(
        output_col, local_sum + _partition_offset(partitioned, F.col(weight_col))
    ).drop("_range")


def _partition_offset(partitioned: DataFrame, weight: Column) -> Column:
    """Return the total weight of all preceding range partitions. Collects one sum per partition.

    `partitioned` must be checkpointed: range bounds are sampled and differ between evaluations.
    """
    totals = dict(partitioned.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")


@dataclass(frozen=True)
class Timeline:
    """Per-key ordering by `time`, with hot keys split into contiguous time segments.

    Segments are processed in parallel, and only a summary of each is propagated to the next.
    All other keys use a single segment, numbered 0.
    """

    key: str
    time: str
    hot: HotKeys
    cuts: list[float]

    @classmethod
    def of(cls, df: DataFrame, key_col: str, time_col: str) -> "Timeline":
        hot_keys = find_hot_keys(df, [key_col])
        if not hot_keys:
            return cls(key_col, time_col, hot_keys, [])
        n_segments = sum(hot_keys.pieces.values())
        splits = df.filter(hot_keys.match).approxQuantile(
            time_col, [i / n_segments for i in range(1, n_segments)], 0.1 / n_segments
        )
        return cls(key_col, time_col, hot_keys, sorted(set(splits)))

    def segmented(self, df: DataFrame) -> DataFrame:
        """Add a `segment` column. Rows with a null time go to the first segment."""
        if not self.cuts:
            return df.withColumn("segment", F.lit(0))
        time = F.coalesce(
            F.when(self.hot.match, F.col(self.time).cast("double")), F.lit(-inf)
        )
        bucketizer = Bucketizer(
            splits=[-inf, *self.cuts, inf], inputCol="_time", outputCol="segment"
        )
        bucketed = bucketizer.transform(df.withColumn("_time", time))
        return bucketed.withColumn("segment", F.col("segment").cast("int")).drop(
            "_time"
        )

    def fill_forward(
        self, df: DataFrame, columns: Sequence[str], ties: Order = ()
    ) -> DataFrame:
        """Forward-fill nulls in `columns` within each key. `df` must already be segmented.

        If there are multiple segments, hot-key rows with a non-null value are read twice.
        """
        order_by = [self.time, *ties]
        rows = df.withColumn("_own", F.lit(True))
        if self.cuts:
            rows = rows.unionByName(
                self._carried_over(df, columns, order_by), allowMissingColumns=True
            )
        window = Window.partitionBy(self.key, "segment").orderBy("_own", *order_by)
        window = window.rowsBetween(Window.unboundedPreceding, 0)
        filled = rows.withColumns(
            {name: F.last(name, ignorenulls=True).over(window) for name in columns}
        )
        return filled.filter("_own").drop("_own")

    def _carried_over(
        self, df: DataFrame, columns: Sequence[str], order_by: Order
    ) -> DataFrame:
        """Return one seed row per hot key and segment, with the last non-null values of earlier segments."""
        last_values = [
            F.max_by(name, F.when(F.col(name).isNotNull(), F.struct(*order_by))).alias(
                name
            )
            for name in columns
        ]
        summaries = (
            df.filter(self.hot.match)
            .dropna("all", subset=list(columns))
            .groupBy(self.key, "segment")
            .agg(*last_values)
        )
        window = Window.partitionBy(self.key).orderBy("segment")
        filled_cols = {
            name: F.last(name, ignorenulls=True).over(window) for name in columns
        }
        spans = summaries.withColumns(
            {
                **filled_cols,
                "_until": F.lead("segment", default=len(self.cuts)).over(window),
            }
        )
        target_segment = F.explode(F.sequence(F.col("segment") + 1, "_until"))
        return (
            spans.filter("segment < _until")
            .withColumn("segment", target_segment)
            .drop("_until")
        )
