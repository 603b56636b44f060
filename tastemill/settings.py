"""Size thresholds at which operators switch from a simple plan to a scale-out plan.

Each is a regular Spark configuration property that can be set with `--conf` or changed at runtime.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a broadcast.
BROADCAST_BYTES = Setting("spark.tastemill.broadcastBytes", 32 * 1024 * 1024)

# Hot key detection is skipped for tables below this size. The default is Spark's minimum file split size.
SINGLE_TASK_BYTES = Setting("spark.tastemill.oneTaskBytes", 4 * 1024 * 1024)

# Minimum row count for a hot key. Smaller keys are not worth splitting, regardless of their share of the table.
HOT_KEY_ROWS = Setting("spark.tastemill.hotKeyRows", 50_000)

# Maximum number of text blocks whose line offsets (24 bytes each) are broadcast: 1 PB at 128 MB per block.
BROADCAST_BLOCKS = Setting("spark.tastemill.broadcastBlocks", 8_000_000)

# Maximum number of files selected by name in one scan. An append commits after each group of files.
GROUP_FILES = Setting("spark.tastemill.groupFiles", 10_000)

# Above this many searches per join key, searches are also joined on time or counted from shared aggregates.
SEARCHES_PER_KEY = Setting("spark.tastemill.searchesPerKey", 64)

# Vectors per side scored by one task when the top-k candidates are too large to broadcast.
BLOCK_VECTORS = Setting("spark.tastemill.blockVectors", 100_000)

# Ratings held in memory per task when fitting a model, counting co-ratings or linking items.
BLOCK_RATINGS = Setting("spark.tastemill.blockRatings", 5_000_000)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
