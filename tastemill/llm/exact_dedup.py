"""Exact deduplication in pure Spark SQL, using an extendible hash index in shared storage.

A directory maps the leading bits of a text's hash to a bucket. It starts with one bucket and doubles
whenever an overfull bucket needs another bit to split (Fagin et al., "Extendible hashing", 1979). One task
processes each bucket's key range, chains the distinct texts under each hash by comparing their bytes, and
writes its own index file. Hash collisions therefore never merge different texts.

Duplicates share a hash, so no split can separate them. Their bucket gets overflow pages, each processed by
its own task, and only the representative row of each chain entry is compared across pages.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.llm.corpus import (
    WHITESPACE_CHARS,
    integers,
    alias_passthrough_columns,
    text_or_empty,
    materialize_and_clean_shuffle,
)
from tastemill.operators.sizes import repartition_to_cores
from tastemill.settings import SINGLE_TASK_BYTES, SHUFFLE_PARTITIONS

HashFunction = Callable[[Column], Column]

# Per-row overhead in bytes, added to the text size when sizing buckets.
_ROW_BYTES = 64

# A bucket that is still overfull after this many splits beyond an even distribution is assumed to hold duplicates.
_SPARE_BITS = 4


def find_exact_duplicates(
    docs: DataFrame, hash_func: HashFunction = F.xxhash64
) -> DataFrame:
    """Return one row per input row: `doc_id`, its duplicate group's `keep_id` and `group_size`, `kept`, `text_sha256`.

    All whitespace is removed before comparing texts and computing the digest, so null, empty and blank texts
    form one group. The row with the most characters is kept, with ties broken by smallest id (nulls last).
    If rows tie on both, exactly one is marked `kept`.
    Other columns are ignored.
    """
    digest = F.sha2("content", 256).alias("text_sha256")
    groups = _assign_duplicate_groups(
        repartition_to_cores(docs).select("doc_id", "text"), [digest], hash_func
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, hash_func: HashFunction = F.xxhash64
) -> DataFrame:
    """Return the row that `find_exact_duplicates` keeps for each group, with all its columns."""
    df, restored_cols = alias_passthrough_columns(
        repartition_to_cores(docs), "doc_id", "text"
    )
    passthrough_cols = [F.col(name) for name in df.columns if name != "doc_id"]
    return (
        _assign_duplicate_groups(df, passthrough_cols, hash_func)
        .filter("kept")
        .select(restored_cols)
    )


@dataclass(frozen=True)
class Directory:
    """Extendible hash directory.

    `buckets[p]` is the bucket for hashes whose first `depth` bits are `p`. Bucket `b` has `pages[b]` pages.
    """

    depth: int
    buckets: list[int]
    pages: list[int]

    @classmethod
    def grown(cls, loads: list[int], capacity: int) -> "Directory":
        """Build a directory by splitting buckets that exceed `capacity`, given the load of each max-depth prefix."""
        cumulative = [0, *accumulate(loads)]
        max_depth = len(loads).bit_length() - 1
        depth, buckets, pages = 0, [0], [1]
        stack = [(0, 0)]
        while stack:
            prefix, local_depth = stack.pop()
            load = (
                cumulative[(prefix + 1) << (max_depth - local_depth)]
                - cumulative[prefix << (max_depth - local_depth)]
            )
            if load <= capacity or local_depth == max_depth:
                pages[buckets[prefix << (depth - local_depth)]] = max(
                    1, math.ceil(load / capacity)
                )
                continue
            if local_depth == depth:
                depth, buckets = depth + 1, [
                    bucket for bucket in buckets for _ in range(2)
                ]
            upper_prefix = 2 * prefix + 1
            width = 1 << (depth - local_depth - 1)
            buckets[upper_prefix * width : (upper_prefix + 1) * width] = [
                len(pages)
            ] * width
            pages.append(1)
            stack += [
                (upper_prefix, local_depth + 1),
                (upper_prefix - 1, local_depth + 1),
            ]
        return cls(depth, buckets, pages)

    def paged(self, df: DataFrame) -> DataFrame:
        """Add the `page` for each row's `hash`, and an `overflows` flag for buckets with multiple pages."""
        prefix = _hash_prefix(self.depth)
        offsets = [0, *accumulate(self.pages)]
        first_page, n_pages = (
            integers([values[b] for b in self.buckets])[prefix]
            for values in (offsets, self.pages)
        )
        page = first_page + F.pmod(F.hash("doc_id", F.spark_partition_id()), n_pages)
        return df.withColumns({"page": page, "overflows": n_pages > 1})


def _assign_duplicate_groups(
    df: DataFrame, extra_cols: list[Column], hash_func: HashFunction
) -> DataFrame:
    """Return each row's `doc_id` and `extra_cols`, along with `keep_id`, `group_size` and `kept`."""
    hashed = df.withColumn("hash", hash_func(_text_without_whitespace()).cast("bigint"))
    directory = _build_bucket_directory(hashed)
    partitioned = directory.paged(hashed).repartitionById(sum(directory.pages), "page")
    entries = partitioned.withColumns(
        {
            "content": _text_without_whitespace(),
            "chars": F.length(text_or_empty()),
            "group_size": F.lit(1),
        }
    )
    chain_position = F.dense_rank().over(
        Window.partitionBy("page", "hash").orderBy("content")
    )
    chained = _select_representatives(entries, "page", "hash", "content").withColumn(
        "link", chain_position
    )
    representative_content = F.when(
        F.col("overflows") & F.col("kept"), F.col("content")
    ).alias("content")
    join_keys = ["page", "hash", "link"]
    result_cols = ["keep_id", "group_size", "kept"]
    index = materialize_and_clean_shuffle(
        chained.select(
            *join_keys,
            *result_cols,
            "overflows",
            "doc_id",
            "chars",
            representative_content,
            *extra_cols
        )
    )
    if max(directory.pages) == 1:
        return index

    overflow = index.filter("overflows")
    representatives = _select_representatives(
        overflow.filter("kept"), "hash", "content"
    ).select(*join_keys, *result_cols)
    merged = (
        overflow.drop("keep_id", "group_size")
        .withColumnRenamed("kept", "is_head")
        .join(representatives, join_keys)
    )
    resolved = merged.withColumn("kept", F.col("kept") & F.col("is_head")).drop(
        "is_head"
    )
    return index.filter("NOT overflows").unionByName(resolved)


def _select_representatives(entries: DataFrame, *keys: str) -> DataFrame:
    """Mark the row to keep in each group of equal `keys`, and sum `group_size` over the group."""
    rank_window = Window.partitionBy(*keys).orderBy(
        F.desc("chars"), F.asc_nulls_last("doc_id")
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return entries.withColumns(
        {
            "keep_id": F.first("doc_id").over(group_window),
            "group_size": F.sum("group_size").over(group_window),
            "kept": F.row_number().over(rank_window) == 1,
        }
    )


def _build_bucket_directory(hashed: DataFrame) -> Directory:
    """Build a directory with buckets sized to one shuffle partition's share of the bytes.

    Collects at most 32 values per partition to the driver.
    """
    spark = hashed.sparkSession
    n_partitions = SHUFFLE_PARTITIONS.of(spark)
    max_depth = n_partitions.bit_length() + _SPARE_BITS
    row_bytes = F.octet_length(text_or_empty()).cast("bigint") + _ROW_BYTES
    loads = dict(
        hashed.groupBy(_hash_prefix(max_depth)).agg(F.sum(row_bytes)).collect()
    )
    capacity = max(1, SINGLE_TASK_BYTES.of(spark), sum(loads.values()) // n_partitions)
    return Directory.grown(
        [loads.get(prefix, 0) for prefix in range(2**max_depth)], capacity
    )


def _text_without_whitespace() -> Column:
    return reduce(
        lambda text, char: F.replace(text, F.lit(char)),
        WHITESPACE_CHARS,
        text_or_empty(),
    )


def _hash_prefix(bits: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - bits).cast("int") if bits else F.lit(0)
