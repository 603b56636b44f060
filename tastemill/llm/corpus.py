"""Shared operator helpers: document column expressions and materialization of intermediate results."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.session import new_scratch_path

WHITESPACE_CHARS = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

DOCUMENT_KEY_TYPE = "struct<id: bigint, digest: bigint>"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary").alias("text")


def document_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def document_key() -> Column:
    """Return the non-null join key `doc`, which distinguishes different texts with a duplicate or null id."""
    return F.struct(
        document_id().alias("id"), F.xxhash64(text_or_empty()).alias("digest")
    ).alias("doc")


def integers(values: list[int]) -> Column:
    """Build an integer array literal that uses a single plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), "array<int>")


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join narrow per-document results on `doc`, using a shuffle hash join to avoid sorting the text."""
    return docs.join(results.hint("shuffle_hash"), "doc", how)


def alias_passthrough_columns(
    docs: DataFrame, *used_cols: str
) -> tuple[DataFrame, list[Column]]:
    """Alias all but `used_cols` to avoid name collisions. Also return a projection that restores the input columns."""
    aliases = [
        name if name in used_cols else f"carried_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return docs.toDF(*aliases), [
        F.col(alias).alias(name) for alias, name in zip(aliases, docs.columns)
    ]


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in the shared directory and let Spark clean up its upstream shuffle files."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "corpus")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("parquet.compression.codec.zstd.level", 1).parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique `row` id to distinguish duplicate rows, and materialize the result so the ids are stable."""
    return materialize_and_clean_shuffle(
        df.withColumn("row", F.monotonically_increasing_id())
    )
