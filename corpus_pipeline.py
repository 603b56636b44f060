"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the full output
of the previous stage. All stages except the last preserve the columns of `docs`. Null text is treated as
empty, null IDs and sources are treated as regular values, and empty input produces empty output. Usage:

    spark-submit corpus_pipeline.py <data folder> <new output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tastemill.llm import queries
from tastemill.llm.corpus import materialize_and_clean_shuffle
from tastemill.llm.exact_dedup import drop_exact_duplicates
from tastemill.llm.mixing import mix_sources
from tastemill.llm.quality import filter_by_quality
from tastemill.llm.simhash import drop_near_duplicates
from tastemill.session import session_builder


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a classifier trained on the labelled documents in `sf_dir`. Keep all rows if there are no labels."""
    return filter_by_quality(
        docs, queries.quality_model(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and keeping the longest. Null and empty texts form one group."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash fingerprint and keep one row with the smallest ID per cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.BIT_RADIUS)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count. Repeated documents keep their ID."""
    return mix_sources(docs, queries.MIX_CONFIG)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and pack into sequences. Return one row per chunk with its token IDs."""
    return queries.training_pieces(docs)


STAGES = [
    ("quality", quality),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = queries.read_input_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(session_builder("corpus pipeline").getOrCreate(), arguments.data).write.parquet(
        arguments.output
    )
