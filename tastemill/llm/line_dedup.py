"""Exact and near-duplicate (edit distance) line removal in pure Spark SQL.

Identical lines are first deduplicated by a 128-bit hash into one row without text. Only lines that share a
segment with another are then fetched for the edit join, so boilerplate costs one entry however often it occurs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.corpus import (
    WORD_PATTERN,
    document_key,
    text_or_empty,
    join_document_results,
    materialize_and_clean_shuffle,
)
from tastemill.llm.edit_join import EditJoin
from tastemill.operators.joins import Lookup, salted_join
from tastemill.operators.sizes import repartition_to_cores
from tastemill.operators.skew import counted_hot_keys

_HASH_COLUMNS = ["hash", "check"]


def remove_repeated_lines(
    docs: DataFrame, edit_join: EditJoin = EditJoin()
) -> DataFrame:
    """Return one row per input row: `doc_id`, `n_lines`, removal counts `n_exact` and `n_near`, and remaining `text`.

    Lines are split on line feeds and ordered by `doc_id` (nulls last), then by position. A line is removed if it
    is an exact duplicate of an earlier line, or otherwise a near duplicate of one, even if that one is removed too.
    Blank lines are always kept, so a null or empty text counts as one empty line. Different texts with the same id
    are ordered by hash. Rows with the same id and text are treated as one document and all get the same result.
    Other columns are ignored.
    """
    texts = repartition_to_cores(docs).select(
        document_key(), text_or_empty().alias("text")
    )
    candidates = _find_candidate_lines(_explode_lines(texts), edit_join)
    near_duplicate_ids = edit_join.repeats(
        candidates.filter("line IS NOT NULL")
        .selectExpr("place AS id", "line")
        .distinct()
    )
    exact_duplicates = candidates.filter("place != first").selectExpr(
        "place.doc", "place.number AS exact"
    )
    near_duplicates = near_duplicate_ids.selectExpr("id.doc", "id.number AS near")
    removed = exact_duplicates.unionByName(
        near_duplicates, allowMissingColumns=True
    ).groupBy("doc")
    removed = removed.agg(
        F.collect_set("exact").alias("exact"), F.collect_set("near").alias("near")
    )

    with_lines = join_document_results(texts, removed).withColumn(
        "lines", F.split("text", "\n")
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), F.concat("exact", "near")
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
    )
    counts = [
        F.coalesce(F.array_size(name), F.lit(0)).alias(f"n_{name}")
        for name in ("lines", "exact", "near")
    ]
    return with_lines.select(
        F.col("doc.id").alias("doc_id"),
        *counts,
        F.coalesce(deduped_text, "text").alias("text"),
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    return lines.filter(F.col("line").rlike(WORD_PATTERN)).select(
        F.struct(F.isnull("doc.id").alias("unnamed"), "doc", "number").alias("place"),
        "line",
        F.xxhash64("line").alias("hash"),
        F.xxhash64(F.lit(1), "line").alias("check"),
    )


def _find_candidate_lines(lines: DataFrame, edit_join: EditJoin) -> DataFrame:
    """Return each occurrence (`place`) of a line that is duplicated or shares a segment, with its `first` occurrence.

    `line` is populated only on the first occurrence of a line that shares a segment.
    """
    grouped = edit_join.with_keys(lines.withColumn("chars", F.length("line"))).groupBy(
        _HASH_COLUMNS
    )
    distinct_lines = materialize_and_clean_shuffle(
        grouped.agg(
            F.min("place").alias("first"),
            F.count("*").alias("n"),
            F.first("keys").alias("keys"),
        )
    )
    probes = distinct_lines.select("hash", F.explode("keys").alias("key"))
    matched_probes = salted_join(
        probes, probes.groupBy("key").count().filter("count > 1"), ["key"], "left_semi"
    )
    candidates = distinct_lines.join(
        matched_probes.selectExpr("hash", "true AS shares").distinct(), "hash", "left"
    )
    candidates = materialize_and_clean_shuffle(
        candidates.filter("n > 1 OR shares").drop("keys")
    )

    lookup = Lookup(
        _HASH_COLUMNS, hot=counted_hot_keys(distinct_lines, _HASH_COLUMNS, "n")
    )
    occurrences = lookup.join(lines, candidates.hint("shuffle_hash"))
    return materialize_and_clean_shuffle(
        occurrences.selectExpr(
            "place", "first", "IF(shares AND place = first, line, NULL) AS line"
        )
    )
