"""Mix sources to target weights using Pareto order sampling, in pure Spark SQL.

If a source's target is 2.4 times its size, every document gets two guaranteed copies. The remaining 0.4 is a
fixed-size sample with unequal probabilities (Rosén, "On sampling with probability proportional to size",
1997): documents are ranked by random odds divided by their inclusion odds, and the lowest values are selected.

Targets and the sample size are measured in words, so a source misses its target by at most half a document.
Sampling a fixed number of documents would instead give an error that depends on the spread of their lengths.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.corpus import (
    WORD_PATTERN,
    materialize_with_row_id,
    alias_passthrough_columns,
    text_or_empty,
    materialize_and_clean_shuffle,
)
from tastemill.operators.joins import lookup_join
from tastemill.operators.ordering import number_rows, with_prefix_sum
from tastemill.operators.sizes import repartition_to_cores


def binary_digits(size: Column) -> Column:
    """Return the bit length of `size`, a sampling weight that mildly favors longer documents.

    A 1,000-word document is twice as likely to be sampled as a 30-word one.
    """
    return F.length(F.bin(size))


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    `weights` is either a mapping by source name, where unlisted sources get zero weight, or a list assigned
    cyclically to the sources in code point order (nulls last). The total target is `share` times the corpus word
    count. Each target is capped at `max_copies` times the source's size, and the excess is redistributed by weight.
    Within a source, sampling probability is proportional to `importance(size)`, which must be positive.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_copies: int = 3
    importance: Callable[[Column], Column] = binary_digits
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per input row: `doc_id`, `source`, `size` in words, `source_size`, `target` and `copies` to emit.

    A null source is treated like any other. Documents without words get zero copies. Sampling depends only on id,
    text and seed, so it is deterministic. Duplicate rows count as separate documents and may get different copy
    counts. Other columns are ignored.
    """
    df = _with_sampling_columns(
        repartition_to_cores(docs).select("doc_id", "source", "text"), config
    ).drop("text")
    return _with_copy_counts(df, config).select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row, with all its columns, according to its copy count from `plan_mix`."""
    df, restored_cols = alias_passthrough_columns(
        repartition_to_cores(docs), "doc_id", "source", "text"
    )
    planned = _with_copy_counts(_with_sampling_columns(df, config), config)
    return planned.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select(restored_cols)


def _with_sampling_columns(df: DataFrame, config: MixConfig) -> DataFrame:
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", text_or_empty()), 12
    )
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    return df.withColumns({"size": size, "uniform": (hash_bits + 0.5) / 2**52})


def _with_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    df = materialize_with_row_id(docs).withColumn("stratum", F.struct("source"))
    sources = _compute_source_allocations(df, config)
    inclusion_prob = F.least(
        F.lit(1.0),
        F.try_divide(F.col("remainder") * config.importance(F.col("size")), "mass"),
    )
    rank = F.try_divide(
        F.col("uniform") / (1 - F.col("uniform")) * (1 - inclusion_prob), inclusion_prob
    )
    ranked = lookup_join(df, sources, ["stratum"]).withColumn("rank", rank)

    candidates = ranked.select(
        "stratum", "rank", "row", "size", "source_start", "remainder"
    )
    candidates = with_prefix_sum(
        candidates, ["stratum", "rank", "row"], "size", "before"
    )
    sampled = candidates.filter(
        "size > 0 AND before - source_start + size / 2 <= remainder"
    )
    sort_key = F.struct("rank", "row")
    cutoffs = materialize_and_clean_shuffle(
        sampled.groupBy("stratum").agg(F.max(sort_key).alias("last_drawn"))
    )
    extra_copy = F.when(sort_key <= F.col("last_drawn"), 1).otherwise(0)
    copies = F.when(F.col("size") > 0, F.col("certain") + extra_copy).otherwise(0)
    return lookup_join(ranked, cutoffs, ["stratum"], "left", like=df).withColumn(
        "copies", copies
    )


def _compute_source_allocations(df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `target`, guaranteed copies per document (`certain`) and words to sample (`remainder`)."""
    weighted_size = F.sum(F.col("size") * config.importance(F.col("size")))
    sizes = df.groupBy("stratum").agg(
        F.sum("size").alias("source_size"), weighted_size.alias("mass")
    )
    sources = materialize_and_clean_shuffle(
        with_prefix_sum(
            _with_source_weights(sizes, config.weights),
            ["stratum"],
            "source_size",
            "source_start",
        )
    )
    base_copies = F.coalesce(
        F.floor(F.try_divide("target", "source_size")), F.lit(0)
    ).cast("int")
    allocated = sources.withColumn(
        "target", _compute_target_size(sources, config)
    ).withColumn("certain", base_copies)
    return allocated.withColumn(
        "remainder", F.col("target") - F.col("certain") * F.col("source_size")
    )


def _with_source_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    source = F.col("stratum.source")
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    cyclic_weight = F.lit([float(weight) for weight in weights])[
        ((F.col("place") - 1) % len(weights)).cast("int")
    ]
    return (
        number_rows(sources, [source.asc_nulls_last()], "place")
        .withColumn("weight", cyclic_weight)
        .drop("place")
    )


def _compute_target_size(sources: DataFrame, config: MixConfig) -> Column:
    """Allocate words by weight, iteratively redistributing the excess of capped sources. Collects only aggregates."""
    cap = (F.col("source_size") * config.max_copies).cast("double")
    allocation, prev_n_capped = F.lit(0.0), -1
    while True:
        is_capped = cap <= allocation
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return F.least(allocation, cap)
        allocation = (
            F.col("weight")
            * (total_size * config.share - (capped_size or 0))
            / uncapped_weight
        )
        prev_n_capped = n_capped
