"""Exact token counts for a byte-level BPE tokenizer, using a two-tier map-side lookup.

BPE never merges across pre-tokens, so a text's count is the sum of its pre-tokens' encoded lengths. The first
tier is a broadcast hash table with the lengths of frequent pre-tokens. Misses are encoded by the tokenizer
and stored in the second tier, a bounded per-worker cache. Pre-tokens are never shuffled.
"""

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Regex, pre_tokenizers

from tastemill.functions.batches import Batches, find_run_starts
from tastemill.llm.corpus import document_id, text_bytes
from tastemill.llm.vocabulary import (
    BoundedCache,
    load_tokenizer,
    once_per_worker,
    parts,
    read_tokenizer,
)
from tastemill.llm.words import slice_batches_by_bytes
from tastemill.operators.sizes import repartition_to_cores

# Byte-level pre-tokenization regex, with placeholders for the letter, number and whitespace character classes.
_PRE_TOKEN_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)

# Upper bounds of the Basic Multilingual Plane (BMP) and of the last plane with any letter, number or whitespace.
_BASIC_PLANE, _USED_PLANES = 0x10000, 0x40000

_FREQUENCY_TASKS = 4


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_entries: int = 2**16,
    table_documents: int = 4_000,
    cache_entries: int = 2**19,
) -> DataFrame:
    """Return each row's `doc_id`, UTF-8 size `n_bytes`, and `n_tokens`, without adding special tokens.

    A special token that appears in a text counts as one token. Null and empty texts have no tokens,
    and null or duplicate ids are passed through unchanged. Other columns are ignored.

    The broadcast table holds at most `table_entries` entries, built from a sample of about `table_documents`
    documents. Like `cache_entries`, these settings affect speed and memory but never the counts.
    """
    spark = docs.sparkSession
    definition = read_tokenizer(spark, tokenizer_path)
    _require_byte_level(json.loads(definition))
    settings = {
        "definition": definition,
        "patterns": _build_split_patterns(),
        "cache_entries": cache_entries,
    }
    texts = repartition_to_cores(docs).select(document_id(), text_bytes())
    sample = texts.sample(min(1.0, table_documents / max(docs.count(), 1)), seed=0)
    shared = spark.sparkContext.broadcast(
        settings | {"frequent": _build_length_table(sample, settings, table_entries)}
    )
    return texts.mapInArrow(
        partial(_count_batch_tokens, shared=shared),
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
    )


class _TokenLengthCache:
    """Per-worker token counter. Both lookup tiers share the `lengths` dictionary, so a hit takes one lookup."""

    def __init__(
        self,
        definition: str,
        patterns: list[str],
        cache_entries: int,
        frequent: dict | None = None,
    ):
        tokenizer = load_tokenizer(definition)
        added_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._added = re.compile(
            f"({'|'.join(map(re.escape, reversed(added_tokens))) or '(?!)'})"
        )
        self._basic, self._full = map(re.compile, patterns)
        self.lengths = BoundedCache(
            lambda text: len(tokenizer.encode(text, add_special_tokens=False)),
            cache_entries,
            frequent,
        )

    def pre_tokens(self, text: bytes) -> Iterator[list[str]]:
        for chunk in parts(text):
            segments = self._added.split(chunk.decode(errors="replace"))
            yield segments[1::2]
            for segment in segments[::2]:
                # BMP-only character classes compile to bitmaps, which match much faster than ranges.
                is_bmp = len(segment.encode("utf-16-le")) == 2 * len(segment)
                yield (self._basic if is_bmp else self._full).findall(segment)

    def count(self, text: bytes) -> int:
        return sum(
            sum(map(self.lengths.__getitem__, pre_tokens))
            for pre_tokens in self.pre_tokens(text)
        )


def _count_batch_tokens(batches: Batches, shared: Broadcast) -> Batches:
    for batch in slice_batches_by_bytes(batches):
        length_cache = once_per_worker(shared, _TokenLengthCache)
        texts = batch["text"].to_pylist()
        counts = {
            "n_bytes": list(map(len, texts)),
            "n_tokens": list(map(length_cache.count, texts)),
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **counts})


def _build_length_table(
    sample: DataFrame, settings: dict, n_entries: int
) -> dict[str, int]:
    """Map the most frequent pre-tokens to their encoded lengths. A fixed task count bounds what the driver collects."""
    count_partition = partial(_tally, settings=settings, n_entries=n_entries)
    partial_counts = sample.repartition(_FREQUENCY_TASKS).mapInArrow(
        count_partition, "pre_token string, length bigint, n bigint"
    )
    totals = (
        partial_counts.toArrow()
        .group_by(["pre_token", "length"])
        .aggregate([("n", "sum")])
    )
    frequent = totals.sort_by([("n_sum", "descending")])[:n_entries]
    return dict(zip(frequent["pre_token"].to_pylist(), frequent["length"].to_pylist()))


def _tally(batches: Batches, settings: dict, n_entries: int) -> Batches:
    length_cache, counts = _TokenLengthCache(**settings), Counter()
    for batch in slice_batches_by_bytes(batches):
        for text in batch["text"].to_pylist():
            for pre_tokens in length_cache.pre_tokens(text):
                counts.update(pre_tokens)
        if len(counts) > 8 * n_entries:
            counts = Counter(dict(counts.most_common(n_entries)))
    frequent = {
        pre_token: n
        for pre_token, n in counts.most_common(n_entries)
        if n > 1 and len(pre_token) <= BoundedCache.LONGEST_KEY
    }
    if frequent:
        lengths = [length_cache.lengths[pre_token] for pre_token in frequent]
        yield pa.record_batch(
            {
                "pre_token": list(frequent),
                "length": lengths,
                "n": list(frequent.values()),
            }
        )


@cache
def _build_split_patterns() -> list[str]:
    """Build the pre-tokenization patterns for the BMP and for all of Unicode.

    Character classes come from the tokenizer library, whose Unicode version may differ from Python's.
    """
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, _USED_PLANES)]))
    char_classes = {}
    for name, pattern in {"L": r"\p{L}+", "N": r"\p{N}+", "S": r"\s+"}.items():
        matches = pre_tokenizers.Split(
            Regex(pattern), "removed", invert=True
        ).pre_tokenize_str(characters)
        char_classes[name] = np.array(
            [ord(character) for run, _ in matches for character in run]
        )
    return [
        _PRE_TOKEN_PATTERN.format(
            **{
                name: _format_code_point_ranges(code_points[code_points < end])
                for name, code_points in char_classes.items()
            }
        )
        for end in (_BASIC_PLANE, _USED_PLANES)
    ]


def _format_code_point_ranges(code_points: np.ndarray) -> str:
    runs = np.split(
        code_points, find_run_starts(code_points - np.arange(len(code_points)))[1:]
    )
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)


def _require_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    pre_tokenizer_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    added_tokens_supported = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or " " in token["content"]
        for token in config["added_tokens"]
    )
    if (
        config["normalizer"]
        or not pre_tokenizer_supported
        or not added_tokens_supported
    ):
        raise ValueError(
            "counting by pre-tokens needs a byte-level tokenizer without normalizer or prefix space"
        )
