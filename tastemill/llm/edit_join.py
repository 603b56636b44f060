"""Edit-distance similarity self-join on lines, using segment partitioning in pure Spark SQL.

If a line is split into `max_edits + 1` segments, any similar line contains at least one of them unchanged,
near its original position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Segments are indexed by number,
width and content, and each line probes the index with the few substrings that could be a segment of a line
of equal or shorter length. Candidate pairs are verified with a banded bit-parallel edit distance.

An edit also changes each character count by at most one. This count filter runs inside the join, so few
false positives are emitted. The counts are also used to sub-partition hot segments shared by many lines.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.corpus import materialize_and_clean_shuffle
from tastemill.operators.joins import Lookup, salted_join
from tastemill.operators.skew import find_hot_keys

# Approximate number of lines per segment in the first candidate batch, and the growth factor for later batches.
_INITIAL_CANDIDATES = 48


@dataclass(frozen=True)
class EditJoin:
    """Match lines that have at least `min_chars` characters and an edit distance of at most `max_edits`.

    Segments shared by more than `crowd` lines are sub-partitioned by character counts, without losing any pairs.
    """

    max_edits: int = 2
    min_chars: int = 20
    crowd: int = 2048

    def __post_init__(self):
        if not 1 <= self.max_edits <= 6:
            raise ValueError("max_edits must be from 1 to 6")

    def pairs(self, lines: DataFrame) -> DataFrame:
        """Return all similar pairs as ids `a < b` and their `distance`. Input rows need a unique `id` and a `line`."""
        lines, entries = self._indexed(lines)
        return self._verified(entries, entries, lines)

    def repeats(self, lines: DataFrame) -> DataFrame:
        """Return the `id` of each line similar to one with a smaller id, i.e. the distinct `b` values of `pairs`.

        One match is enough to mark a line as a duplicate. Each segment's lines are therefore compared in growing
        batches against the lines still unmatched, which avoids generating all pairs of a large group of similar lines.
        """
        lines, entries = self._indexed(lines)
        max_group_size = entries.agg(F.max("n")).first()[0] or 1
        bucket = F.pmod(F.xxhash64("id"), "n")
        unmatched = entries
        matched_batches = []
        offset, batch_size = 0, _INITIAL_CANDIDATES
        while offset < max_group_size:
            batch = entries.filter(bucket.between(offset, offset + batch_size - 1))
            matched_batches.append(
                materialize_and_clean_shuffle(
                    self._verified(batch, unmatched, lines)
                    .selectExpr("b AS id")
                    .distinct()
                )
            )
            unmatched = unmatched.join(matched_batches[-1], "id", "left_anti")
            offset = offset + batch_size
            batch_size = batch_size * _INITIAL_CANDIDATES
        return reduce(DataFrame.union, matched_batches)

    def _indexed(self, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the lines of at least `min_chars`, and their index entries for keys shared by `n > 1` lines."""
        eligible = lines.select("id", "line", F.length("line").alias("chars")).filter(
            F.col("chars") >= self.min_chars
        )
        lines = materialize_and_clean_shuffle(
            self.with_keys(eligible).withColumn("tally", self._tally(F.col("line")))
        )
        entries = lines.select(
            "id", "chars", "tally", "segments", F.explode("keys").alias("key")
        )
        entries = entries.withColumn(
            "indexed", F.array_contains("segments", F.col("key"))
        ).drop("segments")
        key_stats = entries.groupBy("key").agg(
            F.count("*").alias("n"), F.max("indexed").alias("any_indexed")
        )
        return lines, materialize_and_clean_shuffle(
            salted_join(entries, key_stats.filter("n > 1 AND any_indexed"), ["key"])
        )

    def _verified(
        self, entries_a: DataFrame, entries_b: DataFrame, lines: DataFrame
    ) -> DataFrame:
        """Return the verified similar pairs with `a` from `entries_a`, `b` from `entries_b` and `a < b`."""
        # Deleting the edited characters from two similar lines leaves equal counts, so they share at least one cell.
        variants = F.transform(
            F.lit(self._deletions), lambda deletion: F.col("tally") - deletion
        )
        cell = F.explode(
            F.when(F.col("n") > self.crowd, variants).otherwise(F.array(F.lit(0)))
        ).alias("cell")
        entry = F.struct("id", "chars", "tally", "indexed")
        left = entries_a.select("key", cell, entry.alias("a"))
        right = entries_b.select("key", cell, entry.alias("b"))
        is_candidate = f"abs(a.chars - b.chars) <= {self.max_edits} AND IF(a.chars < b.chars, a.indexed, b.indexed)"
        joined = (
            left.join(right, ["key", "cell"])
            .filter(is_candidate)
            .filter(self._similar_tallies())
            .filter("a.id < b.id")
        )
        candidates = with_text = materialize_and_clean_shuffle(
            joined.selectExpr("a.id AS a", "b.id AS b").distinct()
        )

        for side in ("a", "b"):
            lookup = Lookup([side], hot=find_hot_keys(candidates, [side]))
            with_text = lookup.join(
                with_text, lines.select("id", "line").toDF(side, f"line_{side}")
            )
        # Wrap the distance in a generator so it is computed once and not re-evaluated for the filter.
        distance = F.explode(
            F.array(
                banded_edit_distance(F.col("line_a"), F.col("line_b"), self.max_edits)
            )
        )
        return with_text.select("a", "b", distance.alias("distance")).filter(
            F.col("distance") <= self.max_edits
        )

    def with_keys(self, lines: DataFrame) -> DataFrame:
        """Add the hashed `segments` and all index and probe `keys` for each `line` of length `chars`.

        Similar lines share at least one key. Lines shorter than `min_chars` get null keys.
        """
        chars = F.col("chars")
        width = F.col("width")
        min_width = F.col("narrower")
        with_widths = lines.withColumns(
            {
                "width": self._width(chars),
                "narrower": self._width(chars - self.max_edits),
            }
        )
        shorter_line_keys = F.when(
            min_width < width, self._substrings(min_width, shifted=True)
        ).otherwise(F.array())
        keys = F.array_distinct(
            F.concat(self._substrings(width, shifted=True), shorter_line_keys)
        )
        key_columns = {
            "segments": self._substrings(width, shifted=False),
            "keys": F.when(chars >= self.min_chars, keys),
        }
        return with_widths.withColumns(key_columns).drop("width", "narrower")

    def _width(self, chars: Column) -> Column:
        """Return the segment width, rounded down to three significant bits so lines of similar length share it."""
        max_width = (F.greatest(chars, F.lit(0)) / (self.max_edits + 1)).cast("int")
        return max_width - max_width % F.pow(
            F.lit(2), F.greatest(F.length(F.bin(max_width)) - 3, F.lit(0))
        ).cast("int")

    def _substrings(self, width: Column, shifted: bool) -> Column:
        """Hash each segment of a line, at every feasible offset if `shifted` is set.

        Some unchanged segment `n` has at most `n` edits before it and at most `max_edits - n` after it.
        Measured from the nearer end of the line, it therefore shifts by at most the smaller of the two.
        """
        hashes = []
        for index in range(self.max_edits + 1):
            n_after = self.max_edits - index
            start = (
                width * index
                if index <= n_after
                else F.col("chars") - width * (n_after + 1)
            )
            max_shift = min(index, n_after) if shifted else 0
            for shift in range(-max_shift, max_shift + 1):
                hashes.append(
                    F.xxhash64(
                        F.lit(index), F.col("line").substr(start + shift + 1, width)
                    )
                )
        return F.array(*hashes)

    @property
    def _places(self) -> list[int]:
        """Place value of each character class in the packed counts, which fit in 64 bits for any line length."""
        base = 2 * self.max_edits + 1
        return [base**n for n in range(int(31 / math.log2(base)))]

    @property
    def _deletions(self) -> np.ndarray:
        return np.array(
            [
                sum(combo)
                for combo in combinations_with_replacement(
                    [0, *self._places], self.max_edits
                )
            ]
        )

    def _tally(self, line: Column) -> Column:
        """Count a line's characters per code point class and pack the counts as the digits of one integer."""
        place_values = F.lit(np.array(self._places))
        zero = F.lit(0).cast("bigint")
        return F.aggregate(
            F.split(line, ""),
            zero,
            lambda acc, char: acc + place_values[F.ascii(char) % F.size(place_values)],
        )

    def _similar_tallies(self) -> Column:
        max_edits = self.max_edits
        base = 2 * self.max_edits + 1
        digits = F.col("a.tally") - F.col("b.tally") + max_edits * sum(self._places)
        count_diffs = (
            F.abs(F.call_function("div", digits, F.lit(place)) % base - max_edits)
            for place in self._places
        )
        return (
            sum(count_diffs) + F.abs(F.col("a.chars") - F.col("b.chars"))
            <= 2 * max_edits
        )


def banded_edit_distance(a: Column, b: Column, limit: int) -> Column:
    """Return the edit distance of two strings if it is at most `limit`, otherwise some value above `limit`.

    Their lengths must differ by at most `limit`. The common prefix and suffix do not affect the distance
    and are stripped first.
    """
    min_length = F.least(F.length(a), F.length(b))

    def compute_trimmed_distance(prefix_len: Column, suffix_len: Column) -> Column:
        # Prepend the same character to both strings so neither is empty after trimming.
        trimmed = (
            F.concat(
                F.lit("."),
                text.substr(prefix_len + 1, F.length(text) - prefix_len - suffix_len),
            )
            for text in (a, b)
        )
        char_arrays = F.array([F.split(text, "") for text in trimmed])
        by_length = F.array_sort(char_arrays, lambda x, y: F.size(x) - F.size(y))
        return _bind_once(
            by_length, lambda pair: _bit_parallel_distance(pair[0], pair[1], limit)
        )

    def compute_distance_after_prefix(prefix_len: Column) -> Column:
        suffix_len = _binary_search_length(
            min_length - prefix_len, lambda n: F.right(a, n) == F.right(b, n)
        )
        return _bind_once(
            suffix_len,
            lambda suffix_len: compute_trimmed_distance(prefix_len, suffix_len),
        )

    return _bind_once(
        _binary_search_length(min_length, lambda n: F.left(a, n) == F.left(b, n)),
        compute_distance_after_prefix,
    )


def _bit_parallel_distance(shorter: Column, longer: Column, limit: int) -> Column:
    """Compute edit distance over a diagonal band of `2 * limit + 1` cells, stopping once it exceeds `limit`.

    The band advances one character per step and is stored as two bit vectors of positive and negative deltas
    (Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances", 2003).
    """
    band_mask = 2 ** (2 * limit + 1) - 1
    above_diagonal_mask = 2**limit - 1
    length_diff = F.size(longer) - F.size(shorter)

    def make_state(v_pos: Column, v_neg: Column, distance: Column) -> Column:
        return F.struct(
            v_pos.alias("rises"), v_neg.alias("falls"), distance.alias("distance")
        )

    def step(state: Column, n: Column) -> Column:
        v_pos = state.rises
        v_neg = state.falls
        bits = range(2 * limit + 1)
        matches = sum(
            F.when(F.get(longer, n + bit - limit) == shorter[n], 2**bit).otherwise(0)
            for bit in bits
        )
        diag_zero = (
            (matches.bitwiseAND(v_pos) + v_pos)
            .bitwiseXOR(v_pos)
            .bitwiseOR(matches)
            .bitwiseOR(v_neg)
            .bitwiseAND(band_mask)
        )

        def advance_band(diag_zero: Column) -> Column:
            h_pos = v_neg.bitwiseOR(F.bitwise_not(diag_zero.bitwiseOR(v_pos)))
            diag_shifted = F.shiftright(diag_zero, 1)
            return make_state(
                diag_zero.bitwiseAND(v_pos)
                .bitwiseOR(F.bitwise_not(diag_shifted.bitwiseOR(h_pos)))
                .bitwiseAND(band_mask),
                diag_shifted.bitwiseAND(h_pos),
                state.distance + 1 - F.bit_get(diag_zero, length_diff + limit),
            )

        return F.when(state.distance > limit, state).otherwise(
            _bind_once(diag_zero, advance_band)
        )

    initial_state = make_state(
        F.lit(band_mask - above_diagonal_mask), F.lit(above_diagonal_mask), length_diff
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.size(shorter) - 1), initial_state, step
    ).distance


def _binary_search_length(
    max_length: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Binary search for the largest length up to `max_length` that satisfies `predicate`."""
    steps = F.lit(2 ** np.arange(30, -1, -1, dtype=np.int32))

    def search(max_length: Column) -> Column:
        return F.aggregate(
            steps,
            F.lit(0),
            lambda n, step: F.when(
                (step <= max_length - n) & predicate(n + step), n + step
            ).otherwise(n),
        )

    return _bind_once(max_length, search)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]
