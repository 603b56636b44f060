import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tastemill.llm import queries
from tastemill.llm.edit_join import EditJoin, banded_edit_distance
from tastemill.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    with_edge_case_rows,
    split_words,
)
from tests.support import data_dir, sort_rows, read_records, rows


def distance(a: str, b: str, limit: int) -> int:
    """Compute the edit distance, capped at `limit + 1`, by trying every edit at the first mismatch."""
    if abs(len(a) - len(b)) > limit or limit == 0:
        return 0 if a == b else limit + 1
    prefix_len = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), None)
    if prefix_len is None:
        return abs(len(a) - len(b))
    return 1 + min(
        distance(a[prefix_len + i :], b[prefix_len + j :], limit - 1)
        for i, j in ((0, 1), (1, 0), (1, 1))
    )


def apply_random_edits(
    rng: random.Random, line: str, n_edits: int, alphabet: str = "abé漢🙂 "
) -> str:
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def deduplicate_sequentially(docs: list[tuple]) -> dict:
    """Deduplicate lines in input order and return the expected result for each (id, text) pair."""
    seen, results = set(), {}
    for doc in dict.fromkeys(docs):
        lines, labels = doc[1].split("\n"), []
        for line in lines:
            is_near_dup = len(line) >= 20 and any(
                len(other) >= 20 and distance(line, other, 2) <= 2 for other in seen
            )
            labels.append(
                "exact"
                if line in seen
                else "near" if is_near_dup and split_words(line) else "stays"
            )
            seen.update([line] if split_words(line) else [])
        deduplicated_text = "\n".join(
            line for line, label in zip(lines, labels) if label == "stays"
        )
        results[doc] = (
            doc[0],
            len(lines),
            labels.count("exact"),
            labels.count("near"),
            deduplicated_text,
        )
    return results


@pytest.mark.parametrize("limit", [1, 2, 5])
def test_banded_distance_matches_levenshtein_up_to_limit(spark, limit):
    rng = random.Random(limit)
    lines = [
        "".join(rng.choices("ab🙂", k=rng.choice([0, 1, 2, 3, 5, 9, 90])))
        for _ in range(3000)
    ]
    pairs = [
        (line, apply_random_edits(rng, line, rng.randrange(3 * limit), "ab🙂"))
        for line in lines
    ]
    pairs = spark.createDataFrame(
        [(a, b) for a, b in pairs if abs(len(b) - len(a)) <= limit],
        "a string, b string",
    )
    distances = banded_edit_distance(F.col("a"), F.col("b"), limit), F.levenshtein(
        "a", "b"
    )
    assert set(
        rows(pairs.select(*(F.least(x, F.lit(limit + 1)) for x in distances)))
    ) == {(n, n) for n in range(limit + 2)}


@pytest.mark.parametrize(
    "join",
    [EditJoin(1, 1), EditJoin(2, 1), EditJoin(2, 20, crowd=3), EditJoin(3, 5, crowd=9)],
)
def test_edit_join_finds_all_similar_pairs(spark, scaled_out, join):
    rng = random.Random(11)
    originals = [
        random_text(rng, 40, vocabulary=30)[:n]
        for n in (2, 5, 20, 24, 30, 31, 47, 48, 60, 64, 96)
    ]
    lines = sorted(
        {
            apply_random_edits(rng, line, rng.randrange(5))
            for line in originals
            for _ in range(30)
        }
    )
    expected = [
        (i, j, edits)
        for (i, a), (j, b) in combinations(enumerate(lines), 2)
        if min(len(a), len(b)) >= join.min_chars
        and (edits := distance(a, b, join.max_edits)) <= join.max_edits
    ]
    pairs = join.pairs(
        spark.createDataFrame(list(enumerate(lines)), "id int, line string")
    )
    assert len(expected) > 100 and rows(pairs) == expected


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(17)
    pair_counts = []
    original_verified = EditJoin._verified

    def spy_on_verified(*args):
        pairs = original_verified(*args).checkpoint()
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(EditJoin, "_verified", spy_on_verified)
    suffixes = [chr(0x4E00 + n) for n in range(1000)] + [
        "".join(rng.choices("abcd", k=7)) for _ in range(200)
    ]
    lines = [
        f"one of very many: {suffix}."
        for suffix in dict.fromkeys(rng.sample(suffixes, len(suffixes)))
    ]
    expected = [
        (n,)
        for n, line in enumerate(lines)
        if any(distance(line, other, 2) <= 2 for other in lines[:n])
    ]
    assert (
        rows(
            EditJoin().repeats(
                spark.createDataFrame(list(enumerate(lines)), "id int, line string")
            )
        )
        == expected
    )
    assert len(pair_counts) == 2 and sum(pair_counts) < 0.15 * 1000 * 999 / 2


def test_removes_duplicate_lines_from_edge_case_rows(spark, both_plans):
    rng = random.Random(12)
    common = [random_text(rng, n) for n in (1, 2, 3, 9, 30)]
    long_text = random_text(rng, 20_000)
    generators = [
        lambda: apply_random_edits(rng, rng.choice(common), rng.randrange(4)),
        lambda: random_text(rng, 8),
        lambda: " " * 25,
    ]
    texts = [
        "\n".join([*(rng.choice(generators)() for _ in range(6)), common[3]])
        for _ in range(40)
    ]
    docs = make_documents_df(
        spark,
        with_edge_case_rows(
            [
                *texts,
                long_text,
                f"x{long_text}y",
                f"{long_text[:999]}new{long_text[999:]}",
            ]
        ),
    )
    text = F.coalesce("text", F.lit(""))
    ordered = (
        docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64(text))
        .select("doc_id", text)
        .collect()
    )
    expected = deduplicate_sequentially(ordered)
    assert rows(remove_repeated_lines(docs)) == sort_rows(
        expected[doc] for doc in ordered
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_lines(make_documents_df(spark, []))) == []


def test_matches_reference_on_sample_documents(spark):
    sample_dir = data_dir("sf0.001")
    expected = deduplicate_sequentially(
        sorted(
            (doc["doc_id"], doc["text"])
            for doc in read_records(sample_dir, "documents")
        )
    )
    assert rows(queries.repeated_lines(spark, sample_dir)) == sort_rows(
        expected.values()
    )
