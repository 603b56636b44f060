import hashlib
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastemill.llm import exact_dedup, queries
from tastemill.llm.exact_dedup import (
    Directory,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_matches_sql, data_dir, sort_rows, rows


def make_corpus() -> list[tuple]:
    rng = random.Random(6)
    texts = [random_text(rng, 12) for _ in range(80)]
    hot_key_texts = [
        texts[0].replace(" ", rng.choice([" ", "", "\t", " \r\n"])) for _ in range(60)
    ]
    return with_edge_case_rows(
        [*texts, *hot_key_texts, *texts[5:20], "a b", "ab", "a b", "AB"]
    )


def group_duplicates(docs: list[tuple]) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for doc in sorted(
        docs, key=lambda doc: (-len(doc[1] or ""), doc[0] is None, doc[0] or 0)
    ):
        groups["".join(split_words(doc[1]))].append(doc)
    return groups


@pytest.mark.parametrize(
    "hash_of",
    [F.xxhash64, lambda text: F.shiftleft(F.xxhash64(text), 62)],
    ids=["64", "2"],
)
def test_groups_by_exact_content_despite_hash_collisions(spark, both_plans, hash_of):
    expected = [
        (
            doc[0],
            group[0][0],
            len(group),
            rank == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, group in group_duplicates(make_corpus()).items()
        for rank, doc in enumerate(group)
    ]
    assert rows(
        find_exact_duplicates(make_documents_df(spark, make_corpus()), hash_of)
    ) == sort_rows(expected)


def test_keeps_one_full_row_per_duplicate_group(spark, both_plans):
    long_text = random_text(random.Random(7), 100_000)
    docs = [
        *make_corpus(),
        (900, long_text + "x", None),
        (901, long_text + "y", None),
        (902, long_text + " y", None),
    ]
    deduplicated = drop_exact_duplicates(make_documents_df(spark, docs))
    assert deduplicated.columns == make_documents_df(spark, []).columns
    assert rows(deduplicated) == sort_rows(
        with_conflicting_columns(
            [group[0] for group in group_duplicates(docs).values()]
        )
    )


@given(st.lists(st.integers(0, 40), min_size=16, max_size=16), st.integers(1, 700))
def test_directory_splits_only_buckets_over_capacity(loads, capacity):
    directory = Directory.grown(loads, capacity)
    prefixes_by_bucket = defaultdict(list)
    for prefix in range(16):
        prefixes_by_bucket[directory.buckets[prefix >> (4 - directory.depth)]].append(
            prefix
        )
    assert sorted(prefixes_by_bucket) == list(range(len(directory.pages)))
    assert min(map(len, prefixes_by_bucket.values())) == 16 >> directory.depth
    for bucket, (first, *rest) in prefixes_by_bucket.items():
        width = len(rest) + 1
        assert first % width == 0 and rest == list(range(first + 1, first + width))
        assert sum(loads[first : first + width]) <= capacity * (
            1 if rest else directory.pages[bucket]
        )
        assert (
            width == 16
            or sum(loads[first - first % (2 * width) :][: 2 * width]) > capacity
        )


def test_hot_key_is_distributed_across_pages(spark, scaled_out):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'same', string(id)) AS text"
    )
    hashed = docs.withColumn("hash", F.xxhash64("text"))
    page_sizes = Counter(
        row.page
        for row in exact_dedup._build_bucket_directory(hashed).paged(hashed).collect()
    )
    assert max(page_sizes.values()) <= 3000 / 4 * 1.05


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(find_exact_duplicates(make_documents_df(spark, [])))
        == rows(drop_exact_duplicates(make_documents_df(spark, [])))
        == []
    )


def test_matches_sql_on_sample_documents(spark):
    sample_dir = data_dir("sf0.01")
    assert_matches_sql(
        queries.exact_duplicates(spark, sample_dir),
        sample_dir,
        queries.EXACT_DUPLICATES_SQL,
    )
