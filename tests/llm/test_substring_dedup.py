import random
from collections import Counter

import pytest

from tastemill.llm import queries, substring_dedup
from tastemill.llm.corpus import document_key, text_bytes
from tastemill.llm.substring_dedup import remove_repeated_spans
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_matches_sql, data_dir, sort_rows, rows


def brute_force_dedup(docs: list[tuple], window: int) -> list[tuple]:
    tokenized_docs = [(doc[0], split_words(doc[1])) for doc in docs]
    ngram_counts = Counter(
        tuple(words[n : n + window])
        for _, words in tokenized_docs
        for n in range(len(words) - window + 1)
    )
    expected = []
    for doc_id, words in tokenized_docs:
        removed_indices = {
            n + i
            for n in range(len(words))
            if ngram_counts[tuple(words[n : n + window])] > 1
            for i in range(window)
        }
        expected.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                [word for n, word in enumerate(words) if n not in removed_indices],
            )
        )
    return sort_rows(expected)


def run_dedup(spark, docs: list[tuple], *settings) -> list[tuple]:
    result = remove_repeated_spans(make_documents_df(spark, docs), *settings).collect()
    return sort_rows((*row[:3], split_words(row.text)) for row in result)


def make_corpus() -> list[tuple]:
    rng = random.Random(9)
    passage, at_threshold, below_threshold, intra_doc_repeat, base = (
        random_text(rng, n) for n in (80, 35, 34, 40, 400)
    )
    return with_edge_case_rows(
        [
            *(
                f"{random_text(rng, n)} {passage}\n{random_text(rng, n % 7)}"
                for n in range(30)
            ),
            *(
                f"{random_text(rng, 20)} {shared} {random_text(rng, 20)}"
                for shared in (
                    at_threshold,
                    at_threshold,
                    below_threshold,
                    below_threshold,
                )
            ),
            *(" ".join(base.split()[n : n + 90]) for n in range(0, 300, 50)),
            " ".join(
                word if n % 50 else "other" for n, word in enumerate(base.split())
            ),
            f"{intra_doc_repeat} {random_text(rng, 60_000)} {intra_doc_repeat.replace(' ', ' \t')}",
            passage.upper(),
            "again " * 35,
            "over " * 36,
            "to and fro " * 30,
        ]
    )


@pytest.mark.parametrize("hash_bits", [64, 14])
def test_removes_only_repeated_spans_despite_hash_collisions(spark, hash_bits):
    assert run_dedup(spark, make_corpus(), 35, hash_bits) == brute_force_dedup(
        make_corpus(), 35
    )


@pytest.mark.parametrize(
    ("window", "vocabulary", "hash_bits"), [(1, 3000, 64), (8, 3, 64), (12, 2, 3)]
)
def test_matches_brute_force_on_densely_branching_graph(
    spark, scaled_out, window, vocabulary, hash_bits
):
    rng = random.Random(window)
    docs = with_edge_case_rows(
        [random_text(rng, rng.randrange(70), vocabulary) for _ in range(50)]
    )
    assert run_dedup(spark, docs, window, hash_bits) == brute_force_dedup(docs, window)


def test_long_repeat_compacts_into_one_path_until_third_document_overlaps(spark):
    words = random_text(random.Random(10), 3000).split()
    docs = [
        (1, " ".join(words), None),
        (2, " ".join(["x", *words]), None),
        (3, " ".join(words[2000:]), None),
    ]
    texts_df = make_documents_df(spark, docs).select(document_key(), text_bytes())
    spans_df = substring_dedup._collect_path_spans(
        substring_dedup._find_candidate_pieces(texts_df, substring_dedup._Graph(35, 64))
    )
    expected = [
        (1, [0, 2000], [2000, 2966]),
        (2, [1, 2001], [2001, 2967]),
        (3, [0], [966]),
    ]
    assert rows(spans_df, "doc.id", "starts", "stops") == expected


def test_preserves_whitespace_in_remaining_text(spark):
    docs = [
        (1, "Title\n\nfirst  line a b c last\tline", None),
        (2, " a\nb c", None),
        (3, " as is\n", None),
    ]
    expected = [
        (1, 8, 3, "Title\n\nfirst  line last\tline"),
        (2, 3, 3, ""),
        (3, 2, 0, " as is\n"),
    ]
    assert (
        rows(remove_repeated_spans(make_documents_df(spark, docs), window=3))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert run_dedup(spark, []) == []


def test_sample_documents(spark):
    folder = data_dir("sf0.01")
    assert_matches_sql(
        queries.repeated_passages(spark, folder), folder, queries.REPEATED_PASSAGES_SQL
    )
