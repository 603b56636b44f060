import random
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tastemill.llm import queries, token_counts, vocabulary
from tastemill.llm.token_counts import count_tokens
from tastemill.llm.vocabulary import BoundedCache, tokenizer_file
from tests.llm.corpora import make_documents_df, random_text, with_edge_case_rows
from tests.support import data_dir, sort_rows, physical_plan, read_records, rows

TOKENIZER_PATH = tokenizer_file(queries.COUNTING_TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def n_tokens(text: str | None) -> int:
    return len(TOKENIZER.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def lookup():
    return token_counts._TokenLengthCache(
        TOKENIZER.to_str(), token_counts._build_split_patterns(), cache_entries=50
    )


@pytest.mark.parametrize("entries", [0, 1000])
def test_edge_case_counts_match_reference_across_table_and_cache_sizes(spark, entries):
    rng = random.Random(1)
    docs = with_edge_case_rows(
        [random_text(rng, 30), random_text(rng, 150_000, vocabulary=30), "x" * 5000]
    )
    counts_df = count_tokens(
        make_documents_df(spark, docs),
        TOKENIZER_PATH,
        table_entries=entries,
        cache_entries=entries + 64,
    )
    assert "Exchange" not in physical_plan(counts_df)
    assert rows(counts_df) == sort_rows(
        (n, len((text or "").encode()), n_tokens(text)) for n, text, _ in docs
    )


TEXT_FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "'",
        "'s",
        "'ll",
        "a",
        "B",
        "7",
        ".",
        " ",
        "\x1c",
        "<|endoftext|>",
    ]
)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(TEXT_FRAGMENTS | st.characters(codec="utf-8"), max_size=30).map("".join)
)
def test_count_matches_reference_when_text_is_chunked(lookup, text):
    with mock.patch.object(vocabulary, "PART_BYTES", 2):
        assert lookup.count(text.encode()) == n_tokens(text)


def test_pre_tokenization_matches_reference_across_unicode_versions(lookup):
    text = "".join(
        f"a{chr(code_point)}'s " for code_point in range(0xE000, 0x40000, 13)
    )
    assert lookup.count(text.encode()) == n_tokens(text)


def test_cache_is_bounded_and_retains_preloaded_entries():
    cache = BoundedCache(len, capacity=10, known={"frequent": -1})
    assert [cache[str(n)] for n in range(1000)] == [len(str(n)) for n in range(1000)]
    assert len(cache) <= 11 and cache["frequent"] == -1


def test_length_table_contains_most_frequent_pre_tokens(spark):
    sample_df = spark.createDataFrame(
        [(b"zyx zyxw zyxw zyxw the the rare",)], "text binary"
    )
    worker_config = {
        "definition": TOKENIZER.to_str(),
        "patterns": token_counts._build_split_patterns(),
        "cache_entries": 9,
    }
    assert token_counts._build_length_table(sample_df, worker_config, 1) == {
        " zyxw": n_tokens(" zyxw")
    }


def test_accepts_empty_input_and_tokenizer_url(spark):
    assert (
        rows(count_tokens(make_documents_df(spark, []), f"file://{TOKENIZER_PATH}"))
        == []
    )


def test_rejects_unsupported_pre_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            make_documents_df(spark, []), tokenizer_file(queries.PACKING_TOKENIZER)
        )


def test_sample_documents(spark):
    folder = data_dir("sf0.001")
    expected = [
        (doc["doc_id"], n_tokens(doc["text"]))
        for doc in read_records(folder, "documents")
    ]
    counts = rows(
        queries.token_counts(spark, folder), "doc_id", "n_tokens", "over_limit"
    )
    assert counts == sort_rows((doc_id, n, n > 1024) for doc_id, n in expected)
