import random
import zlib
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tastemill.llm import encoding, queries
from tastemill.llm.encoding import WordEncoder, encoder_for
from tastemill.llm.packing import assemble_sequences, pack_pieces
from tastemill.llm.vocabulary import tokenizer_file
from tests.llm.corpora import make_documents_df, random_text, with_edge_case_rows
from tests.support import data_dir, physical_plan, read_records, rows

TOKENIZER_PATH = tokenizer_file(queries.PACKING_TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = encoder_for(TOKENIZER.to_str(), cache_slots=50)


def encode_text(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def test_concatenated_token_ids_are_split_at_window_boundaries(spark):
    rng, window = random.Random(2), 64
    docs = with_edge_case_rows(
        [
            " ".join("a" * 63),
            random_text(rng, 3000),
            *(random_text(rng, n) for n in range(40)),
        ]
    )
    pieces_df = pack_pieces(
        make_documents_df(spark, docs, partitions=70),
        TOKENIZER_PATH,
        end_id=2,
        window=window,
        cache_slots=50,
    )
    assert "Exchange" not in physical_plan(pieces_df)

    expected, position = [], 0
    for doc_id, text, _ in docs:
        token_ids, start = encode_text(text), 0
        while start < len(token_ids):
            piece = token_ids[start : start + window - position % window]
            expected.append(
                (
                    doc_id,
                    start,
                    len(piece),
                    len(token_ids),
                    *divmod(position, window),
                    piece,
                )
            )
            start = start + len(piece)
            position = position + len(piece)
    assert [
        (*row[:-1], unpack_token_ids(row.ids))
        for row in pieces_df.orderBy("sequence_id", "offset").collect()
    ] == expected


@pytest.mark.parametrize(("last_words", "padding"), [(1, []), (2, [9, 9, 9])])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, last_words, padding
):
    docs = [(1, "a b c d e f g h i", None), (2, "z " * last_words, None)]
    pieces_df = pack_pieces(
        make_documents_df(spark, docs), TOKENIZER_PATH, end_id=2, window=8
    )
    first, last = (
        assemble_sequences(pieces_df, pad_id=9, window=8)
        .orderBy("sequence_id")
        .collect()
    )
    assert (
        unpack_token_ids(first.ids + last.ids)
        == encode_text(docs[0][1]) + encode_text(docs[1][1]) + padding
    )
    assert [tuple(piece) for piece in last.boundaries] == [
        (0, 2, 1, 8),
        (2, last_words + 1, 2, 0),
    ]


TEXT_FRAGMENTS = st.sampled_from(
    [*" \n\v\0'aÉßΣ\u0301\u00a07.,", " ", "'S", "word", "x" * 22, "<|endoftext|>"]
)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            TEXT_FRAGMENTS | TEXT_FRAGMENTS | st.characters(codec="utf-8"), max_size=20
        ).map("".join),
        max_size=3,
    )
)
def test_word_encoder_matches_reference_on_cache_misses_and_hits(texts):
    expected = [encode_text(text)[:-1] for text in texts * 2]
    with mock.patch.object(encoding, "_WORDS_AT_ONCE", 3):
        token_ids, counts = ENCODER.encode([text.encode() for text in texts * 2])
    assert (token_ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_word_encoder_matches_reference_for_short_words_and_long_shared_prefixes():
    text = " ".join(
        f"{chr(a)}{chr(b)}{suffix}"
        for a in range(300)
        for b in range(0, 300, 3)
        for suffix in ("", ".")
    )
    text += "".join(f" {'internationalinternationally'[:n]}" * 2 for n in range(20, 29))
    assert isinstance(ENCODER, WordEncoder)
    for chunk in (text, text[-500:], text[-500:]):
        assert ENCODER.encode([chunk.encode()])[0].tolist() == encode_text(chunk)[:-1]


def test_empty_input_returns_no_sequences(spark):
    assert (
        rows(
            assemble_sequences(
                pack_pieces(make_documents_df(spark, []), TOKENIZER_PATH, end_id=2),
                pad_id=0,
            )
        )
        == []
    )


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark):
    path = tokenizer_file(queries.COUNTING_TOKENIZER)
    docs = with_edge_case_rows(["a  b\n", "c"])
    pieces_df = pack_pieces(make_documents_df(spark, docs), path, end_id=0)
    tokenizer = Tokenizer.from_file(path)
    expected = [[*tokenizer.encode(text or "").ids, 0] for _, text, _ in docs]
    assert [
        unpack_token_ids(piece.ids) for piece in pieces_df.orderBy("offset").collect()
    ] == expected


def test_sample_documents(spark):
    folder = data_dir("sf0.001")
    token_ids_by_doc = {
        doc["doc_id"]: encode_text(doc["text"])
        for doc in read_records(folder, "documents")
    }
    position = 0
    for piece in (
        queries.packed_pieces(spark, folder).orderBy("sequence_id", "offset").collect()
    ):
        assert (piece.sequence_id, piece.offset) == divmod(position, 4096)
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                token_ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
            )
        )
        position += piece.length
    assert position == sum(map(len, token_ids_by_doc.values()))
