"""Encode whole texts to token ids within a task, according to a `tokenizers` definition file."""

import json
import re
from itertools import chain, compress

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from tastemill.llm.vocabulary import load_tokenizer
from tastemill.llm.words import Words, chained

ID_TYPE = np.dtype("<u4")

# Pipeline steps of an end-of-word BPE tokenizer, which lowercases text and encodes each run of letters independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# For a word of Latin-1 letters, lowercasing is the only normalization these steps apply.
_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Each 64-byte cache slot holds a space-padded word, its token count and its token ids.
_KEY_BYTES, _SLOT_IDS = 24, 9

_WORDS_AT_ONCE = 2**16


def encoder_for(definition: str, cache_slots: int) -> "TextEncoder | WordEncoder":
    config = json.loads(definition)
    steps = [
        step
        for name in ("normalizer", "pre_tokenizer")
        for step in _get_pipeline_steps(config[name] or {})
    ]
    has_simple_added_tokens = all(
        re.fullmatch(r"<\|\w+\|>", token["content"]) for token in config["added_tokens"]
    )
    if (
        steps == _WORD_STEPS
        and has_simple_added_tokens
        and config["model"].get("end_of_word_suffix")
    ):
        return WordEncoder(load_tokenizer(definition), cache_slots)
    return TextEncoder(load_tokenizer(definition))


def _get_pipeline_steps(sequence: dict) -> list[dict]:
    return sequence.get("normalizers", sequence.get("pretokenizers", []))


class TextEncoder:
    """Encoder that passes whole texts to the tokenizer. Works with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        strings = [text.decode(errors="replace") for text in texts]
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), np.fromiter(
            map(len, ids), np.int64
        )


class WordEncoder:
    """Encoder with a direct-mapped word cache, for end-of-word tokenizers that encode each word independently."""

    def __init__(self, tokenizer: Tokenizer, n_slots: int):
        self._whole = TextEncoder(tokenizer)
        self._bare = Tokenizer(tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._bare.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = (
            np.bincount(
                list(vocabulary.values()),
                [token.endswith(suffix) for token in vocabulary],
            )
            > 0
        )
        self._slots = np.zeros((n_slots, 8), np.uint64)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text, like `TextEncoder.encode`."""
        words = _split_trailing_punctuation(Words.of(texts))
        batches = (
            slice(start, start + _WORDS_AT_ONCE)
            for start in range(0, len(words.starts), _WORDS_AT_ONCE)
        )
        encoded = [
            self._encode_words(words.data, words.starts[batch], words.ends[batch])
            for batch in batches
        ]
        ids, counts = map(np.concatenate, zip((np.empty(0, ID_TYPE), [0]), *encoded))
        return ids, np.diff(counts.cumsum()[words.bounds])

    def _encode_words(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        data, starts, ends = (
            data[starts[0] : ends[-1]],
            starts - starts[0],
            ends - starts[0],
        )
        keys = _keys(data, starts, ends)
        slots = (chained(chained(keys[:, 2], keys[:, 1]), keys[:, 0]) >> 32) * len(
            self._slots
        ) >> 32
        cached = self._slots.take(slots.view(np.int64), axis=0)
        misses = np.flatnonzero(
            (cached[:, 0] ^ keys[:, 0])
            | (cached[:, 1] ^ keys[:, 1])
            | (cached[:, 2] ^ keys[:, 2])
        )

        text = data.tobytes()
        word_to_index = {}
        spans = zip(starts[misses].tolist(), ends[misses].tolist())
        word_indices = np.array(
            [
                word_to_index.setdefault(text[start:end], len(word_to_index))
                for start, end in spans
            ],
            np.int64,
        )
        new_ids, new_offsets, new_counts = self._encode_new(list(word_to_index))

        # Each word's ids are at an offset in one buffer: the ids of the cache misses, followed by the fetched slots.
        slot_data = cached.view(ID_TYPE)
        buffer = np.concatenate([new_ids, slot_data.ravel()])
        counts = slot_data[:, -1 - _SLOT_IDS].astype(np.int64)
        offsets = (
            len(new_ids)
            + slot_data.shape[1] * np.arange(1, len(slot_data) + 1)
            - _SLOT_IDS
        )
        offsets[misses], counts[misses] = (
            new_offsets[word_indices],
            new_counts[word_indices],
        )

        cacheable = misses[
            (counts[misses] <= _SLOT_IDS) & (ends[misses] - starts[misses] < _KEY_BYTES)
        ]
        entries = (
            keys[cacheable].view(ID_TYPE),
            counts[cacheable, None],
            buffer[offsets[cacheable, None] + np.arange(_SLOT_IDS)],
        )
        self._slots[slots[cacheable]] = (
            np.hstack(entries).astype(ID_TYPE).view(np.uint64)
        )
        return (
            buffer[
                np.repeat(offsets + counts - counts.cumsum(), counts)
                + np.arange(counts.sum())
            ],
            counts,
        )

    def _encode_new(
        self, words: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids and each word's offset and count. Latin-1 words go to the BPE model in a single call."""
        strings = b" ".join(words).decode(errors="replace").split(" ")[: len(words)]
        is_plain = np.fromiter(map(_PLAIN_WORD.fullmatch, strings), bool)
        [encoding] = self._bare.encode_batch_fast(
            [" ".join(compress(strings, is_plain)).lower()]
        )
        plain_ids = np.array(encoding.ids, ID_TYPE)
        other_ids, other_counts = self._whole.encode(list(compress(words, ~is_plain)))

        counts = np.concatenate(
            [
                np.diff(np.flatnonzero(self._ends_word[plain_ids]), prepend=-1),
                other_counts,
            ]
        )
        order = np.argsort(np.argsort(~is_plain, kind="stable"))
        return (
            np.concatenate([plain_ids, other_ids]),
            (counts.cumsum() - counts)[order],
            counts[order],
        )


def _split_trailing_punctuation(words: Words) -> Words:
    """Split a trailing period or comma that follows a-z into a separate word, matching how it is tokenized."""
    last = words.data[words.ends - 1]
    prev = words.data[words.ends - 2]
    to_split = np.flatnonzero(
        ((last == ord(".")) | (last == ord(",")))
        & (prev >= ord("a"))
        & (prev <= ord("z"))
    )
    offsets = words.ends[to_split] - 1
    bounds = words.bounds + np.searchsorted(to_split, words.bounds)
    return Words(
        words.data,
        np.insert(words.starts, to_split + 1, offsets),
        np.insert(words.ends, to_split, offsets),
        bounds,
    )


def _keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Pack each word's leading bytes into a cache key of three integers.

    Shorter words are padded with spaces. Only a space maps to zero, so no key is all zeros.
    """
    padded = np.pad(data ^ ord(" "), (0, _KEY_BYTES))
    prefixes = np.ndarray(len(data), f"V{_KEY_BYTES}", padded, strides=(1,))[starts]
    masks = (255 * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).view(np.uint64)
    return prefixes.view(np.uint64).reshape(-1, 3) & masks.take(
        ends - starts, axis=0, mode="clip"
    )
