"""Helpers for distributing a `tokenizers` file to workers and caching encoding results on them."""

import os
import re
from collections.abc import Callable, Iterator

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tastemill.sources.files import Folder

# Longer texts are encoded in chunks of about this size to bound the size of intermediate lists.
PART_BYTES = 1024 * 1024

# A space between two letters always starts a new pre-token, so it is safe to split before it.
_SAFE_CUT = re.compile(rb"(?<=[A-Za-z]) (?=[A-Za-z])")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a tokenizer's JSON definition from a driver-local file or any URL that Spark can read."""
    if "://" in path:
        folder, _, name = path.rpartition("/")
        return Folder(spark, folder).read_text(name)
    with open(path, encoding="utf-8") as file:
        return file.read()


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Parallelism is off by default, as each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def once_per_worker(shared: Broadcast, factory: Callable):
    """Return `factory(**shared.value)`, memoized in the broadcast dictionary, which workers reuse across tasks."""
    state = shared.value
    if "built" not in state:
        state["built"] = factory(**state)
    return state["built"]


class BoundedCache(dict):
    """Cache of `compute` results, preloaded with `known` and limited to `capacity` additional keys.

    When full, it evicts the newer half of the added entries, because frequent keys tend to appear early.
    """

    LONGEST_KEY = 64

    def __init__(self, compute: Callable, capacity: int, known: dict | None = None):
        super().__init__(known or {})
        self._compute, self._full, self._half = (
            compute,
            len(self) + capacity,
            len(self) + capacity // 2,
        )

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= self.LONGEST_KEY:
            self[key] = value
            if len(self) > self._full:
                while len(self) > self._half:
                    self.popitem()
        return value


def parts(text: bytes) -> Iterator[bytes]:
    """Split a long text into chunks at boundaries that do not affect tokenization."""
    start = 0
    while boundary := _SAFE_CUT.search(text, start + PART_BYTES):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
