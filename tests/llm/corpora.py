"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, source string"

# Names that collide with the operators' internal columns, need quoting or differ only by case.
CONFLICTING_COLUMNS = [
    "doc",
    "row",
    "hash",
    "page",
    "kept",
    "content",
    "size",
    "rank",
    "copies",
    "score",
    "place",
    "a.b",
    "Row",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two words",
    "  leading and trailing \n",
    "ÉCOLE École école ΟΔΟΣ İstanbul J̌ é ́",
    "no break em\u0085next\u001cfile　wide",
    "it's I'LL we've 'd ''s 3.14 1,000 x²",
    "emoji 🙂🙂 astral 𝒜𝒷 𝟙𝟚 漢字かな nul\x00byte",
    "a<|endoftext|>b <|endoftext|> <|ENDOFTEXT|> <|startoftext|><|endoftext",
    "tabs\t\tand   runs \n\n of \r\n blanks  ",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    syllables = ["ka", "lo", "mi", "ré", "su", "tan", "or", "be", "ñu", "wi"]
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Build (id, text, source) rows, adding edge-case texts, duplicate rows, and duplicate, null and extreme ids."""
    rng = random.Random(0)
    rows = [(n, text, f"s{n % 3}") for n, text in enumerate([*texts, *EDGE_CASE_TEXTS])]
    duplicate_row = (-5, random_text(rng, 60), "s0")
    null_id_row = (None, random_text(rng, 50), None)
    id_edge_cases = [
        (3, random_text(rng, 45), "s1"),
        (None, texts[0], "s2"),
        (None, None, None),
        (2**63 - 1, texts[1], ""),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        null_id_row,
        null_id_row,
        *id_edge_cases,
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with the `CONFLICTING_COLUMNS` added, each set to its own name."""
    docs = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, partitions), SCHEMA
    ).checkpoint()
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def with_conflicting_columns(rows: list[tuple]) -> list[tuple]:
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]
