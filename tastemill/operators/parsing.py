"""Line parsers for ratings files and item files.

Both add the typed fields and a rejection `reason`, which is null for valid lines. `line_text` is kept only
for malformed lines, so downstream steps do not carry the raw text of valid ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import all_not_null
from tastemill.functions.text import INTEGER_PATTERN, to_integer
from tastemill.schemas import GENRE_FLAGS

# ASCII whitespace within a line: space, tab, vertical tab and form feed.
_WHITESPACE_CHARS = r" \t\x0B\f"
_TOKEN_PATTERN = f"[^{_WHITESPACE_CHARS}]+"


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse `userid itemid rating ts` from the start of each line. Trailing tokens are ignored."""
    text = F.col("line_text")
    fields = F.col("_fields")
    integer_prefix = F.regexp_extract(
        text, _four_token_prefix_pattern(INTEGER_PATTERN), 0
    )
    parsed = _with_fields(
        lines, F.regexp_extract_all(integer_prefix, F.lit(INTEGER_PATTERN), 0)
    ).withColumns(
        {
            "userid": F.get(fields, 0).try_cast("int").cast("bigint"),
            "itemid": F.get(fields, 1).try_cast("int").cast("bigint"),
            "rating": F.get(fields, 2).try_cast("int"),
            "ts": F.get(fields, 3).try_cast("bigint"),
        }
    )
    reason = (
        F.when(
            F.size(fields) == 4,
            F.when(~all_not_null("userid", "itemid", "rating", "ts"), "out_of_range"),
        )
        .when(~text.rlike(_TOKEN_PATTERN), "blank")
        .when(text.rlike(rf"\A[{_WHITESPACE_CHARS}]"), "leading_space")
        .when(~text.rlike(_four_token_prefix_pattern(_TOKEN_PATTERN)), "too_few_tokens")
        .otherwise("not_integer")
    )
    return _with_rejection_reason(parsed, reason)


def parse_items(lines: DataFrame, separator: str = "|") -> DataFrame:
    """Parse the item id, title, release time and genre flags, without quote handling or trimming."""
    fields = F.col("_fields")
    n_flags = len(GENRE_FLAGS)
    separator_pattern = "".join(
        char if char.isalnum() else f"\\{char}" for char in separator
    )
    parsed = _with_fields(lines, F.split("line_text", separator_pattern)).withColumns(
        {
            "itemid": to_integer(F.get(fields, 0), "int").cast("bigint"),
            "title": F.get(fields, 1),
            "ts": to_integer(F.get(fields, 2)),
            **{
                flag: F.expr(f"get(_fields, {position}) = '1'")
                for position, flag in enumerate(GENRE_FLAGS, 3)
            },
        }
    )
    reason = (
        F.when(F.size(fields) != 3 + n_flags, "field_count")
        .when(F.col("itemid").isNull(), "bad_itemid")
        .when(F.col("ts").isNull(), "bad_time")
        .when(
            ~F.col("line_text").rlike(rf"(?:{separator_pattern}[01]){{{n_flags}}}\z"),
            "bad_flag",
        )
    )
    return _with_rejection_reason(parsed, reason)


def filter_valid_lines(parsed: DataFrame, fail_fast: bool = False) -> DataFrame:
    """Return the valid lines. With `fail_fast`, a malformed line fails the job with its file name and line number."""
    is_valid = F.col("reason").isNull()
    if fail_fast:
        message = F.format_string("%s line %d: %s", "file_name", "line_no", "reason")
        is_valid = F.assert_true(is_valid, message).isNull()
    return parsed.filter(is_valid).drop("reason", "line_text")


def filter_malformed_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line_text"
    )


def _four_token_prefix_pattern(token_pattern: str) -> str:
    return rf"\A{f'[{_WHITESPACE_CHARS}]+'.join([token_pattern] * 4)}(?![^{_WHITESPACE_CHARS}])"


def _with_fields(lines: DataFrame, fields: Column) -> DataFrame:
    """Add `_fields` through a generator so that pushed-down filters do not re-split the line for every field."""
    return lines.withColumn("_fields", F.explode(F.array(fields)))


def _with_rejection_reason(parsed: DataFrame, reason: Column) -> DataFrame:
    validated = parsed.withColumn("reason", reason).drop("_fields")
    return validated.withColumn(
        "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
    )
