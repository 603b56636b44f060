"""Typed access to untrusted JSON. Bodies are parsed to VARIANT, which distinguishes `3`, `3.0` and `"3"`."""

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemill.functions.text import to_integer

# Spark's parser limits nesting depth and number, name and string length. Bodies up to this size are within all limits.
_PARSER_LIMIT = 1000


def parse_json_members(body: Column) -> Column:
    """Parse the top-level members of `body` into a map. Return null unless it is exactly one valid JSON object.

    Only long bodies that Spark rejects fall back to Python's parser, which allows about 10,000 nesting levels.
    """

    @F.arrow_udf("map<string, string>")
    def fallback_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [text and _parse_members_fallback(text) for text in bodies.to_pylist()],
            pa.map_(pa.string(), pa.string()),
        )

    rejected_body = F.when(
        (F.octet_length(body) > _PARSER_LIMIT) & _parse_members_native(body).isNull(),
        body,
    )
    fallback_members = F.transform_values(
        fallback_udf(rejected_body), lambda _, text: F.try_parse_json(text)
    )
    return F.coalesce(_parse_members_native(body), fallback_members)


def _parse_members_fallback(body: str) -> list[tuple[bytes, str]] | None:
    """Re-serialize an object's members within Spark's parser limits. Values no decoder can use keep only their type."""

    def prune_nested(value, nested: bool = False):
        if isinstance(value, list):
            return (
                [] if nested else [prune_nested(entry, nested=True) for entry in value]
            )
        return {} if isinstance(value, dict) else value

    def parse_bounded_int(digits: str) -> int | float:
        return int(digits) if len(digits) <= 20 else 0.5

    try:
        # `int` rejects NaN and Infinity, which are not valid JSON.
        members = json.loads(
            body,
            parse_int=parse_bounded_int,
            parse_float=lambda _: 0.5,
            parse_constant=int,
        )
    except (ValueError, RecursionError):
        return None
    if not isinstance(members, dict):
        return None
    return [
        (name.encode(errors="replace"), json.dumps(prune_nested(value)))
        for name, value in members.items()
    ]


def _parse_members_native(body: Column) -> Column:
    # The parser stops after the first value, so it accepts `{} junk`. To reject trailing content,
    # parse `[body, hash of body]` and check that the second element is the hash.
    sentinel = F.xxhash64(body)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )

    def unwrap(pair: Column) -> Column:
        has_sentinel = F.try_variant_get(pair, "$[1]", "bigint") == sentinel
        return F.when(
            has_sentinel, F.try_variant_get(pair, "$[0]", "map<string,variant>")
        )

    return F.transform(F.array(wrapped), unwrap)[0]


def json_kind(value: Column) -> Column:
    """Return the JSON type (null, boolean, number, string, array or object), or SQL null for a missing member."""
    type_name = F.substring_index(F.schema_of_variant(value), "<", 1)
    json_types = {
        "VOID": "null",
        "BOOLEAN": "boolean",
        "STRING": "string",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    type_map = F.map_from_arrays(
        F.lit(list(json_types)), F.lit(list(json_types.values()))
    )
    return F.when(value.isNotNull(), F.coalesce(type_map[type_name], F.lit("number")))


def has_value(value: Column) -> Column:
    """Return whether the member is present and not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def is_true(value: Column) -> Column:
    """Return whether the member is the boolean true, as opposed to `"true"` or `1`. Never null."""
    return value.try_cast("boolean").eqNullSafe(True) & (
        F.schema_of_variant(value) == "BOOLEAN"
    )


def json_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column, data_type: str = "bigint") -> Column:
    """Cast an integer (no fraction or exponent) or digit string to `data_type`; null if invalid or out of range."""
    type_name = F.schema_of_variant(value)
    return F.when(type_name == "BIGINT", value.try_cast(data_type)).when(
        type_name == "STRING", to_integer(value.cast("string"), data_type)
    )
