"""Strict integer parsing and helpers for the comma-separated id lists in user documents."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = "[+-]?[0-9]+"


def to_integer(
    text: Column, data_type: str = "bigint", pattern: str = INTEGER_PATTERN
) -> Column:
    """Cast `text` to `data_type` if it fully matches `pattern` and is in range; otherwise return null.

    A plain cast is too lenient: it accepts surrounding whitespace and control characters.
    """
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def split_comma_list(text: Column) -> Column:
    """Split a comma-separated list and trim spaces from each entry."""
    return F.transform(F.split(text, ","), lambda entry: F.trim(entry))


def parse_item_ids(text: Column) -> Column:
    """Parse a comma-separated list of item ids. Entries that are not 1 to 18 digits become null in place."""
    return F.transform(
        split_comma_list(text), lambda entry: to_integer(entry, pattern="[0-9]{1,18}")
    )


def to_comma_list(ids: Column) -> Column:
    return F.array_join(ids.cast("array<string>"), ",")


def generate_doc_id(row_key: Column) -> Column:
    """Generate a document id that is unique across calls. `row_key` must be unique per row.

    Unlike `uuid()`, it does not depend on row order, so a retried task produces the same ids.
    """
    return F.concat(F.lit(f"{uuid.uuid4().hex[:20]}-"), row_key.cast("string"))
