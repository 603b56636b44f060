"""Expressions over rating and catalog rows."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemill.schemas import GENRES

SECONDS_PER_DAY = 86_400


def all_not_null(*columns: str) -> Column:
    return reduce(
        lambda left, right: left & right, (F.col(name).isNotNull() for name in columns)
    )


def is_complete() -> Column:
    """Return whether `userid`, `itemid` and `rating` are all non-null."""
    return all_not_null("userid", "itemid", "rating")


def genre_names() -> Column:
    """Return the names of the genres flagged true in a catalog row, in column order."""
    genre_exprs = ", ".join(f"if(is_{genre}, '{genre}', null)" for genre in GENRES)
    return F.expr(f"array_compact(array({genre_exprs}))")


def day_start(ts: Column) -> Column:
    """Truncate `ts` to the start of its day. The result stays numeric because device clocks can report any value."""
    return F.try_subtract(ts, F.pmod(ts, F.lit(SECONDS_PER_DAY)))


def latest_record(order_by: list[str], *value_cols: str) -> Column:
    """Aggregate: the latest record by `order_by` as a struct, with nulls sorting lowest.

    Unlike a ranking window, it aggregates map-side, so a hot key shuffles only one row per task.
    """
    return F.max(F.struct(*order_by, *value_cols))
