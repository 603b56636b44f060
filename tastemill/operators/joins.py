"""Joins between a large, skewed fact table and a lookup table of unknown size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.sizes import fits_broadcast, is_auto_broadcast
from tastemill.operators.skew import HotKeys, find_hot_keys


@dataclass(frozen=True)
class Lookup:
    """Join strategy for a lookup table: a broadcast join, or a shuffle join with salted hot keys.

    Iterative jobs choose a strategy once and reuse it for tables of the same shape.
    """

    keys: list[str]
    broadcast: bool = False
    hot: HotKeys | None = None

    @classmethod
    def choose(
        cls, fact_df: DataFrame, lookup_df: DataFrame, keys: list[str]
    ) -> "Lookup":
        if fits_broadcast(lookup_df):
            return cls(keys, broadcast=True)
        return cls(keys, hot=find_hot_keys(fact_df, keys))

    def join(
        self, fact_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join using this strategy. Supports inner, left, left_semi and left_anti joins."""
        if not self.hot:
            return fact_df.join(
                F.broadcast(lookup_df) if self.broadcast else lookup_df, self.keys, how
            )
        # Hashing the values spreads rows from one partition, and the partition id spreads duplicate rows.
        # Both are stable across task retries.
        salted_df = self.hot.salted(fact_df, by=F.xxhash64("*", F.spark_partition_id()))
        return salted_df.join(
            self.hot.replicated(lookup_df), [*self.keys, "_salt"], how
        ).drop("_salt")


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join by broadcasting `lookup_df` if it is small, otherwise by salting hot keys to avoid skew.

    `like` is a DataFrame with the same hot keys that is cheaper to sample, such as `fact_df` before other joins.
    """
    if is_auto_broadcast(lookup_df):
        return fact_df.join(lookup_df, keys, how)
    return Lookup.choose(fact_df if like is None else like, lookup_df, keys).join(
        fact_df, lookup_df, how
    )


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join like `lookup_join` but skip the broadcast size check, for lookup tables that grow with the fact table."""
    return Lookup(keys, hot=find_hot_keys(fact_df, keys)).join(fact_df, lookup_df, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small but Spark would not auto-broadcast it. For joins without hot keys."""
    return F.broadcast(df) if not is_auto_broadcast(df) and fits_broadcast(df) else df
