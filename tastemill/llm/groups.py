"""Skew-resistant join of member rows to groups of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.settings import SHUFFLE_PARTITIONS


def join_members_to_groups(
    members: DataFrame, groups: DataFrame, key: str, unique_col: str
) -> DataFrame:
    """Inner join materialized `members` to `groups`, which has one row per `key`, using a salted key.

    The salt is derived from `unique_col`, which must be unique within a group, and has as many values as there
    are shuffle partitions. Each group is looked up once per salt value among its members, so no hot key
    detection is needed and a group's row is never replicated more times than it has members. This takes more
    shuffles than a plain join, so it is best suited to narrow rows.
    """
    n_salts = SHUFFLE_PARTITIONS.of(members.sparkSession)
    salted_members = members.withColumn(
        "_piece", F.pmod(F.xxhash64(unique_col), F.lit(n_salts))
    )
    salted_groups = salted_members.select(key, "_piece").distinct().join(groups, key)
    return salted_members.join(salted_groups, [key, "_piece"]).drop("_piece")
