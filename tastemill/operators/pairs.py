"""Pre-partitioned ratings for iterative jobs that alternate between users and items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import is_complete
from tastemill.operators.joins import Lookup
from tastemill.operators.sizes import task_count
from tastemill.operators.skew import HotKeys, find_hot_keys
from tastemill.settings import HOT_KEY_ROWS


def pair_totals(ratings: DataFrame) -> DataFrame:
    """Aggregate `n_ratings` and their `total` per user-item pair, so later steps process each pair once."""
    keys = [F.col(name).cast("bigint").alias(name) for name in ("userid", "itemid")]
    by_pair = ratings.filter(is_complete()).groupBy(keys)
    return by_pair.agg(
        F.count("*").alias("n_ratings"), F.sum("rating").cast("double").alias("total")
    )


class RatedPairs:
    """`rows` holds the `pair_totals`, partitioned and sorted by user. Cache it to keep that layout.

    User values are shuffled to match this partitioning and item values are broadcast if they fit, so an
    iteration need not shuffle the pairs. Users with too many distinct items for one task are salted.
    """

    def __init__(self, ratings: DataFrame):
        self._hot = find_hot_users(ratings.filter(is_complete()))
        self._keys = ["userid", "_salt"] if self._hot else ["userid"]
        self._n_partitions = task_count(ratings)
        self._by_item: Lookup | None = None
        totals = pair_totals(ratings)
        self.rows = self.by_user(
            self._hot.salted(totals, by=F.hash("itemid")) if self._hot else totals
        )

    def by_user(self, df: DataFrame) -> DataFrame:
        """Partition and sort pairs by user. Spark skips both steps if `df` already has this layout."""
        return df.repartition(self._n_partitions, *self._keys).sortWithinPartitions(
            self._keys
        )

    def with_users(self, user_values: DataFrame) -> DataFrame:
        """Inner join the pairs with `user_values` by user."""
        user_values = self._hot.replicated(user_values) if self._hot else user_values
        return self.rows.join(user_values.hint("merge"), self._keys)

    def with_items(self, item_values: DataFrame) -> DataFrame:
        """Inner join the pairs with `item_values`. The first table's size sets the join strategy for later calls."""
        self._by_item = self._by_item or Lookup.choose(
            self.rows, item_values, ["itemid"]
        )
        return self._by_item.join(self.rows, item_values)


def find_hot_users(ratings: DataFrame) -> HotKeys:
    """Return the hot users, or no keys if aggregating their repeated ratings removes the skew."""
    hot_keys = find_hot_keys(ratings, ["userid"])
    if hot_keys and ratings.filter(hot_keys.match).select(
        "itemid"
    ).distinct().count() > HOT_KEY_ROWS.of(ratings.sparkSession):
        return hot_keys
    return HotKeys(["userid"])
