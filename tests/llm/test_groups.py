from pyspark.sql import functions as F

from tastemill.llm.groups import join_members_to_groups
from tests.support import configured, largest_share, rows

SHUFFLE_JOIN_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_hot_key_join_matches_plain_join_without_partition_skew(spark):
    skewed_key = F.expr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 > 0 THEN id % 1000 END"
    )
    members = spark.range(6000).withColumn("key", skewed_key)
    groups = spark.range(900).selectExpr("id AS key", "-id AS tag")
    with configured(spark, SHUFFLE_JOIN_CONF):
        joined = join_members_to_groups(members, groups, "key", "id")
        assert rows(joined) == rows(members.join(groups, "key"))
        assert largest_share(joined, F.spark_partition_id()) < 0.1
