"""Balanced joins: hot keys are spread over tasks, and the result equals the plain join."""

import pytest
from pyspark.sql import functions as F

from reelrank.operators.skew import balanced_join, key_salts

from helpers import bag


@pytest.fixture(scope="module")
def skewed(spark):
    # 40 percent of the rows belong to one made-up bulk account; some names are null.
    rows = spark.range(30_000).select(
        F.when(F.col("id") % 5 < 2, F.lit("bulk_account"))
        .when(F.col("id") % 97 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("m"), (F.col("id") % 499).cast("string")))
        .alias("user_name"),
        (F.col("id") % 300).alias("anime_id"),
    )
    names = spark.range(0, 520).select(F.concat(F.lit("m"), F.col("id").cast("string")).alias("user_name"))
    members = names.unionByName(spark.createDataFrame([("bulk_account",), ("m3",)], "user_name string")).select(
        "user_name", F.abs(F.hash("user_name", F.monotonically_increasing_id())).alias("user_id")
    )
    return rows, members


def test_only_the_bulk_account_is_spread(skewed):
    rows, _ = skewed
    assert [tuple(r) for r in key_salts(rows, "user_name", 8).collect()] == [("bulk_account", 4)]
    assert key_salts(rows.where("false"), "user_name", 8).count() == 0


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_equals_plain_join(skewed, how):
    rows, members = skewed
    members = members.cache()
    got = balanced_join(rows, members, ["user_name"], how, "user_name")
    want = rows.join(members, ["user_name"], how)
    assert got.columns == want.columns
    assert bag(got.collect()) == bag(want.collect())


def test_rows_of_the_bulk_account_fall_in_several_tasks(spark, skewed):
    rows, members = skewed
    wide = rows.withColumn("place", F.monotonically_increasing_id())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = balanced_join(wide, members, ["user_name"], "inner", "user_name").withColumn("task", F.spark_partition_id())
        sizes = [r["count"] for r in got.where("user_name = 'bulk_account'").groupBy("task").count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) > 1 and sum(sizes) == 12_000
