"""The history of list entries, merged from deliveries made up for the tests."""

import datetime

from pyspark.sql import functions as F

from reelrank.plans.history import merge_delivery
from reelrank.sources.tables import TableStore

from helpers import bag

DAY = datetime.datetime(2024, 1, 1)
ROWS = [
    ("a", 1, "planned", None, DAY, 0), ("a", 1, "completed", 7.0, DAY + datetime.timedelta(3), 1), ("b", 1, "completed", 5.0, DAY, 2),
    ("a", 1, "planned", None, DAY + datetime.timedelta(1), 3), ("a", 1, "dropped", 2.0, DAY + datetime.timedelta(2), 4),
    ("b", 1, "completed", 6.0, DAY, 5), (None, 1, "completed", 6.0, DAY, 6), ("b", 1, "completed", 6.0, DAY + datetime.timedelta(1), 7),
]
SCHEMA = "user_name string, anime_id long, status string, score double, updated_at timestamp, row int"


def test_a_delivery_is_added_without_writing_the_history_again(spark, scratch_dir):
    entries = spark.createDataFrame(ROWS, SCHEMA)
    whole = bag(merge_delivery(TableStore(spark, f"{scratch_dir}/history-whole"), entries, ["row"]).collect())
    assert len(whole) == 4
    store = TableStore(spark, f"{scratch_dir}/history-parts")
    merge_delivery(store, entries.where("row < 3"), ["row"])
    first = store.path("entry_moment")
    for _ in range(2):
        versions = merge_delivery(store, entries.where("row >= 3"), ["row"])
        assert bag(versions.collect()) == whole
    assert store.path("entry_moment") == first


def test_a_history_stored_without_delivery_numbers_is_continued(spark, scratch_dir):
    entries = spark.createDataFrame(ROWS, SCHEMA)
    store = TableStore(spark, f"{scratch_dir}/history-old")
    store.replace(entries.where("row < 3").drop("row"), "entry_moment")
    merged = merge_delivery(store, entries.where("row >= 3"), ["row"])
    assert merged.where(F.col("user_name") == "b").select("score").collect() == [(6.0,)]
    assert merged.count() == 4
