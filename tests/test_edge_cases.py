"""Empty, tiny and awkward inputs: renamed columns, quoted line breaks, other time zones."""

import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from reelrank.functions.columns import utc_text
from reelrank.operators import profile
from reelrank.plans import ingest, jobs
from reelrank.sources.tables import TableStore

from helpers import sf_dir


def test_utc_text_in_a_zone_with_a_repeated_hour(spark):
    rows = spark.createDataFrame([(1699165800_000123,)], "us long").select(F.timestamp_micros("us").alias("t"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows.select(utc_text("t")).first()[0] == "2023-11-05 06:30:00.000123"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_summary_of_no_rows_has_every_statistic(spark):
    rows = profile.numeric_summary(spark.createDataFrame([], "x double, y int"), ["x", "y"]).collect()
    assert [r.statistic for r in rows] == list(profile.SUMMARY_STATS)
    assert rows[0].x == 0 and rows[1].x is None


def test_scores_of_zero_do_not_enter_a_title_mean(spark):
    ratings = spark.createDataFrame([(1, 5, 0), (2, 5, 8), (3, 6, 0)], "user_id int, anime_id long, score int")
    titles = spark.createDataFrame([(5, "Five")], "anime_id long, title string")
    got = {r.anime_id: tuple(r)[1:] for r in profile.title_score_summary(ratings, titles).collect()}
    assert got == {5: ("Five", 2, 2, 1, 8.0), 6: (None, 1, 1, 0, None)}


@pytest.mark.parametrize("least,most", [(5, 10_000), (10**6, 10**7)])
def test_whole_run_with_renamed_columns(spark, scratch_dir, least, most):
    store = TableStore(spark, os.path.join(scratch_dir, f"run-{uuid.uuid4().hex}"))
    params = {"sample_percent": 100.0, "top_popular": 20, "min_items": least, "max_items": most}
    s = ingest.LoadSettings(item_col="item_id", rating_col="stars", filter_params=params)
    row = jobs.recommender_run(spark, sf_dir("sf0.001"), store, s).collect()
    assert len(row) == 1
    assert (row[0].test_rows > 0) == (least == 5)
    assert store.read("rating").columns == ["user_id", "item_id", "stars"]
    assert store.read("title").columns[0] == "item_id"
