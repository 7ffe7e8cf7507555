"""Delimited text, folder scans, SQL and database round trips on small files made here."""

import os
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T
from reelrank.sources.sql import run_sql
from reelrank.sources.tables import TableStore

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_sql_binds_parameters_and_types_empty_results(spark):
    spark.createDataFrame([("NA", 1), ("na", 2), (None, 3)], "user_name string, anime_id bigint").createOrReplaceTempView("entries_t")
    got = run_sql(spark, "SELECT * FROM entries_t WHERE user_name = :name", {"name": "NA"}).collect()
    assert [tuple(r) for r in got] == [("NA", 1)]
    empty = run_sql(spark, "SELECT * FROM entries_t WHERE user_name = :name", {"name": "nobody"})
    assert empty.count() == 0 and empty.schema.simpleString() == "struct<user_name:string,anime_id:bigint>"
    with pytest.raises(Exception):
        run_sql(spark, "SELECT missing_column FROM entries_t").collect()


def test_store_modes(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, f"store-{uuid.uuid4().hex}"))
    df = spark.createDataFrame([(1, 2), (1, 2), (3, 4)], "a int, b int")
    store.replace(df, "t")
    store.append(df, "t")
    with pytest.raises(AnalysisException):
        store.create(df, "t")
    assert store.read("t").count() == 6
    store.replace(df, "t")
    assert store.read("t").count() == 3


def test_readers_keep_the_old_table_until_a_reload_is_complete(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, f"store-{uuid.uuid4().hex}"))
    reader = store.replace(spark.range(5), "t")
    stopped = spark.range(0, 8, 1, 4).select(F.when(F.col("id") == 7, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.replace(stopped, "t")
    assert store.read("t").count() == 5
    assert store.replace(store.read("t").union(spark.range(1)), "t").count() == 6
    assert reader.count() == 5
    assert store.exists("t") and not store.exists("other")


def test_sql_file_runs_with_parameters(spark, scratch_dir):
    path = os.path.join(scratch_dir, f"q-{uuid.uuid4().hex}.sql")
    _write(path, "SELECT anime_id\nFROM entries_f\nWHERE user_name = :name\n")
    spark.createDataFrame([("NA", 1), ("x", 2)], "user_name string, anime_id bigint").createOrReplaceTempView("entries_f")
    from reelrank.sources.sql import run_sql_file

    assert [r.anime_id for r in run_sql_file(spark, path, {"name": "NA"}).collect()] == [1]


def test_store_query_result_is_a_named_table(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, f"sq-{uuid.uuid4().hex}"))
    spark.createDataFrame([(1, 5), (2, 7), (3, 9)], "anime_id bigint, score int").createOrReplaceTempView("scores_q")
    out = store.store_query("high_scores", "SELECT anime_id, score FROM scores_q WHERE score > :lo", {"lo": 6})
    assert out.schema.simpleString() == "struct<anime_id:bigint,score:int>"
    assert sorted(r.anime_id for r in spark.table("high_scores").collect()) == [2, 3]
    store.store_query("high_scores", "SELECT anime_id, score FROM scores_q WHERE score > :lo", {"lo": 8})
    assert [r.anime_id for r in spark.table("high_scores").collect()] == [3]
