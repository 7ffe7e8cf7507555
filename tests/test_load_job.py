"""The load job: reruns replace tables, stages can be skipped, settings come from the session."""

import os
import uuid

from reelrank.plans import ingest, jobs
from reelrank.sources.tables import TableStore, read_input

from helpers import sf_dir
from helpers import bag

SMALL = sf_dir("sf0.001")


def _tables(store, s):
    return {t: bag(store.read(t).collect()) for t in (s.user_table, s.item_table, s.rating_table, s.filtered_table)}


def test_rerun_leaves_tables_as_after_one_run(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, f"etl-{uuid.uuid4().hex}"))
    s = ingest.LoadSettings(filter_params={"sample_percent": 50.0, "top_popular": 50, "min_items": 5, "max_items": 100})
    first = ingest.etl_main(spark, SMALL, store, s).count()
    once = _tables(store, s)
    ingest.etl_main(spark, SMALL, store, s)
    assert _tables(store, s) == once
    assert len(once[s.filtered_table]) == first > 0
    assert once[s.rating_table] == bag(jobs.facts(spark, SMALL).collect())


def test_skipped_member_stage_uses_stored_members(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, f"etl-{uuid.uuid4().hex}"))
    full = ingest.LoadSettings(filter_params=None)
    assert ingest.etl_main(spark, SMALL, store, full) is None
    ratings = bag(store.read(full.rating_table).collect())
    partial = ingest.LoadSettings(user_fields=None, item_fields=(), filter_params={"sample_percent": 100.0, "top_popular": 20, "min_items": 1, "max_items": 10_000})
    out = ingest.etl_main(spark, SMALL, store, partial)
    assert bag(store.read(full.rating_table).collect()) == ratings
    assert out.count() > 0


def test_settings_from_session_conf(spark):
    keys = {
        "spark.reelrank.top_popular": "7",
        "spark.reelrank.sample_percent": "2.5",
        "spark.reelrank.user_fields": "",
        "spark.reelrank.rating_table": "r",
    }
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        s = ingest.LoadSettings.from_conf(spark)
        assert s.filter_params == {"sample_percent": 2.5, "top_popular": 7, "min_items": 5, "max_items": 100}
        assert s.user_fields is None and s.item_fields == ingest.ITEM_FIELDS and s.rating_table == "r"
        spark.conf.set("spark.reelrank.do_filter", "no")
        assert ingest.LoadSettings.from_conf(spark).filter_params is None
    finally:
        for k in list(keys) + ["spark.reelrank.do_filter"]:
            spark.conf.unset(k)


def test_bulk_append_equals_one_load(spark, scratch_dir):
    entries = read_input(spark, SMALL, "list_entries")
    shards = [entries.where(f"pmod(hash(anime_id, user_name, score, status), 3) = {i}") for i in range(3)]
    store = TableStore(spark, os.path.join(scratch_dir, f"bulk-{uuid.uuid4().hex}"))
    for _ in range(2):
        got = ingest.bulk_append(shards, jobs.members(spark, SMALL), store, "rating")
    assert got.schema.simpleString() == "struct<user_id:int,anime_id:bigint,score:int>"
    assert bag(got.collect()) == bag(jobs.facts(spark, SMALL).collect())


def test_load_job_from_text_files(spark, scratch_dir):
    """The user, title and shard files of a data folder (made up here) load like the Parquet job."""
    data = os.path.join(scratch_dir, f"text-{uuid.uuid4().hex}")
    os.makedirs(data)

    def put(name, text):
        with open(os.path.join(data, name), "w", encoding="utf-8") as f:
            f.write(text)

    put("user.csv", "user_id\tuser_url\tlast_online_date\ncarol\tu/carol\t2022\nalice\tu/alice\t\nNA\tu/NA\tNow\n")
    put("anime.csv", "anime_id\tanime_url\ttitle\tmain_pic\tmembers\n10\ta/10\tTen\tp\t5\n20\ta/20\t\tp\t6\n")
    put("user_anime000.csv", "user_id\tanime_id\tscore\tstatus\ncarol\t10\t8.0\tcompleted\nalice\t10\t\tcompleted\nNA\t20\t6.9\tcompleted\n")
    put("user_anime001.csv", "status\tuser_id\tanime_id\tscore\ncompleted\tdave\t20\t3\nwatching\tcarol\t20\t9\n")
    put("notes.csv", "user_id\nzed\n")
    store = TableStore(spark, os.path.join(data, "store"))
    s = ingest.LoadSettings(filter_params=None)
    assert ingest.etl_from_text(spark, data, store, s, name_col="user_id") is None
    assert sorted(map(tuple, store.read("member").collect())) == [(0, "carol", "u/carol"), (1, "alice", "u/alice"), (2, "NA", "u/NA")]
    assert sorted(map(tuple, store.read("title").collect())) == [(10, "a/10", "Ten", "p"), (20, "a/20", None, "p")]
    got = sorted(map(tuple, store.read("rating").collect()), key=str)
    assert got == sorted([(0, 10, 8), (2, 20, 6), (None, 20, 3)], key=str)


def test_text_load_with_chosen_columns(spark, scratch_dir):
    """Settings name the columns as the files' headers do (made-up rows); an entry that lacks a
    loaded column is left out, and a second run changes nothing."""
    data = os.path.join(scratch_dir, f"text-{uuid.uuid4().hex}")
    os.makedirs(data)
    files = {
        "user.csv": "who\tplace\tuser_url\ncarol\tRome\tu/carol\nalice\t\tu/alice\n",
        "anime.csv": "media_type\titem\ttitle\nTV\t10\tTen\n",
        "user_anime0.csv": "who\titem\tstars\tstatus\tnotes\n"
        "carol\t10\t8.7\tcompleted\tgood\ncarol\t10\t5\tcompleted\t\nalice\t10\t4\tcompleted\t\"\"\nalice\t10\t9\tdropped\tx\n",
    }
    for name, text in files.items():
        with open(os.path.join(data, name), "w", encoding="utf-8") as f:
            f.write(text)
    store = TableStore(spark, os.path.join(data, "store"))
    s = ingest.LoadSettings(
        user_fields=("who", "place"), item_fields=("item", "title"), rating_fields=("who", "item", "stars", "status", "notes"),
        filter_params=None, user_col="who", item_col="item", rating_col="stars",
    )
    for _ in range(2):
        ingest.etl_from_text(spark, data, store, s, name_col="who")
        assert store.read("member").columns == ["who", "user_name", "place"]
        assert list(map(tuple, store.read("title").collect())) == [(10, "Ten")]
        assert [r.asDict() for r in store.read("rating").collect()] == [{"who": 0, "item": 10, "stars": 8}]


def test_parquet_load_with_chosen_columns(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, f"etl-{uuid.uuid4().hex}"))
    s = ingest.LoadSettings(user_fields=("user_name", "location"), rating_fields=(*ingest.RATING_FIELDS, "notes"), filter_params=None)
    ingest.etl_main(spark, SMALL, store, s)
    assert store.read("member").columns == ["user_id", "user_name", "location"]
    noted = read_input(spark, SMALL, "list_entries").where("notes IS NOT NULL")
    assert bag(store.read("rating").collect()) == bag(ingest.rating_facts(noted, jobs.members(spark, SMALL)).collect())
