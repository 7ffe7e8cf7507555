"""Small hand-made cases for the load, filter, split and index semantics."""

import os

import pytest
from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.functions.columns import clamp, genre_tags, holdout_size, rmse
from reelrank.operators import holdout as H
from reelrank.operators import profile as P
from reelrank.operators import selection as S
from reelrank.plans import ingest


@pytest.fixture(scope="module")
def profiles_scan(spark, scratch_dir):
    # Member profiles made up for the test; 'NA' is a member's name, not a missing value.
    rows = [
        ("carol", "u/carol", "2022-03-01", None, None, None, "2020-01-01", 10.0),
        ("alice", "u/alice", "2022-03-03", None, None, None, "2020-01-01", 2.0),
        ("bob", "u/bob", None, None, None, None, "2020-01-01", 3.0),
        ("NA", "u/NA", "2022-03-02", None, None, None, "2020-01-01", 1.0),
    ]
    path = os.path.join(scratch_dir, "golden_profiles.parquet")
    spark.createDataFrame(rows, schemas.PROFILES).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.PROFILES).parquet(path)


def test_member_ids_follow_file_order(profiles_scan):
    got = ingest.member_dimension(profiles_scan).orderBy("user_id").collect()
    assert [(r.user_id, r.user_name) for r in got] == [(0, "carol"), (1, "alice"), (2, "bob"), (3, "NA")]


def test_member_ids_are_contiguous_across_files(spark, scratch_dir):
    path = os.path.join(scratch_dir, "multi_profiles.parquet")
    df = spark.range(0, 1000).select(F.concat(F.lit("m"), F.col("id").cast("string")).alias("user_name"))
    for c in schemas.PROFILES.names[1:]:
        df = df.withColumn(c, F.lit(None).cast(schemas.PROFILES[c].dataType))
    df.repartition(7).write.mode("overwrite").parquet(path)
    scan = spark.read.schema(schemas.PROFILES).parquet(path)
    assert len(scan.inputFiles()) > 1
    ids = ingest.member_dimension(scan)
    stats = ids.agg(F.min("user_id"), F.max("user_id"), F.count_distinct("user_id"), F.count(F.lit(1))).first()
    assert tuple(stats) == (0, 999, 1000, 1000)
    # file order: files by path, rows by position in the file
    files = sorted(scan.inputFiles())
    first_file = spark.read.parquet(files[0]).collect()
    got = ids.orderBy("user_id").limit(len(first_file)).collect()
    assert [r.user_name for r in got] == [r.user_name for r in first_file]


def test_recent_users_and_summary(profiles_scan):
    members = ingest.member_dimension(profiles_scan, keep_all=True)
    recent = P.recent_users(members).collect()
    assert [r.user_name for r in recent] == ["alice", "NA", "carol", "bob"]
    summary = {r.statistic: r.days_watched for r in P.numeric_summary(members, ["days_watched"]).collect()}
    assert summary["count"] == 4 and summary["mean"] == 4
    assert summary["std"] == pytest.approx(4.082483, abs=1e-6)
    assert (summary["min"], summary["25%"], summary["50%"], summary["75%"], summary["max"]) == (1, 1.75, 2.5, 4.75, 10)


def test_rating_facts_cleaning(spark, profiles_scan):
    members = ingest.member_dimension(profiles_scan)
    # List entries made up for the test, with the dirty variants the load must drop.
    entries = spark.createDataFrame(
        [
            ("carol", 10, 8.0, "completed"),
            ("alice", 10, None, "completed"),
            ("alice", 20, 9.0, "watching"),
            ("bob", 10, 6.9, "completed"),
            ("bob", 10, 5.0, "completed"),
            ("bob", 20, 4.0, "Completed"),
            ("bob", 20, 4.0, " completed"),
            ("dave", 30, 3.0, "completed"),
            ("NA", 30, 2.0, "completed"),
            ("bob ", 30, 2.0, "completed"),
            (None, 30, 2.0, "completed"),
        ],
        "user_name string, anime_id bigint, score double, status string",
    )
    got = sorted(ingest.rating_facts(entries, members).collect(), key=lambda r: (r.user_id is None, r.user_id or 0, r.score))
    assert [tuple(r) for r in got] == [(0, 10, 8), (2, 10, 5), (2, 10, 6), (3, 30, 2), (None, 30, 2), (None, 30, 3)]


@pytest.fixture(scope="module")
def small_ratings(spark):
    items = {1: [1, 2, 3, 4, 5, 6], 2: [1, 2, 3, 4, 5, 5], 3: [1, 2, 3, 4], 4: [1, 2, 7]}
    rows = [(u, i, (u + i) % 10 + 1) for u, its in items.items() for i in its]
    return spark.createDataFrame(rows, "user_id int, anime_id bigint, score int")


def test_activity_quartiles(small_ratings):
    q = P.activity_quartiles(small_ratings).first()
    assert (q.p25, q.p50, q.p75) == (3.75, 5.0, 6.0)


def test_filter_tie_break_and_band(small_ratings):
    top = S.top_items(S.item_popularity(small_ratings), 6).collect()
    assert 6 in [r.anime_id for r in top] and 7 not in [r.anime_id for r in top]
    kept = S.filter_ratings(small_ratings, top_popular=6, min_items=5, max_items=10_000)
    assert kept.count() == 12
    assert {r.user_id for r in kept.collect()} == {1, 2}


def test_split_keeps_ties_together(small_ratings):
    kept = S.filter_ratings(small_ratings, top_popular=6, min_items=5, max_items=10_000)
    split = H.holdout_split(kept)
    test = sorted((r.user_id, r.anime_id) for r in split.where("split = 'test'").collect())
    assert test == [(1, 6), (2, 5), (2, 5)]
    ranks = H.item_rank_within_user(kept.select("user_id", "anime_id", "score")).where("user_id = 2").collect()
    assert sorted(r.item_rank for r in ranks) == [1, 1, 3, 4, 5, 6]


def test_dense_index_order(small_ratings):
    kept = S.filter_ratings(small_ratings, top_popular=6, min_items=5, max_items=10_000)
    enc = H.id_encoding(kept).where("role = 'item'").orderBy("idx").collect()
    assert [r.id for r in enc] == [5, 1, 2, 3, 4, 6]


def test_index_ties_sort_as_text(spark):
    ids = spark.createDataFrame([(2,), (10,), (7,), (7,), (None,)], "user_id int").withColumn("anime_id", F.lit(1).cast("bigint"))
    enc = H.id_encoding(ids).where("role = 'user'").orderBy("idx").collect()
    assert [(r.id, r.idx) for r in enc] == [(7, 0), (10, 1), (2, 2)]
    indexed = H.index_ids(ids, H.id_encoding(ids), "user", "user_id", "user_index").collect()
    assert {(r.user_id, r.user_index) for r in indexed} == {(7, 0), (10, 1), (2, 2), (None, 3)}


def test_clamp_rmse_and_holdout_size(spark):
    df = spark.createDataFrame([(1, -0.5), (10, 12.0), (5, 7.0), (8, 6.0)], "score int, prediction double")
    r = df.agg(rmse("score", clamp("prediction", 1, 10)).alias("c"), rmse("score", "prediction").alias("u")).first()
    assert r.c == pytest.approx(1.414214, abs=1e-6) and r.u == pytest.approx(1.887459, abs=1e-6)
    assert spark.range(1).select(clamp(F.lit(None).cast("double"), 1, 10).alias("x")).first().x is None
    sizes = spark.createDataFrame([(4, 0.2), (5, 0.2), (100, 0.29)], "n bigint, r double").collect()
    got = [spark.range(1).select(holdout_size(F.lit(n), ratio).alias("k")).first().k for n, ratio in sizes]
    assert got == [0, 1, 28]


def test_genre_tags_exact_split(spark):
    listing = spark.createDataFrame(
        [(1, "Action, Comedy"), (2, "Comedy"), (3, None), (4, "Drama,Action"), (5, "Comedy , x")],
        "anime_id bigint, genre string",
    )
    vocab = {r.tag for r in P.genre_vocabulary(listing).collect()}
    assert vocab == {"Action", "Comedy", "NONE", "Drama,Action", "Comedy ", "x"}
    rows = P.genre_tag_rows(listing).where("anime_id = 1").orderBy("pos").collect()
    assert [(r.pos, r.tag) for r in rows] == [(1, "Action"), (2, "Comedy")]
    assert spark.range(1).select(genre_tags(F.lit("a.b, c")).alias("t")).first().t == ["a.b", "c"]


def test_user_sample_hash_is_repeatable(spark, small_ratings):
    a = S.user_sample(small_ratings, 50.0).collect()
    b = S.user_sample(small_ratings.repartition(3), 50.0).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    users = {r.user_id for r in a}
    for u in users:
        assert small_ratings.where(F.col("user_id") == u).count() == len([r for r in a if r.user_id == u])


def test_results_do_not_depend_on_partitioning(spark, small_ratings):
    one = H.holdout_split(S.filter_ratings(small_ratings.coalesce(1), top_popular=6)).collect()
    many = H.holdout_split(S.filter_ratings(small_ratings.repartition(5), top_popular=6)).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_member_ids_from_split_text_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "text_profiles")
    os.makedirs(folder, exist_ok=True)
    # Member names made up for the test; 'NA' is a real name, not a missing value.
    files = {"b.tsv": ["carol", "alice"], "a.tsv": ["zed", "NA", "bob"] + [f"m{i}" for i in range(40)]}
    for name, users in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("user_name\tuser_url\n" + "".join(f"{u}\tu/{u}\n" for u in users))
    schema = schemas.PROFILES.__class__([schemas.PROFILES["user_name"], schemas.PROFILES["user_url"]])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        got = ingest.member_dimension_from_text(spark, folder, schema).orderBy("user_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = files["a.tsv"] + files["b.tsv"]
    assert [(r.user_id, r.user_name) for r in got] == list(enumerate(expected))
