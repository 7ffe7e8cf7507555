"""Streaming jobs over arriving files: stop and restart lose and repeat nothing."""

import datetime
import os
import uuid

import pytest
from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.plans import ingest, jobs
from reelrank.sources.tables import TableStore
from reelrank.streaming import ratings as R

from helpers import sf_dir
from helpers import bag


@pytest.fixture(scope="module")
def arrivals(spark, scratch_dir):
    """list_entries of the smallest folder cut into three files in arrival order."""
    src = spark.read.schema(schemas.LIST_ENTRIES).parquet(os.path.join(sf_dir("sf0.001"), "list_entries.parquet"))
    pos = src.select("*", F.col("_metadata.row_index").alias("__row"))
    n = pos.count()
    staged = os.path.join(scratch_dir, f"arrivals-{uuid.uuid4().hex}")
    cuts = [0, n // 3, 2 * n // 3, n]
    for i in range(3):
        part = pos.where((F.col("__row") >= cuts[i]) & (F.col("__row") < cuts[i + 1])).orderBy("__row").drop("__row")
        part.coalesce(1).write.parquet(os.path.join(staged, f"batch{i}"))
    return staged


def _arrive(spark, staged, inbox, i):
    """Move arrival ``i`` into the watched folder as one file."""
    folder = os.path.join(staged, f"batch{i}")
    part = [f for f in os.listdir(folder) if f.startswith("part-")][0]
    os.makedirs(inbox, exist_ok=True)
    os.link(os.path.join(folder, part), os.path.join(inbox, f"entries-{i}.parquet"))


@pytest.fixture(scope="module")
def members(spark):
    scan = spark.read.schema(schemas.PROFILES).parquet(os.path.join(sf_dir("sf0.001"), "profiles.parquet"))
    return ingest.member_dimension(scan)


def _all_entries(spark, staged):
    return spark.read.schema(schemas.LIST_ENTRIES).parquet(*[os.path.join(staged, f"batch{i}") for i in range(3)])


def test_rating_facts_stream_restarts(spark, arrivals, members, scratch_dir):
    run = os.path.join(scratch_dir, f"facts-{uuid.uuid4().hex}")
    inbox, sink, ckpt = (os.path.join(run, p) for p in ("inbox", "table", "checkpoint"))
    _arrive(spark, arrivals, inbox, 0)
    R.run_to_end(R.rating_facts_stream(R.entry_stream(spark, inbox, 1), members, sink, ckpt))
    first = spark.read.parquet(sink).count()
    _arrive(spark, arrivals, inbox, 1)
    _arrive(spark, arrivals, inbox, 2)
    R.run_to_end(R.rating_facts_stream(R.entry_stream(spark, inbox, 1), members, sink, ckpt))
    R.run_to_end(R.rating_facts_stream(R.entry_stream(spark, inbox, 1), members, sink, ckpt))
    got = spark.read.schema(schemas.RATINGS).parquet(sink).collect()
    want = ingest.rating_facts(_all_entries(spark, arrivals), members).collect()
    assert 0 < first < len(want)
    assert bag(got) == bag(want)


@pytest.mark.parametrize(
    "build,keys,values",
    [
        (R.item_popularity_counts, ["anime_id"], ["popularity"]),
        (R.user_activity_counts, ["user_id"], ["n_completed"]),
    ],
)
def test_keyed_counts_restart(spark, arrivals, members, scratch_dir, build, keys, values):
    run = os.path.join(scratch_dir, f"keyed-{uuid.uuid4().hex}")
    inbox, log, ckpt = (os.path.join(run, p) for p in ("inbox", "log", "checkpoint"))
    for i in range(3):
        _arrive(spark, arrivals, inbox, i)
        R.run_to_end(R.keyed_counts_stream(build(R.entry_stream(spark, inbox, 1), members), log, ckpt))
    got = R.current_counts(spark, log, keys, values).collect()
    want = build(_all_entries(spark, arrivals), members).collect()
    assert bag(got) == bag(want)


def test_daily_counts_within_lateness_bounds(spark, arrivals, scratch_dir):
    run = os.path.join(scratch_dir, f"daily-{uuid.uuid4().hex}")
    inbox, log, ckpt = (os.path.join(run, p) for p in ("inbox", "log", "checkpoint"))
    for i in range(3):
        _arrive(spark, arrivals, inbox, i)
        R.run_to_end(R.keyed_counts_stream(R.daily_update_counts(R.entry_stream(spark, inbox, 1)), log, ckpt))
    got = {(r.day, r.status): r["count"] for r in R.current_counts(spark, log, ["day", "status"], ["count"]).collect()}
    # brute force over rows in arrival order
    rows = _all_entries(spark, arrivals).select("updated_at", "status").collect()
    latest = None
    on_time, every = {}, {}
    for r in rows:
        if r.updated_at is None:
            continue
        key = (r.updated_at.astimezone(datetime.timezone.utc).date() if r.updated_at.tzinfo else r.updated_at.date(), r.status)
        every[key] = every.get(key, 0) + 1
        if latest is None or r.updated_at > latest - datetime.timedelta(days=3):
            on_time[key] = on_time.get(key, 0) + 1
        latest = r.updated_at if latest is None else max(latest, r.updated_at)
    for key, n in every.items():
        assert on_time.get(key, 0) <= got.get(key, 0) <= n
    assert set(got) <= set(every)


def test_jobs_go_on_where_they_stopped(spark, arrivals, scratch_dir):
    """Each call takes up only what arrived since the last one, also after a stop between batches."""
    data = os.path.join(scratch_dir, f"data-{uuid.uuid4().hex}")
    inbox = os.path.join(data, "list_entries.parquet")
    os.makedirs(data)
    os.symlink(os.path.join(sf_dir("sf0.001"), "profiles.parquet"), os.path.join(data, "profiles.parquet"))
    _arrive(spark, arrivals, inbox, 0)
    _arrive(spark, arrivals, inbox, 1)

    def store():
        return TableStore(spark, os.path.join(data, "store"))

    # One file a batch, stopped after the first.
    entries, run = jobs._entries_stream(spark, data, store(), "rating_facts", 1)
    table, progress = os.path.join(run, "table"), os.path.join(run, "checkpoint")
    query = R.rating_facts_stream(entries, jobs.members(spark, data), table, progress, available_now=False)
    while not query.recentProgress:
        query.awaitTermination(1)
    query.stop()
    _arrive(spark, arrivals, inbox, 2)
    want = bag(jobs.facts(spark, data).collect())
    assert 0 < spark.read.parquet(table).count() < len(want)
    for _ in range(2):
        assert bag(jobs.stream_rating_facts(spark, data, store(), 1).collect()) == want
