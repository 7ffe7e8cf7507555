"""Running totals, activity summaries, sessions and unique entries, on entries made up for the tests."""

import datetime
import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.operators import reports, running, timelines
from reelrank.plans import jobs
from reelrank.sources.tables import TableStore, read_input

from helpers import bag, duck_for, sf_dir

START = datetime.datetime(2024, 1, 1)
SMALL = sf_dir("sf0.001")


def test_running_totals_over_a_key_with_most_rows(spark):
    rng = random.Random(3)
    rows = {(rng.choice([1, 1, 1, 1, 2, 3]), rng.randrange(5000)) for _ in range(3000)}
    rows = sorted((k, t, rng.choice([None, rng.randrange(100)])) for k, t in rows)
    df = spark.createDataFrame(rows, "k int, t int, v int")
    for own in (False, True):
        got = running.running(df, "k", "t", {"total": F.col("v")}, {"top": F.col("v")}, own).collect()
        want, seen = [], defaultdict(list)
        for k, t, v in rows:
            before = [x for x in seen[k] + [v] * own if x is not None]
            want.append((k, t, v, sum(before), max(before, default=None)))
            seen[k].append(v)
        assert bag(got) == bag(want)


def test_features_send_entries_on_few_times(spark):
    rows = [(f"m{i % 40}" if i % 3 else "bulk", i % 50, float(i % 11), "completed", 1, START + datetime.timedelta(minutes=i // 2), None) for i in range(2000)]
    features = timelines.point_in_time_features(spark.createDataFrame(rows, schemas.LIST_ENTRIES))
    plan = features._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 2
    seen = defaultdict(list)
    for r in rows:
        seen[r[0]].append((r[5], r[2] >= 1))
    for r in features.collect():
        assert r.member_ratings == sum(rated for at, rated in seen[r.user_name] if at < r.updated_at)


def test_later_entries_change_no_earlier_feature(spark):
    entries = read_input(spark, SMALL, "list_entries")
    cut = datetime.datetime(2024, 3, 1)
    all_rows = timelines.point_in_time_features(entries).where(F.col("updated_at") < cut).collect()
    assert bag(all_rows) == bag(timelines.point_in_time_features(entries.where(F.col("updated_at") < cut)).collect())


def test_active_members_of_ranges_never_asked_before(spark):
    entries = read_input(spark, SMALL, "list_entries")
    days = duck_for(SMALL).sql("SELECT DISTINCT CAST(updated_at AS DATE), user_name FROM list_entries WHERE updated_at IS NOT NULL AND user_name IS NOT NULL").fetchall()
    found = reports.active_members(reports.daily_summaries(entries.union(entries)), (1, 7, 28, 90)).collect()
    first, last = min(d for d, _ in days), max(d for d, _ in days)
    assert len(found) == 4 * ((last - first).days + 1)
    for r in found:
        exact = len({u for d, u in days if 0 <= (r.day - d).days < r.days})
        assert abs(r.members - exact) <= max(1, 0.05 * exact)
    assert reports.active_members(reports.daily_summaries(entries.limit(0))).count() == 0


def deliver(spark, folder, number, rows):
    """One more file of list entries, later than the ones before."""
    path = f"{folder}/list_entries.parquet"
    spark.createDataFrame(rows, schemas.LIST_ENTRIES).coalesce(1).write.mode("append").parquet(path)
    for name in os.listdir(path):
        if name.startswith("part-") and os.path.getmtime(f"{path}/{name}") > 1e9:
            os.utime(f"{path}/{name}", (number + 1, number + 1))


def entry(name, hours, status="completed", title=1):
    return name, title, 5.0, status, 1, None if hours is None else START + datetime.timedelta(hours=hours), None


def test_late_entries_join_sessions(spark, scratch_dir):
    folder, store = f"{scratch_dir}/sessions", TableStore(spark, f"{scratch_dir}/sessions-store")
    deliver(spark, folder, 0, [entry("a", 0), entry("a", 24, "dropped"), entry("a", 70), entry("b", 5), entry(None, 5), entry("a", None)])
    assert jobs.stream_member_sessions(spark, folder, store).count() == 3
    deliver(spark, folder, 1, [entry("a", 47), entry("b", 29.001)])
    for _ in range(2):  # the second call finds nothing new
        got = jobs.stream_member_sessions(spark, folder, store).collect()
        hours = sorted((r.user_name, (r.session_start - START).total_seconds() / 3600, r.entries, r.completed) for r in got)
        assert [(n, round(h, 3), e, c) for n, h, e, c in hours] == [("a", 0, 4, 3), ("b", 5, 1, 1), ("b", 29.001, 1, 1)]


def test_redelivered_entries_pass_once(spark, scratch_dir):
    folder, store = f"{scratch_dir}/unique", TableStore(spark, f"{scratch_dir}/unique-store")
    day = 24
    first = [entry("a", 0), entry("a", 0), entry("b", 20 * day), entry(None, 20 * day), entry("a", None)]
    deliver(spark, folder, 0, first)
    assert jobs.stream_unique_entries(spark, folder, store, 1).count() == 3
    # A copy in time, a copy too late to check, a new late entry, and a changed one.
    deliver(spark, folder, 1, [entry("b", 20 * day), entry("a", 0), entry("c", 7 * day), entry("b", 20 * day, "dropped"), entry(None, 20 * day)])
    deliver(spark, folder, 2, [entry("c", 7 * day), entry("b", 20 * day, "dropped")])
    for _ in range(2):
        got = jobs.stream_unique_entries(spark, folder, store, 1).collect()
        want = [entry("a", 0), entry("b", 20 * day), entry(None, 20 * day), entry("c", 7 * day), entry("b", 20 * day, "dropped")]
        assert bag(got) == bag(want)


def test_later_files_win_and_places_are_numbers(spark, scratch_dir):
    folder = f"{scratch_dir}/places"
    path = f"{folder}/list_entries.parquet"
    for number, status in enumerate(["dropped", "completed", "on_hold"]):
        rows = spark.createDataFrame([entry("b", 1, "watching"), entry("a", 0, status)], schemas.LIST_ENTRIES)
        rows.coalesce(1).write.parquet(f"{path}/part={number}")
    placed = jobs.placed_entries(spark, folder)
    assert [placed.schema[c].dataType.typeName() for c in jobs.POSITION] == ["long"]
    assert sorted(r["__place"] for r in placed.collect()) == list(range(6))
    latest = {r.user_name: (r.status, r.versions) for r in jobs.latest_list_state(spark, folder).collect()}
    assert latest == {"a": ("on_hold", 3), "b": ("watching", 3)}


def test_cube_groups_members_before_they_multiply(spark):
    """One member with most of the ratings, against a count in plain Python."""
    rows = [(f"m{i % 30}" if i % 3 == 0 else "bulk", i % 7, float(i % 11), "completed", 1, START + datetime.timedelta(days=i % 60), None) for i in range(900)]
    titles = [(t, f"u{t}", f"t{t}", None, "tv" if t % 2 else None, 1, None) for t in range(6)]
    genres = {0: "a, b", 1: "a", 2: None, 3: "b, c", 6: "a, c"}
    listing = [(t, f"t{t}", None, None, None, 1, genre, None, None) for t, genre in genres.items()]
    tables = [spark.createDataFrame(*t) for t in ((rows, schemas.LIST_ENTRIES), (titles, schemas.TITLES), (listing, schemas.TITLE_LISTING))]
    cube = reports.rating_cube(*tables)
    assert "Expand" not in cube._jdf.queryExecution().optimizedPlan().toString()
    want = defaultdict(list)
    for name, title, score, _, _, at, _ in rows:
        kind, month = "tv" if title in (1, 3, 5) else None, at.date().replace(day=1)
        tags = [(True, tag) for tag in (genres[title] or "NONE").split(", ")] if title in genres else []
        for by_tag, tag in [(False, None), *tags]:
            for by_type in (False, True):
                for by_month in (False, True):
                    group = by_type, by_tag, by_month, kind if by_type else None, tag, month if by_month else None
                    want[group].append((name, score))
    scored = {g: [s for _, s in v if s] for g, v in want.items()}
    assert bag(cube.collect()) == bag((*g, len(v), len({n for n, _ in v}), sum(scored[g]) / len(scored[g])) for g, v in want.items())
