"""Curated ratings, the stored model and its lists, on entries made up for the tests."""

import datetime
import math
import random

import numpy as np
import pytest

from reelrank.operators import similarity
from reelrank.plans import curation, jobs
from reelrank.plans.members import merge_member_export
from reelrank.sources.tables import TableStore, read_input

from helpers import bag, sf_dir

SMALL = sf_dir("sf0.001")


def test_outcomes_add_up_and_follow_their_order(spark, scratch_dir):
    day = datetime.datetime(2024, 1, 1)
    rows = [
        (None, 1, 5.0, "completed", day, 0), ("a", None, 5.0, "completed", day, 1), ("A", 1, 5.0, "completed", day, 2),
        ("a", 9, 5.0, "completed", day, 3), ("a", 1, 5.0, "completed", None, 4), ("a", 1, 6.9, " Completed", day, 5),
        ("a", 1, 4.0, "completed", day, 5 - 5), ("a", 2, 5.0, None, day, 7), ("b", 1, 0.9, "completed", day, 8), ("b", 2, None, "completed", day, 9),
    ]
    entries = spark.createDataFrame(rows, "user_name string, anime_id long, score double, status string, updated_at timestamp, row int")
    members = spark.createDataFrame([(3, "a"), (1, "a"), (2, "b")], "user_id int, user_name string")
    titles = spark.createDataFrame([(1,), (2,)], "anime_id long")
    store = TableStore(spark, f"{scratch_dir}/curated")
    for _ in range(2):
        kept = curation.curate_ratings(store, entries, members, titles, ["row"])
    assert [tuple(r)[:3] for r in kept.collect()] == [(1, 1, 6)]
    counts = {r.outcome: r.rows for r in store.read(curation.REPORT).collect()}
    assert counts == {"missing_key": 2, "unknown_member": 1, "unknown_title": 1, "superseded": 2, "not_completed": 1, "unscored": 2, "kept": 1}
    assert store.read(curation.REJECTS).count() == 9


def test_entries_are_shuffled_once_and_a_large_account_is_dealt_by_title(spark):
    """A third of the entries belong to one account, and each entry is repeated with a later time."""
    rows = [("bulk" if i % 3 == 0 else f"m{i % 50}", i % 90, 5.0, "completed", datetime.datetime(2024, 1, 1 + n), 2 * i + n) for i in range(900) for n in (0, 1)]
    entries = spark.createDataFrame(rows, "user_name string, anime_id long, score double, status string, updated_at timestamp, row int")
    members = spark.createDataFrame([(0, "bulk"), *((n + 1, f"m{n}") for n in range(50))], "user_id int, user_name string")
    titles = spark.createDataFrame([(t,) for t in range(80)], "anime_id long")
    routed = curation.entry_outcomes(entries, members, titles, ["row"])
    plan = routed._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(user_name" in plan and "Exchange hashpartitioning(anime_id" not in plan
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning(user_name" in line and "anime_id" in line]
    ids = {m.user_name: m.user_id for m in members.collect()}
    last = {r[:2]: r[4:] for r in sorted(rows, key=lambda r: r[4:])}
    want = [(ids[r[0]], r[1], "unknown_title" if r[1] >= 80 else "kept" if r[4:] == last[r[:2]] else "superseded") for r in rows]
    assert bag(routed.select("user_id", "anime_id", "outcome").collect()) == bag(want)


def test_member_ids_survive_any_sequence_of_exports(spark, scratch_dir):
    rng = random.Random(1)
    rows = [(f"m{rng.randrange(40)}", rng.choice([None, f"u{i}"]), f"d{i}", i) for i in range(120)]
    export = spark.createDataFrame(rows, "user_name string, user_url string, last_online_date string, row int").cache()
    tables = []
    for cut in (0, 30, 119):
        store = TableStore(spark, f"{scratch_dir}/members-{cut}")
        first = merge_member_export(store, export.where(f"row < {cut}"), ["row"]).collect()
        for _ in range(2):
            last = merge_member_export(store, export.where(f"row >= {cut}"), ["row"]).collect()
            ids = {r.user_name: r.user_id for r in last}
            assert all(ids[r.user_name] == r.user_id for r in first) and sorted(ids.values()) == list(range(len(ids)))
            tables.append(bag(last))
    assert all(t == tables[0] for t in tables)


def test_similar_titles_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity, "TITLES_AT_ONCE", 8)
    monkeypatch.setattr(similarity, "MEMBERS_AT_ONCE", 16)
    monkeypatch.setattr(similarity, "ROWS_PER_GROUP", 300)
    rng = random.Random(2)
    scores = {(m, t): float(rng.randint(1, 10)) for m in range(60) for t in range(30) if m == 0 or rng.random() < 0.3}
    rows = [(m, t * 10**10, s) for (m, t), s in scores.items()] * 2 + [(7, None, 3.0), (None, 10**10, 3.0)]
    got = similarity.similar_titles(spark.createDataFrame(rows, "user_id int, anime_id long, score double"), top=5).collect()
    own = {m: [s for (n, _), s in scores.items() if n == m] for m in range(60)}
    away = {(m, t): s - sum(own[m]) / len(own[m]) for (m, t), s in scores.items()}
    length = [math.sqrt(sum(away.get((m, t), 0) ** 2 for m in own)) for t in range(30)]
    for t in range(30):
        found = []
        for u in range(30):
            both = [m for m in own if (m, t) in away and (m, u) in away]
            if u != t and both:
                found.append((-round(sum(away[m, t] * away[m, u] for m in both) / length[t] / length[u], 6), u, len(both)))
        mine = sorted((r for r in got if r.anime_id == t * 10**10), key=lambda r: r["rank"])
        assert [(r.similar_id // 10**10, r.common_members) for r in mine] == [(u, n) for _, u, n in sorted(found)[:5]]
        assert all(abs(r.similarity + s) < 2e-6 for r, (s, _, _) in zip(mine, sorted(found)))


def test_run_with_one_fold_takes_the_first_setting(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/one-fold")
    rows = spark.createDataFrame([(1, 7, 5, 6), (1, 8, 5, 6)] * 3, "user_id int, anime_id long, score int, num_items long")
    store.replace(rows.select("user_id", "anime_id", "score"), "r")
    settings = jobs.I.LoadSettings(user_fields=None, item_fields=None, rating_fields=None, filter_params=None, rating_table="r")
    for filtered, want in ((rows, (1, 10, 0.05)), (rows.where("false"), (None, None, None))):
        store.replace(filtered, "r_filtered")
        found = jobs.recommender_run(spark, SMALL, store, settings).first()
        assert tuple(found)[:3] == want and found.test_rows is not None and found.scored_rows is not None


def test_published_lists_leave_out_what_a_member_has(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/published")
    rows = jobs.publish_recommendations(spark, SMALL, store).collect()
    ratings = store.read(curation.RATINGS).collect()
    names = {}
    for r in sorted(jobs.members(spark, SMALL).collect(), reverse=True):
        names[r.user_name] = r.user_id
    listed = {(names.get(r.user_name), r.anime_id) for r in read_input(spark, SMALL, "list_entries").select("user_name", "anime_id").collect()}
    counts = {}
    for r in ratings:
        counts[r.anime_id] = counts.get(r.anime_id, 0) + 1
    popular = sorted(counts, key=lambda t: (-counts[t], t))[:500]
    known = {r.user_id for r in ratings}
    own = {}
    for r in sorted(rows, key=lambda r: (r.user_id, r["rank"])):
        own.setdefault(r.user_id, []).append(r)
    for user in names.values():
        free, mine = [t for t in popular if (user, t) not in listed], own.get(user, [])
        assert [r["rank"] for r in mine] == list(range(1, min(10, len(free)) + 1)) and {r.anime_id for r in mine} <= set(free)
        assert {r.source for r in mine} <= {"model" if user in known else "popular"}
        if user in known:
            assert mine == sorted(mine, key=lambda r: (-r.prediction, r.anime_id))
        else:
            assert [r.anime_id for r in mine] == free[:10] and all(r.prediction is None for r in mine)
