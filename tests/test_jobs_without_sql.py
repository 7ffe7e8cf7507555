"""Jobs whose results SQL cannot state exactly, checked against brute force and their laws."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.functions.columns import clamp
from reelrank.plans import jobs
from reelrank.plans import model as M
from reelrank.sources.tables import read_input

from helpers import sf_dir

SMALL = sf_dir("sf0.001")


def test_row_sample_is_a_sub_bag_of_the_right_size(spark):
    facts = jobs.facts(spark, sf_dir("sf0.01"))
    n = facts.count()
    got = jobs.row_sample(spark, sf_dir("sf0.01")).collect()
    p = 0.01
    assert abs(len(got) - p * n) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    have = {}
    for r in facts.collect():
        have[tuple(r)] = have.get(tuple(r), 0) + 1
    for r in got:
        have[tuple(r)] -= 1
    assert min(have.values()) >= 0
    again = jobs.row_sample(spark, sf_dir("sf0.01")).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, got), key=str)


@pytest.fixture(scope="module")
def tuned(spark):
    cvm, train, test = jobs._tuned(spark, SMALL)
    return cvm, train, test


def test_train_evaluate_agrees_with_scored_pairs(spark, tuned):
    cvm, train, test = tuned
    report = jobs._report(cvm, test).first()
    assert (report.best_rank, report.best_max_iter, report.best_reg_param) in {
        (r, 10, g) for r in (1, 5, 10) for g in (0.05, 0.1)
    }
    pairs = M.scored_pairs(cvm.bestModel, test)
    rows = pairs.collect()
    assert report.test_rows == test.count() and report.scored_rows == len(rows)
    assert all(r.prediction is not None and r.prediction >= 0 for r in rows)
    again = pairs.agg(F.sqrt(F.avg((F.col("score") - clamp("prediction", 1, 10)) ** 2))).first()[0]
    assert report.test_rmse == pytest.approx(again, rel=1e-9)
    seen_u = {r.user_id for r in train.select("user_id").distinct().collect()}
    seen_i = {r.anime_id for r in train.select("anime_id").distinct().collect()}
    expected = sorted((r.user_id, r.anime_id, r.score) for r in test.collect() if r.user_id in seen_u and r.anime_id in seen_i)
    assert sorted((r.user_id, r.anime_id, r.score) for r in rows) == expected


def test_cv_report_and_recommendations(spark, tuned):
    cvm, train, _ = tuned
    rep = M.cv_report(cvm).collect()
    assert len(rep) == 6 and sum(r.is_best for r in rep) == 1
    best = [r for r in rep if r.is_best][0]
    assert best.mean_rmse == min(r.mean_rmse for r in rep)
    recs = M.top_n_for_members(cvm.bestModel, train, 10).collect()
    users = {r.user_id for r in train.select("user_id").distinct().collect()}
    rated = {(r.user_id, r.anime_id) for r in train.select("user_id", "anime_id").collect()}
    assert {r.user_id for r in recs} <= users
    assert all((r.user_id, r.anime_id) not in rated for r in recs)
    factors = {("user", r.idx): np.array(r.features) for r in M.factor_rows(cvm.bestModel).collect() if r.kind == "user"}
    factors.update({("item", r.idx): np.array(r.features) for r in M.factor_rows(cvm.bestModel).collect() if r.kind == "item"})
    uidx = {r.user_id: r.user_index for r in train.select("user_id", "user_index").distinct().collect()}
    iidx = {r.anime_id: r.item_index for r in train.select("anime_id", "item_index").distinct().collect()}
    for r in recs[:200]:
        dot = float(factors[("user", uidx[r.user_id])] @ factors[("item", iidx[r.anime_id])])
        assert r.prediction == pytest.approx(dot, rel=1e-4, abs=1e-5)


def test_als_fit_factors(spark):
    rows = jobs.als_fit(spark, SMALL).collect()
    assert all(len(r.features) == 10 and min(r.features) >= 0 for r in rows)
    keys = [(r.kind, r.idx) for r in rows]
    assert len(keys) == len(set(keys))


def test_stream_daily_updates_job_runs(spark):
    got = jobs.stream_daily_updates(spark, SMALL).collect()
    total = read_input(spark, SMALL, "list_entries").where("updated_at IS NOT NULL").count()
    assert sum(r["count"] for r in got) <= total
