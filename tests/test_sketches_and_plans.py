"""Approximate reports against exact answers, and physical-plan checks."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelrank.operators import holdout as H
from reelrank.operators import profile as P
from reelrank.operators import selection as S
from reelrank.operators import sketches as K
from reelrank.plans import jobs
from reelrank.sources.tables import read_input

from helpers import sf_dir


@pytest.fixture(scope="module")
def facts(spark):
    return jobs.known_facts(spark, sf_dir("sf0.01")).cache()


def _rank_ok(values, v, q, tol=0.01):
    n = len(values)
    return sum(x <= v for x in values) >= (q - tol) * n and sum(x < v for x in values) <= (q + tol) * n


def test_approx_quartiles_rank_error(spark, facts):
    counts = [r.n_completed for r in P.user_activity(facts).collect()]
    q = K.approx_quartiles(P.user_activity(facts), "n_completed").first()
    for qq, v in ((0.25, q.p25), (0.5, q.p50), (0.75, q.p75)):
        assert v in counts and _rank_ok(counts, v, qq)


def test_approx_distinct(spark, facts):
    exact = {r.anime_id: r.n for r in facts.groupBy("anime_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    est = {r.anime_id: r.est_raters for r in K.approx_distinct_raters(facts).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - n) <= max(2, 0.10 * n) for k, n in exact.items())
    good = sum(abs(est[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())
    assert good >= 0.99 * len(exact)
    row = K.approx_distinct_counts(facts).first()
    m, t = facts.select("user_id").distinct().count(), facts.select("anime_id").distinct().count()
    for e, x in ((row.members, m), (row.titles, t)):
        assert abs(e - x) <= (2 if x < 100 else 0.02 * x)


def test_approx_top_items_bounds(spark, facts):
    n = facts.count()
    exact = Counter(r.anime_id for r in facts.select("anime_id").collect())
    est = {r.anime_id: r.est_popularity for r in K.approx_top_items(facts.repartition(6), 50).collect()}
    assert len(est) == min(50, len(exact))
    assert all(abs(est[k] - exact[k]) <= 0.001 * n for k in est)
    kth = sorted(exact.values(), reverse=True)[49]
    assert all(k in est for k, c in exact.items() if c > kth + 0.002 * n)


def test_approx_summary_exact_moments(spark):
    entries = read_input(spark, sf_dir("sf0.01"), "list_entries")
    approx = {r.statistic: r for r in P.numeric_summary(entries, ["score", "episodes_seen"], exact=False).collect()}
    exact = {r.statistic: r for r in P.numeric_summary(entries, ["score", "episodes_seen"], exact=True).collect()}
    for stat in ("count", "mean", "std", "min", "max"):
        for c in ("score", "episodes_seen"):
            assert math.isclose(approx[stat][c], exact[stat][c], rel_tol=1e-9)
    scores = [r.score for r in entries.where("score IS NOT NULL").select("score").collect()]
    for stat, q in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
        assert _rank_ok(scores, approx[stat]["score"], q)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_plan_broadcasts_top_k_and_prunes(spark):
    df = S.filter_ratings(jobs.known_facts(spark, sf_dir("sf0.01")))
    text = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(text)
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastExchange" in plan
    assert "EqualTo(status,completed)" in plan.split("PushedFilters: ")[1].split("\n")[0]
    # only the loaded columns of the raw entries are read
    assert "ReadSchema: struct<user_name:string,anime_id:bigint,score:double,status:string>" in plan
    # no window over raw rating rows: the only windows rank titles or number the top-K
    assert "Window" not in plan.split("TakeOrderedAndProject")[0] or "row_number" in plan


def test_split_windows_run_on_pair_counts(spark):
    df = H.holdout_split(S.filter_ratings(jobs.known_facts(spark, sf_dir("sf0.01"))))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    window_lines = [line for line in plan.splitlines() if "Window [" in line]
    assert window_lines and all("__copies" in line or "row_number" in line for line in window_lines)


def test_member_sample_filters_before_any_shuffle(spark):
    df = S.filter_sampled(jobs.known_facts(spark, sf_dir("sf0.01")), sample_percent=50.0, top_popular=100)
    plan = df._jdf.queryExecution().executedPlan().toString()
    md5_lines = [i for i, line in enumerate(plan.splitlines()) if "md5" in line]
    assert md5_lines, "the hash sample is not in the plan"
    # the sample predicate sits below the member-count aggregation, next to the scan
    lines = plan.splitlines()
    assert any("Filter" in lines[i] for i in md5_lines)
    agg = [i for i, line in enumerate(lines) if "HashAggregate" in line and "count" in line]
    assert agg and max(md5_lines) > min(agg)


def test_each_task_sketches_only_its_share_of_the_titles(spark):
    """No sketch is begun before the titles have been dealt out, whatever order the rows come in."""
    ratings = spark.range(3000).selectExpr("id % 7 AS anime_id", "id % 100 AS user_id")
    found = K.approx_distinct_raters(ratings)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.rindex("partial_approx_count_distinct") < plan.index("hashpartitioning(anime_id")
    assert {r.anime_id: abs(r.est_raters - 100) <= 5 for r in found.collect()} == {i: True for i in range(7)}
