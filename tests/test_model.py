"""Model checks on planted low-rank scores: quality, non-negative factors, dot products,
cross-validation report and top-N lists."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import holdout as H
from reelrank.plans import model as M


@pytest.fixture(scope="module")
def planted(spark):
    rows = [
        (u, i, float(1 + 9 * ((u % 10 + 1) / 10) * ((i % 7 + 1) / 7)))
        for u in range(200)
        for i in range(50)
    ]
    df = spark.createDataFrame(rows, "user_id int, anime_id bigint, score double")
    held = (F.col("user_id") * 7 + F.col("anime_id") * 3) % 5 == 0
    df = df.withColumn("split", F.when(held, "test").otherwise("train"))
    mapping = H.id_encoding(df)
    out = H.index_ids(df, mapping, "user", "user_id", "user_index")
    out = H.index_ids(out, mapping, "item", "anime_id", "item_index")
    return out.where("split = 'train'"), out.where("split = 'test'")


def test_planted_scores_are_learned(planted):
    train, test = planted
    model = M.fit(train, rank=2, max_iter=10, reg_param=0.05)
    ev = M.evaluate(model, test, lo=-1e9, hi=1e9).first()
    assert ev.test_rows == 2000 and ev.scored_rows == 2000
    assert ev.test_rmse < 0.5
    mean = train.agg(F.avg("score")).first()[0]
    base = test.agg(F.sqrt(F.avg((F.col("score") - F.lit(mean)) ** 2))).first()[0]
    assert ev.test_rmse < base


def test_members_are_not_sent_to_more_title_blocks_as_ratings_grow():
    million = 1_000_000
    assert [M.block_counts(rows, 12) for rows in (0, million, 3 * million, 30 * million)] == [(2, 2), (4, 2), (12, 2), (12, 2)]
    for rows in (180 * million, 10_000 * million):
        assert rows / min(M.block_counts(rows, 12)) <= M.MOST_ROWS_PER_BLOCK


def test_factors_and_predictions(planted):
    train, test = planted
    model = M.fit(train, rank=3, max_iter=5, reg_param=0.1)
    rows = M.factor_rows(model).collect()
    users = {r.idx: np.array(r.features) for r in rows if r.kind == "user"}
    items = {r.idx: np.array(r.features) for r in rows if r.kind == "item"}
    assert len(users) == 200 and len(items) == 50
    assert all((v >= 0).all() and len(v) == 3 for v in list(users.values()) + list(items.values()))
    scored = model.transform(test).select("user_index", "item_index", "prediction").limit(50).collect()
    for r in scored:
        assert r.prediction == pytest.approx(float(users[r.user_index] @ items[r.item_index]), rel=1e-4, abs=1e-4)


def test_cv_report_marks_the_lowest(planted):
    train, _ = planted
    cvm = M.cross_validate(train, ranks=(1, 2), regs=(0.05,), folds=2, parallelism=2)
    rep = M.cv_report(cvm).collect()
    assert [(r.rank, r.max_iter, r.reg_param) for r in rep] == [(1, 10, 0.05), (2, 10, 0.05)]
    best = min(rep, key=lambda r: r.mean_rmse)
    assert [r.is_best for r in rep].count(True) == 1 and best.is_best
    assert M.best_setting(cvm) == (best.rank, best.max_iter, best.reg_param)


def test_a_fold_is_scored_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = spark.range(20).selectExpr("int(id) AS score", "float(id + 2) AS prediction").mapInPandas(counted, "score int, prediction float")
    evaluator = M.FoldRmse(labelCol="score", predictionCol="prediction")
    assert evaluator.evaluate(rows) == 2.0 and read.value == 20
    assert evaluator.evaluate(rows.where("false")) == 0.0


def test_top_n_excludes_rated_and_orders(planted):
    train, _ = planted
    sub = train.where("user_id < 20")
    model = M.fit(sub, rank=2, max_iter=5, reg_param=0.05)
    recs = M.top_n_for_members(model, sub, n=10).collect()
    rated = {(r.user_id, r.anime_id) for r in sub.select("user_id", "anime_id").collect()}
    by_user = {}
    for r in recs:
        assert (r.user_id, r.anime_id) not in rated
        by_user.setdefault(r.user_id, []).append(r)
    assert set(by_user) == set(range(20))
    for rows in by_user.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        preds = [r.prediction for r in rows]
        assert preds == sorted(preds, reverse=True)


@pytest.mark.parametrize("member_block,title_block", [(4096, 2048), (7, 11), (1, 50), (200, 3)])
def test_top_n_equals_brute_force_for_any_block_size(planted, member_block, title_block):
    """Titles that are copies of each other tie and come by title id."""
    train, _ = planted
    sub = train.where("user_id < 20")
    model = M.fit(sub, rank=2, max_iter=5, reg_param=0.05)
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    rows = sub.collect()
    title = {r.item_index: r.anime_id for r in rows}
    rated = {(r.user_index, r.item_index) for r in rows}
    want = {}
    for user_id, u in {(r.user_id, r.user_index) for r in rows}:
        scored = [(-np.float32(users[u] @ items[i]), title[i]) for i in title if (u, i) not in rated]
        want.update({(user_id, k): a for k, (_, a) in enumerate(sorted(scored)[:6], 1)})
    got = M.top_n_for_members(model, sub, 6, member_block=member_block, title_block=title_block).collect()
    assert {(r.user_id, r.rank): r.anime_id for r in got} == want and len(got) == len(want)


def test_top_n_of_no_rows_is_empty(planted):
    train, _ = planted
    model = M.fit(train.where("user_id < 5"), rank=1, max_iter=1)
    assert M.top_n_for_members(model, train.where("false")).collect() == []


def test_best_rows_of_many_titles_equal_a_full_sort():
    """Far more titles than one tile, half of them copies of the others, so that ties cross tiles."""
    rng = np.random.default_rng(3)
    users, vectors = rng.gamma(1, 1, (40, 6)), rng.gamma(1, 1, (5000, 6))
    vectors[2500:] = vectors[:2500]
    rated = np.unique(rng.integers(0, 40 * 5000, 9000))
    scores = np.einsum("ik,jk->ij", users, vectors).astype("float32")
    scores.ravel()[rated] = -np.inf
    want = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    row, title, score = M.best_of_rows(users, vectors, np.argsort(-(vectors**2).sum(axis=1)), rated, 10)
    assert row.tolist() == np.repeat(np.arange(40), 10).tolist()
    assert title.tolist() == want.ravel().tolist()
    assert np.allclose(score, np.take_along_axis(scores, want, axis=1).ravel())
