"""Model stage: tune, refit and evaluate non-negative ALS on the per-member split.

The split is materialised once (``cut_lineage``) because cross-validation reads it for 19
fits. Folds come from a seeded hash of (member, title), so they do not depend on
partitioning. Scores are computed by MLlib; reports are DataFrame aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.columns import SEED, clamp, rmse

# The tuning grid: factor rank, iterations and regularisation.
GRID_RANKS = (1, 5, 10)
GRID_MAX_ITER = (10,)
GRID_REG = (0.05, 0.1)

# Members and titles that top_n_for_members scores against each other in one group. Large blocks keep
# down how often members and titles are sent; a group scores TILE by TILE of them at a time.
MEMBER_BLOCK = 32_768
TITLE_BLOCK = 262_144
TILE = 1024
TOP_N = "user_id int, rank int, anime_id bigint, prediction float"


@dataclass
class Roles:
    user_col: str = "user_id"
    item_col: str = "anime_id"
    rating_col: str = "score"
    user_index_col: str = "user_index"
    item_index_col: str = "item_index"


def als(
    roles: Roles = Roles(),
    rank: int = 10,
    max_iter: int = 10,
    reg_param: float = 0.1,
    seed: int = SEED,
    blocks: tuple[int, int] = (10, 10),
) -> ALS:
    """Explicit-score ALS with non-negative factors; unseen members or titles are dropped.

    ``blocks`` says into how many blocks members and titles are split (see ``blocks_for``), so
    factor updates spread over the cluster as the data grows."""
    return ALS(
        numUserBlocks=blocks[0],
        numItemBlocks=blocks[1],
        userCol=roles.user_index_col,
        itemCol=roles.item_index_col,
        ratingCol=roles.rating_col,
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        nonnegative=True,
        implicitPrefs=False,
        coldStartStrategy="drop",
        seed=seed,
    )


# Rating rows that are worth a member block of their own, and the most that one block may hold.
ROWS_PER_BLOCK = 250_000
MOST_ROWS_PER_BLOCK = 25_000_000


def block_counts(rows: int, cores: int) -> tuple[int, int]:
    """Into how many blocks ALS splits the members and the titles of ``rows`` ratings.

    Every iteration sends each member's factors to all title blocks that hold a title of theirs, and
    each title's factors to the member blocks. Members are many, so titles get as few blocks as
    memory allows: what is sent then grows with the members, not with members times blocks. Member
    blocks are at most one per core, unless memory asks for more."""
    least = max(2, -(-rows // MOST_ROWS_PER_BLOCK))
    return max(least, min(cores, -(-rows // ROWS_PER_BLOCK))), least


def blocks_for(train: DataFrame) -> tuple[int, int]:
    return block_counts(train.count(), train.sparkSession.sparkContext.defaultParallelism)


def param_grid(estimator: ALS, ranks=GRID_RANKS, max_iters=GRID_MAX_ITER, regs=GRID_REG):
    """Grid in (rank, maxIter, regParam) order, rank varying slowest."""
    return (
        ParamGridBuilder()
        .addGrid(estimator.rank, list(ranks))
        .addGrid(estimator.maxIter, list(max_iters))
        .addGrid(estimator.regParam, list(regs))
        .build()
    )


def with_folds(train: DataFrame, roles: Roles, folds: int, seed: int = SEED) -> DataFrame:
    """Fold number from a seeded hash of (member, title): repeated pairs share a fold."""
    h = F.xxhash64(F.lit(seed), F.col(roles.user_col), F.col(roles.item_col))
    return train.withColumn("fold", F.pmod(h, F.lit(folds)).cast("int"))


class FoldRmse(RegressionEvaluator):
    """RMSE of a fold; a fold without a row that can be scored counts as 0 for every setting.

    One aggregate finds both, so the fold is scored once."""

    def _evaluate(self, dataset: DataFrame) -> float:
        return dataset.agg(rmse(self.getLabelCol(), self.getPredictionCol())).first()[0] or 0.0


def usable_folds(rows: DataFrame) -> tuple[DataFrame, int]:
    """The rows with the folds that have any numbered from 0, and how many these are."""
    used = sorted(r["fold"] for r in rows.select("fold").distinct().collect())
    number = F.array_position(F.array(*[F.lit(f) for f in used]), F.col("fold")) - 1
    return rows.withColumn("fold", number.cast("int")), len(used)


def cross_validate(
    train: DataFrame,
    roles: Roles = Roles(),
    folds: int = 3,
    seed: int = SEED,
    parallelism: int | None = None,
    ranks=GRID_RANKS,
    max_iters=GRID_MAX_ITER,
    regs=GRID_REG,
) -> CrossValidatorModel:
    """Mean RMSE (unclamped) of every grid setting over the folds; the best setting, the
    earliest on ties, is refitted on all of ``train``. The grid's fits run ``parallelism``
    at a time (default: all settings of a fold at once); each fit is itself distributed. Folds
    that a small table leaves empty are left out; with a single fold nothing can be tuned, and
    a ValueError says so."""
    rows, folds = usable_folds(with_folds(train, roles, folds, seed))
    if folds < 2:
        raise ValueError("cross-validation needs training rows in at least two folds")
    est = als(roles, seed=seed, blocks=blocks_for(train))
    grid = param_grid(est, ranks, max_iters, regs)
    parallelism = parallelism or len(grid)
    evaluator = FoldRmse(metricName="rmse", labelCol=roles.rating_col, predictionCol="prediction")
    cv = CrossValidator(
        estimator=est,
        estimatorParamMaps=grid,
        evaluator=evaluator,
        numFolds=folds,
        seed=seed,
        parallelism=parallelism,
        foldCol="fold",
    )
    return cv.fit(rows)


def best_setting(cv_model: CrossValidatorModel) -> tuple[int, int, float]:
    """(rank, maxIter, regParam) of the winning setting."""
    metrics = list(cv_model.avgMetrics)
    best = int(np.argmin(metrics))
    pm = cv_model.getEstimatorParamMaps()[best]
    values = {p.name: v for p, v in pm.items()}
    return int(values["rank"]), int(values["maxIter"]), float(values["regParam"])


def cv_report(cv_model: CrossValidatorModel) -> DataFrame:
    """One row per grid setting: rank, max_iter, reg_param, mean_rmse, is_best."""
    metrics = list(cv_model.avgMetrics)
    best = int(np.argmin(metrics))
    rows = []
    for i, pm in enumerate(cv_model.getEstimatorParamMaps()):
        v = {p.name: val for p, val in pm.items()}
        rows.append((int(v["rank"]), int(v["maxIter"]), float(v["regParam"]), float(metrics[i]), i == best))
    schema = "rank int, max_iter int, reg_param double, mean_rmse double, is_best boolean"
    return cv_model.bestModel.userFactors.sparkSession.createDataFrame(rows, schema)


def fit(train: DataFrame, roles: Roles = Roles(), rank: int = 10, max_iter: int = 10, reg_param: float = 0.1, seed: int = SEED) -> ALSModel:
    return als(roles, rank, max_iter, reg_param, seed, blocks_for(train)).fit(train)


def factor_rows(model: ALSModel) -> DataFrame:
    """Member and title factors as rows: kind ('user' or 'item'), idx, features."""
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").cast("int").alias("idx"), "features")
    items = model.itemFactors.select(F.lit("item").alias("kind"), F.col("id").cast("int").alias("idx"), "features")
    return users.unionByName(items)


def scored_pairs(model: ALSModel, test: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Test rows the model can score (member and title seen in training), with the raw,
    unclamped prediction."""
    out = model.transform(test)
    return out.select(roles.user_col, roles.item_col, roles.rating_col, F.col("prediction").cast("float").alias("prediction"))


def evaluate(
    model: ALSModel, test: DataFrame, roles: Roles = Roles(), lo: float = 1.0, hi: float = 10.0
) -> DataFrame:
    """One row: test_rows, scored_rows and test_rmse of clamped predictions (null when no
    row is scored)."""
    scored = scored_pairs(model, test, roles)
    test_rows = test.agg(F.count(F.lit(1))).scalar()
    return scored.agg(
        F.count(F.lit(1)).alias("scored_rows"),
        rmse(roles.rating_col, clamp("prediction", lo, hi)).alias("test_rmse"),
    ).select(test_rows.cast("bigint").alias("test_rows"), "scored_rows", "test_rmse")


def top_n_for_members(
    model: ALSModel,
    train: DataFrame,
    n: int = 10,
    roles: Roles = Roles(),
    member_block: int = MEMBER_BLOCK,
    title_block: int = TITLE_BLOCK,
) -> DataFrame:
    """For every member in ``train``: the ``n`` titles present in train that the member has
    no train row for, by predicted score descending, ties by title id ascending.

    Members and titles are cut into blocks of their dense indexes. Each pair of blocks is one
    group, which yields its members' best ``n`` titles of that block; the best of these are
    the result. A group's size depends on the block sizes alone, not on the tables.
    """
    user, item = F.col(roles.user_index_col), F.col(roles.item_index_col)
    ends = train.agg(F.max(user), F.max(item)).first()
    if ends[0] is None:
        return train.sparkSession.createDataFrame([], TOP_N)
    member_blocks, title_blocks = int(ends[0]) // member_block + 1, int(ends[1]) // title_block + 1
    block = [F.floor(user / member_block).cast("int").alias("mb"), F.floor(item / title_block).cast("int").alias("tb")]

    members = train.select(user.cast("int").alias("id"), F.col(roles.user_col).cast("int").alias("user_id")).distinct()
    members = members.join(model.userFactors, "id").select(
        F.floor(F.col("id") / member_block).cast("int").alias("mb"),
        F.explode(F.sequence(F.lit(0), F.lit(title_blocks - 1))).alias("tb"),
        "id", "user_id", "features", F.lit(None).cast("int").alias("rated"),
    )
    rated = train.select(*block, user.cast("int").alias("id"), item.cast("int").alias("rated")).distinct()
    titles = train.select(item.cast("int").alias("id"), F.col(roles.item_col).cast("bigint").alias("anime_id")).distinct()
    titles = titles.join(model.itemFactors, "id").select(
        F.explode(F.sequence(F.lit(0), F.lit(member_blocks - 1))).alias("mb"),
        F.floor(F.col("id") / title_block).cast("int").alias("tb"),
        "id", "anime_id", "features",
    )

    def best(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return best_of_block(left, right, n)

    left = members.unionByName(rated, allowMissingColumns=True).groupBy("mb", "tb")
    found = left.cogroup(titles.groupBy("mb", "tb")).applyInPandas(best, "user_id int, anime_id bigint, prediction float")
    order = Window.partitionBy("user_id").orderBy(F.col("prediction").desc(), "anime_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("user_id", "rank", "anime_id", "prediction")


def best_of_block(left: pd.DataFrame, titles: pd.DataFrame, n: int) -> pd.DataFrame:
    """The best ``n`` of ``titles`` for each member of a block. ``left`` holds a row with
    factors for each member and a row with ``rated`` for each title the member has rated."""
    is_member = left["rated"].isna()
    members = left[is_member].sort_values("id")
    if members.empty or titles.empty:
        return pd.DataFrame({"user_id": [], "anime_id": [], "prediction": []})
    rated = left[~is_member]
    rated = rated[rated["id"].isin(members["id"]) & rated["rated"].isin(titles["id"])]
    titles = titles.sort_values("anime_id")
    row = np.searchsorted(members["id"], rated["id"])
    column = pd.Index(titles["id"]).get_indexer(rated["rated"].astype("int64"))
    order = np.argsort(row, kind="stable")
    row, column = row[order], column[order]
    users, vectors = np.stack(members["features"]).astype(float), np.stack(titles["features"]).astype(float)
    longest_first = np.argsort(-(vectors**2).sum(axis=1), kind="stable")
    found = []
    for start in range(0, len(users), TILE):
        own = slice(*np.searchsorted(row, (start, start + TILE)))
        best = best_of_rows(users[start : start + TILE], vectors, longest_first, (row[own] - start) * len(vectors) + column[own], n)
        found.append((best[0] + start, *best[1:]))
    at, title, score = (np.concatenate(part) for part in zip(*found))
    return pd.DataFrame({"user_id": members["user_id"].to_numpy()[at], "anime_id": titles["anime_id"].to_numpy()[title], "prediction": score})


def best_of_rows(users: np.ndarray, vectors: np.ndarray, order: np.ndarray, rated: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of ``users``, row of ``vectors`` and score of each user's ``n`` best vectors, ties to the
    earlier one. ``rated`` lists pairs to leave out, as user row times the number of vectors plus
    vector row.

    Vectors are visited in ``order``. Once a user has ``n``, only scores that reach the last of them
    matter: a tile whose largest components cannot reach it is skipped, and of the others only the
    few scores that do are kept, so nothing is sorted in full."""
    floor = np.full(len(users), -np.inf)
    up, down = np.maximum(users, 0), np.minimum(users, 0)
    # Single precision finds the candidates; the slack covers its rounding.
    quick = users.astype("float32")
    slack = 1e-5 * np.sqrt((users**2).sum(axis=1) * (vectors[order[0]] ** 2).sum())
    row, title, score = np.empty(0, int), np.empty(0, int), np.empty(0, "float32")
    at, size, waiting = 0, 64, []
    while at < len(order):
        tile = order[at : at + size]
        at += len(tile)
        size = min(at, TILE)
        part = vectors[tile]
        least = floor - slack
        near = np.flatnonzero(up @ part.max(axis=0) + down @ part.min(axis=0) >= least)
        i, j = np.divmod(np.flatnonzero(quick[near] @ part.astype("float32").T >= least[near, None].astype("float32")), len(tile))
        waiting.append((near[i], tile[j]))
        if sum(len(w[0]) for w in waiting) < 2 * n * len(users) and TILE <= at < len(order):
            continue
        new_row, new_title = (np.concatenate(w) for w in zip(*waiting))
        waiting = []
        free = ~np.isin(new_row * len(vectors) + new_title, rated)
        new_row, new_title = new_row[free], new_title[free]
        # Summed in double precision, so that titles with equal factors tie in every block.
        new_score = np.einsum("ij,ij->i", users[new_row], vectors[new_title]).astype("float32")
        row, title, score = np.append(row, new_row), np.append(title, new_title), np.append(score, new_score)
        first = np.lexsort((title, -score, row))
        place = np.arange(len(first)) - np.searchsorted(row[first], row[first])
        first, place = first[place < n], place[place < n]
        row, title, score = row[first], title[first], score[first]
        floor[row[place == n - 1]] = score[place == n - 1]
    return row, title, score
