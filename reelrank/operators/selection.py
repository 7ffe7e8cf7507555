"""Selecting ratings: title popularity, top-K titles, member activity bands and samples.

Skew. One bulk-import member can hold a large share of all rows, so nothing here runs a
window over raw rating rows (a window puts a whole member in one task). Per-member and
per-title measures are aggregated first, which Spark combines map-side before the shuffle,
and joined back with ``balanced_join``, which spreads the rows of hot members over
several tasks. Windows run only over pre-aggregated (member, title)
pairs, at most one row per title a member rated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.columns import SEED, in_member_sample
from reelrank.operators.skew import balanced_join


def item_popularity(ratings: DataFrame, item_col: str = "anime_id") -> DataFrame:
    """Rating rows per title (rows, not distinct members; repeats count)."""
    return ratings.groupBy(item_col).agg(F.count(F.lit(1)).alias("popularity"))


def top_items(popularity: DataFrame, k: int | None, item_col: str = "anime_id") -> DataFrame:
    """The ``k`` most popular titles, popularity descending, ties by id ascending, with the
    1-based ``rank``. Planned as a bounded top-K (``TakeOrderedAndProject``), never a full sort."""
    if not k or int(k) < 1:
        raise ValueError("top_items needs a positive k")
    order = [F.col("popularity").desc(), F.col(item_col).asc()]
    ranked = popularity.orderBy(*order).limit(int(k))
    # The window runs over at most k rows.
    w = Window.orderBy(*order)
    return ranked.withColumn("rank", F.row_number().over(w).cast("int"))


def keep_top_items(ratings: DataFrame, k: int | None, item_col: str = "anime_id") -> DataFrame:
    """Ratings of the top-``k`` titles, with the title's ``popularity`` (computed over all
    ``ratings``). The top-K side has at most ``k`` rows, so it is broadcast."""
    pop = item_popularity(ratings, item_col)
    if not k:
        return ratings.join(pop, item_col)
    top = top_items(pop, k, item_col).select(item_col, "popularity")
    return ratings.join(F.broadcast(top), item_col)


def pair_counts(ratings: DataFrame, user_col: str, item_col: str) -> DataFrame:
    """Rows per (member, title) pair. Combined map-side, so a hot member is no hot task."""
    return ratings.groupBy(user_col, item_col).agg(F.count(F.lit(1)).alias("__copies"))


def user_row_counts(ratings: DataFrame, user_col: str = "user_id") -> DataFrame:
    return ratings.groupBy(user_col).agg(F.count(F.lit(1)).alias("num_items"))


def with_user_counts(ratings: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Every row with ``num_items``, its member's row count (aggregate, then join back)."""
    return balanced_join(ratings, user_row_counts(ratings, user_col), [user_col], "inner", user_col)


def activity_band(
    ratings: DataFrame,
    user_col: str = "user_id",
    min_items: int | None = 5,
    max_items: int | None = 10_000,
) -> DataFrame:
    """Rows of members whose row count lies in ``[min_items, max_items]``, with ``num_items``.

    The band is applied to the per-member counts before the join, so rows of excluded
    members are dropped by the join instead of after it."""
    counts = user_row_counts(ratings, user_col)
    if min_items is not None:
        counts = counts.where(F.col("num_items") >= int(min_items))
    if max_items is not None:
        counts = counts.where(F.col("num_items") <= int(max_items))
    return balanced_join(ratings, counts, [user_col], "inner", user_col)


def filter_ratings(
    ratings: DataFrame,
    user_col: str = "user_id",
    item_col: str = "anime_id",
    rating_col: str = "score",
    top_popular: int | None = 500,
    min_items: int | None = 5,
    max_items: int | None = 10_000,
) -> DataFrame:
    """Ratings of the K most popular titles from members with ``min..max`` such ratings.

    Popularity is counted over all input rows and not recomputed after members are removed.
    Output: item, member, score, ``popularity``, ``num_items``; repeats kept.
    """
    kept = keep_top_items(ratings.select(user_col, item_col, rating_col), top_popular, item_col)
    banded = activity_band(kept, user_col, min_items, max_items)
    return banded.select(item_col, user_col, rating_col, "popularity", "num_items")


def user_sample(
    ratings: DataFrame, sample_percent: float, user_col: str = "user_id", seed: int = SEED
) -> DataFrame:
    """Whole member histories of a seeded hash sample of ``sample_percent`` percent of members.

    A row-local predicate on the member id: no shuffle, same rows at any partitioning."""
    return ratings.where(in_member_sample(user_col, sample_percent, seed))


def filter_sampled(
    ratings: DataFrame,
    user_col: str = "user_id",
    item_col: str = "anime_id",
    rating_col: str = "score",
    sample_percent: float = 1.0,
    top_popular: int | None = 500,
    min_items: int | None = 5,
    max_items: int | None = 10_000,
    seed: int = SEED,
) -> DataFrame:
    """The popularity filter over a member sample: popularity and the top K come from all
    ratings, ``num_items`` from the sampled members only. Output: member, item, score,
    ``num_items``."""
    base = ratings.select(user_col, item_col, rating_col)
    pop = item_popularity(base, item_col)
    sampled = user_sample(base, sample_percent, user_col, seed)
    if top_popular:
        top = top_items(pop, top_popular, item_col).select(item_col)
        sampled = sampled.join(F.broadcast(top), item_col, "left_semi")
    banded = activity_band(sampled, user_col, min_items, max_items)
    return banded.select(user_col, item_col, rating_col, "num_items")


def row_sample(ratings: DataFrame, sample_percent: float, row_key: list[str], seed: int = SEED) -> DataFrame:
    """Sample of single rows, each kept with probability ``sample_percent / 100``.

    ``row_key`` names columns that tell all rows apart. Its seeded hash decides, so the same
    rows stay however they are ordered or partitioned."""
    part = F.pmod(F.xxhash64(F.lit(int(seed)), *row_key), F.lit(1 << 32))
    return ratings.where(part < F.lit(float(sample_percent) / 100.0 * (1 << 32)))
