"""Per-member train/test split and dense member/title indexes.

The split is deterministic: each member's highest title ids, a fixed share of the member's
rows, go to test. The rank of a row is 1 plus the number of the member's rows with a strictly
greater title id, so repeated pairs share a rank and the next rank skips (1, 2, 2, 4).

Ranks are computed on (member, title) pair counts, not on raw rows: a window then holds one
row per distinct title of a member, however many rows a bulk account has, and the pair table
is joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.columns import holdout_size
from reelrank.operators.keys import dense_index
from reelrank.operators.selection import pair_counts, user_row_counts
from reelrank.operators.skew import balanced_join
from reelrank.sources.tables import cut_lineage


def pair_ranks(ratings: DataFrame, user_col: str = "user_id", item_col: str = "anime_id") -> DataFrame:
    """One row per (member, title) pair: ``__copies`` and ``item_rank`` (rank by title id
    descending, ties shared, gaps left)."""
    pairs = pair_counts(ratings, user_col, item_col)
    w = Window.partitionBy(user_col).orderBy(F.col(item_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("__copies").over(w), F.lit(0))
    return pairs.withColumn("item_rank", (before + F.lit(1)).cast("int"))


def item_rank_within_user(ratings: DataFrame, user_col: str = "user_id", item_col: str = "anime_id") -> DataFrame:
    """Every row with ``item_rank``."""
    ranks = pair_ranks(ratings, user_col, item_col).drop("__copies")
    return balanced_join(ratings, ranks, [user_col, item_col], "inner", user_col)


def holdout_split(
    ratings: DataFrame,
    test_ratio: float = 0.2,
    user_col: str = "user_id",
    item_col: str = "anime_id",
    rating_col: str = "score",
) -> DataFrame:
    """Every row with ``split`` = 'test' when its ``item_rank`` is within the member's holdout
    size (``num_items * test_ratio`` truncated), else 'train'.

    ``num_items`` is taken from the input when present (as a stored filtered table has it),
    otherwise counted. Output: member, title, score, split.
    """
    ranks = pair_ranks(ratings, user_col, item_col).drop("__copies")
    if "num_items" in ratings.columns:
        rows = ratings.select(user_col, item_col, rating_col, "num_items")
    else:
        rows = ratings.select(user_col, item_col, rating_col).join(user_row_counts(ratings, user_col), user_col)
    joined = balanced_join(rows, ranks, [user_col, item_col], "inner", user_col)
    split = F.when(F.col("item_rank") <= holdout_size("num_items", test_ratio), F.lit("test")).otherwise(F.lit("train"))
    return joined.select(user_col, item_col, rating_col, split.alias("split"))


def id_encoding(
    ratings: DataFrame,
    user_col: str = "user_id",
    item_col: str = "anime_id",
) -> DataFrame:
    """Mapping table of dense indexes for both roles: role, id, rows, idx.

    Index 0 is the most frequent id, equal counts ordered by the id's decimal text. Null ids
    get no row (a lookup maps them to n, one past the last index)."""
    parts = []
    for role, col in (("user", user_col), ("item", item_col)):
        counts = ratings.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counts.select(F.lit(role).alias("role"), F.col(col).cast("bigint").alias("id"), "rows"))
    # Both roles are numbered in one range sort, each from 0.
    return dense_index(parts[0].unionByName(parts[1]), "id", "rows", "idx", group_col="role").select("role", "id", "rows", "idx")


def index_ids(
    rows: DataFrame,
    mapping: DataFrame,
    role: str,
    id_col: str,
    index_col: str,
) -> DataFrame:
    """Add ``index_col`` from the ``mapping`` of ``role``; ids without a mapping row get n,
    the number of indexed ids (as ``handleInvalid='keep'`` does)."""
    m = mapping.where(F.col("role") == role).select(F.col("id").alias("__id"), F.col("idx").alias(index_col))
    n = mapping.where(F.col("role") == role).agg(F.count(F.lit(1)).cast("int"))
    joined = rows.join(m, rows[id_col].cast("bigint") == m["__id"], "left").drop("__id")
    return joined.withColumn(index_col, F.coalesce(F.col(index_col), n.scalar()))


def holdout_indexed(
    ratings: DataFrame,
    test_ratio: float = 0.2,
    user_col: str = "user_id",
    item_col: str = "anime_id",
    rating_col: str = "score",
    user_index_col: str = "user_index",
    item_index_col: str = "item_index",
) -> DataFrame:
    """``holdout_split`` with dense member and title indexes fitted on train and test
    together (the whole input), most frequent first."""
    split = cut_lineage(holdout_split(ratings, test_ratio, user_col, item_col, rating_col))
    mapping = id_encoding(split, user_col, item_col)
    out = index_ids(split, mapping, "user", user_col, user_index_col)
    out = index_ids(out, mapping, "item", item_col, item_index_col)
    return out.select(user_col, item_col, rating_col, "split", user_index_col, item_index_col)
