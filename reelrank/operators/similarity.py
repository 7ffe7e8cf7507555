"""Titles that the same members scored alike.

Comparing titles pairwise over raw rows would join every member's titles with each other, which a
member with 10,000 titles makes 100 million rows. Instead members are dealt over groups, each group
is multiplied as a matrix of members by titles, and only its sums per pair of titles are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.sources.tables import cut_lineage

ROWS_PER_GROUP = 200_000
MEMBERS_AT_ONCE = 2048
TITLES_AT_ONCE = 512
LEAST_LENGTH = 1e-6

PRODUCTS = "a bigint, b bigint, product double, members bigint"


def _chunks(row: np.ndarray, column: np.ndarray, value: np.ndarray, first: int, last: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Dense members-by-titles blocks of values and of ones, for the titles ``first`` to ``last``.
    ``row`` is sorted."""
    for low in range(0, int(row[-1]) + 1, MEMBERS_AT_ONCE):
        at = slice(*np.searchsorted(row, [low, low + MEMBERS_AT_ONCE]))
        own = (column[at] >= first) & (column[at] < last)
        values, ones = np.zeros((2, MEMBERS_AT_ONCE, last - first))
        place = row[at][own] - low, column[at][own] - first
        values[place], ones[place] = value[at][own], 1
        yield values, ones


def pair_products(rows: pa.Table) -> pa.Table:
    """For each two titles (and each with itself) that share a member of ``rows (member, title,
    value)``: the sum of the products of their values, and the number of such members."""
    _, member = np.unique(rows["member"].to_numpy(), return_inverse=True)
    titles, title = np.unique(rows["title"].to_numpy(), return_inverse=True)
    order = np.argsort(member, kind="stable")
    cells = member[order], title[order], rows["value"].to_numpy()[order]
    starts, found = range(0, len(titles), TITLES_AT_ONCE), []
    for i in starts:
        for j in starts[i // TITLES_AT_ONCE :]:
            ends = min(i + TITLES_AT_ONCE, len(titles)), min(j + TITLES_AT_ONCE, len(titles))
            product, shared = np.zeros((2, ends[0] - i, ends[1] - j))
            for (x, in_x), (y, in_y) in zip(_chunks(*cells, i, ends[0]), _chunks(*cells, j, ends[1])):
                product += x.T @ y
                shared += in_x.T @ in_y
            a, b = np.nonzero(np.triu(shared) if i == j else shared)
            found.append(pa.table({"a": titles[a + i], "b": titles[b + j], "product": product[a, b], "members": shared[a, b].astype(np.int64)}))
    return pa.concat_tables(found)


def similar_titles(
    ratings: DataFrame, top: int = 10, user_col: str = "user_id", item_col: str = "anime_id", rating_col: str = "score"
) -> DataFrame:
    """For each title the ``top`` others most alike: ``rank``, ``similar_id``, ``similarity`` and
    ``common_members``.

    A member's score for a title is the mean of their rows, and counts by how far it lies from the
    mean of all their titles. The similarity is the cosine of two titles over all members, to six
    decimals; ties go to the smaller id. Titles on which nobody deviates from their own mean are
    left out. Rows without a member, title or score do not count."""
    given = ratings.select(F.col(user_col).alias("member"), F.col(item_col).alias("title"), F.col(rating_col).alias("value")).dropna()
    scores = given.groupBy("member", "title").agg(F.avg("value").alias("value"))
    # A member has one row per title here, however many entries they made.
    deviation = F.col("value") - F.avg("value").over(Window.partitionBy("member"))
    cells = cut_lineage(scores.withColumn("value", deviation))
    groups = -(-cells.count() // ROWS_PER_GROUP) or 1
    group = F.pmod(F.xxhash64("member"), F.lit(groups)).alias("group")
    sums = cells.groupBy(group).applyInArrow(pair_products, PRODUCTS).groupBy("a", "b").agg(
        F.sum("product").alias("product"), F.sum("members").alias("members")
    )
    sums = cut_lineage(sums)
    length = F.sqrt("product")
    lengths = sums.where("a = b").select("a", length.alias("length")).where(F.col("length") >= LEAST_LENGTH)
    pairs = sums.where("a <> b").join(lengths.withColumnRenamed("length", "of_a"), "a").join(
        lengths.select(F.col("a").alias("b"), F.col("length").alias("of_b")), "b"
    )
    similarity = F.round(F.col("product") / (F.col("of_a") * F.col("of_b")), 6).alias("similarity")
    one_way = pairs.select("a", "b", similarity, "members")
    both = one_way.union(one_way.select("b", "a", "similarity", "members"))
    order = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    ranked = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(F.col("a").alias(item_col), "rank", F.col("b").alias("similar_id"), "similarity", F.col("members").alias("common_members"))
