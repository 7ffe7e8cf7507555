"""Approximate reports for rating tables too large for exact answers.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles use the
Greenwald-Khanna summary behind ``percentile_approx``; both merge per-partition sketches, so
no task sees more than its partition. The approximate top-K prunes each partition's title
counts to its heavy hitters before the shuffle, so the shuffle carries at most ``1/eps``
rows per partition however long the catalog's tail is.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.operators.profile import QUARTILES


def approx_quartiles(df: DataFrame, col: str, accuracy: int = 10_000) -> DataFrame:
    """One row p25, p50, p75; each a value of ``col`` whose rank is within ``1/accuracy``
    of the exact rank."""
    x = F.col(col).cast("double")
    return df.agg(*[F.percentile_approx(x, q, accuracy).cast("double").alias(f"p{int(q * 100)}") for q in QUARTILES])


def approx_distinct_raters(ratings: DataFrame, item_col: str = "anime_id", user_col: str = "user_id", rsd: float = 0.015) -> DataFrame:
    """Estimated distinct members per title (relative standard deviation ``rsd``). Each
    title's sketch holds 2^13 registers at the default, a fixed few kilobytes per title.

    Titles are dealt out before they are sketched, so a task holds the sketches of its share of the
    titles, not of the whole catalog; repeated pairs are dropped first, so that no title floods it."""
    partitions = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = ratings.select(item_col, user_col).distinct().repartition(partitions, item_col)
    return pairs.groupBy(item_col).agg(F.approx_count_distinct(user_col, rsd).alias("est_raters"))


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.05, buckets: int = 64) -> DataFrame:
    """One row, one column ``est``: estimated distinct non-null values of ``col``.

    Values are split into ``buckets`` disjoint hash buckets, each bucket gets its own
    HyperLogLog++ sketch and the estimates are summed (stochastic averaging), so the relative
    error of the total is about ``rsd / sqrt(buckets)`` (0.6 percent by default) while each
    sketch stays small and cheap to update. Only the per-bucket sketches are shuffled, never
    the distinct values."""
    # Salted so the bucket does not correlate with the hash the sketch itself uses.
    bucket = F.pmod(F.xxhash64(F.lit("bucket"), F.col(col)), F.lit(buckets))
    per_bucket = df.where(F.col(col).isNotNull()).groupBy(bucket.alias("__b")).agg(
        F.approx_count_distinct(col, rsd).alias("__est")
    )
    return per_bucket.agg(F.coalesce(F.sum("__est"), F.lit(0)).cast("bigint").alias("est"))


def approx_distinct_counts(ratings: DataFrame, user_col: str = "user_id", item_col: str = "anime_id", rsd: float = 0.05) -> DataFrame:
    """One row: estimated distinct non-null members and titles."""
    members = approx_distinct(ratings, user_col, rsd).withColumnRenamed("est", "members")
    titles = approx_distinct(ratings, item_col, rsd)
    return members.select("members", titles.scalar().alias("titles"))


def approx_top_items(ratings: DataFrame, k: int = 500, item_col: str = "anime_id", eps: float = 0.0005) -> DataFrame:
    """Estimated K most popular titles with ``est_popularity`` (ties by id ascending).

    Each task counts its titles and sends on only its ``k`` largest counts and those holding
    at least ``eps`` of its rows; the sent counts are summed per title. An estimate
    undercounts by at most ``eps * N`` over ``N`` rows, every title more than
    ``2 * eps * N`` above the K-th popularity is returned, and at least ``min(k, titles)``
    titles come back. The shuffle carries at most ``k + 1/eps`` rows per task.
    """

    def heavy(batches):
        counts: dict[int, int] = {}
        rows = 0
        for pdf in batches:
            vc = pdf[item_col].value_counts(dropna=True)
            rows += len(pdf)
            for key, c in vc.items():
                counts[key] = counts.get(key, 0) + int(c)
        floor = eps * rows
        ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
        keep = [(key, c) for i, (key, c) in enumerate(ordered) if i < k or c >= floor]
        yield pd.DataFrame(
            {item_col: pd.Series([k_ for k_, _ in keep], dtype="int64"), "__c": pd.Series([c for _, c in keep], dtype="int64")}
        )

    schema = T.StructType([T.StructField(item_col, T.LongType()), T.StructField("__c", T.LongType())])
    partial = ratings.select(F.col(item_col).cast("bigint").alias(item_col)).mapInPandas(heavy, schema)
    est = partial.groupBy(item_col).agg(F.sum("__c").alias("est_popularity"))
    return est.orderBy(F.col("est_popularity").desc(), F.col(item_col).asc()).limit(int(k))
