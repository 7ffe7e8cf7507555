"""Joins that stay balanced when one key holds a large share of the rows.

A hash join sends every row of a key to one task, so a bulk-import account with a third of
all ratings would make one task read a third of the data. ``balanced_join`` counts the rows of
each key first, combined before the shuffle. A key with more rows than an even share of a
shuffle partition is spread over as many salts as it has such shares, and only its partner
rows are repeated, once for each salt. There are always fewer such keys than partitions, so
their list is small at any size, and the same plan runs for every input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_salts(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """``(__key, __salts)`` of the keys with more rows than ``1 / partitions`` of ``df``: into
    how many parts of at most that size their rows split. Fewer than ``partitions`` rows."""
    counts = df.groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("__rows"))
    # The total comes from the counts, whose shuffle Spark then reuses: one pass over ``df``.
    share = counts.agg(F.sum("__rows") / F.lit(float(partitions))).scalar()
    return counts.where(F.col("__rows") > share).select("__key", F.ceil(F.col("__rows") / share).cast("int").alias("__salts"))


def balanced_join(left: DataFrame, right: DataFrame, on: list[str], how: str, hot_key: str) -> DataFrame:
    """``left.join(right, on, how)`` for ``how`` in inner, left, left_semi and left_anti, with
    the rows of large ``hot_key`` values (one of ``on``) spread over several tasks.

    A row's salt is a hash of its values, so a task that runs again deals its rows the same way.
    A stream is joined plainly: its micro-batches are bounded by the trigger."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if left.isStreaming:
        return left.join(right, on, how)
    partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts = F.broadcast(key_salts(left, hot_key, partitions))
    same = F.col(hot_key).eqNullSafe(F.col("__key"))
    number = F.coalesce("__salts", F.lit(1))
    dealt = left.join(salts, same, "left").select(*left.columns, F.pmod(F.xxhash64(*left.columns), number).cast("int").alias("__salt"))
    repeated = right.join(salts, same, "left").select(*right.columns, F.explode(F.sequence(F.lit(0), number - 1)).alias("__salt"))
    return dealt.join(repeated, [*on, "__salt"], how).drop("__salt")
