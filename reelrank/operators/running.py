"""Running totals along time for keys of any size, and joins with what came before.

A window over one key puts all its rows into one task. Here a key with more rows than an even share
of a shuffle partition is cut into stretches of time of about that size. Totals run inside each
stretch, and what earlier stretches of the same key add up to is handed on. Only such keys have
more than one stretch, so the tables of cuts and of handed-on values stay small at any size, and
the rows themselves are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.skew import key_salts
from reelrank.sources.tables import cut_lineage


def time_cuts(rows: DataFrame, key: str, time: str) -> DataFrame:
    """``(__key, __cuts)`` of the keys with more rows than an even share of a shuffle partition: the
    times after which a new stretch begins."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = F.broadcast(key_salts(rows, key, partitions))
    shares = F.percentile_approx(time, [i / partitions for i in range(1, partitions)] or [1.0]).alias("__at")
    found = rows.select(key, time).join(large, F.col(key) == F.col("__key")).groupBy("__key", "__salts").agg(shares)
    chosen = F.transform(F.sequence(F.lit(1), F.col("__salts") - 1), lambda i: F.get("__at", (i * partitions / F.col("__salts")).cast("int") - 1))
    # Written once, since approximate cuts could differ the next time.
    return cut_lineage(found.where("__salts > 1").select("__key", F.array_distinct(chosen).alias("__cuts")))


def running(rows: DataFrame, key: str, time: str, sums: dict[str, Column] | None = None, tops: dict[str, Column] | None = None, own: bool = False, stored: DataFrame | None = None) -> DataFrame:
    """``rows`` with running ``sums`` and maxima (``tops``) over the key's rows of strictly earlier
    ``time``, a whole number, or with ``own`` over these and all of the same time. Over no rows, sums
    are 0 and maxima null. Large keys are looked for first, so ``rows`` should be a stored table; if
    they only add columns to one, give it as ``stored``."""
    sums, tops, stored = sums or {}, tops or {}, stored or rows
    values = {f"__{n}": c for n, c in {**sums, **tops}.items()}
    cuts = F.broadcast(time_cuts(stored, key, time))
    stretch = F.size(F.filter("__cuts", lambda cut: cut < F.col(time)))
    stretch = F.when(F.col("__key").isNull(), 0).otherwise(stretch).alias("__stretch")

    def placed(df: DataFrame, how: str) -> DataFrame:
        return df.join(cuts, F.col(key) == F.col("__key"), how).select(*df.columns, stretch)

    def totals(over=None) -> list[Column]:
        parts = [F.sum(f"__{n}") for n in sums] + [F.max(f"__{n}") for n in tops]
        return [(p if over is None else p.over(over)).alias(f"__{n}") for p, n in zip(parts, [*sums, *tops])]

    before = Window.partitionBy(key).orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    each = placed(stored, "inner").withColumns(values).groupBy(key, "__stretch").agg(*totals())
    handed = F.broadcast(each.select(key, "__stretch", F.struct(*totals(before)).alias("__handed")))
    inside = Window.partitionBy(key, "__stretch").orderBy(time).rangeBetween(Window.unboundedPreceding, 0 if own else -1)
    # Dealt out before the values are worked out, so that only the columns of ``rows`` are shuffled.
    local = placed(rows, "left").repartition(key, "__stretch").withColumns(values).select(*rows.columns, "__stretch", F.struct(*totals(inside)).alias("__local"))
    both = local.join(handed, [key, "__stretch"], "left")
    zero = F.lit(0)
    return both.select(
        *rows.columns,
        *[(F.coalesce(f"__local.__{n}", zero) + F.coalesce(f"__handed.__{n}", zero)).alias(n) for n in sums],
        *[F.greatest(f"__local.__{n}", f"__handed.__{n}").alias(n) for n in tops],
    )
