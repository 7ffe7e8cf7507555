"""Scalar column expressions used by the jobs.

All are built from ``pyspark.sql.functions``, so they run in the JVM inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Seed of every repeatable sample and fit.
SEED = 621


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate_score(c: str | Column) -> Column:
    """Score to integer, truncating toward zero (6.9 -> 6, 0.0 -> 0)."""
    return _col(c).cast("double").cast("int")


def holdout_size(num_items: str | Column, ratio: float) -> Column:
    """Rows to hold out: ``num_items * ratio`` in double precision, truncated (100 * 0.29 -> 28)."""
    return (_col(num_items).cast("double") * F.lit(float(ratio))).cast("int")


def clamp(c: str | Column, lo: float, hi: float) -> Column:
    """Clamp to ``[lo, hi]``; null stays null."""
    v = _col(c).cast("double")
    return F.when(v < F.lit(float(lo)), F.lit(float(lo))).when(v > F.lit(float(hi)), F.lit(float(hi))).otherwise(v)


def literal_split(c: str | Column, sep: str) -> Column:
    """Split text on the literal separator ``sep`` (not a regex); empty pieces are kept."""
    return F.split(_col(c), "\\Q" + sep + "\\E", -1)


def genre_tags(c: str | Column, sep: str = ", ", missing: str = "NONE") -> Column:
    """Tag array of a joined genre text: null becomes ``missing``; split on the exact separator,
    with no trimming and no case change."""
    return literal_split(F.coalesce(_col(c), F.lit(missing)), sep)


def member_hash(user_id: str | Column, seed: int = SEED) -> Column:
    """Unsigned value of the first 8 hex digits of md5('<seed>:<user id>'), a bigint.

    Depends only on the id, so a sample built on it is the same in any engine, at any
    partitioning and in any row order.
    """
    text = F.concat(F.lit(f"{seed}:"), _col(user_id).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def in_member_sample(user_id: str | Column, sample_percent: float, seed: int = SEED) -> Column:
    """True for members whose hash falls in the first ``sample_percent`` percent of buckets."""
    return (member_hash(user_id, seed) % F.lit(1_000_000)) < F.lit(float(sample_percent) * 10_000)


def squared_error(label: str | Column, prediction: str | Column) -> Column:
    diff = _col(label).cast("double") - _col(prediction).cast("double")
    return diff * diff


def rmse(label: str | Column, prediction: str | Column) -> Column:
    """Aggregate: root mean squared error; null over no rows."""
    return F.sqrt(F.avg(squared_error(label, prediction)))


def utc_wall_time(c: str | Column) -> Column:
    """A timestamp's date and time in UTC, without a zone, counted from the epoch: hours that a
    session's zone skips or repeats do not matter."""
    seconds = F.unix_micros(_col(c)).cast("decimal(20,0)") / F.lit(1_000_000)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))


def utc_text(c: str | Column) -> Column:
    """Timestamp as its UTC value written 'YYYY-MM-DD HH:MM:SS.ffffff', whatever the session zone."""
    fraction = F.lpad(F.pmod(F.unix_micros(_col(c)), F.lit(1_000_000)).cast("string"), 6, "0")
    return F.concat(F.substring(utc_wall_time(c).cast("string"), 1, 19), F.lit("."), fraction)


_KEPT_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.DoubleType,
    T.BooleanType,
    T.StringType,
)


def conformed(field: T.StructField) -> Column:
    """Column conformed to the store's types: integers keep their width, floats become double,
    booleans and text stay, timestamps become UTC text, anything else text."""
    c = F.col(field.name)
    dt = field.dataType
    if isinstance(dt, _KEPT_TYPES):
        out = c
    elif isinstance(dt, T.FloatType):
        out = c.cast("double")
    elif isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        out = utc_text(c)
    elif isinstance(dt, T.DecimalType) and dt.scale == 0 and dt.precision <= 18:
        out = c.cast("bigint")
    else:
        out = c.cast("string")
    return out.alias(field.name)
