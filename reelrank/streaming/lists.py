"""Member sessions and unique entries, kept current as list entries arrive.

Both jobs write each micro-batch into a folder of its own, replacing what an interrupted attempt
left there. So a restart neither loses nor repeats anything, and late rows need no open state.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank import schemas
from reelrank.functions.columns import utc_wall_time
from reelrank.sources.tables import cut_lineage
from reelrank.streaming.ratings import start_stream

GAP_HOURS = 24
LATENESS_DAYS = 14
MICROS_PER_DAY = 86_400_000_000

DAYS = "user_name string, first timestamp, last timestamp, entries bigint, completed bigint, day date, batch bigint"


def _day(column: str = "updated_at"):
    return utc_wall_time(column).cast("date")


# ---------------------------------------------------------------- sessions

def member_days(entries: DataFrame) -> DataFrame:
    """Each member's entries of a UTC day in one row. Entries of the same day are always less than
    24 hours apart, so a session never divides such a row."""
    timed = entries.where("user_name IS NOT NULL AND updated_at IS NOT NULL")
    return timed.groupBy("user_name", _day().alias("day")).agg(
        F.min("updated_at").alias("first"),
        F.max("updated_at").alias("last"),
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(F.col("status") == "completed", 1)).alias("completed"),
    )


def member_sessions(days: DataFrame) -> DataFrame:
    """Sessions from ``member_days`` rows, of which several may describe the same day: runs in which
    each entry comes at most 24 hours after the one before. A member has at most one row per
    calendar day here, however many entries they made."""
    merged = days.groupBy("user_name", "day").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("entries").alias("entries"), F.sum("completed").alias("completed")
    )
    order = Window.partitionBy("user_name").orderBy("day")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    begun = merged.withColumn("begun", F.when(F.coalesce(gap > GAP_HOURS * 3_600_000_000, F.lit(True)), F.col("first")))
    placed = begun.withColumn("session_start", F.max("begun").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return placed.groupBy("user_name", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("entries").alias("entries"), F.sum("completed").alias("completed")
    ).select("user_name", "session_start", "session_end", "entries", "completed")


def session_stream(entries: DataFrame, log: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add the member days of arriving entries to the log at ``log``."""

    def write(batch: DataFrame, number: int) -> None:
        member_days(batch).write.mode("overwrite").parquet(posixpath.join(log, f"batch={number}"))

    return start_stream(entries.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


def current_sessions(spark: SparkSession, log: str) -> DataFrame:
    """All sessions of the entries that have arrived. A late entry that closes a gap joins the
    sessions on either side."""
    return member_sessions(spark.read.schema(DAYS).parquet(log))


# ---------------------------------------------------------------- unique entries

def _written(spark: SparkSession, folder: str, before: int) -> DataFrame:
    """Rows that micro-batches with a lower number have written, with their ``batch`` and ``day``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    known = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    schema = schemas.LIST_ENTRIES.simpleString()[len("struct<") : -1].replace(":", " ") + ", batch bigint, day date"
    rows = spark.read.schema(schema).option("basePath", folder).parquet(folder) if known else spark.createDataFrame([], schema)
    return rows.where(F.col("batch") < before)


def unique_entry_stream(
    entries: DataFrame, unique: str, aside: str, checkpoint: str, lateness_days: int = LATENESS_DAYS, available_now: bool = True
) -> StreamingQuery:
    """Append arriving entries to the table at ``unique``, each once, however often it is delivered.

    An entry is known by all its columns. It is compared with those already written from the last
    ``lateness_days`` before the greatest ``updated_at`` so far; older partitions are not read.
    Entries without a time, and those too late to check, go to the table at ``aside``."""

    def write(batch: DataFrame, number: int) -> None:
        spark, columns = batch.sparkSession, batch.columns
        earlier = _written(spark, unique, number)
        last_day = earlier.agg(F.max("day")).first()[0]
        latest = None
        if last_day is not None:
            latest = earlier.where(F.col("day") == F.lit(last_day)).agg(F.max(F.unix_micros("updated_at"))).first()[0]
        oldest = None if latest is None else latest - lateness_days * MICROS_PER_DAY
        moment = F.unix_micros("updated_at")
        on_time = F.col("updated_at").isNotNull() & (F.lit(True) if oldest is None else moment > oldest)
        rows = cut_lineage(batch.distinct().withColumn("__on_time", on_time))
        new = rows.where("__on_time").drop("__on_time")
        if oldest is not None:
            recent = earlier.where((F.col("day") >= _day_of(oldest)) & (moment > oldest)).select(*[F.col(c).alias(f"__{c}") for c in columns])
            same = F.lit(True)
            for c in columns:
                same = same & F.col(c).eqNullSafe(F.col(f"__{c}"))
            new = new.join(recent, same, "left_anti")
        new.withColumn("day", _day()).write.mode("overwrite").partitionBy("day").parquet(posixpath.join(unique, f"batch={number}"))
        rows.where("NOT __on_time").drop("__on_time").write.mode("overwrite").parquet(posixpath.join(aside, f"batch={number}"))

    return start_stream(entries.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


def _day_of(micros: int):
    return F.date_add(F.lit("1970-01-01").cast("date"), micros // MICROS_PER_DAY)


def unique_entries(spark: SparkSession, unique: str) -> DataFrame:
    """The entries that ``unique_entry_stream`` has passed on."""
    return _written(spark, unique, 2**62).select(*schemas.LIST_ENTRIES.names)
