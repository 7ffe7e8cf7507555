"""Structured Streaming jobs over arriving list entries.

Every job keeps its progress in a checkpoint folder on shared storage, so it can be stopped
and restarted any number of times without losing or repeating rows:

* ``rating_facts_stream`` appends cleaned, resolved ratings with the file sink, whose commit
  log makes each micro-batch land exactly once.
* Keyed counts (title popularity, member activity, daily updates) keep their running state
  in the state store and write each micro-batch's updated groups, tagged with the batch id,
  to an append-only log. The current result is the latest row per key, so a micro-batch
  replayed after a failure writes the same rows again and changes nothing.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank import schemas
from reelrank.functions.columns import utc_wall_time
from reelrank.plans.ingest import rating_facts

LATENESS = "3 days"


def entry_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """Raw list entries arriving as Parquet files in the folder ``source`` (declared schema),
    optionally only files whose names match ``file_glob``."""
    reader = spark.readStream.schema(schemas.LIST_ENTRIES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def progress_folder(root: str, job: str, source: str) -> str:
    """The folder under ``root`` that keeps one job's results and progress over one source.
    It is the same on every call, so a job that was stopped goes on where it was."""
    return posixpath.join(root, "_streams", f"{job}-{hashlib.sha256(source.encode()).hexdigest()[:16]}")


def start_stream(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def rating_facts_stream(
    entries: DataFrame, members: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Clean and resolve arriving entries (as ``rating_facts``) and append them to the
    rating table at ``sink``. ``members`` is the static member table."""
    rows = rating_facts(entries, members)
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", sink).option("checkpointLocation", checkpoint)
    return start_stream(writer, available_now)


def _log_batches(log: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(log)

    return write


def keyed_counts_stream(
    counts: DataFrame, log: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run a streaming keyed aggregation in update mode, appending each micro-batch's
    updated groups to the log at ``log``."""
    writer = counts.writeStream.outputMode("update").foreachBatch(_log_batches(log)).option("checkpointLocation", checkpoint)
    return start_stream(writer, available_now)


def current_counts(spark: SparkSession, log: str, keys: list[str], values: list[str]) -> DataFrame:
    """Latest value per key from a micro-batch log."""
    logged = spark.read.parquet(log)
    return logged.groupBy(*keys).agg(*[F.max_by(v, "batch_id").alias(v) for v in values])


def item_popularity_counts(entries: DataFrame, members: DataFrame) -> DataFrame:
    facts = rating_facts(entries, members).where(F.col("user_id").isNotNull())
    return facts.groupBy("anime_id").agg(F.count(F.lit(1)).alias("popularity"))


def user_activity_counts(entries: DataFrame, members: DataFrame) -> DataFrame:
    facts = rating_facts(entries, members)
    return facts.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_completed"))


def utc_date(c: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return utc_wall_time(c).cast("date")


def daily_update_counts(entries: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Updates per UTC day and exact status by event time; rows later than ``lateness``
    behind the latest event time seen are dropped, and finished days leave the state."""
    timed = entries.where(F.col("updated_at").isNotNull()).withWatermark("updated_at", lateness)
    grouped = timed.groupBy(F.window("updated_at", "1 day").alias("w"), "status").agg(F.count(F.lit(1)).alias("count"))
    return grouped.select(utc_date(F.col("w.start")).alias("day"), "status", "count")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
