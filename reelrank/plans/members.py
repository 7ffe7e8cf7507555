"""Keeping the stored member table current from newer profile exports.

The load job numbers members by their place in one export, so a newer export would give them other
ids, and stored ratings and models would point at the wrong members. Merging keeps every id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.keys import ordered_ids
from reelrank.sources.tables import TableStore

STORED = "user_id int, user_name string, user_url string, last_online_date string"
DETAILS = ["user_url", "last_online_date"]


def merged_members(stored: DataFrame, export: DataFrame, position: list[str]) -> DataFrame:
    """``stored`` brought up to date from ``export``, whose row order the columns ``position`` give.

    A known name (compared exactly) keeps its id, a new one gets the next free id in the order of
    first rows. The details come from the name's last row, nulls included. Members missing from
    the export stay as they are; rows without a name are left out."""
    at = F.struct(*position)
    latest = export.where(F.col("user_name").isNotNull()).groupBy("user_name").agg(
        F.max_by(F.struct(*DETAILS), at).alias("now"), F.min(at).alias("first_row")
    )
    both = stored.join(latest, "user_name", "full")
    details = [F.when(F.col("now").isNotNull(), F.col(f"now.{c}")).otherwise(F.col(c)).alias(c) for c in DETAILS]
    known = both.where(F.col("user_id").isNotNull()).select("user_id", "user_name", *details)
    next_id = stored.agg(F.coalesce(F.max("user_id") + 1, F.lit(0))).first()[0]
    new = ordered_ids(latest.join(stored, "user_name", "left_anti"), ["first_row"], "user_id", next_id)
    return known.unionByName(new.select("user_id", "user_name", *[F.col(f"now.{c}").alias(c) for c in DETAILS]))


def merge_member_export(store: TableStore, export: DataFrame, position: list[str], table: str = "member") -> DataFrame:
    """Merge ``export`` into the stored member table, which the first merge creates. Readers see the
    old table until the new one is complete, and merging the same export again changes nothing."""
    stored = store.read(table) if store.exists(table) else store.spark.createDataFrame([], STORED)
    return store.replace(merged_members(stored, export, position), table)
