"""The history of members' list entries: every version with the time in which it held.

Deliveries come late and overlap, so the store keeps each moment at which an entry was seen, not
only its versions: a late row may fall between two moments that looked like one version. A delivery
is added to those before it, and the history is settled when it is read, so that merging costs as
much as the delivery is large, not as the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank import schemas
from reelrank.sources.tables import TableStore

MOMENT = ["user_name", "anime_id", "updated_at"]
STATE = ["status", "score"]


def entry_moments(delivery: DataFrame, position: list[str]) -> DataFrame:
    """One row per member, title and time; the last row in the order of ``position`` decides."""
    known = delivery.dropna(subset=MOMENT)
    last = known.groupBy(*MOMENT).agg(F.max_by(F.struct(*STATE), F.struct(*position)).alias("last"))
    return last.select(*MOMENT, *[F.col(f"last.{c}").alias(c) for c in STATE])


def entry_versions(moments: DataFrame) -> DataFrame:
    """Versions of each entry: a new one starts wherever status or score differ from the moment
    before (null equals null) and holds until the next one."""
    own = Window.partitionBy("user_name", "anime_id").orderBy("updated_at")
    before = F.lag(F.struct(*STATE)).over(own)
    starts = moments.withColumn("__same", before.isNotNull() & before.eqNullSafe(F.struct(*STATE))).where("NOT __same")
    return starts.select(
        "user_name", "anime_id", F.row_number().over(own).alias("version"), *STATE,
        F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(own).alias("valid_to"),
    )


def stored_moments(store: TableStore, table: str) -> DataFrame:
    """The moments of all deliveries with the number of their ``delivery``, null for the first ones
    of a table that had no such column yet."""
    return store.read(table, T.StructType([*[schemas.LIST_ENTRIES[c] for c in MOMENT + STATE], T.StructField("delivery", T.IntegerType())]))


def merge_delivery(store: TableStore, delivery: DataFrame, position: list[str], table: str = "entry_moment") -> DataFrame:
    """Merge a delivery of list entries into the stored history and return all versions. Where several
    know a moment, the latest delivery decides, so merging it again changes nothing."""
    number = 1
    if store.exists(table):
        number += stored_moments(store, table).agg(F.max("delivery")).first()[0] or 0
    store.append(entry_moments(delivery, position).withColumn("delivery", F.lit(number)), table)
    # Dealt by entry, the moments need no further shuffle for their versions.
    moments = stored_moments(store, table).repartition("user_name", "anime_id")
    return entry_versions(entry_moments(moments, ["delivery"]))
