"""A training-quality rating table: one current, scored rating per member and title.

Every raw entry gets exactly one outcome, so nothing is lost silently: the rows per outcome add up
to the input, and all entries that are not kept stay in a table of rejects with their reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.columns import truncate_score
from reelrank.operators.skew import key_salts
from reelrank.sources.tables import TableStore, cut_lineage

RATINGS, REJECTS, REPORT = "curated_rating", "curated_reject", "curated_outcome"


def plain_status(c: str = "status") -> Column:
    """A status without edge spaces, in lower case."""
    return F.lower(F.trim(F.col(c)))


def entry_outcomes(entries: DataFrame, members: DataFrame, titles: DataFrame, position: list[str]) -> DataFrame:
    """``entries`` with ``user_id`` and ``outcome``, the first of these that fits:

    missing_key (no name or title id), unknown_member, unknown_title, superseded (the same member
    and title have a later ``updated_at``, null being earliest, or an equal one further on in the
    order of ``position``), not_completed, unscored (no score from 1 to 10) and kept.

    Entries are shuffled once, by member name, for the member's id and the latest entry alike. A
    name with very many entries is dealt over several tasks by title, so all entries of a member
    and title stay together. Title ids are looked up among those that the catalog lacks."""
    parts = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    at = F.struct("updated_at", *position)
    keyed = F.col("user_name").isNotNull() & F.col("anime_id").isNotNull()
    ids = members.groupBy("user_name").agg(F.min("user_id").alias("user_id"))
    unlisted = entries.select("anime_id").distinct().join(titles, "anime_id", "left_anti").withColumn("__unlisted", F.lit(True))
    # Which names are large shows in a part of the rows; it decides only where rows go.
    some = entries.where(F.pmod(F.xxhash64(*position), F.lit(16)) == 0)
    salts = F.broadcast(key_salts(some.where(keyed), "user_name", parts))
    same, number = F.col("user_name") == F.col("__key"), F.coalesce("__salts", F.lit(1))
    part = F.when(keyed, F.pmod(F.xxhash64("anime_id"), number)).otherwise(F.pmod(F.xxhash64(*position), F.lit(parts)))
    dealt = entries.join(salts, same, "left").select(*entries.columns, part.cast("int").alias("__part"))
    dealt = dealt.join(cut_lineage(unlisted), "anime_id", "left")
    repeated = ids.join(salts, same, "left").select(*ids.columns, F.explode(F.sequence(F.lit(0), number - 1)).alias("__part"))
    rows = dealt.join(repeated, ["user_name", "__part"], "left")
    latest = F.max(at).over(Window.partitionBy("user_name", "__part", "anime_id"))
    score = F.col("score")
    outcome = (
        F.when(~keyed, "missing_key")
        .when(F.col("user_id").isNull(), "unknown_member")
        .when(F.col("__unlisted"), "unknown_title")
        .when(~at.eqNullSafe(F.col("__latest")), "superseded")
        .when(plain_status().isNull() | (plain_status() != "completed"), "not_completed")
        .when(score.isNull() | (score < 1) | (score >= 11), "unscored")
        .otherwise("kept")
    )
    user = F.when(keyed, F.col("user_id")).alias("user_id")
    return rows.withColumn("__latest", latest).select(*entries.columns, user, outcome.alias("outcome")).drop(*position)


def curate_ratings(store: TableStore, entries: DataFrame, members: DataFrame, titles: DataFrame, position: list[str]) -> DataFrame:
    """Route all entries, store the kept ratings, the rejects and the rows per outcome, each
    replacing an earlier table, and return the ratings."""
    routed = cut_lineage(entry_outcomes(entries, members, titles, position))
    store.replace(routed.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows")), REPORT)
    store.replace(routed.where("outcome <> 'kept'"), REJECTS)
    kept = routed.where("outcome = 'kept'").select("user_id", "anime_id", truncate_score("score").alias("score"), "updated_at")
    return store.replace(kept, RATINGS)
