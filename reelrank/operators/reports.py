"""Reports over many groupings at once: the rating cube, and active members of any range of days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import truncate_score, utc_wall_time
from reelrank.operators.profile import genre_tag_rows
from reelrank.operators.skew import key_salts

SPLITS = ["media_type", "tag", "month"]
MEASURES = ["ratings", "total", "scores"]
FLAGS = [f"by_{c}" for c in SPLITS]
# A row falls into some twenty groups, so members are dealt into that many more, smaller parts.
PARTS = 8


def _split_by(*columns: str) -> Column:
    """Whether a row is split by media type and by month, with their values where it is."""
    fields = []
    for c in ("media_type", "month"):
        fields += [F.lit(c in columns).alias(f"by_{c}"), F.when(F.lit(c in columns), F.col(c)).alias(c)]
    return F.struct(*fields)


def _per_member(rows: DataFrame) -> DataFrame:
    """One row per member and group of the cube that the member has ratings in."""
    whole = F.array(F.struct(F.lit(False).alias("by_tag"), F.lit(None).cast("string").alias("tag")))
    tags = F.concat(whole, F.coalesce("tags", F.slice(whole, 1, 0)))
    levels = F.array(_split_by(), _split_by("media_type"), _split_by("month"), _split_by("media_type", "month"))
    tagged = rows.select("user_name", *MEASURES, levels.alias("levels"), F.inline(tags))
    groups = tagged.select("user_name", *MEASURES, "by_tag", "tag", F.inline("levels"))
    return groups.groupBy("user_name", *FLAGS, *SPLITS).agg(*[F.sum(m).alias(m) for m in MEASURES])


def rating_cube(entries: DataFrame, titles: DataFrame, listing: DataFrame) -> DataFrame:
    """Ratings, raters and mean score for all eight combinations of media type, genre tag and month.

    ``by_...`` tells which columns a row is split by: a null under a true flag is a group of its
    own (a title without a media type, a rating without a date). Split by tag, a rating counts once
    for each tag of its title and titles missing from ``listing`` count nowhere. A score of 0 is
    none. Rows shrink to one per member, title and month, and those of one member come together,
    before tags and subtotals multiply them; only members with very many rows stay spread out."""
    rated = entries.where("status = 'completed' AND user_name IS NOT NULL AND anime_id IS NOT NULL AND score IS NOT NULL")
    month = F.trunc(utc_wall_time("updated_at").cast("date"), "month").alias("month")
    score = F.nullif(truncate_score("score"), F.lit(0))
    shrunk = rated.groupBy("user_name", "anime_id", month).agg(
        F.count(F.lit(1)).alias("ratings"), F.coalesce(F.sum(score), F.lit(0)).alias("total"), F.count(score).alias("scores")
    )
    tag = F.struct(F.lit(True).alias("by_tag"), "tag")
    tags = genre_tag_rows(listing).select("anime_id", "tag").distinct().groupBy("anime_id").agg(F.collect_list(tag).alias("tags"))
    typed = shrunk.join(titles.select("anime_id", "media_type"), "anime_id", "left").join(tags, "anime_id", "left")
    partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bulk = F.broadcast(key_salts(rated, "user_name", partitions))
    is_bulk = F.col("user_name") == F.col("__key")
    few = _per_member(typed.join(bulk, is_bulk, "left_anti").repartition(partitions * PARTS, "user_name"))
    many = _per_member(typed.join(bulk, is_bulk, "left_semi"))
    both = few.unionByName(many).groupBy(*FLAGS, *SPLITS).agg(*[F.sum(m).alias(m) for m in MEASURES], F.count(F.lit(1)).alias("raters"))
    mean = F.try_divide(F.col("total").cast("double"), "scores").alias("mean_score")
    return both.select(*FLAGS, *SPLITS, "ratings", "raters", mean)


# About 1.2 percent standard error; a day's summary takes at most 8 KB.
SKETCH_BITS = 13


def daily_summaries(entries: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """``day, members``: a mergeable sketch of the members with an entry updated on each UTC day."""
    active = entries.where("user_name IS NOT NULL AND updated_at IS NOT NULL")
    return active.groupBy(utc_wall_time("updated_at").cast("date").alias("day")).agg(F.hll_sketch_agg("user_name", bits).alias("members"))


def active_members(summaries: DataFrame, ranges: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Estimated distinct members active in the ``days`` up to and including each calendar ``day``,
    from ``daily_summaries`` alone. Every day from the first to the last one counts."""
    span = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day")).select("day", F.explode(F.array(*map(F.lit, ranges))).alias("days"))
    # A day's summary takes part in the ranges that end up to ``days - 1`` days later.
    parts = summaries.select(F.explode(F.array(*map(F.lit, ranges))).alias("days"), "day", "members").select(
        "days", F.explode(F.sequence("day", F.date_add("day", F.col("days") - 1))).alias("day"), "members"
    )
    merged = parts.groupBy("day", "days").agg(F.hll_sketch_estimate(F.hll_union_agg("members")).alias("members"))
    return days.join(merged, ["day", "days"], "left").select("day", "days", F.coalesce("members", F.lit(0)).cast("bigint").alias("members"))
