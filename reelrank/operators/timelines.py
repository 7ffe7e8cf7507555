"""What was known before each list entry, and bursts of ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import truncate_score
from reelrank.operators.running import running
from reelrank.sources.tables import cut_lineage

ENTRY = ["user_name", "anime_id", "status", "score", "updated_at"]


def _rating() -> Column:
    """The whole-number score of a completed, scored entry, else null."""
    rated = (F.col("status") == "completed") & (F.col("score") >= 1) & ~F.isnan("score")
    return F.when(rated, truncate_score("score"))


def point_in_time_features(entries: DataFrame) -> DataFrame:
    """Every distinct entry with a member, title and time, and what was known just before it:
    the member's latest rating (``last_anime_id``, ``last_score``; of equal times the higher title,
    then the higher score) and number of ratings, and the title's number and mean of ratings.

    Only strictly earlier times count, so rows added later change no earlier row."""
    known = entries.select(*ENTRY).dropna(subset=["user_name", "anime_id", "updated_at"]).distinct()
    rows = cut_lineage(known.withColumn("updated_at", F.unix_micros("updated_at")))
    rating = _rating()
    one = rating.isNotNull().cast("bigint")
    latest = F.when(rating.isNotNull(), F.struct("updated_at", "anime_id", rating.alias("rating")))
    members = running(rows, "user_name", "updated_at", {"member_ratings": one}, {"last": latest})
    last = members.withColumns({"last_anime_id": F.col("last.anime_id"), "last_score": F.col("last.rating")}).drop("last")
    both = running(last, "anime_id", "updated_at", {"title_ratings": one, "total": F.coalesce(rating, F.lit(0))}, stored=rows)
    return both.select(
        *ENTRY[:-1],
        F.timestamp_micros("updated_at").alias("updated_at"),
        "last_anime_id",
        "last_score",
        "member_ratings",
        "title_ratings",
        F.try_divide(F.col("total").cast("double"), "title_ratings").alias("title_mean"),
    )


BURST_TIMES = 4
BURST_PACE = 4


def rating_bursts(entries: DataFrame, times: int = BURST_TIMES, pace: int = BURST_PACE) -> DataFrame:
    """Bursts in which a title is rated far faster than usual, with their ratings, raters and mean
    score, the members who planned the title meanwhile, and the title's mean score outside bursts.

    A burst is a longest run of at least ``times`` different rating times, each at most a
    ``pace``-th of the title's mean gap after the one before. Entries are matched to bursts by the
    latest burst start before them and then by its end, so no title's entries meet all its bursts.
    A score of 0 is none."""
    known = entries.where("anime_id IS NOT NULL AND updated_at IS NOT NULL AND user_name IS NOT NULL")
    rated = known.where("status = 'completed' AND score IS NOT NULL")
    planned = known.where("status = 'plan_to_watch'")
    micros = F.unix_micros("updated_at")
    moments = cut_lineage(rated.select("anime_id", micros.alias("at")).distinct())
    spans = moments.groupBy("anime_id").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"))
    previous = running(moments, "anime_id", "at", tops={"before": F.col("at")})
    # gap <= (last - first) / (n - 1) / pace, in whole numbers
    slow = (F.col("at") - F.col("before")) * (F.col("n") - 1) * pace > F.col("last") - F.col("first")
    starts = cut_lineage(previous.join(spans, "anime_id").select("anime_id", "at", F.when(F.col("before").isNull() | slow, F.col("at")).alias("start")))
    runs = running(starts, "anime_id", "at", tops={"run": F.col("start")}, own=True).groupBy("anime_id", "run").agg(
        F.max("at").alias("end"), F.count(F.lit(1)).alias("n")
    )
    bursts = cut_lineage(runs.where(F.col("n") >= times).select("anime_id", F.col("run").alias("at"), "end"))

    seen = rated.select("anime_id", micros.alias("at"), "user_name", truncate_score("score").alias("score")).unionByName(
        planned.select("anime_id", micros.alias("at"), "user_name"), allowMissingColumns=True
    )
    marks = bursts.unionByName(seen.select("anime_id", "at").distinct(), allowMissingColumns=True)
    marks = cut_lineage(marks.groupBy("anime_id", "at").agg(F.max("end").alias("end")))
    begun = F.when(F.col("end").isNotNull(), F.struct(F.col("at").alias("start"), "end"))
    placed = running(marks, "anime_id", "at", tops={"burst": begun}, own=True)
    inside = F.when(F.col("at") <= F.col("burst.end"), F.col("burst"))
    matched = seen.join(placed.select("anime_id", "at", inside.alias("burst")), ["anime_id", "at"])
    rating, scored = F.col("score").isNotNull(), F.when(F.col("score") != 0, F.col("score"))
    found = cut_lineage(matched.groupBy("anime_id", "burst", "user_name").agg(
        F.count("score").alias("ratings"), F.count(F.when(~rating, 1)).alias("plans"), F.sum(scored).alias("total"), F.count(scored).alias("scores")
    ).groupBy("anime_id", "burst").agg(
        F.sum("ratings").alias("ratings"),
        F.count(F.when(F.col("ratings") > 0, 1)).alias("raters"),
        F.count(F.when(F.col("plans") > 0, 1)).alias("planners"),
        F.try_divide(F.sum("total").cast("double"), F.sum("scores")).alias("mean_score"),
    ))
    usual = found.where("burst IS NULL").select("anime_id", F.col("mean_score").alias("usual_score"))
    return found.where("burst IS NOT NULL").join(usual, "anime_id", "left").select(
        "anime_id",
        F.timestamp_micros("burst.start").alias("burst_start"),
        F.timestamp_micros("burst.end").alias("burst_end"),
        "ratings", "raters", "mean_score", "planners", "usual_score",
    )
