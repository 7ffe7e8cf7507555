"""Profiling: activity statistics, summaries, data-quality reports and genre tags.

Aggregations are plain ``groupBy`` aggregates (partial aggregation before the shuffle).
Exact quantiles are computed by a distributed sort, never by holding every value in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.columns import genre_tags
from reelrank.operators.skew import balanced_join
from reelrank.sources.tables import cut_lineage

QUARTILES = (0.25, 0.5, 0.75)


def user_activity(ratings: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Rows per member, ``n_completed``; a null member id forms one group of its own."""
    return ratings.groupBy(user_col).agg(F.count(F.lit(1)).alias("n_completed"))


def exact_quantiles(values: DataFrame, col: str, qs=QUARTILES, names=None) -> DataFrame:
    """One row of exact quantiles of ``col`` (nulls ignored), interpolated linearly at
    position ``q * (n - 1)`` of the sorted values; null when there are no values. Columns
    are named by ``names`` (default ``p25`` style). See ``column_quantiles``."""
    names = names or [f"p{int(round(q * 100))}" for q in qs]
    long = column_quantiles(values, [col], qs)
    return long.agg(*[F.max(F.when(F.col("q") == F.lit(float(q)), F.col("value"))).alias(n) for q, n in zip(qs, names)])


def activity_quartiles(ratings: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Exact 25th, 50th and 75th percentiles of rows per member (null-id group included).

    ``percentile`` keeps one counter per distinct value, and per-member counts have few
    distinct values, so the exact aggregate stays small at any scale."""
    act = user_activity(ratings, user_col)
    return act.agg(
        *[F.percentile(F.col("n_completed").cast("double"), q).alias(f"p{int(q * 100)}") for q in QUARTILES]
    )


SUMMARY_STATS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")


def column_quantiles(df: DataFrame, cols: list[str], qs=QUARTILES) -> DataFrame:
    """Exact interpolated quantiles of several columns in one distributed sort: rows
    (column, q, value). Values are stacked as (column, value) pairs, range-sorted with a
    row-position tie-breaker (so a common value spreads over several partitions) and
    written once; a value's rank within its column is its segment's offset plus its place
    in the partition."""
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("__col"), F.col(c).cast("double").alias("__v")) for c in cols])).alias("__s")
    ).select("__s.*").where(F.col("__v").isNotNull()).withColumn("__tie", F.monotonically_increasing_id())
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["__col", "__v", "__tie"]
    ranged = (
        stacked.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    ranged = cut_lineage(ranged)
    sizes = ranged.groupBy("__part", "__col").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    w = Window.partitionBy("__col").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    totals = sizes.groupBy("__col").agg(F.sum("__n").alias("__total"))
    pos = ranged.join(F.broadcast(offsets.select("__part", "__col", "__first", "__offset")), ["__part", "__col"]).select(
        "__col", "__v", (F.col("__offset") + F.col("__mid") - F.col("__first")).alias("__pos")
    )
    at = {q: F.lit(float(q)) * (F.col("__total") - F.lit(1)) for q in qs}
    wanted = F.lit(False)
    for q in qs:
        lo = F.floor(at[q])
        wanted = wanted | (F.col("__pos") == lo) | (F.col("__pos") == lo + F.lit(1))
    near = pos.join(F.broadcast(totals), "__col").where(wanted)
    aggs = []
    for i, q in enumerate(qs):
        lo = F.floor(at[q])
        aggs += [
            F.max(F.when(F.col("__pos") == lo, F.col("__v"))).alias(f"lo{i}"),
            F.max(F.when(F.col("__pos") == lo + F.lit(1), F.col("__v"))).alias(f"hi{i}"),
            F.first(at[q] - lo).alias(f"fr{i}"),
        ]
    picked = near.groupBy("__col").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(q)).alias("q"),
                F.when(F.col(f"fr{i}") > 0, F.col(f"lo{i}") + F.col(f"fr{i}") * (F.col(f"hi{i}") - F.col(f"lo{i}")))
                .otherwise(F.col(f"lo{i}"))
                .alias("value"),
            )
            for i, q in enumerate(qs)
        ]
    )
    return picked.select(F.col("__col").alias("column"), F.inline(rows))


def numeric_summary(df: DataFrame, cols: list[str], exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Rows ``statistic`` x columns: count, mean, sample std, min, quartiles, max over the
    non-null values of each column, as doubles. Quartiles are exact (one distributed sort for
    all columns) or, with ``exact=False``, ``percentile_approx`` within ``1/accuracy`` rank
    error. A statistic over no values, or std over one value, is null.

    The moments of all columns come from one aggregate; everything is turned into long rows
    (statistic, column, value) and pivoted, so no join of results is needed."""
    stats = {
        "count": lambda x: F.count(x).cast("double"),
        "mean": F.avg,
        "std": F.stddev_samp,
        "min": F.min,
        "max": F.max,
    }
    moments = df.agg(*[fn(F.col(c).cast("double")).alias(f"{name}|{c}") for c in cols for name, fn in stats.items()])
    fixed = df.sparkSession.createDataFrame([(s, cols[0], None) for s in SUMMARY_STATS], "statistic string, column string, value double")
    longs = [fixed, _to_long(moments, [(f"{name}|{c}", name, c) for c in cols for name in stats])]
    names = {0.25: "25%", 0.5: "50%", 0.75: "75%"}
    if exact:
        quart = column_quantiles(df, cols, QUARTILES).select(
            F.create_map(*[x for q, n in names.items() for x in (F.lit(q), F.lit(n))])[F.col("q")].alias("statistic"),
            "column",
            "value",
        )
        longs.append(quart)
    else:
        approx = df.agg(
            *[F.percentile_approx(F.col(c).cast("double"), q, accuracy).alias(f"{names[q]}|{c}") for c in cols for q in QUARTILES]
        )
        longs.append(_to_long(approx, [(f"{names[q]}|{c}", names[q], c) for c in cols for q in QUARTILES]))
    long = longs[0]
    for other in longs[1:]:
        long = long.unionByName(other)
    wide = long.groupBy("statistic").pivot("column", list(cols)).agg(F.max("value"))
    order = F.array_position(F.array(*[F.lit(s) for s in SUMMARY_STATS]), F.col("statistic"))
    return wide.orderBy(order).select("statistic", *cols)


def _to_long(one_row: DataFrame, items: list[tuple[str, str, str]]) -> DataFrame:
    """(source column, statistic, column) triples of a one-row frame as long rows."""
    rows = F.array(
        *[
            F.struct(F.lit(stat).alias("statistic"), F.lit(col).alias("column"), F.col(f"`{src}`").cast("double").alias("value"))
            for src, stat, col in items
        ]
    )
    return one_row.select(F.inline(rows))


def recent_users(members: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` members most recently online by the last-online text, descending by code
    point (no date parsing), nulls last, then member id. A bounded top-n."""
    order = [F.col("last_online_date").desc_nulls_last(), F.col("user_id").asc()]
    top = members.select("user_id", "user_name", "last_online_date").orderBy(*order).limit(int(n))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "user_id", "user_name", "last_online_date")


def user_lookup(members: DataFrame, column: str, value: str) -> DataFrame:
    """Members whose ``column`` equals ``value`` exactly (pushed down to the scan)."""
    return members.where(F.col(column) == F.lit(value))


def status_breakdown(entries: DataFrame, kept_status: str = "completed") -> DataFrame:
    """Raw entries per exact status text (null is one group) and whether the load keeps it."""
    return entries.groupBy("status").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "loaded", F.coalesce(F.col("status") == F.lit(kept_status), F.lit(False))
    )


def score_distribution(ratings: DataFrame, rating_col: str = "score") -> DataFrame:
    """Rows per score value and their share of all rows. The share's window runs over the
    grouped result, one row per distinct score."""
    g = ratings.groupBy(rating_col).agg(F.count(F.lit(1)).alias("rows"))
    return g.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


def repeated_pairs(ratings: DataFrame, user_col="user_id", item_col="anime_id", rating_col="score") -> DataFrame:
    """(member, title) pairs with more than one row, with how far their scores disagree."""
    return (
        ratings.groupBy(user_col, item_col)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(rating_col).alias("distinct_scores"),
            F.min(rating_col).alias("min_score"),
            F.max(rating_col).alias("max_score"),
        )
        .where(F.col("copies") > 1)
    )


def duplicate_profiles(profiles: DataFrame, key: str = "user_name") -> DataFrame:
    """Names held by more than one profile row: ``copies`` and ``distinct_rows`` (distinct
    over all columns, nulls equal). Two grouping steps; no row list is gathered."""
    per_row = profiles.groupBy(*profiles.columns).agg(F.count(F.lit(1)).alias("__c"))
    return (
        per_row.groupBy(key)
        .agg(F.sum("__c").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("copies") > 1)
    )


def unmatched_names(kept_entries: DataFrame, profiles: DataFrame, key: str = "user_name") -> DataFrame:
    """Entries whose name matches no profile exactly (anti-join)."""
    return balanced_join(kept_entries, profiles.select(key), [key], "left_anti", key)


def rows_per_name(entries: DataFrame, key: str = "user_name") -> DataFrame:
    return entries.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def orphan_title_ratings(ratings: DataFrame, titles: DataFrame, item_col="anime_id", user_col="user_id") -> DataFrame:
    """Ratings of titles missing from the catalog, per title: rows and distinct raters."""
    per_title = ratings.groupBy(item_col).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(user_col).alias("raters"))
    return per_title.join(titles.select(item_col), item_col, "left_anti")


def genre_tag_rows(listing: DataFrame, sep: str = ", ", missing: str = "NONE") -> DataFrame:
    """One row per listing line and tag: anime_id, 1-based ``pos``, ``tag``."""
    return listing.select("anime_id", F.posexplode(genre_tags("genre", sep, missing)).alias("pos0", "tag")).select(
        "anime_id", (F.col("pos0") + 1).cast("int").alias("pos"), "tag"
    )


def genre_vocabulary(listing: DataFrame, sep: str = ", ", missing: str = "NONE") -> DataFrame:
    """Distinct tags over the whole listing."""
    return listing.select(F.explode(genre_tags("genre", sep, missing)).alias("tag")).distinct()


def genre_popularity(ratings: DataFrame, listing: DataFrame, item_col="anime_id", user_col="user_id") -> DataFrame:
    """Per tag: rating rows (each counted once per distinct tag of its title) and distinct
    raters. Repeated listing lines count once; unlisted titles count nowhere."""
    pairs = genre_tag_rows(listing).select(item_col, "tag").distinct()
    rated = ratings.groupBy(user_col, item_col).agg(F.count(F.lit(1)).alias("__rows"))
    joined = balanced_join(rated, pairs, [item_col], "inner", item_col)
    return joined.groupBy("tag").agg(F.sum("__rows").alias("ratings"), F.count_distinct(user_col).alias("raters"))


def genre_score_profile(ratings: DataFrame, listing: DataFrame, item_col="anime_id", user_col="user_id", rating_col="score") -> DataFrame:
    """Per tag and activity band: rating rows, those with a score (0 means not scored) and their
    mean. Bands 1 to 4 are the quartiles of rows per member, upper bounds included; rows
    without a member count towards the quartiles only.

    Rows shrink to (member, title) pairs, then to (title, band), before tags multiply them."""
    scored = F.when(F.col(rating_col) != 0, F.col(rating_col))
    measures = [F.count(F.lit(1)).alias("ratings"), F.count(scored).alias("scored_ratings"), F.sum(scored).alias("__total")]
    pairs = ratings.where(F.col(user_col).isNotNull()).groupBy(user_col, item_col).agg(*measures)
    bounds = activity_quartiles(ratings, user_col).select(F.struct("p25", "p50", "p75")).scalar()
    activity = user_activity(ratings, user_col).withColumn("__bounds", bounds)
    above = [(F.col("n_completed") > F.col(f"__bounds.{q}")).cast("int") for q in ("p25", "p50", "p75")]
    bands = activity.select(user_col, (F.lit(1) + above[0] + above[1] + above[2]).alias("band"))

    def summed(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("ratings", "scored_ratings", "__total")])

    per_title = summed(pairs.join(bands, user_col), item_col, "band")
    tags = genre_tag_rows(listing).select(item_col, "tag").distinct()
    per_tag = summed(per_title.join(tags, item_col), "tag", "band")
    return per_tag.select("tag", "band", "ratings", "scored_ratings", F.try_divide(F.col("__total").cast("double"), "scored_ratings").alias("mean_score"))


def latest_entries(entries: DataFrame, position: list[str]) -> DataFrame:
    """The current state of each (member name, title) list entry: the row with the latest
    ``updated_at`` (null counts as oldest), a later arrival winning ties. ``position`` names
    the columns giving arrival order.

    A ``max_by`` aggregate, combined map-side, rather than a window: a bulk account that
    lists one title thousands of times adds no hot task."""
    keyed = entries.where(F.col("user_name").isNotNull() & F.col("anime_id").isNotNull())
    value_cols = [c for c in entries.columns if c not in ("user_name", "anime_id") and c not in position]
    order = F.struct(F.col("updated_at"), *[F.col(c) for c in position])
    latest = keyed.groupBy("user_name", "anime_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in value_cols]), order).alias("__last"),
        F.count(F.lit(1)).alias("versions"),
    )
    return latest.select("user_name", "anime_id", *[F.col(f"__last.{c}").alias(c) for c in value_cols], "versions")


def title_score_summary(ratings: DataFrame, titles: DataFrame, item_col="anime_id", user_col="user_id", rating_col="score") -> DataFrame:
    """Per rated title: its catalog title (null when missing from the catalog), rating rows,
    distinct raters, rows with a score and their mean score (0 means not scored)."""
    scored = F.when(F.col(rating_col) > 0, F.col(rating_col).cast("double"))
    per_title = ratings.groupBy(item_col).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct(user_col).alias("raters"),
        F.count(scored).alias("scored"),
        F.avg(scored).alias("mean_score"),
    )
    names = titles.select(item_col, "title")
    return per_title.join(names, item_col, "left").select(item_col, "title", "ratings", "raters", "scored", "mean_score")


def member_status_mix(entries: DataFrame) -> DataFrame:
    """Raw entries per member name and exact status text, with the member's share of its
    own entries in that status: bulk-import accounts and unusual lists stand out before any
    filtering. The share's window runs over the grouped rows, at most one per status text."""
    g = entries.groupBy("user_name", "status").agg(F.count(F.lit(1)).alias("rows"))
    return g.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("user_name")))


def title_listing_conflicts(titles: DataFrame, listing: DataFrame) -> DataFrame:
    """Listed titles whose second export disagrees with the catalog on the title text, the
    media type or the episode count (nulls compare equal to nulls only). Repeated listing
    lines count once; ids missing from the catalog are left out."""
    cat = titles.select(
        "anime_id",
        F.col("title").alias("catalog_title"),
        F.col("media_type").alias("catalog_media_type"),
        F.col("episodes").alias("catalog_episodes"),
    )
    lst = listing.select(
        "anime_id",
        F.col("title").alias("listing_title"),
        F.col("media_type").alias("listing_media_type"),
        F.col("episodes").alias("listing_episodes"),
    ).distinct()
    same = (
        F.col("catalog_title").eqNullSafe(F.col("listing_title"))
        & F.col("catalog_media_type").eqNullSafe(F.col("listing_media_type"))
        & F.col("catalog_episodes").eqNullSafe(F.col("listing_episodes"))
    )
    return cat.join(lst, "anime_id").where(~same).select(
        "anime_id",
        "catalog_title",
        "listing_title",
        "catalog_media_type",
        "listing_media_type",
        "catalog_episodes",
        "listing_episodes",
    )
