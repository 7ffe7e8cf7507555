"""Declared schemas of the raw inputs and of the stored tables.

Inputs are always read with these schemas, never with inferred types, so a malformed file
fails or yields nulls instead of silently changing a column's type.
"""

from pyspark.sql import types as T

PROFILES = T.StructType(
    [
        T.StructField("user_name", T.StringType()),
        T.StructField("user_url", T.StringType()),
        T.StructField("last_online_date", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("birth_date", T.StringType()),
        T.StructField("joined_date", T.StringType()),
        T.StructField("days_watched", T.DoubleType()),
    ]
)

TITLES = T.StructType(
    [
        T.StructField("anime_id", T.LongType()),
        T.StructField("anime_url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("main_pic", T.StringType()),
        T.StructField("media_type", T.StringType()),
        T.StructField("episodes", T.IntegerType()),
        T.StructField("start_date", T.StringType()),
    ]
)

TITLE_LISTING = T.StructType(
    [
        T.StructField("anime_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("title_english", T.StringType()),
        T.StructField("media_type", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("episodes", T.IntegerType()),
        T.StructField("genre", T.StringType()),
        T.StructField("studio", T.StringType()),
        T.StructField("aired", T.StringType()),
    ]
)

LIST_ENTRIES = T.StructType(
    [
        T.StructField("user_name", T.StringType()),
        T.StructField("anime_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("episodes_seen", T.IntegerType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("notes", T.StringType()),
    ]
)

# Stored tables.
MEMBERS = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("user_url", T.StringType()),
    ]
)

ITEMS = T.StructType(
    [
        T.StructField("anime_id", T.LongType()),
        T.StructField("anime_url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("main_pic", T.StringType()),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("anime_id", T.LongType()),
        T.StructField("score", T.IntegerType()),
    ]
)

RAW_INPUTS = {
    "profiles": PROFILES,
    "titles": TITLES,
    "title_listing": TITLE_LISTING,
    "list_entries": LIST_ENTRIES,
}
