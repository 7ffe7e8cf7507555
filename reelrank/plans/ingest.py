"""The load job: member, title and rating tables from raw inputs, then the stored filter.

Each stage is one lazy plan from scan to Parquet write, and each write replaces the stored
table, so rerunning the job leaves every table as after one run.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.functions.columns import truncate_score
from reelrank.operators.keys import file_order_ids
from reelrank.operators.selection import filter_sampled
from reelrank.operators.skew import balanced_join
from reelrank.sources.tables import TableStore, input_path

USER_FIELDS = ("user_name", "user_url")
ITEM_FIELDS = ("anime_id", "anime_url", "title", "main_pic")
RATING_FIELDS = ("user_name", "anime_id", "score", "status")
KEPT_STATUS = "completed"


def member_dimension(profiles_scan: DataFrame, user_col: str = "user_id", keep_all: bool = False) -> DataFrame:
    """Members with a contiguous 0-based id in file order; the name becomes ``user_name``.

    ``profiles_scan`` must be a direct Parquet scan (see ``file_order_ids``). A name held by
    several rows gets several ids. ``keep_all`` keeps every profile column."""
    numbered = file_order_ids(profiles_scan, user_col, ["user_name", "user_url"])
    return numbered if keep_all else numbered.select(user_col, "user_name", "user_url")


def member_dimension_from_text(
    spark: SparkSession, path: str, schema=schemas.PROFILES, sep: str = "\t", user_col: str = "user_id"
) -> DataFrame:
    """The member dimension from delimited user files (header, declared schema, text kept
    exactly), numbered in file order: files by path, then lines."""
    from reelrank.operators.keys import text_file_order_ids
    from reelrank.sources.delimited import read_delimited

    rows = read_delimited(spark, path, schema, sep, ["user_name", "user_url"], multi_line=False)
    return text_file_order_ids(rows, user_col)


def item_dimension(titles: DataFrame, fields=ITEM_FIELDS) -> DataFrame:
    """Catalog columns copied unchanged."""
    return titles.select(*fields)


def kept_entries(entries: DataFrame, rating_fields=RATING_FIELDS, kept_status: str = KEPT_STATUS) -> DataFrame:
    """Entries whose status is exactly ``kept_status`` and whose loaded fields are all set."""
    cond = F.col("status") == F.lit(kept_status)
    for c in rating_fields:
        cond = cond & F.col(c).isNotNull()
    return entries.where(cond)


def rating_facts(
    entries: DataFrame,
    members: DataFrame,
    user_col: str = "user_id",
    item_col: str = "anime_id",
    rating_col: str = "score",
    kept_status: str = KEPT_STATUS,
    rating_fields: tuple = (),
    carried: tuple = (),
) -> DataFrame:
    """Rating fact rows: kept entries, score truncated to int, name resolved to member ids.
    ``rating_fields`` are further loaded columns that must be set in a kept entry;
    ``carried`` are columns of the entries to keep beside the three of a fact.

    Left join on the exact name: an unknown name keeps one row with a null id, a name held
    by k members gives k rows. The entries of a bulk-import account are spread over several
    tasks (see ``balanced_join``).
    """
    kept = kept_entries(entries, ("user_name", item_col, rating_col, "status", *rating_fields), kept_status).select(
        "user_name", F.col(item_col).cast("bigint").alias(item_col), truncate_score(rating_col).alias(rating_col), *carried
    )
    ids = members.select("user_name", F.col(user_col).cast("int").alias(user_col))
    return balanced_join(kept, ids, ["user_name"], "left", "user_name").select(user_col, item_col, rating_col, *carried)


@dataclass
class LoadSettings:
    """Stage switches, loaded columns and names of the load job. A stage whose field list is
    empty, or the filter without parameters, is skipped. An entry is loaded only when all of
    ``rating_fields`` are set."""

    user_fields: tuple | None = USER_FIELDS
    item_fields: tuple | None = ITEM_FIELDS
    rating_fields: tuple | None = RATING_FIELDS
    filter_params: dict | None = field(
        default_factory=lambda: {"sample_percent": 1.0, "top_popular": 100, "min_items": 5, "max_items": 100}
    )
    user_table: str = "member"
    item_table: str = "title"
    rating_table: str = "rating"
    user_col: str = "user_id"
    item_col: str = "anime_id"
    rating_col: str = "score"

    @property
    def filtered_table(self) -> str:
        return f"{self.rating_table}_filtered"

    @classmethod
    def from_conf(cls, spark: SparkSession, prefix: str = "spark.reelrank.", **defaults) -> "LoadSettings":
        """Settings from the session configuration, e.g. ``spark.reelrank.top_popular=100``.

        Keys: ``user_fields``, ``item_fields``, ``rating_fields`` (comma-separated; empty
        skips the stage), ``do_filter``, ``sample_percent``, ``top_popular``, ``min_items``,
        ``max_items``, the table names and the column roles. Unset keys keep ``defaults`` or
        the shipped values."""
        base = cls(**defaults)

        def get(key, current):
            value = spark.conf.get(prefix + key, None)
            return current if value is None else value

        def fields(key, current):
            value = spark.conf.get(prefix + key, None)
            if value is None:
                return current
            parts = tuple(p.strip() for p in value.split(",") if p.strip())
            return parts or None

        params = dict(base.filter_params or {"sample_percent": 1.0, "top_popular": 100, "min_items": 5, "max_items": 100})
        filt = None
        if str(get("do_filter", "true" if base.filter_params else "false")).lower() in ("true", "yes", "1"):
            filt = {
                "sample_percent": float(get("sample_percent", params["sample_percent"])),
                "top_popular": int(get("top_popular", params["top_popular"])),
                "min_items": int(get("min_items", params["min_items"])),
                "max_items": int(get("max_items", params["max_items"])),
            }
        return cls(
            user_fields=fields("user_fields", base.user_fields),
            item_fields=fields("item_fields", base.item_fields),
            rating_fields=fields("rating_fields", base.rating_fields),
            filter_params=filt,
            user_table=get("user_table", base.user_table),
            item_table=get("item_table", base.item_table),
            rating_table=get("rating_table", base.rating_table),
            user_col=get("user_col", base.user_col),
            item_col=get("item_col", base.item_col),
            rating_col=get("rating_col", base.rating_col),
        )


def _member_columns(s: LoadSettings, name_col: str = "user_name") -> list[str]:
    """Columns of the member table: the id, the name, and the other loaded fields."""
    return [s.user_col, "user_name", *[f for f in s.user_fields if f != name_col and f != "user_name"]]


def load_members(spark: SparkSession, folder: str, store: TableStore, s: LoadSettings) -> DataFrame:
    scan = spark.read.schema(schemas.PROFILES).parquet(input_path(folder, "profiles"))
    dim = member_dimension(scan, s.user_col, keep_all=True)
    return store.replace(dim.select(*_member_columns(s)), s.user_table)


def load_items(spark: SparkSession, folder: str, store: TableStore, s: LoadSettings) -> DataFrame:
    titles = spark.read.schema(schemas.TITLES).parquet(input_path(folder, "titles"))
    return store.replace(item_dimension(titles, s.item_fields).withColumnRenamed("anime_id", s.item_col), s.item_table)


def load_ratings(spark: SparkSession, folder: str, store: TableStore, s: LoadSettings, members: DataFrame) -> DataFrame:
    entries = spark.read.schema(schemas.LIST_ENTRIES).parquet(input_path(folder, "list_entries"))
    roles = {"anime_id": s.item_col, "score": s.rating_col}
    fields = tuple(roles.get(f, f) for f in s.rating_fields)
    facts = rating_facts(entries.withColumnsRenamed(roles), members, s.user_col, s.item_col, s.rating_col, rating_fields=fields)
    return store.replace(facts, s.rating_table)


def store_filtered(store: TableStore, s: LoadSettings, ratings: DataFrame) -> DataFrame:
    """The sampled popularity filter over the stored rating table (null member ids left out,
    as they would act as one giant member), stored as ``<rating_table>_filtered``."""
    params = dict(s.filter_params)
    rows = ratings.where(F.col(s.user_col).isNotNull())
    filtered = filter_sampled(rows, s.user_col, s.item_col, s.rating_col, **params)
    return store.replace(filtered, s.filtered_table)


def etl_main(spark: SparkSession, folder: str, store: TableStore, settings: LoadSettings | None = None) -> DataFrame | None:
    """Run the load stages that are switched on, then the stored filter. A skipped member
    stage means the rating stage resolves names against the stored member table. Returns
    the stored filtered table, or None when the filter is off."""
    s = settings or LoadSettings()
    members = load_members(spark, folder, store, s) if s.user_fields else None
    if s.item_fields:
        load_items(spark, folder, store, s)
    if s.rating_fields:
        if members is None:
            members = store.read(s.user_table)
        ratings = load_ratings(spark, folder, store, s, members)
    else:
        ratings = store.read(s.rating_table)
    if not s.filter_params:
        return None
    return store_filtered(store, s, ratings)


def bulk_append(shards: list[DataFrame], members: DataFrame, store: TableStore, table: str) -> DataFrame:
    """Load rating shards one at a time: each is cleaned and resolved like ``rating_facts``
    and appended to the table that the first shard creates. A rerun starts the table anew."""
    for i, shard in enumerate(shards):
        write = store.append if i else store.replace
        write(rating_facts(shard, members), table)
    return store.read(table, schemas.RATINGS)


def etl_from_text(
    spark: SparkSession,
    data_dir: str,
    store: TableStore,
    settings: LoadSettings | None = None,
    name_col: str = "user_name",
    sep: str = "\t",
    user_file: str = "user.csv",
    item_file: str = "anime.csv",
    shard_substring: str = "user_anime",
) -> DataFrame | None:
    """The load job over delimited files: ``user_file`` (members, numbered in file order),
    ``item_file`` (titles) and every file whose name contains ``shard_substring`` (list
    entries), all with headers; ``name_col`` is the column holding the member name in the
    user and shard files. The settings name columns as these headers do. Empty text in a list
    entry counts as missing. Stages, skipping and the stored filter are as in ``etl_main``."""
    import posixpath

    from reelrank.operators.keys import text_file_order_ids
    from reelrank.sources.delimited import read_by_header, read_shards
    from pyspark.sql import types as T

    s = settings or LoadSettings()
    text = T.StringType()
    members = None
    if s.user_fields:
        fields = dict.fromkeys([name_col, *[f for f in s.user_fields if f != "user_name"]])
        schema = T.StructType([T.StructField(f, text) for f in fields])
        rows = read_by_header(spark, [posixpath.join(data_dir, user_file)], schema, sep).withColumnRenamed(name_col, "user_name")
        members = store.replace(text_file_order_ids(rows, s.user_col).select(*_member_columns(s, name_col)), s.user_table)
    if s.item_fields:
        types = {f.name: f.dataType for f in schemas.TITLES} | {s.item_col: T.LongType()}
        schema = T.StructType([T.StructField(f, types.get(f, text)) for f in s.item_fields])
        store.replace(read_by_header(spark, [posixpath.join(data_dir, item_file)], schema, sep), s.item_table)
    if s.rating_fields:
        if members is None:
            members = store.read(s.user_table)
        types = {f.name: f.dataType for f in schemas.LIST_ENTRIES} | {s.item_col: T.LongType(), s.rating_col: T.DoubleType()}
        others = [f for f in s.rating_fields if f not in ("user_name", name_col)]
        fields = dict.fromkeys([name_col, s.item_col, s.rating_col, "status", *others])
        schema = T.StructType([T.StructField(f, text if f == name_col else types.get(f, text)) for f in fields])
        entries = read_shards(spark, data_dir, shard_substring, schema, sep)
        filled = [F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType == text else F.col(f.name) for f in schema]
        entries = entries.select(*filled).withColumnRenamed(name_col, "user_name")
        facts = rating_facts(entries, members, s.user_col, s.item_col, s.rating_col, rating_fields=tuple(others))
        ratings = store.replace(facts, s.rating_table)
    else:
        ratings = store.read(s.rating_table)
    if not s.filter_params:
        return None
    return store_filtered(store, s, ratings)
