"""Jobs over a folder of raw tables, one per report or stored table.

Each job takes the session and the folder holding ``profiles``, ``titles``,
``title_listing`` and ``list_entries`` (Parquet) and returns a DataFrame. Jobs that store a
table write it under the table store's root (a subfolder of the SQL warehouse unless a root
is given) and return the stored table read back.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reelrank import schemas
from reelrank.functions.columns import conformed, in_member_sample, squared_error
from reelrank.operators import holdout as H
from reelrank.operators import profile as P
from reelrank.operators import reports as B
from reelrank.operators import selection as S
from reelrank.operators import sketches as K
from reelrank.operators import similarity as N
from reelrank.operators import timelines as T
from reelrank.operators.keys import file_order_ids
from reelrank.plans import curation as C
from reelrank.plans import ingest as I
from reelrank.plans import model as M
from reelrank.plans import serving as V
from reelrank.sources.sql import run_sql
from reelrank.sources.tables import TableStore, cut_lineage, input_path, read_input
from reelrank.streaming import lists as L
from reelrank.streaming import ratings as R

DEFAULT_K = 500
PRESET = {"sample_percent": 1.0, "top_popular": 100, "min_items": 5, "max_items": 100}


# ---------------------------------------------------------------- shared inputs

def members(spark: SparkSession, folder: str, keep_all: bool = False) -> DataFrame:
    scan = read_input(spark, folder, "profiles")
    return I.member_dimension(scan, "user_id", keep_all=keep_all)


def facts(spark: SparkSession, folder: str) -> DataFrame:
    """Rating fact rows of the folder's raw tables (not stored)."""
    return I.rating_facts(read_input(spark, folder, "list_entries"), members(spark, folder))


def known_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with a resolved member id."""
    return facts(spark, folder).where(F.col("user_id").isNotNull())


def known_facts_table(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved fact rows written once to the checkpoint folder, for jobs that read them in
    several branches (popularity, member counts, the rows themselves): the name join with
    the member table then runs once instead of once per branch."""
    return cut_lineage(known_facts(spark, folder))


def default_filter(spark: SparkSession, folder: str) -> DataFrame:
    return S.filter_ratings(known_facts_table(spark, folder), top_popular=DEFAULT_K, min_items=5, max_items=10_000)


# ---------------------------------------------------------------- load job

def build_user_dimension(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Member table: contiguous 0-based id per profile row in file order; replaces the stored table."""
    store = store or TableStore(spark)
    return store.replace(members(spark, folder), "member")


def build_item_dimension(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Title table: catalog id, address, title and picture unchanged; replaces the stored table."""
    store = store or TableStore(spark)
    return store.replace(I.item_dimension(read_input(spark, folder, "titles")), "title")


def build_rating_facts(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Rating table: completed, complete entries, truncated scores, resolved member ids."""
    store = store or TableStore(spark)
    return store.replace(facts(spark, folder), "rating")


def etl_full_load(spark: SparkSession, folder: str, store: TableStore | None = None, settings: I.LoadSettings | None = None) -> DataFrame:
    """Whole load job with the shipped filter (1 percent sample, top 100, 5 to 100 entries)."""
    store = store or TableStore(spark)
    s = settings or I.LoadSettings(user_table="etl_member", item_table="etl_title", rating_table="etl_rating")
    return I.etl_main(spark, folder, store, s)


# ---------------------------------------------------------------- selection

def item_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return S.item_popularity(known_facts(spark, folder))


def top_items(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    return S.top_items(S.item_popularity(known_facts(spark, folder)), k)


def filter_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of the 500 most popular titles from members with 5 to 10,000 of them."""
    return default_filter(spark, folder)


def filter_sampled(spark: SparkSession, folder: str, store: TableStore | None = None, sample_percent: float = 1.0) -> DataFrame:
    """The popularity filter over a 1 percent member sample, stored."""
    store = store or TableStore(spark)
    rows = S.filter_sampled(known_facts_table(spark, folder), sample_percent=sample_percent, top_popular=DEFAULT_K)
    return store.replace(rows, "rating_sampled")


def filter_preset(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """The shipped filter script: top 100, 1 percent of members, 5 to 100 entries; stored."""
    store = store or TableStore(spark)
    rows = S.filter_sampled(known_facts_table(spark, folder), **PRESET).select("anime_id", "user_id", "score")
    return store.replace(rows, "rating_preset")


def user_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    return S.with_user_counts(known_facts_table(spark, folder)).select("user_id", "anime_id", "score", "num_items")


def user_sample(spark: SparkSession, folder: str, sample_percent: float = 1.0) -> DataFrame:
    return S.user_sample(known_facts(spark, folder), sample_percent)


def row_sample(spark: SparkSession, folder: str, sample_percent: float = 1.0) -> DataFrame:
    """Single rating rows, chosen by their entry's place in its file and their member id."""
    entries = read_input(spark, folder, "list_entries").select(
        "*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row")
    )
    rows = I.rating_facts(entries, members(spark, folder), carried=("__file", "__row"))
    return S.row_sample(rows, sample_percent, ["__file", "__row", "user_id"]).drop("__file", "__row")


POSITION = ["__place"]


def placed_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The raw list entries with their place in file order, one number rather than a path and a row:
    it goes wherever an entry is sorted or shuffled to."""
    return file_order_ids(read_input(spark, folder, "list_entries"), "__place", id_type="bigint")


def curated_ratings(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """One current, scored rating per member and title; all other entries are stored with the
    reason why they were left out."""
    titles = read_input(spark, folder, "titles")
    return C.curate_ratings(store or TableStore(spark), placed_entries(spark, folder), members(spark, folder), titles, POSITION)


def similar_titles(spark: SparkSession, folder: str) -> DataFrame:
    """For every popular title, the ten titles most alike in how the same members scored them."""
    return N.similar_titles(default_filter(spark, folder).where(F.col("score") != 0))


# ---------------------------------------------------------------- split and index

def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    return H.holdout_split(default_filter(spark, folder))


def item_rank_within_user(spark: SparkSession, folder: str) -> DataFrame:
    rows = default_filter(spark, folder).select("user_id", "anime_id", "score")
    return H.item_rank_within_user(rows).select("user_id", "anime_id", "score", "item_rank")


def id_encoding(spark: SparkSession, folder: str) -> DataFrame:
    return H.id_encoding(default_filter(spark, folder))


def holdout_indexed(spark: SparkSession, folder: str) -> DataFrame:
    return H.holdout_indexed(default_filter(spark, folder))


def cold_start_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows that cannot be scored because member or title has no train row."""
    split = cut_lineage(H.holdout_split(default_filter(spark, folder)))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    tu = train.select("user_id").distinct().withColumn("__u", F.lit(True))
    ti = train.select("anime_id").distinct().withColumn("__i", F.lit(True))
    flagged = test.join(tu, "user_id", "left").join(ti, "anime_id", "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count(F.when(F.col("__u") & F.col("__i"), 1)).alias("scored_rows"),
        F.count(F.when(~(F.coalesce(F.col("__u"), F.lit(False)) & F.coalesce(F.col("__i"), F.lit(False))), 1)).alias("lost_rows"),
        F.count(F.when(F.col("__u").isNull(), 1)).alias("lost_user"),
        F.count(F.when(F.col("__i").isNull(), 1)).alias("lost_item"),
    )


def mean_baseline_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE of predicting the mean train score on the scorable test rows."""
    split = cut_lineage(H.holdout_split(default_filter(spark, folder)))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    mean = train.agg(F.avg(F.col("score").cast("double"))).scalar()
    scorable = test.join(train.select("user_id").distinct(), "user_id", "left_semi").join(
        train.select("anime_id").distinct(), "anime_id", "left_semi"
    )
    return scorable.agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.sqrt(F.avg(squared_error("score", mean))).alias("rmse"),
    ).select("scored_rows", mean.alias("train_mean"), "rmse")


# ---------------------------------------------------------------- model

def _indexed_split(spark: SparkSession, folder: str):
    split = cut_lineage(H.holdout_indexed(default_filter(spark, folder)))
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "test")


def als_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Member and title factors of one fit: rank 10, regParam 0.1, 10 iterations."""
    train, _ = _indexed_split(spark, folder)
    return M.factor_rows(M.fit(train, rank=10, max_iter=10, reg_param=0.1))


def _tuned(spark: SparkSession, folder: str):
    train, test = _indexed_split(spark, folder)
    cvm = M.cross_validate(train)
    return cvm, train, test


def cv_report(spark: SparkSession, folder: str) -> DataFrame:
    cvm, _, _ = _tuned(spark, folder)
    return M.cv_report(cvm)


def train_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Tune by 3-fold cross-validation, refit the best setting, report clamped test RMSE."""
    cvm, _, test = _tuned(spark, folder)
    return _report(cvm, test)


def _report(cvm, test: DataFrame, roles: M.Roles = M.Roles()) -> DataFrame:
    return _setting_report(M.best_setting(cvm), cvm.bestModel, test, roles)


def _setting_report(setting: tuple[int, int, float], model, test: DataFrame, roles: M.Roles) -> DataFrame:
    rank, iters, reg = setting
    ev = M.evaluate(model, test, roles)
    return ev.select(
        F.lit(rank).cast("int").alias("best_rank"),
        F.lit(iters).cast("int").alias("best_max_iter"),
        F.lit(reg).cast("double").alias("best_reg_param"),
        "test_rows",
        "scored_rows",
        "test_rmse",
    )


def als_scored_pairs(spark: SparkSession, folder: str) -> DataFrame:
    cvm, _, test = _tuned(spark, folder)
    return M.scored_pairs(cvm.bestModel, test)


def recommend_top_n(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    cvm, train, _ = _tuned(spark, folder)
    return M.top_n_for_members(cvm.bestModel, train, n)


def recommender_run(spark: SparkSession, folder: str, store: TableStore | None = None, settings: I.LoadSettings | None = None) -> DataFrame:
    """Configured end-to-end run: load stages that are on, the shipped sampled filter
    (stored), then split, index, tune, refit and report test RMSE. Without train rows no setting
    wins; where a small table leaves nothing to compare, the first one does."""
    store = store or TableStore(spark)
    s = settings or I.LoadSettings.from_conf(spark, user_table="run_member", item_table="run_title", rating_table="run_rating")
    roles = M.Roles(user_col=s.user_col, item_col=s.item_col, rating_col=s.rating_col)
    filtered = I.etl_main(spark, folder, store, s)
    if filtered is None:
        filtered = store.read(s.filtered_table)
    split = cut_lineage(H.holdout_indexed(filtered, 0.2, s.user_col, s.item_col, s.rating_col))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    folds = M.usable_folds(M.with_folds(train, roles, 3))[1]
    if folds > 1:
        return _report(M.cross_validate(train, roles), test, roles)
    if folds == 1:
        first = M.GRID_RANKS[0], M.GRID_MAX_ITER[0], M.GRID_REG[0]
        return _setting_report(first, M.fit(train, roles, *first), test, roles)
    return test.agg(F.count(F.lit(1)).alias("test_rows")).select(
        F.lit(None).cast("int").alias("best_rank"),
        F.lit(None).cast("int").alias("best_max_iter"),
        F.lit(None).cast("double").alias("best_reg_param"),
        "test_rows",
        F.lit(0).cast("bigint").alias("scored_rows"),
        F.lit(None).cast("double").alias("test_rmse"),
    )


def rank_watch_plans(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Train and store the factor model on the curated ratings, then rank every member's planned
    titles from the stored model."""
    store = store or TableStore(spark)
    V.train_and_store(store, curated_ratings(spark, folder, store))
    plans = V.planned_titles(store.read(C.REJECTS))
    return V.rank_plans(V.StoredModel.read(store, "watch_model"), plans)


def ranking_backtest(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Whether the model's ten-title lists find members' latest ratings better than popularity."""
    store = store or TableStore(spark)
    return V.ranking_backtest(store, curated_ratings(spark, folder, store))


def publish_recommendations(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Ten titles for every member that are not on their list, stored for publishing."""
    store = store or TableStore(spark)
    ratings = curated_ratings(spark, folder, store)
    model = V.train_and_store(store, ratings)
    lists = V.published_lists(model, ratings, members(spark, folder), read_input(spark, folder, "list_entries"))
    return store.replace(lists, "published_list")


def fold_in_newcomers(spark: SparkSession, folder: str, store: TableStore | None = None, sample_percent: float = 10.0) -> DataFrame:
    """Factor vectors for a tenth of the members, whom the stored model has not been trained on."""
    store = store or TableStore(spark)
    ratings = curated_ratings(spark, folder, store)
    new = in_member_sample("user_id", sample_percent)
    model = V.train_and_store(store, ratings.where(~new), "established_model")
    found = store.replace(V.fold_in(model, ratings.where(new)), "newcomer")
    V.add_members(store, "established_model", found)
    return found


# ---------------------------------------------------------------- profiling

def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    return P.user_activity(facts(spark, folder))


def activity_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.activity_quartiles(facts(spark, folder))


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    m = members(spark, folder, keep_all=True).select("user_id", "days_watched")
    return P.numeric_summary(m, ["user_id", "days_watched"])


def recent_users(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return P.recent_users(members(spark, folder, keep_all=True), n)


PROFILE_URL = "https://watchlog.example.org/profile/listsync_mirror"


def user_lookup_by_url(spark: SparkSession, folder: str, url: str = PROFILE_URL) -> DataFrame:
    return P.user_lookup(members(spark, folder), "user_url", url)


def status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return P.status_breakdown(read_input(spark, folder, "list_entries"))


def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return P.score_distribution(facts(spark, folder))


def repeated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return P.repeated_pairs(known_facts(spark, folder))


def duplicate_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.duplicate_profiles(read_input(spark, folder, "profiles"))


def unknown_user_ratings(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Completed entries whose name matches no profile: written to a quarantine table, then
    counted per name."""
    store = store or TableStore(spark)
    kept = I.kept_entries(read_input(spark, folder, "list_entries"))
    unmatched = P.unmatched_names(kept, read_input(spark, folder, "profiles"))
    quarantine = store.replace(unmatched, "rating_quarantine")
    return P.rows_per_name(quarantine)


def orphan_title_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return P.orphan_title_ratings(facts(spark, folder), read_input(spark, folder, "titles"))


def genre_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return P.genre_vocabulary(read_input(spark, folder, "title_listing"))


def genre_tags(spark: SparkSession, folder: str) -> DataFrame:
    return P.genre_tag_rows(read_input(spark, folder, "title_listing"))


def genre_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return P.genre_popularity(known_facts(spark, folder), read_input(spark, folder, "title_listing"))


def genre_score_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings and mean score per genre tag and member activity band."""
    return P.genre_score_profile(cut_lineage(facts(spark, folder)), read_input(spark, folder, "title_listing"))


def latest_list_state(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every (member name, title) list entry, with how many versions
    arrived; later updates replace earlier ones and re-delivered copies collapse."""
    return P.latest_entries(placed_entries(spark, folder), POSITION)


def member_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Raw list entries per member name and exact status, with the share of the member's entries."""
    return P.member_status_mix(read_input(spark, folder, "list_entries"))


def title_listing_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Titles whose second export disagrees with the catalog on title, media type or episodes."""
    return P.title_listing_conflicts(read_input(spark, folder, "titles"), read_input(spark, folder, "title_listing"))


def title_score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per rated title: catalog title, completed ratings, distinct raters and mean score."""
    return P.title_score_summary(known_facts(spark, folder), read_input(spark, folder, "titles"))


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every list entry with what was known just before it, as training features."""
    return T.point_in_time_features(read_input(spark, folder, "list_entries"))


def rating_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts in which a title is rated far faster than usual."""
    return T.rating_bursts(read_input(spark, folder, "list_entries"))


def rating_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings, raters and mean score by media type, genre and month, with all subtotals."""
    entries, titles, listing = (read_input(spark, folder, t) for t in ("list_entries", "titles", "title_listing"))
    return B.rating_cube(entries, titles, listing)


def active_members(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Daily, weekly and four-weekly active members, estimated from one stored summary per day."""
    store = store or TableStore(spark)
    return B.active_members(store.replace(B.daily_summaries(read_input(spark, folder, "list_entries")), "active_day"))


def sorted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The rating rows ordered by member id (nulls first), then title id: a distributed
    range sort. A row-position tie-breaker spreads a heavily repeated (member, title) pair
    over several range partitions; rows equal in both keys may come in any order."""
    order = [F.col("user_id").asc_nulls_first(), F.col("anime_id").asc(), F.monotonically_increasing_id()]
    return facts(spark, folder).orderBy(*order).select("user_id", "anime_id", "score")


def table_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """First ``n`` raw entries in file order with their 1-based position (a bounded top-n)."""
    from reelrank.sources.delimited import file_order_preview

    return file_order_preview(read_input(spark, folder, "list_entries"), n)


# ---------------------------------------------------------------- store and types

def write_modes(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Replace, append, then a fail-if-exists write that must raise and change nothing."""
    store = store or TableStore(spark)
    rows = facts(spark, folder)
    store.replace(rows, "rating_modes")
    store.append(rows, "rating_modes")
    try:
        store.create(rows, "rating_modes")
    except AnalysisException:
        pass
    else:
        raise RuntimeError("a fail-if-exists write to an existing table did not fail")
    return store.read("rating_modes")


def store_query_result(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Store the shipped filter's result as a named table and read it back through SQL."""
    store = store or TableStore(spark)
    rows = S.filter_sampled(known_facts_table(spark, folder), **PRESET).select("anime_id", "user_id", "score")
    store.replace(rows, "rating_preset_stored")
    store.register("rating_preset_stored")
    return spark.table("rating_preset_stored")


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    entries = read_input(spark, folder, "list_entries")
    return entries.select(*[conformed(f) for f in entries.schema.fields])


def sql_query(spark: SparkSession, folder: str, name: str = "NA") -> DataFrame:
    """Entries of one member name, selected by SQL with the name bound as a parameter."""
    read_input(spark, folder, "list_entries").createOrReplaceTempView("list_entries")
    return run_sql(spark, "SELECT * FROM list_entries WHERE user_name = :name", {"name": name})


# ---------------------------------------------------------------- approximate reports

def approx_activity_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return K.approx_quartiles(P.user_activity(facts(spark, folder)), "n_completed")


def approx_distinct_raters(spark: SparkSession, folder: str) -> DataFrame:
    return K.approx_distinct_raters(known_facts(spark, folder))


def approx_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    entries = read_input(spark, folder, "list_entries")
    return P.numeric_summary(entries.select("score", "episodes_seen"), ["score", "episodes_seen"], exact=False)


def approx_top_items(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    return K.approx_top_items(known_facts(spark, folder), k)


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return K.approx_distinct_counts(facts(spark, folder))


# ---------------------------------------------------------------- streaming

FILES_PER_TRIGGER = 1000


def _entries_stream(
    spark: SparkSession, folder: str, store: TableStore, job: str, files_per_trigger: int = FILES_PER_TRIGGER
) -> tuple[DataFrame, str]:
    """The raw entries as a stream, and the folder that keeps the job's progress over them.
    The entries are the table's folder when it is one, to which files may be added, else the
    single ``list_entries.parquet`` file of ``folder``; a file that was replaced is a new source."""
    path = input_path(folder, "list_entries")
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(jpath)
    source = status.getPath().toString()
    if status.isDirectory():
        entries = R.entry_stream(spark, path, files_per_trigger)
    else:
        entries = R.entry_stream(spark, folder, files_per_trigger, "list_entries.parquet")
        source += f"|{status.getLen()}|{status.getModificationTime()}"
    return entries, R.progress_folder(store.root, job, source)


def _stream_members(spark: SparkSession, folder: str, store: TableStore, job: str) -> DataFrame:
    return store.replace(members(spark, folder), f"{job}_member")


def stream_rating_facts(
    spark: SparkSession, folder: str, store: TableStore | None = None, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Append cleaned, resolved entries to a rating table as they arrive; returns the table.
    A later call, also after a stop, takes up only entries that have not been appended."""
    store = store or TableStore(spark)
    entries, run = _entries_stream(spark, folder, store, "rating_facts", files_per_trigger)
    table = posixpath.join(run, "table")
    known = _stream_members(spark, folder, store, "stream_rating_facts")
    R.run_to_end(R.rating_facts_stream(entries, known, table, posixpath.join(run, "checkpoint")))
    return spark.read.schema(schemas.RATINGS).parquet(table)


def _run_counts(spark: SparkSession, counts: DataFrame, run: str, keys: list[str], values: list[str]) -> DataFrame:
    log = posixpath.join(run, "log")
    R.run_to_end(R.keyed_counts_stream(counts, log, posixpath.join(run, "checkpoint")))
    return R.current_counts(spark, log, keys, values)


def stream_item_popularity(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Title popularity kept current as entries arrive."""
    store = store or TableStore(spark)
    entries, run = _entries_stream(spark, folder, store, "item_popularity")
    counts = R.item_popularity_counts(entries, _stream_members(spark, folder, store, "stream_item_popularity"))
    return _run_counts(spark, counts, run, ["anime_id"], ["popularity"])


def stream_user_activity(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Completed ratings per member kept current as entries arrive."""
    store = store or TableStore(spark)
    entries, run = _entries_stream(spark, folder, store, "user_activity")
    counts = R.user_activity_counts(entries, _stream_members(spark, folder, store, "stream_user_activity"))
    return _run_counts(spark, counts, run, ["user_id"], ["n_completed"])


def stream_daily_updates(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Updates per day and status by event time, tolerating rows up to three days late."""
    entries, run = _entries_stream(spark, folder, store or TableStore(spark), "daily_updates")
    return _run_counts(spark, R.daily_update_counts(entries), run, ["day", "status"], ["count"])


def stream_member_sessions(
    spark: SparkSession, folder: str, store: TableStore | None = None, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Each member's sessions of list editing, kept current as entries arrive, however late."""
    store = store or TableStore(spark)
    entries, run = _entries_stream(spark, folder, store, "member_sessions", files_per_trigger)
    log = posixpath.join(run, "log")
    R.run_to_end(L.session_stream(entries, log, posixpath.join(run, "checkpoint")))
    return store.replace(L.current_sessions(spark, log), "member_session")


def stream_unique_entries(
    spark: SparkSession, folder: str, store: TableStore | None = None, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """List entries as they arrive, without re-delivered copies."""
    entries, run = _entries_stream(spark, folder, store or TableStore(spark), "unique_entries", files_per_trigger)
    unique, aside = posixpath.join(run, "unique"), posixpath.join(run, "aside")
    R.run_to_end(L.unique_entry_stream(entries, unique, aside, posixpath.join(run, "checkpoint")))
    return L.unique_entries(spark, unique)
