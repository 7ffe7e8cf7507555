"""Exact duplicates of whole texts, found by merging sorted digest runs in a tree.

Documents are dealt over runs by a hash of their id. Each run keeps one entry per distinct
digest: its smallest document id and its row count, sorted by digest. In every round the runs
whose numbers agree but for the last digit are merged into one, again keeping the smallest id,
until a single run is left. A text copied a billion times is thus one entry per run from the
first step on, and the answer goes back the same way: to the entries of each run, then to the
documents of that run, so no task ever sees all copies of a text.

Entries merge only when SHA-256, an independent 64-bit checksum and the byte length all agree.
Everything runs as DataFrame operations in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.frames import table, texts
from reelrank.sources.tables import cut_lineage

FAN_IN = 8
SPACES = r"[\x20\x09-\x0D]+"
TEXT_KEY = ["digest", "checksum", "bytes"]


def _plain(text: str | Column) -> Column:
    """The text with every run of blanks as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def _digests(docs: DataFrame, runs: int) -> DataFrame:
    plain = docs.select("doc_id", _plain("text").alias("plain"))
    return plain.select(
        "doc_id",
        F.pmod(F.xxhash64("doc_id"), F.lit(runs)).cast("int").alias("run"),
        F.unhex(F.sha2("plain", 256)).alias("digest"),
        F.xxhash64("plain").alias("checksum"),
        F.octet_length("plain").alias("bytes"),
    )


def _merge(entries: DataFrame) -> DataFrame:
    """One entry per run and text: the smallest id and the summed number of rows."""
    return entries.groupBy("run", *TEXT_KEY).agg(F.min("keep_id").alias("keep_id"), F.sum("rows").alias("rows"))


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = FAN_IN, runs: int | None = None
) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id`` (smallest id with an equal text),
    ``group_size`` (rows with that text), ``kept`` and ``text_sha256``.

    Texts are equal when they agree after each run of spaces, tabs and line breaks became one
    space; a null text counts as empty. Rows that repeat an id and its text are one document:
    all of them are kept or none. A null id is never the one that stays while another row has
    an id. An empty table gives an empty result. ``runs`` is the number of runs at the
    leaves, by default at least the session's shuffle partitions."""
    spark = docs.sparkSession
    wanted = runs or max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    width = fan_in
    while width < wanted:
        width *= fan_in
    rows = cut_lineage(_digests(texts(docs, id_col, text_col), width))
    leaves = _merge(rows.withColumnRenamed("doc_id", "keep_id").withColumn("rows", F.lit(1)))
    leaves = cut_lineage(leaves.sortWithinPartitions("run", "digest"))
    merged = leaves
    while width > 1:
        width //= fan_in
        merged = _merge(merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int")))
    top = merged.select(*TEXT_KEY, "keep_id", F.col("rows").alias("group_size"))
    per_run = leaves.select("run", *TEXT_KEY).join(top, TEXT_KEY)
    return rows.join(per_run, ["run", *TEXT_KEY]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text an earlier id already holds; columns unchanged.

    Null and empty texts are equal, so one of them stays. Rows are matched by id and text: where an
    id has several texts, only the repeated ones go. Rows that repeat both all stay or all go. An
    empty table stays empty."""
    gone = exact_duplicates(docs, id_col, text_col).where(~F.col("kept"))
    gone = gone.select(F.col("doc_id").alias("__gone"), F.col("text_sha256").alias("__text"))
    same_text = F.sha2(_plain(F.col(text_col).cast("string")).cast("binary"), 256) == F.col("__text")
    return docs.join(gone, (F.col(id_col) == F.col("__gone")) & same_text, "left_anti")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return exact_duplicates(table(spark, folder, "documents"))
