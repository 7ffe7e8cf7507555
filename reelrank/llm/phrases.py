"""Phrases whose words occur together more often than apart, per language.

All phrase lengths are counted from one table. Each word is the start of a window of the longest
length, padded with nulls where its piece of text ends, and only distinct windows are counted.
A shorter phrase is the beginning of the windows that start with it, so a ROLLUP over the window's
columns sums every length without listing shorter runs of words.

Most windows cannot begin a frequent phrase. A phrase is never more frequent than any part of it,
so words and pairs are first counted by hash bucket, then runs of three whose pairs are frequent. A
window ends before the first run in a bucket below the threshold, which changes no count that
matters. There is about one bucket per 32 bytes of text and at most 2**30, one bit each in the
tasks; over more text than about 100 GB fewer windows are shortened, with the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.frames import table
from reelrank.llm.hashing import GOLDEN, mix
from reelrank.llm.words import Words, slices, text_hashes
from reelrank.sources.tables import cut_lineage

LONGEST = 4
LEAST = 30
TOP = 2000
COVERED = 80  # percent of a phrase's occurrences that lie in one longer phrase
BREAKS = r"[.,;:!?\x0A-\x0D]"
BYTES_PER_BUCKET = 32
MOST_BUCKET_BITS = 30

WINDOW = [f"w{i}" for i in range(1, LONGEST + 1)]


class Pieces:
    """The words of some texts, cut into pieces at punctuation and line breaks. ``follows[i]``
    says whether word i + 1 stands in the same piece as word i."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        cut = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BREAKS)
        self.words = Words(cut.flatten())
        coded = langs.dictionary_encode()
        self.langs = coded.dictionary
        per_piece = np.repeat(coded.indices.to_numpy(), np.diff(cut.offsets.to_numpy()))
        self.lang = np.repeat(per_piece, self.words.sizes)
        self.follows = np.ones(len(self.lang), bool)
        self.follows[self.words.start[1:][self.words.sizes > 0] - 1] = False

    def buckets(self, bits: int) -> list[np.ndarray]:
        """Hash buckets of the runs of one, two and three words from each word on, by language."""
        word = text_hashes(self.words.words)
        runs = [mix(text_hashes(self.langs)[self.lang] * GOLDEN + word)]
        for size in (1, 2):
            runs.append(mix(runs[-1][:-1] * GOLDEN + word[size:]))
        return [(run >> np.uint64(64 - bits)).astype(np.int64) for run in runs]

    def reach(self, buckets: list[np.ndarray], frequent: list[np.ndarray]) -> np.ndarray:
        """How many words a frequent phrase can have that starts at each word. ``frequent`` has the
        bitmap for runs of one and two words, then the one for three, as far as they are known."""
        n = len(self.lang)
        size, may = np.zeros(n, np.int8), np.ones(n, bool)
        for k in range(1, LONGEST + 1):
            if k > 1:
                may[:-1] &= may[1:] & self.follows[:-1]
                may[-1] = False
            known = [*frequent[:1], *frequent[:1], *frequent[1:]][k - 1 : k] if k <= len(buckets) else []
            for bitmap in known:
                may[: len(buckets[k - 1])] &= _has(bitmap, buckets[k - 1])
            size[may] = k
        return size


def _map(docs: DataFrame, step: Callable[[Pieces], pa.Table], ddl: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                pieces = Pieces(part.column("lang"), part.column("text"))
                if len(pieces.lang):
                    yield from step(pieces).to_batches()

    return docs.mapInArrow(run, ddl)


def frequent_buckets(docs: DataFrame, least: int, bits: int, known: Broadcast | None = None) -> np.ndarray:
    """A bit for each bucket: whether its runs occur ``least`` times altogether. Counts words and
    pairs, or with their bitmap ``known`` the runs of three words that can be frequent."""

    def count(pieces: Pieces) -> pa.Table:
        buckets = pieces.buckets(bits)
        reach = pieces.reach(buckets, [known.value] if known else [])
        runs = [buckets[k - 1][reach[: len(buckets[k - 1])] >= k] for k in ((3,) if known else (1, 2))]
        bucket, n = np.unique(np.concatenate(runs), return_counts=True)
        return pa.table({"bucket": bucket.astype(np.int32), "n": n})

    counts = _map(docs, count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    bit = F.expr("shiftleft(1L, bucket & 63)")
    full = counts.where(F.col("n") >= least).groupBy(F.expr("bucket >> 6").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(max(1 << bits >> 6, 1), np.int64)
    words[full["at"].to_numpy()] = full["bits"].to_numpy()
    return words


def _has(bitmap: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    return (bitmap[bucket >> 6] >> (bucket & 63)) & 1 == 1


def window_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang, w1 .. w4, n``: how often each padded window occurs, in partial sums. Windows end
    before a word that cannot continue a phrase of ``least`` occurrences."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(int(size // BYTES_PER_BUCKET).bit_length(), 10), MOST_BUCKET_BITS)
    context = docs.sparkSession.sparkContext
    pairs = context.broadcast(frequent_buckets(docs, least, bits))
    triples = context.broadcast(frequent_buckets(docs, least, bits, pairs))

    def count(pieces: Pieces) -> pa.Table:
        reach = pieces.reach(pieces.buckets(bits), [pairs.value, triples.value])
        inside = np.zeros(len(reach), bool)
        for i in range(LONGEST):
            inside[i:] |= reach[: len(reach) - i] > i
        # Only words that can be part of a phrase are numbered.
        coded = pc.if_else(pa.array(inside), pieces.words.words, None).dictionary_encode()
        codes = np.concatenate([pc.fill_null(coded.indices, 0).to_numpy(), np.zeros(LONGEST, np.int32)])
        columns = {"lang": pa.array(pieces.lang)}
        for i, name in enumerate(WINDOW):
            columns[name] = pa.array(codes[i : i + len(reach)], mask=reach <= i)
        counted = pa.table(columns).group_by(["lang", *WINDOW], use_threads=False).aggregate([([], "count_all")])
        text = {name: coded.dictionary.take(counted[name].combine_chunks()).cast(pa.string()) for name in WINDOW}
        return pa.table({"lang": pieces.langs.take(counted["lang"].combine_chunks()), **text, "n": counted["count_all"]})

    return _map(docs, count, "lang string, " + ", ".join(f"{w} string" for w in WINDOW) + ", n bigint")


def phrase_counts(windows: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, size, n`` of all phrases of 1 to 4 words with ``least`` occurrences; a row of
    size 0 holds the number of all words of a language."""
    rolled = windows.rollup("lang", *WINDOW).agg(F.sum("n").alias("n"), F.grouping_id().alias("rolled"))
    size = F.lit(LONGEST) - F.bit_count("rolled")
    # A null in the last column that is not summed over is padding: the phrase is shorter.
    full = (size == 0) | F.get(F.array(*WINDOW), size - 1).isNotNull()
    kept = rolled.where((size >= 0) & full & ((F.col("n") >= least) | (size == 0)))
    return kept.select("lang", F.concat_ws(" ", *WINDOW).alias("phrase"), size.cast("int").alias("size"), "n")


def _joined(words: Column, first: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def best_phrases(counts: DataFrame, top: int = TOP, covered: int = COVERED) -> DataFrame:
    """Score, thin out and rank the phrases of ``phrase_counts``."""
    words, size = F.split("phrase", " "), F.col("size")
    several = counts.where(size >= 2)
    part = counts.where(size >= 1).select("lang", F.col("phrase").alias("part"), F.col("n").alias("of_part"))
    k = F.col("k")
    cuts = several.select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _joined(words, F.lit(1), k).alias("first"), _joined(words, k + 1, size - k).alias("rest")
    )
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(part.withColumnsRenamed({"part": side, "of_part": name}), ["lang", side])
    score = F.expr("cast(cast(a as decimal(19, 0)) * 2000000 div (cast(l as decimal(19, 0)) + r) as bigint)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: _joined(words, i, n))
    ))
    longer = counts.where(size >= 3).select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    alone = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(19, 0)") * 100 < F.col("a").cast("decimal(19, 0)") * covered)
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where(size == 0).select("lang", F.col("n").alias("words"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("words").alias("n"), "cut.score"
    )


def phrases(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = LEAST, top: int = TOP, covered: int = COVERED
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are split at spaces and tabs, letters A to Z count as small ones, and no phrase crosses
    punctuation or a line break. A phrase of two to four words occurs ``a`` times, at least
    ``least``, overlaps included. Cut in two, its parts occur ``l`` and ``r`` times; the score is
    two million times a by (l + r), rounded down, for the cut where this is lowest, ties to the
    earliest. A phrase goes when one longer phrase holds ``covered`` percent of its occurrences or
    more. Ties in score go to the more frequent phrase, then by text. ``n`` counts the language's
    words. A null language counts as ``und``, a null text as empty; repeated rows count each time.
    Languages without a phrase and empty tables give no row."""
    own = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    return best_phrases(cut_lineage(phrase_counts(window_counts(own, least), least)), top, covered)


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language of the documents."""
    return phrases(table(spark, folder, "documents"))


def expected_sql() -> str:
    """DuckDB SQL that gives the same rows from ``documents`` by listing every run of words."""
    return (resources.files(__package__) / "sql" / "document_phrases.sql").read_text(encoding="utf-8")
