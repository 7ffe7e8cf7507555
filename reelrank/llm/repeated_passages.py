"""Passages that an earlier text already holds, found by anchors at difference-cover positions.

Listing every window of every text would multiply the corpus. Of 13 neighbouring positions only
those 0, 1, 3 and 9 places behind a multiple of 13 are anchors. Any two numbers differ by some
pair of these modulo 13, so two equal windows of 20 words always hold an anchor at the same place,
with at least 8 equal words behind it. Anchors are therefore counted first, and only windows
around a repeated one are compared in full.

Texts are dealt over blocks of bounded size by their id. A block sends each anchor and each window
once, however often it holds it, and settles its own repetitions itself. So a passage in a third
of all texts is one row per block in any shuffle, and no task gathers its copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.frames import arrow_schema, table, texts
from reelrank.llm.hashing import GOLDEN, mix
from reelrank.llm.words import Words, text_hashes

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)
BLOCK_BYTES = 8 << 20

WINDOWS = "high bigint, low int, place bigint, start int"
RESULT = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"


def _chained(h: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` elements from each place on, by doubling."""
    out, done, power, width = None, 0, h, 1
    while True:
        if size & width:
            out = power if out is None else mix(out[: len(power) - done] * GOLDEN + power[done:])
            done += width
        width *= 2
        if width > size:
            return out
        power = mix(power[: -width // 2] * GOLDEN + power[width // 2 :])


class Block:
    """The texts of a block, in the order of their ids, and the windows inside them."""

    def __init__(self, docs: pa.Table, window: int):
        docs = docs.select(["doc_id", "place", "text"]).combine_chunks()
        self.docs = docs.sort_by([("place", "ascending"), ("text", "ascending")])
        self.words = Words(self.docs["text"].combine_chunks())
        self.window, self.reach = window, window - PERIOD + 1
        start, sizes = self.words.start, self.words.sizes
        self.text = np.repeat(np.arange(len(sizes)), sizes)
        self.left = start[1:][self.text] - np.arange(start[-1])  # words from here to the end of the text
        self.hash = text_hashes(self.words.words)
        self.places = self.docs["place"].to_numpy()

    def first_word(self, places: np.ndarray) -> np.ndarray:
        """Where the first text at each of ``places`` starts."""
        return self.words.start[np.searchsorted(self.places, places)]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of the anchors and a hash of the words behind them. It has 48 bits: equal hashes of
        different words only cause a few more windows to be compared."""
        place = np.arange(len(self.text)) - self.words.start[self.text]
        chosen = np.isin(np.arange(PERIOD), COVER)[place % PERIOD] & (self.left >= self.reach)
        at = np.flatnonzero(chosen & (self.words.sizes >= self.window)[self.text])
        return at, _chained(self.hash, self.reach)[at] >> np.uint64(16) if len(at) else self.hash[:0]

    def windows(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes, of 64 and 32 bits, of the windows that start at ``at``."""
        if not len(at):
            return self.hash[:0].view(np.int64), np.zeros(0, np.int32)
        low = _chained(text_hashes(self.words.words, 1), self.window)[at]
        return _chained(self.hash, self.window)[at].view(np.int64), (low >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _grouped(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal windows together, earliest first, and where each group starts."""
    order = np.lexsort((low, high))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
    return order, new


def _anchor_rows(window: int):
    schema = arrow_schema("anchor bigint, block int, several boolean")

    def run(docs: pa.Table) -> pa.Table:
        _, keys = Block(docs, window).anchors()
        keys, n = np.unique(keys, return_counts=True)
        return pa.table([keys.view(np.int64), np.full(len(keys), docs["block"][0].as_py(), np.int32), n > 1], schema=schema)

    return run


def _window_rows(window: int):
    """The windows around repeated anchors: for each distinct one, where the block has it first.
    ``start`` counts from the first text at the same place."""
    schema = arrow_schema(WINDOWS)

    def run(docs: pa.Table, repeated: pa.Table) -> pa.Table:
        if not (docs.num_rows and repeated.num_rows):
            return schema.empty_table()
        block = Block(docs, window)
        at, keys = block.anchors()
        at = at[np.isin(keys, repeated["anchor"].to_numpy().view(np.uint64))]
        first = np.maximum(at - PERIOD + 1, block.words.start[block.text[at]])
        edges = np.zeros(len(block.text) + 1, np.int64)
        np.add.at(edges, first, 1)
        np.add.at(edges, at + 1, -1)
        at = np.flatnonzero((np.cumsum(edges[:-1]) > 0) & (block.left >= window))
        high, low = block.windows(at)
        order, new = _grouped(high, low)
        one = np.sort(order[new])  # neighbours share their place, so the shuffle compresses well
        places = block.places[block.text[at[one]]]
        return pa.table([high[one], low[one], places, (at[one] - block.first_word(places)).astype(np.int32)], schema=schema)

    return run


def _without_repeats(window: int):
    schema = arrow_schema(RESULT)

    def run(docs: pa.Table, repeated: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return schema.empty_table()
        block = Block(docs, window)
        at = np.flatnonzero(block.left >= window)
        high, low = block.windows(at)
        # Only windows that share their first hash with another one need a closer look.
        order = np.argsort(high, kind="stable")
        same = np.diff(high[order]) == 0
        twice = np.sort(order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]) if len(order) else order
        order, new = _grouped(high[twice], low[twice])
        group = np.cumsum(new) - 1
        gone = np.zeros(len(block.text) + 1, bool)
        gone[block.first_word(repeated["place"].to_numpy()) + repeated["start"].to_numpy()] = True
        places = at[twice][order]
        # A window goes if the block has it earlier, or if another block has the block's first one earlier.
        gone[places[~new]] = True
        edges = np.zeros(len(block.text) + window + 1, np.int64)
        starts = np.flatnonzero(gone)
        edges[starts] += 1
        edges[starts + window] -= 1
        kept = np.cumsum(edges)[: len(block.text)] == 0
        before = np.concatenate([[0], np.cumsum(~kept)])[block.words.start]
        return pa.table([block.docs["doc_id"], block.words.sizes, np.diff(before), block.words.digests(kept)], schema=schema)

    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per input row: its number of words, how many of them lie in a window of ``window``
    words that also starts earlier, and the digest of the words that stay, joined by one space.

    Earlier means in a text with a smaller id, or further to the front of the same text. Windows
    are judged on the texts as given, so of a passage that many texts share, the first one stays
    whole. ``window`` must be at least 13. Null and empty texts have no words. Rows that repeat an
    id count as one text after the other, in the order of their texts; rows without an id come
    after all others. An empty table gives an empty result."""
    if window < PERIOD:
        raise ValueError(f"a window needs at least {PERIOD} words")
    own = texts(docs, id_col, text_col)
    size = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BLOCK_BYTES))
    # Texts without an id stand behind the others, in an order of their own.
    place = F.coalesce("doc_id", F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 62)))
    block = F.pmod(F.xxhash64("place"), F.lit(blocks)).cast("int").alias("block")
    own = own.withColumn("place", place).select("*", block)

    anchors = own.groupBy("block").applyInArrow(_anchor_rows(window), "anchor bigint, block int, several boolean")
    found = anchors.withColumn("blocks", F.count(F.lit(1)).over(Window.partitionBy("anchor")))
    repeated = found.where("several OR blocks > 1").select("block", "anchor")
    windows = own.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(
        _window_rows(window), WINDOWS
    )
    order = Window.partitionBy("high", "low").orderBy("place", "start")
    later = windows.withColumn("nth", F.row_number().over(order)).where("nth > 1").select(block, "place", "start")
    return own.groupBy("block").cogroup(later.groupBy("block")).applyInArrow(_without_repeats(window), RESULT)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return remove_repeated_passages(table(spark, folder, "documents"))
