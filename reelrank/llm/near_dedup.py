"""Near-duplicate documents: weighted minhash by darts, banded buckets, exact verification.

A document is the set of its five-word runs. For its signature, hashed darts are thrown at
the region of each element, as high as the element's weight; every dart carries a coordinate
and a rank, and each coordinate keeps its earliest dart. Two documents agree in a coordinate
with the probability of their weighted Jaccard similarity, and the work grows with the size of
the document plus the length of the signature, not with their product. Long signatures are
thus cheap, which allows bands so narrow that a shared passage brings few documents together.

Documents with equal sets are one class from the start. Classes meet in buckets of equal
bands. There each is compared with the bucket's smallest id. Where a bucket still holds several
groups afterwards, its documents meet once more by their rarest word runs: two sets of similarity
0.8 always share one of the rarest fifth, while a passage that many texts have in common is not
rare and brings none together. Every link is checked on the full sets.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.components import components
from reelrank.llm.frames import map_batches, table, texts
from reelrank.llm.hashing import GOLDEN, MULTIPLIERS, mix
from reelrank.sources.tables import cut_lineage

WORDS = 5
SIMILARITY = 0.8
BANDS = 48
ROWS = 7
WORD = re.compile(r"\w+")
CELLS = 1_500_000

class Shingler:
    """Distinct hashed word runs of texts; words are hashed once per task."""

    def __init__(self, words: int = WORDS):
        self.words = words
        self.known: dict[str, int] = {}

    def __call__(self, text: str) -> np.ndarray:
        found = WORD.findall(text.lower())
        if len(self.known) > 500_000:
            self.known.clear()
        known = self.known
        for w in set(found).difference(known):
            known[w] = xxhash.xxh64_intdigest(w)
        h = np.array([known[w] for w in found], np.uint64)
        n = max(len(h) - self.words + 1, min(len(h), 1))
        run = np.full(n, len(h) if n == 1 else self.words, np.uint64)
        for j in range(min(self.words, len(h))):
            run = mix(run * GOLDEN + h[j : j + n])
        return np.unique(run)


def dart_signatures(sets: list[np.ndarray], size: int, weights: list[np.ndarray] | None = None) -> np.ndarray:
    """Signatures of ``size`` coordinates, one row per set of hashed elements, each a 64-bit
    value of the earliest dart there. Elements weigh 1 unless ``weights`` says otherwise; an
    element of weight w has a unit region for each whole unit and one for the rest, in which
    only darts thrown lower than the rest count. Empty sets have the signature of zeros."""
    out = np.zeros((len(sets), size), np.uint64)
    rows, mass = [], np.array([float(len(s)) if weights is None else float(weights[i].sum()) for i, s in enumerate(sets)])
    order = [i for i in np.argsort(mass, kind="stable") if mass[i] > 0]
    ranks = size * (np.log(size) + 2)  # darts that reach every coordinate of 7 sets in 8
    while order:
        rows, cells = [], 0.0
        while order and (not rows or cells < CELLS):
            rows.append(order.pop())
            cells += 1.3 * ranks + 8 * len(sets[rows[-1]])
        parts = [_regions(sets[i], None if weights is None else weights[i]) for i in rows]
        element = np.concatenate([p[0] for p in parts])
        height = np.concatenate([p[1] for p in parts])
        owner = np.repeat(np.arange(len(rows)), [len(p[0]) for p in parts])
        out[rows] = _throw(element, height, owner, mass[rows], size, ranks)
    return out


def _regions(elements: np.ndarray, weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    if weights is None:
        return elements, np.ones(len(elements))
    units = np.ceil(weights).astype(np.int64)
    level = np.arange(units.sum()) - np.repeat(np.cumsum(units) - units, units)
    return np.repeat(elements, units) + level.astype(np.uint64) * MULTIPLIERS[0], np.minimum(np.repeat(weights, units) - level, 1)


def _throw(element, height, owner, mass, size: int, ranks: float) -> np.ndarray:
    """Earliest dart per set and coordinate. Darts of a region come at exponential distances in
    rank, so all darts up to a rank can be listed; the rank is raised until no coordinate of a
    set is empty."""
    best = np.full(len(mass) * size, np.iinfo(np.uint64).max)
    reach = ranks / mass
    at = np.zeros(len(element))
    step = np.zeros(len(element), np.uint64)
    live = np.arange(len(element))
    while live.size:
        mean = float(np.mean(reach[owner[live]] - at[live]))
        throws = max(1, min(int(mean) + 1, CELLS // live.size + 1))
        number = step[live, None] + np.arange(throws, dtype=np.uint64)
        dart = mix(element[live, None] + (number + np.uint64(1)) * GOLDEN)
        rank = at[live, None] + np.cumsum(-np.log((dart >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54), axis=1)
        at[live] = rank[:, -1]
        step[live] += np.uint64(throws)
        # All darts count, also those past the reach: an earlier one always wins.
        hit = np.nonzero(rank <= reach[owner[live], None])
        face = mix(dart[hit] ^ GOLDEN)
        low = (face >> np.uint64(40)).astype(float) * 2.0**-24 < height[live[hit[0]]]
        cell = owner[live[hit[0]]] * size + (face & np.uint64(0xFFFFF)).astype(np.int64) % size
        scaled = np.minimum(rank[hit] * 2.0**24, 2.0**40 - 1).astype(np.uint64)
        value = (scaled << np.uint64(24)) | ((face >> np.uint64(20)) & np.uint64(0xFFFFF))
        np.minimum.at(best, cell[low], value[low])
        over = at[live] > reach[owner[live]]
        live = live[~over]
        if not live.size:
            empty = (best.reshape(-1, size) == np.iinfo(np.uint64).max).any(axis=1)
            if empty.any():
                # Start these sets again with a longer reach; their earliest darts stay the same.
                reach[empty] *= 2
                live = np.nonzero(empty[owner])[0]
                at[live] = 0
                step[live] = 0
    return best.reshape(-1, size)


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per row and band; keys of different bands do not meet."""
    parts = signatures.reshape(len(signatures), bands, rows)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64) * GOLDEN, parts.shape[:2])
    for j in range(rows):
        key = mix(key * MULTIPLIERS[1] + parts[:, :, j])
    return key.view(np.int64) if key.flags.c_contiguous else np.ascontiguousarray(key).view(np.int64)


def _sketch(bands: int, rows: int, words: int):
    def make():
        shingles = Shingler(words)

        def step(ids, bodies):
            out = {"doc_id": ids, "set_key": [], "set_check": [], "elements": [], "bands": []}
            for at in range(0, len(ids), 256):
                sets = [shingles(t or "") for t in bodies[at : at + 256]]
                keys = band_keys(dart_signatures(sets, bands * rows), bands, rows)
                for s, k, text in zip(sets, keys, bodies[at : at + 256]):
                    digest = xxhash.xxh3_128_digest(s.tobytes() or "".join((text or "").split()).encode("utf-8", "replace"))
                    out["set_key"].append(int.from_bytes(digest[:8], "big", signed=True))
                    out["set_check"].append(int.from_bytes(digest[8:], "big", signed=True))
                    out["elements"].append((s & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32))
                    out["bands"].append(k if s.size else k[:0])
            return out

        return step

    return make


def _linked(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs (a, b)`` whose sets are at least so similar."""
    with_a = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("elements").alias("of_a")), "a")
    with_b = with_a.join(sets.select(F.col("doc_id").alias("b"), F.col("elements").alias("of_b")), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return with_b.where(shared >= F.lit(similarity) * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def _sharing_rare_elements(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` of different roots among ``sets (doc_id, elements, root)`` that may be so
    similar. With elements ordered from rare to common, sets of n elements that similar share one
    of the first ``n - ceil(similarity * n) + 1``. Elements that the same documents hold, such as
    all those of a shared passage, count as one, and so similar sets are about equally large."""
    single = cut_lineage(sets.select("doc_id", "root", F.size("elements").alias("n"), F.explode("elements").alias("element")))
    counts = single.groupBy("element").agg(F.count(F.lit(1)).alias("often"), F.bit_xor(F.xxhash64("doc_id")).alias("holders"))
    nth = F.row_number().over(Window.partitionBy("doc_id").orderBy("often", "element"))
    first = single.join(counts, "element").withColumn("nth", nth).where(F.col("nth") <= F.col("n") - F.ceil(F.col("n") * similarity - 1e-9) + 1)
    rare = cut_lineage(first.where("often > 1").select("holders", "doc_id", "root", "n").distinct())
    left, right = (rare.select("holders", *[F.col(old).alias(new + c) for old, new in (("doc_id", ""), ("root", "root_"), ("n", "n_"))]) for c in ("a", "b"))
    close = (F.least("n_a", "n_b") + 1e-9) >= F.greatest("n_a", "n_b") * similarity
    met = left.join(right, "holders").where(close & (F.col("root_a") < F.col("root_b")))
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
    words: int = WORDS,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """One row per input row: ``doc_id``, ``group_id`` (smallest id of its group of near
    duplicates) and ``kept`` (whether it is that one).

    Two documents are linked when the sets of their lower-case runs of ``words`` words have a
    Jaccard similarity of ``similarity`` or more; groups are what links connect. A shorter
    text is one run of all its words. Texts without words, such as rows of signs, are grouped when
    they are equal but for blanks; null and empty ones form one group.
    Rows that repeat an id fall in one group. An empty table gives an empty result. With 48
    bands of 7 rows, a pair at similarity 0.8 is missed about once in 80,000 times."""
    shape = "doc_id bigint, set_key bigint, set_check bigint, elements array<int>, bands array<bigint>"
    sketches = cut_lineage(map_batches(texts(docs, id_col, text_col), _sketch(bands, rows, words), shape))
    set_of = ["set_key", "set_check"]
    classes = cut_lineage(sketches.groupBy(*set_of).agg(F.min("doc_id").alias("class_id")))
    first = classes.select(F.col("class_id").alias("doc_id"))
    own = sketches.join(first, "doc_id", "left_semi")

    spread = own.select("doc_id", F.explode("bands").alias("bucket"))
    shared = spread.groupBy("bucket").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("z")).where("a < z")
    members = cut_lineage(spread.join(cut_lineage(shared.select("bucket", "a")), "bucket"))
    near = members.select("doc_id").distinct()
    sets = cut_lineage(own.join(near, "doc_id", "left_semi").select("doc_id", "elements"))

    stars = members.where("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    links = cut_lineage(_linked(stars, sets, similarity))
    roots = components(links)

    # Documents of buckets that still hold several groups meet by their rarest elements.
    grouped = cut_lineage(members.join(roots, F.col("doc_id") == F.col("node"), "left").select(
        "bucket", "doc_id", F.coalesce("root", "doc_id").alias("root")
    ))
    mixed = grouped.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    open_docs = grouped.join(mixed.select("bucket"), "bucket").select("doc_id", "root").distinct()
    across = _sharing_rare_elements(sets.join(open_docs, "doc_id"), similarity)
    late = cut_lineage(_linked(across.join(stars, ["a", "b"], "left_anti"), sets, similarity))
    roots = cut_lineage(components(links.union(late)))

    named = cut_lineage(classes.join(roots, F.col("class_id") == F.col("node"), "left").select(
        *set_of, F.coalesce("root", "class_id").alias("group_id")
    ))
    return sketches.select("doc_id", *set_of).join(named, set_of).select(
        "doc_id", "group_id", F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id;
    columns unchanged. Of null and empty texts one stays. Ids must be unique: rows that share an
    id stay or go together. An empty table stays empty."""
    gone = near_duplicates(docs, id_col, text_col).where(~F.col("kept")).select(F.col("doc_id").alias("__gone"))
    return docs.join(gone, F.col(id_col) == F.col("__gone"), "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates(table(spark, folder, "documents"))
