"""Runs in which the words of a text repeat periodically, found with string synchronising sets.

Comparing every word with those at every distance would take quadratic time. Instead, for each
scale t = 4, 8, 16 ... a few positions are selected by the hash of the t words that start there:
those that are smallest within reach. The choice depends on the next 2t words alone, so equal
stretches select equal positions, and any run with a period from t to 2t holds two selected
positions one period apart. Neighbouring positions with equal context thus propose the periods,
and each proposal is extended word by word, which also proves it.

Inside a stretch with a much smaller period every position looks alike, so none is selected there.
Such stretches are exactly the runs found at smaller scales, and periods below the first scale are
found by comparing the text with itself moved by one, two and three words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.llm.frames import arrow_schema, record_batch, texts
from reelrank.llm.hashing import GOLDEN, mix
from reelrank.llm.words import Words, slices

REPEATS = 4
SHORTEST = 6
FIRST_SCALE = 4
NEVER = np.iinfo(np.uint64).max

SCHEMA = (
    "doc_id bigint, n_runs bigint, start bigint, length bigint, period bigint, exponent_milli bigint, "
    "runs_sha256 string, collapsed_sha256 string"
)


def _covered(size: int, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Mask of the positions inside any of the ranges ``first`` to ``end``."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, end, -1)
    return np.cumsum(edges[:-1]) > 0


def _short_periods(w: np.ndarray, q: int) -> list[tuple[int, int, int]]:
    """Runs (first, end, period) whose smallest period is ``q``, a prime or 1."""
    same = np.concatenate([[False], w[:-q] == w[q:], [False]])
    first, last = np.flatnonzero(~same[:-1] & same[1:]), np.flatnonzero(same[:-1] & ~same[1:])
    long = last - first >= (REPEATS - 1) * q
    found = zip(first[long].tolist(), (last[long] + q).tolist())
    return [(a, e, q) for a, e in found if q == 1 or (w[a : a + q] != w[a]).any()]


def _extend(w: np.ndarray, i: int, d: int) -> tuple[int, int]:
    """The longest range around ``i`` in which words ``d`` apart are equal."""
    end, step = i, 64
    while True:
        differ = w[end : end + step][: max(len(w) - end - d, 0)] != w[end + d : end + d + step]
        if differ.any():
            end += int(differ.argmax())
            break
        end, step = end + step, 2 * step
    first, step = i, 64
    while True:
        low = max(first - step, 0)
        differ = w[low:first] != w[low + d : first + d]
        if differ.any():
            first -= int(differ[::-1].argmax())
            break
        first, step = low, 2 * step
    return first, end + d


def _synchronised(h: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """Selected positions: no word run of ``scale`` words that starts up to ``scale`` words later
    has a smaller hash than the one here or the one at that distance. ``periodic`` starts do not
    count."""
    h = np.where(periodic[: len(h)], NEVER, h)
    least, width = h, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero((least != NEVER) & ((least == h[: len(least)]) | (least == h[scale:])))


def find_runs(w: np.ndarray, longest: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (first, end, smallest period) of at least four periods. ``w`` holds texts, longest
    first, with a code that occurs nowhere else before, between and after them. ``longest`` has
    the number of words of each text."""
    runs = [run for q in range(1, FIRST_SCALE) if len(w) > q for run in _short_periods(w, q)]
    ends = np.cumsum(longest + 1) + 1
    h, width, scale = mix(w.astype(np.uint64) * GOLDEN + GOLDEN), 1, FIRST_SCALE
    while len(longest) and longest[0] >= REPEATS * scale:
        # Shorter texts have no run at this scale or a later one.
        w = w[: ends[np.count_nonzero(longest >= REPEATS * scale) - 1]]
        h = h[: len(w) - width + 1]
        while width < 2 * scale:
            own = h
            h = mix(h[:-width] * GOLDEN + h[width:])
            width *= 2
        small = np.array([(a, e - scale + 1) for a, e, q in runs if REPEATS * q <= scale <= e - a and e <= len(w)], np.int64).reshape(-1, 2)
        at = _synchronised(own, scale, _covered(len(w), small[:, 0], small[:, 1]))
        at = at[at < len(h)]
        order = np.argsort(h[at], kind="stable")
        one, two = at[order[:-1]], at[order[1:]]
        apart = two - one
        near = (h[one] == h[two]) & (apart >= scale) & (apart < 2 * scale)
        one, apart = one[near], apart[near]
        order = np.lexsort((one, apart))
        one, apart = one[order], apart[order]
        # A proposal within the context of the one before belongs to the same run.
        new = np.ones(len(one), bool)
        new[1:] = (np.diff(apart) != 0) | (np.diff(one) > 2 * scale)
        known: dict[int, int] = {}
        for i, d in zip(one[new].tolist(), apart[new].tolist()):
            if i >= known.get(d, 0):
                first, end = _extend(w, i, d)
                known[d] = end - d
                if end - first >= REPEATS * d:
                    runs.append((first, end, d))
        scale *= 2
    return runs


def text_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All runs of the texts, one row (text, start, length, period) each, in this order, and the
    mask of words that remain when every run is cut to its first period."""
    sizes = words.sizes
    order = np.argsort(-sizes, kind="stable")
    order = order[: np.count_nonzero(sizes >= SHORTEST)]
    longest = sizes[order]
    shift = np.cumsum(longest + 1) - longest  # where each text starts behind the codes between texts
    w = np.full(int((longest + 1).sum()) + 1, -1, np.int64)
    source = np.repeat(words.start[order] - shift, longest) + (into := np.repeat(shift, longest) + _count_up(longest))
    w[into] = words.codes[source]
    gaps = np.flatnonzero(w < 0)
    w[gaps] = -1 - np.arange(len(gaps))
    kept = np.ones(len(words.codes), bool)
    found = np.array(find_runs(w, longest), np.int64).reshape(-1, 3)
    first, end, period = found[found[:, 1] - found[:, 0] >= SHORTEST].T
    text = np.searchsorted(shift, first, "right") - 1
    back = words.start[order][text] - shift[text]
    kept &= ~_covered(len(kept), first + back + period, end + back)
    rows = np.column_stack([order[text], first - shift[text], end - first, period])
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))], kept


def _count_up(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... for each size in turn."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _describe(ids: pa.Array, words: Words) -> dict:
    rows, kept = text_runs(words)
    n = len(words)
    bounds = np.searchsorted(rows[:, 0], np.arange(n + 1))
    # The double quotients of different exponents differ, as texts are shorter than 2**26 words.
    best = rows[np.lexsort((rows[:, 3], rows[:, 1], -rows[:, 2] / rows[:, 3], rows[:, 0]))]
    top = best[bounds[:-1][has := np.diff(bounds) > 0]]
    columns = {"doc_id": ids, "n_runs": np.diff(bounds), "collapsed_sha256": words.digests(kept)}
    for name, values in zip(("start", "length", "period", "exponent_milli"), (top[:, 1], top[:, 2], top[:, 3], 1000 * top[:, 2] // top[:, 3])):
        full = np.zeros(n, np.int64)
        full[has] = values
        columns[name] = pa.array(full, mask=~has)
    lines = [f"{a},{b},{q}\n" for _, a, b, q in rows.tolist()]
    columns["runs_sha256"] = [hashlib.sha256("".join(lines[a:b]).encode()).hexdigest() for a, b in zip(bounds, bounds[1:])]
    return columns


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its number of runs, the run with the most repetitions, and digests
    of all runs and of the text in which every run is cut to its first period.

    A run is a stretch of words with smallest period q and at least 4q (and six) words that no
    neighbouring word extends. ``start`` counts words from 0; ``exponent_milli`` is 1000 times
    length by period. Ties go to the earlier start, then the smaller period. Texts without a run,
    null and empty ones too, have nulls there and the digest of an empty list. Ids are carried
    along only: repeated and null ones give a row each. An empty table gives an empty result."""
    schema = arrow_schema(SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield record_batch(_describe(part.column("doc_id"), Words(part.column("text"))), schema)

    return texts(docs, id_col, text_col).mapInArrow(run, SCHEMA)
