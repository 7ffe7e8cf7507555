"""Whole texts as arrays of word numbers, many texts at a time.

Words are what stands between spaces, tabs and line breaks (``[^\\x20\\x09-\\x0D]+``), unchanged.
Splitting and numbering run in Arrow, so no word becomes a Python object.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.hashing import GOLDEN, mix

SLICE_BYTES = 4 << 20


PLACES = 64


@cache
def _byte_numbers(seed: int) -> np.ndarray:
    """A random number for each byte at each of the first places of a word."""
    return _random(np.arange(PLACES << 8, dtype=np.uint64), seed)


def _random(x: np.ndarray, seed: int) -> np.ndarray:
    return mix(x + np.full(1, seed + 1, np.uint64) * GOLDEN)


def text_hashes(names: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each text: the sum of a random number for every byte at its place."""
    names = names.cast(pa.large_string())
    ends = np.frombuffer(names.buffers()[1], np.int64)[names.offset : names.offset + len(names) + 1] if len(names) else np.zeros(1, np.int64)
    ends, data = ends - ends[0], np.frombuffer(names.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    place = np.arange(len(data)) - np.repeat(ends[:-1], np.diff(ends))
    place <<= 8
    place |= data
    numbers = _byte_numbers(seed).take(place, mode="clip")
    if len(far := np.flatnonzero(place >= PLACES << 8)):
        numbers[far] = _random(place[far].astype(np.uint64), seed)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(numbers, out=sums[1:])
    return mix(np.diff(sums[ends]))


class Words:
    """The ``words`` of some texts, text after text; text i has those from ``start[i]`` to
    ``start[i + 1]``. ``codes`` numbers them, equal words alike. A null text has none."""

    def __init__(self, texts: pa.Array):
        lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        every, bounds = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        # Blanks at either end of a text leave an empty piece.
        filled = pc.not_equal(pc.binary_length(every), 0)
        before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
        self.start = before[bounds]
        self.words = every.filter(filled)

    @cached_property
    def codes(self) -> np.ndarray:
        return self.words.dictionary_encode().indices.to_numpy()

    def __len__(self) -> int:
        return len(self.start) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.start)

    def digests(self, kept: np.ndarray) -> list[str]:
        """SHA-256 of each text's ``kept`` words (a mask over all words), joined by one space."""
        before = np.concatenate([[0], np.cumsum(kept)])
        words = self.words if kept.all() else self.words.filter(pa.array(kept))
        lists = pa.LargeListArray.from_arrays(pa.array(before[self.start], pa.int64()), words)
        joined = pc.binary_join(lists, pa.scalar(" ", pa.large_string()))
        return [hashlib.sha256(t.as_buffer()).hexdigest() for t in joined.cast(pa.large_binary())]


def slices(batch: pa.RecordBatch | pa.Table, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` whose texts in ``column`` fill about ``size`` bytes, or hold
    a single longer one, so that the work space does not depend on how many rows come at once."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
    part = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(lengths)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
