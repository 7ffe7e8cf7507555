"""Packing tokenised documents into fixed-length training sequences.

Each task packs its own documents, some thousands at a time, so nothing is shuffled and the
memory a task needs does not grow with the table:

1. Whole windows are cut off documents longer than a window; what remains of each document is
   shorter than one.
2. Those remainders are counted by length, in bins. Every combination of two or three bins
   that fills a window is a column, and non-negative least squares finds how often to repeat
   each so that together they use up the histogram.
3. The repeat counts are rounded down and filled with documents, the last one of a window
   chosen by exact length.
4. What is left over is packed greedily, longest first; a document is cut only where none
   fits. The last tokens of a batch go into sequences of power-of-two lengths, which need no
   padding.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from reelrank.llm.byte_pairs import Encoder, vocabulary
from reelrank.llm.frames import arrow_schema, record_batch, table, texts

WINDOW = 2048
END_ID = 1
BINS = 64
LEAST_PIECE = 32
BATCH_DOCS = 16_384
BATCH_TOKENS = 8_000_000

SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
)

Piece = tuple[int, int, int]  # document, first token, tokens


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises ``|a x - b|``, by the active-set method."""
    x = np.zeros(a.shape[1])
    free = np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gain = np.where(free, -np.inf, a.T @ (b - a @ x))
        if free.all() or gain.max() <= 1e-8 * (1 + np.abs(b).max()):
            break
        free[int(gain.argmax())] = True
        while True:
            trial = np.zeros_like(x)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            low = free & (trial <= 1e-10)
            if not low.any():
                x = trial
                break
            step = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
            x = x + step * (trial - x)
            free &= x > 1e-10
            x[~free] = 0
            if not free.any():
                break
    return x


@lru_cache
def combinations(bins: int) -> tuple[np.ndarray, list[tuple[int, ...]]]:
    """Every choice of two or three length bins whose middles add up to a window, as a matrix
    of bins by choices and as tuples, longest bin first. Bin k holds lengths around
    ``(k + 0.5) / bins`` of a window."""
    chosen = [(bins - 1 - i, i) for i in range(bins // 2)]
    for i in range(bins):
        for j in range(i, bins):
            k = bins - 2 - i - j
            if k >= j:
                chosen.append((k, j, i))
    matrix = np.zeros((bins, len(chosen)))
    for column, choice in enumerate(chosen):
        for k in choice:
            matrix[k, column] += 1
    return matrix, chosen


class _Remainders:
    """Remainders by exact length, with the longest one up to a limit found by a bit mask."""

    def __init__(self, pieces: list[Piece]):
        self.by_length: dict[int, list[Piece]] = defaultdict(list)
        self.mask = 0
        for p in pieces:
            self.add(p)

    def add(self, piece: Piece) -> None:
        self.by_length[piece[2]].append(piece)
        self.mask |= 1 << piece[2]

    def longest(self, limit: int) -> int:
        """Length of the longest remainder of at most ``limit`` tokens; 0 if there is none."""
        return max((self.mask & ((1 << (limit + 1)) - 1)).bit_length() - 1, 0)

    def take(self, length: int) -> Piece:
        same = self.by_length[length]
        piece = same.pop()
        if not same:
            self.mask ^= 1 << length
        return piece


def pack(lengths: list[int], window: int = WINDOW, bins: int = BINS, least_piece: int = LEAST_PIECE) -> list[list[Piece]]:
    """Sequences of pieces ``(document, first token, tokens)`` for documents of these lengths.
    Every token lies in one piece; no sequence is longer than ``window``."""
    sequences: list[list[Piece]] = []
    rest: list[Piece] = []
    for d, n in enumerate(lengths):
        whole = n - n % window
        sequences += [[(d, s, window)] for s in range(0, whole, window)]
        if n > whole:
            rest.append((d, whole, n - whole))
    left = _Remainders(rest)
    matrix, chosen = combinations(bins)
    histogram = np.bincount([p[2] * bins // window for p in rest], minlength=bins).astype(float)
    repeats = np.floor(nonnegative_least_squares(matrix, histogram) + 1e-6).astype(int)
    for column in np.nonzero(repeats)[0]:
        *leading, last = chosen[column]
        for _ in range(repeats[column]):
            row, room = [], window
            for k in leading:
                n = left.longest(min(room, (k + 1) * window // bins))
                if n * bins // window != k:
                    break
                row.append(left.take(n))
                room -= n
            n = left.longest(room) if len(row) == len(leading) else 0
            if n and room - n < least_piece:
                sequences.append([*row, left.take(n)])
            else:
                for p in row:
                    left.add(p)
                break
    tail: list[Piece] = []
    while left.mask:
        row, room = [], window
        while room and left.mask:
            n = left.longest(room)
            if n:
                row.append(left.take(n))
                room -= n
            elif room >= least_piece:
                d, s, n = left.take(left.longest(window))
                row.append((d, s, room))
                left.add((d, s + room, n - room))
                room = 0
            else:
                break
        if room < least_piece:
            sequences.append(row)
        else:
            tail = row
    return sequences + _powers_of_two(tail)


def _powers_of_two(pieces: list[Piece]) -> list[list[Piece]]:
    """The pieces laid end to end and cut into sequences of falling power-of-two lengths."""
    total = sum(p[2] for p in pieces)
    sequences, todo = [], pieces[::-1]
    for bit in reversed(range(total.bit_length())):
        room, row = total & (1 << bit), []
        while room:
            d, s, n = todo.pop()
            used = min(n, room)
            row.append((d, s, used))
            if n > used:
                todo.append((d, s + used, n - used))
            room -= used
        if row:
            sequences.append(row)
    return sequences


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW,
    end_id: int = END_ID,
    tokenizer: str | None = None,
) -> DataFrame:
    """One row per piece: its document, first token and length there, a checksum of its ids,
    the document's number of tokens, and its sequence and place in it.

    A document's ids are those of its text, then ``end_id``; a null or empty text has only
    that one. Repeated rows are packed as documents of their own. An empty table gives an
    empty result. Sequence numbers are unique and carry the number of the task in their upper
    bits. ``tokenizer`` is the path of a rank file (see ``byte_pairs.vocabulary``)."""
    ranks = docs.sparkSession.sparkContext.broadcast(vocabulary(tokenizer))
    schema = arrow_schema(SCHEMA)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        encoder = Encoder(ranks.value)
        first = TaskContext.get().partitionId() << 36
        ids: list[int | None] = []
        tokens: list[bytes] = []
        held = 0

        def flush():
            nonlocal first, held
            columns: dict[str, list] = {f.name: [] for f in schema}
            sequences = pack([len(t) // 4 for t in tokens], window)
            for number, row in enumerate(sequences, first):
                offset = 0
                for d, start, length in row:
                    crc = zlib.crc32(memoryview(tokens[d])[4 * start : 4 * (start + length)])
                    values = (ids[d], start, length, crc, len(tokens[d]) // 4, number, offset)
                    for column, value in zip(columns.values(), values):
                        column.append(value)
                    offset += length
            first += len(sequences)
            held = 0
            ids.clear()
            tokens.clear()
            return record_batch(columns, schema)

        for batch in batches:
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(i)
                tokens.append(encoder.encode(text.as_py() or "").tobytes() + end)
                held += len(tokens[-1]) // 4
                if len(ids) >= BATCH_DOCS or held >= BATCH_TOKENS:
                    yield flush()
        if ids:
            yield flush()

    return texts(docs, id_col, text_col).mapInArrow(run, SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"))
