"""Sampled SentencePiece segmentations of whole texts, without replacement.

All ways to write a text in pieces form a lattice. Its paths are ranked by their log
probability plus Gumbel noise; the first k of that order are k distinct segmentations, drawn
without replacement. They are found by best-first search: a path is drawn from the top down,
and at each of its steps the best of the choices not taken is known from one truncated Gumbel
draw. The search then goes on at the best of all steps left open, whose value is exact, so no
path but the k returned ones is ever written out.

Pieces never reach across the start of a new word, so each distinct word's lattice is built
once per task. A byte-pair model ranks its pieces instead of giving probabilities; a piece of
rank r is weighted by 1/r. Noise depends only on the row's key.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict
from itertools import count, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reelrank.llm.frames import map_batches, table, texts
from reelrank.llm.hashing import GOLDEN, mix, uniform

MODEL_FILE = "piece_bpe_32k.model"
SAMPLES = 2
SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
CACHED_NODES = 2_000_000
BATCH = 128

SCHEMA = "doc_id bigint, sample int, pieces bigint, log_prob double, log_inclusion double, ids_crc32 bigint"


def model_bytes(path: str | None = None) -> bytes:
    """Contents of a SentencePiece model, by default the 32k one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


class Pieces:
    """The vocabulary: hashed pieces and their beginnings by length, weights, and decoding."""

    def __init__(self, model: bytes):
        m = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = m.get_piece_size()
        names = [m.id_to_piece(i) for i in range(size)]
        self.first_byte = next((i for i in range(size) if m.is_byte(i)), None)
        plain = [i for i in range(size) if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i) or m.is_unused(i))]
        self.raw = [b""] * size
        starts: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for n in sorted({len(names[i]) for i in plain}):
            ids = np.array([i for i in plain if len(names[i]) == n], np.int32)
            codes = np.frombuffer("".join(names[i] for i in ids).encode("utf-32-le"), "<u4").reshape(-1, n)
            key = np.zeros(len(ids), np.uint64)
            for size in range(1, n + 1):
                key = mix(key * GOLDEN + codes[:, size - 1].astype(np.uint64))
                starts.setdefault(size, []).append((key, ids if size == n else np.full(len(ids), -1, np.int32)))
        for i in plain:
            self.raw[i] = names[i].encode()
        if self.first_byte is not None:
            for b in range(256):
                self.raw[self.first_byte + b] = bytes([b])
        # Beginnings of pieces by length, with the piece's id where they are a whole one, else -1.
        self.by_length = {}
        for size, found in starts.items():
            keys, ids = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((-ids, keys))
            keys, first = np.unique(keys[order], return_index=True)
            self.by_length[size] = keys, ids[order][first]
        self.longest = max(self.by_length)
        self.weight = -np.log(np.arange(1, len(names) + 1))

    def decode(self, ids: np.ndarray) -> str:
        """The text that these ids stand for."""
        text = b"".join([self.raw[i] for i in ids]).decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if text.startswith(" ") else text


def _in_bytes(codes: np.ndarray) -> np.ndarray:
    """Number of UTF-8 bytes of each character."""
    return 1 + (codes > 0x7F).astype(int) + (codes > 0x7FF) + (codes > 0xFFFF)


def _extended(held: np.ndarray, used: int, new: np.ndarray) -> np.ndarray:
    """``held`` with ``new`` behind its first ``used`` entries; where it is too short, it grows by half."""
    if used + len(new) > len(held):
        held = np.concatenate([held[:used], np.zeros(used // 2 + len(new), held.dtype)])
    held[used : used + len(new)] = new
    return held


class Lattice:
    """Lattices of words. A node is a place in a word; its edges are the pieces that start there,
    with the share each has of all ways to finish the word."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.clear()

    def clear(self) -> None:
        self.words: dict[str, int] = defaultdict(count().__next__)  # numbered as they come
        self.start = np.zeros(0, np.int64)  # first node of each word
        self.size, self.edges = 0, 0  # nodes and edges in use
        self.rest = np.zeros(0, np.int32)  # characters from the node to the end of its word
        self.first, self.last = np.zeros(0, np.int64), np.zeros(0, np.int64)  # edges of each node
        self.piece, self.length = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.log_share, self.up_to = np.zeros(0), np.zeros(0)

    def add(self, words: list[str]) -> None:
        """Build the lattices of the words numbered last. Characters outside the vocabulary are edges of their
        own, numbered below zero; they are written in bytes."""
        sizes = np.array([len(w) for w in words])
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        n = len(codes)
        rest = np.repeat(np.cumsum(sizes), sizes) - np.arange(n)
        node, length, piece = self._edges(codes, rest)
        weight = self.pieces.weight[np.maximum(piece, 0)]
        new = np.nonzero(piece < 0)[0]
        weight[new] = _in_bytes(-1 - piece[new]) * self.pieces.weight[self.pieces.first_byte or 0]

        # Ways to finish a word, summed from its end: nodes with the same rest go together.
        by_rest = np.argsort(rest, kind="stable")
        place = np.empty(n, np.int64)
        place[by_rest] = np.arange(n)
        order = np.argsort(place[node], kind="stable")
        several = np.bincount(node, minlength=n)[by_rest]
        first = np.concatenate([[0], np.cumsum(several)])
        after = np.where(length == rest[node], n, node + length)[order]
        total, ways = np.zeros(n + 1), weight[order]
        cuts = np.searchsorted(rest[by_rest], np.arange(1, rest.max() + 2))
        for s, e in zip(cuts, cuts[1:]):
            if s == e:
                continue
            at = slice(first[s], first[e])
            ways[at] += total[after[at]]
            begins = first[s:e] - first[s]
            top = np.maximum.reduceat(ways[at], begins)
            total[by_rest[s:e]] = top + np.log(np.add.reduceat(np.exp(ways[at] - np.repeat(top, several[s:e])), begins))
        share = ways - np.repeat(total[by_rest], several)
        up_to = np.exp(share)
        at, ends = first[:-1][several > 1] + 1, first[1:][several > 1]
        while at.size:
            up_to[at] += up_to[at - 1]
            more = at + 1 < ends
            at, ends = at[more] + 1, ends[more]

        self.start = _extended(self.start, len(self.words) - len(words), self.size + np.cumsum(sizes) - sizes)
        self.rest = _extended(self.rest, self.size, rest)
        self.first = _extended(self.first, self.size, self.edges + first[place])
        self.last = _extended(self.last, self.size, self.edges + first[place + 1] - 1)
        self.piece = _extended(self.piece, self.edges, piece[order])
        self.length = _extended(self.length, self.edges, length[order])
        self.log_share = _extended(self.log_share, self.edges, share)
        self.up_to = _extended(self.up_to, self.edges, up_to)
        self.size += n
        self.edges += len(node)

    def _edges(self, codes: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Node, length and piece of every edge, by length and node. A node is followed only as
        long as its characters begin a piece."""
        key, at = np.zeros(len(codes), np.uint64), np.arange(len(codes))
        nodes, lengths, pieces = [], [], []
        for size in range(1, self.pieces.longest + 1):
            at = at[rest[at] >= size]
            if not at.size:
                break
            key[at] = mix(key[at] * GOLDEN + codes[at + size - 1])
            keys, ids = self.pieces.by_length[size]
            place = np.minimum(np.searchsorted(keys, key[at]), len(keys) - 1)
            known = keys[place] == key[at]
            piece = np.where(known, ids[place], -1)
            edge = piece >= 0
            if size == 1:
                piece = np.where(edge, piece, -1 - codes[at].astype(np.int32))
                edge[:] = True
            nodes.append(at[edge])
            lengths.append(np.full(len(nodes[-1]), size, np.int32))
            pieces.append(piece[edge].astype(np.int32))
            at = at[known]
        return np.concatenate(nodes), np.concatenate(lengths), np.concatenate(pieces)

    def nodes(self, bodies: list[str]) -> list[np.ndarray]:
        """First nodes of the words of each text."""
        split = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in bodies]
        if self.size > CACHED_NODES:
            self.clear()
        known = len(self.words)
        numbers = [np.fromiter(map(self.words.__getitem__, words), np.int64, len(words)) for words in split]
        if len(self.words) > known:
            self.add(list(islice(self.words, known, None)))
        return [self.start[n] for n in numbers]

    def walk(self, starts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Draw a way from each start to the end of its word: which start, node and edge, in order."""
        node, live, step = starts.copy(), np.arange(len(starts)), np.uint64(0)
        of, nodes, edges = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while live.size:
            n = node[live]
            u, e, last = uniform(keys[live] + step), self.first[n], self.last[n]
            open_ = np.nonzero((self.up_to[e] < u) & (e < last))[0]
            while open_.size:
                e[open_] += 1
                open_ = open_[(self.up_to[e[open_]] < u[open_]) & (e[open_] < last[open_])]
            of.append(live)
            nodes.append(n)
            edges.append(e)
            node[live] = n + self.length[e]
            live = live[self.rest[n] > self.length[e]]
            step += np.uint64(1)
        order = np.argsort(np.concatenate(of), kind="stable")
        return tuple(np.concatenate(x)[order] for x in (of, nodes, edges))


class _Search:
    """Best-first search for one text: its paths so far and the steps left open."""

    def __init__(self, key: int, words: np.ndarray):
        self.key, self.words = np.uint64(key), words
        self.paths: list[tuple[np.ndarray, np.ndarray, np.ndarray, float]] = []  # word, node, edge; log probability
        self.open: list[tuple[float, int, int, float, tuple[int, ...]]] = []  # value, path, step, log mass before it, edges taken
        self.value = 0.0


def _below(mass: np.ndarray, value: np.ndarray, u: np.ndarray) -> np.ndarray:
    """The largest of the Gumbel values of choices with this log mass, given it is below ``value``."""
    with np.errstate(over="ignore", divide="ignore"):
        return mass - np.log(np.exp(np.minimum(mass - value, 700)) - np.log(u))


def sample_segmentations(lattice: Lattice, bodies: list[str], keys: list[int], samples: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``samples`` distinct segmentations in the order drawn: edges, log
    probability, and the log probability of being among the drawn ones given the first value left
    out. Texts with fewer segmentations get all of them."""
    salt = mix(np.array([k & 0xFFFFFFFFFFFFFFFF for k in keys], np.uint64) ^ GOLDEN)
    found = [_Search(int(s), w) for s, w in zip(salt, lattice.nodes(bodies))]
    todo = []  # search, path kept so far, first word to draw, node to go on from
    for f in found:
        f.value = float(-np.log(-np.log(uniform(np.array([f.key]))[0])))
        todo.append((f, None, 0, None))
    for number in range(samples):
        starts, drawn = [], []
        for f, _, word, node in todo:
            rest = f.words[word:]
            starts.append(rest if node is None else np.concatenate([[node], rest[1:]]) if node >= 0 else rest[1:])
            shift = word + (node is not None and node < 0)
            turn = np.full(len(starts[-1]), number + 1, np.uint64)
            drawn.append(mix(f.key + turn * GOLDEN) + (np.arange(len(turn)) + shift).astype(np.uint64) * GOLDEN)
        if not todo:
            break
        of, nodes, edges = lattice.walk(np.concatenate(starts), np.concatenate(drawn))
        share = lattice.log_share[edges]
        ends = np.searchsorted(of, np.cumsum([len(s) for s in starts]))
        begins = np.concatenate([[0], ends[:-1]])
        before = np.cumsum(share) - share
        first_of = np.cumsum([0, *map(len, starts)])
        kept = np.array([sum_before for sum_before in (0.0 if p is None else float(p[3]) for _, p, _, _ in todo)])
        sizes = ends - begins
        before = before - np.repeat(before[np.minimum(begins, max(len(before) - 1, 0))] if len(before) else np.zeros(len(begins)), sizes) + np.repeat(kept, sizes)
        with np.errstate(divide="ignore"):
            mass = before + np.log(-np.expm1(np.minimum(share, 0)))
        mass[lattice.first[nodes] == lattice.last[nodes]] = -np.inf
        key = np.repeat(np.array([f.key for f, *_ in todo], np.uint64), sizes) + np.uint64(number + 101)
        value = _below(mass, np.repeat([f.value for f, *_ in todo], sizes), uniform(mix(key) + np.arange(len(edges)).astype(np.uint64) - np.repeat(begins, sizes).astype(np.uint64)))
        next_todo = []
        for i, (f, prefix, word, node) in enumerate(todo):
            s, e = begins[i], ends[i]
            shift = word + (node is not None and node < 0)
            path = (of[s:e] - first_of[i] + shift, nodes[s:e], edges[s:e])
            done = 0 if prefix is None else len(prefix[0])
            if prefix is not None:
                path = tuple(np.concatenate([a, b]) for a, b in zip(prefix, path))
            f.paths.append((*path, kept[i] + float(share[s:e].sum())))
            left = value[s:e]
            most = min(samples - number + 1, len(left))
            for t in np.argpartition(-left, most - 1)[:most] if most else ():
                if left[t] > -np.inf:
                    f.open.append((float(left[t]), len(f.paths) - 1, done + int(t), float(before[s + t]), (int(edges[s + t]),)))
            if f.open and number + 1 < samples:
                next_todo.append(_branch(lattice, f))
        todo = next_todo
    out = []
    for f in found:
        limit = max((o[0] for o in f.open), default=-np.inf)
        out.append([(edge, p, _log_inclusion(p - limit)) for _, _, edge, p in f.paths])
    return out


def _log_inclusion(above: float) -> float:
    """Log probability that a Gumbel value exceeds one that lies ``above`` below its location."""
    return float(above if above < -30 else np.log(-np.expm1(-np.exp(min(above, 700.0)))))


def _branch(lattice: Lattice, f: _Search):
    """Take the best open step: choose among its edges not taken yet, and leave the rest open."""
    best = max(f.open)
    f.open.remove(best)
    f.value, path, t, before, taken = best
    words, nodes, edges, _ = f.paths[path]
    node = nodes[t]
    choices = np.array([e for e in range(lattice.first[node], lattice.last[node] + 1) if e not in taken])
    u = uniform(np.array([f.key + np.uint64(len(f.paths) * 7919 + 13), f.key + np.uint64(len(f.paths) * 7919 + 17)]))
    share = np.exp(lattice.log_share[choices] - lattice.log_share[choices].max())
    edge = int(choices[min(np.searchsorted(np.cumsum(share) / share.sum(), u[0]), len(choices) - 1)])
    others = choices[choices != edge]
    if len(others):
        mass = before + np.logaddexp.reduce(lattice.log_share[others])
        f.open.append((float(_below(mass, f.value, u[1])), path, t, before, (*taken, edge)))
    prefix = (np.append(words[:t], words[t]), np.append(nodes[:t], node), np.append(edges[:t], edge), before + float(lattice.log_share[edge]))
    ended = lattice.rest[node] == lattice.length[edge]
    return f, prefix, int(words[t]), -1 if ended else int(node + lattice.length[edge])


def piece_ids(lattice: Lattice, edges: np.ndarray) -> np.ndarray:
    """Vocabulary ids of a segmentation; characters outside the vocabulary as bytes."""
    ids = lattice.piece[edges]
    if (ids >= 0).all():
        return ids
    new, first = ids < 0, lattice.pieces.first_byte
    if first is None:
        return np.where(new, 0, ids)
    codes = -1 - ids[new]
    repeats = np.ones(len(ids), np.int64)
    repeats[new] = _in_bytes(codes)
    out = np.repeat(ids, repeats)
    raw = codes.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
    out[np.repeat(new, repeats)] = first + np.frombuffer(raw, np.uint8).astype(np.int32)
    return out


def segment_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", samples: int = SAMPLES, model: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Up to ``samples`` distinct segmentations per row: their number in the order drawn, number
    of pieces, log probability, log inclusion probability and a checksum of the ids; with
    ``with_ids`` also the ids, which ``decode_segmentations`` turns back into the text, and the
    text's SHA-256.

    The noise is seeded by the row's id: repeated rows get the same samples. A null or empty
    text has one segmentation, without pieces. An empty table gives an empty result."""
    shared = docs.sparkSession.sparkContext.broadcast(model_bytes(model))

    def make():
        lattice = Lattice(Pieces(shared.value))

        def step(ids, bodies):
            out: dict[str, list] = {f.split(" ")[0]: [] for f in SCHEMA.split(", ")} | {"ids": [], "text_sha256": []}
            for at in range(0, len(ids), BATCH):
                some = ids[at : at + BATCH]
                drawn = sample_segmentations(lattice, [t or "" for t in bodies[at : at + BATCH]], [i or 0 for i in some], samples)
                for i, text, paths in zip(some, bodies[at : at + BATCH], drawn):
                    digest = hashlib.sha256((text or "").encode()).hexdigest() if with_ids else None
                    for number, (edges, log_prob, log_inclusion) in enumerate(paths, 1):
                        found = piece_ids(lattice, edges)
                        values = (i, number, len(found), log_prob, log_inclusion, zlib.crc32(found.astype("<u4").tobytes()))
                        for column, value in zip(out.values(), values):
                            column.append(value)
                        if with_ids:
                            out["ids"].append(found)
                            out["text_sha256"].append(digest)
            return out

        return step

    return map_batches(texts(docs, id_col, text_col), make, SCHEMA + ", ids array<int>, text_sha256 string" if with_ids else SCHEMA, BATCH)


def decode_segmentations(rows: DataFrame, ids_col: str = "ids", text_col: str = "text", model: str | None = None) -> DataFrame:
    """``rows`` with the text that the ids of each row stand for, as ``text_col``; null ids give
    a null text."""
    rows = rows.drop(text_col)
    shared = rows.sparkSession.sparkContext.broadcast(model_bytes(model))

    def decode(batches):
        pieces = None
        for batch in batches:
            pieces = pieces or Pieces(shared.value)
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                found = [None if i is None else pieces.decode(i) for i in part.column(ids_col).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string())], [*part.schema.names, text_col])

    return rows.mapInArrow(decode, StructType([*rows.schema.fields, StructField(text_col, StringType())]))


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two sampled segmentations of every document with their ids, and whether these decode to
    the whole text."""
    found = decode_segmentations(segment_texts(table(spark, folder, "documents"), with_ids=True))
    return found.withColumn("restored", F.sha2("text", 256) == F.col("text_sha256")).drop("text", "text_sha256")
