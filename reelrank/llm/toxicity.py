"""Toxicity by nearest labelled examples under TF-IDF cosine.

Terms are words and, since insults are inflected and compounded, the beginnings of words. Every
term of the examples counts; its document frequency is taken over the whole table, and its
weight grows with how differently toxic and clean examples use it (the phi coefficient, which
does not depend on the number of examples). The nearest examples are found exactly, by an inverted
index in blocks with the largest weight of each common term. They vote in proportion to their
cosine, and the votes are calibrated on some thousand of the examples, each scored without itself.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import cached_property
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.frames import bounded_sample, fold, map_batches, table, texts
from reelrank.sources.tables import cut_lineage

EXAMPLES = 5000
CALIBRATED = 3000
LEAST_PHI = 1e-6  # terms that both classes use alike still count a little
BEGINNINGS = (4, 5, 6, 7)
NEIGHBOURS = 15
THRESHOLD = 0.3
COMMON = 0.05
BATCH = 64
BLOCK = 32
FIRST_BLOCKS = 16
ROUNDING = 1e-5  # more than single precision can be off by
WORD = re.compile(r"\w+")

SCHEMA = "doc_id bigint, score double, predicted int, evidence array<bigint>"


def word_terms(word: str) -> list[str]:
    """The word, and its beginnings marked by a hyphen."""
    return [word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) >= n)]


def term_key(term: str) -> int:
    """64-bit key of a term."""
    return int.from_bytes(blake2b(term.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _term_counts():
    def step(labels, bodies):
        seen = {0: Counter(), 1: Counter()}
        for label, text in zip(labels, bodies):
            words = set(WORD.findall((text or "").lower()))
            seen[label].update({t for w in words for t in word_terms(w)})
        terms = list(seen[0].keys() | seen[1].keys())
        return {"term": [term_key(t) for t in terms], "clean": [seen[0][t] for t in terms], "toxic": [seen[1][t] for t in terms]}

    return step


def example_terms(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all terms of the examples, in order, and how strongly each depends on the label
    (phi coefficient, 0 to 1). Without examples of both classes there are none."""
    sizes = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    pos, neg = float(sizes.get(1, 0)), float(sizes.get(0, 0))
    if not pos or not neg:
        return np.zeros(0, np.int64), np.zeros(0)
    counts = map_batches(examples.select("label", "text"), _term_counts, "term bigint, clean bigint, toxic bigint")
    found = counts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    keys, clean, toxic = (found[c].to_numpy() for c in ("term", "clean", "toxic"))
    used = (clean + toxic).astype(float)
    phi = np.abs(toxic * neg - clean * pos) / np.sqrt(used * np.maximum(pos + neg - used, 1) * pos * neg)
    order = np.argsort(keys)
    return keys[order], phi[order]


class TermNumbers:
    """Numbers of the known terms of a word, remembered between calls."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.known = keys, {}

    def learn(self, words: set[str]) -> None:
        if len(self.known) > 500_000:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        terms = [word_terms(w) for w in new]
        keys = np.array([term_key(t) for ts in terms for t in ts], np.int64)
        place = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        place = iter(np.where(self.keys[place] == keys, place, -1).tolist() if len(self.keys) else [-1] * len(keys))
        for w, ts in zip(new, terms):
            self.known[w] = [n for n in (next(place) for _ in ts) if n >= 0]

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The terms in the whole text, in order, and how often each occurs."""
        words = Counter(WORD.findall((text or "").lower()))
        self.learn(words.keys())
        found: dict[int, int] = {}
        for w, n in words.items():
            for t in self.known[w]:
                found[t] = found.get(t, 0) + n
        terms, counts = np.fromiter(found, np.int32, len(found)), np.fromiter(found.values(), np.int32, len(found))
        order = np.argsort(terms)
        return terms[order], counts[order]


def document_frequencies(docs: DataFrame, keys) -> DataFrame:
    """``term, docs``: in how many rows of ``docs (doc_id, text)`` each term occurs; ``keys`` is
    the broadcast array of term keys."""

    def make():
        numbers = TermNumbers(keys.value)

        def step(ids, bodies):
            seen = np.zeros(len(keys.value), np.int64)
            for text in bodies:
                seen[numbers.vector(text)[0]] += 1
            terms = np.nonzero(seen)[0]
            return {"term": terms, "docs": seen[terms]}

        return step

    return map_batches(docs, make, "term int, docs bigint").groupBy("term").agg(F.sum("docs").alias("docs"))


def term_vectors(docs: DataFrame, keys) -> DataFrame:
    """Per row of ``docs (doc_id, text)``: the known terms in its whole text and how often."""

    def make():
        numbers = TermNumbers(keys.value)

        def step(ids, bodies):
            found = [numbers.vector(text) for text in bodies]
            return {"doc_id": ids, "terms": [t for t, _ in found], "counts": [c for _, c in found]}

        return step

    return map_batches(docs, make, "doc_id bigint, terms array<int>, counts array<int>")


class ExampleIndex:
    """Weighted vectors of labelled examples, by term, searched block by block.

    Examples of one label and one leading term lie together, ``BLOCK`` to a block. The postings of
    rare terms are added up for all examples. For terms that many examples share each block knows
    the largest weight, which bounds the cosines inside it: blocks that cannot hold one of the
    nearest are left out, all others are computed exactly."""

    def __init__(self, ids, labels, vectors, weights):
        self.term_weights = np.asarray(weights, float)
        weighed = [self.weigh(*v) for v in vectors]
        leading = [terms[w.argmax()] if len(terms) else -1 for terms, w in weighed]
        order = np.lexsort((ids, leading, labels))
        self.ids, self.labels = np.asarray(ids, np.int64)[order], np.asarray(labels, float)[order]
        sizes = np.zeros(len(self.term_weights), np.int64)
        for terms, _ in weighed:
            sizes[terms] += 1
        self.start = np.concatenate([[0], np.cumsum(sizes)])
        self.rows, self.values = np.zeros(self.start[-1], np.int32), np.zeros(self.start[-1], np.float32)
        free = self.start[:-1].copy()
        for row, i in enumerate(order):
            terms, w = weighed[i]
            self.rows[free[terms]], self.values[free[terms]] = row, w
            free[terms] += 1

    def weigh(self, terms, counts) -> tuple[np.ndarray, np.ndarray]:
        terms = np.asarray(terms, np.int64)
        w = (1 + np.log(np.asarray(counts, float))) * self.term_weights[terms]
        return terms, w / np.sqrt((w * w).sum()) if len(w) else w

    @cached_property
    def common(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of each common term, or -1; their weights by block, term and example; and the
        largest weight by term and block. Built where it is used, so it is never sent."""
        terms = np.nonzero(np.diff(self.start) > COMMON * len(self.ids))[0]
        place, blocks = np.full(len(self.term_weights), -1), np.zeros((-(-len(self.ids) // BLOCK), len(terms), BLOCK), np.float32)
        place[terms] = np.arange(len(terms))
        for i, t in enumerate(terms):
            at = slice(self.start[t], self.start[t + 1])
            blocks[self.rows[at] // BLOCK, i, self.rows[at] % BLOCK] = self.values[at]
        return place, blocks, blocks.max(axis=2).T

    def cosines(self, vectors, k: int, without=None) -> np.ndarray:
        """Cosines of each vector with the examples, to six decimals; 0 for examples in blocks that
        hold none of its ``k`` nearest, and for the one in ``without``."""
        if not len(self.ids):
            return np.zeros((len(vectors), 0), np.float32)
        place, blocks, most = self.common
        n, first = len(self.ids), min(FIRST_BLOCKS, len(blocks)) - 1
        shared, dots = np.zeros((len(vectors), len(most)), np.float32), np.zeros((len(vectors), len(blocks) * BLOCK), np.float32)
        own, k = np.zeros(dots.shape, bool), min(k, dots.shape[1])
        for i, v in enumerate(vectors):
            terms, q = self.weigh(*v)
            often = place[terms] >= 0
            shared[i, place[terms[often]]] = q[often]
            terms, q = terms[~often], q[~often].astype(np.float32)
            sizes = self.start[terms + 1] - self.start[terms]
            at = np.repeat(self.start[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            dots[i] = np.bincount(self.rows[at], self.values[at] * np.repeat(q, sizes), dots.shape[1])
            if without is not None:
                own[i, :n] = self.ids == without[i]
        bound = dots.reshape(len(vectors), len(blocks), BLOCK).max(axis=2) + shared @ most
        done = np.zeros(bound.shape, bool)
        # The most promising blocks come first; their k-th best cosine decides on the others.
        todo = bound >= -np.partition(-bound, first, axis=1)[:, [first]]
        for _ in range(2):
            for b in np.flatnonzero(todo.any(axis=0)):
                some = np.flatnonzero(todo[:, b])
                dots[some, b * BLOCK : (b + 1) * BLOCK] += shared[some] @ blocks[b]
            done |= todo
            exact = np.where(np.repeat(done, BLOCK, axis=1) & ~own, dots, 0)
            least = -np.partition(-exact, k - 1, axis=1)[:, [k - 1]]
            todo = ~done & (bound >= least - ROUNDING)
        return np.round(exact[:, :n], 6)

    def nearest_of(self, vectors, k: int, without=None) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each vector the rows and cosines of the ``k`` nearest examples that share a term,
        nearest first, ties by example id; ``without`` names an example to leave out for each."""
        out = []
        for s in range(0, len(vectors), BATCH):
            for dots in self.cosines(vectors[s : s + BATCH], k, None if without is None else without[s : s + BATCH]):
                least = np.partition(dots, len(dots) - k)[len(dots) - k] if len(dots) > k else 0
                rows = np.nonzero((dots >= least) & (dots > 0))[0]
                rows = rows[np.lexsort((self.ids[rows], -dots[rows]))[:k]]
                out.append((rows, dots[rows].astype(float)))
        return out

    def nearest(self, terms, counts, k: int, without: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """``nearest_of`` for one vector."""
        return self.nearest_of([(terms, counts)], k, None if without is None else [without])[0]

    def vote(self, rows: np.ndarray, scores: np.ndarray) -> float:
        return float(scores @ self.labels[rows] / scores.sum())


def _calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the votes, lightly regularised."""
    x = np.column_stack([votes, np.ones_like(votes)])
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        beta = beta - np.linalg.solve(hessian, x.T @ (p - labels) + 0.1 * beta)
    return float(beta[0]), float(beta[1])


def score_toxicity(
    docs: DataFrame, examples: DataFrame, id_col: str = "doc_id", text_col: str = "text", neighbours: int = NEIGHBOURS
) -> DataFrame:
    """One row per row of ``docs``: ``score`` (probability of being toxic), ``predicted``
    (1 from 0.3 on) and ``evidence`` (ids of the nearest examples). An example never counts for
    itself: a row is scored without the example of the same id.

    ``examples (doc_id, text, label)`` must be bounded: their term vectors are sent to every
    task. Null and empty texts, and texts that share no term with an example, get the share of
    toxic ones among the examples without words. Without examples of both classes every score is
    the share of toxic ones, or 0 without any example. Repeated rows score alike; an empty table
    gives an empty result."""
    context = docs.sparkSession.sparkContext
    examples, docs = cut_lineage(examples), texts(docs, id_col, text_col)
    keys, phi = example_terms(examples)
    shared_keys = context.broadcast(keys)
    frequency = np.zeros(len(keys))
    if len(keys):
        found = document_frequencies(docs, shared_keys).toArrow()
        frequency[found["term"].to_numpy()] = found["docs"].to_numpy()
    idf = np.log((1 + docs.count()) / (1 + frequency)) + 1

    known = term_vectors(examples.select("doc_id", "text"), shared_keys).join(
        F.broadcast(examples.select("doc_id", "label")), "doc_id"
    ).toArrow()
    ids, labels = known["doc_id"].to_numpy(), known["label"].to_numpy()
    terms, counts = known["terms"].to_numpy(), known["counts"].to_numpy()
    filled = np.array([len(t) > 0 for t in terms], bool)
    some, none = np.nonzero(filled)[0], labels[~filled]
    base = float((none.sum() + 0.5 * none.any()) / (len(none) + 1))
    index = ExampleIndex(ids[some], labels[some], [(terms[i], counts[i]) for i in some], idf * (phi + LEAST_PHI))
    del known, terms, counts
    shared = context.broadcast(index)

    def votes():
        numbers = TermNumbers(shared_keys.value)

        def step(ids, bodies, labels):
            near = shared.value.nearest_of([numbers.vector(t) for t in bodies], neighbours, ids)
            found = [(shared.value.vote(*n), label) for n, label in zip(near, labels) if len(n[0])]
            return {"vote": [v for v, _ in found], "label": [y for _, y in found]}

        return step

    slope, offset = 0.0, 0.0
    if len(some):
        sample = bounded_sample(examples.select("doc_id", "text", "label"), "doc_id", CALIBRATED)
        own = map_batches(sample, votes, "vote double, label int").orderBy("vote", "label").toArrow()
        slope, offset = _calibrate(own["vote"].to_numpy(), own["label"].to_numpy().astype(float))

    def make():
        numbers = TermNumbers(shared_keys.value)

        def step(ids, bodies):
            out = {"doc_id": ids, "score": [], "predicted": [], "evidence": []}
            for s in range(0, len(ids), BATCH):
                vectors = [numbers.vector(t) for t in bodies[s : s + BATCH]]
                for rows, scores in shared.value.nearest_of(vectors, neighbours, ids[s : s + BATCH]):
                    p = float(1 / (1 + np.exp(-slope * shared.value.vote(rows, scores) - offset))) if len(rows) else base
                    out["score"].append(p)
                    out["predicted"].append(int(p >= THRESHOLD))
                    out["evidence"].append(shared.value.ids[rows].tolist())
            return out

        return step

    return map_batches(docs, make, SCHEMA)


def labelled_examples(docs: DataFrame, labels: DataFrame, label: str, rows: int = EXAMPLES, held_out: int = 2, folds: int = 4) -> DataFrame:
    """About ``rows`` labelled documents at most, none from the held-out fold."""
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & (fold("doc_id", folds) != held_out))
    known = bounded_sample(known.select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"]), "doc_id", rows)
    return texts(docs).join(F.broadcast(known), "doc_id")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those predicted to be toxic; columns unchanged.

    ``labels (doc_id, toxic)`` holds 1, 0 or null. Null and empty texts stay unless most labelled
    texts without words are toxic. Rows that share an id go together when one of them is toxic.
    Without labels of both kinds nothing can be learned: all stay, or all go if every label is
    toxic. An empty table stays empty."""
    found = score_toxicity(docs, labelled_examples(docs, labels, "toxic"))
    gone = found.where("predicted = 1").select(F.col("doc_id").alias("__gone"))
    return docs.join(gone, F.col("doc_id") == F.col("__gone"), "left_anti")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out quarter."""
    docs = table(spark, folder, "documents")
    found = score_toxicity(docs, labelled_examples(docs, table(spark, folder, "labels"), "toxic"))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", "predicted", "evidence")
