"""Text quality by random-indexing word vectors and a small neural network.

Every word has a sparse random index vector, chosen by a hash. The vector of a word is the sum of
the index vectors of the words found next to it in all documents, plus one for how it is written
(capitals, digits, signs). The sums are kept per hash, so the table of vectors has the same size
for any number of documents. Rare words keep their own index vector. A document
is pooled from stretches of 64 words: the mean of their vectors and, per dimension, the highest
and lowest stretch, so that a few bad lines in a long text still show. A two-layer network
trained in numpy reads the pooled vector; a temperature fitted on texts it has not seen makes
its outputs probabilities.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.frames import bounded_sample, fold, map_batches, table, texts
from reelrank.llm.networks import adam

SAMPLE = 4000
DIMENSIONS = 32
NONZERO = 4
LEAST_COUNT = 5
BUCKETS = 1 << 17  # hashes of words
STRETCH = 64
HIDDEN = 32
STEPS = 1500
THRESHOLD = 0.3
TOKEN = re.compile(r"\w+|[^\w\s]+")
SHAPES = ("lower", "Title", "UPPER", "mixed", "digits", "signs")

SUMS = [f"d{i}" for i in range(DIMENSIONS)]
SCHEMA = "doc_id bigint, score double, predicted int"


def shape(word: str) -> int:
    if word.islower():
        return 0
    if word.istitle():
        return 1 if len(word) > 1 else 0
    if word.isupper():
        return 2
    if word.isdigit():
        return 4
    return 3 if word[0].isalnum() else 5


def bucket(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % BUCKETS


def index_vectors(n: int, dimensions: int = DIMENSIONS, seed: int = 11) -> np.ndarray:
    """Sparse random vectors of a few +1 and -1, scaled to length 1."""
    rng = np.random.default_rng(seed)
    out = np.zeros((n, dimensions), np.float32)
    place = rng.random((n, dimensions)).argsort(axis=1)[:, :NONZERO]
    np.put_along_axis(out, place, rng.choice([-1.0, 1.0], place.shape).astype(np.float32) / np.sqrt(NONZERO), axis=1)
    return out


class WordNumbers:
    """Hash and shape of words, remembered between calls."""

    def __init__(self):
        self.known: dict[str, int] = {}

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        tokens = TOKEN.findall(text)
        if len(self.known) > 500_000:
            self.known.clear()
        for w in set(tokens).difference(self.known):
            self.known[w] = bucket(w) * len(SHAPES) + shape(w)
        return np.divmod(np.array([self.known[w] for w in tokens], np.int64), len(SHAPES))


def _neighbour_sums(batches):
    """Per hash met in the task: its words, and the whole-number sums of their neighbours' index
    vectors."""
    own = np.sign(index_vectors(BUCKETS)).astype(np.int8)
    place = np.nonzero(own)[1].reshape(BUCKETS, NONZERO)
    sign = np.take_along_axis(own, place, axis=1).astype(np.int64)
    counts, sums, numbers = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS * DIMENSIONS, np.int64), WordNumbers()
    for batch in batches:
        for text in batch.column("text"):
            rows, _ = numbers(text.as_py() or "")
            np.add.at(counts, rows, 1)
            for word, near in ((rows[:-1], rows[1:]), (rows[1:], rows[:-1])):
                np.add.at(sums, (word[:, None] * DIMENSIONS + place[near]).ravel(), sign[near].ravel())
    met = np.flatnonzero(counts)
    found = sums.reshape(BUCKETS, DIMENSIONS)[met]
    yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(counts[met]), *map(pa.array, found.T)], ["bucket", "words", *SUMS])


def learn_words(docs: DataFrame) -> WordVectors:
    """Word vectors from the whole texts of all ``docs (doc_id, text)``. Each task sends one row
    per hash at most, and so does the sum over all tasks."""
    shape_of = ", ".join(f"{c} bigint" for c in ("bucket", "words", *SUMS))
    parts = docs.select("text").mapInArrow(_neighbour_sums, shape_of)
    found = parts.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in ("words", *SUMS)]).where(F.col("words") >= LEAST_COUNT).toArrow()
    vectors = index_vectors(BUCKETS)
    sums = np.column_stack([found[c].to_numpy() for c in SUMS]).astype(float)
    length = np.linalg.norm(sums, axis=1)
    vectors[found["bucket"].to_numpy()[length > 0]] = (sums[length > 0] / length[length > 0, None])
    return WordVectors(vectors)


class WordVectors:
    """A vector for each hash of words and for each shape."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.forms = vectors, index_vectors(len(SHAPES), seed=13)

    def pooled(self, text: str, numbers: WordNumbers) -> np.ndarray:
        rows, shapes = numbers(text)
        if not len(rows):
            return np.zeros(3 * DIMENSIONS + 2, np.float32)
        starts = np.arange(0, max(len(rows) - STRETCH // 2, 1), STRETCH)  # a short end joins the stretch before it
        sums = np.concatenate([
            np.add.reduceat(self.vectors[rows[s : s + 4096 * STRETCH]] + self.forms[shapes[s : s + 4096 * STRETCH]], starts[(starts >= s) & (starts < s + 4096 * STRETCH)] - s, axis=0)
            for s in range(0, starts[-1] + 1, 4096 * STRETCH)
        ])
        sizes = np.diff(np.append(starts, len(rows)))[:, None]
        means = sums / sizes
        strength = np.sqrt((means * means).sum(axis=1)).max()
        mean = sums.sum(axis=0) / len(rows)
        return np.concatenate([mean, means.max(axis=0), means.min(axis=0), [strength, np.log1p(len(rows))]]).astype(np.float32)


class QualityNetwork:
    """Pooled document vector to the probability of label 1."""

    def __init__(self, words: WordVectors, params: dict[str, np.ndarray], centre, spread, temperature: float):
        self.words, self.params, self.centre, self.spread, self.temperature = words, params, centre, spread, temperature

    @classmethod
    def trained(cls, words: WordVectors, x: np.ndarray, labels: np.ndarray, weights: np.ndarray, seed: int = 7) -> QualityNetwork:
        centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
        x = (x - centre) / spread
        rng = np.random.default_rng(seed)
        params = {
            "w1": rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)).astype(np.float32),
            "b1": np.zeros(HIDDEN, np.float32),
            "w2": rng.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN).astype(np.float32),
            "b2": np.zeros(1, np.float32),
        }
        aside = rng.random(len(x)) < 0.2
        if aside.all() or not aside.any():
            aside = np.zeros(len(x), bool)
        fit = np.nonzero(~aside)[0]

        def gradient(p, pick):
            rows = fit[pick]
            h = np.maximum(x[rows] @ p["w1"] + p["b1"], 0)
            d = (1 / (1 + np.exp(-(h @ p["w2"] + p["b2"]))) - labels[rows]) * weights[rows] / weights[rows].sum()
            dh = np.outer(d, p["w2"]) * (h > 0)
            return {"w1": x[rows].T @ dh + 1e-4 * p["w1"], "b1": dh.sum(0), "w2": h.T @ d + 1e-4 * p["w2"], "b2": d.sum(keepdims=True)}

        network = cls(words, adam(params, gradient, len(fit), STEPS), centre, spread, 1.0)
        if aside.any():
            z, y, w = network.logits(x[aside]), labels[aside], weights[aside]
            loss = lambda t: float((w * (np.logaddexp(0, z / t) - y * z / t)).sum())
            network.temperature = min(np.geomspace(0.3, 10, 60), key=loss)
        return network

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x @ self.params["w1"] + self.params["b1"], 0) @ self.params["w2"] + self.params["b2"]

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logits((pooled - self.centre) / self.spread).astype(float) / self.temperature))


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE) -> QualityNetwork | None:
    """A network fitted on at most about ``rows`` documents of each label in ``labels (doc_id,
    label)``, weighted back to their true shares; None without labelled documents. The word
    vectors come from all ``docs``, labelled or not. The sampled texts are pooled in Spark's
    tasks, so the driver receives vectors only."""
    labels = labels.where("label IN (0, 1) AND doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    sizes = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    known = bounded_sample(labels, "doc_id", rows, by="label")
    if not sizes:
        return None
    words = learn_words(texts(docs))
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def make():
        numbers = WordNumbers()
        return lambda ids, labels, bodies: {
            "doc_id": ids, "label": labels, "pooled": [shared.value.pooled(t or "", numbers) for t in bodies],
        }

    sample = texts(docs).join(F.broadcast(known), "doc_id").select("doc_id", F.col("label").cast("int"), "text")
    found = map_batches(sample, make, "doc_id bigint, label int, pooled array<double>").toArrow().sort_by("doc_id").to_pydict()
    if not found["label"]:
        return None
    y = np.array(found["label"], float)
    weights = np.array([sizes[int(v)] / max((y == v).sum(), 1) for v in y])
    return QualityNetwork.trained(words, np.array(found["pooled"]), y, weights)


def score_quality(docs: DataFrame, network: QualityNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``score``, the probability of good quality, and ``predicted`` (1
    from 0.3 on).

    Null and empty texts are scored as a document without words. Without a network every
    score is 0. Repeated rows score alike; an empty table gives an empty result."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def make():
        numbers = WordNumbers()

        def step(ids, bodies):
            if shared.value is None or not ids:
                scores = np.zeros(len(ids))
            else:
                scores = shared.value.scores(np.array([shared.value.words.pooled(t or "", numbers) for t in bodies]))
            return {"doc_id": ids, "score": scores, "predicted": (scores >= THRESHOLD).astype(np.int32)}

        return step

    return map_batches(texts(docs, id_col, text_col), make, SCHEMA)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fifth."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(fold("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, train(docs, labels)).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
