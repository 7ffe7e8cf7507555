"""Language of a text by a convolutional network over its bytes.

Filters of several widths slide over windows of fixed length; each filter keeps its highest
response in a window, and a softmax layer turns these into a probability per language. The
network is trained in numpy on a bounded sample of the windows of all labelled texts. A text is cut into windows from end
to end, and the windows' probabilities are averaged.

A filter over bytes is a table lookup: for each place in the filter, the response to every pair
of bytes is known before the first text is read.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.frames import fold, map_batches, table, texts
from reelrank.llm.hashing import GOLDEN, mix, uniform
from reelrank.llm.networks import adam, softmax

WINDOW = 128
WIDTHS = (2, 4, 6)
FILTERS = 16
EMBEDDING = 8
SAMPLE = 4500  # windows of each language
STEPS = 500
UNKNOWN = "und"

SCHEMA = "doc_id bigint, lang_pred string, score double"


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def windows(text: str, window: int = WINDOW) -> np.ndarray:
    """The bytes of a text in rows of ``window``, the last one filled up with spaces."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    out = np.full(-(-len(raw) // window) * window, 32, np.uint8)
    out[: len(raw)] = raw
    return out.reshape(-1, window)


def _training_windows(shares: dict[str, float]):
    """Windows of whole texts, each taken with the share of its label by a hash of its place."""

    def step(ids, labels, bodies):
        out = {"label": [], "bytes": []}
        for i, label, text in zip(ids, labels, bodies):
            if has_letter(text):
                rows = windows(text)
                place = mix(np.full(1, i or 0, np.int64).view(np.uint64)) + np.arange(len(rows), dtype=np.uint64) * GOLDEN
                taken = rows[uniform(place) < shares[label]]
                out["label"] += [label] * len(taken)
                out["bytes"] += [r.tobytes() for r in taken]
        return out

    return lambda: step


class ByteNetwork:
    """Byte embedding, filters of several widths, max pooling, softmax."""

    def __init__(self, languages: list[str], params: dict[str, np.ndarray]):
        self.languages, self.params = languages, params

    @classmethod
    def trained(cls, labels: list[str], rows: np.ndarray, steps: int = STEPS, seed: int = 7) -> ByteNetwork:
        languages = sorted(set(labels))
        target = np.array([languages.index(x) for x in labels])
        weight = (len(labels) / len(languages) / np.bincount(target))[target]
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        params = {"embedding": rng.normal(0, 1, (256, EMBEDDING)).astype(np.float32)}
        params |= {f"filter{w}": draw(w * EMBEDDING, FILTERS) for w in WIDTHS}
        params |= {f"bias{w}": np.zeros(FILTERS, np.float32) for w in WIDTHS}
        params |= {"out": draw(len(WIDTHS) * FILTERS, len(languages)), "out_bias": np.zeros(len(languages), np.float32)}

        def gradient(p, pick):
            x, n = rows[pick], len(pick)
            e = p["embedding"][x]
            pooled, kept = [], []
            for w in WIDTHS:
                spans = np.lib.stride_tricks.sliding_window_view(e, w, axis=1).transpose(0, 1, 3, 2).reshape(n, -1, w * EMBEDDING)
                response = spans @ p[f"filter{w}"] + p[f"bias{w}"]
                top = response.argmax(axis=1)
                best = np.take_along_axis(response, top[:, None], axis=1)[:, 0]
                pooled.append(np.maximum(best, 0))
                kept.append((w, spans, top, best > 0))
            h = np.concatenate(pooled, axis=1)
            d = softmax(h @ p["out"] + p["out_bias"])
            d[np.arange(n), target[pick]] -= 1
            d *= (weight[pick] / n)[:, None]
            g = {"out": h.T @ d, "out_bias": d.sum(0), "embedding": np.zeros_like(p["embedding"])}
            back = d @ p["out"].T
            for i, (w, spans, top, on) in enumerate(kept):
                dh = back[:, i * FILTERS : (i + 1) * FILTERS] * on
                at = spans[np.arange(n)[:, None], top]
                g[f"filter{w}"] = np.einsum("nfe,nf->ef", at, dh)
                g[f"bias{w}"] = dh.sum(0)
                de = np.einsum("nf,ef->nfe", dh, p[f"filter{w}"]).reshape(-1, w, EMBEDDING)
                used = x[np.arange(n)[:, None, None], top[:, :, None] + np.arange(w)].reshape(-1, w)
                np.add.at(g["embedding"], used, de)
            return g

        return cls(languages, adam(params, gradient, len(rows), steps, batch=128))

    def tables(self) -> dict[int, list[np.ndarray]]:
        """Per width, the response to each pair of bytes at each pair of places of a filter."""
        e, out = self.params["embedding"], {}
        for w in WIDTHS:
            place = self.params[f"filter{w}"].reshape(w, EMBEDDING, FILTERS)
            single = [e @ f for f in place]
            out[w] = [(single[j][:, None] + single[j + 1]).reshape(-1, FILTERS) for j in range(0, w, 2)]
        return out

    def probabilities(self, rows: np.ndarray, tables: dict[int, list[np.ndarray]]) -> np.ndarray:
        """Probability of each language for each window."""
        pairs = rows[:, :-1].astype(np.int32) * 256 + rows[:, 1:]
        pooled = []
        for w, parts in tables.items():
            places = rows.shape[1] - w + 1
            response = parts[0][pairs[:, :places]]
            for j, part in enumerate(parts[1:], 1):
                response += part[pairs[:, 2 * j : 2 * j + places]]
            pooled.append(np.maximum(response.max(axis=1) + self.params[f"bias{w}"], 0))
        return softmax(np.concatenate(pooled, axis=1) @ self.params["out"] + self.params["out_bias"])


def train(examples: DataFrame, rows: int = SAMPLE) -> ByteNetwork | None:
    """A network for the languages of ``examples (doc_id, text, label)``, fitted on about ``rows``
    windows of each, or on all of them where there are fewer; every window of every text has the
    same chance. None without any text."""
    known = examples.where("label IS NOT NULL AND text IS NOT NULL")
    sizes = known.groupBy("label").agg(F.sum(F.ceil(F.octet_length("text") / WINDOW)).alias("windows")).collect()
    shares = {r["label"]: rows / max(r["windows"], 1) for r in sizes}
    got = map_batches(known.select(F.col("doc_id").cast("bigint"), "label", "text"), _training_windows(shares), "label string, bytes binary")
    found = sorted(zip(*got.toArrow().to_pydict().values()))
    if not found:
        return None
    labels, taken = zip(*found)
    return ByteNetwork.trained(list(labels), np.frombuffer(b"".join(taken), np.uint8).reshape(-1, WINDOW))


def predict_language(docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``lang_pred`` and its probability ``score``.

    A null text, one without a letter, and any text without a network are ``und`` with score
    0. Equal probabilities go to the language that sorts first. Repeated rows give repeated
    results; an empty table gives an empty result. Texts are read whole, in blocks."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def make():
        tables = shared.value.tables() if shared.value else None

        def step(ids, bodies):
            out = {"doc_id": ids, "lang_pred": [UNKNOWN] * len(ids), "score": [0.0] * len(ids)}
            for i, text in enumerate(bodies):
                if tables and has_letter(text):
                    rows = windows(text)
                    p = sum(
                        shared.value.probabilities(rows[k : k + 256], tables).sum(axis=0, dtype=float) for k in range(0, len(rows), 256)
                    ) / len(rows)
                    best = int(np.argmax(p))
                    out["lang_pred"][i], out["score"][i] = shared.value.languages[best], min(float(p[best]), 1.0)
            return out

        return step

    return map_batches(texts(docs, id_col, text_col), make, SCHEMA)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out quarter."""
    docs = table(spark, folder, "documents")
    known = docs.where(fold("doc_id", 4) != 2).select("doc_id", "text", F.col("lang").alias("label"))
    return predict_language(docs, train(known)).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
