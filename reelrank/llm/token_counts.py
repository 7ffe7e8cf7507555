"""Token counts of the parts of a document.

Counting each part alone gives wrong totals, since tokens can cross from one part into the
next. Here a document is encoded once, as a whole. Its tokens and its parts are both intervals
of its bytes; the two are joined, and a token that crosses a border is counted where most of
its bytes lie, in the earlier part if they are shared evenly. The counts of the parts thus add
up to the document's.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.byte_pairs import Encoder, vocabulary
from reelrank.llm.frames import map_batches, table

SCHEMA = "doc_id bigint, field string, line int, start bigint, end bigint, tokens bigint, doc_tokens bigint"


def tokens_per_part(token_ends: np.ndarray, part_ends: np.ndarray) -> np.ndarray:
    """Tokens of each part, for tokens and parts that both cover the bytes from 0 on without a
    gap, given by where they end."""
    if not len(part_ends):
        return np.zeros(0, np.int64)
    starts = np.concatenate([[0], token_ends[:-1]])
    first = np.searchsorted(part_ends, starts, side="right")
    last = np.searchsorted(part_ends, token_ends, side="left")
    owner = first.copy()
    for t in np.nonzero(last > first)[0]:
        edges = np.clip(np.concatenate([[starts[t]], part_ends[first[t] : last[t]], [token_ends[t]]]), starts[t], token_ends[t])
        owner[t] += int(np.diff(edges).argmax())
    return np.bincount(owner, minlength=len(part_ends))


def part_tokens(docs: DataFrame, id_col: str = "doc_id", text_cols: tuple[str, ...] = ("text",), tokenizer: str | None = None) -> DataFrame:
    """One row per line of each text column: the field's name, the line's number from 0, its
    place in the document in code points (with its line break) and its tokens, besides the
    document's.

    A document is its text columns in order, each but the last followed by a line break; a null
    column counts as empty. A document without any text has one line without tokens per
    column. Repeated rows give repeated results; an empty table gives an empty result."""
    ranks = docs.sparkSession.sparkContext.broadcast(vocabulary(tokenizer))
    names = list(text_cols)

    def make():
        encoder = Encoder(ranks.value)

        def step(ids, *columns):
            out: dict[str, list] = {f.split(" ")[0]: [] for f in SCHEMA.split(", ")}
            for i, *fields in zip(ids, *columns):
                lines = [(name, n, line) for name, text in zip(names, fields) for n, line in enumerate((text or "").split("\n"))]
                body = "\n".join(line for *_, line in lines)
                sizes = np.array([len(line) + 1 for *_, line in lines])
                sizes[-1] -= 1
                widths = sizes if body.isascii() else sizes + [len(line.encode("utf-8", "replace")) - len(line) for *_, line in lines]
                ids_of = encoder.encode(body)
                counts = tokens_per_part(np.cumsum(encoder.token_bytes[ids_of]), np.cumsum(widths)) if len(ids_of) else np.zeros(len(lines), int)
                ends = np.cumsum(sizes)
                out["doc_id"] += [i] * len(lines)
                out["field"] += [name for name, *_ in lines]
                out["line"] += [n for _, n, _ in lines]
                out["start"] += (ends - sizes).tolist()
                out["end"] += ends.tolist()
                out["tokens"] += counts.tolist()
                out["doc_tokens"] += [len(ids_of)] * len(lines)
            return out

        return step

    columns = [F.col(c).cast("string").alias(f"text{i}") for i, c in enumerate(names)]
    return map_batches(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), *columns), make, SCHEMA)


def document_line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document."""
    return part_tokens(table(spark, folder, "documents"))
