"""Secrets in texts, also inside encoded layers.

A worklist starts with the text itself. Every layer is scanned for secrets and then unwrapped:
percent escapes and Unicode escapes are decoded in place, base64 runs are decoded and, where
they hold gzip, zlib, deflate or bzip2 data, inflated. A run may go on over line breaks, and the
encoded data may begin after a slash, hyphen, underscore or line break in it. All readable parts
of the data count, in UTF-8 or UTF-16, whatever bytes lie between them. What comes out is a new
layer unless the same layer was seen before, so escapes that reproduce themselves end the search.
A secret found in a layer is reported at the characters of the original text that it was decoded
from; all characters of a base64 layer share one such place.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.frames import map_batches, table, texts

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[\x20\t]*[A-Za-z0-9+/_-]+)*={0,2}")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
SEPARATOR = re.compile(r"[/_-]")
SHORTEST = 16  # characters of the shortest secret
ASCII = re.compile(rb"[\t\n\r\x20-\x7e]{%d,}" % SHORTEST)
WIDE = re.compile(rb"(?:[\t\n\r\x20-\x7e]\0){%d,}[\t\n\r\x20-\x7e]?" % (SHORTEST - 1))  # UTF-16, either byte order
MAGIC = (b"\x1f\x8b", b"\x78\x01", b"\x78\x9c", b"\x78\xda", b"\x78\x5e", b"BZh")

SCHEMA = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"

Span = tuple[int, int, int]


def plain_secrets(text: str) -> list[Span]:
    """``(start, kind index, end)`` of the secrets written openly in ``text``, in order.
    Matches of a kind do not overlap; those too short for a secret are left out."""
    found: list[Span] = []
    lower = text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _readable(raw: memoryview | bytes) -> tuple[str, int]:
    """The text at the start of ``raw`` up to the first byte that is no UTF-8, and its bytes."""
    try:
        return str(raw, "utf-8"), len(raw)
    except UnicodeDecodeError as e:
        return str(raw[: e.start], "utf-8"), e.start


def _inflated(raw: memoryview | bytes, headless: bool = False) -> tuple[bytes, int] | None:
    """The data compressed at the start of ``raw``, and how many bytes it took; ``headless`` data
    is plain deflate."""
    try:
        stream = bz2.BZ2Decompressor() if not headless and raw[:3] == b"BZh" else zlib.decompressobj(wbits=-15 if headless else 47)
        return stream.decompress(raw), len(raw) - len(stream.unused_data)
    except (OSError, ValueError, EOFError, zlib.error):
        return None


def _wide_texts(raw: bytes) -> Iterator[tuple[str, int, int]]:
    """The parts of ``raw`` that are UTF-16 text, with their first and last bytes."""
    if b"\0" in raw:
        for m in WIDE.finditer(raw):
            yield m.group()[::2].decode("ascii"), m.start(), m.end()


def _decoded(run: str) -> Iterator[tuple[str, int, int]]:
    """The texts encoded in a base64 run, inflated as often as they are compressed, each with the
    part of the run it was decoded from.

    Starts that lie a multiple of four characters apart give the same bytes, so the run is
    decoded at most four times."""
    lines = [m.span() for m in BASE64_LINE.finditer(run)]
    body = "".join(run[s:e] for s, e in lines)
    first = [0, *accumulate(e - s for s, e in lines)]
    starts = sorted({*first[:-1], *(m.end() for m in SEPARATOR.finditer(body))})
    body = body.replace("-", "+").replace("_", "/")

    def part(start: int, end: int) -> tuple[int, int]:
        """From character ``start`` of the body to the end of the line that holds ``end - 1``."""
        line = bisect_right(first, start) - 1
        last = min(bisect_right(first, end - 1) - 1, len(lines) - 1)
        return lines[line][0] + start - first[line], len(run) if last == len(lines) - 1 else lines[last][1]

    for phase in sorted({s % 4 for s in starts}):
        chars = body[phase : len(body) - ((len(body) - phase) % 4 == 1)]
        data = base64.b64decode(chars + "=" * (-len(chars) % 4))
        raw = memoryview(data)
        place = lambda a, b: part(phase + a * 4 // 3, phase + -(-b * 4 // 3))
        read = []
        for start in starts:
            at = (start - phase) // 4 * 3
            if start % 4 != phase or len(raw) - at < SHORTEST // 2:
                continue
            inner = _inflated(raw[at:]) if data.startswith(MAGIC, at) else None
            if not inner and (not read or at >= read[-1][1]):
                text, size = _readable(raw[at:])
                if len(text) >= SHORTEST:
                    read.append((at, at + size))
                    yield text, *place(at, at + size)
                else:
                    inner = _inflated(raw[at:], headless=True)
            if inner:
                plain, size = inner
                seen = set()
                while plain.startswith(MAGIC) and plain not in seen and (more := _inflated(plain)):
                    seen.add(plain)
                    plain = more[0]
                for text in (plain.decode("utf-8", "replace"), *(t for t, _, _ in _wide_texts(plain))):
                    if len(text) >= SHORTEST:
                        yield text, *place(at, at + size)
        # Text that begins in the middle of the data, after bytes that are none.
        for m in ASCII.finditer(data):
            near = bisect_right(read, (m.start(), len(data))) - 1
            if near < 0 or read[near][1] < m.end():
                yield m.group().decode("ascii"), *place(*m.span())
        for text, a, b in _wide_texts(data):
            yield text, *place(a, b)


def _plain(run: str) -> str:
    """The text that a run of escapes stands for."""
    if run[0] == "%":
        return bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")
    return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "replace")


def _unescaped(text: str, starts: list[int], ends: list[int]) -> tuple[str, list[int], list[int]] | None:
    """``text`` with its escapes decoded, and the original characters each new one came from."""
    out, first, last, at = [], [], [], 0
    for m in ESCAPES.finditer(text):
        run = m.group()
        plain = _plain(run)
        out += [text[at : m.start()], plain]
        first += starts[at : m.start()]
        last += ends[at : m.start()]
        # One character of the run for each byte or code unit; longer characters take several.
        width = 3 if run[0] == "%" else 6
        place = m.start()
        for c in plain:
            units = len(c.encode("utf-8")) if width == 3 else len(c.encode("utf-16-be")) // 2
            stop = min(m.end(), place + width * units) if c != "�" else min(m.end(), place + width)
            first.append(starts[min(place, m.end() - 1)])
            last.append(ends[max(stop, place + 1) - 1] if stop <= m.end() and place < m.end() else ends[m.end() - 1])
            place = stop
        at = m.end()
    if not at:
        return None
    return "".join(out) + text[at:], first + starts[at:], last + ends[at:]


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Secrets written openly, and those of all layers (the open ones included)."""
    base = plain_secrets(text)
    found = set(base)
    # Where the characters of a layer come from: a list of places, or one place for all of them.
    todo: list[tuple[str, list[int] | int | None, list[int] | int | None]] = [(text, None, None)]
    seen = {(hashlib.sha256(text.encode("utf-8", "surrogatepass")).digest(), 0)}

    def add(layer: str, starts: list[int] | int, ends: list[int] | int) -> None:
        whole = isinstance(starts, int)
        key = hashlib.sha256(layer.encode("utf-8", "surrogatepass")).digest(), starts if whole else starts[0] if starts else 0
        if layer and key not in seen:
            seen.add(key)
            found.update((starts, kind, ends) if whole else (starts[s], kind, ends[e - 1]) for s, kind, e in plain_secrets(layer))
            todo.append((layer, starts, ends))

    while todo:
        layer, starts, ends = todo.pop()
        whole = isinstance(starts, int)
        if ESCAPES.search(layer):
            if whole:
                add(ESCAPES.sub(lambda m: _plain(m.group()), layer), starts, ends)
            else:
                plain = _unescaped(layer, starts or list(range(len(layer))), ends or list(range(1, len(layer) + 1)))
                if plain and plain[0] != layer:
                    add(*plain)
        for m in BASE64.finditer(layer):
            for inner, s, e in _decoded(m.group()):
                s, e = s + m.start(), e + m.start()
                add(inner, *((starts, ends) if whole else (starts[s], ends[e - 1]) if starts else (s, e)))
    return base, sorted(found)


def span_list(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan():
    def step(ids, bodies):
        out: dict[str, list] = {name.split(" ")[0]: [] for name in SCHEMA.split(", ")}
        for i, text in zip(ids, bodies):
            base, every = find_secrets(text or "")
            out["doc_id"].append(i)
            for k, kind in enumerate(KINDS):
                out[f"n_{kind}"].append(sum(s[1] == k for s in base))
            out["base_sha256"].append(hashlib.sha256(span_list(base).encode()).hexdigest())
            out["spans"].append(span_list(every))
        return out

    return step


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the numbers of open secrets by kind, a digest of their places,
    and the places of all secrets, also those in encoded layers, as ``kind:start:end`` in
    code points, end exclusive, by start and kind.

    A null text counts as empty and has no secrets; texts are scanned whole; repeated rows
    give repeated results; an empty table gives an empty result."""
    return map_batches(texts(docs, id_col, text_col), _scan, SCHEMA)


def masked(text: str, mask: str = "<SECRET>") -> str:
    """``text`` with every secret replaced; secrets that overlap become one mask."""
    out, at, open_end = [], 0, -1
    for start, _, end in find_secrets(text)[1]:
        if start >= open_end:
            out += [text[at:start], mask]
        open_end = max(open_end, end)
        at = open_end
    return "".join(out) + text[at:]


def mask_secrets(text_col: str = "text", mask: str = "<SECRET>") -> Column:
    """Column expression: the text with its secrets replaced by ``mask``; null stays null."""

    @F.udf("string", useArrow=True)
    def hide(text):
        return None if text is None else masked(text, mask)

    return hide(F.col(text_col))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document."""
    return scan_secrets(table(spark, folder, "documents"))
