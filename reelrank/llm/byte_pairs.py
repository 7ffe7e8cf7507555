"""Byte-pair token ids of whole texts."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import tiktoken

WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
# Longer runs of blanks exhaust the stack of the library's pattern matcher.
LONG_BLANKS = re.compile(r"(?<!\s)[ \t\r\n]{50000,}(?!\s)")
END_OF_TEXT = {"<|endoftext|>": 50256}


def vocabulary(path: str | None = None) -> bytes:
    """Contents of a rank file, by default the 50k one in the folder ``TOKENIZER_DIR``. Read
    once where the job starts and sent along with it: a vocabulary is about a megabyte."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


class Encoder:
    """Ids of a text as little-endian unsigned 32-bit integers. The strings in ``special``
    become their one id wherever a text holds them. ``token_bytes[i]`` is the length of token
    i in UTF-8; a text's tokens laid end to end are its bytes."""

    def __init__(self, ranks: bytes, special: dict[str, int] | None = None):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.special = END_OF_TEXT if special is None else special
        self.model = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=table, special_tokens=self.special)
        self.allowed = set(self.special)
        self.token_bytes = np.zeros(max([*table.values(), *self.special.values()]) + 1, np.int64)
        self.token_bytes[list(table.values())] = [len(t) for t in table]
        for token, i in self.special.items():
            self.token_bytes[i] = len(token.encode())

    def encode(self, text: str) -> np.ndarray:
        ids, at = [], 0
        for run in LONG_BLANKS.finditer(text):
            # All but the last blank before a word are one piece; that one belongs to the word.
            end = run.end() - (run.end() < len(text))
            ids += self._encode(text[at : run.start()]) + self.model._encode_single_piece(text[run.start() : end])
            at = end
        return np.array(ids + self._encode(text[at:]), "<u4")

    def _encode(self, text: str) -> list[int]:
        return self.model.encode(text, allowed_special=self.allowed, disallowed_special=())
