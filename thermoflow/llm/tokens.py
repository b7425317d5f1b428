"""Byte-level BPE token ids, word by word.

A token never spans the border between a word and the white space after it, so a text is
cut there and every distinct piece is encoded once per Python worker.
"""

from __future__ import annotations

import json
import re
from functools import cached_property, lru_cache

import numpy as np
import tiktoken

# White space as the split pattern sees it; Python's \s also holds the separators 0x1C-0x1F.
_BLANK = r"[^\S\x1c-\x1f]"
_PIECES = re.compile(rf"{_BLANK}*[\S\x1c-\x1f]+|{_BLANK}+")
# The published split pattern of this kind of vocabulary.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same without looking ahead, for white space that is encoded by itself.
_BLANK_PATTERN = r"\s+"
_LEADING = re.compile(rf"{_BLANK}*")
# The split pattern looks ahead at every character of a run of white space, and runs out of
# stack on very long ones.
_LONG_RUN = 10_000
# Memory for remembered pieces per process; every piece takes about 200 bytes beside its content.
_MOST_BYTES = 20 << 20


def byte_characters() -> dict[int, str]:
    """The printable characters that stand for bytes in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class ByteBpe(dict):
    """Little-endian unsigned 32-bit token ids of text pieces, filled as pieces occur.

    The table is emptied when it has grown large; that costs time, never results.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte_of = {c: b for b, c in byte_characters().items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=_PATTERN, mergeable_ranks=self.ranks, special_tokens=self.special)
        self.splitter = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.held = 0

    @cached_property
    def blanks(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("byte_bpe_blanks", pat_str=_BLANK_PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    def _encode(self, piece: str) -> list[int]:
        run = _LEADING.match(piece).end() if len(piece) > _LONG_RUN else 0
        if run <= _LONG_RUN:
            return self.encoding.encode_ordinary(piece)
        # The split pattern leaves the last blank before a word out of the run.
        alone = run if run == len(piece) else run - 1
        return self.blanks.encode_ordinary(piece[:alone]) + self.encoding.encode_ordinary(piece[alone:])

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self._encode(piece), dtype="<u4").tobytes()
        self.held += len(piece) + len(ids) + 200
        self[piece] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """All token ids of a text; special tokens written out in it count as themselves."""
        if self.held > _MOST_BYTES:
            self.clear()
            self.held = 0
        if not any(s in text for s in self.special):
            return b"".join(map(self.__getitem__, _PIECES.findall(text)))
        parts = self.splitter.split(text)
        return b"".join(self.special[p].to_bytes(4, "little") if k % 2 else b"".join(map(self.__getitem__, _PIECES.findall(p))) for k, p in enumerate(parts))


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """The vocabulary at ``path``, loaded once per Python process."""
    return ByteBpe(path)
