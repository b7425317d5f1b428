"""BPE encoding and decoding of whole texts by a trie of their distinct words.

The tokens of a prefix are known from its last token alone: what stands before that token
is the encoding of a shorter prefix.  So a trie node needs one state, its last token, and
words that share a prefix share the work for it.  The trie's nodes are visited depth first;
visiting the words in sorted order keeps only the states of the current path.

A token can be the last one of a prefix exactly if encoding it together with the last token
before it leaves both as they are.  These pair checks are remembered.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from thermoflow.llm.tokens import byte_characters

# Remembered runs of text and pair checks; beyond this, those not met again are forgotten.
_MOST_CHUNKS = 200_000
_MOST_PAIRS = 1_000_000
# Separators that Python counts as white space and the vocabulary's own rules don't.
_SEPARATORS = re.compile(r"[\x1c-\x1f]")
_CHUNKS = re.compile(r"[\S\x1c-\x1f]+")


class TrieEncoder:
    """A BPE vocabulary with word-end marks, lower-casing and white space between words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.packed = {i: (i.to_bytes(4, "little"), t.encode()) for i, t in self.names.items()}
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): k for k, m in enumerate(model["merges"])}
        self.inner = {t: i for t, i in self.ids.items() if not t.endswith(self.end)}
        self.final = {t[: -len(self.end)]: i for t, i in self.ids.items() if t.endswith(self.end)}
        self.longest = max(map(len, self.ids))
        self.fits: dict[tuple[int, int], bool] = {}
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.character = byte_characters()
        # Ids and decoded text by run; the older ones are dropped unless they come up again.
        self.chunks: dict[str, bytes] = {}
        self.texts: dict[str, bytes] = {}
        self.older: tuple[dict[str, bytes], dict[str, bytes]] = ({}, {})

    def _symbols(self, token: int) -> list[str]:
        name = self.names[token]
        if name in self.ids and name.endswith(self.end) and len(name) > len(self.end):
            name = name[: -len(self.end)]
            return [*name[:-1], name[-1] + self.end]
        return list(name)

    def _stay(self, before: int, token: int) -> bool:
        """Whether merging leaves ``before`` (-1: nothing) and ``token`` as they are."""
        symbols = [*(self._symbols(before) if before >= 0 else []), *self._symbols(token)]
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                break
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        known = symbols == [self.names[t] for t in (before, token) if t >= 0]
        self.fits[before, token] = known
        return known

    def _last(self, word: str, end: int, vocabulary: dict[str, int], path: list[tuple[int, int]]) -> tuple[int, int]:
        """Start and id of the last token of ``word[:end]``; ``path`` has those of its prefixes."""
        fits = self.fits
        for start in range(end - 1, max(-1, end - self.longest - 1), -1):
            token = vocabulary.get(word[start:end])
            if token is not None:
                before = path[start][1]
                known = fits.get((before, token))
                if known or (known is None and self._stay(before, token)):
                    return start, token
        raise ValueError(f"no token of the vocabulary ends {word[:end]!r}")

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Token ids of distinct non-empty words, given in byte characters."""
        found, previous, path = {}, "", [(0, -1)]
        for word in sorted(words):
            shared = 0
            for a, b in zip(word, previous):
                if a != b:
                    break
                shared += 1
            del path[min(shared, len(word) - 1) + 1 :]
            for end in range(len(path), len(word)):
                path.append(self._last(word, end, self.inner, path))
            at, token = self._last(word, len(word), self.final, path)
            ids = [token]
            while at:
                at, token = path[at]
                ids.append(token)
            found[word] = ids[::-1]
            previous = word
        return found

    def learn(self, chunks: set[str]) -> None:
        """Encode runs without white space that no recent text has had."""
        if len(self.chunks) > _MOST_CHUNKS:
            self.older, self.chunks, self.texts = (self.chunks, self.texts), {}, {}
        if len(self.fits) > _MOST_PAIRS:
            self.fits.clear()
        new = []
        for chunk in chunks.difference(self.chunks):
            if chunk in self.older[0]:
                self.chunks[chunk], self.texts[chunk] = self.older[0][chunk], self.older[1][chunk]
            else:
                new.append(chunk)
        character, words = self.character, self.words
        # Printable ASCII bytes stand for themselves.
        split = [[w if w.isascii() and w.isprintable() else "".join([character[b] for b in w.encode()]) for w in words.findall(c)] for c in new]
        found = self.encode_words({w for words in split for w in words})
        packed = self.packed
        for chunk, words in zip(new, split):
            ids, names = zip(*[packed[i] for w in words for i in found[w]])
            self.chunks[chunk] = b"".join(ids)
            self.texts[chunk] = b" ".join(names)

    def pieces(self, text: str) -> list[str]:
        """A text's runs without white space, normalised; special tokens stay as they are."""
        if self.specials is not None and any(s in text for s in self.special):
            return [p for k, part in enumerate(self.specials.split(text)) for p in ([part] if k % 2 else self._runs(part))]
        return self._runs(text)

    @staticmethod
    def _runs(text: str) -> list[str]:
        text = text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        return _CHUNKS.findall(text) if _SEPARATORS.search(text) else text.split()

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """Little-endian unsigned 32-bit ids and the decoded text (UTF-8) of every text."""
        split = [self.pieces(t) for t in texts]
        special = {s: np.array([i], dtype="<u4").tobytes() for s, i in self.special.items()}
        self.learn(set().union(*split) - special.keys())
        ids = self.chunks | special if any(s in self.special for p in split for s in p) else self.chunks
        names = self.texts | {s: s.encode() for s in special} if ids is not self.chunks else self.texts
        for runs in split:
            yield b"".join(map(ids.__getitem__, runs)), b" ".join(map(names.__getitem__, runs))


@lru_cache(maxsize=2)
def trie_encoder(path: str) -> TrieEncoder:
    """The vocabulary at ``path``, loaded once per Python process."""
    return TrieEncoder(path)


def encode_text(text: Column, tokenizer: str, block_chars: int = 2_000_000) -> Column:
    """``struct<ids binary, decoded string>`` of a text column.

    ``ids`` are little-endian unsigned 32-bit integers; ``decoded`` joins the tokens of these
    ids.  ``tokenizer`` is the path of a ``tokenizers`` JSON file with word-end marks that every
    executor can read.  Null texts count as empty.
    """

    @F.arrow_udf("ids binary, decoded binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = trie_encoder(tokenizer)
        for texts in batches:
            out: list[tuple[bytes, bytes]] = []
            block, filled = [], 0
            for text in texts:
                block.append(text.as_py() or "")
                filled += len(block[-1])
                if filled >= block_chars:
                    out += encoder.encode(block)
                    block, filled = [], 0
            out += encoder.encode(block)
            ids, decoded = zip(*out) if out else ((), ())
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["ids", "decoded"])

    return encode(text)
