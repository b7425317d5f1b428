"""Personal data in texts: exact patterns, and a linear-chain CRF over word shapes.

The patterns find e-mail addresses, IP addresses, payment cards and phone numbers that are
written by the rules.  The CRF labels every word from the shapes of the word and its
neighbours and from the label before it, and adds what looks alike but breaks a rule: an
address without a top-level domain, a phone number without its plus sign.  It is trained
from a small labelled table and decoded by Viterbi over batches of word windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.words import blocks, text_bytes, word_spans

KINDS = ["email", "ip", "card", "phone"]
# What the CRF adds is told apart from what the patterns find.
ALL_KINDS = [*KINDS, *(f"like_{k}" for k in KINDS)]
LABELS = len(KINDS) + 1
WINDOW = 64
# Values of a word's traits: has an at sign, starts with a plus, number of digits (by size),
# of dots (0 to 3), has a letter, has a dash or bracket.
TRAITS = (2, 2, 6, 4, 2, 2)
SHAPES = 384
SPANS = "array<struct<start: int, rank: int, end: int, kind: string>>"

_LOCAL = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive repeats and the look-behind change no match; they keep long runs of digits linear.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_TRIM = b".,;:!?()[]\"'"


def _luhn(digits: str) -> bool:
    """Whether the digits pass the check sum of payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of everything written by the rules, sorted."""
    found, floor = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            floor = domain.end()
            found.append((start, 0, floor))
        at = text.find("@", max(at + 1, floor))
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or "0") <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGITS.sub("", m[0])
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return sorted(found)


def word_shapes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A number for the shape of every word: which kinds of characters it has, and how many."""

    def count(member: np.ndarray) -> np.ndarray:
        total = np.zeros(len(data) + 1, dtype=np.int32)
        np.cumsum(member, out=total[1:])
        return total[last] - total[first]

    digit = (data >= 0x30) & (data <= 0x39)
    low = data | 0x20
    letter = ((low >= 0x61) & (low <= 0x7A)) | (data >= 0x80)
    digits = np.searchsorted([1, 4, 8, 14, 20], count(digit), side="right")
    dots = np.minimum(count(data == 0x2E), 3)
    at = count(data == 0x40) > 0
    plus = data[first] == 0x2B
    dash = count((data == 0x2D) | (data == 0x28)) > 0
    return np.ravel_multi_index((at * 1, plus * 1, digits, dots, (count(letter) > 0) * 1, dash * 1), TRAITS)


def _trait_table() -> np.ndarray:
    """Which traits every shape has: one column per value of each trait, one per shape, a constant.

    Traits let the CRF weigh shapes that training has never shown it.  The value 0 has no
    column, so lacking a trait is no evidence by itself.
    """
    values = np.stack(np.unravel_index(np.arange(SHAPES), TRAITS), axis=1)
    columns = [np.eye(n)[values[:, k], 1:] for k, n in enumerate(TRAITS)]
    table = np.hstack([*columns, 0.3 * np.eye(SHAPES), np.ones((SHAPES, 1))])
    return np.vstack([table, np.zeros(table.shape[1])])


def windows(shapes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shapes in rows of ``WINDOW`` words of one text each, and every word's place in them.

    Rows have one more place on either side for the neighbouring words' shapes; places
    without a word hold ``SHAPES``.
    """
    rows = -(-words // WINDOW)
    base = np.cumsum(rows) - rows
    text = np.repeat(np.arange(len(words)), words)
    place = np.arange(len(shapes)) - (np.cumsum(words) - words)[text]
    row, column = base[text] + place // WINDOW, place % WINDOW + 1
    out = np.full((int(rows.sum()), WINDOW + 2), SHAPES, dtype=np.int64)
    out[row, column] = shapes
    before = (column == 1) & (place > 0)
    out[row[before], 0] = shapes[np.flatnonzero(before) - 1]
    after = (column == WINDOW) & (np.append(text[1:], -1) == text)
    out[row[after], WINDOW + 1] = shapes[np.flatnonzero(after) + 1]
    return out, row * WINDOW + column - 1


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass
class ShapeCrf:
    """Weights of the shapes before, at and after a word, and of pairs of labels."""

    shapes: np.ndarray
    pairs: np.ndarray

    def emissions(self, rows: np.ndarray) -> np.ndarray:
        return self.shapes[0][rows[:, :-2]] + self.shapes[1][rows[:, 1:-1]] + self.shapes[2][rows[:, 2:]]

    def decode(self, rows: np.ndarray) -> np.ndarray:
        """Most probable labels of all rows together (Viterbi)."""
        score = self.emissions(rows)
        back = np.zeros(score.shape, dtype=np.int8)
        now = score[:, 0]
        for t in range(1, WINDOW):
            best = now[:, :1] + self.pairs[0]
            for k in range(1, LABELS):
                other = now[:, k : k + 1] + self.pairs[k]
                better = other > best
                best = np.where(better, other, best)
                back[:, t][better] = k
            now = best + score[:, t]
        labels = np.zeros(rows[:, 1:-1].shape, dtype=np.int8)
        labels[:, -1] = now.argmax(axis=1)
        each = np.arange(len(rows))
        for t in range(WINDOW - 1, 0, -1):
            labels[:, t - 1] = back[each, t, labels[:, t]]
        return labels

    def tag(self, texts: pa.Array) -> Iterator[list[tuple[int, int, int]]]:
        """Pattern spans of every text, and the CRF's spans where no pattern has matched."""
        for start, stop in blocks(texts):
            part = texts.slice(start, stop - start)
            data, offsets = text_bytes(part)
            first, last = word_spans(data, offsets)
            words = np.diff(np.searchsorted(first, offsets))
            rows, place = windows(word_shapes(data, first, last), words)
            labels = self.decode(rows).ravel()[place] if len(rows) else np.zeros(0, dtype=np.int8)
            owner = np.repeat(np.arange(len(words)), words)
            run = np.flatnonzero((labels > 0) & ((np.append(0, labels[:-1]) != labels) | (np.append(-1, owner[:-1]) != owner)))
            final = np.flatnonzero((labels > 0) & ((np.append(labels[1:], 0) != labels) | (np.append(owner[1:], -1) != owner)))
            extra: dict[int, list[tuple[int, int, int]]] = {}
            for a, b in zip(run.tolist(), final.tolist()):
                extra.setdefault(int(owner[a]), []).append((int(first[a]), int(labels[a]) - 1 + len(KINDS), int(last[b])))
            for row, text in enumerate(part):
                spans = pattern_spans(text.as_py() or "")
                if row in extra:
                    begin = int(offsets[row])
                    points = np.cumsum((data[begin : offsets[row + 1]] & 0xC0) != 0x80)
                    covered = spans
                    for a, kind, b in extra[row]:
                        while a < b and data[a] in _TRIM:
                            a += 1
                        while b > a and data[b - 1] in _TRIM:
                            b -= 1
                        if a < b:
                            span = (int(points[a - begin]) - 1, kind, int(points[b - 1 - begin]))
                            if not any(s < span[2] and span[0] < e for s, _, e in covered):
                                spans = [*spans, span]
                yield sorted(spans)

    def find(self, text: Column) -> Column:
        """Personal data of a text column as ``start, rank, end, kind``, sorted.

        Positions are code points, ends exclusive.  Kinds of the CRF's own spans start with
        ``like_``.  Null and empty texts have none.
        """
        model = self

        @F.arrow_udf(SPANS)
        def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                rows = list(model.tag(texts))
                flat = [s for spans in rows for s in spans]
                starts, ranks, ends = zip(*flat) if flat else ((), (), ())
                fields = [pa.array(starts, pa.int32()), pa.array(ranks, pa.int32()), pa.array(ends, pa.int32()), pa.array([ALL_KINDS[r] for r in ranks], pa.string())]
                offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
                yield pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["start", "rank", "end", "kind"]))

        return find(text)


def train(rows: np.ndarray, labels: np.ndarray, steps: int = 60, rate: float = 0.2, decay: float = 1e-4, hidden: float = 0.4, seed: int = 5) -> ShapeCrf:
    """Fit the CRF by gradient ascent on the likelihood of labelled windows.

    In every step each trait is hidden with chance ``hidden``.  So no label comes to rest on
    one trait alone, and a word that lacks one of the usual traits is still recognised.
    """
    rng = np.random.default_rng(seed)
    model = ShapeCrf(np.zeros((3, SHAPES + 1, LABELS)), np.zeros((LABELS, LABELS)))
    truth = np.eye(LABELS)[labels]
    pairs = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    table = _trait_table()
    group = np.repeat(np.arange(len(TRAITS) + 2), [*(n - 1 for n in TRAITS), SHAPES, 1])
    traits = np.zeros((3, table.shape[1], LABELS))
    memory = [np.zeros_like(traits), np.zeros_like(model.pairs)]
    for _ in range(steps):
        seen = table * np.append(rng.random(len(TRAITS) + 1) >= hidden, True)[group]
        model.shapes = seen @ traits
        score = model.emissions(rows)
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, WINDOW):
            ahead[:, t] = score[:, t] + _log_sum(ahead[:, t - 1][:, :, None] + model.pairs, 1)
        for t in range(WINDOW - 2, -1, -1):
            behind[:, t] = _log_sum((score[:, t + 1] + behind[:, t + 1])[:, None, :] + model.pairs, 2)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        error = truth - np.exp(ahead + behind - total)
        slope = np.zeros_like(model.shapes)
        for k, columns in enumerate((rows[:, :-2], rows[:, 1:-1], rows[:, 2:])):
            for label in range(LABELS):
                slope[k, :, label] = np.bincount(columns.ravel(), error[:, :, label].ravel(), minlength=SHAPES + 1)
        expected = np.zeros_like(model.pairs)
        for t in range(1, WINDOW):
            joint = ahead[:, t - 1][:, :, None] + model.pairs + (score[:, t] + behind[:, t])[:, None, :]
            expected += np.exp(joint - total).sum(axis=0)
        for k, (value, change) in enumerate(((traits, seen.T @ slope), (model.pairs, pairs - expected))):
            change = change - decay * len(rows) * value
            memory[k] += change**2
            value += rate * change / (np.sqrt(memory[k]) + 1e-6)
    model.shapes = table @ traits
    return model


def _labelled_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows with a labelled word, and the first window of every text."""
    for batch in batches:
        shapes, tags = [], []
        for text, spans in zip(batch.column(0), batch.column(1)):
            raw = np.frombuffer(text.as_py().encode(), np.uint8)
            first, last = word_spans(raw, np.array([0, len(raw)]))
            if not len(first):
                continue
            points = np.cumsum((raw & 0xC0) != 0x80)
            labels = np.zeros(len(first), dtype=np.int64)
            for span in spans.as_py() or []:
                labels[(points[first] - 1 < span["end"]) & (points[last - 1] > span["start"])] = KINDS.index(span["kind"]) + 1
            rows, place = windows(word_shapes(raw, first, last), np.array([len(first)]))
            tagged = np.zeros((len(rows), WINDOW), dtype=np.int8)
            tagged.ravel()[place] = labels
            for k in sorted({0, *np.flatnonzero(tagged.any(axis=1)).tolist()}):
                shapes.append(rows[k].astype(np.int16).tobytes())
                tags.append(tagged[k].tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(shapes, pa.binary()), pa.array(tags, pa.binary())], ["shapes", "labels"])


def fit_shape_crf(labelled: DataFrame, text_col: str = "text", spans_col: str = "spans", limit: int = 800) -> ShapeCrf:
    """Train from a small table of texts with labelled spans (``start, end, kind``).

    At most ``limit`` windows of 64 words are used, those with labelled words first.  An empty table gives a CRF that adds
    nothing to the patterns.
    """
    rows = labelled.where(F.col(text_col).isNotNull()).select(text_col, spans_col).mapInArrow(_labelled_windows, "shapes binary, labels binary")
    plain = F.col("labels") == F.lit(bytes(WINDOW))
    found = rows.orderBy(plain, F.xxhash64("shapes", "labels")).limit(limit).toArrow()
    if not len(found):
        model = ShapeCrf(np.zeros((3, SHAPES + 1, LABELS)), np.zeros((LABELS, LABELS)))
        model.shapes[:, :, 0] = 1.0
        return model
    shapes = np.stack([np.frombuffer(s, np.int16) for s in found["shapes"].to_pylist()]).astype(np.int64)
    labels = np.stack([np.frombuffer(s, np.int8) for s in found["labels"].to_pylist()]).astype(np.int64)
    return train(shapes, labels)


def label_by_patterns(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 2000) -> DataFrame:
    """A small labelled table made from the corpus itself: ``text, spans``.

    About ``sample`` documents, chosen by a hash of their id, labelled by the patterns.
    """
    total = docs.count()
    share = int((1 << 20) * min(1.0, sample / max(total, 1)))
    chosen = docs.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < share).where(F.col(text_col).isNotNull())

    @F.arrow_udf(SPANS)
    def label(texts: pa.Array) -> pa.Array:
        rows = [[{"start": a, "rank": k, "end": b, "kind": KINDS[k]} for a, k, b in pattern_spans(t.as_py() or "")] for t in texts]
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])))

    return chosen.select(F.col(text_col).alias("text"), label(F.col(text_col)).alias("spans"))
