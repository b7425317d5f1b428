"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of ``PASSAGE`` words.  Every passage is encoded from its
writing: shares of letters, capitals, digits, symbols and separators, word lengths and
repetition.  Labels exist for documents only; gated attention weights, learned together
with the encoder, decide how much each passage counts, and the weighted mean of the encoded
passages is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.words import blocks, span_hashes, text_bytes, word_spans

PASSAGE = 64
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"|", b"#$%&*@^~<>_=+\\/{}[]", b"!?", b".,;:", b"\n"]
FEATURES = len(CLASSES) + 6

_CLASS = np.full(256, len(CLASSES), dtype=np.int64)
for _k, _members in enumerate(CLASSES):
    _CLASS[list(_members)] = _k


def passage_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature rows of all passages and the number of passages of every text, block by block.

    A text without words has one passage of zeros.
    """
    for start, stop in blocks(texts):
        data, offsets = text_bytes(texts.slice(start, stop - start))
        first, last = word_spans(data, offsets)
        words = np.diff(np.searchsorted(first, offsets))
        passages = np.maximum(-(-words // PASSAGE), 1)
        base = np.cumsum(passages) - passages
        text = np.repeat(np.arange(len(words)), words)
        place = np.arange(len(first)) - (np.cumsum(words) - words)[text]
        owner = base[text] + place // PASSAGE
        total = int(passages.sum())
        out = np.zeros((total, FEATURES))
        if len(first):
            k = len(CLASSES) + 1
            begin = np.flatnonzero(np.diff(owner, prepend=-1))
            holder = np.zeros(len(data), dtype=np.int64)
            holder[first[begin]] = np.diff(owner[begin], prepend=0)
            holder = np.cumsum(holder)
            kinds = np.bincount(holder * k + _CLASS[data], minlength=total * k).reshape(total, k)
            size = np.maximum(kinds.sum(axis=1), 1)
            out[:, : k - 1] = kinds[:, :-1] / size[:, None]
            n = np.maximum(np.bincount(owner, minlength=total), 1)
            hashes = span_hashes(data, first, last)
            same = np.zeros(len(first))
            same[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
            length = (last - first).astype(float)
            out[:, k - 1] = np.bincount(owner, same, minlength=total) / n
            out[:, k] = np.bincount(owner, length, minlength=total) / n
            out[:, k + 1] = np.sqrt(np.bincount(owner, length**2, minlength=total) / n)
            out[:, k + 2] = np.log(n) * (np.bincount(owner, minlength=total) > 0)
            out[:, k + 3] = np.bincount(owner, length == 1, minlength=total) / n
            out[:, k + 4] = np.bincount(owner, data[first] >= 128, minlength=total) / n
        yield out, passages


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class QualityModel:
    """Encoder, gated attention and output weights; features are standardised first."""

    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, passages: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        begin = np.cumsum(passages) - passages
        x = np.clip((features - self.centre) / self.scale, -8, 8)
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        t, g = np.tanh(h @ w["tanh"]), _sigmoid(h @ w["gate"])
        logit = (t * g) @ w["attend"]
        logit = np.exp(logit - np.repeat(np.maximum.reduceat(logit, begin), passages))
        attention = logit / np.repeat(np.add.reduceat(logit, begin), passages)
        bag = np.add.reduceat(attention[:, None] * h, begin)
        return {"x": x, "h": h, "t": t, "g": g, "a": attention, "bag": bag, "p": _sigmoid(bag @ w["out"] + w["out_bias"])}

    def score(self, text: Column) -> Column:
        """Probability (0 to 1) that a document has label 1.

        Null, empty and blank texts are scored as one empty passage.
        """
        model = self

        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                found = [model.forward(*part)["p"] for part in passage_features(texts)]
                yield pa.array(np.concatenate(found) if found else [], pa.float64())

        return score(text)


def train(features: np.ndarray, passages: np.ndarray, labels: np.ndarray, hidden: int = 12, steps: int = 300, rate: float = 0.02, seed: int = 7) -> QualityModel:
    """Fit all weights together by Adam on the log loss, both labels weighing the same."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
    w = {"encode": draw(FEATURES, hidden), "encode_bias": np.zeros(hidden), "tanh": draw(hidden, hidden), "gate": draw(hidden, hidden), "attend": draw(hidden), "out": draw(hidden), "out_bias": np.zeros(1)}
    model = QualityModel(features.mean(axis=0), features.std(axis=0) + 1e-3, w)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / len(labels)
    first, second = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}
    for step in range(1, steps + 1):
        f = model.forward(features, passages)
        error = (f["p"] - labels) * weight
        bag = np.repeat(error[:, None] * w["out"], passages, axis=0)
        pull = f["a"] * ((bag * f["h"]).sum(axis=1) - np.repeat((error[:, None] * w["out"] * f["bag"]).sum(axis=1), passages))
        t = pull[:, None] * w["attend"] * f["g"] * (1 - f["t"] ** 2)
        g = pull[:, None] * w["attend"] * f["t"] * f["g"] * (1 - f["g"])
        h = (f["a"][:, None] * bag + t @ w["tanh"].T + g @ w["gate"].T) * (1 - f["h"] ** 2)
        slopes = {"encode": f["x"].T @ h, "encode_bias": h.sum(axis=0), "tanh": f["h"].T @ t, "gate": f["h"].T @ g, "attend": (f["t"] * f["g"]).T @ pull, "out": f["bag"].T @ error, "out_bias": error.sum(keepdims=True)}
        for k, slope in slopes.items():
            slope = slope + 1e-5 * w[k]
            first[k] += 0.1 * (slope - first[k])
            second[k] += 0.01 * (slope**2 - second[k])
            w[k] = w[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-9)
    return model


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for features, passages in passage_features(batch.column(1)):
            rows += [part.astype(np.float32).tobytes() for part in np.split(features, np.cumsum(passages)[:-1])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["label", "passages"])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample: int = 3000,
) -> QualityModel:
    """Learn from labelled documents (label 1: good, 0: poor).

    At most ``sample`` labels, chosen by a hash of their id, are used; they are few enough to
    broadcast.  Null labels are left out.  Without any label the model scores all texts alike.
    """
    chosen = (
        labels.select(F.col(id_col).alias("labelled_id"), F.col(label_col).cast("int").alias("label"))
        .where("label is not null and labelled_id is not null")
        .orderBy(F.xxhash64("labelled_id"), "label")
        .limit(sample)
    )
    texts = docs.select(F.col(id_col).alias("own_id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(chosen), F.col("own_id") == F.col("labelled_id")).select("label", "text")
    found = rows.mapInArrow(_bags, "label int, passages binary").toArrow()
    if not len(found):
        zero = {"encode": (FEATURES, 1), "encode_bias": 1, "tanh": (1, 1), "gate": (1, 1), "attend": 1, "out": 1, "out_bias": 1}
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), {k: np.zeros(v) for k, v in zero.items()})
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in found["passages"].to_pylist()]
    return train(np.vstack(bags).astype(float), np.array([len(b) for b in bags]), found["label"].to_numpy().astype(float))
