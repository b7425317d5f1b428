"""Language identification by nearest centroid.

A text is a TF-IDF vector of hashed byte n-grams over its lower-cased letters, normalised
to length one.  Every language has several centroids, found by clustering its training
vectors, and a text takes the language of the centroid with the largest cosine.  A text
that is much farther from every centroid than the labelled texts of its length is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.words import blocks, text_bytes

DIMENSIONS = 4096
UNDETERMINED = "und"
PREDICTION = "lang string, score double, accepted boolean"
# Steps in which similarities are counted, and the share of odd labelled texts that sets no floor.
SIMILARITY_STEPS = 1000
ODD_SHARE = 0.001

# ASCII letters stay, other ASCII bytes become a space; bytes of multi-byte letters stay.
_LETTERS = np.full(256, 0x20, dtype=np.uint32)
_LETTERS[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[128:] = np.arange(128, 256)


def gram_counts(texts: pa.Array, rows: int = 512) -> Iterator[np.ndarray]:
    """Counts of hashed 2- and 3-grams, as matrices of at most ``rows`` texts each."""
    for begin, end in blocks(texts):
        for start in range(begin, end, rows):
            part = texts.slice(start, min(rows, end - start))
            data, offsets = text_bytes(part)
            code = _LETTERS[data]
            row = np.repeat(np.arange(len(part), dtype=np.int64) * DIMENSIONS, np.diff(offsets))
            total = np.zeros(len(part) * DIMENSIONS, dtype=np.int64)
            for size in (2, 3):
                if len(code) < size:
                    continue
                n = len(code) - size + 1
                value = code[:n] * np.uint32(0x9E3779B1)
                for k in range(1, size):
                    value = (value ^ code[k : n + k]) * np.uint32(0x85EBCA77 + 2 * k)
                inside = (row[:n] == row[size - 1 :]) & (code[1 : n + 1] != 0x20)
                total += np.bincount((row[:n] + (value >> np.uint32(20)))[inside], minlength=len(total))
            yield total.reshape(len(part), DIMENSIONS).astype(np.float32)


def _unit(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _length_class(counts: np.ndarray) -> np.ndarray:
    """Texts of about equal length, by doubling, from the number of their n-grams."""
    return np.minimum(np.log2(counts.sum(axis=1) + 1).astype(int), 20)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means, started from vectors far from each other."""
    centres = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        owner = np.argmax(vectors @ centres.T, axis=1)
        sums = np.stack([vectors[owner == c].sum(axis=0) if (owner == c).any() else centres[c] for c in range(len(centres))])
        centres = _unit(sums)
    return centres


@dataclass
class LanguageModel:
    """Centroids with their languages, inverse document frequencies and rejection floors."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    floors: np.ndarray

    def similarities(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.sqrt(counts) * self.idf) @ self.centroids.T

    def predict(self, text: Column) -> Column:
        """``struct<lang, score, accepted>`` for a text column.

        ``score`` is the cosine to the nearest centroid, 0 to 1.  Null texts and texts without
        a letter are ``und`` with score 0 and not accepted.  A model that has learned no
        language answers ``und`` and rejects nothing.
        """
        model = self

        @F.arrow_udf(PREDICTION)
        def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                langs, scores, accepted = [], [], []
                for counts in gram_counts(texts):
                    cosine = model.similarities(counts)
                    best = np.argmax(cosine, axis=1)
                    score = np.clip(cosine[np.arange(len(best)), best], 0.0, 1.0).astype(float)
                    langs.extend(model.languages[b] for b in best)
                    scores.extend(score)
                    accepted.extend(score >= model.floors[_length_class(counts)])
                yield pa.StructArray.from_arrays(
                    [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                    ["lang", "score", "accepted"],
                )

        readable = text.rlike(r"\p{L}")
        nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(not self.languages).alias("accepted"))
        if not self.languages:
            return nothing
        return F.when(F.coalesce(readable, F.lit(False)), nearest(text)).otherwise(nothing)


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [row.tobytes() for counts in gram_counts(batch.column(1)) for row in counts]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["lang", "counts"])


def _similarity_counts(labelled: DataFrame, model: LanguageModel) -> np.ndarray:
    """Number of texts by length class and similarity to the nearest centroid."""

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts in gram_counts(batch.column(0)):
                nearest = np.clip(model.similarities(counts).max(axis=1), 0.0, 1.0)
                columns = [_length_class(counts), (nearest * SIMILARITY_STEPS).astype(int)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32()) for c in columns], ["length", "step"])

    found = labelled.select("text").mapInArrow(classify, "length int, step int").groupBy("length", "step").count().toArrow()
    texts = np.zeros((21, SIMILARITY_STEPS + 1), dtype=np.int64)
    texts[found["length"].to_numpy(), found["step"].to_numpy()] = found["count"].to_numpy()
    return texts


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    per_language: int = 400,
    clusters: int = 3,
) -> LanguageModel:
    """Learn centroids and rejection floors from labelled documents.

    Rows without a language or a letter are left out.  The centroids come from about
    ``per_language`` documents of each language, chosen by a hash of their id; this bounds what
    reaches Spark's driver (16 KB a document).  The floors come from all documents.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.col(id_col).alias("id")).where("lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros(0), np.zeros((0, DIMENSIONS)), np.zeros(21))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    readable = rows.where(F.col("text").rlike(r"\p{L}"))
    chosen = readable.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share[F.col("lang")] * F.lit(1 << 20))
    sample = chosen.select("lang", "text").mapInArrow(_vectors, "lang string, counts binary").toArrow()
    if not len(sample):
        return LanguageModel([], np.zeros(0), np.zeros((0, DIMENSIONS)), np.zeros(21))
    counts = np.stack([np.frombuffer(c, np.float32) for c in sample["counts"].to_pylist()])
    langs = np.array(sample["lang"].to_pylist(), dtype=object)
    idf = (np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1)) + 1).astype(np.float32)
    vectors = _unit(np.sqrt(counts) * idf)
    names, centres = [], []
    for lang in sorted(set(langs)):
        found = _cluster(vectors[langs == lang], clusters)
        names += [lang] * len(found)
        centres.append(found)
    model = LanguageModel(names, idf, np.vstack(centres).astype(np.float32), np.zeros(21))
    model.floors = _floors(_similarity_counts(readable, model))
    return model


def _floors(texts: np.ndarray) -> np.ndarray:
    """Smallest cosine accepted at every length: half of what all but a few labelled texts reach.

    ``texts`` counts them by length and similarity.  A length counts with its two neighbours.
    Longer texts than the labelled ones are held to the floor of the longest of these, as
    similarity grows with length; shorter ones are accepted.
    """
    floors = np.zeros(21)
    for k in range(21):
        upto = np.cumsum(texts[max(k - 1, 0) : k + 2].sum(axis=0))
        least = np.searchsorted(upto, ODD_SHARE * upto[-1], side="right") / SIMILARITY_STEPS
        floors[k] = 0.5 * least if upto[-1] >= 20 else floors[max(k - 1, 0)]
    return floors
