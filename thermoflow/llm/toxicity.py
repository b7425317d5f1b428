"""Toxicity by multiple-instance learning: offending sentences behind labelled documents.

Labels say that a document is toxic, not where.  A sentence's score is a logistic function of
the words and word stems in it, and a document is toxic if at least one of its sentences is:
the sentence scores are combined by a noisy-or.  Trained from the document labels, the sentence
scores then also show which sentences offend.

Only words and stems that toxic documents hold notably more often than others are evidence.  A
sentence without any can't offend, however long the document; a document without evidence has
the small chance ("leak") that labels mark such a one as toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.tables import written
from thermoflow.llm.words import LOWER, blocks, span_hashes, text_bytes, word_spans

# Stems are the first bytes of longer words, so that inflected forms are known too.
STEMS = (4, 5, 6)
# Labelled texts above this size are not used for learning; they are scored like all others.
LONGEST_TO_LEARN = 1 << 20
# Least difference, in standard errors, between the shares of toxic and other documents with a word.
NOTABLE = 5.0
# A sentence with at least this score is reported as offending.
OFFENDING = 0.3

_WORD = np.full(256, ord(" "), dtype=np.uint8)
for _b in [*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(0x80, 0x100)]:
    _WORD[_b] = LOWER[_b]
_ENDS = np.zeros(256, dtype=bool)
_ENDS[list(b".!?\n\r")] = True
# Full-width full stop, exclamation mark and question mark.
_WIDE_ENDS = [bytes(c, "utf-8") for c in "。！？"]


def sentence_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions just behind every sentence; a text's end closes its last sentence."""
    ends = _ENDS[data]
    for mark in _WIDE_ENDS:
        ends[2:] |= (data[:-2] == mark[0]) & (data[1:-1] == mark[1]) & (data[2:] == mark[2])
    return np.unique(np.concatenate([np.flatnonzero(ends) + 1, offsets[1:][np.diff(offsets) > 0]]))


def sentence_evidence(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``ends, sentence, feature``: sentence ends, and hashes of the words and stems with their sentence."""
    ends = sentence_ends(data, offsets)
    letters = _WORD[data]
    first, last = word_spans(letters, offsets)
    sentence = np.searchsorted(ends, first, side="right")
    found = [(sentence, span_hashes(letters, first, last))]
    for size in STEMS:
        long = last - first >= size
        # Told apart from whole words of the same bytes.
        found.append((sentence[long], span_hashes(letters, first[long], first[long] + size) + np.uint64(size)))
    return ends, *(np.concatenate(c) for c in zip(*found))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class ToxicityModel:
    """Known evidence (sorted hashes) with its weights, the sentence bias and the leak."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def known(self, sentence: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sentence and number of every known word or stem, each once per sentence."""
        place = np.searchsorted(self.features, feature)
        hit = np.flatnonzero(place < len(self.features))
        hit = hit[self.features[place[hit]] == feature[hit]]
        pairs = np.unique(sentence[hit] * max(len(self.features), 1) + place[hit])
        return np.divmod(pairs, max(len(self.features), 1))

    def sentences(self, sentence: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sentences that hold evidence and their scores."""
        own, at = np.unique(sentence, return_inverse=True)
        return own, _sigmoid(np.bincount(at, self.weights[number], minlength=len(own)) + self.bias)

    def judge(self, text: Column) -> Column:
        """``struct<score, offending array<struct<start, end, score>>>`` of a text column.

        ``score`` is the probability (0 to 1) that the document is toxic.  ``offending`` gives
        the sentences that score at least ``OFFENDING``, in code points, the end exclusive.  A
        sentence begins right behind the previous one.
        Null and empty texts have the leak as their score and no such sentence.
        """
        model = self

        @F.arrow_udf("score double, offending array<struct<start: int, end: int, score: double>>")
        def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                parts = [model.judge_texts(texts.slice(start, stop - start)) for start, stop in blocks(texts)]
                yield pa.concat_arrays(parts) if parts else model.judge_texts(texts)

        return judge(text)

    def judge_texts(self, texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        ends, sentence, feature = sentence_evidence(data, offsets)
        own, score = self.sentences(*self.known(sentence, feature))
        begins = np.concatenate([[0], ends])[own]
        text = np.searchsorted(offsets, begins, side="right") - 1
        harmless = np.bincount(text, np.log1p(-np.minimum(score, 1 - 1e-12)), minlength=len(texts))
        total = 1 - (1 - self.leak) * np.exp(harmless)

        shown = score >= OFFENDING
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        base = chars[offsets[text[shown]]]
        spans = pa.StructArray.from_arrays(
            [pa.array(chars[begins[shown]] - base, pa.int32()), pa.array(chars[ends[own[shown]]] - base, pa.int32()), pa.array(score[shown])],
            ["start", "end", "score"],
        )
        borders = np.searchsorted(text[shown], np.arange(len(texts) + 1)).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(total, pa.float64()), pa.ListArray.from_arrays(pa.array(borders), spans)], ["score", "offending"])


def train(sentence_doc: np.ndarray, sentence: np.ndarray, number: np.ndarray, toxic: np.ndarray, weight: np.ndarray, features: int, steps: int = 400) -> tuple[np.ndarray, float, float]:
    """Weights, bias and leak that make the noisy-or fit the document labels, by Adam.

    ``sentence_doc`` gives the document of each sentence with evidence; ``sentence`` and
    ``number`` list the evidence.  ``weight`` restores the documents' shares in the corpus.
    """
    weight = weight / weight.sum()
    # Evidence weights, then the bias, then the leak's logit.
    at = np.concatenate([np.zeros(features), [-3.0, -4.0]])
    first, second = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        logit = np.bincount(sentence, at[number], minlength=len(sentence_doc)) + at[-2]
        p, leak = _sigmoid(logit), _sigmoid(at[-1:])
        # -log of the chance that nothing in the document offends.
        hazard = np.bincount(sentence_doc, np.logaddexp(0, logit), minlength=len(toxic)) + np.logaddexp(0, at[-1])
        pull = weight * np.where(toxic, -1 / np.expm1(np.clip(hazard, 1e-9, 50)), 1.0)
        slope = pull[sentence_doc] * p
        grad = np.concatenate([np.bincount(number, slope[sentence], minlength=features), [slope.sum()], pull.sum() * leak])
        grad[:-2] += 1e-5 * at[:-2]
        first += 0.1 * (grad - first)
        second += 0.01 * (grad**2 - second)
        at = at - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return at[:-2], float(at[-2]), float(_sigmoid(at[-1:])[0])


def _word_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other documents of a batch hold each word or stem."""
    for batch in batches:
        toxic = batch.column(0).to_numpy()
        for start, stop in blocks(batch.column(1)):
            data, offsets = text_bytes(batch.column(1).slice(start, stop - start))
            ends, sentence, feature = sentence_evidence(data, offsets)
            doc = np.searchsorted(offsets, np.concatenate([[0], ends])[sentence], side="right") - 1
            order = np.lexsort((doc, feature))
            feature, doc = feature[order], doc[order]
            new = np.concatenate([[True], (feature[1:] != feature[:-1]) | (doc[1:] != doc[:-1])]) if len(doc) else np.zeros(0, bool)
            own, at = np.unique(feature[new], return_inverse=True)
            hits = np.bincount(at, toxic[start:stop][doc[new]], minlength=len(own)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own.view(np.int64)), pa.array(hits), pa.array(np.bincount(at, minlength=len(own)) - hits)], ["feature", "toxic", "other"]
            )


def _bags(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The known evidence of every document: sentence numbers and feature numbers."""
        for batch in batches:
            rows = []
            for text in range(len(batch)):
                _, sentence, feature = sentence_evidence(*text_bytes(batch.column(1).slice(text, 1)))
                sentence, number = model.known(sentence, feature)
                rows.append({"sentence": sentence.tolist(), "number": number.tolist()})
            kind = pa.struct([("sentence", pa.list_(pa.int32())), ("number", pa.list_(pa.int32()))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["toxic", "bag"])

    return run


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample: int = 5000,
    evidence: int = 20_000,
) -> ToxicityModel:
    """Learn from labelled documents (label 1: toxic, 0: not).

    At most ``sample`` documents per label, chosen by a hash of their id, and ``evidence`` words
    and stems are used.  Rows without a label, an id or a text are left out.  Without any toxic
    or any other document nothing counts as evidence, and all texts get the same score.
    """
    given = labels.select(F.col(id_col).alias("labelled_id"), F.col(label_col).cast("int").alias("toxic")).where(
        "toxic in (0, 1) and labelled_id is not null"
    )
    share = {r["toxic"]: r["count"] for r in given.groupBy("toxic").count().collect()}
    nothing = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0, float(share.get(1, 0) > share.get(0, 0)) / 2)
    if len(share) < 2:
        return nothing
    some = lambda label: given.where(F.col("toxic") == label).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(sample)
    chosen = some(0).unionByName(some(1))
    texts = docs.select(F.col(id_col).alias("own_id"), F.col(text_col).alias("text")).where(F.octet_length("text") <= LONGEST_TO_LEARN)
    rows = written(texts.join(F.broadcast(chosen), F.col("own_id") == F.col("labelled_id")).select("toxic", "text"), "toxicity")

    used = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(used) < 2:
        return nothing
    counts = rows.mapInArrow(_word_documents, "feature long, toxic long, other long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    mean = (F.col("toxic") + F.col("other")) / float(used[0] + used[1])
    error = F.sqrt(mean * (1 - mean) * (1 / used[0] + 1 / used[1]) + 1e-12)
    notable = counts.withColumn("excess", (F.col("toxic") / used[1] - F.col("other") / used[0]) / error).where(F.col("excess") >= NOTABLE)
    best = notable.orderBy(F.desc("excess"), "feature").limit(evidence).select("feature").toArrow()["feature"]
    features = np.sort(best.to_numpy().view(np.uint64)) if len(best) else np.zeros(0, np.uint64)
    model = ToxicityModel(features, np.zeros(len(features)), 0.0, 0.0)

    found = rows.mapInArrow(_bags(model), "toxic int, bag struct<sentence: array<int>, number: array<int>>").toArrow()
    toxic = found["toxic"].to_numpy() == 1
    bags = found["bag"].combine_chunks()
    lists = bags.field("sentence")
    doc = np.repeat(np.arange(len(toxic)), np.diff(lists.offsets.to_numpy()))
    key, sentence = np.unique(doc << 32 | lists.flatten().to_numpy(), return_inverse=True)
    weight = np.where(toxic, share[1] / used[1], share[0] / used[0])
    weights, bias, leak = train(key >> 32, sentence, bags.field("number").flatten().to_numpy(), toxic, weight, len(features))
    return ToxicityModel(features, weights, bias, leak)
