"""Language, quality and personal-data models: held-out accuracy and odd rows."""

import random
import re

import numpy as np
from corpus import frame, odd_texts, words
from pyspark.sql import functions as F

from thermoflow.llm import pii
from thermoflow.llm.language import SIMILARITY_STEPS, _floors, fit_language_model
from thermoflow.llm.quality import fit_quality_model, passage_features, train


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(2)
    langs = [rng.choice(["en", "de"]) for _ in range(300)]
    docs = frame(spark, [" ".join(words(rng, 30, lang)) for lang in langs], langs)
    model = fit_language_model(docs.where("doc_id % 3 != 0").withColumn("lang", F.when(F.col("doc_id") % 7 > 0, F.col("lang"))))
    held = docs.where("doc_id % 3 = 0").select("lang", model.predict(F.col("text")).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang for r in held]) > 0.98
    assert all(r.p.accepted and 0 < r.p.score <= 1 for r in held)

    texts = odd_texts(rng) + ["123 456", "щжяю фыва " * 40]
    found = frame(spark, texts).select("text", model.predict(F.col("text")).alias("p")).collect()
    for r in found:
        letters = any(c.isalpha() for c in r.text or "")
        assert (r.p.lang == "und") == (not letters)
        if not letters:
            assert r.p.score == 0 and not r.p.accepted
    assert not found[-1].p.accepted


def test_unusual_labelled_texts_are_accepted_whoever_is_sampled(spark):
    """One labelled text in fifty is a made-up parts list that hardly looks like its language."""
    rng = random.Random(6)
    parts = lambda: " ".join("".join(rng.choice("bcfjkmpqvxyz") for _ in range(5)) for _ in range(28)) + " the wing"
    docs = frame(spark, [parts() if i % 50 == 7 else " ".join(words(rng, 30)) for i in range(1000)])
    for first_id in (0, 10_000, 20_000):
        model = fit_language_model(docs.withColumn("doc_id", F.col("doc_id") + first_id), per_language=25, clusters=1)
        assert docs.where(~model.predict(F.col("text"))["accepted"]).count() == 0


def test_one_odd_text_does_not_lower_the_floor():
    texts = np.zeros((21, SIMILARITY_STEPS + 1), dtype=int)
    texts[8, 600] = 5000
    usual = _floors(texts)
    texts[8, 10] = 1
    assert usual[8] == 0.3 and (_floors(texts) == usual).all()


def test_language_model_without_labels_rejects_nothing(spark):
    docs = frame(spark, ["some text", None], [None, None])
    found = docs.select(fit_language_model(docs).predict(F.col("text")).alias("p")).collect()
    assert [tuple(r.p) for r in found] == [("und", 0.0, True)] * 2
    assert fit_language_model(frame(spark, [])).languages == []


def test_quality_on_held_out_texts(spark):
    rng = random.Random(4)
    texts, labels = [], []
    for i in range(300):
        good = " ".join(words(rng, rng.randint(20, 300))) + "."
        # Made-up junk: shouting, or one word again and again, after a normal start.
        junk = rng.choice([" ".join(w.upper() + "!!" for w in words(rng, 80)), " ".join(w for w in words(rng, 8) for _ in range(12))])
        labels.append((i, i % 2))
        texts.append(good if i % 2 else " ".join(words(rng, 10)) + "\n" + junk)
    docs, table = frame(spark, texts), spark.createDataFrame(labels + [(None, 1), (3, None)], "doc_id long, quality int")
    model = fit_quality_model(docs, table.where("doc_id % 3 != 1"))
    held = docs.where("doc_id % 3 = 1").select("doc_id", model.score(F.col("text")).alias("p")).collect()
    assert np.mean([(r.p >= 0.5) == (r.doc_id % 2 == 1) for r in held]) > 0.97
    odd = frame(spark, odd_texts(rng)).select(model.score(F.col("text")).alias("p")).collect()
    assert all(0 <= r.p <= 1 for r in odd)
    blank = fit_quality_model(docs, table.limit(0))
    assert {r.p for r in docs.select(blank.score(F.col("text")).alias("p")).collect()} == {0.5}


def test_quality_gradients_lower_the_loss():
    rng = np.random.default_rng(0)
    passages = rng.integers(1, 6, 200)
    features = rng.normal(size=(passages.sum(), 13))
    labels = (np.maximum.reduceat(features[:, 0], np.cumsum(passages) - passages) > 1).astype(float)
    assert ((train(features, passages, labels).forward(features, passages)["p"] > 0.5) == labels).mean() > 0.9


def test_passages_cover_every_word():
    import pyarrow as pa

    (features, passages), = passage_features(pa.array(["a " * 65, "", None, "b"]))
    assert passages.tolist() == [2, 1, 1, 1] and features.shape == (5, 13)
    assert not features[2:4].any()


# The rules as written, without the matcher's short cuts.
PLAIN = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(p) <= 255 for p in s.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda s, d: 14 <= len(d) <= 19 and sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(d[::-1])) % 10 == 0),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 10 <= len(d) <= 15),
]


def plain_spans(text):
    found = []
    for kind, (pattern, holds) in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            if holds(m[0], [int(c) for c in re.findall("[0-9]", m[0])]):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_personal_data_patterns_match_the_plain_rules():
    rng = random.Random(3)
    texts = ["".join(rng.choice("a@.1254-+ %()0é") for _ in range(rng.randint(0, 60))) for _ in range(20_000)]
    assert all(pii.pattern_spans(t) == plain_spans(t) for t in texts)


def test_long_digit_runs_are_addresses_only_if_their_value_fits():
    assert pii.pattern_spans("0" * 5000 + "1.2.3.4") == [(0, 1, 5007)]
    assert pii.pattern_spans("7" * 5000 + ".2.3.4") == []


def test_tagger_adds_to_the_patterns_only(spark):
    rng = random.Random(8)

    def contact():
        # Made-up addresses and numbers.
        return rng.choice([f"{words(rng, 1)[0]}{rng.randint(1, 99)}@mail.example.com", f"+49 {rng.randint(100, 999)} {rng.randint(1000000, 9999999)}", "10.20.30.40", "4111 1111 1111 1111"])

    texts = [" ".join(words(rng, 40) + [contact()] + words(rng, 60) + [contact()]) for _ in range(120)]
    docs = frame(spark, texts)
    model = pii.fit_shape_crf(pii.label_by_patterns(docs))
    new = odd_texts(rng) + ["é mail anna7@localhost, now", "x " * 70 + "bob3@intranet"] + texts[:10]
    found = frame(spark, new).select("text", model.find(F.col("text")).alias("s")).collect()
    for r in found:
        assert [(s.start, s.rank, s.end) for s in r.s if s.rank < 4] == plain_spans(r.text or "")
        assert all(s.kind == pii.ALL_KINDS[s.rank] for s in r.s)
    tagged = {r.text[s.start : s.end] for r in found for s in r.s if s.kind == "like_email"}
    assert tagged and tagged <= {"anna7@localhost", "bob3@intranet"}


def test_tagger_without_labels_adds_nothing(spark):
    model = pii.fit_shape_crf(pii.label_by_patterns(frame(spark, [])))
    found = frame(spark, ["a@b.c and x@y"]).select(model.find(F.col("text")).alias("s")).first()
    assert [tuple(s) for s in found.s] == [(0, 0, 5, "email")]
