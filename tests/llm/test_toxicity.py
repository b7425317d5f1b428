"""Toxic documents and their offending sentences; the insults are made up for the test."""

import random

import numpy as np
from corpus import frame, odd_texts, words
from pyspark.sql import functions as F

from thermoflow.llm.jobs import document_toxicity
from thermoflow.llm.toxicity import fit_toxicity_model

INSULTS = ["Grobblin", "fnarkish", "zükwort"]


def corpus(rng, n):
    texts, toxic, places = [], [], []
    for i in range(n):
        parts = [" ".join(words(rng, rng.randint(3, 12))) + rng.choice(". ! ? \n 。".split(" ")) for _ in range(rng.randint(1, 30))]
        at = rng.randrange(len(parts)) if i % 5 == 0 else None
        if at is not None:
            parts[at] = f"you {rng.choice(INSULTS)}{rng.choice(['', 'en', 'schaft'])}, " + parts[at]
        texts.append("".join(parts))
        toxic.append(int(at is not None))
        places.append(None if at is None else (len("".join(parts[:at])), len("".join(parts[: at + 1]))))
    return texts, toxic, places


def test_toxic_documents_and_sentences_are_found(spark):
    rng = random.Random(12)
    texts, toxic, places = corpus(rng, 900)
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic)] + [(None, 1), (3, None), (99_999, 1)], "doc_id long, toxic int")
    model = fit_toxicity_model(docs, labels.where("doc_id % 4 != 2 or doc_id is null"))
    held = docs.where("doc_id % 4 = 2").select("doc_id", model.judge(F.col("text")).alias("j")).collect()
    assert np.mean([(r.j.score >= 0.3) == toxic[r.doc_id] for r in held]) > 0.98
    found = [[(s.start, s.end) for s in r.j.offending] == [places[r.doc_id]] for r in held if toxic[r.doc_id]]
    assert np.mean(found) > 0.95
    assert not any(r.j.offending for r in held if not toxic[r.doc_id])

    odd = [*odd_texts(rng), "ok. " * 200_000, "ok. " * 200_000 + "é you Grobblin! ok"]
    judged = frame(spark, odd).select("doc_id", model.judge(F.col("text")).alias("j")).orderBy("doc_id").collect()
    assert all(0 <= r.j.score <= 1 for r in judged)
    assert [r.j.score >= 0.3 for r in judged] == [False] * (len(odd) - 1) + [True]
    assert [(s.start, s.end) for s in judged[-1].j.offending] == [(799_999, 800_000 + len("é you Grobblin!"))]


def test_without_both_labels_nothing_is_evidence(spark):
    docs = frame(spark, ["some text", None, ""])
    for rows in ([], [(0, 0)], [(0, None)], [(1, 1), (0, 0)], [(7, 1), (0, 0)]):
        model = fit_toxicity_model(docs, spark.createDataFrame(rows, "doc_id long, toxic int"))
        found = docs.select(model.judge(F.col("text")).alias("j")).collect()
        assert len({r.j.score for r in found}) == 1 and not any(r.j.offending for r in found)
    assert frame(spark, []).select(model.judge(F.col("text")).alias("j")).count() == 0


def test_toxicity_job_scores_every_document(spark, sf001):
    found = document_toxicity(spark, sf001).toPandas()
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert list(found.columns) == ["doc_id", "held_out", "score", "predicted", "offending"]
    assert sorted(found.doc_id) == sorted(r.doc_id for r in docs.select("doc_id").collect())
    assert found.score.between(0, 1).all() and (found.predicted == (found.score >= 0.3)).all()
    toxic = spark.read.parquet(f"{sf001}/labels.parquet").toPandas().merge(found, on="doc_id")
    held = toxic[toxic.held_out]
    assert 0.2 < len(held) / len(toxic) < 0.3 and (held.predicted == held.toxic).mean() > 0.9
