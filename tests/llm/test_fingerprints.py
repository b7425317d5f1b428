import hashlib
import random

import numpy as np
from corpus import frame, odd_texts, words
from pyspark.sql import functions as F

from thermoflow.llm.fingerprints import likeness, splice_fingerprints, with_fingerprint


def shingles(text):
    tokens = (text or "").split()
    return {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))} if tokens else set()


def test_likeness_estimates_similarity_without_bias(spark):
    rng = random.Random(6)
    pairs, truth = [], []
    for i in range(200):
        a = words(rng, rng.choice([15, 60, 400]))
        cut = rng.randrange(len(a))
        b = a[:cut] + words(rng, len(a) - cut)
        pairs.append((i, " ".join(a), " ".join(b)))
        x, y = shingles(pairs[-1][1]), shingles(pairs[-1][2])
        truth.append(len(x & y) / len(x | y))
    df = with_fingerprint(with_fingerprint(spark.createDataFrame(pairs, "id long, a string, b string"), "a", "fa"), "b", "fb")
    rows = df.select("id", likeness(F.col("fa"), F.col("fb")).alias("s")).orderBy("id").collect()
    error = np.array([r.s for r in rows]) - truth
    assert abs(error.mean()) < 0.02 and error.std() < 0.09


def test_splicing_follows_the_order_of_ids(spark):
    rng = random.Random(7)
    texts = odd_texts(rng) + [" ".join(words(rng, rng.randint(1, 200))) for _ in range(40)] + ["é😀 ñ ü"]
    ids = [i * 7 - 20 for i in range(len(texts))]
    order = list(range(len(texts)))
    rng.shuffle(order)
    docs = frame(spark, [texts[i] for i in order], ids=[ids[i] for i in order]).repartition(5)
    rows = {r.doc_id: r for r in splice_fingerprints(docs).collect()}
    assert len(rows) == len(texts)
    for k, (i, text) in enumerate(zip(ids, texts)):
        text, following = text or "", texts[(k + 1) % len(texts)] or ""
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
        if text == edited:
            assert rows[i].fingerprint == rows[i].edited_fingerprint and rows[i].near_edited == 1


def test_one_row_repeated_rows_and_none(spark):
    one = splice_fingerprints(frame(spark, ["a b c d e f g h"])).first()
    assert one.near_next == 1
    repeated = splice_fingerprints(frame(spark, ["a b", "a b", None, "c d"], ids=[1, 1, None, 2])).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in repeated) == [(0, 0), (1, 3), (1, 3), (2, 3)]
    assert splice_fingerprints(frame(spark, [])).count() == 0
