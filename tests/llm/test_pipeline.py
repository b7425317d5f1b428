"""The corpus pipeline over a small made-up corpus with odd rows."""

import random

import pytest
from corpus import frame, odd_texts, words

import corpus_pipeline


@pytest.fixture()
def folder(spark, tmp_path):
    rng = random.Random(12)
    texts, langs, labels = [], [], []
    for i in range(240):
        lang = rng.choice(["en", "de"])
        junk = i % 6 == 0
        text = " ".join(w.upper() + "!!" if junk else w for w in words(rng, rng.randint(40, 90), lang))
        texts.append(text + (" password = 'abcdef123456XYZ'" if i == 1 else ""))  # made-up credential
        langs.append(None if i % 9 == 0 else lang)
        labels.append((i, 0 if junk else 1))
    texts += [texts[7], texts[7] + " end"] + odd_texts(rng)
    langs += [None] * (len(texts) - len(langs))
    ids = [*range(len(texts) - 2), None, 3]
    frame(spark, texts, langs, ids).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels + [(None, 1), (5, None)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_every_stage_decides_on_what_is_left(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, folder)
        if k < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns, name
        docs.write.parquet(f"{tmp_path}/stage-{k}")
        docs = spark.read.parquet(f"{tmp_path}/stage-{k}")
        left[k] = docs.collect()
    ids = [{r.doc_id for r in rows} for rows in left.values()]
    assert set(range(240)) <= ids[0] and 242 not in ids[0]  # a text without letters goes
    assert not {i for i in range(0, 240, 6)} & ids[1]
    assert len(set(range(240)) - {*range(0, 240, 6)} - ids[1]) <= 4
    assert 7 in ids[2] and not {240, 241} & ids[2]
    assert ids[3] == ids[2] and "[secret]" in next(r.text for r in left[3] if r.doc_id == 1)
    assert ids[4] == ids[3]
    assert sum(r.length for r in left[4]) > 0


def test_empty_corpus(spark, folder, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/empty/{table}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
