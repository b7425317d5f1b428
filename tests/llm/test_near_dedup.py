import itertools
import random

import numpy as np
import pytest
from corpus import frame, odd_texts, words

from thermoflow.llm.components import components
from thermoflow.llm.near_dedup import drop_near_duplicates, near_duplicates, needed_matches


def shingle_set(text, size):
    tokens = (text or "").lower().replace("\t", " ").replace("\n", " ").split(" ")
    tokens = [t for t in tokens if t]
    if len(tokens) < size:
        return {tuple(tokens)} if tokens else set()
    return {tuple(tokens[i : i + size]) for i in range(len(tokens) - size + 1)}


def smallest_reachable(sets, ids):
    parent = dict.fromkeys(ids)
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (i, a), (j, b) in itertools.combinations(zip(ids, sets), 2):
        if a and b and 100 * len(a & b) >= 80 * len(a | b):
            p, q = root(i), root(j)
            parent[max(p, q)] = min(p, q)
    return {i: root(i) for i in ids}


def copies(rng, base, n, edits):
    out = []
    for _ in range(n):
        text = list(base)
        for _ in range(rng.randint(0, edits)):
            text[rng.randrange(len(text))] = words(rng, 1)[0]
        out.append(" ".join(text))
    return out


@pytest.mark.parametrize("block", [512, 7])
def test_groups_match_all_pairs(spark, block):
    rng = random.Random(5)
    texts = odd_texts(rng)
    for n in (2, 3, 40):
        texts += copies(rng, words(rng, 80), n, 5)
    texts += ["One Two three", "one two THREE", "one  two\nthree"] + [" ".join(words(rng, 60)) for _ in range(40)]
    rng.shuffle(texts)
    got = {r.doc_id: r for r in near_duplicates(frame(spark, texts), shingle_words=4, block=block).collect()}
    sets = [shingle_set(t, 4) for t in texts]
    want = smallest_reachable(sets, range(len(texts)))
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in enumerate(sets)}
    assert all(r.kept == (i == want[i]) for i, r in got.items())


def test_removal_keeps_columns_and_rows_without_id(spark):
    text = "a b c d e f g"
    docs = frame(spark, [text, text, text, None, None], ids=[4, 2, None, 7, 7])
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in left.collect()) == [(False, 2), (False, 7), (False, 7), (True, 0)]


def test_empty_table(spark):
    assert near_duplicates(frame(spark, [])).count() == 0


def test_pruning_keeps_pairs_at_the_threshold():
    rng = np.random.default_rng(1)
    matches = rng.binomial(150, 0.8, 200_000)
    assert (matches < needed_matches(150, 0.8, 1e-6)).mean() < 1e-4
    assert needed_matches(150, 0.8, 1e-6) > 80


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{100 + i: 100 for i in range(1, 60)}}
