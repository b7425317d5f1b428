import numpy as np
import pytest

from thermoflow.llm.neighbours import nearest_neighbours, partitioned

ROWS = "vec_id long, embedding array<float>, part string"


def brute(vectors, queries, k):
    out = {}
    for q in queries:
        if q in vectors:
            scored = sorted((-float((vectors[q] * v).sum()), i) for i, v in vectors.items() if i != q)
            out[q] = [(i, -s) for s, i in scored[:k]]
    return out


@pytest.mark.parametrize("sample, block", [(8192, 8192), (600, 100)])
def test_recall_and_exact_scores(spark, sample, block):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    vectors = {i: (centres[i % 12] + 0.6 * rng.normal(size=16)).astype(np.float32).astype(float) for i in range(1500)}
    for i in range(100, 400):  # one very common vector
        vectors[i] = vectors[100]
    odd = [(2000, None, ""), (2020, [0.0] * 16, ""), (2040, [float("nan")] + [1.0] * 15, ""), (2060, [None] + [1.0] * 15, ""), (2080, [1.0, 2.0], ""), (None, [1.0] * 16, ""), (0, vectors[0].tolist(), "again")]
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in vectors.items()] + odd, ROWS)
    found = {}
    for r in sorted(nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), sample=sample, block=block).collect(), key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    wanted = brute(vectors, range(0, 2100, 20), 20)
    assert found.keys() == wanted.keys()
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in best}) for q, best in wanted.items())
    assert hits / sum(map(len, wanted.values())) >= 0.9
    for q, best in found.items():
        assert len(best) == 20
        assert np.allclose([s for _, s in best], [float(vectors[q] @ vectors[i]) for i, _ in best], rtol=1e-12)
        assert best == sorted(best, key=lambda x: (-x[1], x[0]))


def test_fewer_rows_than_asked_for_and_none(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [1.0, 1.0], ""), (2, [-1.0, 0.0], "")], ROWS)
    found = nearest_neighbours(rows, rows.where("vec_id = 0")).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 1, 1.0), (2, 2, -1.0)]
    assert nearest_neighbours(rows.limit(0), rows.limit(0)).count() == 0


def test_queries_of_a_small_group_get_all_their_neighbours(spark):
    """Fifteen groups of 40 vectors far from each other, and one of only 15."""
    rng = np.random.default_rng(0)
    group = np.concatenate([np.repeat(np.arange(15), 40), np.full(15, 15)])
    vectors = dict(enumerate((3 * rng.normal(size=(16, 16)))[group] + 0.2 * rng.normal(size=(len(group), 16))))
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in vectors.items()], "vec_id long, embedding array<double>, part string")
    found = {}
    for r in nearest_neighbours(rows, rows.where("vec_id >= 600")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == {q: [i for i, _ in best] for q, best in brute(vectors, range(600, 615), 20).items()}


def test_parts_grow_with_the_table(spark):
    """Four times the rows: a query meets fewer than twice as many of them, and finds its neighbours."""
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(200, 8))
    met = []
    for n in (3000, 12000):
        values = centres[rng.integers(0, 200, n)] + 0.1 * rng.normal(size=(n, 8))
        rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, vector array<double>")
        asked = rows.where("vec_id % 50 = 0")
        placed, routed, sizes = partitioned(rows, asked, k=10, sample=1000, parts=16, part_rows=300)
        assert placed.count() == placed.select("vec_id").distinct().count() == n
        sizes = {r["part"]: r["n"] for r in sizes.collect()}
        met.append(sum(sizes.get(r.part, 0) for r in routed.select("part").collect()) / asked.count())
    assert met[1] < 2 * met[0]
    found = {}
    for r in nearest_neighbours(rows, asked, vector_col="vector", k=10, sample=1000, parts=16, part_rows=300).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    wanted = brute(dict(enumerate(values)), found, 10)
    assert len(found) == 240
    assert sum(len(found[q] & {i for i, _ in best}) for q, best in wanted.items()) >= 0.9 * 2400
