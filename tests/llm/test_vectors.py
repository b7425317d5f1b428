"""Centroid clustering and whitening against plain versions of the same rules."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermoflow.llm.clustering import Centroids, cluster_vectors
from thermoflow.llm.jobs import embedding_clusters, whitened_embeddings
from thermoflow.llm.whitening import leading_components, whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, x int, label int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "clash", 1, 2) for i, v in rows], SCHEMA)


def odd_rows(width):
    """Vectors that can't take part."""
    bad = lambda x: [0.5] * (width - 1) + [x]
    return [(901, None), (902, []), (903, bad(None)), (904, bad(math.nan)), (905, bad(math.inf)), (906, bad(1e30)), (907, [0.1] * (width + 1))]


def some_vectors(rng, n, width):
    rows = [(i, [rng.gauss(i % 3, 0.4) for _ in range(width)]) for i in range(n)]
    # Repeated vectors under other ids, and one repeated row.
    return rows + [(i + 1000, v) for i, v in rows[:10]] + rows[:1]


def plain_clusters(rows, k, rounds):
    rows = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in rows]
    first = sorted(rows, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [v for _, v in first]
    apart = lambda a, b: sum((p - q) ** 2 for p, q in zip(a, b))
    near = lambda v: min((apart(v, c), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        owner = [near(v)[1] for _, v in rows]
        for j in set(owner):
            mine = [v for (_, v), o in zip(rows, owner) if o == j]
            centroids[j] = [sum(c) // len(mine) for c in zip(*mine)]
    found = [(i, *near(v)[::-1]) for i, v in rows]
    total = lambda j: sum(d for _, o, d in found if j in (o, None))
    digest = lambda j: hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest()
    return sorted((i, j, d, total(j), total(None), digest(j)) for i, j, d in found)


@pytest.mark.parametrize("clusters, rounds", [(16, 3), (4, 0), (500, 2)])
def test_clusters_match_a_plain_version(spark, clusters, rounds):
    rows = some_vectors(random.Random(5), 150, 6)
    found = cluster_vectors(table(spark, rows + odd_rows(6)), dimensions=6, clusters=clusters, rounds=rounds)
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows, clusters, rounds)


def test_search_finds_the_nearest_centroid_with_the_smallest_number():
    rng = np.random.default_rng(3)
    points = rng.integers(-4, 5, (40, 2))
    vectors = rng.integers(-5, 6, (3000, 2))
    squares = ((vectors[:, None] - points[None]) ** 2).sum(axis=2)
    nearest, distance = Centroids(points).nearest(vectors)
    assert (nearest == squares.argmin(axis=1)).all() and (distance == squares.min(axis=1)).all()


def test_search_skips_far_centroids():
    """Most centroids of well separated groups are never compared."""
    rng = np.random.default_rng(4)
    centres = rng.integers(-10**6, 10**6, (8, 3)).repeat(8, axis=0) + rng.integers(-50, 50, (64, 3))
    search, compared = Centroids(centres), []
    vectors = centres[rng.integers(0, 64, 500)] + rng.integers(-5, 5, (500, 3))
    plain = search.points

    class Counting(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, np.ndarray):
                compared.append(len(at))
            return np.asarray(super().__getitem__(at))

    search.points = plain.view(Counting)
    search.nearest(vectors)
    assert sum(compared) < 500 * 32


def test_tables_without_usable_vectors_give_no_rows(spark):
    for job in (cluster_vectors, whiten_vectors):
        assert job(table(spark, [])).count() == 0
        assert job(table(spark, [(1, None), (2, []), (3, [math.nan] * 64)])).count() == 0
    # Equal vectors have no variance.
    assert whiten_vectors(table(spark, [(1, [0.5, 1.0]), (2, [0.5, 1.0])])).count() == 0


def test_components_match_a_library_solver():
    rng = np.random.default_rng(6)
    shapes = [rng.normal(size=(200, 12)), np.eye(5)[[0, 1, 2, 3, 4] * 3] * 2.0, rng.normal(size=(50, 3)) @ rng.normal(size=(3, 9)), np.array([[1.0], [3.0]])]
    for data in shapes:
        centred = data - data.mean(axis=0)
        v = centred.T @ centred / len(data)
        values, vectors = leading_components(v, 16)
        expected = np.linalg.eigvalsh(v)[::-1]
        assert len(values) == np.linalg.matrix_rank(v)
        assert np.allclose(values, expected[: len(values)], rtol=1e-12, atol=1e-14)
        assert np.allclose(v @ vectors, vectors * values, atol=1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitened_components_match_a_plain_version(spark):
    rows = some_vectors(random.Random(9), 200, 5)
    found = whiten_vectors(table(spark, rows + odd_rows(5)), components=3).toPandas()
    x = np.floor(64 * np.array([v for _, v in rows], dtype=np.float32).astype(float)).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    deviation = {i: int(((n * r - sums) ** 2).sum()) for (i, _), r in zip(rows, x)}
    assert len(found) == 3 * len(rows) and (found.n == n).all()
    assert all(deviation[r.vec_id] == r.deviation for r in found.itertuples())
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    for c in (1, 2, 3):
        mine = found[found.component == c]
        plain = {i: v for (i, _), v in zip(rows, (x - sums / n) @ vectors[:, -c] / np.sqrt(values[-c]))}
        expected = mine.vec_id.map(plain)
        sign = np.sign((expected * mine.whitened).sum())
        assert np.allclose(mine.whitened, sign * expected, atol=1e-8)
        assert np.allclose(mine.explained, values[-c] / values.sum())
    assert found.identity_error.max() < 1e-9


def test_embedding_jobs_keep_every_vector(spark, sf0001):
    vectors = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    clusters = embedding_clusters(spark, sf0001)
    assert clusters.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert clusters.join(vectors, "vec_id").count() == vectors.count()
    assert clusters.agg(F.sum("distance") == F.max("inertia")).first()[0]
    white = whitened_embeddings(spark, sf0001)
    assert white.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert white.groupBy("vec_id").count().where("count = 16").count() == vectors.count()
