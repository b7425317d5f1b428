"""Centroid clustering of embeddings, with Orchard's search for the nearest centroid.

Every centroid has a list of all centroids, nearest first.  A vector walks the list of the
best centroid found so far and changes to a closer one's list as soon as it meets one.  A
centroid more than twice as far from the best one as the vector is can't be closer than it,
so there the walk ends.

All sums and distances are exact integers, so the clusters don't depend on how rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.vectors import has_integers, int_matrix, integer_vector

# Vectors searched together; bounds the scratch memory of a task.
BLOCK = 8192


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


class Centroids:
    """Centroids with their sorted neighbour lists."""

    def __init__(self, points: np.ndarray):
        self.points = points
        between = np.array([_squares(points, p) for p in points])
        self.lists = np.argsort(between, axis=1, kind="stable")
        self.apart = np.take_along_axis(between, self.lists, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroid of every vector and its squared distance; ties go to the smaller number."""
        n, k = len(vectors), len(self.points)
        at = np.zeros(n, dtype=np.int64)
        place = np.zeros(n, dtype=np.int64)
        best = at.copy()
        distance = _squares(vectors, self.points[0])
        visited = np.zeros((n, k), dtype=bool)
        visited[:, 0] = True
        walking = np.arange(n)
        while len(walking):
            # Squared distances: twice as far is four times as much.
            walking = walking[self.apart[at[walking], place[walking]] <= 4 * distance[walking]]
            found = self.lists[at[walking], place[walking]]
            place[walking] += 1
            new = ~visited[walking, found]
            rows, found = walking[new], found[new]
            visited[rows, found] = True
            d = _squares(vectors[rows], self.points[found])
            closer = d < distance[rows]
            better = closer | ((d == distance[rows]) & (found < best[rows]))
            best[rows[better]] = found[better]
            distance[rows[closer]] = d[closer]
            at[rows[closer]], place[rows[closer]] = found[closer], 0
            walking = walking[place[walking] < k]
        return best, distance

    def assign(self, vector: Column) -> Column:
        """``struct<cluster int, distance long>`` of a column of integer vectors."""
        centroids = self

        @F.arrow_udf("cluster int, distance long")
        def assign(vectors: pa.Array) -> pa.Array:
            x = int_matrix(vectors)
            parts = [centroids.nearest(x[i : i + BLOCK]) for i in range(0, len(x), BLOCK)]
            cluster, distance = (np.concatenate(c) for c in zip(*parts)) if parts else (np.zeros(0, int), np.zeros(0, int))
            return pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], ["cluster", "distance"])

        return assign(vector)

    def sums(self, rows: DataFrame, vector_col: str) -> dict[int, tuple[int, list[int]]]:
        """Number of vectors and sum per component for every non-empty cluster.

        Tasks add up their own rows first, so that each sends one row per cluster.
        """
        centroids, width = self, self.points.shape[1]

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((len(centroids.points), width + 1), dtype=object)
            for batch in batches:
                x = int_matrix(batch.column(0))
                for i in range(0, len(x), BLOCK):
                    part = x[i : i + BLOCK]
                    cluster = centroids.nearest(part)[0]
                    for c in np.unique(cluster):
                        mine = part[cluster == c]
                        totals[c] += np.array([len(mine), *mine.sum(axis=0).tolist()], dtype=object)
            used = np.flatnonzero(totals[:, 0])
            columns = [pa.array(used, pa.int32())] + [pa.array(totals[used, i].tolist(), pa.int64()) for i in range(width + 1)]
            yield pa.RecordBatch.from_arrays(columns, ["cluster", *names])

        names = [f"s{i}" for i in range(width + 1)]
        partial = rows.select(vector_col).mapInArrow(add_up, "cluster int, " + ", ".join(f"{n} long" for n in names))
        merged = partial.groupBy("cluster").agg(*[F.sum(F.col(n).cast("decimal(38,0)")).alias(n) for n in names]).collect()
        return {r["cluster"]: (int(r["s0"]), [int(r[n]) for n in names[1:]]) for r in merged}


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dimensions: int = 64,
    clusters: int = 16,
    rounds: int = 3,
) -> DataFrame:
    """Cluster the vectors, as integers ``floor(64 * x)``, around moving centroids.

    The first centroids are the ``clusters`` vectors with the smallest SHA-256 of ``1:<id>``.
    Every round assigns all vectors and moves each centroid to the mean of its vectors, rounded
    down; an empty one stays.  Returns ``vec_id, cluster, distance, cluster_inertia, inertia,
    centroid_sha256``: the squared distance to the centroid, its sums over the cluster and over
    all, and the digest of the centroid's components.

    Left out are vectors that are null, have another number of dimensions or hold a component
    that is null, not finite or 2**21 or more.  Repeated rows count as often as they occur.
    Rows without an id are clustered, but don't become first centroids.  With fewer vectors
    than ``clusters`` there are fewer centroids.
    """
    kept = vectors.where((F.size(vector_col) == dimensions) & has_integers(F.col(vector_col)))
    rows = kept.select(F.col(id_col).alias("vec_id"), integer_vector(F.col(vector_col)).alias("x"))
    digest = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = rows.where("vec_id is not null").orderBy(digest, "x").limit(clusters).collect()
    if not first:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        )
    centroids = Centroids(np.array([r["x"] for r in first], dtype=np.int64))
    for _ in range(rounds):
        points = centroids.points.copy()
        for cluster, (n, sums) in centroids.sums(rows, "x").items():
            points[cluster] = [s // n for s in sums]
        centroids = Centroids(points)

    assigned = rows.select("vec_id", centroids.assign(F.col("x")).alias("a")).select("vec_id", "a.cluster", "a.distance")
    inertia = {r["cluster"]: int(r["d"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("d")).collect()}
    digests = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in centroids.points.tolist()]
    own = F.col("cluster")
    return assigned.select(
        "vec_id",
        "cluster",
        "distance",
        F.array(*[F.lit(inertia.get(c, 0)).cast("long") for c in range(len(digests))])[own].alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        F.array(*map(F.lit, digests))[own].alias("centroid_sha256"),
    )
