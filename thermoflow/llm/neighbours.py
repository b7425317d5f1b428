"""Approximate nearest neighbours over learned partitions.

A neighbour graph of a bounded sample is cut into balanced parts that keep neighbours
together.  A small classifier learns the part of a vector, so every row gets a part without
being compared with others, and a query is routed to its most probable parts.  There its
neighbours are ranked exactly.  How many parts a query visits is set by the recall measured
on the sample; a query whose parts hold too few rows visits all.

Parts that are too large are cut again in the same way, each from a sample of its own rows, so
the rows that a query is compared with grow much more slowly than the table.
"""

from __future__ import annotations

import json
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from thermoflow.llm.components import join_summary
from thermoflow.llm.tables import written

# A part's number is its parent's times this, plus its place from 1 on.
CHILDREN = 64
# Rows that are routed to the parts of a part by one call.
ROUTED_ROWS = 65_536


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not zero, every component finite."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _nearest(vectors: np.ndarray, k: int) -> np.ndarray:
    """Exact neighbours inside the sample, in blocks of rows."""
    out = []
    for start in range(0, len(vectors), 128):
        scores = vectors[start : start + 128] @ vectors.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        out.append(np.argpartition(-scores, k - 1, axis=1)[:, :k])
    return np.vstack(out)


def _balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Cut the graph into parts of at most 1.1 times the mean size, few edges between them.

    Starts from halving along main directions; then nodes move, the most decided ones first,
    to the part that most of their neighbours are in and that still has room.
    """
    n = len(vectors)
    owner = np.zeros(n, dtype=int)
    count = 1
    while count < parts:
        for p in range(count):
            rows = np.flatnonzero(owner == p)
            centred = vectors[rows] - vectors[rows].mean(axis=0)
            direction = np.linalg.svd(centred[:2048], full_matrices=False)[2][0]
            order = np.argsort(centred @ direction, kind="stable")
            owner[rows[order[len(order) // 2 :]]] = p + count
        count *= 2
    room = int(1.1 * n / count) + 1
    for _ in range(rounds):
        votes = np.zeros((n, count))
        np.add.at(votes, (np.repeat(np.arange(n), graph.shape[1]), owner[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(owner, graph.shape[1])), 1)
        gain = votes.max(axis=1) - votes[np.arange(n), owner]
        sizes = np.bincount(owner, minlength=count)
        for i in np.argsort(-gain, kind="stable"):
            if gain[i] <= 0:
                break
            to = int(np.argmax(np.where(sizes < room, votes[i], -1)))
            if votes[i, to] > votes[i, owner[i]]:
                sizes[owner[i]] -= 1
                sizes[to] += 1
                owner[i] = to
    return owner


@dataclass
class PartitionRouter:
    """A softmax classifier from vectors to parts, and how many parts a query visits."""

    weights: np.ndarray
    probes: int

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
        return np.hstack([unit, np.ones((len(unit), 1))]) @ self.weights

    def best(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most probable parts of every vector, the most probable one first."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")[:, :count]

    def parts(self, vector: Column, count: int) -> Column:
        """Numbers (from 1 on) of the ``count`` most probable parts of a vector, as an array."""
        router = self

        @F.arrow_udf("array<long>")
        def route(vectors: pa.Array) -> pa.Array:
            if not len(vectors):
                return pa.array([], pa.list_(pa.int64()))
            best = router.best(_matrix(vectors), count).astype(np.int64) + 1
            offsets = np.arange(0, best.size + 1, best.shape[1], dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(best.ravel()))

        return route(vector)


def fit_router(vectors: np.ndarray, parts: int = 16, neighbours: int = 20, recall: float = 0.97, steps: int = 200) -> PartitionRouter:
    """Learn the parts of a sample and the number of parts that reaches ``recall`` on it."""
    if len(vectors) < 8 * parts:
        return PartitionRouter(np.zeros((vectors.shape[1] + 1, 1)), 1)
    graph = _nearest(vectors, min(neighbours, len(vectors) - 1))
    owner = _balanced_parts(vectors, graph, parts)
    count = owner.max() + 1
    target = np.zeros((len(vectors), count))
    np.add.at(target, (np.repeat(np.arange(len(vectors)), graph.shape[1]), owner[graph].ravel()), 0.5 / graph.shape[1])
    target[np.arange(len(vectors)), owner] += 0.5
    router = PartitionRouter(np.zeros((vectors.shape[1] + 1, count)), 1)
    unit = np.hstack([vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.ones((len(vectors), 1))])
    first = second = np.zeros_like(router.weights)
    for step in range(1, steps + 1):
        p = np.exp((z := unit @ router.weights) - z.max(axis=1, keepdims=True))
        slope = unit.T @ (p / p.sum(axis=1, keepdims=True) - target) / len(unit)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        router.weights = router.weights - 0.2 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    order = np.argsort(-router.logits(vectors), axis=1, kind="stable")
    place = np.argsort(order, axis=1)
    visited = np.sort(place[np.repeat(np.arange(len(vectors)), graph.shape[1]), order[graph, 0].ravel()])
    router.probes = int(visited[min(len(visited) - 1, int(np.ceil(recall * len(visited))))]) + 1
    return router


def _search(k: int):
    def run(group: pa.Table) -> pa.Table:
        """Best ``k`` rows of one block for each of its queries; equal scores go by id.

        A matrix product finds the rows that can be among the best; their scores are then
        computed one way for all, so that equal vectors score the same.
        """
        side = group["side"].to_numpy()
        ids = group["vec_id"].to_numpy()
        vectors = _matrix(group["vector"])
        rows, queries = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for start in range(0, len(queries) if len(rows) else 0, 256):
            part = queries[start : start + 256]
            rough = vectors[part] @ vectors[rows].T
            rough[ids[part][:, None] == ids[rows][None, :]] = -np.inf
            keep = min(k, len(rows))
            least = -np.partition(-rough, keep - 1, axis=1)[:, keep - 1]
            for q, scores, bound in zip(part, rough, least):
                near = rows[(scores >= bound - 1e-9 * max(1.0, abs(bound))) & (scores > -np.inf)] if np.isfinite(bound) else rows[scores > -np.inf]
                exact = (vectors[near] * vectors[q]).sum(axis=1)
                best = np.lexsort((ids[near], -exact))[:k]
                found.append((np.full(len(best), ids[q]), ids[near][best], exact[best]))
        query, vec, score = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vec, pa.int64()), "score": pa.array(score, pa.float64())})

    return run


def _fit_parts(parts: int, k: int):
    def run(group: pa.Table) -> pa.Table:
        """The router of one part; two levels of parts lose less than the first one alone."""
        router = fit_router(_matrix(group["vector"]), parts, k, recall=0.985)
        return pa.table({"part": group["part"][:1], "router": pa.array([pickle.dumps(router)], pa.binary())})

    return run


def _sent_on(located: DataFrame, routers: DataFrame, every_probe: bool) -> DataFrame:
    """Move the rows of parts that have a router to the parts below; others stay where they are.

    A row goes to its most probable part, or with ``every_probe`` to all that a query visits.
    """

    def route(rows: pa.Table, own: pa.Table) -> pa.Table:
        if not len(rows) or not len(own):
            return rows.select(["vec_id", "vector", "part"]).slice(0, 0)
        router = pickle.loads(own["router"][0].as_py())
        best = router.best(_matrix(rows["vector"]), router.probes if every_probe else 1)
        moved = rows.take(pa.array(np.repeat(np.arange(len(rows)), best.shape[1])))
        part = own["part"][0].as_py() * CHILDREN + best.ravel() + 1
        return pa.table({"vec_id": moved["vec_id"], "vector": moved["vector"], "part": pa.array(part, pa.int64())})

    cut = join_summary(routers.select("part"), "part", located.groupBy("part").agg(F.ceil(F.count("*") / ROUTED_ROWS).alias("blocks")))
    rows = join_summary(located, "part", cut).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")).drop("blocks")
    own = routers.join(cut, "part").select("part", "router", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    keys = ["part", "block"]
    moved = rows.groupBy(*keys).cogroup(own.groupBy(*keys)).applyInArrow(route, "vec_id long, vector array<double>, part long")
    return located.join(routers.select("part"), "part", "left_anti").select("vec_id", "vector", "part").unionByName(moved)


def partitioned(rows: DataFrame, asked: DataFrame, k: int, sample: int, parts: int, part_rows: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``vec_id, vector, part`` of all rows, and of the queries once for each part they visit; the parts' sizes."""
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toArrow()
    router = fit_router(_matrix(chosen["vector"]), parts, k)
    placed = written(rows.withColumn("part", router.parts(F.col("vector"), 1)[0]), "neighbours")
    routed = written(asked.withColumn("parts", router.parts(F.col("vector"), router.probes)).select("vec_id", "vector", F.explode("parts").alias("part")), "neighbours")
    above = placed.agg(F.count("*").alias("above")).withColumn("parent", F.lit(0).cast("long"))
    while True:
        sizes = written(placed.groupBy("part").agg(F.count("*").alias("n")), "neighbours")
        large = sizes.where(F.col("n") > part_rows)
        if large.isEmpty():
            return placed, routed, sizes
        # A part nearly as large as the one it comes from holds equal vectors; cutting doesn't help there.
        shrunk = large.withColumn("parent", F.floor((F.col("part") - 1) / CHILDREN)).join(above, "parent").where(F.col("n") < 0.9 * F.col("above"))
        large = written(shrunk.select("part", "n"), "neighbours")
        if large.isEmpty():
            return placed, routed, sizes
        seen = join_summary(placed, "part", large).where(F.pmod(F.xxhash64("vec_id"), "n") < sample).select("part", "vector")
        routers = written(seen.groupBy("part").applyInArrow(_fit_parts(parts, k), "part long, router binary"), "neighbours")
        placed, routed = (written(_sent_on(df, routers, probe), "neighbours") for df, probe in ((placed, False), (routed, True)))
        above = large.select(F.col("part").alias("parent"), F.col("n").alias("above"))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    sample: int = 8192,
    parts: int = 16,
    block: int = 8192,
    part_rows: int = 65_536,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Returns ``query_id, rank, vec_id, score``; ranks start at 1 and equal scores go by the
    smaller id.  A row is never its own neighbour.  Vectors that are null or zero, or hold a
    null or non-finite component, take no part, nor do rows without an id or of another length
    than most.  Rows that repeat an id count once.  A router to ``parts`` (63 at most) parts is
    fitted on about ``sample`` rows, chosen by a hash of their id; all rows are indexed.  Parts of
    more than ``part_rows`` rows are cut again.
    """
    slim = lambda df: df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")).where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    rows, asked = slim(vectors), slim(queries)
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = (df.where(F.size("vector") == common["n"]).dropDuplicates(["vec_id"]) for df in (rows, asked))
    placed, routed, sizes = partitioned(rows, asked, k, sample, parts, part_rows)
    # One row more than asked for, as the query itself may be among them.
    reached = join_summary(routed.select("vec_id", "part"), "part", sizes).groupBy("vec_id").agg(F.sum("n").alias("n")).where(F.col("n") > k)
    few = written(asked.join(reached, "vec_id", "left_anti"), "neighbours")
    if not few.isEmpty():
        everywhere = F.from_json(F.lit(json.dumps([r["part"] for r in sizes.select("part").collect()])), "array<long>")
        routed = routed.join(few, "vec_id", "left_anti").unionByName(few.withColumn("part", F.explode(everywhere)))
    # A part is searched in blocks, so one that holds very many rows or queries is spread over tasks.
    in_blocks = lambda count, name: F.ceil(count / F.lit(block)).alias(name)
    asked_in = routed.groupBy("part").agg(in_blocks(F.count("*"), "query_blocks"))
    blocks = written(sizes.join(asked_in, "part").select("part", in_blocks(F.col("n"), "row_blocks"), "query_blocks"), "neighbours")
    own = lambda of: F.pmod(F.xxhash64("vec_id"), of)
    every = lambda of: F.explode(F.sequence(F.lit(0).cast("long"), F.col(of) - 1))
    left = join_summary(placed, "part", blocks).select("part", own("row_blocks").alias("block"), every("query_blocks").alias("query_block"), F.lit(0).alias("side"), "vec_id", "vector")
    right = join_summary(routed, "part", blocks).select("part", every("row_blocks").alias("block"), own("query_blocks").alias("query_block"), F.lit(1).alias("side"), "vec_id", "vector")
    found = left.unionByName(right).groupBy("part", "block", "query_block").applyInArrow(_search(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
