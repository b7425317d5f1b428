"""Near-duplicate documents: banded MinHash candidates, pruned and verified in sequence.

1. Every text becomes a set of word shingles, a digest of that set and MinHash band keys.
   Texts with equal sets form a class; only its smallest id goes on.
2. Classes that share a band key are candidates.  Candidates are gathered into clusters
   (the components of "shares a band key"), never expanded into pairs.
3. Inside a cluster, signatures are compared batch by batch.  A candidate pair is dropped
   once the posterior probability that its similarity reaches the threshold falls below
   ``miss``; pairs that survive are verified on their full shingle sets, unless earlier
   links already connect them.
4. Verified links are joined into components.

A cluster larger than ``block`` is cut into blocks.  The blocks are solved on their own
first; after that only the documents outside the cluster's main component still have to be
compared with the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.components import components, join_summary
from thermoflow.llm.tables import written
from thermoflow.llm.words import LOWER, blocks, mix, shingles, span_hashes, text_bytes, word_spans

BANDS, ROWS = 30, 5
HASHES = BANDS * ROWS
_rng = np.random.default_rng(20240229)
_FLIP = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint32)
_FACTOR = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)

SETS = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
LINKS = "a long, b long"


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every text, in row order."""
    for start, stop in blocks(texts):
        data, offsets = text_bytes(texts.slice(start, stop - start))
        data = LOWER[data]
        first, last = word_spans(data, offsets)
        per_text = np.diff(np.searchsorted(first, offsets))
        hashes, counts = shingles(span_hashes(data, first, last), per_text, size)
        ends = np.cumsum(counts)
        for end, n in zip(ends, counts):
            yield np.unique(hashes[end - n : end])


def signature(hashes: np.ndarray) -> np.ndarray:
    """MinHash signature of a non-empty shingle set."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(short), 4096):
        part = short[at : at + 4096]
        np.minimum(out, np.min((part[:, None] ^ _FLIP) * _FACTOR, axis=0), out=out)
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; keys of different bands differ even on equal rows."""
    rows = signatures.reshape(-1, BANDS, ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
    for r in range(ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, r])
    return key


def needed_matches(hashes: int, threshold: float, miss: float) -> int:
    """Fewest equal hashes at which a pair may still reach ``threshold``.

    With a uniform prior, the posterior probability of a similarity of at least ``t`` after
    ``m`` matches in ``n`` hashes is the binomial distribution function of ``m`` for
    ``n + 1`` trials of chance ``t``.
    """
    below, n = 0.0, hashes + 1
    for m in range(n):
        below += comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        if below >= miss:
            return m
    return hashes


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            counts, a, b, bands = [], [], [], []
            for hashes in shingle_sets(texts, size):
                counts.append(len(hashes))
                if not len(hashes):
                    a.append(None), b.append(None), bands.append(None)
                    continue
                a.append(int(np.bitwise_xor.reduce(mix(hashes)).view(np.int64)))
                b.append(int(np.add.reduce(mix(hashes ^ np.uint64(0x5BD1E995))).view(np.int64)))
                bands.append(band_keys(signature(hashes))[0].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(counts, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return run


class _Forest:
    """Union-find over the rows of one group."""

    def __init__(self, labels: np.ndarray):
        _, first, where = np.unique(labels, return_index=True, return_inverse=True)
        self.parent = first[where].tolist()

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x


def _verified_links(size: int, percent: int, miss: float):
    steps = [(n, needed_matches(n, percent / 100, miss)) for n in range(ROWS * 6, HASHES + 1, ROWS * 6)]

    def run(group: pa.Table) -> pa.Table:
        """Links that connect the rows of one group: columns node, component, side, text."""
        nodes = group["node"].to_numpy()
        side = group["side"].to_numpy()
        forest = _Forest(group["component"].to_numpy())
        sets = [hashes for chunk in group["text"].chunks for hashes in shingle_sets(chunk, size)]
        signatures = np.stack([signature(s) for s in sets])
        keys = band_keys(signatures)
        links = []
        two_sided = side.max() > 0
        for start in range(0, len(nodes), 256):
            rows = slice(start, start + 256)
            shared = np.zeros((len(nodes[rows]), len(nodes)), dtype=bool)
            for k in range(BANDS):
                shared |= keys[rows, k][:, None] == keys[:, k][None, :]
            left, right = np.nonzero(shared)
            left += start
            pick = (side[left] < side[right]) if two_sided else (left < right)
            left, right = left[pick], right[pick]
            matches, done = np.zeros(len(left), dtype=np.int64), 0
            for n, least in steps:
                matches += (signatures[left, done:n] == signatures[right, done:n]).sum(axis=1)
                alive = matches >= least
                left, right, matches, done = left[alive], right[alive], matches[alive], n
            for i in np.argsort(-matches, kind="stable"):
                x, y = int(left[i]), int(right[i])
                p, q = forest.root(x), forest.root(y)
                if p == q:
                    continue
                common = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if 100 * common >= percent * (len(sets[x]) + len(sets[y]) - common):
                    forest.parent[max(p, q)] = min(p, q)
                    links.append((nodes[x], nodes[y]))
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    miss: float = 1e-6,
    block: int = 512,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` % or more.

    Returns one row per input row: ``doc_id, n_shingles, component_id, kept``.
    ``component_id`` is the smallest id reachable over links; ``kept`` marks that document.
    Texts are compared in ASCII lower case.  A text with fewer words than a shingle is one
    shingle; a null, empty or blank text has none and is linked with nothing.  Rows that
    repeat an id share its result.  A row without an id is never dropped.  Other columns
    are ignored.
    """
    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sets = written(slim.mapInArrow(_describe(shingle_words), SETS), "near_dedup")

    same = ["set_a", "set_b"]
    classes = written(sets.where("n_shingles > 0 and doc_id is not null").groupBy(same).agg(F.min("doc_id").alias("node")), "near_dedup")
    banded = sets.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").select(F.col("doc_id").alias("node"), F.explode("bands").alias("band"))
    pivots = banded.groupBy("band").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot < last").select("band", "pivot")
    clusters = components(join_summary(banded, "band", pivots).where("pivot < node").select("pivot", "node").distinct(), "near_dedup")
    clusters = clusters.unionByName(clusters.select(F.col("component").alias("node"), "component").distinct())

    sizes = clusters.groupBy("component").agg(F.count("*").alias("size"))
    members = (
        join_summary(clusters, "component", sizes)
        .withColumn("blocks", F.ceil(F.col("size") / F.lit(block)))
        .select("node", F.col("component").alias("cluster"), "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block"))
    )
    # A merge join at every size: what it costs on a small corpus then tells what it will cost on a large one.
    texts = written(slim.join(members.hint("merge"), F.col("doc_id") == F.col("node")).drop("doc_id").dropDuplicates(["node"]), "near_dedup")
    compare = _verified_links(shingle_words, percent, miss)
    alone = texts.select("cluster", "block", "node", F.col("node").alias("component"), F.lit(0).alias("side"), "text")
    links = written(alone.groupBy("cluster", "block").applyInArrow(compare, LINKS), "near_dedup")
    found = components(links, "near_dedup")

    wide = texts.where("blocks > 1")
    if wide.limit(1).count():
        labelled = wide.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
        counted = labelled.groupBy("cluster", "component").agg(F.count("*").alias("n"))
        main = counted.groupBy("cluster").agg(F.max(F.struct("n", "component")).alias("m")).select("cluster", F.col("m.component").alias("main"))
        rest = join_summary(labelled, "cluster", main).where("component != main").drop("main")
        left = rest.select("cluster", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("against"), "block", "node", "component", F.lit(0).alias("side"), "text")
        outside = rest.select("cluster", "block").distinct()
        right = labelled.withColumnRenamed("block", "against").join(outside, "cluster").select("cluster", "against", "block", "node", "component", F.lit(1).alias("side"), "text")
        across = left.unionByName(right).groupBy("cluster", "against", "block").applyInArrow(compare, LINKS)
        merged = found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(across)
        found = components(merged, "near_dedup")

    labels = classes.join(found, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    return (
        sets.drop("bands")
        .join(labels, same, "left")
        .withColumn("component_id", F.coalesce("component", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document left of every group of near duplicates, columns unchanged."""
    dropped = near_duplicates(docs, id_col, text_col, **options).where("not kept").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
