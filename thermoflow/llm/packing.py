"""Packing tokenised documents into as few fixed-length sequences as possible.

Where a piece goes depends only on its length and its number among the pieces of that
length.  So the packing is solved on the table of counts per length, which has at most
``capacity`` rows for any corpus, and the solution is a short list of number ranges that
every task applies to its own pieces:

1. large lengths are split into groups of about equal cardinality and rounded up to the
   longest of their group;
2. configurations of these few sizes are found by exact knapsack fills, each used as often
   as the counts allow;
3. the real lengths take the places of the rounded ones, which shows the true gaps;
4. small pieces go, longest first, to the fullest sequences they fit into.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from thermoflow.llm.tables import written
from thermoflow.llm.tokens import byte_bpe

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_NUMBER_BITS = 44


def _cut(path: str, capacity: int, end_id: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = byte_bpe(path)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = memoryview(table.ids(text.as_py() or "") + end)
                n, start, piece = len(ids) // 4, 0, 0
                while start < n:
                    length = (n - start) % capacity or capacity
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
                    start, piece = start + length, piece + 1
            columns = zip(*rows) if rows else ((),) * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def _fill(sizes: list[int], counts: list[int], room: int) -> list[int]:
    """Numbers of each size that fill ``room`` best, at most ``counts`` of each.

    Sizes come in descending order; of equally full choices, larger sizes win.
    """
    taken = np.full((len(sizes), room + 1), -1, dtype=np.int32)
    reach = np.zeros(room + 1, dtype=bool)
    reach[0] = True
    for i, (size, count) in enumerate(zip(sizes, counts)):
        if not count or size > room:
            continue
        layer = reach.copy()
        for k in range(1, min(count, room // size) + 1):
            layer = np.concatenate([np.zeros(size, dtype=bool), layer[:-size]])
            new = layer & ~reach & (taken[i] < 0)
            taken[i][new] = k
        reach |= taken[i] > 0
        if reach[room]:
            break
    at = int(np.flatnonzero(reach)[-1])
    chosen = [0] * len(sizes)
    for i in range(len(sizes) - 1, -1, -1):
        if taken[i][at] > 0:
            chosen[i] = int(taken[i][at])
            at -= chosen[i] * sizes[i]
    return chosen


def plan_packing(counts: dict[int, int], capacity: int, groups: int = 512, small: float = 0.25) -> tuple[np.ndarray, np.ndarray, int]:
    """Solve the packing for ``{length: number of pieces}``.

    Returns sorted keys ``length << 44 | first number``, the sequence of each key's first
    number (later numbers take the following sequences), and the number of sequences.
    """
    places: list[tuple[int, int, int]] = []
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    large = sorted((n for n in counts if n >= small * capacity), reverse=True)
    total = sum(counts[n] for n in large)

    grouped: list[list[int]] = []
    filled = 0
    for n in large:
        if not grouped or filled >= total / groups:
            grouped.append([])
            filled = 0
        grouped[-1].append(n)
        filled += counts[n]
    sizes = [g[0] for g in grouped]
    left = [sum(counts[n] for n in g) for g in grouped]
    used = [0] * len(grouped)
    starts = [np.cumsum([0] + [counts[n] for n in g]) for g in grouped]

    sequences = 0
    first = 0
    while first < len(sizes):
        if not left[first]:
            first += 1
            continue
        rest = left[:]
        rest[first] -= 1
        chosen = _fill(sizes[first:], rest[first:], capacity - sizes[first])
        chosen[0] += 1
        times = min(left[first + i] // k for i, k in enumerate(chosen) if k)
        cuts, slots = {0, times}, []
        for i, k in enumerate(chosen):
            g = first + i
            for _ in range(k):
                slots.append((g, used[g]))
                cuts.update(int(c) - used[g] for c in starts[g] if used[g] < c < used[g] + times)
                used[g] += times
                left[g] -= times
        edges = sorted(cuts)
        for begin, end in zip(edges, edges[1:]):
            room = capacity
            for g, at in slots:
                which = int(np.searchsorted(starts[g], at + begin, side="right")) - 1
                length = grouped[g][which]
                places.append((length, at + begin - int(starts[g][which]), sequences + begin))
                room -= length
            gaps[room].append((sequences + begin, end - begin))
        sequences += times

    for length in sorted((n for n in counts if n < small * capacity), reverse=True):
        number, todo, room = 0, counts[length], length
        while todo:
            while room <= capacity and not gaps[room]:
                room += 1
            if room > capacity:
                fresh = -(-todo // (capacity // length))
                gaps[capacity].append((sequences, fresh))
                sequences, room = sequences + fresh, capacity
            begin, many = gaps[room].pop()
            take = min(many, todo)
            places.append((length, number, begin))
            if take < many:
                gaps[room].append((begin + take, many - take))
            gaps[room - length].append((begin, take))
            number, todo = number + take, todo - take
            room = max(length, room - length)
    places.sort()
    keys = np.array([(n << _NUMBER_BITS) + number for n, number, _ in places], dtype=np.int64)
    return keys, np.array([s for _, _, s in places], dtype=np.int64), sequences


def number_within(df: DataFrame, key: str, order: list[str], out: str, slices: int = 256) -> DataFrame:
    """Number the rows of every ``key`` from 0, without bringing a key into one task.

    Rows are dealt into slices by a hash of ``order``; a slice starts where the slices before
    it end.  ``order`` has to tell rows apart, or the rows it can't tell apart are equal.
    """
    dealt = df.withColumn("slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    before = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(key, "slice").agg(F.count("*").alias("n")).select(key, "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset_"))
    place = F.row_number().over(Window.partitionBy(key, "slice").orderBy(*order)) - 1
    return dealt.withColumn(out, place).join(offsets, [key, "slice"]).withColumn(out, F.col(out) + F.col("offset_")).drop("slice", "offset_")


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 0,
    groups: int = 512,
) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a byte-level BPE vocabulary (``tokenizers`` JSON), readable on
    every executor.  A document is its token ids and ``end_id``; one that is too long is cut
    into full pieces behind a first piece that may be shorter.  Returns per piece ``doc_id,
    piece, start, length, ids_crc32, sequence_id, offset``.  A null or empty text is the end
    token alone; rows that repeat an id, or have none, are packed each on their own.
    """
    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = written(slim.mapInArrow(_cut(tokenizer, capacity, end_id), PIECES), "packing")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    keys, sequences, _ = plan_packing(counts, capacity, groups)

    @F.arrow_udf("long")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        wanted = (length.to_numpy(zero_copy_only=False) << _NUMBER_BITS) + number.to_numpy(zero_copy_only=False)
        at = np.searchsorted(keys, wanted, side="right") - 1
        return pa.array(sequences[at] + wanted - keys[at], pa.int64())

    order = ["doc_id", "piece", "ids_crc32"]
    numbered = number_within(pieces, "length", order, "number")
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), *order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        numbered.withColumn("sequence_id", place("length", F.col("number").cast("long")))
        .withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0)))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
    )
