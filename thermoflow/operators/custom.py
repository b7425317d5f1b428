"""User-supplied functions: predicates, per-row flat maps, window reduces, keyed folds.

Column-returning callables stay JVM-side.  Opaque Python runs in Arrow batches
(``pandas_udf``, ``mapInPandas``), never row by row through a plain Python UDF.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoflow.functions.pandas_io import double_columns, mark_nans, restore_nans, wire_schema
from thermoflow.operators import ordered
from thermoflow.operators.routing import above


class ThresholdPredicate:
    """A predicate with a constructor parameter: ``column > threshold`` (NaN false)."""

    def __init__(self, threshold: float, column: str = "temperature"):
        self.threshold = threshold
        self.column = column

    def __call__(self, df: DataFrame) -> Column:
        return above(F.col(self.column), self.threshold)


def user_filter(df: DataFrame, predicate: Callable[[DataFrame], Column]) -> DataFrame:
    """Rows for which ``predicate(df)`` (a boolean Column) holds."""
    return df.where(predicate(df))


def python_filter(df: DataFrame, fn: Callable[[pd.DataFrame], pd.Series], columns: list[str]) -> DataFrame:
    """Rows for which a vectorized Python predicate over ``columns`` holds (Arrow batches)."""

    @F.pandas_udf(T.BooleanType())
    def keep(*series: pd.Series) -> pd.Series:
        return fn(pd.concat(series, axis=1, keys=columns)).astype(bool)

    return df.where(keep(*[F.col(c) for c in columns]))


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str | T.StructType) -> DataFrame:
    """Zero or more output rows per input row from ``fn`` on Arrow batches of rows."""

    doubles = double_columns(schema)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield mark_nans(fn(batch), doubles)

    return restore_nans(df.mapInPandas(run, wire_schema(schema)), schema)


def side_outputs(tagged: DataFrame, names: list[str], tag: str = "output") -> dict[str, DataFrame]:
    """One frame per named output of a tagged frame; each is a filter on ``tag``."""
    return {n: tagged.where(F.col(tag) == n).drop(tag) for n in names}


def _reducer(fn) -> Callable[[np.ndarray], float]:
    if isinstance(fn, np.ufunc):
        return fn.reduce
    return lambda values: reduce(fn, values)


# NumPy reductions that pandas' grouped kernels compute without a Python call per group
# (NaN propagates, as with the ufunc itself).
_GROUPED = {np.minimum: "min", np.maximum: "max", np.add: "sum", np.multiply: "prod"}


def _grouped_reduce(frame: pd.DataFrame, group: list[str], out: str, fn) -> pd.DataFrame:
    kernel = _GROUPED.get(fn)
    grouped = frame.groupby(group, sort=False, as_index=False)
    if kernel is None:
        red = _reducer(fn)
        return grouped[out].agg(lambda s: red(s.to_numpy()))
    res = grouped[out].agg(kernel)
    nan = frame.assign(_nan=np.isnan(frame[out].to_numpy(dtype=float))).groupby(group, sort=False, as_index=False)["_nan"].max()
    res[out] = np.where(nan["_nan"].to_numpy(dtype=bool), np.nan, res[out].to_numpy(dtype=float))
    return res


def window_reduce(
    df: DataFrame,
    fn,
    size: str,
    slide: str | None = None,
    key: str = "id",
    value: str = "temperature",
    time_col: str = "event_time",
    out: str = "value",
    held_rows: int = 200_000,
) -> DataFrame:
    """Reduce each key's values per time window with a two-argument function.

    ``fn`` must be associative and commutative (a numpy ufunc such as ``np.minimum`` is
    applied vectorized).  It runs in two phases like a built-in aggregate: partitions reduce
    their own rows, passing partial results on as soon as ``held_rows`` of them have gathered;
    then the partials are shuffled and sorted by group and reduced as they stream past, with
    one partial result carried from batch to batch.
    """
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    pairs = df.select(key, win.start.alias("window_start"), win.end.alias("window_end"), F.col(value).cast("double").alias(out))
    group = [key, "window_start", "window_end"]
    schema = pairs.schema

    def reduce_frame(frame: pd.DataFrame) -> pd.DataFrame:
        return _grouped_reduce(frame, group, out, fn)

    wired = wire_schema(schema)
    doubles = double_columns(schema)

    def plain(batch: pd.DataFrame) -> pd.DataFrame:
        if out + "__is_nan" not in batch.columns:
            return batch
        values = np.where(batch[out + "__is_nan"].fillna(False), np.nan, batch[out])
        return batch.assign(**{out: values}).drop(columns=[out + "__is_nan"])

    def within_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            if not len(batch):
                continue
            held = reduce_frame(batch if held is None else pd.concat([held, batch], ignore_index=True))
            if len(held) >= held_rows:
                yield mark_nans(held, doubles)
                held = None
        if held is not None:
            yield mark_nans(held, doubles)

    def within_group(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            if not len(batch):
                continue
            reduced = reduce_frame(plain(batch) if last is None else pd.concat([last, plain(batch)], ignore_index=True))
            # Groups keep their order, so only the last one can go on in the next batch.
            last = reduced.iloc[-1:]
            if len(reduced) > 1:
                yield mark_nans(reduced.iloc[:-1], doubles)
        if last is not None:
            yield mark_nans(last, doubles)

    partials = pairs.mapInPandas(within_partition, wired).repartition(*group).sortWithinPartitions(*group)
    return restore_nans(partials.mapInPandas(within_group, wired), schema)


def keyed_fold_batch(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    fold: Callable[[tuple, pd.DataFrame, tuple | None], tuple[pd.DataFrame, tuple | None]],
    out_schema: str,
    *,
    lookback: int | None = None,
    merge: Callable[[tuple, tuple], tuple] | None = None,
    max_group_rows: int = ordered.DEFAULT_MAX_GROUP_ROWS,
) -> DataFrame:
    """Run an ordered per-key fold over a table, streaming through sorted partitions.

    Rows are hash-partitioned by key and sorted by ``(keys, order)`` within each
    partition; the fold sees each key's rows in order, in Arrow batches, with its state
    carried between batches, so only the state, never a whole key, is held in memory.
    The same fold runs on streams with ``thermoflow.streaming.folds.keyed_fold``.

    An arbitrary fold cannot be split, so each key is one task.  When the fold's state
    after a row depends only on the key's last ``lookback`` rows (a previous value, a
    short moving window), pass ``lookback``: keys with more than ``max_group_rows`` rows
    are then cut into blocks of their order range (``ordered.assign_blocks``), and each
    block runs in its own task after the fold is primed, output discarded, with the
    ``lookback`` rows that come before the block.  Results equal the one-task fold.

    A fold whose state covers all earlier rows can run in blocks too if ``merge(a, b)`` gives the
    state after some rows from ``a``, the state after the first of them, and ``b``, the state that
    the others leave when folded on their own.  Hot keys are then folded twice: once for the
    states of their blocks, once for the output.
    """

    doubles = double_columns(out_schema)
    segment = list(keys)
    if lookback is not None and merge is not None:
        raise ValueError("a fold takes lookback or merge, not both")
    if merge is not None:
        blocked = ordered.assign_blocks(df, keys, order, max_group_rows)
        if blocked.carry_rows == 0:
            df = blocked.df.drop(ordered.BLK)
        else:
            df = blocked.df.withColumn(STATE, F.lit(None).cast("binary")).unionByName(_seeds(blocked, fold, merge))
            segment = [*keys, ordered.BLK]
    if lookback is not None:
        if lookback < 1:
            raise ValueError("lookback must be at least 1")
        blocked = ordered.assign_blocks(df, keys, order, max_group_rows)
        if blocked.carry_rows == 0:
            df = blocked.df.drop(ordered.BLK)
        else:
            df = blocked.df.withColumn(PRIME, F.lit(False)).unionByName(_primers(blocked, lookback))
            segment = [*keys, ordered.BLK]
    helpers = [c for c in (ordered.BLK, ordered.HOT, PRIME, STATE) if c in df.columns]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            outs = []
            for seg, rows in _segments(batch, segment):
                if seg != current:
                    current, state = seg, None
                k = seg[: len(keys)]
                if PRIME in rows.columns:
                    prime = rows[PRIME].to_numpy(dtype=bool)
                    if prime.any():
                        _, state = fold(k, rows.loc[prime].drop(columns=helpers).reset_index(drop=True), state)
                        rows = rows.loc[~prime].reset_index(drop=True)
                if STATE in rows.columns:
                    seed = rows[STATE].notna().to_numpy()
                    if seed.any():
                        state = pickle.loads(rows.loc[seed, STATE].iloc[0])
                        rows = rows.loc[~seed].reset_index(drop=True)
                if len(rows):
                    out, state = fold(k, rows.drop(columns=helpers), state)
                    outs.append(out)
            if outs:
                yield mark_nans(pd.concat(outs, ignore_index=True), doubles)

    # Primer and seed rows come before their block's rows, so they are met first.
    within = [*order, F.col(STATE).isNull()] if STATE in df.columns else order
    wired = df.repartition(*segment).sortWithinPartitions(*segment, *within).mapInPandas(run, wire_schema(out_schema))
    return restore_nans(wired, out_schema)


PRIME = "_prime"
STATE = "_state"


def _segments(batch: pd.DataFrame, segment: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """The runs of rows of a sorted batch that are equal in the ``segment`` columns."""
    starts = (batch[segment] != batch[segment].shift()).any(axis=1).to_numpy()
    bounds = list(np.flatnonzero(starts)) + [len(batch)]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        rows = batch.iloc[lo:hi].reset_index(drop=True)
        yield tuple(rows.loc[0, segment]), rows


def _seeds(blocked: ordered.Blocked, fold, merge) -> DataFrame:
    """For every block of a hot key after its first, a row with the state that all blocks before it leave.

    The row is a copy of the block's first row with the state in ``_state``.  Blocks are folded in
    parallel; only their states, one row per block, are then merged in order.
    """
    keys, order = blocked.keys, blocked.order
    block = [*keys, ordered.BLK]
    hot = blocked.df.where(F.col(ordered.HOT))
    schema = T.StructType([*[blocked.df.schema[c] for c in block], T.StructField(STATE, T.BinaryType())])

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=[*block, STATE])

    def left_by_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            for seg, rows in _segments(batch, block):
                if seg != current:
                    if current is not None:
                        yield frame([(*current, pickle.dumps(state))])
                    current, state = seg, None
                _, state = fold(seg[:-1], rows.drop(columns=[ordered.BLK, ordered.HOT]), state)
        if current is not None:
            yield frame([(*current, pickle.dumps(state))])

    def left_before(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, before = None, None
        for batch in batches:
            seeds = []
            for *key, blk, packed in batch.itertuples(index=False, name=None):
                if key != current:
                    current, before = key, None
                if before is not None:
                    seeds.append((*key, blk, pickle.dumps(before)))
                state = pickle.loads(packed)
                before = state if before is None else before if state is None else merge(before, state)
            yield frame(seeds)

    states = hot.repartition(*block).sortWithinPartitions(*block, *order).mapInPandas(left_by_blocks, schema)
    before = states.repartition(*keys).sortWithinPartitions(*block).mapInPandas(left_before, schema)
    firsts = hot.groupBy(*block).agg(F.min_by(F.struct(*blocked.df.columns), F.struct(*order)).alias("_first"))
    return firsts.join(before, block).select("_first.*", STATE)


def _primers(blocked: ordered.Blocked, lookback: int) -> DataFrame:
    """For every block of a hot key after its first, the ``lookback`` rows before the block.

    Each block gives its last ``lookback`` rows (its *tail*; a smaller block gives all its
    rows).  The last ``lookback`` tail rows before a block are then exactly the key's last
    ``lookback`` rows before it.  With ``pos`` a tail row's place among its key's tails
    and ``cb`` the number of tails before a block, the row primes the blocks whose ``cb``
    lies in ``[pos, pos + lookback - 1]``: an equi-join after exploding that range, at
    most ``lookback`` targets per row.  Tails number ``lookback`` per block, so the window
    over a key's tails is as small as the block summaries of ``ordered.keyed_prefix``.
    """
    keys, order = blocked.keys, blocked.order
    hot = blocked.df.where(F.col(ordered.HOT))
    from_end = Window.partitionBy(*keys, ordered.BLK).orderBy(*[F.col(c).desc() for c in order])
    tails = hot.withColumn("_back", F.row_number().over(from_end)).where(F.col("_back") <= lookback).drop("_back")
    tails = tails.withColumn("_pos", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    earlier = Window.partitionBy(*keys).orderBy(ordered.BLK).rowsBetween(Window.unboundedPreceding, -1)
    targets = (
        tails.groupBy(*keys, ordered.BLK)
        .agg(F.count(F.lit(1)).alias("_bn"))
        .select(*keys, F.col(ordered.BLK).alias("_target"), F.sum("_bn").over(earlier).alias("_cb"))
        .where(F.col("_cb").isNotNull())
    )
    spread = tails.withColumn("_cb", F.explode(F.sequence(F.col("_pos"), F.col("_pos") + F.lit(lookback - 1))))
    return (
        spread.join(targets, [*keys, "_cb"])
        .drop(ordered.BLK, "_pos", "_cb")
        .withColumnRenamed("_target", ordered.BLK)
        .withColumn(PRIME, F.lit(True))
    )
