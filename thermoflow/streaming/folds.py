"""Per-key ordered folds with state kept across micro-batches.

``keyed_fold`` runs a fold over each key's rows with ``applyInPandasWithState``: Spark
hash-partitions the stream by key, keeps each key's state in the state store (saved
with every checkpoint) and hands a key's rows of one micro-batch to the fold as pandas
frames.  The rows are sorted by the order columns first, so within a micro-batch the
fold follows arrival order; across micro-batches order is the source's order.

State per key is a few numbers, so state size grows with the number of keys, not with
the data.  A key's rows of one micro-batch are handled by one task: bound micro-batches
with ``maxFilesPerTrigger`` / ``maxOffsetsPerTrigger`` when one key is very hot.

A fold is ``fold(key, rows, state) -> (out_rows, new_state)`` on a sorted pandas frame,
where ``state`` is a tuple (or None for a new key) and ``new_state`` None removes it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from thermoflow.functions.pandas_io import double_columns, mark_nans, restore_nans, wire_schema

Fold = Callable[[tuple, pd.DataFrame, tuple | None], tuple[pd.DataFrame, tuple | None]]


def keyed_fold(
    stream: DataFrame,
    keys: list[str],
    order: list[str],
    fold: Fold,
    out_schema: str,
    state_schema: str,
) -> DataFrame:
    """Apply ``fold`` per key in ``order``, keeping its state across micro-batches.

    NaN in the fold's double outputs survives the trip back to Spark.
    """

    doubles = double_columns(out_schema)

    def run(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(chunks), ignore_index=True).sort_values(order, kind="stable", ignore_index=True)
        previous = tuple(state.get) if state.exists else None
        out, new_state = fold(key, rows, previous)
        if new_state is None:
            if state.exists:
                state.remove()
        else:
            state.update(new_state)
        yield mark_nans(out, doubles)

    wired = stream.groupBy(*keys).applyInPandasWithState(
        run, wire_schema(out_schema), state_schema, "append", GroupStateTimeout.NoTimeout
    )
    return restore_nans(wired, out_schema)


def jump_fold(
    keep: list[str], value: str = "temperature", threshold: float = 10.0, initial: float | None = None
) -> Fold:
    """Jump alerts: rows whose value differs from the key's previous one by more than ``threshold``.

    State is the last value.  Output columns are ``keep`` plus ``previous_temperature``
    and ``value``.
    """

    def fold(key, rows, state):
        t = rows[value].to_numpy(dtype=float)
        start = state[0] if state is not None else initial
        prev = np.empty_like(t)
        prev[1:] = t[:-1]
        prev[0] = np.nan if start is None else start
        has_prev = np.ones(len(t), dtype=bool)
        has_prev[0] = start is not None
        with np.errstate(invalid="ignore"):
            d = t - prev
            hit = has_prev & ~np.isnan(d) & (np.abs(d) > threshold)
        out = rows.loc[hit, keep].copy()
        out["previous_temperature"] = prev[hit]
        out[value] = t[hit]
        return out, (float(t[-1]),)

    return fold


def rolling_sum_fold(keep: list[str], value: str = "temperature", ts: str = "ts_sec") -> Fold:
    """Running sum per key with the key's first timestamp.  State: ``(first_ts, total)``."""

    def fold(key, rows, state):
        t = rows[value].to_numpy(dtype=float)
        if state is None:
            first_ts, sums = int(rows[ts].iloc[0]), np.cumsum(t)
        else:
            first_ts, sums = int(state[0]), np.cumsum(np.concatenate([[state[1]], t]))[1:]
        out = rows[keep].copy()
        out[ts] = first_ts
        out[value] = sums
        return out, (first_ts, float(sums[-1]))

    return fold


def rolling_reduce_fold(keep: list[str], value: str = "temperature", ts: str = "ts_sec", step: float = 10.0) -> Fold:
    """``(acc, x) -> (acc.ts + 1, x.value + step)`` per key.  State: ``(first_ts, count)``."""

    def fold(key, rows, state):
        first_ts, seen = (int(rows[ts].iloc[0]), 0) if state is None else (int(state[0]), int(state[1]))
        n = seen + np.arange(1, len(rows) + 1)
        out = rows[keep].copy()
        out[ts] = first_ts + n - 1
        t = rows[value].to_numpy(dtype=float)
        out[value] = np.where(n == 1, t, t + step)
        return out, (first_ts, int(n[-1]))

    return fold


def occurrence_count_fold(keep: list[str], out: str = "count") -> Fold:
    """1-based running count of rows per key.  State: ``(count,)``."""

    def fold(key, rows, state):
        seen = 0 if state is None else int(state[0])
        res = rows[keep].copy()
        res[out] = seen + np.arange(1, len(rows) + 1, dtype="int64")
        return res, (seen + len(rows),)

    return fold


def rising_fold(
    clock: str, hold: int, key_col: str = "id", value: str = "temperature"
) -> Fold:
    """Rising alert state machine on a recorded clock (integer units, ``hold`` in the same unit).

    State: ``(last, deadline)``, deadline -1 when none.  For each reading: a deadline at
    or before its clock fires; then a non-rise clears the deadline and a rise with none
    arms ``clock + hold``.  Output ``key_col, fire_at``.
    """

    def fold(key, rows, state):
        last, deadline = (0.0, -1) if state is None else (float(state[0]), int(state[1]))
        fired = []
        for now, t in zip(rows[clock].to_numpy(dtype="int64"), rows[value].to_numpy(dtype=float)):
            if deadline >= 0 and deadline <= now:
                fired.append(deadline)
                deadline = -1
            comparable = not (np.isnan(t) or np.isnan(last))
            if last == 0.0 or (comparable and t <= last):
                deadline = -1
            elif comparable and t > last and deadline < 0:
                deadline = int(now) + hold
            last = t
        out = pd.DataFrame({key_col: [key[0]] * len(fired), "fire_at": np.array(fired, dtype="int64")})
        return out, (last, deadline)

    return fold
