"""Stateful per-sensor alerts in their batch form: sudden jumps and sustained rises.

Both follow each sensor's readings in arrival order.  The jump alert is a "previous
value" scan; the rising alert is a small state machine (last temperature, at most one
pending deadline) followed through each sensor's readings.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from thermoflow.operators.ordered import BLK, DEFAULT_MAX_GROUP_ROWS, DEFAULT_ROWS_PER_BLOCK, assign_blocks, global_prefix_max, keyed_prefix
from thermoflow.session import cut_lineage

JUMP_THRESHOLD = 10.0
# Suffix of the rising alert's text, appended to the sensor id ("temperature keeps rising").
RISING_MESSAGE = "温度连续上升"


def jump_alerts(
    df: DataFrame,
    key: str = "id",
    order: list[str] | None = None,
    value: str = "temperature",
    threshold: float = JUMP_THRESHOLD,
    initial: float | None = None,
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
) -> DataFrame:
    """Readings that differ from their key's previous reading by more than ``threshold``.

    ``initial=None``: a key's first reading only sets the state.  ``initial=0.0``: the
    first reading is compared with 0.0.  The state moves on every reading, alert or not,
    NaN included; comparisons involving NaN are false, and a difference of exactly
    ``threshold`` is silent.  Adds ``previous_temperature``.
    """
    order = order or ["seq"]
    out = keyed_prefix(df, [key], order, lasts=[value], max_group_rows=max_group_rows)
    return jumps_from_previous(out, value, threshold, initial)


def jumps_from_previous(
    scanned: DataFrame, value: str = "temperature", threshold: float = JUMP_THRESHOLD, initial: float | None = None
) -> DataFrame:
    """The alert rows of a frame that carries ``<value>_prev`` (the key's previous value)."""
    prev = F.col(f"{value}_prev")
    if initial is not None:
        prev = F.coalesce(prev, F.lit(float(initial)))
    return scanned.withColumn("previous_temperature", prev).where(is_jump(F.col(value), prev, threshold)).drop(f"{value}_prev")


def is_jump(value: Column, previous: Column, threshold: float = JUMP_THRESHOLD) -> Column:
    """Whether two readings are more than ``threshold`` apart; false if either is null or NaN."""
    diff = value - previous
    return diff.isNotNull() & ~F.isnan(diff) & (F.abs(diff) > F.lit(threshold))


# The rising alert follows records: readings (value, clock, time a rise arms from) and the
# states (last value, deadline) that blocks of readings have left.  Within a block, the state
# before it comes first, then its readings, then the state it leaves.
BEFORE, READING, AFTER = -1, 0, 1


def rising_records(df: DataFrame, clock: Column, arm: Column, key: str, order: list[str], value: str, block: Column) -> DataFrame:
    """Readings as records for ``follow_rises``."""
    return df.select(
        F.col(key).alias("id"),
        *order,
        block.cast("long").alias("_blk"),
        F.lit(READING).alias("_turn"),
        F.coalesce(F.col(value).cast("double"), F.lit(float("nan"))).alias("_value"),
        clock.cast("long").alias("_clock"),
        arm.cast("long").alias("_arm"),
        F.lit(None).cast("boolean").alias("_exit"),
        F.lit(None).cast("long").alias("fire_at"),
    )


def follow_rises(records: DataFrame, order: list[str], hold: int, whole: bool) -> DataFrame:
    """Follow every sensor's last temperature and pending deadline through its records.

    With ``whole`` the records are all there is: alerts come back as ``id, fire_at``, those
    still pending at the end included.

    Otherwise every block (``id, _blk``) is followed by itself, so blocks run in parallel.  What
    happens in it up to its first sure non-rise depends on what came before.  These readings come
    back as they are, with the alerts that are certain (``fire_at``) and one ``AFTER`` record for
    the state at the end.  Together they stand for the block, and can be followed again.
    """
    group = ["id"] if whole else ["id", "_blk"]
    nullable = T.StructType([T.StructField(f.name, f.dataType) for f in records.schema])
    schema = to_arrow_schema(nullable)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, last, deadline, unsure = None, None, None, False

        def ended(found: list[dict]) -> None:
            if whole and deadline is not None:
                found.append({"id": segment[0], "fire_at": deadline})
            elif not whole:
                found.append({"id": segment[0], "_blk": segment[1], "_turn": AFTER, "_value": last, "_arm": deadline, "_exit": unsure})

        for batch in batches:
            kept, found = [], []
            columns = [batch.column(batch.schema.get_field_index(c)).to_pylist() for c in (*group, "_value", "_clock", "_arm", "_exit")]
            for i, (*place, value, clock, arm, left) in enumerate(zip(*columns)):
                if place != segment:
                    if segment is not None:
                        ended(found)
                    segment, last, deadline, unsure = place, 0.0 if whole else None, None, not whole
                if left is not None:
                    if not left:
                        deadline, unsure = arm, False
                elif unsure:
                    kept.append(i)
                    unsure = last is None or not (last == 0.0 or value <= last)
                else:
                    if deadline is not None and deadline <= clock:
                        found.append({"id": place[0], "_blk": None if whole else place[1], "fire_at": deadline})
                        deadline = None
                    if last == 0.0 or value <= last:
                        deadline = None
                    elif value > last and deadline is None:
                        deadline = arm + hold
                last = value
            if kept:
                yield pa.RecordBatch.from_arrays(batch.take(pa.array(kept)).columns, schema=schema)
            if found:
                yield pa.RecordBatch.from_pylist(found, schema)
        if segment is not None:
            found = []
            ended(found)
            yield pa.RecordBatch.from_pylist(found, schema)

    in_order = records.repartition(*group).sortWithinPartitions("id", "_blk", "_turn", *order)
    followed = in_order.mapInArrow(run, nullable)
    return followed.select("id", "fire_at") if whole else followed


def rising_alerts(
    df: DataFrame,
    clock: Column,
    arm: Column,
    hold: int,
    key: str = "id",
    order: list[str] | None = None,
    value: str = "temperature",
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
) -> DataFrame:
    """Deadlines that fire because a rise was not followed by a non-rise in time.

    Per key the state is the last temperature (starting at 0.0) and at most one
    deadline.  For each reading, in ``order``: a pending deadline at or before the
    reading's ``clock`` fires first; then a non-rise clears the deadline, and a rise with
    no deadline arms one at ``arm + hold`` (a pending one is not extended).  Deadlines
    still pending at the end of input fire.  ``clock``, ``arm`` and ``hold`` share one
    integer unit; returns ``key, fire_at`` in that unit.

    A last temperature of 0.0 means "no history" and cancels; so does a reading at or below the
    last one.  Comparisons with NaN are false, so a NaN neither cancels nor rises.

    Readings stream through sorted partitions; only the state is held in memory.  Keys with more
    than ``max_group_rows`` rows are cut into blocks, which shrink to a few records each
    (``follow_rises``) before the key is followed as a whole.
    """
    order = order or ["seq"]
    base = df.select(key, *[c for c in order if c != key], value, clock.alias("_clock"), arm.alias("_arm"))
    blocked = assign_blocks(base, [key], order, max_group_rows)
    records = rising_records(blocked.df, F.col("_clock"), F.col("_arm"), key, order, value, F.col(BLK))
    if blocked.carry_rows == 0:
        return follow_rises(records, order, hold, whole=True).withColumnRenamed("id", key)
    # Stored once: both the certain alerts and the shorter records come from it.
    shrunk = cut_lineage(follow_rises(records, order, hold, whole=False), "rising_alert")
    return joined_rises(shrunk, order, hold).withColumnRenamed("id", key)


def joined_rises(shrunk: DataFrame, order: list[str], hold: int) -> DataFrame:
    """All alerts of blocks that ``follow_rises`` has shrunk."""
    rest = follow_rises(shrunk.where("fire_at is null"), order, hold, whole=True)
    return shrunk.where("fire_at is not null").select("id", "fire_at").unionByName(rest)


def rising_alerts_event_clock(
    df: DataFrame,
    hold_seconds: int = 3,
    key: str = "id",
    order: list[str] | None = None,
    ts: str = "ts_sec",
    value: str = "temperature",
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Rising alerts on event time: ``id, fire_at, message``.

    The clock before a reading is the largest ``ts`` among all readings (every key) up to
    and including it in ``order``; a rise arms ``ts + hold_seconds``.
    """
    order = order or ["seq"]
    clocked = global_prefix_max(df, order, ts, "_now", inclusive=True, rows_per_block=rows_per_block)
    fired = rising_alerts(clocked, F.col("_now"), F.col(ts), hold_seconds, key, order, value, max_group_rows)
    return fired.select(key, F.timestamp_seconds("fire_at").alias("fire_at"), F.concat(F.col(key), F.lit(RISING_MESSAGE)).alias("message"))


def rising_alerts_arrival_clock(
    df: DataFrame,
    hold_seconds: float = 3.0,
    key: str = "id",
    order: list[str] | None = None,
    arrived: str = "arrived_at",
    value: str = "temperature",
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
) -> DataFrame:
    """Rising alerts on the recorded arrival clock: ``id, fire_at, message``.

    A reading's own arrival time is both its clock and the time a rise arms from.
    """
    order = order or ["seq"]
    now = F.unix_micros(F.col(arrived))
    fired = rising_alerts(df, now, now, int(round(hold_seconds * 1_000_000)), key, order, value, max_group_rows)
    return fired.select(key, F.timestamp_micros("fire_at").alias("fire_at"), F.concat(F.col(key), F.lit(RISING_MESSAGE)).alias("message"))
