"""Keyed processing with named state and timers (``transformWithStateInPandas``).

The processor keeps a sensor's last temperature and pending deadline as named states, and one
event-time timer per pending deadline.  A rise with no deadline registers a timer 3 seconds
after the reading; a non-rise deletes it; an expired timer emits the alert.  Timers fire when
the watermark passes them.

The alerts don't depend on how the input is cut into micro-batches.  A timer can fire before a
reading arrives that cancels its deadline; the alert is then taken back.  A sensor's readings are
kept in chunks of its order, each with the temperature and deadline it starts from.  A reading that
lands late is followed from the start of its chunk until a chunk starts as it did before.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, LongType, StructField, StructType

from thermoflow.operators.alerts import RISING_MESSAGE
from thermoflow.session import new_run_dir
from thermoflow.sources.readings import event_time_readings, valid_readings
from thermoflow.sources.tables import stream_table
from thermoflow.streaming.runner import run_until_idle, to_files

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# ``change`` counts the alerts for a deadline: above 0 for new ones, below 0 for those taken back.
OUT_SCHEMA = "id string, fire_at long, change long"
# Landed files per micro-batch: one key's rows of a batch are handled by one Python call.
FILES_PER_TRIGGER = 64
READING = np.dtype([("seq", "i8"), ("ts_sec", "i8"), ("temperature", "f8")])
# A chunk of readings: the first ``seq`` in it, and the last temperature and deadline before it.
CHUNK = np.dtype([("first", "i8"), ("chunk", "i8"), ("last", "f8"), ("deadline", "i8")])
NO_DEADLINE = np.iinfo("i8").min


def _struct(**fields) -> StructType:
    return StructType([StructField(name, kind) for name, kind in fields.items()])


def _in_order(readings: np.ndarray) -> np.ndarray:
    return readings[np.lexsort((readings["temperature"], readings["ts_sec"], readings["seq"]))]


def _same(a: tuple[float, int], b: tuple[float, int]) -> bool:
    return a[1] == b[1] and (a[0] == b[0] or (a[0] != a[0] and b[0] != b[0]))


class RisingTimerProcessor(StatefulProcessor):
    """Rising alert with named states and event-time timers (ms).

    ``pending`` holds the last temperature, the deadline and whether its timer has fired;
    ``chunks`` the readings in chunks of about ``chunk_rows``; ``index`` where each chunk starts.

    By default all readings are kept, as any of them may still be preceded by a late one.  With
    ``disorder``, readings are promised to land at most that far (in ``seq``) behind their sensor's
    newest one.  Older chunks are then dropped, so the state stays flat on a long stream, and a
    reading that breaks the promise fails the query.
    """

    hold_ms = 3000

    def __init__(self, disorder: int | None = None, chunk_rows: int = 1024):
        self.disorder = disorder
        self.chunk_rows = chunk_rows

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getValueState("pending", _struct(last=DoubleType(), deadline=LongType(), fired=BooleanType()))
        self.chunks = handle.getMapState("chunks", _struct(chunk=LongType()), _struct(packed=BinaryType()))
        self.index = handle.getValueState("index", _struct(packed=BinaryType()))

    def follow(self, state: tuple[float, int], readings: np.ndarray) -> tuple[list[int], tuple[float, int]]:
        """Deadlines that pass during ``readings``, and the last temperature and deadline after them."""
        last, deadline = state
        passed = []
        for ts, t in zip(readings["ts_sec"].tolist(), readings["temperature"].tolist()):
            if deadline != NO_DEADLINE and deadline <= ts * 1000:
                passed.append(deadline)
                deadline = NO_DEADLINE
            comparable = not (t != t or last != last)
            if last == 0.0 or (comparable and t <= last):
                deadline = NO_DEADLINE
            elif comparable and t > last and deadline == NO_DEADLINE:
                deadline = ts * 1000 + self.hold_ms
            last = t
        return passed, (last, deadline)

    def _pieces(self, readings: np.ndarray) -> list[np.ndarray]:
        """Readings in order, cut once they fill two chunks; equal ``seq`` stay together."""
        if len(readings) < 2 * self.chunk_rows:
            return [readings]
        seq = readings["seq"]
        cuts = np.unique(np.searchsorted(seq, seq[self.chunk_rows :: self.chunk_rows]))
        return np.split(readings, cuts[cuts > 0])

    def _insert(self, index: np.ndarray, batch: np.ndarray) -> tuple[list[tuple], tuple[float, int] | None, Counter]:
        """Add readings to their chunks and follow what they change.

        Returns the new index, the state after the last chunk (None if unchanged) and by how
        much the alerts of each deadline change.
        """
        owner = np.maximum(np.searchsorted(index["first"], batch["seq"], "right") - 1, 0)
        begin = int(owner[0])
        entries, changes, state = index[:begin].tolist(), Counter(), None
        unused = int(index["chunk"].max()) + 1
        for i in range(begin, len(index)):
            first, chunk, *before = index[i].tolist()
            enters = tuple(before) if state is None else state
            came = batch[slice(*np.searchsorted(owner, [i, i + 1]))]
            if not len(came) and _same(enters, before):
                entries.append((first, chunk, *before))
                state = None
                continue
            stored = self.chunks.getValue((chunk,)) if self.chunks.containsKey((chunk,)) else (b"",)
            there = np.frombuffer(stored[0], READING)
            changes.subtract(self.follow(tuple(before), there)[0])
            for piece in self._pieces(_in_order(np.concatenate([there, came]))):
                passed, leaves = self.follow(enters, piece)
                changes.update(passed)
                self.chunks.updateValue((chunk,), (piece.tobytes(),))
                entries.append((int(piece["seq"][0]), chunk, *enters))
                enters, chunk, unused = leaves, unused, unused + 1
            state = enters
        return entries, state, changes

    def _drop_settled(self, entries: list[tuple], newest: int) -> list[tuple]:
        """The index without the chunks that no reading can change any more."""
        settled = 0
        while settled + 1 < len(entries) and entries[settled + 1][0] < newest - self.disorder:
            self.chunks.removeKey((entries[settled][1],))
            settled += 1
        return entries[settled:]

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = _in_order(pd.concat(list(rows), ignore_index=True)[list(READING.names)].to_records(index=False).astype(READING))
        if self.index.exists():
            index = np.frombuffer(self.index.get()[0], CHUNK)
            last, deadline, announced = self.pending.get()
        else:
            last, deadline, announced = 0.0, NO_DEADLINE, False
            index = np.array([(batch["seq"][0], 0, last, deadline)], CHUNK)
        # Chunk 0 is the first one until it is dropped.
        if index["chunk"][0] != 0 and batch["seq"][0] < index["first"][0]:
            raise ValueError(f"sensor {key[0]}: reading {batch['seq'][0]} landed more than {self.disorder} behind the newest one")
        registered = NO_DEADLINE if announced else deadline
        entries, state, changes = self._insert(index, batch)
        if state is not None:
            if announced and state[1] != deadline:
                changes[deadline] -= 1
                announced = False
            last, deadline = state
        if self.disorder is not None:
            entries = self._drop_settled(entries, max(int(batch["seq"][-1]), entries[-1][0]))
        # Timers change at most twice per key and micro-batch.
        pending = NO_DEADLINE if announced else deadline
        if pending != registered:
            if registered != NO_DEADLINE:
                self.handle.deleteTimer(registered)
            if pending != NO_DEADLINE:
                self.handle.registerTimer(pending)
        self.pending.update((last, deadline, announced))
        self.index.update((np.array(entries, CHUNK).tobytes(),))
        if any(changes.values()):
            yield self._changes(key, changes)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        fired = int(expiredTimerInfo.getExpiryTimeInMs())
        # The deadline stays: a reading from before it may still come and cancel it.
        self.pending.update((self.pending.get()[0], fired, True))
        yield self._changes(key, {fired: 1})

    @staticmethod
    def _changes(key, changes: dict[int, int]) -> pd.DataFrame:
        rows = [(key[0], deadline // 1000, n) for deadline, n in changes.items() if n]
        return pd.DataFrame(rows, columns=["id", "fire_at", "change"])

    def close(self) -> None:
        pass


def _standing_alerts(changes: DataFrame) -> DataFrame:
    """``id, fire_at`` of the alerts that were not taken back."""
    totals = changes.groupBy("id", "fire_at").agg(F.sum("change").cast("int").alias("_times"))
    return totals.where("_times > 0").select("id", F.explode(F.array_repeat("fire_at", F.col("_times"))).alias("fire_at"))


def rising_with_timers(spark: SparkSession, folder: str, disorder: int | None = None) -> DataFrame:
    """Run ``RisingTimerProcessor`` over the readings stream; returns the fired alerts.

    ``disorder`` bounds the state by a promise on how late readings land; see the processor.

    The processor API needs the RocksDB state store.  The query is started with it (a
    query keeps the provider it started with in its checkpoint) and the session's
    setting is put back afterwards.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    run = new_run_dir(spark, "keyed_process_timers")
    stream = event_time_readings(valid_readings(stream_table(spark, folder, "sensor_readings", FILES_PER_TRIGGER)))
    # Spark drops late rows by their event time column; without it the processor gets every reading.
    stream = stream.withWatermark("event_time", "0 seconds").select("seq", "id", "ts_sec", "temperature")
    out = stream.groupBy("id").transformWithStateInPandas(
        statefulProcessor=RisingTimerProcessor(disorder), outputStructType=OUT_SCHEMA, outputMode="Append", timeMode="EventTime"
    )
    spark.conf.set(key, ROCKSDB_PROVIDER)
    try:
        query = to_files(out, f"{run}/out", f"{run}/checkpoint")
    finally:
        if current:
            spark.conf.set(key, current)
        else:
            spark.conf.unset(key)
    run_until_idle(query)
    fired = _standing_alerts(spark.read.parquet(f"{run}/out"))
    return fired.select("id", F.timestamp_seconds("fire_at").alias("fire_at"), F.concat(F.col("id"), F.lit(RISING_MESSAGE)).alias("message"))
