"""Event-time window minimums that are written as soon as their windows close.

A window closes for all sensors when a reading ``delay`` seconds past its end arrives, and
readings that arrive for it later are dropped.  Both follow from the order of arrival, row by
row, so the result doesn't depend on how the input is cut into files and batches.

After a micro-batch, everything up to its last reading (the *frontier*) is taken as complete.
Windows closed by then are written, each once; open ones are kept with the largest event time
for the next batch.  Should a batch bring readings from before the frontier (files that landed
out of order), the job goes back to the last frontier before them, repeats from there with the
stored readings, and what had been written since no longer counts.

Under ``path``: ``readings``, ``closed``, ``open`` and ``frontiers``, each with one folder
``batch_id=<n>`` per batch.  A batch replayed after a failure overwrites its own folders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermoflow.operators.windows import merge_window_mins, window_min_drop_late
from thermoflow.sources.readings import event_time_readings
from thermoflow.sources.tables import path_exists

BATCH = "batch_id"
WINDOWS = "id string, window_start timestamp, window_end timestamp, min_temperature double"
FRONTIERS = "position long, newest long, follows long"


@dataclass
class ClosingWindows:
    """Window minimums of a stream of readings (``id, ts_sec, temperature`` and ``order``)."""

    path: str
    size: str
    slide: str | None
    delay: int
    order: str = "line_no"

    def start(self, readings: DataFrame, checkpoint: str, *, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        """Start the query; batches come at most every ``processing_time``, or until all input is read."""
        writer = readings.writeStream.foreachBatch(self.write_batch).option("checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def _store(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{name}/{BATCH}={batch_id}")

    def _stored(self, spark: SparkSession, name: str, schema: str, batches: list[int] | None = None) -> DataFrame:
        root = f"{self.path}/{name}"
        folders = [root] if batches is None else [f"{root}/{BATCH}={b}" for b in batches]
        empty = spark.createDataFrame([], schema)
        if not folders or not path_exists(spark, root):
            return empty
        return spark.read.schema(schema).option("basePath", root).parquet(*folders).select(*empty.columns)

    def _standing(self, spark: SparkSession, before: int | None = None) -> list:
        """Frontiers that count, newest first: each one names the batch that it follows."""
        rows = self._stored(spark, "frontiers", f"{FRONTIERS}, {BATCH} long").collect()
        known = {r[BATCH]: r for r in rows if before is None or r[BATCH] < before}
        found, at = [], max(known, default=None)
        while at is not None:
            found.append(known[at])
            at = known[at]["follows"]
        return found

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Close the windows that a micro-batch closes."""
        spark = batch.sparkSession
        self._store(batch, "readings", batch_id)
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in batch.schema)
        new = self._stored(spark, "readings", columns, [batch_id])
        timed = event_time_readings(new)
        begins, reaches, newest = timed.agg(F.min(self.order), F.max(self.order), F.max("ts_sec")).first()
        if begins is None:
            return
        standing = self._standing(spark, batch_id)
        last = next((f for f in standing if f["position"] < begins), None)
        if standing and last is not standing[0]:
            # Everything behind the last frontier before the late readings, up to this batch.
            stored = self._stored(spark, "readings", f"{columns}, {BATCH} long").where(F.col(BATCH) <= batch_id).drop(BATCH)
            timed = event_time_readings(stored if last is None else stored.where(F.col(self.order) > last["position"]))
            reaches, newest = timed.agg(F.max(self.order), F.max("ts_sec")).first()
        mins = window_min_drop_late(timed, self.size, self.slide, self.delay, [self.order], newest_before=last and last["newest"])
        if last:
            newest = max(newest, last["newest"])
            mins = merge_window_mins(mins.unionByName(self._stored(spark, "open", WINDOWS, [last[BATCH]])))
        # Every window is stored once, in the folder of its state.
        closed = F.unix_seconds("window_end") + self.delay <= newest
        mins = mins.persist()
        try:
            self._store(mins.where(closed), "closed", batch_id)
            self._store(mins.where(~closed), "open", batch_id)
        finally:
            mins.unpersist()
        frontier = [F.lit(v).cast("long").alias(c) for c, v in (("position", reaches), ("newest", newest), ("follows", last and last[BATCH]))]
        self._store(spark.range(1).select(*frontier), "frontiers", batch_id)

    def closed(self, spark: SparkSession) -> DataFrame:
        """The windows closed so far, also while the stream runs."""
        return self._stored(spark, "closed", WINDOWS, [f[BATCH] for f in self._standing(spark)])

    def all(self, spark: SparkSession) -> DataFrame:
        """All windows as if the input ended now: the open ones too."""
        standing = self._standing(spark)
        return self.closed(spark).unionByName(self._stored(spark, "open", WINDOWS, [f[BATCH] for f in standing[:1]]))
