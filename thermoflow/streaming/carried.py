"""Ordered per-key work over a stream, independent of how the input is cut into batches.

The order column is cut into ranges of about ``ROWS_PER_RANGE`` rows.  A key's rows in one
range form a *cell*, which is worked on by itself and leaves a small summary: count, sums,
first and last values.  A key's summaries, read in the order of the ranges, give every cell
what came before it, its *carry*.  Carries are joined in when the result is read, never stored.

So a batch touches only the cells that its rows fall into.  Rows behind all others of their
cell continue it from its summary.  Rows that come late (files that landed out of order,
partitions read at different speeds) have their cell computed anew from the stored rows of
that one range; later ranges only get another carry.  The result is that of one ordered pass
over everything, whatever the files and batches.

Under ``path``: ``rows`` and ``state`` by range and batch, ``out`` and ``late`` (cells computed
anew) by batch, the width of a ``range``, and ``batches`` with one row for each finished batch.
A batch replayed after a failure overwrites its own folders.  A range's state folders hold
changed cells; every ``FULL_STATE_EVERY``-th holds all of them, so that reading the state never
goes further back.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from thermoflow.operators.ordered import DEFAULT_MAX_GROUP_ROWS, ROWS_PER_TASK, added, assign_blocks, drop_blocks, even_tasks, join_per_key, keyed_prefix, numeric_order, one_block
from thermoflow.sources.tables import child_names, path_exists

BATCH = "batch_id"
RANGE = "_range"
ROWS_PER_RANGE = 1_000_000
FULL_STATE_EVERY = 20
_REACHED, _SINCE = "_reached", "_since"

# (rows in any order, their number if known, summaries of their cells or None)
# -> (output, new summaries of these cells)
Step = Callable[[DataFrame, int | None, DataFrame | None], tuple[DataFrame, DataFrame]]


@dataclass
class OrderedStream:
    """The rows, output and cell summaries of a stream with the columns ``schema``, under ``path``.

    ``step`` works on whole cells, or on rows that continue one, and keeps the ``cell``
    columns (the keys and the range) in both of its results.
    """

    path: str
    schema: T.StructType
    keys: list[str]
    order: list[str]
    step: Step
    rows_per_range: int = ROWS_PER_RANGE

    @property
    def cell(self) -> list[str]:
        return [*self.keys, RANGE]

    def start(self, stream: DataFrame, checkpoint: str, *, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        """Start a query that applies ``step`` as if all rows came in ``order`` within their key."""
        writer = stream.writeStream.foreachBatch(self.write_batch).option("checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Work on one micro-batch; a replayed one replaces what it has written before."""
        first = not path_exists(batch.sparkSession, f"{self.path}/state")
        # Read several times: for its size, the width and borders of the ranges, and to be stored.
        batch.persist()
        try:
            width, n = self._range_width(batch), batch.count()
            if width:
                self._write_ranges(batch, batch_id, width, n, first)
        finally:
            batch.unpersist()

    def _write_ranges(self, batch: DataFrame, batch_id: int, width: float, n: int | None, first: bool) -> None:
        spark = batch.sparkSession
        ranged = batch.withColumn(RANGE, F.floor(numeric_order(batch, self.order[0]) / F.lit(width)).cast("long"))
        if n > ROWS_PER_TASK:
            # Writing into folders sorts a task's rows, so a task gets a part of the order, not a whole file.
            ranged = ranged.repartitionByRange(math.ceil(n / ROWS_PER_TASK), self.order[0])
        rows = self._store(ranged, "rows", batch_id, by_range=True)
        if n > ROWS_PER_TASK:
            rows = even_tasks(rows, n, *self.cell)
        span = rows.groupBy(*self.cell).agg(F.min(F.struct(*self.order)).alias("_begins"), F.max(F.struct(*self.order)).alias(_REACHED))
        earlier: dict[int, list[int]] = {}
        if not first:
            earlier = {r[RANGE]: self._earlier(spark, r[RANGE], batch_id) for r in rows.select(RANGE).distinct().collect()}
        old = every = self._known(spark, earlier)
        known, late_ranges, reread = None, [], Observation()
        if old is not None:
            before = old.select(*self.cell, F.col(_REACHED).alias("_before"))
            late = self._store(span.join(before, self.cell).where("_begins < _before").select(*self.cell), "late", batch_id)
            late_ranges = [r[RANGE] for r in late.select(RANGE).distinct().collect()]
            if late_ranges:
                folders = [f"{self.path}/rows/{RANGE}={r}" for r in late_ranges]
                stored = spark.read.schema(rows.schema).option("basePath", f"{self.path}/rows").parquet(*folders).where(F.col(BATCH) <= batch_id)
                stored = stored.observe(reread, F.count(F.lit(1)).alias("rows")).join(late, self.cell, "left_semi")
                rows, n = rows.join(late, self.cell, "left_anti").unionByName(stored), None
                span = rows.groupBy(*self.cell).agg(F.max(F.struct(*self.order)).alias(_REACHED))
                old = old.join(late, self.cell, "left_anti")
            known = old.join(span.select(*self.cell), self.cell, "left_semi").drop(_REACHED, _SINCE)
        output, state = self.step(rows.drop(BATCH), n, known)
        self._store(output, "out", batch_id)
        state = state.join(span.select(*self.cell, _REACHED), self.cell)
        if old is None:
            state = state.withColumn(_SINCE, F.lit(batch_id).cast("long"))
        else:
            state = state.join(old.select(*self.cell, _SINCE), self.cell, "left").withColumn(_SINCE, F.coalesce(_SINCE, F.lit(batch_id).cast("long")))
            full = [r for r, batches in earlier.items() if batches and len(batches) % FULL_STATE_EVERY == 0]
            if full:
                state = state.unionByName(every.where(F.col(RANGE).isin(full)).join(span.select(*self.cell), self.cell, "left_anti"))
        self._store(state, "state", batch_id, by_range=True)
        again = reread.get["rows"] if late_ranges else 0
        done = [F.lit(v).cast("long").alias(c) for c, v in (("late_ranges", len(late_ranges)), ("rows_read_again", again))]
        self._store(spark.range(1).select(*done), "batches", batch_id)

    def progress(self, spark: SparkSession) -> DataFrame:
        """One row per finished batch: how many ranges got late rows, and stored rows read again for them."""
        columns = "late_ranges long, rows_read_again long, batch_id long"
        path = f"{self.path}/batches"
        return spark.read.schema(columns).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], columns)

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """``(output, summaries)`` of all finished batches, without output that was replaced."""
        last, late = self.progress(spark).agg(F.max(BATCH), F.max("late_ranges")).first()
        if last is None:
            return self._empty(spark)
        output, state = (df.schema for df in self._empty(spark))
        cells = self._newest(spark.read.schema(self._stored(state)).parquet(f"{self.path}/state").where(F.col(BATCH) <= last))
        out = spark.read.schema(output.add(BATCH, "long")).parquet(f"{self.path}/out").where(F.col(BATCH) <= last)
        if late:
            out = out.join(cells.select(*self.cell, _SINCE), self.cell).where(F.col(BATCH) >= F.col(_SINCE)).drop(_SINCE)
        return out.drop(BATCH), cells.drop(_SINCE, _REACHED)

    def _empty(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        return self.step(spark.createDataFrame([], T.StructType([*self.schema, T.StructField(RANGE, T.LongType())])), 0, None)

    def _stored(self, state: T.StructType) -> T.StructType:
        reached = T.StructType([self.schema[c] for c in self.order])
        return T.StructType([*state, T.StructField(_REACHED, reached), T.StructField(_SINCE, T.LongType()), T.StructField(BATCH, T.LongType())])

    def _range_width(self, batch: DataFrame) -> float | None:
        """Width of a range, set by the first batch with rows: most of them lie this densely."""
        spark, path = batch.sparkSession, f"{self.path}/range"
        known = spark.read.schema("width double").parquet(path).first() if path_exists(spark, path) else None
        if known is None:
            lead = numeric_order(batch, self.order[0])
            n, ends = batch.agg(F.count(F.lit(1)), F.percentile_approx(lead, [0.05, 0.95])).first()
            if not n:
                return None
            width = max(1.0, (ends[1] - ends[0]) / (0.9 * n) * self.rows_per_range)
            spark.range(1).select(F.lit(float(width)).alias("width")).write.mode("overwrite").parquet(path)
            return width
        return known["width"]

    def _store(self, df: DataFrame, name: str, batch_id: int, by_range: bool = False) -> DataFrame:
        spark = df.sparkSession
        if not by_range:
            df.write.mode("overwrite").parquet(f"{self.path}/{name}/{BATCH}={batch_id}")
            return spark.read.schema(df.schema).parquet(f"{self.path}/{name}/{BATCH}={batch_id}")
        out = df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        # Few files per range; adaptive execution splits a range that holds far more than most.
        spread = out.hint("rebalance", RANGE) if name == "state" else out
        spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(RANGE, BATCH).parquet(f"{self.path}/{name}")
        return spark.read.schema(out.schema).parquet(f"{self.path}/{name}").where(F.col(BATCH) == batch_id)

    def _earlier(self, spark: SparkSession, range_: int, batch_id: int) -> list[int]:
        """Earlier batches that have changed the state of a range."""
        names = child_names(spark, f"{self.path}/state/{RANGE}={range_}")
        return sorted(b for b in (int(n.partition("=")[2]) for n in names if n.startswith(BATCH)) if b < batch_id)

    def _known(self, spark: SparkSession, versions: dict[int, list[int]]) -> DataFrame | None:
        """Newest summaries of all cells of the ranges, read from the last full state on."""
        since_full = {r: b[(len(b) - 1) // FULL_STATE_EVERY * FULL_STATE_EVERY :] for r, b in versions.items() if b}
        folders = [f"{self.path}/state/{RANGE}={r}/{BATCH}={b}" for r, found in since_full.items() for b in found]
        if not folders:
            return None
        schema = self._stored(self._empty(spark)[1].schema)
        return self._newest(spark.read.schema(schema).option("basePath", f"{self.path}/state").parquet(*folders))

    def _newest(self, changes: DataFrame) -> DataFrame:
        values = [c for c in changes.columns if c not in (*self.cell, BATCH)]
        picked = changes.groupBy(*self.cell).agg(F.max_by(F.struct(*values), BATCH).alias("_v"))
        return picked.select(*self.cell, *[F.col(f"_v.{c}").alias(c) for c in values])


@dataclass
class PrefixStream:
    """``keyed_prefix`` columns over a whole stream, kept up to date per micro-batch.

    The columns are those of ``keyed_prefix``: ``c_sum``, ``c_prev``, ``c_first`` and
    ``count``.  ``keep`` may name the rows that the result needs, judged from the row and its
    predecessor; rows whose predecessor isn't known yet (``count`` is 1) are always kept.
    """

    path: str
    schema: T.StructType
    keys: list[str]
    order: list[str]
    sums: list[str] = field(default_factory=list)
    lasts: list[str] = field(default_factory=list)
    firsts: list[str] = field(default_factory=list)
    count: str = "_n"
    keep: Column | None = None
    rows_per_range: int = ROWS_PER_RANGE
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS

    @property
    def stream(self) -> OrderedStream:
        return OrderedStream(self.path, self.schema, self.keys, self.order, self._step, self.rows_per_range)

    def start(self, stream: DataFrame, checkpoint: str, **trigger) -> StreamingQuery:
        return self.stream.start(stream, checkpoint, **trigger)

    def _continued(self, scanned: DataFrame) -> DataFrame:
        """Scanned rows that follow what the columns ``_cnt, _s_*, _l_*, _f_*`` sum up."""
        seen, n = F.col("_cnt").isNotNull(), F.col(self.count)
        new = {f"{c}_sum": added(F.col(f"_s_{c}"), F.col(f"{c}_sum")) for c in self.sums}
        new |= {f"{c}_prev": F.when(seen & (n == 1), F.col(f"_l_{c}")).otherwise(F.col(f"{c}_prev")) for c in self.lasts}
        new |= {f"{c}_first": F.when(seen, F.col(f"_f_{c}")).otherwise(F.col(f"{c}_first")) for c in self.firsts}
        new[self.count] = n + F.coalesce("_cnt", F.lit(0))
        return scanned.withColumns(new).drop("_cnt", *[f"_{k}_{c}" for k, cs in (("s", self.sums), ("l", self.lasts), ("f", self.firsts)) for c in cs])

    def _step(self, rows: DataFrame, n: int | None, old: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        cell = [*self.keys, RANGE]
        few = n is not None and n <= self.max_group_rows
        blocks = one_block(rows, cell, self.order, n) if few else assign_blocks(rows, cell, self.order, self.max_group_rows)
        scanned = keyed_prefix(blocks, sums=self.sums, lasts=self.lasts, firsts=self.firsts, count=self.count, keep_blocks=True)
        scanned = drop_blocks(scanned) if old is None else self._continued(drop_blocks(join_per_key(scanned, old)))
        if self.keep is not None:
            scanned = scanned.where((F.col(self.count) == 1) | F.coalesce(self.keep, F.lit(False)))
        place = F.struct(*self.order)
        new = rows.groupBy(*cell).agg(
            F.count(F.lit(1)).alias("_cnt"),
            *[F.sum(c).alias(f"_s_{c}") for c in self.sums],
            *[F.max_by(c, place).alias(f"_l_{c}") for c in self.lasts],
            *[F.min_by(c, place).alias(f"_f_{c}") for c in self.firsts],
        )
        if old is None:
            return scanned, new
        both, known = new.alias("n").join(old.alias("o"), cell, "left"), F.col("o._cnt").isNotNull()
        return scanned, both.select(
            *cell,
            (F.col("n._cnt") + F.coalesce("o._cnt", F.lit(0))).alias("_cnt"),
            *[added(F.col(f"o._s_{c}"), F.col(f"n._s_{c}")).alias(f"_s_{c}") for c in self.sums],
            *[F.col(f"n._l_{c}") for c in self.lasts],
            *[F.when(known, F.col(f"o._f_{c}")).otherwise(F.col(f"n._f_{c}")).alias(f"_f_{c}") for c in self.firsts],
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """The scanned rows of everything read so far."""
        rows, cells = self.stream.read(spark)
        n = rows.count()
        if n > ROWS_PER_TASK:
            rows = even_tasks(rows, n, *self.keys, RANGE)
        by_range = Window.partitionBy(*self.keys).orderBy(RANGE)
        before = by_range.rowsBetween(Window.unboundedPreceding, -1)
        carry = cells.select(
            *self.keys,
            RANGE,
            F.sum("_cnt").over(before).alias("_cnt"),
            *[F.sum(f"_s_{c}").over(before).alias(f"_s_{c}") for c in self.sums],
            *[F.lag(f"_l_{c}").over(by_range).alias(f"_l_{c}") for c in self.lasts],
            *[F.first(f"_f_{c}").over(before).alias(f"_f_{c}") for c in self.firsts],
        ).where("_cnt is not null")
        return self._continued(rows.join(carry, [*self.keys, RANGE], "left")).drop(RANGE)
