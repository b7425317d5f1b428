"""Running Structured Streaming queries into durable tables.

Three sink shapes cover the jobs:

- ``to_files``: append-mode file sink.  The sink's own commit log makes it exactly-once:
  after any number of stops and restarts on the same checkpoint, readers of the folder
  see every row once.
- ``to_batch_outputs``: several outputs per micro-batch (for example readings and a
  quarantine).  Each batch writes ``<output>/batch_id=<n>`` in overwrite mode, so a batch
  replayed after a failure replaces its own earlier attempt instead of adding to it.
- ``to_changelog``: update-mode results (running counts, open windows).  Each batch's
  changed rows are written under its batch id; ``latest`` keeps, per key, the row of the
  highest batch id, which is the continuously updated result table.

``run_until_idle`` starts a query, waits until the available input is processed and
stops it; with ``available_now`` the query ends by itself, and a later run on the same
checkpoint resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from thermoflow.sources.tables import path_exists

BATCH = "batch_id"


def _start(writer: DataStreamWriter, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_idle(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an available-now query to finish, or process what is available and stop."""
    if timeout_s is None:
        query.awaitTermination()
        return query
    if not query.awaitTermination(timeout_s):
        query.processAllAvailable()
        query.stop()
    return query


def to_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start an append-mode, exactly-once file sink at ``path``."""
    writer = stream.writeStream.format(fmt).option("path", path).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start(writer, checkpoint, available_now, processing_time)


def to_batch_outputs(
    stream: DataFrame,
    outputs: dict[str, Callable[[DataFrame], DataFrame]],
    path: str,
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a query writing each of ``outputs`` per micro-batch to ``path/<name>/batch_id=<n>``.

    Each function maps the micro-batch to one output; the batch is cached once and
    written to every output, so the source is read once.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        shared = len(outputs) > 1
        if shared:
            batch.persist()
        try:
            for name, make in outputs.items():
                make(batch).write.mode("overwrite").parquet(f"{path}/{name}/{BATCH}={batch_id}")
        finally:
            if shared:
                batch.unpersist()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    return _start(writer, checkpoint, available_now, processing_time)


def to_changelog(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start an update-mode query whose changed rows are written per batch under ``path``."""
    return to_batch_outputs(stream, {"changes": lambda b: b}, path, checkpoint, "update", available_now, processing_time)


def read_batch_output(spark: SparkSession, path: str, name: str, schema_of: DataFrame | None = None) -> DataFrame:
    """All batches of one output written by ``to_batch_outputs``, without the batch column.

    When no batch has been written yet the result is empty with the schema of
    ``schema_of``.  Output that can't be read raises.
    """
    if schema_of is not None and not path_exists(spark, f"{path}/{name}"):
        return spark.createDataFrame([], schema_of.schema)
    return spark.read.parquet(f"{path}/{name}").drop(BATCH)


def latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current result table of a changelog: per key, the row of the latest batch."""
    changes = spark.read.parquet(f"{path}/changes")
    values = [c for c in changes.columns if c not in keys and c != BATCH]
    picked = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
