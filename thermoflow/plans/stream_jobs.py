"""Jobs that run as Structured Streaming queries over landed tables.

Each job reads its table's folder as a file stream with a fixed schema, writes to a durable
sink, and returns what the sink holds.  A run processes everything landed so far and stops.
Pass ``run_dir`` to keep a job's output, state and progress in a folder of your own: the
next run on it reads new files only and returns the result over everything.  Without it
every run is a fresh one in the shared work folder.

Results don't depend on how the table is cut into files, nor on the order in which these
have landed.
"""

from __future__ import annotations

import time
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from thermoflow.functions.numbers import double_text
from thermoflow.operators import routing, text, windows
from thermoflow.operators.alerts import AFTER, BEFORE, RISING_MESSAGE, follow_rises, is_jump, joined_rises, jumps_from_previous, rising_records
from thermoflow.operators.rolling import reduce_from_scan, running_totals, sum_from_scan
from thermoflow.session import cut_lineage, new_run_dir
from thermoflow.sources.kafka import decode_values, parse_records, publish
from thermoflow.sources.lines import malformed_lines, parsed_readings, tag_lines
from thermoflow.sources.readings import event_time_readings, valid_readings
from thermoflow.sources.tables import path_exists, stream_table
from thermoflow.streaming.carried import RANGE, OrderedStream, PrefixStream
from thermoflow.streaming.closing import ClosingWindows
from thermoflow.streaming.runner import latest, read_batch_output, run_until_idle, to_batch_outputs, to_changelog, to_files

# Landed files per micro-batch.  Bounded batches keep a replayed batch, a cached batch
# and a hot key's rows of one batch to a known size however much has landed.
FILES_PER_TRIGGER = 1024
# Tighter for jobs whose state functions run in Python, where one key's rows of a
# micro-batch form one pandas frame.
PYTHON_STATE_FILES_PER_TRIGGER = 64

# A rise alerts after this many microseconds.
RISING_HOLD = 3_000_000

LINE_READING = ["line_no", "id", "ts_sec", "temperature"]
LINE_READING_DDL = "line_no long, id string, ts_sec long, temperature double"
READING = ["seq", "id", "ts_sec", "temperature"]
TOPIC_ORDER = ["rec_time", "topic_partition", "rec_offset"]


class Run:
    """Folders of a job: ``out`` for sinks and ``checkpoint`` for progress and state."""

    def __init__(self, spark: SparkSession, job: str, run_dir: str | None = None):
        self.root = run_dir.rstrip("/") if run_dir else new_run_dir(spark, job)
        self.out = f"{self.root}/out"
        self.checkpoint = f"{self.root}/checkpoint"


def _line_stream(spark: SparkSession, folder: str, trim_id: bool, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    return tag_lines(stream_table(spark, folder, "sensor_lines", files_per_trigger), trim_id=trim_id)


def _reading_stream(spark: SparkSession, folder: str) -> DataFrame:
    return valid_readings(stream_table(spark, folder, "sensor_readings", FILES_PER_TRIGGER)).select(*READING)


def _files(spark: SparkSession, stream: DataFrame, run: Run, partition_by: list[str] | None = None) -> DataFrame:
    run_until_idle(to_files(stream, run.out, run.checkpoint, partition_by))
    return spark.read.parquet(run.out)


# --- ingest and routing -------------------------------------------------------------


def ingest_lines(spark: SparkSession, folder: str, trim_id: bool, job: str, run_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Stream landed lines into a readings table and a quarantine of malformed lines."""
    run = Run(spark, job, run_dir)
    tagged = _line_stream(spark, folder, trim_id)
    outputs = {
        "readings": lambda b: parsed_readings(b, ["line_no"]),
        "quarantine": lambda b: malformed_lines(b, ["line_no"]),
    }
    run_until_idle(to_batch_outputs(tagged, outputs, run.out, run.checkpoint))
    empty = parsed_readings(tagged, ["line_no"])
    return (
        read_batch_output(spark, run.out, "readings", empty).select(*LINE_READING),
        read_batch_output(spark, run.out, "quarantine", malformed_lines(tagged, ["line_no"])),
    )


def ingest_reading_lines(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Landed lines to typed readings, all fields trimmed; malformed lines quarantined."""
    return ingest_lines(spark, folder, True, "ingest_reading_lines", run_dir)[0]


def ingest_raw_id_readings(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Landed lines to typed readings with the id untrimmed; malformed lines quarantined."""
    return ingest_lines(spark, folder, False, "ingest_raw_id_readings", run_dir)[0]


def freezing_split(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Stream parsed lines to ``main`` and ``freezing-alerts`` outputs plus a quarantine."""
    run = Run(spark, "freezing_split", run_dir)
    tagged = _line_stream(spark, folder, trim_id=False)

    def routed(b: DataFrame) -> DataFrame:
        return routing.freezing_split(parsed_readings(b, ["line_no"]))

    outputs = {
        "main": lambda b: routed(b).where(F.col("output") == "main").drop("output"),
        "freezing-alerts": lambda b: routed(b).where(F.col("output") == "freezing-alerts").drop("output"),
        "quarantine": lambda b: malformed_lines(b, ["line_no"]),
    }
    run_until_idle(to_batch_outputs(tagged, outputs, run.out, run.checkpoint))
    empty = parsed_readings(tagged, ["line_no"])
    main = read_batch_output(spark, run.out, "main", empty).withColumn("output", F.lit("main"))
    cold = read_batch_output(spark, run.out, "freezing-alerts", empty).withColumn("output", F.lit("freezing-alerts"))
    return main.unionByName(cold).select(*LINE_READING, "output")


def start_resumable_freezing_split(
    spark: SparkSession, folder: str, out: str, checkpoint: str, trigger: str | None = "30 seconds"
) -> StreamingQuery:
    """Long-running freezing split into ``out/output=main`` and ``out/output=freezing-alerts``.

    The file sink commits with every micro-batch (every ``trigger`` at most), and its
    log makes the folders exactly-once across stops and restarts on ``checkpoint``.
    With ``trigger=None`` the query processes what has landed and stops.
    """
    readings = parsed_readings(_line_stream(spark, folder, trim_id=False), ["line_no"])
    stream = routing.freezing_split(readings)
    return to_files(stream, out, checkpoint, ["output"], available_now=trigger is None, processing_time=trigger)


def resumable_freezing_split(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """The freezing split as a resumable job; returns both outputs as written."""
    run = Run(spark, "resumable_freezing_split", run_dir)
    run_until_idle(start_resumable_freezing_split(spark, folder, run.out, run.checkpoint, trigger=None))
    return spark.read.schema(f"{LINE_READING_DDL}, output string").parquet(run.out)


def kafka_read(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Every topic record from the earliest offset with its body decoded."""
    stream = decode_values(stream_table(spark, folder, "topic_records", FILES_PER_TRIGGER))
    return _files(spark, stream, Run(spark, "kafka_read", run_dir))


def kafka_reading_ingest(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Topic records to a readings table and a quarantine of bad records."""
    run = Run(spark, "kafka_reading_ingest", run_dir)
    records = stream_table(spark, folder, "topic_records", FILES_PER_TRIGGER)
    cols = ["topic_partition", "rec_offset", "id", "ts_sec", "temperature"]
    outputs = {
        "readings": lambda b: parse_records(b)[0].select(*cols),
        "quarantine": lambda b: parse_records(b)[1],
    }
    run_until_idle(to_batch_outputs(records, outputs, run.out, run.checkpoint))
    return read_batch_output(spark, run.out, "readings", parse_records(records)[0].select(*cols))


# --- keyed state ---------------------------------------------------------------------


def _prefix(run: Run, stream: DataFrame, keys: list[str], order: list[str], **scans) -> DataFrame:
    """Run an ordered scan to idle and return the scanned rows of everything landed so far."""
    scan = PrefixStream(run.out, stream.schema, keys, order, **scans)
    run_until_idle(scan.start(stream, run.checkpoint))
    return scan.read(stream.sparkSession)


def _jumps(run: Run, stream: DataFrame, keep: list[str], order: list[str], initial: float | None) -> DataFrame:
    may_alert = is_jump(F.col("temperature"), F.col("temperature_prev"))
    scanned = _prefix(run, stream, ["id"], order, lasts=["temperature"], keep=may_alert)
    return jumps_from_previous(scanned, initial=initial).select(*keep, "previous_temperature", "temperature")


def jump_alert(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Jump alerts over the line stream, per-sensor state kept across micro-batches."""
    readings = parsed_readings(_line_stream(spark, folder, trim_id=False), ["line_no"])
    return _jumps(Run(spark, "jump_alert", run_dir), readings, ["line_no", "id"], ["line_no"], None)


def jump_alert_zero_seed(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Jump alerts over the line stream with the first reading compared with 0.0."""
    readings = parsed_readings(_line_stream(spark, folder, trim_id=False), ["line_no"])
    return _jumps(Run(spark, "jump_alert_zero_seed", run_dir), readings, ["line_no", "id"], ["line_no"], 0.0)


def kafka_jump_alert(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Jump alerts over the topic, ordered by create time, partition and offset."""
    readings, _ = parse_records(stream_table(spark, folder, "topic_records", FILES_PER_TRIGGER))
    return _jumps(Run(spark, "kafka_jump_alert", run_dir), readings, ["topic_partition", "rec_offset", "id"], TOPIC_ORDER, None)


def _alert_messages(scanned: DataFrame) -> DataFrame:
    """Zero, one or two messages per reading that carries its sensor's previous temperature."""
    now, before = F.col("temperature"), F.col("temperature_prev")

    def message(kind: str, middle: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.concat_ws(", ", "id", middle, double_text(now)).alias("rec_value"))

    freezing = F.when(routing.below(now, routing.FREEZING_THRESHOLD), message("freezing-alerts", F.col("ts_sec").cast("string")))
    both = F.array_compact(F.array(freezing, F.when(is_jump(now, before), message("jump", double_text(before)))))
    return scanned.select("topic_partition", "rec_offset", F.inline(both))


PUBLISHED = "topic_partition int, rec_offset long, kind string, withdrawn boolean, key binary, value binary, topic string"


def valid_alerts(published: DataFrame) -> DataFrame:
    """The alerts of an alert topic that hold: published more often than withdrawn."""
    balance = F.sum(F.when(F.col("withdrawn"), -1).otherwise(1))
    counted = published.groupBy("topic_partition", "rec_offset", "kind", F.col("value").cast("string").alias("rec_value")).agg(balance.alias("n"))
    return counted.where("n > 0").drop("n")


def topic_alerts_publish(spark: SparkSession, folder: str, run_dir: str | None = None, brokers: str | None = None) -> DataFrame:
    """Publish a message for every freezing reading and every temperature jump of the topic.

    The alert topic is the folder ``alerts`` of the run; with ``brokers`` its messages also go
    to the broker's topic ``alerts``, each at least once.  Malformed records go to ``quarantine``.

    A resumed run publishes what is not there yet.  Records that land late can change the
    previous temperature of a reading and so its jump alert: the outdated message is then
    published again with ``withdrawn`` set, followed by the right one.  ``valid_alerts`` gives
    the messages that hold, which are those of one pass over all records.
    """
    run = Run(spark, "topic_alerts_publish", run_dir)
    records = stream_table(spark, folder, "topic_records", FILES_PER_TRIGGER)
    readings, malformed = parse_records(records)
    run_until_idle(to_files(malformed, f"{run.root}/quarantine", f"{run.root}/quarantine-checkpoint"))
    now = F.col("temperature")
    may_alert = is_jump(now, F.col("temperature_prev")) | routing.below(now, routing.FREEZING_THRESHOLD)
    alerts = _alert_messages(_prefix(run, readings, ["id"], TOPIC_ORDER, lasts=["temperature"], keep=may_alert))

    topic = f"{run.root}/alerts"
    message = ["topic_partition", "rec_offset", "kind", "rec_value"]
    if path_exists(spark, topic):
        there = valid_alerts(spark.read.schema(PUBLISHED).parquet(topic))
        new = alerts.join(there, message, "left_anti").withColumn("withdrawn", F.lit(False))
        outdated = there.join(alerts, message, "left_anti").withColumn("withdrawn", F.lit(True))
        changes = cut_lineage(outdated.unionByName(new), "alerts")
    else:
        changes = alerts.withColumn("withdrawn", F.lit(False))
    publish(changes, "alerts", folder=topic)
    if brokers:
        sent = spark.readStream.schema(PUBLISHED).parquet(topic).withColumn("rec_value", withdrawal_text(F.col("value").cast("string"), F.col("withdrawn")))
        run_until_idle(publish(sent, "alerts", brokers=brokers, checkpoint=f"{run.root}/broker-checkpoint"))
    return alerts


def withdrawal_text(message: Column, withdrawn: Column) -> Column:
    """The message as sent to a broker, where ``withdrawn: `` marks one that no longer holds."""
    return F.when(withdrawn, F.concat(F.lit("withdrawn: "), message)).otherwise(message)


def rolling_temperature_sum(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Running sum per sensor after every reading, state kept across micro-batches."""
    run = Run(spark, "rolling_temperature_sum", run_dir)
    scanned = _prefix(run, _reading_stream(spark, folder), ["id"], ["seq"], sums=["temperature"], firsts=["ts_sec"])
    return sum_from_scan(scanned).select(*READING)


def rolling_reduce(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Per-sensor rolling reduce, state kept across micro-batches."""
    scanned = _prefix(Run(spark, "rolling_reduce", run_dir), _reading_stream(spark, folder), ["id"], ["seq"], firsts=["ts_sec"])
    return reduce_from_scan(scanned).select(*READING)


def stream_word_count(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Running count per word at each occurrence over the line stream."""
    lines = stream_table(spark, folder, "word_lines", FILES_PER_TRIGGER)
    words = text.line_tokens(lines).where(F.length("token") > 0).withColumnRenamed("token", "word").select("line_no", "token_pos", "word")
    counted = _prefix(Run(spark, "stream_word_count", run_dir), words, ["word"], ["line_no", "token_pos"], count="count")
    return counted.select("line_no", "token_pos", "word", "count")


def _rising_stream(run: Run) -> OrderedStream:
    now = F.unix_micros("arrived_at")

    def step(rows: DataFrame, n: int | None, known: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        records = rising_records(rows, now, now, "id", ["line_no"], "temperature", F.col(RANGE))
        if known is not None:
            records = records.unionByName(known.withColumnRenamed(RANGE, "_blk").withColumn("_turn", F.lit(BEFORE)), allowMissingColumns=True)
        followed = follow_rises(records, ["line_no"], RISING_HOLD, whole=False).withColumnRenamed("_blk", RANGE)
        if n != 0:
            # Stored once: both results come from it.
            followed = cut_lineage(followed, "rising_alert")
        left = F.coalesce(F.col("_turn") == AFTER, F.lit(False))
        return followed.where(~left), followed.where(left).select("id", RANGE, "_value", "_arm", "_exit")

    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("line_no", T.LongType()), T.StructField("temperature", T.DoubleType()), T.StructField("arrived_at", T.TimestampType())])
    return OrderedStream(run.out, schema, ["id"], ["line_no"], step)


def start_rising_alert(
    spark: SparkSession, folder: str, run_dir: str, trigger: str | None = "5 seconds", files_per_trigger: int = FILES_PER_TRIGGER
) -> StreamingQuery:
    """Long-running rising alert on the arrival clock; read it with ``rising_alert_output``.

    Each micro-batch follows the last temperature and pending deadline of its sensors.  Progress
    is saved with every micro-batch, every ``trigger`` at most if ``files_per_trigger`` files take
    less than that; ``trigger=None`` runs to idle.
    """
    run = Run(spark, "rising_alert", run_dir)
    lines = _line_stream(spark, folder, trim_id=False, files_per_trigger=files_per_trigger)
    readings = parsed_readings(lines, ["line_no", "arrived_at"]).select("id", "line_no", "temperature", "arrived_at")
    return _rising_stream(run).start(readings, run.checkpoint, available_now=trigger is None, processing_time=trigger)


def rising_alert_output(spark: SparkSession, run_dir: str) -> DataFrame:
    """Alerts of a rising-alert run as if its input ended now: deadlines still pending fire."""
    followed, left = _rising_stream(Run(spark, "rising_alert", run_dir)).read(spark)
    shrunk = followed.unionByName(left.withColumn("_turn", F.lit(AFTER)), allowMissingColumns=True).withColumnRenamed(RANGE, "_blk")
    fired = joined_rises(shrunk, ["line_no"], RISING_HOLD)
    return fired.select("id", F.timestamp_micros("fire_at").alias("fire_at"), F.concat("id", F.lit(RISING_MESSAGE)).alias("message"))


def rising_alert(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Rising alerts on the recorded arrival clock, state and deadlines kept per batch."""
    run = Run(spark, "rising_alert", run_dir)
    run_until_idle(start_rising_alert(spark, folder, run.root, trigger=None))
    return rising_alert_output(spark, run.root)


# --- continuously updated tables -----------------------------------------------------


def sensor_running_totals(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Per-sensor first timestamp and temperature total, updated per micro-batch."""
    run = Run(spark, "sensor_running_totals", run_dir)
    run_until_idle(to_changelog(running_totals(_reading_stream(spark, folder)), run.out, run.checkpoint))
    return latest(spark, run.out, ["id"]).select("id", "ts_sec", "temperature_sum")


def word_count_latest(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Count per non-empty word, updated per micro-batch."""
    run = Run(spark, "word_count_latest", run_dir)
    counts = text.word_count(stream_table(spark, folder, "word_lines", FILES_PER_TRIGGER).select("value"), keep_empty=False)
    run_until_idle(to_changelog(counts, run.out, run.checkpoint))
    return latest(spark, run.out, ["word"]).select("word", "count")


def kafka_window_min(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """10-second minimum per sensor over the topic; nothing is dropped as late.

    Records of one sensor interleave across partitions in no fixed order, so no
    watermark can close a window.  Instead of keeping every window open in the state
    store, each micro-batch writes its own partial minimums per (sensor, window), and
    the result merges the partials: no state grows with the stream, and a replayed batch
    rewrites its own partials.
    """
    run = Run(spark, "kafka_window_min", run_dir)
    readings, _ = parse_records(stream_table(spark, folder, "topic_records", FILES_PER_TRIGGER))
    timed = event_time_readings(readings)
    partials = {"partials": lambda b: windows.window_min(b, "10 seconds")}
    run_until_idle(to_batch_outputs(timed, partials, run.out, run.checkpoint))
    written = read_batch_output(spark, run.out, "partials", windows.window_min(timed, "10 seconds"))
    return windows.merge_window_mins(written)


def arrival_window_min(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """10-second arrival-time minimum per sensor from the line stream.

    No reading is late on this clock, in whatever order files land, so no watermark may
    close a window: batches write partial minimums, which are merged when read.
    """
    run = Run(spark, "arrival_window_min", run_dir)
    tagged = tag_lines(stream_table(spark, folder, "sensor_lines", FILES_PER_TRIGGER), trim_id=False, need_timestamp=False)
    readings = parsed_readings(tagged, ["arrived_at"])

    def partial(df: DataFrame) -> DataFrame:
        return windows.window_min(df, "10 seconds", time_col="arrived_at")

    run_until_idle(to_batch_outputs(readings, {"partials": partial}, run.out, run.checkpoint))
    written = read_batch_output(spark, run.out, "partials", partial(readings))
    return windows.merge_window_mins(written).select("id", "window_start", "window_end", "min_temperature")


# --- event-time windows with late data ----------------------------------------------


def start_closing_windows(
    spark: SparkSession, folder: str, run_dir: str, size: str, slide: str | None, delay: int, trigger: str | None = "5 seconds"
) -> tuple[ClosingWindows, StreamingQuery]:
    """Long-running window minimum over the line stream; closed windows are written as it runs.

    The parsed readings are the second output.  ``trigger=None`` runs to idle.
    """
    run = Run(spark, "closing_windows", run_dir)
    windows_of = ClosingWindows(run.out, size, slide, delay)
    readings = parsed_readings(_line_stream(spark, folder, trim_id=False), ["line_no"])
    return windows_of, windows_of.start(readings, run.checkpoint, available_now=trigger is None, processing_time=trigger)


def _late_dropping_min(run: Run, spark: SparkSession, folder: str, size: str, slide: str | None, delay: int) -> DataFrame:
    found, query = start_closing_windows(spark, folder, run.root, size, slide, delay, trigger=None)
    run_until_idle(query)
    return found.all(spark)


def tumbling_min_ascending(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """10-second event-time minimum with no disorder allowed; late readings dropped."""
    return _late_dropping_min(Run(spark, "tumbling_min_ascending", run_dir), spark, folder, "10 seconds", None, 0)


def tumbling_min_periodic(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """5-second event-time minimum with a 1-second watermark delay; late readings dropped."""
    return _late_dropping_min(Run(spark, "tumbling_min_periodic", run_dir), spark, folder, "5 seconds", None, 1)


def sliding_min_bounded(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """15-second windows every 5 seconds, 1 second of disorder allowed; late pairs dropped."""
    return _late_dropping_min(Run(spark, "sliding_min_bounded", run_dir), spark, folder, "15 seconds", "5 seconds", 1)


def start_window_min(
    spark: SparkSession, folder: str, out: str, checkpoint: str, size: str, slide: str | None, delay: str,
    trigger: str | None = "5 seconds",
) -> StreamingQuery:
    """Live event-time window minimum over the line stream, each window emitted once when closed."""
    readings = event_time_readings(parsed_readings(_line_stream(spark, folder, trim_id=False), ["line_no"]))
    mins = windows.stream_window_min(readings, size, slide, delay)
    return to_files(mins, out, checkpoint, available_now=trigger is None, processing_time=trigger)


# --- the processing machine's own clock ---------------------------------------------


def live_arrival_window_min(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Minimum per sensor per 10 seconds of the processing clock, stamped as rows are read."""
    run = Run(spark, "live_arrival_window_min", run_dir)
    tagged = tag_lines(stream_table(spark, folder, "sensor_lines", FILES_PER_TRIGGER), trim_id=False, need_timestamp=False)
    readings = parsed_readings(tagged, []).withColumn("ingest_time", F.current_timestamp())
    mins = windows.window_min(readings.withWatermark("ingest_time", "0 seconds"), "10 seconds", time_col="ingest_time")
    run_until_idle(to_changelog(mins, run.out, run.checkpoint))
    return latest(spark, run.out, ["id", "window_start"]).select("id", "window_start", "window_end", "min_temperature")


def _live_rising(hold_ms: int):
    def handle(key, chunks, state: GroupState):
        fired = []
        if state.hasTimedOut:
            last, deadline = state.get
            fired.append(int(deadline))
            state.update((float(last), -1))
        else:
            rows = pd.concat(list(chunks), ignore_index=True).sort_values("line_no", kind="stable")
            last, deadline = state.get if state.exists else (0.0, -1)
            now = state.getCurrentProcessingTimeMs()
            if 0 <= deadline <= now:
                fired.append(int(deadline))
                deadline = -1
            for t in rows["temperature"].to_numpy(dtype=float):
                comparable = not (t != t or last != last)
                if last == 0.0 or (comparable and t <= last):
                    deadline = -1
                elif comparable and t > last and deadline < 0:
                    deadline = now + hold_ms
                last = float(t)
            state.update((last, int(deadline)))
            if deadline >= 0:
                state.setTimeoutDuration(max(1, int(deadline - now)))
        yield pd.DataFrame({"id": [key[0]] * len(fired), "fire_at": pd.Series(fired, dtype="int64")})

    return handle


def _wait_until_settled(query: StreamingQuery, hold_s: float) -> None:
    """Wait until all input is read and every deadline armed by it has fired.

    That is so once a batch without input has started ``hold_s`` after the last batch with
    input: it has found nothing more to read and has fired all deadlines before its start.
    A failed or stopped query raises.
    """
    last_input, began = None, lambda p: datetime.fromisoformat(p["timestamp"].replace("Z", "+00:00")).timestamp()
    while True:
        if not query.isActive:
            raise query.exception() or RuntimeError("the query was stopped before it had read all of its input")
        for p in query.recentProgress:
            if p["numInputRows"]:
                last_input = max(last_input or 0.0, began(p))
        newest = query.lastProgress
        if newest and not newest["numInputRows"] and began(newest) >= (last_input or 0.0) + hold_s and not query.status["isDataAvailable"]:
            return
        time.sleep(0.2)


def live_rising_alert(spark: SparkSession, folder: str, run_dir: str | None = None, hold_s: float = 3.0, files_per_trigger: int = PYTHON_STATE_FILES_PER_TRIGGER) -> DataFrame:
    """Rising alert with a timer of ``hold_s`` seconds on the processing clock.

    Runs with a 1-second trigger until everything landed is processed and all deadlines have
    fired, however long that takes, and stops (a processing-clock query never ends by
    itself).  Returns the alerts written.
    """
    run = Run(spark, "live_rising_alert", run_dir)
    lines = _line_stream(spark, folder, trim_id=False, files_per_trigger=files_per_trigger)
    readings = parsed_readings(lines, ["line_no"])
    out = readings.groupBy("id").applyInPandasWithState(
        _live_rising(int(hold_s * 1000)), "id string, fire_at long", "last double, deadline long", "append", GroupStateTimeout.ProcessingTimeTimeout
    )
    query = to_files(out, run.out, run.checkpoint, available_now=False, processing_time="1 second")
    try:
        _wait_until_settled(query, hold_s)
    finally:
        query.stop()
    fired = spark.read.parquet(run.out)
    return fired.select(
        "id", F.timestamp_millis("fire_at").alias("fire_at"), F.concat(F.col("id"), F.lit(RISING_MESSAGE)).alias("message")
    )
