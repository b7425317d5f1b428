"""Streams cut into several micro-batches equal the batch results; restarts lose and repeat nothing."""

import os
import tempfile
import time
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, spark_rows
from thermoflow.operators import alerts, rolling, routing, text
from thermoflow.operators.ordered import join_per_key, keyed_prefix
from thermoflow.plans import line_jobs, readings_jobs, stream_jobs, text_jobs, topic_jobs
from thermoflow.sources.lines import parsed_readings, tag_lines
from thermoflow.sources.readings import valid_readings
from thermoflow.sources.tables import read_table, stream_table
from thermoflow.streaming import folds
from thermoflow.streaming.carried import PrefixStream
from thermoflow.streaming.runner import latest, read_batch_output, run_until_idle, to_changelog, to_files


def _land(src_folder, table, order, dest, parts, upto=None):
    """Copy a table into ``dest/<table>.parquet/`` as ``parts`` files in ``order``."""
    data = pq.read_table(f"{src_folder}/{table}.parquet").sort_by(order)
    os.makedirs(f"{dest}/{table}.parquet", exist_ok=True)
    n = data.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    for i in range(parts if upto is None else upto):
        pq.write_table(data.slice(bounds[i], bounds[i + 1] - bounds[i]), f"{dest}/{table}.parquet/part-{i:03d}.parquet")
        t = time.time() + i
        os.utime(f"{dest}/{table}.parquet/part-{i:03d}.parquet", (t, t))
    return data


def _rows(df, cols):
    return sorted(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.select(*cols).collect())


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_keyed_folds_over_micro_batches_equal_batch(spark, sf001, scratch):
    _land(sf001, "sensor_readings", "seq", scratch, parts=3)
    stream = valid_readings(stream_table(spark, scratch, "sensor_readings", max_files_per_trigger=1)).select(
        "seq", "id", "ts_sec", "temperature"
    )
    batch = valid_readings(read_table(spark, sf001, "sensor_readings")).select("seq", "id", "ts_sec", "temperature")

    jumps = folds.keyed_fold(stream, ["id"], ["seq"], folds.jump_fold(["seq", "id"]), "seq long, id string, previous_temperature double, temperature double", "last double")
    q = to_files(jumps, f"{scratch}/jumps", f"{scratch}/ck-jumps")
    run_until_idle(q)
    assert len(q.recentProgress) >= 3
    cols = ["seq", "id", "previous_temperature", "temperature"]
    assert _rows(spark.read.parquet(f"{scratch}/jumps"), cols) == _rows(alerts.jump_alerts(batch), cols)

    sums = folds.keyed_fold(stream, ["id"], ["seq"], folds.rolling_sum_fold(["seq", "id"]), "seq long, id string, ts_sec long, temperature double", "first_ts long, total double")
    run_until_idle(to_files(sums, f"{scratch}/sums", f"{scratch}/ck-sums"))
    got = {r.seq: (r.ts_sec, r.temperature) for r in spark.read.parquet(f"{scratch}/sums").collect()}
    want = {r.seq: (r.ts_sec, r.temperature) for r in rolling.rolling_sum(batch).collect()}
    assert got.keys() == want.keys()
    for k, (ts, v) in want.items():
        assert got[k][0] == ts
        assert (v != v and got[k][1] != got[k][1]) or abs(got[k][1] - v) <= 1e-9 * max(1.0, abs(v))


def test_rising_fold_over_micro_batches_equals_batch(spark, sf001, scratch):
    _land(sf001, "sensor_lines", "line_no", scratch, parts=3)
    lines = stream_table(spark, scratch, "sensor_lines", max_files_per_trigger=1)
    readings = parsed_readings(tag_lines(lines, trim_id=False), ["line_no", "arrived_at"]).withColumn("_clock", F.unix_micros("arrived_at"))
    out = folds.keyed_fold(readings, ["id"], ["line_no"], folds.rising_fold("_clock", 3_000_000), "id string, fire_at long", "last double, deadline long")
    ck = f"{scratch}/ck"
    run_until_idle(to_files(out, f"{scratch}/out", ck))
    pending = spark.read.format("statestore").load(ck).where("value.groupState.deadline >= 0").select(
        F.col("key.id").alias("id"), F.col("value.groupState.deadline").alias("fire_at")
    )
    got = _rows(spark.read.parquet(f"{scratch}/out").unionByName(pending), ["id", "fire_at"])
    raw = parsed_readings(tag_lines(read_table(spark, sf001, "sensor_lines"), trim_id=False), ["line_no", "arrived_at"])
    want = _rows(alerts.rising_alerts_arrival_clock(raw, order=["line_no"]).select("id", F.unix_micros("fire_at").alias("fire_at")), ["id", "fire_at"])
    assert got == want


def _plain_rising(rows, hold):
    """Plain-Python model of the rising alert: rows are (id, clock, temperature) in order."""
    state, fired = {}, []
    for ident, now, t in rows:
        last, d = state.get(ident, (0.0, None))
        if d is not None and d <= now:
            fired.append((ident, d))
            d = None
        comparable = not (t != t or last != last)
        if last == 0.0 or (comparable and t <= last):
            d = None
        elif comparable and t > last and d is None:
            d = now + hold
        state[ident] = (t, d)
    fired += [(i, d) for i, (_, d) in state.items() if d is not None]
    return sorted(fired)


def test_rising_alert_matches_plain_model(spark, sf001):
    raw = parsed_readings(tag_lines(read_table(spark, sf001, "sensor_lines"), trim_id=False), ["line_no", "arrived_at"])
    rows = [(r.id, r.c, r.temperature) for r in raw.select("id", F.unix_micros("arrived_at").alias("c"), "temperature", "line_no").orderBy("line_no").collect()]
    got = _rows(alerts.rising_alerts_arrival_clock(raw, order=["line_no"]).select("id", F.unix_micros("fire_at").alias("f")), ["id", "f"])
    assert got == _plain_rising(rows, 3_000_000)


def test_event_clock_rising_alert_matches_plain_model(spark, sf001):
    df = valid_readings(read_table(spark, sf001, "sensor_readings")).where("ts_sec < 100000000000")
    ordered = df.select("seq", "id", "ts_sec", "temperature").orderBy("seq").collect()
    state, fired, clock = {}, [], None
    for r in ordered:
        clock = r.ts_sec if clock is None else max(clock, r.ts_sec)
        for ident, (last, d) in list(state.items()):
            if d is not None and d <= clock:
                fired.append((ident, d))
                state[ident] = (last, None)
        last, d = state.get(r.id, (0.0, None))
        t = r.temperature
        comparable = not (t != t or last != last)
        if last == 0.0 or (comparable and t <= last):
            d = None
        elif comparable and t > last and d is None:
            d = r.ts_sec + 3
        state[r.id] = (t, d)
    fired += [(i, d) for i, (_, d) in state.items() if d is not None]
    got = _rows(alerts.rising_alerts_event_clock(df).select("id", F.unix_seconds("fire_at").alias("f")), ["id", "f"])
    assert got == sorted(fired)


def test_resumable_split_restarts_without_loss_or_repeat(spark, sf001, scratch):
    _land(sf001, "sensor_lines", "line_no", scratch, parts=3, upto=2)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    run_until_idle(stream_jobs.start_resumable_freezing_split(spark, scratch, out, ck, trigger=None))
    first = spark.read.parquet(out).count()
    # A restart with nothing new adds nothing.
    run_until_idle(stream_jobs.start_resumable_freezing_split(spark, scratch, out, ck, trigger=None))
    assert spark.read.parquet(out).count() == first
    data = pq.read_table(f"{sf001}/sensor_lines.parquet").sort_by("line_no")
    n = data.num_rows
    pq.write_table(data.slice(2 * n // 3, n - 2 * n // 3), f"{scratch}/sensor_lines.parquet/part-002.parquet")
    run_until_idle(stream_jobs.start_resumable_freezing_split(spark, scratch, out, ck, trigger=None))
    got = _rows(spark.read.parquet(out), ["line_no", "output"])
    raw = parsed_readings(tag_lines(read_table(spark, sf001, "sensor_lines"), trim_id=False), ["line_no"])
    want = _rows(routing.freezing_split(raw), ["line_no", "output"])
    assert got == want and len(got) > first


def test_word_count_changelog_over_micro_batches(spark, sf001, scratch):
    _land(sf001, "word_lines", "line_no", scratch, parts=4)
    counts = text.word_count(stream_table(spark, scratch, "word_lines", max_files_per_trigger=1).select("value"), keep_empty=False)
    run_until_idle(to_changelog(counts, f"{scratch}/out", f"{scratch}/ck"))
    got = _rows(latest(spark, f"{scratch}/out", ["word"]), ["word", "count"])
    want = _rows(text.word_count(read_table(spark, sf001, "word_lines").select("value"), keep_empty=False), ["word", "count"])
    assert got == want


def test_stream_jobs_equal_batch_jobs(spark, sf001):
    pairs = [
        (stream_jobs.ingest_reading_lines, line_jobs.ingest_reading_lines),
        (stream_jobs.freezing_split, line_jobs.freezing_split),
        (stream_jobs.jump_alert_zero_seed, line_jobs.jump_alert_zero_seed),
        (stream_jobs.rising_alert, line_jobs.rising_alert),
        (stream_jobs.rolling_reduce, readings_jobs.rolling_reduce),
        (stream_jobs.sensor_running_totals, readings_jobs.sensor_running_totals),
        (stream_jobs.kafka_jump_alert, topic_jobs.kafka_jump_alert),
        (stream_jobs.kafka_window_min, topic_jobs.kafka_window_min),
        (stream_jobs.arrival_window_min, line_jobs.arrival_window_min),
        (stream_jobs.stream_word_count, text_jobs.stream_word_count),
        (stream_jobs.kafka_read, topic_jobs.kafka_read),
        (stream_jobs.jump_alert, line_jobs.jump_alert),
        (stream_jobs.ingest_raw_id_readings, line_jobs.ingest_raw_id_readings),
        (stream_jobs.resumable_freezing_split, line_jobs.freezing_split),
        (stream_jobs.rolling_temperature_sum, readings_jobs.rolling_temperature_sum),
        (stream_jobs.word_count_latest, text_jobs.word_count_latest),
        (stream_jobs.kafka_reading_ingest, topic_jobs.kafka_reading_ingest),
        (stream_jobs.tumbling_min_ascending, line_jobs.tumbling_min_ascending),
        (stream_jobs.tumbling_min_periodic, line_jobs.tumbling_min_periodic),
        (stream_jobs.sliding_min_bounded, line_jobs.sliding_min_bounded),
    ]
    for live, batch in pairs:
        b = batch(spark, sf001)
        a = live(spark, sf001).select(*b.columns)
        assert_same_rows(spark_rows(a), spark_rows(b))


@pytest.mark.parametrize("rows_per_range, landing", [(1_000_000, (0, 1, 2, 3)), (3000, (0, 1, 2, 3)), (3000, (3, 0, 2, 1)), (300, (2, 3, 1, 0))])
def test_prefix_stream_equals_batch(spark, sf001, scratch, rows_per_range, landing):
    _land(sf001, "sensor_readings", "seq", scratch, parts=4)
    for landed, part in enumerate(landing):
        os.utime(f"{scratch}/sensor_readings.parquet/part-{part:03d}.parquet", (1_700_000_000 + landed,) * 2)
    columns = ["seq", "id", "ts_sec", "temperature"]
    stream = valid_readings(stream_table(spark, scratch, "sensor_readings", max_files_per_trigger=1)).select(*columns)
    scans = {"sums": ["temperature"], "lasts": ["temperature"], "firsts": ["ts_sec"], "count": "n"}
    scan = PrefixStream(f"{scratch}/carried", stream.schema, ["id"], ["seq"], rows_per_range=rows_per_range, max_group_rows=300, **scans)
    q = scan.start(stream, f"{scratch}/ck")
    run_until_idle(q)
    assert len(q.recentProgress) >= 4
    batch = valid_readings(read_table(spark, sf001, "sensor_readings")).select(*columns)
    want = keyed_prefix(batch, ["id"], ["seq"], **scans)
    assert_same_rows(spark_rows(scan.read(spark).select(*want.columns)), spark_rows(want))


def test_late_rows_have_only_their_own_range_read_again(spark, scratch):
    """Two rows in each of many batches come late; what is read for them doesn't grow with the table."""
    rows = lambda numbers: spark.createDataFrame([(n, f"k{n % 3}", float(n)) for n in numbers], "seq long, id string, v double")
    scan = PrefixStream(f"{scratch}/carried", rows([]).schema, ["id"], ["seq"], sums=["v"], lasts=["v"], rows_per_range=100)
    held_back = {200 * b + 50 for b in range(8)} | {200 * b + 51 for b in range(8)}
    for b in range(8):
        late = [200 * (b - 1) + 50, 200 * (b - 1) + 51] if b else []
        scan.stream.write_batch(rows([n for n in range(200 * b, 200 * b + 200) if n not in held_back] + late), b)
    again = [r.rows_read_again for r in scan.stream.progress(spark).orderBy("batch_id").collect()]
    assert again[0] == 0 and min(again[1:]) > 0 and max(again) <= 250
    # A replayed batch changes nothing.
    scan.stream.write_batch(rows([n for n in range(1400, 1600) if n not in held_back] + [1250, 1251]), 7)
    everything = rows([n for n in range(1600) if n not in (1450, 1451)])
    got = scan.read(spark).select("seq", "v_sum", "v_prev", "_n")
    want = keyed_prefix(everything, ["id"], ["seq"], sums=["v"], lasts=["v"], count="_n").select(*got.columns)
    assert _rows(got, got.columns) == _rows(want, got.columns)


def test_timer_processor_follows_its_rules(spark, sf0001):
    from thermoflow.streaming.timers import rising_with_timers

    got = _rows(rising_with_timers(spark, sf0001).select("id", F.unix_seconds("fire_at").alias("f")), ["id", "f"])
    df = valid_readings(read_table(spark, sf0001, "sensor_readings")).where("ts_sec < 100000000000")
    rows = df.select("seq", "id", "ts_sec", "temperature").orderBy("seq").collect()
    # One micro-batch: each sensor's readings fire passed deadlines on its own clock;
    # pending deadlines fire once the watermark (largest event time) reaches them.
    state, fired = {}, []
    for r in rows:
        last, d = state.get(r.id, (0.0, None))
        if d is not None and d <= r.ts_sec:
            fired.append((r.id, d))
            d = None
        t = r.temperature
        comparable = not (t != t or last != last)
        if last == 0.0 or (comparable and t <= last):
            d = None
        elif comparable and t > last and d is None:
            d = r.ts_sec + 3
        state[r.id] = (t, d)
    watermark = max(r.ts_sec for r in rows)
    fired += [(i, d) for i, (_, d) in state.items() if d is not None and d <= watermark]
    assert got == sorted(fired)


def test_topic_window_partials_over_micro_batches(spark, sf001, scratch):
    from thermoflow.operators import windows
    from thermoflow.sources.kafka import parse_records
    from thermoflow.sources.readings import event_time_readings
    from thermoflow.streaming.runner import to_batch_outputs

    _land(sf001, "topic_records", "rec_time", scratch, parts=3)
    readings, _ = parse_records(stream_table(spark, scratch, "topic_records", max_files_per_trigger=1))
    timed = event_time_readings(readings)
    q = to_batch_outputs(timed, {"partials": lambda b: windows.window_min(b, "10 seconds")}, f"{scratch}/out", f"{scratch}/ck")
    run_until_idle(q)
    assert len(q.recentProgress) >= 3
    got = windows.merge_window_mins(read_batch_output(spark, f"{scratch}/out", "partials"))
    batch, _ = parse_records(read_table(spark, sf001, "topic_records"))
    want = windows.window_min(event_time_readings(batch), "10 seconds")
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want))


def test_alert_topic_is_right_after_late_records_and_stops(spark, sf0001, scratch):
    """Every second record lands late; a run was stopped before its first message."""
    topic = f"{scratch}/run/alerts"
    os.makedirs(topic)
    table = pq.read_table(f"{sf0001}/topic_records.parquet").sort_by("rec_time")
    os.makedirs(f"{scratch}/topic_records.parquet")
    for half in (1, 0):
        pq.write_table(table.take(list(range(half, table.num_rows, 2))), f"{scratch}/topic_records.parquet/part-{half}.parquet")
        got = stream_jobs.topic_alerts_publish(spark, scratch, run_dir=f"{scratch}/run")
    want = _rows(stream_jobs.topic_alerts_publish(spark, sf0001), got.columns)
    published = spark.read.parquet(topic)
    assert _rows(got, got.columns) == want == _rows(stream_jobs.valid_alerts(published), got.columns)
    assert published.where("withdrawn").count() > 0 and published.where("key is not null").count() == 0
    before = published.count()
    stream_jobs.topic_alerts_publish(spark, scratch, run_dir=f"{scratch}/run")
    assert spark.read.parquet(topic).count() == before


# Ordered and windowed stream jobs with the same job over the whole table in one pass.
ORDERED_JOBS = {
    "jump_alert": ("sensor_lines", line_jobs.jump_alert),
    "jump_alert_zero_seed": ("sensor_lines", line_jobs.jump_alert_zero_seed),
    "rising_alert": ("sensor_lines", line_jobs.rising_alert),
    "arrival_window_min": ("sensor_lines", line_jobs.arrival_window_min),
    "tumbling_min_ascending": ("sensor_lines", line_jobs.tumbling_min_ascending),
    "sliding_min_bounded": ("sensor_lines", line_jobs.sliding_min_bounded),
    "rolling_temperature_sum": ("sensor_readings", readings_jobs.rolling_temperature_sum),
    "rolling_reduce": ("sensor_readings", readings_jobs.rolling_reduce),
    "stream_word_count": ("word_lines", text_jobs.stream_word_count),
    "kafka_jump_alert": ("topic_records", topic_jobs.kafka_jump_alert),
}
ORDER = {"sensor_lines": "line_no", "sensor_readings": "seq", "word_lines": "line_no", "topic_records": "topic_partition"}


@pytest.mark.parametrize("job", sorted(ORDERED_JOBS))
def test_results_dont_depend_on_files_their_order_or_stops(spark, sf0001, scratch, monkeypatch, job):
    """Files land last one first, one per batch, and the job is stopped and resumed halfway."""
    monkeypatch.setattr(stream_jobs, "FILES_PER_TRIGGER", 1)
    table, whole = ORDERED_JOBS[job]
    data = pq.read_table(f"{sf0001}/{table}.parquet").sort_by(ORDER[table])
    folder = f"{scratch}/{table}.parquet"
    os.makedirs(folder)
    bounds = [data.num_rows * i // 5 for i in range(6)]
    for landed, i in enumerate(reversed(range(5))):
        pq.write_table(data.slice(bounds[i], bounds[i + 1] - bounds[i]), f"{folder}/part-{i}.parquet")
        os.utime(f"{folder}/part-{i}.parquet", (1_700_000_000 + landed,) * 2)
        if landed in (2, 4):
            result = getattr(stream_jobs, job)(spark, scratch, run_dir=f"{scratch}/run")
    want = whole(spark, sf0001)
    assert_same_rows(spark_rows(result.select(*want.columns)), spark_rows(want))


def test_closed_windows_are_written_before_the_input_ends(spark, sf0001, scratch):
    whole = {r[:2]: r for r in _rows(line_jobs.tumbling_min_ascending(spark, sf0001), ["id", "window_start", "window_end", "min_temperature"])}
    written = []
    for landed in (1, 2, 3):
        _land(sf0001, "sensor_lines", "line_no", scratch, parts=3, upto=landed)
        found, query = stream_jobs.start_closing_windows(spark, scratch, f"{scratch}/run", "10 seconds", None, 0, trigger=None)
        run_until_idle(query)
        written.append(_rows(found.closed(spark), ["id", "window_start", "window_end", "min_temperature"]))
    for some, more in zip(written, written[1:]):
        assert 0 < len(some) < len(more) and set(some) <= set(more)
    assert len({r[:2] for r in written[-1]}) == len(written[-1]) and all(whole[r[:2]] == r for r in written[-1])
    newest = max(r.ts_sec for r in line_jobs.ingest_raw_id_readings(spark, sf0001).where("ts_sec < 100000000000").select("ts_sec").collect())
    still_open = set(whole.values()) - set(written[-1])
    assert still_open and all(r[2].timestamp() > newest for r in still_open)


@pytest.mark.parametrize("job, table", [("ingest_reading_lines", "sensor_lines"), ("word_count_latest", "word_lines"), ("kafka_read", "topic_records"), ("kafka_reading_ingest", "topic_records"), ("kafka_window_min", "topic_records")])
def test_jobs_resume_where_they_stopped(spark, sf0001, scratch, job, table):
    _land(sf0001, table, ORDER[table], scratch, parts=3, upto=1)
    run = getattr(stream_jobs, job)
    first = run(spark, scratch, run_dir=f"{scratch}/run").count()
    _land(sf0001, table, ORDER[table], f"{scratch}/later", parts=3)
    for i in (1, 2):
        os.rename(f"{scratch}/later/{table}.parquet/part-00{i}.parquet", f"{scratch}/{table}.parquet/part-00{i}.parquet")
    resumed, whole = run(spark, scratch, run_dir=f"{scratch}/run"), run(spark, sf0001)
    assert_same_rows(spark_rows(resumed), spark_rows(whole.select(*resumed.columns)))
    assert resumed.count() >= first


@pytest.mark.parametrize("landing", [(0, 1, 2, 3, 4), (4, 3, 2, 1, 0), (2, 0, 4, 1, 3)])
def test_timer_alerts_dont_depend_on_batches(spark, sf0001, scratch, monkeypatch, landing):
    from thermoflow.streaming import timers

    whole = _rows(timers.rising_with_timers(spark, sf0001), ["id", "fire_at"])
    monkeypatch.setattr(timers, "FILES_PER_TRIGGER", 1)
    _land(sf0001, "sensor_readings", "seq", scratch, parts=5)
    for landed, part in enumerate(landing):
        os.utime(f"{scratch}/sensor_readings.parquet/part-{part:03d}.parquet", (1_700_000_000 + landed,) * 2)
    assert _rows(timers.rising_with_timers(spark, scratch), ["id", "fire_at"]) == whole


def test_timer_alert_is_taken_back_when_its_deadline_is_cancelled(spark, scratch, monkeypatch):
    """Made-up readings: sensor b moves the watermark past a's deadline before a's last reading lands."""
    from thermoflow.streaming import timers

    monkeypatch.setattr(timers, "FILES_PER_TRIGGER", 1)
    folder = f"{scratch}/sensor_readings.parquet"
    os.makedirs(folder)
    files = [[("a", 100, 1.0), ("a", 101, 2.0), ("b", 200, 1.0)], [("b", 201, 2.0), ("b", 300, 3.0)], [("a", 102, 1.5)]]
    for i, rows in enumerate(files):
        data = [{"seq": 10 * i + k, "id": s, "ts_sec": ts, "temperature": t, "arrived_at": datetime(2026, 5, 4)} for k, (s, ts, t) in enumerate(rows)]
        pq.write_table(pa.Table.from_pylist(data), f"{folder}/part-{i}.parquet", coerce_timestamps="us")
        os.utime(f"{folder}/part-{i}.parquet", (1_700_000_000 + i,) * 2)
    assert _rows(timers.rising_with_timers(spark, scratch).select("id", F.unix_seconds("fire_at").alias("f")), ["id", "f"]) == [("b", 204)]


def test_live_rising_alert_loses_nothing(spark, scratch):
    """Made-up lines over several batches: every sensor ends on a rise, so every one alerts."""
    folder = f"{scratch}/sensor_lines.parquet"
    os.makedirs(folder)
    for i in range(3):
        lines = [{"line_no": 10 * i + k, "value": f"s{i}-{k // 2}, 1777853188, {20 + k % 2}.5", "source_file": "f", "arrived_at": datetime(2026, 5, 4)} for k in range(6)]
        pq.write_table(pa.Table.from_pylist(lines), f"{folder}/part-{i}.parquet", coerce_timestamps="us")
    fired = stream_jobs.live_rising_alert(spark, scratch, hold_s=1.0, files_per_trigger=1)
    assert sorted(r.id for r in fired.collect()) == sorted(f"s{i}-{k}" for i in range(3) for k in range(3))


def test_missing_tables_and_unreadable_output_raise(spark, sf0001, scratch):
    for folder in (sf0001, f"file://{sf0001}"):
        assert stream_jobs.ingest_raw_id_readings(spark, folder).count() > 0
    with pytest.raises(FileNotFoundError):
        stream_table(spark, scratch, "sensor_lines")
    os.makedirs(f"{scratch}/out/readings/batch_id=0")
    # Deliberately not a Parquet file.
    with open(f"{scratch}/out/readings/batch_id=0/part-0.parquet", "w") as file:
        file.write("damaged")
    empty = spark.createDataFrame([], "a long")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_batch_output(spark, f"{scratch}/out", "readings", empty).count()
    assert read_batch_output(spark, f"{scratch}/out", "quarantine", empty).count() == 0


def test_state_joins_keep_hot_keys_spread(spark):
    """The state of earlier batches reaches a key's rows block by block."""
    rows = spark.range(1000).select(F.lit("a").alias("id"), F.col("id").alias("seq"), F.lit(1.0).alias("v"))
    state = spark.createDataFrame([("a", 5)], "id string, s long")
    blocked = keyed_prefix(rows, ["id"], ["seq"], sums=["v"], max_group_rows=100, keep_blocks=True)
    joined = join_per_key(blocked, state).df
    assert joined.where("s = 5").count() == 1000
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "_blk" in plan.split("Join LeftOuter, ")[1].splitlines()[0]


@pytest.mark.parametrize("max_group_rows", [1, 2, 3, 100])
def test_running_sums_with_leading_nulls(spark, max_group_rows):
    values = [None, None, 1.0, None, 2.0, None, None, 4.0]
    rows = spark.createDataFrame([("a", i, v) for i, v in enumerate(values)], "id string, seq long, v double")
    got = keyed_prefix(rows, ["id"], ["seq"], sums=["v"], max_group_rows=max_group_rows).orderBy("seq").collect()
    assert [r.v_sum for r in got] == [None, None, 1.0, 1.0, 3.0, 3.0, 3.0, 7.0]
