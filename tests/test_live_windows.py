"""Live window minimums with Spark watermarks, one file per micro-batch."""

import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from thermoflow.operators import windows
from thermoflow.sources.readings import with_event_time
from thermoflow.sources.tables import stream_table
from thermoflow.streaming.runner import run_until_idle, to_files


def _land_batches(batches):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{folder}/sensor_readings.parquet")
    seq = 0
    for i, batch in enumerate(batches):
        rows = []
        for ts, t in batch:
            rows.append({"seq": seq, "id": "a", "ts_sec": ts, "temperature": float(t), "arrived_at": None})
            seq += 1
        table = pa.Table.from_pylist(
            rows,
            schema=pa.schema([("seq", pa.int64()), ("id", pa.string()), ("ts_sec", pa.int64()), ("temperature", pa.float64()), ("arrived_at", pa.timestamp("us", tz="UTC"))]),
        )
        path = f"{folder}/sensor_readings.parquet/part-{i:03d}.parquet"
        pq.write_table(table, path)
        stamp = time.time() - 100 + i
        os.utime(path, (stamp, stamp))
    return folder


CASES = [
    ("10 seconds", None, "0 seconds", [[(101, 5)], [(110, 9)]], [(100, 5.0)]),
    ("10 seconds", None, "0 seconds", [[(108, 5)], [(108, 6)], [(101, 1)], [(120, 9)]], [(100, 1.0)]),
    ("10 seconds", None, "0 seconds", [[(101, 5), (115, 9)], [(116, 9)], [(102, 1)]], [(100, 5.0)]),
]


@pytest.mark.parametrize("size,slide,delay,batches,emitted", CASES)
def test_stream_window_min_emits_closed_windows(spark, size, slide, delay, batches, emitted):
    folder = _land_batches(batches)
    stream = with_event_time(stream_table(spark, folder, "sensor_readings", max_files_per_trigger=1))
    out = windows.stream_window_min(stream, size, slide, delay)
    run_until_idle(to_files(out, f"{folder}/out", f"{folder}/ck"))
    got = sorted((int(r.window_start.timestamp()), r.min_temperature) for r in spark.read.parquet(f"{folder}/out").collect())
    # Windows are emitted once, when the watermark passes their end; the last stays open.
    assert got == emitted
