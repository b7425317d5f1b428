"""User-supplied functions, side outputs and published messages."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, spark_rows
from thermoflow.functions.text import space_tokens, split_fields
from thermoflow.operators import custom
from thermoflow.plans import custom_jobs, merged_jobs, readings_jobs, stream_jobs, topic_jobs
from thermoflow.sources.kafka import decode_values, encode_readings, publish
from thermoflow.sources.lines import parsed_readings, tag_lines
from thermoflow.sources.readings import event_time_readings


def test_filters_keep_what_their_predicate_holds_for(spark, sf0001):
    rows = readings_jobs.readings(spark, sf0001)
    want = sorted(r.seq for r in rows.collect() if r.temperature > 30)
    assert sorted(r.seq for r in custom_jobs.user_filter(spark, sf0001).collect()) == want
    python = custom.python_filter(rows, lambda f: f["temperature"] > 30, ["temperature"])
    assert sorted(r.seq for r in python.collect()) == want


def test_flat_map_delivers_zero_to_two_rows_per_reading(spark, sf0001):
    want = []
    for r in readings_jobs.readings(spark, sf0001).collect():
        if r.temperature == r.temperature:
            want.append((r.seq, "main", None))
            if r.temperature < 32:
                want.append((r.seq, "freezing-alerts", f"Freezing Alarm for {r.id}"))
    got = [(r.seq, r.output, r.message) for r in custom_jobs.user_flat_map(spark, sf0001).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_window_reduce_holds_little_and_agrees_for_any_batch_size(spark, sf0001):
    rows = event_time_readings(readings_jobs.readings(spark, sf0001))
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    results = []
    try:
        for size, held in (("7", 5), ("100000", 200_000)):
            spark.conf.set(key, size)
            results.append(spark_rows(custom.window_reduce(rows, np.minimum, "1 hour", held_rows=held)))
    finally:
        spark.conf.unset(key)
    assert_same_rows(*results)


def test_published_messages_read_back(spark, sf0001, tmp_path):
    rows = readings_jobs.readings(spark, sf0001)
    folder = os.path.join(tmp_path, "topic")
    publish(encode_readings(rows, keep=["seq"]), "plant", folder=folder)
    topic = spark.read.parquet(folder)
    assert topic.where("key is not null or topic != 'plant'").count() == 0
    parsed = parsed_readings(tag_lines(topic.select("seq", F.decode("value", "UTF-8").alias("value"))), ["seq"])
    assert_same_rows(spark_rows(parsed.select(*rows.columns)), spark_rows(rows))
    assert readings_jobs.kafka_export(spark, sf0001).columns == ["seq", "rec_value"]
    assert readings_jobs.kafka_export(spark, sf0001).count() == rows.count()


def test_only_the_separator_is_dropped_at_the_end(spark):
    df = spark.createDataFrame([("word \r",), ("a b  ",), ("a,b,\n",), ("a,b,,",)], "v string")
    rows = df.select(space_tokens(F.col("v")).alias("t"), split_fields(F.col("v")).alias("f")).collect()
    assert [r.t for r in rows[:2]] == [["word", "\r"], ["a", "b"]]
    assert [r.f for r in rows[2:]] == [["a", "b", "\n"], ["a", "b"]]


def test_cut_off_characters_become_one_replacement(spark):
    records = spark.createDataFrame([(0, i, bytearray(b)) for i, b in enumerate([b"x\xe4\xb8", b"\xff\xfe", b"\xe4\xb8y", b""])], "topic_partition int, rec_offset long, rec_value binary")
    assert [r.value for r in decode_values(records).orderBy("rec_offset").collect()] == ["x�", "��", "�y", ""]


def test_loading_history_again_adds_nothing(spark, sf0001, tmp_path):
    history = f"{tmp_path}/history"
    first = merged_jobs.reading_history_load(spark, sf0001, history).count()
    assert merged_jobs.reading_history_load(spark, sf0001, history).count() == first > 0
    feeds = {r.feed for r in spark.read.parquet(history + "_quarantine").select("feed").distinct().collect()}
    assert feeds <= {"readings", "lines", "topic"} and "lines" in feeds


def test_topic_alerts_are_published_once(spark, sf0001, tmp_path):
    run = f"{tmp_path}/run"
    alerts = stream_jobs.topic_alerts_publish(spark, sf0001, run_dir=run).collect()
    stream_jobs.topic_alerts_publish(spark, sf0001, run_dir=run)
    assert spark.read.parquet(f"{run}/alerts").count() == len(alerts)
    readings = {(r.topic_partition, r.rec_offset): r for r in topic_jobs.topic_readings(spark, sf0001).collect()}
    jumps = {(r.topic_partition, r.rec_offset): r for r in topic_jobs.kafka_jump_alert(spark, sf0001).collect()}
    want = {(*k, "freezing-alerts"): [r.id, r.ts_sec, r.temperature] for k, r in readings.items() if r.temperature < 32}
    want |= {(*k, "jump"): [r.id, r.previous_temperature, r.temperature] for k, r in jumps.items()}
    got = {(r.topic_partition, r.rec_offset, r.kind): r.rec_value for r in alerts}
    assert got.keys() == want.keys() and len(got) == len(alerts)
    for key, text in got.items():
        name, middle, last = text.rsplit(", ", 2)
        assert [name, float(middle), float(last)] == [want[key][0], float(want[key][1]), want[key][2]]


@pytest.mark.parametrize("max_group_rows", [1, 7, 30, 1000])
def test_fold_with_mergeable_state_is_the_same_for_every_block_size(spark, max_group_rows):
    """Running count and maximum; their state covers all earlier rows, so no lookback would do."""
    rows = [(i, "hot" if i % 4 else f"s{i % 12}", float((i * 37) % 101)) for i in range(200)]

    def fold(key, batch, state):
        n, top = state or (0, float("-inf"))
        out = batch[["seq", "id"]].assign(n=range(n + 1, n + 1 + len(batch)), top=np.maximum(batch["t"].cummax(), top))
        return out, (n + len(batch), float(out["top"].iloc[-1]))

    df = spark.createDataFrame(rows, "seq long, id string, t double").repartition(3)
    merge = lambda a, b: (a[0] + b[0], max(a[1], b[1]))
    got = custom.keyed_fold_batch(df, ["id"], ["seq"], fold, "seq long, id string, n long, top double", merge=merge, max_group_rows=max_group_rows)
    want, seen = [], {}
    for seq, key, t in rows:
        n, top = seen.get(key, (0, t))
        seen[key] = (n + 1, max(top, t))
        want.append((seq, key, *seen[key]))
    assert sorted(map(tuple, got.collect())) == want
