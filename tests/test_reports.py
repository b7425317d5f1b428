"""Reports against plain models, in any time zone and on empty tables."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from frames import TABLES, assert_same_rows, spark_rows
from thermoflow.plans import custom_jobs, feed_jobs, line_jobs, merged_jobs, readings_jobs, report_jobs, stream_jobs


@pytest.mark.parametrize("job", [report_jobs.sensor_daily_report, report_jobs.hourly_top_words, merged_jobs.reading_history_load, feed_jobs.feed_health_report])
def test_days_and_hours_are_utc_in_every_time_zone(spark, sf0001, job):
    usual = spark_rows(job(spark, sf0001))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same_rows(spark_rows(job(spark, sf0001)), usual)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_daily_report_matches_a_plain_model(spark, sf0001):
    rows = pd.DataFrame([r for r in pq.read_table(f"{sf0001}/sensor_readings.parquet").sort_by("seq").to_pylist() if r["temperature"] is not None])
    day = lambda seconds: date(1970, 1, 1) + timedelta(days=int(seconds) // 86_400)
    want = {}

    def entry(ident, seconds):
        return want.setdefault((ident, day(seconds)), {"values": [], "jump": 0, "rising": 0})

    previous = {}
    for r in rows.itertuples():
        if r.ts_sec < 10**11:
            entry(r.id, r.ts_sec)["values"].append(r.temperature)
            entry(r.id, r.ts_sec)["jump"] += abs(r.temperature - previous.get(r.id, r.temperature)) > 10
        previous[r.id] = r.temperature
    for r in readings_jobs.rising_alert_event_clock(spark, sf0001).collect():
        entry(r.id, r.fire_at.timestamp())["rising"] += 1
    found = {(r.id, r.report_date): r for r in report_jobs.sensor_daily_report(spark, sf0001).collect()}
    assert found.keys() == want.keys()
    for key, w in want.items():
        r, v = found[key], np.array(w["values"])
        assert (r.readings, r.freezing_alerts, r.jump_alerts, r.rising_alerts) == (len(v), (v < 32).sum(), w["jump"], w["rising"])
        numbers = (r.min_temperature, r.max_temperature, r.mean_temperature)
        if len(v):
            assert np.allclose(numbers, (v.min(), v.max(), v.mean()), equal_nan=True)
        else:
            assert numbers == (None, None, None)


def test_alert_feed_joins_both_kinds(spark, sf0001):
    feed = readings_jobs.alert_feed(spark, sf0001)
    assert feed.columns == ["kind", "id", "alert_time", "previous_temperature", "temperature"]
    jumps = readings_jobs.jump_alert_readings(spark, sf0001).select("id", "previous_temperature", "temperature")
    assert_same_rows(spark_rows(feed.where("kind = 'jump'").select(*jumps.columns)), spark_rows(jumps))
    rises = readings_jobs.rising_alert_event_clock(spark, sf0001).select("id", "fire_at").toDF("id", "alert_time")
    assert_same_rows(spark_rows(feed.where("kind = 'rising'").select(*rises.columns)), spark_rows(rises))


def test_live_window_minimum_covers_every_sensor(spark, sf0001):
    found = stream_jobs.live_arrival_window_min(spark, sf0001).groupBy("id").agg({"min_temperature": "min"})
    want = line_jobs.arrival_window_min(spark, sf0001).groupBy("id").agg({"min_temperature": "min"})
    assert_same_rows(spark_rows(found), spark_rows(want))


def test_second_history_load_keeps_what_the_first_set_aside(spark, sf0001, tmp_path):
    history = f"{tmp_path}/history"
    first = merged_jobs.reading_history_load(spark, sf0001, history).count()
    aside = spark.read.parquet(f"{history}_quarantine").count()
    assert merged_jobs.reading_history_load(spark, sf0001, history).count() == first
    assert aside > 0 and spark.read.parquet(f"{history}_quarantine").count() == aside


EMPTY_SAFE = [
    readings_jobs.high_low_split, readings_jobs.routed_outputs_write, readings_jobs.alert_feed, custom_jobs.user_flat_map, merged_jobs.reading_history_load,
    report_jobs.sensor_daily_report, stream_jobs.resumable_freezing_split, stream_jobs.jump_alert, stream_jobs.rolling_reduce, stream_jobs.rising_alert,
    stream_jobs.tumbling_min_ascending, stream_jobs.topic_alerts_publish,
]


@pytest.mark.parametrize("job", EMPTY_SAFE, ids=lambda j: j.__name__)
def test_jobs_run_on_empty_tables(spark, sf0001, tmp_path, job):
    for table in TABLES:
        pq.write_table(pq.read_table(f"{sf0001}/{table}.parquet").slice(0, 0), f"{tmp_path}/{table}.parquet")
    assert job(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("job", [feed_jobs.sensor_current_state, feed_jobs.feed_agreement, feed_jobs.feed_health_report])
def test_feed_jobs_run_on_empty_tables(spark, sf0001, tmp_path, job):
    test_jobs_run_on_empty_tables(spark, sf0001, tmp_path, job)


def test_current_state_resumes_and_ignores_older_readings(spark, sf0001, tmp_path):
    """The newer half of every feed lands first; the older half changes only sensors it alone knows."""
    halves = {}
    for table in ("sensor_readings", "sensor_lines", "topic_records"):
        rows = pq.read_table(f"{sf0001}/{table}.parquet")
        (tmp_path / f"{table}.parquet").mkdir()
        halves[table] = rows.slice(0, len(rows) // 2)
        pq.write_table(rows.slice(len(rows) // 2), f"{tmp_path}/{table}.parquet/newer.parquet")
    run_dir = f"{tmp_path}/run"
    feed_jobs.sensor_current_state(spark, str(tmp_path), run_dir)
    for table, rows in halves.items():
        pq.write_table(rows, f"{tmp_path}/{table}.parquet/older.parquet")
    resumed = feed_jobs.sensor_current_state(spark, str(tmp_path), run_dir)
    assert_same_rows(spark_rows(resumed), spark_rows(feed_jobs.sensor_current_state(spark, sf0001)))
