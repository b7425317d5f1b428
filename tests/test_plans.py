"""Plan checks: batch jobs stay JVM-side, prune columns at the scan and combine before shuffles."""

import pytest

from thermoflow.plans import line_jobs, readings_jobs, text_jobs, topic_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

BATCH_JOBS = [
    readings_jobs.high_filter, readings_jobs.high_low_split, readings_jobs.union_high_low,
    readings_jobs.connect_status, readings_jobs.readings_from_source, readings_jobs.rolling_temperature_sum,
    readings_jobs.rolling_reduce, readings_jobs.sensor_running_totals, readings_jobs.tumbling_min_readings,
    readings_jobs.sliding_min_readings, readings_jobs.tumbling_min_daily, readings_jobs.sliding_min_3day,
    readings_jobs.window_min_drop_late, readings_jobs.jump_alert_readings, readings_jobs.rising_alert_event_clock,
    readings_jobs.kafka_export,
    line_jobs.ingest_reading_lines, line_jobs.jump_alert, line_jobs.rising_alert, line_jobs.arrival_window_min,
    line_jobs.sliding_min_bounded,
    topic_jobs.kafka_read, topic_jobs.kafka_reading_ingest, topic_jobs.kafka_jump_alert, topic_jobs.kafka_window_min,
    text_jobs.batch_word_count, text_jobs.line_tokens, text_jobs.stream_word_count,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_batch_job_has_no_python_worker(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(readings_jobs.tumbling_min_daily(spark, sf001))
    assert "arrived_at" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(ts_sec), IsNotNull(temperature), LessThan(ts_sec,100000000000)]" in plan


def test_window_minimum_combines_before_the_shuffle(spark, sf001):
    plan = _plan(readings_jobs.tumbling_min_readings(spark, sf001))
    assert plan.count("HashAggregate") >= 2 and "partial_min" in plan
