"""Work per task stays the same while a table grows, and results with it."""

import re

from pyspark.sql import functions as F

from thermoflow.operators import ordered, windows
from thermoflow.plans import feed_jobs, readings_jobs, stream_jobs
from thermoflow.sources.tables import SENSOR_READINGS
from thermoflow.streaming import carried


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def readings_table(spark, folder: str, rows: int) -> None:
    """One sensor's made-up readings, 7 seconds apart from shortly before 1970 on."""
    second = (F.col("id") * 7 - 100).alias("ts_sec")
    temperature = F.when(F.col("id") % 50 == 0, F.lit(float("nan"))).otherwise(F.col("id") % 13 + 25.0)
    table = spark.range(rows).select(F.col("id").alias("seq"), F.lit("s").alias("id"), second, temperature.alias("temperature"), F.timestamp_seconds(F.lit(0)).alias("arrived_at"))
    table.to(SENSOR_READINGS).write.parquet(f"{folder}/sensor_readings.parquet")


def test_running_word_count_deals_out_large_files(spark, tmp_path, monkeypatch):
    for module in (ordered, carried):
        monkeypatch.setattr(module, "ROWS_PER_TASK", 200, raising=False)
    words = F.when(F.col("id") % 3 == 0, "b a").otherwise("a")
    lines = spark.range(1500).select(F.col("id").alias("line_no"), words.alias("value"), F.timestamp_seconds(F.lit(0)).alias("arrived_at"))
    lines.coalesce(1).write.parquet(f"{tmp_path}/word_lines.parquet")
    counted = stream_jobs.stream_word_count(spark, str(tmp_path), f"{tmp_path}/run")
    assert counted.columns == ["line_no", "token_pos", "word", "count"]
    for word, n in (("a", 1500), ("b", 500)):
        assert [r["count"] for r in counted.where(F.col("word") == word).orderBy("line_no").collect()] == list(range(1, n + 1))
    stored = spark.read.parquet(f"{tmp_path}/run/out/rows").groupBy(F.input_file_name()).count()
    assert stored.agg(F.max("count")).first()[0] < 600


def test_short_windows_deal_out_readings(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 100, raising=False)
    readings_table(spark, str(tmp_path), 2000)
    found = readings_jobs.sliding_min_readings(spark, str(tmp_path))
    assert re.search(r"RepartitionByExpression .*, 20\b", plan_of(found))
    timed = readings_jobs.event_time_readings(readings_jobs.readings(spark, str(tmp_path)))
    plain = windows.window_min(timed, "15 seconds", "5 seconds")
    assert found.count() == plain.count() > 2500
    assert found.exceptAll(plain).count() == 0


def test_hourly_exposure_deals_out_readings(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 100, raising=False)
    readings_table(spark, str(tmp_path), 2000)
    found = feed_jobs.sensor_hourly_exposure(spark, str(tmp_path))
    assert re.search(r"RepartitionByExpression .*, 20\b", plan_of(found))
    covered = [r["covered_seconds"] for r in found.orderBy("hour_start").collect()]
    # From second 5 on (no earlier one is usable) to 60 seconds after the last reading.
    assert covered == [3595, 3600, 3600, 1999 * 7 - 100 + 60 - 3 * 3600]
