"""Jobs over ``topic_records``: a message topic of readings.

Offset order is append order within a partition; one sensor's records can sit in
several partitions, so per-sensor order is ``(rec_time, topic_partition, rec_offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoflow.operators import alerts, windows
from thermoflow.plans.line_jobs import parsed_text_sql
from thermoflow.sources.kafka import decode_values, parse_records
from thermoflow.sources.readings import event_time_readings
from thermoflow.sources.tables import read_table

TOPIC_ORDER = ["rec_time", "topic_partition", "rec_offset"]


def topic_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed topic readings with trimmed fields."""
    good, _quarantine = parse_records(read_table(spark, folder, "topic_records"))
    return good


def kafka_read(spark: SparkSession, folder: str) -> DataFrame:
    """Every record from the earliest offset with its body decoded as UTF-8."""
    return decode_values(read_table(spark, folder, "topic_records"))


def kafka_reading_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings from the topic; malformed bodies left out."""
    return topic_readings(spark, folder).select("topic_partition", "rec_offset", "id", "ts_sec", "temperature")


def kafka_jump_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Jump alerts over topic readings, first reading of a sensor silent."""
    return alerts.jump_alerts(topic_readings(spark, folder), order=TOPIC_ORDER).select(
        "topic_partition", "rec_offset", "id", "previous_temperature", "temperature"
    )


def kafka_window_min(spark: SparkSession, folder: str) -> DataFrame:
    """10-second event-time minimum per sensor over topic readings; nothing dropped."""
    return windows.window_min(event_time_readings(topic_readings(spark, folder)), "10 seconds")


# Reference SQL (DuckDB dialect) for the jobs above, over views named after the tables.
# Bodies that are not valid UTF-8 cannot parse (the bad bytes end the body), so they are
# left out by decoding with try().
_DECODED = "SELECT topic_partition, rec_offset, rec_time, try(decode(rec_value)) AS value FROM topic_records"
TOPIC_READINGS_SQL = parsed_text_sql(_DECODED, "topic_partition, rec_offset, rec_time", trim_id=True)

TOPIC_INGEST_SQL = f"SELECT topic_partition, rec_offset, id, ts_sec, temperature FROM ({TOPIC_READINGS_SQL})"

TOPIC_JUMPS_SQL = f"""
SELECT topic_partition, rec_offset, id, previous_temperature, temperature FROM (
  SELECT *, lag(temperature) OVER (PARTITION BY id ORDER BY rec_time, topic_partition, rec_offset) AS previous_temperature
  FROM ({TOPIC_READINGS_SQL}))
WHERE previous_temperature IS NOT NULL AND NOT (CAST(temperature - previous_temperature AS VARCHAR) LIKE '%nan')
  AND abs(temperature - previous_temperature) > 10
"""

TOPIC_WINDOW_MIN_SQL = f"""
SELECT id, to_timestamp(floor(ts_sec / 10) * 10) AS window_start, to_timestamp(floor(ts_sec / 10) * 10 + 10) AS window_end,
       CASE WHEN bool_or(CAST(temperature AS VARCHAR) LIKE '%nan') THEN 'NaN'::DOUBLE ELSE min(temperature) END AS min_temperature
FROM ({TOPIC_READINGS_SQL}) WHERE ts_sec < 100000000000 GROUP BY ALL
"""
