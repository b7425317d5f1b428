"""Jobs over ``sensor_readings``: typed readings in arrival order (``seq``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions.codec import utf8_text
from thermoflow.operators import alerts, rolling, routing, windows
from thermoflow.session import new_run_dir
from thermoflow.sources.kafka import encode_readings, publish
from thermoflow.sources.lines import format_readings
from thermoflow.sources.readings import canonical_readings, event_time_readings, valid_readings
from thermoflow.sources.sinks import write_labelled, write_table, write_text_lines
from thermoflow.sources.tables import read_table

READING_COLUMNS = ["seq", "id", "ts_sec", "temperature"]
WINDOW_OUT = ["id", "window_start", "window_end", "min_temperature"]


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings (non-null temperature): ``seq, id, ts_sec, temperature``."""
    return valid_readings(read_table(spark, folder, "sensor_readings")).select(*READING_COLUMNS)


def high_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Readings strictly above 30 degrees."""
    return routing.high_filter(read_table(spark, folder, "sensor_readings")).select(*READING_COLUMNS)


def high_low_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Readings tagged with each output they belong to: ``high``, ``low`` and ``all``."""
    split = routing.split_high_low(readings(spark, folder))
    return routing.tag_outputs(split, {"high": ["high"], "low": ["low"], "all": ["high", "low"]})


def high_low_split(spark: SparkSession, folder: str) -> DataFrame:
    """Readings labelled high or low, delivered as outputs ``high``, ``low`` and ``all``.

    One scan writes the three outputs to their own folders (``output=<name>``); the
    result is the three outputs read back, one row per reading per output.
    """
    path = new_run_dir(spark, "high_low_split") + "/outputs"
    return write_labelled(high_low_outputs(spark, folder), path).select(*READING_COLUMNS, "output")


def union_high_low(spark: SparkSession, folder: str) -> DataFrame:
    """Split readings into high and low and merge the two selections back into one.

    The routes don't overlap, so both are selected in one pass over the table.
    """
    return routing.select_routes(routing.split_high_low(readings(spark, folder)), "high", "low")


def connect_status(spark: SparkSession, folder: str) -> DataFrame:
    """``warning`` with the temperature for high readings, ``healthy`` without it otherwise."""
    return routing.status(readings(spark, folder), keep=["seq"])


def readings_from_source(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical readings with an event time; readings with a null temperature are set
    aside in their own table (``set_aside`` under the run folder)."""
    good, set_aside = canonical_readings(read_table(spark, folder, "sensor_readings"))
    write_table(set_aside, new_run_dir(spark, "readings_from_source") + "/set_aside")
    return good


def redelivered_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings delivered more than once: same sensor, timestamp and temperature.

    One row per repeated reading with how often it arrived and the arrival positions of
    its first and last delivery.  A partial aggregation, so hot sensors cost nothing
    extra; NaN temperatures group together.
    """
    df = readings(spark, folder)
    return (
        df.groupBy("id", "ts_sec", "temperature")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
        .where(F.col("deliveries") > 1)
    )


def rolling_temperature_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Running temperature sum per sensor after every reading, with its first timestamp."""
    return rolling.rolling_sum(readings(spark, folder)).select(*READING_COLUMNS)


def rolling_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor fold: first timestamp plus count minus one, temperature plus ten."""
    return rolling.rolling_reduce(readings(spark, folder)).select(*READING_COLUMNS)


def sensor_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Final rolling sum per sensor: first timestamp and total temperature."""
    return rolling.running_totals(readings(spark, folder))


def tumbling_min_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum per sensor per 10-second event-time window; nothing dropped."""
    return windows.window_min(event_time_readings(readings(spark, folder)), "10 seconds")


def sliding_min_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum per sensor over 15-second windows every 5 seconds; nothing dropped."""
    return windows.short_window_min(event_time_readings(readings(spark, folder)), 15, 5)


def tumbling_min_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum temperature per sensor per UTC day."""
    return windows.window_min(event_time_readings(readings(spark, folder)), "1 day")


def sliding_min_3day(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum per sensor over three-day windows starting every UTC midnight."""
    return windows.window_min(event_time_readings(readings(spark, folder)), "3 days", "1 day")


def window_min_drop_late(spark: SparkSession, folder: str) -> DataFrame:
    """10-second minimum in arrival order, dropping readings behind a 1-second watermark."""
    return windows.window_min_drop_late(
        event_time_readings(readings(spark, folder)), "10 seconds", None, 1, ["seq"], count_dropped=True
    )


def jump_alert_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive readings of a sensor more than 10 degrees apart; first reading silent."""
    return alerts.jump_alerts(readings(spark, folder)).select("seq", "id", "previous_temperature", "temperature")


def rising_alert_event_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Rising alerts on event time with a 3-second hold."""
    return alerts.rising_alerts_event_clock(event_time_readings(readings(spark, folder)))


def alert_feed(spark: SparkSession, folder: str) -> DataFrame:
    """One alert table: jump alerts and event-clock rising alerts, written and read back."""
    jumps = alerts.jump_alerts(readings(spark, folder)).select(
        F.lit("jump").alias("kind"),
        "id",
        F.timestamp_seconds("ts_sec").alias("alert_time"),
        "previous_temperature",
        "temperature",
    )
    rises = rising_alert_event_clock(spark, folder).select(
        F.lit("rising").alias("kind"),
        "id",
        F.col("fire_at").alias("alert_time"),
        F.lit(None).cast("double").alias("previous_temperature"),
        F.lit(None).cast("double").alias("temperature"),
    )
    path = new_run_dir(spark, "alert_feed") + "/alerts"
    return write_table(jumps.unionByName(rises), path)


def export_reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Readings as ``id, ts_sec, temperature`` text lines, written to a text folder."""
    df = readings(spark, folder)
    lines = df.select("seq", format_readings(df).alias("value"))
    write_text_lines(lines, new_run_dir(spark, "export_reading_lines") + "/lines")
    return lines


def kafka_export(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every reading as an unkeyed message ``id, ts_sec, temperature``.

    The messages go to a topic-shaped folder; the result is what it holds.
    """
    path = new_run_dir(spark, "kafka_export") + "/topic"
    publish(encode_readings(readings(spark, folder), keep=["seq"]), "readings", folder=path)
    return spark.read.parquet(path).select("seq", utf8_text(F.col("value")).alias("rec_value"))


def routed_outputs_write(spark: SparkSession, folder: str) -> DataFrame:
    """One pass writes each reading to its high/low folder and its freezing-alerts/main folder."""
    df = readings(spark, folder)
    labelled = df.withColumn(
        "output",
        F.explode(F.array(routing.high_low_label(F.col("temperature")), routing.freezing_label(F.col("temperature")))),
    )
    path = new_run_dir(spark, "routed_outputs_write") + "/outputs"
    return write_labelled(labelled, path).select("seq", "output")


# Reference SQL (DuckDB dialect) for the jobs above, over views named after the tables.
VALID_READINGS_SQL = "SELECT seq, id, ts_sec, temperature FROM sensor_readings WHERE temperature IS NOT NULL"
_EVENT_READINGS = f"SELECT * FROM ({VALID_READINGS_SQL}) WHERE ts_sec < 100000000000"
_NAN_MIN = "CASE WHEN bool_or((CAST(temperature AS VARCHAR) LIKE '%nan')) THEN 'NaN'::DOUBLE ELSE min(temperature) END"

HIGH_READINGS_SQL = f"SELECT * FROM ({VALID_READINGS_SQL}) WHERE temperature > 30 AND NOT (CAST(temperature AS VARCHAR) LIKE '%nan')"

HIGH_LOW_OUTPUTS_SQL = f"""
SELECT seq, id, ts_sec, temperature,
       CASE WHEN temperature > 30 AND NOT (CAST(temperature AS VARCHAR) LIKE '%nan') THEN 'high' ELSE 'low' END AS output
FROM ({VALID_READINGS_SQL})
UNION ALL
SELECT seq, id, ts_sec, temperature, 'all' AS output FROM ({VALID_READINGS_SQL})
"""

MERGED_HIGH_LOW_SQL = VALID_READINGS_SQL

READING_STATUS_SQL = f"""
SELECT seq, id,
       CASE WHEN temperature > 30 AND NOT (CAST(temperature AS VARCHAR) LIKE '%nan') THEN temperature END AS temperature,
       CASE WHEN temperature > 30 AND NOT (CAST(temperature AS VARCHAR) LIKE '%nan') THEN 'warning' ELSE 'healthy' END AS status
FROM ({VALID_READINGS_SQL})
"""

CANONICAL_READINGS_SQL = f"SELECT seq, id, ts_sec, temperature, make_timestamp(ts_sec * 1000000) AS event_time FROM ({VALID_READINGS_SQL})"

RUNNING_SUM_SQL = f"""
SELECT seq, id,
       first(ts_sec) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ts_sec,
       sum(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature
FROM ({VALID_READINGS_SQL})
"""

ROLLING_REDUCE_SQL = f"""
SELECT seq, id,
       first(ts_sec) OVER w + row_number() OVER w - 1 AS ts_sec,
       CASE WHEN row_number() OVER w = 1 THEN temperature ELSE temperature + 10 END AS temperature
FROM ({VALID_READINGS_SQL})
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SENSOR_TOTALS_SQL = f"""
SELECT id, arg_min(ts_sec, seq) AS ts_sec, sum(temperature) AS temperature_sum
FROM ({VALID_READINGS_SQL}) GROUP BY id
"""


def _tumbling_min_sql(seconds: int) -> str:
    return f"""
SELECT id, to_timestamp(floor(ts_sec / {seconds}) * {seconds}) AS window_start,
       to_timestamp(floor(ts_sec / {seconds}) * {seconds} + {seconds}) AS window_end,
       {_NAN_MIN} AS min_temperature
FROM ({_EVENT_READINGS}) GROUP BY ALL
"""


def _sliding_min_sql(size: int, slide: int) -> str:
    return f"""
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + {size}) AS window_end, {_NAN_MIN} AS min_temperature
FROM (SELECT *, unnest(range(CAST(floor(ts_sec / {slide}) * {slide} - {size} + {slide} AS BIGINT),
                             CAST(floor(ts_sec / {slide}) * {slide} + 1 AS BIGINT), {slide})) AS s
      FROM ({_EVENT_READINGS}))
GROUP BY id, s
"""


TEN_SECOND_MIN_SQL = _tumbling_min_sql(10)
SLIDING_15S_MIN_SQL = _sliding_min_sql(15, 5)
DAILY_MIN_SQL = _tumbling_min_sql(86400)
THREE_DAY_MIN_SQL = _sliding_min_sql(3 * 86400, 86400)

LATE_DROPPING_MIN_SQL = f"""
WITH m AS (
  SELECT *, max(ts_sec) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
         CAST(floor(ts_sec / 10) * 10 AS BIGINT) AS s
  FROM ({_EVENT_READINGS})
), p AS (SELECT *, coalesce(s + 10 + 1 <= wm, false) AS late FROM m)
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end,
       CASE WHEN bool_or((CAST(temperature AS VARCHAR) LIKE '%nan')) FILTER (WHERE NOT late) THEN 'NaN'::DOUBLE
            ELSE min(temperature) FILTER (WHERE NOT late) END AS min_temperature,
       count(*) FILTER (WHERE late) AS dropped_rows
FROM p GROUP BY id, s HAVING count(*) FILTER (WHERE NOT late) > 0
"""

READING_JUMPS_SQL = f"""
SELECT seq, id, previous_temperature, temperature FROM (
  SELECT seq, id, temperature, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS previous_temperature
  FROM ({VALID_READINGS_SQL}))
WHERE previous_temperature IS NOT NULL AND NOT (CAST(temperature - previous_temperature AS VARCHAR) LIKE '%nan')
  AND abs(temperature - previous_temperature) > 10
"""

REDELIVERED_READINGS_SQL = f"""
SELECT id, ts_sec, temperature, count(*) AS deliveries, min(seq) AS first_seq, max(seq) AS last_seq
FROM ({VALID_READINGS_SQL}) GROUP BY id, ts_sec, temperature HAVING count(*) > 1
"""

READING_ROUTES_SQL = f"""
SELECT seq, CASE WHEN temperature > 30 AND NOT (CAST(temperature AS VARCHAR) LIKE '%nan') THEN 'high' ELSE 'low' END AS output
FROM ({VALID_READINGS_SQL})
UNION ALL
SELECT seq, CASE WHEN temperature < 32 AND NOT (CAST(temperature AS VARCHAR) LIKE '%nan') THEN 'freezing-alerts' ELSE 'main' END AS output
FROM ({VALID_READINGS_SQL})
"""
