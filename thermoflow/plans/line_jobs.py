"""Jobs over ``sensor_lines``: raw ``id, timestamp, temperature`` lines from a line feed.

``line_no`` is the arrival order.  The line-feed jobs keep the id exactly as written
(spaces, tabs, no-break space) and trim only the timestamp and temperature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoflow.operators import alerts, routing, windows
from thermoflow.sources.lines import parse_lines, parsed_readings, tag_lines
from thermoflow.sources.readings import event_time_readings
from thermoflow.sources.tables import read_table

LINE_READING = ["line_no", "id", "ts_sec", "temperature"]


def line_readings(lines: DataFrame, trim_id: bool) -> DataFrame:
    """Well-formed readings of a lines frame: ``line_no, id, ts_sec, temperature, arrived_at``."""
    good, _quarantine = parse_lines(lines, keep=["line_no", "arrived_at"], trim_id=trim_id)
    return good


def ingest_reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings from landed lines, all fields trimmed; malformed lines left out."""
    return line_readings(read_table(spark, folder, "sensor_lines"), trim_id=True).select(*LINE_READING)


def ingest_raw_id_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings from landed lines with the id kept untrimmed."""
    return line_readings(read_table(spark, folder, "sensor_lines"), trim_id=False).select(*LINE_READING)


def freezing_split(spark: SparkSession, folder: str) -> DataFrame:
    """Readings below 32 degrees to ``freezing-alerts`` only, the rest to ``main``."""
    raw = line_readings(read_table(spark, folder, "sensor_lines"), trim_id=False)
    return routing.freezing_split(raw.select(*LINE_READING))


def jump_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Jump alerts in line order, the first reading of a sensor silent."""
    raw = line_readings(read_table(spark, folder, "sensor_lines"), trim_id=False)
    return alerts.jump_alerts(raw, order=["line_no"]).select("line_no", "id", "previous_temperature", "temperature")


def jump_alert_zero_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Jump alerts in line order, the first reading compared with 0.0."""
    raw = line_readings(read_table(spark, folder, "sensor_lines"), trim_id=False)
    return alerts.jump_alerts(raw, order=["line_no"], initial=0.0).select(
        "line_no", "id", "previous_temperature", "temperature"
    )


def rising_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Rising alerts with a 3-second hold on the recorded arrival clock."""
    raw = line_readings(read_table(spark, folder, "sensor_lines"), trim_id=False)
    return alerts.rising_alerts_arrival_clock(raw, order=["line_no"])


def arrival_window_min(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum per sensor per 10 seconds of arrival time; the timestamp field is not read."""
    tagged = tag_lines(read_table(spark, folder, "sensor_lines"), trim_id=False, need_timestamp=False)
    raw = parsed_readings(tagged, ["arrived_at"])
    return windows.window_min(raw, "10 seconds", time_col="arrived_at")


def _late_dropping_min(spark: SparkSession, folder: str, size: str, slide: str | None, delay: int) -> DataFrame:
    raw = line_readings(read_table(spark, folder, "sensor_lines"), trim_id=False)
    return windows.window_min_drop_late(event_time_readings(raw), size, slide, delay, ["line_no"])


def tumbling_min_ascending(spark: SparkSession, folder: str) -> DataFrame:
    """10-second event-time minimum, no tolerance for disorder; late readings dropped."""
    return _late_dropping_min(spark, folder, "10 seconds", None, 0)


def tumbling_min_periodic(spark: SparkSession, folder: str) -> DataFrame:
    """5-second event-time minimum with a 1-second watermark delay; late readings dropped."""
    return _late_dropping_min(spark, folder, "5 seconds", None, 1)


def sliding_min_bounded(spark: SparkSession, folder: str) -> DataFrame:
    """15-second windows every 5 seconds with 1 second of disorder allowed; late pairs dropped."""
    return _late_dropping_min(spark, folder, "15 seconds", "5 seconds", 1)


# Reference SQL (DuckDB dialect) for the jobs above, over views named after the tables.
_TRIM = r"regexp_replace({}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_DOUBLE_TEXT = r"'[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)'"


def parsed_text_sql(source: str, keep: str, trim_id: bool, need_timestamp: bool = True) -> str:
    """Reference SQL parsing the ``value`` text of ``source`` (a query) into readings."""
    ident = _TRIM.format("p[1]") if trim_id else "p[1]"
    ts_ok = "AND ts_sec IS NOT NULL" if need_timestamp else ""
    return f"""
SELECT {keep}, id, ts_sec, temperature FROM (
  SELECT {keep}, {ident} AS id,
         CASE WHEN regexp_full_match(ts_txt, '[+-]?[0-9]+') THEN TRY_CAST(ts_txt AS BIGINT) END AS ts_sec,
         CASE WHEN regexp_full_match(t_txt, {_DOUBLE_TEXT})
              THEN TRY_CAST(regexp_replace(t_txt, '[fFdD]$', '') AS DOUBLE) END AS temperature
  FROM (SELECT {keep}, p, {_TRIM.format("p[2]")} AS ts_txt, {_TRIM.format("p[3]")} AS t_txt
        FROM (SELECT {keep}, string_split(regexp_replace(value, ',+$', ''), ',') AS p FROM ({source}))
        WHERE len(p) >= 3))
WHERE temperature IS NOT NULL {ts_ok}
"""


def _parsed_lines_sql(trim_id: bool, need_timestamp: bool = True) -> str:
    return parsed_text_sql("SELECT * FROM sensor_lines", "line_no, arrived_at", trim_id, need_timestamp)


TRIMMED_LINE_READINGS_SQL = f"SELECT line_no, id, ts_sec, temperature FROM ({_parsed_lines_sql(True)})"
RAW_ID_LINE_READINGS_SQL = f"SELECT line_no, id, ts_sec, temperature FROM ({_parsed_lines_sql(False)})"

FREEZING_ROUTES_SQL = f"""
SELECT line_no, id, ts_sec, temperature,
       CASE WHEN temperature < 32 AND NOT (CAST(temperature AS VARCHAR) LIKE '%nan') THEN 'freezing-alerts' ELSE 'main' END AS output
FROM ({RAW_ID_LINE_READINGS_SQL})
"""


def _line_jumps_sql(seed: str | None) -> str:
    lag = f"lag(temperature, 1, {seed})" if seed is not None else "lag(temperature)"
    return f"""
SELECT line_no, id, previous_temperature, temperature FROM (
  SELECT line_no, id, temperature, {lag} OVER (PARTITION BY id ORDER BY line_no) AS previous_temperature
  FROM ({RAW_ID_LINE_READINGS_SQL}))
WHERE previous_temperature IS NOT NULL AND NOT (CAST(temperature - previous_temperature AS VARCHAR) LIKE '%nan')
  AND abs(temperature - previous_temperature) > 10
"""


LINE_JUMPS_SQL = _line_jumps_sql(None)
LINE_JUMPS_ZERO_SEED_SQL = _line_jumps_sql("0.0::DOUBLE")

ARRIVAL_WINDOW_MIN_SQL = f"""
SELECT id, time_bucket(INTERVAL 10 SECOND, arrived_at::TIMESTAMP) AS window_start,
       time_bucket(INTERVAL 10 SECOND, arrived_at::TIMESTAMP) + INTERVAL 10 SECOND AS window_end,
       CASE WHEN bool_or((CAST(temperature AS VARCHAR) LIKE '%nan')) THEN 'NaN'::DOUBLE ELSE min(temperature) END AS min_temperature
FROM ({_parsed_lines_sql(False, need_timestamp=False)}) GROUP BY 1, 2, 3
"""


def _late_dropping_min_sql(size: int, slide: int, delay: int) -> str:
    return f"""
WITH m AS (
  SELECT *, max(ts_sec) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM ({RAW_ID_LINE_READINGS_SQL}) WHERE ts_sec < 100000000000
), p AS (
  SELECT *, coalesce(s + {size} + {delay} <= wm, false) AS late
  FROM (SELECT *, unnest(range(CAST(floor(ts_sec / {slide}) * {slide} - {size} + {slide} AS BIGINT),
                               CAST(floor(ts_sec / {slide}) * {slide} + 1 AS BIGINT), {slide})) AS s FROM m)
)
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + {size}) AS window_end,
       CASE WHEN bool_or((CAST(temperature AS VARCHAR) LIKE '%nan')) FILTER (WHERE NOT late) THEN 'NaN'::DOUBLE
            ELSE min(temperature) FILTER (WHERE NOT late) END AS min_temperature
FROM p GROUP BY id, s HAVING count(*) FILTER (WHERE NOT late) > 0
"""


ASCENDING_10S_MIN_SQL = _late_dropping_min_sql(10, 10, 0)
PERIODIC_5S_MIN_SQL = _late_dropping_min_sql(5, 5, 1)
BOUNDED_SLIDING_MIN_SQL = _late_dropping_min_sql(15, 5, 1)
