"""Reports over the typed readings and the text feed: episodes, outages, days, late data, top words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoflow.functions.numbers import nan_aware_min
from thermoflow.functions.text import space_tokens
from thermoflow.functions.time import utc_day, utc_hour
from thermoflow.operators.alerts import jump_alerts
from thermoflow.operators.ordered import global_prefix_max, keyed_prefix
from thermoflow.operators.routing import FREEZING_THRESHOLD
from thermoflow.plans.readings_jobs import readings, rising_alert_event_clock
from thermoflow.session import new_run_dir
from thermoflow.sources.sinks import write_table
from thermoflow.sources.tables import read_table

# Timestamps from here on are in milliseconds by mistake.
SECONDS_LIMIT = 100_000_000_000
WATERMARK_DELAYS = [0, 1, 10, 60, 600, 3600, 21600]


def freezing_episodes(spark: SparkSession, folder: str, threshold: float = FREEZING_THRESHOLD) -> DataFrame:
    """Unbroken series of freezing readings per sensor, in the order of their event times.

    Repeated deliveries count once and late readings take their place in time.  Only a
    reading that is not freezing ends an episode, never a pause.
    """
    once = readings(spark, folder).where(F.col("ts_sec") < SECONDS_LIMIT).groupBy("id", "ts_sec", "temperature").agg(F.min("seq").alias("seq"))
    freezing = (F.col("temperature") < threshold) & ~F.isnan("temperature")
    marked = once.withColumn("warm", (~freezing).cast("long"))
    series = keyed_prefix(marked, ["id"], ["ts_sec", "seq"], sums=["warm"]).where("warm = 0")
    return series.groupBy("id", "warm_sum").agg(
        F.min_by("seq", F.struct("ts_sec", "seq")).alias("start_seq"),
        F.timestamp_seconds(F.min("ts_sec")).alias("started_at"),
        F.timestamp_seconds(F.max("ts_sec")).alias("ended_at"),
        F.count("*").alias("readings"),
        F.min("temperature").alias("min_temperature"),
    ).select("start_seq", "id", "started_at", "ended_at", "readings", "min_temperature")


def sensor_outages(spark: SparkSession, folder: str, silence: int = 60) -> DataFrame:
    """Periods of more than ``silence`` seconds in which a sensor sent nothing.

    Any reading is a sign of life.  A sensor whose last reading is that far before the newest
    one of all sensors is still silent and has no ``silent_to``.
    """
    alive = read_table(spark, folder, "sensor_readings").where(F.col("ts_sec") < SECONDS_LIMIT).select("id", "ts_sec").distinct()
    newest = alive.agg(F.max("ts_sec")).first()[0]
    gaps = keyed_prefix(alive, ["id"], ["ts_sec"], lasts=["ts_sec"]).select("id", F.col("ts_sec_prev").alias("since"), F.col("ts_sec").alias("until"))
    silent = alive.groupBy("id").agg(F.max("ts_sec").alias("since")).withColumn("until", F.lit(None).cast("long"))
    length = F.coalesce("until", F.lit(newest)) - F.col("since")
    return gaps.unionByName(silent).where(length > silence).select(
        "id",
        F.timestamp_seconds("since").alias("silent_from"),
        F.timestamp_seconds("until").alias("silent_to"),
        length.alias("silent_seconds"),
    )


def hourly_top_words(spark: SparkSession, folder: str, places: int = 10) -> DataFrame:
    """The most frequent words of every hour; equal counts go by code points.

    Counts are partial aggregates, and each task passes on its best words of an hour only.
    """
    lines = read_table(spark, folder, "word_lines").withColumn("hour_start", utc_hour(F.col("arrived_at")))
    words = lines.select("hour_start", F.explode(space_tokens(F.col("value"))).alias("word")).where("word != ''")
    counts = words.groupBy("hour_start", "word").count()
    best = Window.partitionBy("hour_start").orderBy(F.desc("count"), "word")
    return counts.withColumn("place", F.row_number().over(best)).where(F.col("place") <= places).select("hour_start", "place", "word", "count")


def sensor_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, temperatures and alerts per sensor and UTC day, written as a table."""
    valid = readings(spark, folder).where(F.col("ts_sec") < SECONDS_LIMIT)
    day = utc_day(F.col("ts_sec")).alias("report_date")
    # Jumps are found among all readings, then those with a usable time are counted.
    jumps = jump_alerts(readings(spark, folder)).where(F.col("ts_sec") < SECONDS_LIMIT).select("id", day, F.lit("jump").alias("kind"))
    rises = rising_alert_event_clock(spark, folder).select("id", utc_day(F.unix_seconds("fire_at")).alias("report_date"), F.lit("rising").alias("kind"))
    rows = valid.select("id", day, F.lit("reading").alias("kind"), "temperature").unionByName(jumps.unionByName(rises), allowMissingColumns=True)
    value = F.col("temperature")
    report = rows.groupBy("id", "report_date").agg(
        F.count_if(F.col("kind") == "reading").alias("readings"),
        nan_aware_min(value).alias("min_temperature"),
        F.max(value).alias("max_temperature"),
        F.avg(value).alias("mean_temperature"),
        F.count_if((value < FREEZING_THRESHOLD) & ~F.isnan(value)).alias("freezing_alerts"),
        F.count_if(F.col("kind") == "jump").alias("jump_alerts"),
        F.count_if(F.col("kind") == "rising").alias("rising_alerts"),
    )
    return write_table(report, new_run_dir(spark, "sensor_daily_report") + "/report")


def late_reading_report(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """What each watermark delay would cost: readings dropped, windows lost, minimums changed.

    How late a reading is doesn't depend on the delay, so one pass over the windows answers
    for all delays.
    """
    valid = readings(spark, folder).where(F.col("ts_sec") < SECONDS_LIMIT)
    marked = global_prefix_max(valid, ["seq"], "ts_sec", "newest")
    start = F.col("ts_sec") - F.pmod("ts_sec", F.lit(size))
    late = marked.select("id", start.alias("start"), "temperature", (F.col("newest") - start - size).alias("behind"))
    per_delay = []
    for d in WATERMARK_DELAYS:
        kept = F.coalesce(F.col("behind") < d, F.lit(True))
        per_delay += [F.count_if(~kept).alias(f"dropped_{d}"), F.count_if(kept).alias(f"kept_{d}"), nan_aware_min(F.when(kept, F.col("temperature"))).alias(f"min_{d}")]
    windows = late.groupBy("id", "start").agg(nan_aware_min(F.col("temperature")).alias("true_min"), *per_delay)
    totals = []
    for d in WATERMARK_DELAYS:
        lost = F.col(f"kept_{d}") == 0
        wrong = ~lost & ~F.col(f"min_{d}").eqNullSafe(F.col("true_min"))
        totals.append(F.struct(F.lit(d).alias("delay_sec"), F.coalesce(F.sum(f"dropped_{d}"), F.lit(0)).alias("dropped_readings"), F.count_if(lost).alias("lost_windows"), F.count_if(wrong).alias("wrong_minimums")))
    return windows.agg(F.array(*totals).alias("r")).select(F.inline("r"))


# Reference SQL (DuckDB dialect), over views named after the tables.
_NAN = "(CAST(temperature AS VARCHAR) LIKE '%nan')"

FREEZING_EPISODES_SQL = f"""
WITH once AS (
  SELECT id, ts_sec, min(seq) AS seq, any_value(temperature) AS temperature FROM sensor_readings
  WHERE temperature IS NOT NULL AND ts_sec < 100000000000 GROUP BY id, ts_sec, temperature
), marked AS (
  SELECT *, temperature < 32 AND NOT {_NAN} AS cold FROM once
), series AS (
  SELECT *, count(*) FILTER (NOT cold) OVER (PARTITION BY id ORDER BY ts_sec, seq) AS warm FROM marked
)
SELECT arg_min(seq, (ts_sec, seq)) AS start_seq, id, epoch_ms(min(ts_sec) * 1000) AS started_at,
       epoch_ms(max(ts_sec) * 1000) AS ended_at, count(*) AS readings, min(temperature) AS min_temperature
FROM series WHERE cold GROUP BY id, warm
"""

SENSOR_OUTAGES_SQL = """
WITH alive AS (SELECT DISTINCT id, ts_sec FROM sensor_readings WHERE ts_sec < 100000000000),
gaps AS (SELECT id, ts_sec AS since, lead(ts_sec) OVER (PARTITION BY id ORDER BY ts_sec) AS until FROM alive)
SELECT id, epoch_ms(since * 1000) AS silent_from, epoch_ms(until * 1000) AS silent_to,
       coalesce(until, (SELECT max(ts_sec) FROM alive)) - since AS silent_seconds
FROM gaps WHERE coalesce(until, (SELECT max(ts_sec) FROM alive)) - since > 60
"""

HOURLY_TOP_WORDS_SQL = """
WITH words AS (
  SELECT date_trunc('hour', arrived_at) AS hour_start, unnest(string_split(value, ' ')) AS word FROM word_lines
), counts AS (SELECT hour_start, word, count(*) AS count FROM words WHERE word != '' GROUP BY hour_start, word)
SELECT hour_start, CAST(place AS INTEGER) AS place, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY count DESC, encode(word)) AS place FROM counts
) WHERE place <= 10
"""

LATE_READINGS_SQL = f"""
WITH marked AS (
  SELECT id, ts_sec - ts_sec % 10 AS start, temperature, {_NAN} AS is_nan,
         max(ts_sec) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM sensor_readings WHERE temperature IS NOT NULL AND ts_sec < 100000000000
), delayed AS (
  SELECT d.delay_sec, m.*, coalesce(start + 10 + delay_sec <= newest, false) AS late
  FROM marked m, (SELECT unnest([0, 1, 10, 60, 600, 3600, 21600]) AS delay_sec) d
), windows AS (
  SELECT delay_sec, id, start, count(*) FILTER (late) AS dropped, count(*) FILTER (NOT late) AS kept,
         CASE WHEN bool_or(is_nan) THEN 'nan' ELSE CAST(min(temperature) AS VARCHAR) END AS true_min,
         CASE WHEN bool_or(is_nan AND NOT late) THEN 'nan' ELSE CAST(min(temperature) FILTER (NOT late) AS VARCHAR) END AS kept_min
  FROM delayed GROUP BY delay_sec, id, start
)
SELECT CAST(delay_sec AS INTEGER) AS delay_sec, CAST(sum(dropped) AS BIGINT) AS dropped_readings,
       count(*) FILTER (kept = 0) AS lost_windows, count(*) FILTER (kept > 0 AND kept_min != true_min) AS wrong_minimums
FROM windows GROUP BY delay_sec
"""
