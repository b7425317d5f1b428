"""Jobs that combine several raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions.time import utc_day
from thermoflow.plans.line_jobs import TRIMMED_LINE_READINGS_SQL
from thermoflow.plans.topic_jobs import TOPIC_INGEST_SQL
from thermoflow.session import new_run_dir
from thermoflow.sources.kafka import tag_records
from thermoflow.sources.lines import PARSED, tag_lines
from thermoflow.sources.readings import merge_sources, valid_readings
from thermoflow.sources.sinks import write_table
from thermoflow.sources.tables import path_exists, read_table


def feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the typed source, the landed lines and the topic.

    Rows that give no reading have a null temperature.
    """
    parsed = [f"{PARSED}.id", f"{PARSED}.ts_sec", F.when(F.col(f"{PARSED}.ok"), F.col(f"{PARSED}.temperature")).alias("temperature")]
    nowhere = F.lit(None).alias("part_no")
    typed = read_table(spark, folder, "sensor_readings").select(nowhere, F.col("seq").alias("position"), "id", "ts_sec", "temperature")
    lines = tag_lines(read_table(spark, folder, "sensor_lines")).select(nowhere, F.col("line_no").alias("position"), *parsed)
    records = tag_records(read_table(spark, folder, "topic_records"))
    topic = records.select(F.col("topic_partition").alias("part_no"), F.col("rec_offset").alias("position"), *parsed)
    return merge_sources({"readings": typed, "lines": lines, "topic": topic})


def merged_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings from the typed source, the landed lines and the topic in one frame."""
    return valid_readings(feed_rows(spark, folder))


HISTORY_KEY = ["id", "ts_sec", "temperature"]
# Timestamps from here on are in milliseconds.
SECONDS_LIMIT = 100_000_000_000


def reading_history_load(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    """Load all three feeds into one history table, a folder per UTC day; returns the table.

    Timestamps in milliseconds are repaired.  Readings equal in sensor, second and temperature
    are one, by whichever feed and however often they came, so loading the same input again
    into ``history`` adds nothing.  Unusable rows are listed once in ``<history>_quarantine``.
    """
    work = new_run_dir(spark, "reading_history_load")
    history = history or work + "/history"
    seconds = F.when(F.col("ts_sec") >= SECONDS_LIMIT, F.floor(F.col("ts_sec") / 1000)).otherwise(F.col("ts_sec")).cast("long")
    usable = F.col("temperature").isNotNull() & F.col("ts_sec").between(0, SECONDS_LIMIT - 1)
    # Stored first: the history and the quarantine both come from it, and text is parsed once.
    repaired = write_table(feed_rows(spark, folder).withColumn("ts_sec", seconds).withColumn("usable", F.coalesce(usable, F.lit(False))), work + "/rows")
    new = repaired.where("usable").select(*HISTORY_KEY).dropDuplicates(HISTORY_KEY).withColumn("event_date", utc_day(F.col("ts_sec")))
    schema = "id string, ts_sec long, temperature double, event_date date"
    if path_exists(spark, history):
        # With the day in the key, only the days that the new rows fall on are read.
        new = new.join(spark.read.schema(schema).parquet(history), [*HISTORY_KEY, "event_date"], "left_anti")
    # Few files per day; adaptive execution splits a day that holds far more than most.
    new.select(*HISTORY_KEY, "event_date").hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(history)

    quarantine = history + "_quarantine"
    unusable = repaired.where("not usable").select(F.col("source").alias("feed"), "part_no", "position")
    if path_exists(spark, quarantine):
        there = spark.read.schema(unusable.schema).parquet(quarantine)
        same = [unusable[c].eqNullSafe(there[c]) for c in unusable.columns]
        unusable = unusable.join(there, same, "left_anti")
    unusable.write.mode("append").parquet(quarantine)
    return spark.read.schema(schema).parquet(history)


# Reference SQL (DuckDB dialect), over views named after the tables.
MERGED_READINGS_SQL = f"""
SELECT 'readings' AS source, CAST(NULL AS INTEGER) AS part_no, seq AS position, id, ts_sec, temperature
FROM sensor_readings WHERE temperature IS NOT NULL
UNION ALL
SELECT 'lines', CAST(NULL AS INTEGER), line_no, id, ts_sec, temperature FROM ({TRIMMED_LINE_READINGS_SQL})
UNION ALL
SELECT 'topic', topic_partition, rec_offset, id, ts_sec, temperature FROM ({TOPIC_INGEST_SQL})
"""

READING_HISTORY_SQL = f"""
WITH repaired AS (
  SELECT id, CASE WHEN ts_sec >= 100000000000 THEN ts_sec // 1000 ELSE ts_sec END AS ts_sec, temperature
  FROM ({MERGED_READINGS_SQL})
)
SELECT id, ts_sec, any_value(temperature) AS temperature, CAST(epoch_ms(ts_sec * 1000) AS DATE) AS event_date
FROM repaired WHERE ts_sec BETWEEN 0 AND 99999999999 GROUP BY id, ts_sec, temperature + 0.0
"""
