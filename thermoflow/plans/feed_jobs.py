"""How the feeds and their readings hold together: state, health, agreement, exposure, corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoflow.functions.numbers import nan_aware_min
from thermoflow.functions.time import utc_hour
from thermoflow.operators.ordered import even_tasks, global_prefix_max, keyed_prefix
from thermoflow.operators.routing import FREEZING_THRESHOLD, above
from thermoflow.plans.line_jobs import ASCENDING_10S_MIN_SQL, RAW_ID_LINE_READINGS_SQL, line_readings, parsed_text_sql
from thermoflow.plans.merged_jobs import MERGED_READINGS_SQL, SECONDS_LIMIT, merged_readings
from thermoflow.plans.readings_jobs import readings
from thermoflow.plans.stream_jobs import FILES_PER_TRIGGER, Run
from thermoflow.plans.topic_jobs import TOPIC_READINGS_SQL, topic_readings
from thermoflow.session import new_run_dir
from thermoflow.sources.kafka import parse_records
from thermoflow.sources.lines import parsed_readings, tag_lines
from thermoflow.sources.readings import event_time_readings, valid_readings
from thermoflow.sources.sinks import write_table
from thermoflow.sources.tables import read_table, stream_table
from thermoflow.streaming.runner import latest, run_until_idle, to_changelog

WARNING_ABOVE = 30.0


def sensor_current_state(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """The latest temperature and status of every sensor, fed by all three feeds as streams.

    Timestamps in milliseconds are repaired.  Of several readings in a sensor's last second the
    highest counts, NaN only if there is no other.  The state is one row per sensor, and a
    maximum, so neither late nor repeated readings change it.
    """
    run = Run(spark, "sensor_current_state", run_dir)
    landed = lambda table: stream_table(spark, folder, table, FILES_PER_TRIGGER)
    feeds = [valid_readings(landed("sensor_readings")), parsed_readings(tag_lines(landed("sensor_lines")), []), parse_records(landed("topic_records"))[0]]
    typed, lines, topic = (feed.select("id", "ts_sec", "temperature") for feed in feeds)
    seconds = F.when(F.col("ts_sec") >= SECONDS_LIMIT, F.floor(F.col("ts_sec") / 1000)).otherwise(F.col("ts_sec")).cast("long")
    usable = typed.unionByName(lines).unionByName(topic).withColumn("ts_sec", seconds).where(F.col("ts_sec").between(0, SECONDS_LIMIT - 1))
    newest = F.max(F.struct("ts_sec", (~F.isnan("temperature")).alias("number"), "temperature")).alias("newest")
    run_until_idle(to_changelog(usable.groupBy("id").agg(newest), run.out, run.checkpoint))
    temperature = F.col("newest.temperature")
    return latest(spark, run.out, ["id"]).select(
        "id",
        F.timestamp_seconds("newest.ts_sec").alias("last_seen"),
        temperature.alias("temperature"),
        F.when(above(temperature, WARNING_ABOVE), "warning").otherwise("healthy").alias("status"),
    )


def feed_agreement(spark: SparkSession, folder: str, tolerance: int = 60) -> DataFrame:
    """How far the lines and the topic differ from the typed source, per sensor.

    Each reading is compared with the newest typed one of its sensor that is at most
    ``tolerance`` seconds older.  Both sides meet by sensor and span of ``tolerance`` seconds; a
    span has one typed reading per second at most, so no sensor's readings gather in one place.
    """
    finite = F.abs("temperature") < F.lit(float("inf"))
    rows = merged_readings(spark, folder).where(finite & ~F.isnan("temperature") & F.col("ts_sec").between(0, SECONDS_LIMIT - 1))
    span = F.floor(F.col("ts_sec") / tolerance)
    typed = rows.where("source = 'readings'").groupBy("id", "ts_sec").agg(F.max_by("temperature", "position").alias("typed"))
    nearby = typed.select("id", F.explode(F.array(span, span + 1)).alias("span"), F.struct("ts_sec", "typed").alias("reading")).groupBy("id", "span").agg(F.collect_list("reading").alias("nearby"))
    ts = F.col("ts_sec")
    older = F.filter("nearby", lambda r: r["ts_sec"].between(ts - tolerance, ts))
    compared = rows.where("source != 'readings'").withColumn("span", span).join(nearby, ["id", "span"], "left")
    difference = compared.select("source", "id", (F.col("temperature") - F.array_max(older)["typed"]).alias("difference"))
    return difference.groupBy("source", "id").agg(
        F.count("*").alias("readings"),
        F.count("difference").alias("compared"),
        F.avg("difference").alias("mean_difference"),
        F.max(F.abs("difference")).alias("largest_difference"),
    )


def feed_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records, unusable records, wrong times and delays per feed and hour of arrival, as a table.

    The delays' percentiles are exact: equal delays are counted first, then the counts are summed
    up in order, in blocks where an hour has very many.
    """
    arrivals = {"readings": ("sensor_readings", "arrived_at"), "lines": ("sensor_lines", "arrived_at"), "topic": ("topic_records", "rec_time")}
    parsed = {
        "readings": valid_readings(read_table(spark, folder, "sensor_readings")),
        "lines": line_readings(read_table(spark, folder, "sensor_lines"), trim_id=True),
        "topic": topic_readings(spark, folder),
    }
    rows = None
    for source, (table, clock) in arrivals.items():
        hour = utc_hour(F.col(clock)).alias("hour_start")
        every = read_table(spark, folder, table).select(F.lit(source).alias("source"), hour, F.lit(None).cast("long").alias("ts_sec"), F.lit(None).cast("long").alias("delay"), F.lit(1).alias("record"))
        delay = F.when(F.col("ts_sec").between(0, SECONDS_LIMIT - 1), F.unix_millis(clock) - F.col("ts_sec") * 1000)
        good = parsed[source].select(F.lit(source).alias("source"), hour, "ts_sec", delay.alias("delay"), F.lit(0).alias("record"))
        rows = every.unionByName(good) if rows is None else rows.unionByName(every).unionByName(good)
    group = ["source", "hour_start"]
    counted = rows.groupBy(*group, "record", "delay").agg(F.count("*").alias("n"))
    is_record, has_delay = F.col("record") == 1, F.col("delay").isNotNull()
    of = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    totals = counted.groupBy(*group).agg(of(is_record).alias("records"), of(~is_record).alias("good"), of(has_delay).alias("delays"))
    reached = keyed_prefix(counted.where(has_delay).select(*group, "delay", "n"), group, ["delay"], sums=["n"])
    share = lambda percent: F.min(F.when(100 * F.col("n_sum") >= percent * F.col("delays"), F.col("delay")))
    shares = reached.join(totals, group).groupBy(*group).agg(share(50).alias("median_delay_ms"), share(99).alias("p99_delay_ms"))
    report = totals.join(shares, group, "left").select(
        *group, "records", (F.col("records") - F.col("good")).alias("malformed"), (F.col("good") - F.col("delays")).alias("wrong_times"), "median_delay_ms", "p99_delay_ms"
    )
    return write_table(report, new_run_dir(spark, "feed_health_report") + "/report")


def sensor_hourly_exposure(spark: SparkSession, folder: str, hold: int = 60) -> DataFrame:
    """Mean temperature weighted by time, and freezing time, per sensor and UTC hour.

    A reading holds until the sensor's next one, ``hold`` seconds at most.  Repeated deliveries
    count once, and of several readings in a second the last one holds.

    A sensor's hours are worked on apart from each other.  Readings that may end the hold of one
    from the hour before are looked at there too.
    """
    hour = lambda second: F.floor(second / 3600) * 3600
    valid = readings(spark, folder).where(F.col("ts_sec").between(0, SECONDS_LIMIT - 1))
    seen_in = F.sequence(hour(F.col("ts_sec") - hold), hour(F.col("ts_sec")), F.lit(3600).cast("long"))
    spread = valid.select("id", "ts_sec", "temperature", "seq", F.explode(seen_in).alias("seen_in"))
    together = ["id", "seen_in"]
    once = even_tasks(spread, valid.count(), *together).groupBy(*together, "ts_sec", "temperature").agg(F.min("seq").alias("seq"))
    last = once.groupBy(*together, "ts_sec").agg(F.max_by("temperature", "seq").alias("temperature"))
    following = F.lead("ts_sec").over(Window.partitionBy(*together).orderBy("ts_sec"))
    until = F.least(F.coalesce(following, F.col("ts_sec") + hold), F.col("ts_sec") + hold)
    held = last.withColumn("until", until).where(F.col("seen_in") == hour(F.col("ts_sec")))
    parts = held.withColumn("hour", F.explode(F.sequence(hour(F.col("ts_sec")), hour(F.col("until") - 1), F.lit(3600).cast("long"))))
    seconds = F.least("until", F.col("hour") + 3600) - F.greatest("ts_sec", "hour")
    t, s = F.col("temperature"), F.col("seconds")
    return parts.withColumn("seconds", seconds).groupBy("id", F.timestamp_seconds("hour").alias("hour_start")).agg(
        F.sum(s).alias("covered_seconds"),
        (F.sum(t * s) / F.sum(s)).alias("mean_temperature"),
        F.coalesce(F.sum(F.when((t < FREEZING_THRESHOLD) & ~F.isnan(t), s)), F.lit(0)).alias("freezing_seconds"),
    )


def published_min_corrections(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """Windows of the line feed whose published minimum was wrong or missing, as late readings were dropped.

    Writes the minimums of all windows over all readings as a table; the corrections are its rows
    that differ from what was published.
    """
    rows = event_time_readings(line_readings(read_table(spark, folder, "sensor_lines"), trim_id=False))
    start = F.col("ts_sec") - F.pmod("ts_sec", F.lit(size))
    marked = global_prefix_max(rows, ["line_no"], "ts_sec", "newest").withColumn("start", start)
    late = F.coalesce(F.col("start") + size <= F.col("newest"), F.lit(False))
    t = F.col("temperature")
    windows = marked.groupBy("id", "start").agg(nan_aware_min(F.when(~late, t)).alias("published_minimum"), nan_aware_min(t).alias("min_temperature"), F.count_if(late).alias("late_readings"))
    ends = [F.timestamp_seconds("start").alias("window_start"), F.timestamp_seconds(F.col("start") + size).alias("window_end")]
    corrected = windows.select("id", *ends, "published_minimum", "min_temperature", "late_readings")
    written = write_table(corrected, new_run_dir(spark, "published_min_corrections") + "/minimums")
    return written.where(~F.col("published_minimum").eqNullSafe(F.col("min_temperature")))


# Reference SQL (DuckDB dialect), over views named after the tables.
_NAN = "(CAST(temperature AS VARCHAR) LIKE '%nan')"

CURRENT_STATE_SQL = f"""
WITH repaired AS (
  SELECT id, CASE WHEN ts_sec >= 100000000000 THEN ts_sec // 1000 ELSE ts_sec END AS ts_sec, temperature, {_NAN} AS is_nan
  FROM ({MERGED_READINGS_SQL})
), newest AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_sec DESC, is_nan, temperature DESC) AS place
  FROM repaired WHERE ts_sec BETWEEN 0 AND 99999999999
)
SELECT id, epoch_ms(ts_sec * 1000) AS last_seen, temperature,
       CASE WHEN temperature > 30 AND NOT is_nan THEN 'warning' ELSE 'healthy' END AS status
FROM newest WHERE place = 1
"""

FEED_AGREEMENT_SQL = f"""
WITH usable AS (
  SELECT * FROM ({MERGED_READINGS_SQL}) WHERE ts_sec BETWEEN 0 AND 99999999999 AND NOT regexp_matches(CAST(temperature AS VARCHAR), 'nan|inf')
), typed AS (
  SELECT id, ts_sec, arg_max(temperature, position) AS typed FROM usable WHERE source = 'readings' GROUP BY id, ts_sec
), compared AS (
  SELECT u.source, u.id, CASE WHEN u.ts_sec - t.ts_sec <= 60 THEN u.temperature - t.typed END AS difference
  FROM (SELECT * FROM usable WHERE source != 'readings') u ASOF LEFT JOIN typed t ON u.id = t.id AND u.ts_sec >= t.ts_sec
)
SELECT source, id, count(*) AS readings, count(difference) AS compared, avg(difference) AS mean_difference,
       max(abs(difference)) AS largest_difference
FROM compared GROUP BY source, id
"""

_TRIMMED_LINES = parsed_text_sql("SELECT value, arrived_at FROM sensor_lines", "arrived_at", trim_id=True)

FEED_HEALTH_SQL = f"""
WITH arrived AS (
  SELECT 'readings' AS source, arrived_at AS arrival FROM sensor_readings
  UNION ALL SELECT 'lines', arrived_at FROM sensor_lines UNION ALL SELECT 'topic', rec_time FROM topic_records
), good AS (
  SELECT 'readings' AS source, arrived_at AS arrival, ts_sec FROM sensor_readings WHERE temperature IS NOT NULL
  UNION ALL SELECT 'lines', arrived_at, ts_sec FROM ({_TRIMMED_LINES})
  UNION ALL SELECT 'topic', rec_time, ts_sec FROM ({TOPIC_READINGS_SQL})
), records AS (
  SELECT source, date_trunc('hour', arrival) AS hour_start, count(*) AS records FROM arrived GROUP BY ALL
), delays AS (
  SELECT source, date_trunc('hour', arrival) AS hour_start,
         CASE WHEN ts_sec BETWEEN 0 AND 99999999999 THEN epoch_us(arrival) // 1000 - ts_sec * 1000 END AS delay FROM good
), parsed AS (
  SELECT source, hour_start, count(*) AS good, count(delay) AS timed, quantile_disc(delay, 0.5) AS median, quantile_disc(delay, 0.99) AS p99
  FROM delays GROUP BY ALL
)
SELECT source, hour_start, records, records - coalesce(good, 0) AS malformed, coalesce(good - timed, 0) AS wrong_times,
       median AS median_delay_ms, p99 AS p99_delay_ms
FROM records LEFT JOIN parsed USING (source, hour_start)
"""

HOURLY_EXPOSURE_SQL = f"""
WITH once AS (
  SELECT id, ts_sec, any_value(temperature) AS temperature, min(seq) AS seq FROM sensor_readings
  WHERE temperature IS NOT NULL AND ts_sec BETWEEN 0 AND 99999999999 GROUP BY id, ts_sec, temperature + 0.0
), held AS (
  SELECT *, least(coalesce(lead(ts_sec) OVER (PARTITION BY id ORDER BY ts_sec, seq), ts_sec + 60), ts_sec + 60) AS until FROM once
), parts AS (
  SELECT *, unnest(range(ts_sec // 3600 * 3600, until, 3600)) AS hour FROM held WHERE until > ts_sec
), timed AS (SELECT *, least(until, hour + 3600) - greatest(ts_sec, hour) AS seconds FROM parts)
SELECT id, epoch_ms(hour * 1000) AS hour_start, CAST(sum(seconds) AS BIGINT) AS covered_seconds,
       sum(temperature * seconds) / sum(seconds) AS mean_temperature,
       CAST(coalesce(sum(seconds) FILTER (temperature < 32 AND NOT {_NAN}), 0) AS BIGINT) AS freezing_seconds
FROM timed GROUP BY id, hour
"""

MIN_CORRECTIONS_SQL = f"""
WITH marked AS (
  SELECT *, ts_sec - ((ts_sec % 10) + 10) % 10 AS start,
         max(ts_sec) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM ({RAW_ID_LINE_READINGS_SQL}) WHERE ts_sec < 100000000000
), whole AS (
  SELECT id, epoch_ms(start * 1000) AS window_start, count(*) FILTER (start + 10 <= newest) AS late_readings,
         CASE WHEN bool_or({_NAN}) THEN 'NaN'::DOUBLE ELSE min(temperature) END AS min_temperature
  FROM marked GROUP BY id, start
)
SELECT w.id, w.window_start, w.window_start + INTERVAL 10 SECOND AS window_end, p.min_temperature AS published_minimum,
       w.min_temperature, w.late_readings
FROM whole w LEFT JOIN ({ASCENDING_10S_MIN_SQL}) p ON w.id = p.id AND epoch_us(w.window_start) = epoch_us(p.window_start)
WHERE p.id IS NULL OR CAST(w.min_temperature + 0.0 AS VARCHAR) != CAST(p.min_temperature + 0.0 AS VARCHAR)
"""
