"""Message-topic input and output.

Records have the usual message-log shape: key and value bytes, topic, partition,
offset, create time and time type.  ``read_topic``/``publish`` talk to a broker
through Spark's Kafka connector; the decode/parse/encode steps work on any frame of
that shape, including a dump of a topic stored as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions.codec import utf8_bytes, utf8_text
from thermoflow.sources.lines import format_readings, malformed_lines, parsed_readings, tag_lines

# Column names of Spark's Kafka source mapped to the names used across this library.
KAFKA_COLUMNS = {
    "key": "rec_key",
    "value": "rec_value",
    "topic": "topic",
    "partition": "topic_partition",
    "offset": "rec_offset",
    "timestamp": "rec_time",
    "timestampType": "time_type",
}

RECORD_ID = ["topic_partition", "rec_offset"]


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    streaming: bool = True,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` from the earliest offset and return records in library names.

    Offsets are kept in the streaming checkpoint, so a restarted query resumes where it
    stopped; no consumer group or deserializer settings are needed.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    if not streaming:
        reader = reader.option("endingOffsets", "latest")
    df = reader.load()
    return df.select(*[F.col(k).alias(v) for k, v in KAFKA_COLUMNS.items()])


def decode_values(records: DataFrame) -> DataFrame:
    """``topic_partition, rec_offset, value``: the body decoded as UTF-8.

    Invalid bytes become U+FFFD, a null body stays null and an empty body is ``""``.
    """
    return records.select(*RECORD_ID, utf8_text(F.col("rec_value")).alias("value"))


def tag_records(records: DataFrame, trim_id: bool = True) -> DataFrame:
    """Records with their decoded body ``value`` and its parse result; bad records stay."""
    decoded = records.select(*RECORD_ID, "rec_time", utf8_text(F.col("rec_value")).alias("value"))
    return tag_lines(decoded, "value", trim_id)


def parse_records(records: DataFrame, trim_id: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split records into ``(readings, quarantine)``.

    Readings carry ``topic_partition, rec_offset, id, ts_sec, temperature`` (plus
    ``rec_time``); a null body, a JSON body or any parse failure is malformed and kept in
    the quarantine with its partition, offset and decoded text.
    """
    tagged = tag_records(records, trim_id)
    keep = [*RECORD_ID, "rec_time"]
    return parsed_readings(tagged, keep), malformed_lines(tagged, RECORD_ID)


def encode_readings(readings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Messages for readings: ``rec_value`` is the text ``id, ts_sec, temperature``, no key."""
    return readings.select(*(keep or []), format_readings(readings).alias("rec_value"))


def publish(
    messages: DataFrame,
    topic: str,
    brokers: str | None = None,
    folder: str | None = None,
    checkpoint: str | None = None,
):
    """Publish ``rec_value`` text as UTF-8 message values with no key.

    With ``brokers`` the messages go to a Kafka topic.  With ``folder`` they are written as a
    topic-shaped table (``key, value, topic``) that readers of a topic dump understand; other
    columns of ``messages`` are kept beside them.  A streaming frame starts a query, which is
    returned; a batch frame is written at once.
    """
    if (brokers is None) == (folder is None):
        raise ValueError("name either the brokers or a folder")
    value = utf8_bytes(F.col("rec_value")).alias("value")
    if folder is not None:
        others = [c for c in messages.columns if c != "rec_value"]
        out, kind, options = messages.select(*others, F.lit(None).cast("binary").alias("key"), value, F.lit(topic).alias("topic")), "parquet", {"path": folder}
    else:
        out, kind, options = messages.select(value), "kafka", {"kafka.bootstrap.servers": brokers, "topic": topic}
    if messages.isStreaming:
        return out.writeStream.format(kind).options(**options).option("checkpointLocation", checkpoint).start()
    out.write.format(kind).options(**options).mode("append").save()
    return None
