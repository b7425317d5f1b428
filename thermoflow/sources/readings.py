"""The canonical readings frame and adapters that produce it.

``seq, id, ts_sec, temperature, event_time``: ``seq`` is the arrival order that every
order-sensitive operator follows, ``event_time`` is ``ts_sec`` read as seconds since
1970-01-01 UTC.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Millisecond values put in the seconds field by mistake have 13 digits; event-time work
# leaves every ts_sec at or above this bound out.
SECONDS_LIMIT = 10**11


READINGS_DDL = "seq long, id string, ts_sec long, temperature double"


def readings_from_rows(spark: SparkSession, rows: list[tuple[str, int, float]]) -> DataFrame:
    """A readings frame from ``(id, ts_sec, temperature)`` tuples; ``seq`` is the list index."""
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], READINGS_DDL)


def id_and_temperature(df: DataFrame) -> DataFrame:
    """The ``(id, temperature)`` projection used before keying and windowing."""
    return df.select("id", "temperature")


def valid_readings(df: DataFrame, temp: str = "temperature") -> DataFrame:
    """Readings with a temperature (NaN included): a null temperature is incomplete."""
    return df.where(F.col(temp).isNotNull())


def incomplete_readings(df: DataFrame, temp: str = "temperature") -> DataFrame:
    """The readings ``valid_readings`` sets aside."""
    return df.where(F.col(temp).isNull())


def with_event_time(df: DataFrame, ts: str = "ts_sec", out: str = "event_time") -> DataFrame:
    """Add ``event_time`` from epoch seconds."""
    return df.withColumn(out, F.timestamp_seconds(F.col(ts)))


def event_time_readings(df: DataFrame, ts: str = "ts_sec") -> DataFrame:
    """Valid readings whose timestamp is in seconds, with their event time."""
    return with_event_time(valid_readings(df).where(F.col(ts) < SECONDS_LIMIT), ts)


def canonical_readings(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(readings, set_aside)`` from a typed source with ``seq, id, ts_sec, temperature``.

    Readings keep their values unchanged (NaN stays, millisecond timestamps are not
    corrected) and gain ``event_time``; readings with a null temperature are set aside.
    """
    cols = ["seq", "id", "ts_sec", "temperature"]
    good = with_event_time(valid_readings(df).select(*cols))
    bad = incomplete_readings(df).select(*cols)
    return good, bad


def merge_sources(frames: dict[str, DataFrame]) -> DataFrame:
    """One stream of readings from several sources, duplicates kept.

    Each frame has ``part_no, position, id, ts_sec, temperature``; the result adds
    ``source`` with the frame's name.
    """
    parts = [
        df.select(
            F.lit(name).alias("source"),
            F.col("part_no").cast("int").alias("part_no"),
            F.col("position").cast("bigint").alias("position"),
            "id",
            "ts_sec",
            "temperature",
        )
        for name, df in frames.items()
    ]
    return reduce(DataFrame.unionByName, parts)
