"""Parsing of ``id, timestamp, temperature`` text lines into typed readings.

A line is split at every comma (empty fields at the end do not count); at least three
fields are needed and extra fields are ignored.  The timestamp and temperature are
trimmed of U+0000..U+0020; the id is trimmed too unless ``trim_id=False`` (the line-feed
jobs keep it exactly as written).  A line that fails any step is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.numbers import double_text, parse_double, parse_long
from thermoflow.functions.text import control_trim, split_fields

PARSED = "_parsed"


def parse_fields(fields: Column, trim_id: bool = True, need_timestamp: bool = True) -> Column:
    """Struct ``(ok, id, ts_sec, temperature)`` for the fields of one line.

    With ``need_timestamp=False`` the second field is not read at all (``ts_sec`` is null
    and does not affect ``ok``).
    """
    enough = F.size(fields) >= 3
    raw_id = F.get(fields, 0)
    ident = control_trim(raw_id) if trim_id else raw_id
    ts = parse_long(control_trim(F.get(fields, 1))) if need_timestamp else F.lit(None).cast("bigint")
    temp = parse_double(control_trim(F.get(fields, 2)))
    ok = enough & temp.isNotNull()
    if need_timestamp:
        ok = ok & ts.isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    return F.struct(
        ok.alias("ok"),
        ident.alias("id"),
        ts.alias("ts_sec"),
        temp.alias("temperature"),
    )


def tag_lines(df: DataFrame, value: str = "value", trim_id: bool = True, need_timestamp: bool = True) -> DataFrame:
    """Add the parse result of ``value`` as a struct column; rows are kept either way.

    Every line is split and parsed once, however many later expressions read the result.
    """
    fields = _computed_once(df.withColumn(PARSED, split_fields(F.col(value), ",")), PARSED)
    return _computed_once(fields.withColumn(PARSED, parse_fields(F.col(PARSED), trim_id, need_timestamp)), PARSED)


def _computed_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` unchanged, but Spark no longer copies the column's expression into later ones.

    It does so across projections and filters, though not across an ``explode``.
    """
    return df.withColumn(name, F.explode(F.array(name)))


def parsed_readings(tagged: DataFrame, keep: list[str]) -> DataFrame:
    """Well-formed rows of a tagged frame: ``keep`` columns then id, ts_sec, temperature."""
    return tagged.where(F.col(f"{PARSED}.ok")).select(
        *keep,
        F.col(f"{PARSED}.id").alias("id"),
        F.col(f"{PARSED}.ts_sec").alias("ts_sec"),
        F.col(f"{PARSED}.temperature").alias("temperature"),
    )


def malformed_lines(tagged: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """Rows of a tagged frame that did not parse, with their text: the quarantine."""
    return tagged.where(~F.col(f"{PARSED}.ok")).select(*keep, F.col(value).alias("value"))


def parse_lines(
    df: DataFrame,
    keep: list[str] | None = None,
    value: str = "value",
    trim_id: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Split text lines into ``(readings, quarantine)``.

    ``readings`` has ``keep`` columns plus ``id, ts_sec, temperature``; ``quarantine``
    has ``keep`` plus the raw ``value`` of each malformed line.
    """
    keep = list(keep or [])
    tagged = tag_lines(df, value, trim_id)
    return parsed_readings(tagged, keep), malformed_lines(tagged, keep, value)


def format_readings(df: DataFrame, id_col: str = "id", ts_col: str = "ts_sec", temp_col: str = "temperature") -> Column:
    """The text line ``id, ts_sec, temperature`` (comma and space) for each reading.

    The temperature is written as the shortest text that reads back as the same double,
    so parsing the line gives the reading back.
    """
    return F.concat_ws(", ", F.col(id_col), F.col(ts_col).cast("string"), double_text(F.col(temp_col)))
