"""Days and hours in UTC, whatever time zone the session shows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(seconds: Column) -> Column:
    """The UTC date of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / 86_400).cast("int"))


def utc_hour(moment: Column) -> Column:
    """The start of a timestamp's UTC clock hour."""
    seconds = F.unix_seconds(moment)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
