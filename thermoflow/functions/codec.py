"""Byte/text conversions for message bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(body: Column) -> Column:
    """Decode UTF-8 bytes; each invalid byte sequence becomes U+FFFD, null stays null."""
    return F.make_valid_utf8(body.cast("string"))


def utf8_bytes(text: Column) -> Column:
    """Encode text as UTF-8 bytes."""
    return F.encode(text, "UTF-8")
