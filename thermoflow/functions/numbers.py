"""Numeric parsing and formatting with the JVM's ``Long``/``Double`` text rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LONG_TEXT = r"^[+-]?[0-9]+$"
# Spark's cast also takes ``nan``, ``inf`` and ``infinity`` in any case; the JVM parser
# takes only ``NaN`` and ``Infinity`` (optionally signed).
_SPECIAL_ANY_CASE = r"(?i)^[+-]?(nan|inf)"
_SPECIAL_JVM = r"^[+-]?(NaN|Infinity)$"


def parse_long(text: Column) -> Column:
    """64-bit integer from decimal digits with an optional sign; null when it does not parse.

    No fraction, exponent or surrounding white space is accepted; overflow gives null.
    """
    return F.when(text.rlike(_LONG_TEXT), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Double from text as the JVM reads it, accepting ``NaN``, ``Infinity``, ``-Infinity``.

    Null when the text does not parse.  The caller trims first.
    """
    bad_special = text.rlike(_SPECIAL_ANY_CASE) & ~text.rlike(_SPECIAL_JVM)
    return F.when(~bad_special, text.try_cast("double"))


def double_text(col: Column) -> Column:
    """Shortest decimal text that reads back as the same double, in the JVM's layout.

    Plain with at least one fractional digit for 1e-3 <= |x| < 1e7 (``32.0``), otherwise
    mantissa and exponent (``1.0E7``); ``NaN``, ``Infinity`` and ``-Infinity`` as words.
    """
    return col.cast("string")


def is_nan_safe(col: Column) -> Column:
    """True when ``col`` is NaN; false for null."""
    return F.coalesce(F.isnan(col), F.lit(False))


def nan_aware_min(col: Column) -> Column:
    """Aggregate minimum that is NaN as soon as one input is NaN (JVM ``math.min`` rule).

    Spark's own ``min`` orders NaN above every number and so skips it.  This stays a partial
    (map-side) aggregate.
    """
    return F.when(F.bool_or(F.isnan(col)), F.lit(float("nan"))).otherwise(F.min(col))
