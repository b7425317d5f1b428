"""String expressions with the JVM's ``String.split`` and ``String.trim`` rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters the JVM's String.trim removes: every code point from U+0000 to U+0020.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def control_trim(col: Column) -> Column:
    """Trim U+0000..U+0020 from both ends; a no-break space (U+00A0) stays."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def split_fields(col: Column, sep: str = ",") -> Column:
    """Split at every ``sep`` and drop empty fields at the end, as the JVM's split does.

    ``"a,1,"`` gives ``["a", "1"]``; ``""`` gives ``[""]``.  ``sep`` is a literal single
    character.
    """
    esc = "\\" + sep
    return F.split(F.regexp_replace(col, f"(?:{esc})+\\z", ""), esc, -1)


def space_tokens(col: Column) -> Column:
    """Tokens of a line split at every single space (U+0020), JVM style.

    Empty tokens inside and at the start stay, empty tokens at the end go; an empty line
    gives one empty token and a line of spaces only gives none.  Tabs are not separators.
    """
    stripped = F.regexp_replace(col, r" +\z", "")
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )
