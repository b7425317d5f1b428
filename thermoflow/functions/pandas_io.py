"""Keeping NaN distinct from null across pandas-backed operators.

Spark converts pandas float columns to Arrow with NaN read as a missing value, so a NaN
returned by a pandas function would arrive as null.  Functions that return doubles send
a boolean companion column per double column, and the JVM side restores the NaNs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUFFIX = "__is_nan"


def _struct(schema: str | T.StructType) -> T.StructType:
    return schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)


def double_columns(schema: str | T.StructType) -> list[str]:
    return [f.name for f in _struct(schema).fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def wire_schema(schema: str | T.StructType) -> T.StructType:
    """``schema`` plus one boolean flag column per double column."""
    st = _struct(schema)
    flags = [T.StructField(c + SUFFIX, T.BooleanType()) for c in double_columns(st)]
    return T.StructType(list(st.fields) + flags)


def mark_nans(pdf: pd.DataFrame, doubles: list[str]) -> pd.DataFrame:
    """Add the NaN flags for the ``doubles`` columns (from ``double_columns``, resolved on
    the driver) to a pandas result before it goes back to Spark.

    In a float column NaN means NaN; a null double is written as ``None`` in an object
    column.
    """
    out = pdf.copy()
    for c in doubles:
        col = out[c]
        if col.dtype == object:
            flag = col.map(lambda v: isinstance(v, float) and v != v).to_numpy(dtype=bool)
        else:
            flag = np.isnan(col.to_numpy(dtype=float))
        out[c + SUFFIX] = flag
    return out


def restore_nans(df: DataFrame, schema: str | T.StructType) -> DataFrame:
    """Turn flagged doubles back into NaN and drop the flags."""
    st = _struct(schema)
    cols = []
    for f in st.fields:
        if f.name in double_columns(st):
            cols.append(F.when(F.col(f.name + SUFFIX), F.lit(float("nan"))).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
