"""Comparison of Spark results with DuckDB results or small hand-made expectations."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["sensor_readings", "sensor_lines", "topic_records", "word_lines"]


def spark_rows(df: DataFrame) -> pd.DataFrame:
    """Collect with timestamps as epoch microseconds (dates past pandas' range survive)."""
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)) else F.col(f.name)
        for f in df.schema.fields
    ]
    table = df.select(*cols).toArrow()
    return pd.DataFrame(table.to_pylist(), columns=table.column_names, dtype=object)


def duck_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    exprs = [
        f'epoch_us("{name}") AS "{name}"' if str(typ).startswith("TIMESTAMP") else f'"{name}"'
        for name, typ in zip(rel.columns, rel.types)
    ]
    table = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").arrow()
    if hasattr(table, "read_all"):
        table = table.read_all()
    return pd.DataFrame(table.to_pylist(), columns=table.column_names, dtype=object)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) if isinstance(v, str) else (2, v) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel_tol: float = 1e-9, abs_tol: float = 1e-6):
    """Multiset equality of rows, floats within tolerance, NaN equal to NaN."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a = sorted(rows_of(actual, cols), key=_sort_key)
    e = sorted(rows_of(expected, cols), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=abs_tol), (ra, re_)
            else:
                assert x == y, (ra, re_)
