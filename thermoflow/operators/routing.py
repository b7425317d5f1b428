"""Stateless routing: threshold filters, labelled splits, side outputs, unions, connect.

Comparisons follow the JVM's rules for doubles: any ordered comparison with NaN is
false, so NaN is never "high" and never "freezing" (Spark alone would order NaN above
every number).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HIGH_THRESHOLD = 30.0
FREEZING_THRESHOLD = 32.0


def above(col: Column, threshold: float) -> Column:
    """``col > threshold`` with NaN false."""
    return (col > F.lit(threshold)) & ~F.isnan(col)


def below(col: Column, threshold: float) -> Column:
    """``col < threshold`` with NaN false."""
    return (col < F.lit(threshold)) & ~F.isnan(col)


def high_filter(df: DataFrame, threshold: float = HIGH_THRESHOLD, col: str = "temperature") -> DataFrame:
    """Readings strictly above ``threshold``; null, NaN and the threshold itself are dropped."""
    return df.where(above(F.col(col), threshold))


def high_low_label(col: Column, threshold: float = HIGH_THRESHOLD) -> Column:
    """``'high'`` above the threshold, else ``'low'`` (the threshold and NaN are low)."""
    return F.when(above(col, threshold), F.lit("high")).otherwise(F.lit("low"))


def freezing_label(col: Column, threshold: float = FREEZING_THRESHOLD) -> Column:
    """``'freezing-alerts'`` below the threshold, else ``'main'`` (the threshold and NaN are main)."""
    return F.when(below(col, threshold), F.lit("freezing-alerts")).otherwise(F.lit("main"))


def split(df: DataFrame, labeler: Callable[[DataFrame], Column], routes: str = "routes") -> DataFrame:
    """Attach route labels: ``labeler`` returns an array of labels (or one label) per row."""
    labels = labeler(df)
    if not isinstance(df.select(labels).schema[0].dataType, T.ArrayType):
        labels = F.array(labels)
    return df.withColumn(routes, labels)


def split_high_low(df: DataFrame, threshold: float = HIGH_THRESHOLD, col: str = "temperature") -> DataFrame:
    """Label each row ``high`` or ``low`` in a ``routes`` array column."""
    return df.withColumn("routes", F.array(high_low_label(F.col(col), threshold)))


def select_routes(split_df: DataFrame, *names: str, routes: str = "routes") -> DataFrame:
    """Rows carrying any of the route ``names``; the ``routes`` column is removed."""
    wanted = F.array(*[F.lit(n) for n in names])
    return split_df.where(F.arrays_overlap(F.col(routes), wanted)).drop(routes)


def tag_outputs(split_df: DataFrame, outputs: dict[str, list[str]], routes: str = "routes", out: str = "output") -> DataFrame:
    """One row per (row, output) for every output whose route names the row carries.

    ``outputs`` maps an output name to the route labels it selects, for example
    ``{"high": ["high"], "low": ["low"], "all": ["high", "low"]}``.  The input is read
    once; write the result partitioned by ``out`` to deliver every output in one pass.
    """
    names = F.filter(
        F.array(
            *[
                F.when(F.arrays_overlap(F.col(routes), F.array(*[F.lit(r) for r in sel])), F.lit(name))
                for name, sel in outputs.items()
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return split_df.withColumn(out, F.explode(names)).drop(routes)


def union_all(*frames: DataFrame) -> DataFrame:
    """Merge same-schema streams or tables by column name; duplicates stay."""
    return reduce(DataFrame.unionByName, frames)


def connect(
    left: DataFrame,
    right: DataFrame,
    map_left: Callable[[DataFrame], DataFrame],
    map_right: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Co-map two inputs of possibly different types into one stream (a tagged union, not a join).

    Each side is mapped by its own function; columns missing on one side are null.
    """
    return map_left(left).unionByName(map_right(right), allowMissingColumns=True)


def status(df: DataFrame, threshold: float = HIGH_THRESHOLD, keep: list[str] | None = None) -> DataFrame:
    """``status`` per reading: ``'warning'`` with its temperature above the threshold, else
    ``'healthy'`` with a null temperature.

    The single-pass form of connecting the high and low selections: one scan, no union.
    """
    high = above(F.col("temperature"), threshold)
    return df.select(
        *(keep or []),
        "id",
        F.when(high, F.col("temperature")).alias("temperature"),
        F.when(high, F.lit("warning")).otherwise(F.lit("healthy")).alias("status"),
    )


def freezing_split(df: DataFrame, threshold: float = FREEZING_THRESHOLD, out: str = "output") -> DataFrame:
    """Tag readings ``freezing-alerts`` (below ``threshold``) or ``main``; each row goes to one output."""
    return df.withColumn(out, freezing_label(F.col("temperature"), threshold))
