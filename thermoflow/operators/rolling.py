"""Rolling per-key aggregates that emit one row per input row, in arrival order.

Fields that are not aggregated keep the key's *first* values, as a keyed rolling
aggregate does: the running sum carries the first reading's timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.operators.ordered import DEFAULT_MAX_GROUP_ROWS, keyed_prefix


def rolling_sum(
    df: DataFrame,
    key: str = "id",
    order: list[str] | None = None,
    value: str = "temperature",
    ts: str = "ts_sec",
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
) -> DataFrame:
    """After every reading, the running sum of ``value`` of its key, with the key's first ``ts``.

    NaN and infinities follow IEEE addition; sums of doubles may differ from a strictly
    sequential sum in the last bits when a key is split into blocks.
    """
    order = order or ["seq"]
    out = keyed_prefix(df, [key], order, sums=[value], firsts=[ts], max_group_rows=max_group_rows)
    return sum_from_scan(out, value, ts)


def sum_from_scan(scanned: DataFrame, value: str = "temperature", ts: str = "ts_sec") -> DataFrame:
    """Rolling-sum rows from a frame carrying ``<value>_sum`` and ``<ts>_first``."""
    return scanned.withColumn(ts, F.col(f"{ts}_first")).withColumn(value, F.col(f"{value}_sum")).drop(
        f"{ts}_first", f"{value}_sum"
    )


def rolling_reduce(
    df: DataFrame,
    key: str = "id",
    order: list[str] | None = None,
    value: str = "temperature",
    ts: str = "ts_sec",
    step: float = 10.0,
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
) -> DataFrame:
    """Fold ``(acc, x) -> (x.key, acc.ts + 1, x.value + step)`` per key in order.

    The first reading passes unchanged; the n-th (n >= 2) has the first ``ts`` plus
    n - 1 and its own value plus ``step`` (the step does not accumulate).  The fold is
    neither associative nor commutative, so it is computed from the reading's position
    and the key's first timestamp rather than as a partial aggregate.
    """
    order = order or ["seq"]
    out = keyed_prefix(df, [key], order, firsts=[ts], count="_n", max_group_rows=max_group_rows)
    return reduce_from_scan(out, value, ts, step)


def reduce_from_scan(scanned: DataFrame, value: str = "temperature", ts: str = "ts_sec", step: float = 10.0, n: str = "_n") -> DataFrame:
    """Rolling-reduce rows from a frame carrying ``<ts>_first`` and the position ``n``."""
    return (
        scanned.withColumn(ts, F.col(f"{ts}_first") + F.col(n) - F.lit(1))
        .withColumn(value, F.when(F.col(n) == 1, F.col(value)).otherwise(F.col(value) + F.lit(step)))
        .drop(f"{ts}_first", n)
    )


def running_totals(
    df: DataFrame,
    key: str = "id",
    order: list[str] | None = None,
    value: str = "temperature",
    ts: str = "ts_sec",
    out: str = "temperature_sum",
) -> DataFrame:
    """Latest rolling sum per key: the key's first ``ts`` (by ``order``) and its total.

    A plain aggregation with map-side combine; on a stream it is kept up to date per
    micro-batch in update mode.
    """
    order = order or ["seq"]
    first = F.min(F.struct(*[F.col(c) for c in order], F.col(ts).alias("_ts")))
    return df.groupBy(key).agg(first.alias("_first"), F.sum(value).alias(out)).select(
        key, F.col("_first._ts").alias(ts), out
    )
