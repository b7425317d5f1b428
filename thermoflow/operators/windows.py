"""Event-time and arrival-time window minimums, late-row handling and window reduces.

Windows are epoch-aligned and half-open ``[start, end)``; empty windows give no row.
Minimums are NaN as soon as one reading in the window is NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.numbers import nan_aware_min
from thermoflow.operators.ordered import DEFAULT_ROWS_PER_BLOCK, even_tasks, global_prefix_max

# Seconds of a key's readings that stay together when short windows are computed.
SPAN = 3600
WINDOW_COLUMNS = ["window_start", "window_end"]


def _window(time_col: str, size: str, slide: str | None):
    return F.window(time_col, size, slide) if slide else F.window(time_col, size)


def window_min(
    df: DataFrame,
    size: str,
    slide: str | None = None,
    time_col: str = "event_time",
    key: str = "id",
    value: str = "temperature",
    out: str = "min_temperature",
) -> DataFrame:
    """Minimum of ``value`` per ``key`` and time window; every row counts.

    On a stream with a watermark on ``time_col`` this is the append-mode windowed
    aggregate: each window is emitted once, when the watermark passes its end.
    """
    return df.groupBy(key, _window(time_col, size, slide).alias("w")).agg(nan_aware_min(F.col(value)).alias(out)).select(
        key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), out
    )


def short_window_min(
    df: DataFrame, size: int, slide: int, ts: str = "ts_sec", key: str = "id", value: str = "temperature", out: str = "min_temperature"
) -> DataFrame:
    """``window_min`` for windows of ``size`` seconds so short that most hold few rows.

    Grouping before the exchange would then save nothing and hold every row once per window.
    Instead rows are dealt out by key and span of time first, those near a border to both
    spans, and are copied into their windows only there.
    """
    newest = F.col(ts) - F.pmod(F.col(ts), F.lit(slide))
    oldest = newest - (size - 1) // slide * slide
    span = lambda second: F.floor(second / SPAN)
    spread = df.select(key, value, ts, F.explode(F.array_distinct(F.array(span(oldest), span(newest)))).alias("_span"))
    dealt = even_tasks(spread, df.count(), key, "_span")
    windows = dealt.select(key, value, ts, "_span", F.explode(F.sequence(oldest, newest, F.lit(slide).cast("long"))).alias("_start"))
    inside = windows.where((span(F.col("_start")) == F.col("_span")) & (F.col("_start") + size > F.col(ts)))
    return inside.groupBy(key, "_span", "_start").agg(nan_aware_min(F.col(value)).alias(out)).select(
        key, F.timestamp_seconds("_start").alias("window_start"), F.timestamp_seconds(F.col("_start") + size).alias("window_end"), out
    )


def merge_window_mins(partials: DataFrame, key: str = "id", out: str = "min_temperature") -> DataFrame:
    """Merge partial window minimums (several rows per key and window) into one row each."""
    return partials.groupBy(key, *WINDOW_COLUMNS).agg(nan_aware_min(F.col(out)).alias(out))


def stream_window_min(
    stream: DataFrame,
    size: str,
    slide: str | None,
    delay: str,
    time_col: str = "event_time",
    key: str = "id",
    value: str = "temperature",
) -> DataFrame:
    """Streaming window minimum with a watermark of ``delay`` behind the largest event time.

    Rows behind the watermark are dropped by Spark's state store at micro-batch
    granularity; windows are emitted once, when closed, in append mode.
    """
    return window_min(stream.withWatermark(time_col, delay), size, slide, time_col, key, value)


def window_min_drop_late(
    df: DataFrame,
    size: str,
    slide: str | None,
    delay_seconds: int,
    order: list[str],
    ts: str = "ts_sec",
    time_col: str = "event_time",
    key: str = "id",
    value: str = "temperature",
    count_dropped: bool = False,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
    newest_before: int | None = None,
) -> DataFrame:
    """Window minimum that drops (reading, window) pairs behind an ideal watermark.

    The watermark seen by a reading is the largest ``ts`` (seconds) among all readings
    before it in ``order``, over every key.  A pair is late when the window's end plus
    ``delay_seconds`` is at or before that watermark; a sliding-window reading can count
    in some windows and miss others.  Windows holding only late pairs give no row; with
    ``count_dropped`` each row also has ``dropped_rows``, its late pairs.  When ``df`` continues
    earlier input, ``newest_before`` is the largest ``ts`` there.
    """
    marked = global_prefix_max(df, order, ts, "_wm", inclusive=False, rows_per_block=rows_per_block)
    if newest_before is not None:
        marked = marked.withColumn("_wm", F.greatest("_wm", F.lit(newest_before)))
    pairs = marked.select(key, value, "_wm", _window(time_col, size, slide).alias("w"))
    late = F.coalesce((F.unix_seconds(F.col("w.end")) + F.lit(delay_seconds)) <= F.col("_wm"), F.lit(False))
    kept_value = F.when(~late, F.col(value))
    aggs = [nan_aware_min(kept_value).alias("min_temperature"), F.count(kept_value).alias("_kept")]
    if count_dropped:
        aggs.append(F.count(F.when(late, F.lit(1))).alias("dropped_rows"))
    grouped = pairs.groupBy(key, "w").agg(*aggs).where(F.col("_kept") > 0)
    cols = [key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "min_temperature"]
    if count_dropped:
        cols.append("dropped_rows")
    return grouped.select(*cols)
