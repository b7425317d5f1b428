"""Order-sensitive scans that stay parallel when one key holds a large share of rows.

Per-key "previous value", running sums, running counts and first values are window
functions over ``partitionBy(key).orderBy(order)``.  Done naively, every row of a key
lands in one task, and a key that holds a third of all rows then becomes a single task
of a third of the data.  Here a key is cut into consecutive *blocks* of its order range
when it holds more than ``max_group_rows`` rows:

1. One aggregation finds the hot keys, another the quantiles of their order that cut them
   into even blocks.  At most ``rows / max_group_rows`` keys can be hot, so that table has a
   proven size bound; it is broadcast when small and shuffle-joined otherwise.
2. Window functions run over ``partitionBy(key, block)``: bounded groups.
3. For hot keys, a small per-block summary (count, sum, last and first values) is
   scanned in block order to give each block what came before it (its *carry*), which is
   joined back on ``(key, block)``.

Blocks are monotone in the order, so results equal the plain per-key window.  When no
key is hot (the usual case for modest data) steps 1's join and step 3 are skipped and the
plan is a single window over ``(key, block=0)``.

``global_prefix_max`` is the same idea for a running maximum over *all* rows (the
event-time watermark): blocks are ranges of the order column.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoflow.session import cut_lineage

# Rows per (key, block) group before a key is cut into blocks.
DEFAULT_MAX_GROUP_ROWS = 2_000_000
# Rows per block of a global running maximum.
DEFAULT_ROWS_PER_BLOCK = 1_000_000
# Largest small side (rows) that is broadcast rather than shuffle-joined.
BROADCAST_ROW_LIMIT = 500_000

# Rows that one task sorts or groups at a time, however large the table.
ROWS_PER_TASK = 250_000

BLK = "_blk"
HOT = "_hot"


@dataclass
class Blocked:
    """A frame with a ``_blk`` column; ``carry_rows`` bounds the rows of its block summary.

    ``carry_rows == 0`` means no key is hot and every row is in block 0.  ``largest`` is the
    number of rows of the largest key.
    """

    df: DataFrame
    keys: list[str]
    order: list[str]
    carry_rows: int
    largest: int


def numeric_order(df: DataFrame, name: str) -> Column:
    """Numeric view of an order column (timestamps as microseconds)."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(name).cast("timestamp"))
    return F.col(name)


def even_tasks(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal out ``rows`` rows by ``keys`` so that a task gets about ``ROWS_PER_TASK`` of them.

    Sorting and grouping by these keys and further ones then needs no other exchange, and the
    memory of a task stays the same while the table grows.
    """
    if rows <= ROWS_PER_TASK:
        return df.repartition(*keys)
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK)), *keys)


def one_block(df: DataFrame, keys: list[str], order: list[str], largest: int) -> Blocked:
    """Every key as one block, for keys known to have at most ``largest`` rows."""
    return Blocked(df.withColumn(BLK, F.lit(0).cast("bigint")), keys, order, 0, largest)


def assign_blocks(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
) -> Blocked:
    """Cut keys with more than ``max_group_rows`` rows into even blocks of their order.

    Block borders are approximate quantiles of the leading order column, so single values far
    off don't change them.  Rows with the same value there stay in one block.  Without hot keys
    this runs one aggregation over ``keys`` only.
    """
    lead = numeric_order(df, order[0])
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    blocks = F.ceil(F.col("_rows") / F.lit(max_group_rows)).cast("bigint")
    sizes = sizes.withColumn("_nb", F.when(F.col("_rows") > max_group_rows, blocks))
    summary = sizes.agg(F.count("_nb").alias("keys"), F.sum("_nb").alias("blocks"), F.max("_nb").alias("most"), F.max("_rows").alias("largest")).first()
    n_hot, n_blocks, largest = summary["keys"], summary["blocks"] or 0, summary["largest"] or 0
    if n_hot == 0:
        return one_block(df, keys, order, largest)
    hot = sizes.where(F.col("_nb").isNotNull()).select(*keys, "_nb")
    if n_hot <= BROADCAST_ROW_LIMIT:
        hot = F.broadcast(hot)
    borders = df.join(hot, keys).groupBy(*keys).agg(F.max("_nb").alias("_nb"), even_borders(lead, summary["most"]).alias("_borders"))
    side = cut_lineage(borders, "hot_keys")
    if n_hot * summary["most"] <= BROADCAST_ROW_LIMIT:
        side = F.broadcast(side)
    # Keys with fewer blocks than the largest one use every so many of their borders.
    blk = F.floor(place_among(lead, F.col("_borders"), summary["most"]) * F.col("_nb") / F.lit(summary["most"]))
    out = (
        df.join(side, keys, "left")
        .withColumn(HOT, F.col("_nb").isNotNull())
        .withColumn(BLK, F.when(F.col("_nb").isNull(), F.lit(0)).otherwise(blk).cast("bigint"))
        .drop("_borders", "_nb")
    )
    return Blocked(out, keys, order, int(n_blocks), largest)


def even_borders(value: Column, parts: int) -> Column:
    """Aggregate: the values that cut the rows into about equal ``parts``, whatever their spread."""
    shares = [i / parts for i in range(1, parts)] or [1.0]
    return F.percentile_approx(value, shares, max(10_000, 10 * parts))


def place_among(value: Column, borders: Column, parts: int) -> Column:
    """How many of ``parts - 1`` sorted borders lie below ``value``, by binary search."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(max(parts - 1, 1).bit_length()))])
    below = lambda at: (at <= parts - 1) & F.coalesce(F.get(borders, at - 1) < value, F.lit(False))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(below(at + step), at + step).otherwise(at))


def added(before: Column, now: Column) -> Column:
    """Sum of two partial sums, either of which is null while only nulls have been seen."""
    return F.when(before.isNull(), now).when(now.isNull(), before).otherwise(before + now)


def join_per_key(data: Blocked, side: DataFrame) -> Blocked:
    """Left-join a table with one row per key.

    The table first meets the keys' blocks, one row each, and then the rows by key and block,
    so a hot key's rows stay spread over its blocks.
    """
    seeds = data.df.select(*data.keys, BLK).distinct().join(side, data.keys)
    return Blocked(data.df.join(seeds, [*data.keys, BLK], "left"), data.keys, data.order, data.carry_rows, data.largest)


def keyed_prefix(
    data: DataFrame | Blocked,
    keys: list[str] | None = None,
    order: list[str] | None = None,
    *,
    sums: tuple[str, ...] | list[str] = (),
    lasts: tuple[str, ...] | list[str] = (),
    firsts: tuple[str, ...] | list[str] = (),
    count: str | None = None,
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
    keep_blocks: bool = False,
) -> DataFrame | Blocked:
    """Per-key scans in ``order``; one output row per input row.

    Adds, for each column ``c``:

    - ``c_sum`` for ``c`` in ``sums``: running sum up to and including the row;
    - ``c_prev`` for ``c`` in ``lasts``: the value at the key's previous row (null first);
    - ``c_first`` for ``c`` in ``firsts``: the value at the key's first row;
    - ``count``: the row's 1-based position within its key.

    ``order`` must give a total order within a key.  With ``keep_blocks`` the result is
    returned as a ``Blocked`` so a later scan over the same keys reuses its blocks.
    """
    blocked = data if isinstance(data, Blocked) else assign_blocks(data, keys, order, max_group_rows)
    keys, order = blocked.keys, blocked.order
    df = blocked.df
    w = Window.partitionBy(*keys, BLK).orderBy(*order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("_rn", F.row_number().over(w))
    for c in sums:
        df = df.withColumn(f"{c}_sum", F.sum(c).over(run))
    for c in lasts:
        df = df.withColumn(f"{c}_prev", F.lag(c).over(w))
    for c in firsts:
        df = df.withColumn(f"{c}_first", F.first(c).over(run))
    if blocked.carry_rows == 0:
        if count:
            df = df.withColumn(count, F.col("_rn").cast("bigint"))
        df = df.drop("_rn")
        return Blocked(df, keys, order, 0, blocked.largest) if keep_blocks else df.drop(BLK)

    # Block summaries of hot keys, scanned in block order into carries.
    ostruct = F.struct(*order)
    base = blocked.df
    aggs = [F.count(F.lit(1)).alias("_bn")]
    aggs += [F.sum(c).alias(f"_bs_{c}") for c in sums]
    aggs += [F.max_by(c, ostruct).alias(f"_bl_{c}") for c in lasts]
    aggs += [F.min_by(c, ostruct).alias(f"_bf_{c}") for c in firsts]
    blocks = base.where(F.col(HOT)).groupBy(*keys, BLK).agg(*aggs)
    wk = Window.partitionBy(*keys).orderBy(BLK)
    before = wk.rowsBetween(Window.unboundedPreceding, -1)
    whole = wk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry = blocks.select(
        *keys,
        BLK,
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_cn"),
        *[F.sum(f"_bs_{c}").over(before).alias(f"_cs_{c}") for c in sums],
        *[F.lag(f"_bl_{c}").over(wk).alias(f"_cl_{c}") for c in lasts],
        *[F.first(f"_bf_{c}").over(whole).alias(f"_cf_{c}") for c in firsts],
    )
    if blocked.carry_rows <= BROADCAST_ROW_LIMIT:
        carry = F.broadcast(carry)
    df = df.join(carry, [*keys, BLK], "left")
    hot = F.col(HOT)
    for c in sums:
        df = df.withColumn(f"{c}_sum", F.when(hot, added(F.col(f"_cs_{c}"), F.col(f"{c}_sum"))).otherwise(F.col(f"{c}_sum")))
    for c in lasts:
        df = df.withColumn(f"{c}_prev", F.when(hot & (F.col("_rn") == 1), F.col(f"_cl_{c}")).otherwise(F.col(f"{c}_prev")))
    for c in firsts:
        df = df.withColumn(f"{c}_first", F.when(hot, F.col(f"_cf_{c}")).otherwise(F.col(f"{c}_first")))
    if count:
        df = df.withColumn(count, (F.col("_rn") + F.coalesce(F.col("_cn"), F.lit(0))).cast("bigint"))
    helper = ["_rn", "_cn", *[f"_cs_{c}" for c in sums], *[f"_cl_{c}" for c in lasts], *[f"_cf_{c}" for c in firsts]]
    df = df.drop(*helper)
    if keep_blocks:
        return Blocked(df, keys, order, blocked.carry_rows, blocked.largest)
    return df.drop(BLK, HOT)


def drop_blocks(data: DataFrame | Blocked) -> DataFrame:
    """The plain frame of a ``Blocked`` without its helper columns."""
    df = data.df if isinstance(data, Blocked) else data
    return df.drop(*[c for c in (BLK, HOT) if c in df.columns])


def global_prefix_max(
    df: DataFrame,
    order: list[str],
    value: str,
    out: str,
    inclusive: bool = False,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Running maximum of ``value`` over all rows in ``order``, as column ``out``.

    With ``inclusive=False`` a row sees only rows strictly before it (null for the first
    row).  Rows are cut into blocks of the leading order column's range; each block is
    scanned in parallel and the block maxima (one row per block) give each block the
    maximum of everything before it.
    """
    n = df.count()
    upper = Window.currentRow if inclusive else -1
    if n <= rows_per_block:
        # Bounded by rows_per_block: a single ordered scan is cheapest.
        w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
        return df.withColumn(out, F.max(value).over(w))
    nb = math.ceil(n / rows_per_block)
    lead = numeric_order(df, order[0])
    borders = df.agg(even_borders(lead, nb)).first()[0]
    blocked = df.withColumn(BLK, place_among(lead, F.lit(borders), nb).cast("bigint"))
    w = Window.partitionBy(BLK).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    within = blocked.withColumn(out, F.max(value).over(w))
    block_max = blocked.groupBy(BLK).agg(F.max(value).alias("_bm"))
    carry = block_max.select(
        BLK, F.max("_bm").over(Window.orderBy(BLK).rowsBetween(Window.unboundedPreceding, -1)).alias("_cm")
    )
    if nb <= BROADCAST_ROW_LIMIT:
        carry = F.broadcast(carry)
    return within.join(carry, BLK, "left").withColumn(out, F.greatest(F.col(out), F.col("_cm"))).drop(BLK, "_cm")
