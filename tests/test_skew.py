"""Hot keys cut into blocks give exactly the plain per-key results; plans stay parallel."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from thermoflow.operators import alerts, rolling, text
from thermoflow.operators.ordered import assign_blocks, global_prefix_max, keyed_prefix

SCHEMA = "seq long, id string, ts_sec long, temperature double"


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    rows = []
    for seq in range(3000):
        # One key holds about half of all rows, a second about a tenth.
        r = rnd.random()
        ident = "hot" if r < 0.5 else "warm" if r < 0.6 else f"k{rnd.randrange(40)}"
        t = rnd.choice([rnd.uniform(-20, 60), 30.0, 0.0, float("nan")]) if rnd.random() < 0.05 else round(rnd.uniform(0, 50), 2)
        rows.append((seq * 7 + rnd.randrange(3), ident, 1_000_000 + seq // 3, t))
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(6)


def _collect(df, cols):
    return sorted(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.select(*cols).collect())


def test_keyed_prefix_blocks_match_plain_window(spark, skewed):
    blocked = keyed_prefix(skewed, ["id"], ["seq"], sums=["temperature"], lasts=["temperature"], firsts=["ts_sec"], count="n", max_group_rows=100)
    w = Window.partitionBy("id").orderBy("seq")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plain = (
        skewed.withColumn("temperature_sum", F.sum("temperature").over(run))
        .withColumn("temperature_prev", F.lag("temperature").over(w))
        .withColumn("ts_sec_first", F.first("ts_sec").over(run))
        .withColumn("n", F.row_number().over(w).cast("bigint"))
    )
    cols = ["seq", "id", "temperature_prev", "ts_sec_first", "n"]
    assert _collect(blocked, cols) == _collect(plain, cols)
    a = {r.seq: r.temperature_sum for r in blocked.collect()}
    b = {r.seq: r.temperature_sum for r in plain.collect()}
    for k, v in b.items():
        assert (v != v and a[k] != a[k]) or abs(a[k] - v) <= 1e-6 * max(1.0, abs(v))


def test_blocks_of_a_hot_key_are_even_despite_outliers(spark):
    rows = spark.range(20_000).select(F.lit("hot").alias("id"), F.when(F.col("id") == 7, F.lit(10**15)).otherwise(F.col("id")).alias("seq"))
    rows = rows.unionByName(spark.range(3_000).select(F.lit("warm").alias("id"), F.col("id").alias("seq")))
    for limit in (1_000, 6_000):
        blocked = assign_blocks(rows, ["id"], ["seq"], limit)
        sizes = blocked.df.groupBy("id", "_blk").count().collect()
        assert max(r["count"] for r in sizes) <= 2 * limit
        assert len(sizes) == blocked.carry_rows + (limit == 6_000)


def test_operators_independent_of_block_size(spark, skewed):
    for op, cols in [
        (lambda m: alerts.jump_alerts(skewed, max_group_rows=m), ["seq", "previous_temperature"]),
        (lambda m: alerts.jump_alerts(skewed, initial=0.0, max_group_rows=m), ["seq", "previous_temperature"]),
        (lambda m: rolling.rolling_reduce(skewed, max_group_rows=m), ["seq", "ts_sec", "temperature"]),
        (lambda m: alerts.rising_alerts_event_clock(skewed, max_group_rows=m, rows_per_block=m), ["id", "fire_at"]),
    ]:
        assert _collect(op(60), cols) == _collect(op(10**9), cols)


def test_global_prefix_max_blocks(spark, skewed):
    a = global_prefix_max(skewed, ["seq"], "ts_sec", "m", inclusive=False, rows_per_block=100)
    b = global_prefix_max(skewed, ["seq"], "ts_sec", "m", inclusive=False, rows_per_block=10**9)
    assert _collect(a, ["seq", "m"]) == _collect(b, ["seq", "m"])
    c = global_prefix_max(skewed, ["seq"], "ts_sec", "m", inclusive=True, rows_per_block=100)
    rows = sorted((r.seq, r.ts_sec, r.m) for r in c.collect())
    best = None
    for seq, ts, m in rows:
        best = ts if best is None else max(best, ts)
        assert m == best


def test_running_word_count_hot_word(spark):
    # Made-up text in which one word is most of all tokens.
    lines = [(i, " ".join(["the"] * (i % 5 + 1) + [f"w{i % 13}"])) for i in range(400)]
    df = spark.createDataFrame(lines, "line_no long, value string")
    a = text.running_word_count(df, max_group_rows=50)
    b = text.running_word_count(df, max_group_rows=10**9)
    assert _collect(a, ["line_no", "token_pos", "word", "count"]) == _collect(b, ["line_no", "token_pos", "word", "count"])
    counts = [r["count"] for r in a.where("word = 'the'").orderBy("line_no", "token_pos").collect()]
    assert counts == list(range(1, len(counts) + 1))


def test_word_count_plan_combines_before_shuffle(spark):
    df = spark.createDataFrame([("a b a",)], "value string")
    plan = text.word_count(df)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ordered_scan_partitions_by_key_and_block(spark, skewed):
    plan = alerts.jump_alerts(skewed, max_group_rows=60)._jdf.queryExecution().executedPlan().toString()
    assert "_blk" in plan and "SinglePartition" not in plan


def test_long_rising_runs_cut_into_blocks(spark):
    # Made-up readings with long runs of rises, so runs span several blocks.
    rows, seq = [], 0
    for ident, n in [("a", 40), ("b", 7), ("c", 1)]:
        t = 1.0
        for i in range(n):
            t = t + 0.5 if i % 13 else t - 3.0
            rows.append((seq, ident, 1000 + 2 * i, t))
            seq += 1
    df = spark.createDataFrame(rows, SCHEMA)
    whole = _collect(alerts.rising_alerts_event_clock(df), ["id", "fire_at"])
    for k in (1, 3, 11):
        assert _collect(alerts.rising_alerts_event_clock(df, max_group_rows=k), ["id", "fire_at"]) == whole
    assert len(whole) > 5
