"""Golden cases for the operators on small hand-made rows, odd rows included."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermoflow.functions.text import space_tokens
from thermoflow.operators import alerts, rolling, routing, text, windows
from thermoflow.sources.lines import format_readings, parse_lines
from thermoflow.sources.kafka import decode_values, parse_records
from thermoflow.sources.readings import with_event_time

SEVEN = [
    (0, "s01", 1547718199, 35.80018327300259),
    (1, "s02", 1547718201, 15.402984393403084),
    (2, "s03", 1547718202, 6.720945201171228),
    (3, "s04", 1547718205, 38.101067604893444),
    (4, "s01", 1547719199, 35.80018327300259),
    (5, "s02", 1547719201, 15.402984393403084),
    (6, "s04", 1547719205, 38.101067604893444),
]
READING_SCHEMA = "seq long, id string, ts_sec long, temperature double"


def seven(spark):
    return spark.createDataFrame(SEVEN, READING_SCHEMA)


def test_tokens_follow_jvm_split(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("   ",), ("a\tb",), ("x y",)], "value string")
    got = [r[0] for r in df.select(space_tokens(F.col("value"))).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["a\tb"], ["x", "y"]]


def test_line_tokens_positions_and_law(spark):
    lines = [(1, " a  b  "), (2, ""), (3, "   "), (4, "Ka ka, ka")]
    df = spark.createDataFrame(lines, "line_no long, value string")
    rows = text.line_tokens(df).orderBy("line_no", "token_pos").collect()
    assert [(r.line_no, r.token_pos, r.token) for r in rows] == [
        (1, 1, ""), (1, 2, "a"), (1, 3, ""), (1, 4, "b"), (2, 1, ""), (4, 1, "Ka"), (4, 2, "ka,"), (4, 3, "ka"),
    ]
    # Joining a line's tokens with single spaces gives the line without trailing spaces.
    for no, line in lines:
        toks = [r.token for r in rows if r.line_no == no]
        if toks:
            assert " ".join(toks) == line.rstrip(" ")


def test_word_counts(spark):
    df = spark.createDataFrame([("pump on",), ("pump off",), ("pump  hot",)], "value string")
    got = {r.word: r["count"] for r in text.word_count(df).collect()}
    assert got == {"pump": 3, "on": 1, "off": 1, "hot": 1, "": 1}
    got = {r.word: r["count"] for r in text.word_count(df, keep_empty=False).collect()}
    assert "" not in got and got["pump"] == 3


def test_running_word_count_per_occurrence(spark):
    df = spark.createDataFrame([(1, "pump on"), (2, "pump off"), (3, "pump  pump")], "line_no long, value string")
    rows = text.running_word_count(df).orderBy("line_no", "token_pos").collect()
    assert [(r.word, r["count"]) for r in rows] == [
        ("pump", 1), ("on", 1), ("pump", 2), ("off", 1), ("pump", 3), ("pump", 4),
    ]
    assert [r.token_pos for r in rows if r.line_no == 3] == [1, 3]


# Made-up sensor lines, deliberately malformed in the ways a line feed breaks.
PARSE_CASES = [
    (" a , 1, 2.5", ("a", 1, 2.5), (" a ", 1, 2.5)),
    ("a,1,2.5,extra", ("a", 1, 2.5), ("a", 1, 2.5)),
    ("a,oops,2.5", None, None),
    ("a,1.5,2.5", None, None),
    ("a,1", None, None),
    ("a,1,", None, None),
    ("", None, None),
    ("a,1,NaN", ("a", 1, float("nan")), ("a", 1, float("nan"))),
    ("a,1,-Infinity", ("a", 1, float("-inf")), ("a", 1, float("-inf"))),
    ("a,1,nan", None, None),
    ("a,1,inf", None, None),
    ("a,1,ERR", None, None),
    ("a,1,0x1F", None, None),
    ("a,1,1.5e", None, None),
    (" a,\t1,\t2", (" a", 1, 2.0), (" a", 1, 2.0)),
    ("a,1,2.5,,,", ("a", 1, 2.5), ("a", 1, 2.5)),
    ("a, 1777853188123, 3", ("a", 1777853188123, 3.0), ("a", 1777853188123, 3.0)),
]


def _same(a, b):
    if a is None or b is None:
        return a is b
    return a[:2] == b[:2] and (a[2] == b[2] or (math.isnan(a[2]) and math.isnan(b[2])))


@pytest.mark.parametrize("trim_id", [True, False])
def test_parse_lines(spark, trim_id):
    df = spark.createDataFrame([(i, line) for i, (line, _, _) in enumerate(PARSE_CASES)], "line_no long, value string")
    good, bad = parse_lines(df, keep=["line_no"], trim_id=trim_id)
    got = {r.line_no: (r.id, r.ts_sec, r.temperature) for r in good.collect()}
    quarantined = {r.line_no for r in bad.collect()}
    for i, (_, trimmed, raw) in enumerate(PARSE_CASES):
        want = trimmed if trim_id else raw
        assert _same(got.get(i), want), (PARSE_CASES[i], got.get(i))
        assert (i in quarantined) == (want is None)


def test_format_then_parse_gives_readings_back(spark):
    rows = SEVEN + [(7, "x", 5, 1e7), (8, "x", 6, 0.001), (9, "x", 7, 9.999e-4), (10, "x", 8, 30.0), (11, "x", 9, float("nan"))]
    df = spark.createDataFrame(rows, READING_SCHEMA)
    lines = df.select("seq", format_readings(df).alias("value"))
    texts = {r.seq: r.value for r in lines.collect()}
    assert texts[0] == "s01, 1547718199, 35.80018327300259"
    assert texts[7] == "x, 5, 1.0E7" and texts[8] == "x, 6, 0.001" and texts[9] == "x, 7, 9.999E-4"
    assert texts[10] == "x, 8, 30.0" and texts[11] == "x, 9, NaN"
    back, bad = parse_lines(lines.withColumnRenamed("seq", "line_no"), keep=["line_no"])
    assert bad.count() == 0
    got = {r.line_no: (r.id, r.ts_sec, r.temperature) for r in back.collect()}
    for seq, ident, ts, t in rows:
        assert _same(got[seq], (ident, ts, t))


def test_thresholds_and_nan(spark):
    df = spark.createDataFrame([(i, "a", i, t) for i, t in enumerate([30.0, 31.0, 32.0, float("nan")])], READING_SCHEMA)
    kept = [r.seq for r in routing.high_filter(df).collect()]
    assert kept == [1, 2]
    labels = {r.seq: r.routes for r in routing.split_high_low(df).collect()}
    assert labels == {0: ["low"], 1: ["high"], 2: ["high"], 3: ["low"]}
    outs = {r.seq: r.output for r in routing.freezing_split(df).collect()}
    assert outs == {0: "freezing-alerts", 1: "freezing-alerts", 2: "main", 3: "main"}


def test_split_select_union_connect(spark):
    split = routing.split_high_low(seven(spark))
    high = routing.select_routes(split, "high")
    low = routing.select_routes(split, "low")
    assert sorted(r.seq for r in high.collect()) == [0, 3, 4, 6]
    assert sorted(r.seq for r in routing.select_routes(split, "high", "low").collect()) == list(range(7))
    assert sorted(r.seq for r in routing.union_all(high, low).collect()) == list(range(7))
    connected = routing.connect(
        high, low,
        lambda d: d.select("seq", "id", "temperature", F.lit("warning").alias("status")),
        lambda d: d.select("seq", "id", F.lit("healthy").alias("status")),
    )
    single = routing.status(seven(spark), keep=["seq"])
    a = sorted((r.seq, r.id, r.temperature, r.status) for r in connected.collect())
    b = sorted((r.seq, r.id, r.temperature, r.status) for r in single.collect())
    assert a == b
    assert sum(1 for x in a if x[3] == "healthy" and x[2] is None) == 3


def test_tag_outputs_once_per_output(spark):
    split = routing.split_high_low(seven(spark))
    tagged = routing.tag_outputs(split, {"high": ["high"], "low": ["low"], "all": ["high", "low"]})
    rows = tagged.collect()
    assert len(rows) == 14
    assert sorted(r.seq for r in rows if r.output == "all") == list(range(7))


def test_rolling_sum_and_reduce_on_seven_readings(spark):
    s = {r.seq: (r.ts_sec, r.temperature) for r in rolling.rolling_sum(seven(spark)).collect()}
    assert s[4] == (1547718199, 71.60036654600518)
    assert s[5] == (1547718201, 30.80596878680617)
    assert s[6] == (1547718205, 76.20213520978689)
    assert s[2] == (1547718202, 6.720945201171228)
    r = {r.seq: (r.ts_sec, r.temperature) for r in rolling.rolling_reduce(seven(spark)).collect()}
    assert r[4] == (1547718200, 45.80018327300259)
    assert r[5] == (1547718202, 25.402984393403084)
    assert r[6] == (1547718206, 48.101067604893444)
    assert r[0] == (1547718199, 35.80018327300259)


def test_jump_alerts_seeded_and_not(spark):
    rows = [(0, "a", 0, 35.0), (1, "b", 0, 5.0), (2, "a", 0, 45.0), (3, "a", 0, 55.5), (4, "b", 0, -6.0), (5, "a", 0, 20.0)]
    df = spark.createDataFrame(rows, READING_SCHEMA)
    plain = sorted((r.id, r.previous_temperature, r.temperature) for r in alerts.jump_alerts(df).collect())
    assert plain == [("a", 45.0, 55.5), ("a", 55.5, 20.0), ("b", 5.0, -6.0)]
    seeded = sorted((r.id, r.previous_temperature, r.temperature) for r in alerts.jump_alerts(df, initial=0.0).collect())
    assert seeded == sorted(plain + [("a", 0.0, 35.0)])
    t1 = alerts.jump_alerts(seven(spark), initial=0.0).collect()
    assert sorted(r.seq for r in t1) == [0, 1, 3]
    assert alerts.jump_alerts(seven(spark)).count() == 0


def test_jump_alerts_nan_moves_state(spark):
    rows = [(0, "a", 0, 10.0), (1, "a", 0, float("nan")), (2, "a", 0, 50.0), (3, "a", 0, 70.0)]
    df = spark.createDataFrame(rows, READING_SCHEMA)
    got = [(r.previous_temperature, r.temperature) for r in alerts.jump_alerts(df).collect()]
    assert got == [(50.0, 70.0)]


def _win(spark):
    rows = [(0, "a", 100, 5.0), (1, "a", 104, 3.0), (2, "a", 109, 4.0), (3, "a", 110, 9.0), (4, "b", 105, 7.0)]
    return with_event_time(spark.createDataFrame(rows, READING_SCHEMA))


def _cells(df):
    return sorted((r.id, int(r.window_start.timestamp()), r.min_temperature) for r in df.collect())


def test_batch_windows(spark):
    df = _win(spark)
    assert _cells(windows.window_min(df, "10 seconds")) == [("a", 100, 3.0), ("a", 110, 9.0), ("b", 100, 7.0)]
    assert _cells(windows.window_min(df, "5 seconds")) == [("a", 100, 3.0), ("a", 105, 4.0), ("a", 110, 9.0), ("b", 105, 7.0)]
    assert _cells(windows.window_min(df, "15 seconds", "5 seconds")) == [
        ("a", 90, 3.0), ("a", 95, 3.0), ("a", 100, 3.0), ("a", 105, 4.0), ("a", 110, 9.0),
        ("b", 95, 7.0), ("b", 100, 7.0), ("b", 105, 7.0),
    ]


def test_window_min_is_nan_when_any_reading_is(spark):
    rows = [(0, "a", 100, 5.0), (1, "a", 101, float("nan")), (2, "a", 111, 1.0)]
    df = with_event_time(spark.createDataFrame(rows, READING_SCHEMA))
    got = _cells(windows.window_min(df, "10 seconds"))
    assert math.isnan(got[0][2]) and got[1] == ("a", 110, 1.0)


def test_late_rows_dropped_by_ideal_watermark(spark):
    # Arrival order (seq): 101, 115, then 102, which is late for [100, 110) with no delay.
    rows = [(0, "a", 101, 5.0), (1, "a", 115, 9.0), (2, "a", 102, 1.0)]
    df = with_event_time(spark.createDataFrame(rows, READING_SCHEMA))
    got = windows.window_min_drop_late(df, "10 seconds", None, 0, ["seq"], count_dropped=True).collect()
    cells = sorted((int(r.window_start.timestamp()), r.min_temperature, r.dropped_rows) for r in got)
    assert cells == [(100, 5.0, 1), (110, 9.0, 0)]
    # A sliding-window reading can be late for one window and on time for others.
    # Reading 102 arrives after 112: late for [90, 105) and [95, 110), on time for [100, 115).
    rows = [(0, "a", 101, 5.0), (1, "a", 106, 9.0), (2, "a", 112, 9.0), (3, "a", 102, 1.0)]
    df = with_event_time(spark.createDataFrame(rows, READING_SCHEMA))
    got = windows.window_min_drop_late(df, "15 seconds", "5 seconds", 1, ["seq"])
    cells = {int(r.window_start.timestamp()): r.min_temperature for r in got.collect()}
    assert cells[90] == 5.0 and cells[95] == 5.0 and cells[100] == 1.0


RISING_CASES = [
    ([(100, 10), (101, 11)], [104]),
    ([(100, 10), (101, 11), (102, 11)], []),
    ([(100, 10), (101, 11), (103, 9)], []),
    ([(100, 0), (101, 5)], []),
    ([(100, 10), (101, 11), (102, 12), (105, 13)], [104, 108]),
    ([(100, 10), (101, 11), (104, 9)], [104]),
]


@pytest.mark.parametrize("readings,fired", RISING_CASES)
def test_rising_alert_event_clock(spark, readings, fired):
    rows = [(i, "a", ts, float(t)) for i, (ts, t) in enumerate(readings)]
    df = spark.createDataFrame(rows, READING_SCHEMA)
    got = sorted(int(r.fire_at.timestamp()) for r in alerts.rising_alerts_event_clock(df).collect())
    assert got == fired


def test_rising_alert_message(spark):
    df = spark.createDataFrame([(0, "tk-1", 100, 10.0), (1, "tk-1", 101, 11.0)], READING_SCHEMA)
    (row,) = alerts.rising_alerts_event_clock(df).collect()
    assert row.message == "tk-1温度连续上升"


def test_topic_decode_and_parse(spark):
    # Made-up message bodies, one with invalid UTF-8 bytes at the end.
    recs = [
        (None, b"tk-1, 100, 20.5", 0, 0),
        (None, b"tk-1, 101, 20.5\xff\xfe", 0, 1),
        (b"tk-2", b'{"id":"tk-2","ts":1,"t":2}', 1, 0),
        (None, None, 1, 1),
        (None, b"", 1, 2),
        (None, b"tk-2,102,21", 1, 3),
    ]
    df = spark.createDataFrame(
        [(k, v, "plant", p, o, None, 0) for k, v, p, o in recs],
        "rec_key binary, rec_value binary, topic string, topic_partition int, rec_offset long, rec_time timestamp, time_type int",
    )
    values = {(r.topic_partition, r.rec_offset): r.value for r in decode_values(df).collect()}
    assert values[(0, 1)] == "tk-1, 101, 20.5��"
    assert values[(1, 1)] is None and values[(1, 2)] == ""
    good, bad = parse_records(df)
    assert sorted((r.topic_partition, r.rec_offset) for r in good.collect()) == [(0, 0), (1, 3)]
    assert len(bad.collect()) == 4


def test_window_reduce_user_function(spark):
    import numpy as np

    from thermoflow.operators import custom

    rows = [(0, "a", 100, 5.0), (1, "a", 104, 3.0), (2, "a", 109, 4.0), (3, "a", 110, 9.0), (4, "b", 105, 7.0), (5, "b", 101, float("nan"))]
    df = with_event_time(spark.createDataFrame(rows, READING_SCHEMA)).repartition(3)
    for fn in (np.minimum, lambda x, y: x if x < y else y):
        got = sorted((r.id, int(r.window_start.timestamp()), r.value) for r in custom.window_reduce(df, fn, "10 seconds").collect())
        assert got[:2] == [("a", 100, 3.0), ("a", 110, 9.0)]
        if fn is np.minimum:
            assert got[2][0] == "b" and math.isnan(got[2][2])
    total = sorted((r.id, r.value) for r in custom.window_reduce(df.where("id = 'a'"), np.add, "1 day").collect())
    assert total == [("a", 21.0)]


def test_keyed_fold_batch_matches_window_form(spark):
    from thermoflow.operators import custom
    from thermoflow.streaming import folds

    rows = [(i, "ab"[i % 2], i, t) for i, t in enumerate([35.0, 5.0, 45.0, 55.5, float("nan"), -6.0, 20.0, 9.0])]
    df = spark.createDataFrame(rows, READING_SCHEMA).repartition(2)
    out = custom.keyed_fold_batch(df, ["id"], ["seq"], folds.jump_fold(["seq", "id"]), "seq long, id string, previous_temperature double, temperature double")
    a = sorted((r.seq, r.previous_temperature, r.temperature) for r in out.collect())
    b = sorted((r.seq, r.previous_temperature, r.temperature) for r in alerts.jump_alerts(df).collect())
    assert a == b


def test_keyed_fold_batch_splits_hot_keys_with_lookback(spark):
    from thermoflow.operators import custom
    from thermoflow.streaming import folds

    def moving_sum_fold(key, rows, state):
        """Sum of each value and the key's two values before it; state: the last two values."""
        t = rows["temperature"].to_numpy(dtype=float)
        before = np.array(state if state is not None else [], dtype=float)
        full = np.concatenate([before, t])
        sums = np.array([full[max(0, i - 2) : i + 1].sum() for i in range(len(before), len(full))])
        out = rows[["seq", "id"]].copy()
        out["total"] = sums
        return out, tuple(full[-2:])

    # Key "g" has a wide gap in its order (empty blocks), "s" cubic spacing (blocks of one
    # or two rows late in its range), "c" is small; temperatures include NaN and nulls.
    rows = [(i, "g", i, float(i % 17) * 3.0) for i in range(100)]
    rows += [(10_000_000 + i, "g", i, float(i % 5) * 11.0) for i in range(100)]
    rows += [(i**3, "s", i, float("nan") if i % 23 == 0 else float((i * 7) % 29)) for i in range(150)]
    rows += [(5, "c", 1, 1.0), (6, "c", 2, None), (7, "c", 3, 50.0)]
    df = spark.createDataFrame(rows, READING_SCHEMA).repartition(3)

    def collect(out, value):
        return sorted((r.id, r.seq, "nan" if r[value] != r[value] else r[value]) for r in out.collect())

    jump_schema = "seq long, id string, previous_temperature double, temperature double"
    plain = custom.keyed_fold_batch(df, ["id"], ["seq"], folds.jump_fold(["seq", "id"]), jump_schema)
    split = custom.keyed_fold_batch(df, ["id"], ["seq"], folds.jump_fold(["seq", "id"]), jump_schema, lookback=1, max_group_rows=20)
    assert collect(split, "previous_temperature") == collect(plain, "previous_temperature")
    assert collect(split, "temperature") == collect(plain, "temperature")

    total_schema = "seq long, id string, total double"
    plain = custom.keyed_fold_batch(df, ["id"], ["seq"], moving_sum_fold, total_schema)
    assert len(collect(plain, "total")) == len(rows)
    for lookback in (2, 3):
        split = custom.keyed_fold_batch(df, ["id"], ["seq"], moving_sum_fold, total_schema, lookback=lookback, max_group_rows=20)
        assert collect(split, "total") == collect(plain, "total")
