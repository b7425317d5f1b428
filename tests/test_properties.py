"""Property tests against small plain-Python models."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from thermoflow.functions.text import space_tokens, split_fields
from thermoflow.operators import routing


def jvm_split(line: str, sep: str) -> list[str]:
    """The JVM's String.split with a literal separator: trailing empty pieces removed."""
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts if parts or line == "" else []


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=" ab\t,", max_size=12), min_size=1, max_size=30))
def test_split_rules_match_jvm_model(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i long, value string")
    rows = df.select("i", space_tokens(F.col("value")).alias("t"), split_fields(F.col("value")).alias("f")).collect()
    for r in rows:
        line = lines[r.i]
        assert r.t == ([""] if line == "" else jvm_split(line, " "))
        assert r.f == ([""] if line == "" else jvm_split(line, ",")) or (r.f == [""] and jvm_split(line, ",") == [])


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.floats(allow_nan=True, allow_infinity=True), st.sampled_from([30.0, 32.0, 0.0])), min_size=1, max_size=40))
def test_routes_partition_their_input(spark, temps):
    df = spark.createDataFrame([(i, "a", 0, t) for i, t in enumerate(temps)], "seq long, id string, ts_sec long, temperature double")
    split = routing.split_high_low(df)
    high = {r.seq for r in routing.select_routes(split, "high").collect()}
    low = {r.seq for r in routing.select_routes(split, "low").collect()}
    assert high | low == set(range(len(temps))) and not (high & low)
    assert high == {r.seq for r in routing.high_filter(df).collect()}
    frozen = routing.freezing_split(df).collect()
    assert {r.seq for r in frozen if r.output == "freezing-alerts"} == {i for i, t in enumerate(temps) if t == t and t < 32.0}
