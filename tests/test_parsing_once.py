"""Text is parsed once, however many results come from it."""

from pyspark.sql import functions as F

from thermoflow.sources.lines import parsed_readings, tag_lines


def test_each_line_is_parsed_once(spark):
    lines = spark.range(5).select(F.col("id").alias("line_no"), F.concat(F.lit("a,"), "id", F.lit(",1.5")).alias("value"))
    found = parsed_readings(tag_lines(lines), ["line_no"]).where("ts_sec >= 3 and temperature > 1")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert sorted(map(tuple, found.collect())) == [(3, "a", 3, 1.5), (4, "a", 4, 1.5)]
