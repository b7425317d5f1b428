"""Jobs over ``word_lines``: prose lines for word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoflow.operators import text
from thermoflow.sources.tables import read_table


def word_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_lines")


def batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count of every word in one batch, the empty word included."""
    return text.word_count(word_lines(spark, folder).select("value"))


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per space-separated token with its line and position."""
    return text.line_tokens(word_lines(spark, folder))


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of each non-empty word at each of its occurrences."""
    return text.running_word_count(word_lines(spark, folder))


def word_count_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Final count per non-empty word."""
    return text.word_count(word_lines(spark, folder).select("value"), keep_empty=False)


# Reference SQL (DuckDB dialect) for the jobs above, over views named after the tables.
_TOKENS = """
SELECT line_no, unnest(toks) AS token, generate_subscripts(toks, 1) AS token_pos FROM (
  SELECT line_no,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM word_lines)
"""

LINE_TOKENS_SQL = f"SELECT line_no, CAST(token_pos AS INTEGER) AS token_pos, token FROM ({_TOKENS})"
WORD_COUNTS_SQL = f"SELECT token AS word, count(*) AS count FROM ({_TOKENS}) GROUP BY 1"
NONEMPTY_WORD_COUNTS_SQL = f"SELECT token AS word, count(*) AS count FROM ({_TOKENS}) WHERE token <> '' GROUP BY 1"
RUNNING_WORD_COUNTS_SQL = f"""
SELECT line_no, CAST(token_pos AS INTEGER) AS token_pos, token AS word,
       row_number() OVER (PARTITION BY token ORDER BY line_no, token_pos) AS count
FROM ({_TOKENS}) WHERE token <> ''
"""
