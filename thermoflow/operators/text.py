"""Tokens and word counts over text lines.

Tokens are the pieces between single spaces (U+0020), with the JVM's split rule for
empties (see ``thermoflow.functions.text.space_tokens``).  No case folding, punctuation
handling or Unicode normalisation: ``Ka``, ``ka`` and ``ka,`` are three words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.text import space_tokens
from thermoflow.operators.ordered import DEFAULT_MAX_GROUP_ROWS, keyed_prefix


def line_tokens(lines: DataFrame, key: str = "line_no", value: str = "value") -> DataFrame:
    """One row per token: ``key``, 1-based ``token_pos`` and ``token``; empty tokens stay."""
    return lines.select(key, F.posexplode(space_tokens(F.col(value))).alias("_pos", "token")).select(
        key, (F.col("_pos") + 1).cast("int").alias("token_pos"), "token"
    )


def word_count(lines: DataFrame, value: str = "value", keep_empty: bool = True) -> DataFrame:
    """``word, count`` over all lines; the empty word is counted unless ``keep_empty=False``.

    A partial aggregation per task collapses frequent words before the shuffle, so a word
    that is several percent of all text costs no more than a rare one.
    """
    words = lines.select(F.explode(space_tokens(F.col(value))).alias("word"))
    if not keep_empty:
        words = words.where(F.length("word") > 0)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(
    lines: DataFrame,
    key: str = "line_no",
    value: str = "value",
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
) -> DataFrame:
    """For each non-empty token occurrence, how often its word has been seen so far.

    Occurrences are ordered by ``(key, token_pos)``; ``token_pos`` counts empty tokens
    too.  Frequent words are cut into blocks so the count stays parallel.
    """
    toks = line_tokens(lines, key, value).where(F.length("token") > 0).withColumnRenamed("token", "word")
    out = keyed_prefix(toks, ["word"], [key, "token_pos"], count="count", max_group_rows=max_group_rows)
    return out.select(key, "token_pos", "word", "count")
