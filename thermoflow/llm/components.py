"""Connected components of an edge table, as joins and grouped minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.tables import written


def join_summary(rows: DataFrame, key: str, summary: DataFrame, how: str = "inner") -> DataFrame:
    """Bring a grouped summary (one row per ``key``) back to all rows of the key.

    The second key gives both sides an exchange of their own, so adaptive execution can
    split the rows of a key that has very many of them.
    """
    spread = lambda df: df.withColumn("spread", F.pmod(F.col(key), F.lit(9973)))
    return spread(rows).join(spread(summary), [key, "spread"], how).drop("spread")


def components(edges: DataFrame, job: str = "components") -> DataFrame:
    """Smallest reachable node for every node of an undirected graph.

    ``edges`` has two long columns (nulls and loops are ignored).  Returns ``node, component``
    for every node with at least one edge to another node.  Each pass links the larger
    neighbours of a node to its smallest one and then the smaller ones likewise, which
    halves paths instead of walking them; a pass is written to the shared work folder, so
    lineage stays short and a lost executor costs one pass at most.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    links = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct()
    links, before = written(links, job), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to")), F.coalesce(F.sum(F.pmod(F.xxhash64("to", "node"), F.lit(1 << 20))), F.lit(0))).first()
        if state == before:
            return links.withColumnRenamed("to", "component")
        before = state
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = join_summary(both, "node", least).where("to > node").select(F.col("to").alias("node"), F.col("m").alias("to")).distinct()
        least = large.groupBy("node").agg(F.min("to").alias("m"))
        small = join_summary(large, "node", least).where("to != m").select(F.col("to").alias("node"), F.col("m").alias("to"))
        links = written(small.unionByName(least.withColumnRenamed("m", "to")).distinct(), job)
