"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiclass.llm.storage import stored


def _hang_on_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link every neighbour of a node to the least of them, the node included.

    With ``both_ways`` the larger neighbours move, otherwise the smaller ones.
    Hot nodes are no problem: the least is a partial aggregate and the join can
    be split.
    """
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    # b < a in every link
    around = links.unionByName(turned) if both_ways else links
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")).withColumnRenamed("a", "node")
    joined = around.join(least, F.col("a") == F.col("node"))
    moved = joined.where(F.col("b") > F.col("a")) if both_ways else joined
    out = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not both_ways:
        out = out.unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``), the component being its least node.

    Each round hangs neighbours on ever smaller nodes until every component is a
    star around its least node; the number of rounds grows with the logarithm
    of the component sizes. Links of a node to itself and repeats are harmless.
    """
    now = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    seen = None
    while True:
        # A star has no node that is both a centre and a leaf.
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        now = stored(_hang_on_least(_hang_on_least(now, True), False), "links")
    centres = now.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
