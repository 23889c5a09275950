"""Connected groups of a graph given as a table of links, without gathering it anywhere.

Links are rewired towards the smallest node in reach, in alternating steps, until nothing
changes; then every node of a group points at its smallest.  Each step is a minimum per node
and a join, so a node with very many links is no bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.session import shared_dir


def _rewired(links: DataFrame, upward: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them and the node itself.

    Upward, the larger neighbours of every node; otherwise the node and its smaller ones.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if upward:
        both = both.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("near")))
    least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("low"))
    joined = both.join(least, "node")
    if upward:
        found = joined.where("near > node").select(F.col("near").alias("a"), F.col("low").alias("b"))
    else:
        found = joined.select(F.col("near").alias("a"), F.col("low").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("low").alias("b"))
        )
    return found.where("a <> b").distinct()


def linked_groups(links: DataFrame, first: str, second: str) -> DataFrame:
    """``node`` and ``root``, the smallest node of its group, for every linked node but roots."""
    shared_dir(links.sparkSession)
    now = links.select(
        F.greatest(first, second).alias("a"), F.least(first, second).alias("b")
    ).where("a <> b").distinct()
    seen = None
    while True:
        now = _rewired(_rewired(now, upward=True), upward=False).checkpoint()
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
