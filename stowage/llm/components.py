"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.common import saved


def _linked_to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Replace each node's links by links to the least node it knows.

    The least neighbour is found per task before the shuffle. It is stored
    before it meets the links, so that both sides of the join are plain reads and
    adaptive execution can split the links of a node that has very many.
    """
    near = links if larger_only else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # near: every node a with its neighbours b; with larger_only, a > b throughout.
    least = near.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    least = saved(least, "least-neighbours")
    joined = near.join(least, "a")
    if larger_only:
        moved = joined.where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        out = moved.unionByName(least.select("a", F.col("least").alias("b")))
    else:
        out = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return out.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``a`` and ``b``: every linked node but the least of its component, and that least node.

    ``links`` has two columns ``a`` and ``b`` of one orderable type, without
    NULLs. Links are rewired towards smaller nodes, first from each node's
    larger neighbours, then from its smaller ones, until nothing changes; the
    number of passes grows with the logarithm of the size of a component.
    Each pass is written to the shared folder. No links give no rows.
    """
    links = saved(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links"
    )
    before = None
    while True:
        # Number and checksum of the links: one row.
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links
        before = now
        links = saved(_linked_to_least(_linked_to_least(links, larger_only=False), larger_only=True), "links")
