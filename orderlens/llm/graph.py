"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import stored


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for the nodes of ``edges`` (columns ``a`` and ``b``) that are not roots.

    The root is the smallest node of the component. Each round links all larger neighbours
    of a node to its smallest one, then all smaller ones, until every component is a
    star; the number of rounds grows with the logarithm of the graph's size.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    links = stored(links, "links")
    seen = _summary(links)
    while seen[0]:
        both = links.union(links.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(
            F.explode(F.array(F.struct("node", "least"), F.struct(F.col("root").alias("node"), "least"))).alias("link")
        )
        small = small.select(F.col("link.node").alias("node"), F.col("link.least").alias("root")).where("node <> root")
        links = stored(small.distinct(), "links")
        now = _summary(links)
        if now == seen:
            break
        seen = now
    return links
