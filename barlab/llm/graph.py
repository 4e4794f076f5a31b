"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlab.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) for every
    node of ``links`` (``a``, ``b``, both long).

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then its smaller ones too.  That halves
    distances without gathering any node's neighbours in one task.  Rounds grow
    with the logarithm of the number of nodes.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).filter("node > near").distinct())
    before = None
    while True:
        shape = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if shape == before or not shape[0]:
            return edges.select("node", F.col("near").alias("component")).union(edges.select("near", "near").distinct())
        before = shape
        both = edges.union(edges.select("near", "node"))
        low = both.groupBy("node").agg(F.least("node", F.min("near")).alias("low"))
        larger = both.filter("near > node").join(low, "node").select(F.col("near").alias("node"), F.col("low").alias("near")).distinct()
        low = larger.groupBy("node").agg(F.min("near").alias("low"))
        smaller = larger.join(low, "node").filter("near > low").select(F.col("near").alias("node"), F.col("low").alias("near"))
        edges = stored(smaller.union(low).distinct())
