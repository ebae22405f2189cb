"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each node that has a link: ``node`` and ``component``, its smallest node.

    ``links`` holds pairs ``a``, ``b`` in any order.  Neighbours are hung on ever
    smaller nodes, first those larger than a node and then those smaller, until
    every component is a star; a long chain takes about as many rounds as its
    length has binary digits.  Each round is written to shared storage.
    """
    edges = stored(links.filter("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "links")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = F.least("a", F.min("b").over(Window.partitionBy("a")))
        larger = both.withColumn("m", least).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Every node keeps its smallest neighbour and passes the others on to it.
        own = F.min("b").over(Window.partitionBy("a"))
        smaller = larger.filter("a <> b").distinct().withColumn("m", own)
        passed = smaller.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(smaller.select("a", F.col("m").alias("b")).unionAll(passed).distinct(), "links")
        after = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if after == before:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
        before = after
