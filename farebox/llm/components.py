"""Connected components of links that are spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.jobs_support import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node: ``links`` (a, b) to (node, root).

    Each round ties every node's larger neighbours, then its smaller ones, to the
    smallest node it knows, until nothing changes.  The links never grow in number and
    are written to shared storage between rounds.  Nodes that are smallest in their
    component are left out.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b")
        links = stored(smaller.union(smallest.select("a", F.col("root").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
