"""Connected components of a table of links, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Label every node of the links (a, b) with the smallest node that it can reach.

    Each round links every node's larger neighbours, and then its smaller
    ones, to the smallest node among itself and its neighbours. That keeps
    the components and turns each into a star around its smallest node. Rounds
    end when nothing changes, after a number that grows with the logarithm of
    the longest path. Each round's links are written to the shared folder, so
    a lost executor costs no more than one round.

    Returns (node, component) for every node with a link to another one.
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct()
    before = None
    while True:
        path = scratch_path(spark, "links")
        links.write.parquet(path)
        links = spark.read.parquet(path)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(links.select("a", "a").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.filter("b > a").join(smallest, "a").select(F.col("low").alias("a"), "b").filter("a < b").distinct()
        # Now every node's smaller neighbours, itself included, go to the smallest of them.
        lowest = larger.groupBy("b").agg(F.min("a").alias("low"))
        links = larger.join(lowest, "b").select(F.col("low").alias("x"), F.explode(F.array("a", "b")).alias("b")).filter("x < b").select(F.col("x").alias("a"), "b").distinct()
