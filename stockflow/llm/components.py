"""Connected components of a graph whose links are a Spark table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.storage import persist


def component_labels(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node that it is linked to, for links (a, b).

    Each round points every node at the smallest neighbour of its neighbourhood and then
    links those neighbours to it, which halves distances; it stops when every node points
    at the smallest one.  Rounds are written to shared storage, so lineage stays short.
    """
    spark = links.sparkSession
    edges = links.select("a", "b")
    while True:
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        # Larger neighbours go to the smallest neighbour, then smaller ones as well.
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = persist(spark, large.where("a <> b").distinct(), "component-links")
        lowest = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (large.join(lowest, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("root").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("root").alias("b"))))
                         .alias("e")).select("e.*").where("a <> b").distinct())
        small = persist(spark, small, "component-links")
        parents = small.select("b").distinct().join(small.select(F.col("a").alias("b")).distinct(), "b")
        many = small.groupBy("a").agg(F.count("*").alias("n")).where("n > 1")
        if parents.isEmpty() and many.isEmpty():
            roots = small.select(F.col("b").alias("node")).distinct()
            return small.toDF("node", "label").unionByName(roots.withColumn("label", F.col("node")))
        edges = small
