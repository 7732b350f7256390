"""Groups in a weighted graph whose links are a Spark table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.storage import persist


def linked_groups(links: DataFrame, rounds: int = 60) -> DataFrame:
    """``node`` and ``label``: nodes joined by heavy links share a label, the name of one of them.

    ``links`` has ``a``, ``b`` and a whole-number ``weight``, each pair once.  Every node starts
    with its own name and takes over the label that weighs most among its neighbours; if several
    do, it keeps its own or takes the first by name.  In each round only about half of the nodes
    may change, so that neighbours do not swap labels for ever.  It ends when none would change
    or after ``rounds``.  Sums are exact, so the result
    depends on the links alone.
    """
    spark = links.sparkSession
    both = persist(spark, links.select("a", "b", "weight").unionByName(
        links.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight")), "group_links")
    labels = persist(spark, both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")), "labels")
    order = Window.partitionBy("a").orderBy(F.desc("weight"), F.desc(F.col("label") == F.col("own")), "label")
    for turn in range(rounds):
        votes = (both.join(labels.withColumnRenamed("node", "b"), "b")
                 .groupBy("a", "label").agg(F.sum("weight").alias("weight"))
                 .join(labels.toDF("a", "own"), "a").withColumn("place", F.row_number().over(order)))
        best = persist(spark, votes.where("place = 1").select(F.col("a").alias("node"), "own", "label"), "labels")
        if best.where("own <> label").isEmpty():
            break
        may_change = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
        labels = best.select("node", F.when(may_change, F.col("label")).otherwise(F.col("own")).alias("label"))
    return labels
