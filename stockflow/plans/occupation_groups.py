"""Occupations that are hired in the same places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.operators.communities import linked_groups
from stockflow.params import DEFAULT, Params
from stockflow.plans.line_reports import lines
from stockflow.storage import persist


def shared_places(hires: DataFrame, min_hires: int = 3, least: float = 0.3) -> DataFrame:
    """Pairs of occupations whose hires concentrate in the same municipalities.

    ``hires`` has occupation, municipality and ``n``.  A municipality speaks for an occupation by
    how far its hires exceed what the sizes of both would give.  The ``weight`` of a pair is the
    cosine of these excesses in thousandths, from ``least`` on.  Occupations and municipalities are
    code lists, so the pairs have a bound that no number of hires changes.
    """
    total = hires.agg(F.sum("n")).scalar()
    expected = (F.sum("n").over(Window.partitionBy("occupation")) * F.sum("n").over(Window.partitionBy("municipality"))
                / total)
    excess = (hires.withColumn("excess", F.round(100 * F.log(F.col("n") / expected)).cast("bigint"))
              .where((F.col("excess") > 0) & (F.col("n") >= min_hires)).select("occupation", "municipality", "excess"))
    excess = persist(hires.sparkSession, excess, "occupation_places")
    size = excess.groupBy("occupation").agg(F.sum(F.col("excess") * F.col("excess")).alias("size"))
    a, b = (excess.select("municipality", F.col("occupation").alias(x), F.col("excess").alias(f"{x}_excess")) for x in "ab")
    shared = (a.join(b, "municipality").where("a < b")
              .groupBy("a", "b").agg(F.sum(F.col("a_excess") * F.col("b_excess")).alias("dot")))
    cosine = F.col("dot") / F.sqrt(F.col("a_size").cast("double") * F.col("b_size"))
    return (shared.join(size.toDF("a", "a_size"), "a").join(size.toDF("b", "b_size"), "b")
            .withColumn("weight", F.round(1000 * cosine).cast("bigint")).where(F.col("weight") >= 1000 * least)
            .select("a", "b", "weight"))


def occupation_communities(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Each hired occupation with its ``community``, the community's ``members`` and the occupation's ``hires``.

    A community is named after one of its occupations; one that shares its places with no other
    stands alone.
    """
    found = lines(spark, sf_dir, params, where=(F.col("feed") == "mov") & (F.col("net") == 1)
                  & F.col("municipality").isNotNull() & F.col("occupation_raw").rlike("^[0-9]{6}$"),
                  columns=["municipality", "occupation_raw"])
    hires = persist(spark, found.groupBy(F.col("occupation_raw").alias("occupation"), "municipality")
                    .agg(F.count("*").alias("n")), "occupation_hires")
    labels = linked_groups(shared_places(hires)).withColumnRenamed("node", "occupation")
    return (hires.groupBy("occupation").agg(F.sum("n").alias("hires")).join(labels, "occupation", "left")
            .withColumn("community", F.coalesce("label", "occupation"))
            .select("occupation", "community", F.count("*").over(Window.partitionBy("community")).alias("members"), "hires"))
