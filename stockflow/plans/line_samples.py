"""Small stand-ins for the movement lines: stored wage summaries and an audit sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.params import DEFAULT, Params
from stockflow.plans.line_reports import lines
from stockflow.storage import work_dir

RANGES = ((202401, 202412), (202501, 202512), (202401, 202606), (202504, 202606), (202606, 202606))
#: Size of a summary: the rank of a value read from merged ones is off by less than 0.4 %.
SKETCH_SIZE = 1024


class WageSketches:
    """Hire wages per state and month as mergeable quantile sketches, one folder per month.

    A month is added or replaced by writing its own folder, and a range of months is answered
    by merging its sketches, so neither reads any other month nor the movement lines.
    """

    def __init__(self, spark: SparkSession, folder: str, size: int = SKETCH_SIZE):
        self.spark, self.folder, self.size = spark, folder, size

    def add(self, hires: DataFrame) -> None:
        """Store the months of ``hires`` (period, state, wage), each in place of what it had before."""
        wage = F.col("wage").cast("double")
        (hires.groupBy("period", "state").agg(F.kll_sketch_agg_double(wage, F.lit(self.size)).alias("sketch"),
                                              F.count("*").alias("hires"))
         .write.partitionBy("period").mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .parquet(self.folder))

    def quantiles(self, ranges: tuple[tuple[int, int], ...], at: tuple[float, ...] = (0.1, 0.5, 0.9)) -> DataFrame:
        """from_month, to_month, state, hires and one ``p`` column per quantile, for ranges with hires."""
        asked = self.spark.createDataFrame(list(ranges), "from_month int, to_month int")
        stored = self.spark.read.schema("state int, sketch binary, hires bigint, period int").parquet(self.folder)
        merged = (stored.join(F.broadcast(asked), F.col("period").between(F.col("from_month"), F.col("to_month")))
                  .groupBy("from_month", "to_month", "state")
                  .agg(F.sum("hires").alias("hires"), F.kll_merge_agg_double("sketch", F.lit(self.size)).alias("s")))
        return merged.select("from_month", "to_month", "state", "hires",
                             *[F.kll_sketch_get_quantile_double("s", F.lit(q)).alias(f"p{round(100 * q)}") for q in at])


def hire_wages(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """period, state and wage of all on-time hires with a wage."""
    return lines(spark, sf_dir, params, where=(F.col("feed") == "mov") & (F.col("net") == 1) & (F.col("wage") > 0)
                 & F.col("period").isNotNull(), columns=["period", "state", "wage"])


def wage_sketches_by_month(spark: SparkSession, sf_dir: str, params: Params = DEFAULT,
                           ranges: tuple[tuple[int, int], ...] = RANGES, folder: str | None = None) -> DataFrame:
    """Hire-wage quantiles per state for several ranges of months, from stored summaries."""
    sketches = WageSketches(spark, folder or work_dir(spark, "wage_sketches"))
    sketches.add(hire_wages(spark, sf_dir, params))
    return sketches.quantiles(ranges)


def weighted_sample(rows: DataFrame, group: str, size: str, key: list[str], n: int, seed: int) -> DataFrame:
    """``n`` rows of each group, larger ones likelier, with what each ``stands_for``.

    Every row gets the priority size / u, with u a number from 0 to 1 made of the seed and its
    key.  The n highest are drawn, and the next priority is the threshold: a row stands for it
    or for its own size, whichever is more.  Sums of ``stands_for`` are right on average, and
    a group of no more than n rows is taken whole.  Each task passes on its n + 1 highest rows
    of a group only.  Keys must be unique.
    """
    chance = (F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(1 << 52)) + 0.5) / (1 << 52)
    order = Window.partitionBy(group).orderBy(F.desc("_priority"), *key)
    ranked = (rows.withColumn("_priority", F.col(size).cast("double") / chance)
              .withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= n + 1))
    threshold = F.max(F.when(F.col("_place") == n + 1, F.col("_priority"))).over(Window.partitionBy(group))
    return (ranked.withColumn("stands_for", F.greatest(F.col(size).cast("double"), threshold))
            .where(F.col("_place") <= n).drop("_priority", "_place"))


def audit_sample(spark: SparkSession, sf_dir: str, params: Params = DEFAULT, n: int = 1000, seed: int = 1) -> DataFrame:
    """A sample of movement lines per state for manual checks, with higher wages likelier."""
    found = lines(spark, sf_dir, params, where=F.col("state").isNotNull() & (F.col("wage") > 0), columns=["state", "wage"])
    return (weighted_sample(found, "state", "wage", ["landing_id", "line_no"], n, seed)
            .select("landing_id", "line_no", "state", F.col("wage").cast("decimal(18,2)").alias("wage"), "stands_for"))
