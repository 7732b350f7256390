"""Positions of rows in an order, without gathering any group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.storage import broadcast_if_small, persist


def ordinal_within(df: DataFrame, group: str, order: list[Column], name: str = "_ord") -> DataFrame:
    """Add the 0-based position of each row within its ``group`` in ``order``.

    ``order`` must start with the group column.  Rows are range-partitioned
    and sorted, ids taken per partition, and the result persisted so that
    a retried task sees the same ids; per-partition row counts (a table of
    partitions times groups) then give each partition's offset.
    """
    spark = df.sparkSession
    ranked = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranked = persist(spark, ranked, "ordered_rows")
    counts = ranked.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"),
                                               F.min("_mid").alias("_first"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per (partition, group).
    offsets = broadcast_if_small(persist(
        spark, offsets.select("_pid", F.col(group).alias("_grp"), "_offset", "_first"), "row_offsets"))
    joined = ranked.join(offsets, (ranked["_pid"] == offsets["_pid"])
                         & ranked[group].eqNullSafe(offsets["_grp"]))
    return joined.select(*[ranked[c] for c in df.columns],
                         (F.col("_offset") + F.col("_mid") - F.col("_first")).alias(name))
