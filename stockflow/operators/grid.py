"""Dense grid of observed key values.

The grid holds every combination of the distinct values (NULL included) that
each key column takes in the input, optionally per group (for example per
state).  It is built without a join: each group's domains are collected as
small arrays (bounded by the code domains, not by the data) and exploded.
The widest domains are exploded first and the rows hash-partitioned on them
before the remaining domains multiply them, so no single task generates the
whole grid, and the output keeps that partitioning for later per-cell work.

Because the grid is a full product, a key is on it exactly when each of its
values belongs to the matching domain; :func:`on_grid` tests that without
materialising the grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP = "_group"


def with_group(df: DataFrame, group_cols: list[str]) -> tuple[DataFrame, list[str]]:
    """Ensure a join key for per-group domains (a constant one when none)."""
    if group_cols:
        return df, list(group_cols)
    return df.withColumn(GROUP, F.lit(0)), [GROUP]


def key_domains(df: DataFrame, keys: list[str], group_cols: list[str]) -> DataFrame:
    """One row per group with one array of distinct values per key.

    Values are wrapped in a struct so that NULL survives as a value.  The
    arrays are bounded by the code domains (months, municipalities, codes).
    """
    aggs = [F.collect_set(F.struct(F.col(k).alias("v"))).alias(f"_dom_{k}") for k in keys]
    return df.groupBy(*group_cols).agg(*aggs)


def on_grid(keys: list[str]) -> Column:
    """True when every key value belongs to its domain (NULL matches NULL)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.array_contains(F.col(f"_dom_{k}"), F.struct(F.col(k).alias("v")))
    return cond


def explode_grid(domains: DataFrame, keys: list[str], group_cols: list[str],
                 spread_by: list[str], partition_groups: list[str] | None = None) -> DataFrame:
    """All combinations of the domain values, per group.

    Rows are hash-partitioned by ``partition_groups`` (default the groups)
    and the ``spread_by`` keys after those keys are exploded; the output
    keeps that partitioning, which per-cell operators downstream reuse.
    """
    if partition_groups is None:
        partition_groups = group_cols
    rest = [k for k in keys if k not in spread_by]

    def explode(g: DataFrame, k: str) -> DataFrame:
        others = [c for c in g.columns if c != f"_dom_{k}"]
        return g.select(*others, F.explode(F.col(f"_dom_{k}")).alias(k)).withColumn(
            k, F.col(k).getField("v"))

    grid = domains.select(*group_cols, *[f"_dom_{k}" for k in keys])
    for k in spread_by:
        grid = explode(grid, k)
    # A fixed number: adaptive execution would merge the few rows before they multiply.
    spark = domains.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                2 * spark.sparkContext.defaultParallelism)
    grid = grid.repartition(tasks, *partition_groups, *spread_by)
    for k in rest:
        grid = explode(grid, k)
    return grid.select(*group_cols, *keys)

