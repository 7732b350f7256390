"""Running job stock per cell, opened by the census baseline.

The baseline enters as one December row per cell (both flows 0, ``net`` =
the census count).  Within a cell, rows are ordered by year and month
(NULLs last) with flow rows before the baseline row of the same month; the
stock is the running sum of ``net`` over that order (a ``ROWS`` frame, so
ties never merge) and the lag is the stock 12 rows earlier.  The windows are
partitioned by cell; a cell holds one row per month, so no window partition
grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL = ["municipality", "education", "race", "sex"]
PANEL_COLUMNS = ["year", "month", *CELL, "admitted", "separated", "net", "stock", "stock_lag_12"]


def baseline_rows(baseline: DataFrame, label_year: int, group_cols: list[str] = ()) -> DataFrame:
    """Census counts shaped as December flow rows of ``label_year``."""
    return baseline.select(
        *group_cols,
        F.lit(label_year).cast("int").alias("year"),
        F.lit(12).cast("int").alias("month"),
        *CELL,
        F.lit(0).cast("bigint").alias("admitted"),
        F.lit(0).cast("bigint").alias("separated"),
        F.col("stock").cast("bigint").alias("net"),
        F.lit(1).alias("_baseline"),
    )


def panel_order(group_cols: list[str] = ()) -> Window:
    return Window.partitionBy(*group_cols, *CELL).orderBy(
        F.asc_nulls_last("year"), F.asc_nulls_last("month"), F.col("_baseline"))


def accumulate(flows: DataFrame, baseline: DataFrame, label_year: int,
               group_cols: list[str] = (), lag: int = 12, calendar_lag: bool = False) -> DataFrame:
    """Panel rows: flows plus baseline, with running ``stock`` and its lag.

    With ``calendar_lag`` the lag is the stock of the same cell's row
    exactly ``lag`` months earlier (NULL if there is none), instead of
    ``lag`` rows earlier.
    """
    group_cols = list(group_cols)
    rows = flows.select(*group_cols, "year", "month", *CELL, "admitted", "separated", "net",
                        F.lit(0).alias("_baseline"))
    rows = rows.unionByName(baseline_rows(baseline, label_year, group_cols))
    w = panel_order(group_cols)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("stock", F.sum("net").over(running).cast("bigint"))
    if not calendar_lag:
        rows = rows.withColumn("stock_lag_12", F.lag("stock", lag).over(w).cast("bigint"))
    else:
        rows = rows.withColumn("_pos", F.row_number().over(w))
        rows = rows.withColumn("_mi", F.col("year") * 12 + F.col("month"))
        by_month = (Window.partitionBy(*group_cols, *CELL).orderBy("_mi")
                    .rangeBetween(-lag, -lag))
        lagged = F.max_by(F.col("stock"), F.col("_pos")).over(by_month)
        rows = rows.withColumn(
            "stock_lag_12", F.when(F.col("_mi").isNotNull(), lagged).cast("bigint"))
    return rows.select(*group_cols, *PANEL_COLUMNS, "_baseline")


def panel(flows: DataFrame, baseline: DataFrame, label_year: int, group_cols: list[str] = (),
          calendar_lag: bool = False) -> DataFrame:
    """The panel with its public columns only."""
    return accumulate(flows, baseline, label_year, group_cols, calendar_lag=calendar_lag).drop(
        "_baseline")
