"""Monthly flows per cell: the movement label pivoted into two measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.codes import ADMITTED, SEPARATED, split_period

CELL = ["municipality", "education", "race", "sex"]
# Education code excluded from the flows (kept in the grid and the baseline).
EXCLUDED_EDUCATION = 80


def monthly_flows(reconciled: DataFrame, group_cols: list[str] = (),
                  measure: str = "net") -> DataFrame:
    """Admitted, separated and net per year, month and cell.

    Rows with education 80 or NULL are dropped.  ``admitted`` sums the
    measure over ``Admitido`` rows and ``separated`` over ``Demitido`` rows
    (normally negative); rows with a NULL label add to neither.  Both are 0
    when no row applies, so every surviving grid combination appears.
    """
    year, month = split_period("period")
    kept = reconciled.where(F.col("education").isNotNull()
                            & (F.col("education") != EXCLUDED_EDUCATION))
    flows = (
        kept.withColumn("year", year).withColumn("month", month)
        .groupBy(*group_cols, "year", "month", *CELL)
        .agg(
            F.coalesce(F.sum(F.when(F.col("movement") == ADMITTED, F.col(measure))),
                       F.lit(0)).cast("bigint").alias("admitted"),
            F.coalesce(F.sum(F.when(F.col("movement") == SEPARATED, F.col(measure))),
                       F.lit(0)).cast("bigint").alias("separated"),
        )
    )
    return flows.withColumn("net", (F.col("admitted") + F.col("separated")).cast("bigint"))


def flows_from_cells(cell_flows: DataFrame, group_cols: list[str] = ()) -> DataFrame:
    """Monthly flows from per-(period, cell) admitted and separated sums.

    The input is already one row per grid period and cell, with the
    education filter applied, so this is a projection only.
    """
    year, month = split_period("period")
    return cell_flows.select(
        *group_cols, year.alias("year"), month.alias("month"), *CELL, "admitted", "separated",
        (F.col("admitted") + F.col("separated")).cast("bigint").alias("net"))


def kept_education() -> Column:
    """Education filter of the flows: drop code 80 and NULL."""
    return F.col("education").isNotNull() & (F.col("education") != EXCLUDED_EDUCATION)


def monthly_wage_mass(reconciled: DataFrame) -> DataFrame:
    """Reconciled wage of hires and of separations per year, month and cell."""
    year, month = split_period("period")
    kept = reconciled.where(F.col("education").isNotNull()
                            & (F.col("education") != EXCLUDED_EDUCATION))
    zero = F.lit(0).cast("decimal(28,2)")
    return (
        kept.withColumn("year", year).withColumn("month", month)
        .groupBy("year", "month", *CELL)
        .agg(
            F.coalesce(F.sum(F.when(F.col("movement") == ADMITTED, F.col("wage"))), zero)
            .cast("decimal(28,2)").alias("hire_wage"),
            F.coalesce(F.sum(F.when(F.col("movement") == SEPARATED, F.col("wage"))), zero)
            .cast("decimal(28,2)").alias("separation_wage"),
        )
    )
