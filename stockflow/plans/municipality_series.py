"""Monthly job series of municipalities: levels that meet the census, lasting shifts and spells of loss."""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.params import DEFAULT, Params
from stockflow.plans.employment import file_aggregates
from stockflow.plans.quality import census_six_digit
from stockflow.storage import read_table

#: File months from the first census that the series starts from.
SERIES = DEFAULT.with_(first_month=202301)

JOB_LOSS_SPELLS_SQL = """
WITH months AS (
  SELECT municipality, period // 100 * 12 + period % 100 AS number, period, net FROM municipality_net WHERE net < 0),
runs AS (SELECT *, number - row_number() OVER (PARTITION BY municipality ORDER BY number) AS run FROM months)
SELECT municipality, min(period) AS first_month, max(period) AS last_month, count(*)::INT AS months,
       -sum(net)::BIGINT AS jobs_lost, max(period) = 202606 AS still_open
FROM runs GROUP BY municipality, run
"""


def municipality_net(spark: SparkSession, sf_dir: str, params: Params = SERIES) -> DataFrame:
    """Net jobs per municipality and month (``period``), for months with any line in the window."""
    sign = F.when(F.col("feed") == "exc", -1).otherwise(1)
    return (file_aggregates(spark, sf_dir, params)
            .where(F.col("municipality").isNotNull() & F.col("period").between(params.first_month, params.last_month)
                   & (F.col("period") % 100).between(1, 12))
            .groupBy("municipality", "period").agg(F.sum(sign * F.col("net")).cast("bigint").alias("net")))


def month_list(params: Params = SERIES) -> list[int]:
    """All months of the window as yyyyMM."""
    return [y * 100 + m for y in range(params.first_month // 100, params.last_month // 100 + 1)
            for m in range(1, 13) if params.first_month <= y * 100 + m <= params.last_month]


def full_series(places: DataFrame, net: DataFrame, params: Params = SERIES) -> DataFrame:
    """One row per municipality of ``places`` and month, with ``net`` 0 where nothing happened."""
    months = F.explode(F.array(*map(F.lit, month_list(params)))).alias("period")
    return (places.select("municipality").distinct().select("municipality", months)
            .join(net, ["municipality", "period"], "left").na.fill(0, ["net"]))


def _census_places(spark: SparkSession, sf_dir: str, years: tuple[int, ...]) -> DataFrame:
    links = read_table(spark, sf_dir, "job_links").where(F.col("ano").isin(*years))
    jobs = [F.count(F.when((F.col("ano") == y) & (F.col("vinculo_ativo_3112") == "1"), 1)).alias(f"jobs_{y}")
            for y in years]
    return (links.withColumn("municipality", census_six_digit()).where("municipality IS NOT NULL")
            .groupBy("municipality").agg(*jobs))


def benchmarked_job_series(spark: SparkSession, sf_dir: str, params: Params = SERIES) -> DataFrame:
    """Jobs per municipality and month, carried by the flows and bent to meet each census.

    ``carried`` starts from the census of the December before.  What it misses in the next
    December is spread evenly over that year; after the last census nothing is spread.
    """
    census, net = _census_places(spark, sf_dir, (2022, 2023, 2024)), municipality_net(spark, sf_dir, params)
    rows = full_series(census.select("municipality").unionByName(net.select("municipality")), net, params)
    rows = rows.join(census, "municipality", "left").na.fill(0)
    year, month = F.floor(F.col("period") / 100).cast("int"), (F.col("period") % 100).cast("int")

    def jobs(of):
        return F.when(of == 2022, F.col("jobs_2022")).when(of == 2023, F.col("jobs_2023")).otherwise(F.col("jobs_2024"))

    start = F.least(year - 1, F.lit(2024))
    leg = Window.partitionBy("municipality", "start")
    rows = (rows.withColumn("year", year).withColumn("month", month).withColumn("start", start)
            .withColumn("carried", jobs(F.col("start")) + F.sum("net").over(leg.orderBy("period"))))
    gap = F.when(F.col("year") <= 2024, jobs(F.col("year")) - F.last("carried").over(
        leg.orderBy("period").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).otherwise(0)
    return rows.select("municipality", "year", "month", "net", F.col("carried").cast("bigint").alias("carried"),
                       (F.col("carried") + gap * F.col("month") / 12).cast("double").alias("jobs"))


def level_shifts(series: np.ndarray, least: int = 6, weight: float = 4.0) -> list[list[int]]:
    """Where each row of ``series`` moves to a new mean: the places of the cuts.

    The cuts of a row have the least sum of squared distances to the means of their runs, plus
    a penalty for each that grows with the usual change between neighbours.  Solved from the
    end: the best cuts of every rest of the series, for all rows at once.  Sums that differ by
    rounding only are equal; then fewer cuts count, then earlier ones.
    """
    rows, n = series.shape
    values = series.astype(float) - np.round(series.mean(1, keepdims=True))
    sums = np.pad(np.cumsum(values, 1), ((0, 0), (1, 0)))
    squares = np.pad(np.cumsum(values**2, 1), ((0, 0), (1, 0)))
    penalty = weight * log(n) * (np.diff(values, axis=1) ** 2).mean(1) / 2
    close = 1e-9 * (1 + squares[:, -1])

    def cost(a: int, b: int) -> np.ndarray:
        return squares[:, b] - squares[:, a] - (sums[:, b] - sums[:, a]) ** 2 / (b - a)

    best = {n - k: None for k in range(least)}
    for a in range(n - least, -1, -1):
        total, cuts, first = cost(a, n), np.zeros(rows, int), np.full(rows, n)
        for b in range(a + least, n - least + 1):
            rest, more, _ = best[b]
            other = cost(a, b) + penalty + rest
            better = (other < total - close) | ((other <= total + close) & (more + 1 < cuts))
            total, cuts = np.where(better, other, total), np.where(better, more + 1, cuts)
            first = np.where(better, b, first)
        best[a] = total, cuts, first
    found = []
    for row in range(rows):
        at, places = 0, []
        while (at := int(best[at][2][row])) < n:
            places.append(at)
        found.append(places)
    return found


def employment_level_shifts(spark: SparkSession, sf_dir: str, params: Params = SERIES) -> DataFrame:
    """Months in which a municipality's net job creation moved to a lastingly different level."""
    net = municipality_net(spark, sf_dir, params)
    places = _census_places(spark, sf_dir, (2022, 2023, 2024)).select("municipality").unionByName(net.select("municipality"))
    months = month_list(params)
    series = (full_series(places, net, params).groupBy("municipality")
              .agg(F.sort_array(F.collect_list(F.struct("period", "net"))).alias("s"))  # one value per month
              .select("municipality", F.col("s.net").alias("net")))

    def shifts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            values = np.stack(batch["net"].to_numpy()) if len(batch) else np.zeros((0, len(months)))
            for place, row, cuts in zip(batch["municipality"], values, level_shifts(values) if len(batch) else []):
                edges = [0, *cuts, len(months)]
                for a, b, c in zip(edges, edges[1:], edges[2:]):
                    rows.append((place, months[b] // 100, months[b] % 100, row[a:b].mean(), row[b:c].mean()))
            yield pd.DataFrame(rows, columns=["municipality", "year", "month", "before", "after"])

    return series.mapInPandas(shifts, "municipality int, year int, month int, before double, after double")


def job_loss_spells(spark: SparkSession, sf_dir: str, params: Params = SERIES) -> DataFrame:
    """Runs of consecutive months in which a municipality lost jobs."""
    return loss_spells(municipality_net(spark, sf_dir, params), params.last_month)


def loss_spells(net: DataFrame, last_month: int) -> DataFrame:
    """Runs of months with ``net`` below 0; in such a run, month number less rank stays the same."""
    at = F.floor(F.col("period") / 100) * 12 + F.col("period") % 100
    run = at - F.row_number().over(Window.partitionBy("municipality").orderBy("period"))
    return (net.where("net < 0").withColumn("run", run).groupBy("municipality", "run").agg(
        F.min("period").cast("int").alias("first_month"), F.max("period").cast("int").alias("last_month"),
        F.count("*").cast("int").alias("months"), (-F.sum("net")).cast("bigint").alias("jobs_lost"))
        .withColumn("still_open", F.col("last_month") == last_month).drop("run"))
