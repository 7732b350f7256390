"""Analyses of job growth, season and pay over all states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.codes import split_period
from stockflow.functions.dates import month_series
from stockflow.params import DEFAULT, Params
from stockflow.plans.line_reports import lines, state_monthly_flows
from stockflow.plans.quality import census_six_digit
from stockflow.storage import read_table


def shift_share_jobs(spark: SparkSession, sf_dir: str, first: int = 2023, last: int = 2024) -> DataFrame:
    """Each municipality's job growth as national growth, industry mix and its own performance."""
    sections = (read_table(spark, sf_dir, "activity_sections")
                .groupBy(F.col("subclasse").alias("cnae_2_subclasse")).agg(F.min("secao").alias("section")))

    def jobs(year: int) -> Column:
        return F.count(F.when(F.col("ano") == year, 1))

    cells = (read_table(spark, sf_dir, "job_links")
             .where(F.col("ano").isin(first, last) & (F.col("vinculo_ativo_3112") == "1"))
             .select("ano", census_six_digit().alias("municipality"), "cnae_2_subclasse")
             .groupBy("municipality", "cnae_2_subclasse").agg(jobs(first).alias("a"), jobs(last).alias("b"))
             .join(sections, "cnae_2_subclasse", "left")
             .groupBy("municipality", "section").agg(F.sum("a").alias("a"), F.sum("b").alias("b")))
    # One row per section letter: the national totals stay tiny.
    growth = cells.groupBy(F.col("section").alias("s")).agg(F.sum("a").alias("sa"), F.sum("b").alias("sb"))
    whole = growth.agg(F.sum("sa").alias("ta"), F.sum("sb").alias("tb"))
    rates = growth.crossJoin(F.broadcast(whole)).select(
        "s", F.try_divide(F.col("tb") - F.col("ta"), F.col("ta")).alias("n"),
        F.try_divide(F.col("sb") - F.col("sa"), F.col("sa")).alias("g"))
    joined = cells.join(F.broadcast(rates), F.col("section").eqNullSafe(F.col("s")))
    out = joined.groupBy("municipality").agg(
        F.sum("a").cast("bigint").alias(f"jobs_{first}"), F.sum("b").cast("bigint").alias(f"jobs_{last}"),
        F.coalesce(F.sum(F.col("a") * F.col("n")), F.lit(0.0)).cast("double").alias("national"),
        F.coalesce(F.sum(F.when(F.col("a") > 0, F.col("a") * (F.col("g") - F.col("n")))), F.lit(0.0))
        .cast("double").alias("industry_mix"))
    return out.withColumn("local", F.col(f"jobs_{last}") - F.col(f"jobs_{first}") - F.col("national")
                          - F.col("industry_mix"))


def seasonally_adjusted_flows(spark: SparkSession, sf_dir: str,
                              params: Params = DEFAULT.with_(first_month=202301)) -> DataFrame:
    """Monthly net jobs per state, its centred yearly trend and the season taken out."""
    def day(month: int) -> str:
        return f"{month // 100}-{month % 100:02d}"

    flows = (state_monthly_flows(spark, sf_dir, params)
             .where((F.col("year") * 100 + F.col("month")).between(params.first_month, params.last_month)))
    grid = (flows.select(F.col("state").alias("s")).distinct()
            .select("s", F.explode(month_series(day(params.first_month), day(params.last_month))).alias("d"))
            .select("s", F.year("d").alias("y"), F.month("d").alias("m")))
    net = grid.join(flows, F.col("s").eqNullSafe(F.col("state")) & (F.col("y") == F.col("year"))
                    & (F.col("m") == F.col("month")), "left").select(
        F.col("s").alias("state"), F.col("y").alias("year"), F.col("m").alias("month"),
        F.coalesce("net", F.lit(0)).cast("bigint").alias("net"))
    order = Window.partitionBy("state").orderBy("year", "month")
    trend = ((F.lag("net", 6).over(order) + F.lead("net", 6).over(order)) / 2
             + F.sum("net").over(order.rowsBetween(-5, 5))) / 12
    raw = F.avg(F.col("net") - F.col("trend")).over(Window.partitionBy("state", "month"))
    first_year = F.row_number().over(Window.partitionBy("state", "month").orderBy("year")) == 1
    mean = F.avg(F.when(F.col("once"), F.col("raw"))).over(Window.partitionBy("state"))
    return (net.withColumn("trend", trend.cast("double")).withColumn("raw", raw).withColumn("once", first_year)
            .withColumn("seasonal", F.col("raw") - mean)
            .select("state", "year", "month", "net", "trend", "seasonal",
                    (F.col("net") - F.col("seasonal")).alias("adjusted")))


def same_job_wage_gap(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """How much less women earn than men when hired, overall and for the same job."""
    hires = lines(spark, sf_dir, params,
                  where=(F.col("feed") == "mov") & (F.col("net") == 1) & (F.col("wage") > 0)
                  & F.col("period").isNotNull() & F.col("state").isNotNull() & F.col("sex").isin(1, 3),
                  columns=["period", "state", "sex", "wage", "occupation_raw", "education", "hours_raw"])
    year, _ = split_period("period")
    occupation = F.when(F.col("occupation_raw").rlike(r"^[0-9]{6}$"), F.col("occupation_raw"))

    def of(sex: int, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("sex") == sex, value)), F.lit(0))

    jobs = (hires.groupBy(year.alias("year"), "state", occupation.alias("occupation"), "education", "hours_raw")
            .agg(of(1, F.lit(1)).alias("men"), of(1, F.col("wage")).cast("double").alias("men_pay"),
                 of(3, F.lit(1)).alias("women"), of(3, F.col("wage")).cast("double").alias("women_pay")))
    matched = F.col("occupation").isNotNull() & (F.col("men") > 0) & (F.col("women") > 0)
    sums = jobs.groupBy("year", "state").agg(
        F.sum("women").cast("bigint").alias("women"), F.sum("men").cast("bigint").alias("men"),
        F.sum("women_pay").alias("women_pay"), F.sum("men_pay").alias("men_pay"),
        F.coalesce(F.sum(F.when(matched, F.col("women"))), F.lit(0)).cast("bigint").alias("matched_women"),
        F.sum(F.when(matched, F.col("women_pay"))).alias("matched_pay"),
        F.sum(F.when(matched, F.try_divide(F.col("women") * F.col("men_pay"), F.col("men")))).alias("men_pay_there"))
    mean = F.try_divide(F.col("women_pay"), F.col("women")) / F.try_divide(F.col("men_pay"), F.col("men"))
    return sums.select("year", "state", "women", "men",
                       F.when((F.col("women") > 0) & (F.col("men") > 0), 1 - mean).alias("raw_gap"),
                       "matched_women", (1 - F.col("matched_pay") / F.col("men_pay_there")).alias("same_job_gap"))
