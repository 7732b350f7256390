"""Reports computed from typed movement lines of the used landings.

Each job restricts the raw lines first (used landings, file-month window,
feed and state where the report allows), types them, counts each
``(landing_id, line_no)`` once, and then aggregates with partial
aggregation.  Grouping keys are months, codes and sections, so per-group
work is on aggregates, never on one group's raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.codes import code_int, split_period
from stockflow.operators.ranking import exact_median, top_k
from stockflow.params import DEFAULT, Params
from stockflow.plans.employment import file_aggregates
from stockflow.sources.dimensions import activity_sections_clean
from stockflow.sources.movements import typed_lines
from stockflow.storage import read_table, small_side


def lines(spark: SparkSession, sf_dir: str, params: Params = DEFAULT,
          where: Column | None = None, columns: list[str] | None = None,
          dedupe: bool = True) -> DataFrame:
    """Typed, de-duplicated lines of the used landings in the window.

    Passing the ``columns`` a report needs lets the scan read only those
    fields and de-duplicate with a hash aggregate.
    """
    return typed_lines(read_table(spark, sf_dir, "movements"),
                       read_table(spark, sf_dir, "landed_files"),
                       params.first_month, params.last_month, where=where, dedupe=dedupe,
                       columns=columns)


def _feed(*feeds: str) -> Column:
    return F.col("feed").isin(*feeds)


def _sign() -> Column:
    return F.when(F.col("feed") == "exc", F.lit(-1)).otherwise(F.lit(1))


def _signed_flows(hire: Column | None = None, other: Column | None = None) -> list[Column]:
    """admitted / separated: sums of sign·saldo over hires / other non-null saldo."""
    if hire is None:
        hire = F.col("net") == 1
        other = F.col("net").isNotNull() & (F.col("net") != 1)
    net = F.col("net")
    return [
        F.coalesce(F.sum(F.when(hire, _sign() * net)), F.lit(0)).cast("bigint").alias("admitted"),
        F.coalesce(F.sum(F.when(other, _sign() * net)), F.lit(0)).cast("bigint").alias("separated"),
    ]


def _with_net(df: DataFrame) -> DataFrame:
    return df.withColumn("net", (F.col("admitted") + F.col("separated")).cast("bigint"))


def _section() -> Column:
    return F.upper(F.col("section_raw"))


# ------------------------------------------------------------ feed timing

def late_filing_delay_profile(spark: SparkSession, sf_dir: str,
                              params: Params = DEFAULT) -> DataFrame:
    """Late-filing line counts per file month and delay in months, all states."""
    ls = lines(spark, sf_dir, params, where=_feed("fora") & F.col("period").isNotNull(),
               columns=["file_month", "period"])
    fy, fm = split_period("file_month")
    py, pm = split_period("period")
    delay = (fy * 12 + fm - py * 12 - pm).cast("int")
    counts = ls.groupBy("file_month", delay.alias("delay")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"))
    per_month = Window.partitionBy("file_month")
    return counts.withColumn(
        "share", (F.col("lines") / F.sum("lines").over(per_month)).cast("double")).select(
        F.col("file_month").cast("int"), "delay", "lines", "share")


def cancellation_rate(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Cancelled over on-time line counts per period, all states."""
    ls = lines(spark, sf_dir, params, where=_feed("mov", "exc") & F.col("period").isNotNull(),
               columns=["feed", "period"])
    out = ls.groupBy("period").agg(
        F.count(F.when(F.col("feed") == "mov", F.lit(1))).cast("bigint").alias("ontime"),
        F.count(F.when(F.col("feed") == "exc", F.lit(1))).cast("bigint").alias("cancelled"))
    return out.withColumn("rate", F.when(F.col("ontime") != 0,
                                         (F.col("cancelled") / F.col("ontime")).cast("double")))


# --------------------------------------------------------------- state 33

def hire_wage_median_by_education(spark: SparkSession, sf_dir: str,
                                  params: Params = DEFAULT) -> DataFrame:
    """Exact median fixed wage of on-time hires per year and education."""
    ls = lines(spark, sf_dir, params,
               where=_feed("mov") & (F.col("state") == params.state) & (F.col("net") == 1)
               & F.col("wage").isNotNull() & (F.col("wage") > 0),
               columns=["period", "education", "wage"])
    year, _ = split_period("period")
    ls = ls.select(year.alias("year"), "education", "wage")
    return exact_median(ls, ["year", "education"], "wage", count_col="hires")


def intermittent_contract_share(spark: SparkSession, sf_dir: str,
                                params: Params = DEFAULT) -> DataFrame:
    """Share of on-time hires on intermittent contracts per month and municipality."""
    ls = lines(spark, sf_dir, params,
               where=_feed("mov") & (F.col("state") == params.state) & (F.col("net") == 1)
               & F.col("period").isNotNull(),
               columns=["period", "municipality", "intermittent_raw"])
    out = ls.groupBy("period", "municipality").agg(
        F.count(F.lit(1)).cast("bigint").alias("hires"),
        F.count(F.when(F.col("intermittent_raw") == "1", F.lit(1))).cast("bigint")
        .alias("intermittent"))
    return out.withColumn("share", (F.col("intermittent") / F.col("hires")).cast("double"))


# Age bands of the age report: (label, lowest age, highest age).
AGE_BANDS = [("<18", None, 17), ("18-24", 18, 24), ("25-29", 25, 29), ("30-39", 30, 39),
             ("40-49", 40, 49), ("50-64", 50, 64), ("65+", 65, None)]


def age_band(age: Column) -> Column:
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (age >= lo)
        if hi is not None:
            cond = cond & (age <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.coalesce(expr, F.lit("unknown"))


def age_band_flows(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Monthly signed hires and separations of the state per age band."""
    ls = lines(spark, sf_dir, params,
               where=(F.col("state") == params.state) & F.col("period").isNotNull(),
               columns=["feed", "period", "net", "age_raw"])
    ls = ls.withColumn("band", age_band(code_int("age_raw")))
    return _with_net(ls.groupBy("period", "band").agg(*_signed_flows()))


def establishment_size_flows(spark: SparkSession, sf_dir: str,
                             params: Params = DEFAULT) -> DataFrame:
    """On-time hires and separations per month and establishment size band."""
    ls = lines(spark, sf_dir, params,
               where=_feed("mov") & (F.col("state") == params.state)
               & F.col("period").isNotNull(), columns=["period", "net", "size_raw"])
    return ls.groupBy("period", code_int("size_raw").alias("size")).agg(
        F.count(F.when(F.col("net") == 1, F.lit(1))).cast("bigint").alias("hires"),
        F.count(F.when(F.col("net").isNotNull() & (F.col("net") != 1), F.lit(1)))
        .cast("bigint").alias("separations"))


def movement_type_breakdown(spark: SparkSession, sf_dir: str,
                            params: Params = DEFAULT) -> DataFrame:
    """Line counts per feed, period and movement type code in the state."""
    ls = lines(spark, sf_dir, params, where=F.col("state") == params.state,
               columns=["feed", "period", "movement_type"])
    return ls.groupBy("feed", "period", "movement_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"))


def state_monthly_flows(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Signed monthly hires, separations and net per state from all feeds.

    Reads the persisted per-file aggregates (shared with the panel), whose
    ``net`` already sums saldo per movement label.
    """
    aggs = file_aggregates(spark, sf_dir, params).where(F.col("period").isNotNull())
    year, month = split_period("period")
    out = aggs.groupBy(F.col("state").alias("state"), year.alias("year"), month.alias("month")).agg(
        *_signed_flows(F.col("movement") == "Admitido", F.col("movement") == "Demitido"))
    return _with_net(out)


def _section_descriptions(spark: SparkSession, sf_dir: str) -> DataFrame:
    sections = activity_sections_clean(read_table(spark, sf_dir, "activity_sections"))
    return small_side(sections.groupBy(F.upper(F.trim("secao")).alias("section")).agg(
        F.min(F.trim("descricao_secao")).alias("description")))


def section_monthly_flows(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Monthly signed flows of the state per industry section, with its description."""
    ls = lines(spark, sf_dir, params,
               where=(F.col("state") == params.state) & F.col("period").isNotNull(),
               columns=["feed", "period", "section_raw", "net"])
    year, month = split_period("period")
    flows = _with_net(ls.groupBy(year.alias("year"), month.alias("month"),
                                 _section().alias("section")).agg(*_signed_flows()))
    out = flows.join(_section_descriptions(spark, sf_dir), "section", "left")
    return out.select("year", "month", "section", "description", "admitted", "separated", "net")


def section_wage_mass(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Total and mean fixed wage of on-time hires per month and section."""
    ls = lines(spark, sf_dir, params,
               where=_feed("mov") & (F.col("state") == params.state) & (F.col("net") == 1)
               & F.col("period").isNotNull(), columns=["period", "section_raw", "wage"])
    return ls.groupBy("period", _section().alias("section")).agg(
        F.count(F.lit(1)).cast("bigint").alias("hires"),
        F.coalesce(F.sum("wage"), F.lit(0)).cast("decimal(28,2)").alias("wage_total"),
        F.avg(F.col("wage").cast("double")).alias("mean_wage"))


def top_occupations_by_hires(spark: SparkSession, sf_dir: str, params: Params = DEFAULT,
                             k: int = 5) -> DataFrame:
    """The k occupations with most on-time hires per municipality and year."""
    ls = lines(spark, sf_dir, params,
               where=_feed("mov") & (F.col("state") == params.state) & (F.col("net") == 1)
               & F.col("occupation_raw").rlike(r"^[0-9]{6}$") & F.col("municipality").isNotNull(),
               columns=["period", "municipality", "occupation_raw"])
    year, _ = split_period("period")
    counts = ls.groupBy(year.alias("year"), "municipality",
                        F.col("occupation_raw").alias("occupation")).agg(
        F.count(F.lit(1)).cast("bigint").alias("hires"))
    ranked = top_k(counts, ["year", "municipality"],
                   [F.col("hires").desc(), F.col("occupation").asc()], k)
    return ranked.select("year", "municipality", "rank", "occupation", "hires")


# ------------------------------------------------------------ all states

def approx_wage_quantiles_by_section(spark: SparkSession, sf_dir: str, params: Params = DEFAULT,
                                     accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of hire wages per section.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    partial sketches, so no group's values are gathered; with the default
    accuracy the rank error is at most n/10000.
    """
    ls = lines(spark, sf_dir, params,
               where=_feed("mov") & (F.col("net") == 1) & F.col("wage").isNotNull()
               & (F.col("wage") > 0), columns=["section_raw", "wage"])
    q = F.percentile_approx(F.col("wage").cast("double"), [0.1, 0.5, 0.9], accuracy)
    out = ls.groupBy(_section().alias("section")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
    return out.select("section", "n", *[F.col("_q")[i].cast("double").alias(name)
                                        for i, name in enumerate(("p10", "p50", "p90"))])


def approx_distinct_occupations(spark: SparkSession, sf_dir: str, params: Params = DEFAULT,
                                rsd: float = 0.01) -> DataFrame:
    """Approximate distinct six-digit occupations per municipality (HyperLogLog++).

    Repeated lines cannot change a distinct count, so they are not removed first.
    """
    ls = lines(spark, sf_dir, params,
               where=F.col("municipality").isNotNull()
               & F.col("occupation_raw").rlike(r"^[0-9]{6}$"),
               columns=["municipality", "occupation_raw"], dedupe=False)
    return ls.groupBy("municipality").agg(
        F.approx_count_distinct("occupation_raw", rsd).cast("double").alias("occupations"))
