"""Reports derived from the monthly flows and the job-stock panel.

All of these read the panel or the flows, whose size is bounded by the grid
(months times cells), never by the raw lines.  Per-cell windows hold one row
per month of a cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.codes import RACE_CENSUS_TO_FEED, SEX_CENSUS_TO_FEED
from stockflow.operators.ranking import panel_position, top_k
from stockflow.operators.stock import PANEL_COLUMNS
from stockflow.params import DEFAULT, Params
from stockflow.plans import employment as E
from stockflow.sources.census import census_baseline as baseline_of
from stockflow.sources.dimensions import dictionary_codes
from stockflow.storage import read_table, small_side

CELL = ["municipality", "education", "race", "sex"]


def stock_yoy_change(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Year-on-year change of the stock per cell and month (rows with a lag)."""
    p = E.stock_panel(spark, sf_dir, params).where(F.col("stock_lag_12").isNotNull())
    change = (F.col("stock") - F.col("stock_lag_12")).cast("bigint")
    return p.select("year", "month", *CELL, "stock", change.alias("change"),
                    F.when(F.col("stock_lag_12") != 0,
                           (change / F.col("stock_lag_12")).cast("double")).alias("growth"))


def municipality_stock_series(spark: SparkSession, sf_dir: str,
                              params: Params = DEFAULT) -> DataFrame:
    """Monthly stock and flows per municipality, summed over the other cell codes."""
    p = E.stock_panel(spark, sf_dir, params)
    return p.groupBy("year", "month", "municipality").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("admitted", "separated", "net", "stock")],
        F.count(F.lit(1)).cast("bigint").alias("cells"))


def year_end_stock(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """December stock per cell and year (the baseline row when it shares the month)."""
    p = E.stock_panel(spark, sf_dir, params, keep_order_column=True).where(F.col("month") == 12)
    return p.groupBy("year", *CELL).agg(
        F.max_by("stock", "_baseline").cast("bigint").alias("stock"))


def negative_stock_cells(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Cells whose running stock goes below zero, with the first such month."""
    p = E.stock_panel(spark, sf_dir, params, keep_order_column=True)
    pos = panel_position([])
    first_neg = F.min_by(F.struct("year", "month"), F.when(F.col("stock") < 0, pos))
    out = p.groupBy(*CELL).agg(
        F.min("stock").cast("bigint").alias("min_stock"),
        first_neg.alias("_first"),
        (F.max("_baseline") == 1).alias("has_baseline"))
    return out.where(F.col("min_stock") < 0).select(
        *CELL, F.col("_first.year").alias("first_year"), F.col("_first.month").alias("first_month"),
        "min_stock", "has_baseline")


def baseline_orphan_cells(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Baseline cells with no monthly flow row (their stock is never carried)."""
    base = E.census_baseline(spark, sf_dir, params)
    flow_cells = E.monthly_flows(spark, sf_dir, params).select(*CELL).distinct()
    left = base.alias("_b")
    right = flow_cells.alias("_f")
    cond = None
    for c in CELL:
        e = F.col(f"_b.{c}").eqNullSafe(F.col(f"_f.{c}"))
        cond = e if cond is None else cond & e
    return left.join(right, cond, "left_anti").select(*[F.col(f"_b.{c}") for c in CELL],
                                                      F.col("_b.stock"))


def census_stock_check(spark: SparkSession, sf_dir: str, params: Params = DEFAULT,
                       year: int = 2024) -> DataFrame:
    """Panel December stock per municipality against the next census count."""
    p = E.stock_panel(spark, sf_dir, params)
    panel = (p.where((F.col("year") == year) & (F.col("month") == 12)
                     & F.col("municipality").isNotNull())
             .groupBy("municipality").agg(F.sum("stock").alias("panel_stock")))
    census = (baseline_of(read_table(spark, sf_dir, "job_links"), year, params.census_state)
              .where(F.col("municipality").isNotNull())
              .groupBy("municipality").agg(F.sum("stock").alias("census_stock")))
    out = panel.join(census, "municipality", "full")
    ps = F.coalesce(F.col("panel_stock"), F.lit(0)).cast("bigint")
    cs = F.coalesce(F.col("census_stock"), F.lit(0)).cast("bigint")
    return out.select("municipality", ps.alias("panel_stock"), cs.alias("census_stock"),
                      (ps - cs).cast("bigint").alias("diff"),
                      F.when(cs != 0, ((ps - cs) / cs).cast("double")).alias("rel"))


def correction_impact(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Monthly net with and without late filings and cancellations."""
    def net_by_month(mode: str, name: str) -> DataFrame:
        return (E.monthly_flows(spark, sf_dir, params, mode)
                .groupBy("year", "month").agg(F.sum("net").alias(name)))

    left = net_by_month("ontime", "ontime_net").alias("_o")
    right = net_by_month("merge", "reconciled_net").alias("_r")
    cond = (F.col("_o.year").eqNullSafe(F.col("_r.year"))
            & F.col("_o.month").eqNullSafe(F.col("_r.month")))
    out = left.join(right, cond, "full")
    on = F.coalesce(F.col("ontime_net"), F.lit(0)).cast("bigint")
    rc = F.coalesce(F.col("reconciled_net"), F.lit(0)).cast("bigint")
    return out.select(F.coalesce("_o.year", "_r.year").alias("year"),
                      F.coalesce("_o.month", "_r.month").alias("month"),
                      on.alias("ontime_net"), rc.alias("reconciled_net"),
                      (rc - on).cast("bigint").alias("diff"))


def flows_demographic_rollup(spark: SparkSession, sf_dir: str,
                             params: Params = DEFAULT) -> DataFrame:
    """Monthly flows with subtotals by sex, race, education, sex and race, and overall.

    One grouping-sets aggregation (a single shuffle) computes all levels;
    ``grouping_id`` tells the levels apart, so a NULL code stays its own group.
    """
    f = E.monthly_flows(spark, sf_dir, params)
    sets = [["year", "month", "sex"], ["year", "month", "race"], ["year", "month", "education"],
            ["year", "month", "sex", "race"], ["year", "month"]]
    agg = f.groupingSets(sets, "year", "month", "sex", "race", "education").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("admitted", "separated", "net")],
        (F.grouping("sex") * 4 + F.grouping("race") * 2 + F.grouping("education")).alias("_gid"))
    # A set bit marks a column aggregated away (sex=4, race=2, education=1).
    level = (F.when(F.col("_gid") == 3, "sex").when(F.col("_gid") == 5, "race")
             .when(F.col("_gid") == 6, "education").when(F.col("_gid") == 1, "sex_race")
             .when(F.col("_gid") == 7, "total"))
    return agg.select(level.alias("level"), "year", "month", "sex", "race", "education",
                      "admitted", "separated", "net")


def top_municipalities_net(spark: SparkSession, sf_dir: str, params: Params = DEFAULT,
                           k: int = 10) -> DataFrame:
    """The k municipalities with largest reconciled net creation per month."""
    f = E.monthly_flows(spark, sf_dir, params).where(
        F.col("municipality").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull())
    net = f.groupBy("year", "month", "municipality").agg(F.sum("net").cast("bigint").alias("net"))
    ranked = top_k(net, ["year", "month"], [F.col("net").desc(), F.col("municipality").asc()], k)
    return ranked.select("year", "month", "rank", "municipality", "net")


def cell_flow_anomalies(spark: SparkSession, sf_dir: str, params: Params = DEFAULT,
                        min_months: int = 12, threshold: int = 3) -> DataFrame:
    """Months whose net flow lies more than three standard deviations from the cell mean.

    The test is done in exact integer arithmetic: with n rows, S = Σnet and
    Q = Σnet², |net − S/n| > k·σ (population σ) is (n·net − S)² > k²·(n·Q − S²),
    so rows at exactly k deviations are never decided by rounding.
    """
    f = E.monthly_flows(spark, sf_dir, params).where(
        F.col("year").isNotNull() & F.col("month").isNotNull())
    w = Window.partitionBy(*CELL)
    net = F.col("net").cast("decimal(38,0)")
    f = (f.withColumn("_n", F.count(F.lit(1)).over(w).cast("decimal(38,0)"))
         .withColumn("_s", F.sum(net).over(w))
         .withColumn("_q", F.sum(net * net).over(w)))
    spread = F.col("_n") * F.col("_q") - F.col("_s") * F.col("_s")
    dev = F.col("_n") * net - F.col("_s")
    z = (dev.cast("double") / F.sqrt(spread.cast("double")))
    return f.where((F.col("_n") >= min_months) & (spread > 0)
                   & (dev * dev > threshold * threshold * spread)).select(
        "year", "month", *CELL, "net", z.alias("z"))


def _census_code_text(mapping: dict[str, int], col: str):
    """Feed code to census code text, inverting a census-to-feed map."""
    expr = None
    for census_code, feed_code in mapping.items():
        cond = F.col(col) == feed_code
        expr = F.when(cond, F.lit(census_code)) if expr is None else expr.when(cond, F.lit(census_code))
    return expr


def panel_with_labels(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """The panel with sex, race and education labels from the code dictionary."""
    p = E.stock_panel(spark, sf_dir, params)
    labels = (dictionary_codes(read_table(spark, sf_dir, "code_dictionary"))
              .groupBy("nome_coluna", "chave").agg(F.min(F.trim("valor")).alias("label")))
    labels = small_side(labels)
    p = p.withColumns({
        "_sex_code": _census_code_text(SEX_CENSUS_TO_FEED, "sex"),
        "_race_code": _census_code_text(RACE_CENSUS_TO_FEED, "race"),
        "_edu_code": F.when(F.col("education") == 99, F.lit("-1"))
        .otherwise(F.col("education").cast("string")),
    })
    for code, column, name in (("_sex_code", "sexo", "sex_label"),
                               ("_race_code", "raca_cor", "race_label"),
                               ("_edu_code", "grau_instrucao_apos_2005", "education_label")):
        lab = labels.where(F.col("nome_coluna") == column).select(
            F.col("chave").alias(code), F.col("label").alias(name))
        p = p.join(lab, code, "left")
    return p.select(*PANEL_COLUMNS, "sex_label", "race_label", "education_label")
