"""Models on the census and the flow panel (Spark MLlib, distributed).

- ``separation_risk_model``: learns from past census years which job links
  end within the year and scores the latest year.
- ``net_flow_forecast``: forecasts next months' net flows per municipality.
- ``panel_benchmark_raking``: rakes December panel stocks to census margins
  by iterative proportional fitting.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.params import DEFAULT, Params
from stockflow.plans import employment as E
from stockflow.sources.census import CELL, census_baseline
from stockflow.storage import persist, read_table

# Census columns used as features; the end month and the 31-December flag
# are left out because they state the label.
NUMERIC_FEATURES = ["mes_admissao", "tempo_emprego", "idade", "quantidade_horas_contratadas",
                    "valor_remuneracao_media"]
CATEGORICAL_FEATURES = ["sigla_uf", "tipo_vinculo", "grau_instrucao_apos_2005", "sexo",
                        "raca_cor", "cnae_section_code", "cbo_group"]


def _separation_features(job_links: DataFrame) -> DataFrame:
    label = F.col("mes_desligamento").between(1, 12)
    return job_links.select(
        "ano", *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
        *[F.coalesce(F.col(c), F.lit("?")).alias(c) for c in CATEGORICAL_FEATURES[:5]],
        F.coalesce(F.substring("cnae_2_subclasse", 1, 2), F.lit("?")).alias("cnae_section_code"),
        F.coalesce(F.substring("cbo_2002", 1, 2), F.lit("?")).alias("cbo_group"),
        F.coalesce(label, F.lit(False)).cast("double").alias("label"))


def risk_features(train: DataFrame) -> tuple[list, int]:
    """Stages that give ``features``, one value for each feature, and the most codes that one has.

    The trees split the codes themselves, so a training row does not grow with their number.
    """
    imputed = [f"{c}_f" for c in NUMERIC_FEATURES]
    indexed = [f"{c}_i" for c in CATEGORICAL_FEATURES]
    codes = StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=indexed, handleInvalid="keep").fit(train)
    most = max(len(labels) for labels in codes.labelsArray) + 1  # and one for unseen codes
    return [Imputer(inputCols=NUMERIC_FEATURES, outputCols=imputed, strategy="median"), codes,
            VectorAssembler(inputCols=imputed + indexed, outputCol="features")], most


def separation_risk_model(spark: SparkSession, sf_dir: str, train_years=(2020, 2023),
                          score_year: int = 2024, seed: int = 7) -> DataFrame:
    """Rows scored, positives and exact ROC AUC of the latest year's scores."""
    data = _separation_features(read_table(spark, sf_dir, "job_links"))
    train = data.where(F.col("ano").between(*train_years))
    test = data.where(F.col("ano") == score_year)
    stages, most = risk_features(train)
    trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=30, maxDepth=3,
                          maxBins=max(32, most), minInstancesPerNode=20, seed=seed)
    model = Pipeline(stages=[*stages, trees]).fit(train)
    scored = model.transform(test).select(
        "label", vector_to_array("probability")[1].alias("score"))
    # numBins=0: exact curve over distinct scores (ties count half).
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                        metricName="areaUnderROC", numBins=0).evaluate(scored)
    counts = test.agg(F.count(F.lit(1)).cast("bigint").alias("rows_scored"),
                      F.sum("label").cast("bigint").alias("positives"))
    return counts.select("rows_scored", F.coalesce("positives", F.lit(0)).alias("positives"),
                         F.lit(float(auc)).alias("auc"))


# --------------------------------------------------------------- forecast

#: How much of a forecast may count.
WEIGHTS = [0.0, 0.25, 0.5, 0.75, 1.0]


def municipality_net_series(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Monthly reconciled net per municipality of the state (months known)."""
    flows = E.monthly_flows(spark, sf_dir, params).where(
        F.col("year").isNotNull() & F.col("month").isNotNull()
        & F.col("municipality").isNotNull())
    return (flows.groupBy("municipality", "year", "month")
            .agg(F.sum("net").cast("double").alias("net"))
            .withColumn("t", F.col("year") * 12 + F.col("month") - 1))


def fit_trend_season(series: DataFrame, key: str = "municipality",
                     damping: float = 0.5, shrink: float = 3.0) -> tuple[DataFrame, DataFrame]:
    """Per key: a damped least-squares trend plus shrunken calendar-month effects.

    The line is fitted from sums only (n, Σt, Σy, Σt², Σty), one aggregation
    per key; its slope is multiplied by ``damping``.  Each calendar month's
    effect is the mean residual of that month, shrunk towards zero by
    ``count / (count + shrink)`` so that months seen once or twice do not
    dominate.  Both steps are aggregations, with no per-key Python.
    """
    sums = series.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("net").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("net")).alias("sty"),
        F.max("t").alias("last_t"))
    den = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(den != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / den) \
        .otherwise(F.lit(0.0)) * damping
    mean_t = F.col("st") / F.col("n")
    fit = sums.withColumn("slope", slope).withColumn(
        "intercept", F.col("sy") / F.col("n") - F.col("slope") * mean_t)
    resid = series.join(fit.select(key, "slope", "intercept"), key).withColumn(
        "r", F.col("net") - F.col("intercept") - F.col("slope") * F.col("t"))
    season = resid.groupBy(key, (F.col("t") % 12).alias("moy")).agg(
        (F.sum("r") / (F.count(F.lit(1)) + shrink)).alias("season"))
    return fit.select(key, "n", "slope", "intercept", "last_t"), season


def forecast_from_fit(fit: DataFrame, season: DataFrame, horizon: int,
                      key: str = "municipality") -> DataFrame:
    ahead = fit.select(key, "slope", "intercept", "last_t", "n",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    ahead = ahead.withColumn("t", F.col("last_t") + F.col("h"))
    s = season.withColumnRenamed(key, "_key")
    out = ahead.join(s, (ahead[key] == s["_key"]) & ((ahead["t"] % 12) == s["moy"]), "left")
    return out.select(
        key, (F.floor(F.col("t") / 12)).cast("int").alias("year"),
        (F.col("t") % 12 + 1).cast("int").alias("month"), F.col("h").cast("int").alias("horizon"),
        (F.col("intercept") + F.col("slope") * F.col("t")
         + F.coalesce(F.col("season"), F.lit(0.0))).alias("forecast_net"),
        F.col("n").cast("bigint").alias("months_used"))


def weighted_forecast(series: DataFrame, horizon: int, folds: int = 6) -> DataFrame:
    """The trend-and-season forecast, shrunk towards zero as far as the past advises.

    The same forecast is made from ``folds`` earlier cut-offs, ``horizon`` months apart, and
    compared with what came.  Each municipality takes the weight with the least absolute error,
    the smaller one of equals; one without such a history takes zero.  Forecasts are whole jobs.
    """
    last = series.agg(F.max("t").alias("last"))
    cuts = last.select(F.explode(F.expr(f"transform(sequence(1, {folds}), f -> last - {horizon} * f)"))
                       .alias("cut"))
    past = series.join(F.broadcast(cuts), F.col("t") <= F.col("cut")).select(
        F.struct("municipality", "cut").alias("run"), "t", "net")
    tried = forecast_from_fit(*fit_trend_season(past, "run"), horizon, "run").select(
        F.col("run.municipality").alias("municipality"),
        (F.col("year") * 12 + F.col("month") - 1).alias("t"), "forecast_net")
    came = tried.join(series.select("municipality", "t", "net"), ["municipality", "t"])
    errors = came.select("municipality", "forecast_net", "net",
                         F.explode(F.array(*map(F.lit, WEIGHTS))).alias("weight"))
    errors = errors.groupBy("municipality", "weight").agg(
        F.sum(F.abs(F.round(F.col("weight") * F.col("forecast_net")) - F.col("net"))).alias("error"))
    best = errors.groupBy("municipality").agg(F.min_by("weight", F.struct("error", "weight")).alias("weight"))
    ahead = forecast_from_fit(*fit_trend_season(series), horizon)
    return ahead.join(best, "municipality", "left").withColumn(
        "forecast_net", F.round(F.col("forecast_net") * F.coalesce("weight", F.lit(0.0)))).select(ahead.columns)


def net_flow_forecast(spark: SparkSession, sf_dir: str, params: Params = DEFAULT,
                      horizon: int = 3) -> DataFrame:
    """Next ``horizon`` months of net flow per municipality."""
    series = persist(spark, municipality_net_series(spark, sf_dir, params), "net-series")
    return weighted_forecast(series, horizon)


def forecast_backtest(spark: SparkSession, sf_dir: str, params: Params = DEFAULT,
                      holdout: int = 3) -> DataFrame:
    """Mean absolute error of the forecast on the last ``holdout`` months,
    against the same error of a zero forecast, per horizon."""
    series = persist(spark, municipality_net_series(spark, sf_dir, params), "net-series")
    cut = series.agg(F.max("t")).first()[0] - holdout
    fc = weighted_forecast(series.where(F.col("t") <= cut), holdout)
    actual = series.where(F.col("t") > cut).select("municipality", "year", "month", "net")
    both = fc.join(actual, ["municipality", "year", "month"], "left").withColumn(
        "net", F.coalesce("net", F.lit(0.0)))
    return both.groupBy("horizon").agg(
        F.avg(F.abs(F.col("forecast_net") - F.col("net"))).alias("mae"),
        F.avg(F.abs(F.col("net"))).alias("mae_zero"))


# ----------------------------------------------------------------- raking

def ipf_factors(table: list[tuple], row_targets: dict, col_targets: dict,
                iterations: int = 5000, tolerance: float = 1e-10) -> dict:
    """Iterative proportional fitting of a two-way table of seed sums.

    ``table`` holds (row, col, seed_sum) entries; returns the factor of
    each (row, col) such that scaled sums match both margins (where the
    seeds allow); :func:`margin_gap` tells how well they do.
    """
    a = {r: 1.0 for r, _, _ in table}
    b = {c: 1.0 for _, c, _ in table}
    for _ in range(iterations):
        rows: dict = {}
        for r, c, v in table:
            rows[r] = rows.get(r, 0.0) + v * b[c]
        for r in a:
            a[r] = row_targets.get(r, 0.0) / rows[r] if rows[r] > 0 else 1.0
        cols: dict = {}
        for r, c, v in table:
            cols[c] = cols.get(c, 0.0) + v * a[r]
        for c in b:
            b[c] = col_targets.get(c, 0.0) / cols[c] if cols[c] > 0 else 1.0
        rows = {}
        for r, c, v in table:
            rows[r] = rows.get(r, 0.0) + v * a[r] * b[c]
        gap = max((abs(rows[r] / row_targets[r] - 1) for r in rows
                   if row_targets.get(r) and rows[r] > 0), default=0.0)
        if gap < tolerance:
            break
    return {(r, c): a[r] * b[c] for r, c, _ in table}


def margin_gap(table: list[tuple], factors: dict, row_targets: dict, col_targets: dict) -> float:
    """The largest relative distance of a scaled margin from its target."""
    sums = [dict.fromkeys(row_targets, 0.0), dict.fromkeys(col_targets, 0.0)]
    for r, c, v in table:
        sums[0][r] += v * factors[r, c]
        sums[1][c] += v * factors[r, c]
    return max((abs(got[k] - target) / max(target, 1.0) for got, targets in
                zip(sums, (row_targets, col_targets)) for k, target in targets.items()), default=0.0)


def panel_benchmark_raking(spark: SparkSession, sf_dir: str, params: Params = DEFAULT,
                           year: int = 2024) -> DataFrame:
    """December panel stocks per cell raked to the census municipality and sex totals.

    Iterative proportional fitting on two margins only depends on the
    municipality-by-sex table of seed sums: every cell's raked value is its
    seed times a municipality factor times a sex factor.  So the cells are
    reduced to that table (bounded by municipality and sex codes), the
    factors are fitted on it, and applied back to every cell with one
    broadcast join.  Seeds are the panel stocks floored at zero.

    Where the panel has no stock to scale for a municipality and sex, their cells take the
    census counts (``from_census``) and the fit covers the rest, so both margins can always be
    met.  ``converged`` is false if the fit still misses one by more than a millionth.
    """
    panel = E.stock_panel(spark, sf_dir, params, keep_order_column=True).where(
        (F.col("year") == year) & (F.col("month") == 12))
    stocks = panel.groupBy(*CELL).agg(F.max_by("stock", "_baseline").alias("stock"))
    census = census_baseline(read_table(spark, sf_dir, "job_links"), year, params.census_state)
    cells = (stocks.withColumn("jobs", F.lit(0))
             .unionByName(census.select(*CELL, F.lit(None).alias("stock"), F.col("stock").alias("jobs")))
             .groupBy(*CELL).agg(F.max("stock").alias("stock"), F.sum("jobs").alias("jobs"))
             .withColumn("seed", F.greatest("stock", F.lit(0)).cast("double")))
    cells = persist(spark, cells, "raking-cells")
    table, towns, sexes = [], {}, {}
    for town, sex, seed, jobs in (cells.groupBy("municipality", "sex")
                                  .agg(F.sum("seed"), F.sum("jobs")).collect()):
        if seed:
            table.append((town, sex, seed))
            towns[town] = towns.get(town, 0.0) + jobs
            sexes[sex] = sexes.get(sex, 0.0) + jobs
    factors = ipf_factors(table, towns, sexes)
    converged = margin_gap(table, factors, towns, sexes) < 1e-6
    fitted = F.broadcast(spark.createDataFrame([(m, s, f) for (m, s), f in factors.items()],
                                               "_m int, _s int, factor double"))
    out = cells.join(fitted, F.col("municipality").eqNullSafe(F.col("_m"))
                     & F.col("sex").eqNullSafe(F.col("_s")), "left")
    return out.where("stock IS NOT NULL OR factor IS NULL").select(
        F.lit(year).alias("year"), *CELL, F.col("stock").cast("bigint"),
        F.coalesce(F.col("seed") * F.col("factor"), F.col("jobs").cast("double")).alias("raked_stock"),
        F.col("factor").isNull().alias("from_census"), F.lit(converged).alias("converged"))
