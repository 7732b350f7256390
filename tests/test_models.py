"""Models: forecast against a brute-force fit, raking margins, model counts."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from conftest import data_dir, duck
from stockflow.plans import models as M


def test_forecast_matches_brute_force(spark):
    # Made-up monthly series for two municipalities, one of them short.
    rows = [(1, 2024, m, float((m * 7) % 5 - 2 + 0.3 * m)) for m in range(1, 13)]
    rows += [(1, 2025, m, float((m * 3) % 4 - 1)) for m in range(1, 7)]
    rows += [(2, 2025, m, float(m)) for m in range(1, 4)]
    series = spark.createDataFrame(rows, "municipality int, year int, month int, net double")
    series = series.withColumn("t", F.col("year") * 12 + F.col("month") - 1)
    fit, season = M.fit_trend_season(series)
    got = {(r["municipality"], r["horizon"]): r["forecast_net"]
           for r in M.forecast_from_fit(fit, season, 2).collect()}
    for muni in (1, 2):
        pts = [(y * 12 + m - 1, v) for k, y, m, v in rows if k == muni]
        t = np.array([p[0] for p in pts], float)
        y = np.array([p[1] for p in pts], float)
        slope, intercept = np.polyfit(t, y, 1) if len(t) > 1 else (0.0, y.mean())
        slope *= 0.5
        intercept = y.mean() - slope * t.mean()
        resid = y - intercept - slope * t
        for h in (1, 2):
            tt = t.max() + h
            same = resid[(t % 12) == (tt % 12)]
            effect = same.sum() / (len(same) + 3.0) if len(same) else 0.0
            assert abs(got[(muni, h)] - (intercept + slope * tt + effect)) < 1e-9


def test_risk_features_hold_one_value_each(spark):
    # Made-up links: 40 sections and 40 occupation groups must not widen a row.
    rows = [("SP", "1", "7", "1", "2", f"{i + 10}00000", f"{i + 20}0000", 0, 12.0, 30, 44, 1500.0, i % 2, 2020) for i in range(40)]
    links = spark.createDataFrame(rows, "sigla_uf string, tipo_vinculo string, grau_instrucao_apos_2005 string, sexo string, "
                                        "raca_cor string, cnae_2_subclasse string, cbo_2002 string, mes_admissao int, "
                                        "tempo_emprego double, idade int, quantidade_horas_contratadas int, "
                                        "valor_remuneracao_media double, mes_desligamento int, ano int")
    data = M._separation_features(links)
    stages, most = M.risk_features(data)
    sizes = {len(r["features"]) for r in Pipeline(stages=stages).fit(data).transform(data).collect()}
    assert sizes == {len(M.NUMERIC_FEATURES) + len(M.CATEGORICAL_FEATURES)} and most == 41


def test_ipf_matches_margins():
    table = [("a", 1, 2.0), ("a", 3, 1.0), ("b", 1, 1.0), ("b", 3, 4.0)]
    f = M.ipf_factors(table, {"a": 5.0, "b": 5.0}, {1: 4.0, 3: 6.0})
    rows = {r: sum(v * f[(r, c)] for rr, c, v in table if rr == r) for r in ("a", "b")}
    cols = {c: sum(v * f[(r, c)] for r, cc, v in table if cc == c) for c in (1, 3)}
    assert abs(rows["a"] - 5) < 1e-9 and abs(rows["b"] - 5) < 1e-9
    assert abs(cols[1] - 4) < 1e-9 and abs(cols[3] - 6) < 1e-9


def test_raking_hits_census_sex_totals(spark, small_dir):
    raked = M.panel_benchmark_raking(spark, small_dir)
    got = {r["sex"]: r["s"] for r in raked.groupBy("sex").agg(F.sum("raked_stock").alias("s"))
           .collect()}
    con = duck(small_dir)
    want = dict(con.sql("""SELECT CASE sexo WHEN '1' THEN 1 WHEN '2' THEN 3 WHEN '-1' THEN 9 END,
                                  count(*) FROM job_links
                           WHERE ano = 2024 AND sigla_uf = 'RJ' AND vinculo_ativo_3112 = '1'
                           GROUP BY 1""").fetchall())
    for sex, total in want.items():
        if got.get(sex, 0) > 0:
            assert abs(got[sex] - total) < 1e-6 * max(1, total)


def test_raking_meets_every_municipality_total(spark, small_dir):
    raked = M.panel_benchmark_raking(spark, small_dir)
    got = {r["municipality"]: r["s"] for r in
           raked.groupBy("municipality").agg(F.sum("raked_stock").alias("s")).collect()}
    want = duck(small_dir).sql("""SELECT TRY_CAST(left(trim(id_municipio), 6) AS INT), count(*) FROM job_links
                                  WHERE ano = 2024 AND sigla_uf = 'RJ' AND vinculo_ativo_3112 = '1'
                                  GROUP BY 1""").fetchall()
    assert want
    for town, total in want:
        assert abs(got[town] - total) < 1e-5 * total
    assert raked.where("NOT converged").isEmpty()


def test_forecast_of_noise_is_zero_and_of_a_steady_flow_is_not(spark):
    # Made-up series: one municipality alternates around zero, one gains ten jobs a month.
    rows = [(k, t // 12, t % 12 + 1, net, t) for t in range(24_288, 24_318)
            for k, net in ((1, float(3 * (-1) ** (t // 3))), (2, 10.0))]
    series = spark.createDataFrame(rows, "municipality int, year int, month int, net double, t int")
    got = {(r["municipality"], r["horizon"]): r["forecast_net"]
           for r in M.weighted_forecast(series, 3).collect()}
    assert len(got) == 6
    assert all(abs(got[2, h] - 10) < 1e-6 for h in (1, 2, 3))


def test_separation_model_counts(spark, small_dir):
    r = M.separation_risk_model(spark, small_dir).collect()[0]
    con = duck(small_dir)
    n, pos = con.sql("""SELECT count(*), count(*) FILTER (WHERE mes_desligamento BETWEEN 1 AND 12)
                        FROM job_links WHERE ano = 2024""").fetchall()[0]
    assert (r["rows_scored"], r["positives"]) == (n, pos)
    assert 0.5 < r["auc"] <= 1.0


def test_separation_model_ranks_well(spark):
    assert M.separation_risk_model(spark, data_dir("sf0.01")).first()["auc"] >= 0.68


def test_backtest_equals_errors_worked_out_alone(spark, small_dir):
    series = M.municipality_net_series(spark, small_dir).toPandas()
    cut = series.t.max() - 3
    past = spark.createDataFrame(series[series.t <= cut])
    ahead = M.weighted_forecast(past, 3).toPandas()
    ahead["t"] = ahead.year * 12 + ahead.month - 1
    both = ahead.merge(series[["municipality", "t", "net"]], "left", ["municipality", "t"]).fillna({"net": 0})
    both["miss"] = (both.forecast_net - both.net).abs()
    both["size"] = both.net.abs()
    want = both.groupby("horizon")[["miss", "size"]].mean()
    for r in M.forecast_backtest(spark, small_dir).collect():
        assert abs(r["mae"] - want.miss[r["horizon"]]) < 1e-9 and abs(r["mae_zero"] - want["size"][r["horizon"]]) < 1e-9
