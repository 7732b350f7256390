"""Plain SQL statements of the line reports and quality jobs, for cross-checking.

DuckDB SQL over the input tables registered as views under their names, for
the default parameters (files 202401 to 202606, state 33).  The tests run
them and compare the Spark jobs row for row.
"""

from __future__ import annotations

from stockflow.plans.employment_sql import (CENSUS_CTE, FLOWS_CTE, GRID_CTE, LANDING_STATUS_CTE,
                                           MONTHLY_FLOWS_SQL, STOCK_PANEL_SQL, TYPED_LINES_CTE)

_W = "WITH " + TYPED_LINES_CTE

LATE_FILING_DELAY_SQL = _W + """
, d AS (
  SELECT file_month, CAST((file_month // 100) * 12 + file_month % 100
                          - (period // 100) * 12 - period % 100 AS INTEGER) AS delay
  FROM typed_lines WHERE feed = 'fora' AND period IS NOT NULL
)
SELECT file_month, delay, count(*) AS lines,
       count(*) / sum(count(*)) OVER (PARTITION BY file_month) AS share
FROM d GROUP BY file_month, delay
"""

CANCELLATION_RATE_SQL = _W + """
SELECT period, count(*) FILTER (WHERE feed = 'mov') AS ontime,
       count(*) FILTER (WHERE feed = 'exc') AS cancelled,
       CASE WHEN count(*) FILTER (WHERE feed = 'mov') <> 0
            THEN count(*) FILTER (WHERE feed = 'exc') / count(*) FILTER (WHERE feed = 'mov') END
         AS rate
FROM typed_lines WHERE feed IN ('mov', 'exc') AND period IS NOT NULL GROUP BY period
"""

HIRE_WAGE_MEDIAN_SQL = _W + """
SELECT CAST(period // 100 AS INTEGER) AS year, education, count(*) AS hires,
       CAST(quantile_cont(CAST(wage AS DOUBLE), 0.5) AS DOUBLE) AS median
FROM typed_lines WHERE feed = 'mov' AND state = 33 AND net = 1 AND wage IS NOT NULL AND wage > 0
GROUP BY ALL
"""

INTERMITTENT_SHARE_SQL = _W + """
SELECT period, municipality, count(*) AS hires,
       count(*) FILTER (WHERE intermittent_raw = '1') AS intermittent,
       count(*) FILTER (WHERE intermittent_raw = '1') / count(*) AS share
FROM typed_lines WHERE feed = 'mov' AND state = 33 AND net = 1 AND period IS NOT NULL
GROUP BY ALL
"""

AGE_BAND_FLOWS_SQL = _W + """
, b AS (
  SELECT period, net, CASE WHEN feed = 'exc' THEN -1 ELSE 1 END AS sign,
         CASE WHEN NOT regexp_full_match(age_raw, '-?[0-9]+') OR age_raw IS NULL THEN 'unknown'
              WHEN TRY_CAST(age_raw AS INTEGER) IS NULL THEN 'unknown'
              WHEN CAST(age_raw AS INTEGER) < 18 THEN '<18'
              WHEN CAST(age_raw AS INTEGER) <= 24 THEN '18-24'
              WHEN CAST(age_raw AS INTEGER) <= 29 THEN '25-29'
              WHEN CAST(age_raw AS INTEGER) <= 39 THEN '30-39'
              WHEN CAST(age_raw AS INTEGER) <= 49 THEN '40-49'
              WHEN CAST(age_raw AS INTEGER) <= 64 THEN '50-64'
              ELSE '65+' END AS band
  FROM typed_lines WHERE state = 33 AND period IS NOT NULL
)
SELECT period, band,
       CAST(coalesce(sum(sign * net) FILTER (WHERE net = 1), 0) AS BIGINT) AS admitted,
       CAST(coalesce(sum(sign * net) FILTER (WHERE net IS NOT NULL AND net <> 1), 0) AS BIGINT)
         AS separated,
       CAST(coalesce(sum(sign * net) FILTER (WHERE net = 1), 0)
            + coalesce(sum(sign * net) FILTER (WHERE net IS NOT NULL AND net <> 1), 0) AS BIGINT)
         AS net
FROM b GROUP BY ALL
"""

ESTABLISHMENT_SIZE_SQL = _W + """
SELECT period,
       CASE WHEN regexp_full_match(size_raw, '-?[0-9]+') THEN TRY_CAST(size_raw AS INTEGER) END
         AS size,
       count(*) FILTER (WHERE net = 1) AS hires,
       count(*) FILTER (WHERE net IS NOT NULL AND net <> 1) AS separations
FROM typed_lines WHERE feed = 'mov' AND state = 33 AND period IS NOT NULL GROUP BY ALL
"""

MOVEMENT_TYPE_SQL = _W + """
SELECT feed, period, movement_type, count(*) AS lines FROM typed_lines WHERE state = 33
GROUP BY ALL
"""

SECTION_WAGE_MASS_SQL = _W + """
SELECT period, upper(section_raw) AS section, count(*) AS hires,
       CAST(coalesce(sum(wage), 0) AS DECIMAL(28,2)) AS wage_total,
       avg(CAST(wage AS DOUBLE)) AS mean_wage
FROM typed_lines WHERE feed = 'mov' AND state = 33 AND net = 1 AND period IS NOT NULL
GROUP BY ALL
"""

EXACT_DUPLICATE_LINES_SQL = """
SELECT landing_id, line_no, count(*) AS copies FROM movements GROUP BY ALL HAVING count(*) > 1
"""

RELANDING_SQL = "WITH " + LANDING_STATUS_CTE + """
SELECT source_file, count(*) AS landings, count(error) AS failed,
       max(landing_id) FILTER (WHERE status = 'used') AS used_landing_id,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM lf_status GROUP BY source_file HAVING count(*) >= 2
"""

CENSUS_TURNOVER_SQL = """
WITH j AS (
  SELECT ano, sigla_uf, mes_admissao, mes_desligamento,
         CASE WHEN regexp_full_match(substr(trim(id_municipio), 1, 6), '[0-9]{6}')
              THEN CAST(substr(trim(id_municipio), 1, 6) AS INTEGER) END AS municipality
  FROM job_links
)
SELECT ano, sigla_uf, municipality, count(*) AS links,
       count(*) FILTER (WHERE mes_admissao BETWEEN 1 AND 12) AS hires,
       count(*) FILTER (WHERE mes_desligamento BETWEEN 1 AND 12) AS separations,
       least(count(*) FILTER (WHERE mes_admissao BETWEEN 1 AND 12),
             count(*) FILTER (WHERE mes_desligamento BETWEEN 1 AND 12)) / count(*) AS turnover
FROM j GROUP BY ALL
"""

CENSUS_VALIDATION_SQL = """
WITH p AS (
  SELECT ano, sigla_uf, 'active_flag' AS problem FROM job_links
    WHERE vinculo_ativo_3112 IS NULL OR vinculo_ativo_3112 NOT IN ('0', '1')
  UNION ALL
  SELECT ano, sigla_uf, 'municipality' FROM job_links
    WHERE id_municipio IS NULL OR NOT regexp_full_match(id_municipio, '[0-9]{7}')
  UNION ALL
  SELECT ano, sigla_uf, 'education' FROM job_links
    WHERE grau_instrucao_apos_2005 IS NULL OR grau_instrucao_apos_2005 NOT IN
      ('1','2','3','4','5','6','7','8','9','10','11','-1')
  UNION ALL
  SELECT ano, sigla_uf, 'sex' FROM job_links WHERE sexo IS NULL OR sexo NOT IN ('1','2','-1')
  UNION ALL
  SELECT ano, sigla_uf, 'race' FROM job_links
    WHERE raca_cor IS NULL OR raca_cor NOT IN ('1','2','4','6','8','9','-1')
)
SELECT ano, sigla_uf, problem, count(*) AS rows FROM p GROUP BY ALL
"""

LANDING_COMPLETENESS_SQL = "WITH " + LANDING_STATUS_CTE + """
, f AS (SELECT landing_id, count(DISTINCT line_no) AS found, max(line_no) AS max_line
        FROM movements GROUP BY landing_id)
SELECT s.landing_id, s.source_file, s.line_count AS expected, coalesce(f.found, 0) AS found,
       f.max_line,
       coalesce(s.line_count IS NOT NULL AND coalesce(f.found, 0) = s.line_count
                AND (coalesce(f.found, 0) = 0 OR f.max_line = s.line_count), false) AS complete
FROM lf_status s LEFT JOIN f ON s.landing_id = f.landing_id WHERE s.status = 'used'
"""

CELL_FLOW_ANOMALIES_SQL = "WITH f AS (" + MONTHLY_FLOWS_SQL + """),
g AS (
  SELECT *, count(*) OVER w AS n, sum(net) OVER w AS s, sum(net * net) OVER w AS q
  FROM f WHERE year IS NOT NULL AND month IS NOT NULL
  WINDOW w AS (PARTITION BY municipality, education, race, sex)
)
SELECT year, month, municipality, education, race, sex, net,
       (n * net - s) / sqrt(n * q - s * s) AS z
FROM g
WHERE n >= 12 AND n * q - s * s > 0 AND (n * net - s) * (n * net - s) > 9 * (n * q - s * s)
"""

_PANEL = "WITH p AS (" + STOCK_PANEL_SQL + ")\n"

STOCK_YOY_SQL = _PANEL + """
SELECT year, month, municipality, education, race, sex, stock,
       stock - stock_lag_12 AS change,
       CASE WHEN stock_lag_12 <> 0 THEN (stock - stock_lag_12) / stock_lag_12 END AS growth
FROM p WHERE stock_lag_12 IS NOT NULL
"""

MUNICIPALITY_SERIES_SQL = _PANEL + """
SELECT year, month, municipality, sum(admitted) AS admitted, sum(separated) AS separated,
       sum(net) AS net, sum(stock) AS stock, count(*) AS cells
FROM p GROUP BY ALL
"""

TOP_MUNICIPALITIES_SQL = "WITH f AS (" + MONTHLY_FLOWS_SQL + """),
m AS (
  SELECT year, month, municipality, sum(net) AS net FROM f
  WHERE municipality IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY year, month
                                   ORDER BY net DESC, municipality) AS rank FROM m)
SELECT year, month, rank, municipality, net FROM r WHERE rank <= 10
"""

LOOKUP_CELL_SQL = _PANEL + """
SELECT * FROM p WHERE year = 2025 AND month = 8 AND municipality = 330450
                  AND education = 1 AND race = 1 AND sex = 1
"""

STATE_MONTHLY_FLOWS_SQL = _W + """
, s AS (SELECT state, CAST(period // 100 AS INTEGER) AS year, CAST(period % 100 AS INTEGER) AS month,
               net, CASE WHEN feed = 'exc' THEN -1 ELSE 1 END AS sign
        FROM typed_lines WHERE period IS NOT NULL)
SELECT state, year, month,
       CAST(coalesce(sum(sign * net) FILTER (WHERE net = 1), 0) AS BIGINT) AS admitted,
       CAST(coalesce(sum(sign * net) FILTER (WHERE net IS NOT NULL AND net <> 1), 0) AS BIGINT)
         AS separated,
       CAST(coalesce(sum(sign * net) FILTER (WHERE net IS NOT NULL), 0) AS BIGINT) AS net
FROM s GROUP BY ALL
"""

CENSUS_PAY_BY_CELL_SQL = """
WITH k AS (
  SELECT CASE WHEN regexp_full_match(trim(substr(id_municipio, 1, 6)), '-?[0-9]+')
              THEN TRY_CAST(trim(substr(id_municipio, 1, 6)) AS INTEGER) END AS municipality,
         CASE WHEN TRY_CAST(trim(grau_instrucao_apos_2005) AS INTEGER) = -1 THEN 99
              WHEN regexp_full_match(trim(grau_instrucao_apos_2005), '-?[0-9]+')
              THEN TRY_CAST(trim(grau_instrucao_apos_2005) AS INTEGER) END AS education,
         CASE raca_cor WHEN '1' THEN 5 WHEN '2' THEN 1 WHEN '4' THEN 2 WHEN '6' THEN 4
                       WHEN '8' THEN 3 WHEN '9' THEN 9 WHEN '-1' THEN 6 END AS race,
         CASE sexo WHEN '1' THEN 1 WHEN '2' THEN 3 WHEN '-1' THEN 9 END AS sex,
         valor_remuneracao_media
  FROM job_links WHERE ano = 2023 AND sigla_uf = 'RJ' AND vinculo_ativo_3112 = '1'
)
SELECT municipality, education, race, sex, count(*) AS links,
       avg(valor_remuneracao_media) AS mean_pay
FROM k GROUP BY ALL
"""

BASELINE_ORPHANS_SQL = "WITH " + FLOWS_CTE + "," + CENSUS_CTE + """
SELECT b.municipality, b.education, b.race, b.sex, b.stock FROM baseline b
WHERE NOT EXISTS (SELECT 1 FROM flows f WHERE f.municipality IS NOT DISTINCT FROM b.municipality
                  AND f.education IS NOT DISTINCT FROM b.education
                  AND f.race IS NOT DISTINCT FROM b.race AND f.sex IS NOT DISTINCT FROM b.sex)
"""

TOP_OCCUPATIONS_SQL = _W + """
, c AS (
  SELECT CAST(period // 100 AS INTEGER) AS year, municipality, occupation_raw AS occupation,
         count(*) AS hires
  FROM typed_lines
  WHERE feed = 'mov' AND state = 33 AND net = 1 AND municipality IS NOT NULL
    AND regexp_full_match(occupation_raw, '[0-9]{6}')
  GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY year, municipality
                                   ORDER BY hires DESC, occupation) AS rank FROM c)
SELECT year, municipality, CAST(rank AS INTEGER) AS rank, occupation, hires FROM r WHERE rank <= 5
"""

_KEYS = ["period", "municipality", "education", "race", "sex", "movement"]


def _same_key(a: str, b: str) -> str:
    return " AND ".join(f"{a}.{k} IS NOT DISTINCT FROM {b}.{k}" for k in _KEYS)


GRID_COVERAGE_SQL = "WITH " + GRID_CTE + """
SELECT g.period, count(*) AS grid_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM feed_sums m WHERE m.feed = 'mov' AND """ + \
    _same_key("m", "g") + """)) AS observed,
       count(*) - count(*) FILTER (WHERE EXISTS (SELECT 1 FROM feed_sums m
                                   WHERE m.feed = 'mov' AND """ + _same_key("m", "g") + """))
         AS filled
FROM grid g GROUP BY g.period
"""

DROPPED_CORRECTIONS_SQL = "WITH " + GRID_CTE + """
SELECT s.feed, s.period, s.municipality, s.education, s.race, s.sex, s.movement,
       CAST(s.net AS BIGINT) AS net, CAST(s.wage AS DECIMAL(28,2)) AS wage
FROM feed_sums s
WHERE s.feed IN ('fora', 'exc')
  AND NOT EXISTS (SELECT 1 FROM grid g WHERE """ + _same_key("g", "s") + """)
"""

CORRECTION_IMPACT_SQL = "WITH " + GRID_CTE + """
, kept AS (SELECT * FROM reconciled
           WHERE education IS NOT NULL AND education <> 80 AND movement IS NOT NULL)
SELECT CAST(period // 100 AS INTEGER) AS year, CAST(period % 100 AS INTEGER) AS month,
       CAST(sum(ontime_net) AS BIGINT) AS ontime_net, CAST(sum(net) AS BIGINT) AS reconciled_net,
       CAST(sum(net) - sum(ontime_net) AS BIGINT) AS diff
FROM kept GROUP BY ALL
"""
