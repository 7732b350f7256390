"""Plain SQL statements of the employment jobs, for cross-checking.

Each constant states, in DuckDB SQL over the input tables registered as
views under their own names, what the matching job in
:mod:`stockflow.plans.employment` returns for the default parameters
(files 202401 to 202606, state 33, census year 2023 in ``RJ``).  The test
suite runs them with DuckDB and compares the Spark results row for row.
They are written for clarity, not speed.
"""

from __future__ import annotations

_REQUIRED = ("['uf', 'competênciamov', 'município', 'saldomovimentação', "
             "'graudeinstrução', 'raçacor', 'sexo', 'valorsaláriofixo']")


def _int(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), '-?[0-9]+') "
            f"THEN TRY_CAST(trim({col}) AS INTEGER) END")


_WAGE_DIGITS = "regexp_replace(trim(valorsalariofixo), '[.,]', '', 'g')"

LANDING_STATUS_CTE = f"""
lf_flags AS (
  SELECT *,
         list_filter({_REQUIRED},
                     lambda x: NOT list_contains(coalesce(string_split(header, ';'), []), x)) AS missing
  FROM landed_files
),
lf_usable AS (
  SELECT *, error IS NULL AND len(missing) = 0 AS usable FROM lf_flags
),
lf_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_file
                               ORDER BY usable DESC, landed_at DESC, landing_id DESC) AS rn
  FROM lf_usable
),
lf_status AS (
  SELECT *,
         CASE WHEN error IS NOT NULL THEN 'failed'
              WHEN NOT usable THEN 'bad_header'
              WHEN rn > 1 THEN 'superseded'
              ELSE 'used' END AS status,
         CASE WHEN error IS NOT NULL THEN error
              WHEN NOT usable THEN array_to_string(missing, ',') END AS reason
  FROM lf_ranked
)"""

TYPED_LINES_CTE = LANDING_STATUS_CTE + f""",
used_lines AS (
  SELECT DISTINCT ON (m.landing_id, m.line_no) m.*
  FROM movements m JOIN lf_status s ON m.landing_id = s.landing_id
  WHERE s.status = 'used' AND m.file_month BETWEEN 202401 AND 202606
),
typed AS (
  SELECT landing_id, line_no, feed, source_file, file_month,
         CASE WHEN regexp_full_match(trim(competenciamov), '[0-9]{{6}}')
              THEN CAST(trim(competenciamov) AS INTEGER) END AS period,
         {_int('uf')} AS state,
         {_int('municipio')} AS municipality,
         {_int('graudeinstrucao')} AS education,
         {_int('racacor')} AS race,
         {_int('sexo')} AS sex,
         {_int('saldomovimentacao')} AS net,
         CASE WHEN regexp_full_match({_WAGE_DIGITS}, '[0-9]{{1,18}}')
              THEN CAST(CAST({_WAGE_DIGITS} AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))
                        AS DECIMAL(18,2)) END AS wage,
         trim(secao) AS section_raw, trim(cbo2002ocupacao) AS occupation_raw,
         trim(idade) AS age_raw, trim(tipomovimentacao) AS movement_type,
         trim(indtrabintermitente) AS intermittent_raw, trim(tamestabjan) AS size_raw
  FROM used_lines
),
typed_lines AS (
  SELECT *, CASE WHEN net = 1 THEN 'Admitido' WHEN net IS NOT NULL THEN 'Demitido' END AS movement
  FROM typed
)"""

INGEST_STATUS_SQL = "WITH " + LANDING_STATUS_CTE + """,
line_counts AS (
  SELECT landing_id, count(DISTINCT line_no) AS lines FROM movements GROUP BY landing_id
)
SELECT s.landing_id, s.source_file, s.feed, s.file_month, s.status, s.reason,
       CAST(coalesce(c.lines, 0) AS BIGINT) AS lines
FROM lf_status s LEFT JOIN line_counts c ON s.landing_id = c.landing_id
"""

_FILE_SUMS_CTE = TYPED_LINES_CTE + """,
file_sums AS (
  SELECT feed, source_file, period, municipality, education, race, sex, movement,
         CAST(coalesce(sum(net), 0) AS BIGINT) AS net,
         CAST(coalesce(sum(wage), 0) AS DECIMAL(18,2)) AS wage
  FROM typed_lines WHERE state = 33
  GROUP BY ALL
)"""

STATE_FILE_SUMS_SQL = "WITH " + _FILE_SUMS_CTE + "\nSELECT * FROM file_sums\n"

_KEYS = ["period", "municipality", "education", "race", "sex", "movement"]
_ON = " AND ".join(f"g.{k} IS NOT DISTINCT FROM {{a}}.{k}" for k in _KEYS)

GRID_CTE = _FILE_SUMS_CTE + """,
feed_sums AS (
  SELECT feed, period, municipality, education, race, sex, movement,
         sum(net) AS net, sum(wage) AS wage, count(*) AS file_rows
  FROM file_sums GROUP BY ALL
),
grid AS (
  SELECT * FROM
    (SELECT DISTINCT period FROM feed_sums WHERE feed = 'mov')
    CROSS JOIN (SELECT DISTINCT municipality FROM feed_sums WHERE feed = 'mov')
    CROSS JOIN (SELECT DISTINCT education FROM feed_sums WHERE feed = 'mov')
    CROSS JOIN (SELECT DISTINCT race FROM feed_sums WHERE feed = 'mov')
    CROSS JOIN (SELECT DISTINCT sex FROM feed_sums WHERE feed = 'mov')
    CROSS JOIN (SELECT DISTINCT movement FROM feed_sums WHERE feed = 'mov')
),
reconciled AS (
  SELECT g.*,
         CAST(coalesce(m.net, 0) + coalesce(f.net, 0) - coalesce(e.net, 0) AS BIGINT) AS net,
         CAST(coalesce(m.wage, 0) + coalesce(f.wage, 0) - coalesce(e.wage, 0)
              AS DECIMAL(18,2)) AS wage,
         CAST(coalesce(m.net, 0) AS BIGINT) AS ontime_net,
         CAST(greatest(coalesce(f.file_rows, 0), 1) * greatest(coalesce(e.file_rows, 0), 1)
              * coalesce(m.net, 0)
              + greatest(coalesce(m.file_rows, 0), 1) * greatest(coalesce(e.file_rows, 0), 1)
              * coalesce(f.net, 0)
              - greatest(coalesce(m.file_rows, 0), 1) * greatest(coalesce(f.file_rows, 0), 1)
              * coalesce(e.net, 0) AS BIGINT) AS fanout_net
  FROM grid g
  LEFT JOIN (SELECT * FROM feed_sums WHERE feed = 'mov') m ON """ + _ON.format(a="m") + """
  LEFT JOIN (SELECT * FROM feed_sums WHERE feed = 'fora') f ON """ + _ON.format(a="f") + """
  LEFT JOIN (SELECT * FROM feed_sums WHERE feed = 'exc') e ON """ + _ON.format(a="e") + """
)"""

RECONCILED_KEYS_SQL = ("WITH " + GRID_CTE +
                       "\nSELECT period, municipality, education, race, sex, movement, net, wage"
                       " FROM reconciled\n")

def _flows_cte(net: str) -> str:
    return GRID_CTE + f""",
flows AS (
  SELECT CAST(period // 100 AS INTEGER) AS year, CAST(period % 100 AS INTEGER) AS month,
         municipality, education, race, sex,
         CAST(coalesce(sum(CASE WHEN movement = 'Admitido' THEN {net} END), 0) AS BIGINT)
           AS admitted,
         CAST(coalesce(sum(CASE WHEN movement = 'Demitido' THEN {net} END), 0) AS BIGINT)
           AS separated
  FROM reconciled WHERE education IS NOT NULL AND education <> 80
  GROUP BY ALL
)"""


FLOWS_CTE = _flows_cte("net")

MONTHLY_FLOWS_SQL = ("WITH " + FLOWS_CTE +
                     "\nSELECT *, CAST(admitted + separated AS BIGINT) AS net FROM flows\n")

CENSUS_CTE = """
kept_links AS (
  SELECT CAST(ano AS INTEGER) AS year,
         CASE WHEN regexp_full_match(trim(substr(id_municipio, 1, 6)), '-?[0-9]+')
              THEN TRY_CAST(trim(substr(id_municipio, 1, 6)) AS INTEGER) END AS municipality,
         CASE WHEN """ + _int('grau_instrucao_apos_2005') + """ = -1 THEN 99
              ELSE """ + _int('grau_instrucao_apos_2005') + """ END AS education,
         CASE raca_cor WHEN '1' THEN 5 WHEN '2' THEN 1 WHEN '4' THEN 2 WHEN '6' THEN 4
                       WHEN '8' THEN 3 WHEN '9' THEN 9 WHEN '-1' THEN 6 END AS race,
         CASE sexo WHEN '1' THEN 1 WHEN '2' THEN 3 WHEN '-1' THEN 9 END AS sex
  FROM job_links
  WHERE ano = 2023 AND sigla_uf = 'RJ' AND vinculo_ativo_3112 = '1'
),
baseline AS (
  SELECT year, municipality, education, race, sex, CAST(count(*) AS BIGINT) AS stock
  FROM kept_links GROUP BY ALL
)"""

CENSUS_BASELINE_SQL = "WITH " + CENSUS_CTE + "\nSELECT * FROM baseline\n"

CENSUS_TOTAL_COUNT_SQL = ("WITH " + CENSUS_CTE + "\nSELECT *, CAST(count(*) OVER () AS BIGINT)"
                          " AS total FROM kept_links\n")

_ROW_LAG = """CAST(lag(stock, 12) OVER (PARTITION BY municipality, education, race, sex
                                 ORDER BY year NULLS LAST, month NULLS LAST, is_baseline)
            AS BIGINT)"""
_CALENDAR_LAG = """CAST((SELECT q.stock FROM panel q
             WHERE q.municipality IS NOT DISTINCT FROM panel.municipality
               AND q.education IS NOT DISTINCT FROM panel.education
               AND q.race IS NOT DISTINCT FROM panel.race
               AND q.sex IS NOT DISTINCT FROM panel.sex
               AND q.year * 12 + q.month = panel.year * 12 + panel.month - 12
             ORDER BY q.is_baseline DESC LIMIT 1) AS BIGINT)"""


def _stock_panel_sql(net: str = "net", lag: str = _ROW_LAG) -> str:
    return "WITH " + _flows_cte(net) + "," + CENSUS_CTE + f""",
rows AS (
  SELECT year, month, municipality, education, race, sex, admitted, separated,
         admitted + separated AS net, 0 AS is_baseline FROM flows
  UNION ALL
  SELECT 2023, 12, municipality, education, race, sex, 0, 0, stock, 1 FROM baseline
),
panel AS (
  SELECT *, CAST(sum(net) OVER w AS BIGINT) AS stock
  FROM rows
  WINDOW w AS (PARTITION BY municipality, education, race, sex
               ORDER BY year NULLS LAST, month NULLS LAST, is_baseline
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT year, month, municipality, education, race, sex,
       CAST(admitted AS BIGINT) AS admitted, CAST(separated AS BIGINT) AS separated,
       CAST(net AS BIGINT) AS net, stock,
       {lag} AS stock_lag_12
FROM panel
"""


STOCK_PANEL_SQL = _stock_panel_sql()
STOCK_PANEL_FANOUT_SQL = _stock_panel_sql("fanout_net")
STOCK_PANEL_ONTIME_SQL = _stock_panel_sql("ontime_net")
STOCK_PANEL_CALENDAR_LAG_SQL = _stock_panel_sql(lag=_CALENDAR_LAG)

DICTIONARY_CODES_SQL = """
SELECT id_tabela, nome_coluna, chave, cobertura_temporal, valor FROM code_dictionary
WHERE nome_coluna IN ('sexo', 'raca_cor', 'grau_instrucao_apos_2005')
"""

ACTIVITY_SECTIONS_CLEAN_SQL = """
SELECT secao, replace(descricao_secao, '��gua', 'Água') AS descricao_secao
FROM (SELECT DISTINCT secao, descricao_secao FROM activity_sections)
"""

STATE_FILE_SUMS_BY_LANDING_SQL = "WITH " + TYPED_LINES_CTE + """
SELECT feed, source_file, landing_id, period, municipality, education, race, sex, movement,
       CAST(coalesce(sum(net), 0) AS BIGINT) AS net,
       CAST(coalesce(sum(wage), 0) AS DECIMAL(18,2)) AS wage
FROM typed_lines WHERE state = 33
GROUP BY ALL
"""
