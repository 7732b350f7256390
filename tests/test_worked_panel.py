"""Jobs over a few invented movements and job links whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stockflow.params import Params
from stockflow.plans import employment as E
from stockflow.plans import line_reports as L
from stockflow.plans import panel_reports as P
from stockflow.plans import quality as Q
from stockflow.sources.landings import EXPECTED_HEADER

PARAMS = Params.from_as_of(dt.date(2024, 5, 10))  # files 202201 to 202203, census year 2021

# feed, file month, period, state, municipality, net, education, race, sex, wage
MOVEMENTS = [
    ("mov", 202201, "202201", "33", "330010", "1", "1", "1", "1", "1500,00"),
    ("mov", 202201, "202201", "33", "330010", "1", "1", "1", "1", "2.000,50"),
    ("mov", 202201, "202201", "33", "330010", "-1", "1", "1", "1", "1200,00"),
    ("mov", 202201, "202201", "33", "330010", "1", "1", "1", "3", "1000,00"),
    ("mov", 202201, "202201", "35", "350010", "1", "1", "1", "1", "9000,00"),
    ("mov", 202201, "202201", "33", "330010", "1", "80", "1", "1", "5000,00"),
    ("mov", 202202, "202202", "33", "330010", "1", "1", "1", "1", "1800,00"),
    ("mov", 202203, "202203", "33", "330010", "-1", "1", "1", "1", "1500,00"),
    ("mov", 202203, "202203", "33", "330010", "-1", "1", "1", "3", None),
    ("fora", 202202, "202201", "33", "330010", "1", "1", "1", "1", "1300,00"),
    ("fora", 202203, "202201", "33", "330010", "1", "1", "1", "1", "1400,00"),
    ("fora", 202203, "202112", "33", "330010", "1", "1", "1", "1", "900,00"),
    ("exc", 202203, "202201", "33", "330010", "1", "1", "1", "1", "1500,00"),
    ("exc", 202203, "202201", "33", "330010", "-1", "1", "1", "1", "1200,00"),
]
# year, state, active, municipality, education, race, sex
LINKS = [
    *[(2021, "RJ", "1", "3300100", "1", "2", "1")] * 3,
    (2021, "RJ", "1", "3300209", "-1", "-1", "-1"),
    (2021, "RJ", "1", "3300209", "7", "99", "2"),
    (2021, "RJ", "0", "3300100", "1", "2", "1"),
    (2020, "RJ", "1", "3300100", "1", "2", "1"),
    (2021, "SP", "1", "3500105", "1", "2", "1"),
]
BASELINE = [(2021, 12, 330010, 1, 1, 1, 0, 0, 3, 3), (2021, 12, 330020, 7, None, 3, 0, 0, 1, 1),
            (2021, 12, 330020, 99, 6, 9, 0, 0, 1, 1)]


def write_tables(spark, root, movements, headers=None):
    """A folder of input tables; every feed and month is one landed file."""
    files = sorted({m[:2] for m in movements})
    ids = {f: i for i, f in enumerate(files, 1)}
    names = {f: f"landing/{f[0]}/{f[1]}.txt" for f in files}
    spark.createDataFrame(
        [(ids[m[:2]], names[m[:2]], n, *m[:5], "c", m[5], "521110" if m[8] == "3" else "411005", *m[6:])
         for n, m in enumerate(movements, 1)],
        "landing_id long, source_file string, line_no long, feed string, file_month int, "
        "competenciamov string, uf string, municipio string, secao string, saldomovimentacao string, "
        "cbo2002ocupacao string, graudeinstrucao string, racacor string, sexo string, "
        "valorsalariofixo string").selectExpr(
        "*", *[f"CAST(NULL AS string) {c}" for c in ("subclasse", "idade", "horascontratuais",
                                                     "tipomovimentacao", "indtrabintermitente",
                                                     "tamestabjan")]).write.parquet(f"{root}/movements.parquet")
    header = ";".join(EXPECTED_HEADER)
    spark.createDataFrame(
        [(ids[f], names[f], *f, dt.datetime(2022, 5, 1), 1, 1, (headers or {}).get(f, header), None)
         for f in files],
        "landing_id long, source_file string, feed string, file_month int, landed_at timestamp, "
        "size_bytes long, line_count long, header string, error string").write.parquet(
        f"{root}/landed_files.parquet")
    spark.createDataFrame(LINKS, "ano int, sigla_uf string, vinculo_ativo_3112 string, id_municipio string, "
                                 "grau_instrucao_apos_2005 string, raca_cor string, sexo string"
                          ).write.parquet(f"{root}/job_links.parquet")
    spark.createDataFrame([(33, "RJ", "SE"), (35, "SP", "SE")], "id_uf int, sigla_uf string, regiao string"
                          ).write.parquet(f"{root}/uf_codes.parquet")
    spark.createDataFrame([("links", "sexo", "1", None, " Masculino"), ("links", "raca_cor", "2", None, "Branca"),
                           ("links", "Sexo", "2", None, "Feminino")],
                          "id_tabela string, nome_coluna string, chave string, cobertura_temporal string, "
                          "valor string").write.parquet(f"{root}/code_dictionary.parquet")
    spark.createDataFrame([("C", "Indústrias "), ("C", "Outras indústrias")],
                          "secao string, descricao_secao string").write.parquet(f"{root}/activity_sections.parquet")
    return str(root)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("worked"), MOVEMENTS)


def rows(df, *columns):
    """The rows as sorted tuples, NULL first."""
    return ordered(tuple(r) for r in (df.select(*columns) if columns else df).collect())


def ordered(found):
    return sorted(found, key=lambda r: [(v is not None, v) for v in r])


def test_panel(spark, tables):
    got = rows(E.stock_panel_merged(spark, tables, PARAMS))
    assert got == ordered((*r, None) for r in BASELINE + [
        (2022, 1, 330010, 1, 1, 1, 3, 0, 3, 6), (2022, 1, 330010, 1, 1, 3, 1, 0, 1, 1),
        (2022, 2, 330010, 1, 1, 1, 1, 0, 1, 7), (2022, 2, 330010, 1, 1, 3, 0, 0, 0, 1),
        (2022, 3, 330010, 1, 1, 1, 0, -1, -1, 6), (2022, 3, 330010, 1, 1, 3, 0, -1, -1, 0)])


def test_panel_with_unmerged_corrections(spark, tables):
    got = rows(E.stock_panel_fanout(spark, tables, PARAMS).where("year = 2022 AND sex = 1"),
               "month", "admitted", "stock")
    assert got == [(1, 4, 7), (2, 1, 8), (3, 0, 7)]


def test_unmerged_pairs_repeat_the_hires_of_each_file(spark, tables):
    pairs = E.reconcile_feeds_fanout(spark, tables, PARAMS).where(
        "period = 202201 AND education = 1 AND sex = 1 AND movement = 'Admitido'")
    assert rows(pairs, "net", "wage") == [(2, Decimal("3300.50")), (2, Decimal("3400.50"))]


def test_panel_of_all_states(spark, tables):
    panel = E.stock_panel_all_states(spark, tables, PARAMS)
    assert panel.where("state = 33").count() == 9
    assert rows(panel.where("state = 35"), "year", "month", "municipality", "stock") == [
        (2021, 12, 350010, 1), (2022, 1, 350010, 2)]


def test_one_cell(spark, tables):
    got = E.lookup_cell(spark, tables, PARAMS, year=2022, month=2, municipality=330010)
    assert rows(got) == [(2022, 2, 330010, 1, 1, 1, 1, 0, 1, 7, None)]


def test_wages(spark, tables):
    got = rows(E.reconciled_wage_mass(spark, tables, PARAMS), "month", "sex", "hire_wage", "separation_wage")
    assert got == [(1, 1, Decimal("4700.50"), 0), (1, 3, 1000, 0), (2, 1, 1800, 0), (2, 3, 0, 0),
                   (3, 1, 0, 1500), (3, 3, 0, 0)]


def test_line_reports(spark, tables):
    # The excluded education code and months off the grid count here.
    assert rows(L.section_monthly_flows(spark, tables, PARAMS)) == [
        (2021, 12, "C", "Indústrias", 1, 0, 1), (2022, 1, "C", "Indústrias", 5, 0, 5),
        (2022, 2, "C", "Indústrias", 1, 0, 1), (2022, 3, "C", "Indústrias", 0, -2, -2)]
    assert rows(L.approx_wage_quantiles_by_section(spark, tables, PARAMS)) == [("C", 6, 1000.0, 1800.0, 9000.0)]
    assert rows(L.approx_distinct_occupations(spark, tables, PARAMS)) == [(330010, 2.0), (350010, 1.0)]


def test_panel_reports(spark, tables):
    assert rows(P.year_end_stock(spark, tables, PARAMS)) == ordered((r[0], *r[2:6], r[9]) for r in BASELINE)
    assert rows(P.census_stock_check(spark, tables, PARAMS, year=2021)) == [
        (330010, 3, 3, 0, 0.0), (330020, 2, 2, 0, 0.0)]
    rollup = P.flows_demographic_rollup(spark, tables, PARAMS).where("month = 1")
    assert rows(rollup) == ordered([
        ("total", 2022, 1, None, None, None, 4, 0, 4), ("sex", 2022, 1, 1, None, None, 3, 0, 3),
        ("sex", 2022, 1, 3, None, None, 1, 0, 1), ("race", 2022, 1, None, 1, None, 4, 0, 4),
        ("education", 2022, 1, None, None, 1, 4, 0, 4), ("sex_race", 2022, 1, 1, 1, None, 3, 0, 3),
        ("sex_race", 2022, 1, 3, 1, None, 1, 0, 1)])
    labels = P.panel_with_labels(spark, tables, PARAMS)
    assert labels.count() == 9
    assert rows(labels.where("month = 12"), "sex", "sex_label", "race_label", "education_label") == ordered([
        (1, "Masculino", "Branca", None), (3, None, None, None), (9, None, None, None)])


def test_stock_below_zero(spark, tables, tmp_path):
    assert P.negative_stock_cells(spark, tables, PARAMS).isEmpty()
    more = write_tables(spark, tmp_path, MOVEMENTS + [MOVEMENTS[8]] * 2)
    assert rows(P.negative_stock_cells(spark, more, PARAMS)) == [(330010, 1, 1, 3, 2022, 3, -2, False)]


def test_municipality_codes(spark, tables):
    assert rows(Q.municipality_code_crosswalk(spark, tables),
                "municipality", "in_census", "in_feeds", "census_rows", "feed_lines") == [
        (330010, True, True, 5, 13), (330020, True, False, 2, 0), (350010, True, True, 1, 1)]


def test_rejected_lines_and_headers(spark, tmp_path):
    good = MOVEMENTS[0]
    # Deliberately broken copies of one line, made up for this test.
    bad = [good[:2] + ("2022-01",) + good[3:], good[:3] + (None,) + good[4:], good[:4] + ("x",) + good[5:],
           good[:5] + ("0",) + good[6:], good[:9] + ("NI",), good[:2] + (None,) + good[3:9] + ("NI",)]
    swapped = ";".join([EXPECTED_HEADER[1], EXPECTED_HEADER[0], *EXPECTED_HEADER[2:-2], "novo", EXPECTED_HEADER[-1]])
    root = write_tables(spark, tmp_path / "in", [good, *bad, MOVEMENTS[6]], {("mov", 202202): swapped})
    checked = Q.movement_validation(spark, root, str(tmp_path / "out"))
    assert rows(checked, "line_no", "reject_reason") == [
        (1, None), (2, "period"), (3, "state"), (4, "municipality"), (5, "net"), (6, "wage"), (7, "period"),
        (8, None)]
    assert spark.read.parquet(str(tmp_path / "out" / "status=quarantine")).count() == 6
    name = "landing/mov/202201.txt"
    assert rows(Q.movement_quarantine(spark, root)) == [
        (name, "municipality", 1, 4), (name, "net", 1, 5), (name, "period", 2, 2), (name, "state", 1, 3),
        (name, "wage", 1, 6)]
    assert rows(Q.header_drift_report(spark, root), "landing_id", "missing", "extra", "reordered",
                "required_ok") == [(1, "", "", False, True), (2, "tamestabjan", "novo", True, True)]
