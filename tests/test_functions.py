"""Column functions and run parameters on small made-up inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stockflow.functions import codes as C
from stockflow.functions.dates import report_file_name
from stockflow.params import Params


def test_parse_wage(spark):
    cases = [("1.500,00", Decimal("1500.00")), ("1500.00", Decimal("1500.00")),
             ("1500,5", Decimal("150.05")), ("1500", Decimal("15.00")), (",50", Decimal("0.50")),
             ("abc", None), ("", None), (" 2.345,67 ", Decimal("2345.67")), ("NI", None),
             ("-", None), ("1" * 30, None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "w string")
    got = [r[0] for r in df.select(C.parse_wage("w")).collect()]
    assert got == [w for _, w in cases]


def test_label_and_codes(spark):
    df = spark.createDataFrame([("1",), ("-1",), ("0",), (None,), (" 1 ",), ("x",)], "s string")
    rows = df.select(C.code_int("s").alias("n")).select(
        "n", C.label_movement("n").alias("m")).collect()
    assert [(r["n"], r["m"]) for r in rows] == [
        (1, "Admitido"), (-1, "Demitido"), (0, "Demitido"), (None, None), (1, "Admitido"),
        (None, None)]


def test_period_and_census_recodes(spark):
    df = spark.createDataFrame([(" 202405", "3300100", "-1", "2", "4"),
                                ("2024-05", "33A", "7", "-1", "99")],
                               "p string, m string, e string, s string, r string")
    rows = df.select(C.period_code("p"), C.census_municipality("m"), C.census_education("e"),
                     C.census_sex("s"), C.census_race("r")).collect()
    assert tuple(rows[0]) == (202405, 330010, 99, 3, 2)
    assert tuple(rows[1]) == (None, None, 7, 9, None)


def test_default_window_and_names():
    p = Params.from_as_of(dt.date(2024, 8, 31))
    assert (p.first_month, p.last_month, p.census_year) == (202201, 202406, 2021)
    q = Params.from_as_of(dt.date(2026, 8, 20))
    assert (q.first_month, q.last_month, q.census_year) == (202401, 202606, 2023)
    name = report_file_name(2023, dt.date(2026, 8, 20))
    assert name == "NOVOCAGED_Estoque_2023_a_2026_acesso_20-08-26.xlsx"
