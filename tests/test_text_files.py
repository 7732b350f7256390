"""Reading delivered text files by header name, and the reports on job growth and pay.

All file contents and records here are made up for the tests.
"""

from __future__ import annotations

import tempfile

import pytest

from stockflow.plans import labour_reports as R
from stockflow.plans import text_landing as T
from stockflow.sources.files import scan_delimited
from stockflow.sources.landings import EXPECTED_HEADER, REQUIRED_HEADER
from stockflow.storage import table_path

HEADER = ";".join(REQUIRED_HEADER)
FILES = "file_id long, path string, feed string, file_month int, arrived_at timestamp_ntz, content string"


def _text(spark, rows):
    root = tempfile.mkdtemp(prefix="texts-")
    data = [(i, path, "mov", 202401, None, content) for i, path, content in rows]
    frame = spark.createDataFrame(data, FILES).selectExpr(
        "file_id", "path", "feed", "file_month", "timestamp_seconds(file_id) AS arrived_at", "content")
    frame.write.parquet(table_path(root, "text_files"))
    return root


def test_lines_and_statuses(spark):
    root = _text(spark, [
        (1, "a b/é.txt", f"﻿{HEADER}\r\n\r\n33;202401;330010;1;7;1;1;\"1;5\"\r\n33;202401\r\n"),
        (2, "a b/é.txt", f"{HEADER}\n33;202401;NA;1;7;1;1; 2;surplus\n"),
        (3, "a b/é.txt", "uf;uf;sexo\n1;2;3\n"),
        (4, "none.txt", None),
    ])
    rows = {(r.landing_id, r.line_no): r for r in T.land_text_files(spark, root).collect()}
    assert set(rows) == {(1, 1), (1, 2), (2, 1)}
    assert rows[1, 1].valorsalariofixo == "1;5" and rows[1, 1].municipio == "330010"
    assert rows[1, 2].competenciamov == "202401" and rows[1, 2].sexo is None
    assert rows[2, 1].municipio is None and rows[2, 1].valorsalariofixo == " 2"
    report = {r.file_id: r for r in T.text_scan_report(spark, root).collect()}
    assert [report[i].status for i in (1, 2, 3, 4)] == ["superseded", "used", "bad_header", "empty"]
    assert (report[1].lines, report[1].short_lines, report[1].long_lines) == (2, 1, 0)
    assert report[2].long_lines == 1
    assert report[3].reason == ",".join(n for n in REQUIRED_HEADER if n != "sexo")


def test_panel_from_text_equals_panel_from_tables(spark, small_dir):
    out = tempfile.mkdtemp(prefix="text-panel-")
    got = T.panel_from_text_files(spark, small_dir, out_dir=out)
    from stockflow.plans import employment as E
    from stockflow.storage import read_table

    read_table(spark, small_dir, "job_links").write.parquet(table_path(out, "job_links"))
    want = E.stock_panel_merged(spark, out)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_scan_binds_odd_files(spark):
    root = tempfile.mkdtemp(prefix="scan-")
    import os

    os.makedirs(f"{root}/a b")
    with open(f"{root}/a b/é+1.txt", "w", encoding="utf-8") as f:
        f.write("x;y;y\n1;2;3\n4\n5;6;7;8\n")
    headers = spark.createDataFrame([("a b/é+1.txt", "x;y;y")], "source_file string, header string")
    rows = scan_delimited(spark, root, headers, columns=["x", "y"]).collect()
    assert sorted((r.x, r.y) for r in rows) == [("1", None), ("4", None), ("5", None)]


def test_manifest_counts_used_files(spark, small_dir):
    rows = T.source_manifest(spark, small_dir).collect()
    assert len(rows) == 90 == len({r.url for r in rows})
    assert all(r.url.endswith(f"{r.year}{r.month_text}.7z") for r in rows)
    assert sum(r.used_files for r in rows) > 0
    assert T.source_manifest(spark, small_dir, feeds=("none",)).count() == 0


def test_shift_share_by_hand(spark):
    root = tempfile.mkdtemp(prefix="jobs-")
    jobs = [(2023, "3300100", "1", "s1")] * 2 + [(2023, "3300200", "1", "s2")] * 2 + \
        [(2024, "3300100", "1", "s1")] * 4 + [(2024, "3300200", "1", "s2")] * 2 + [(2024, "3300200", "0", "s2")]
    spark.createDataFrame(jobs, "ano int, id_municipio string, vinculo_ativo_3112 string, cnae_2_subclasse string") \
        .write.parquet(table_path(root, "job_links"))
    spark.createDataFrame([("s1", "A"), ("s2", "B")], "subclasse string, secao string") \
        .write.parquet(table_path(root, "activity_sections"))
    rows = {r.municipality: r for r in R.shift_share_jobs(spark, root).collect()}
    # 4 jobs became 6: growth 0.5; section A doubled, section B stood still.
    assert [rows[330010][c] for c in ("jobs_2023", "jobs_2024", "national", "industry_mix", "local")] == \
        pytest.approx([2, 4, 1, 1, 0])
    assert [rows[330020][c] for c in ("national", "industry_mix", "local")] == pytest.approx([1, -1, 0])


def test_season_repeats_and_cancels(spark, small_dir):
    rows = R.seasonally_adjusted_flows(spark, small_dir).toPandas()
    assert (rows.groupby("state", dropna=False).size() == 42).all()
    one = rows[rows.state == rows.state.dropna().iloc[0]]
    assert (one.groupby("month").seasonal.nunique() == 1).all()
    assert one[one.year == 2023].seasonal.sum() == pytest.approx(0, abs=1e-9)
    assert one.trend.isna().sum() == 12


def test_wage_gap_by_hand(spark):
    root = tempfile.mkdtemp(prefix="pay-")
    names = ["landing_id", "source_file", "line_no", "feed", "file_month", *map(T.files.plain_name, EXPECTED_HEADER)]
    hires = [("1", "100,00", "111111"), ("1", "300,00", "111111"), ("3", "150,00", "111111"), ("3", "90,00", "222222")]
    rows = []
    for n, (sex, wage, job) in enumerate(hires):
        line = dict.fromkeys(names) | {
            "landing_id": 1, "source_file": "f", "line_no": n, "feed": "mov", "file_month": 202401,
            "competenciamov": "202401", "uf": "33", "saldomovimentacao": "1", "sexo": sex,
            "valorsalariofixo": wage, "cbo2002ocupacao": job}
        rows.append(tuple(line[c] for c in names))
    kinds = ["bigint", "string", "bigint", "string", "int"] + ["string"] * len(EXPECTED_HEADER)
    spark.createDataFrame(rows, ", ".join(f"{n} {k}" for n, k in zip(names, kinds))).write.parquet(
        table_path(root, "movements"))
    spark.sql(f"SELECT 1L AS landing_id, 'f' AS source_file, 'mov' AS feed, 202401 AS file_month, timestamp_seconds(1) "
              f"AS landed_at, '{HEADER}' AS header, CAST(NULL AS string) AS error").write.parquet(
        table_path(root, "landed_files"))
    row, = R.same_job_wage_gap(spark, root).collect()
    assert (row.women, row.men, row.matched_women) == (2, 2, 1)
    assert (row.raw_gap, row.same_job_gap) == pytest.approx((1 - 120 / 200, 1 - 150 / 200))
