"""Exported workbooks and Parquet read back to exactly the panel rows."""

from __future__ import annotations

import glob
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from stockflow.operators.stock import PANEL_COLUMNS
from stockflow.plans import employment as E
from stockflow.plans.pipeline import export_run
from stockflow.sinks.export import export_workbooks, read_workbook, write_sorted


def _frame(rows, cols):
    return pd.DataFrame([tuple(r) for r in rows], columns=cols)


def test_export_reads_back(spark, small_dir):
    out = tempfile.mkdtemp(prefix="export-")
    _, summary = export_run(spark, small_dir, out_dir=out)
    per_year = {r["year"]: (r["rows"], r["files"]) for r in summary.collect()}
    panel = E.stock_panel_merged(spark, small_dir)
    want = panel.groupBy("year").count().collect()
    assert per_year == {r["year"]: (r["count"], 1) for r in want}
    books = sorted(glob.glob(os.path.join(out, "xlsx", "year=*", "*.xlsx")))
    assert len(books) == len(per_year)
    back = pd.concat([read_workbook(open(b, "rb").read()) for b in books])
    assert list(back.columns) == PANEL_COLUMNS
    expect = panel.toPandas()
    key = lambda df: sorted(map(repr, df.astype(object).where(df.notna(), None)
                                .itertuples(index=False, name=None)))
    assert key(back) == key(expect)
    parquet = spark.read.parquet(os.path.join(out, "parquet")).select(*PANEL_COLUMNS)
    assert parquet.exceptAll(panel).count() == 0 and panel.exceptAll(parquet).count() == 0


def test_workbooks_split_and_keep_order(spark):
    rows = [(2024 if i < 7 else None, i % 12 + 1, i) for i in range(10)]
    df = spark.createDataFrame(rows, "year int, month int, v int")
    out = tempfile.mkdtemp(prefix="split-")
    import datetime as dt

    write_sorted(df, f"{out}/parquet", [F.asc("v")])
    assert len(glob.glob(f"{out}/parquet/year=2024/*.parquet")) <= 7
    files = export_workbooks(spark, f"{out}/parquet", "year int, month int, v int", out, 2023, dt.date(2026, 8, 20),
                             ["year", "month", "v"], sheet_rows=4).collect()
    by_year = {}
    for f in files:
        by_year.setdefault(f["year"], []).append((f["part"], f["rows"]))
    assert sorted(by_year[2024]) == [(0, 3), (1, 3), (2, 1)]
    assert sorted(by_year[None]) == [(0, 3)]
    first = [f for f in files if f["year"] == 2024 and f["part"] == 1][0]
    assert list(read_workbook(open(first["path"], "rb").read())["v"]) == [3, 4, 5]
