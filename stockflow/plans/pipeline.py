"""The end-to-end run: landing status, panel, and exported reports.

A run writes, under one output folder (by default a fresh folder in the
shared checkpoint location):

- ``status``: one row per landing attempt (used, superseded, failed, bad header);
- ``parquet``: the panel, partitioned by year;
- ``xlsx``: one workbook per year (split past one worksheet), named after
  the first report year, that year + 3 and the run date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators.stock import CELL, PANEL_COLUMNS
from stockflow.params import DEFAULT, Params
from stockflow.plans import employment as E
from stockflow.sinks.export import export_panel
from stockflow.storage import work_dir


def export_order() -> list:
    """Order of a month's rows in the export: by cell, NULLs last."""
    return [F.asc_nulls_last(c) for c in CELL]


def export_run(spark: SparkSession, sf_dir: str, params: Params = DEFAULT,
               out_dir: str | None = None, mode: str = "merge") -> tuple[str, DataFrame]:
    """Write status, panel and workbooks; returns the folder and the per-year summary."""
    out_dir = out_dir or work_dir(spark, "panel_run")
    E.ingest_status(spark, sf_dir).write.parquet(f"{out_dir}/status")
    panel = E.stock_panel(spark, sf_dir, params, mode)
    summary = export_panel(spark, panel, out_dir, params.first_report_year, params.as_of,
                           PANEL_COLUMNS, export_order())
    return out_dir, summary


def stock_panel_end_to_end(spark: SparkSession, sf_dir: str, params: Params = DEFAULT,
                           out_dir: str | None = None) -> DataFrame:
    """Run the whole pipeline and return the exported panel, read back."""
    out_dir, summary = export_run(spark, sf_dir, params, out_dir)
    summary.collect()
    return spark.read.parquet(f"{out_dir}/parquet").select(*PANEL_COLUMNS)


def panel_export(spark: SparkSession, sf_dir: str, params: Params = DEFAULT,
                 out_dir: str | None = None) -> DataFrame:
    """Export the panel; one row per year with its rows and files written."""
    return export_run(spark, sf_dir, params, out_dir)[1]
