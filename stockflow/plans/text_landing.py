"""From delivered text files to movement lines, file statuses and the job-stock panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.dates import BASE_ADDRESS, FEEDS
from stockflow.operators.stock import PANEL_COLUMNS
from stockflow.params import DEFAULT, Params
from stockflow.plans import employment as E
from stockflow.plans.incremental import panel_from_aggregates
from stockflow.plans.pipeline import export_order
from stockflow.sinks.export import export_panel
from stockflow.sources import text_files as files
from stockflow.sources.files import manifest
from stockflow.sources.landings import USED, classify_landings
from stockflow.storage import read_table, table_path, work_dir


def land_text_files(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write delivered files as ``movements`` and ``landed_files`` tables; returns the lines.

    The output folder then serves every job that reads those two tables.  A table appears
    only when all its rows are written, so a failed run leaves no partial file behind.
    """
    out_dir = out_dir or work_dir(spark, "landed-text")
    texts = read_table(spark, sf_dir, "text_files")
    files.movement_lines(texts).write.parquet(table_path(out_dir, "movements"))
    files.landing_log(texts).write.parquet(table_path(out_dir, "landed_files"))
    return read_table(spark, out_dir, "movements")


def text_scan_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each delivered file is used, and how many of its lines are malformed."""
    return files.scan_report(read_table(spark, sf_dir, "text_files"))


def panel_from_text_files(spark: SparkSession, sf_dir: str, params: Params = DEFAULT,
                          out_dir: str | None = None) -> DataFrame:
    """Land the text files, build the panel from them and export it; returns the panel.

    ``out_dir`` gets the landed tables, ``report`` with a status per file, and the panel as
    Parquet and as one workbook per year.
    """
    out_dir = out_dir or work_dir(spark, "text-panel")
    land_text_files(spark, sf_dir, out_dir)
    text_scan_report(spark, sf_dir).write.parquet(f"{out_dir}/report")
    sums = E.file_aggregates(spark, out_dir, params).where(F.col("state") == params.state)
    panel = panel_from_aggregates(sums, E.census_baseline(spark, sf_dir, params), params)
    export_panel(spark, panel.select(*PANEL_COLUMNS), out_dir, params.first_report_year, params.as_of,
                 PANEL_COLUMNS, export_order()).collect()
    return spark.read.parquet(f"{out_dir}/parquet").select(*PANEL_COLUMNS)


def source_manifest(spark: SparkSession, sf_dir: str, params: Params = DEFAULT,
                    feeds: tuple[str, ...] = FEEDS, base: str = BASE_ADDRESS) -> DataFrame:
    """File addresses per feed and month, with the number of landed files in use."""
    def month(m: int) -> str:
        return f"{m // 100}-{m % 100:02d}"

    used = (classify_landings(read_table(spark, sf_dir, "landed_files")).where(F.col("status") == USED)
            .groupBy("feed", "file_month").agg(F.count("*").alias("used_files")))
    months = None
    for feed in dict.fromkeys(feeds):
        rows = manifest(spark, feed, month(params.first_month), month(params.last_month), base).select(
            F.lit(feed).alias("feed"), "date", "year", "month", F.col("month2").alias("month_text"), "url")
        months = rows if months is None else months.unionByName(rows)
    return (months.withColumn("file_month", F.col("year") * 100 + F.col("month"))
            .join(used, ["feed", "file_month"], "left").drop("file_month")
            .withColumn("used_files", F.coalesce("used_files", F.lit(0)).cast("bigint")))
