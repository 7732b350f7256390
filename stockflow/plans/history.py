"""The panel as it stood on past dates.

Every landing supplied its file's lines from the moment it arrived until a later landing of
that file replaced it.  Joining dates to these intervals tells which landings a run on each
date would have read.  Lines are then summed once per landing, whatever the number of dates,
and each date's panel comes from the sums of its landings, on a grid of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import flows as flow_ops
from stockflow.operators import reconcile as rec
from stockflow.operators import stock as stock_ops
from stockflow.params import DEFAULT, Params
from stockflow.plans.employment import census_baseline
from stockflow.sources.landings import landings_in_use
from stockflow.sources.movements import typed_lines
from stockflow.storage import persist, read_table, small_side

PUBLISHED = (dt.date(2025, 1, 31), dt.date(2025, 7, 31), dt.date(2026, 1, 31))


def landings_known_on(landed_files: DataFrame, dates: DataFrame) -> DataFrame:
    """``known_on`` and ``landing_id`` of the landings in use at the end of each date (UTC)."""
    end = F.to_timestamp(F.date_add("known_on", 1))
    spans = landings_in_use(landed_files)
    return (spans.join(F.broadcast(dates), (F.col("used_from") < end)  # one row per date
                       & (F.col("used_until").isNull() | (F.col("used_until") >= end)))
            .select("known_on", "landing_id"))


def panel_as_known_on(spark: SparkSession, sf_dir: str, params: Params = DEFAULT,
                      dates: tuple[dt.date, ...] = PUBLISHED) -> DataFrame:
    """The panel of each date, from the landings that had arrived by then.

    The census counts on every date, so a date before all landings has the opening stocks only.
    """
    days = spark.createDataFrame([(d,) for d in dict.fromkeys(dates)], "known_on date")
    log = read_table(spark, sf_dir, "landed_files").where(
        F.col("file_month").between(params.first_month, params.last_month))
    known = persist(spark, landings_known_on(log, days), "known_landings")
    lines = typed_lines(read_table(spark, sf_dir, "movements"), log, params.first_month, params.last_month,
                        where=F.col("state") == params.state, used=known,
                        columns=["feed", "source_file", *rec.KEY, "net", "wage"])
    sums = persist(spark, lines.groupBy("feed", "source_file", "landing_id", *rec.KEY).agg(
        F.coalesce(F.sum("net"), F.lit(0)).cast("bigint").alias("net"),
        F.coalesce(F.sum("wage"), F.lit(0)).cast("decimal(18,2)").alias("wage")), "landing_sums")
    totals = rec.FeedTotals(sums.join(small_side(known), "landing_id"), group_cols=["known_on"])
    flows = flow_ops.flows_from_cells(totals.cell_flows("merge", where=flow_ops.kept_education()),
                                      group_cols=["known_on"])
    baseline = census_baseline(spark, sf_dir, params).join(F.broadcast(days))  # every cell on every date
    rows = stock_ops.panel(flows, baseline, params.census_year, group_cols=["known_on"])
    return rows.where(F.col("year").isNull() | (F.col("year") >= params.first_report_year))
