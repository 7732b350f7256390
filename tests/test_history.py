"""Panels of past dates against panels over tables cut at those dates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockflow.plans.employment import stock_panel_merged
from stockflow.plans.history import landings_known_on, panel_as_known_on
from stockflow.sources.landings import REQUIRED_HEADER
from stockflow.storage import read_table, table_path

LATER = dt.date(2027, 1, 1)
DATES = (dt.date(2023, 6, 1), dt.date(2025, 1, 31), dt.date(2025, 7, 31), LATER)


def rows(frame):
    return sorted(map(str, frame.collect()))


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_each_date_equals_a_panel_over_its_landings(spark, request, tmp_path, name):
    folder = request.getfixturevalue(name)
    panels = panel_as_known_on(spark, folder, dates=DATES).persist()
    for day in DATES:
        cut = str(tmp_path / str(day))
        log = read_table(spark, folder, "landed_files").where(F.col("landed_at") < F.lit(day + dt.timedelta(1)))
        log.write.parquet(table_path(cut, "landed_files"))
        read_table(spark, folder, "movements").join(log, "landing_id", "left_semi").write.parquet(
            table_path(cut, "movements"))
        read_table(spark, folder, "job_links").write.parquet(table_path(cut, "job_links"))
        want = stock_panel_merged(spark, cut)
        got = panels.where(F.col("known_on") == F.lit(day)).select(*want.columns)
        assert rows(got) == rows(want)
    assert rows(panels.where(F.col("known_on") == F.lit(LATER)).drop("known_on")) == rows(
        stock_panel_merged(spark, folder))


def test_a_landing_counts_until_it_is_replaced(spark):
    header = ";".join(REQUIRED_HEADER)
    log = [(1, "a", dt.datetime(2025, 1, 10), header, None), (2, "a", dt.datetime(2025, 1, 20, 23), header, None),
           (3, "a", dt.datetime(2025, 1, 15), header, "cut off"), (4, "a", dt.datetime(2025, 1, 16), "uf", None),
           (5, "b", dt.datetime(2025, 1, 21), header, None), (6, "b", dt.datetime(2025, 1, 21), header, None)]
    log = spark.createDataFrame(log, "landing_id long, source_file string, landed_at timestamp, header string, error string")
    days = spark.createDataFrame([(dt.date(2025, 1, d),) for d in (9, 10, 19, 20, 21)], "known_on date")
    got = {(r.known_on.day, r.landing_id) for r in landings_known_on(log, days).collect()}
    assert got == {(10, 1), (19, 1), (20, 2), (21, 2), (21, 6)}
