"""Alarms of the stream against the same question put to the whole log."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockflow.params import Params
from stockflow.sources.landings import REQUIRED_HEADER
from stockflow.storage import read_table
from stockflow.streaming.alarms import late_feed_alarm, watch_landings, write_in_order

LATE_FEEDS_SQL = """
WITH months AS (
  SELECT feed, m, (year(m) * 100 + month(m))::INT AS file_month, (m + INTERVAL 2 MONTH)::TIMESTAMP AS due_at
  FROM unnest(['mov', 'fora', 'exc']) f(feed),
       (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS m)),
files AS (
  SELECT feed, file_month, source_file, min(CASE WHEN usable THEN landed_at END) AS first_usable
  FROM log GROUP BY ALL)
SELECT feed, file_month, due_at,
       count(*) FILTER (source_file IS NOT NULL AND (first_usable IS NULL OR first_usable > due_at)) AS late_files,
       CASE WHEN count(*) = count(first_usable) THEN max(first_usable) END AS completed_at
FROM months LEFT JOIN files USING (feed, file_month)
WHERE due_at < (SELECT max(landed_at) FROM log)
GROUP BY ALL HAVING late_files > 0 OR count(source_file) = 0
"""


def whole_log(log):
    import duckdb

    usable = F.col("error").isNull()
    for name in REQUIRED_HEADER:
        usable &= F.array_contains(F.split("header", ";"), name)
    con = duckdb.connect()
    con.register("log", log.select("feed", "file_month", "source_file", "landed_at",
                                   F.coalesce(usable, F.lit(False)).alias("usable")).toPandas())
    return sorted(map(str, con.execute(LATE_FEEDS_SQL).fetchall()))


def shown(alarms):
    return sorted(str(tuple(r)) for r in alarms.select("feed", "file_month", "due_at", "late_files", "completed_at").collect())


@pytest.mark.parametrize("pieces", [1, 5])
def test_alarms_equal_the_whole_log(spark, small_dir, pieces):
    got = shown(late_feed_alarm(spark, small_dir, pieces=pieces))
    assert got == whole_log(read_table(spark, small_dir, "landed_files")) and got


def test_alarms_after_restarts(spark, tmp_path):
    """A feed month that never lands, one that fails and lands late, and a file that turns up after the due time."""
    header = ";".join(REQUIRED_HEADER)

    def row(k, feed, month, file, day, error=None):
        return k, feed, month, file, dt.datetime(2024, *day), header, error

    steps = [[row(1, "mov", 202401, "a", (2, 9)), row(2, "fora", 202401, "b", (2, 10), "cut off"),
              row(3, "mov", 202312, "old", (2, 11))],
             [row(4, "mov", 202402, "c", (3, 2))],
             [row(5, "fora", 202401, "b", (3, 5)), row(6, "mov", 202401, "late", (3, 6)), row(7, "mov", 202402, "c", (3, 6))]]
    schema = "landing_id long, feed string, file_month int, source_file string, landed_at timestamp, header string, error string"
    want = [{("exc", 0, None), ("fora", 1, None)}, {("exc", 0, None), ("fora", 1, 5), ("mov", 1, 6)}]
    for step, rows in enumerate(steps):
        write_in_order(spark.createDataFrame(rows, schema), str(tmp_path / "log"), 2)
        alarms = watch_landings(spark, str(tmp_path / "log"), str(tmp_path), Params()).newest(["feed", "file_month"])
        if step:
            got = {(r.feed, r.late_files, r.completed_at and r.completed_at.day) for r in alarms.collect()}
            assert got == want[step - 1] and alarms.where("file_month <> 202401").count() == 0
        else:
            assert alarms is None or alarms.count() == 0
