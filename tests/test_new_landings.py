"""Landings that arrive after a finished run are applied by the next one."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from stockflow.operators.grid import explode_grid, key_domains
from stockflow.plans import employment as E
from stockflow.plans import incremental as I
from stockflow.storage import read_table, table_path
from stockflow.streaming import ingest as S


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def growing(spark, small_dir):
    """A folder whose tables hold half of the landings until ``grow`` adds the others."""
    root = tempfile.mkdtemp(prefix="growing-")
    log = read_table(spark, small_dir, "landed_files")
    lines = read_table(spark, small_dir, "movements")

    def add(rest: int, log_rest: int):
        lines.where(F.col("landing_id") % 2 == rest).coalesce(1).write.mode("append").parquet(
            table_path(root, "movements"))
        log.where(F.col("landing_id") % 2 == log_rest).coalesce(1).write.mode("append").parquet(
            table_path(root, "landed_files"))

    add(0, 0)
    return root, lambda: add(1, 1)


def test_later_landings_are_not_missed(spark, small_dir, growing):
    root, grow = growing
    store = tempfile.mkdtemp(prefix="store-")
    before = E.feed_ingest(spark, root).count()
    I.ingest_restart(spark, root, store_dir=store, batch_size=16)
    grow()
    want = E.feed_ingest(spark, small_dir)
    assert want.count() > before
    _same(E.feed_ingest(spark, root), want)
    _same(I.ingest_restart(spark, root, store_dir=store, batch_size=50), want)


def test_streamed_lines_wait_for_their_log_row(spark, small_dir):
    root = tempfile.mkdtemp(prefix="stream-")
    log = read_table(spark, small_dir, "landed_files")
    read_table(spark, small_dir, "movements").coalesce(1).write.parquet(table_path(root, "movements"))
    log.where("landing_id % 2 = 0").coalesce(1).write.parquet(table_path(root, "landed_files"))
    out = tempfile.mkdtemp(prefix="stream-out-")
    S.stream_late_corrections(spark, root, out_dir=out).count()
    log.where("landing_id % 2 = 1").coalesce(1).write.mode("append").parquet(table_path(root, "landed_files"))
    _same(S.stream_late_corrections(spark, root, out_dir=out), E.reconcile_feeds(spark, small_dir))


def test_grid_spreads_over_all_cores(spark):
    cells = spark.range(40).select(F.lit(0).alias("g"), F.col("id").alias("a"), (F.col("id") % 5).alias("b"),
                                   (F.col("id") % 7).alias("c"))
    grid = explode_grid(key_domains(cells, ["a", "b", "c"], ["g"]), ["a", "b", "c"], ["g"], ["a", "b"])
    assert grid.count() == 40 * 5 * 7
    assert grid.select(F.spark_partition_id()).distinct().count() >= spark.sparkContext.defaultParallelism
