"""Streaming jobs end equal to their batch counterparts, whatever the batches.

The test splits the movement table into several shuffled files, with some
lines stored twice in different files, and streams one file per batch.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from stockflow.plans import employment as E
from stockflow.streaming import ingest as S

TABLES = ["landed_files", "job_links", "code_dictionary", "activity_sections", "uf_codes"]


def _split_copy(spark, src: str) -> str:
    dst = tempfile.mkdtemp(prefix="stream-src-")
    for t in TABLES:
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{dst}/{t}.parquet")
    m = spark.read.parquet(f"{src}/movements.parquet")
    repeats = m.sample(fraction=0.05, seed=7)
    (m.unionByName(repeats).orderBy(F.rand(11)).repartition(6)
     .write.parquet(f"{dst}/movements.parquet"))
    return dst


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_jobs_equal_batch(spark, small_dir):
    src = _split_copy(spark, small_dir)
    _same(S.stream_monthly_flows(spark, src, max_files=1), E.monthly_flows(spark, src))
    _same(S.stream_late_corrections(spark, src, max_files=2), E.reconcile_feeds(spark, src))
    _same(S.stream_ingest_status(spark, src), E.ingest_status(spark, src))


def _with_early_file(spark, src: str) -> str:
    """The tables with the movements of 2023, which no result counts, in a first file of their own."""
    dst = tempfile.mkdtemp(prefix="stream-early-")
    spark.read.parquet(f"{src}/landed_files.parquet").write.parquet(f"{dst}/landed_files.parquet")
    lines = spark.read.parquet(f"{src}/movements.parquet").coalesce(1)
    for part in ("file_month < 202401", "file_month >= 202401"):
        lines.where(part).write.mode("append").parquet(f"{dst}/movements.parquet")
    return dst


def test_late_corrections_after_a_batch_outside_the_window(spark, small_dir):
    src = _with_early_file(spark, small_dir)
    _same(S.stream_late_corrections(spark, src), E.reconcile_feeds(spark, src))


def test_monthly_flows_after_a_batch_outside_the_window(spark, small_dir):
    src = _with_early_file(spark, small_dir)
    _same(S.stream_monthly_flows(spark, src), E.monthly_flows(spark, src))


def test_batches_do_not_grow_with_the_files_of_the_log(spark, small_dir, monkeypatch):
    monkeypatch.setattr(S, "MOST_BATCHES", 2)
    src, out = tempfile.mkdtemp(prefix="stream-log-"), tempfile.mkdtemp(prefix="stream-status-")
    spark.read.parquet(f"{small_dir}/movements.parquet").write.parquet(f"{src}/movements.parquet")
    spark.read.parquet(f"{small_dir}/landed_files.parquet").repartition(5).write.parquet(f"{src}/landed_files.parquet")
    _same(S.stream_ingest_status(spark, src, out), E.ingest_status(spark, src))
    assert S.VersionedTable(spark, f"{out}/status").versions() == [0, 1]
