"""Incremental jobs end equal to the batch jobs, whatever the stop points."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from conftest import duck
from stockflow.plans import employment as E
from stockflow.plans import employment_sql as Q
from stockflow.plans import incremental as I
from stockflow.plans.employment import KEY
from stockflow.streaming.store import VersionedTable


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_equals_feed_ingest(spark, odd_dir):
    got = I.feed_aggregate_upsert(spark, odd_dir, batch_size=7)
    want = E.file_aggregates(spark, odd_dir).where(F.col("state") == 33).select(
        "feed", "source_file", "landing_id", *KEY, "net", "wage")
    _same(got, want)
    assert_same(got, duck(odd_dir), Q.STATE_FILE_SUMS_BY_LANDING_SQL)


def test_restart_resumes_after_last_batch(spark, odd_dir):
    store = tempfile.mkdtemp(prefix="restart-")
    with pytest.raises(I.StoppedEarly):
        I.ingest_restart(spark, odd_dir, store_dir=store, batch_size=10, stop_after=3)
    with pytest.raises(I.StoppedEarly):
        I.ingest_restart(spark, odd_dir, store_dir=store, batch_size=10, stop_after=2)
    got = I.ingest_restart(spark, odd_dir, store_dir=store, batch_size=10)
    _same(got, E.feed_ingest(spark, odd_dir))


def test_a_batch_writes_only_its_own_landings(spark, odd_dir):
    store = tempfile.mkdtemp(prefix="own-rows-")
    I.feed_aggregate_upsert(spark, odd_dir, store_dir=store, batch_size=20)
    seen = VersionedTable(spark, f"{store}/aggregates").rows(versions=True).select("landing_id", "_version").distinct()
    log = VersionedTable(spark, f"{store}/status").rows().select("landing_id", F.col("batch").alias("_version"))
    assert seen.count() == seen.select("landing_id").distinct().count() and seen.exceptAll(log).count() == 0


def test_panel_month_upsert_ends_at_full_panel(spark, small_dir):
    got = I.panel_month_upsert(spark, small_dir, months=[202403, 202412, 202507, 202606])
    _same(got, E.stock_panel_merged(spark, small_dir))
