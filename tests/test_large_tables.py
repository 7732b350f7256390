"""What keeps the work of a task small when the tables grow, on made-up movement lines."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from stockflow.plans import employment as E
from stockflow.plans import incremental as I
from stockflow.sources import movements as M
from stockflow.sources.landings import EXPECTED_HEADER
from stockflow.storage import read_table

FILES = 6


@pytest.fixture(scope="module")
def lines_dir(spark, small_dir):
    """Made-up lines: two files in each of three months, 20 lines each, of which five come twice."""
    root = tempfile.mkdtemp(prefix="made-up-lines-")
    schema = read_table(spark, small_dir, "movements").schema
    made = {"competenciamov": "'202401'", "uf": "'33'", "municipio": "'330455'", "graudeinstrucao": "'7'", "racacor": "'1'",
            "sexo": "'1'", "saldomovimentacao": "if(line_no % 3 = 0, '-1', '1')", "valorsalariofixo": "'1000,00'",
            "feed": "'mov'", "source_file": "concat('f', file)", "landing_id": "file", "file_month": "202401 + file div 2",
            "line_no": "line_no"}
    rows = spark.sql(f"SELECT f.id AS file, l.id % 20 + 1 AS line_no FROM range({FILES}) f CROSS JOIN range(25) l")
    rows.select(*[F.expr(made.get(c.name, "NULL")).cast(c.dataType).alias(c.name) for c in schema]).write.parquet(
        f"{root}/movements.parquet")
    log = {"landing_id": "id", "source_file": "concat('f', id)", "feed": "'mov'", "file_month": "202401 + id div 2",
           "landed_at": "timestamp_seconds(1700000000 + id)", "header": f"'{';'.join(EXPECTED_HEADER)}'"}
    spark.range(FILES).select(*[F.expr(log.get(c.name, "NULL")).cast(c.dataType).alias(c.name)
                                for c in read_table(spark, small_dir, "landed_files").schema]).write.parquet(
        f"{root}/landed_files.parquet")
    read_table(spark, small_dir, "job_links").write.parquet(f"{root}/job_links.parquet")
    return root


def _lines(spark, root, **options):
    return M.typed_lines(read_table(spark, root, "movements"), read_table(spark, root, "landed_files"), None, None,
                         columns=["source_file", "period", "municipality", "net", "movement"], **options)


def test_larger_tables_are_compared_in_more_parts(spark, lines_dir, monkeypatch):
    monkeypatch.setattr(M, "PART_BYTES", 500)
    lines = _lines(spark, lines_dir)
    assert lines.rdd.getNumPartitions() > 2 * spark.sparkContext.defaultParallelism
    assert lines.count() == 20 * FILES


def test_lines_cross_the_network_once_before_their_sums(spark, lines_dir):
    sums = _lines(spark, lines_dir, deal_by=["landing_id", "municipality"]).groupBy(
        "landing_id", "municipality", "movement").agg(F.sum("net").alias("net"))
    plan = sums._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "municipality" in line]
    assert len(shuffles) == 1 and "REPARTITION_BY_NUM" in shuffles[0]
    assert {(r["movement"], r["net"]) for r in sums.collect()} == {("Admitido", 14), ("Demitido", -6)}


def test_batches_of_a_run_do_not_grow_with_the_log(spark, lines_dir, monkeypatch):
    monkeypatch.setattr(I, "LEAST_LANDINGS", 1)
    monkeypatch.setattr(I, "MOST_BATCHES", 3)
    job = I.LandingIngest(spark, lines_dir, tempfile.mkdtemp(prefix="few-batches-"))
    got = job.run().select("source_file", "movement", "net")
    assert job.progress.versions() == [0, 1, 2]
    want = E.feed_ingest(spark, lines_dir).select("source_file", "movement", "net")
    assert got.count() == 2 * FILES and got.exceptAll(want).isEmpty()


def test_months_are_added_up_before_the_panel_is_kept(spark, lines_dir, monkeypatch):
    read, panel = [], I.panel_from_aggregates
    monkeypatch.setattr(I, "panel_from_aggregates", lambda sums, *rest: read.append(sums.count()) or panel(sums, *rest))
    got = I.panel_month_upsert(spark, lines_dir, months=[202401, 202403])
    assert read == [2, 6]  # a row for hires and one for separations in each month, not in each file
    want = E.stock_panel_merged(spark, lines_dir)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
