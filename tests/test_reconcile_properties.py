"""Laws of the reconciliation on made-up per-file sums (hypothesis-generated)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockflow.operators import reconcile as rec

SCHEMA = ("feed string, source_file string, period int, municipality int, education int, "
          "race int, sex int, movement string, net bigint, wage decimal(18,2)")

key = st.tuples(st.sampled_from([202401, 202402, None]), st.sampled_from([330010, 330020]),
                st.sampled_from([1, 7, None]), st.just(1), st.sampled_from([1, 3]),
                st.sampled_from(["Admitido", "Demitido"]))
row = st.tuples(st.sampled_from(["mov", "fora", "exc"]), st.sampled_from(["f1", "f2"]), key,
                st.integers(-3, 3))


def _frame(spark, rows):
    data = [(f, s, *k, n, None) for f, s, k, n in rows]
    return spark.createDataFrame(data, SCHEMA).withColumn("wage", F.lit(0).cast("decimal(18,2)"))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_reconcile_laws(spark, rows):
    # Made-up per-file sums: one row per feed, file and KEY.
    seen, uniq = set(), []
    for r in rows:
        if (r[0], r[1], r[2]) not in seen:
            seen.add((r[0], r[1], r[2]))
            uniq.append(r)
    mov = [r for r in uniq if r[0] == "mov"]
    totals = rec.FeedTotals(_frame(spark, uniq))
    merged = rec.reconcile_merged(totals).collect()
    domains = [{r[2][i] for r in mov} for i in range(6)]
    size = 1
    for d in domains:
        size *= len(d)
    assert len(merged) == size
    on_grid = lambda k: all(k[i] in domains[i] for i in range(6))
    want = (sum(r[3] for r in mov)
            + sum(r[3] for r in uniq if r[0] == "fora" and on_grid(r[2]))
            - sum(r[3] for r in uniq if r[0] == "exc" and on_grid(r[2])))
    assert sum(r["net"] for r in merged) == want
    fanout_rows = rec.reconcile_fanout_rows(totals).agg(F.sum("net")).collect()[0][0] or 0
    fanout_sums = rec.reconcile_fanout_totals(totals).agg(F.sum("net")).collect()[0][0] or 0
    assert fanout_rows == fanout_sums
    per_key = {}
    for r in uniq:
        per_key.setdefault((r[0], r[2]), 0)
        per_key[(r[0], r[2])] += 1
    if all(v == 1 for v in per_key.values()):
        assert fanout_sums == want


def test_fanout_rows_broadcast_no_file_sums(spark):
    cell = (202401, 330010, 7, 1, None, "Admitido")
    pairs = rec.reconcile_fanout_rows(rec.FeedTotals(_frame(spark, [
        (feed, f"f{i}", cell, i + 1) for feed, files in (("mov", 2), ("fora", 3), ("exc", 1)) for i in range(files)])))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["net"] for r in pairs.collect()) == sorted(m + f - 1 for m in (1, 2) for f in (1, 2, 3))
