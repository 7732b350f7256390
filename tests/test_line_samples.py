"""Stored wage summaries and the audit sample against all lines."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockflow.plans.line_samples import (RANGES, WageSketches, audit_sample, hire_wages, wage_sketches_by_month,
                                          weighted_sample)


def inside(wages, q, value):
    """Whether a value is a wage whose rank is off by less than one in a hundred."""
    wages = np.asarray(wages, float)
    return (value in wages and (wages <= value).sum() >= (q - 0.01) * len(wages)
            and (wages < value).sum() <= (q + 0.01) * len(wages))


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_quantiles_of_ranges(spark, request, name):
    folder = request.getfixturevalue(name)
    wages = hire_wages(spark, folder).toPandas()
    rows = wage_sketches_by_month(spark, folder).collect()
    seen = set()
    for r in rows:
        own = wages[wages.period.between(r.from_month, r.to_month)
                    & (wages.state.isna() if r.state is None else wages.state == r.state)].wage
        assert len(own) == r.hires and r.p10 <= r.p50 <= r.p90
        assert all(inside(own, q, v) for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)))
        seen.add((r.from_month, r.to_month, r.state))
    assert len(seen) == len(rows)
    assert len(rows) == sum(wages[wages.period.between(*r)].state.nunique(dropna=False) for r in RANGES)


def test_a_month_is_added_alone(spark, tmp_path):
    rng = np.random.default_rng(3)
    wages = {m: np.round(rng.lognormal(7, 1, 30_000), 2) for m in (202401, 202402, 202403)}
    sketches = WageSketches(spark, str(tmp_path / "s"))

    def add(*months):
        rows = spark.createDataFrame([(m, 33, float(w)) for m in months for w in wages[m]], "period int, state int, wage double")
        sketches.add(rows)

    def files():
        return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(tmp_path)
                for f in fs if f.endswith(".parquet")}

    add(202401, 202402)
    before = files()
    add(202403)
    after = files()
    assert before.items() < after.items() and all("202403" in f for f in after.keys() - before.keys())
    wages[202402] = wages[202402] * 2
    add(202402)
    assert {f for f in after if "202402" not in f} < files().keys() and not {f for f in after if "202402" in f} & files().keys()
    row = sketches.quantiles(((202401, 202403),)).first()
    every = np.concatenate(list(wages.values()))
    assert row.hires == 90_000 and inside(every, 0.1, row.p10) and inside(every, 0.5, row.p50) and inside(every, 0.9, row.p90)


def test_sample_is_right_on_average(spark):
    """Two groups, one with a few very high wages; the mean over seeds comes near the true total."""
    rng = np.random.default_rng(8)
    wages = {"a": np.round(rng.lognormal(7, 1.5, 3000), 2), "b": np.round(rng.lognormal(7, 1, 40), 2)}
    rows = [(k, g, float(w)) for g, ws in wages.items() for k, w in enumerate(ws)]
    lines = spark.createDataFrame(rows, "line long, state string, wage double").persist()
    totals = []
    for seed in range(30):
        drawn = weighted_sample(lines, "state", "wage", ["line", "state"], 100, seed).toPandas()
        a, b = drawn[drawn.state == "a"], drawn[drawn.state == "b"]
        assert len(a) == 100 == a.line.nunique() and len(b) == 40 and (b.stands_for == b.wage).all()
        assert (a.stands_for >= a.wage).all()
        totals.append(a.stands_for.sum() / wages["a"].sum())
    assert abs(np.mean(totals) - 1) < 0.05 and max(totals) < 1.5
    again = weighted_sample(lines.repartition(5, "wage"), "state", "wage", ["line", "state"], 100, 29).toPandas()
    assert sorted(map(tuple, again.to_numpy())) == sorted(map(tuple, drawn.to_numpy()))


def test_sample_of_the_tables(spark, odd_dir):
    found = audit_sample(spark, odd_dir, n=50)
    sizes = found.groupBy("state").count().toPandas()["count"]
    assert sizes.max() == 50 and found.where("stands_for < wage").count() == 0
    assert found.select("landing_id", "line_no").distinct().count() == sizes.sum()
    every = audit_sample(spark, odd_dir, n=10**6)
    share = found.groupBy("state").agg(F.sum("stands_for").alias("x")).join(
        every.groupBy("state").agg(F.sum("wage").alias("y")), "state").toPandas()
    assert (abs(share.x / share.y.astype(float) - 1) < 0.6).all()
