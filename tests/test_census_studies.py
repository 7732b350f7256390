"""Survival and the pay gap against hand-worked rows, SQL and a direct solution."""

from __future__ import annotations

import numpy as np
import pytest

from stockflow.plans.census_studies import (MEASURES, TENURE_SURVIVAL_SQL, gap_decomposition, job_tenure_survival,
                                            survival_table, wage_gap_decomposition)
from conftest import duck


def test_survival_by_hand(spark):
    """Five jobs: two end in month 2, one leaves unseen after month 2, one ends in month 4, one is seen from month 3."""
    spells = [("a", 1, 2, True), ("a", 2, 2, True), ("a", 1, 2, False), ("a", 1, 4, True), ("a", 3, 5, False),
              (None, 7, 7, True)]
    table = survival_table(spark.createDataFrame(spells, "section string, first long, last long, ended boolean"), "section")
    got = {(r.section, r.month): (r.at_risk, r.ended, round(r.survival, 9)) for r in table.collect()}
    assert got == {("a", 1): (3, 0, 1.0), ("a", 2): (4, 2, 0.5), ("a", 3): (2, 0, 0.5), ("a", 4): (2, 1, 0.25),
                   ("a", 5): (1, 0, 0.25), (None, 7): (1, 1, 0.0)}


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_survival_equals_sql(spark, request, name):
    folder = request.getfixturevalue(name)
    got = {(r.section, r.month): tuple(r)[2:] for r in job_tenure_survival(spark, folder).collect()}
    want = {r[:2]: r[2:] for r in duck(folder).execute(TENURE_SURVIVAL_SQL).fetchall()}
    assert got.keys() == want.keys()
    for key, (at_risk, ended, survival) in want.items():
        assert got[key] == (at_risk, ended, pytest.approx(survival, abs=1e-12))


def direct(men, women):
    """Ordinary least squares on the men, written out."""
    x = np.column_stack([np.ones(len(men)), men[:, :-1]])
    slopes = np.linalg.lstsq(x, men[:, -1], rcond=None)[0][1:]
    return slopes @ (men[:, :-1].mean(0) - women[:, :-1].mean(0))


def test_gap_equals_a_direct_solution(spark):
    rng = np.random.default_rng(4)
    rows, want = [], {}
    for group, men, women in (("x", 200, 90), ("y", 30, 1), ("few", 29, 5), ("none", 40, 0), (None, 50, 60), ("same", 40, 40)):
        n = men + women
        age = rng.integers(18, 65, n).astype(float)
        data = np.column_stack([rng.integers(1, 12, n), age, age**2, rng.gamma(2, 40, n), rng.integers(20, 45, n)]).astype(float)
        if group == "same":
            data[:, 4] = 40
        pay = data @ [0.1, 0.05, -0.0004, 0.001, 0.01] + rng.normal(0, 0.3, n)
        man = np.arange(n) < men
        rows += [(group, bool(m), *map(float, d), float(p)) for m, d, p in zip(man, data, pay)]
        both = np.column_stack([data, pay])
        want[group] = ((pay[man].mean() - pay[~man].mean()) if women else None,
                       direct(both[man], both[~man]) if group in ("x", "y", None) else None)
    schema = f"area string, man boolean, {', '.join(f'{m} double' for m in MEASURES)}, pay double"
    for r in gap_decomposition(spark.createDataFrame(rows, schema), ["area"], MEASURES).collect():
        gap, explained = want.pop(r.area)
        assert r.gap == (gap if gap is None else pytest.approx(gap))
        assert r.explained == (explained if explained is None else pytest.approx(explained, rel=1e-6))
        assert r.unexplained == (explained if explained is None else pytest.approx(gap - explained, rel=1e-6))
    assert not want


def test_gap_of_the_census(spark, odd_dir):
    rows = wage_gap_decomposition(spark, odd_dir).collect()
    assert len({(r.ano, r.sigla_uf) for r in rows}) == len(rows) > 5
    assert all(r.men + r.women > 0 and (r.gap is None) == (r.men * r.women == 0) for r in rows)
