"""Job series of municipalities against plain versions and hand-worked rows."""

from __future__ import annotations

from itertools import combinations
from math import log

import numpy as np
import pytest

from stockflow.plans.municipality_series import (JOB_LOSS_SPELLS_SQL, benchmarked_job_series, employment_level_shifts,
                                                 job_loss_spells, level_shifts, loss_spells, month_list, municipality_net)
from conftest import duck


def every_way(row, least=6):
    """The best cuts of a short series among all of them."""
    n, best = len(row), None
    penalty = 4 * log(n) * (np.diff(row) ** 2).mean() / 2
    for count in range(n // least):
        for cuts in combinations(range(least, n - least + 1), count):
            edges = [0, *cuts, n]
            if min(np.diff(edges)) >= least:
                runs = [row[a:b] for a, b in zip(edges, edges[1:])]
                total = sum(((r - r.mean()) ** 2).sum() for r in runs) + penalty * count
                if best is None or total < best[0] - 1e-9 * (1 + abs(total)):
                    best = total, list(cuts)
    return best[1]


def test_shifts_equal_all_ways_to_cut():
    rng = np.random.default_rng(6)
    levels = np.repeat(rng.integers(-30, 30, (60, 4)), [6, 7, 6, 7], 1)
    series = levels + rng.integers(-4, 5, levels.shape)
    series[0], series[1] = 5, np.repeat([0, 10], 13)
    series[2] = np.repeat([0, 1, 0, 1], [6, 7, 7, 6])
    found = level_shifts(series)
    assert found == [every_way(row.astype(float)) for row in series]
    assert found[0] == [] and found[1] == [13] and sum(map(len, found)) > 60
    assert level_shifts(series + 1000) == found


def test_spells_by_hand(spark):
    """A year's end within a spell, a month of zero, a missing month and a spell that is still open."""
    net = [(1, 202311, -3), (1, 202312, -1), (1, 202401, -2), (1, 202402, 0), (1, 202403, -5), (1, 202405, -1),
           (2, 202606, -7), (2, 202605, 4), (3, 202401, 9)]
    got = loss_spells(spark.createDataFrame(net, "municipality int, period int, net long"), 202606)
    assert sorted(map(tuple, got.collect())) == [
        (1, 202311, 202401, 3, 6, False), (1, 202403, 202403, 1, 5, False), (1, 202405, 202405, 1, 1, False),
        (2, 202606, 202606, 1, 7, True)]


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_series_of_the_tables(spark, request, name):
    folder = request.getfixturevalue(name)
    net = municipality_net(spark, folder).toPandas()
    con = duck(folder)
    con.register("municipality_net", net)
    assert sorted(map(tuple, job_loss_spells(spark, folder).collect())) == sorted(con.execute(JOB_LOSS_SPELLS_SQL).fetchall())

    series = benchmarked_job_series(spark, folder).toPandas().sort_values(["municipality", "year", "month"])
    assert (series.groupby("municipality").size() == 42).all() and set(net.municipality) <= set(series.municipality)
    census = dict(con.execute("SELECT (ano, left(trim(id_municipio), 6)::INT), count(*) FROM job_links WHERE vinculo_ativo_3112 = '1'"
                              " AND regexp_full_match(left(trim(id_municipio), 6), '[0-9]{6}') GROUP BY ALL").fetchall())
    nets = net.set_index(["municipality", "period"]).net
    for place, rows in series.groupby("municipality"):
        for r in rows.itertuples():
            start = min(r.year - 1, 2024)
            upto = [m for m in month_list() if start * 100 + 12 < m <= r.year * 100 + r.month]
            assert r.carried == census.get((start, place), 0) + sum(nets.get((place, m), 0) for m in upto)
            if r.month == 12 and r.year < 2025:
                assert r.jobs == pytest.approx(census.get((r.year, place), 0))

    shifts = employment_level_shifts(spark, folder).toPandas()
    lists = series.groupby("municipality").net.apply(lambda x: x.to_numpy())
    want = [(place, month_list()[b]) for place, cuts in zip(lists.index, level_shifts(np.stack(lists))) for b in cuts]
    assert sorted(zip(shifts.municipality, shifts.year * 100 + shifts.month)) == want
