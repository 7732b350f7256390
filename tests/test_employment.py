"""The core jobs against their plain-SQL statements, on clean and odd data."""

from __future__ import annotations

import pytest

from compare import assert_same
from conftest import duck
from stockflow.plans import employment as E
from stockflow.plans import employment_sql as Q
from stockflow.plans.pipeline import stock_panel_end_to_end

CASES = [
    (E.ingest_status, Q.INGEST_STATUS_SQL),
    (E.feed_ingest, Q.STATE_FILE_SUMS_SQL),
    (E.reconcile_feeds, Q.RECONCILED_KEYS_SQL),
    (E.monthly_flows, Q.MONTHLY_FLOWS_SQL),
    (E.census_baseline, Q.CENSUS_BASELINE_SQL),
    (E.census_total_count, Q.CENSUS_TOTAL_COUNT_SQL),
    (E.stock_panel_merged, Q.STOCK_PANEL_SQL),
    (stock_panel_end_to_end, Q.STOCK_PANEL_SQL),
    (E.stock_panel_fanout, Q.STOCK_PANEL_FANOUT_SQL),
    (E.stock_panel_ontime_only, Q.STOCK_PANEL_ONTIME_SQL),
    (E.stock_panel_calendar_lag, Q.STOCK_PANEL_CALENDAR_LAG_SQL),
    (E.dictionary_codes, Q.DICTIONARY_CODES_SQL),
    (E.activity_sections_clean, Q.ACTIVITY_SECTIONS_CLEAN_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__module__.rsplit(".", 1)[1] + "." + c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, which, job, sql):
    sf_dir = request.getfixturevalue(which)
    n = assert_same(job(spark, sf_dir), duck(sf_dir), sql)
    assert n > 0
