"""Line reports and quality jobs against their plain-SQL statements."""

from __future__ import annotations

import pytest

from compare import assert_same
from conftest import duck
from stockflow.plans import employment as E
from stockflow.plans import line_reports as R
from stockflow.plans import panel_reports as P
from stockflow.plans import quality as Q
from stockflow.plans import reports_sql as S

CASES = [
    (R.late_filing_delay_profile, S.LATE_FILING_DELAY_SQL),
    (R.cancellation_rate, S.CANCELLATION_RATE_SQL),
    (R.hire_wage_median_by_education, S.HIRE_WAGE_MEDIAN_SQL),
    (R.intermittent_contract_share, S.INTERMITTENT_SHARE_SQL),
    (R.age_band_flows, S.AGE_BAND_FLOWS_SQL),
    (R.establishment_size_flows, S.ESTABLISHMENT_SIZE_SQL),
    (R.movement_type_breakdown, S.MOVEMENT_TYPE_SQL),
    (R.section_wage_mass, S.SECTION_WAGE_MASS_SQL),
    (Q.exact_duplicate_lines, S.EXACT_DUPLICATE_LINES_SQL),
    (Q.relanding_report, S.RELANDING_SQL),
    (Q.census_turnover_rates, S.CENSUS_TURNOVER_SQL),
    (Q.census_validation, S.CENSUS_VALIDATION_SQL),
    (Q.landing_completeness, S.LANDING_COMPLETENESS_SQL),
    (P.cell_flow_anomalies, S.CELL_FLOW_ANOMALIES_SQL),
    (P.stock_yoy_change, S.STOCK_YOY_SQL),
    (P.municipality_stock_series, S.MUNICIPALITY_SERIES_SQL),
    (P.top_municipalities_net, S.TOP_MUNICIPALITIES_SQL),
    (R.state_monthly_flows, S.STATE_MONTHLY_FLOWS_SQL),
    (Q.census_pay_by_cell, S.CENSUS_PAY_BY_CELL_SQL),
    (P.baseline_orphan_cells, S.BASELINE_ORPHANS_SQL),
    (R.top_occupations_by_hires, S.TOP_OCCUPATIONS_SQL),
    (E.grid_coverage, S.GRID_COVERAGE_SQL),
    (E.dropped_corrections, S.DROPPED_CORRECTIONS_SQL),
    (P.correction_impact, S.CORRECTION_IMPACT_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, request, which, job, sql):
    sf_dir = request.getfixturevalue(which)
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)
