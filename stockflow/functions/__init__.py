"""Column expressions used by the employment jobs (all JVM-side built-ins)."""

from stockflow.functions.codes import (
    ADMITTED,
    SEPARATED,
    census_education,
    census_municipality,
    census_race,
    census_sex,
    code_int,
    label_movement,
    parse_wage,
    period_code,
    repair_text,
    split_period,
)
from stockflow.functions.dates import (
    default_window,
    feed_url,
    month_series,
    report_file_name,
)

__all__ = [
    "ADMITTED",
    "SEPARATED",
    "census_education",
    "census_municipality",
    "census_race",
    "census_sex",
    "code_int",
    "default_window",
    "feed_url",
    "label_movement",
    "month_series",
    "parse_wage",
    "period_code",
    "repair_text",
    "report_file_name",
    "split_period",
]
