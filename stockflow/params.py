"""Run parameters of the employment pipeline.

Every job takes its window, state and census year from a :class:`Params`
value instead of reading the clock, so a run is reproducible.  The defaults
describe a run on 2026-08-20: files published from January 2024 to June 2026,
state 33 (Rio de Janeiro), census year 2023.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic that clamps to the last day of the month."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (nxt - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last_day))


@dataclass(frozen=True)
class Params:
    """Window, scope and census year of one pipeline run.

    ``first_month`` and ``last_month`` bound the publication month of the
    landed files (``yyyyMM``, both included).  ``state`` is the two-digit
    code of the movement feeds and ``census_state`` the abbreviation the
    census uses for the same state.
    """

    first_month: int = 202401
    last_month: int = 202606
    state: int = 33
    census_state: str = "RJ"
    census_year: int = 2023
    as_of: dt.date = dt.date(2026, 8, 20)

    @staticmethod
    def from_as_of(as_of: dt.date, state: int = 33, census_state: str = "RJ") -> "Params":
        """Default window of a run on ``as_of``.

        Files run from January of the year two years back to the month two
        months before ``as_of``; the census year is three years back.
        """
        end = add_months(as_of, -2)
        return Params(
            first_month=(as_of.year - 2) * 100 + 1,
            last_month=end.year * 100 + end.month,
            state=state,
            census_state=census_state,
            census_year=as_of.year - 3,
            as_of=as_of,
        )

    def with_(self, **changes) -> "Params":
        return replace(self, **changes)

    @property
    def first_report_year(self) -> int:
        return self.census_year


DEFAULT = Params.from_as_of(dt.date(2026, 8, 20))
