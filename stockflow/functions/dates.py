"""Month arithmetic, file addresses and report names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.params import Params

# Publisher's file-name prefix of each feed: on-time movements, late
# filings, cancellations.
FEED_PREFIX = {"mov": "CAGEDMOV", "fora": "CAGEDFOR", "exc": "CAGEDEXC"}
#: The publisher's folder of monthly archives.
BASE_ADDRESS = "ftp://ftp.mtps.gov.br/pdet/microdados/NOVO%20CAGED"
FEEDS = ("mov", "fora", "exc")


def default_window(as_of: dt.date) -> Params:
    """First and last file month and census year of a run on ``as_of``."""
    return Params.from_as_of(as_of)


def month_series(start: str, end: str) -> Column:
    """Array of the first days of each month from ``start`` to ``end``
    (``yyyy-MM``, both included).  Reversed bounds raise an error."""
    return F.sequence(
        F.to_date(F.lit(start), "yyyy-MM"),
        F.to_date(F.lit(end), "yyyy-MM"),
        F.expr("INTERVAL 1 MONTH"),
    )


def feed_url(feed: Column, year: Column, month2: Column, base: str) -> Column:
    """``<base>/<yyyy>/<yyyyMM>/<prefix><yyyyMM>.7z``; NULL for an unknown feed.

    ``base`` is concatenated as a literal, so it may hold ``%20``.
    """
    prefix = F.try_element_at(
        F.create_map(*[x for k, v in FEED_PREFIX.items() for x in (F.lit(k), F.lit(v))]),
        feed,
    )
    ym = F.concat(year.cast("string"), month2)
    return F.concat(F.lit(base.rstrip("/")), F.lit("/"), year.cast("string"), F.lit("/"),
                    ym, F.lit("/"), prefix, ym, F.lit(".7z"))


def report_file_name(first_year: int, as_of: dt.date, year: int | None = None,
                     stem: str = "NOVOCAGED_Estoque", ext: str = "xlsx") -> str:
    """Report name: ``<stem>_<first>_a_<first+3>_acesso_<dd-mm-yy>[_<year>].<ext>``.

    The optional ``year`` suffix names one per-year file of a split export.
    """
    name = f"{stem}_{first_year}_a_{first_year + 3}_acesso_{as_of.strftime('%d-%m-%y')}"
    if year is not None:
        name += f"_{year}"
    return f"{name}.{ext}"
