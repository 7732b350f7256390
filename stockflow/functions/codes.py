"""Typing and recoding of raw movement and census fields.

Movement files arrive as text.  Every field is trimmed; codes become
integers when the text is an integer, otherwise NULL.  These helpers are
plain column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Movement labels, as the published panels spell them.
ADMITTED = "Admitido"
SEPARATED = "Demitido"

_INT_TEXT = r"^-?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_int(c) -> Column:
    """Trimmed text as an integer; anything that is not an integer is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_INT_TEXT), t.try_cast("int"))


def period_code(c) -> Column:
    """``yyyyMM`` period: the trimmed text when it is exactly six digits."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[0-9]{6}$"), t.cast("int"))


def parse_wage(c) -> Column:
    """Fixed wage in Brazilian spelling to ``decimal(18,2)``.

    Every ``.`` and ``,`` is deleted, the rest is read as a whole number of
    cents.  So ``2.345,67`` and ``2345,67`` give 2345.67, while ``1500`` gives
    15.00.  Junk, empty text and numbers too large for ``decimal(18,2)`` give
    NULL.
    """
    digits = F.regexp_replace(F.trim(_col(c)), r"[.,]", "")
    return F.when(
        digits.rlike(r"^[0-9]{1,18}$"),
        (digits.cast("decimal(18,0)") / F.lit(100)).cast("decimal(18,2)"),
    )


def label_movement(net) -> Column:
    """``Admitido`` for +1, ``Demitido`` for any other number, NULL for NULL."""
    n = _col(net)
    return F.when(n == 1, F.lit(ADMITTED)).when(n.isNotNull(), F.lit(SEPARATED))


def split_period(period) -> tuple[Column, Column]:
    """Year and month of a ``yyyyMM`` integer (NULL stays NULL)."""
    p = _col(period)
    return (F.floor(p / 100).cast("int"), (p % 100).cast("int"))


# Census codes to the feeds' codes.  Sex: census 1 (male), 2 (female),
# -1 (unknown) become feed codes 1, 3 and 9.
SEX_CENSUS_TO_FEED = {"1": 1, "2": 3, "-1": 9}
# Race: census 1, 2, 4, 6, 8, 9, -1 become feed codes 5, 1, 2, 4, 3, 9, 6.
RACE_CENSUS_TO_FEED = {"1": 5, "2": 1, "4": 2, "6": 4, "8": 3, "9": 9, "-1": 6}
# Education: census -1 (unknown) becomes feed code 99; other codes are equal.
EDUCATION_UNKNOWN_CENSUS = -1
EDUCATION_UNKNOWN_FEED = 99


def _map_lookup(mapping: dict, c) -> Column:
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, _col(c))


def census_sex(c) -> Column:
    """Census sex text to the feed code (exact text match, else NULL)."""
    return _map_lookup(SEX_CENSUS_TO_FEED, c).cast("int")


def census_race(c) -> Column:
    """Census race text to the feed code (exact text match, else NULL)."""
    return _map_lookup(RACE_CENSUS_TO_FEED, c).cast("int")


def census_education(c) -> Column:
    """Census education as an integer, with -1 (unknown) mapped to 99."""
    e = code_int(c)
    return F.when(e == EDUCATION_UNKNOWN_CENSUS, F.lit(EDUCATION_UNKNOWN_FEED)).otherwise(e)


def census_municipality(c) -> Column:
    """First six characters of the census code as an integer, else NULL."""
    return code_int(F.substring(_col(c), 1, 6))


# Two replacement characters followed by "gua": the broken "Água" spelling.
BROKEN_AGUA = "��gua"
FIXED_AGUA = "Água"


def repair_text(c) -> Column:
    """Replace every broken ``��gua`` with ``Água``."""
    return F.replace(_col(c), F.lit(BROKEN_AGUA), F.lit(FIXED_AGUA))
