"""Numeric parsing of text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from talentlake.functions.text import strip_ws

# A plain decimal: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  Money text such as "120,000", "$95,000",
# "n/a" or "NaN" does not match.
PLAIN_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_number(c: Column | str) -> Column:
    """Text to double when, stripped of white space, it is a plain decimal; else NULL."""
    s = strip_ws(_col(c))
    return F.when(s.rlike(PLAIN_DECIMAL_RE), s.try_cast("double"))


def derive_salary(*cols: Column | str) -> Column:
    """First column that parses as a plain decimal, each tried as is and then
    with thousands commas removed."""
    tries = []
    for c in cols:
        tries.append(plain_number(c))
        tries.append(plain_number(F.regexp_replace(_col(c), ",", "")))
    return F.coalesce(*tries)
