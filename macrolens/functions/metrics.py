"""Keys and metrics of the marts, as Column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from macrolens.functions.text import _col

# Load time assumed for a side of the fact join that has none.
LOAD_TIME_FLOOR = dt.datetime(1900, 1, 1)
# Weights of the simple risk index: unemployment rate and CPI level / 100.
RISK_WEIGHT_UNEMPLOYMENT = 0.4
RISK_WEIGHT_CPI = 0.6


def surrogate_key(c: Column | str) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes of the text."""
    return F.md5(_col(c).cast("string"))


def latest_load_time(*cols: Column | str) -> Column:
    """The latest of the load times, a missing one read as 1900-01-01."""
    floor = F.lit(LOAD_TIME_FLOOR).cast("timestamp_ntz")
    return F.greatest(*[F.coalesce(_col(c), floor) for c in cols])


def round_half_away(x: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` places, half away from zero, on the
    scaled binary value (1.005 gives 1.0, as floating-point rounding does)."""
    scale = 10 ** digits
    return F.round(x * scale, 0) / scale


def percent_change(current: Column | str, previous: Column | str,
                   digits: int | None = 2) -> Column:
    """``(current - previous) / previous * 100`` when previous > 0, else NULL."""
    current, previous = _col(current), _col(previous)
    change = ((current - previous) / previous) * 100
    if digits is not None:
        change = round_half_away(change, digits)
    return F.when(previous.isNotNull() & (previous > 0), change)


def risk_index(unemployment: Column | str, cpi: Column | str) -> Column:
    """``unemployment * 0.4 + (cpi / 100) * 0.6`` with NULL read as 0."""
    return (F.coalesce(_col(unemployment), F.lit(0.0)) * RISK_WEIGHT_UNEMPLOYMENT
            + (F.coalesce(_col(cpi), F.lit(0.0)) / 100) * RISK_WEIGHT_CPI)
