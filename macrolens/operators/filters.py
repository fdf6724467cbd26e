"""Named row filters and the select-rename-cast projection used by staging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrolens.functions.text import normalize_key, parse_decimal_comma, trim_spaces


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project_rename_cast(df: DataFrame, spec: list[tuple[str, str, str | None]]) -> DataFrame:
    """Select, rename and type columns: ``spec`` is (source, target, type or None)."""
    return df.select(*[(F.col(src).cast(ty) if ty else F.col(src)).alias(dst)
                       for src, dst, ty in spec])


def is_numeric_text(c: Column | str) -> Column:
    """The text reads as a number once every comma is a decimal point."""
    return parse_decimal_comma(c).isNotNull()


def not_sentinel(c: Column | str, tokens: list[str]) -> Column:
    """The normalised text is none of the placeholder tokens; NULL fails too."""
    return normalize_key(c).isNotNull() & ~normalize_key(c).isin(tokens)


def required(not_null: list[str], not_blank: list[str] = ()) -> Column:
    """Columns present, and the ``not_blank`` ones non-empty once trimmed."""
    cond = F.lit(True)
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    for c in not_blank:
        cond = cond & (trim_spaces(c) != "")
    return cond


def four_characters(c: Column | str) -> Column:
    """A non-NULL text of exactly four characters, untrimmed."""
    return _col(c).isNotNull() & (F.length(_col(c)) == 4)


def valid_observation(year: Column | str, value: Column | str) -> Column:
    """The year reads as an integer of four characters once trimmed and the
    value is present."""
    year = _col(year)
    return (year.try_cast("int").isNotNull() & (F.length(trim_spaces(year)) == 4)
            & _col(value).isNotNull())


def recent_years(year: Column | str, as_of=None, years: int = 10) -> Column:
    """The year (as an integer) is at least ``year(as_of) - years``; no upper
    bound.  ``as_of`` defaults to today."""
    ref = F.year(F.lit(as_of).cast("date")) if as_of is not None else F.year(F.current_date())
    return _col(year).try_cast("int") >= ref - years
