"""Date and year rules of the staging models, as Column expressions.

Two flavours exist for every parse: a *safe* one that gives NULL on text it
cannot read, and a *strict* one that fails the job, which is how the staged
indicator tables refuse to publish a record date they could not read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from macrolens.functions.text import _col

# ISO date with an optional time of day: the only shape read as a timestamp.
ISO_TIMESTAMP_PATTERN = (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
                         r"( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z")
# A period that is a plain four-digit year.
YEAR_PATTERN = r"\A[0-9]{4}\z"
# Month/day/year on a 12-hour clock, as the CPI export writes it.
US_12H_FORMAT = "M/d/yyyy h:mm:ss a"
# Month/day/year on a 24-hour clock: the unemployment rule reads only the
# first 19 characters, so an AM/PM marker is cut off.
US_24H_FORMAT = "M/d/yyyy H:mm:ss"


def _fail(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(value, F.lit("NULL"))))


def parse_timestamp_safe(c: Column | str) -> Column:
    """``yyyy-MM-dd`` with an optional `` HH:mm:ss``, else NULL.

    Invalid calendar dates (``2020-02-30``) are NULL as well.
    """
    c = _col(c).cast("string")
    return F.when(c.rlike(ISO_TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def parse_timestamp_strict(c: Column | str) -> Column:
    """As :func:`parse_timestamp_safe`, but unreadable text fails the job.

    NULL stays NULL.
    """
    c = _col(c).cast("string")
    return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.coalesce(parse_timestamp_safe(c),
                   _fail("unreadable timestamp: ", c).cast("timestamp_ntz")))


def _parse_with_format(c: Column, fmt: str, strict: bool) -> Column:
    # Read without a time zone, or the session's clock changes would move times;
    # the guard keeps unreadable text from failing the job.
    parsed = F.when(F.try_to_timestamp(c, F.lit(fmt)).isNotNull(),
                    F.to_timestamp_ntz(c, F.lit(fmt)))
    if not strict:
        return parsed
    return F.coalesce(parsed, _fail(f"date does not match {fmt}: ", c)
                      .cast("timestamp_ntz"))


def parse_timestamp_12h(c: Column | str, strict: bool = True) -> Column:
    """CPI record date.

    Text with a slash is month/day/year with a 12-hour clock and AM/PM;
    anything else is read as an ISO timestamp.  With ``strict`` an unreadable
    non-NULL date fails the job; otherwise it becomes NULL.
    """
    c = _col(c).cast("string")
    slash = _parse_with_format(c, US_12H_FORMAT, strict)
    other = parse_timestamp_strict(c) if strict else parse_timestamp_safe(c)
    return F.when(c.contains("/"), slash).otherwise(other)


def parse_timestamp_24h(c: Column | str, strict: bool = True) -> Column:
    """Unemployment record date.

    Text with a slash: its first 19 characters, trailing spaces removed, read
    as month/day/year on a 24-hour clock, so ``12:00:00 AM`` is noon and
    ``01:00:00 PM`` is 01:00.  With ``strict`` such text that does not read
    fails the job.  Any other text is read safely as an ISO timestamp.
    """
    c = _col(c).cast("string")
    cut = F.rtrim(F.left(c, F.lit(19)))
    return F.when(c.contains("/"), _parse_with_format(cut, US_24H_FORMAT, strict)) \
        .otherwise(parse_timestamp_safe(c))


def year_from_approval(raw_date: Column | str, approval_date: Column | str) -> Column:
    """Approval year: the third '/' field of a slash date, else the parsed year."""
    raw_date = _col(raw_date).cast("string")
    return F.when(raw_date.contains("/"), F.split_part(raw_date, F.lit("/"), F.lit(3))) \
        .otherwise(F.year(_col(approval_date)).cast("string"))


def year_from_period_digits(period: Column | str, date: Column | str) -> Column:
    """CPI year: a four-digit period; else the third '/' field of the date;
    else every digit of the period joined (``2021-Q1`` gives ``20211``)."""
    period, date = _col(period).cast("string"), _col(date).cast("string")
    return (F.when(period.rlike(YEAR_PATTERN), period)
            .when(date.contains("/"), F.split_part(date, F.lit("/"), F.lit(3)))
            .otherwise(F.regexp_replace(period, "[^0-9]", "")))


def year_from_period_first(period: Column | str, date: Column | str) -> Column:
    """Unemployment year: a four-digit period; else the third '/' field of the
    date; else the first run of four digits in the period, or ''."""
    period, date = _col(period).cast("string"), _col(date).cast("string")
    return (F.when(period.rlike(YEAR_PATTERN), period)
            .when(date.contains("/"), F.split_part(date, F.lit("/"), F.lit(3)))
            .otherwise(F.regexp_extract(period, "([0-9]{4})", 1)))
