"""Text normalisation and number parsing as Column expressions.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (category Zs) stripped from the ends of keys:
# U+0020, U+00A0, U+1680, U+2000..U+200A, U+202F, U+205F, U+3000.  Tabs and
# line breaks are not spaces and are kept.
UNICODE_SPACES = ("\u0020\u00a0\u1680"
                  + "".join(chr(c) for c in range(0x2000, 0x200B))
                  + "\u202f\u205f\u3000")

# A decimal number as the feeds write it: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.  Surrounding
# ASCII spaces are allowed, as in a SQL cast; NaN, Infinity, hex and
# type-suffixed literals are not numbers here.
DOUBLE_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip Unicode space separators from both ends."""
    return F.btrim(_col(c).cast("string"), F.lit(UNICODE_SPACES))


def normalize_key(c: Column | str) -> Column:
    """Cast to text, trim Unicode spaces and upper-case: every join key."""
    return F.upper(trim_spaces(c))


def parse_double(c: Column | str) -> Column:
    """The text as a double when it is a plain decimal number, else NULL."""
    c = _col(c).cast("string")
    return F.when(c.rlike(DOUBLE_PATTERN), c.try_cast("double"))


def parse_decimal_comma(c: Column | str) -> Column:
    """Every comma read as a decimal point, then :func:`parse_double`.

    ``1,234`` is 1.234 and ``1,234.56`` is not a number.
    """
    return parse_double(F.translate(_col(c).cast("string"), ",", "."))


def parse_decimal_spaced(c: Column | str) -> Column:
    """As :func:`parse_decimal_comma`, after removing every ASCII space."""
    return parse_double(F.translate(_col(c).cast("string"), ", ", "."))
