"""Text parsing helpers that never raise on dirty input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, and an
# optional exponent.  Words such as "n/a", "NaN" or "inf" do not qualify.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (blanks, tabs, newlines)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def is_decimal_text(col: Column) -> Column:
    """True when ``col`` (already stripped) is a plain decimal number."""
    return F.coalesce(col.rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal(col: Column, dtype: str = "decimal(38,12)") -> Column:
    """Stripped decimal text as an exact decimal; null for anything that is not a number.

    A decimal cast accepts exactly the plain decimal numbers of
    ``DECIMAL_PATTERN`` (words such as ``NaN``, ``inf`` or ``n/a`` fail), and
    is much cheaper than a regular expression on a hot column.
    """
    return strip_ws(col).try_cast(dtype)


def parse_double(col: Column) -> Column:
    """Stripped decimal text as a double; null for anything that is not a number.

    The decimal cast decides what is a number (a double cast would also take
    ``NaN`` or ``1.5d``); the double is then read from the text directly.
    """
    stripped = strip_ws(col)
    return F.when(stripped.try_cast("decimal(38,6)").isNotNull(), stripped.try_cast("double"))


def first_field(col: Column, sep: str = ",") -> Column:
    """Text before the first ``sep`` (the whole text when there is none)."""
    return F.substring_index(col, sep, 1)


def parse_int_text(col: Column) -> Column:
    """Whole-number value of a text such as ``50`` or ``50.0``; null when unparseable."""
    return parse_decimal(col, "decimal(38,6)").try_cast("int")


def truthy_flag(col: Column) -> Column:
    """1 when the text is ``true``, ``True`` or ``1``; 0 for anything else, null included."""
    return F.when(col.isin("true", "True", "1"), F.lit(1)).otherwise(F.lit(0))
