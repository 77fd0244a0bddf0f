"""Strict parsing of text cells into numbers and days.

Inputs are read with type inference off, so every measured value arrives as
text.  A cell counts as a number only when, trimmed of ASCII spaces, it is an
ASCII decimal literal with an optional sign, fraction and exponent.  Spark's own
cast is more lenient (it accepts ``1d``, ``1f`` and full-width digits in some
versions), so the shape is checked with a regular expression first and the cast
only runs on cells that pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Body of an ASCII decimal literal: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
NUMBER_BODY = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Java regex anchored at both ends; \z (not $) so a trailing newline fails.
NUMBER_PATTERN = "^" + NUMBER_BODY + r"\z"

# A day written as four-digit year, month and day of one or two digits.
SLASH_DATE_PATTERN = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: Column | str) -> Column:
    """True when the cell is a number, false otherwise (never null)."""
    t = F.trim(_col(c))
    return F.coalesce(t.rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(c: Column | str) -> Column:
    """The cell as a double when it is a number, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))


def is_bad_cell(c: Column | str) -> Column:
    """True when the cell holds text that is not a number.

    Null and empty cells are missing values, not bad ones.
    """
    col = _col(c)
    return F.coalesce(
        col.isNotNull() & (col != F.lit("")) & ~is_number(col), F.lit(False)
    )


def parse_slash_date(c: Column | str) -> Column:
    """The cell as a date when it reads ``yyyy/M/d`` and names a real day, else null."""
    col = _col(c)
    return F.when(col.rlike(SLASH_DATE_PATTERN), F.try_to_date(col, "yyyy/M/d"))


def finite_or_null(c: Column | str) -> Column:
    """NaN and infinities become null, so JSON output stays valid."""
    col = _col(c)
    return F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)
