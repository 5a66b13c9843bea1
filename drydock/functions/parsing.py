"""Strict text-to-value parsing as column expressions.

Each parser returns NULL where the text does not parse, so a job can first
*find* the failures (a filter, one small action) and stop before writing,
instead of raising inside a task on a row that a later join would have
skipped.  Inputs are the text the files held; a missing field is ''.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters removed by "strip blanks": the Unicode white-space set, the same
# characters Python's str.strip() removes (tab, newline, vertical tab, form
# feed, carriage return, file/group/record/unit separators, space, next line,
# no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic
# space).
BLANKS = "".join(map(chr, (
    *range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)))

INTEGER_PATTERN = "^[+-]?[0-9]+$"
DECIMAL_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
DATE_DMY_PATTERN = "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def as_text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def strip_blanks(c: Column | str) -> Column:
    """Remove white space (tabs and no-break spaces too) at both ends."""
    return F.btrim(as_text(c), F.lit(BLANKS))


def parse_int(c: Column | str, dtype: T.DataType = T.LongType()) -> Column:
    """Integer with optional sign and surrounding blanks; '12.0' and '' fail."""
    s = strip_blanks(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast(dtype))


def parse_decimal(c: Column | str, precision: int = 20, scale: int = 6) -> Column:
    """Decimal with a comma or dot mark and optional exponent, kept exact.

    '1,234' is 1.234 and '1e3' is 1000; '1.234,56', '' and words fail.
    """
    s = F.translate(strip_blanks(c), ",", ".")
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast(T.DecimalType(precision, scale)))


def parse_date_dmy(c: Column | str) -> Column:
    """day/month/four-digit year, leading zeros optional; the date must exist."""
    s = as_text(c)
    return F.when(s.rlike(DATE_DMY_PATTERN), F.try_to_date(s, "d/M/yyyy"))
