"""Measures, durations, calendar attributes and storage-type checks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fixed rate that converts the voyage file's fees to euros.
EUR_RATE = Decimal("0.86")


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def convert_currency(c: Column | str, rate: Decimal = EUR_RATE) -> Column:
    """Exact decimal product; rounding happens once, on storage."""
    return col_(c) * F.lit(rate)


MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def micros_of_day(c: Column) -> Column:
    """Microseconds since midnight of a zone-less timestamp."""
    seconds = F.date_part(F.lit("SECOND"), c)
    return (F.hour(c).cast("bigint") * 3600 + F.minute(c) * 60) * 1_000_000 + (seconds * 1_000_000).cast("bigint")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from start to end of zone-less timestamps (wall clock)."""
    s, e = col_(start), col_(end)
    return F.datediff(F.to_date(e), F.to_date(s)).cast("bigint") * F.lit(MICROS_PER_DAY) + (
        micros_of_day(e) - micros_of_day(s)
    )


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """Whole hours from start to end, truncated toward zero; NULL-safe.

    Computed on the wall-clock values (calendar days plus time of day), so a
    zone-less timestamp gives the same answer whatever the session time zone.
    """
    micros = micros_between(start, end)
    whole = micros - micros % F.lit(MICROS_PER_HOUR)
    return (whole / F.lit(MICROS_PER_HOUR)).cast("bigint")


def duration_days_as_hours(start: Column | str, end: Column | str) -> Column:
    """Calendar days from start date to end date, times 24; negative allowed."""
    return F.datediff(col_(end), col_(start)) * F.lit(24)


def null_to_zero(c: Column | str) -> Column:
    return F.coalesce(col_(c), F.lit(0))


def semester(month: Column) -> Column:
    return F.when(month <= 6, F.lit(1)).otherwise(F.lit(2))


def calendar_attributes(date: Column | str) -> dict[str, Column]:
    """Day, month, year, quarter and semester of a date."""
    d = col_(date)
    return {
        "dia": F.dayofmonth(d),
        "mes": F.month(d),
        "ano": F.year(d),
        "trimestre": F.quarter(d),
        "semestre": semester(F.month(d)),
    }


def store_as(c: Column | str, dtype: T.DataType) -> Column:
    """Round half-up / cast to the storage type (raises on overflow under ANSI)."""
    return col_(c).cast(dtype)


def does_not_fit(c: Column | str, dtype: T.DataType) -> Column:
    """True where a present value overflows ``dtype`` after half-up rounding."""
    value = col_(c)
    return value.isNotNull() & value.try_cast(dtype).isNull()
