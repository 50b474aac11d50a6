"""Instants, ages and calendar dates.

Ages are kept as whole tenths of a day in a ``long`` so that rounding is exact
integer arithmetic, and only turned into ``decimal(12,1)`` at the edge.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_TENTH_DAY = MICROS_PER_DAY // 10
ONE_PLACE = "decimal(12,1)"


def instant(c: Column | str) -> Column:
    """ISO 8601 text (offsets and fractions honoured) or a timestamp, as a timestamp."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("timestamp")


def as_of_column(as_of: str | _dt.datetime | Column | None) -> Column:
    """The clock used for ages: a fixed instant, or the query's current time."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, _dt.datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=_dt.timezone.utc)
        as_of = as_of.isoformat()
    return F.lit(as_of).cast("timestamp")


def floor_div(num: Column, den: Column | int) -> Column:
    """Integer division of non-negative longs, with no floating-point rounding."""
    den = F.lit(den) if isinstance(den, int) else den
    return F.call_function("div", num, den)


def round_div_half_away(num: Column, den: Column | int) -> Column:
    """``round(num / den)`` for longs, halves away from zero, exactly."""
    den = F.lit(den) if isinstance(den, int) else den
    return F.signum(num).cast("long") * floor_div(F.abs(num) * 2 + den, den * 2)


def age_tenths(start: Column, end: Column) -> Column:
    """Elapsed time from ``start`` to ``end`` in tenths of a day, halves away from zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.signum(micros).cast("long") * floor_div(
        F.abs(micros) + MICROS_PER_TENTH_DAY // 2, MICROS_PER_TENTH_DAY
    )


def tenths_to_days(tenths: Column) -> Column:
    """Whole tenths of a day as a one-place decimal."""
    return (tenths.cast("decimal(18,0)") / F.lit(10)).cast(ONE_PLACE)


def days_to_tenths(days: Column) -> Column:
    """A one-place decimal back to whole tenths."""
    return (days * 10).cast("long")


def mean_tenths(total: Column, n: Column) -> Column:
    """Mean of ``n`` tenth values summing to ``total``, rounded to a tenth; null when ``n`` is 0."""
    return F.when(n > 0, round_div_half_away(total, n))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    secs = F.unix_seconds(ts)
    return F.date_from_unix_date(
        F.call_function("div", secs - F.pmod(secs, F.lit(86400)), F.lit(86400)).cast("int")
    )
