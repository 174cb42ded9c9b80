"""Scalar column expressions. All are JVM-side built-ins, so they stay in whole-stage codegen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The form of a decimal number, without thousands separators.
DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Date layouts accepted in month-end columns, tried in this order.
DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "yyyy-MM-dd HH:mm:ss")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL. Spark orders NaN above every number, so ``x > 0`` would keep it."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def parse_number(c: str | Column) -> Column:
    """Decimal text with thousands separators to double: every comma removed; anything else is NULL.

    The text's form is checked first: a cast alone also takes ``12d``, ``12f``, ``NaN`` and ``Infinity``.
    """
    digits = F.replace(_col(c), F.lit(","), F.lit(""))
    return F.when(digits.rlike(DECIMAL), digits.try_cast("double"))


def parse_date(c: str | Column, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """First of ``formats`` that parses the whole text, spaces included, as a date; NULL if none does."""
    c = _col(c)
    return F.to_date(F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in formats]))


def strip_prefix(c: str | Column, width: int, as_int: bool = True) -> Column:
    """Drop the first ``width`` characters; optionally parse the rest as an integer."""
    rest = F.substring(_col(c), width + 1, 1 << 30)
    if not as_int:
        return rest
    return F.trim(rest).try_cast("int")


def rate(events: str | Column, exposure: str | Column, per: float = 1_000_000.0) -> Column:
    """``events / exposure * per``; NULL when the exposure is zero or missing."""
    return F.try_divide(_col(events), _col(exposure)) * F.lit(per)


def ratio(num: str | Column, den: str | Column) -> Column:
    """Fractional division of two counts as a double; NULL when the denominator is zero."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def scale(c: str | Column, unit: float = 1_000_000.0) -> Column:
    """Express a measure in units of ``unit`` (millions by default)."""
    return _col(c) / F.lit(unit)


def to_local_time(ts: str | Column, zone: str | Column) -> Column:
    """Wall-clock time in ``zone`` of a UTC ``timestamp_ntz``.

    ``zone`` may be a region id with daylight-saving rules (``America/Chicago``) or a fixed
    offset (``-05:00``); NULL zone or time gives NULL.
    """
    return F.convert_timezone(F.lit("UTC"), _col(zone), _col(ts))


def in_period(c: str | Column, start: str | dt.datetime, end: str | dt.datetime, closed: str = "both") -> Column:
    """Time range test. ``closed="both"`` is ``start <= c <= end``; ``"left"`` is ``start <= c < end``."""
    c = _col(c)
    lo = ts_literal(start)
    hi = ts_literal(end)
    if closed == "both":
        return (c >= lo) & (c <= hi)
    if closed == "left":
        return (c >= lo) & (c < hi)
    raise ValueError(f"closed must be 'both' or 'left', not {closed!r}")


def ts_literal(v: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, so comparisons with stored times need no cast and push down."""
    if isinstance(v, dt.datetime):
        v = v.isoformat(sep=" ")
    return F.lit(str(v)).cast("timestamp_ntz")
