"""Column expressions used by the jobs."""

from wayfarer.functions.columns import (
    in_period,
    nan_to_null,
    parse_date,
    parse_number,
    rate,
    ratio,
    scale,
    strip_prefix,
    to_local_time,
    ts_literal,
)

__all__ = [
    "in_period", "nan_to_null", "parse_date", "parse_number", "rate", "ratio", "scale",
    "strip_prefix", "to_local_time", "ts_literal",
]
