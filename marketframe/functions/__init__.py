"""Column-level helpers shared by the operators."""

from marketframe.functions.columns import (
    as_of_column,
    day_start,
    ieee_gt,
    is_missing,
    parse_period,
    pct_change,
    resolve_as_of,
    trailing_cutoff,
    utc_day,
)

__all__ = [
    "as_of_column",
    "day_start",
    "ieee_gt",
    "is_missing",
    "parse_period",
    "pct_change",
    "resolve_as_of",
    "trailing_cutoff",
    "utc_day",
]
