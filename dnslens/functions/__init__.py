"""Column expressions shared by the operators; all built-in Spark functions."""

from dnslens.functions.names import clean_name, record_type_name, text_of, RECORD_TYPE_NAMES
from dnslens.functions.timecols import (
    as_timestamp, in_period, period_bounds, utc_day, utc_month, pct, safe_ratio,
)

__all__ = [
    "clean_name", "record_type_name", "text_of", "RECORD_TYPE_NAMES",
    "as_timestamp", "in_period", "period_bounds", "utc_day", "utc_month", "pct", "safe_ratio",
]
