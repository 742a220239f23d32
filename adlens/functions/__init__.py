"""Column expressions shared by the operators: UTC day ranges, context text,
JSON fields, whole-second differences and rounding.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from adlens.functions.columns import (
    day_range_filter,
    epoch_seconds,
    is_json,
    json_int,
    json_text,
    minute_text,
    null_text,
    rounded_mean,
    safe_ratio,
    utc_date,
)

__all__ = [
    "day_range_filter",
    "epoch_seconds",
    "is_json",
    "json_int",
    "json_text",
    "minute_text",
    "null_text",
    "rounded_mean",
    "safe_ratio",
    "utc_date",
]
