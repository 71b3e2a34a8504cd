"""Column expressions shared by the jobs; all are built-in Spark functions (JVM side)."""

from tickwise.functions.scalar import (
    closed_day,
    days_between,
    direction,
    nan_to_null,
    percent_text,
    ratio,
    round_half_up,
    trading_days_between,
)

__all__ = [
    "closed_day", "days_between", "direction", "nan_to_null", "percent_text",
    "ratio", "round_half_up", "trading_days_between",
]
