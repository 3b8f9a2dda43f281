"""Column expressions shared by the operators; all are built-in Spark functions."""

from ledgerrisk.functions.columns import (
    EVENT_TIME_PATTERN,
    half_up_ticket,
    is_finite,
    keyed_uniform,
    parse_event_time,
    utc_weekend,
)

__all__ = ["EVENT_TIME_PATTERN", "half_up_ticket", "is_finite", "keyed_uniform", "parse_event_time", "utc_weekend"]
