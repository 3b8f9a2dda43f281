"""Scalar column expressions.

Everything here is a composition of built-in functions, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T' or one space, time, optional fraction,
# then 'Z', a +HH:MM / -HH:MM offset, or nothing (which means UTC).
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text) -> Column:
    """ISO-8601 text to a UTC timestamp; NULL for any other form or an impossible date.

    One regular expression admits exactly the accepted layout; Spark's
    native string-to-timestamp cast then does the strict calendar check
    (2026-02-30 or 24:00:00 give NULL) and applies the offset.  Text with no
    offset is read as UTC whatever the session's zone.
    """
    t = _col(text)
    zoned = F.when(t.rlike(r"(Z|[+-]\d{2}:\d{2})\z"), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(EVENT_TIME_PATTERN), zoned.try_cast("timestamp"))


def utc_weekend(ts) -> Column:
    """True on Saturday or Sunday (UTC session); false for a NULL time."""
    return F.coalesce(F.dayofweek(F.to_date(_col(ts))).isin(1, 7), F.lit(False))


def is_finite(x) -> Column:
    """Non-NULL, not NaN and not infinite."""
    c = _col(x)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def keyed_uniform(seed, purpose: str, key) -> Column:
    """A reproducible draw in [0, 1) for a key.

    The first 8 hex digits of md5('<seed>:<purpose>:<key>') read as an
    unsigned integer and divided by 2^32.  It depends only on the seed, the
    purpose and the key, never on row order or partitioning.
    """
    text = F.concat(F.lit(f"{seed}:{purpose}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def half_up_ticket(spend, count) -> Column:
    """spend / count rounded half-up to 2 decimals, exactly in integer cents; 0 when count is 0 or NULL.

    With c cents and n rows the result is floor((2c + n) / 2n) cents,
    computed with integer remainder arithmetic so no float rounding enters.
    """
    n = _col(count).cast("long")
    cents = F.round(_col(spend) * 100).cast("long")
    num = cents * 2 + n
    den = n * 2
    whole = ((num - F.pmod(num, den)) / den).cast("long")
    return F.when(n > 0, whole.cast("double") / 100.0).otherwise(F.lit(0.0))
