"""Column expressions: event weights, seeded hashing and time conversions.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Interest weight of each known click-log event (exact, case-sensitive text).
EVENT_WEIGHTS = {"view": 1.0, "addtocart": 2.0, "transaction": 3.0}

MS_PER_DAY = 86_400_000
_MANTISSA = (1 << 53) - 1


def known_event(event: Column | str = "event", weights: dict[str, float] | None = None) -> Column:
    """True when the event text is exactly one of the weighted events."""
    w = weights or EVENT_WEIGHTS
    return F.col(event).isin(*w) if isinstance(event, str) else event.isin(*w)


def event_weight(event: Column | str = "event", weights: dict[str, float] | None = None) -> Column:
    """The weight of a known event, NULL for any other text."""
    w = weights or EVENT_WEIGHTS
    col = F.col(event) if isinstance(event, str) else event
    expr = None
    for name, value in w.items():
        expr = (F.when(col == name, F.lit(float(value))) if expr is None
                else expr.when(col == name, F.lit(float(value))))
    return expr


def seeded_hash(seed: int, salt: str, *cols: Column | str) -> Column:
    """A 64-bit hash of the columns, keyed by a seed and a per-use salt."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(c) if isinstance(c, str) else c
                                                      for c in cols])


def seeded_uniform(seed: int, salt: str, *cols: Column | str) -> Column:
    """A reproducible draw in [0, 1) from the seeded hash of the columns."""
    bits = F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(c) if isinstance(c, str) else c
                                                     for c in cols]).bitwiseAND(F.lit(_MANTISSA))
    return bits.cast("double") / F.lit(float(1 << 53))


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp with millisecond precision."""
    return F.timestamp_millis(F.col(ms) if isinstance(ms, str) else ms)


def epoch_ms_to_date(ms: Column | str) -> Column:
    """The UTC calendar date of epoch milliseconds, independent of the session zone."""
    col = F.col(ms) if isinstance(ms, str) else ms
    return F.date_from_unix_date(F.floor(col / F.lit(MS_PER_DAY)).cast("int"))


def week_start(date: Column | str) -> Column:
    """The Monday that starts the ISO week of a date."""
    col = F.col(date) if isinstance(date, str) else date
    return F.date_sub(col, (F.dayofweek(col) + F.lit(5)) % F.lit(7))
