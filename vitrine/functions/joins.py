"""Equi-joins of a large, possibly skewed row table with a keyed lookup table.

When the lookup table is known to be small it is broadcast. Otherwise keys
holding at least ``rows / max_broadcast_keys`` rows are "hot": there are at
most ``max_broadcast_keys`` of them, so they and their lookup rows are
broadcast and their rows never shuffle; the other keys each hold a bounded
share of the rows and take an ordinary shuffled join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_KEYS = 500_000


def lookup_join(rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner",
                lookup_rows: int | None = None, n_rows: int | None = None,
                max_broadcast_keys: int = DEFAULT_MAX_BROADCAST_KEYS) -> DataFrame:
    """``rows`` joined with ``lookup`` (at most one row per ``key``) on ``key``.

    ``how`` is ``inner`` or ``left``. ``lookup_rows`` is the lookup table's
    row count when known; it decides whether the whole table is broadcast.
    """
    if lookup_rows is None:
        lookup_rows = lookup.count()
    cols = rows.columns + [c for c in lookup.columns if c not in rows.columns]
    if lookup_rows <= max_broadcast_keys:
        return rows.join(F.broadcast(lookup), key, how).select(*cols)
    if n_rows is None:
        n_rows = rows.count()
    threshold = max(1, math.ceil(n_rows / max_broadcast_keys))
    hot = (rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_deg"))
               .where(F.col("_deg") >= threshold).select(key))
    hot_keys = F.broadcast(hot)
    hot_lookup = F.broadcast(lookup.join(hot_keys, key, "left_semi"))
    hot_part = rows.join(hot_keys, key, "left_semi").join(hot_lookup, key, how)
    cold_part = rows.join(hot_keys, key, "left_anti").join(lookup, key, how)
    return hot_part.unionByName(cold_part).select(*cols)
