"""From click events to weighted interactions, and rating transforms.

An interaction table has the columns ``log_offset`` (the event's identity and
its position in the log), ``user_id``, ``item_id`` and ``rating``. It is a
bag: repeated user-item pairs from different events are all kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import EVENT_WEIGHTS, event_weight, known_event

INTERACTION_COLUMNS = ["log_offset", "user_id", "item_id", "rating"]


def weight_events(events: DataFrame, weights: dict[str, float] | None = None,
                  user_col: str = "visitorid", item_col: str = "itemid",
                  event_col: str = "event", extra: list[str] | None = None) -> DataFrame:
    """Map known events to ratings and rename to the interaction columns.

    Only the exact texts of ``weights`` are known (``view`` 1.0, ``addtocart``
    2.0, ``transaction`` 3.0 by default); other events and NULL are dropped.
    NULL ids are kept. ``extra`` columns are carried along unchanged.
    """
    w = weights or EVENT_WEIGHTS
    return (events.where(known_event(event_col, w))
                  .select("log_offset",
                          F.col(user_col).alias("user_id"),
                          F.col(item_col).alias("item_id"),
                          event_weight(event_col, w).alias("rating"),
                          *(extra or [])))


def minmax_rating(df: DataFrame, rating_col: str = "rating") -> DataFrame:
    """Scale ratings to [0, 1] by the table's own minimum and maximum.

    NULL ratings are skipped by the extremes and stay NULL; a zero span gives
    0.0 everywhere. The two extremes are one global aggregate (one row), so
    they are attached as literals rather than joined.
    """
    ext = df.agg(F.min(rating_col).alias("lo"), F.max(rating_col).alias("hi")).first()
    lo, hi = ext["lo"], ext["hi"]
    if lo is None:
        return df.withColumn(rating_col, F.col(rating_col).cast("double"))
    span = float(hi) - float(lo)
    r = F.col(rating_col).cast("double")
    if span == 0.0:
        scaled = F.when(r.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
    else:
        scaled = (r - F.lit(float(lo))) / F.lit(span)
    return df.withColumn(rating_col, scaled)


def binarize_rating(df: DataFrame, threshold: float = 3.5, rating_col: str = "rating") -> DataFrame:
    """1.0 where ``rating >= threshold``, else 0.0; NULL and NaN give 0.0.

    The default 3.5 lies above the largest event weight, so it turns every
    weighted event into 0.0; pass the threshold that suits the weights.
    """
    r = F.col(rating_col).cast("double")
    hit = r.isNotNull() & ~F.isnan(r) & (r >= F.lit(float(threshold)))
    return df.withColumn(rating_col, F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0)))
