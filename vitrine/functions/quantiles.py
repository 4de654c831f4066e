"""Exact, interpolated percentiles that scale past one aggregation buffer.

Spark's exact ``percentile`` keeps a count per distinct value in one buffer,
which is fine for a bounded number of values but not for a column of a
100 TB table. Above ``small_limit`` values the wanted order statistics are
bracketed with ``approxQuantile`` (rank error ``eps``), the rows below each
bracket are counted, and the search continues inside the bracket only, which
holds a few ``eps`` of the rows. A few passes bring the bracket under the
limit, where it is ranked exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SMALL_LIMIT = 1_000_000
_EPS = 1e-3


def _small_order_stats(values: DataFrame, ranks: list[int]) -> dict[int, float]:
    w = Window.orderBy("v")
    rows = (values.select("v", (F.row_number().over(w) - F.lit(1)).alias("r"))
                  .where(F.col("r").isin(*ranks)).collect())
    return {int(r["r"]): r["v"] for r in rows}


def order_statistics(values: DataFrame, ranks: list[int], n: int,
                     small_limit: int = DEFAULT_SMALL_LIMIT) -> dict[int, float]:
    """Values at 0-based ``ranks`` of the single non-NULL column ``v`` of ``n`` rows."""
    ranks = sorted(set(ranks))
    if n <= small_limit:
        return _small_order_stats(values, ranks)
    eps = _EPS
    probs = []
    for r in ranks:
        q = r / n
        probs.extend([max(0.0, q - 3 * eps), min(1.0, q + 3 * eps)])
    bounds = values.approxQuantile("v", probs, eps)
    brackets = []
    for i, r in enumerate(ranks):
        lo = None if probs[2 * i] <= 0.0 else bounds[2 * i]
        hi = None if probs[2 * i + 1] >= 1.0 else bounds[2 * i + 1]
        brackets.append((r, lo, hi))
    aggs = []
    for i, (_, lo, hi) in enumerate(brackets):
        below = F.lit(False) if lo is None else F.col("v") < F.lit(lo)
        inside = F.lit(True)
        if lo is not None:
            inside = inside & (F.col("v") >= F.lit(lo))
        if hi is not None:
            inside = inside & (F.col("v") <= F.lit(hi))
        aggs += [F.count_if(below).alias(f"b{i}"), F.count_if(inside).alias(f"i{i}")]
    counts = values.agg(*aggs).first()
    out: dict[int, float] = {}
    for i, (r, lo, hi) in enumerate(brackets):
        below, inside = int(counts[f"b{i}"]), int(counts[f"i{i}"])
        if not (below <= r < below + inside):
            lo, hi, below, inside = None, None, 0, n  # the guarantee failed: search everything
        if lo is not None and hi is not None and lo == hi:
            out[r] = lo
            continue
        sub = values
        if lo is not None:
            sub = sub.where(F.col("v") >= F.lit(lo))
        if hi is not None:
            sub = sub.where(F.col("v") <= F.lit(hi))
        if inside >= n:
            out[r] = _by_value_counts(sub, r - below)
        else:
            out[r] = order_statistics(sub, [r - below], inside, small_limit)[r - below]
    return out


def _by_value_counts(values: DataFrame, rank: int) -> float:
    """Order statistic through per-value counts, for ranges made of few distinct values."""
    per_value = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    w = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    hit = (per_value.withColumn("upto", F.sum("c").over(w))
                    .where(F.col("upto") > F.lit(rank)).orderBy("v").first())
    return hit["v"]


def exact_percentiles(df: DataFrame, column: str, qs: list[float], n: int | None = None,
                      small_limit: int = DEFAULT_SMALL_LIMIT) -> list[float | None]:
    """Percentiles of a column's non-NULL values by linear interpolation.

    The value at ``q`` sits at position ``(count - 1) * q`` of the ascending
    values; between two positions it is interpolated, as pandas and Spark's
    ``percentile`` do (1, 2, 3, 10 give 1.75, 2.5 and 4.75 for the quartiles).
    """
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    if n is None:
        n = values.count()
    if n == 0:
        return [None for _ in qs]
    if n <= small_limit:
        row = values.agg(F.percentile("v", F.array(*[F.lit(float(q)) for q in qs])).alias("p")).first()
        return [float(x) for x in row["p"]]
    wanted = []
    for q in qs:
        pos = (n - 1) * q
        wanted += [math.floor(pos), math.ceil(pos)]
    stats = order_statistics(values, wanted, n, small_limit)
    out = []
    for q in qs:
        pos = (n - 1) * q
        lo, hi = math.floor(pos), math.ceil(pos)
        frac = pos - lo
        out.append(float(stats[lo] + (stats[hi] - stats[lo]) * frac))
    return out
