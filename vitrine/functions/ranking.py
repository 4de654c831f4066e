"""Global ranks without moving all rows into one task.

A window without ``partitionBy`` sends every row to a single task. Instead
the rows are cut into value ranges at approximate quantiles of the sort key,
each range is counted, and a range's rows are numbered within the range and
shifted by the running count of the ranges before it. Only the range counts
(one row per range) are combined in one place, and their number is bounded
by the bucket count chosen here.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per value range; a range is numbered by one window partition, which
# spills to disk when needed.
DEFAULT_ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 20_000


def _bucket_count(n: int, rows_per_bucket: int) -> int:
    return int(min(MAX_BUCKETS, max(1, math.ceil(n / max(1, rows_per_bucket)))))


def _with_bucket(df: DataFrame, key: str, n: int, rows_per_bucket: int,
                 bucket_col: str) -> tuple[DataFrame, int]:
    """Add a value-range bucket of ``key`` (monotone in ``key``)."""
    buckets = _bucket_count(n, rows_per_bucket)
    if buckets == 1:
        return df.withColumn(bucket_col, F.lit(0.0)), 1
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.approxQuantile(key, probs, 1.0 / (10 * buckets))
    splits = sorted({float(c) for c in cuts if c is not None and not math.isnan(c)})
    splits = [-math.inf, *splits, math.inf]
    tmp = f"{bucket_col}_key"
    bucketizer = Bucketizer(splits=splits, inputCol=tmp, outputCol=bucket_col, handleInvalid="keep")
    out = bucketizer.transform(df.withColumn(tmp, F.col(key).cast("double"))).drop(tmp)
    return out, len(splits) - 1


def _bucket_offsets(bucketed: DataFrame, bucket_col: str) -> DataFrame:
    """Rows before each bucket: a running sum over the (few) bucket counts."""
    counts = bucketed.groupBy(bucket_col).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(bucket_col, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"),
                         "_n")


def global_row_number(df: DataFrame, key: str, tiebreak: list[str] | None = None,
                      out_col: str = "position", n: int | None = None,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Number all rows 0..n-1 by ``key`` then ``tiebreak`` (which must make the order total).

    ``key`` must be numeric; ``n`` is the row count if already known.
    """
    tiebreak = tiebreak or []
    if n is None:
        n = df.count()
    bucket_col = "_range_bucket"
    bucketed, _ = _with_bucket(df, key, n, rows_per_bucket, bucket_col)
    offsets = F.broadcast(_bucket_offsets(bucketed, bucket_col).drop("_n"))
    order = [F.col(key), *[F.col(c) for c in tiebreak]]
    w = Window.partitionBy(bucket_col).orderBy(*order)
    local = bucketed.withColumn("_local", F.row_number().over(w) - F.lit(1))
    return (local.join(offsets, bucket_col)
                 .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("long"))
                 .drop(bucket_col, "_offset", "_local"))


def flag_lowest(df: DataFrame, count: int, key: str, tiebreak: list[str] | None = None,
                out_col: str = "is_lowest", n: int | None = None,
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Flag exactly the ``count`` rows that come first by ``key`` then ``tiebreak``.

    Only the one value range that holds the cut is sorted; every other row is
    decided by the range counts alone.
    """
    tiebreak = tiebreak or []
    if n is None:
        n = df.count()
    if count <= 0:
        return df.withColumn(out_col, F.lit(False))
    if count >= n:
        return df.withColumn(out_col, F.lit(True))
    bucket_col = "_range_bucket"
    bucketed, _ = _with_bucket(df, key, n, rows_per_bucket, bucket_col)
    offsets = _bucket_offsets(bucketed, bucket_col)
    # The cut bucket is the one where offset < count <= offset + rows; it is a
    # single row of the (bounded) bucket-count table.
    cut = (offsets.where((F.col("_offset") < count) & (F.col("_offset") + F.col("_n") >= count))
                  .select(bucket_col, "_offset").first())
    cut_bucket, cut_offset = float(cut[0]), int(cut[1])
    inside = bucketed.where(F.col(bucket_col) == F.lit(cut_bucket))
    w = Window.partitionBy(bucket_col).orderBy(F.col(key), *[F.col(c) for c in tiebreak])
    inside = inside.withColumn(
        out_col, (F.lit(cut_offset) + F.row_number().over(w)) <= F.lit(count))
    outside = bucketed.where(F.col(bucket_col) != F.lit(cut_bucket)).withColumn(
        out_col, F.col(bucket_col) < F.lit(cut_bucket))
    return inside.unionByName(outside).drop(bucket_col)


def first_appearance_index(df: DataFrame, id_col: str, order_col: str,
                           out_col: str = "idx",
                           rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Number the distinct non-NULL ids 0..N-1 by first appearance.

    The first appearance of an id is its smallest ``order_col``; ids are
    ordered by it, and by the id itself on equal first appearance.
    """
    first = (df.where(F.col(id_col).isNotNull())
               .groupBy(id_col).agg(F.min(order_col).alias("_first")))
    ranked = global_row_number(first, "_first", [id_col], out_col=out_col,
                               rows_per_bucket=rows_per_bucket)
    return ranked.select(F.col(out_col), F.col(id_col))


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
