"""Profiles of the click log and of interaction tables.

Every profile is one or two aggregations with map-side partial aggregation;
results are small (one row per column, day, event type, bin or top-k row).
Only scalars and fixed-size results come back to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.columns import EVENT_WEIGHTS, epoch_ms_to_date, week_start
from vitrine.functions.frames import small_frame
from vitrine.functions.quantiles import DEFAULT_SMALL_LIMIT, exact_percentiles
from vitrine.session import work_dir
from vitrine.sources.stage import read_stage, write_stage

QUARTILES = [0.25, 0.5, 0.75]

STATS_SCHEMA = T.StructType([
    T.StructField("count", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("q25", T.DoubleType()),
    T.StructField("q50", T.DoubleType()),
    T.StructField("q75", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
])


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: SQL type name, total rows, non-NULL and NULL counts (one pass)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                        F.col("_rows").alias("rows"),
                        F.col(f"_nn{i}").alias("non_null"),
                        (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"))
               for i, c in enumerate(df.columns)]
    return one.select(F.inline(F.array(*entries)))


def describe_numeric(df: DataFrame, columns: list[str] | None = None,
                     small_limit: int = DEFAULT_SMALL_LIMIT) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per numeric column.

    One pass gives the moments and counts. Columns with at most
    ``small_limit`` values get their quartiles from one more pass of Spark's
    exact ``percentile``; larger ones use the bracketing search of
    ``exact_percentiles``.
    """
    spark = df.sparkSession
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        # Integral columns are summed exactly (as decimals) so large ids and epoch times keep their mean.
        exact = (F.col(c).cast("decimal(38,0)") if isinstance(df.schema[c].dataType, T.IntegralType)
                 else v)
        mean = F.sum(exact).cast("double") / F.count(v)
        aggs += [F.count(v).alias(f"n{i}"), mean.alias(f"m{i}"),
                 F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    counts = {c: int(row[f"n{i}"]) for i, c in enumerate(columns)}
    small = [c for c in columns if counts[c] <= small_limit]
    quartiles: dict[str, list] = {}
    if small:
        qarr = F.array(*[F.lit(q) for q in QUARTILES])
        prow = df.agg(*[F.percentile(F.col(c).cast("double"), qarr).alias(f"p{i}")
                        for i, c in enumerate(small)]).first()
        for i, c in enumerate(small):
            quartiles[c] = prow[f"p{i}"]
    for c in columns:
        if c not in quartiles:
            quartiles[c] = exact_percentiles(df, c, QUARTILES, n=counts[c], small_limit=small_limit)
    out = []
    for i, c in enumerate(columns):
        n = counts[c]
        quart = quartiles[c] if quartiles[c] is not None else [None, None, None]
        std = row[f"s{i}"] if n >= 2 else None
        out.append((c, n, row[f"m{i}"], std, row[f"lo{i}"],
                    *[None if q is None else float(q) for q in quart], row[f"hi{i}"]))
    return small_frame(spark, out, "column_name string, count bigint, mean double, std double, min double, "
                                   "q25 double, q50 double, q75 double, max double")


def degree_table(df: DataFrame, key: str, out_col: str = "degree") -> DataFrame:
    """Rows per non-NULL key."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias(out_col)))


def distribution_stats(values: DataFrame, column: str) -> DataFrame:
    """One row of count, mean, sample std, min, interpolated quartiles and max.

    Meant for degree columns: the exact percentile keeps one counter per
    distinct value, and degrees summing to N rows take at most sqrt(2N)
    distinct values, so the buffer stays small at any scale.
    """
    v = F.col(column).cast("double")
    p = F.percentile(v, F.array(*[F.lit(q) for q in QUARTILES]))
    return values.agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"),
        F.when(F.count(v) >= 2, F.stddev_samp(v)).alias("std"),
        F.min(v).alias("min"), p.alias("_p"), F.max(v).alias("max"),
    ).select("count", "mean", "std", "min",
             F.col("_p")[0].alias("q25"), F.col("_p")[1].alias("q50"), F.col("_p")[2].alias("q75"),
             "max")


def daily_event_counts(events: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Events per UTC calendar day; days without events are absent."""
    return (events.where(F.col(ts_col).isNotNull())
                  .groupBy(epoch_ms_to_date(ts_col).alias("event_date"))
                  .agg(F.count(F.lit(1)).alias("events")))


def event_type_share(events: DataFrame, event_col: str = "event") -> DataFrame:
    """Count and percentage (2 decimals, half to even) of each exact non-NULL event text."""
    spark, path = events.sparkSession, work_dir(events.sparkSession, "event-types")
    write_stage(events.where(F.col(event_col).isNotNull()).groupBy(event_col).agg(F.count(F.lit(1)).alias("events")), path)
    counts = read_stage(spark, path)
    total = counts.agg(F.sum("events")).first()[0]
    pct = (F.bround(F.lit(100.0) * F.col("events") / F.lit(float(total)), 2) if total
           else F.lit(None).cast("double"))
    return counts.select(F.col(event_col).alias("event"), "events", pct.alias("percent"))


def top_by_count(df: DataFrame, key: str, n: int = 20, count_col: str = "events") -> DataFrame:
    """The ``n`` non-NULL keys with the most rows; ties go to the smaller key."""
    counts = degree_table(df, key, count_col)
    top = counts.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col(count_col).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, count_col)


def matrix_density(events: DataFrame, user_col: str = "visitorid",
                   item_col: str = "itemid") -> DataFrame:
    """Rows / (distinct users * distinct items); repeated pairs count, so it can exceed 1."""
    one = events.agg(F.count(F.lit(1)).alias("events"),
                     F.count_distinct(user_col).alias("users"),
                     F.count_distinct(item_col).alias("items"))
    cells = F.col("users").cast("double") * F.col("items").cast("double")
    return one.select("events", "users", "items",
                      F.when(cells > 0, F.col("events") / cells).alias("density"))


def approx_matrix_density(events: DataFrame, user_col: str = "visitorid",
                          item_col: str = "itemid", rsd: float = 0.01) -> DataFrame:
    """Density from HyperLogLog++ estimates of the distinct users and items."""
    one = events.agg(F.count(F.lit(1)).alias("events"),
                     F.approx_count_distinct(user_col, rsd).alias("approx_users"),
                     F.approx_count_distinct(item_col, rsd).alias("approx_items"))
    cells = F.col("approx_users").cast("double") * F.col("approx_items").cast("double")
    return one.select("events", "approx_users", "approx_items",
                      F.when(cells > 0, F.col("events") / cells).alias("density"))


def approx_distinct_daily(events: DataFrame, key: str = "visitorid", ts_col: str = "timestamp",
                          rsd: float = 0.02) -> DataFrame:
    """Estimated distinct ``key`` per UTC day, with HyperLogLog++ sketches."""
    return (events.where(F.col(ts_col).isNotNull() & F.col(key).isNotNull())
                  .groupBy(epoch_ms_to_date(ts_col).alias("event_date"))
                  .agg(F.approx_count_distinct(key, rsd).alias("approx_visitors")))


def approx_degree_quantiles(events: DataFrame, key: str = "visitorid",
                            qs: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9, 0.99),
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of rows per key (rank error about 1 / accuracy)."""
    degrees = degree_table(events, key)
    one = degrees.agg(F.percentile_approx("degree", list(qs), accuracy).alias("_q"))
    entries = [F.struct(F.lit(float(q)).alias("quantile"), F.col("_q")[i].cast("long").alias("degree"))
               for i, q in enumerate(qs)]
    return one.where(F.col("_q").isNotNull()).select(F.inline(F.array(*entries)))


def approx_top_items(events: DataFrame, key: str = "itemid", n: int = 20,
                     max_items_tracked: int = 10_000) -> DataFrame:
    """The ``n`` keys with the highest estimated counts from a one-pass frequent-items sketch."""
    present = events.where(F.col(key).isNotNull())
    one = present.agg(F.expr(f"approx_top_k({key}, {int(n)}, {int(max_items_tracked)})").alias("_top"))
    exploded = one.select(F.posexplode("_top").alias("_pos", "_e"))
    return exploded.select((F.col("_pos") + 1).cast("int").alias("rank"),
                           F.col("_e.item").cast("long").alias(key),
                           F.col("_e.count").cast("long").alias("approx_events"))


def interaction_summary(df: DataFrame, user_col: str = "user_id",
                        item_col: str = "item_id") -> DataFrame:
    """Rows, distinct users and items, and the embedding sizes ``max(id) + 1``."""
    return df.agg(F.count(F.lit(1)).alias("interactions"),
                  F.count_distinct(user_col).alias("users"),
                  F.count_distinct(item_col).alias("items"),
                  (F.max(user_col) + 1).cast("long").alias("user_table_size"),
                  (F.max(item_col) + 1).cast("long").alias("item_table_size"))


def rating_funnel(df: DataFrame, weights: dict[str, float] | None = None,
                  rating_col: str = "rating") -> DataFrame:
    """Count and share of each rating level; absent levels show 0 (one pass)."""
    w = weights or EVENT_WEIGHTS
    levels = sorted(w.items(), key=lambda kv: kv[1])
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(F.col(rating_col) == F.lit(v)).alias(f"_n{i}") for i, (_, v) in enumerate(levels)]
    one = df.agg(*aggs)
    entries = [F.struct(F.lit(float(v)).alias("rating"), F.lit(name).alias("label"),
                        F.col(f"_n{i}").alias("interactions"),
                        F.when(F.col("_total") > 0,
                               F.lit(100.0) * F.col(f"_n{i}") / F.col("_total")).alias("percent"))
               for i, (name, v) in enumerate(levels)]
    return one.select(F.inline(F.array(*entries)))


def size_comparison(before: DataFrame, after: DataFrame, user_col: str = "user_id",
                    item_col: str = "item_id") -> DataFrame:
    """Rows, users and items before and after a filter, with the percentage removed."""
    def sizes(df: DataFrame):
        return df.agg(F.count(F.lit(1)).alias("i"), F.count_distinct(user_col).alias("u"),
                      F.count_distinct(item_col).alias("t")).first()
    b, a = sizes(before), sizes(after)
    rows = []
    for name, key in (("interactions", "i"), ("users", "u"), ("items", "t")):
        pct = None if b[key] == 0 else 100.0 * (b[key] - a[key]) / b[key]
        rows.append((name, int(b[key]), int(a[key]), pct))
    schema = "measure string, before bigint, after bigint, removed_pct double"
    return small_frame(before.sparkSession, rows, schema)


def degree_histogram(df: DataFrame, key: str = "user_id", bins: int = 50) -> DataFrame:
    """Equal-width histogram of rows per key, plus the median degree on every row.

    The last bin includes the maximum; a constant degree ``v`` spans
    ``v - 0.5 .. v + 0.5``. No rows give no bins.
    """
    spark = df.sparkSession
    degrees = degree_table(df, key)
    ext = degrees.agg(F.min("degree").alias("lo"), F.max("degree").alias("hi"),
                      F.percentile(F.col("degree").cast("double"), 0.5).alias("med")).first()
    schema = "bin int, lower double, upper double, users bigint, median_degree double"
    if ext["lo"] is None:
        return small_frame(spark, [], schema)
    lo, hi = float(ext["lo"]), float(ext["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("degree") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = degrees.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("users"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(F.broadcast(counts), "bin", "left")
                .select("bin",
                        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                        F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"),
                        F.lit(float(ext["med"])).alias("median_degree")))


def weekly_event_share(events: DataFrame, event_col: str = "event", ts_col: str = "timestamp",
                       weights: dict[str, float] | None = None) -> DataFrame:
    """Per Monday-started UTC week and known event: count and share of that week's known events."""
    w = weights or EVENT_WEIGHTS
    known = events.where(F.col(event_col).isin(*w) & F.col(ts_col).isNotNull())
    counts = (known.groupBy(week_start(epoch_ms_to_date(ts_col)).alias("week_start"),
                            F.col(event_col).alias("event"))
                   .agg(F.count(F.lit(1)).alias("events")))
    per_week = Window.partitionBy("week_start")
    return counts.withColumn("share", F.col("events") / F.sum("events").over(per_week))
