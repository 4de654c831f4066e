"""How visitors move through the catalog: the purchase funnel, next items, and visitors per period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.columns import EVENT_WEIGHTS, epoch_ms_to_date, known_event
from vitrine.session import work_dir
from vitrine.sources.raw_log import dedupe_events, read_raw_log
from vitrine.sources.stage import read_stage, write_stage

WHOLE = "timestamp IS NOT NULL AND visitorid IS NOT NULL AND itemid IS NOT NULL"
# Sketches of 2^12 registers estimate distinct visitors with a standard error of 1.6 percent.
SKETCH_SIZE = 12


def funnel(events: DataFrame) -> DataFrame:
    """``step, event, pairs, visitors, conversion``: pairs of visitor and item that viewed, then carted, then bought.

    ``events`` has known events without NULLs; copies change nothing. A pair's first view and last purchase decide:
    a cart event after the one reaches step 2, and one that is also before the other reaches step 3. Rows are grouped by
    pair, so a crawler's events stay spread.
    """
    pair, at = ["visitorid", "itemid"], F.struct("timestamp", "log_offset")
    of = lambda name: F.when(F.col("event") == name, at)
    edges = events.where("event <> 'addtocart'").groupBy(*pair).agg(
        F.min(of("view")).alias("viewed"), F.max(of("transaction")).alias("bought")).where("viewed IS NOT NULL")
    carts = events.where("event = 'addtocart'").select(*pair, at.alias("carted")).join(edges, pair).where("carted > viewed")
    carts = carts.groupBy(*pair).agg(F.coalesce(F.max(F.expr("carted < bought")), F.lit(False)).alias("then_bought"))
    one, none = F.lit(1), F.lit(0)
    steps = edges.select("visitorid", one.alias("s1"), none.alias("s2"), none.alias("s3")).unionByName(
        carts.select("visitorid", none.alias("s1"), one.alias("s2"), F.col("then_bought").cast("int").alias("s3")))
    by_visitor = steps.groupBy("visitorid").agg(*[F.sum(s).alias(s) for s in ("s1", "s2", "s3")])
    total = by_visitor.agg(*[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in ("s1", "s2", "s3")],
                           *[F.count_if(F.col(s) > 0).alias(f"v{s}") for s in ("s1", "s2", "s3")])
    rows = [F.struct(F.lit(i).alias("step"), F.lit(name).alias("event"), F.col(f"s{i}").alias("pairs"),
                     F.col(f"vs{i}").alias("visitors"),
                     (F.try_divide(F.col(f"s{i}"), F.col(f"s{i - 1}")) if i > 1 else F.lit(None)).cast("double").alias("conversion"))
            for i, name in enumerate(("view", "addtocart", "transaction"), 1)]
    return total.select(F.inline(F.array(*rows)))


def path_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase funnel as visitors walk it, item by item."""
    events = read_raw_log(spark, tables_dir).where(known_event("event", EVENT_WEIGHTS)).where(WHOLE)
    return funnel(events.select("log_offset", "timestamp", "visitorid", "event", "itemid"))


def moves(events: DataFrame) -> DataFrame:
    """``itemid, next_itemid`` for each step of a visitor from one item to another.

    ``events`` has one row per ``log_offset``. A visitor's events are ordered day by day, and each day's last one is joined to the
    next active day's first, so no task sorts all events of a busy visitor.
    """
    at = F.struct("timestamp", "log_offset", "itemid")
    days = events.withColumn("day", F.floor(F.col("timestamp") / 86_400_000))
    order = Window.partitionBy("visitorid", "day").orderBy("timestamp", "log_offset")
    within = days.select("itemid", F.lead("itemid").over(order).alias("next_itemid"))
    ends = days.groupBy("visitorid", "day").agg(F.min(at)["itemid"].alias("first"), F.max(at)["itemid"].alias("itemid"))
    across = ends.select("itemid", F.lead("first").over(Window.partitionBy("visitorid").orderBy("day")).alias("next_itemid"))
    return within.unionByName(across).where("itemid <> next_itemid")


def next_items(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """``itemid, rank, next_itemid, moves``: the ``n`` items that visitors turn to most often after each; ties go to the smaller id."""
    events = read_raw_log(spark, tables_dir).where(known_event("event", EVENT_WEIGHTS)).where(WHOLE)
    events = dedupe_events(events.select("log_offset", "timestamp", "visitorid", "itemid"))
    counts = moves(events).groupBy("itemid", "next_itemid").agg(F.count(F.lit(1)).alias("moves"))
    order = Window.partitionBy("itemid").orderBy(F.desc("moves"), "next_itemid")
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        "itemid", "rank", "next_itemid", "moves")


def save_daily_visitors(events: DataFrame, path: str) -> None:
    """Write one small sketch of the distinct visitors of each UTC day; copies change nothing."""
    days = events.where("timestamp IS NOT NULL AND visitorid IS NOT NULL")
    write_stage(days.groupBy(epoch_ms_to_date("timestamp").alias("day")).agg(
        F.hll_sketch_agg("visitorid", SKETCH_SIZE).alias("visitors")), path)


def visitors_of_periods(daily: DataFrame) -> DataFrame:
    """``period, period_start, approx_visitors`` of every week (from Monday) and month, from saved daily sketches.

    A visitor of several days counts once, and so does a day that was saved twice.
    """
    periods = [daily.select(F.lit(name).alias("period"), F.trunc("day", name).alias("period_start"), "visitors")
               for name in ("week", "month")]
    merged = periods[0].unionByName(periods[1]).groupBy("period", "period_start").agg(F.hll_union_agg("visitors").alias("all"))
    # A sketch merged with itself is estimated from its registers alone, not from the order in which they were filled.
    return merged.select("period", "period_start", F.hll_sketch_estimate(F.hll_union("all", "all")).alias("approx_visitors"))


def visitors_by_period(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct visitors of each week and month; once the daily sketches are written, the log is not read again."""
    path = f"{(out_dir or work_dir(spark, 'visitors-by-period')).rstrip('/')}/daily_visitors"
    save_daily_visitors(read_raw_log(spark, tables_dir), path)
    return visitors_of_periods(read_stage(spark, path))
