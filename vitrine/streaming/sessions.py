"""Visitor sessions, kept up to date as the click log arrives.

A session is a visitor's events with no pause longer than the allowed gap. Joining sessions that lie within the gap
of each other gives the same result in any order, so each batch is joined with the stored sessions it touches: late
events, however late, extend a session or make one of two.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.columns import MS_PER_DAY
from vitrine.functions.fingerprints import is_missing
from vitrine.functions.frames import small_frame
from vitrine.streaming.click_stream import read_log_stream, run_stream

GAP_MS = 30 * 60 * 1000
COLUMNS = ["visitorid", "start_ms", "end_ms", "events", "transactions"]
SCHEMA = ", ".join(f"{name} bigint" for name in COLUMNS)
LONG_MIN, LONG_MAX = -(1 << 63), (1 << 63) - 1


def _slot(ms: str, width: int) -> Column:
    """The number of the time slot that holds ``ms``; rounds down before 1970 too, without overflow."""
    return F.expr(f"{ms} div {width} - IF({ms} % {width} < 0, 1, 0)")


def short_sessions(events: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Events (``visitorid, timestamp, event``) gathered per visitor and slot of ``gap_ms``: each slot is within one session.

    Partial sums are made before the shuffle, so a crawler leaves one row per slot, not one per event.
    """
    return events.groupBy("visitorid", _slot("timestamp", gap_ms).alias("slot")).agg(
        F.min("timestamp").alias("start_ms"), F.max("timestamp").alias("end_ms"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.coalesce(F.col("event") == "transaction", F.lit(False))).alias("transactions")).select(*COLUMNS)


def number_sessions(parts: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """``parts`` with ``session``: equal for those parts of a visitor's sessions that belong together."""
    by_time = Window.partitionBy("visitorid").orderBy("start_ms", "end_ms")
    reached = F.max("end_ms").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    # No difference means the visitor's first part, or a pause too long for a bigint.
    begins = F.coalesce(F.try_subtract("start_ms", reached) > gap_ms, F.lit(True))
    return parts.withColumn("begins", begins.cast("long")).withColumn(
        "session", F.sum("begins").over(by_time.rowsBetween(Window.unboundedPreceding, 0))).drop("begins")


def _whole(numbered: DataFrame, *more: Column) -> DataFrame:
    return numbered.groupBy("visitorid", "session").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("events").alias("events"),
        F.sum("transactions").alias("transactions"), *more)


def visitor_sessions(events: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """The sessions of a table of distinct events; those without a visitor or timestamp are left out."""
    whole = events.where("visitorid IS NOT NULL AND timestamp IS NOT NULL")
    return _whole(number_sessions(short_sessions(whole, gap_ms), gap_ms)).select(*COLUMNS)


class SessionTable:
    """Sessions stored by the week they start in; a batch rewrites only the weeks with sessions that it changes.

    Each batch writes its weeks to a folder of its own and then lists them in a commit log, so readers see whole
    batches, and a batch repeated after a stop is recognised.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_ms: int = GAP_MS):
        self.spark, self.folder, self.gap_ms = spark, folder.rstrip("/"), gap_ms

    def _commits(self) -> DataFrame:
        schema = "batch_id bigint, week bigint"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/_commits")
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return small_frame(self.spark, [], schema)

    def current(self, weeks: list[int] | None = None) -> DataFrame:
        """All stored sessions, or those that start in ``weeks``."""
        newest = self._commits().where("week IS NOT NULL").groupBy("week").agg(F.max("batch_id").alias("batch_id"))
        paths = [f"{self.folder}/batch={r.batch_id}/week={r.week}" for r in newest.collect()  # one row per week
                 if weeks is None or r.week in weeks]
        return self.spark.read.schema(SCHEMA).parquet(*paths) if paths else small_frame(self.spark, [], SCHEMA)

    def merge(self, events: DataFrame, batch_id: int) -> None:
        """Add a batch of distinct events with a visitor and timestamp, unless it was added before."""
        if not self._commits().where(F.col("batch_id") == batch_id).isEmpty():
            return
        work = f"{self.folder}/_work/batch={batch_id}"
        short_sessions(events, self.gap_ms).write.mode("overwrite").parquet(f"{work}/new")
        new = self.spark.read.schema(SCHEMA).parquet(f"{work}/new")
        first, last = new.agg(F.min("start_ms"), F.max("end_ms")).first()
        weeks = []
        if first is not None:
            near = self.current().where((F.col("end_ms") >= max(first - self.gap_ms, LONG_MIN))
                                        & (F.col("start_ms") <= min(last + self.gap_ms, LONG_MAX)))
            near = near.join(new.select("visitorid").distinct(), "visitorid", "left_semi")
            parts = near.withColumn("stored", F.col("start_ms")).unionByName(new.withColumn("stored", F.lit(None).cast("long")))
            changed = _whole(number_sessions(parts, self.gap_ms), F.collect_list("stored").alias("replaced"),
                             F.count_if(F.col("stored").isNull()).alias("added")).where("added > 0")
            changed.select(*COLUMNS, "replaced").write.mode("overwrite").parquet(f"{work}/changed")
            changed = self.spark.read.parquet(f"{work}/changed")
            replaced = changed.select("visitorid", F.explode("replaced").alias("start_ms"))
            week = _slot("start_ms", 7 * MS_PER_DAY).alias("week")
            weeks = [r.week for r in changed.select(week).union(replaced.select(week)).distinct().collect()]
            kept = self.current(weeks).join(replaced, ["visitorid", "start_ms"], "left_anti")
            rows = kept.select(*COLUMNS).unionByName(changed.select(*COLUMNS)).select("*", week)
            rows.hint("rebalance", "week").write.mode("overwrite").partitionBy("week").parquet(f"{self.folder}/batch={batch_id}")
            # A week whose sessions all moved to an earlier one has no folder; an empty one takes its place.
            left = {r.week for r in self.spark.read.parquet(f"{self.folder}/batch={batch_id}").select("week").distinct().collect()}
            for gone in set(weeks) - left:
                small_frame(self.spark, [], SCHEMA).write.mode("overwrite").parquet(f"{self.folder}/batch={batch_id}/week={gone}")
        small_frame(self.spark, [(batch_id, week) for week in weeks or [None]], "batch_id bigint, week bigint") \
            .write.mode("append").parquet(f"{self.folder}/_commits")


def stream_sessions(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                    file_glob: str | None = None, max_files_per_trigger: int | None = None,
                    available_now: bool = True) -> StreamingQuery:
    """Keep the ``SessionTable`` in ``table_dir`` up to date with the log, events of every type included."""
    rows = read_log_stream(spark, landing_dir, file_glob, max_files_per_trigger).where(
        "visitorid IS NOT NULL AND timestamp IS NOT NULL").select("log_offset", "visitorid", "timestamp", "event")
    table = SessionTable(spark, table_dir)
    writer = (rows.dropDuplicates(["log_offset"]).writeStream.outputMode("append").foreachBatch(table.merge)
                  .option("checkpointLocation", checkpoint_dir))
    return run_stream(writer, available_now)
