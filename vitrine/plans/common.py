"""Inputs shared by the jobs: distinct events, weighted events and their k-core."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.functions.columns import EVENT_WEIGHTS, known_event
from vitrine.operators.kcore import KCoreResult, RoundStore, kcore_filter
from vitrine.operators.weighting import weight_events
from vitrine.session import work_dir
from vitrine.sources.raw_log import dedupe_events, read_events, read_table

WEIGHT_COLUMNS = ["log_offset", "visitorid", "event", "itemid"]


def distinct_events(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The raw log with one row per ``log_offset`` and only ``columns``."""
    return read_events(spark, tables_dir, columns)


def weighted_events(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Weighted interactions of the distinct known events (NULL ids and repeated pairs kept).

    The known-event filter reaches the Parquet scan. Events are weighted
    before the de-duplicating shuffle (exact, since copies are equal rows), so
    the shuffle carries only fixed-width columns and runs as a hash
    aggregation rather than a sort aggregation over strings.
    """
    raw = read_table(spark, tables_dir, "raw_events")
    known = raw.where(known_event("event", EVENT_WEIGHTS))
    return dedupe_events(weight_events(known, extra=extra), n_rows=raw.count())


def weighted_kcore(spark: SparkSession, tables_dir: str, k: int = 5,
                   folder: str | None = None) -> KCoreResult:
    """The k-core of the weighted events, with its rounds kept under ``folder``."""
    store = RoundStore(spark, folder or work_dir(spark, f"kcore-{k}"), shared=folder is not None)
    return kcore_filter(weighted_events(spark, tables_dir), k, store)


def tracker_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)
