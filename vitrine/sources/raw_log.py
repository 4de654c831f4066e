"""The raw click log: reading, de-duplication and validation.

The log is delivered at least once, so a ``log_offset`` may arrive several
times; all copies of an offset are equal rows. Jobs therefore count each
offset once. Projection and the known-event filter are applied before the
de-duplicating shuffle, so the shuffle carries only the columns a job needs
and Catalyst pushes both into the Parquet scan.
"""

from __future__ import annotations

import csv
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENTS_PER_TASK = 1_000_000
RAW_COLUMNS = ["log_offset", "timestamp", "visitorid", "event", "itemid", "transactionid"]

RAW_SCHEMA = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("visitorid", T.LongType()),
    T.StructField("event", T.StringType()),
    T.StructField("itemid", T.LongType()),
    T.StructField("transactionid", T.LongType()),
])

# Columns a click-log CSV must carry for the interaction jobs.
REQUIRED_CSV_COLUMNS = ["visitorid", "event", "itemid"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored raw click log, copies included."""
    return read_table(spark, tables_dir, "raw_events")


def dedupe_events(raw: DataFrame, key: str = "log_offset", n_rows: int | None = None) -> DataFrame:
    """One row per log offset.

    Copies of an offset are equal rows, so any survivor is right. Offsets are
    unique apart from the copies, so no key is hot. A task holds all offsets of
    its part in memory; with ``n_rows``, the most rows that ``raw`` may have, a
    large log is cut into parts of about ``EVENTS_PER_TASK``.
    """
    if n_rows is not None and n_rows > 4 * EVENTS_PER_TASK:
        raw = raw.repartition(math.ceil(n_rows / EVENTS_PER_TASK), key)
    return raw.dropDuplicates([key])


def read_events(spark: SparkSession, tables_dir: str, columns: list[str] | None = None,
                where: Column | None = None) -> DataFrame:
    """Distinct events of the log, with only ``columns`` and rows matching ``where``.

    The filter is applied before de-duplication; that is exact because
    copies are equal, and it lets the scan skip rows early.
    """
    df = read_raw_log(spark, tables_dir)
    n_rows = df.count()  # served from Parquet footers
    if where is not None:
        df = df.where(where)
    cols = columns or RAW_COLUMNS
    if "log_offset" not in cols:
        cols = ["log_offset", *cols]
    return dedupe_events(df.select(*cols), n_rows=n_rows)


def read_event_csv(spark: SparkSession, path: str,
                   required: list[str] | None = None) -> DataFrame:
    """Read a click-log CSV with a header, matching columns by name.

    Columns may come in any order and extra columns are ignored. A missing
    file raises ``FileNotFoundError`` and a missing required column raises
    ``ValueError`` naming it. ``visitorid`` and ``itemid`` are read as long;
    ``event`` keeps its text exactly (spaces and case), an empty field is NULL.
    """
    required = list(required or REQUIRED_CSV_COLUMNS)
    try:
        first = spark.read.text(path).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(f"click-log file not found: {path}") from exc
        raise
    names = next(csv.reader([first["value"]])) if first else []
    missing = [c for c in required if c not in names]
    if missing:
        raise ValueError(f"click-log CSV lacks required columns: {missing}")
    # Columns are numbered, since Spark takes names that differ in case only for the same.
    places = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
    df = spark.read.schema(places).options(header=True, escape='"', ignoreLeadingWhiteSpace=False,
                                           ignoreTrailingWhiteSpace=False, mode="PERMISSIVE").csv(path)
    types = {"visitorid": "long", "event": "string", "itemid": "long"}
    return df.select(*[(F.col(f"c{names.index(c)}") if c in names else F.lit(None)).cast(t).alias(c)
                       for c, t in types.items()])


def write_event_csv(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Write click-log rows as CSV with a header; NULL becomes an empty field."""
    out = df.select(*(columns or df.columns))
    (out.write.mode("overwrite")
        .options(header=True, emptyValue='""', nullValue="", quoteAll=False, escape='"',
                 ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path))


def validation_reasons(events: DataFrame, known_events: list[str]) -> DataFrame:
    """Events the interaction jobs cannot use, with the first reason that applies.

    Reasons in order: ``unknown_event`` (NULL or not exactly a known event),
    ``missing_visitor`` and ``missing_item``.
    """
    reason = (F.when(F.col("event").isNull() | ~F.col("event").isin(*known_events), "unknown_event")
               .when(F.col("visitorid").isNull(), "missing_visitor")
               .when(F.col("itemid").isNull(), "missing_item"))
    return (events.select("log_offset", reason.alias("reason"))
                  .where(F.col("reason").isNotNull()))
