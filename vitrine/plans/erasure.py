"""The right to be forgotten: tables without the visitors who asked for it, and a receipt for each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.joins import lookup_join
from vitrine.session import work_dir
from vitrine.sources.raw_log import read_table, table_path
from vitrine.sources.stage import read_stage, write_stage

# Tables that hold data of visitors, and the receipt's column with the rows deleted from each.
ERASED_TABLES = {"raw_events": "log_rows", "test_interactions": "test_rows", "model_user_vectors": "vectors"}


def erase_visitors(spark: SparkSession, tables_dir: str, requests: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write the tables in ``ERASED_TABLES`` without the visitors in ``requests`` (``visitorid``), all other rows unchanged.

    The new tables lie in ``out_dir`` under their usual names; the old ones stay until their owner removes them.
    Returns one row per requesting visitor with the stored rows deleted from each table, copies included. NULL and repeated
    requests count for nothing. Each table is read twice, once with the visitor column only, and never shuffled as long as
    the requests are few; a busy visitor's rows are never brought together.
    """
    folder = (out_dir or work_dir(spark, "erased")).rstrip("/")
    if folder == tables_dir.rstrip("/"):
        raise ValueError("write the new tables to another folder: the old ones are read while these are written")
    write_stage(requests.where("visitorid IS NOT NULL").select("visitorid").distinct(), f"{folder}/requests")
    asked = read_stage(spark, f"{folder}/requests")
    n_asked, receipts = asked.count(), [asked]
    for name, column in ERASED_TABLES.items():
        rows = read_table(spark, tables_dir, name)
        marked = lookup_join(rows, asked.withColumn("_erased", F.lit(True)), "visitorid", "left", lookup_rows=n_asked)
        write_stage(marked.where("_erased IS NULL").select(*rows.columns), table_path(folder, name))
        gone = lookup_join(rows.select("visitorid"), asked, "visitorid", lookup_rows=n_asked)
        receipts.append(gone.groupBy("visitorid").agg(F.count(F.lit(1)).alias(column)))
    return reduce(lambda a, b: a.join(b, "visitorid", "left"), receipts).na.fill(0)
