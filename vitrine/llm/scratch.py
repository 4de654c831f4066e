"""Intermediate tables of one job run, kept in the folder all executors share.

A saved table cuts the lineage: a lost executor costs the running stage, not
the steps before it. Tables that a later step no longer reads can be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import work_dir

MAX_BROADCAST_IDS = 1_000_000
SHARES = 1000
LEAST_BUSY = 500


class Scratch:
    """Saves DataFrames as Parquet below ``spark.checkpoint.dir`` in a folder of its own."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = work_dir(spark, name)
        self._made: set[str] = set()

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the written table."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables this object has saved."""
        for name in names:
            if name in self._made:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                self._made.remove(name)


def join_few(rows: DataFrame, few: DataFrame, key: str, max_broadcast: int = MAX_BROADCAST_IDS,
             how: str = "inner") -> DataFrame:
    """Join of ``rows`` with the saved table ``few``, whose ``key`` is unique and whose rows are narrow.

    Up to ``max_broadcast`` rows of ``few`` are broadcast, so ``rows`` stay where they are; more take a
    shuffled join.
    """
    return rows.join(F.broadcast(few) if few.count() <= max_broadcast else few, key, how)


def join_spread(rows: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner",
                counted: DataFrame | None = None, total: int | None = None) -> DataFrame:
    """Join of ``rows`` with ``lookup`` on ``keys``, where single keys may hold a large part of ``rows``.

    A key with over a thousandth of the rows, and over 500, is dealt over several tasks by a hash of the
    row, and its ``lookup`` rows are repeated in each. There are fewer than a thousand such keys, so their
    list is broadcast. ``counted`` are the same rows in a form that is cheaper to read, for counting only;
    ``total`` is their number, or more, where it is known.
    """
    counted = rows if counted is None else counted
    total = counted.count() if total is None else total
    if total <= LEAST_BUSY:
        return rows.join(lookup, [*keys], how)
    share = max(total // SHARES, LEAST_BUSY)
    busy = F.broadcast(counted.groupBy(*keys).agg(F.ceil(F.count("*") / share).alias("_tasks")).where("_tasks > 1"))
    tasks = F.coalesce("_tasks", F.lit(1).cast("long"))
    plain = [name for name, kind in rows.dtypes if not kind.startswith("array")]
    dealt = rows.join(busy, [*keys], "left").withColumn("_task", F.pmod(F.xxhash64(*plain), tasks)).drop("_tasks")
    repeated = lookup.join(busy, [*keys], "left").withColumn(
        "_task", F.explode(F.sequence(F.lit(0).cast("long"), tasks - 1))).drop("_tasks")
    return dealt.join(repeated, [*keys, "_task"], how).drop("_task")
