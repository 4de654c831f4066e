"""Core numbers of users and items: the largest k whose k-core still holds them.

A user's core number is the largest k such that k or more of its rows lead to items with a core number
of k or more, and likewise for items. Numbers start at the row counts and fall to this by repeated steps
(Lü et al., 2016), so all levels of pruning come from one run instead of one run per k.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.joins import lookup_join
from vitrine.sources.stage import read_stage, write_stage


def save_pairs(pairs: DataFrame, path: str) -> str:
    """Write ``pairs`` in buckets by user at ``path`` and return the name of the table, which the caller drops.

    What is worked out per user from this table needs no shuffle.
    """
    name, parts = f"pairs_{uuid.uuid4().hex}", int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs.repartition(parts, "user_id").write.bucketBy(parts, "user_id").option("path", path).saveAsTable(name)
    return name


def with_user_numbers(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """``pairs`` with ``user_number``: the largest k such that k or more rows of the user lead to ``items`` of at least k."""
    reached = lookup_join(pairs, items.withColumnRenamed("id", "item_id"), "item_id")
    so_far = F.sum("n").over(Window.partitionBy("user_id").orderBy(F.desc("core_number")))
    numbers = reached.select("user_id", "item_id", "n", F.least(so_far, "core_number").alias("k"))
    return numbers.select("user_id", "item_id", "n", F.max("k").over(Window.partitionBy("user_id")).alias("user_number"))


def _item_numbers(pairs: DataFrame) -> DataFrame:
    """The same for items, from the ``user_number`` of their ``pairs``."""
    by_number = pairs.groupBy("item_id", "user_number").agg(F.sum("n").alias("n"))
    # An item has at most one row per distinct number here, however many rows it has in the log.
    so_far = F.sum("n").over(Window.partitionBy("item_id").orderBy(F.desc("user_number")))
    return by_number.select(F.col("item_id").alias("id"), F.least(so_far, "user_number").alias("k")).groupBy("id").agg(
        F.max("k").alias("core_number"))


def core_numbers(interactions: DataFrame, folder: str) -> DataFrame:
    """``kind`` ('user' or 'item'), ``id``, ``core_number`` for every id of ``interactions`` (``user_id, item_id``).

    Repeated pairs count each time; rows with a NULL id count for nothing. The pairs are dealt out by user once. A step
    then moves only counts per item and number, and writes the items' numbers below ``folder``.
    """
    spark = interactions.sparkSession
    pairs = interactions.where("user_id IS NOT NULL AND item_id IS NOT NULL")
    table = save_pairs(pairs.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n")), f"{folder}/pairs")
    try:
        pairs = spark.table(table)

        def saved(numbers: DataFrame, name: str) -> tuple[DataFrame, int]:
            write_stage(numbers, f"{folder}/{name}")
            numbers = read_stage(spark, f"{folder}/{name}")
            return numbers, numbers.agg(F.sum("core_number")).first()[0]

        items, total = saved(pairs.groupBy(F.col("item_id").alias("id")).agg(F.sum("n").alias("core_number")), "items-0")
        step, before = 0, -1
        # Numbers only fall, so an equal sum means that none has changed.
        while total != before:
            before, step = total, step + 1
            items, total = saved(_item_numbers(with_user_numbers(pairs, items)), f"items-{step}")
        users = with_user_numbers(pairs, items).groupBy(F.col("user_id").alias("id")).agg(F.max("user_number").alias("core_number"))
        users, _ = saved(users, "users")
    finally:
        spark.sql(f"DROP TABLE {table}")  # the files stay
    kind = lambda numbers, name: numbers.select(F.lit(name).alias("kind"), "id", "core_number")
    return kind(users, "user").unionByName(kind(items, "item"))


def core_sizes(interactions: DataFrame, ks: list[int], folder: str) -> list[tuple[int, int, int, int, int]]:
    """``k, interactions, users, items, rounds`` of the k-core of ``interactions`` for each k, all found in one run.

    A round drops users with too few rows, then items, and a core is done after a round that drops nothing. What one k
    keeps, every smaller one keeps too, so a single number per user and item, the largest k that still holds it, tells
    where all the cores are. Only these numbers are written per round, below ``folder``, and the log once.
    """
    spark, ks = interactions.sparkSession, sorted(ks)
    count = lambda k: F.sum(F.when(F.col("level") >= k, F.col("n")).otherwise(0)).alias(f"n{k}")
    write_stage(interactions.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n")).repartition("user_id"), f"{folder}/pairs")
    rows = read_stage(spark, f"{folder}/pairs").withColumn("level", F.lit(ks[-1]))
    n_rows = rows.agg(F.sum("n")).first()[0] or 0
    sizes, done, number = {k: n_rows for k in ks}, {}, 0
    while len(done) < len(ks):
        number += 1
        for side, other in (("user_id", "item_id"), ("item_id", "user_id")):
            counts = rows.where(F.col(side).isNotNull()).groupBy(side).agg(*map(count, ks))
            kept = F.greatest(F.lit(0), *[F.when(F.col(f"n{k}") >= k, k) for k in ks]).alias("level")
            write_stage(counts.select(side, kept, *[f"n{k}" for k in ks]).where("level > 0"), f"{folder}/{side}-{number}")
            levels = read_stage(spark, f"{folder}/{side}-{number}")
            rows = lookup_join(read_stage(spark, f"{folder}/pairs"), levels.select(side, "level"), side)
        inside = levels.agg(*[F.sum(F.when(F.col("level") >= k, F.col(f"n{k}"))).alias(f"n{k}") for k in ks],
                            *[F.count_if(F.col("level") >= k).alias(f"i{k}") for k in ks]).first()
        users = read_stage(spark, f"{folder}/user_id-{number}").agg(*[F.count_if(F.col("level") >= k).alias(f"u{k}") for k in ks]).first()
        for k in ks:
            left = inside[f"n{k}"] or 0
            if k not in done and left == sizes[k]:
                done[k] = (k, left, users[f"u{k}"], inside[f"i{k}"], number)
            sizes[k] = left
    return [done[k] for k in ks]
