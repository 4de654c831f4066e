"""Benchmark decontamination: find test items inside documents.

A document may be thousands of times longer than an item, so similarity of the
two whole sets says nothing. What counts is containment, the share of the item's
word shingles that the document holds. The search uses bottom-k MinHash
sketches, partitioned by item size: a sketch holds an item's ``k`` smallest
shingle hashes, and ``k`` is one more than the number of shingles that the
largest item of its partition may lack. A document that contains enough of an
item thus holds a hash of its sketch for certain, whatever the document's
length. Exact shingle containment then verifies each candidate.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.scratch import Scratch, join_few
from vitrine.llm.text_columns import shingles_of, words_of

PERCENT = 80
MAX_BROADCAST_HASHES = 5_000_000


def with_shingles(rows: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and ``shingles``, the distinct shingles of ``text``."""
    words = rows.select(*keep, words_of(F.col("text")).alias("words"))
    return words.select(*keep, F.array_distinct(shingles_of(F.col("words"))).alias("shingles"))


def item_sketches(items: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``item_id, hash``: the sketch of each item (``item_id``, ``shingles``), by size partition.

    A partition holds the sizes from a power of two up to the next.
    """
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("shingles"))) + 1).cast("int") - 1
    length = largest - F.ceil(largest * percent / 100).cast("int") + 1
    return items.select("item_id", F.explode(F.slice(F.array_sort("shingles"), F.lit(1), length)).alias("hash"))


def contained_items(docs: DataFrame, benchmark: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, item_id, n_shingles, n_shared, containment`` for each item found in a document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns are
    ignored. An item is found when the document holds ``percent`` percent or more of its distinct
    five-word shingles (A-Z lower-cased). An item of one to four words is one shingle and is found in a
    document of exactly these words. Null and empty texts contain nothing and are found nowhere.
    Repeated rows of either table count once.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    items = scratch.save("items", with_shingles(benchmark.dropDuplicates(["item_id", "text"]), "item_id"))
    items = items.where(F.size("shingles") > 0)
    sketches = scratch.save("sketches", item_sketches(items, percent).groupBy("hash").agg(
        F.collect_set("item_id").alias("items")))
    # explode() would add a filter on the array's size, which Spark computes a second time, word by word.
    hashes = with_shingles(docs, "doc_id").select("doc_id", F.explode_outer("shingles").alias("hash"))
    found = join_few(hashes, sketches, "hash", MAX_BROADCAST_HASHES).select("doc_id", F.explode("items").alias("item_id"))
    found = scratch.save("found", found.groupBy("doc_id").agg(F.collect_set("item_id").alias("items")))
    texts = with_shingles(join_few(docs.select("doc_id", "text"), found, "doc_id"), "doc_id", "items")
    pairs = texts.select("doc_id", "shingles", F.explode("items").alias("item_id"))
    items = items.select("item_id", F.col("shingles").alias("wanted"), F.size("shingles").cast("long").alias("n_shingles"))
    shared = join_few(pairs, items, "item_id", MAX_BROADCAST_HASHES // 50).select(
        "doc_id", "item_id", "n_shingles",
        F.size(F.array_intersect("wanted", "shingles")).cast("long").alias("n_shared"))
    return shared.where(F.col("n_shared") * 100 >= F.col("n_shingles") * percent).distinct().withColumn(
        "containment", F.col("n_shared") / F.col("n_shingles"))


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every item of ``benchmark`` found in the whole ``documents`` table."""
    return contained_items(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                           spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
