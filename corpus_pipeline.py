"""The corpus pipeline: from raw documents to token ids.

Each stage takes the documents that the one before it left and writes its own
table, so a failure costs one stage. All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.decontamination import contained_items
from vitrine.llm.ngram_join import ngram_components
from vitrine.llm.pieces import default_model, encode_texts
from vitrine.llm.quality_rules import fit_line_model, keep_good
from vitrine.llm.scratch import Scratch, join_few
from vitrine.llm.secret_scan import labelled_findings, mask_secrets, train_secret_model


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Null and empty texts go."""
    return keep_good(docs, fit_line_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-copy component, once if its row is repeated."""
    found = ngram_components(docs).groupBy("doc_id").agg(
        F.max(F.expr("doc_id <> component_id")).alias("is_copy"), F.count("*").alias("n")).where("is_copy OR n > 1")
    found = Scratch(spark, "near-copies").save("ids", found)
    kept = join_few(docs, found.select("doc_id"), "doc_id", how="left_anti").select(*docs.columns)
    repeated = found.where("NOT is_copy").select("doc_id")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(join_few(docs, repeated, "doc_id").select(*docs.columns).dropDuplicates(["doc_id"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = contained_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return join_few(docs, Scratch(spark, "contaminated").save("ids", found), "doc_id", how="left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with passwords, keys and tokens masked in their texts."""
    return mask_secrets(docs, train_secret_model(labelled_findings()))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents."""
    return encode_texts(docs, default_model())


STAGES = [
    ("quality rules", drop_poor),
    ("near copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.save(name.replace(" ", "-"), stage(spark, docs, sf_dir))
    return docs
